"""Executor-side gradient boosting steps: bin features, build histograms and update margins.

A block is a tuple of the bin indexes (three features packed per integer), the labels as -1 and 1,
the weights from `encode_weights` or None, and the margins of each model with at least one tree.
A tree's root is node 1, and node n has children 2n and 2n + 1. Its splits map a node to a feature
index and the highest bin that goes left.

This module runs on executors and must not import anything from the package.
"""

import gc
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

_BITS_PER_BIN = 5
N_BINS = 2**_BITS_PER_BIN
_SHIFTS = (2 * _BITS_PER_BIN, _BITS_PER_BIN, 0)
ROOT = 1
_GC_FREEZE_THRESHOLD = 20_000
_REUSED_BYTES = 30 * 2**20
# Statistics stored in a histogram for each feature and bin.
COUNT, WEIGHT, RESIDUAL = range(3)

Splits = dict[int, tuple[int, int]]
# The splits and each leaf's contribution to the margin.
Tree = tuple[Splits, dict[int, float]]
# Trees not yet applied to a model's margins, its next tree's splits, and the nodes to aggregate.
HistogramRequest = tuple[Sequence[Tree], Splits, Sequence[int]]


class _LazyFeatureBins(dict):
    """Per-row uint8 bin indexes keyed by feature index, unpacked on first access."""

    def __init__(self, bins: np.ndarray):
        self._bins, self.n_rows = bins, bins.shape[1]

    def __missing__(self, slot: int) -> np.ndarray:
        packed = self._bins[slot // 3]
        shift = _SHIFTS[slot % 3]
        self[slot] = (packed >> shift if shift else packed).astype(np.uint8)
        if slot % 3:
            self[slot] &= N_BINS - 1
        return self[slot]

    def pair(self, slot: int) -> np.ndarray:
        """Return each row's joint bin index for this feature and the next, without unpacking."""
        packed = self._bins[slot // 3]
        next_idx = slot // 3 + 1
        if slot % 3 == 0:
            return packed >> _BITS_PER_BIN
        if slot % 3 == 1:
            return packed & N_BINS**2 - 1
        joint_bins = packed & N_BINS - 1
        joint_bins *= N_BINS
        if next_idx < len(self._bins):
            joint_bins |= self._bins[next_idx] >> 2 * _BITS_PER_BIN
        return joint_bins


def prepare_worker() -> None:
    """Avoid worker GC and allocation overhead that would cost more than building a tree level.

    Freezing excludes imported objects from the garbage collection that follows each task. Freeing
    a large buffer makes the allocator reuse smaller ones instead of mapping new memory for each.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
    np.empty(_REUSED_BYTES, np.uint8)


def bin_features(features: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Return packed bin indexes, where a value's bin is the number of thresholds below it."""
    bins = np.zeros((-(-len(thresholds) // 3), features.shape[1]), np.uint16)
    for slot, (bin_edges, values) in enumerate(zip(thresholds, features)):
        bins[slot // 3] |= (
            bin_edges.searchsorted(values).astype(np.uint16) << _SHIFTS[slot % 3]
        )
    return bins


def encode_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode weights as distinct values and row indexes (one byte for class weights)."""
    distinct, indexes = np.unique(weights, return_inverse=True)
    return distinct, indexes.astype(np.min_scalar_type(len(distinct) - 1))


def update_block_margins(block: tuple, trees: Mapping[int, Sequence[Tree]]) -> tuple:
    """Return the block with each model's `trees` (at most 256 leaves each) added to its margins.

    Models not in `trees` have finished training, so their margins are dropped.
    """
    bins, labels, weights, margins = block
    feature_bins = _LazyFeatureBins(bins)
    updated = {
        model: _add_tree_scores(margins.get(model), feature_bins, pending)
        for model, pending in trees.items()
    }
    return bins, labels, weights, updated


def summed(
    blocks: Iterable[tuple], requests: Mapping[int, HistogramRequest], n_slots: int
) -> np.ndarray:
    """Build a histogram for each requested node of each model, in request order.

    Features are aggregated in pairs, with counts stored as the imaginary part of the residuals.
    This takes a quarter of the passes needed to aggregate each separately.
    """
    prepare_worker()
    node_counts = [len(nodes) for *_, nodes in requests.values()]
    shape = (-(-n_slots // 2), sum(node_counts), N_BINS, N_BINS)
    sums, weight_sums = np.zeros(shape, complex), None
    for bins, labels, weights, margins in blocks:
        if weights is not None and weight_sums is None:
            weight_sums = np.zeros(shape)
        feature_bins = _LazyFeatureBins(bins)
        for start, (model, (trees, splits, nodes)) in zip(
            np.cumsum([0, *node_counts]), requests.items()
        ):
            rows = None
            offsets = None
            active_bins = feature_bins
            if ROOT not in nodes:
                assignments = _assign_rows_to_nodes(
                    feature_bins, splits, {node: n for n, node in enumerate(nodes, 1)}
                )
                rows = (assignments > 0).nonzero()[0]
                offsets = (_select_rows(assignments, rows) - 1).astype(
                    np.min_scalar_type(len(nodes) * N_BINS**2)
                )
                offsets *= N_BINS**2
                active_bins = _LazyFeatureBins(_select_rows(bins, rows))
            row_margins = _add_tree_scores(
                _select_rows(margins[model], rows) if margins else None,
                active_bins,
                trees,
            )
            residuals = _residuals(_select_rows(labels, rows), row_margins)
            if weights is not None:
                # An unpickled array has its own dtype object, which makes `add.at` much slower.
                row_weights = (
                    weights[0].astype(np.float64).take(_select_rows(weights[1], rows))
                )
                residuals *= row_weights
            increments = residuals + 1j
            cells = np.empty(active_bins.n_rows, np.intp)
            for pair in range(len(sums)):
                joint_bins = active_bins.pair(2 * pair)
                cells[:] = joint_bins if offsets is None else joint_bins + offsets
                np.add.at(sums[pair, start:].reshape(-1), cells, increments)
                if weights is not None:
                    np.add.at(weight_sums[pair, start:].reshape(-1), cells, row_weights)
    sums = _to_feature_histograms(sums, n_slots)
    weight_sums = (
        sums.imag
        if weight_sums is None
        else _to_feature_histograms(weight_sums, n_slots)
    )
    return np.stack([sums.imag, weight_sums, sums.real], axis=1)


def _select_rows(values: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
    """Return `values` at the given row indexes, or all values if `rows` is None."""
    return values if rows is None else values.take(rows, axis=-1, mode="clip")


def _add_tree_scores(
    margins: np.ndarray | None, feature_bins: _LazyFeatureBins, trees: Sequence[Tree]
) -> np.ndarray | None:
    """Return `margins` plus the scores of `trees`. Margins are None before the first tree."""
    for splits, scores in trees:
        leaves = _assign_rows_to_nodes(
            feature_bins, splits, {leaf: idx for idx, leaf in enumerate(scores)}
        )
        delta = np.array(list(scores.values())).take(
            leaves.astype(np.intp), mode="clip"
        )
        margins = delta if margins is None else np.add(margins, delta, out=delta)
    return margins


def _residuals(labels: np.ndarray, margins: np.ndarray | None) -> np.ndarray:
    """Return the training targets: labels for the first tree, then the negative gradient."""
    if margins is None:
        return labels.astype(np.float64)
    labels = (labels + labels).astype(np.float64)
    odds = labels * margins
    np.exp(odds, out=odds)
    odds += 1
    labels *= 2
    return np.divide(labels, odds, out=odds)


def _to_feature_histograms(pair_sums: np.ndarray, n_slots: int) -> np.ndarray:
    """Marginalize (feature pair, node, bin, bin) histograms to (node, feature, bin)."""
    ones = np.ones(N_BINS, pair_sums.dtype)
    feature_sums = np.stack([pair_sums @ ones, ones @ pair_sums], axis=1).reshape(
        -1, pair_sums.shape[1], N_BINS
    )
    return feature_sums[:n_slots].swapaxes(0, 1)


def _assign_rows_to_nodes(
    feature_bins: _LazyFeatureBins, splits: Splits, numbers: Mapping[int, int]
) -> np.ndarray:
    """Map each row's terminal node to its uint8 index in `numbers`, defaulting to 0."""
    return np.broadcast_to(
        np.asarray(_assign_subtree_rows(ROOT, feature_bins, splits, numbers), np.uint8),
        feature_bins.n_rows,
    )


def _assign_subtree_rows(
    node: int,
    feature_bins: _LazyFeatureBins,
    splits: Splits,
    numbers: Mapping[int, int],
) -> np.ndarray | int:
    """Assign rows as in `_assign_rows_to_nodes`, starting at `node`.

    Returns a scalar if every leaf of the subtree maps to the same index.
    """
    if node not in splits:
        return numbers.get(node, 0)
    slot, split_bin = splits[node]
    left = _assign_subtree_rows(2 * node, feature_bins, splits, numbers)
    right = _assign_subtree_rows(2 * node + 1, feature_bins, splits, numbers)
    # uint8 arithmetic wraps around, so left + goes_right * (right - left) is a branchless select.
    right -= left
    if isinstance(right, int) and right == 0:
        return left
    assignments = (feature_bins[slot] > split_bin).view(np.uint8)
    if not isinstance(right, int):
        assignments *= right
    elif right != 1:
        assignments *= right % 256
    assignments += left
    return assignments
