"""Vectorized tree ensemble scoring using leaf bitmasks.

Implements QuickScorer (Lucchese et al., SIGIR 2015). A tree's leaves are numbered left to right,
one bit each. A split that sends a row right masks out the leaves of its left subtree, and the
row's exit leaf is the leftmost one remaining. Which splits on a feature send a row right depends
only on where its value falls among their thresholds, so the combined mask for all trees takes
one lookup per feature.

This module runs on executors and must not import anything from the package.
"""

from collections.abc import Iterator, Sequence

import numpy as np

MAX_LEAVES = 64
LEAF_SLOT = -1
# Rows per chunk, small enough for their masks to fit in the CPU cache.
CHUNK_ROWS = 256
_ALL_LEAVES_MASK = 2**MAX_LEAVES - 1


class LeafMasks:
    """Lookup tables for `trees`, each with a ``weight`` and a list of ``nodes``, root first."""

    def __init__(self, trees: Sequence[dict], n_slots: int, max_bytes: int = 2**28):
        self.n_trees = len(trees)
        self._scores = np.zeros((self.n_trees, MAX_LEAVES))
        self._credits = np.zeros((n_slots, self.n_trees, MAX_LEAVES))
        self.base_margin = float(
            sum(tree["weight"] * tree["nodes"][0]["score"] for tree in trees)
        )
        splits = [[] for _ in range(n_slots)]
        for tree_no, tree in enumerate(trees):
            self._number_leaves(tree_no, tree, 0, 0, splits)
        n_bytes = (
            8
            * self.n_trees
            * sum(
                len({split[0] for split in feature_splits}) for feature_splits in splits
            )
        )
        if n_bytes > max_bytes:
            raise ValueError(
                f"The lookup tables would take {n_bytes} bytes in every task"
            )
        self._lookups = [self._lookup(feature_splits) for feature_splits in splits]

    def _number_leaves(
        self, tree_no: int, tree: dict, position: int, first: int, splits
    ) -> int:
        """Index a subtree's leaves from `first`, record its splits and return the next index."""
        node = tree["nodes"][position]
        if node["slot"] == LEAF_SLOT:
            if first >= MAX_LEAVES:
                raise ValueError(f"Tree {tree_no} has more than {MAX_LEAVES} leaves")
            self._scores[tree_no, first] = tree["weight"] * node["score"]
            return first + 1
        middle = self._number_leaves(tree_no, tree, node["left_pos"], first, splits)
        left_mask = 2**middle - 2**first
        splits[node["slot"]].append(
            (node["threshold"], tree_no, _ALL_LEAVES_MASK ^ left_mask)
        )
        end = self._number_leaves(tree_no, tree, node["right_pos"], middle, splits)
        for child_key, leaves in (
            ("left_pos", slice(first, middle)),
            ("right_pos", slice(middle, end)),
        ):
            delta = tree["nodes"][node[child_key]]["score"] - node["score"]
            self._credits[node["slot"], tree_no, leaves] += tree["weight"] * delta
        return end

    def _lookup(self, splits: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        """Return a feature's sorted thresholds and the candidate leaf masks for each bin."""
        thresholds = np.unique([threshold for threshold, _, _ in splits])
        masks = np.full(
            (len(thresholds) + 1, self.n_trees), _ALL_LEAVES_MASK, dtype=np.uint64
        )
        for threshold, tree_no, mask in splits:
            masks[thresholds.searchsorted(threshold) + 1, tree_no] &= np.uint64(mask)
        return thresholds, np.bitwise_and.accumulate(masks)

    def tree_scores(
        self, features: Sequence[np.ndarray]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each chunk's row slice and its weighted scores by row and tree."""
        return (
            (rows, self._scores.take(leaves)) for rows, leaves in self._leaves(features)
        )

    def effects(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return each feature's contribution to each row's margin, relative to the base margin."""
        effects = np.empty((len(features), len(features[0])))
        for rows, leaves in self._leaves(features):
            effects[:, rows] = [
                contributions.take(leaves).sum(axis=1)
                for contributions in self._credits
            ]
        return effects

    def _leaves(
        self, features: Sequence[np.ndarray]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each chunk's row slice and its exit leaves, as flat indexes across all trees."""
        bins = [
            lookup[0].searchsorted(values)
            for lookup, values in zip(self._lookups, features)
        ]
        tree_offsets = np.arange(self.n_trees) * MAX_LEAVES - 1
        for start in range(0, len(features[0]), CHUNK_ROWS):
            rows = slice(start, start + CHUNK_ROWS)
            candidates = self._lookups[0][1].take(bins[0][rows], axis=0)
            for (_, masks), feature_bins in zip(self._lookups[1:], bins[1:]):
                candidates &= masks.take(feature_bins[rows], axis=0)
            lowest_bit_position = np.bitwise_count(
                candidates ^ (candidates - np.uint64(1))
            )
            yield rows, tree_offsets + lowest_bit_position

    def margins(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the sum of the weighted tree scores for each row."""
        margins = np.empty(len(features[0]))
        for rows, scores in self.tree_scores(features):
            margins[rows] = scores.sum(axis=1)
        return margins

    def losses(
        self, features: Sequence[np.ndarray], is_delayed: np.ndarray
    ) -> np.ndarray:
        """Return the log loss after each tree, summed over all rows."""
        sums = np.zeros(self.n_trees)
        signs = np.where(is_delayed, -2.0, 2.0)
        for rows, scores in self.tree_scores(features):
            error_logits = scores.cumsum(axis=1)
            error_logits *= signs[rows, None]
            sums += np.maximum(error_logits, 0).sum(axis=0)
            sums += np.log1p(np.exp(-np.abs(error_logits))).sum(axis=0)
        return sums
