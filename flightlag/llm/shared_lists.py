"""Exact maximum inner product search, using candidate lists shared by similar anchors.

Anchors are clustered by direction. If every member of a cluster is within an angle r of its
centroid, a candidate at angle t from the centroid is at least t - r from every member, which gives
an upper bound on its score. Candidates are sorted by that bound once per cluster. Each member
scans the sorted list and stops early once the bound proves that no remaining candidate can enter
its top k (Abuzaid, Sethi, Bailis and Zaharia, 2019).

Neither input has to fit in memory. Anchors are partitioned into tiles and candidates into lanes.
Each task holds one tile in memory and streams one lane in blocks, sorting each block separately.
Results from earlier blocks tighten the pruning threshold for later ones. Spark merges the
per-lane results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from flightlag.llm.corpus import ship_package
from flightlag.llm.words import is_run_start

# Bounds are floating point while scores are exact integers. This absorbs cosine rounding error.
_TOLERANCE = 1e-6
_INT64_SENTINEL = np.iinfo(np.int64).max
_FIRST_STRIDE, _LONGEST_STRIDE = 64, 2048
_BLOCK_ELEMENTS = 1 << 22


@dataclass(frozen=True)
class TilingConfig:
    """Settings for partitioning a search into tasks. They do not affect the results.

    A tile's vectors and results hold about `tile_numbers` values, and a lane has at most roughly
    `lane_rows` candidates. A cluster has at most `cluster_size` anchors.
    """

    tile_numbers: int = 1 << 22
    lane_rows: int = 1 << 20
    cluster_size: int = 128


def search(
    anchors: DataFrame,
    candidates: DataFrame,
    count: int,
    same_label: bool,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Find the top `count` candidates within each score band of each anchor.

    Both inputs have a unique ``vec_id``, a ``label`` and a ``vector``, all of longs. Anchors also
    have ``bands``, each with a ``low`` and ``high`` score. A candidate must have a different label
    from the anchor or, if `same_label` is set, the same label and a different id.

    Returns ``anchor_id``, the ``band`` index, a 1-based ``rank``, ``found_id`` and ``score``.
    Ties are broken by ascending id.
    """
    anchor_size_col = F.max(size("vector")) + 2 * count * F.max(size("bands"))
    n_anchors, anchor_size = anchors.agg(F.count("*"), anchor_size_col).first()
    n_tiles = n_anchors * (anchor_size or 0) // tiling.tile_numbers + 1
    # Use more, smaller lanes if needed to keep all cores busy.
    cores = anchors.sparkSession.sparkContext.defaultParallelism
    n_lanes = max(
        math.ceil(candidates.count() / tiling.lane_rows), math.ceil(cores / n_tiles)
    )

    def assign_to_grid(
        df: DataFrame, hash_col: str, n_buckets: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        df = df.withColumn(hash_col, pmod(xxhash64("vec_id"), lit(n_buckets)))
        return df.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )

    def search_partition(batches):
        anchor_batches, searcher = [], None
        for batch in batches:
            is_anchor = batch["bands"].is_valid().to_numpy(zero_copy_only=False)
            if is_anchor.any():
                anchor_batches.append(batch.filter(is_anchor))
            if anchor_batches and not is_anchor.all():
                searcher = searcher or TileNeighbourSearch(
                    pa.concat_batches(anchor_batches), count, same_label, tiling
                )
                searcher.walk(batch.filter(~is_anchor))
        if searcher:
            yield searcher.results()

    ship_package(anchors.sparkSession)
    matches = (
        assign_to_grid(anchors, "tile", n_tiles, "lane", n_lanes)
        .unionByName(
            assign_to_grid(candidates, "lane", n_lanes, "tile", n_tiles),
            allowMissingColumns=True,
        )
        .repartitionById(
            n_tiles * n_lanes, (col("tile") * n_lanes + col("lane")).cast("int")
        )
        .sortWithinPartitions(isnull("bands"))
        .select("vec_id", "label", "vector", "bands")
        .mapInArrow(
            search_partition, "anchor_id long, band long, found_id long, score long"
        )
    )
    rank_window = Window.partitionBy("anchor_id", "band").orderBy(
        desc("score"), "found_id"
    )
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= count
    )


class TileNeighbourSearch:
    """Search state for one tile: its clustered anchors and their running top-k candidates."""

    def __init__(
        self,
        anchors: pa.RecordBatch,
        count: int,
        same_label: bool,
        tiling: TilingConfig,
    ):
        self.n_scored = 0
        self._anchors = _Vectors.of(anchors)
        self._same_label = same_label
        bands = anchors["bands"]
        limits = map(bands.values.field, ("low", "high"))
        low, high = (pa.ListArray.from_arrays(bands.offsets, limit) for limit in limits)
        low = _pad_to_matrix(low, _INT64_SENTINEL)
        self._high = _pad_to_matrix(high, -_INT64_SENTINEL)
        self._low = np.where(low <= self._high, low, _INT64_SENTINEL)
        self._scores = np.full((*low.shape, count), -_INT64_SENTINEL)
        self._found = np.full_like(self._scores, _INT64_SENTINEL)

        order = np.argsort(self._anchors.labels)
        splits = (
            np.flatnonzero(is_run_start(self._anchors.labels[order]))[1:]
            if same_label
            else []
        )
        directions = _normalise_vectors(self._anchors.values)
        self._clusters = []
        for group in np.split(order, splits):
            for members in _bisect_clusters(directions, group, tiling.cluster_size):
                centre = _normalise_vectors(directions[members].sum(axis=0))
                self._clusters.append(
                    (
                        members,
                        centre,
                        _angles_to_centre(directions[members], centre).max(),
                    )
                )

    def walk(self, candidates: pa.RecordBatch) -> None:
        """Update the results by scanning candidates in blocks, sorted per cluster by upper bound."""
        width = self._anchors.values.shape[1]
        n_rows = _BLOCK_ELEMENTS // width + 1
        for start in range(0, len(candidates), n_rows):
            self._walk_block(_Vectors.of(candidates[start : start + n_rows], width))

    def _walk_block(self, block: "_Vectors") -> None:
        anchors = self._anchors
        directions = _normalise_vectors(block.values)
        for active, centre, radius in self._clusters:
            eligible = (
                block.labels == anchors.labels[active[0]]
                if self._same_label
                else slice(None)
            )
            min_angle = np.maximum(
                _angles_to_centre(directions[eligible], centre) - radius, 0
            )
            bounds = block.norms[eligible] * (np.cos(min_angle) + _TOLERANCE)
            order = np.argsort(-bounds)
            sorted_idx = np.arange(len(block.ids))[eligible][order]
            offset = 0
            stride = _FIRST_STRIDE
            while offset < len(sorted_idx):
                active = active[
                    anchors.norms[active] * bounds[order[offset]] >= self._bar(active)
                ]
                if not len(active):
                    break
                self._meet(active, block.take(sorted_idx[offset : offset + stride]))
                offset = offset + stride
                stride = min(2 * stride, _LONGEST_STRIDE)

    def results(self) -> pa.RecordBatch:
        """Return the current results, with one row per anchor, band and candidate."""
        filled = self._scores > -_INT64_SENTINEL
        anchor, band, _ = np.nonzero(filled)
        columns = [
            self._anchors.ids[anchor],
            band,
            self._found[filled],
            self._scores[filled],
        ]
        return pa.record_batch(columns, ["anchor_id", "band", "found_id", "score"])

    def _bar(self, anchor_idx: np.ndarray) -> np.ndarray:
        """Return each anchor's pruning threshold: the minimum score that could enter its top k."""
        return np.maximum(self._low[anchor_idx], self._scores[anchor_idx, :, -1]).min(
            axis=1
        )

    def _meet(self, active: np.ndarray, candidates: "_Vectors") -> None:
        anchors = self._anchors.take(active)
        scores = anchors.products(candidates)
        self.n_scored += scores.size
        anchor_keys, candidate_keys = (
            (anchors.ids, candidates.ids)
            if self._same_label
            else (anchors.labels, candidates.labels)
        )
        allowed = anchor_keys[:, None] != candidate_keys
        row, column = np.nonzero(allowed & (scores >= self._bar(active)[:, None]))

        anchor = active[row]
        score = scores[row, column, None]
        candidate_id = candidates.ids[column, None]
        kth_score = self._scores[anchor, :, -1]
        kth_id = self._found[anchor, :, -1]
        is_better = (score > kth_score) | (score == kth_score) & (candidate_id < kth_id)
        in_band = (score >= self._low[anchor]) & (score <= self._high[anchor])
        hit, band = np.nonzero(is_better & in_band)
        self._enter(
            anchor[hit] * self._low.shape[1] + band, score[hit, 0], candidate_id[hit, 0]
        )

    def _enter(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into the top-k results. A slot is a flattened (anchor, band) index."""
        count = self._scores.shape[2]
        updated_slots = np.unique(slots)
        top_scores = self._scores.reshape(-1, count)
        top_ids = self._found.reshape(-1, count)
        slots = np.append(np.repeat(updated_slots, count), slots)
        scores = np.append(top_scores[updated_slots], scores)
        ids = np.append(top_ids[updated_slots], ids)
        order = np.lexsort([ids, -scores, slots])
        top_idx = order[
            np.searchsorted(slots[order], updated_slots)[:, None] + np.arange(count)
        ]
        top_scores[updated_slots], top_ids[updated_slots] = (
            scores[top_idx],
            ids[top_idx],
        )


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int | None = None) -> "_Vectors":
        """Load vectors, truncated or zero-padded to `width` (default: the maximum length)."""
        values = _pad_to_matrix(pc.list_slice(batch["vector"], 0, width), 0, width or 1)
        ids = batch["vec_id"].to_numpy()
        labels = batch["label"].to_numpy()
        return cls(ids, labels, values, np.linalg.norm(values, axis=1))

    def take(self, idx: np.ndarray) -> "_Vectors":
        return _Vectors(
            self.ids[idx], self.labels[idx], self.values[idx], self.norms[idx]
        )

    def products(self, other: "_Vectors") -> np.ndarray:
        """Compute exact pairwise inner products, using faster float64 when it is lossless."""
        if self.norms.max() * other.norms.max() >= 2**52:
            return self.values @ other.values.T
        return (self.values.astype(float) @ other.values.astype(float).T).astype(
            np.int64
        )


def _pad_to_matrix(
    lists: pa.ListArray, fill_value: int, min_width: int = 1
) -> np.ndarray:
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), max(lengths.max(), min_width)), fill_value)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. Zero vectors stay zero, so are orthogonal to all others."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _angles_to_centre(directions: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centre, -1, 1))


def _bisect_clusters(
    directions: np.ndarray, members: np.ndarray, max_size: int
) -> Iterator[np.ndarray]:
    """Yield clusters of at most `max_size` members using bisecting spherical k-means."""
    if len(members) <= max_size:
        yield members
        return
    points = directions[members]
    centre_a = points[np.argmin(points @ points.sum(axis=0))]
    centre_b = points[np.argmin(points @ centre_a)]
    for _ in range(5):
        margin = points @ (centre_a - centre_b)
        centre_a, centre_b = (
            _normalise_vectors(points[side].sum(axis=0))
            for side in (margin > 0, margin <= 0)
        )
    # Enforce a minimum size on each side, even when all points are identical.
    min_size = len(members) // 16 + 1
    split_idx = np.clip(
        np.count_nonzero(margin <= 0), min_size, len(members) - min_size
    )
    for side in np.split(members[np.argsort(margin)], [split_idx]):
        yield from _bisect_clusters(directions, side, max_size)
