"""Exact connected components from a similarity join's posting lists, without enumerating pairs.

A group of n near-duplicates shares posting lists and has n * n candidate pairs. Only connectivity
is needed, so sets are compared in tiles of bounded size, each of which returns a spanning forest.

1. Sets that share a posting list form a cohort. Each cohort is split into tiles, and its smallest
   member and a few others are replicated to every tile. This connects nearly all of a large group.
2. A probe stays unresolved for each part of a cohort that it shares a posting list with, unless it
   was already compared with that whole part or the part lies entirely within its component.
3. The probe is routed to the tiles of that part in which a set shares one of its `rare_shingles`.
   No edge is missed, and a large group that shares lists without matching needs no routing.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from flightlag.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    find_min_reachable_nodes,
)
from flightlag.llm.hot_groups import salted_join_totals
from flightlag.llm.rare_shingles import (
    best_candidate_aggregates,
    can_be_smaller_set,
    passes_prefix_filter,
    find_rare_prefixes,
)
from flightlag.llm.words import is_run_start
from flightlag.session import materialize

# A set's weight is its size plus `_WEIGHT_OVERHEAD`, which bounds both shingles and sets per tile.
TILE_WEIGHT = 400_000
_WEIGHT_OVERHEAD = 500
_SHARED_MEMBERS = 6
_MAX_BLOCK_CELLS = 1 << 22
_PART_KEYS = ["cohort", "part"]
_HOME_TILE_KEYS = [*_PART_KEYS, "home"]


def find_verified_components(
    probes: DataFrame,
    index: DataFrame,
    sizes: DataFrame,
    get_shingle_sets: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return ``node`` and ``component`` for each document that is similar to another.

    `probes` and `index` have ``key`` and ``doc_id`` columns; each set must probe a key of every
    similar set of equal or smaller size. `sizes` has each document's set ``size``, and
    `get_shingle_sets` returns the ``shingles`` for a DataFrame of IDs.
    """
    entries = _filter_matching_entries(probes, index)
    weight = (col("size") + _WEIGHT_OVERHEAD).alias("weight")
    cohort = max_by("first", struct("length", "key")).alias("cohort")
    members = (
        entries.groupBy("doc_id")
        .agg(cohort)
        .join(sizes.select("doc_id", weight), "doc_id")
    )
    members = materialize(_assign_tiles(members, ["cohort"], tile_weight))
    sets = materialize(get_shingle_sets(members.select("doc_id")))

    is_sampled = pmod(xxhash64("doc_id", "cohort"), "n_members") < _SHARED_MEMBERS
    is_replicated = is_sampled | (col("doc_id") == col("lightest"))
    all_tiles = sequence(lit(0), col("n_tiles") - 1)
    tiles = when(is_replicated, all_tiles).otherwise(array("tile"))
    tile_assignments = members.select("doc_id", "cohort", explode(tiles).alias("tile"))
    edges = materialize(_forests(tile_assignments, sets, threshold))
    first_pass = materialize(find_connected_components(edges))

    labelled = members.join(first_pass.toDF("doc_id", "component"), "doc_id", "left")
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    part_assignments = _assign_parts(materialize(labelled), tile_weight)
    unresolved_probes = materialize(_find_unresolved_probes(entries, part_assignments))
    if unresolved_probes.isEmpty():
        return first_pass
    tile_assignments = _route_probes_to_tiles(
        unresolved_probes, part_assignments, sets, threshold, tile_weight
    )
    extra_edges = materialize(_forests(tile_assignments, sets, threshold))
    return (
        first_pass
        if extra_edges.isEmpty()
        else find_connected_components(extra_edges.union(first_pass))
    )


def _filter_matching_entries(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Return probe and index entries whose key is on both sides and spans multiple documents."""
    entries = probes.withColumn("probes", lit(True)).union(
        index.withColumn("probes", lit(False))
    )
    matched_keys = (
        entries.groupBy("key")
        .agg(
            F.min("doc_id").alias("first"),
            count("*").alias("length"),
            (bool_or("probes") & ~bool_and("probes")).alias("meets"),
            F.max("doc_id").alias("last"),
        )
        .filter(col("meets") & (col("first") != col("last")))
    )
    return materialize(
        salted_join_totals(
            entries, matched_keys.select("key", "first", "length"), ["key"], "length"
        )
    )


def _assign_tiles(df: DataFrame, group: list[str], tile_weight: int) -> DataFrame:
    """Add the group's ``n_members``, ``n_tiles`` and ``lightest``, and each row's ``tile``."""
    totals = df.groupBy(*group).agg(
        ceil(F.sum("weight") / tile_weight).alias("n_tiles"),
        count("*").alias("n_members"),
        F.min(struct("weight", "doc_id"))["doc_id"].alias("lightest"),
    )
    with_totals = salted_join_totals(df, totals, group, "n_members")
    return with_totals.withColumn("tile", pmod(xxhash64("doc_id"), "n_tiles"))


def _assign_parts(members: DataFrame, tile_weight: int) -> DataFrame:
    """Assign each member to a ``part`` of its cohort and a ``home`` tile within that part."""
    # A large component in a cohort gets dedicated tiles, so its members need not probe them.
    group = ["cohort", "component"]
    weights = members.groupBy(*group).agg(
        F.sum("weight").alias("total"), count("*").alias("n")
    )
    is_large = col("total") > tile_weight / 4
    with_parts = salted_join_totals(members, weights, group, "n").select(
        "doc_id",
        "weight",
        "component",
        "cohort",
        (col("n_tiles") == 1).alias("settled"),
        when(is_large, xxhash64("component")).otherwise(0).alias("part"),
    )
    with_tiles = _assign_tiles(with_parts, _PART_KEYS, tile_weight)
    return materialize(
        with_tiles.select(*with_parts.columns, col("tile").alias("home"))
    )


def _single_component_id() -> Column:
    return when(F.min("component") == F.max("component"), F.min("component")).alias(
        "only"
    )


def _may_differ_in_component() -> Column:
    return ~col("only").eqNullSafe(col("component"))


def _find_unresolved_probes(
    entries: DataFrame, part_assignments: DataFrame
) -> DataFrame:
    """Pair each probe's ``doc_id`` with the parts that still hold candidates to verify."""
    entries = entries.select("key", "doc_id", "probes").join(part_assignments, "doc_id")
    targets = (
        entries.filter(~col("probes"))
        .groupBy("key", *_PART_KEYS)
        .agg(_single_component_id())
    )
    verified_cohort = when(col("settled"), col("cohort")).alias("seen")
    return (
        entries.filter("probes")
        .select("key", "doc_id", "component", verified_cohort)
        .join(targets, "key")
        .filter(_may_differ_in_component() & ~col("seen").eqNullSafe(col("cohort")))
        .select("doc_id", *_PART_KEYS)
        .distinct()
    )


def _route_probes_to_tiles(
    unresolved_probes: DataFrame,
    part_assignments: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    tile_weight: int,
) -> DataFrame:
    """Co-locate each unresolved probe with sets in its parts that pass the exact prefix filter."""
    targets = part_assignments.join(
        unresolved_probes.select(*_PART_KEYS).distinct(), _PART_KEYS, "semi"
    )
    doc_ids = (
        targets.select("doc_id").union(unresolved_probes.select("doc_id")).distinct()
    )
    batches = part_assignments.join(doc_ids, "doc_id").select(
        "doc_id", xxhash64(*_HOME_TILE_KEYS).alias("batch")
    )
    prefixes = find_rare_prefixes(sets.join(batches, "doc_id"), threshold)
    prefixes = materialize(prefixes.join(part_assignments.drop("settled"), "doc_id"))

    # Filter on per-shingle aggregates before joining to tiles, as a common shingle spans many.
    index_prefixes = prefixes.filter(can_be_smaller_set())
    candidate_aggs = [*best_candidate_aggregates(), _single_component_id()]
    shingle_stats = index_prefixes.groupBy("shingle", "n_sets").agg(*candidate_aggs)
    probe_prefixes = prefixes.select(
        "doc_id", "weight", "component", "size", "shingle", "reach"
    )
    candidates = materialize(
        salted_join_totals(probe_prefixes, shingle_stats, ["shingle"], "n_sets")
        .filter(passes_prefix_filter() & _may_differ_in_component())
        .select(*probe_prefixes.columns)
        .join(unresolved_probes, "doc_id")
        .join(
            index_prefixes.groupBy("shingle", *_HOME_TILE_KEYS).agg(*candidate_aggs),
            ["shingle", *_PART_KEYS],
        )
        .filter(passes_prefix_filter() & _may_differ_in_component())
        .select("doc_id", "weight", "shingle", *_HOME_TILE_KEYS)
    )
    probe_tiles = _assign_tiles(
        candidates.drop("shingle").distinct(), _HOME_TILE_KEYS, tile_weight
    )
    probe_tiles = materialize(probe_tiles.select("doc_id", *_HOME_TILE_KEYS, "tile"))
    probed_shingles = candidates.select("shingle", *_HOME_TILE_KEYS).distinct()
    index_docs = (
        index_prefixes.join(probed_shingles, ["shingle", *_HOME_TILE_KEYS])
        .select("doc_id", *_HOME_TILE_KEYS)
        .distinct()
    )
    return probe_tiles.unionByName(
        index_docs.join(probe_tiles.drop("doc_id").distinct(), _HOME_TILE_KEYS)
    )


def _forests(
    tile_assignments: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return spanning forest edges for each tile, keyed by all columns except ``doc_id``."""

    def build_spanning_forest(table):
        ids, first_idx = np.unique(table["doc_id"].to_numpy(), return_index=True)
        tile_sets = [
            np.frombuffer(packed, np.uint64)
            for packed in table["shingles"].take(first_idx).to_pylist()
        ]
        root = find_min_reachable_nodes(
            *find_similar_pairs(tile_sets, threshold), len(ids)
        )
        is_non_root = root != np.arange(len(ids))
        return pa.table({"a": ids[root[is_non_root]], "b": ids[is_non_root]})

    tile_keys = [name for name in tile_assignments.columns if name != "doc_id"]
    return (
        tile_assignments.join(sets, "doc_id")
        .groupBy(*tile_keys)
        .applyInArrow(build_spanning_forest, EDGE_SCHEMA)
    )


def find_similar_pairs(
    sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of Jaccard-similar pairs, using a matrix product over the shared elements."""
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_first = is_run_start(elements[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    row = np.repeat(np.arange(len(sets)), sizes)[order][is_shared]
    column = np.cumsum(is_first[is_shared]) - 1

    # Prune sets with too few shared elements to reach the threshold.
    n_shared = np.bincount(row, minlength=len(sets))
    is_candidate = n_shared * threshold.denominator >= sizes * threshold.numerator
    positions = np.flatnonzero(is_candidate)
    sizes = sizes[is_candidate]
    column = column[is_candidate[row]]
    row = (np.cumsum(is_candidate) - 1)[row[is_candidate[row]]]
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = column.max(initial=-1) + 1
    block_width = min(_MAX_BLOCK_CELLS // (len(sizes) + 1), n_columns) + 1
    for block_start in range(0, n_columns, block_width):
        block = slice(
            *np.searchsorted(column, [block_start, block_start + block_width])
        )
        incidence = np.zeros((len(sizes), block_width), np.float32)
        incidence[row[block], column[block] - block_start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    a, b = np.nonzero(
        np.triu(intersection * threshold.denominator >= union * threshold.numerator, 1)
    )
    return positions[a], positions[b]
