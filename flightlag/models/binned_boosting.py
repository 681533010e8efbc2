"""MLlib-compatible gradient boosting for large datasets, using cached blocks of 5-bit features.

MLlib keeps several objects per row and scans them all at every level of every tree. Here each level
is one Spark job that aggregates histograms for only the smaller child of each split; the sibling's
are derived by subtraction from the parent. Every tree uses all rows, and tasks return only
histograms. Thresholds, gains and leaf scores follow MLlib's rules, so the trees are identical
unless two splits tie. Models trained on the same rows share the blocks and the jobs.
"""

import json
import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from flightlag.models import histograms
from flightlag.models.histograms import (
    COUNT,
    N_BINS,
    RESIDUAL,
    ROOT,
    WEIGHT,
    Splits,
    summed,
)
from flightlag.schemas import to_ddl
from flightlag.session import literal_table, new_scratch_dir, get_shared_dir

# Leaf IDs must fit in one byte.
SUPPORTED_DEPTHS = range(9)
BLOCK_ROWS = 2**17
# Trees between updates of the cached margins. Re-caching costs more than traversing a tree.
CATCH_UP_TREES = 3
# Trees between checkpoints, which limits the recomputation needed to recover a lost block.
RESTART_TREES = 8 * CATCH_UP_TREES
# Above this many tasks, histograms are first merged on the executors with treeReduce.
MAX_DIRECT_TASKS = 256

# As in MLlib, split thresholds are quantiles of a sample of about this many rows.
_THRESHOLD_SAMPLE_ROWS = 10_000
_EPSILON = np.finfo(float).eps
_GAIN_TOLERANCE = 16 * _EPSILON
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_PACKED_SCHEMA = dict.fromkeys(("bins", "labels", "weights"), "binary")
_TREE_METADATA_SCHEMA = {"treeID": "int", "metadata": "string", "weights": "double"}
_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, "
    "leftChild: int, rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)

# Pickle the histogram module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(histograms)
# Pickle once: a fit runs hundreds of jobs, and executors would sit idle while each is serialized.
_PICKLED_SUMMED = cloudpickle.dumps(summed)


def fit_binned(
    train_df: DataFrame, classifiers: Sequence[GBTClassifier]
) -> list[GBTClassificationModel]:
    """Fit on `build_training_set` output with each classifier's tree count, depth and step size.

    All classifiers must use the same seed, since it determines the split thresholds.
    """
    spark = train_df.sparkSession
    get_shared_dir(spark)
    (seed,) = {classifier.getSeed() for classifier in classifiers}
    weight = col("weight") if "weight" in train_df.columns else lit(1.0)
    weighted_df = train_df.select(
        "features", "delayed", weight.cast("double").alias("weight")
    )
    thresholds = _find_split_thresholds(weighted_df, seed)
    prev_blocks = blocks = _blocks(
        weighted_df, thresholds, "weight" in train_df.columns
    ).persist(_STORAGE_LEVEL)
    tree_weights = [
        [1.0, *[clf.getStepSize()] * (clf.getMaxIter() - 1)] for clf in classifiers
    ]
    pending_trees = defaultdict(list)
    mllib_nodes = [[] for _ in classifiers]
    try:
        for tree_id in range(max(map(len, tree_weights))):
            active_models = [
                model
                for model, weights in enumerate(tree_weights)
                if tree_id < len(weights)
            ]
            should_checkpoint = tree_id % RESTART_TREES == 0
            if tree_id and (should_checkpoint or tree_id % CATCH_UP_TREES == 0):
                trees_to_apply = {
                    model: pending_trees.pop(model) for model in active_models
                }
                prev_blocks, blocks = blocks, _with_trees(
                    blocks, trees_to_apply
                ).persist(_STORAGE_LEVEL)
            if should_checkpoint:
                blocks.checkpoint()
            depths = {
                model: classifiers[model].getMaxDepth() for model in active_models
            }
            for model, (splits, node_stats) in _grow_trees(
                blocks, pending_trees, len(thresholds), depths
            ).items():
                leaves = [node for node in node_stats if node not in splits]
                step_size = tree_weights[model][tree_id]
                scores = {
                    leaf: float(step_size * _score(node_stats[leaf])) for leaf in leaves
                }
                pending_trees[model].append((splits, scores))
                nodes = _to_mllib_nodes(splits, node_stats, thresholds)
                mllib_nodes[model] += [(tree_id, node) for node in nodes]
            if prev_blocks is not blocks:
                prev_blocks.unpersist()
    finally:
        for cached_rdd in (prev_blocks, blocks):
            cached_rdd.unpersist()
    model_args = zip(classifiers, mllib_nodes, tree_weights)
    return [_to_mllib_model(spark, *args, len(thresholds)) for args in model_args]


def _find_split_thresholds(df: DataFrame, seed: int) -> list[np.ndarray]:
    """Compute candidate split thresholds for each feature from the same rows MLlib would sample."""
    spark = df.sparkSession
    n_rows, total_weight = df.agg(count("*"), F.sum("weight")).first()
    fraction = min(1.0, _THRESHOLD_SAMPLE_ROWS / n_rows)
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
        df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
        )
    sample = df.select(vector_to_array("features").alias("slots"), "weight").toArrow()
    features = np.array(sample["slots"].to_pylist()).T
    weights = sample["weight"].to_numpy()
    return [
        _weighted_quantiles(
            values, weights, fraction * total_weight, min(N_BINS, n_rows)
        )
        for values in features
    ]


def _weighted_quantiles(
    values: np.ndarray, weights: np.ndarray, total_weight: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that split `total_weight` evenly, assigning missing weight to value 0."""
    values, weights = values[values != 0], weights[values != 0]
    missing_weight = total_weight - weights.sum()
    if missing_weight > _EPSILON * len(values) * 100:
        values = np.append(values, 0.0)
        weights = np.append(weights, missing_weight)
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum()
    thresholds, target = [], total_weight / n_bins
    for midpoint, before, after in zip(midpoints, cum_weights, cum_weights[1:]):
        if abs(before - target) < abs(after - target):
            thresholds.append(midpoint)
            target += total_weight / n_bins
    return np.array(thresholds[: n_bins - 1])


def _blocks(df: DataFrame, thresholds: Sequence[np.ndarray], weighted: bool) -> RDD:
    """Bin the features and pack all rows into the block format used by `histograms`.

    If partitions outnumber cores, their count is rounded up to a multiple of the core count.
    Otherwise some cores would sit idle during the last wave of tasks in every pass.
    """
    n_slots, block_rows = len(thresholds), BLOCK_ROWS

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, delayed, weights in batches:
            values = features.flatten().to_numpy().reshape(-1, n_slots).T
            if delayed.null_count or weights.null_count or np.isnan(values).any():
                raise ValueError("Labels, weights and inputs must not be null or NaN")
            labels = (2 * delayed.to_numpy() - 1).astype(np.int8)
            arrays = (
                histograms.bin_features(values, thresholds),
                labels,
                weights.to_numpy(),
            )
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], list(_PACKED_SCHEMA)
            )

    def concat_chunks(chunks: list) -> tuple:
        bins = [
            np.frombuffer(c.bins, np.uint16).reshape(-1, len(c.labels)) for c in chunks
        ]
        labels = np.hstack([np.frombuffer(c.labels, np.int8) for c in chunks])
        weights = np.hstack([np.frombuffer(c.weights) for c in chunks])
        return (
            np.hstack(bins),
            labels,
            histograms.encode_weights(weights) if weighted else None,
            {},
        )

    def build_blocks(partition: Iterator) -> Iterator[tuple]:
        chunks, n_rows = [], 0
        for chunk in filter(lambda chunk: chunk.labels, partition):
            chunks.append(chunk)
            n_rows += len(chunk.labels)
            if n_rows >= block_rows:
                yield concat_chunks(chunks)
                chunks, n_rows = [], 0
        if n_rows:
            yield concat_chunks(chunks)

    arrays_df = df.select(vector_to_array("features"), "delayed", "weight")
    packed_df = arrays_df.mapInArrow(pack_batches, to_ddl(_PACKED_SCHEMA))
    n_partitions = packed_df.rdd.getNumPartitions()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if n_partitions > n_cores and n_partitions % n_cores:
        packed_df = packed_df.repartition(math.ceil(n_partitions / n_cores) * n_cores)
    return packed_df.rdd.mapPartitions(build_blocks)


def _with_trees(blocks: RDD, trees: Mapping[int, Sequence[histograms.Tree]]) -> RDD:
    def update_margins(partition: Iterator[tuple]) -> Iterator[tuple]:
        histograms.prepare_worker()
        return (histograms.update_block_margins(block, trees) for block in partition)

    return blocks.mapPartitions(update_margins)


def _grow_trees(
    blocks: RDD,
    pending_trees: Mapping[int, list],
    n_slots: int,
    max_depths: Mapping[int, int],
) -> dict[int, tuple[Splits, dict[int, np.ndarray]]]:
    """Grow one tree per model and return its splits and node statistics, parents first.

    `pending_trees` holds each model's trees that are not yet applied to the margins in `blocks`.
    """
    splits = {model: {} for model in max_depths}
    pickled_fn = _PICKLED_SUMMED
    reduce_on_driver = blocks.getNumPartitions() <= MAX_DIRECT_TASKS

    def aggregate_histograms(
        nodes_by_model: dict[int, list[int]],
    ) -> dict[int, dict[int, np.ndarray]]:
        requests = {
            model: (pending_trees[model], splits[model], nodes)
            for model, nodes in nodes_by_model.items()
        }
        partial_sums = blocks.mapPartitions(
            lambda partition: [pickle.loads(pickled_fn)(partition, requests, n_slots)]
        )
        node_histograms = iter(
            sum(partial_sums.collect())
            if reduce_on_driver
            else partial_sums.treeReduce(add)
        )
        return {
            model: dict(zip(nodes, node_histograms))
            for model, nodes in nodes_by_model.items()
        }

    levels = aggregate_histograms({model: [ROOT] for model in max_depths})
    node_stats = {
        model: {ROOT: level[ROOT][:, 0].sum(axis=1)} for model, level in levels.items()
    }
    for depth in range(1, max(max_depths.values()) + 1):
        nodes_by_model = {}
        for model, level in levels.items():
            if depth <= max_depths[model]:
                smaller_children = _split_level(level, splits[model], node_stats[model])
                if smaller_children and depth < max_depths[model]:
                    nodes_by_model[model] = smaller_children
        if not nodes_by_model:
            break
        parent_levels, levels = levels, aggregate_histograms(nodes_by_model)
        for model, smaller_children in nodes_by_model.items():
            for node in smaller_children:
                sibling_hist = parent_levels[model][node // 2] - levels[model][node]
                levels[model][node ^ 1] = np.where(
                    sibling_hist[COUNT] > 0, sibling_hist, 0.0
                )
    return {model: (splits[model], node_stats[model]) for model in max_depths}


def _split_level(
    level: Mapping[int, np.ndarray], splits: Splits, node_stats: dict
) -> list[int]:
    """Choose each node's best variance-reducing split, if any, taking the first on ties.

    Updates `splits` and `node_stats` in place and returns the smaller child of each new split.
    """
    left = np.stack(list(level.values()), axis=1).cumsum(axis=3)
    right = left[..., -1:] - left
    is_valid = (np.minimum(left, right)[[COUNT, WEIGHT]] > 0).all(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = np.where(is_valid, _variance_reduction(left, right), 0.0)
    smaller_children = []
    for node_idx, (node, node_gains) in enumerate(zip(level, gains)):
        feature_idx, split_bin = divmod(int(node_gains.argmax()), N_BINS)
        if node_gains[feature_idx, split_bin] > _GAIN_TOLERANCE:
            splits[node], children = (feature_idx, split_bin), (2 * node, 2 * node + 1)
            for child, side in zip(children, (left, right)):
                node_stats[child] = side[:, node_idx, feature_idx, split_bin]
            smaller_children.append(
                min(children, key=lambda child: node_stats[child][COUNT])
            )
    return smaller_children


def _score(stats: np.ndarray) -> np.ndarray:
    return stats[RESIDUAL] / stats[WEIGHT]


def _variance_reduction(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the variance reduction. Squared residuals cancel, so squared labels replace them.

    For the first tree this matches MLlib's arithmetic exactly, so its frequent ties break alike.
    """

    def variance(stats: np.ndarray) -> np.ndarray:
        return (stats[WEIGHT] - stats[RESIDUAL] ** 2 / stats[WEIGHT]) / stats[WEIGHT]

    parent = left + right
    left_term, right_term = (
        side[WEIGHT] / parent[WEIGHT] * variance(side) for side in (left, right)
    )
    return variance(parent) - left_term - right_term


def _to_mllib_nodes(
    splits: Splits, node_stats: dict, thresholds: Sequence[np.ndarray]
) -> Iterator[tuple]:
    """Yield a tree's nodes in MLlib's storage format. Impurity is not needed and is set to NaN."""
    ids = {node: idx for idx, node in enumerate(node_stats)}
    for node, stats in node_stats.items():
        split_fields = (-1.0, -1, -1, (-1, [], -1))
        if node in splits:
            (feature_idx, split_bin), left, right = splits[node], 2 * node, 2 * node + 1
            split = (feature_idx, [float(thresholds[feature_idx][split_bin])], -1)
            split_fields = (
                float(_variance_reduction(node_stats[left], node_stats[right])),
                ids[left],
                ids[right],
                split,
            )
        impurity_stats = [float(stats[WEIGHT]), float(stats[RESIDUAL]), np.nan]
        yield ids[node], float(_score(stats)), np.nan, impurity_stats, int(
            stats[COUNT]
        ), *split_fields


def _to_mllib_model(
    spark: SparkSession,
    classifier: GBTClassifier,
    nodes: list,
    weights: list,
    n_slots: int,
) -> GBTClassificationModel:
    """Write the trees in MLlib's format and load them as a standard model to score and save."""
    model_dir = new_scratch_dir(spark, "trees")

    def build_metadata(class_name: str, uid: str, param_map: dict, **sizes) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": uid,
            "sparkVersion": spark.version,
        }
        params = {"paramMap": param_map, "defaultParamMap": {"impurity": "variance"}}
        return json.dumps(header | params | sizes | {"timestamp": 0})

    param_map = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    sizes = {"numFeatures": n_slots, "numTrees": len(weights)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", classifier.uid, param_map, **sizes
    )
    tree_metadata = [
        (
            tree_id,
            build_metadata(
                "regression.DecisionTreeRegressionModel", f"tree_{tree_id}", {}
            ),
            weight,
        )
        for tree_id, weight in enumerate(weights)
    ]
    literal_table(spark, tree_metadata, _TREE_METADATA_SCHEMA).coalesce(
        1
    ).write.parquet(f"{model_dir}/treesMetadata")
    spark.range(1, numPartitions=1).select(lit(model_metadata)).write.text(
        f"{model_dir}/metadata"
    )
    spark.createDataFrame(nodes, _NODE_DATA_SCHEMA).write.parquet(f"{model_dir}/data")
    return GBTClassificationModel.load(model_dir)
