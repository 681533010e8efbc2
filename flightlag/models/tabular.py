"""A portable model format: two Parquet tables that any tool can write and inspect.

``saved_features`` has one row per feature: ``feature``, ``slot``, ``divisor`` and, for categorical
features, the ``labels`` in index order. ``saved_trees`` has one row per tree: ``tree_id``,
``weight`` and ``nodes``. A node with ``slot`` -1 is a leaf with a ``score``; any other branches to
``left_pos`` if the scaled feature at ``slot`` is at most ``threshold``, otherwise to ``right_pos``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    arrow_udf,
    coalesce,
    col,
    lit,
    nullif,
    posexplode,
    try_divide,
)

from flightlag.functions.values import string_array_literal
from flightlag.models import leaf_masks
from flightlag.models.boosted import with_prediction
from flightlag.models.features import check_overwrite
from flightlag.models.inputs import FeatureSpec
from flightlag.operators.lookups import with_category_indexes
from flightlag.schemas import CODE_COLUMNS, to_ddl
from flightlag.sources.tables import read_table, table_path

FEATURES_TABLE = "saved_features"
TREES_TABLE = "saved_trees"

# The model is shipped to every task, so its size is validated on load.
MAX_FEATURES = 64
MAX_TREES = 1000
# Features with more labels than this are indexed with a join instead of an array search.
SEARCHED_LABELS = 2000

# Partial aggregates per partition and ensemble size: total loss, row count, rows predicted late
# and rows predicted correctly.
_TREE_SUMS_SCHEMA = {
    "n_trees": "int",
    "loss": "double",
    **dict.fromkeys(("n", "late", "right"), "bigint"),
}

# Pickle the lookup module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(leaf_masks)


def _load_rows(
    spark: SparkSession, folder: str, name: str, max_rows: int, sort_col: str
) -> pa.Table:
    table = read_table(spark, folder, name).limit(max_rows + 1).toArrow()
    if not 0 < len(table) <= max_rows:
        raise ValueError(
            f"{table_path(folder, name)} must have from 1 to {max_rows} rows"
        )
    return table.sort_by(sort_col)


@dataclass(frozen=True)
class TabularFeatures:
    """The feature transform stored in ``saved_features``, applied with built-in expressions."""

    table: pa.Table

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, max_features: int = MAX_FEATURES
    ) -> "TabularFeatures":
        """Load the transform from a folder of Parquet tables."""
        return cls(_load_rows(spark, folder, FEATURES_TABLE, max_features, "slot"))

    @cached_property
    def inputs(self) -> FeatureSpec:
        """The feature spec defined by the table."""
        names = self.table["feature"].to_pylist()
        categorical = tuple(name for name in names if name in CODE_COLUMNS)
        return FeatureSpec(
            numbers=tuple(name for name in names if name not in categorical),
            codes=categorical,
        )

    @cached_property
    def labels(self) -> dict[str, list[str]]:
        """The known labels of each categorical feature, in index order."""
        rows = self.table.to_pylist()
        return {
            row["feature"]: row["labels"]
            for row in rows
            if row["feature"] in CODE_COLUMNS
        }

    def index(self, name: str) -> Column:
        """Return a feature's category index. Null and unseen values map to the label count."""
        labels = self.labels[name]
        position = nullif(
            array_position(string_array_literal(labels), col(name)), lit(0)
        )
        return coalesce(position - 1, lit(len(labels))).cast("double")

    def apply(self, flights: DataFrame) -> DataFrame:
        """Add the derived features, category indexes and scaled features."""
        spec = self.inputs
        high_cardinality = [
            name for name in spec.codes if len(self.labels[name]) > SEARCHED_LABELS
        ]
        indexes = {
            f"{name}_idx": self.index(name)
            for name in spec.codes
            if name not in high_cardinality
        }
        if high_cardinality:
            labels_df = flights.sparkSession.createDataFrame(
                self.table.select(["feature", "labels"])
            )
            exploded_df = labels_df.select(
                "feature", posexplode(array_append("labels", lit(None).cast("string")))
            )
            lookup_df = exploded_df.selectExpr(
                "feature", "col AS code", "double(pos) AS idx"
            )
            flights = with_category_indexes(flights, lookup_df, high_cardinality)
        divisors = dict(
            zip(self.table["feature"].to_pylist(), self.table["divisor"].to_pylist())
        )
        scaled = {
            f"{name}_scaled": (
                col(source) / divisors[name] if divisors[name] else lit(0.0)
            )
            for name, source in zip(spec.names, spec.slot_columns)
        }
        return spec.derive(flights).withColumns(indexes).withColumns(scaled)


@dataclass(frozen=True)
class TabularModel:
    """A feature transform and tree ensemble stored as tables."""

    features: TabularFeatures
    trees: pa.Table

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, max_trees: int = MAX_TREES
    ) -> "TabularModel":
        """Load the model from a folder of Parquet tables."""
        trees = _load_rows(spark, folder, TREES_TABLE, max_trees, "tree_id")
        return cls(TabularFeatures.load(spark, folder), trees)

    def save(self, spark: SparkSession, folder: str, overwrite: bool = False) -> None:
        """Save both tables to `folder`. Replacing existing tables requires `overwrite`."""
        tables = {FEATURES_TABLE: self.features.table, TREES_TABLE: self.trees}
        check_overwrite(spark, [table_path(folder, name) for name in tables], overwrite)
        for name, table in tables.items():
            df = spark.createDataFrame(table).coalesce(1)
            df.write.mode("overwrite").parquet(table_path(folder, name))

    def score(self, flights: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction`` to a batch or streaming DataFrame."""
        masks = self._masks

        @arrow_udf("double")
        def predict_margin(*columns: pa.Array) -> pa.Array:
            return pa.array(
                masks.margins(
                    [column.to_numpy(zero_copy_only=False) for column in columns]
                )
            )

        features_df = self.features.apply(flights)
        return with_prediction(
            features_df.select(
                *flights.columns, predict_margin(*self._slots).alias("margin")
            )
        )

    def explain(self, flights: DataFrame) -> DataFrame:
        """Add ``margin``, ``base_margin`` and a ``<feature>_effect`` contribution per feature.

        Each score change along a decision path is attributed to the split feature. The base margin
        is the weighted sum of the root scores. The base margin and effects sum to the margin.
        """
        masks = self._masks
        names = self.features.table["feature"].to_pylist()
        output_fields = ["margin", *(f"{name}_effect" for name in names)]

        @arrow_udf(to_ddl(dict.fromkeys(output_fields, "double")))
        def compute_contributions(*columns: pa.Array) -> pa.Array:
            values = [column.to_numpy(zero_copy_only=False) for column in columns]
            return pa.StructArray.from_arrays(
                [masks.margins(values), *masks.effects(values)], output_fields
            )

        explained_df = self.features.apply(flights).withColumn(
            "shares", compute_contributions(*self._slots)
        )
        margin, *effects = (col("shares")[name].alias(name) for name in output_fields)
        base_margin = lit(masks.base_margin).alias("base_margin")
        return explained_df.select(*flights.columns, margin, base_margin, *effects)

    def loss_by_tree(self, examples: DataFrame) -> DataFrame:
        """Compute ``log_loss``, ``n_predicted_late`` and ``accuracy`` after each boosting iteration.

        Each partition is pre-aggregated to one row per tree.
        """
        masks = self._masks

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loss = np.zeros(masks.n_trees)
            counts = np.zeros((3, masks.n_trees), dtype=np.int64)
            for batch in batches:
                *features, labels = (
                    column.to_numpy(zero_copy_only=False) for column in batch
                )
                for rows, scores in masks.tree_scores(features):
                    margins = scores.cumsum(axis=1)
                    is_delayed = labels[rows, None] == 1
                    loss += np.logaddexp(0, np.where(is_delayed, -2, 2) * margins).sum(
                        axis=0
                    )
                    counts[0] += len(margins)
                    counts[1] += (margins > 0).sum(axis=0)
                    counts[2] += ((margins > 0) == is_delayed).sum(axis=0)
            n_trees = np.arange(1, masks.n_trees + 1, dtype=np.int32)
            yield pa.record_batch(
                [n_trees, loss, *counts], names=list(_TREE_SUMS_SCHEMA)
            )

        features_df = self.features.apply(examples).select(*self._slots, "delayed")
        partial_sums_df = features_df.mapInArrow(
            aggregate_partition, to_ddl(_TREE_SUMS_SCHEMA)
        )
        return partial_sums_df.groupBy("n_trees").agg(
            try_divide(F.sum("loss"), F.sum("n")).alias("log_loss"),
            F.sum("late").alias("n_predicted_late"),
            try_divide(F.sum("right"), F.sum("n")).alias("accuracy"),
        )

    @property
    def _slots(self) -> list[str]:
        return [f"{name}_scaled" for name in self.features.table["feature"].to_pylist()]

    @cached_property
    def _masks(self) -> leaf_masks.LeafMasks:
        return leaf_masks.LeafMasks(self.trees.to_pylist(), len(self._slots))
