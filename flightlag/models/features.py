"""The feature transform fitted during training: category indexing, vector assembly and scaling."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    count,
    desc,
    greatest,
    isnull,
    lit,
    nanvl,
    octet_length,
    raise_error,
)

from flightlag.models.inputs import STANDARD_FEATURES, FeatureSpec
from flightlag.operators.lookups import with_category_indexes
from flightlag.operators.ordering import running_totals
from flightlag.schemas import CODE_COLUMNS
from flightlag.session import literal_table, materialize
from flightlag.sources import storage

# Up to these limits, category labels are embedded in the pipeline, which is sent to every task.
LISTED_CODES, LISTED_CODE_BYTES = 100_000, 2**24
_INPUTS_FILE = "inputs.json"
_INDEX_TABLE = "index"


@dataclass(frozen=True)
class FittedFeatures:
    """A fitted MLlib pipeline and its feature spec.

    If the categories are too large to embed in the pipeline, `index` holds their `category_index`.
    """

    inputs: FeatureSpec
    pipeline: PipelineModel
    index: DataFrame | None = None

    def apply(self, flights: DataFrame) -> DataFrame:
        """Add the derived features, category indexes, scaled features and ``features`` vector.

        The vector is by far the most expensive column, and Spark prunes it if it is unused.
        """
        if self.index is not None:
            flights = with_category_indexes(flights, self.index, self.inputs.codes)
        prepared_df = self.pipeline.transform(self.inputs.derive(flights))
        if self._factors is None:
            scaled = vector_to_array("features")
        else:
            scaled = [
                col * factor
                for col, factor in zip(_unscaled_features(self.inputs), self._factors)
            ]
        return prepared_df.withColumns(
            {name: scaled[idx] for idx, name in enumerate(self.inputs.scaled_columns)}
        )

    def as_array(self, vector_col: str = "features") -> Column:
        """Return a vector column from `apply` as an array, skipping vector assembly if possible."""
        if vector_col != "features" or self._factors is None:
            return vector_to_array(vector_col)
        return array(*self.inputs.scaled_columns)

    def count_unseen_codes(self, flights: DataFrame) -> DataFrame:
        """Add ``n_unseen_codes``, the number of null or unseen categorical values in each row."""
        indexers = [
            s for s in self.pipeline.stages if isinstance(s, StringIndexerModel)
        ]
        n_labels = [
            len(labels) for indexer in indexers for labels in indexer.labelsArray
        ]
        if self.index is not None:
            unseen_indexes = dict(
                self.index.filter(isnull("code")).select("feature", "idx").collect()
            )
            n_labels = [unseen_indexes[feature] for feature in self.inputs.codes]
        unseen_flags = [
            F.col(name) == n for name, n in zip(self.inputs.index_columns, n_labels)
        ]
        n_unseen = sum(flag.cast("int") for flag in unseen_flags)
        return self.apply(flights).select(
            *flights.columns, n_unseen.alias("n_unseen_codes")
        )

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        """Save the transform to a directory. Replacing an existing one requires `overwrite`."""
        check_overwrite(spark, [path], overwrite)
        # Materialize first: the index may have been loaded from the directory being overwritten.
        index_df = None if self.index is None else materialize(self.index)
        self.pipeline.write().overwrite().save(path)
        if index_df is not None:
            index_df.write.parquet(f"{path}/{_INDEX_TABLE}")
        storage.create_json(spark, f"{path}/{_INPUTS_FILE}", asdict(self.inputs))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedFeatures":
        """Load a saved transform, defaulting to `STANDARD_FEATURES` for a plain MLlib pipeline."""
        spec = STANDARD_FEATURES
        spec_path = f"{path}/{_INPUTS_FILE}"
        if storage.exists(spark, spec_path):
            saved = storage.read_json(spark, spec_path)
            spec = FeatureSpec(
                **saved | {key: tuple(saved[key]) for key in ("numbers", "codes")}
            )
        index_path = f"{path}/{_INDEX_TABLE}"
        index_df = (
            spark.read.parquet(index_path)
            if storage.exists(spark, index_path)
            else None
        )
        return cls(spec, PipelineModel.load(path), index_df)

    @cached_property
    def _factors(self) -> list[float] | None:
        """Per-feature scale factors, or None if the pipeline's final stages are nonstandard."""
        last_stages = self.pipeline.stages[-2:]
        if [type(stage) for stage in last_stages] != [
            VectorAssembler,
            StandardScalerModel,
        ]:
            return None
        assembler, scaler = last_stages
        is_scale_only = (
            assembler.getInputCols() == self.inputs.slot_columns
            and assembler.getHandleInvalid() == "error"
            and scaler.getInputCol() == assembler.getOutputCol()
            and scaler.getOutputCol() == "features"
            and scaler.getWithStd()
            and not scaler.getWithMean()
        )
        return (
            [1 / float(std) if std else 0.0 for std in scaler.std]
            if is_scale_only
            else None
        )


def _unscaled_features(spec: FeatureSpec) -> list[Column]:
    """Return feature columns matching `VectorAssembler`: null and NaN raise, -0.0 becomes 0.0."""
    return [
        coalesce(
            nanvl(F.col(name).cast("double") + 0.0, lit(None)),
            raise_error(f"The input {name} must not be null or NaN"),
        )
        for name in spec.slot_columns
    ]


def check_overwrite(spark: SparkSession, paths: Sequence[str], overwrite: bool) -> None:
    """Raise `FileExistsError` if any of `paths` exists and `overwrite` is false."""
    for path in paths:
        if not overwrite and storage.exists(spark, path):
            raise FileExistsError(
                f"{path} exists; ask for it to be overwritten to replace it"
            )


def fit_features(
    flights: DataFrame, spec: FeatureSpec = STANDARD_FEATURES
) -> FittedFeatures:
    """Fit the feature transform on `flights`.

    Categories are indexed by descending frequency, with one extra index for null or unseen values.
    Every feature is then divided by its sample standard deviation, without centering. That includes
    the indexes: scaling makes the trees treat them as continuous, so hundreds of airports need no
    more bins than any other feature.
    """
    max_cardinality = greatest(lit(0), lit(0), *map(approx_count_distinct, spec.codes))
    max_code_bytes = greatest(
        lit(0), lit(0), *(F.max(octet_length(c)) for c in spec.codes)
    )
    n_rows, max_cardinality, max_code_bytes = flights.agg(
        count("*"), max_cardinality, max_code_bytes
    ).first()
    if n_rows == 0:
        raise ValueError("There are no flights to fit on")
    stages = [
        VectorAssembler(inputCols=spec.slot_columns, outputCol="unscaled_features")
    ]
    index_df = None
    if (
        max_cardinality > LISTED_CODES
        or max_cardinality * max_code_bytes > LISTED_CODE_BYTES
    ):
        index_df = materialize(category_index(flights, spec.codes))
        flights = with_category_indexes(flights, index_df, spec.codes)
    else:
        indexer_params = {
            "inputCols": list(spec.codes),
            "outputCols": spec.index_columns,
        }
        stages.insert(
            0,
            StringIndexer(**indexer_params, handleInvalid="keep").fit(
                spec.derive(flights)
            ),
        )
    prepared_df = PipelineModel(stages).transform(spec.derive(flights))
    # Dense vectors have the same statistics as the assembler's output and are cheaper to build.
    dense_vector = array_to_vector(array(_unscaled_features(spec)))
    vectors_df = prepared_df.select(dense_vector.alias("unscaled_features"))
    scaler = StandardScaler(inputCol="unscaled_features", outputCol="features").fit(
        vectors_df
    )
    return FittedFeatures(spec, PipelineModel([*stages, scaler]), index_df)


def category_index(
    flights: DataFrame, categorical_cols: Sequence[str] = CODE_COLUMNS
) -> DataFrame:
    """Return the index `fit_features` assigns to each (``feature``, ``code``), with its row count.

    The last index of each feature has a null code, which represents null and unseen values.
    """
    null_codes_df = literal_table(
        flights.sparkSession,
        [(feature, None, 0) for feature in categorical_cols],
        {"feature": "string", "code": "string", "n_rows": "bigint"},
    )
    counts_df = (
        flights.unpivot([], list(categorical_cols), "feature", "code")
        .withColumn("n_rows", lit(1))
        .unionByName(null_codes_df)
        .groupBy("feature", "code")
        .agg(F.sum("n_rows").alias("n_rows"), lit(1).alias("codes"))
    )
    order_by = [isnull("code"), desc("n_rows"), "code"]
    ranked_df = running_totals(counts_df, ["feature"], order_by, ["codes"])
    index_col = F.col("codes_before").cast("double").alias("idx")
    return ranked_df.select("feature", "code", index_col, "n_rows")
