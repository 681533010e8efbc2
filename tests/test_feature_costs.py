"""Test that feature scaling avoids MLlib vectors where possible and produces identical values."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from flightlag.models import training
from flightlag.models.boosted import Boosting
from flightlag.models.features import FittedFeatures, fit_features
from flightlag.models.inputs import CORRECTED_FEATURES
from flightlag.models.registry import load_model
from flightlag.session import materialize
from tests.builders import flights, make_learnable_flights


@pytest.fixture(scope="module")
def examples(spark):
    """Materialize the examples, since Spark evaluates every column of literal rows during planning."""
    return materialize(
        training.split_examples(
            flights(spark, *make_learnable_flights(200)), CORRECTED_FEATURES
        )
    )


@pytest.fixture(scope="module")
def model(spark, examples, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    training.train(examples, CORRECTED_FEATURES, Boosting(1, 2)).save(spark, model_dir)
    return load_model(spark, model_dir)


def fit_mllib_pipeline(examples, **scaler_params):
    indexer_params = {
        "inputCols": list(CORRECTED_FEATURES.codes),
        "outputCols": CORRECTED_FEATURES.index_columns,
    }
    stages = [
        StringIndexer(**indexer_params, handleInvalid="keep"),
        VectorAssembler(
            inputCols=CORRECTED_FEATURES.slot_columns, outputCol="unscaled"
        ),
        StandardScaler(inputCol="unscaled", outputCol="features", **scaler_params),
    ]
    return Pipeline(stages=stages).fit(CORRECTED_FEATURES.derive(examples))


def test_reloaded_model_scores_without_vector_assembler(model, examples, capsys):
    model.score(examples).explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "VectorAssembler" not in plan


def test_scaler_std_matches_mllib_exactly(model, examples):
    assert (
        model.features.pipeline.stages[-1].std
        == fit_mllib_pipeline(examples).stages[-1].std
    )


@pytest.mark.parametrize("scaling", [{}, {"withMean": True}, {"withStd": False}])
def test_scaled_features_match_vector_for_each_scaler_config(examples, scaling):
    features = FittedFeatures(
        CORRECTED_FEATURES, fit_mllib_pipeline(examples, **scaling)
    )
    feature_exprs = (
        vector_to_array("features"),
        features.as_array(),
        F.array(CORRECTED_FEATURES.scaled_columns),
    )
    rows = features.apply(examples).select(*feature_exprs).collect()
    assert len(rows) == 200 and all(
        vector == array == columns for vector, array, columns in rows
    )


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_missing_feature_value_raises_error_with_column_name(model, examples, missing):
    distance = when(col("flight_id") == 7, missing).otherwise(col("Distance"))
    invalid_df = examples.withColumn("Distance", distance)
    with pytest.raises(Exception, match="Distance must not be null or NaN"):
        model.score(invalid_df).collect()
    with pytest.raises(Exception, match="Distance must not be null or NaN"):
        fit_features(invalid_df, CORRECTED_FEATURES)
