"""Tests for queries that train full-size models, evaluated on holdout flights."""

from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from flightlag.queries import preparation_sql, training
from flightlag.sources.tables import read_table
from tests.comparing import collect_rows, run_sql

pytestmark = pytest.mark.slow

QUERIES = (
    training.tune_classifier,
    training.end_to_end_run,
    training.train_and_evaluate,
    training.holdout_predictions,
    training.pre_departure_model,
    training.corrected_feature_model,
    training.class_weighted_model,
    training.backtest_latest_year,
    training.boosting_curve,
    training.retrain_and_promote,
)
MIN_AUC = 0.85


@pytest.fixture(scope="module")
def result(spark, tables):
    """Return a result lookup. Queries run concurrently, as boosting small data is mostly idle time."""
    with ThreadPoolExecutor(len(QUERIES)) as pool:
        futures = {
            q: pool.submit(lambda q=q: q(spark, tables).toArrow().to_pandas())
            for q in QUERIES
        }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def history(spark, tables) -> pd.DataFrame:
    return read_table(spark, tables, "flight_history").toArrow().to_pandas()


def auc(scored_df: pd.DataFrame) -> float:
    is_late = scored_df.delayed == 1
    n_late = is_late.sum()
    n_on_time = (~is_late).sum()
    return (
        (scored_df.probability.rank()[is_late].sum() - n_late * (n_late + 1) / 2)
        / n_late
        / n_on_time
    )


def held_out(scored_df: pd.DataFrame, history: pd.DataFrame) -> pd.DataFrame:
    assert sorted(scored_df.flight_id) == sorted(history.flight_id)
    assert scored_df.probability.between(0, 1).all()
    assert (scored_df.side == "test").mean() == pytest.approx(0.2, abs=0.03)
    return scored_df[scored_df.side == "test"]


def test_summary_metrics_match_holdout_predictions(result, history):
    summary = result(training.train_and_evaluate).iloc[0]
    test_df = held_out(result(training.holdout_predictions), history)
    confusion_cells = [(1, 1.0), (0, 1.0), (1, 0.0), (0, 0.0)]
    counts = [
        ((test_df.delayed == label) & (test_df.prediction == pred)).sum()
        for label, pred in confusion_cells
    ]
    assert (summary.n_rows, summary.n_late) == (
        len(history),
        (history.ArrDelay > 25).sum(),
    )
    assert (summary.n_train, summary.n_test) == (
        len(history) - len(test_df),
        len(test_df),
    )
    assert [summary.tp, summary.fp, summary.fn, summary.tn] == counts
    assert summary.auc == pytest.approx(auc(test_df)) and summary.auc > MIN_AUC
    assert summary.accuracy > 0.9


def test_reloaded_model_produces_identical_scores(result):
    scored_df = result(training.holdout_predictions)
    assert (scored_df.probability == scored_df.probability_before).all()
    assert (scored_df.prediction == (scored_df.probability > 0.5)).all()


def test_pre_departure_model_has_weak_predictive_power(result, history):
    test_df = held_out(result(training.pre_departure_model), history)
    assert 0.5 < auc(test_df) < 0.8
    assert test_df.probability.mean() == pytest.approx(test_df.delayed.mean(), abs=0.03)


def test_corrected_model_learns_corrected_label(result, history):
    scored_df = result(training.corrected_feature_model)
    assert scored_df.delayed.sum() == ((history.ArrDelay + 720) % 1440 - 720 > 25).sum()
    assert sorted(scored_df.clock_hour) == sorted(history.CRSDepTime // 60)
    assert auc(held_out(scored_df, history)) > MIN_AUC


def test_class_weights_improve_recall(result, history):
    weighted_df = held_out(result(training.class_weighted_model), history)
    unweighted_df = held_out(result(training.holdout_predictions), history)
    recalls = [
        df.query("delayed == 1").prediction.mean()
        for df in (weighted_df, unweighted_df)
    ]
    assert recalls[0] > recalls[1]
    assert auc(weighted_df) > MIN_AUC


def test_backtest_auc_matches_candidate_auc_on_latest_year(result, history):
    scored_df = result(training.backtest_latest_year)
    decision = result(training.retrain_and_promote).iloc[0]
    assert (
        len(scored_df) == decision.n_test == (history.Year == history.Year.max()).sum()
    )
    assert (
        decision.candidate_auc == pytest.approx(auc(scored_df))
        and auc(scored_df) > MIN_AUC
    )
    assert decision.promoted == (decision.candidate_auc > decision.saved_auc)


def test_boosting_curve_flags_lowest_holdout_loss(result):
    curve_df = result(training.boosting_curve).set_index("n_trees").sort_index()
    assert list(curve_df.index) == list(range(1, 101))
    assert curve_df.train_loss[100] < curve_df.train_loss[1]
    assert list(curve_df.index[curve_df.is_best]) == [curve_df.holdout_loss.idxmin()]
    assert curve_df.holdout_loss.min() < 0.26


def test_tuning_evaluates_only_best_model_on_test_set(result):
    trials_df = result(training.tune_classifier)
    (best_trial,) = trials_df[trials_df.is_best].itertuples()
    assert best_trial.validation_auc == trials_df.validation_auc.max()
    assert best_trial.test_auc > MIN_AUC and trials_df.test_auc.count() == 1


def test_end_to_end_run_has_no_data_loss(result, tables):
    summary = result(training.end_to_end_run).iloc[0]
    counts = (summary.raw_rows, summary.distinct_rows, summary.clean_rows)
    assert [counts] == collect_rows(run_sql(preparation_sql.ROW_COUNTS, tables))
    assert (summary.n_published, summary.n_scored, summary.n_mismatched) == (
        1000,
        1000,
        0,
    )
    assert summary.auc > MIN_AUC and summary.n_predicted_late > 0


def test_models_meet_metric_thresholds_on_large_dataset(spark, large_tables):
    min_aucs = {
        training.holdout_predictions: 0.9,
        training.corrected_feature_model: 0.91,
        training.class_weighted_model: 0.89,
        training.pre_departure_model: 0.57,
    }

    def get_holdout_scores(query):
        return query(spark, large_tables).where("side = 'test'").toArrow().to_pandas()

    with ThreadPoolExecutor(len(min_aucs)) as pool:
        scores = dict(zip(min_aucs, pool.map(get_holdout_scores, min_aucs)))
    assert not {
        query for query, min_auc in min_aucs.items() if auc(scores[query]) < min_auc
    }
    assert (
        scores[training.class_weighted_model].query("delayed == 1").prediction.mean()
        >= 0.73
    )
