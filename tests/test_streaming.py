"""Tests for streaming jobs across micro-batches, restarts and failures."""

from datetime import date
from pathlib import Path

import pytest

from flightlag.models.boosted import Boosting
from flightlag.models.registry import ModelRegistry
from flightlag.operators.cleaning import prepare
from flightlag.sources.topics import FolderTopic
from flightlag.streaming import monitors, retraining, serving
from flightlag.streaming.jobs import StreamJob
from tests.builders import (
    timestamp_at,
    flights,
    make_learnable_flights,
    make_message,
    make_messages_df,
    reports,
)
from tests.comparing import assert_rows, collect_rows

# Synthetic test data.
MALFORMED_PAYLOAD = "{cut"
MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def job(tmp_path) -> StreamJob:
    return StreamJob(str(tmp_path / "job"))


def delete_last_commit(job: StreamJob) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(job.path("checkpoint")) / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, topic, job):
    """Return a helper that runs a job once per message batch, then replays the last batch."""

    def run(start_query, *batches):
        for batch in batches:
            make_messages_df(spark, *batch).write.mode("append").parquet(topic.path)
            start_query(topic.stream(spark)).awaitTermination()
        delete_last_commit(job)
        start_query(topic.stream(spark)).awaitTermination()

    return run


def test_serving_matches_batch_scoring_across_restarts(
    spark, feed, topic, job, saved_model
):
    first_batch = [
        make_message(1, DepDelay=95),
        make_message(2, payload=MALFORMED_PAYLOAD),
    ]
    feed(
        lambda stream: serving.serve(stream, saved_model, job),
        first_batch,
        [make_message(3, Origin=None)],
    )
    serving.serve(topic.stream(spark), saved_model, job).awaitTermination()

    served_df = job.read(spark)
    assert_rows(
        served_df.drop("run_no"),
        collect_rows(serving.score_messages(topic.read(spark), saved_model)),
    )
    expected = [
        (1, 1, "XAA → XBB | Z1 | Previsão: ATRASADO ✈ "),
        (2, 1, None),
        (3, 2, " → XBB | Z1 | Previsão: A TEMPO ✅"),
    ]
    assert_rows(served_df.select("message_id", "run_no", "line"), expected)


def test_retries_are_deduplicated_regardless_of_lateness(spark, feed, job, saved_model):
    retry_batch = [make_message(n) for n in range(300)]
    late_batch = [
        make_message(400, 90 * MINUTES_PER_DAY),
        make_message(401, DepDelay="5"),
        make_message(402, payload=MALFORMED_PAYLOAD),
    ]
    feed(
        lambda stream: serving.score_once(stream, saved_model, job),
        retry_batch,
        late_batch,
    )
    assert_rows(job.read(spark).select("flight_id"), [(1,), (1,)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_older_message_does_not_overwrite_newer_prediction(
    spark, feed, job, saved_model
):
    first_batch = [
        make_message(1, 10, DepDelay=1),
        make_message(2, 10, DepDelay=2),
        make_message(3, flight_id=None),
    ]
    second_batch = [
        make_message(4, 5, DepDelay=4),
        make_message(5, 99, Month="x"),
        make_message(6, flight_id=2**40),
    ]
    feed(
        lambda stream: serving.keep_latest_verdicts(stream, saved_model, job),
        first_batch,
        second_batch,
    )
    latest_df = job.read_live(spark).select(
        "flight_id", "message_id", "DepDelay", "n_messages"
    )
    assert_rows(latest_df, [(1, 2, 2, 3), (2**40, 6, 5, 1)])


def test_weekday_counts_survive_restarts(spark, feed, job):
    first_batch = [
        make_message(1, ArrDelay=15.5),
        make_message(2, DayOfWeek=None, ArrDelay=15),
    ]
    second_batch = [make_message(3, ArrDelay=0), make_message(4, ArrDelay="n/a")]
    feed(lambda stream: monitors.track_weekdays(stream, job), first_batch, second_batch)
    assert_rows(
        job.read_live(spark), [(6, "Saturday", 2, 1, 0.5), (0, None, 1, 0, 0.0)]
    )


def test_late_message_updates_its_event_time_window(spark, feed, job, saved_model):
    first_batch = [
        make_message(1, 0),
        make_message(2, 60),
        make_message(3, 90 * MINUTES_PER_DAY),
    ]
    second_batch = [make_message(4, 59.9, DepDelay=95)]
    feed(
        lambda stream: monitors.track_hourly_predictions(stream, saved_model, job),
        first_batch,
        second_batch,
    )
    hourly_df = job.read_live(spark).select(
        "window_start", "n_scored", "n_predicted_late"
    )
    assert_rows(
        hourly_df,
        [
            (timestamp_at(0), 2, 1),
            (timestamp_at(60), 1, 0),
            (timestamp_at(90 * MINUTES_PER_DAY), 1, 0),
        ],
    )


def test_accuracy_is_aggregated_per_utc_day(spark, feed, job, saved_model):
    first_batch = [
        make_message(1, MINUTES_PER_DAY - 1, DepDelay=95, ArrDelay=25.5),
        make_message(2, MINUTES_PER_DAY, payload=MALFORMED_PAYLOAD),
    ]
    second_batch = [make_message(3, 0, ArrDelay=26), make_message(4, 0, ArrDelay=None)]
    feed(
        lambda stream: monitors.track_accuracy(stream, saved_model, job),
        first_batch,
        second_batch,
    )
    expected = [
        (date(2025, 3, 1), 3, 0, 1, 1, 0, 1, 0, 0.5),
        (date(2025, 3, 2), 1, 1, 0, 0, 0, 0, 0, None),
    ]
    assert_rows(job.read_live(spark), expected)


def test_late_message_merges_two_delay_episodes(spark, feed, job):
    first_batch = [
        make_message(n, minutes, DepDelay=30 + n)
        for n, minutes in enumerate((30, 150, 210.001))
    ]
    second_batch = [make_message(5, 90, DepDelay=26), make_message(6, 200, DepDelay=25)]
    feed(
        lambda stream: monitors.track_delayed_departures(stream, job),
        first_batch,
        second_batch,
    )
    expected = [
        ("XAA", timestamp_at(30), timestamp_at(150), 3, 31),
        ("XAA", timestamp_at(210.001), timestamp_at(210.001), 1, 32),
    ]
    assert_rows(monitors.delay_episodes(job.read_live(spark)), expected)


def test_retrained_model_is_served_without_restart(
    spark, tmp_path, topic, job, feed, saved_model
):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    registry.put_into_service("saved", saved_model)
    history_df = flights(spark, *make_learnable_flights(200))
    serving_job = StreamJob(str(tmp_path / "served"), interval="100 milliseconds")
    serving_query = serving.serve_from_registry(
        topic.stream(spark), registry, serving_job
    )

    def retrain(stream):
        serving_query.processAllAvailable()
        return retraining.retrain_on_messages(
            stream, history_df, registry, job, Boosting(2, 2)
        )

    try:
        feed(
            retrain,
            [make_message(1, Origin="NEW"), make_message(2, payload=MALFORMED_PAYLOAD)],
        )
        make_messages_df(spark, make_message(3, Origin="NEW")).write.mode(
            "append"
        ).parquet(topic.path)
        serving_query.processAllAvailable()
    finally:
        serving_query.stop()

    versions_df = serving_job.read(spark).select("message_id", "model_version")
    assert_rows(versions_df, [(1, "saved"), (2, "saved"), (3, "retrained-1")])
    assert len(registry.decisions()) == 2
    assert "NEW" in registry.in_service()[1].features.pipeline.stages[0].labelsArray[1]
    quality_df = retraining.quality_by_version(serving_job.read(spark)).select(
        "model_version", "n_judged"
    )
    assert_rows(quality_df, [("saved", 1), ("retrained-1", 1)])
