"""End-to-end tests that run the jobs through the CLI."""

import logging

import pytest

from flightlag.cli import main
from flightlag.operators.cleaning import prepare
from flightlag.plans import upkeep
from flightlag.plans.prepare import prepare_reports
from flightlag.schemas import CLEAN_SCHEMA
from flightlag.sources.clean_table import CleanTable
from flightlag.sources.csv_files import write_csv
from flightlag.sources.tables import read_clean, read_table
from tests.builders import (
    CSV_HEADER,
    csv_line,
    make_flight,
    flights,
    make_report,
    reports,
)
from tests.comparing import assert_rows, collect_rows

SMALL_MODEL_ARGS = ("--trees", "2", "--depth", "2")


def run_cli(*args) -> None:
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def raw(small_tables) -> str:
    return f"{small_tables}/flight_reports.parquet"


@pytest.fixture(scope="module")
def work(spark, raw, tmp_path_factory):
    """Return a working directory containing prepared reports and a trained model."""
    work_dir = tmp_path_factory.mktemp("work")
    run_cli("prepare", raw, work_dir / "clean", work_dir / "sample")
    run_cli("train", work_dir / "clean", work_dir / "model", *SMALL_MODEL_ARGS)
    return work_dir


def test_prepare_reads_csv_and_overwrites_outputs(
    spark, small_tables, tmp_path, caplog
):
    raw_df = read_table(spark, small_tables, "flight_reports")
    write_csv(raw_df, f"{tmp_path}/raw")
    reports(spark, make_report()).write.parquet(f"{tmp_path}/other")
    output_paths = (tmp_path / "clean", tmp_path / "sample")
    with caplog.at_level(logging.INFO, "flightlag"):
        for source in ("other", "raw"):
            run_cli("prepare", tmp_path / source, *output_paths, "--single-file")

    expected = collect_rows(prepare(raw_df))
    assert_rows(read_clean(spark, f"{tmp_path}/clean"), expected)
    assert len(list(tmp_path.glob("clean/*.csv"))) == 1
    assert read_clean(spark, f"{tmp_path}/sample").count() == min(1000, len(expected))
    assert "CRSDepTime int, DepTime double" in caplog.text
    assert f"Rows as read: {raw_df.count()}, without copies: " in caplog.text
    assert f"clean: {len(expected)}" in caplog.text


@pytest.mark.parametrize(
    "clean, sample",
    [
        ("in", "b"),
        (".", "../b"),
        ("a", "a/b"),
        ("a/b", "a"),
        ("a/", "a"),
        ("in/part=2024", "b"),
    ],
)
def test_prepare_rejects_overlapping_paths(spark, tmp_path, clean, sample):
    reports(spark, make_report()).write.parquet(f"{tmp_path}/in")
    with pytest.raises(ValueError, match="would remove"):
        run_cli(
            "prepare", tmp_path / "in", f"{tmp_path}/{clean}", f"{tmp_path}/{sample}"
        )
    assert spark.read.parquet(f"{tmp_path}/in").count() == 1


def test_prepare_returns_zero_counts_for_empty_input(spark, tmp_path):
    reports(spark).write.parquet(f"{tmp_path}/raw")
    prepared = prepare_reports(
        spark, f"{tmp_path}/raw", f"{tmp_path}/clean", f"{tmp_path}/sample"
    )
    assert (prepared.raw_rows, prepared.clean_rows, prepared.flights.count()) == (
        0,
        0,
        0,
    )


def test_prepare_quarantines_malformed_lines(spark, tmp_path):
    # The truncated line is synthetic test data.
    lines = [CSV_HEADER, csv_line(make_report(CRSDepTime=2350, DepTime=20.0)), "1,2025"]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    output_args = (
        tmp_path / "clean",
        tmp_path / "sample",
        "--quarantine",
        tmp_path / "aside",
    )
    run_cli("prepare", tmp_path / "in.csv", *output_args, "--wrap-midnight")
    assert_rows(read_clean(spark, f"{tmp_path}/clean").select("DepDelay"), [(30.0,)])
    quarantined_df = spark.read.parquet(f"{tmp_path}/aside")
    assert_rows(quarantined_df, [("in.csv", "1,2025", "field_count", None)])


def test_explore_reads_csv_and_overwrites_reports(spark, work, tmp_path, capsys):
    for _ in range(2):
        run_cli("explore", work / "clean", tmp_path)
    assert spark.read.parquet(f"{tmp_path}/correlation").count() == 400
    assert "Monday" in capsys.readouterr().out


def test_train_requires_overwrite_flag_to_replace_model(work, tmp_path, capsys):
    options = ("--inputs", "pre-departure", "--balance-classes", *SMALL_MODEL_ARGS)
    run_cli("train", work / "clean", tmp_path, *options)
    with pytest.raises(FileExistsError):
        run_cli("train", work / "clean", tmp_path, *options)
    run_cli("train", work / "clean", tmp_path, *options, "--overwrite")
    assert "weighted_recall" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["train", "tune"])
def test_model_output_cannot_overwrite_training_data(spark, tmp_path, command):
    with pytest.raises(ValueError, match="would remove"):
        run_cli(command, tmp_path / "features", tmp_path, "--overwrite")


def test_streaming_predictions_match_batch_scores(spark, work, tmp_path, capsys):
    run_cli("score", work / "sample", work / "model", tmp_path / "scores")
    run_cli("publish", work / "sample", tmp_path / "topic")
    run_cli(
        "serve",
        tmp_path / "topic",
        work / "model",
        tmp_path / "served",
        "--max-files",
        1,
    )
    run_cli("watch", tmp_path / "topic", work / "model", tmp_path / "watched")
    serve_df, watch_df, batch_df = (
        spark.read.parquet(f"{tmp_path}/{name}").select("flight_id", "probability")
        for name in ("served/result", "watched/result", "scores")
    )
    assert batch_df.count() > 200
    assert_rows(serve_df, collect_rows(batch_df))
    assert_rows(watch_df, collect_rows(batch_df))
    assert "Previsão: A TEMPO ✅" in capsys.readouterr().out


def test_snapshot_copies_table_maintained_by_follow(spark, work, tmp_path):
    topic = tmp_path / "topic"
    run_cli("publish", work / "sample", topic)
    with pytest.raises(SystemExit):
        run_cli("follow", topic, tmp_path / "live", "accuracy")
    run_cli("follow", topic, tmp_path / "live", "accuracy", "--model", work / "model")
    run_cli("snapshot", tmp_path / "live" / "result", tmp_path / "copy")
    daily_rows = spark.read.parquet(f"{tmp_path}/copy").collect()
    assert (
        sum(row.n_messages for row in daily_rows)
        == spark.read.parquet(str(topic)).count()
    )


def test_registry_commands(spark, work, tmp_path):
    registry = tmp_path / "registry"
    topic = tmp_path / "topic"
    run_cli("promote", registry, "first", "--model", work / "model")
    run_cli("challenge", work / "clean", registry, "second", *SMALL_MODEL_ARGS)
    run_cli("publish", work / "sample", topic)
    run_cli(
        "retrain",
        topic,
        work / "clean",
        registry,
        tmp_path / "learned",
        *SMALL_MODEL_ARGS,
    )
    run_cli(
        "retrain",
        topic,
        work / "clean",
        registry,
        tmp_path / "learned too",
        *SMALL_MODEL_ARGS,
    )
    assert not spark.read.parquet(f"{tmp_path}/learned too/result").isEmpty()
    run_cli("promote", registry, "first")
    run_cli("serve", topic, registry, tmp_path / "served", "--registry")
    serve_df = spark.read.parquet(f"{tmp_path}/served/result")
    assert_rows(serve_df.select("model_version").distinct(), [("first",)])
    versions = {version_dir.name for version_dir in (registry / "versions").iterdir()}
    assert versions == {"first", "second", "retrained-1", "retrained-2"}


def test_table_maintenance_commands(spark, small_tables, raw, work, tmp_path):
    run_cli("load-clean", raw, tmp_path / "months")
    run_cli("export", tmp_path / "months", tmp_path / "export")
    exported_df = read_clean(spark, f"{tmp_path}/export")
    assert_rows(exported_df, collect_rows(read_clean(spark, f"{work}/clean")))
    month_partition = next(tmp_path.glob("export/*/*=*"))
    assert (
        read_clean(spark, str(month_partition)).columns
        == exported_df.columns
        == list(CLEAN_SCHEMA)
    )

    run_cli("merge-filings", raw, tmp_path / "flights")
    run_cli("backfill", f"{small_tables}/score_log.parquet", raw, tmp_path / "log")
    n_flights = spark.read.parquet(raw).select("flight_id").distinct().count()
    assert (
        upkeep.current_flights_table(spark, f"{tmp_path}/flights").read().count()
        == n_flights
    )
    log_df = upkeep.outcome_log_table(spark, f"{tmp_path}/log").read()
    assert not log_df.filter("source = 'report'").isEmpty()


def test_run_accepts_csv_without_ids_and_rejects_existing_output(
    spark, raw, tmp_path, capsys
):
    write_csv(
        spark.read.parquet(raw).drop("flight_id", "filed_at"), f"{tmp_path}/in", True
    )
    (source,) = tmp_path.glob("in/*.csv")
    run_cli("run", source, tmp_path / "out", *SMALL_MODEL_ARGS)
    output_lines = capsys.readouterr().out.replace(" ", "").split()
    header, values = (line.split("|") for line in output_lines[1:4:2])
    summary = dict(zip(header, values))
    assert (
        summary["n_scored"] == summary["clean_rows"] and summary["n_mismatched"] == "0"
    )
    with pytest.raises(FileExistsError):
        run_cli("run", source, tmp_path / "out", *SMALL_MODEL_ARGS)


def test_query_writes_result(spark, small_tables, tmp_path):
    run_cli("query", "class_balance", small_tables, "--output", tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 10


def test_strings_round_trip_through_csv(spark, tmp_path):
    raw_df = reports(
        spark,
        make_report(Origin=""),
        make_report(Dest=" X "),
        make_report(DestCityNameState="a\nb"),
    )
    write_csv(raw_df, f"{tmp_path}/raw")
    run_cli("prepare", tmp_path / "raw", tmp_path / "clean", tmp_path / "sample")
    assert_rows(read_clean(spark, f"{tmp_path}/clean"), collect_rows(prepare(raw_df)))


def test_publish_logs_each_run_and_rejects_missing_columns(spark, tmp_path, caplog):
    flights(spark, make_flight(Origin=None), make_flight(ArrDelay=2.0)).write.parquet(
        f"{tmp_path}/clean"
    )
    with caplog.at_level(logging.INFO, "flightlag"):
        for _ in range(2):
            run_cli(
                "publish",
                tmp_path / "clean",
                tmp_path / "topic",
                "--log",
                tmp_path / "log",
            )
    log_df = spark.read.parquet(f"{tmp_path}/log")
    assert_rows(log_df.groupBy("run_no", "n_sent").count(), [(1, 2, 2), (2, 2, 2)])
    assert (
        log_df.filter("sent_line = 'Enviado: XAA → XBB | ArrDelay: 2.0'").count() == 2
    )
    assert "Messages sent: 2" in caplog.text
    flights(spark, make_flight()).drop("Month").write.parquet(f"{tmp_path}/partial")
    with pytest.raises(ValueError, match="lack the columns Month"):
        run_cli("publish", tmp_path / "partial", tmp_path / "topic")


def test_episodes_and_features_are_derived_from_topic_streams(
    spark, small_tables, tmp_path
):
    topic = f"{small_tables}/flight_messages.parquet"
    run_cli("follow", topic, tmp_path / "slots", "delayed-departures")
    run_cli("episodes", tmp_path / "slots", tmp_path / "episodes")
    run_cli("follow", topic, tmp_path / "inputs", "features", "--model", small_tables)
    assert (
        spark.read.parquet(f"{tmp_path}/episodes").filter("max_dep_delay > 25").count()
        > 0
    )
    assert "Origin_scaled" in spark.read.parquet(f"{tmp_path}/inputs/result").columns


def test_cleaning_resumes_and_invalid_records_are_written_to_given_paths(
    spark, tmp_path
):
    for flight_id in (1, 2):
        batch_df = reports(
            spark, make_report(flight_id=flight_id, Distance=flight_id - 1.0)
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        run_cli("clean-reports", tmp_path / "inbox", tmp_path / "job")
    assert CleanTable(spark, f"{tmp_path}/job/result").read().count() == 2
    run_cli("validate", tmp_path / "inbox", tmp_path / "impossible")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/impossible").select("flight_id").distinct(),
        [(1,)],
    )
    # The truncated line is synthetic test data.
    (tmp_path / "in.csv").write_text(
        "\n".join([CSV_HEADER, csv_line(make_report()), "1,2025"])
    )
    run_cli("check-deliveries", tmp_path / "in.csv", tmp_path / "lines")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/lines").select("reason"), [("field_count",)]
    )
