"""Tests for incremental table updates: idempotency, late batches and failure recovery."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flightlag.operators.cleaning import prepare
from flightlag.plans import upkeep
from flightlag.session import literal_table, temporary_settings
from flightlag.sources.clean_table import CleanTable
from flightlag.sources.keyed_table import KeyedTable, id_range_partition
from flightlag.sources.storage import Journal
from tests.builders import NAN, timestamp_at, make_report, reports
from tests.comparing import assert_rows, collect_rows


def counts(spark, *rows):
    return literal_table(spark, rows, {"key": "bigint", "n": "bigint"})


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark, str(tmp_path), ["key"], id_range_partition("key", ids_per_range=10)
    )


def test_journal_persists_entries_and_rejects_conflicting_write(spark, tmp_path):
    for number in range(1, 12):
        assert Journal(spark, str(tmp_path)).append({"number": number}) == number
    journal = Journal(spark, str(tmp_path))
    assert journal.last() == {"number": 11}
    with pytest.raises(FileExistsError):
        journal.append({}, after=10)


def test_upsert_replaces_rows_by_key(spark, keyed):
    keyed.upsert(counts(spark, (1, 1), (2, 1), (25, 1), (None, 1)))
    folders_before = keyed.folders()
    keyed.upsert(counts(spark, (2, 5), (3, 5), (None, 5)))
    assert_rows(keyed.read(), [(1, 1), (2, 5), (3, 5), (25, 1), (None, 5)])
    assert [Path(folder).name for folder in keyed.folders() - folders_before] == [
        "part=0"
    ]


def test_merge_writes_only_changed_rows_until_compaction(spark, tmp_path):
    def count_rows_on_disk():
        return spark.read.parquet(f"{tmp_path}/data/*/part=*").count()

    table = KeyedTable(
        spark, str(tmp_path), ["key"], id_range_partition("key"), max_layers=4
    )
    table.merge(spark.range(100_000).selectExpr("id AS key", "1L AS n"), add_up)
    for _ in range(2):
        table.merge(counts(spark, (7, 1)), add_up)
    assert count_rows_on_disk() == 100_002 and not table.superseded_folders()
    assert_rows(KeyedTable(spark, str(tmp_path)).read().filter("n > 1"), [(7, 3)])
    table.merge(counts(spark, (8, 1)), add_up)
    assert (len(table.folders()), len(table.superseded_folders())) == (1, 3)
    assert_rows(table.read().groupBy("n").count(), [(1, 99_998), (2, 1), (3, 1)])


def test_small_merge_reads_small_fraction_of_partition(spark, tmp_path):
    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    table = KeyedTable(spark, str(tmp_path), ["key"], id_range_partition("key"))
    df = spark.range(1_000_000).selectExpr("id AS key", "xxhash64(id) div 2 AS n")
    table.merge(df, add_up)
    table_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    bytes_before = get_bytes_read()
    # Hadoop's filesystem statistics do not include Parquet vectored reads.
    with temporary_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        for _ in range(2):
            table.merge(counts(spark, (654_321, 1)), add_up)
    assert 0.01 * table_bytes < get_bytes_read() - bytes_before < 0.1 * table_bytes
    assert_rows(
        table.read().filter("n != xxhash64(key) div 2").select("key"), [(654_321,)]
    )


def test_merge_is_idempotent_per_batch_id(spark, keyed):
    for batch_id in (0, 1, 1, 0):
        keyed.merge(counts(spark, (1, 1), (1, 1)), add_up, batch_id)
    assert_rows(keyed.read(), [(1, 4)])


def test_empty_batch_creates_empty_table_with_schema(spark, keyed):
    keyed.upsert(counts(spark))
    assert keyed.read().dtypes == [("key", "bigint"), ("n", "bigint")]
    assert keyed.read().isEmpty()


def test_failed_merge_preserves_previous_state(spark, keyed):
    def aggregate_and_fail(rows):
        return add_up(rows).selectExpr("key", "if(n > 1, raise_error('stop'), n) AS n")

    keyed.merge(counts(spark, (1, 1), (25, 1)), add_up, 0)
    with pytest.raises(PySparkException):
        keyed.merge(counts(spark, (1, 1), (35, 1)), aggregate_and_fail, 1)
    assert_rows(keyed.read(), [(1, 1), (25, 1)])
    keyed.merge(counts(spark, (1, 1), (35, 1)), add_up, 1)
    assert_rows(keyed.read(), [(1, 2), (25, 1), (35, 1)])


def test_late_arriving_report_does_not_overwrite_newer_report(spark, tmp_path):
    table = upkeep.current_flights_table(spark, str(tmp_path))
    newer_df = reports(
        spark,
        make_report(
            filed_at=timestamp_at(9), Origin="XZZ", DepTime=NAN, Tail_Number=None
        ),
        make_report(filed_at=timestamp_at(9), Origin="XAA"),
    )
    for batch_df in (
        newer_df,
        reports(spark, make_report(), make_report(flight_id=2)),
        newer_df,
    ):
        upkeep.upsert_filings(table, batch_df)
    actual_df = table.read().select(
        "flight_id", "Origin", "Tail_Number", "DepTime", "first_filed_at"
    )
    assert_rows(
        actual_df,
        [
            (1, "XZZ", None, None, timestamp_at(0)),
            (2, "XAA", "XQ-1", 905.0, timestamp_at(0)),
        ],
    )


def test_backfill_preserves_known_outcomes(spark, tmp_path):
    schema = dict(
        score_id="bigint", flight_id="bigint", probability="double", ArrDelay="double"
    )
    rows = [
        (1, 1, 0.5, 7.0),
        *[(2, 1, NAN, NAN)] * 2,
        (3, None, 0.5, None),
        (4, 9, 0.5, None),
    ]
    table = upkeep.outcome_log_table(spark, str(tmp_path))
    for reported_delay in (30.0, 99.0):
        upkeep.store_scores(table, literal_table(spark, rows, schema))
        reports_df = reports(
            spark, make_report(ArrDelay=reported_delay), make_report(ArrDelay=NAN)
        )
        upkeep.backfill_outcomes(table, reports_df)
    expected = [
        (1, 0.5, 7.0, "log"),
        (2, None, 30.0, "report"),
        (3, 0.5, None, "none"),
        (4, 0.5, None, "none"),
    ]
    assert_rows(table.read().drop("flight_id"), expected)


def test_incremental_loads_match_full_refresh(spark, tmp_path):
    undated_row = make_report(flight_id=5, filed_at=None)
    march_rows = [
        make_report(),
        make_report(),
        make_report(Tail_Number="XQ-2"),
        make_report(Dest=None),
        undated_row,
    ]
    april_rows = [make_report(flight_id=3, Month=4, Origin="")]
    late_rows = [
        make_report(),
        make_report(DepDelay=99.0),
        make_report(flight_id=4, Year=None),
        undated_row,
    ]
    table = CleanTable(spark, str(tmp_path))

    def list_april_files():
        return set(tmp_path.glob("*/Month=4/*.parquet"))

    table.add(reports(spark, *march_rows, *april_rows))
    files_before = list_april_files()
    for batch in (late_rows, [], late_rows):
        table.add(reports(spark, *batch))
    assert list_april_files() == files_before
    assert_rows(
        table.read(),
        collect_rows(prepare(reports(spark, *march_rows, *april_rows, *late_rows))),
    )


def test_retry_completes_partially_written_load(spark, tmp_path):
    batch_df = reports(spark, make_report(), make_report(flight_id=2, Month=4))
    table = CleanTable(spark, str(tmp_path))
    table.add(batch_df.filter("Month = 3"))
    table.add(batch_df)
    assert_rows(table.read().select("flight_id"), [(1,), (2,)])
