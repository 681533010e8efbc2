"""Tests for raw CSV line validation and CSV round trips. The malformed lines are synthetic."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from flightlag.operators import csv_lines
from flightlag.schemas import REPORT_SCHEMA
from flightlag.session import literal_table, temporary_settings
from flightlag.sources.csv_files import (
    LINE_BREAKS_KEY,
    read_csv,
    read_deliveries_as_text,
    read_lines,
    write_csv,
)
from tests.builders import CSV_HEADER, csv_line, make_report, reports
from tests.comparing import assert_rows, collect_rows

SPECIAL_CHARACTERS = '"",,\\ a#\t\r\0\x01\x85\u2028\ufeff\uffffé😀'
TEXTS_SCHEMA = {"id": "int", "first": "string", "last": "string"}


def make_edge_case_texts(alphabet: str) -> list[str]:
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(600)
    ]
    return [*random_texts, "null", "NaN", "\\N", "x" * 50_000]


def classify_csv_lines(spark, lines):
    lines_df = literal_table(spark, zip(lines), {"line_text": "string"})
    return csv_lines.classify_lines(lines_df, REPORT_SCHEMA)


def test_classify_lines_reports_first_failure_reason(spark):
    valid_line = csv_line(make_report())
    cases = {
        valid_line: (None, None),
        valid_line.replace(",2025,", ',"2025",', 1): (None, None),
        csv_line(
            make_report(Year=2**31 - 1, TaxiIn="NaN", FlightDate="2024-02-29")
        ): (None, None),
        "": ("empty", None),
        CSV_HEADER: ("header", None),
        valid_line + ",": ("field_count", None),
        valid_line[:-1]: ("field_count", None),
        valid_line + '"cut': ("field_count", None),
        " ": ("field_count", None),
        csv_line(make_report(Year=2**31)): ("bad_value", "Year"),
        csv_line(make_report(Month="3.0", TaxiIn="n/a")): ("bad_value", "Month"),
        csv_line(make_report(Distance='"1,204"')): ("bad_value", "Distance"),
        csv_line(make_report(DepTime="12:05")): ("bad_value", "DepTime"),
        csv_line(make_report(AirTime=" 5")): ("bad_value", "AirTime"),
        csv_line(make_report(FlightDate="2025-02-29")): ("bad_value", "FlightDate"),
        csv_line(make_report(filed_at="2025-01-31T25:00:00Z")): (
            "bad_value",
            "filed_at",
        ),
    }
    assert_rows(
        classify_csv_lines(spark, cases),
        [(line, *expected) for line, expected in cases.items()],
    )


def test_parsing_preserves_text_and_types(spark):
    texts = make_edge_case_texts(SPECIAL_CHARACTERS)
    rows = [
        make_report(flight_id=n, Origin=text, _c119=text)
        for n, text in enumerate(texts)
    ]
    records = csv_lines.parse_typed_records(
        classify_csv_lines(spark, map(csv_line, rows)), REPORT_SCHEMA
    )
    assert records.dtypes == list(REPORT_SCHEMA.items())
    assert_rows(records, collect_rows(reports(spark, *rows)))


def test_quoted_and_unquoted_empty_fields_parse_as_null(spark):
    lines = [csv_line(make_report(Origin="", Dest=None, Year='""'))]
    records = csv_lines.parse_typed_records(
        classify_csv_lines(spark, lines), REPORT_SCHEMA
    )
    assert_rows(records.select("Origin", "Dest", "Year"), [(None, None, None)])


def test_header_after_first_line_is_invalid(spark):
    schema = {"line_no": "bigint", "line_text": "string"}
    lines_df = literal_table(
        spark, enumerate([CSV_HEADER, csv_line(make_report()), CSV_HEADER], 1), schema
    )
    invalid_df = csv_lines.invalid_lines(lines_df, REPORT_SCHEMA)
    assert_rows(invalid_df.select("line_no", "reason"), [(3, "stray_header")])


def test_single_incompatible_value_widens_inferred_type(spark, tmp_path):
    header = "id,small,big,real,day,instant,mixed,"
    first = '1,"5",5,NaN,2025-01-31,2025-01-31T04:05:00Z,2025-01-31,'
    second = f"2,,{2**31},5,2024-02-29,,2025-02-30,"
    (tmp_path / "a.csv").write_text(f"{header}\r\n{first}\r\n3,cut\r\n")
    (tmp_path / "b.csv").write_text(f"{header}\n\n{header}\n{second}")
    types = ["int", "int", "bigint", "double", "date", "timestamp", "string", "string"]
    names = [*header.split(",")[:-1], "_c7"]
    inferred = csv_lines.infer_types(read_deliveries_as_text(spark, str(tmp_path)))
    assert_rows(inferred, zip(range(8), names, types, [2, 1, 2, 2, 2, 1, 2, 0]))


def test_read_lines_preserves_special_characters_in_file_name(spark, tmp_path):
    (tmp_path / "a b+ü%20.csv").write_text("one\n")
    assert_rows(read_lines(spark, str(tmp_path)), [("a b+ü%20.csv", "one")])


@pytest.mark.parametrize("single_file", [False, True])
def test_round_trip_preserves_arbitrary_text(spark, tmp_path, single_file):
    texts = [*make_edge_case_texts(SPECIAL_CHARACTERS + "\n"), "", None]
    rows = [(n, text, text) for n, text in enumerate(texts)]
    write_csv(
        literal_table(spark, rows, TEXTS_SCHEMA).repartition(3),
        str(tmp_path),
        single_file,
    )
    assert len(list(tmp_path.glob("*.csv"))) == (1 if single_file else 3)
    assert_rows(read_csv(spark, str(tmp_path), TEXTS_SCHEMA), rows)


@pytest.mark.parametrize("single_file", [False, True])
def test_file_without_multiline_fields_is_splittable(spark, tmp_path, single_file):
    texts = make_edge_case_texts(SPECIAL_CHARACTERS.replace("\r", ""))
    rows = [(n, text, text) for n, text in enumerate(texts)]
    write_csv(
        literal_table(spark, rows, TEXTS_SCHEMA).coalesce(1), str(tmp_path), single_file
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_csv(spark, str(tmp_path), TEXTS_SCHEMA)
        assert df.select(spark_partition_id()).distinct().count() > 2
        assert_rows(df, rows)


def test_external_multiline_csv_requires_line_breaks_setting(spark, tmp_path):
    (tmp_path / "in.csv").write_text('id,first,last\n1,a,"b\nc"\n')
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        read_csv(spark, str(tmp_path)).select("id").collect()
    with temporary_settings(spark, {LINE_BREAKS_KEY: "true"}):
        assert_rows(read_csv(spark, str(tmp_path), TEXTS_SCHEMA), [(1, "a", "b\nc")])


def test_read_csv_matches_columns_by_name_and_rejects_mismatched_headers(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("last,id,first,\nz,1,a,\n")
    assert_rows(
        read_csv(spark, str(tmp_path), TEXTS_SCHEMA | {"_c3": "string"}),
        [("z", 1, "a", None)],
    )
    (tmp_path / "b.csv").write_text("first,id,last,\na,2,z,\n")
    with pytest.raises(Exception, match="header|FAILED_READ"):
        read_csv(spark, str(tmp_path)).collect()


def test_empty_string_can_be_read_as_null(spark, tmp_path):
    write_csv(literal_table(spark, [(1, "", " ")], TEXTS_SCHEMA), str(tmp_path))
    assert_rows(
        read_csv(spark, str(tmp_path), TEXTS_SCHEMA, keep_empty_text=False),
        [(1, None, " ")],
    )


def test_write_csv_overwrites_all_existing_partitions(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for ids in ([1, 2], [2, 3]):
            df = literal_table(spark, [(n, "a", "b") for n in ids], TEXTS_SCHEMA)
            write_csv(df, str(tmp_path), partition_by=["id"])
    assert sorted(folder.name for folder in tmp_path.glob("*=*")) == [
        "of_id=2",
        "of_id=3",
    ]
    contents = {file.read_text() for file in tmp_path.glob("*/*.csv")}
    assert contents == {"id,first,last\n2,a,b\n", "id,first,last\n3,a,b\n"}


@pytest.mark.parametrize(
    "layout", [{}, {"single_file": True}, {"partition_by": ["day", "a.b"]}]
)
def test_round_trip_preserves_arbitrary_column_names(spark, tmp_path, layout):
    names = [
        "#id",
        "of_day",
        "OF__day",
        "day",
        "of_note",
        "a.b",
        "`x`",
        ' "y", z ',
        "é\nß",
        "_c9",
    ]
    rows = [tuple(f"{row}:{i}" for i in range(len(names))) for row in "ab"]
    write_csv(spark.createDataFrame(rows).toDF(*names), str(tmp_path / "out"), **layout)
    df = read_csv(spark, str(tmp_path / "out"))
    assert df.columns == names
    assert_rows(df, rows)
