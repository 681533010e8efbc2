"""Tests for cleaning raw flight reports and for the related operational reports."""

from flightlag.operators import cleaning, filings
from flightlag.reports import operations
from flightlag.schemas import CLEAN_SCHEMA
from tests.builders import NAN, timestamp_at, make_report, reports
from tests.comparing import assert_rows


def test_prepare_deduplicates_before_dropping_columns(spark):
    raw_df = reports(
        spark, make_report(), make_report(), make_report(Tail_Number="XQ-2")
    )
    clean_df = cleaning.prepare(raw_df)
    assert clean_df.dtypes == list(CLEAN_SCHEMA.items())
    assert clean_df.count() == 2
    assert_rows(
        cleaning.prepare_columns(raw_df, ["Origin", "DepDelay"]), [("XAA", 5.0)] * 2
    )


def test_completeness_check_uses_only_retained_columns(spark):
    raw_df = reports(
        spark,
        make_report(
            flight_id=1, Tail_Number=None, DepDelay=None, ArrDelay=NAN, Origin=""
        ),
        make_report(flight_id=2, TaxiIn=NAN),
        make_report(flight_id=3, ArrTime=NAN),
        make_report(flight_id=4, Dest=None),
    )
    assert_rows(cleaning.prepare(raw_df).select("flight_id"), [(1,)])
    assert_rows(raw_df.filter(cleaning.is_complete(raw_df)).select("flight_id"), [(1,)])


def test_delays_are_derived_from_scheduled_and_actual_times(spark):
    raw_df = reports(
        spark, make_report(CRSDepTime=2350, DepTime=20.0, CRSArrTime=5, ArrTime=2355.0)
    )
    assert_rows(
        cleaning.prepare(raw_df).select("DepDelay", "ArrDelay"), [(-1410.0, 1430.0)]
    )
    assert_rows(
        cleaning.prepare(raw_df, wrap=True).select("DepDelay", "ArrDelay"),
        [(30.0, -10.0)],
    )


def test_reports_without_flight_ids_can_be_prepared(spark):
    raw_df = reports(spark, make_report()).drop("flight_id", "filed_at")
    assert cleaning.prepare(raw_df).columns == list(CLEAN_SCHEMA)[1:]


def test_latest_filings_keeps_ties_and_removes_duplicates(spark):
    later_filing = {"filed_at": timestamp_at(5)}
    raw_df = reports(
        spark,
        make_report(Origin="OLD"),
        *[make_report(Origin="NEW", **later_filing)] * 2,
        make_report(Origin="NEW", Duplicate="Y", **later_filing),
    )
    assert_rows(
        filings.latest_filings(raw_df, ["Origin"]).select("Origin"),
        [("NEW",), ("NEW",)],
    )


def test_incomplete_latest_filing_does_not_fall_back_to_older_filing(spark):
    raw_df = reports(
        spark,
        make_report(ArrDelay=40.0),
        make_report(filed_at=timestamp_at(1), ArrDelay=NAN),
    )
    assert operations.origin_rolling_late_rate(raw_df).isEmpty()
    assert filings.filed_outcomes(raw_df).isEmpty()


def test_delay_chains_end_at_on_time_leg(spark):
    delays = [20.0, 30.0, 15.0, 40.0, 5.0, 16.0, 17.0]
    legs = [
        make_report(flight_id=n, CRSDepTime=100 * n, ArrDelay=d)
        for n, d in enumerate(delays)
    ]
    # The last leg has two versions with the same filing timestamp; both are counted.
    raw_df = reports(
        spark,
        *legs,
        legs[-1] | {"Duplicate": "Y"},
        make_report(flight_id=99, Tail_Number=""),
    )
    chains_df = operations.aircraft_delay_chains(raw_df).drop(
        "Tail_Number", "FlightDate"
    )
    assert_rows(chains_df, [(1, 0, 2, 20.0, 50.0), (6, 5, 3, 16.0, 50.0)])
