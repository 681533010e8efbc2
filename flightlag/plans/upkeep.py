"""Jobs that incrementally update stored tables as new filings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from flightlag.functions.values import nan_to_null
from flightlag.operators.filings import to_current_rows, filed_outcomes, keep_current
from flightlag.sources.keyed_table import KeyedTable, id_range_partition

# Number of salt buckets per flight, to reduce skew when joining scores to outcomes.
FLIGHT_SALTS = 64


def current_flights_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table at `path` that holds the current filing of each flight."""
    return KeyedTable(spark, path, ["flight_id"], id_range_partition("flight_id"))


def upsert_filings(table: KeyedTable, reports: DataFrame) -> None:
    """Insert new flights and update existing ones. Batches may be replayed or out of order."""
    table.merge(to_current_rows(reports), keep_current)


def outcome_log_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table at `path` that holds one row per logged score, with its outcome if known.

    ``source`` says where ``ArrDelay`` came from: "log", "report", or "none" while it is unknown.
    """
    return KeyedTable(spark, path, ["score_id"], id_range_partition("score_id"))


def store_scores(table: KeyedTable, score_log: DataFrame) -> None:
    """Merge logged scores into `table`, preserving the outcomes of existing scores."""
    outcome = nan_to_null("ArrDelay")
    scores = score_log.withColumns(
        {
            "probability": nan_to_null("probability"),
            "ArrDelay": outcome,
            "source": when(outcome.isNotNull(), "log").otherwise("none"),
        }
    )
    table.merge(scores, _deduplicate_scores)


def _deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Keep one row per score, preferring a backfilled outcome, then a logged one, then none."""
    source_priority = array_position(lit(["none", "log", "report"]), col("source"))
    best_row = max_by(struct(*scores.columns), source_priority)
    return scores.groupBy("score_id").agg(best_row.alias("best")).select("best.*")


def backfill_outcomes(table: KeyedTable, reports: DataFrame) -> None:
    """Backfill missing outcomes with the arrival delay from each flight's latest filing."""
    scores = table.read()
    unlabeled_df = scores.filter(isnull("ArrDelay") & isnotnull("flight_id")).drop(
        "ArrDelay"
    )
    salted_df = unlabeled_df.withColumn(
        "salt", pmod(xxhash64("score_id"), FLIGHT_SALTS)
    )
    join_keys = ["flight_id", "salt"]
    keys_df = salted_df.select(*join_keys).distinct()
    outcomes = keys_df.join(filed_outcomes(reports).hint("merge"), "flight_id")
    backfilled_df = salted_df.join(outcomes, join_keys).withColumn(
        "source", lit("report")
    )
    table.upsert(backfilled_df.select(*scores.columns))
