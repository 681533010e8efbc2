"""Late arrival metrics for clean flights by time period, route and airline."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    from_json,
    grouping,
    inline,
    lit,
    nullif,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from flightlag.functions.calendar import time_of_day, weekday_name
from flightlag.functions.clock import wrap_midnight
from flightlag.functions.delays import (
    LABEL_DELAY_THRESHOLD,
    REPORTING_DELAY_THRESHOLD,
    delay_bucket,
    is_late,
)
from flightlag.models.inputs import STANDARD_FEATURES
from flightlag.operators.ordering import exact_percentiles
from flightlag.schemas import CODE_COLUMNS
from flightlag.session import materialize

ROUTE = ("Origin", "Dest")
PERCENTS = (50, 90, 99)
CUBE_DIMENSIONS = ("Month", "DayOfWeek", "Operating_Airline", "Origin")
# Tracking this many routes keeps the sketch's count error below 0.03% of all rows.
TRACKED_ROUTES = 10_000
SKETCH_GROUPS = 256


def late_arrivals(
    flights: DataFrame, threshold: int = REPORTING_DELAY_THRESHOLD
) -> DataFrame:
    """Return the flights that arrived more than `threshold` minutes late."""
    return flights.filter(is_late(col("ArrDelay"), threshold))


def late_counts(flights: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Compute ``n_flights`` and ``n_late`` per group, using the reporting delay threshold."""
    return flights.groupBy(*by).agg(
        count("*").alias("n_flights"),
        count_if(is_late(col("ArrDelay"))).alias("n_late"),
    )


def _late_rate() -> Column:
    return (col("n_late") / col("n_flights")).alias("late_rate")


def _delayed_rate_aggs(delay: Column) -> list[Column]:
    """Build ``n_flights``, ``n_delayed`` and ``delayed_rate``, using the label delay threshold."""
    n_flights = count("*")
    n_delayed = count_if(is_late(delay, LABEL_DELAY_THRESHOLD))
    rate = n_delayed / n_flights
    return [
        n_flights.alias("n_flights"),
        n_delayed.alias("n_delayed"),
        rate.alias("delayed_rate"),
    ]


def delays_by_weekday(
    flights: DataFrame, threshold: int = REPORTING_DELAY_THRESHOLD
) -> DataFrame:
    """Count late arrivals per weekday, Monday first, omitting weekdays with none."""
    counts = late_arrivals(flights, threshold).groupBy("DayOfWeek").count()
    return counts.orderBy("DayOfWeek").select(
        "DayOfWeek",
        weekday_name(col("DayOfWeek")).alias("day_name"),
        col("count").alias("n_delayed"),
    )


def monthly_totals(flights: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling a stored or exported clean table."""
    return flights.groupBy("Year", "Month").agg(
        count("*").alias("n_rows"),
        count_distinct("flight_id").alias("n_flights"),
        count_distinct(nullif("OriginCityNameState", lit(""))).alias("n_cities"),
        count_if(is_late(col("ArrDelay"))).alias("n_late"),
        F.sum("ArrDelay").alias("total_arr_delay"),
        F.sum("Distance").alias("total_distance"),
    )


def late_rate_cube(
    flights: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute late rates for every grouping set of `dimensions`, identified by ``grouped_by``.

    Counts are pre-aggregated at the finest grain to avoid replicating flights per grouping set.
    """
    grouping_set = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    cube = (
        late_counts(flights, dimensions)
        .cube(*dimensions)
        .agg(
            when(grouping_set == "", "all").otherwise(grouping_set).alias("grouped_by"),
            F.sum("n_flights").alias("n_flights"),
            F.sum("n_late").alias("n_late"),
        )
    )
    return cube.select("grouped_by", *dimensions, "n_flights", "n_late", _late_rate())


def late_rate_by_season(flights: DataFrame) -> DataFrame:
    """Compute the positive label rate by season and time of day (both banded and by clock hour)."""
    clock_period = time_of_day(col("clock_hour")).alias("clock_time_of_day")
    return (
        STANDARD_FEATURES.derive(flights)
        .groupBy("is_summer", "is_holiday_season", "time_of_day", clock_period)
        .agg(*_delayed_rate_aggs(col("ArrDelay")))
    )


def late_rate_by_departure_delay(flights: DataFrame) -> DataFrame:
    """Compute positive label rate and minutes recovered by departure delay and distance group."""
    dep_delay = wrap_midnight(col("DepDelay"))
    arr_delay = wrap_midnight(col("ArrDelay"))
    return flights.groupBy(
        delay_bucket(dep_delay).alias("delay_band"), "DistanceGroup"
    ).agg(
        *_delayed_rate_aggs(arr_delay),
        F.sum(dep_delay - arr_delay).alias("total_recovered"),
        avg(dep_delay - arr_delay).alias("mean_recovered"),
    )


def airline_monthly_ranking(flights: DataFrame) -> DataFrame:
    """Rank airlines by monthly late rate, including the previous calendar month's rank and rate."""
    key = ["Year", "Month", "Operating_Airline"]
    rank_window = Window.partitionBy("Year", "Month").orderBy("late_rate")
    ranked = materialize(
        late_counts(flights.dropna(subset=["Operating_Airline"]), key)
        .select("*", _late_rate())
        .withColumn("late_rank", rank().over(rank_window))
    )
    previous = ranked.select(
        col("Year").alias("previous_year"),
        col("Month").alias("previous_month"),
        "Operating_Airline",
        col("late_rank").alias("previous_rank"),
        col("late_rate").alias("previous_rate"),
    )
    is_january = col("Month") == 1
    previous_month_keys = {
        "previous_year": col("Year") - is_january.cast("bigint"),
        "previous_month": when(is_january, 12).otherwise(
            col("Month").cast("bigint") - 1
        ),
    }
    return (
        ranked.withColumns(previous_month_keys)
        .join(previous, [*previous_month_keys, "Operating_Airline"], "left")
        .select(*ranked.columns, "previous_rank", "previous_rate")
    )


def top_late_routes(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each airline's `top_n` routes by late arrivals, breaking ties by fewest flights."""
    routes = late_counts(
        flights.dropna(subset=list(CODE_COLUMNS)), CODE_COLUMNS
    ).filter(col("n_late") > 0)
    rank_window = Window.partitionBy("Operating_Airline").orderBy(
        desc("n_late"), "n_flights", *ROUTE
    )
    return (
        routes.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "Operating_Airline", "place", *ROUTE, "n_flights", "n_late", _late_rate()
        )
    )


def route_delay_percentiles(
    flights: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute exact arrival delay percentiles per route, without interpolation."""
    percentiles = exact_percentiles(flights, ROUTE, "ArrDelay", percents)
    return percentiles.withColumnRenamed("n_rows", "n_flights")


def approx_busiest_routes(flights: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Find routes with at least `min_share` of all late arrivals, using frequent-item sketches.

    Each task keeps one fixed-size sketch. Sketches are merged in two stages so that no single
    task receives all of them.
    """
    routes = (
        late_arrivals(flights)
        .dropna(subset=list(ROUTE))
        .select(
            to_json(struct(*ROUTE)).alias("route"),
            pmod(spark_partition_id(), SKETCH_GROUPS).alias("sketch_group"),
        )
    )
    sketches = routes.groupBy("sketch_group").agg(
        expr(f"approx_top_k_accumulate(route, {TRACKED_ROUTES})").alias("sketch"),
        count("*").alias("n_rows"),
    )
    # Group by a constant because Spark fails when combining sketches over empty input.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_ROUTES})").alias("sketch"),
        F.sum("n_rows").alias("n_total"),
    )
    k = min(math.ceil(1 / min_share), TRACKED_ROUTES)
    estimates = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {k})")), "n_total"
    )
    route = from_json("item", "Origin string, Dest string")
    return estimates.filter(col("count") >= min_share * col("n_total")).select(
        *(route[name].alias(name) for name in ROUTE),
        col("count").alias("n_late"),
        "n_total",
    )
