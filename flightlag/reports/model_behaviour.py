"""Model sensitivity reports, computed by scoring perturbed copies of the flights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from flightlag.functions.delays import LABEL_DELAY_THRESHOLD, log_loss_from_margin
from flightlag.functions.values import fingerprint
from flightlag.models.inputs import STANDARD_FEATURES
from flightlag.models.registry import Model
from flightlag.operators.metrics import CONFUSION_COLUMNS, evaluate
from flightlag.operators.sampling import SEED
from flightlag.schemas import RECORD_FIELDS

ASSUMED_DELAYS = (-15, 0, 15, 30, 45, 60)
# Feature values are permuted within random groups of about this many flights.
PERMUTATION_GROUP_SIZE = 5000


def departure_delay_baseline(flights: DataFrame) -> DataFrame:
    """Compute yearly metrics for a baseline that predicts a late arrival from a late departure."""
    examples = flights.select("Year", "DepDelay", STANDARD_FEATURES.label())
    metrics = evaluate(
        examples, ["Year"], score="DepDelay", threshold=LABEL_DELAY_THRESHOLD
    )
    return metrics.select("Year", *CONFUSION_COLUMNS, "accuracy", "f1", "auc")


def departure_delay_what_if(
    flights: DataFrame, model: Model, delays: Sequence[int] = ASSUMED_DELAYS
) -> DataFrame:
    """Aggregate predictions per airline with ``DepDelay`` set to each of `delays`, in minutes."""
    scenarios = flights.withColumn("assumed_delay", explode(lit(list(delays))))
    scored = model.score(
        scenarios.withColumn("DepDelay", col("assumed_delay").cast("double"))
    )
    return scored.groupBy("Operating_Airline", "assumed_delay").agg(
        count("*").alias("n_flights"),
        avg("probability").alias("mean_probability"),
        count_if(col("margin") > 0).alias("n_predicted_late"),
    )


def permutation_importance(
    flights: DataFrame,
    model: Model,
    features: Sequence[str] = RECORD_FIELDS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the increase in mean log loss when each of `features` is randomly permuted.

    Flights are assigned to random groups, and values are rotated by one row within each group.
    This takes one shuffle for all features and avoids skew from heavily duplicated flights.
    """
    n_groups = max(1, flights.count() // PERMUTATION_GROUP_SIZE)
    randomized = _with_random_draw(
        flights.select(*RECORD_FIELDS, STANDARD_FEATURES.label()), seed
    )
    window = Window.partitionBy(pmod("draw", lit(n_groups))).orderBy("draw")
    values = struct(*features)
    next_values = coalesce(lead(values).over(window), first(values).over(window))

    baseline_key = ""
    variants = randomized.withColumn("neighbour", next_values).withColumn(
        "feature", explode(lit([baseline_key, *features]))
    )
    permuted = variants.withColumns(
        {
            name: when(col("feature") == name, col("neighbour")[name]).otherwise(
                col(name)
            )
            for name in features
        }
    )
    loss = log_loss_from_margin(col("margin"), col("delayed"))
    mean_losses = [
        avg(when(col("feature") == name, loss)).alias(name) for name in features
    ]
    base_loss = avg(when(col("feature") == baseline_key, loss)).alias("base_loss")
    return (
        model.score(permuted)
        .agg(base_loss, *mean_losses)
        .unpivot("base_loss", list(features), "feature", "shuffled_loss")
        .select("feature", "base_loss", "shuffled_loss")
        .withColumn("importance", col("shuffled_loss") - col("base_loss"))
    )


def _with_random_draw(df: DataFrame, seed: int) -> DataFrame:
    """Add a deterministic random ``draw``, hashed from `seed`, the row and its duplicate index."""
    counts = df.groupBy(*df.columns).count().withColumn("row", fingerprint(df.columns))
    # Expand duplicates in group-sized chunks to spread a frequent row across many tasks.
    chunk_starts = sequence(lit(0), col("count") - 1, lit(PERMUTATION_GROUP_SIZE))
    chunks = counts.withColumn("first", explode(chunk_starts)).repartition(
        "row", "first"
    )
    chunk_end = least(col("first") + PERMUTATION_GROUP_SIZE, "count") - 1
    expanded = chunks.withColumn("copy", explode(sequence("first", chunk_end)))
    return expanded.select(
        *df.columns, xxhash64(lit(seed), "row", "copy").alias("draw")
    )
