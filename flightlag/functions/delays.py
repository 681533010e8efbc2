"""Delay thresholds, labels and buckets, and model margin conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, floor, greatest, least, lit, log1p

from flightlag.functions.values import is_not_missing

# Arrival delay in minutes above which a flight counts as late, for punctuality reports and for
# the training label respectively.
REPORTING_DELAY_THRESHOLD = 15
LABEL_DELAY_THRESHOLD = 25

# Delay bucket width in minutes. The first and last buckets are open-ended.
DELAY_BUCKET_MINUTES = 15
FIRST_BAND, LAST_BAND = -2, 12


def is_late(delay: Column, threshold: int = REPORTING_DELAY_THRESHOLD) -> Column:
    """Return true where a delay is strictly above the threshold, and false for null or NaN."""
    return is_not_missing(delay) & (delay > threshold)


def delay_label(delay: Column, threshold: int = LABEL_DELAY_THRESHOLD) -> Column:
    """Return the training label: 1 for a late arrival, otherwise 0."""
    return is_late(delay, threshold).cast("int")


def delay_bucket(delay: Column) -> Column:
    """Return the 15-minute bucket of a non-missing delay, clamped between -2 (early) and 12."""
    bucket = floor(delay / DELAY_BUCKET_MINUTES)
    return least(greatest(bucket, lit(FIRST_BAND)), lit(LAST_BAND)).cast("int")


def margin_to_probability(margin: Column) -> Column:
    """Convert a boosted model's margin to the probability of a late arrival."""
    return 1 / (1 + exp(-2 * margin))


def log_loss_from_margin(margin: Column, label: Column) -> Column:
    """Compute log loss from a margin and the true label, avoiding overflow."""
    exponent = -2 * margin * (2 * label - 1)
    return greatest(exponent, lit(0.0)) + log1p(exp(-F.abs(exponent)))
