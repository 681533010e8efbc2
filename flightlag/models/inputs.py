"""Model feature specifications and derived feature definitions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from flightlag.functions.calendar import (
    departure_hour,
    is_holiday_season,
    is_summer,
    time_of_day,
)
from flightlag.functions.clock import wrap_midnight
from flightlag.functions.delays import delay_label
from flightlag.schemas import CODE_COLUMNS, POST_ARRIVAL_COLUMNS

CALENDAR_FEATURES = ("is_summer", "is_holiday_season", "time_of_day")
DERIVED_FEATURES = ("hour", "clock_hour", *CALENDAR_FEATURES)


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input features, saved with the model to keep scoring consistent with training.

    `true_hour` buckets the time of day by clock hour instead of by 100-minute interval.
    `wrap_midnight` corrects delays that are off by a day, in both the features and the label.
    """

    numbers: tuple[str, ...] = (
        "Month",
        "DayOfWeek",
        "CRSDepTime",
        "Distance",
        "DepDelay",
        "hour",
    )
    codes: tuple[str, ...] = CODE_COLUMNS
    true_hour: bool = False
    wrap_midnight: bool = False

    def __post_init__(self):
        leakage_columns = [
            name for name in self.numbers if name in POST_ARRIVAL_COLUMNS
        ]
        if leakage_columns:
            raise ValueError(
                f"Known only after landing, so no use for prediction: {leakage_columns}"
            )

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, in feature vector order."""
        return (*self.numbers, *self.codes)

    @property
    def index_columns(self) -> list[str]:
        """Output column names for the indexed categorical features."""
        return [f"{name}_idx" for name in self.codes]

    @property
    def slot_columns(self) -> list[str]:
        """Unscaled column names, in feature vector order."""
        return [*self.numbers, *self.index_columns]

    @property
    def scaled_columns(self) -> list[str]:
        """Output column names for the scaled features."""
        return [f"{name}_scaled" for name in self.names]

    def derive(self, flights: DataFrame) -> DataFrame:
        """Add `DERIVED_FEATURES` and, if enabled, correct ``DepDelay`` for midnight rollover."""
        scheduled = col("CRSDepTime")
        month = col("Month")
        hour = departure_hour(scheduled)
        clock_hour = departure_hour(scheduled, divisor=60)
        columns = {
            "hour": hour,
            "clock_hour": clock_hour,
            "is_summer": is_summer(month),
            "is_holiday_season": is_holiday_season(month),
            "time_of_day": time_of_day(clock_hour if self.true_hour else hour),
        }
        if self.wrap_midnight:
            columns["DepDelay"] = wrap_midnight(col("DepDelay"))
        return flights.withColumns(columns)

    def label(self) -> Column:
        """Return the ``delayed`` label: 1 for a late arrival, otherwise 0."""
        delay = col("ArrDelay")
        return delay_label(wrap_midnight(delay) if self.wrap_midnight else delay).alias(
            "delayed"
        )

    def model_table(self, flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select only the `keep` columns, the features' source columns and the label."""
        source_columns = [name for name in self.names if name not in DERIVED_FEATURES]
        return flights.select(
            *dict.fromkeys([*keep, *source_columns, "Month", "CRSDepTime"]),
            self.label(),
        )


STANDARD_FEATURES = FeatureSpec()
PRE_DEPARTURE_FEATURES = FeatureSpec(
    numbers=("Month", "DayOfWeek", "CRSDepTime", "Distance", "hour")
)
CORRECTED_FEATURES = FeatureSpec(
    numbers=(
        "Month",
        "DayOfWeek",
        "CRSDepTime",
        "Distance",
        "DepDelay",
        "clock_hour",
        *CALENDAR_FEATURES,
    ),
    true_hour=True,
    wrap_midnight=True,
)
