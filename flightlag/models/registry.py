"""Load models in either storage format and track the active version."""

from datetime import UTC, datetime
from itertools import count

from pyspark.sql import SparkSession

from flightlag.models.boosted import BoostedModel, model_paths
from flightlag.models.tabular import TREES_TABLE, TabularModel
from flightlag.sources import storage
from flightlag.sources.tables import table_path

Model = BoostedModel | TabularModel


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a `TabularModel` or `BoostedModel` from `folder`, detecting the format."""
    if storage.exists(spark, table_path(folder, TREES_TABLE)):
        return TabularModel.load(spark, folder)
    return BoostedModel.load(spark, *model_paths(folder))


class ModelRegistry:
    """Versioned models stored under `folder`, with a log of promotion decisions.

    Versions are immutable and never deleted. The latest decision identifies the active version, so
    the transform and classifier switch atomically and a rollback is just another decision.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._decisions = storage.Journal(spark, f"{folder}/decisions")
        self._loaded: tuple[str, Model] | None = None

    def add(self, version: str, model: Model) -> None:
        """Save a new version without promoting it."""
        model.save(self._spark, self._version_folder(version))

    def put_into_service(self, version: str, model: Model, **metadata) -> None:
        """Save a new version and promote it immediately."""
        self.add(version, model)
        self.decide(version, **metadata)

    def load(self, version: str) -> Model:
        """Load the given model version."""
        return load_model(self._spark, self._version_folder(version))

    def decide(self, version: str, promote: bool = True, **metadata) -> None:
        """Record whether `version` is promoted, along with supporting metadata such as metrics."""
        if not storage.exists(self._spark, self._version_folder(version)):
            raise FileNotFoundError(f"There is no version {version} in {self._folder}")
        self._decisions.append(
            {
                "version": version,
                "promoted": promote,
                "in_service": version if promote else self.version_in_service(),
                "decided_at": datetime.now(UTC).isoformat(),
                **metadata,
            }
        )

    def decisions(self) -> list[dict]:
        """Return all decisions, oldest first."""
        return self._decisions.entries()

    def last_decision(self, **filters) -> dict:
        """Return the latest decision matching `filters`, or an empty dict if there is none."""
        matching = (
            d for d in self._decisions.newest_first() if filters.items() <= d.items()
        )
        return next(matching, {})

    def unused_version(self, prefix: str) -> str:
        """Return the first unused name ``prefix-1``, ``prefix-2``, ... Partial saves count as used."""
        folder = self._version_folder("")
        existing = set(
            storage.list_dir(self._spark, folder)
            if storage.exists(self._spark, folder)
            else ()
        )
        return next(
            name
            for number in count(1)
            if (name := f"{prefix}-{number}") not in existing
        )

    def version_in_service(self) -> str | None:
        """Return the active version, or None if no version has been promoted."""
        return (self._decisions.last() or {}).get("in_service")

    def in_service(self) -> tuple[str, Model]:
        """Return the active version and its model, which is cached until the version changes."""
        version = self.version_in_service()
        if version is None:
            raise FileNotFoundError(f"No model has been promoted in {self._folder}")
        if self._loaded is None or self._loaded[0] != version:
            self._loaded = version, self.load(version)
        return self._loaded

    def _version_folder(self, version: str) -> str:
        return f"{self._folder}/versions/{version}"
