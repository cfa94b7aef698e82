"""Access to a fleet's input tables and the system views they contain."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from fleetvitals.keys import CAPTURE_KEY, INSTANCE_KEY
from fleetvitals.operators.catalog import STANDARD_SUFFIX
from fleetvitals.sources.bundle_folders import INGESTED_TABLES, as_input_table
from fleetvitals.sources.folders import exists
from fleetvitals.sources.schemas import (
    CAPTURE_VIEWS,
    INSTANCE_VIEWS,
    SPACE_VIEWS,
    TABLES,
    empty_dataframe,
)
from fleetvitals.sources.view_exports import read_view_exports

# A new fleet has no review sheets yet.
OPTIONAL_TABLES = {"alert_reviews"}


def _read_table(
    spark: SparkSession, folder: str, suffix: str | None, name: str
) -> DataFrame:
    base_path = f"{folder}/{name}"
    if not exists(spark, f"{base_path}.parquet"):
        if exists(spark, f"{base_path}.csv"):
            return read_view_exports(spark, f"{base_path}.csv", name)
        if _is_ingested(spark, folder, name):
            return as_input_table(
                name, INGESTED_TABLES[name].read(spark, folder), suffix
            )
        if name in OPTIONAL_TABLES and exists(spark, folder):
            return empty_dataframe(spark, TABLES[name])
    df = spark.read.schema(TABLES[name]).parquet(f"{base_path}.parquet")
    return (
        as_input_table(name, df, suffix)
        if name == "bundle_files" and suffix != STANDARD_SUFFIX
        else df
    )


def _is_ingested(spark: SparkSession, folder: str, name: str) -> bool:
    return name in INGESTED_TABLES and exists(
        spark, f"{folder}/{INGESTED_TABLES[name].name}"
    )


class Fleet:
    """Lazily loads job input tables by name, regardless of where they are stored."""

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]) -> None:
        self.spark = spark
        self._load = loader
        self._loaded: dict[str, DataFrame] = {}

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, suffix: str | None = STANDARD_SUFFIX
    ) -> "Fleet":
        """Create a fleet that reads `folder/NAME.parquet`, falling back to `folder/NAME.csv`, then to ingested tables.

        Bundles are the directories named YYYYMMDD_`suffix`, or just YYYYMMDD if `suffix` is None.
        """
        return cls(spark, partial(_read_table, spark, folder, suffix))

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "Fleet":
        """Create a fleet from the given DataFrames. Omitted tables are empty."""
        return cls(
            spark,
            lambda name: (
                tables[name] if name in tables else empty_dataframe(spark, TABLES[name])
            ),
        )

    def table(self, name: str) -> DataFrame:
        """Return an input table declared in `schemas.TABLES`, loading it on first access."""
        if name not in self._loaded:
            self._loaded[name] = self._load(name)
        return self._loaded[name]

    def view(self, name: str) -> DataFrame:
        """Return a system view across all databases, selecting only its key and view-specific columns."""
        if name in INSTANCE_VIEWS:
            return self._stacked("instance_views", name).select(
                *INSTANCE_KEY, *INSTANCE_VIEWS[name]
            )
        if name in SPACE_VIEWS:
            return self._stacked("space_views", name).select(
                *CAPTURE_KEY, *SPACE_VIEWS[name]
            )
        if name in CAPTURE_VIEWS:
            return (
                self.table("db_captures")
                .select(*CAPTURE_KEY, explode(name).alias("row"))
                .select(*CAPTURE_KEY, "row.*")
            )
        raise KeyError(f"unknown system view {name!r}")

    def _stacked(self, table_name: str, view_name: str) -> DataFrame:
        return self.table(table_name).where(col("view_name") == view_name)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Read `folder/NAME.parquet` as a file stream, falling back to the ingested table.

    A backlog is processed in multiple micro-batches. The `maxFileAge` limit is effectively disabled: by default,
    Spark ignores files more than a week older than the newest file.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    )
    if not exists(spark, f"{folder}/{name}.parquet") and _is_ingested(
        spark, folder, name
    ):
        # Missing files are safe to ignore: when the ingest job replaces a file, the new one contains all its rows.
        ingest_reader = reader.schema(INGESTED_TABLES[name].schema).option(
            "ignoreMissingFiles", "true"
        )
        return as_input_table(
            name,
            ingest_reader.parquet(f"{folder}/{INGESTED_TABLES[name].name}"),
            STANDARD_SUFFIX,
        )
    # The file stream source accepts a single file only as a glob pattern.
    return reader.schema(TABLES[name]).parquet(f"{folder}/{{{name}.parquet}}")
