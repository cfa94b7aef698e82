"""Intermediate tables in the shared scratch directory.

Staging computes a DataFrame once, writes it to shared storage and reads it back. Unlike a cache, a staged
table survives executor loss, truncates lineage in iterative jobs and gives the planner accurate size statistics.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.session import scratch_folder
from fleetvitals.sources.folders import resolve_hadoop_path
from fleetvitals.sources.formats import WRITE_OPTIONS


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**WRITE_OPTIONS["parquet"]).parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Stage a table that a returned DataFrame depends on. Like a checkpoint, it is left in the scratch directory."""
    return _write_and_read(df, scratch_folder(df.sparkSession, "staged"))


class Staging:
    """Context manager that stages each table in a new directory and deletes those directories on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own_folders: list[str] = []

    def __enter__(self) -> "Staging":
        return self

    def __call__(self, df: DataFrame) -> DataFrame:
        return _write_and_read(df, self.new_folder())

    def new_folder(self) -> str:
        """Return a directory path that does not exist yet, and register it for cleanup on exit."""
        path = scratch_folder(self._spark, "staged")
        self._own_folders.append(path)
        return path

    def keep_latest(self) -> None:
        """Exclude the most recently staged table from cleanup, so it can be returned as the result."""
        self._own_folders.pop()

    def __exit__(self, *exc_info: object) -> None:
        for path in self._own_folders:
            fs, hadoop_path = resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
