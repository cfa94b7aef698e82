"""Versioned merge-on-read Parquet tables for history and streaming state."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, pmod, struct

from fleetvitals.operators.skew import (
    copartitioned_join,
    repartition_by_row_count,
    splittable_join,
)
from fleetvitals.sources.folders import glob
from fleetvitals.sources.formats import WRITE_OPTIONS
from fleetvitals.sources.schemas import column_names, empty_dataframe

_log = logging.getLogger(__name__)

# Every 8th version compacts the previous 7, every 64th the previous 63, and so on.
_COMPACTION_SPANS = [8**level for level in range(6, -1, -1)]
_BUCKETS = 1 << 16


def keep_latest_by(*key_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `combine` function with upsert semantics: it keeps the row with the highest version for each key."""

    def combine(df: DataFrame) -> DataFrame:
        values = struct(*[column for column in df.columns if column not in key_columns])
        return (
            df.groupBy(*key_columns)
            .agg(max_by(values, "version").alias("newest"))
            .select(*key_columns, "newest.*")
        )

    return combine


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table stored under `root/name/version=N`.

    A merge writes only its own rows as a new version and never modifies existing files. `combine` reduces rows from
    multiple versions, identified by a `version` column, to one row per key. It is applied on read and during
    compaction, which keeps both the number of versions to read and the number of rewrites per row logarithmic.

    A version is committed once Spark writes its `_SUCCESS` marker, so an interrupted merge is invisible to readers.
    Rows are sorted by a hash of `lookup_key`, so that `read_related` can skip most of the data.

    Set `bounded_keys` if the number of rows per `lookup_key` is bounded and `combine` groups by a superset of that
    key. Rows are then repartitioned by `lookup_key`, so that per-task memory does not grow with the table.
    """

    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    lookup_key: Sequence[str] = ("site",)
    bounded_keys: bool = False

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the table as of its latest committed version. The result is empty before the first merge."""
        paths = list(_live_versions(spark, f"{root}/{self.name}").values())
        df = self._stored(spark, paths).drop("bucket")
        if len(paths) > 1:
            df = self.combine(
                repartition_by_row_count(df, self.lookup_key, df.count())
                if self.bounded_keys
                else df
            )
        return df.select(*column_names(self.schema))

    def read_related(self, lookup_df: DataFrame, root: str) -> DataFrame:
        """Read only the rows whose `lookup_key` appears in `lookup_df`."""
        spark = lookup_df.sparkSession
        if not (paths := list(_live_versions(spark, f"{root}/{self.name}").values())):
            return empty_dataframe(spark, self.schema)
        buckets = ", ".join(
            str(bucket)
            for (bucket,) in lookup_df.select(self._bucket()).distinct().collect()
        )
        candidates = (
            self._stored(spark, paths)
            .where(f"bucket IN ({buckets or 'NULL'})")
            .drop("bucket")
        )
        keys = lookup_df.select(*self.lookup_key).distinct()
        if self.bounded_keys:
            matched = copartitioned_join(
                candidates, keys, self.lookup_key, candidates.count()
            )
        else:
            matched = splittable_join(candidates, keys, self.lookup_key, "left_semi")
        return (self.combine(matched) if len(paths) > 1 else matched).select(
            *column_names(self.schema)
        )

    def exists(self, spark: SparkSession, root: str) -> bool:
        return bool(_live_versions(spark, f"{root}/{self.name}"))

    def n_stored(self, spark: SparkSession, root: str) -> int:
        """Count the rows in all live versions, before `combine` is applied."""
        return self._stored(
            spark, list(_live_versions(spark, f"{root}/{self.name}").values())
        ).count()

    def merge(self, changes: DataFrame, root: str, at_most: int | None = None) -> None:
        """Merge `changes` into the table. With `bounded_keys`, they are counted first unless `at_most` gives a bound."""
        spark = changes.sparkSession
        columns = column_names(self.schema)
        live_versions = _live_versions(spark, f"{root}/{self.name}")
        next_version = max(live_versions, default=0) + 1
        span = next(span for span in _COMPACTION_SPANS if next_version % span == 0)
        to_compact = self._stored(
            spark,
            [
                path
                for version, path in live_versions.items()
                if version > next_version - span
            ],
        )
        version_col = lit(next_version).cast("long").alias("version")
        df = to_compact.drop("bucket").union(changes.select(*columns, version_col))
        if self.bounded_keys:
            n_changes = changes.count() if at_most is None else at_most
            df = repartition_by_row_count(
                df, self.lookup_key, to_compact.count() + n_changes
            )
        (
            self.combine(df)
            .select(*columns, version_col, self._bucket())
            .sortWithinPartitions("bucket")
            .write.options(**WRITE_OPTIONS["parquet"])
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(f"{root}/{self.name}/version={next_version}/{uuid.uuid4().hex}")
        )
        _log.info("merged version %d of %s/%s", next_version, root, self.name)

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.lookup_key), lit(_BUCKETS)).alias("bucket")

    def _stored(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, version bigint, bucket int"
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )


def superseded_folders(spark: SparkSession, table_path: str) -> list[str]:
    """List the directories of a `VersionedTable` that are not live, for a retention job to delete between merges."""
    return sorted(
        set(glob(spark, f"{table_path}/version=*/*"))
        - set(_live_versions(spark, table_path).values())
    )


def _live_versions(spark: SparkSession, table_path: str) -> dict[int, str]:
    """Map each committed version not yet compacted into a later one to its path.

    Versions are probed by number to avoid listing the table directory.
    """
    live_versions, version = {}, 0
    for span in _COMPACTION_SPANS:
        while success_markers := glob(
            spark, f"{table_path}/version={version + span}/*/_SUCCESS"
        ):
            version += span
            live_versions[version] = success_markers[0].removesuffix("/_SUCCESS")
    return live_versions
