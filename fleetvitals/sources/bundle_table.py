"""Result tables partitioned by site and snapshot.

Operations on specific bundles access their partition directories directly, so cost does not grow with table size.
"""

import logging
import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    spark_partition_id,
    split,
    struct,
    to_csv,
    transform,
    when,
)

from fleetvitals.functions.columns import sort_order
from fleetvitals.keys import BUNDLE_KEY
from fleetvitals.operators.skew import splittable_join
from fleetvitals.session import few_listing_tasks
from fleetvitals.sources.folders import (
    as_pattern,
    existing_paths,
    exists,
    has_data_files,
    mounted_path,
)
from fleetvitals.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from fleetvitals.sources.schemas import column_names, empty_dataframe
from fleetvitals.sources.small_files import (
    DEFAULT_PARTITION_NAME,
    PARTITION_ESCAPE_PATTERN,
    write_lines,
    write_parquet,
)
from fleetvitals.sources.staging import Staging

_log = logging.getLogger(__name__)

_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)
_FOLDER_NAMES_LOCK = Lock()


def partition_path(keys: Sequence[str]) -> Column:
    """Build a row's partition path, such as `site=north/snapshot=20250310`, using Spark's escaping rules."""

    def escape_char(char: Column) -> Column:
        return when(
            char.rlike(PARTITION_ESCAPE_PATTERN), format_string("%%%02X", F.ascii(char))
        ).otherwise(char)

    def encode_value(key: str) -> Column:
        escaped = array_join(transform(split(key, ""), escape_char), "")
        return when(col(key) != "", escaped).otherwise(DEFAULT_PARTITION_NAME)

    return format_string(
        "/".join(f"{key}=%s" for key in keys), *map(encode_value, keys)
    )


@lru_cache(maxsize=4)
def _folder_names(bundles: DataFrame, keys: tuple[str, ...]) -> list[str]:
    """Collect one partition path per bundle (smaller than Spark's own file index), cached across a job's tables."""
    return sorted(
        name
        for (name,) in bundles.select(*keys)
        .distinct()
        .select(partition_path(keys))
        .collect()
    )


@dataclass(frozen=True)
class BundleTable:
    """A partitioned table under `root/name/site=.../snapshot=...`, overwritten one whole bundle at a time.

    `folders` lists the partition columns. The first non-partition column of `schema` must never be null:
    a null there marks a placeholder row, which represents an empty partition and is filtered out on read.
    If the table is not partitioned by `snapshot`, operations apply to whole sites instead of bundles.

    `clustered`: rows are already grouped by bundle, so they are written without a shuffle.
    If `order` is also empty, each partition's rows are assumed to be contiguous and the sort is skipped too.
    `few_rows`: each partition has only a few rows per database or instance, so one task writes it as one file.
    `small_files`: file creation dominates the write cost, so appends to a mounted filesystem bypass Hadoop.
    """

    name: str
    schema: str
    order: Sequence[str] = ()
    format: str = "csv"
    folders: Sequence[str] = tuple(BUNDLE_KEY)
    clustered: bool = False
    few_rows: bool = False
    small_files: bool = False

    def exists(
        self, spark: SparkSession, root: str, bundles: DataFrame | None = None
    ) -> bool:
        """Return whether the table has any data files, optionally checking only `bundles`."""
        return bool(self._stored_paths(spark, root, bundles))

    def read(
        self, spark: SparkSession, root: str, bundles: DataFrame | None = None
    ) -> DataFrame:
        """Read the table. If `bundles` is given, list and read only their partitions.

        Returns an empty DataFrame if the table does not exist.
        """
        columns = column_names(self.schema)
        required_column = next(
            column for column in columns if column not in self.folders
        )
        df = self._load(
            spark,
            root,
            self._stored_paths(spark, root, bundles),
            self.format,
            self.schema,
        )
        return df.where(col(required_column).isNotNull()).select(*columns)

    def files(self, bundles: DataFrame, root: str) -> DataFrame:
        """Return the non-empty files of `bundles` with partition columns, `path`, `modificationTime` and `content`."""
        return self._files(
            bundles.sparkSession,
            root,
            self._stored_paths(bundles.sparkSession, root, bundles),
        )

    def holding(self, bundles: DataFrame, root: str, file_name: str) -> DataFrame:
        """Filter `bundles` to those containing `file_name`, even as an empty file that a scan would skip."""
        spark, table_path, paths = bundles.sparkSession, self._path(root), []
        if exists(spark, as_pattern(table_path)):
            with _FOLDER_NAMES_LOCK:
                partitions = _folder_names(bundles, tuple(self.folders))
            paths = existing_paths(
                spark,
                table_path,
                [f"{partition}/{file_name}" for partition in partitions],
            )
        matched_names = [
            path.removeprefix(f"{table_path}/").removesuffix(f"/{file_name}")
            for path in paths
        ]
        matched_df = spark.createDataFrame(
            pa.table({"folder": pa.array(matched_names, pa.string())})
        )
        return bundles.join(
            matched_df, partition_path(self.folders) == col("folder"), "left_semi"
        )

    def stored_folders(self, bundles: DataFrame, root: str) -> DataFrame:
        """Return the partitions of `bundles` that contain a non-empty file, without opening any files."""
        return self.files(bundles, root).select(*self.folders).distinct()

    def replace(self, df: DataFrame, root: str, bundles: DataFrame) -> None:
        """Overwrite the partitions of `bundles` with `df`, leaving all other bundles unchanged.

        Existing partitions of these bundles with no rows in `df` are overwritten with a placeholder. If `bundles`
        has additional partition columns, only the matching subpartitions are replaced. Range partitioning samples
        `df` first, so stage it if it is expensive to compute.
        """
        spark = df.sparkSession
        if not (stored_paths := self._stored_paths(spark, root, bundles)):
            self.append(df, root)
            return
        with Staging(spark) as stage:
            df = stage(df)
            stale_partitions = (
                self._files(spark, root, stored_paths)
                .select(*self.folders)
                .join(
                    bundles,
                    [name for name in self.folders if name in bundles.columns],
                    "left_semi",
                )
                .join(
                    df.select(*self.folders).distinct(), list(self.folders), "left_anti"
                )
                .distinct()
            )
            self._overwrite_folders(
                df.unionByName(stale_partitions, allowMissingColumns=True), root
            )

    def seed(self, df: DataFrame, root: str) -> None:
        """Append rows only for bundles that have no stored data yet. Existing files are not modified."""
        new_df = splittable_join(
            df, self.stored_folders(df, root), self.folders, "left_anti"
        )
        self.append(
            empty_dataframe(df.sparkSession, self.schema).unionByName(
                new_df, allowMissingColumns=True
            ),
            root,
        )

    def append(self, df: DataFrame, root: str) -> None:
        """Append `df` as new files alongside the existing files in each partition."""
        if self.small_files and (
            table_path := mounted_path(df.sparkSession, self._path(root))
        ):
            self._add_small_files(self._arranged(df), table_path)
        else:
            # A unique attempt ID prevents this append from committing files left behind by an aborted one.
            writer = self._writer(df).option(
                "mapreduce.job.application.attempt.id", secrets.randbits(31)
            )
            writer.save(self._path(root), mode="append")
        _log.info("added bundles to %s", self._path(root))

    def _overwrite_folders(self, df: DataFrame, root: str) -> None:
        self._writer(df).option("partitionOverwriteMode", "dynamic").save(
            self._path(root), mode="overwrite"
        )
        _log.info("replaced bundles in %s", self._path(root))

    def _add_small_files(self, df: DataFrame, table_path: str) -> None:
        data_columns = [name for name in df.columns if name not in self.folders]
        if self.format == "parquet":
            write_parquet(df, table_path, self.folders)
        elif self.format == "text":
            write_lines(df, table_path, self.folders, col(*data_columns), "txt")
        else:
            line = to_csv(struct(*data_columns), WRITE_OPTIONS["csv"])
            write_lines(
                df,
                table_path,
                self.folders,
                line,
                "csv",
                heading=",".join(data_columns),
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = self._arranged(df).write.format(self.format)
        return writer.options(**WRITE_OPTIONS[self.format]).partitionBy(*self.folders)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition and sort `df` for writing. Unless `clustered`, order also holds across a bundle's files by name.

        The source partition ID breaks ties, so even heavily duplicated rows are spread across many tasks.
        The task count is fixed because creating many directories is slow regardless of data volume.
        """
        sort_keys = [*self.folders, *sort_order(self.order)]
        num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if self.few_rows:
            df = df.repartition(num_tasks, *self.folders)
        elif not self.clustered:
            df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
                num_tasks, *sort_keys, "_origin"
            )
        if self.order or not self.clustered:
            df = df.sortWithinPartitions(*sort_keys)
        return df.select(*column_names(self.schema))

    def _stored_paths(
        self, spark: SparkSession, root: str, bundles: DataFrame | None
    ) -> list[str]:
        """Return the existing partition paths of `bundles` (the table path if None), or [] if none has data files."""
        paths = [self._path(root)]
        if bundles is not None and exists(spark, as_pattern(self._path(root))):
            with _FOLDER_NAMES_LOCK:
                partitions = _folder_names(
                    bundles, tuple(key for key in BUNDLE_KEY if key in self.folders)
                )
            paths = existing_paths(spark, self._path(root), partitions)
        return paths if any(has_data_files(spark, path) for path in paths) else []

    def _files(self, spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
        partition_schema = (
            empty_dataframe(spark, self.schema).select(*self.folders).schema.toDDL()
        )
        return self._load(
            spark, root, paths, "binaryFile", f"{_FILE_SCHEMA}, {partition_schema}"
        )

    def _load(
        self,
        spark: SparkSession,
        root: str,
        paths: list[str],
        file_format: str,
        schema: str,
    ) -> DataFrame:
        if not paths:
            return empty_dataframe(spark, schema)
        reader = spark.read.options(
            basePath=self._path(root), **self._read_options(file_format)
        )
        with few_listing_tasks(spark):
            df = reader.load(list(map(as_pattern, paths)), file_format, schema)
        # Spark reads an empty-string partition value back as null.
        return df.fillna("", subset=list(self.folders))

    def _read_options(self, file_format: str) -> dict[str, str]:
        return READ_OPTIONS[file_format]

    def _path(self, root: str) -> str:
        return f"{root}/{self.name}"
