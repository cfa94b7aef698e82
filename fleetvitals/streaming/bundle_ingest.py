"""Parse collected files as they arrive, and keep an audit log of the files ingested from each bundle."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, when
from pyspark.sql.streaming import StreamingQuery

from fleetvitals.jobs.parallel import run_together
from fleetvitals.keys import BUNDLE_KEY
from fleetvitals.operators.catalog import (
    BUNDLE_FILE_PATTERN,
    SPOOL_KINDS,
    classify_files,
)
from fleetvitals.operators.servers import filesystem_usage
from fleetvitals.operators.spools import spool_rows
from fleetvitals.operators.workload import workload_grid
from fleetvitals.sources.schemas import TABLES
from fleetvitals.sources.versioned_table import keep_latest_by
from fleetvitals.streaming.batches import BatchLog, start_foreach_batch

_FILE_SCHEMA = "path string, site string, snapshot string"

SPOOL_ROWS = BatchLog(
    "spool_rows",
    f"""{_FILE_SCHEMA}, server string, instance_name string, kind string, row_no int,
    headings array<string>, cells array<string>""",
)
FILESYSTEM_ROWS = BatchLog(
    "filesystem_rows",
    f"""{_FILE_SCHEMA}, server string, row_no int, filesystem string, size string, used string, avail string,
    use_text string, mounted_on string, use_pct int""",
)
WORKLOAD_ROWS = BatchLog(
    "workload_rows",
    f"{_FILE_SCHEMA}, server string, instance_name string, row_no int, section string, cells array<string>",
)
UNMATCHED_FILES = BatchLog("stray_files", TABLES["bundle_files"])
INGEST_AUDIT = BatchLog(
    "receipts",
    f"{_FILE_SCHEMA}, kind string, n_bytes bigint, n_rows bigint, modified_at timestamp_ntz",
)

PARSERS = {
    SPOOL_ROWS: lambda files: spool_rows(files).where(col("row_no").isNotNull()),
    FILESYSTEM_ROWS: filesystem_usage,
    WORKLOAD_ROWS: workload_grid,
}
PARSED_KINDS = (*SPOOL_KINDS, "fs", "awr")


def ingest_batch(files: DataFrame, batch_id: int, dest: str) -> None:
    """Write a batch's parsed rows, quarantine files with unmatched paths, and append an audit record per file."""
    spark = files.sparkSession

    def parse_and_append(table: BatchLog) -> DataFrame:
        table.append(PARSERS[table](files), dest, batch_id)
        return table.read(spark, dest, batch_id).select("path")

    _, *parsed_dfs = run_together(
        spark,
        lambda: UNMATCHED_FILES.append(
            files.where(~col("path").rlike(BUNDLE_FILE_PATTERN)), dest, batch_id
        ),
        *[partial(parse_and_append, table) for table in PARSERS],
    )
    audit_records = (
        classify_files(files)
        .withColumn("n_bytes", coalesce(length("content"), lit(0)).cast("long"))
        .join(
            reduce(DataFrame.union, parsed_dfs).groupBy("path").count(), "path", "left"
        )
        .withColumn(
            "n_rows", when(col("kind").isin(*PARSED_KINDS), coalesce("count", lit(0)))
        )
    )
    INGEST_AUDIT.append(audit_records, dest, batch_id)


def start(files: DataFrame, dest: str, every: str | None = None) -> StreamingQuery:
    """Start the streaming query over `bundle_files`."""
    return start_foreach_batch(
        files, dest, "bundle_ingest", partial(ingest_batch, dest=dest), every
    )


def read(spark: SparkSession, dest: str) -> DataFrame:
    """Return file, byte and parsed row counts per bundle and kind, using the latest audit record for each path."""
    return (
        keep_latest_by("path")(
            INGEST_AUDIT.read(spark, dest).withColumnRenamed("batch", "version")
        )
        .groupBy(*BUNDLE_KEY, "kind")
        .agg(
            count("*").alias("n_files"),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum("n_rows").alias("n_rows"),
            F.max("modified_at").alias("last_modified"),
        )
    )
