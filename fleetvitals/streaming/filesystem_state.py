"""Maintain the latest and peak usage of each mount point as filesystem listings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    flatten,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fleetvitals.operators.servers import filesystem_usage
from fleetvitals.sources.versioned_table import VersionedTable
from fleetvitals.streaming.batches import start_foreach_batch

MOUNT_KEY = ["site", "server", "mounted_on"]


def _merge_state(seen: DataFrame) -> DataFrame:
    return seen.groupBy(*MOUNT_KEY).agg(
        F.max("latest").alias("latest"),
        F.max("peak_use_pct").alias("peak_use_pct"),
        array_distinct(flatten(collect_set("full_in"))).alias("full_in"),
    )


STATE = VersionedTable(
    "filesystem_state",
    """site string, server string, mounted_on string,
    latest struct<snapshot: string, row_no: int, filesystem: string, use_pct: int>,
    peak_use_pct int, full_in array<string>""",
    _merge_state,
)


def merge_batch(files: DataFrame, dest: str, percent: int = 70) -> None:
    """Merge a batch's listings. Max and set aggregations make the merge idempotent and order-independent."""
    updates = filesystem_usage(files).select(
        *MOUNT_KEY,
        struct("snapshot", "row_no", "filesystem", "use_pct").alias("latest"),
        col("use_pct").alias("peak_use_pct"),
        when(col("use_pct") > percent, array("snapshot")).alias("full_in"),
    )
    STATE.merge(updates, dest)


def start(
    files: DataFrame, dest: str, every: str | None = None, percent: int = 70
) -> StreamingQuery:
    """Start the streaming query over `bundle_files`, counting the snapshots in which a mount's usage exceeds `percent`."""
    return start_foreach_batch(
        files,
        dest,
        STATE.name,
        lambda batch, _: merge_batch(batch, dest, percent),
        every,
    )


def read(spark: SparkSession, dest: str) -> DataFrame:
    """Return each mount point's latest usage, peak usage and number of snapshots above the threshold."""
    return STATE.read(spark, dest).select(
        *MOUNT_KEY,
        col("latest.snapshot").alias("last_snapshot"),
        "latest.filesystem",
        "latest.use_pct",
        "peak_use_pct",
        size("full_in").cast("long").alias("snapshots_over"),
    )
