"""Maintain each redo thread's current and maximum standby gap as archived log records arrive.

The state stores each thread's highest archived and applied sequence numbers per snapshot rather than its gaps,
so a transient gap caused by a partially delivered capture is not retained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from fleetvitals.keys import DATABASE_KEY
from fleetvitals.operators.redo import thread_positions
from fleetvitals.sources.versioned_table import VersionedTable
from fleetvitals.streaming.batches import start_foreach_batch

THREAD_KEY = [*DATABASE_KEY, "thread_no"]


def _merge_state(seen: DataFrame) -> DataFrame:
    return seen.groupBy(*THREAD_KEY, "snapshot").agg(
        *[F.max(name).alias(name) for name in ("primary_seq", "standby_seq")]
    )


STATE = VersionedTable(
    "standby_state",
    "site string, db_name string, thread_no bigint, snapshot string, primary_seq bigint, standby_seq bigint",
    _merge_state,
)


def merge_batch(archived_logs: DataFrame, captures: DataFrame, dest: str) -> None:
    """Merge a batch's sequence numbers. Max aggregation makes the merge idempotent and order-independent."""
    STATE.merge(thread_positions(archived_logs, captures), dest)


def start(
    archived_logs: DataFrame, captures: DataFrame, dest: str, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query over `archived_logs`; `captures` is a static DataFrame."""
    return start_foreach_batch(
        archived_logs,
        dest,
        STATE.name,
        lambda batch, _: merge_batch(batch, captures, dest),
        every,
    )


def read(spark: SparkSession, dest: str) -> DataFrame:
    """Return the latest gap, maximum gap and number of lagging snapshots for each thread with an applied log."""
    latest = F.max(
        struct(
            col("snapshot").alias("last_snapshot"), "primary_seq", "standby_seq", "gap"
        )
    )
    return (
        STATE.read(spark, dest)
        .where(col("standby_seq").isNotNull())
        .withColumn("gap", col("primary_seq") - col("standby_seq"))
        .groupBy(*THREAD_KEY)
        .agg(
            latest.alias("latest"),
            F.max("gap").alias("worst_gap"),
            count_if(col("gap") > 0).alias("snapshots_behind"),
        )
        .select(*THREAD_KEY, "latest.*", "worst_gap", "snapshots_behind")
    )
