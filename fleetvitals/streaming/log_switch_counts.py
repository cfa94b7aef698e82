"""Maintain hourly log switch counts, deduplicating switches across overlapping listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fleetvitals.keys import DATABASE_KEY
from fleetvitals.operators.log_switches import distinct_switches, hourly_switches
from fleetvitals.sources.versioned_table import VersionedTable, keep_latest_by
from fleetvitals.streaming.batches import start_foreach_batch

_DAY_KEY = [*DATABASE_KEY, "day"]

SWITCHES = VersionedTable(
    "seen_switches",
    """site string, db_name string, day date, resetlogs_change bigint, thread_no bigint, sequence_no bigint,
    first_time timestamp_ntz""",
    lambda switches: distinct_switches(switches, _DAY_KEY),
    lookup_key=_DAY_KEY,
)
COUNTS = VersionedTable(
    "log_switch_counts",
    "site string, db_name string, hour_start timestamp_ntz, switches bigint, n_threads bigint",
    keep_latest_by(*DATABASE_KEY, "hour_start"),
)


def count_batch(archived_logs: DataFrame, dest: str) -> None:
    """Merge a batch's switches, then recompute the hourly counts for the affected days."""
    switches = archived_logs.withColumn("day", col("first_time").cast("date"))
    SWITCHES.merge(switches, dest)
    COUNTS.merge(hourly_switches(SWITCHES.read_related(switches, dest)), dest)


def start(
    archived_logs: DataFrame, dest: str, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query over `archived_logs`."""
    return start_foreach_batch(
        archived_logs,
        dest,
        COUNTS.name,
        lambda batch, _: count_batch(batch, dest),
        every,
    )


def read(spark: SparkSession, dest: str) -> DataFrame:
    """Return the current number of switches, and of threads that switched, per database and clock hour."""
    return COUNTS.read(spark, dest)
