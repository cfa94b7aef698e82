"""Persistent history tables for alerts, backups and verdicts.

Merges are idempotent and independent of the order in which snapshots arrive. Each writes roughly as much
data as it receives.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lag,
    lead,
    size,
    struct,
)

from fleetvitals.operators.alert_trends import EVENT_KEY
from fleetvitals.operators.backups import JOB
from fleetvitals.sources.versioned_table import VersionedTable, keep_latest_by

_BACKUP_STATE_COLUMNS = [
    "start_time",
    "end_time",
    "output_device_type",
    "input_type",
    "status",
]
_VERDICT_KEY = ["site", "check_name", "entity"]


def _deduplicate_events(sightings: DataFrame) -> DataFrame:
    """Deduplicate events across logs. Logs overlap, so take the maximum occurrence count rather than the sum."""
    snapshots = array_distinct(flatten(collect_list("snapshots")))
    return sightings.groupBy(*EVENT_KEY).agg(
        F.max("occurrences").alias("occurrences"), snapshots.alias("snapshots")
    )


def _merge_backup_observations(sightings: DataFrame) -> DataFrame:
    first = F.min(struct("first_snapshot", "first_status")).alias("first")
    last = F.max(struct("last_snapshot", *_BACKUP_STATE_COLUMNS)).alias("last")
    return sightings.groupBy(*JOB).agg(first, last).select(*JOB, "first.*", "last.*")


ALERT_HISTORY = VersionedTable(
    "alert_history",
    """site string, instance_name string, ts_text string, message string, ts timestamp_ntz,
    occurrences bigint, snapshots array<string>""",
    _deduplicate_events,
)
BACKUP_HISTORY = VersionedTable(
    "backup_history",
    """site string, db_name string, job_id bigint, first_snapshot string, last_snapshot string,
    start_time timestamp_ntz, end_time timestamp_ntz, output_device_type string, input_type string,
    status string, first_status string""",
    _merge_backup_observations,
)
VERDICT_HISTORY = VersionedTable(
    "verdict_history",
    "site string, check_name string, entity string, snapshot string, status string, n_offenders bigint",
    keep_latest_by(*_VERDICT_KEY, "snapshot"),
)


def merge_alert_history(events: DataFrame, dest: str) -> None:
    """Merge notable events into the alert history. `events` must cover complete logs."""
    counts_per_log = events.groupBy(*EVENT_KEY, "snapshot").agg(
        count("*").alias("occurrences")
    )
    ALERT_HISTORY.merge(counts_per_log.withColumn("snapshots", array("snapshot")), dest)


def read_alert_history(spark: SparkSession, dest: str) -> DataFrame:
    """Return one row per notable event, with its occurrence count and a summary of the snapshots containing it."""
    return ALERT_HISTORY.read(spark, dest).select(
        *EVENT_KEY,
        "occurrences",
        array_min("snapshots").alias("first_snapshot"),
        array_max("snapshots").alias("last_snapshot"),
        size("snapshots").cast("long").alias("n_snapshots"),
    )


def _to_backup_observations(jobs: DataFrame) -> DataFrame:
    """Convert each backup job row to a history record covering a single snapshot."""
    snapshot = col("snapshot")
    return jobs.select(
        *JOB,
        snapshot.alias("first_snapshot"),
        snapshot.alias("last_snapshot"),
        *_BACKUP_STATE_COLUMNS,
        col("status").alias("first_status"),
    )


def get_latest_backup_states(jobs: DataFrame) -> DataFrame:
    """Return the latest state of each backup job without writing to the history table."""
    return _merge_backup_observations(_to_backup_observations(jobs))


def merge_backup_history(jobs: DataFrame, dest: str) -> None:
    """Upsert backup jobs into the history. A late-arriving older snapshot never overwrites newer values."""
    BACKUP_HISTORY.merge(_to_backup_observations(jobs), dest)


def read_backup_history(spark: SparkSession, dest: str) -> DataFrame:
    """Return the latest state of each job; `status_changed` flags a status that differs from the first one seen."""
    status_changed = ~col("status").eqNullSafe(col("first_status"))
    return (
        BACKUP_HISTORY.read(spark, dest)
        .withColumn("status_changed", status_changed)
        .drop("first_status")
    )


def merge_verdict_history(verdicts: DataFrame, dest: str) -> None:
    """Upsert verdicts. Every snapshot is retained, so a late-arriving bundle can split or merge status intervals."""
    VERDICT_HISTORY.merge(verdicts, dest)


def read_verdict_history(spark: SparkSession, dest: str) -> DataFrame:
    """Return one row per interval of unchanged status (SCD Type 2), from `valid_from` until `valid_to`.

    `valid_to` is null for the current interval. Each window partition holds one row per snapshot.
    """
    key_window = Window.partitionBy(*_VERDICT_KEY)
    snapshot_window = key_window.orderBy("snapshot")
    return (
        VERDICT_HISTORY.read(spark, dest)
        .withColumn("changes", col("status") != lag("status").over(snapshot_window))
        .withColumn("run", count_if("changes").over(snapshot_window))
        .groupBy(*_VERDICT_KEY, "run", "status")
        .agg(
            F.min("snapshot").alias("valid_from"),
            count("*").alias("n_snapshots"),
            F.max("n_offenders").alias("max_offenders"),
        )
        .withColumn("valid_to", lead("valid_from").over(key_window.orderBy("run")))
        .select(
            *_VERDICT_KEY,
            "valid_from",
            "valid_to",
            "status",
            "n_snapshots",
            "max_offenders",
        )
    )
