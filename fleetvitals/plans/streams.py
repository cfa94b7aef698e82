"""Streaming jobs exposed as queries: each processes the available input, then returns its output table.

Rerunning a query with the same `dest` resumes from its checkpoint. If `every` is set to a trigger
interval, such as '5 minutes', the query keeps processing new input until the stream is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.session import scratch_folder
from fleetvitals.sources.fleet import Fleet, stream_table
from fleetvitals.streaming import (
    alert_counts,
    bundle_ingest,
    filesystem_state,
    log_switch_counts,
    standby_state,
)


def stream_bundle_ingest(
    spark: SparkSession,
    data_dir: str,
    dest: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse incoming files into output tables and maintain an ingestion ledger per bundle and file kind."""
    dest = dest or scratch_folder(spark, "stream")
    bundle_ingest.start(
        stream_table(spark, data_dir, "bundle_files"), dest, every
    ).awaitTermination()
    return bundle_ingest.read(spark, dest)


def stream_filesystem_state(
    spark: SparkSession,
    data_dir: str,
    dest: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the latest and peak usage of each mount point."""
    dest = dest or scratch_folder(spark, "stream")
    filesystem_state.start(
        stream_table(spark, data_dir, "bundle_files"), dest, every
    ).awaitTermination()
    return filesystem_state.read(spark, dest)


def stream_alert_counts(
    spark: SparkSession,
    data_dir: str,
    dest: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count total and notable alert blocks per hour."""
    dest = dest or scratch_folder(spark, "stream")
    alert_counts.start(
        stream_table(spark, data_dir, "alert_lines"), dest, every
    ).awaitTermination()
    return alert_counts.read(spark, dest)


def stream_log_switch_counts(
    spark: SparkSession,
    data_dir: str,
    dest: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count deduplicated log switches per database and hour."""
    dest = dest or scratch_folder(spark, "stream")
    log_switch_counts.start(
        stream_table(spark, data_dir, "archived_logs"), dest, every
    ).awaitTermination()
    return log_switch_counts.read(spark, dest)


def stream_standby_gap(
    spark: SparkSession,
    data_dir: str,
    dest: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the current and maximum standby gap of each redo thread."""
    dest = dest or scratch_folder(spark, "stream")
    captures = Fleet.at(spark, data_dir).table("db_captures")
    standby_state.start(
        stream_table(spark, data_dir, "archived_logs"), captures, dest, every
    ).awaitTermination()
    return standby_state.read(spark, dest)
