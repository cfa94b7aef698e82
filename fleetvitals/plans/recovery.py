"""Queries on backups, redo logs, standby databases and log switches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetvitals.jobs import histories, listings, log_switch_export
from fleetvitals.keys import CAPTURE_KEY
from fleetvitals.models import load_rhythm
from fleetvitals.operators import (
    alert_logs,
    alert_trends,
    backups,
    log_switches,
    redo,
    topology,
    workload,
)
from fleetvitals.session import scratch_folder
from fleetvitals.sources.fleet import Fleet


def recent_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backup jobs from the four days before each capture, flagging those from the last three days."""
    return listings.recent_backups(Fleet.at(spark, data_dir)).drop("start_time")


def backup_history_merge(
    spark: SparkSession, data_dir: str, dest: str | None = None, since: str = ""
) -> DataFrame:
    """Upsert overlapping backup listings into a history table that holds each job's latest state."""
    dest = dest or scratch_folder(spark, "history")
    incoming_jobs = (
        Fleet.at(spark, data_dir).table("backup_jobs").where(col("snapshot") >= since)
    )
    histories.merge_backup_history(incoming_jobs, dest)
    return histories.read_backup_history(spark, dest)


def backup_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that a database logged around the time of each backup that did not complete."""
    fleet = Fleet.at(spark, data_dir)
    events = alert_trends.deduplicate_events(
        alert_logs.notable_events(fleet.table("alert_lines"))
    )
    jobs = histories.get_latest_backup_states(fleet.table("backup_jobs"))
    return backups.backup_failure_alerts(jobs, events, fleet.table("topology"))


def recovery_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each database's last successful backup and the redo that a restore would replay."""
    fleet = Fleet.at(spark, data_dir)
    return backups.recovery_exposure(
        *map(fleet.table, ["db_captures", "backup_jobs", "archived_logs"])
    )


def standby_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many redo logs the standby is behind, per thread."""
    return listings.standby_gap(Fleet.at(spark, data_dir))


def unapplied_log_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of redo logs that a standby has not applied, including sequence gaps and stalled threads."""
    fleet = Fleet.at(spark, data_dir)
    return redo.unapplied_log_ranges(
        *map(fleet.table, ["archived_logs", "db_captures", "topology"])
    )


def archive_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GB of redo archived per day in the week before each capture."""
    fleet = Fleet.at(spark, data_dir)
    return redo.archive_volume_daily(
        fleet.table("archived_logs"), fleet.table("db_captures")
    )


def redo_log_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the redo groups reported by each instance."""
    return Fleet.at(spark, data_dir).view("logs")


def redo_log_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the redo groups with their member files and sizes."""
    return redo.redo_log_members(Fleet.at(spark, data_dir).table("db_captures"))


def control_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the control files reported by each instance."""
    return Fleet.at(spark, data_dir).view("controlfiles")


def awr_snapshot_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the begin and end snapshots for each database's workload report."""
    return workload.snapshot_range(Fleet.at(spark, data_dir).table("db_captures"))


def log_switch_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role under which each capture's log switches are exported; 'unknown' means the topology lists none."""
    fleet = Fleet.at(spark, data_dir)
    return topology.with_role(
        fleet.table("db_captures"), fleet.table("topology")
    ).select(*CAPTURE_KEY, "db_role")


def log_switch_report(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Build a day-by-hour matrix of log switches per database, and export it as CSV under the database's role."""
    dest = dest or scratch_folder(spark, "log_switches")
    log_switch_export.export_log_switches(Fleet.at(spark, data_dir), dest)
    return log_switch_export.read_log_switches(spark, dest)


def log_switch_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours whose log-switch count is far above the preceding week's baseline."""
    return log_switches.log_switch_spikes(
        Fleet.at(spark, data_dir).table("archived_logs")
    )


def log_switch_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster databases by their daily write profile to find load-balancing opportunities."""
    return load_rhythm.cluster_profiles(
        load_rhythm.build_load_profiles(
            Fleet.at(spark, data_dir).table("archived_logs")
        )
    )
