"""Health check queries for databases and servers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetvitals.jobs import histories, listings
from fleetvitals.keys import BUNDLE_KEY
from fleetvitals.operators import (
    catalog,
    growth,
    log_switches,
    servers,
    spools,
    verdicts,
)
from fleetvitals.session import scratch_folder
from fleetvitals.sources.fleet import Fleet


def _run_database_check(
    spark: SparkSession, data_dir: str, check: verdicts.Check
) -> DataFrame:
    fleet = Fleet.at(spark, data_dir)
    files = fleet.table("bundle_files")
    topology = fleet.table("topology")
    readings = verdicts.spool_readings(spools.spool_rows(files, [check.kind]), [check])
    results = verdicts.verdicts(
        catalog.list_bundles(files), topology, readings, [check], by_instance=True
    )
    return results.drop("check_name", "n_rows").withColumnRenamed("entity", "db_name")


def size_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each database's physical and logical size with the previous bundle."""
    fleet = Fleet.at(spark, data_dir)
    files = fleet.table("bundle_files")
    sizes = spools.spool_rows(files, catalog.SIZE_KINDS)
    return growth.size_growth(
        catalog.list_bundles(files), fleet.table("topology"), sizes
    )


def check_tablespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each database for tablespaces above 80 percent of their maximum size."""
    return _run_database_check(spark, data_dir, verdicts.tablespace_check())


def check_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each database for recent backups that did not complete."""
    return _run_database_check(spark, data_dir, verdicts.backup_check())


def check_standby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each database's primary and standby are in sync."""
    return _run_database_check(spark, data_dir, verdicts.standby_check())


def check_asm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for ASM disk groups above 80 percent usage. All databases at a site share the verdict."""
    return _run_database_check(spark, data_dir, verdicts.asm_check())


def check_filesystems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each server for filesystems above 70 percent usage."""
    fleet = Fleet.at(spark, data_dir)
    check = verdicts.filesystem_check()
    files = fleet.table("bundle_files")
    readings = verdicts.table_readings(
        servers.filesystem_usage(files), check, col("row_no")
    )
    results = verdicts.verdicts(
        catalog.list_bundles(files), fleet.table("topology"), readings, [check]
    )
    return results.drop("check_name", "n_rows").withColumnRenamed("entity", "server")


def check_cluster_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each server for cluster resources that should be online but are not."""
    return servers.check_cluster_resources(
        Fleet.at(spark, data_dir).table("bundle_files")
    )


def check_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each server for a listener that is down or cannot route connections to an instance."""
    return servers.check_listeners(Fleet.at(spark, data_dir).table("bundle_files"))


def check_log_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each database for redo logs that fill more often than every five minutes, and recommend a log size."""
    fleet = Fleet.at(spark, data_dir)
    return log_switches.check_log_switches(
        fleet.table("archived_logs"), fleet.table("db_captures"), fleet.view("logs")
    )


def view_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tablespace, backup, standby and disk group verdicts directly from the exported views, without spools.

    The standby verdict is based on `standby_gap`, so it reports "in-sync" even if another thread has applied no
    logs. Use `unapplied_log_ranges` and `listing_blind_spots` to find such threads.
    """
    fleet = Fleet.at(spark, data_dir)
    inputs = {
        name: listings.DATABASE_LISTINGS[name].rows(fleet)
        for name in listings.LISTING_BY_CHECK_KIND.values()
    }
    bundles = fleet.table("db_captures").select(*BUNDLE_KEY).distinct()
    return listings.evaluate_listing_checks(
        bundles, fleet.table("topology"), inputs, listings.VIEW_CHECKS
    ).drop("n_rows")


def verdict_history(
    spark: SparkSession, data_dir: str, dest: str | None = None, since: str = ""
) -> DataFrame:
    """Merge all verdicts into a history table that records when each status began."""
    fleet = Fleet.at(spark, data_dir)
    dest = dest or scratch_folder(spark, "history")
    files = fleet.table("bundle_files")
    checks = verdicts.STANDARD_CHECKS
    spool_rows = spools.spool_rows(
        files, [check.kind for check in checks if check.kind in catalog.SPOOL_KINDS]
    )
    results = verdicts.file_verdicts(
        catalog.list_bundles(files),
        fleet.table("topology"),
        spool_rows,
        servers.filesystem_usage(files),
        checks,
    )
    histories.merge_verdict_history(results.where(col("snapshot") >= since), dest)
    return histories.read_verdict_history(spark, dest)
