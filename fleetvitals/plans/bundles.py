"""Queries on the collected files."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.operators import (
    catalog,
    findings,
    heat,
    log_switches,
    servers,
    spools,
    workload,
)
from fleetvitals.sources.fleet import Fleet


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet.at(spark, data_dir).table("bundle_files")


def bundle_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every collected file with its site, snapshot, server, instance, database and kind."""
    fleet = Fleet.at(spark, data_dir)
    return catalog.bundle_catalog(fleet.table("bundle_files"), fleet.table("topology"))


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's current and previous bundle."""
    return catalog.latest_snapshots(_files(spark, data_dir))


def pick_artifact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the workload report for each instance and the latest CSV file in each bundle."""
    return catalog.pick_artifact(_files(spark, data_dir))


def artifact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file expected by the topology is present, empty or missing in each bundle."""
    fleet = Fleet.at(spark, data_dir)
    return catalog.artifact_coverage(
        fleet.table("bundle_files"), fleet.table("alert_lines"), fleet.table("topology")
    )


def unlisted_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List collected instances and review sheets that are missing from the topology and therefore from the report."""
    fleet = Fleet.at(spark, data_dir)
    return catalog.unlisted_inputs(
        fleet.table("bundle_files"),
        fleet.table("alert_reviews"),
        fleet.table("topology"),
    )


def raw_capture_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of raw text per cluster-resource or listener capture."""
    return servers.raw_captures(_files(spark, data_dir))


def log_switch_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bundles' log-switch CSV files into one typed table of hourly counts."""
    return log_switches.collected_switch_hours(_files(spark, data_dir))


def spool_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logical rows of all fixed-width spools, with wrapped lines rejoined."""
    return spools.spool_unwrap(_files(spark, data_dir))


def spool_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all fixed-width spools into one table of cells with their headers and numeric values."""
    return spools.spool_table_scan(_files(spark, data_dir))


def spooled_tablespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse tablespace spools into named, typed columns, for sites that provide no exported views."""
    return spools.spool_listing(_files(spark, data_dir), "tablespace")


def fs_usage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every server's filesystem listing into rows."""
    return servers.filesystem_usage(_files(spark, data_dir)).drop("path")


def awr_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the instance, host, snapshot and efficiency tables of every HTML workload report into rows of cells."""
    return workload.workload_grid(_files(spark, data_dir)).select(
        "path", "row_no", "section", "cells"
    )


def awr_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sub-tables of each instance's workload report, as shown in the health report."""
    return workload.split_grid(workload.chosen_grids(_files(spark, data_dir)))


def awr_efficiency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's efficiency percentages and their change since the previous report."""
    return workload.efficiency_trend(
        workload.grid_rows(workload.chosen_grids(_files(spark, data_dir)))
    )


def findings_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sections of all manually written findings documents."""
    sections = findings.findings_sections(
        findings.findings_documents(_files(spark, data_dir))
    )
    return sections.select("path", "section_key", "finding_type", "content")


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finding, or its fallback, for each of the fifteen report sections of every bundle."""
    files = _files(spark, data_dir)
    return findings.findings_report(
        catalog.list_bundles(files), findings.findings_documents(files)
    )


def heat_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cells of tablespace and log-switch tables from 0 to 1 within each file."""
    return heat.heat_scale(_files(spark, data_dir))
