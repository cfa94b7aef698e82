"""Queries on files, tablespaces, disk groups and schema objects."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.jobs import collect, listings
from fleetvitals.models.fill_forecast import fill_forecast
from fleetvitals.operators import objects, storage
from fleetvitals.session import scratch_folder
from fleetvitals.sources.fleet import Fleet


def collect_database_checks(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Write the nineteen storage, object, backup and redo listings for every database and return their row counts."""
    return collect.collect_database_checks(
        Fleet.at(spark, data_dir), dest or scratch_folder(spark, "listings")
    )


def database_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the physical and logical size of every database at every snapshot."""
    fleet = Fleet.at(spark, data_dir)
    return storage.database_sizes(fleet.table("data_files"), fleet.table("db_objects"))


def datafile_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current size, usage and maximum size of every permanent and temporary file."""
    return listings.datafile_usage(Fleet.at(spark, data_dir))


def datafile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals row of each database's file listing."""
    return storage.datafile_totals(datafile_usage(spark, data_dir))


def tablespace_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tablespaces that use at least 80 percent of their current size."""
    fleet = Fleet.at(spark, data_dir)
    return storage.tablespace_over_threshold(
        fleet.table("data_files"), fleet.view("free_space")
    )


def tablespace_max_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tablespace's usage relative to the maximum size of its files."""
    return listings.tablespace_max_usage(Fleet.at(spark, data_dir))


def tablespace_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare segment usage with allocated space for permanent and temporary tablespaces."""
    fleet = Fleet.at(spark, data_dir)
    return storage.tablespace_allocation(
        fleet.table("data_files"), fleet.table("db_objects")
    )


def tablespace_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tablespace's daily growth and the number of days until it is full."""
    fleet = Fleet.at(spark, data_dir)
    return fill_forecast(
        listings.tablespace_max_usage(fleet), fleet.table("db_captures")
    )


def asm_diskgroup_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capacity and percent used of every disk group."""
    return storage.diskgroup_usage(Fleet.at(spark, data_dir).view("diskgroups"))


def diskgroup_overcommit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each shared disk group has enough space for its files to grow to their maximum size."""
    fleet = Fleet.at(spark, data_dir)
    return storage.diskgroup_overcommit(
        fleet.view("diskgroups"), fleet.table("data_files")
    )


def asm_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ASM disks reported by each database."""
    return Fleet.at(spark, data_dir).view("disks")


def index_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every index with its table and extent settings."""
    return objects.index_extents(Fleet.at(spark, data_dir).table("db_objects"))


def invalid_object_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid objects by owner and type."""
    return objects.invalid_object_counts(Fleet.at(spark, data_dir).table("db_objects"))


def object_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List objects that were created, dropped, invalidated, repaired or resized, to explain growth and new errors."""
    return objects.object_changes(Fleet.at(spark, data_dir).table("db_objects"))
