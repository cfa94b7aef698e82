"""Queries on sessions and instances."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.jobs import collect, listings
from fleetvitals.operators import estimates, sessions
from fleetvitals.session import scratch_folder
from fleetvitals.sources.fleet import Fleet


def collect_session_checks(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Write the six session listings for every instance and return their row counts."""
    return collect.collect_session_checks(
        Fleet.at(spark, data_dir), dest or scratch_folder(spark, "listings")
    )


def blocking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that are waiting on a blocking session."""
    return sessions.blocking_sessions(Fleet.at(spark, data_dir).table("db_sessions"))


def blocked_session_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocked sessions with their SQL statement."""
    fleet = Fleet.at(spark, data_dir)
    return sessions.blocked_session_sql(
        fleet.table("db_sessions"), fleet.view("sqlarea")
    )


def blocking_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root blocker of every blocking chain, and any deadlock cycles."""
    return sessions.blocking_chain_roots(Fleet.at(spark, data_dir).table("db_sessions"))


def inactive_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return idle sessions that still hold a server process."""
    fleet = Fleet.at(spark, data_dir)
    return sessions.inactive_sessions(
        fleet.table("db_sessions"), fleet.view("processes")
    ).drop("last_call_et")


def long_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfinished long-running operations with their SQL statement and remaining time."""
    fleet = Fleet.at(spark, data_dir)
    return sessions.long_operations(
        fleet.view("longops"), fleet.view("sqlarea"), fleet.table("db_sessions")
    )


def locked_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List locked objects and their lock holders per instance."""
    return listings.locked_objects(Fleet.at(spark, data_dir)).drop("sid")


def first_session_logon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logon time of each instance's first session."""
    return sessions.first_session_logon(Fleet.at(spark, data_dir).table("db_sessions"))


def instance_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's host and startup time, with its database's role and modes."""
    fleet = Fleet.at(spark, data_dir)
    return sessions.instance_uptime(fleet.table("db_captures"), fleet.view("instances"))


def parameter_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all parameters of every instance."""
    return Fleet.at(spark, data_dir).view("parameters")


def parameter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parameters that were added, removed or changed between snapshots."""
    return sessions.parameter_drift(parameter_listing(spark, data_dir))


def approx_distinct_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct statement counts per site and fleet-wide. High counts suggest missing bind variables."""
    return estimates.distinct_statements(Fleet.at(spark, data_dir).view("sqlarea"))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wait time percentiles per wait class."""
    return estimates.wait_percentiles(Fleet.at(spark, data_dir).table("db_sessions"))
