"""Log-switch job that exports a day-by-hour matrix per database, partitioned by bundle and database role."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.keys import BUNDLE_KEY
from fleetvitals.operators.log_switches import HOUR_COLUMNS, log_switch_matrix
from fleetvitals.operators.topology import with_role
from fleetvitals.sources.bundle_table import BundleTable
from fleetvitals.sources.fleet import Fleet

LOG_SWITCHES = BundleTable(
    "log_switches",
    "site string, snapshot string, db_name string, db_role string, day date, "
    + ", ".join(f"{hour} bigint" for hour in HOUR_COLUMNS),
    order=["day", "db_name"],
    folders=[*BUNDLE_KEY, "db_role"],
    few_rows=True,
    small_files=True,
)


def export_log_switches(fleet: Fleet, dest: str, days: int = 40) -> None:
    """Write the matrices as CSV, partitioned by bundle and role. Databases with the same role share a partition."""
    captures = fleet.table("db_captures")
    matrix = with_role(
        log_switch_matrix(fleet.table("archived_logs"), captures, days),
        fleet.table("topology"),
    )
    LOG_SWITCHES.replace(matrix, dest, captures.select(*BUNDLE_KEY).distinct())


def read_log_switches(spark: SparkSession, dest: str) -> DataFrame:
    """Read all stored matrices, coalesced to the number of shuffle partitions to match the write parallelism.

    Spark assigns each file an open cost of several megabytes, so it would otherwise launch a task per few small files.
    """
    return LOG_SWITCHES.read(spark, dest).coalesce(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
