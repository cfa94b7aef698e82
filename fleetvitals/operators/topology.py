"""Each site's databases and servers, derived from the topology table of instances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from fleetvitals.keys import DATABASE_KEY
from fleetvitals.operators.skew import splittable_join


def site_databases(topology: DataFrame) -> DataFrame:
    return topology.select(*DATABASE_KEY).distinct()


def site_servers(topology: DataFrame) -> DataFrame:
    """Return one row per site and server; `has_crs` indicates whether the server reports cluster resources."""
    return topology.groupBy("site", "server").agg(bool_or("has_crs").alias("has_crs"))


def with_first_database(df: DataFrame) -> DataFrame:
    """Add `first_db_name`, the site's minimum `db_name`. That database is used to report the site's shared storage."""
    return splittable_join(
        df, df.groupBy("site").agg(F.min("db_name").alias("first_db_name")), ["site"]
    )


def with_role(df: DataFrame, topology: DataFrame) -> DataFrame:
    """Add each database's `db_role`: operating, reporting, archiving or, if none is listed, 'unknown'."""
    roles = topology.groupBy(*DATABASE_KEY).agg(F.min("db_role").alias("db_role"))
    return splittable_join(df, roles, DATABASE_KEY, "left").fillna(
        {"db_role": "unknown"}
    )
