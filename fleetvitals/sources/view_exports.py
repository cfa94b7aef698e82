"""System views exported as CSV files with a header row, partitioned as `view_name=.../snapshot=...`."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from fleetvitals.sources.schemas import TABLES, column_names

PARTITION_COLUMNS = ["view_name", "snapshot"]


def write_view_exports(views: DataFrame, root: str) -> None:
    """Export a union of views to a new directory. Large (view, snapshot) partitions are split into multiple files."""
    views.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(
        *PARTITION_COLUMNS
    ).options(**WRITE_OPTIONS["csv"]).csv(root)


def read_view_exports(
    spark: SparkSession, root: str, table: str = "instance_views"
) -> DataFrame:
    """Read exported views losslessly, using the declared schema of `table`.

    Nulls and empty strings stay distinct, and filters on view or snapshot prune partitions. Reordered
    headers or values that do not match their column type fail the read rather than corrupt the data.
    """
    schema = TABLES[table]
    views = spark.read.options(
        mode="FAILFAST", enforceSchema="false", **READ_OPTIONS["csv"]
    ).csv(root, schema)
    columns = column_names(schema)
    return views.fillna(
        "", subset=[name for name in PARTITION_COLUMNS if name in columns]
    ).select(*columns)
