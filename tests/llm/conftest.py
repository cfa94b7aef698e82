"""Fixtures that build small corpora for the corpus operator tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row key data spans rest shard fingerprint group verdict score values gaps candidates scores redacted ids
    predicted hash node copies whole dims block value layout written said""".split()


@pytest.fixture(scope="session")
def table(spark: SparkSession):
    """Return a factory that builds a three-partition DataFrame from tuples, with extra columns to test name collisions."""

    def create_df(schema: str, rows: list[tuple]) -> DataFrame:
        spark_schema = StructType.fromDDL(schema)
        arrow_table = pa.Table.from_pylist(
            [dict(zip(spark_schema.names, row)) for row in rows],
            to_arrow_schema(spark_schema),
        )
        extra_columns = {
            name: lit(name)
            for name in CONFLICTING_COLUMNS
            if name not in spark_schema.names
        }
        return (
            spark.createDataFrame(arrow_table, spark_schema)
            .repartition(3)
            .withColumns(extra_columns)
        )

    return create_df


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs."""
    return lambda rows: table("doc_id long, text string", list(rows))


@pytest.fixture(scope="session")
def sample_rows(sample_dir: Path):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(sample_dir / f"{name}.parquet").to_pylist()
