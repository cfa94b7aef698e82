"""Session-scoped fixtures shared by all tests: the Spark session, input tables and cached query results."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession

from fleetvitals import build_session
from fleetvitals.plans.index import QUERIES
from fleetvitals.sources import small_files
from fleetvitals.sources.schemas import TABLES
from tests.odd_fleet import build_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def data_dir(sample_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write each input table as a directory of two files: the sample data and the edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    edge_cases = build_edge_case_tables()
    for name in TABLES:
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        table_path = tables_dir / f"{name}.parquet"
        table_path.mkdir()
        pq.write_table(sample, table_path / "sample.parquet")
        pq.write_table(
            pa.Table.from_pylist(edge_cases[name], sample.schema),
            table_path / "odd.parquet",
        )
    return str(tables_dir)


@contextmanager
def recorded_writes(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the `with` block, including staged ones."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write
    original_write_small_files = small_files._write

    def record_write(df: DataFrame) -> DataFrameWriter:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write.fget(df)

    def record_small_files_write(df: DataFrame, *args: object) -> None:
        record_write(df)
        original_write_small_files(df, *args)

    with (
        mock.patch.object(df_class, "write", property(record_write)),
        mock.patch.object(small_files, "_write", record_small_files_write),
    ):
        yield plans


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the final-stage task count of each Spark job started in the `with` block. The list is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in sorted(tracker.getJobIdsForGroup(job_group)):
        last_stage = sorted(tracker.getJobInfo(job_id).stageIds)[-1:]
        task_counts.append(
            sum(tracker.getStageInfo(stage_id).numTasks for stage_id in last_stage)
        )


class QueryResultCache:
    """Runs each query once and caches the result. Queries that accept `dest` get their own output directory."""

    def __init__(self, spark: SparkSession, data_dir: str, root: Path) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._root = root
        self.written_plans: dict[str, list[str]] = {}
        self.frame = cache(self._run)
        self.rows = cache(lambda name: self.frame(name).collect())

    def _run(self, name: str) -> DataFrame:
        query = QUERIES[name]
        options = (
            {"dest": str(self.dest(name))} if "dest" in query.__annotations__ else {}
        )
        with recorded_writes(self._spark) as self.written_plans[name]:
            return query(self._spark, self._data_dir, **options)

    def dest(self, name: str) -> Path:
        return self._root / name

    def where(self, name: str, /, **filters: object) -> list[Row]:
        return [
            row
            for row in self.rows(name)
            if all(row[column] == value for column, value in filters.items())
        ]

    def pick(self, name: str, columns: str, /, **filters: object) -> list[tuple]:
        """Select the space-separated `columns` from the rows matching `filters`, sorted with nulls last."""
        selected = [
            tuple(row[column] for column in columns.split())
            for row in self.where(name, **filters)
        ]
        return sorted(
            selected, key=lambda row: [(value is None, value) for value in row]
        )


@pytest.fixture(scope="session")
def results(
    spark: SparkSession, data_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> QueryResultCache:
    return QueryResultCache(spark, data_dir, tmp_path_factory.mktemp("results"))


@pytest.fixture(scope="session")
def make_table(spark: SparkSession, sample_dir: Path):
    """Return a factory that builds a DataFrame with an input table's schema from dictionaries."""

    def create_df(name: str, rows: list[dict]) -> DataFrame:
        schema = pq.read_schema(sample_dir / f"{name}.parquet")
        return spark.createDataFrame(pa.Table.from_pylist(rows, schema), TABLES[name])

    return create_df
