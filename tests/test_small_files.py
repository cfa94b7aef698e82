"""Tests for tables stored as many small files. All test data is synthetic."""

from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from fleetvitals.session import LISTING_TASKS_SETTING
from fleetvitals.sources.bundle_table import BundleTable
from tests.comparison import assert_same_rows
from tests.conftest import counted_jobs
from tests.odd_fleet import DST_GAP_TIME, write_files
from tests.test_sources import EDGE_CASE_TEXTS

SITES = [
    "",
    "a",
    "a*",
    "{a,b}",
    "[a]",
    "a\\b",
    "a/b:c",
    " 100% +",
    "Zürich\n😀",
    "_a",
    "..",
]


@contextmanager
def through_hadoop():
    """Yield a set that records the names of tables whose per-bundle files are written through Hadoop."""
    table_names = set()
    with pytest.MonkeyPatch.context() as monkeypatch:
        for table_cls in [BundleTable, *BundleTable.__subclasses__()]:

            def spy_writer(table, rows, original_writer=table_cls._writer):
                table_names.add(table.name)
                return original_writer(table, rows)

            monkeypatch.setattr(table_cls, "_writer", spy_writer)
        yield table_names


@pytest.mark.parametrize("format", ["csv", "text", "parquet"])
def test_small_file_writer_matches_native_spark_writer(spark, tmp_path, format):
    indexed_texts = list(enumerate(EDGE_CASE_TEXTS))
    rows = [
        (SITES[n % len(SITES)], "01", text, n, DST_GAP_TIME, n % 2 == 0, text)
        for n, text in indexed_texts
    ]
    text_schema = "site string, snapshot string, first string"
    schema = f"{text_schema}, n int, ts timestamp_ntz, even boolean, last string"
    df = spark.createDataFrame(rows, schema)
    native_table = BundleTable(
        "own",
        text_schema if format == "text" else schema,
        ["-n"],
        format,
        few_rows=True,
    )
    small_table = replace(native_table, name="small", small_files=True)

    def read_files(table):
        folder = tmp_path / table.name
        return {
            (path.parent.relative_to(folder), path.suffix): path.read_bytes()
            for path in folder.glob("*/*/*")
        }

    for table in (native_table, small_table):
        table.append(df, str(tmp_path))
    assert read_files(small_table).keys() == read_files(native_table).keys() and (
        format == "parquet" or read_files(small_table) == read_files(native_table)
    )
    assert_same_rows(
        small_table.read(spark, str(tmp_path)).collect(),
        native_table.read(spark, str(tmp_path)).collect(),
    )


def test_partition_written_by_multiple_tasks_is_committed_atomically(spark, tmp_path):
    table = BundleTable(
        "t", "site string, snapshot string, n bigint", clustered=True, small_files=True
    )
    df = spark.range(0, 90_000, numPartitions=6).selectExpr(
        "'hot' AS site", "'1' AS snapshot", "id AS n"
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.append(df.where("n < 89999 OR raise_error('stopped')"), str(tmp_path))
    assert not table.exists(spark, str(tmp_path))
    table.seed(df, str(tmp_path))
    assert sorted(row.n for row in table.read(spark, str(tmp_path)).collect()) == list(
        range(90_000)
    )


def test_partition_discovery_uses_few_tasks_and_preserves_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    table = BundleTable("t", "site string, snapshot string, n int")
    write_files(
        tmp_path, {f"t/site={site}/snapshot=1/a.csv": b"n\n1\n" for site in range(100)}
    )
    with counted_jobs(session) as task_counts:
        df = table.read(session, str(tmp_path))
    assert task_counts == [3] and df.count() == 100
    assert session.conf.get(LISTING_TASKS_SETTING, None) is None
