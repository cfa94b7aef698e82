"""Tests for CSV exports, bundle tables and the scratch folder."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from fleetvitals import Fleet
from fleetvitals.session import scratch_folder
from fleetvitals.sources.bundle_table import BundleTable
from fleetvitals.sources.formats import CSV_BUFFER_CHARS
from fleetvitals.sources.staging import Staging
from fleetvitals.sources.view_exports import read_view_exports, write_view_exports
from tests.comparison import assert_same_rows
from tests.conftest import counted_jobs
from tests.odd_fleet import DST_GAP_TIME, write_files

# The edge cases are every concatenation of up to three of these fragments, plus null.
TEXT_FRAGMENTS = [
    "",
    " ",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\t",
    "\0",
    "\ufeff",
    "#",
    "N",
    "ö😀",
]
EDGE_CASE_TEXTS = [
    None,
    *sorted({"".join(fragments) for fragments in product(TEXT_FRAGMENTS, repeat=3)}),
]


def test_view_exports_round_trip_losslessly(spark, make_table, tmp_path):
    base_row = {
        "site": "s",
        "snapshot": "00250310",
        "db_name": "d",
        "inst_id": 1,
        "view_name": "sqlarea",
    }
    timestamps = [None, DST_GAP_TIME, DST_GAP_TIME.replace(microsecond=123456)]
    rows = [
        base_row | {"site": text or "s", "sql_text": text, "os_user_name": text}
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        base_row | {"view_name": "instances", "startup_time": ts, "sid": -(2**63)}
        for ts in timestamps
    ] * 2
    views_df = make_table("instance_views", rows)
    write_view_exports(views_df, str(tmp_path / "exports"))
    loaded_df = read_view_exports(spark, str(tmp_path / "exports"))
    assert loaded_df.dtypes == views_df.dtypes
    assert_same_rows(loaded_df.collect(), views_df.collect())


def test_values_round_trip_across_csv_parser_buffer_boundaries(spark, tmp_path):
    table = BundleTable(
        "t", "site string, snapshot string, n int, a string, b string", order=["n"]
    )
    edge_cases = [
        ('"\r\n"" ,', None),
        ("", " \\"),
        ("😀\0", "\r"),
        (None, "y" * 2 * CSV_BUFFER_CHARS),
    ]
    rows = [
        (str(offset), "01", n, *values)
        for offset in range(64)
        for n, values in enumerate(
            [("x" * (CSV_BUFFER_CHARS - offset), " "), *edge_cases]
        )
    ]
    df = spark.createDataFrame(rows, table.schema)
    table.replace(df, str(tmp_path), df.select("site", "snapshot"))
    assert_same_rows(table.read(spark, str(tmp_path)).collect(), df.collect())


def test_replace_clears_stale_partitions_of_bundle(spark, tmp_path):
    table = BundleTable(
        "t",
        "site string, snapshot string, role string, n int",
        folders=["site", "snapshot", "role"],
    )
    for values in [
        "('', '01', 'old', 1), ('a/b', '01', 'old', 2)",
        "('', '01', 'new', 3)",
    ]:
        df = spark.sql(f"VALUES {values} AS t(site, snapshot, role, n)")
        table.replace(df, str(tmp_path), df.select("site", "snapshot"))
    assert sorted(table.read(spark, str(tmp_path)).collect()) == [
        ("", "01", "new", 3),
        ("a/b", "01", "old", 2),
    ]


def test_table_loads_from_csv_file_and_reviews_are_optional(spark, tmp_path):
    header = "site,server,instance_name,db_name,inst_id,db_role,is_standby,runs_db_checks,has_crs"
    (tmp_path / "topology.csv").write_text(
        f"{header}\nnorth,DR,shopdr,shop,,,true,false,true\n"
    )
    fleet = Fleet.at(spark, str(tmp_path))
    assert fleet.table("topology").collect() == [
        ("north", "DR", "shopdr", "shop", None, None, True, False, True)
    ]
    assert fleet.table("alert_reviews").isEmpty()
    with pytest.raises(AnalysisException, match="alert_lines.parquet"):
        fleet.table("alert_lines")


def test_bundle_of_duplicate_rows_is_written_by_multiple_tasks(spark, tmp_path):
    table = BundleTable("t", "site string, snapshot string, n int", order=["n"])
    duplicates_df = spark.range(0, 3000, numPartitions=6).selectExpr(
        "'hot' AS site", "'1' AS snapshot", "7 AS n"
    )
    table.replace(duplicates_df, str(tmp_path), duplicates_df)
    assert len(list(tmp_path.glob("t/site=hot/snapshot=1/*.csv"))) > 1
    assert table.read(spark, str(tmp_path)).count() == 3000


def test_temporary_files_from_interrupted_write_are_not_committed(spark, tmp_path):
    table = BundleTable("t", "site string, snapshot string, n int")
    write_files(
        tmp_path,
        {
            "t/_temporary/0/task_1_0000_m_000000/site=a/snapshot=1/part-old.csv": b"n\n1\n"
        },
    )
    df = spark.sql("SELECT 'a' AS site, '1' AS snapshot, 1 AS n")
    table.replace(df, str(tmp_path), df)
    assert table.read(spark, str(tmp_path)).collect() == df.collect()


def test_read_prunes_partitions_of_unrequested_bundles(spark, tmp_path):
    table = BundleTable("t", "site string, snapshot string, n int", format="parquet")
    df = spark.sql(
        "VALUES ('a', '1', 1), ('a', '2', 2), ('b', '1', 3), ('b', '2', 4) AS t(site, snapshot, n)"
    )
    table.replace(df, str(tmp_path), df)
    for part_file in tmp_path.glob("t/site=a/snapshot=1/*.parquet"):
        part_file.write_text("deliberately corrupted, so that opening it fails")
    requested_df = df.where("n IN (2, 3)")
    with Staging(spark) as stage:
        assert sorted(
            table.read(spark, str(tmp_path), stage(requested_df)).collect()
        ) == sorted(requested_df.collect())


def test_read_lists_files_only_for_requested_snapshots(spark, tmp_path):
    table = BundleTable("t", "site string, snapshot string, n int")
    months = [f"{year}{month:02}01" for year in (2024, 2025) for month in range(1, 13)]
    write_files(
        tmp_path,
        {
            f"t/site={site}/snapshot={month}/a.csv": b"n\n1\n"
            for site in "ab"
            for month in months
        },
    )
    requested_df = spark.sql(
        "VALUES ('a', '20251201'), ('b', '20251101'), ('c', '20251201') AS t(site, snapshot)"
    )
    df = table.read(spark, str(tmp_path), requested_df)
    assert sorted(df.collect()) == [("a", "20251201", 1), ("b", "20251101", 1)]
    assert (
        len(df.inputFiles()) == 2
        and len(table.read(spark, str(tmp_path)).inputFiles()) == 48
    )


def test_read_handles_special_characters_in_bundle_paths(spark, tmp_path):
    table = BundleTable("t", "site string, snapshot string, n int")
    root = str(tmp_path / "a [b] {c}")
    sites = [
        "",
        "a",
        "a*",
        "{a,b}",
        "a}",
        "[a]",
        "a\\b",
        "a/b:c",
        " 100% +",
        "Zürich\n😀",
        "_a",
        "..",
    ]
    df = spark.createDataFrame(
        [(site, "1", n) for n, site in enumerate(sites)], table.schema
    )
    table.replace(df, root, df)
    requested_df = df.where("site != 'a'")
    assert sorted(table.read(spark, root, requested_df).collect()) == sorted(
        requested_df.collect()
    )


def test_replace_task_count_is_independent_of_table_size(spark, tmp_path):
    table = BundleTable(
        "t",
        "site string, snapshot string, role string, n int",
        folders=["site", "snapshot", "role"],
    )

    def count_replace_tasks(n_other_bundles: int) -> list[int]:
        root = tmp_path / str(n_other_bundles)
        df = spark.sql("SELECT '0' AS site, '1' AS snapshot, 'new' AS role, 2 AS n")
        write_files(
            root,
            {
                f"t/site={site}/snapshot=1/role=old/a.csv": b"n\n1\n"
                for site in range(n_other_bundles + 1)
            },
        )
        # This folder conflicts with the partition layout, so partition discovery fails if Spark lists it.
        write_files(root, {"t/site=1/out_of_layout=1/a.csv": b"n\n1\n"})
        with counted_jobs(spark) as task_counts:
            table.replace(df, str(root), df.select("site", "snapshot"))
        assert table.read(spark, str(root), df).collect() == df.collect()
        return sorted(task_counts)

    assert count_replace_tasks(1000) == count_replace_tasks(1)


def test_seed_does_not_modify_existing_files(spark, tmp_path):
    table = BundleTable("t", "site string, snapshot string, text string", format="text")
    existing_files = {
        "t/site=a/snapshot=1/mine.txt": b"edited",
        "t/site=b/snapshot=1/_hidden.txt": b"work in progress",
    }
    write_files(tmp_path, existing_files)
    templates_df = spark.sql(
        "SELECT explode(array('a', 'b')) AS site, '1' AS snapshot, 'template' AS text"
    )
    for _ in range(2):
        table.seed(templates_df, str(tmp_path))
    assert sorted(table.read(spark, str(tmp_path)).collect()) == [
        ("a", "1", "edited"),
        ("b", "1", "template\n"),
    ]
    assert {
        path: (tmp_path / path).read_bytes() for path in existing_files
    } == existing_files


def test_manually_emptied_partitions_are_treated_as_missing(spark, tmp_path):
    table = BundleTable("t", "site string, snapshot string, text string", format="text")
    (tmp_path / "t/site=a/snapshot=1").mkdir(parents=True)
    assert table.read(spark, str(tmp_path)).isEmpty()
    write_files(tmp_path, {"t/site=a/snapshot=1/cleared.txt": b""})
    table.seed(
        spark.sql("SELECT 'a' AS site, '1' AS snapshot, 'template' AS text"),
        str(tmp_path),
    )
    assert table.read(spark, str(tmp_path)).collect() == [("a", "1", "template\n")]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "any")
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert scratch_folder(configured_session, "any").startswith("hdfs:///shared/any-")


def test_staging_uses_scratch_folder_and_deletes_only_stale_tables(spark):
    with Staging(spark) as stage:
        staged_dfs = [stage(spark.range(3)), stage(spark.range(5))]
        stale_dir, latest_dir = (
            Path(urlparse(df.inputFiles()[0]).path).parent for df in staged_dfs
        )
        stage.keep_latest()
    assert latest_dir.parent == Path(urlparse(scratch_folder(spark, "any")).path).parent
    assert not stale_dir.exists() and staged_dfs[1].count() == 5
