"""Tests that history tables reach the same final state regardless of snapshot arrival order."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, substring

from fleetvitals import Fleet
from fleetvitals.jobs import histories
from fleetvitals.plans import recovery, sql
from fleetvitals.sources.versioned_table import (
    VersionedTable,
    keep_latest_by,
    superseded_folders,
)
from fleetvitals.streaming import (
    alert_counts,
    filesystem_state,
    log_switch_counts,
    standby_state,
)
from tests.comparison import assert_same_rows, final_plan, run_sql
from tests.odd_fleet import MARCH, MAY, NOW, file_row, log_rows


def merge_out_of_order(merge_fn, df, dest):
    """Merge the odd months first, then the even months together with a replay of March."""
    month = substring("snapshot", 5, 2).cast("int")
    merge_fn(df.where(month % 2 == 1), dest)
    merge_fn(df.where((month % 2 == 0) | (month == 3)), dest)


def test_alert_history(spark, results, data_dir, tmp_path):
    columns = "site, snapshot, instance_name, ts_text, message"
    notable_query = f"SELECT {columns}, ts::VARCHAR AS ts FROM ({sql.build_statement('timed_blocks')}) WHERE is_notable"
    column_names, rows = run_sql(notable_query, data_dir)
    events_df = spark.createDataFrame(rows, column_names).withColumn(
        "ts", col("ts").cast("timestamp_ntz")
    )
    merge_out_of_order(histories.merge_alert_history, events_df, str(tmp_path))
    assert_same_rows(
        histories.read_alert_history(spark, str(tmp_path)).collect(),
        results.rows("alert_history_merge"),
    )


def test_backup_history(spark, results, data_dir, tmp_path):
    merge_out_of_order(
        histories.merge_backup_history,
        Fleet.at(spark, data_dir).table("backup_jobs"),
        str(tmp_path),
    )
    history_df = histories.read_backup_history(spark, str(tmp_path))
    assert_same_rows(history_df.collect(), results.rows("backup_history_merge"))


def test_history_merge_can_start_from_given_snapshot(
    spark, results, data_dir, tmp_path
):
    recent_rows = recovery.backup_history_merge(
        spark, data_dir, str(tmp_path), since="20250501"
    ).collect()
    assert recent_rows and min(row.first_snapshot for row in recent_rows) >= "20250501"
    full_history_df = recovery.backup_history_merge(spark, data_dir, str(tmp_path))
    assert_same_rows(full_history_df.collect(), results.rows("backup_history_merge"))


LABELS_TABLE = VersionedTable(
    "t", "id bigint, label string", keep_latest_by("id"), lookup_key=["id"]
)


def make_labelled_df(spark, ids, label):
    return spark.range(ids.start, ids.stop, numPartitions=1).withColumn(
        "label", lit(label)
    )


def count_parquet_rows(folder):
    return sum(
        pq.read_metadata(part_file).num_rows for part_file in folder.rglob("*.parquet")
    )


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    root = str(tmp_path)
    LABELS_TABLE.merge(make_labelled_df(spark, range(4), "old"), root)
    with pytest.raises(PySparkException):
        LABELS_TABLE.merge(
            make_labelled_df(
                spark, range(4), raise_error(col("id").cast("string")).cast("string")
            ),
            root,
        )
    # Simulate an interrupted commit: data files exist, but the _SUCCESS marker does not.
    make_labelled_df(spark, range(4), "torn").write.parquet(f"{root}/t/version=2/torn")
    (tmp_path / "t/version=2/torn/_SUCCESS").unlink()
    assert dict(LABELS_TABLE.read(spark, root).collect()) == dict.fromkeys(
        range(4), "old"
    )

    LABELS_TABLE.merge(make_labelled_df(spark, range(1), "new"), root)
    assert dict(LABELS_TABLE.read(spark, root).collect()) == {
        0: "new",
        1: "old",
        2: "old",
        3: "old",
    }
    assert f"file:{root}/t/version=2/torn" in superseded_folders(spark, f"{root}/t")


def test_versions_are_compacted_and_superseded_folders_can_be_deleted(spark, tmp_path):
    root = str(tmp_path)
    for number in range(1, 11):
        LABELS_TABLE.merge(
            make_labelled_df(spark, range(number, 12), str(number)), root
        )
    superseded = [
        Path(urlparse(folder).path) for folder in superseded_folders(spark, f"{root}/t")
    ]
    assert [folder.parent for folder in superseded] == [
        tmp_path / f"t/version={number}" for number in range(1, 8)
    ]
    for folder in superseded:
        shutil.rmtree(folder)
    assert dict(LABELS_TABLE.read(spark, root).collect()) == {
        number: str(min(number, 10)) for number in range(1, 12)
    }
    related_df = LABELS_TABLE.read_related(spark.range(9, 11), root)
    assert dict(related_df.collect()) == {9: "9", 10: "10"}
    assert "In(bucket" in final_plan(related_df)


def make_site_row(table_name, site, snapshot):
    """Return one synthetic row for the given input table."""
    capture_key = {"site": site, "snapshot": snapshot, "db_name": "d"}
    log_switch = {
        "resetlogs_change": 1,
        "thread_no": 1,
        "sequence_no": int(snapshot),
        "first_time": NOW,
        "applied": "YES",
    }
    return {
        "bundle_files": file_row(
            site, snapshot, "N/FS.txt", "heading\ndisk 1G 1G 1G 9% /"
        ),
        "backup_jobs": capture_key | {"job_id": 1},
        "archived_logs": capture_key | log_switch,
        "alert_lines": log_rows(site, snapshot, "i", "2025-03-01T10:00:00")[0],
    }[table_name]


@pytest.mark.parametrize(
    "table, merge",
    [
        ("bundle_files", filesystem_state.merge_batch),
        ("backup_jobs", histories.merge_backup_history),
        (
            "archived_logs",
            lambda logs_df, dest: standby_state.merge_batch(logs_df, logs_df, dest),
        ),
        ("archived_logs", log_switch_counts.count_batch),
        ("alert_lines", alert_counts.count_batch),
    ],
)
def test_incremental_merge_of_one_site_writes_one_row(
    table, merge, make_table, tmp_path
):
    merge(
        make_table(
            table, [make_site_row(table, f"s{number}", MARCH) for number in range(1000)]
        ),
        str(tmp_path),
    )
    merge(make_table(table, [make_site_row(table, "s7", MAY)]), str(tmp_path))
    row_counts = {
        (
            count_parquet_rows(table_dir / "version=1"),
            count_parquet_rows(table_dir / "version=2"),
        )
        for table_dir in tmp_path.iterdir()
    }
    assert row_counts == {(1000, 1)}
