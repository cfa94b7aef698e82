"""Tests for the exported log-switch matrices. All test data is synthetic."""

import datetime as dt

from fleetvitals import Fleet
from fleetvitals.jobs.log_switch_export import export_log_switches, read_log_switches
from tests.comparison import read_csv_folder
from tests.odd_fleet import MARCH

NOW = dt.datetime(2025, 3, 10, 12)


def run_export(spark, make_table, dest, sites, hours_ago):
    keys = [{"site": site, "snapshot": MARCH, "db_name": "d"} for site in sites]
    switch_times = [
        None if hours is None else NOW - dt.timedelta(hours=hours)
        for hours in hours_ago
    ]
    logs_df = make_table(
        "archived_logs",
        [key | {"first_time": time} for key in keys for time in switch_times],
    )
    captures_df = make_table(
        "db_captures", [key | {"collected_at": NOW} for key in keys]
    )
    export_log_switches(
        Fleet.of(spark, archived_logs=logs_df, db_captures=captures_df), str(dest)
    )


def test_small_files_use_same_partition_count_for_read_and_write(
    spark, make_table, results, tmp_path
):
    run_export(spark, make_table, tmp_path, [f"s{n}" for n in range(20)], [0])
    exported_df = read_log_switches(spark, str(tmp_path))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert exported_df.count() == 20
    assert (
        exported_df.rdd.getNumPartitions()
        == results.frame("log_switch_report").rdd.getNumPartitions()
        == num_partitions
    )


def test_export_ignores_duplicates_and_nulls_and_overwrites_only_rerun_bundles(
    spark, make_table, tmp_path
):
    run_export(spark, make_table, tmp_path, ["a", "b/c", None], [0, 0, None, 24])
    csv_rows = read_csv_folder(
        tmp_path / f"log_switches/site=a/snapshot={MARCH}/db_role=unknown"
    )
    assert [(row["day"], row["h11"], row["h12"]) for row in csv_rows] == [
        (f"2025-03-{d:02}", "0", "1") for d in (9, 10)
    ]

    run_export(spark, make_table, tmp_path, ["a"], [1])
    exported_rows = read_log_switches(spark, str(tmp_path)).collect()
    assert sorted(
        (row.site, row.day.day, row.h11, row.h12) for row in exported_rows
    ) == [
        ("a", 10, 1, 0),
        ("b/c", 9, 0, 1),
        ("b/c", 10, 0, 1),
    ]
