"""Tests that queries with a SQL equivalent match its results and have scalable physical plans."""

import re

import pytest

from fleetvitals.plans import sql
from fleetvitals.plans.index import QUERIES
from tests.comparison import final_plan

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.NAMES]


@pytest.mark.parametrize(
    "name, scans, exchanges",
    [
        ("awr_report_tables", 1, 1),
        ("redo_log_members", 1, 0),
        ("unapplied_log_ranges", 3, 6),
        ("check_tablespaces", 3, 6),
    ],
)
def test_scan_and_exchange_counts_with_auto_broadcast_disabled(
    name, scans, exchanges, spark, data_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = final_plan(QUERIES[name](session, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, exchanges)


@pytest.mark.parametrize(
    "name", ["log_line_scan", "alert_blocks", "alert_notable_events", "alert_templates"]
)
def test_alert_lines_are_scanned_once(name, results):
    results.rows(name)
    assert final_plan(results.frame(name)).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "spool_table_scan",
        "fs_usage_scan",
        "awr_table_scan",
        "log_switch_csv_scan",
        "check_cluster_resources",
    ],
)
def test_files_are_parsed_without_a_shuffle(name, results):
    assert "Exchange" not in final_plan(results.frame(name))


@pytest.mark.parametrize("name", ["latest_snapshots", "pick_artifact"])
def test_file_selection_prunes_content_column(name, results):
    assert "content" not in final_plan(results.frame(name))


def test_view_filter_is_pushed_down_to_scan(results):
    assert "EqualTo(view_name,parameters)" in final_plan(
        results.frame("parameter_listing")
    )
