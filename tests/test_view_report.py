"""Tests for the report built from exported views and the audit of rows dropped from listings."""

import shutil

import pytest

from fleetvitals import Fleet
from fleetvitals.jobs.blind_spots import DROPPED_ROWS, audit_listings
from tests.odd_fleet import EDGE_CASE_CAPTURE


def test_audit_reports_missing_join_matches_and_is_idempotent(
    spark, make_table, tmp_path
):
    instance_key = EDGE_CASE_CAPTURE | {"inst_id": 1}
    idle_sessions = [
        instance_key | {"sid": sid, "status": "INACTIVE", "paddr": paddr}
        for sid, paddr in enumerate(["P", "Q", None])
    ]
    view_rows = [
        instance_key | {"view_name": "processes", "address": "P"},
        instance_key | {"view_name": "locks", "sid": 0},
    ] * 2
    tables = {
        "db_sessions": make_table("db_sessions", idle_sessions),
        "instance_views": make_table("instance_views", view_rows),
    }
    for _ in range(2):
        counts_df = audit_listings(Fleet.of(spark, **tables), str(tmp_path))
    assert sorted(row[3:] for row in counts_df.collect()) == [
        ("inactive_sessions", 3, 2),
        ("locked_objects", 2, 2),
    ]
    assert sorted(
        row[4:] for row in DROPPED_ROWS.read(spark, str(tmp_path)).collect()
    ) == [
        *[('{"inst_id":1,"sid":0,"object_id":null}', "object, instance")] * 2,
        ('{"inst_id":1,"sid":1,"address":"Q"}', "process"),
        ('{"inst_id":1,"sid":2,"address":null}', "process"),
    ]


def test_duplicate_matches_do_not_fan_out_and_null_join_keys_count_as_dropped(
    spark, make_table, tmp_path
):
    session_key = EDGE_CASE_CAPTURE | {"inst_id": 1, "sid": 1, "serial": 7}
    blocked_sessions = [
        session_key | {"blocking_session": 2, "sql_address": address}
        for address in ("A", None)
    ]
    long_op = session_key | {
        "view_name": "longops",
        "address": "A",
        "sofar": 1,
        "totalwork": 2,
    }
    view_rows = [
        long_op,
        long_op | {"serial": 8},
        long_op | {"sid": None, "address": None},
        long_op | {"site": None},
    ]
    view_rows += [
        long_op | {"view_name": "sqlarea", "site": site}
        for site in (EDGE_CASE_CAPTURE["site"], None)
    ]
    rows_by_table = {"db_sessions": blocked_sessions, "instance_views": view_rows}
    tables = {name: make_table(name, rows * 2) for name, rows in rows_by_table.items()}
    counts = audit_listings(Fleet.of(spark, **tables), str(tmp_path)).collect()
    assert sorted((row.site or "", *row[3:]) for row in counts) == [
        ("", "long_operations", 2, 2),
        (EDGE_CASE_CAPTURE["site"], "blocked_session_sql", 4, 2),
        (EDGE_CASE_CAPTURE["site"], "long_operations", 6, 4),
    ]
    missing_matches = sorted(
        row.lacks for row in DROPPED_ROWS.read(spark, str(tmp_path)).collect()
    )
    assert (
        missing_matches
        == ["session"] * 2 + ["session, statement"] * 4 + ["statement"] * 2
    )
