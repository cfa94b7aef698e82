"""Boundary tests with hand-computed results on both sides of each rule's threshold. All rows are synthetic."""

import datetime as dt

import pytest

from fleetvitals import Fleet
from fleetvitals.jobs import histories, listings
from fleetvitals.models.fill_forecast import fill_forecast
from fleetvitals.operators import alert_trends, redo
from fleetvitals.operators.alert_logs import notable_events
from fleetvitals.operators.catalog import list_bundles, unlisted_inputs
from fleetvitals.operators.spools import spool_rows
from tests.odd_fleet import (
    JANUARY,
    MARCH,
    MAY,
    MB,
    NOW,
    file_row,
    instance_row,
    log_rows,
)

GB = 2**30
CAPTURE = {"site": "s", "snapshot": MARCH, "db_name": "d"}


def at(seconds=0, hours=0):
    return NOW + dt.timedelta(seconds=seconds, hours=hours)


def collect_sorted(df, columns):
    return sorted(
        map(tuple, df.select(*columns.split()).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )


def make_alert_log_rows(entries, site="s", snapshot=MARCH, instance="i"):
    return log_rows(
        site,
        snapshot,
        instance,
        "\n".join(f"{ts.isoformat()}\n{text}" for ts, text in entries),
    )


def make_log_switch_rows(timestamps, thread_no=1, **columns):
    base_row = {"resetlogs_change": 1, "thread_no": thread_no}
    return [
        base_row | {"sequence_no": sequence_no, "first_time": ts} | columns
        for sequence_no, ts in enumerate(timestamps)
    ]


@pytest.fixture
def rows(make_table):
    """Return a factory for input tables whose rows default to a single capture and instance."""
    return lambda name, partial_rows: make_table(
        name, [CAPTURE | {"inst_id": 1} | row for row in partial_rows]
    )


@pytest.fixture
def events(make_table):
    return lambda lines: alert_trends.deduplicate_events(
        notable_events(make_table("alert_lines", lines))
    )


@pytest.fixture
def captures(rows):
    return rows(
        "db_captures", [{"collected_at": NOW, "db_name": name} for name in "def"]
    )


def test_alert_storm_requires_five_events_at_most_600_seconds_apart(events):
    storm = [(at(600 * i), f"WARNING {letter}") for i, letter in enumerate("cabab")]
    short_bursts = [
        (at(seconds), "WARNING") for seconds in (0, 1, 2, 3, 604, 605, 606, 607)
    ]
    lines = (
        make_alert_log_rows(storm + [(at(3001), "WARNING late")])
        + make_alert_log_rows(storm, snapshot=MAY)
        + make_alert_log_rows(short_bursts, instance="j")
    )
    assert collect_sorted(
        alert_trends.alert_storms(events(lines)),
        "start_ts end_ts n_events n_messages top_message",
    ) == [(at(0), at(2400), 5, 3, "WARNING a")]


def test_tied_error_codes_share_rank_and_skip_next_rank(make_table):
    march_entries = [(at(0), "ora-600 and ORA-00600"), (at(1), "ORA-12170 ORA-123456")]
    lines = (
        make_alert_log_rows(march_entries)
        + make_alert_log_rows(march_entries, snapshot=MAY)
        + make_alert_log_rows([(at(2), "ORA-600 ORA-12170")], site="t")
    )
    lines += make_alert_log_rows([(dt.datetime(2025, 4, 1), "ORA-123456")], site="u")
    ranking_df = alert_trends.rank_error_codes(make_table("alert_lines", lines))
    assert collect_sorted(
        ranking_df, "month code n_events n_sites n_hidden code_rank"
    ) == [
        (dt.date(2025, 3, 1), "ORA-00600", 2, 2, 1, 1),
        (dt.date(2025, 3, 1), "ORA-12170", 2, 2, 0, 1),
        (dt.date(2025, 3, 1), "ORA-123456", 1, 1, 0, 3),
        (dt.date(2025, 4, 1), "ORA-123456", 1, 1, 0, 1),
    ]


def test_templates_mask_numbers_and_are_case_sensitive(events):
    lines = make_alert_log_rows(
        [
            (at(0), "WARNING 9 of 10"),
            (at(5), "WARNING 10 of 10"),
            (at(6), "Warning 1 of 2"),
        ]
    )
    templates_df = alert_trends.alert_templates(
        events(lines + make_alert_log_rows([(at(9), "WARNING 9 of 10")], site="t"))
    )
    assert collect_sorted(
        templates_df, "template n_events n_messages n_sites first_ts last_ts example"
    ) == [
        ("WARNING # of #", 3, 2, 2, at(0), at(9), "WARNING 10 of 10"),
        ("Warning # of #", 1, 1, 1, at(6), at(6), "Warning 1 of 2"),
    ]


def test_families_transitively_link_templates_of_four_or_more_words_differing_by_one(
    events,
):
    texts = ["a b c", "a b d", "a e d", "x y c", "a b", "a c"]
    families_df = alert_trends.template_families(
        events(make_alert_log_rows([(NOW, f"WARNING {text}") for text in texts]))
    )
    assert {
        row.template[8:]: (row.family[8:], row.family_size)
        for row in families_df.collect()
    } == {
        **dict.fromkeys(texts[:3], ("a b c", 3)),
        **{text: (text, 1) for text in texts[3:]},
    }


def test_archive_volume_covers_exactly_seven_days_and_counts_duplicates(rows, captures):
    timestamps = [at(-1, -168), at(0, -168), at(0), at(0), at(1)]
    archived_df = rows(
        "archived_logs",
        [{"completion_time": ts, "blocks": MB, "block_size": 256} for ts in timestamps],
    )
    assert collect_sorted(
        redo.archive_volume_daily(archived_df, captures), "day size_gb"
    ) == [
        (dt.date(2025, 3, 3), 0.25),
        (dt.date(2025, 3, 10), 0.5),
    ]


def test_forecast_requires_three_points_and_positive_growth(spark, rows):
    used_mb = {
        "grows": [10, 40, 50],
        "flat": [5, 5, 5],
        "shrinks": [30, 20, 10],
        "over": [90, 100, 110],
        "two": [1, 2],
    }
    points = [
        ("s", str(n), "d", name, float(mb), 100.0 - mb)
        for name in used_mb
        for n, mb in enumerate(used_mb[name])
    ]
    usage_df = spark.createDataFrame(
        points, [*CAPTURE, "tablespace_name", "total_used", "total_free"]
    )
    captures_df = rows(
        "db_captures",
        [{"snapshot": str(n), "collected_at": at(hours=240 * n)} for n in range(3)],
    )
    assert collect_sorted(
        fill_forecast(usage_df, captures_df), "tablespace_name mb_per_day days_to_full"
    ) == [
        ("flat", 0, None),
        ("grows", pytest.approx(2), pytest.approx(25)),
        ("over", pytest.approx(1), 0),
        ("shrinks", pytest.approx(-1), None),
    ]


def test_locks_and_long_operations_require_a_match_in_every_join(spark, rows):
    running_op = {
        "view_name": "longops",
        "sid": 7,
        "serial": 123456789,
        "address": "A",
        "sofar": 1,
        "totalwork": 2,
    }
    view_rows = [
        {"view_name": "instances", "instance_name": "i"},
        {"view_name": "sqlarea", "address": "A", "sql_text": "select 1"},
        *[
            {"view_name": "locks", "sid": sid, "object_id": object_id}
            for sid, object_id in [(7, 1), (7, 2), (8, 1)]
        ],
        {"view_name": "locks", "sid": 7, "object_id": 1, "inst_id": 2},
        running_op | {"elapsed_seconds": 100, "time_remaining": 1},
        *[
            running_op | override
            for override in [
                {"sofar": 2},
                {"sofar": None},
                {"serial": 1},
                {"address": "B"},
            ]
        ],
    ]
    fleet = Fleet.of(
        spark,
        instance_views=rows("instance_views", view_rows),
        db_sessions=rows("db_sessions", [{"sid": 7, "serial": 123456789}]),
        db_objects=rows("db_objects", [{"object_id": 1, "object_name": "T"}]),
    )
    assert collect_sorted(
        listings.locked_objects(fleet), "sid_text serial_text object_name"
    ) == [("7      ", "1234567", "T")]
    long_ops_df = listings.SESSION_LISTINGS["LONGOPS"].rows(fleet)
    assert collect_sorted(long_ops_df, "long_ops elapsed_mins remaining_mins") == [
        ("select 1", 1.67, 0.02)
    ]


def test_folder_on_wrong_server_and_lowercase_sheet_are_unlisted(rows, make_table):
    paths = ["N/i/a", "M/i/a", "M/i/b", "M/FS.txt"]
    files_df = make_table(
        "bundle_files", [file_row("s", MARCH, path, "") for path in paths]
    )
    reviews_df = rows("alert_reviews", [{"sheet_name": "I"}, {"sheet_name": "i"}])
    unlisted_df = unlisted_inputs(
        files_df, reviews_df, make_table("topology", [instance_row("s", "N", "i", "d")])
    )
    assert collect_sorted(unlisted_df, "input name n_items") == [
        ("instance_folder", "M/i", 2),
        ("review_sheet", "i", 1),
    ]


def test_alert_history_keeps_max_occurrences_across_snapshots(
    spark, make_table, tmp_path
):
    for snapshot, occurrences in [(MARCH, 3), (MAY, 1), (JANUARY, 2), (MARCH, 3)]:
        lines_df = make_table(
            "alert_lines",
            make_alert_log_rows([(NOW, "WARNING")] * occurrences, snapshot=snapshot),
        )
        histories.merge_alert_history(notable_events(lines_df), str(tmp_path))
    history_df = histories.read_alert_history(spark, str(tmp_path))
    assert collect_sorted(
        history_df, "occurrences first_snapshot last_snapshot n_snapshots"
    ) == [(3, JANUARY, MAY, 3)]


def test_late_arriving_snapshot_updates_first_snapshot_but_keeps_latest_job_state(
    spark, rows, tmp_path
):
    newer_jobs = [{"job_id": 1, "status": "COMPLETED", "end_time": NOW}, {"job_id": 2}]
    older_jobs = [
        {"job_id": 1, "status": "RUNNING"},
        {"job_id": 2, "end_time": NOW},
        {"job_id": 3, "status": "FAILED"},
    ]
    for jobs in (newer_jobs, [job | {"snapshot": JANUARY} for job in older_jobs]):
        histories.merge_backup_history(rows("backup_jobs", jobs), str(tmp_path))
    history_df = histories.read_backup_history(spark, str(tmp_path))
    assert collect_sorted(
        history_df, "job_id first_snapshot last_snapshot end_time status status_changed"
    ) == [
        (1, JANUARY, MARCH, NOW, "COMPLETED", True),
        (2, JANUARY, MARCH, None, None, False),
        (3, JANUARY, JANUARY, None, "FAILED", False),
    ]


def test_late_arriving_bundle_splits_validity_interval(spark, tmp_path):
    def merge_and_collect(values):
        select_sql = f"SELECT 's' AS site, 'c' AS check_name, 'd' AS entity, * FROM VALUES {values}"
        histories.merge_verdict_history(
            spark.sql(f"{select_sql} AS t(snapshot, status, n_offenders)"),
            str(tmp_path),
        )
        history_df = histories.read_verdict_history(spark, str(tmp_path))
        return collect_sorted(
            history_df, "valid_from valid_to status n_snapshots max_offenders"
        )

    assert merge_and_collect(
        "('1', 'ALERT', 1), ('2', 'ALERT', 4), ('5', 'ALERT', 2)"
    ) == [("1", None, "ALERT", 3, 4)]
    assert merge_and_collect("('3', 'OK', 0)") == [
        ("1", "3", "ALERT", 2, 4),
        ("3", "5", "OK", 1, 0),
        ("5", None, "ALERT", 1, 2),
    ]
