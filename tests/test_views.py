"""Tests for the session, storage and redo queries, using the edge cases in `odd_fleet`."""


def test_idle_time_unit_is_selected_before_rounding(results):
    labels = [
        label
        for _, label in results.pick(
            "inactive_sessions", "sid inactive_time", site="odd"
        )
    ]
    assert labels == [
        "59 Seconds",
        "1 Minutes",
        "60 Minutes",
        "1 Hour(s)",
        "1.1 Hour(s)",
        "1 Day(s)",
        " Day(s)",
    ]


def test_wall_clock_times_ignore_session_time_zone(results):
    assert results.pick("first_session_logon", "logon_text", site="odd") == [
        ("09/03/2025 02:30:05",)
    ]
    assert results.pick("inactive_sessions", "logon_text", site="odd", sid=1) == [
        ("09-MAR-2025 02:30:05",)
    ]


def test_blocking_chains_resolve_to_root_missing_session_or_cycle(results):
    assert results.pick(
        "blocking_chain_roots", "sid outcome root_sid depth root_waiters", site="odd"
    ) == [
        (20, "ROOT", 1, 1, 3),
        (21, "ROOT", 1, 2, 3),
        (22, "ROOT", 1, 3, 3),
        (30, "GONE", 999, 1, 1),
        *[(sid, "CYCLE", None, None, None) for sid in (40, 41, 42, 50)],
    ]


def test_full_tablespace_appears_in_max_usage_but_not_in_threshold_listing(results):
    assert results.pick(
        "tablespace_over_threshold", "tablespace_name pct_used", site="odd"
    ) == [("EDGE", 80.0)]
    actual = results.pick(
        "tablespace_max_usage", "tablespace_name u_percent", site="odd"
    )
    assert actual == [("EDGE", 80), ("FULL", 100)]


def test_temp_file_without_pool_row_has_zero_usage_and_null_percentage(results):
    assert results.pick(
        "datafile_usage", "used_mb pct_used", site="odd", file_name="temp"
    ) == [(0.0, None)]
    assert results.pick(
        "datafile_totals", "n_rows total_used_mb avg_pct_used", site="odd"
    ) == [(3, 180.0, 90.0)]


def test_percentage_rounds_half_up_and_is_null_for_zero_total(results):
    actual = results.pick("asm_diskgroup_usage", "name pct_used", site="odd")
    assert actual == [("HALF", 1.01), ("ZERO", None), (None, None)]


def test_unapplied_ranges_include_logs_missed_by_standby_gap(results):
    assert results.pick("standby_gap", "thread_no gap", site="odd") == [(1, 2)]
    assert results.pick(
        "unapplied_log_ranges", "thread_no first_seq last_seq is_tail", site="odd"
    ) == [
        (1, 6, 7, False),
        (1, 9, 10, True),
        (2, 3, 4, True),
    ]


def test_duplicate_logs_count_as_one_switch(results):
    assert results.pick("log_switch_report", "db_role h02 h03", site="odd") == [
        ("operating", 5, 0)
    ]
