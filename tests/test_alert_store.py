"""Tests for the store of assembled alert blocks. All log lines are synthetic."""

from fleetvitals.functions.times import DateRange
from tests.comparison import final_plan

LOG_TEMPLATE = "2025-01-31T23:59:59\nbefore\n2025-02-30T00:00:00\nnever\n2025-02-01T00:00:00\n{}\n2025-03-01T00:00:00\nafter"
FEBRUARY = DateRange.parse("20250201", "20250228")


def test_date_filter_is_pushed_down_without_shuffle(results):
    results.rows("alert_store_search")
    plan = final_plan(results.frame("alert_store_search"))
    assert "GreaterThanOrEqual(day,2025-02-01)" in plan and "Exchange" not in plan
