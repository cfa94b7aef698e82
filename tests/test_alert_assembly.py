"""Tests that compare alert block assembly with a sequential parse of each log. All log lines are synthetic."""

import datetime as dt
import random
from unittest import mock

import pytest

from fleetvitals.functions.times import DateRange
from fleetvitals.operators import alert_logs
from fleetvitals.operators.alert_logs import (
    MAX_BROADCAST_CHUNKS,
    CHUNK_LINES,
    alert_blocks,
    blocks_in_date_range,
    notable_events,
)
from tests.comparison import assert_same_rows, final_plan

FIRST_WEEK = DateRange.parse("20250201", "20250207")
HEADER_TIMES = {
    "2025-01-31T23:59:59.5+08:00": dt.datetime(2025, 1, 31, 23, 59, 59),
    "2025-02-01T00:00:00": dt.datetime(2025, 2, 1),
    "Fri Feb 07 23:59:59 2025": dt.datetime(2025, 2, 7, 23, 59, 59),
    "Sat Feb  8 00:00:00 2025": dt.datetime(2025, 2, 8),
    "2025-02-30T00:00:00": None,
    "2025-02-02T00:00:00 warning": None,
}
BODY_LINES = ["Warning", " full\t", "", "étage", "ORA-00600"]


@pytest.fixture(scope="module")
def logs(make_table):
    """Return shuffled lines with duplicates, whole-chunk gaps and out-of-order timestamps, and the expected blocks."""
    rng, rows, blocks = random.Random(5), [], []
    for log_index, header_probability in enumerate([0, 0.02, 0.1, 0.3, 0.3, 0.7, 1]):
        log_key = {"site": "s", "snapshot": "1", "instance_name": str(log_index)}
        log_blocks = []
        line_no = 2**62 if log_index % 2 else -30 * CHUNK_LINES
        for _ in range(600):
            line_no += rng.choice([1, 1, 1, 1, 63, 64, 3000, 2 * CHUNK_LINES])
            line = rng.choice(
                list(HEADER_TIMES) if rng.random() < header_probability else BODY_LINES
            )
            rows += [log_key | {"line_no": line_no, "line": line}] * rng.choice(
                [1, 1, 2]
            )
            if line in HEADER_TIMES:
                log_blocks.append([line])
            elif log_blocks and line:
                log_blocks[-1].append(line.strip())
        for block_no, (header, *body) in enumerate(log_blocks, start=1):
            blocks.append(
                (
                    *log_key.values(),
                    block_no,
                    header,
                    HEADER_TIMES[header],
                    len(body),
                    "\n".join(body),
                )
            )
    rng.shuffle(rows)
    return make_table("alert_lines", rows), blocks


def filter_to_first_week(blocks):
    return [
        block
        for block in blocks
        if block[5] and FIRST_WEEK.start <= block[5].date() <= FIRST_WEEK.end
    ]


def test_blocks_match_sequential_parse(logs):
    lines_df, blocks = logs
    assert_same_rows(alert_blocks(lines_df).collect(), blocks)


@pytest.mark.parametrize("broadcast_chunks", [0, MAX_BROADCAST_CHUNKS])
def test_date_range_returns_complete_blocks_with_original_numbering(
    logs, broadcast_chunks
):
    lines_df, blocks = logs
    assert_same_rows(
        blocks_in_date_range(lines_df, FIRST_WEEK, broadcast_chunks).collect(),
        filter_to_first_week(blocks),
    )


def test_events_in_date_range_are_filtered_on_full_message(logs):
    lines_df, blocks = logs
    expected = [
        (*key, text)
        for *key, _, text in filter_to_first_week(blocks)
        if "Warning" in text and "ORA-0" not in text
    ]
    assert expected
    assert_same_rows(notable_events(lines_df, FIRST_WEEK).collect(), expected)


def test_date_range_without_headers_returns_no_blocks(logs):
    assert (
        blocks_in_date_range(logs[0], DateRange.parse("20200101", "20200101")).collect()
        == []
    )


def make_daily_log_chunks(spark, days):
    header_expr = (
        f"concat(date_add('2025-01-01', int(id div {CHUNK_LINES})), 'T12:00:00')"
    )
    key_exprs = [
        "'s' AS site",
        "'1' AS snapshot",
        "'i' AS instance_name",
        "id AS line_no",
    ]
    return spark.range(days * CHUNK_LINES).selectExpr(
        *key_exprs, f"if(id % 4 = 2, {header_expr}, 'text') AS line"
    )


def test_shuffles_only_chunks_in_date_range_and_next_chunk(spark):
    with mock.patch.object(
        alert_logs, "_chunks", wraps=alert_logs._chunks
    ) as chunks_spy:
        blocks_df = blocks_in_date_range(
            make_daily_log_chunks(spark, 20), DateRange.parse("20250111", "20250111")
        )
    assert chunks_spy.call_args.args[0].count() == 2 * CHUNK_LINES
    blocks_per_day = CHUNK_LINES // 4
    sizes_df = blocks_df.select("block_no", "n_lines")
    assert sorted(sizes_df.collect()) == [
        (10 * blocks_per_day + i + 1, 3) for i in range(blocks_per_day)
    ]
    assert final_plan(sizes_df).count("partial_collect_set(") == len(
        ["headers", "body"]
    )
