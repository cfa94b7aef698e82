"""Tests that approximate aggregates stay within their stated error bounds of the exact results."""

from collections import defaultdict

from fleetvitals import Fleet
from fleetvitals.operators.estimates import distinct_statements
from fleetvitals.plans import sql
from tests.comparison import assert_same_rows, run_sql


def test_distinct_statements_within_error_bound(results, data_dir):
    _, exact_rows = run_sql(
        """SELECT site, count(*), count(DISTINCT sql_text) FROM instance_views
           WHERE view_name = 'sqlarea' AND sql_text IS NOT NULL GROUP BY ROLLUP (site)""",
        data_dir,
    )
    estimates = {row.site: row for row in results.rows("approx_distinct_statements")}
    assert len(estimates) == len(exact_rows)
    for site, n_rows, n_distinct in exact_rows:
        assert estimates[site].n_rows == n_rows
        assert abs(estimates[site].distinct_statements - n_distinct) <= max(
            2, 0.05 * n_distinct
        )


def test_distinct_statements_handles_high_cardinality_and_empty_strings(spark):
    large_df = spark.range(300_000).selectExpr(
        "'big' AS site", "string(id % 100000) AS sql_text"
    )
    small_df = spark.sql(
        "SELECT 'small' AS site, explode(array('', '', ' ', NULL)) AS sql_text"
    )
    estimates = {
        row.site: row.distinct_statements
        for row in distinct_statements(large_df.union(small_df)).collect()
    }
    assert estimates["small"] == 2
    assert (
        abs(estimates["big"] - 100_000) < 3000 and abs(estimates[None] - 100_002) < 3000
    )


def test_distinct_statements_returns_total_row_for_empty_input(spark):
    assert distinct_statements(Fleet.of(spark).view("sqlarea")).collect() == [
        (None, 0, 0)
    ]


def test_wait_percentiles_within_rank_error_bound(results, data_dir):
    waits_by_class = defaultdict(list)
    for wait_class, seconds in run_sql(
        "SELECT wait_class, seconds_in_wait FROM db_sessions", data_dir
    )[1]:
        if seconds is not None:
            waits_by_class[wait_class].append(seconds)
    assert len(results.rows("approx_wait_percentiles")) == len(waits_by_class)
    for row in results.rows("approx_wait_percentiles"):
        values = waits_by_class[row.wait_class]
        assert (row.n_sessions, row.max_wait) == (len(values), max(values))
        for quantile, estimate in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            assert estimate in values
            assert (
                sum(value < estimate for value in values) / len(values)
                <= quantile + 0.005
            )
            assert (
                sum(value <= estimate for value in values) / len(values)
                >= quantile - 0.005
            )


def test_frequent_messages_match_exact_counts(results, data_dir):
    _, exact_rows = run_sql(
        f"""SELECT regexp_replace(line, '[0-9]+', '#', 'g') AS masked, count(*) AS n, (sum(n) OVER ())::BIGINT AS total
            FROM ({sql.build_statement("flagged_lines")}) WHERE NOT is_header GROUP BY masked QUALIFY 200 * n >= total""",
        data_dir,
    )
    assert exact_rows
    assert_same_rows(results.rows("approx_frequent_messages"), exact_rows)
