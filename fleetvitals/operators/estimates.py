"""Fleet-wide statistics for SQL statements, session waits and log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from fleetvitals.functions.columns import with_columns_evaluated_once
from fleetvitals.functions.text import mask_digits
from fleetvitals.keys import LOG_KEY
from fleetvitals.operators.alert_logs import clean_lines, is_header
from fleetvitals.sources.staging import Staging, materialize

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def distinct_statements(sqlarea: DataFrame) -> DataFrame:
    """Estimate the number of distinct SQL statements per site, plus a fleet-wide row with a null site.

    The fleet-wide estimate merges the per-site HyperLogLog sketches, so the statements are read only once.
    """
    # Hash the statement first, because the sketch would skip empty strings.
    site_sketches = (
        sqlarea.where(col("sql_text").isNotNull())
        .groupBy("site")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("sql_text"), SKETCH_BITS).alias("sketch"),
        )
    )
    fleet_sketch = site_sketches.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return site_sketches.unionByName(fleet_sketch, allowMissingColumns=True).select(
        "site", "n_rows", hll_sketch_estimate("sketch").alias("distinct_statements")
    )


def wait_percentiles(sessions: DataFrame) -> DataFrame:
    """Return approximate percentiles and the maximum of the wait time, in seconds, per wait class."""
    percentiles = percentile_approx(
        "seconds_in_wait", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sessions.where(col("seconds_in_wait").isNotNull())
        .groupBy("wait_class")
        .agg(
            count("*").alias("n_sessions"),
            F.max("seconds_in_wait").alias("max_wait"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def frequent_line_patterns(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the patterns (lines with numbers masked) that make up at least `min_share` of all message lines.

    Lines must be deduplicated first. That already requires a shuffle, so a sketch would save nothing
    and the counts are exact.
    """
    line = col("line")
    pattern = when((line != "") & ~is_header(line), mask_digits(line))
    counts = (
        with_columns_evaluated_once(clean_lines(lines), pattern=pattern)
        .where(col("pattern").isNotNull())
        .select(*LOG_KEY, "line_no", "pattern")
        .distinct()
        .groupBy("pattern")
        .agg(count("*").alias("est_lines"))
    )
    with Staging(lines.sparkSession) as stage:
        counts = stage(counts)
        with_total = counts.withColumn(
            "total_lines", counts.agg(F.sum("est_lines")).scalar()
        )
        return materialize(
            with_total.where(col("est_lines") / col("total_lines") >= min_share)
        )
