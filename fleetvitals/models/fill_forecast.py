"""Forecast when each tablespace will be full by extrapolating its historical growth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    max_by,
    regr_slope,
    size,
    try_divide,
    when,
)

from fleetvitals.functions.times import DAY, epoch_seconds
from fleetvitals.keys import CAPTURE_KEY, DATABASE_KEY
from fleetvitals.operators.skew import splittable_join

# Slopes with a magnitude below this many MB per day are treated as zero.
FLAT_SLOPE_THRESHOLD = 0.001


def fill_forecast(
    usage: DataFrame, captures: DataFrame, min_distinct_times: int = 3
) -> DataFrame:
    """Fit a least-squares line to each tablespace's `tablespace_max_usage` over its captures."""
    slope = col("slope")
    growth_rate = col("mb_per_day")
    days_left = when(col("free_mb") < 0, 0.0).otherwise(
        try_divide("free_mb", growth_rate)
    )
    capture_times = captures.select(
        *CAPTURE_KEY, (epoch_seconds(col("collected_at")) / DAY).alias("day")
    )
    return (
        splittable_join(
            usage.where(col("total_used").isNotNull()), capture_times, CAPTURE_KEY
        )
        .groupBy(*DATABASE_KEY, "tablespace_name")
        .agg(
            count("*").alias("n_points"),
            F.max("snapshot").alias("last_snapshot"),
            max_by("total_free", "snapshot").alias("free_mb"),
            regr_slope("total_used", "day").alias("slope"),
            size(collect_set("day")).alias("n_times"),
        )
        .where(col("n_times") >= min_distinct_times)
        .withColumn(
            "mb_per_day",
            when(F.abs(slope) < FLAT_SLOPE_THRESHOLD, 0.0).otherwise(slope),
        )
        .withColumn("days_to_full", when(growth_rate > 0, days_left))
        .drop("slope", "n_times")
    )
