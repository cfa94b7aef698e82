"""Correlate alert storms, failed backups and log switch spikes on a database into incidents.

Each of these is a *signal* with a time interval. Signals that overlap or fall within a maximum gap of each other
are merged transitively into one incident.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    format_string,
    greatest,
    lit,
    struct,
    when,
)

from fleetvitals.functions.times import HOUR, epoch_seconds, seconds_interval
from fleetvitals.keys import DATABASE_KEY
from fleetvitals.operators.skew import chunk_number, splittable_join

STORM = "alert_storm"
FAILED_BACKUP = "failed_backup"
SPIKE = "log_switch_spike"


def build_signals(
    storms: DataFrame, failed_backups: DataFrame, spikes: DataFrame, topology: DataFrame
) -> DataFrame:
    """Union the inputs into one row per `signal`, with its database, `start_ts`, `end_ts`, identifiers and `message`.

    Storms on instances missing from the topology are dropped. A backup whose end time is null or not after its start
    has zero duration.
    """
    instance_key = ["site", "instance_name"]
    storm_signals = splittable_join(
        storms, topology.select(*instance_key, "db_name"), instance_key
    ).select(
        *DATABASE_KEY,
        lit(STORM).alias("signal"),
        "start_ts",
        "end_ts",
        "instance_name",
        "n_events",
        col("top_message").alias("message"),
    )
    backup_signals = failed_backups.select(
        *DATABASE_KEY,
        lit(FAILED_BACKUP).alias("signal"),
        col("start_time").alias("start_ts"),
        greatest("start_time", "end_time").alias("end_ts"),
        "job_id",
        concat_ws(": ", "input_type", "status").alias("message"),
    )
    spike_signals = spikes.select(
        *DATABASE_KEY,
        lit(SPIKE).alias("signal"),
        col("hour_start").alias("start_ts"),
        (col("hour_start") + seconds_interval(HOUR)).alias("end_ts"),
        format_string(
            "%d switches against a mean of %.1f", "switches", "baseline_mean"
        ).alias("message"),
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [storm_signals, backup_signals, spike_signals],
    )


def with_incidents(signals: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Add each signal's `incident_start`. `signals` is read twice, so callers should materialize it.

    No pairwise comparison is needed. Signals that start in the same time bucket of width `max_gap_seconds` always share
    an incident, and a bucket starts a new incident if all earlier signals ended more than that gap before its first one.
    The per-database window therefore processes one row per bucket.
    """
    bucket_key = [*DATABASE_KEY, "slot"]
    bucket_window = Window.partitionBy(*DATABASE_KEY).orderBy("slot")
    bucketed = signals.withColumn(
        "slot", chunk_number(epoch_seconds(col("start_ts")), max_gap_seconds)
    )
    prev_max_end = F.max("end_ts").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = coalesce(
        col("start_ts") <= prev_max_end + seconds_interval(max_gap_seconds), lit(False)
    )
    incident_starts = (
        bucketed.groupBy(*bucket_key)
        .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
        .withColumn("opening", when(~is_continuation, col("start_ts")))
        .select(
            *bucket_key, F.max("opening").over(bucket_window).alias("incident_start")
        )
    )
    return splittable_join(bucketed, incident_starts, bucket_key).drop("slot")


def summarize_incidents(timeline: DataFrame) -> DataFrame:
    """Aggregate `with_incidents` output per incident: time range, signal counts by type and the largest storm's message."""
    signal = col("signal")
    storm_sort_key = when(signal == STORM, struct(-col("n_events"), "message"))
    return timeline.groupBy(*DATABASE_KEY, col("incident_start").alias("start_ts")).agg(
        F.max("end_ts").alias("end_ts"),
        count_if(signal == STORM).alias("n_storms"),
        count_if(signal == FAILED_BACKUP).alias("n_failed_backups"),
        count_if(signal == SPIKE).alias("n_spikes"),
        count_distinct("instance_name").alias("n_instances"),
        coalesce(F.sum("n_events"), lit(0)).alias("n_events"),
        F.min(storm_sort_key)["message"].alias("top_message"),
    )
