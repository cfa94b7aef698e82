"""Redo log inventory, archive volume and standby apply lag."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    inline_outer,
    lead,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from fleetvitals.functions.numbers import GB, MB
from fleetvitals.functions.times import DAY, seconds_interval
from fleetvitals.keys import CAPTURE_KEY, DATABASE_KEY
from fleetvitals.operators.skew import chunk_number, splittable_join

# Sequence numbers restart with each database incarnation, which is identified by `resetlogs_change`.
INCARNATION_KEY = [*CAPTURE_KEY, "resetlogs_change"]
THREAD_KEY = [*INCARNATION_KEY, "thread_no"]
REDO_LOG_KEY = ["resetlogs_change", "thread_no", "sequence_no"]

# A chunk covers this many consecutive sequence numbers.
LOGS_PER_CHUNK = 4096


def log_bytes() -> Column:
    return col("blocks") * col("block_size")


def _applied_sequence() -> Column:
    return when(col("applied") == "YES", col("sequence_no"))


def redo_log_members(captures: DataFrame) -> DataFrame:
    """Return redo groups with their member files. Every instance lists all members, so rows repeat on a cluster."""
    groups = captures.select(*CAPTURE_KEY, "logfiles", inline("logs"))
    members = F.filter("logfiles", lambda file: file["group_no"] == col("group_no"))
    return groups.withColumn("file", explode(members)).select(
        *CAPTURE_KEY,
        "inst_id",
        "group_no",
        "thread_no",
        "sequence_no",
        "archived",
        "status",
        "file.type",
        col("file.member").alias("redolog_file_name"),
        (col("bytes") / MB).alias("size_mb"),
    )


def archive_volume_daily(
    archived_logs: DataFrame, captures: DataFrame, days: int = 7
) -> DataFrame:
    """Return the GB of redo archived per day in the `days` before each capture. The first day is partial."""
    collected_at = col("collected_at")
    archived_at = col("completion_time")
    return (
        splittable_join(
            archived_logs, captures.select(*CAPTURE_KEY, "collected_at"), CAPTURE_KEY
        )
        .where(
            archived_at.between(
                collected_at - seconds_interval(days * DAY), collected_at
            )
        )
        .groupBy(*CAPTURE_KEY, archived_at.cast("date").alias("day"))
        .agg((F.sum(log_bytes()) / GB).alias("size_gb"))
    )


def thread_positions(archived_logs: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the latest archived and applied sequence numbers per capture and thread of the current incarnation."""
    return (
        archived_logs.groupBy(*THREAD_KEY)
        .agg(
            F.max("sequence_no").alias("primary_seq"),
            F.max(_applied_sequence()).alias("standby_seq"),
        )
        .join(captures.select(*INCARNATION_KEY), INCARNATION_KEY)
        .drop("resetlogs_change")
    )


def standby_gap(archived_logs: DataFrame, captures: DataFrame) -> DataFrame:
    """Return how many logs the standby is behind, for each thread with at least one applied log."""
    applied_threads = thread_positions(archived_logs, captures).where(
        col("standby_seq").isNotNull()
    )
    return applied_threads.withColumn("gap", col("primary_seq") - col("standby_seq"))


def _run(first_seq: Column, last_seq: Column, is_tail: bool = False) -> Column:
    return struct(
        first_seq.alias("first_seq"),
        last_seq.alias("last_seq"),
        lit(is_tail).alias("is_tail"),
    )


def _gaps_within_chunk(applied_seqs: Column) -> Column:
    """Return the unapplied ranges between a chunk's sorted applied sequence numbers. Ranges may be empty."""
    return transform(
        applied_seqs, lambda seq, index: _run(seq + 1, get(applied_seqs, index + 1) - 1)
    )


def _gaps_across_chunks(thread_window: WindowSpec) -> Column:
    """Return the unapplied ranges before a chunk's first applied log and at the thread's end. Either may be empty."""
    gap_start = coalesce(
        F.max("last_applied").over(
            thread_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        + 1,
        F.min("first_listed").over(thread_window),
    )
    thread_end = when(lead("chunk").over(thread_window).isNull(), col("last_listed"))
    return array(
        _run(gap_start, col("first_applied") - 1),
        _run(coalesce(col("last_applied") + 1, gap_start), thread_end, is_tail=True),
    )


def unapplied_log_ranges(
    archived_logs: DataFrame, captures: DataFrame, topology: DataFrame
) -> DataFrame:
    """Return the sequence ranges that a standby has not applied, including logs missing from `archived_logs`.

    To limit skew, each thread is split into chunks of sequence numbers. Only the chunk boundaries share the
    thread-wide window partition (null `lane`); each chunk's applied sequence numbers get their own partition.
    """
    standby_databases = topology.where("is_standby").select(*DATABASE_KEY).distinct()
    captures_with_standby = captures.join(
        standby_databases, DATABASE_KEY, "left_semi"
    ).select(*INCARNATION_KEY)
    chunks = archived_logs.groupBy(
        *THREAD_KEY, chunk_number(col("sequence_no"), LOGS_PER_CHUNK).alias("chunk")
    ).agg(
        F.min("sequence_no").alias("lowest"),
        F.max("sequence_no").alias("highest"),
        sort_array(collect_set(_applied_sequence())).alias("numbers"),
    )
    stack_expr = """stack(2,
        NULL, lowest, highest, array_min(numbers), array_max(numbers), slice(numbers, 1, 0),
        chunk, NULL, NULL, NULL, NULL, numbers
    ) AS (lane, first_listed, last_listed, first_applied, last_applied, applied)"""
    gaps = concat(
        _gaps_across_chunks(Window.partitionBy(*THREAD_KEY, "lane").orderBy("chunk")),
        _gaps_within_chunk(col("applied")),
    )
    n_logs = (col("last_seq") - col("first_seq") + 1).alias("n_logs")
    return (
        splittable_join(chunks, captures_with_standby, INCARNATION_KEY)
        .selectExpr(*THREAD_KEY, "chunk", stack_expr)
        .select(*THREAD_KEY, gaps.alias("runs"))
        .select(*THREAD_KEY, inline_outer("runs"))
        .where(col("first_seq") <= col("last_seq"))
        .select(*CAPTURE_KEY, "thread_no", "first_seq", "last_seq", n_logs, "is_tail")
    )
