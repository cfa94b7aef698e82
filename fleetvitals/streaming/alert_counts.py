"""Maintain hourly alert block counts from lines that may arrive out of order or duplicated.

A late line can split a block, make it notable or suppress it. Only headers and lines containing a keyword or
an ignore string have that effect, so the job stores a small row of flags for each such line instead of its text.

Blocks are counted per chunk of lines and attributed to the chunk containing their header. Each batch recounts only the
chunks it updated, plus those whose last block extends into an updated chunk. Only changed counts are written.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from fleetvitals.functions.columns import with_columns_evaluated_once
from fleetvitals.functions.times import hour_start
from fleetvitals.keys import LOG_KEY
from fleetvitals.operators.alert_logs import (
    CHUNK_KEY,
    DEFAULT_RULE,
    NotableRule,
    chunk_index,
    clean_lines,
    parse_header_time,
    is_header,
)
from fleetvitals.operators.skew import copartitioned_join, repartition_by_row_count
from fleetvitals.sources.staging import Staging
from fleetvitals.sources.versioned_table import VersionedTable, keep_latest_by
from fleetvitals.streaming.batches import start_foreach_batch

_CHUNK_SCHEMA = "site string, snapshot string, instance_name string, chunk bigint"
_FLAGS = ("has_keyword", "is_ignored")

LINE_FLAGS = VersionedTable(
    "alert_marks",
    f"{_CHUNK_SCHEMA}, line_no bigint, is_header boolean, ts timestamp_ntz, has_keyword boolean, is_ignored boolean",
    lambda line_flags: line_flags.dropDuplicates([*CHUNK_KEY, "line_no"]),
    lookup_key=CHUNK_KEY,
    bounded_keys=True,
)
# Aggregated flags of the lines before each chunk's first header, which continue a block from an earlier chunk.
LEADING_FRAGMENTS = VersionedTable(
    "alert_lead_ins",
    f"{_CHUNK_SCHEMA}, has_header boolean, has_keyword boolean, is_ignored boolean",
    keep_latest_by(*CHUNK_KEY),
    lookup_key=LOG_KEY,
)
COUNTS = VersionedTable(
    "alert_counts",
    f"{_CHUNK_SCHEMA}, hour_start timestamp_ntz, n_blocks bigint, n_notable bigint",
    keep_latest_by(*CHUNK_KEY, "hour_start"),
    lookup_key=CHUNK_KEY,
    bounded_keys=True,
)


def flag_lines(lines: DataFrame, rule: NotableRule) -> DataFrame:
    """Flag headers, keyword matches and ignore-string matches, and drop all other lines."""
    line = col("line")
    opens_block = col("opens_block")
    flag_columns = {
        "is_header": opens_block,
        "ts": when(opens_block, parse_header_time(line)),
        "has_keyword": ~opens_block & rule.has_keyword(line),
        "is_ignored": ~opens_block & rule.is_ignored(line),
    }
    return (
        with_columns_evaluated_once(
            clean_lines(lines).withColumn("opens_block", is_header(line)),
            **flag_columns,
        )
        .where("is_header OR has_keyword OR is_ignored")
        .select(
            *LOG_KEY, chunk_index("line_no").alias("chunk"), "line_no", *flag_columns
        )
    )


def count_batch(lines: DataFrame, dest: str, rule: NotableRule = DEFAULT_RULE) -> None:
    """Merge a batch's line flags, then recount the chunks whose blocks may have changed."""
    with Staging(lines.sparkSession) as stage:
        line_flags = stage(flag_lines(lines, rule))
        LINE_FLAGS.merge(line_flags, dest)
        updated_blocks = stage(
            _aggregate_blocks(LINE_FLAGS.read_related(line_flags, dest))
        )
        LEADING_FRAGMENTS.merge(_leading_fragments(updated_blocks), dest)
        affected_chunks = stage(
            _chunks_to_recount(
                LEADING_FRAGMENTS.read_related(updated_blocks, dest), updated_blocks
            )
        )
        preceding_blocks = stage(
            _aggregate_blocks(
                LINE_FLAGS.read_related(affected_chunks.where("NOT is_touched"), dest)
            )
        )
        blocks = updated_blocks.union(preceding_blocks)
        n_blocks = blocks.count()
        counts = _hourly_counts(blocks, affected_chunks, n_blocks)
        if COUNTS.exists(lines.sparkSession, dest):
            existing_counts = COUNTS.read_related(affected_chunks, dest).withColumn(
                "is_known", lit(True)
            )
            counts = copartitioned_join(
                counts, existing_counts, counts.columns, n_blocks, "left"
            ).where("is_known IS NULL")
        COUNTS.merge(counts, dest, at_most=n_blocks)


def _aggregate_blocks(line_flags: DataFrame) -> DataFrame:
    """Aggregate complete chunks into blocks, keyed by `header` line number (null for a leading fragment)."""
    header_line_no = when(col("is_header"), col("line_no"))
    chunk_window = Window.partitionBy(*CHUNK_KEY)
    return (
        line_flags.withColumn(
            "header", F.max(header_line_no).over(chunk_window.orderBy("line_no"))
        )
        .groupBy(*CHUNK_KEY, "header")
        .agg(F.max("ts").alias("ts"), *[bool_or(flag).alias(flag) for flag in _FLAGS])
        .withColumn("is_last", col("header") == F.max("header").over(chunk_window))
    )


def _leading_fragments(blocks: DataFrame) -> DataFrame:
    flags = [bool_or(col(flag) & col("header").isNull()).alias(flag) for flag in _FLAGS]
    return blocks.groupBy(*CHUNK_KEY).agg(
        (count("header") > 0).alias("has_header"), *flags
    )


def _chunks_to_recount(
    leading_fragments: DataFrame, updated_blocks: DataFrame
) -> DataFrame:
    """Return the chunks to recount, with `is_touched` and `rest`, the flags that later chunks add to their last block.

    The per-log window processes only one row per chunk.
    """
    preceding_window = (
        Window.partitionBy(*LOG_KEY)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stack_expr = f"stack(2, owner, {', '.join(_FLAGS)}, chunk, false, false) AS (chunk, {', '.join(_FLAGS)})"
    return (
        leading_fragments.join(
            updated_blocks.select(*CHUNK_KEY, lit(True).alias("is_touched")).distinct(),
            CHUNK_KEY,
            "left",
        )
        .withColumn(
            "owner", F.max(when(col("has_header"), col("chunk"))).over(preceding_window)
        )
        .selectExpr(*LOG_KEY, "is_touched", "chunk AS sender", stack_expr)
        .groupBy(*CHUNK_KEY)
        .agg(
            bool_or("is_touched").alias("is_due"),
            (count_if(col("is_touched") & (col("sender") == col("chunk"))) > 0).alias(
                "is_touched"
            ),
            struct(*[bool_or(flag).alias(flag) for flag in _FLAGS]).alias("rest"),
        )
        .where("is_due AND chunk IS NOT NULL")
    )


def _hourly_counts(
    blocks: DataFrame, affected_chunks: DataFrame, n_blocks: int
) -> DataFrame:
    has_keyword, is_ignored = (
        col(flag) | (col("is_last") & col("rest")[flag]) for flag in _FLAGS
    )
    return (
        copartitioned_join(
            blocks.dropna(subset="ts"), affected_chunks, CHUNK_KEY, n_blocks
        )
        .groupBy(*CHUNK_KEY, hour_start(col("ts")).alias("hour_start"))
        .agg(
            count("*").alias("n_blocks"),
            count_if(has_keyword & ~is_ignored).alias("n_notable"),
        )
    )


def start(
    lines: DataFrame,
    dest: str,
    every: str | None = None,
    rule: NotableRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Start the streaming query over `alert_lines`."""
    return start_foreach_batch(
        lines, dest, COUNTS.name, lambda batch, _: count_batch(batch, dest, rule), every
    )


def read(spark: SparkSession, dest: str) -> DataFrame:
    """Return the current total and notable block counts per log and clock hour."""
    totals = [F.sum(name).alias(name) for name in ("n_blocks", "n_notable")]
    hour_key = [*LOG_KEY, "hour_start"]
    return (
        repartition_by_row_count(
            COUNTS.read(spark, dest), hour_key, COUNTS.n_stored(spark, dest)
        )
        .groupBy(*hour_key)
        .agg(*totals)
    )
