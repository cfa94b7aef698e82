"""Parse raw alert log lines into timestamped blocks, notable events and event summaries.

The data can be heavily skewed towards one log, so no step sorts a whole log in one task. Lines are
grouped into chunks of consecutive line numbers and sorted within each chunk; windows partitioned by
log process only one count per chunk.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_prepend,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    last,
    length,
    lit,
    lpad,
    make_valid_utf8,
    overlay,
    posexplode_outer,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
)

from fleetvitals.functions.columns import with_columns_evaluated_once
from fleetvitals.functions.text import contains_any, concat_ordered, replace, strip
from fleetvitals.functions.times import MONTHS, WEEKDAYS, DateRange, month_number
from fleetvitals.keys import LOG_KEY
from fleetvitals.sources.staging import materialize

# A chunk covers CHUNK_LINES consecutive line numbers, which bounds its size.
_CHUNK_BITS = 13
CHUNK_LINES = 1 << _CHUNK_BITS
CHUNK_KEY = [*LOG_KEY, "chunk"]
# Number of hexadecimal digits that encode a line's position within its chunk.
_POSITION_DIGITS = 4
# Maximum number of chunk keys to broadcast, at eight bytes each.
MAX_BROADCAST_CHUNKS = 1_000_000
# A date range up to this length overlaps few chunks of a monthly log, so a second scan avoids most of the shuffle.
SHORT_PERIOD_DAYS = 7

# The two timestamp formats that start a block: 2025-03-05T14:22:33 and Wed Mar  5 14:22:33 2025.
ISO_HEADER = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
LEGACY_HEADER = r"\w{3} \w{3} \s?\d{1,2} \d\d:\d\d:\d\d \d{4}"

# U+FFFD replaces undecodable bytes. Cleaning removes it, so it is safe to use as a delimiter.
_REPLACEMENT_CHAR = "\ufffd"
_LINE_MARKER = _REPLACEMENT_CHAR
_HEADER_MARKER = _REPLACEMENT_CHAR * 2


@dataclass(frozen=True)
class NotableRule:
    """Matches messages that contain a keyword (case-insensitive) and no ignore string (case-sensitive).

    Note that the default ignore string 'ORA-0' suppresses every code below ORA-10000, including ORA-00600.
    """

    keywords: Sequence[str] = ("ORA-", "WARNING", "FATAL NI")
    ignore: Sequence[str] = (
        "ORA-0",
        "completed successfully",
        "LICENSE_SESSIONS_WARNING",
    )

    def has_keyword(self, text: Column) -> Column:
        return contains_any(upper(text), [keyword.upper() for keyword in self.keywords])

    def is_ignored(self, text: Column) -> Column:
        return contains_any(text, self.ignore)

    def matches(self, text: Column) -> Column:
        return self.has_keyword(text) & ~self.is_ignored(text)


DEFAULT_RULE = NotableRule()


def clean_lines(lines: DataFrame) -> DataFrame:
    """Remove undecodable bytes and surrounding whitespace from every `line`. Blank lines become ''."""
    line = col("line")
    # Most lines start and end with a visible ASCII character, and checking for that is much cheaper than stripping.
    starts_visible, ends_visible = (
        substring(line.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    decoded = lines.withColumn(
        "line", replace(make_valid_utf8(line), _REPLACEMENT_CHAR, "")
    )
    return decoded.withColumn(
        "line", when(starts_visible & ends_visible, line).otherwise(strip(line))
    )


def is_header(line: Column) -> Column:
    """Check whether a cleaned line starts a block. The timestamp does not have to be valid."""
    return line.rlike(rf"\A(?:{ISO_HEADER}|{LEGACY_HEADER})")


def parse_header_time(header: Column) -> Column:
    """Parse a header's wall-clock time, or return null. Fractional seconds and UTC offset are discarded, not applied."""
    weekday_month_pattern = f"(?:{'|'.join(WEEKDAYS)}) (?:{'|'.join(MONTHS)})"
    legacy_pattern = rf"\A(?i){weekday_month_pattern} \s?(\d{{1,2}}) (\d\d:\d\d:\d\d) (?!0000)\d{{4}}\z"
    legacy_as_iso = concat_ws(
        "-",
        substring(header, -4, 4),
        month_number(substring(header, 5, 3)).cast("string"),
        regexp_replace(header, legacy_pattern, "$1T$2"),
    )
    iso = when(
        header.rlike(rf"\A(?!0000){ISO_HEADER}(?:[.+\-Z]|\z)"), substring(header, 1, 19)
    )
    return iso.when(header.rlike(legacy_pattern), legacy_as_iso).try_cast(
        "timestamp_ntz"
    )


def chunk_index(position: str) -> Column:
    """Return the chunk index of a position. It is non-nullable, so joins infer no null filter that would prevent scan reuse."""
    return coalesce(shiftright(col(position).cast("long"), _CHUNK_BITS), lit(0))


def _chunks(lines: DataFrame, entry: Column, **kinds: Column) -> DataFrame:
    """Return one row per log and chunk, with one set of non-blank lines per kind. Deduplication starts map-side.

    Each line is stored as its `entry` expression. Each kind is a predicate, which may reference the `is_header` column.
    """
    line = col("line")
    flagged = with_columns_evaluated_once(
        clean_lines(lines), entry=when(line != "", entry), is_header=is_header(line)
    )
    agg_exprs = [
        collect_set(when(condition, col("entry"))).alias(kind)
        for kind, condition in kinds.items()
    ]
    return flagged.groupBy(*LOG_KEY, chunk_index("line_no").alias("chunk")).agg(
        *agg_exprs
    )


def normalize_log_lines(lines: DataFrame) -> DataFrame:
    """Return the deduplicated, stripped, non-blank lines of every log, with a consecutive `line_index`."""
    chunks = _chunks(lines, struct("line_no", "line"), entries=lit(True)).withColumn(
        "n_lines", size("entries")
    )
    chunk_offset = F.sum("n_lines").over(
        Window.partitionBy(*LOG_KEY).orderBy("chunk")
    ) - col("n_lines")
    return (
        chunks.join(chunks.select(*CHUNK_KEY, chunk_offset.alias("offset")), CHUNK_KEY)
        .select(
            *LOG_KEY,
            "offset",
            posexplode_outer(sort_array("entries")).alias("index", "entry"),
        )
        .where(col("index").isNotNull())
        .select(
            *LOG_KEY,
            "entry.line_no",
            (col("offset") + col("index") + 1).alias("line_index"),
            "entry.line",
        )
    )


def build_log_texts(lines: DataFrame) -> DataFrame:
    """Rebuild the original `text` of each log chunk: deduplicated, unmodified lines, in order and newline-terminated."""
    sorted_lines = sort_array(collect_set(struct("line_no", "line")))["line"]
    text = concat(array_join(sorted_lines, "\n"), lit("\n"))
    return lines.groupBy(*LOG_KEY, chunk_index("line_no").alias("chunk")).agg(
        text.alias("text")
    )


def _aggregate_chunks(lines: DataFrame) -> DataFrame:
    """Collect each chunk's `headers` and `body` lines as position-prefixed strings, which are smaller than structs."""
    position_prefix = lpad(
        F.hex(col("line_no").bitwiseAND(CHUNK_LINES - 1)), _POSITION_DIGITS, "0"
    )
    return _chunks(
        lines,
        concat(position_prefix, "line"),
        headers=col("is_header"),
        body=~col("is_header"),
    )


def _concat_sorted_lines(entries: Column) -> Column:
    """Sort and concatenate entries from `_aggregate_chunks`, replacing each position prefix with a line marker."""
    unprefixed_lines = transform(
        sort_array(entries), lambda entry: substr(entry, lit(_POSITION_DIGITS + 1))
    )
    return array_join(array_prepend(unprefixed_lines, ""), _LINE_MARKER)


def _with_leading_text(chunks: DataFrame) -> DataFrame:
    """Add `lead_in`, the text before each chunk's first header."""
    leading_entries = F.filter(
        "body", lambda entry: coalesce(entry < col("first_header"), lit(True))
    )
    return with_columns_evaluated_once(
        chunks, first_header=array_min("headers")
    ).withColumn("lead_in", _concat_sorted_lines(leading_entries))


def _with_boundaries(header_counts: DataFrame, chunk_window: WindowSpec) -> DataFrame:
    """Add `last_block_no`, the running total of `n_headers`, and `owner`, the nearest preceding chunk with a header."""
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    owner = F.max(when(col("n_headers") > 0, col("chunk"))).over(preceding_window)
    return header_counts.withColumns(
        {"last_block_no": F.sum("n_headers").over(chunk_window), "owner": owner}
    )


def _chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Return each chunk's `last_block_no`, its `lead_in`, and the `owner` chunk whose last block that text continues.

    Each chunk is split into a count row and a text row before the window. Only a log's counts share a
    window partition, while each text row gets a partition of its own through the `lane` key.
    """
    stack_expr = "stack(2, NULL, size(headers), NULL, chunk, NULL, lead_in) AS (lane, n_headers, lead_in)"
    stacked = _with_leading_text(chunks).selectExpr(*CHUNK_KEY, stack_expr)
    return (
        _with_boundaries(stacked, Window.partitionBy(*LOG_KEY, "lane").orderBy("chunk"))
        .groupBy(*CHUNK_KEY)
        .agg(
            *[F.max(name).alias(name) for name in ("last_block_no", "lead_in", "owner")]
        )
    )


def _chunk_boundaries_in_range(lines: DataFrame, date_range: DateRange) -> DataFrame:
    """Return `last_block_no` and `owner` for each chunk that has a header within `date_range`, or whose owner has one.

    No text is shuffled. Headers are counted with a bitmap of line numbers, so duplicates count only once.
    """
    line = col("line")
    header = col("header")
    is_in_range = col("is_dated")
    headers = with_columns_evaluated_once(
        clean_lines(lines), header=when(is_header(line), line)
    )
    header_bit = expr("if(header IS NULL, 0L, shiftleft(1L, int(line_no & 63)))")
    header_in_range = when(
        header.isNotNull(), date_range.contains(col("ts")).eqNullSafe(True)
    )
    header_counts = (
        with_columns_evaluated_once(headers, ts=parse_header_time(header))
        .groupBy(
            *LOG_KEY, chunk_index("line_no").alias("chunk"), shiftright("line_no", 6)
        )
        .agg(
            bit_or(header_bit).alias("bits"), bool_or(header_in_range).alias("is_dated")
        )
        .groupBy(*CHUNK_KEY)
        .agg(
            F.sum(bit_count("bits")).alias("n_headers"),
            bool_or(is_in_range).alias("is_dated"),
        )
    )
    chunk_window = Window.partitionBy(*LOG_KEY).orderBy("chunk")
    owner_in_range = last(is_in_range, ignorenulls=True).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = _with_boundaries(header_counts, chunk_window).withColumn(
        "is_needed", is_in_range | owner_in_range
    )
    return boundaries.where("is_needed").select(*CHUNK_KEY, "last_block_no", "owner")


def _last_block_continuations(boundaries: DataFrame) -> DataFrame:
    """Return each chunk's `last_block_no` and `rest`, the concatenated `lead_in` of the chunks that continue that block."""
    stack_expr = "stack(2, chunk, last_block_no, NULL, owner, NULL, lead_in) AS (chunk, last_block_no, lead_in)"
    return (
        boundaries.selectExpr(*LOG_KEY, "chunk AS sender", stack_expr)
        .where(col("chunk").isNotNull())
        .groupBy(*CHUNK_KEY)
        .agg(
            F.max("last_block_no").alias("last_block_no"),
            concat_ordered(col("lead_in"), ["sender"]).alias("rest"),
        )
    )


def _assemble_blocks(chunks: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Build the blocks that start in the chunks listed in `boundaries`."""
    index, block = col("index"), col("block")
    marked_headers = transform(
        "headers",
        lambda entry: overlay(entry, lit(_LINE_MARKER), _POSITION_DIGITS + 1, 0),
    )
    segments = split(
        _concat_sorted_lines(concat(marked_headers, "body")), _HEADER_MARKER
    )
    blocks = (
        chunks.select(
            *CHUNK_KEY, size("headers").alias("n_headers"), segments.alias("pieces")
        )
        .join(
            _last_block_continuations(boundaries).where(col("last_block_no") > 0),
            CHUNK_KEY,
        )
        .select(
            *LOG_KEY,
            "n_headers",
            "last_block_no",
            "rest",
            posexplode_outer("pieces").alias("index", "piece"),
        )
        .where(index > 0)
        .select(
            *LOG_KEY,
            (col("last_block_no") - col("n_headers") + index).alias("block_no"),
            substring_index("piece", _LINE_MARKER, 1).alias("ts_text"),
            when(index == col("n_headers"), concat("piece", "rest"))
            .otherwise(col("piece"))
            .alias("block"),
        )
    )
    message = replace(substr(block, length("ts_text") + 2), _LINE_MARKER, "\n")
    n_lines = (
        (length(block) - length(replace(block, _LINE_MARKER, "")))
        .cast("long")
        .alias("n_lines")
    )
    return with_columns_evaluated_once(blocks, message=message).select(
        *LOG_KEY,
        "block_no",
        "ts_text",
        parse_header_time(col("ts_text")).alias("ts"),
        n_lines,
        "message",
    )


def alert_blocks(lines: DataFrame) -> DataFrame:
    """Group lines into blocks by their preceding timestamp header. Lines before a log's first header are dropped.

    Each chunk is split at its headers. Only the text before its first header is shuffled again, to the
    earlier chunk whose last block it continues, so the full log is shuffled only once.
    """
    chunks = _aggregate_chunks(lines)
    return _assemble_blocks(chunks, _chunk_boundaries(chunks))


def blocks_in_date_range(
    lines: DataFrame,
    date_range: DateRange,
    max_broadcast_chunks: int = MAX_BROADCAST_CHUNKS,
) -> DataFrame:
    """Return the complete `alert_blocks` within `date_range`, with their original numbers. Timestamps may be out of order.

    For ranges of up to `SHORT_PERIOD_DAYS`, a first scan uses the headers to prune irrelevant chunks before the shuffle.
    For longer ranges, or if more than `max_broadcast_chunks` remain, all chunks are shuffled, with the same result.
    """
    if (date_range.end - date_range.start).days < SHORT_PERIOD_DAYS:
        boundaries = materialize(_chunk_boundaries_in_range(lines, date_range))
        if boundaries.count() <= max_broadcast_chunks:
            chunk_hashes = broadcast(
                boundaries.select(xxhash64(*CHUNK_KEY).alias("needed"))
            )
            join_condition = xxhash64(*LOG_KEY, chunk_index("line_no")) == col("needed")
            chunks = _aggregate_chunks(
                lines.join(chunk_hashes, join_condition, "left_semi")
            )
            leading_texts = _with_leading_text(chunks).select(*CHUNK_KEY, "lead_in")
            return filter_by_time(
                _assemble_blocks(chunks, leading_texts.join(boundaries, CHUNK_KEY)),
                date_range,
            )
    return filter_by_time(alert_blocks(lines), date_range)


def filter_by_time(blocks: DataFrame, date_range: DateRange | None = None) -> DataFrame:
    """Return the blocks that have a valid timestamp, within `date_range` if given."""
    ts = col("parsed")
    filtered = with_columns_evaluated_once(blocks, parsed=col("ts")).where(
        date_range.contains(ts) if date_range else ts.isNotNull()
    )
    return filtered.withColumn("ts", ts).drop("parsed")


def notable_events(
    lines: DataFrame,
    date_range: DateRange | None = None,
    rule: NotableRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the blocks that match `rule` and have a valid timestamp, within `date_range` if given."""
    blocks = (
        blocks_in_date_range(lines, date_range)
        if date_range
        else filter_by_time(alert_blocks(lines))
    )
    return blocks.drop("n_lines").where(rule.matches(col("message")))


def alert_summary(events: DataFrame) -> DataFrame:
    """Return the occurrence count and all timestamps, in file order, per log and exact message.

    Aggregation has two stages, so the timestamps of an error storm are concatenated per chunk in
    parallel and the final stage only merges the partial results.
    """
    separator = " | "
    group_key = [*LOG_KEY, "message"]
    return (
        events.groupBy(*group_key, chunk_index("block_no").alias("chunk"))
        .agg(
            count("*").alias("n_events"),
            concat_ordered(col("ts_text"), ["block_no"], separator).alias("times"),
        )
        .groupBy(*group_key)
        .agg(
            F.sum("n_events").alias("occurrences"),
            concat_ordered(col("times"), ["chunk"], separator).alias("timestamps"),
        )
    )
