"""Incrementally read large, growing text files as numbered lines. Line feed is the only line terminator.

The first pass counts the line feeds in each file split to derive line-aligned byte *ranges* with known line numbers.
The second pass loads each range as a single value, which Spark splits into lines. This avoids creating a Python object
per line or shuffling any text, and lets many tasks read a large file in parallel.

A *bookmark* records the end of a file's last complete line: the byte `offset`, the number of `lines` before it, and a
`fingerprint` of the first and last bytes before it. If these still match, the file is treated as append-only.
"""

import hashlib
import sys
from collections.abc import Iterator

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    make_valid_utf8,
    posexplode_outer,
    sequence,
    struct,
    when,
)

from fleetvitals.sources.plain_files import on_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 16 << 20
FINGERPRINT_BYTES = 64 << 10
BOOKMARK = "struct<offset: bigint, lines: bigint, fingerprint: string>"


def initial_bookmark() -> Column:
    """Return the bookmark for a file that has not been read yet."""
    return struct(lit(0), lit(0), lit("")).cast(BOOKMARK)


def reset_invalid_bookmarks(files: DataFrame, root: str) -> DataFrame:
    """Reset each `bookmark` to the start of its file if it is null or no longer matches the file."""
    validated = on_files(files, root, _validate_bookmarks, files.schema.toDDL())
    return validated.withColumn("bookmark", coalesce("bookmark", initial_bookmark()))


def line_ranges(
    files: DataFrame, root: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Split each file, from its `bookmark` to `n_bytes`, into line-aligned ranges (`start`, `stop`, `lines_before`).

    An unterminated last line gets its own range because it may still be appended to. Each range keeps its file's
    columns, with `bookmark` advanced past the range's last complete line.
    """
    bookmark = col("bookmark")
    end = col("end")
    size = col("n_bytes")
    start = explode(sequence(bookmark.offset, size - 1, lit(split_bytes)))
    splits = files.where(size > bookmark.offset).withColumn("start", start)
    splits = splits.withColumn("stop", least(col("start") + split_bytes, size))
    line_counts = on_files(
        splits,
        root,
        _count_lines,
        f"{splits.schema.toDDL()}, end {BOOKMARK}",
        by=["path", "start"],
    )

    def compute_bookmark(frame_end: int) -> Column:
        window = (
            Window.partitionBy("path")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        cumulative_lines = bookmark.lines + coalesce(
            F.sum(end.lines).over(window), lit(0)
        )
        return coalesce(F.max(end).over(window), bookmark).withField(
            "lines", cumulative_lines
        )

    def build_range(position: Column, stop: Column) -> Column:
        return struct(
            position.offset.alias("start"),
            stop.alias("stop"),
            position.lines.alias("lines_before"),
        )

    complete_range = build_range(col("before"), bookmark.offset)
    partial_range = build_range(bookmark, when(col("stop") == size, size))
    bookmarked = line_counts.withColumns(
        {"before": compute_bookmark(-1), "bookmark": compute_bookmark(0)}
    )
    return bookmarked.select(
        *files.columns, inline(array(complete_range, partial_range))
    ).where("start < stop")


def read_lines(ranges: DataFrame, root: str) -> DataFrame:
    """Explode `line_ranges` output into one row per `line`, with a 1-based `line_no`. Invalid UTF-8 becomes U+FFFD."""
    text_df = on_files(
        ranges,
        root,
        _with_text,
        f"{ranges.schema.toDDL()}, text binary",
        by=["path", "start"],
    )
    lines = posexplode_outer(
        F.split(make_valid_utf8(col("text").cast("string")), "\n")
    ).alias("index", "line")
    line_no = col("lines_before") + col("index") + 1
    return text_df.select(*ranges.columns, lines).select(
        *ranges.columns, line_no.alias("line_no"), "line"
    )


def _fingerprint(file: NativeFile, offset: int) -> str:
    size = min(offset, FINGERPRINT_BYTES)
    return hashlib.sha256(
        file.read_at(size, 0) + file.read_at(size, offset - size)
    ).hexdigest()


def _read_range(file: NativeFile, byte_range: dict) -> bytes:
    data = file.read_at(byte_range["stop"] - byte_range["start"], byte_range["start"])
    if len(data) < byte_range["stop"] - byte_range["start"]:
        raise OSError(f"{byte_range['path']} has shrunk since it was listed")
    return data


def _validate_bookmarks(files: FileSystem, rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        if bookmark := row["bookmark"]:
            with files.open_input_file(row["path"]) as file:
                if (
                    bookmark["offset"] > file.size()
                    or _fingerprint(file, bookmark["offset"]) != bookmark["fingerprint"]
                ):
                    row["bookmark"] = None
        yield row


def _count_lines(files: FileSystem, splits: Iterator[dict]) -> Iterator[dict]:
    """Add `end` to each split: a bookmark after its last line feed, counting only the lines in that split."""
    for split in splits:
        with files.open_input_file(split["path"]) as file:
            data, end = _read_range(file, split), None
            if line_count := data.count(b"\n"):
                offset = split["start"] + data.rindex(b"\n") + 1
                end = {
                    "offset": offset,
                    "lines": line_count,
                    "fingerprint": _fingerprint(file, offset),
                }
        yield split | {"end": end}


def _with_text(files: FileSystem, ranges: Iterator[dict]) -> Iterator[dict]:
    for byte_range in ranges:
        with files.open_input_file(byte_range["path"]) as file:
            yield byte_range | {
                "text": _read_range(file, byte_range).removesuffix(b"\n")
            }
