"""Parsing of spools: query results saved as fixed-width text with a header and a dashed ruler line.

Each spool is a single value in the files table, so it is parsed in place with array expressions.
No transformation here shuffles, and all of them also work on streaming DataFrames.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    get,
    instr,
    length,
    lit,
    posexplode,
    posexplode_outer,
    size,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from fleetvitals.functions.numbers import parse_number
from fleetvitals.functions.text import (
    SPACE,
    map_lookup,
    decode_utf8,
    find_all,
    null_if_empty,
    split_lines,
    strip,
)
from fleetvitals.operators.catalog import (
    SIZE_KINDS,
    ARTIFACT_KEY,
    SPOOL_KINDS,
    classify_files,
)

FILE_KEY = ["path", *ARTIFACT_KEY]

# Markers that the SQL client prints around a result set.
EMPTY_RESULT = "no rows selected"
PROMPT = "SQL>"
ROW_COUNT_MARKER = "selected."
SIZE_HEADING = "SUM(GB)"


class FieldSpec(NamedTuple):
    """A field's 1-based position in a row (negative counts from the end) and whether it is numeric."""

    position: int
    is_number: bool = False


# Fields are matched by position because narrow columns truncate their headers.
FIELDS = {
    "physical_size": {"size_gb": FieldSpec(1, True)},
    "logical_size": {"size_gb": FieldSpec(1, True)},
    "tablespace": {
        "tablespace_name": FieldSpec(1),
        "cur_mb": FieldSpec(2, True),
        "max_mb": FieldSpec(3, True),
        "total_used": FieldSpec(4, True),
        "total_free": FieldSpec(5, True),
        "u_percent": FieldSpec(-1, True),
    },
    "controlfile": {
        "inst_id": FieldSpec(1),
        "status": FieldSpec(2),
        "name": FieldSpec(3),
        "is_recovery_dest_file": FieldSpec(4),
        "block_size": FieldSpec(5, True),
        "file_size_blks": FieldSpec(6, True),
    },
    "backup": {
        "start_text": FieldSpec(1),
        "end_text": FieldSpec(2),
        "output_device_type": FieldSpec(3),
        "input_type": FieldSpec(4),
        "status": FieldSpec(-4),
        "time_taken_display": FieldSpec(-3),
        "input_bytes_display": FieldSpec(-2),
        "output_bytes_display": FieldSpec(-1),
    },
    "data_guard": {
        "db_label": FieldSpec(1),
        "thread_no": FieldSpec(2),
        "primary_seq": FieldSpec(3, True),
        "standby_seq": FieldSpec(4, True),
        "gap": FieldSpec(5, True),
    },
    "invalid_objects": {
        "owner": FieldSpec(1),
        "object_type": FieldSpec(2),
        "n_invalid": FieldSpec(3, True),
    },
    "asm": {
        "name": FieldSpec(1),
        "state": FieldSpec(2),
        "type": FieldSpec(3),
        "total_mb": FieldSpec(4, True),
        "free_mb": FieldSpec(5, True),
        "req_free": FieldSpec(6, True),
        "usable_file": FieldSpec(7, True),
        "pct_used": FieldSpec(-1, True),
    },
}


def _is_content(line: Column) -> Column:
    return ~line.rlike(rf"\A{SPACE}*+(?:{PROMPT}|\z)") & ~line.contains(
        ROW_COUNT_MARKER
    )


def _parse_column_spans(ruler_segments: Column) -> Column:
    """Convert ruler segments (padding followed by dashes) to column spans as array<struct<start, width>>."""

    def to_span(segment: Column, index: Column) -> Column:
        padding = instr(segment, "-") - 1
        offset = length(array_join(F.slice(ruler_segments, 1, index), ""))
        return struct(
            (offset + padding + 1).alias("start"),
            (length(segment) - padding).alias("width"),
        )

    return transform(ruler_segments, to_span)


def _extract_cell(line: Column, span: Column) -> Column:
    return strip(line.substr(span["start"], span["width"]))


def _parse_layouts(
    files: DataFrame, kinds: Iterable[str], file_cols: Sequence[str] = tuple(FILE_KEY)
) -> DataFrame:
    """Return one row per spool, with its `text`, `heading` line, column `spans` and `body` lines."""
    text = col("text")
    lines = col("lines")
    ruler_no = col("ruler_no")
    ruler = get(lines, ruler_no - 1)
    heading = get(lines, ruler_no - 2)
    is_ruler = transform(lines, lambda line: line.rlike(rf"\A[-{SPACE}]++\z"))

    def is_body_line(line: Column, index: Column) -> Column:
        # The header and ruler are repeated at the top of every page.
        return (index >= ruler_no) & (line != ruler) & ~line.eqNullSafe(heading)

    return (
        classify_files(files, kinds)
        .select(*file_cols, decode_utf8(col("content")).alias("text"))
        .withColumn(
            "lines",
            when(
                ~text.contains(EMPTY_RESULT), F.filter(split_lines(text), _is_content)
            ),
        )
        .withColumn("ruler_no", array_position(is_ruler, True).cast("int"))
        .select(
            *file_cols,
            "text",
            heading.alias("heading"),
            find_all(ruler, "[^-]*+-[^ ]*+").alias("ruler_pieces"),
            F.filter(lines, is_body_line).alias("body"),
        )
        .withColumn("spans", _parse_column_spans(col("ruler_pieces")))
    )


def _logical_rows() -> Column:
    """Merge body lines into logical rows. A line whose first column is empty continues the previous row."""

    def prepend_separator(line: Column, index: Column) -> Column:
        is_continuation = _extract_cell(line, get("spans", 0)) == ""
        return (
            when(is_continuation, concat(lit(" "), strip(line)))
            .when(index > 0, concat(lit("\n"), line))
            .otherwise(line)
        )

    return when(
        size("body") > 0,
        split(array_join(transform("body", prepend_separator), ""), "\n"),
    )


def spool_unwrap(files: DataFrame) -> DataFrame:
    """Return the logical rows of every spool, with prompts and page headers removed and wrapped lines rejoined."""
    rows = _parse_layouts(files, SPOOL_KINDS).select(
        "path", posexplode(_logical_rows()).alias("index", "row_text")
    )
    return rows.select("path", (col("index") + 1).alias("row_no"), "row_text")


def spool_rows(
    files: DataFrame, kinds: Iterable[str] = SPOOL_KINDS, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse spools into rows with `headings` and `cells` as arrays of stripped text, passing through `extra_cols`.

    A file with no data rows produces one placeholder row with a null `row_no`, so it still appears in the output.
    """

    def split_cells(line: Column) -> Column:
        return transform("spans", lambda span: _extract_cell(line, span))

    # Sizes are often spooled with headers turned off, so the file contains only a number.
    stripped_text = strip(col("text"))
    is_scalar_size = (
        col("kind").isin(*SIZE_KINDS) & parse_number(stripped_text).isNotNull()
    )
    headings = when(is_scalar_size, array(lit(SIZE_HEADING))).otherwise(
        split_cells(coalesce("heading", lit("")))
    )
    rows = when(is_scalar_size, array(array(stripped_text))).otherwise(
        transform(_logical_rows(), split_cells)
    )
    file_cols = [*FILE_KEY, *extra_cols]
    return (
        _parse_layouts(files, kinds, file_cols)
        .select(*file_cols, headings.alias("headings"), rows.alias("rows"))
        .select(
            *file_cols, "headings", posexplode_outer("rows").alias("index", "cells")
        )
        .select(*file_cols, (col("index") + 1).alias("row_no"), "headings", "cells")
    )


def spool_table_scan(files: DataFrame) -> DataFrame:
    """Return one row per spool cell, with its header and numeric value, if any. Empty strings become null."""
    index, cell = col("index"), col("cell")
    rows = spool_rows(files).where(col("row_no").isNotNull())
    return rows.select("*", posexplode_outer("cells").alias("index", "cell")).select(
        "path",
        "kind",
        "row_no",
        (index + 1).alias("col_no"),
        null_if_empty(get("headings", index)).alias("heading"),
        null_if_empty(cell).alias("cell"),
        parse_number(cell).alias("num"),
    )


def spool_cell(kind: str, name: str) -> Column:
    """Return the text of a named field in a `spool_rows` row of the given kind, or null if it is empty or missing.

    If the kind has fields indexed from the end and the spool has too few columns, the middle fields count as missing.
    """
    position = FIELDS[kind][name].position
    fields = FIELDS[kind].values()
    cell = null_if_empty(try_element_at("cells", lit(position)))
    is_middle_field = position > 1 and any(field.position < 0 for field in fields)
    return when(size("cells") >= len(fields), cell) if is_middle_field else cell


def spool_field(kind: str, name: str) -> Column:
    """Return the `spool_cell` value, parsed as a number if the field is numeric."""
    return (
        parse_number(spool_cell(kind, name))
        if FIELDS[kind][name].is_number
        else spool_cell(kind, name)
    )


def spool_listing(files: DataFrame, kind: str) -> DataFrame:
    """Parse all spools of one kind into a single table with named, typed columns."""
    fields = [spool_field(kind, name).alias(name) for name in FIELDS[kind]]
    return (
        spool_rows(files, [kind])
        .where(col("row_no").isNotNull())
        .select(*FILE_KEY, "row_no", *fields)
        .drop("kind")
    )


def to_named_cells(kind: str) -> dict[str, Column]:
    """Flatten a `spool_rows` row of the given kind into one string column per field, for CSV output.

    `headings` is serialized as a JSON array. So are the cells, in `other_layout`, if the cell and field counts differ.
    """
    other_layout = when(size("cells") != len(FIELDS[kind]), to_json("cells"))
    field_cols = {name: spool_cell(kind, name) for name in FIELDS[kind]}
    return field_cols | {"headings": to_json("headings"), "other_layout": other_layout}


def from_named_cells(get_value: Callable[[str, str], Column]) -> dict[str, Column]:
    """Rebuild `headings` and `cells` for any `kind`. `get_value(kind, name)` returns the `to_named_cells` value."""

    def parse_json_array(name: str) -> Column:
        return from_json(
            map_lookup(col("kind"), {kind: get_value(kind, name) for kind in FIELDS}),
            "array<string>",
        )

    field_values = map_lookup(
        col("kind"),
        {
            kind: array(*[get_value(kind, name) for name in FIELDS[kind]])
            for kind in FIELDS
        },
    )
    cells = transform(field_values, lambda cell: coalesce(cell, lit("")))
    return {
        "headings": parse_json_array("headings"),
        "cells": coalesce(parse_json_array("other_layout"), cells),
    }
