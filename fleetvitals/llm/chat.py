"""Normalize chat records of various layouts into canonical turns and format them as training text with a loss mask.

A record's schema fingerprint is a hash of its nested field paths. It selects one of the declared `Layout`s, which
specifies the fields that hold the turns. All logic is built from column expressions, evaluated where the record is read.
"""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    map_keys,
    nullif,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StringType, VariantType

from fleetvitals.functions.columns import with_columns_evaluated_once
from fleetvitals.llm.frames import let, prefix_sums

# A turn is formatted as TURN_START role TEXT_START text TURN_END.
TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
# Control tags in a role or text are escaped by adding a backslash after each "<" that this lookahead matches.
_CONTROL_TAG_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"
_MAX_OBJECT_DEPTH = 3


def _get_variant_field(variant: Column, path: str, data_type: str) -> Column:
    return try_variant_get(variant, f"$.{path}", data_type)


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


class SingleTurn(NamedTuple):
    """A turn with a fixed role. Its text is the field at `path`, then a blank line and the field at `more`, if any."""

    role: str
    path: str
    more: str | None = None
    optional: bool = False

    def path_sets(self) -> list[set[str]]:
        return [{self.path}, {self.path, self.more or self.path}] + [
            set()
        ] * self.optional

    def turns(self, record: Column) -> Column:
        text = _get_variant_field(record, self.path, "string")
        extra_text = (
            [nullif(_get_variant_field(record, self.more, "string"), lit(""))]
            if self.more
            else []
        )
        turn = _make_turn(lit(self.role), concat_ws("\n\n", text, *extra_text))
        return when(text.isNull(), array()).otherwise(array(turn))


class TurnList(NamedTuple):
    """One turn per element of the list at `path`. A turn's text may be a list of parts, each with a `text` field."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] | None = None

    def path_sets(self) -> list[set[str]]:
        return [
            {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"},
            {f"{self.path}[]"},
        ]

    def turns(self, record: Column) -> Column:
        def message_to_turn(message: Column) -> Column:
            raw_role = role = _get_variant_field(message, self.role, "string")
            for name, canonical in (self.role_names or {}).items():
                role = when(raw_role == name, canonical).otherwise(role)
            joined_parts = array_join(
                _get_variant_field(message, self.text, "array<struct<text: string>>")[
                    "text"
                ],
                "\n",
            )
            return _make_turn(
                role,
                coalesce(
                    joined_parts, _get_variant_field(message, self.text, "string")
                ),
            )

        return transform(
            _get_variant_field(record, self.path, "array<variant>"), message_to_turn
        )


Layout = Sequence[SingleTurn | TurnList]

_SYSTEM_TURN = SingleTurn("system", "system", optional=True)
LAYOUTS: dict[str, Layout] = {
    "messages": [_SYSTEM_TURN, TurnList("messages", "role", "content")],
    "speakers": [
        _SYSTEM_TURN,
        TurnList(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM_TURN,
        SingleTurn("user", "instruction", more="input"),
        SingleTurn("assistant", "output"),
    ],
    "context": [
        _SYSTEM_TURN,
        SingleTurn("user", "instruction", more="context"),
        SingleTurn("assistant", "response"),
    ],
    "input": [
        _SYSTEM_TURN,
        SingleTurn("user", "instruction", more="input"),
        SingleTurn("assistant", "response"),
    ],
    "completion": [
        _SYSTEM_TURN,
        SingleTurn("user", "prompt"),
        SingleTurn("assistant", "completion"),
    ],
    "response": [
        _SYSTEM_TURN,
        SingleTurn("user", "prompt"),
        SingleTurn("assistant", "response"),
    ],
    "question": [
        _SYSTEM_TURN,
        SingleTurn("user", "question", more="context"),
        SingleTurn("assistant", "answer"),
    ],
    "request_log": [
        TurnList("request.messages", "role", "content"),
        SingleTurn("assistant", "response.content"),
    ],
}


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate (`conv_id`, `turn`, `role`, `text`) rows into one row per `conv_id` with an ordered `turns` array.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are preserved. Rows with a null `conv_id` are dropped. Other columns are ignored, and empty
    input returns no rows. Each conversation is collected into a single value, so it must fit in one task's memory.
    """
    sort_cols = [
        col("turn").isNull().alias("unnumbered"),
        "turn",
        _make_turn(col("role"), col("text")).alias("said"),
    ]
    turns = sort_array(collect_list(struct(*sort_cols)))["said"]
    return (
        turns_df.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(turns.alias("turns"))
    )


def normalize_turns(
    records_df: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Return `conv_id`, the schema `fingerprint`, the matched `layout` and the `turns` (role, text) of each `record`.

    A record can be a JSON string, a variant or a struct. Null object fields and paths that no layout declares are
    excluded from the fingerprint. If several layouts share a fingerprint, the first is used. A record whose
    fingerprint is unknown because it also has fields from other layouts falls back to the most specific layout:
    the one with the most paths among those whose paths are all present.

    A record that is null, malformed or matches no layout gets a null `layout` and null `turns`. A null role or text
    in a list is treated as empty, and long values are not truncated. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    path_sets = {name: _enumerate_path_sets(layout) for name, layout in layouts.items()}
    known_paths = sorted(
        {
            path
            for alternatives in path_sets.values()
            for paths in alternatives
            for path in paths
        }
    )
    converters = {StringType: try_parse_json, VariantType: col}
    to_variant = converters.get(
        type(records_df.schema["record"].dataType), to_variant_object
    )
    df = with_columns_evaluated_once(
        records_df.select("conv_id", "record"), value=to_variant("record")
    )
    paths = array_intersect(
        _field_paths(col("value"), _MAX_OBJECT_DEPTH), lit(known_paths)
    )
    df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, paths=paths),
        fingerprint=_schema_fingerprint(col("paths")),
    )
    layout_paths = [
        (name, list(paths))
        for name, alternatives in path_sets.items()
        for paths in alternatives
    ]
    fallback_matches = [
        when(size(array_except(lit(paths), "paths")) == 0, name)
        for name, paths in sorted(layout_paths, key=lambda entry: -len(entry[1]))
    ]

    def matches_layout(name: str) -> Column:
        return col("fingerprint").isin(
            [_schema_fingerprint(lit(list(paths))) for paths in path_sets[name]]
        )

    def extract_turns(name: str) -> Column:
        return concat(*[part.turns(col("value")) for part in layouts[name]])

    df = df.withColumn(
        "layout",
        coalesce(
            *[when(matches_layout(name), name) for name in layouts], *fallback_matches
        ),
    )
    turns = coalesce(
        *[when(col("layout") == name, extract_turns(name)) for name in layouts]
    )
    return df.select("conv_id", "fingerprint", "layout", turns.alias("turns"))


def format_turns(
    conversations_df: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Return `conv_id`, the `turns` rendered as one `formatted` string, and the `loss_mask` for each input row.

    The mask has a UTF-8 byte span (zero-based `start`, `length`) for the text of each turn in `trained_roles`.
    Null `turns` produce nulls, and an empty array produces an empty string. A null role or text is treated as
    empty. Other columns are ignored.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (
            _escape_control_tags(coalesce(turn[name], lit("")))
            for name in ("role", "text")
        )
        rendered = concat(lit(TURN_START), role, lit(TEXT_START), text, lit(TURN_END))
        trained_bytes = when(turn["role"].isin(*trained_roles), octet_length(text))
        return struct(rendered.alias("whole"), trained_bytes.alias("trained_bytes"))

    def make_span(turn: Column, end: Column) -> Column:
        return struct(
            (end - len(TURN_END) - turn.trained_bytes).alias("start"),
            turn.trained_bytes.alias("length"),
        )

    df = with_columns_evaluated_once(
        conversations_df.select("conv_id", "turns"),
        written=transform("turns", render_turn),
    )
    end_offsets = prefix_sums(
        transform("written", lambda turn: octet_length(turn.whole))
    )
    mask = F.filter(
        zip_with("written", end_offsets, make_span),
        lambda span: span.length.isNotNull(),
    )
    formatted = array_join(transform("written", lambda turn: turn.whole), "")
    return with_columns_evaluated_once(df, formatted=formatted, loss_mask=mask).drop(
        "turns", "written"
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted string back into its original turns."""

    def parse_turn(rendered: Column) -> Column:
        parts = split(substr(rendered, lit(len(TURN_START) + 1)), TEXT_START, 2)
        return let(
            parts,
            lambda pair: _make_turn(
                _unescape_control_tags(pair[0]), _unescape_control_tags(pair[1])
            ),
        )

    return transform(
        F.filter(split(formatted, TURN_END), lambda rendered: rendered != ""),
        parse_turn,
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_mask,
            lambda span: substring(data, span.start + 1, span.length).cast("string"),
        )

    return transform(
        let(formatted.cast("binary"), extract_spans), _unescape_control_tags
    )


def _escape_control_tags(text: Column) -> Column:
    return regexp_replace(text, "<" + _CONTROL_TAG_LOOKAHEAD, r"<\\")


def _unescape_control_tags(text: Column) -> Column:
    return regexp_replace(text, r"<\\" + _CONTROL_TAG_LOOKAHEAD, "<")


def _enumerate_path_sets(layout: Layout) -> list[tuple[str, ...]]:
    """Return every set of field paths that a record with this layout can have."""
    return sorted(
        {
            tuple(sorted(set().union(*sets)))
            for sets in product(*(part.path_sets() for part in layout))
        }
    )


def _schema_fingerprint(paths: Column) -> Column:
    return xxhash64(sort_array(paths))


def _field_paths(value: Column, max_depth: int) -> Column:
    """Return an object's field paths, such as `a`, `a.b`, `a[].b`, or `a[]` for an empty list."""

    def to_map(variant: Column) -> Column:
        return variant.try_cast("map<string, variant>")

    def expand_field(field: Column) -> Column:
        def add_prefix(separator: str, paths: Column) -> Column:
            return transform(
                paths, lambda path: concat(field.key, lit(separator), path)
            )

        def expand_array(elements: Column) -> Column:
            names = flatten(
                array_compact(
                    transform(elements, lambda element: map_keys(to_map(element)))
                )
            )
            return when(size(elements) == 0, add_prefix("[]", lit([""]))).otherwise(
                add_prefix("[].", names)
            )

        nested_paths = (
            [add_prefix(".", _field_paths(field.value, max_depth - 1))]
            if max_depth > 1
            else []
        )
        empty_if_null = when(is_variant_null(field.value), array())
        return coalesce(
            empty_if_null,
            let(field.value.try_cast("array<variant>"), expand_array),
            *nested_paths,
            array(field.key),
        )

    return flatten(transform(map_entries(to_map(value)), expand_field))
