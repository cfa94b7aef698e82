"""Text expressions: decoding, stripping, splitting and ordered concatenation."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    collect_list,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
    try_validate_utf8,
    when,
)

# Unicode whitespace, as a set of characters and as regex character classes.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
SPACE = r"[\s\p{Z}\x1c-\x1f\x85]"
NON_SPACE = r"[^\s\p{Z}\x1c-\x1f\x85]"
LINE_END = r"\r\n|\r|\n"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(content.cast("string"))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` removes only ASCII spaces."""
    return btrim(trim(text), lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def split_lines(text: Column) -> Column:
    return split(text, LINE_END)


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def tokens(line: Column) -> Column:
    """Split a line into whitespace-delimited tokens."""
    return find_all(line, f"{NON_SPACE}+")


def replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, lit(old), lit(new))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(
        operator.or_, (text.contains(substring) for substring in substrings), lit(False)
    )


def mask_digits(text: Column) -> Column:
    """Replace each digit sequence with '#', so that texts differing only in numbers compare equal."""
    return regexp_replace(text, "[0-9]+", "#")


def first_match(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. The result is null if none matches."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def map_lookup(key: Column, mapping: Mapping[str, Column | str]) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    return first_match((key == name, value) for name, value in mapping.items())


def concat_ordered(
    text: Column, order_by: Sequence[str], separator: str = ""
) -> Column:
    """Aggregate a group's non-null strings by concatenating them, sorted by the `order_by` columns."""
    entries = collect_list(
        when(text.isNotNull(), struct(*order_by, text.alias("joined_text")))
    )
    return array_join(sort_array(entries)["joined_text"], separator)
