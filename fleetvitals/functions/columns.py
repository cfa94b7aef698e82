"""Helpers for adding expensive columns and building sort orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    desc_nulls_first,
    inline,
    struct,
)


def with_columns_evaluated_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, at this point in the query plan.

    Spark inlines a projected expression into every filter that references it, and into collect
    aggregates, which interpret it instead of using codegen. Generators are not inlined, so the
    columns are wrapped in one.
    """
    return input_df.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def sort_order(names: Sequence[str]) -> list[Column]:
    """Build sort keys that treat null as the largest value. A leading '-' sorts that column descending."""
    return [
        desc_nulls_first(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in names
    ]
