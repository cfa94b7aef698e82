"""Joins and running aggregates that stay parallel on skewed keys."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, least, lit, struct

ROWS_PER_TASK = 250_000


def splittable_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in `left`.

    Spark skips skew-join optimization when an input is already partitioned on the join key, as it is
    after an aggregation, or when the next operator would reuse that partitioning. An extra join column
    derived from the key prevents both cases. Spark can still broadcast a side that is small enough.
    """
    extra_key = F.hash(col(on[0]).cast("string"))
    joined = left.withColumn("_key", extra_key).join(
        right.withColumn("_key", extra_key), [*on, "_key"], how
    )
    return joined.drop("_key")


def shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `splittable_join` as a sort-merge join, for inputs that both grow with the fleet and must not be broadcast.

    Spark estimates an input's size from its share of the compressed files. A few columns of a system view can be
    estimated at several megabytes, yet take more than a gigabyte on the driver and on every executor.
    """
    return splittable_join(left, right.hint("merge"), on, how)


def repartition_by_row_count(
    df: DataFrame, key: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition `df` by `key` into enough partitions for `n_rows`. The number of rows per key must be bounded.

    AQE sizes partitions by compressed bytes, so highly compressible data ends up with many millions of rows per task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, n_rows // ROWS_PER_TASK + 1), *key)


def copartitioned_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    n_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Equi-join two inputs co-partitioned by `repartition_by_row_count`. The larger must have at most `n_rows` rows."""
    return repartition_by_row_count(left, on, n_rows).join(
        repartition_by_row_count(right, on, n_rows).hint("shuffle_hash"), list(on), how
    )


def chunk_number(position: Column, chunk_size: int) -> Column:
    """Return the index of the fixed-size chunk that contains `position`.

    The coalesce makes the result non-nullable. Otherwise a join on it adds a null filter to only one of
    two branches of the same input, which prevents them from reusing the same scan and shuffle.
    """
    return coalesce(floor(position / chunk_size), lit(0))


class RunningAggregate(NamedTuple):
    """An aggregate of `value` whose partial results can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda acc, x: coalesce(acc, lit(0)) + x)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per `key` without sorting all of a key's rows in one task.

    `chunk` splits a key's rows into consecutive ranges and must be non-decreasing in `order`. Each chunk is
    sorted independently, then combined with the partial aggregates of the preceding chunks (one row per chunk).
    """
    df = df.withColumn("_chunk", chunk)
    chunk_key = [*key, "_chunk"]
    prior_chunks_window = (
        Window.partitionBy(*key)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_window = (
        Window.partitionBy(*chunk_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_cols = [
        spec.aggregate(col(name)).over(prior_chunks_window).alias(name)
        for name, spec in aggregates.items()
    ]
    prefix_aggregates = (
        df.groupBy(*chunk_key)
        .agg(
            *[
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            ]
        )
        .select(*chunk_key, struct(*prefix_cols).alias("_carried"))
    )
    running_cols = {
        name: spec.combine(
            col("_carried")[name], spec.aggregate(spec.value).over(chunk_window)
        )
        for name, spec in aggregates.items()
    }
    return (
        df.join(prefix_aggregates, chunk_key)
        .withColumns(running_cols)
        .drop("_chunk", "_carried")
    )
