"""Partition a corpus into contiguous shards, minimizing the largest shard without splitting any group.

Groups occupy consecutive byte ranges. A capacity is feasible if greedily filling shards in order needs no more shards
than are available, and binary search finds the smallest feasible capacity. Greedy filling can leave the last shards
underfilled, so their cuts are then moved earlier to rebalance them, which keeps every shard within the capacity.

The search never collects all groups. It runs on an `OffsetHistogram` of group start offsets and assumes that a bin can
be cut anywhere until it has been refined, which can only underestimate the capacity. Spark then refines the bins around
the cuts until every cut falls on a real group boundary, at which point the capacity is both feasible and a lower bound.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    spark_partition_id,
    split,
    unhex,
    when,
)

from fleetvitals.llm.frames import (
    doc_id,
    lean_staging,
    alias_passthrough_columns,
    text_bytes,
)
from fleetvitals.sources.staging import materialize

# Storage overhead per row in bytes, in addition to its text.
ROW_OVERHEAD = 16

# Refinement splits a bin into up to 2 ** REFINEMENT_BITS bins and also refines _NEIGHBOURS bins on each side.
REFINEMENT_BITS = 6
_NEIGHBOURS = 3
# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


class HistogramBin(NamedTuple):
    """The first offset, last offset and count of the groups that start in one aligned range of 2 ** `bits` bytes."""

    first: int
    last: int
    groups: int
    bits: int

    @property
    def hides_starts(self) -> bool:
        return self.groups > 2


class OffsetHistogram:
    """Variable-resolution histogram of group start offsets over `total` bytes."""

    def __init__(self, cells: Iterable[HistogramBin], total: int) -> None:
        self._cells = [*sorted(cells), HistogramBin(total, total, 1, 0)]
        self._total = total
        self._firsts = [hist_bin.first for hist_bin in self._cells]

    def greedy_cuts(self, capacity: int, num_shards: int) -> list[int]:
        """Return each shard's start offset and the final end offset, filling greedily with at least one group each."""
        cuts = [0]
        for _ in range(num_shards):
            cuts.append(
                max(
                    self._possible_start_until(cuts[-1] + capacity),
                    self._known_start_after(cuts[-1]),
                )
            )
        return cuts

    def smallest_capacity(self, num_shards: int) -> int:
        return bisect_left(
            range(self._total),
            self._total,
            key=lambda capacity: self.greedy_cuts(capacity, num_shards)[-1],
        )

    def drawn_back(self, cuts: list[int], min_size: int) -> list[int]:
        """Move cuts earlier, as little as possible, so each shard has at least `min_size` bytes while data remains."""
        adjusted_cuts = [cuts[-1]]
        for cut in reversed(cuts[:-1]):
            adjusted_cuts.append(
                min(
                    cut,
                    self._possible_start_until(max(adjusted_cuts[-1] - min_size, 0)),
                )
            )
        return adjusted_cuts[::-1]

    def cells_in_doubt(self, cuts: list[int]) -> set[HistogramBin]:
        """Return the bins to refine: unresolved bins that contain a cut, and unresolved neighbours it may move into."""
        indices = [
            index for index in map(self._place, cuts) if self._cells[index].hides_starts
        ]
        windows = (
            self._cells[max(index - _NEIGHBOURS, 0) : index + _NEIGHBOURS + 1]
            for index in indices
        )
        return {
            hist_bin
            for window in windows
            for hist_bin in window
            if hist_bin.hides_starts
        }

    def _place(self, offset: int) -> int:
        return bisect_right(self._firsts, offset) - 1

    def _possible_start_until(self, offset: int) -> int:
        hist_bin = self._cells[self._place(offset)]
        return (
            min(offset, hist_bin.last)
            if hist_bin.hides_starts or offset >= hist_bin.last
            else hist_bin.first
        )

    def _known_start_after(self, offset: int) -> int:
        index = self._place(offset)
        last = self._cells[index].last
        return (
            last if offset < last or offset == self._total else self._firsts[index + 1]
        )


def find_minimax_cuts(
    total: int,
    max_group_size: int,
    num_shards: int,
    refine: Callable[[set[HistogramBin]], Iterable[HistogramBin]],
) -> list[int]:
    """Return the cuts for the smallest feasible capacity, with shard sizes differing by at most `max_group_size` bytes.

    `refine` splits a set of bins into finer bins.
    """
    bins = set(refine({HistogramBin(0, total - 1, total, total.bit_length())}))
    while True:
        histogram = OffsetHistogram(bins, total)
        capacity = histogram.smallest_capacity(num_shards)
        greedy_cuts = histogram.greedy_cuts(capacity, num_shards)
        cuts = histogram.drawn_back(greedy_cuts, max(capacity - max_group_size, 1))
        if not (unresolved_bins := histogram.cells_in_doubt(greedy_cuts + cuts)):
            return cuts
        bins = bins - unresolved_bins | set(refine(unresolved_bins))


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group_key: Column | None = None,
    refinement_bits: int = REFINEMENT_BITS,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard`, and `slot` (its consecutive zero-based index within the shard).

    A row's size is the UTF-8 byte length of its `text` plus `ROW_OVERHEAD`. Rows with the same `group_key` stay in one
    shard, and groups are sorted by that key, nulls first. The default key is a hash of the text, which co-locates
    duplicates and randomizes the order of everything else. Within a group, rows are sorted by `doc_id`, nulls first,
    and duplicate rows each get their own slot.

    The largest shard is as small as possible for that sort order, shard sizes differ by at most the largest group, and
    no shard is empty unless there are too few groups. A group that exceeds the capacity, such as a very long text, gets
    its own shard and does not inflate the others. Null text is treated as empty, existing columns with the output names
    are replaced, and empty input returns no rows. `refinement_bits` never affects the result.

    Rows are shuffled once with range partitioning, which spreads even a heavily skewed group across many tasks.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = (length(text_bytes()).cast("long") + ROW_OVERHEAD).alias("size")
    group_key = unhex(sha2(text_bytes(), 256)) if group_key is None else group_key
    with lean_staging(docs.sparkSession) as stage:
        df, total = _with_byte_offsets(
            docs.select(
                *alias_passthrough_columns(docs),
                size,
                group_key.alias("group"),
                doc_id(),
            )
        )
        shard_starts = (
            _find_shard_start_positions(
                stage(_compute_group_offsets(df)), total, num_shards, refinement_bits
            )
            if total
            else [0]
        )
    position = col("position")
    output_columns = ("size", "shard", "slot")
    passthrough_columns = [
        col(f"_{i}").alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in output_columns
    ]
    return (
        df.withColumn("shard", _lookup_shard(position, shard_starts))
        .withColumn("slot", position - _long_array_literal(shard_starts)[col("shard")])
        .select(*passthrough_columns, *output_columns)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write `assign_shards` output to a new directory as Parquet, partitioned by `shard` with files sorted by `slot`."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _with_byte_offsets(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the sorted rows and their total size in bytes.

    Adds each row's global `position`, its partition id (`part`) and that partition's byte offset (`part_start`).
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = df.withColumn("origin", spark_partition_id()).repartitionByRange(
        num_partitions, "group", "doc_id", "origin"
    )
    ordered = materialize(
        partitioned.sortWithinPartitions("group", "doc_id").withColumn(
            "row", monotonically_increasing_id()
        )
    )
    ordered = ordered.withColumn("part", shiftright("row", _ROW_BITS).cast("int"))
    counts = [0] * num_partitions
    sizes = [0] * num_partitions
    for partition_id, count, size in (
        ordered.groupBy("part").agg(F.count("*"), F.sum("size")).collect()
    ):
        counts[partition_id], sizes[partition_id] = count, size

    def partition_offset(partition_totals: list[int]) -> Column:
        return _long_array_literal(accumulate(partition_totals, initial=0))[col("part")]

    position = partition_offset(counts) + col("row") % (1 << _ROW_BITS)
    return ordered.withColumns(
        {"position": position, "part_start": partition_offset(sizes)}
    ), sum(sizes)


def _compute_group_offsets(df: DataFrame) -> DataFrame:
    """Return each group's `start` offset and `size` in bytes, and the `position` of its first row."""
    offset_in_partition = F.sum("size").over(
        Window.partitionBy("part").orderBy("position")
    ) - col("size")
    row_offsets = df.select(
        "group",
        "size",
        "position",
        (col("part_start") + offset_in_partition).alias("start"),
    )
    min_aggs = [F.min(name).alias(name) for name in ("start", "position")]
    return (
        row_offsets.groupBy("group")
        .agg(*min_aggs, F.sum("size").alias("size"))
        .drop("group")
    )


def _find_shard_start_positions(
    groups: DataFrame, total: int, num_shards: int, refinement_bits: int
) -> list[int]:
    """Return the position of each shard's first row."""
    (max_group_size,) = groups.select("size").orderBy(desc("size")).first()
    cuts = find_minimax_cuts(
        total,
        max_group_size,
        num_shards,
        partial(_refine_bins, groups, refinement_bits),
    )
    return sorted(
        row.position
        for row in groups.where(f"start IN ({', '.join(map(str, cuts))})").collect()
    )


def _refine_bins(
    groups: DataFrame, refinement_bits: int, cells: set[HistogramBin]
) -> list[HistogramBin]:
    """Split each bin into at most 2 ** `refinement_bits` bins, using twice as many bits if only one bin is given."""
    bin_ids_by_bits = defaultdict(list)
    step = refinement_bits * (2 if len(cells) == 1 else 1)
    for hist_bin in cells:
        bin_ids_by_bits[hist_bin.bits].append(str(hist_bin.first >> hist_bin.bits))
    cases = [
        f"WHEN start >> {bits} IN ({', '.join(bin_ids)}) THEN {max(bits - step, 0)}"
        for bits, bin_ids in bin_ids_by_bits.items()
    ]
    matching_groups = groups.withColumn(
        "bits", expr(f"CASE {' '.join(cases)} END")
    ).dropna(subset="bits")
    refined_bins = matching_groups.groupBy("bits", expr("start >> bits")).agg(
        F.min("start"), F.max("start"), F.count("*")
    )
    return [
        HistogramBin(first, last, count, bits)
        for bits, _, first, last, count in refined_bins.collect()
    ]


def _long_array_literal(values: Iterable[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _lookup_shard(position: Column, shard_starts: list[int]) -> Column:
    """Binary search the sorted `shard_starts` for the index of the last one at or before `position`."""

    def advance(shard: Column, stride: Column) -> Column:
        return when(
            get(_long_array_literal(shard_starts), shard + stride) <= position,
            shard + stride,
        ).otherwise(shard)

    strides = [1 << bit for bit in reversed(range(len(shard_starts).bit_length()))]
    return aggregate(lit(strides), lit(0), advance)
