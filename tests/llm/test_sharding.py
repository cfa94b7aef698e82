import hashlib
import random
import re
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fleetvitals.llm.queries import document_shards
from fleetvitals.llm.sharding import (
    HistogramBin,
    assign_shards,
    find_minimax_cuts,
    write_shards,
)
from tests.comparison import final_plan
from tests.conftest import recorded_writes


def min_largest_shard_size(sizes: list[int], num_shards: int) -> int:
    """Return the minimum size of the largest shard over all contiguous partitionings."""

    @cache
    def solve(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:stop]), solve(stop, remaining_shards - 1))
            for stop in range(start, len(sizes) + 1)
        )

    return solve(0, num_shards)


def assign_shards_greedily(sizes: list[int], num_shards: int) -> list[int]:
    """Return each group's shard after greedy packing at the smallest feasible capacity, followed by rebalancing."""
    capacity = 0
    while True:
        shards, overflow_sizes = [[]], []
        for size in sizes:
            if shards[-1] and sum(shards[-1]) + size > capacity:
                overflow_sizes.append(sum(shards[-1]) + size)
                shards.append([])
            shards[-1].append(size)
        if len(shards) <= num_shards:
            break
        capacity = min(overflow_sizes)
    shards += [[] for _ in range(num_shards - len(shards))]
    for shard in reversed(range(num_shards)):
        while sum(shards[shard]) < max(capacity - max(sizes), 1) and (
            preceding := list(filter(None, shards[:shard]))
        ):
            shards[shard].append(preceding[-1].pop())
    return [
        shard
        for shard, group_sizes in enumerate(filter(None, shards))
        for _ in group_sizes
    ]


def brute_force_shard_assignments(rows: list[tuple], num_shards: int) -> Counter:
    def hash_text(row: tuple) -> bytes:
        return hashlib.sha256((row[1] or "").encode()).digest()

    sorted_rows = sorted(
        rows, key=lambda row: (hash_text(row), row[0] is not None, row[0])
    )
    groups = [
        [(doc_id, len((text or "").encode()) + 16) for doc_id, text in group]
        for _, group in groupby(sorted_rows, hash_text)
    ]
    assignments, next_slot = Counter(), Counter()
    for group, shard in zip(
        groups,
        assign_shards_greedily(
            [sum(size for _, size in group) for group in groups], num_shards
        ),
    ):
        for doc_id, size in group:
            assignments[doc_id, size, shard, next_slot[shard]] += 1
            next_slot[shard] += 1
    return assignments


def search_shard_boundaries(
    sizes: list[int], num_shards: int, refinement_bits: int
) -> tuple[list[int], int]:
    """Run the minimax search and return its cuts and the number of histogram bins it fetched."""
    offsets = list(accumulate(sizes, initial=0))[:-1]
    fetched_bins = []

    def refine(bins: set[HistogramBin]) -> list[HistogramBin]:
        requested_keys = {
            (hist_bin.bits, hist_bin.first >> hist_bin.bits) for hist_bin in bins
        }
        refined_bins = []
        for bits in {hist_bin.bits for hist_bin in bins}:
            refined_bits = max(bits - refinement_bits, 0)
            matching_offsets = (
                offset for offset in offsets if (bits, offset >> bits) in requested_keys
            )
            groups = [
                list(group)
                for _, group in groupby(
                    matching_offsets, lambda offset: offset >> refined_bits
                )
            ]
            refined_bins += [
                HistogramBin(group[0], group[-1], len(group), refined_bits)
                for group in groups
            ]
        fetched_bins.extend(refined_bins)
        return refined_bins

    return find_minimax_cuts(sum(sizes), max(sizes), num_shards, refine), len(
        fetched_bins
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 500), min_size=1, max_size=40),
    st.integers(1, 8),
    st.integers(1, 4),
)
def test_cuts_are_balanced_and_minimize_largest_shard(
    sizes, num_shards, refinement_bits
):
    cuts, _ = search_shard_boundaries(sizes, num_shards, refinement_bits)
    assert set(cuts) <= set(accumulate(sizes, initial=0)) and (cuts[0], cuts[-1]) == (
        0,
        sum(sizes),
    )
    shard_sizes = [end - start for start, end in pairwise(cuts)]
    assert max(shard_sizes) == min_largest_shard_size(sizes, num_shards)
    assert max(shard_sizes) - min(shard_sizes) <= max(sizes) and shard_sizes.count(
        0
    ) == max(num_shards - len(sizes), 0)


def test_search_fetches_few_bins_for_many_groups():
    rng = random.Random(1)
    sizes = [16 + int(rng.lognormvariate(7, 1.5)) for _ in range(1_000_000)]
    cuts, num_bins = search_shard_boundaries(sizes, 10, 6)
    assert cuts == search_shard_boundaries(sizes, 10, 64)[0] and num_bins < 20_000


@pytest.mark.parametrize("shards, refinement_bits", [(1, 6), (7, 1), (40, 6), (500, 6)])
def test_handles_edge_case_rows_and_skewed_group(documents, shards, refinement_bits):
    rng = random.Random(2)
    rows = [(doc_id, "é" * rng.randrange(300) + str(doc_id)) for doc_id in range(200)]
    rows += [(1000 + i, "a third of all rows") for i in range(100)] + [
        (1000, "a third of all rows")
    ] * 3
    rows += [
        (2000, None),
        (2001, ""),
        (None, ""),
        (None, "no id"),
        (2002, "very long " * 300_000),
    ]
    sharded_df = assign_shards(documents(rows), shards, refinement_bits=refinement_bits)
    assert Counter(
        map(tuple, sharded_df.select("doc_id", "size", "shard", "slot").collect())
    ) == brute_force_shard_assignments(rows, shards)


def test_rebalances_shards_left_empty_by_greedy_packing(documents):
    sharded_df = assign_shards(
        documents((doc_id, f"{doc_id:03}") for doc_id in range(201)), 40
    )
    assert Counter(row.shard for row in sharded_df.collect()) == dict.fromkeys(
        range(40), 5
    ) | {0: 6}


def test_written_shards_preserve_custom_group_order_and_all_columns(
    spark, table, tmp_path
):
    rows = [
        (doc_id, "x" * 84, source)
        for doc_id, source in enumerate(["c", "a", None, "b", "a", "d"])
    ]
    docs = table("doc_id long, text string, source string", rows)
    write_shards(assign_shards(docs, 2, col("source")), str(tmp_path / "shards"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert [(row.shard, row.doc_id) for row in written_rows] == [
        (0, 2),
        (0, 1),
        (0, 4),
        (1, 3),
        (1, 0),
        (1, 5),
    ]
    assert {(row.text, row.group, row.row) for row in written_rows} == {
        ("x" * 84, "group", "row")
    }


def test_handles_empty_input(documents):
    assert assign_shards(documents([]), 40).count() == 0


def test_query_matches_brute_force_on_sample_without_python_workers(
    spark, sample_dir, sample_rows
):
    texts = {doc["doc_id"]: doc["text"] for doc in sample_rows("documents")}
    with recorded_writes(spark) as plans:
        result_df = document_shards(spark, str(sample_dir))
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (doc_id, size, zlib.crc32(texts[doc_id].encode()), "bytes", shard, slot, None)
        for doc_id, size, shard, slot in brute_force_shard_assignments(
            list(texts.items()), 40
        )
    )
    assert not re.findall(
        "Python|Arrow|Pandas|SinglePartition", "".join([*plans, final_plan(result_df)])
    )
