"""Align the tokens of two tokenizers and compute the document frequency of each linked pair of token ids.

Token boundaries shared by both tokenizers split a text into groups, and every A token in a group is linked to every
B token in it. Most groups are a single A token and the B token with the same bytes (its `twin`). These *identity
links* are detected with one lookup in the identity map and counted in dense vectors sized to A's vocabulary. Only
pairs from the remaining, irregular groups are shuffled, each once per document.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    split,
    struct,
    substring_index,
    transform,
    try_validate_utf8,
    when,
)

from fleetvitals.llm.arrays import (
    TEXT_BYTES,
    binary_array,
    sizes_to_offsets,
    flatten_binary,
    flatten_lists,
    list_array,
    offsets_to_parent_indices,
    split_batches,
    stretches,
    struct_array,
)
from fleetvitals.llm.frames import (
    doc_id,
    with_arrow_batch_limit,
    broadcast_with_code,
    text_or_empty,
)
from fleetvitals.llm.token_groups import TokenizerPair
from fleetvitals.operators.skew import splittable_join
from fleetvitals.sources.staging import materialize

_ALIGNMENT_SCHEMA = """doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,
    twins struct<a_id: array<int>, links: array<long>>, irregular struct<pair: array<long>, links: array<long>>"""
_B_ID_BITS = 32


class LinkCounts(NamedTuple):
    """Result of `count_links`. `pairs` has `a_id`, `b_id`, `n_documents` and `is_best` (highest count for the A id)."""

    documents: DataFrame
    pairs: DataFrame


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each row's `doc_id` and the aligned `groups` of its space-prefixed `text`, as `a1,a2|b1;a3|b2,b3`.

    `n_a`, `n_b`, `n_groups` and `n_links` count the row's tokens, groups and links. `twins` and `irregular` list its
    distinct id pairs for `count_links`. Special token strings are treated as plain text. No shuffle is required.

    A text that is null, empty or not round-tripped by one of the tokenizers gets zero counts and ''. This includes
    texts containing U+2581 and invalid UTF-8. Long texts are aligned in full, one megabyte at a time. Null ids and
    duplicate rows are passed through, other columns are ignored, and empty input produces empty output.
    """
    tokenizers_bc = broadcast_with_code(docs.sparkSession, tokenizers)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_align_batch(tokenizers_bc.value, batch["text"]),
                }
            )

    validated_docs = with_arrow_batch_limit(docs).select(
        doc_id(), try_validate_utf8("text").alias("text")
    )
    prefixed_docs = validated_docs.withColumn(
        "text", when(col("text") != "", concat(lit(" "), "text"))
    )
    return prefixed_docs.select("doc_id", text_or_empty()).mapInArrow(
        align_partition, _ALIGNMENT_SCHEMA
    )


def parse_groups(groups: Column) -> Column:
    """Parse the `groups` column of `align_tokens` into an array of structs with `a_ids` and `b_ids` arrays."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            split(substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return struct(a_ids.alias("a_ids"), b_ids.alias("b_ids"))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def count_links(aligned: DataFrame, tokenizers: TokenizerPair) -> LinkCounts:
    """Compute the document frequency of each id pair in the output of `align_tokens`, and score each row with it.

    `documents` keeps all input columns except `twins` and `irregular`. It adds `n_best`, the number of links whose
    frequency is the highest for their A id (ties included), and `count_sum`, the sum of frequencies over all links.
    Duplicate rows count as separate documents. All columns are materialized, so drop unneeded ones first.
    """
    passthrough = struct(
        *[name for name in aligned.columns if name not in ("twins", "irregular")]
    ).alias("carried")
    docs = materialize(
        aligned.select(
            passthrough,
            "twins",
            "irregular",
            monotonically_increasing_id().alias("row"),
        )
    )
    links = docs.select("row", "irregular.*").select(
        "row", inline(arrays_zip("pair", "links"))
    )
    pair_counts = materialize(
        links.groupBy("pair")
        .agg(count("*").alias("n_documents"))
        .withColumn("a_id", _extract_a_id())
    )

    partial_counts = docs.select("twins.a_id").mapInArrow(
        partial(_count_identity_links, tokenizers.a_size), "a_id long, n long"
    )
    identity_counts = _collect_counts_by_a_id(
        partial_counts, F.sum("n"), tokenizers.a_size
    )
    max_counts = np.maximum(
        identity_counts,
        _collect_counts_by_a_id(pair_counts, F.max("n_documents"), tokenizers.a_size),
    )
    columns = {
        "a_id": np.arange(len(max_counts)),
        "twin": tokenizers.twin,
        "n_twin": identity_counts,
        "highest": max_counts,
    }
    vocabulary = aligned.sparkSession.createDataFrame(
        pa.table(columns).filter(max_counts > 0)
    )

    n_documents = col("n_documents")
    is_best = (n_documents == col("highest")).alias("is_best")
    ranked_pairs = materialize(
        pair_counts.join(broadcast(vocabulary), "a_id").select(
            "pair", "n_documents", is_best
        )
    )
    irregular_scores = (
        splittable_join(links, ranked_pairs, ["pair"])
        .groupBy("row")
        .agg(
            F.sum(when(col("is_best"), col("links"))).alias("n_best"),
            F.sum(n_documents * col("links")).alias("count_sum"),
        )
    )
    scored_docs = docs.select(
        "row",
        "carried",
        _identity_link_scores(identity_counts, max_counts).alias("of_twins"),
    )
    totals = [
        (col("of_twins")[name] + coalesce(name, lit(0))).alias(name)
        for name in ("n_best", "count_sum")
    ]

    identity_pairs = vocabulary.withColumnRenamed("n_twin", "n_documents").where(
        n_documents > 0
    )
    irregular_pairs = ranked_pairs.select(
        _extract_a_id(), pmod("pair", lit(1 << _B_ID_BITS)), "n_documents", "is_best"
    )
    pairs = identity_pairs.select(
        "a_id", col("twin").alias("b_id"), "n_documents", is_best
    ).union(irregular_pairs)
    return LinkCounts(
        scored_docs.join(irregular_scores, "row", "left").select("carried.*", *totals),
        pairs,
    )


def _extract_a_id() -> Column:
    return shiftright("pair", _B_ID_BITS)


def _count_identity_links(
    a_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count, per partition, the documents that contain an identity link for each A id."""
    counts = np.zeros(a_size, np.int64)
    for batch in batches:
        counts += np.bincount(flatten_lists(batch["a_id"])[0], minlength=a_size)
    yield pa.record_batch({"a_id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _collect_counts_by_a_id(df: DataFrame, agg_expr: Column, a_size: int) -> np.ndarray:
    totals = df.groupBy("a_id").agg(agg_expr.alias("total")).toArrow()
    counts = np.zeros(a_size, np.int64)
    counts[totals["a_id"].to_numpy()] = totals["total"].to_numpy()
    return counts


def _identity_link_scores(
    identity_counts: np.ndarray, max_counts: np.ndarray
) -> Column:
    """Return the contribution of a row's identity links to `n_best` and `count_sum`."""
    is_best = identity_counts == max_counts

    def score(a_ids: pa.Array, links: pa.Array) -> pa.Array:
        (ids, offsets), (link_counts, _) = flatten_lists(a_ids), flatten_lists(links)
        n_best, count_sum = (
            _segment_sums(link_counts * weights[ids], offsets)
            for weights in (is_best, identity_counts)
        )
        return struct_array(n_best=n_best, count_sum=count_sum)

    return arrow_udf(score, "n_best long, count_sum long")("twins.a_id", "twins.links")


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_starts]], _segment_sums(
        values[order], np.append(group_starts, len(keys))
    )


def _align_batch(
    tokenizers: TokenizerPair, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    """Compute the output columns of `align_tokens` for a batch of texts."""
    data, text_offsets = flatten_binary(texts)
    piece_offsets = tokenizers.piece_bounds(data, text_offsets)
    sizes = np.zeros((4, len(texts)), np.int64)
    groups_buffer = bytearray()
    links = [np.zeros((2, 0), np.int64)]
    for piece_slice in stretches(np.diff(piece_offsets), TEXT_BYTES):
        pieces = piece_offsets[piece_slice.start : piece_slice.stop + 1]
        codes, code_offsets = tokenizers.codes(data, pieces)
        text_piece_offsets = np.searchsorted(pieces[:-1], text_offsets)
        if (
            is_unencodable := _segment_sums(
                np.diff(code_offsets) == 0, text_piece_offsets
            )
            > 0
        ).any():
            return _align_batch(tokenizers, pc.if_else(is_unencodable, "", texts))
        for chunk in tokenizers.whole_groups(codes, TEXT_BYTES):
            chunk_codes = codes[chunk]
            text_code_offsets = (
                code_offsets[text_piece_offsets].clip(chunk.start, chunk.stop)
                - chunk.start
            )
            side_offsets = np.append(0, np.flatnonzero(chunk_codes & 1) + 1)
            text_group_offsets, side_sizes = np.searchsorted(
                side_offsets, text_code_offsets
            ) // 2, np.diff(side_offsets)
            serialized, byte_offsets = tokenizers.written(chunk_codes)
            token_counts = [
                _segment_sums(side_sizes[side::2], text_group_offsets)
                for side in (0, 1)
            ]
            sizes += [
                *token_counts,
                np.diff(text_group_offsets),
                np.diff(byte_offsets[text_code_offsets]),
            ]
            groups_buffer += serialized.data
            links += _build_links(
                tokenizers,
                chunk_codes >> 1,
                side_offsets,
                offsets_to_parent_indices(text_group_offsets),
            )

    keys, link_counts = _sum_by_key(*np.hstack(links))
    text_indices, a_ids, b_ids = np.unravel_index(
        keys, (len(texts), tokenizers.a_size, tokenizers.b_size)
    )

    def collect_by_text(mask: np.ndarray, **columns: np.ndarray) -> pa.Array:
        offsets = np.searchsorted(text_indices[mask], np.arange(len(texts) + 1))
        return struct_array(
            **{
                name: list_array(values[mask], offsets)
                for name, values in columns.items()
            }
        )

    is_identity = tokenizers.twin[a_ids] == b_ids
    groups = binary_array(
        np.frombuffer(groups_buffer, np.uint8), sizes_to_offsets(sizes[3])
    )
    return {
        **dict(zip(("n_a", "n_b", "n_groups"), sizes)),
        "n_links": _segment_sums(
            link_counts, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        ),
        "groups": pc.binary_slice(groups, 0, -1).view(pa.string()),
        "twins": collect_by_text(
            is_identity, a_id=a_ids.astype(np.int32), links=link_counts
        ),
        "irregular": collect_by_text(
            ~is_identity, pair=a_ids << _B_ID_BITS | b_ids, links=link_counts
        ),
    }


def _build_links(
    tokenizers: TokenizerPair,
    token_ids: np.ndarray,
    side_offsets: np.ndarray,
    text_indices: np.ndarray,
) -> list:
    """Return (keys, counts) for the links of identity groups and of irregular groups. Keys pack text, A id and B id.

    Group g consists of sides 2g and 2g + 1. The ids on each side are deduplicated before taking the cross product.
    """
    a_size = tokenizers.a_size
    b_size = tokenizers.b_size
    side_sizes = np.diff(side_offsets)
    first_a = token_ids[side_offsets[:-1:2]]
    first_b = token_ids[side_offsets[1::2]] - a_size
    is_identity = (side_sizes[::2] + side_sizes[1::2] == 2) & (
        tokenizers.twin[first_a] == first_b
    )
    identity_keys, identity_counts = np.unique(
        (text_indices * a_size + first_a)[is_identity], return_counts=True
    )

    irregular_groups = np.flatnonzero(~is_identity)
    (a_ids, a_counts, a_offsets), (b_ids, b_counts, b_offsets) = (
        _count_distinct_per_side(token_ids, side_offsets[sides], side_sizes[sides])
        for sides in (2 * irregular_groups, 2 * irregular_groups + 1)
    )
    pair_offsets = sizes_to_offsets(np.diff(a_offsets) * np.diff(b_offsets))
    group_indices = offsets_to_parent_indices(pair_offsets)
    a_indices, b_indices = np.divmod(
        np.arange(len(group_indices)) - pair_offsets[group_indices],
        np.diff(b_offsets)[group_indices],
    )
    a_indices = a_indices + a_offsets[group_indices]
    b_indices = b_indices + b_offsets[group_indices]
    keys = (
        (text_indices[irregular_groups[group_indices]] * a_size + a_ids[a_indices])
        * b_size
        + b_ids[b_indices]
        - a_size
    )
    return [
        (
            identity_keys * b_size + tokenizers.twin[identity_keys % a_size],
            identity_counts,
        ),
        _sum_by_key(keys, a_counts[a_indices] * b_counts[b_indices]),
    ]


def _count_distinct_per_side(
    token_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct token ids of each given side, their counts, and each side's offsets into those arrays."""
    offsets = sizes_to_offsets(sizes)
    side_indices = offsets_to_parent_indices(offsets)
    side_token_ids = token_ids[
        np.arange(len(side_indices)) + (starts - offsets[:-1])[side_indices]
    ]
    keys, counts = np.unique(
        side_indices << _B_ID_BITS | side_token_ids, return_counts=True
    )
    return (
        keys & ((1 << _B_ID_BITS) - 1),
        counts,
        np.searchsorted(keys >> _B_ID_BITS, np.arange(len(sizes) + 1)),
    )
