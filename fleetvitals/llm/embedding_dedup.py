"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots, and the vector is added to the inverted lists of the
first few. Two vectors in the same list are a candidate pair if their signatures share enough pivots, and are linked
if their cosine similarity meets the threshold (based on Amato and Savino, "Approximate similarity search in metric
spaces using inverted files"). Pairs are never shuffled: each task emits only per-vector link counts and a spanning
forest.

Learned embeddings often share a common direction, so the index mean-centers them. This widens the angle between
similar vectors, so signatures are lengthened until calibration pairs at the threshold reach the target recall.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from fleetvitals.functions.columns import with_columns_evaluated_once
from fleetvitals.llm.arrays import (
    UnionFind,
    flatten_lists,
    list_array,
    lists_to_matrix,
    offsets_to_parent_indices,
)
from fleetvitals.llm.frames import bounded_sample, is_finite_vector, lean_staging
from fleetvitals.operators.graphs import connected_components
from fleetvitals.operators.skew import splittable_join

MIN_COSINE = 0.9

_MAX_CELLS_PER_CHUNK = 1 << 19
_NUM_CALIBRATION_PAIRS = 1000
_SIGNATURE_LENGTH_FACTORS = (1, 1.5, 2, 3, 4, 6, 8)


class PivotIndex(NamedTuple):
    """Index parameters. The defaults give about 98% recall at a cosine of 0.9, and nearly 100% for closer pairs."""

    max_pivots: int = (
        16_384  # Cap on the pivot sample size, which is otherwise 16 * sqrt(number of vectors).
    )
    described_by: int = (
        16  # Signature length: the number of nearest pivots stored per vector.
    )
    filed_under: int = (
        6  # Number of leading signature pivots whose inverted lists include the vector.
    )
    min_shared: int = 3
    min_recall: float = (
        0.95  # Both pivot counts are increased until the calibration pairs reach this recall.
    )
    block_rows: int = (
        4096  # Longer lists are split into blocks, and each pair of blocks is one unit of work.
    )


def cluster_embeddings(
    vectors_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Cluster rows by linking candidate pairs whose `embedding` cosine, in double precision, is at least `min_cosine`.

    Returns one row per input row with `vec_id`, `n_links` (the number of linked rows), `component_id` (the smallest
    id in the connected component) and `kept` (whether `component_id` is the row's own id).

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked, and neither are
    vectors of different lengths. Identical vectors are always linked, so duplicate rows link to each other. A row
    with a null id can be linked but is never kept. Other columns are ignored, and empty input returns no rows.
    """
    is_valid = is_finite_vector(col("embedding")) & exists(
        "embedding", lambda x: x != 0
    )
    df = with_columns_evaluated_once(
        vectors_df.select("vec_id", "embedding"),
        vector=when(is_valid, col("embedding")),
    )
    df = df.select(
        col("vec_id").cast("long"), "vector", xxhash64("vector").alias("hash")
    )
    distinct_vectors = df.where("vector IS NOT NULL").groupBy("hash", "vector")
    distinct_vectors = distinct_vectors.agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    with lean_staging(vectors_df.sparkSession) as stage:
        nodes_df = stage(
            distinct_vectors.withColumn("node", monotonically_increasing_id())
        )
        pivots, index = fit_pivots(
            _sample_pivot_vectors(nodes_df, index), min_cosine, index
        )
        links_df = stage(
            _search_inverted_lists(
                stage(_with_nearest_pivots(nodes_df, pivots, index)), min_cosine, index
            )
        )
        degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
        roots_df = connected_components(links_df.where("parent < node"))
        clustered_df = nodes_df.join(degrees_df, "node", "left").join(
            roots_df, "node", "left"
        )
        clustered_df = clustered_df.withColumn("root", coalesce("parent", "node"))
        min_ids_df = clustered_df.groupBy("root").agg(F.min("first_id").alias("leader"))
        joined_df = splittable_join(
            df,
            splittable_join(clustered_df, min_ids_df, ["root"]),
            ["hash", "vector"],
            "left",
        )
        n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
        component_id = coalesce("leader", "vec_id")
        is_canonical = coalesce(col("vec_id") == component_id, lit(False))
        output_cols = [
            "vec_id",
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            is_canonical.alias("kept"),
        ]
        result_df = stage(joined_df.select(*output_cols))
        stage.keep_latest()
    return result_df


class Pivots(NamedTuple):
    """Pivot unit vectors (`directions`), relative to the origin `centre`."""

    centre: np.ndarray
    directions: np.ndarray

    def nearest(self, centered: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of the `k` nearest pivots for each centered vector, nearest first."""
        k, results = min(k, len(self.directions)), []
        for chunk in np.array_split(
            centered, 1 + len(centered) * len(self.directions) // _MAX_CELLS_PER_CHUNK
        ):
            distances = -chunk @ self.directions.T
            top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
            results.append(
                np.take_along_axis(
                    top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
                )
            )
        return np.vstack(results)

    def describe(self, vectors: pa.Array, k: int) -> np.ndarray:
        return self.nearest(
            _to_unit_directions(vectors, len(self.centre)) - self.centre, k
        )


def fit_pivots(
    sample: pa.Array | pa.ChunkedArray, min_cosine: float, index: PivotIndex
) -> tuple[Pivots, PivotIndex]:
    """Fit pivots to a sample of vectors and return them with the index parameters calibrated to the target recall.

    If that would take more comparisons than an all-pairs search, the vectors are few or mostly similar, so fall
    back to uncentered pivots and the original parameters.
    """
    if not len(sample):
        return Pivots(np.zeros(1, np.float32), np.ones((1, 1), np.float32)), index
    directions = _to_unit_directions(
        sample, np.bincount(np.diff(flatten_lists(sample)[1])).argmax()
    )
    centroid = directions.mean(axis=0)
    pivots = Pivots(
        centroid, _deduplicate_directions(_l2_normalize(directions - centroid))
    )
    max_signature_len = round(index.described_by * _SIGNATURE_LENGTH_FACTORS[-1])
    left, right = (
        pivots.nearest(side, max_signature_len)
        for side in _make_calibration_pairs(directions - centroid, min_cosine)
    )
    # Skip the first pivot: a sampled vector is its own nearest pivot, which would inflate the recall estimate.
    is_shared = left[:, 1:, None] == right[:, None, :]
    for factor in _SIGNATURE_LENGTH_FACTORS:
        signature_len = round(index.described_by * factor)
        num_lists = round(index.filed_under * factor)
        if num_lists**2 > len(pivots.directions):
            break
        has_min_shared = is_shared[:, :signature_len, :signature_len].sum(
            axis=(1, 2)
        ) >= min(index.min_shared, is_shared.shape[1])
        if (
            has_min_shared & is_shared[:, :num_lists, :num_lists].any(axis=(1, 2))
        ).mean() >= index.min_recall:
            return pivots, index._replace(
                described_by=signature_len, filed_under=num_lists
            )
    return Pivots(0 * centroid, _deduplicate_directions(directions)), index


def _make_calibration_pairs(
    centered: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit directions of centered vectors and of synthetic equal-norm neighbors at the cosine threshold."""
    rng = np.random.default_rng(0)
    centered = centered[np.arange(_NUM_CALIBRATION_PAIRS) % len(centered)]
    anchors = _l2_normalize(centered)
    noise = rng.standard_normal(centered.shape, np.float32)
    orthogonal = _l2_normalize(noise - np.vecdot(noise, anchors)[:, None] * anchors)
    cosine = np.maximum(
        1 - (1 - min_cosine) / np.maximum(np.vecdot(centered, centered), 1e-12), 0
    )[:, None]
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal


def _sample_pivot_vectors(nodes_df: DataFrame, index: PivotIndex) -> pa.ChunkedArray:
    num_nodes = nodes_df.count()
    sample_size = min(index.max_pivots, math.ceil(16 * math.sqrt(num_nodes)))
    return bounded_sample(
        nodes_df.select("hash", "vector"), col("hash"), sample_size, num_nodes
    ).toArrow()["vector"]


def _with_nearest_pivots(
    nodes_df: DataFrame, pivots: Pivots, index: PivotIndex
) -> DataFrame:
    """Add a `pivots` column with each vector's signature: its nearest pivots, nearest first."""

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = pivots.describe(batch["vector"], index.described_by).astype(
                np.int32
            )
            offsets = signatures.shape[1] * np.arange(len(batch) + 1)
            yield batch.append_column("pivots", list_array(signatures.ravel(), offsets))

    df = nodes_df.select("node", "copies", "vector")
    return df.mapInArrow(add_signatures, f"{df.schema.toDDL()}, pivots array<int>")


def _search_inverted_lists(
    signatures_df: DataFrame, min_cosine: float, index: PivotIndex
) -> DataFrame:
    """For each block pair, return every linked `node`, its `links` count and its smallest connected node (`parent`)."""
    postings_df = signatures_df.withColumn(
        "pivot", explode(F.slice("pivots", 1, index.filed_under))
    )
    block_counts_df = postings_df.groupBy("pivot").agg(
        ceil(count("*") / index.block_rows).alias("blocks")
    )
    postings_df = postings_df.join(broadcast(block_counts_df), "pivot").withColumn(
        "block", pmod(xxhash64("node"), "blocks")
    )
    block_pairs_df = postings_df.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    group_keys = {
        "dims": size("vector"),
        "low": least("block", "other"),
        "high": greatest("block", "other"),
    }

    def find_links(postings: pa.Table) -> pa.Table:
        return _find_links_in_list(postings, min_cosine, index)

    grouped = (
        block_pairs_df.withColumns(group_keys)
        .drop("blocks", "other")
        .groupBy("pivot", *group_keys)
    )
    return grouped.applyInArrow(find_links, "node long, parent long, links long")


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so that its squares neither overflow nor underflow. Cosines are unchanged."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_directions(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Return unit vectors with `dims` components. Shorter vectors are zero-padded, longer ones summed modulo `dims`."""
    flat, offsets = flatten_lists(vectors)
    row_indices = offsets_to_parent_indices(offsets)
    cell_indices = (
        row_indices * dims + (np.arange(len(flat)) - offsets[row_indices]) % dims
    )
    matrix = _rescale_vectors(
        np.bincount(cell_indices, flat, len(vectors) * dims).reshape(-1, dims)
    )
    return _l2_normalize(matrix).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-20)


def _deduplicate_directions(
    directions: np.ndarray, max_cosine: float = 0.6
) -> np.ndarray:
    """Greedily drop each direction that is too similar to one already selected.

    Otherwise a large cluster of near-duplicates would contribute many pivots and be spread across their lists.
    """
    pivots, num_selected = directions.copy(), 0
    for candidate in directions:
        if (pivots[:num_selected] @ candidate < max_cosine).all():
            pivots[num_selected] = candidate
            num_selected += 1
    return pivots[:num_selected]


class _InvertedLists:
    """Inverted index from each pivot to the signatures that contain it. Negative signature entries are ignored."""

    def __init__(self, signatures: np.ndarray, num_pivots: int) -> None:
        used_pivots = np.unique(signatures[signatures >= 0])
        self._list_of = np.zeros(num_pivots + 1, np.intp)
        self._list_of[used_pivots] = 1 + np.arange(len(used_pivots))
        self._lists = np.zeros((len(used_pivots) + 1, len(signatures)), np.uint8)
        self._lists[self._list_of[signatures], np.arange(len(signatures))[:, None]] = (
            signatures >= 0
        )

    def shared_counts(self, queries: np.ndarray) -> np.ndarray:
        """Count the pivots that each query signature shares with each indexed signature."""
        return self._lists[self._list_of[queries]].sum(axis=1, dtype=np.uint8)


def _pairwise_inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the inner products of the given pairs. For many pairs, as among near-duplicates, one matmul is faster."""
    if len(rows) * left.shape[1] > 4 * len(left) * len(right):
        return (left @ right.T)[rows, columns]
    return np.vecdot(left[rows], right[columns])


def _find_links_in_list(
    postings: pa.Table, min_cosine: float, index: PivotIndex
) -> pa.Table:
    """Find links between two blocks of one inverted list. A pair is checked only in the first list that contains it."""
    postings = postings.sort_by("node")
    pivot, low, high = (postings[name][0].as_py() for name in ("pivot", "low", "high"))
    nodes, copies, block = (
        postings[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = _rescale_vectors(lists_to_matrix(postings["vector"]))
    signatures = lists_to_matrix(postings["pivots"])
    norms = np.linalg.norm(vectors, axis=1)
    earlier_lists = np.where(signatures < pivot, signatures, -1)[:, : index.filed_under]
    query_rows = np.flatnonzero(block == low)
    indexed_rows = np.flatnonzero(block == high)
    by_pivot, by_earlier_list = (
        _InvertedLists(pivot_ids[indexed_rows], signatures.max() + 1)
        for pivot_ids in (signatures, earlier_lists)
    )
    union_find = UnionFind(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    indexed_vectors = vectors[indexed_rows]
    for chunk in np.array_split(
        query_rows, 1 + len(query_rows) * len(indexed_rows) // _MAX_CELLS_PER_CHUNK
    ):
        is_candidate = by_pivot.shared_counts(signatures[chunk]) >= min(
            index.min_shared, signatures.shape[1]
        )
        is_candidate &= by_earlier_list.shared_counts(earlier_lists[chunk]) == 0
        rows, columns = np.nonzero(
            is_candidate & ((low != high) | (chunk[:, None] < indexed_rows))
        )
        left, right = chunk[rows], indexed_rows[columns]
        is_match = (
            _pairwise_inner_products(vectors[chunk], indexed_vectors, rows, columns)
            / (norms[left] * norms[right])
            >= min_cosine
        )
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.unite(left, right)
    return pa.table(
        {"node": nodes, "parent": nodes[union_find.root], "links": link_counts}
    ).filter(link_counts > 0)
