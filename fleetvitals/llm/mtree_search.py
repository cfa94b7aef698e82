"""Exact top-k inner product search using M-trees (Ciaccia, Patella and Zezula, 1997).

Vectors are partitioned into shards by similarity (`vector_routing`), and each shard is indexed as a tree of pages.
An extra component maps a shard's vectors onto a sphere, where a query's nearest neighbours are the vectors with the
highest inner product. Each page entry stores its covering radius and its distance to the parent entry, so the
triangle inequality can prune entries before any inner product is computed.

A query starts with a best-first search of its home shard. It then probes only the shards that could still match its
k-th score, and the hits are merged. Scores are exact integers; distances are used only to order and prune the search.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from fleetvitals.functions.columns import with_columns_evaluated_once
from fleetvitals.llm.arrays import sizes_to_offsets, lists_to_matrix
from fleetvitals.llm.frames import bounded_sample, is_finite_vector, lean_staging
from fleetvitals.llm.vector_routing import (
    RoutingIndex,
    split_into_clusters,
    distances,
    assign_nearest_cells,
    select_routing_objects,
)
from fleetvitals.operators.skew import splittable_join

SHARD_ROWS = 8192
BLOCK_QUERIES = 4096
PAGE_ENTRIES = 64
# Cap on the number of vectors sampled as routing objects, which is otherwise 4 * sqrt(row count).
MAX_ROUTERS = 16_384

# Pruning bounds are relaxed by far more than the rounding error of a distance, so ties are never pruned.
_TOLERANCE = 1e-6
_NO_SCORE = -(2**63 - 1)
# Scores that overflow are clamped to plus or minus this value.
_OVERFLOW = 2**63 - 2
_PAGE_SCHEMA = """dims int, shard long, page long, sphere double, is_leaf boolean, targets array<long>, vectors array<long>,
    radii array<double>, parent_distances array<double>"""


class MTreeIndex(NamedTuple):
    """The materialized pages of one tree per `shard` and vector dimension, plus the shard routing index."""

    pages: DataFrame
    directory: RoutingIndex


class TreePage(NamedTuple):
    """A tree node. `targets` holds vector ids in a leaf and child page numbers otherwise. The root is the last page."""

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def quantize(embedding: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component x, or null if any component is null or non-finite.

    Raises an error if a scaled component overflows a 64-bit integer.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(
            raise_error("a component overflows a long")
        )

    return when(is_finite_vector(embedding), transform(embedding, quantize_component))


def build_trees(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    page_entries: int = PAGE_ENTRIES,
    max_routers: int = MAX_ROUTERS,
) -> MTreeIndex:
    """Index the valid rows of `vectors` (`vec_id`, an integer `vector`). See `top_k` for which rows are excluded."""

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        sphere_radius, pages = bulk_load(
            shard["vec_id"].to_numpy(), lists_to_matrix(shard["vector"]), page_entries
        )
        tree_fields = {
            "dims": shard["dims"][0],
            "shard": shard["shard"][0],
            "sphere": sphere_radius,
        }
        page_rows = (
            page._replace(vectors=page.vectors.ravel())._asdict() for page in pages
        )
        return pa.Table.from_pylist(
            [
                tree_fields | {"page": page_id} | page
                for page_id, page in enumerate(page_rows)
            ]
        )

    with lean_staging(vectors.sparkSession) as stage:
        valid_df = stage(_select_valid_vectors(vectors))
        row_count = valid_df.count()
        sample = bounded_sample(
            valid_df,
            col("hash"),
            min(max_routers, 4 * math.isqrt(row_count)),
            row_count,
        )
        routers = select_routing_objects(sample.toArrow()["vector"].combine_chunks())
        assigned_df = stage(_assign_cells(valid_df, routers))
        directory = _build_directory(assigned_df, routers, shard_rows)
        sharded_df = assigned_df.select(
            "dims", _home_shard_id(directory).alias("shard"), "vec_id", "vector"
        )
        pages = stage(
            sharded_df.groupBy("dims", "shard").applyInArrow(
                build_shard_tree, _PAGE_SCHEMA
            )
        )
        stage.keep_latest()
    return MTreeIndex(pages, directory)


def top_k(
    index: MTreeIndex, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """For each query (`vec_id`, `vector`), return the top `k` indexed vectors of the same dimension by inner product.

    The result has `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties go to the smaller id, and vectors
    with the query's own id are excluded. Rows with a null id, vector or component are skipped, both as queries
    and as hits. Vectors may have any dimension and magnitude; an error is raised only if one of the top `k`
    scores overflows a long. Rows are deduplicated, and queries with the same id share one ranking. Other
    columns are ignored, and empty input returns no rows.
    """
    with lean_staging(queries.sparkSession) as stage:
        assigned_df = _assign_cells(
            _select_valid_vectors(queries), index.directory.routers
        )
        home_shards = array(_home_shard_id(index.directory)).alias("shards")
        home_queries = stage(
            assigned_df.select("dims", "vec_id", "vector", home_shards)
        )
        home_hits = stage(
            _rank_top_hits(
                _search_shards(
                    index,
                    home_queries.withColumn("floor", lit(_NO_SCORE)),
                    k,
                    block_queries,
                ),
                k,
            )
        )
        followup_queries = stage(
            further_visits(
                index.directory, home_queries, home_hits.where(col("rank") == k)
            )
        )
        top_hits = _rank_top_hits(
            home_hits.drop("rank").union(
                _search_shards(index, followup_queries, k, block_queries)
            ),
            k,
        )
        score = when(F.abs("score") < _OVERFLOW, col("score")).otherwise(
            raise_error("a score overflows a long")
        )
        result = stage(top_hits.withColumn("score", score))
        stage.keep_latest()
    return result


def further_visits(
    directory: RoutingIndex, queries: DataFrame, last_hits: DataFrame
) -> DataFrame:
    """Set each query's `floor` to its last hit's score and replace its searched `shards` with those left to probe."""

    def find_candidate_shards(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
        return directory.promising_shards(
            vectors, np.where(min_scores.to_numpy() > -_OVERFLOW, min_scores, -np.inf)
        )

    min_scores = last_hits.select(col("query_id").alias("vec_id"), "score")
    bounded_queries = queries.join(min_scores, "vec_id", "left").withColumn(
        "floor", coalesce("score", lit(_NO_SCORE))
    )
    remaining_shards = array_except(
        arrow_udf(find_candidate_shards, "array<long>")("vector", "floor"), "shards"
    )
    return bounded_queries.withColumn("shards", remaining_shards).drop("score")


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows with a null id, vector or component, deduplicate, and add the `dims` and `hash` columns."""
    df = with_columns_evaluated_once(
        vectors.select("vec_id", "vector"), whole=col("vector").cast("array<long>")
    )
    df = df.where(col("vec_id").isNotNull() & forall("whole", lambda x: x.isNotNull()))
    df = df.select(
        col("vec_id").cast("long").alias("vec_id"), col("whole").alias("vector")
    ).distinct()
    return df.withColumns(
        {"dims": F.size("vector"), "hash": xxhash64("vec_id", "vector")}
    )


def _assign_cells(df: DataFrame, routers: np.ndarray) -> DataFrame:
    def assign_batch(vectors: pa.Array) -> pa.Array:
        return assign_nearest_cells(routers, vectors)

    assigned_df = df.withColumn(
        "place", arrow_udf(assign_batch, "cell long, distance double")("vector")
    )
    return assigned_df.select(*df.columns, "place.*")


def _build_directory(
    assigned_df: DataFrame, routers: np.ndarray, shard_rows: int
) -> RoutingIndex:
    radii = np.zeros(len(routers) + 1)
    sizes = np.zeros(len(routers) + 1, np.int64)
    for cell, radius, size in (
        assigned_df.groupBy("cell").agg(F.max("distance"), count("*")).collect()
    ):
        radii[cell], sizes[cell] = radius, size
    return RoutingIndex(routers, radii, sizes_to_offsets(sizes), shard_rows)


def _home_shard_id(directory: RoutingIndex) -> Column:
    def lookup_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(directory.shard_of(cells.to_numpy(), hashes.to_numpy()))

    return arrow_udf(lookup_shard, "long")("cell", "hash")


def _search_shards(
    index: MTreeIndex, queries: DataFrame, k: int, block_queries: int
) -> DataFrame:
    """Search each query's `shards` for hits scoring at least its `floor`. Trees are replicated once per query block."""
    probes = queries.select(
        "dims", explode("shards").alias("shard"), "vec_id", "vector", "floor"
    )
    block_counts = probes.groupBy("shard").agg(
        ceil(count("*") / block_queries).alias("blocks")
    )
    salted_probes = splittable_join(probes, block_counts, ["shard"]).withColumn(
        "block", pmod(xxhash64("vec_id"), "blocks")
    )
    pages = index.pages.join(block_counts, "shard").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )

    def search_block(block: pa.Table, tree: pa.Table) -> pa.Table:
        hits = np.zeros((3, 0), np.int64)
        if len(block) and len(tree):
            ids = block["vec_id"].to_numpy()
            min_scores = block["floor"].to_numpy()
            searcher = BestFirstSearch(
                lists_to_matrix(block["vector"]),
                ids,
                k,
                tree["sphere"][0].as_py(),
                min_scores,
            )
            hits = searcher.run(_deserialize_pages(tree.sort_by("page")))
        return pa.table(list(hits), ["query_id", "vec_id", "score"])

    group_keys = ["dims", "shard", "block"]
    cogrouped = (
        salted_probes.drop("blocks")
        .groupBy(*group_keys)
        .cogroup(pages.drop("blocks").groupBy(*group_keys))
    )
    return cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )


def _rank_top_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _deserialize_pages(tree: pa.Table) -> list[TreePage]:
    list_columns = (
        [scalar.values.to_numpy() for scalar in tree[name]]
        for name in TreePage._fields[1:]
    )
    pages = map(TreePage, tree["is_leaf"].to_pylist(), *list_columns)
    dims = tree["dims"][0].as_py()
    return [
        page._replace(vectors=page.vectors.reshape(len(page.targets), dims))
        for page in pages
    ]


def bulk_load(
    ids: np.ndarray, vectors: np.ndarray, page_entries: int
) -> tuple[float, list[TreePage]]:
    """Build a tree bottom-up, one level at a time, and return the sphere radius and the pages."""
    norms = np.linalg.norm(vectors, axis=1)
    sphere_radius = max(float(norms.max()), 1.0)
    points = np.column_stack(
        [vectors / sphere_radius, np.sqrt(1 - (norms / sphere_radius) ** 2)]
    )
    routers = np.arange(len(ids))
    targets = ids
    radii = np.zeros(len(ids))
    covered, pages = list(routers[:, None]), []
    while not pages or len(routers) > 1:
        is_leaf, parents = not pages, []
        for cluster in split_into_clusters(
            points[routers], np.arange(len(routers)), page_entries
        ):
            members = routers[cluster]
            descendants = np.concatenate([covered[entry] for entry in cluster])
            router = members[
                distances(points[members], points[descendants].mean(axis=0)).argmin()
            ]
            parents.append(
                (
                    router,
                    len(pages),
                    distances(points[descendants], points[router]).max(),
                    descendants,
                )
            )
            parent_distances = distances(points[members], points[router])
            pages.append(
                TreePage(
                    is_leaf,
                    targets[cluster],
                    vectors[members],
                    radii[cluster],
                    parent_distances,
                )
            )
        *entries, covered = zip(*parents)
        routers, targets, radii = map(np.array, entries)
    return sphere_radius, pages


class BestFirstSearch:
    """Batched best-first search of one tree, returning only hits that score at least each query's `min_scores` value.

    `products` counts the inner products computed.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        k: int,
        sphere: float,
        min_scores: np.ndarray | int = _NO_SCORE,
    ) -> None:
        self._scale = (
            np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1) * sphere
        )
        # Use the fastest dtype that represents inner products of this magnitude exactly.
        max_product = self._scale.max()
        self._queries = queries.astype(
            float if max_product < 2**52 else int if max_product < 2**62 else object
        )
        self._query_ids = query_ids
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self._floors = np.broadcast_to(min_scores, len(queries))[:, None]
        self._reach = self._reach_of(np.arange(len(queries)))
        self.products = 0

    def run(self, pages: list[TreePage]) -> np.ndarray:
        """Search the tree and return the hits as three rows: query id, vector id and score.

        Row q of `frontier` is the priority queue for query q, holding a lower bound on the distance to each
        page. In each iteration, every query pops its closest pages, slightly more than in the previous
        iteration, and queries that popped the same page are scored against it as one batch.
        """
        frontier = np.full((len(self._queries), len(pages)), np.inf)
        query_to_parent = np.full(frontier.shape, np.nan)
        frontier[:, -1], pop_count = 0, 1.0
        while (in_range := frontier < self._reach).any():
            nth = min(int(pop_count), len(pages)) - 1
            selected = in_range & (
                frontier <= np.partition(frontier, nth, axis=1)[:, [nth]]
            )
            frontier[selected], pop_count = np.inf, min(pop_count * 1.5, len(pages))
            for page_id in np.flatnonzero(selected.any(axis=0)):
                page = pages[page_id]
                query_idx = np.flatnonzero(selected[:, page_id])
                query_idx, entries, scores = self._score_entries(
                    page, query_idx, query_to_parent[query_idx, page_id]
                )
                if page.is_leaf:
                    self._keep_best(query_idx, page.targets[entries], scores)
                else:
                    children = np.ix_(query_idx, page.targets[entries])
                    query_to_parent[children] = self._distance(query_idx, scores)
                    frontier[children] = query_to_parent[children] - page.radii[entries]
        hit_rows, hit_cols = np.nonzero(
            (self._scores != _NO_SCORE) & (self._scores >= self._floors)
        )
        return np.stack(
            [
                self._query_ids[hit_rows],
                self._ids[hit_rows, hit_cols],
                self._scores[hit_rows, hit_cols],
            ]
        )

    def _distance(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(2 - 2 * (scores.astype(float) / self._scale[query_idx]), 0)
        )

    def _reach_of(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the maximum distance at which a vector can still be a hit."""
        threshold = np.maximum(self._scores[query_idx, -1:], self._floors[query_idx])
        return np.where(
            threshold > -_OVERFLOW,
            self._distance(query_idx, threshold) + _TOLERANCE,
            np.inf,
        )

    def _score_entries(
        self, page: TreePage, query_idx: np.ndarray, query_to_parent: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prune by the triangle inequality and return the remaining queries, entries and their inner products."""
        pruned = (
            np.abs(query_to_parent[:, None] - page.parent_distances) - page.radii
            > self._reach[query_idx]
        )
        query_idx = query_idx[~pruned.all(axis=1)]
        entries = np.flatnonzero(~pruned.all(axis=0))
        self.products += len(query_idx) * len(entries)
        return query_idx, entries, self._queries[query_idx] @ page.vectors[entries].T

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        scores = np.clip(scores, -_OVERFLOW, _OVERFLOW).astype(np.int64)
        scores[self._query_ids[query_idx, None] == ids] = _NO_SCORE
        has_candidate = (scores >= self._scores[query_idx, -1:]).any(axis=1)
        query_idx = query_idx[has_candidate]
        scores = scores[has_candidate]
        ids = np.hstack([self._ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[query_idx], scores])
        top_idx = np.lexsort((ids, -scores))[:, : self._ids.shape[1]]
        self._ids[query_idx], self._scores[query_idx] = np.take_along_axis(
            ids, top_idx, 1
        ), np.take_along_axis(scores, top_idx, 1)
        self._reach[query_idx] = self._reach_of(query_idx)
