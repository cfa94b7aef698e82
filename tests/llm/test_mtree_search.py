import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from fleetvitals.llm import mtree_search
from fleetvitals.llm.mtree_search import (
    BestFirstSearch,
    build_trees,
    bulk_load,
    quantize,
    top_k,
)
from fleetvitals.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings

SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        scored = [
            (-math.sumprod(query, vector), vec_id) for vec_id, vector in candidates
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(
    "dims, spread", [(1, 3), (2, 2), (3, 1000), (8, 5), (4, 2**29)]
)
def test_single_tree_search_is_exact_with_ties_zeros_and_large_values(dims, spread):
    vectors = np.random.default_rng(dims).integers(-spread, spread + 1, (500, dims))
    ids = np.arange(500)
    rows = list(enumerate(vectors.tolist()))
    sphere, pages = bulk_load(ids, vectors, page_entries=6)
    hits = BestFirstSearch(vectors[:60], ids[:60], 7, sphere).run(pages)
    assert max(len(page.targets) for page in pages) <= 6
    assert hits.T.tolist() == [
        [query_id, vec_id, score]
        for query_id, _, vec_id, score in brute_force_knn(rows, rows[:60], 7)
    ]


def test_stored_bounds_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(40, 32))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (
        centroids[rng.integers(40, size=6000)] + rng.normal(size=(6000, 32)) * 8
    ).astype(np.int64)
    sphere, pages = bulk_load(np.arange(6000), vectors, page_entries=32)
    search = BestFirstSearch(vectors[:100], np.arange(100), 10, sphere)
    search.run(pages)
    assert search.products < 0.25 * 100 * 6000


def test_top_k_is_exact_across_shards_and_query_blocks(table):
    vectors = np.random.default_rng(4).integers(-4, 5, (400, 5)).tolist()
    rows = list(enumerate(vectors + vectors[:1] * 200))
    trees = build_trees(table(SCHEMA, rows), shard_rows=150, page_entries=8)
    neighbors_df = top_k(trees, table(SCHEMA, rows[::20]), 10, block_queries=8)
    assert sorted(map(tuple, neighbors_df.collect())) == brute_force_knn(
        rows, rows[::20], 10
    )


def test_handles_edge_case_rows(table):
    valid_rows = [
        (1, [0, 0]),
        (2, [3, -1]),
        (3, [-3, 1]),
        (4, [1, 2, 3]),
        (5, []),
        (6, []),
        (7, [1] * 50_000),
    ]
    valid_rows.append((10, [2**40, 1]))
    df = table(
        SCHEMA, [*valid_rows, (2, [3, -1]), (None, [9, 9]), (8, None), (9, [1, None])]
    )
    assert sorted(
        map(tuple, top_k(build_trees(df), df, 10).collect())
    ) == brute_force_knn(valid_rows, valid_rows, 10)


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(table):
    rows = [
        (1, [1024, 0]),
        (2, [3_072_000_000, 0]),
        (3, [0, 3_072_000_000]),
        (4, [-(2**50), 2**50]),
        (5, [7, 7]),
    ]
    queries = [rows[0], rows[1]]
    trees = build_trees(table(SCHEMA, rows), shard_rows=3)
    assert sorted(
        map(tuple, top_k(trees, table(SCHEMA, queries), 3).collect())
    ) == brute_force_knn(rows, queries, 3)
    with pytest.raises(PySparkException, match="overflows"):
        top_k(trees, table(SCHEMA, [rows[2]]), 3)


def test_queries_prune_most_shards_on_clustered_vectors(table, monkeypatch):
    rng = np.random.default_rng(5)
    visit_counts = []
    original_further_visits = mtree_search.further_visits
    centroids = rng.normal(size=(30, 32)) * 200
    vectors = centroids[rng.integers(30, size=4000)] + rng.normal(size=(4000, 32)) * 30
    rows = list(enumerate(vectors.astype(int).tolist()))

    def spy_further_visits(*args):
        visits_df = original_further_visits(*args)
        visit_counts.extend(1 + len(row.shards) for row in visits_df.collect())
        return visits_df

    monkeypatch.setattr(mtree_search, "further_visits", spy_further_visits)
    trees = build_trees(table(SCHEMA, rows), shard_rows=100)
    neighbors_df = top_k(trees, table(SCHEMA, rows[::20]), 10)
    assert sorted(map(tuple, neighbors_df.collect())) == brute_force_knn(
        rows, rows[::20], 10
    )
    assert (
        len(visit_counts) == 200
        and np.mean(visit_counts) < 0.15 * trees.directory.shards
    )


def test_only_finite_vectors_are_quantized(table):
    rows = [
        (1, [0.5, -0.0001]),
        (2, [float("nan")]),
        (3, [float("-inf")]),
        (4, [None]),
        (5, None),
    ]
    quantized_df = table("vec_id long, embedding array<float>", rows).select(
        "vec_id", quantize(col("embedding"), 1024)
    )
    assert dict(quantized_df.collect()) == {
        1: [512, -1],
        2: None,
        3: None,
        4: None,
        5: None,
    }


def test_handles_empty_inputs(table):
    empty_df = table(SCHEMA, [])
    single_row_df = table(SCHEMA, [(1, [1])])
    assert (
        top_k(build_trees(empty_df), single_row_df, 3).count()
        == top_k(build_trees(single_row_df), empty_df, 3).count()
        == 0
    )


def test_query_matches_brute_force_on_sample(spark, sample_dir, sample_rows):
    rows = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in sample_rows("embeddings")
    ]
    expected = brute_force_knn(rows, [row for row in rows if row[0] % 100 == 0], 10)
    assert (
        sorted(map(tuple, nearest_embeddings(spark, str(sample_dir)).collect()))
        == expected
    )
    with duckdb.connect() as connection:
        connection.read_parquet(str(sample_dir / "embeddings.parquet")).create_view(
            "embeddings"
        )
        assert sorted(connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall()) == expected
