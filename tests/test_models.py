"""Validate the impact classifier on held-out ratings and the load clusters against brute-force k-means."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from fleetvitals import Fleet
from fleetvitals.models import impact
from fleetvitals.models.load_rhythm import cluster_profiles, build_load_profiles
from fleetvitals.plans import sql
from tests.comparison import run_sql


def test_held_out_accuracy_is_comparable_to_prefix_lookup_baseline(results, data_dir):
    columns = "site, snapshot, sheet_name, row_no, message, impact_level"
    _, rows = run_sql(
        f"SELECT {columns} FROM ({sql.build_statement('rated_reviews')}) WHERE message IS NOT NULL",
        data_dir,
    )
    held_out = {row[:4]: row[4:] for row in rows if row[1] >= "20250610"}
    label_counts = defaultdict(Counter)
    for *key, message, level in rows:
        if level and tuple(key) not in held_out:
            label_counts[message[:12]][level] += 1
            label_counts[None][level] += 1

    def predict_baseline(message):
        counts = label_counts.get(message[:12], label_counts[None])
        return min(counts, key=lambda level: (-counts[level], level))

    predictions = {row[:4]: row for row in results.rows("alert_impact_classifier")}
    assert {key: row.actual_level for key, row in predictions.items()} == {
        key: row[1] for key, row in held_out.items()
    }
    assert all(0 <= row.confidence <= 1 for row in predictions.values())
    labelled = {key: row for key, row in held_out.items() if row[1]}
    accuracy = np.mean(
        [
            predictions[key].predicted_level == level
            for key, (_, level) in labelled.items()
        ]
    )
    assert len(labelled) >= 100
    assert accuracy >= max(
        0.8,
        np.mean(
            [predict_baseline(message) == level for message, level in labelled.values()]
        )
        - 0.02,
    )


def test_prediction_uses_tokens_at_any_position_in_unseen_message(spark):
    ratings_df = spark.sql(
        """VALUES ('ORA-1: disk lost', 'High'), ('ORA-2: disk lost', 'high!'), ('client left early', 'low'),
                  ('a client left', 'Low'), ('', 'low'), (NULL, 'Medium'), ('unrated', NULL) AS t(message, impact)"""
    )
    long_message = "filler " * 2000 + "and the disk was lost"
    unseen_df = spark.range(1).select(
        explode(lit([long_message, "then our client left", "???"])).alias("message")
    )
    predictions = {
        row.message: row.predicted_level
        for row in impact.predict(unseen_df, impact.train(ratings_df)).collect()
    }
    assert predictions == {
        long_message: "HIGH",
        "then our client left": "LOW",
        "???": "LOW",
    }


def test_prediction_is_null_without_training_data(spark):
    model = impact.train(Fleet.of(spark).table("alert_reviews"))
    assert impact.predict(spark.sql("SELECT 'x' AS message"), model).collect() == [
        ("x", None, None)
    ]


def best_kmeans_cost(points, k, attempts):
    """Return the lowest within-cluster sum of squares that standard k-means reaches over random restarts."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(attempts):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(20):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_clusters_are_consistent_and_near_optimal(results, data_dir):
    _, counts = run_sql(
        f"""SELECT site, db_name, hour(hour_start), sum(switches)
            FROM ({sql.build_statement("stream_log_switch_counts")}) GROUP BY ALL""",
        data_dir,
    )
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for site, db_name, hour, switches in counts:
        hourly_counts[site, db_name][hour] = switches
    rows = results.rows("log_switch_profile_clusters")
    assert {row[:4] for row in rows} == {
        (*key, hourly.sum(), hourly.argmax()) for key, hourly in hourly_counts.items()
    }

    profiles = np.array([hourly_counts[row[:2]] / row.n_switches for row in rows])
    assignments = np.array([row.cluster_no for row in rows])
    assert set(assignments) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[assignments == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(assignments)
    assert [row.distance for row in rows] == pytest.approx(
        distances.min(axis=1), abs=1e-6
    )
    assert sum(row.distance**2 for row in rows) <= 1.05 * best_kmeans_cost(
        profiles, 4, attempts=100
    )


def test_clusters_do_not_depend_on_partitioning(spark, results, data_dir):
    profiles_df = build_load_profiles(
        Fleet.at(spark, data_dir).table("archived_logs")
    ).repartition(5)
    assert sorted(cluster_profiles(profiles_df).collect()) == sorted(
        results.rows("log_switch_profile_clusters")
    )


@pytest.mark.parametrize("n_databases, n_groups", [(0, 0), (6, 2)])
def test_fewer_distinct_profiles_than_clusters(spark, n_databases, n_groups):
    columns = ["'s' AS site", "string(id) AS db_name", "array(id % 2 / 3) AS profile"]
    rows = cluster_profiles(spark.range(n_databases).selectExpr(*columns)).collect()
    assert (
        len(rows) == n_databases and len({row.cluster_no for row in rows}) == n_groups
    )
    assert all(row.distance < 1e-9 for row in rows)
