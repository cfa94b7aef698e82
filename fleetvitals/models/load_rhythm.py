"""Cluster databases by their hourly write load profile.

Implements k-means with k-means++ initialization. Several runs are updated together in each pass over the
profiles, and the best one is selected. Sampling is hash-based and sums use fixed-point integers, so the
result does not depend on partitioning or task order. Only the centroids are collected to the driver.
"""

import json
import math
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    from_json,
    get,
    inline,
    lit,
    log,
    pmod,
    posexplode_outer,
    rint,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from fleetvitals.keys import DATABASE_KEY
from fleetvitals.operators.log_switches import counts_by_hour_of_day, distinct_switches
from fleetvitals.sources.staging import materialize

# Shares are summed as integer multiples of 1 / _FIXED_POINT_SCALE.
_FIXED_POINT_SCALE = 2**32
# A run has converged when no centroid moves further than this.
TOLERANCE = 1e-6

Points = list[list[float]]


@dataclass
class _KMeansRun:
    """State of one k-means run. `centres` are the means of the clusters formed by the previous centroids, `assigned_by`."""

    number: int
    centres: Points = field(default_factory=list)
    assigned_by: Points = field(default_factory=list)
    # Sum over clusters of size times squared centroid norm; it increases as inertia decreases.
    fit: float = -math.inf
    settled: bool = False


def build_load_profiles(archived_logs: DataFrame) -> DataFrame:
    """Return each database's log switch count, peak hour and `profile` (its share of switches in each of 24 hours)."""
    counts = col("counts")
    return (
        distinct_switches(archived_logs)
        .groupBy(*DATABASE_KEY)
        .agg(
            F.count("*").alias("n_switches"),
            array(*counts_by_hour_of_day()).alias("counts"),
        )
        .select(
            *DATABASE_KEY,
            "n_switches",
            (array_position(counts, array_max(counts)) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform(counts, lambda count: count / col("n_switches")).alias("profile"),
        )
    )


def _json_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
    )
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _nearest_centroid(centroids: Column) -> Column:
    """Return the `cost` (squared distance) and `cluster_no` of the centroid nearest to `profile`."""

    def score_centroid(centroid: Column, index: Column) -> Column:
        return struct(
            _squared_distance(centroid).alias("cost"), index.alias("cluster_no")
        )

    return array_min(transform(centroids, score_centroid))


def _assign_clusters(profiles: DataFrame, runs: list[_KMeansRun]) -> DataFrame:
    """Return one row per database and run, with its `nearest` centroid."""
    run_records = [{"start": run.number, "centres": run.centres} for run in runs]
    assignments = transform(
        _json_literal(
            run_records, "array<struct<start: int, centres: array<array<double>>>>"
        ),
        lambda run: struct(
            run["start"].alias("start"),
            F.size(run["centres"]).alias("n_centres"),
            _nearest_centroid(run["centres"]).alias("nearest"),
        ),
    )
    return profiles.select(*DATABASE_KEY, "profile", inline(assignments))


def _init_centroids(profiles: DataFrame, runs: list[_KMeansRun], k: int) -> None:
    """Add centroids with k-means++ until every run has `k`, or as many as there are distinct profiles.

    A profile is sampled with probability proportional to its squared distance from the nearest existing
    centroid, by taking the smallest exponential variate divided by that squared distance.
    """
    uniform = (
        pmod(xxhash64(*DATABASE_KEY, "start", "n_centres"), lit(_FIXED_POINT_SCALE)) + 1
    ) / _FIXED_POINT_SCALE
    weight = coalesce("nearest.cost", lit(1.0))
    sampled_profile = F.min(struct(-log(uniform) / weight, "profile"))["profile"]
    while incomplete_runs := [run for run in runs if len(run.centres) < k]:
        samples = dict(
            _assign_clusters(profiles, incomplete_runs)
            .where(weight > 0)
            .groupBy("start")
            .agg(sampled_profile)
            .collect()
        )
        if not samples:
            return
        for run in incomplete_runs:
            if run.number in samples:
                run.centres.append(samples[run.number])


def _update_centroids(profiles: DataFrame, runs: list[_KMeansRun]) -> None:
    """Recompute each centroid as the mean of its cluster. Centroids of empty clusters are dropped."""
    sums = (
        _assign_clusters(profiles, runs)
        .select(
            "start",
            "nearest.cluster_no",
            posexplode_outer("profile").alias("hour", "share"),
        )
        .groupBy("start", "cluster_no", "hour")
        .agg(F.sum(rint(col("share") * _FIXED_POINT_SCALE).cast("long")), F.count("*"))
    )
    means: dict[int, dict[int, list[float]]] = defaultdict(lambda: defaultdict(list))
    fit_scores: dict[int, float] = defaultdict(float)
    for run_no, cluster_no, _, total, size in sorted(sums.collect()):
        mean = total / size / _FIXED_POINT_SCALE
        means[run_no][cluster_no].append(mean)
        fit_scores[run_no] += size * mean * mean
    for run in runs:
        run.assigned_by, run.centres = run.centres, list(means[run.number].values())
        has_all_clusters = len(run.centres) == len(run.assigned_by)
        run.fit = fit_scores[run.number] if has_all_clusters else -math.inf
        run.settled = (
            has_all_clusters
            and max(map(math.dist, run.centres, run.assigned_by), default=0)
            <= TOLERANCE
        )


def cluster_profiles(profiles: DataFrame, k: int = 4, n_runs: int = 10) -> DataFrame:
    """Assign each row of `build_load_profiles` a `cluster_no` and its `distance` from that cluster's centroid.

    Iterates until the best run has converged. Each iteration lowers the inertia, so termination is guaranteed.
    """
    profiles = materialize(profiles)
    runs = [_KMeansRun(run_no) for run_no in range(n_runs)]
    _init_centroids(profiles, runs, k)
    k = len(runs[0].centres)
    while True:
        active_runs = [run for run in runs if not run.settled]
        _init_centroids(profiles, active_runs, k)
        _update_centroids(profiles, active_runs)
        best_run = max(runs, key=lambda run: (run.fit, run.settled))
        if best_run.settled:
            break
    centroids_schema = "array<array<double>>"
    assigned_centroid = get(
        _json_literal(best_run.centres, centroids_schema), "cluster_no"
    )
    return (
        profiles.withColumn(
            "cluster_no",
            _nearest_centroid(_json_literal(best_run.assigned_by, centroids_schema))[
                "cluster_no"
            ],
        )
        .withColumn("distance", sqrt(_squared_distance(assigned_centroid)))
        .drop("profile")
    )
