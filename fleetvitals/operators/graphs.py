"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from fleetvitals.operators.skew import splittable_join
from fleetvitals.sources.staging import Staging


def resolve_pointers(pointers: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Follow `target` pointers from every `node` to a terminal node, within each group of `scope_cols`.

    `pointers` has one row per node. The result has the same rows with an `ended` flag and, where it is
    true, the final `target` and the `depth` in hops. A path that never ends leads into a cycle.

    Uses pointer jumping: each iteration doubles the length of the unresolved paths. Depths are contiguous,
    so once an iteration resolves no path, none of the remaining ones can be resolved.
    """
    is_resolved = col("ended")
    paths = pointers.select(
        *scope_cols,
        "node",
        "target",
        lit(1).cast("long").alias("depth"),
        lit(False).alias("ended")
    )
    next_hop_cols = [
        col("node").alias("target"),
        struct("target", "depth", "ended").alias("onward"),
    ]
    updated_cols = [
        coalesce("onward.target", "target").alias("target"),
        (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
        coalesce("onward.ended", lit(True)).alias("ended"),
    ]
    prev_n_unresolved = None
    with Staging(pointers.sparkSession) as stage:
        while True:
            joined = splittable_join(
                paths.where(~is_resolved),
                paths.select(*scope_cols, *next_hop_cols),
                [*scope_cols, "target"],
                "left",
            )
            extended = joined.select(*scope_cols, "node", *updated_cols)
            observation = Observation()
            paths = stage(
                paths.where(is_resolved)
                .unionByName(extended)
                .observe(observation, count_if(~is_resolved).alias("open"))
            )
            n_unresolved = observation.get["open"]
            if n_unresolved in (0, prev_n_unresolved):
                stage.keep_latest()
                return paths
            prev_n_unresolved = n_unresolved


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes to the smallest node of their connected component.

    `edges` links each `node` to a smaller `parent`. The result has the same two columns, with one
    row for every linked node except the smallest of each component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. No step collects an adjacency list.
    """
    with Staging(edges.sparkSession) as stage:
        edges = stage(edges.select("node", "parent").distinct())
        while not _is_star_forest(edges):
            edges = stage(_small_star(_large_star(edges)))
        stage.keep_latest()
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = splittable_join(edges, grandparents, ["parent"], "left")
    return joined.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and all its parents to the smallest of those parents."""
    joined = splittable_join(edges, _min_parents(edges), ["node"])
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees.where((col("is_child") == 1) & (col("degree") > 1)).isEmpty()
