"""Snapshot-over-snapshot comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, lag, lead, lit, struct, when

from fleetvitals.operators.skew import splittable_join


def join_previous_snapshot(
    df: DataFrame, series_key: Sequence[str], item_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Pair each item's `value_cols` with their values in the previous snapshot of the same series.

    `df` has one row per series, snapshot and item. The result has one row per item present in either
    of two consecutive snapshots, with `series_key`, `item_col`, `snapshot`, `prev_snapshot`, and the structs
    `old` and `new`, which are null where the item is absent. The first snapshot of a series produces no rows.

    The window is partitioned by item, so each partition holds at most one row per snapshot.
    """
    series_window = Window.partitionBy(*series_key).orderBy("snapshot")
    timeline = (
        df.select(*series_key, "snapshot")
        .distinct()
        .withColumns(
            {
                "prev": lag("snapshot").over(series_window),
                "next": lead("snapshot").over(series_window),
            }
        )
    )
    item_window = Window.partitionBy(*series_key, item_col).orderBy("snapshot")
    states = df.select(
        *series_key, "snapshot", item_col, struct(*value_cols).alias("state")
    )
    transitions = splittable_join(
        states, timeline, [*series_key, "snapshot"]
    ).withColumns(
        {
            "prev_state": when(
                lag("snapshot").over(item_window) == col("prev"),
                lag("state").over(item_window),
            ),
            "vanishes": ~lead("snapshot").over(item_window).eqNullSafe(col("next")),
        }
    )

    def build_pair(prev_col: str, current_col: str, old: Column, new: Column) -> Column:
        return struct(
            col(current_col).alias("snapshot"),
            col(prev_col).alias("prev_snapshot"),
            old.alias("old"),
            new.alias("new"),
        )

    pairs = array(
        when(
            col("prev").isNotNull(),
            build_pair("prev", "snapshot", col("prev_state"), col("state")),
        ),
        when(col("vanishes"), build_pair("snapshot", "next", col("state"), lit(None))),
    )
    return (
        transitions.select(*series_key, item_col, explode(pairs).alias("pair"))
        .where(col("pair").isNotNull())
        .select(*series_key, item_col, "pair.*")
    )
