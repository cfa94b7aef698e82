"""Audit job that finds rows silently dropped from listings because a join has no match in the export."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from fleetvitals.keys import BUNDLE_KEY, CAPTURE_KEY, INSTANCE_KEY
from fleetvitals.operators.redo import THREAD_KEY
from fleetvitals.operators.skew import shuffle_join
from fleetvitals.sources.bundle_table import BundleTable
from fleetvitals.sources.fleet import Fleet
from fleetvitals.sources.staging import Staging

DROPPED_ROWS = BundleTable(
    "blind_spots",
    "site string, snapshot string, db_name string, query_name string, candidate string, lacks string",
    order=["db_name", "query_name", "candidate"],
)


class _RequiredJoin(NamedTuple):
    """A table in which each candidate must have a match on the capture key and the `on` columns."""

    name: str
    rows: DataFrame
    on: str


def _filter_referenced_rows(
    df: DataFrame, on: str, *candidate_dfs: DataFrame
) -> DataFrame:
    """Semi-join a large view to the keys in `candidate_dfs`, so unreferenced rows are shuffled only once."""
    join_key = [*CAPTURE_KEY, *on.split()]
    referenced_keys = reduce(
        DataFrame.union, [other_df.select(*join_key) for other_df in candidate_dfs]
    ).distinct()
    return shuffle_join(df, referenced_keys, join_key, "left_semi")


def _find_unmatched_candidates(
    candidates: DataFrame, joins: Sequence[_RequiredJoin]
) -> DataFrame:
    """Return the candidates that are unmatched in any required join, with the names of those joins in `lacks`."""
    if len(joins) == 1:
        # Duplicate keys cannot fan out an anti join, so skip the shuffle needed to deduplicate them.
        name, right_df, on = joins[0]
        join_key = [*CAPTURE_KEY, *on.split()]
        return shuffle_join(
            candidates, right_df.select(*join_key), join_key, "left_anti"
        ).withColumn("lacks", lit(name))
    for join in joins:
        join_key = [*CAPTURE_KEY, *join.on.split()]
        right_keys = (
            join.rows.select(*join_key)
            .distinct()
            .withColumn(f"has {join.name}", lit(True))
        )
        candidates = shuffle_join(candidates, right_keys, join_key, "left")
    missing = [when(col(f"has {join.name}").isNull(), join.name) for join in joins]
    return candidates.withColumn("lacks", concat_ws(", ", *missing)).where(
        col("lacks") != ""
    )


def _audit_joins(
    query_name: str, candidates: DataFrame, display_cols: str, *joins: _RequiredJoin
) -> DataFrame:
    """Return an `n_candidates` row per capture, plus a row per unmatched `candidate` (as JSON) with what it `lacks`."""
    counts = candidates.groupBy(*CAPTURE_KEY).agg(count("*").alias("n_candidates"))
    row_json = to_json(struct(*display_cols.split()), {"ignoreNullFields": "false"})
    unmatched = _find_unmatched_candidates(candidates, joins).select(
        *CAPTURE_KEY, row_json.alias("candidate"), "lacks"
    )
    return counts.unionByName(unmatched, allowMissingColumns=True).withColumn(
        "query_name", lit(query_name)
    )


def _build_session_audits(fleet: Fleet, stage: Staging) -> list[DataFrame]:
    sessions = fleet.table("db_sessions")
    locks = fleet.view("locks")
    blocked = sessions.where("blocking_session IS NOT NULL").withColumnRenamed(
        "sql_address", "address"
    )
    inactive = sessions.where("status = 'INACTIVE'").withColumnRenamed(
        "paddr", "address"
    )
    running = fleet.view("longops").where("sofar != totalwork")
    # Sessions and statements are each joined by two listings, so filter and stage each view once for reuse.
    session_keys = stage(
        _filter_referenced_rows(
            sessions.select(*INSTANCE_KEY, "sid", "serial"),
            "inst_id sid",
            running,
            locks,
        )
    )
    statements = stage(
        _filter_referenced_rows(
            fleet.view("sqlarea").drop("sql_text"), "inst_id address", blocked, running
        )
    )
    statement_join = _RequiredJoin("statement", statements, "inst_id address")
    process_join = _RequiredJoin("process", fleet.view("processes"), "inst_id address")
    return [
        _audit_joins(
            "blocked_session_sql", blocked, "inst_id sid address", statement_join
        ),
        _audit_joins(
            "inactive_sessions", inactive, "inst_id sid address", process_join
        ),
        _audit_joins(
            "long_operations",
            running,
            "inst_id sid serial address message",
            _RequiredJoin("session", session_keys, "inst_id sid serial"),
            statement_join,
        ),
        _audit_joins(
            "locked_objects",
            locks,
            "inst_id sid object_id",
            _RequiredJoin("session", session_keys, "inst_id sid"),
            _RequiredJoin(
                "object",
                _filter_referenced_rows(fleet.table("db_objects"), "object_id", locks),
                "object_id",
            ),
            _RequiredJoin("instance", fleet.view("instances"), "inst_id"),
        ),
    ]


def _build_storage_audits(fleet: Fleet) -> list[DataFrame]:
    files = fleet.table("data_files")
    display_cols = "is_temp file_id file_name"
    permanent = files.where("NOT is_temp")
    temporary = files.where("is_temp")
    return [
        _audit_joins(
            "datafile_usage",
            permanent,
            display_cols,
            _RequiredJoin("listed name", fleet.view("datafile_names"), "file_name"),
        ),
        _audit_joins(
            "datafile_usage",
            temporary,
            display_cols,
            _RequiredJoin("listed id", fleet.view("tempfile_ids"), "file_id"),
        ),
        _audit_joins(
            "tablespace_max_usage",
            permanent.select(*CAPTURE_KEY, "tablespace_name").distinct(),
            "tablespace_name",
            _RequiredJoin(
                "listed tablespace", fleet.view("tablespaces"), "tablespace_name"
            ),
        ),
    ]


def _build_redo_audits(fleet: Fleet) -> list[DataFrame]:
    member_join = _RequiredJoin("member file", fleet.view("logfiles"), "group_no")
    any_applied = bool_or(col("applied") == "YES").alias("applied")
    incarnations = fleet.table("archived_logs").groupBy(*THREAD_KEY).agg(any_applied)
    current_incarnations = fleet.table("db_captures").select(
        *CAPTURE_KEY, col("resetlogs_change").alias("current")
    )
    is_current = col("resetlogs_change") == col("current")
    drop_reason = (
        when(count("current") == 0, "capture")
        .when(count_if(is_current) == 0, "log of the current incarnation")
        .when(count_if(is_current & col("applied")) == 0, "applied log")
    )
    joined = shuffle_join(incarnations, current_incarnations, CAPTURE_KEY, "left")
    threads = joined.groupBy(*CAPTURE_KEY, "thread_no").agg(drop_reason.alias("lacks"))
    audit_exprs = [
        "'standby_gap' AS query_name",
        "1L AS n_candidates",
        "to_json(struct(thread_no)) AS candidate",
    ]
    return [
        _audit_joins(
            "redo_log_members", fleet.view("logs"), "inst_id group_no", member_join
        ),
        threads.selectExpr(*CAPTURE_KEY, *audit_exprs, "lacks"),
    ]


def audit_listings(fleet: Fleet, dest: str) -> DataFrame:
    """Write the dropped rows to `dest`, and return candidate and dropped row counts per capture and listing."""
    with Staging(fleet.spark) as stage:
        audits = [
            *_build_session_audits(fleet, stage),
            *_build_storage_audits(fleet),
            *_build_redo_audits(fleet),
        ]
        audit_rows = stage(reduce(DataFrame.unionByName, audits))
        bundles = (
            audit_rows.select(*BUNDLE_KEY)
            .union(fleet.table("db_captures").select(*BUNDLE_KEY))
            .distinct()
        )
        DROPPED_ROWS.replace(audit_rows.where("lacks IS NOT NULL"), dest, bundles)
        aggregates = [
            F.sum("n_candidates").alias("n_candidates"),
            count("lacks").alias("n_lost"),
        ]
        counts = stage(audit_rows.groupBy(*CAPTURE_KEY, "query_name").agg(*aggregates))
        stage.keep_latest()
    return counts
