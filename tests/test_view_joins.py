"""System views grow with the fleet, so they must not be broadcast regardless of file size. All data is synthetic."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetvitals.plans.index import QUERIES
from fleetvitals.sources.schemas import TABLES
from tests.comparison import final_plan
from tests.conftest import recorded_writes
from tests.odd_fleet import EDGE_CASE_CAPTURE, build_edge_case_tables


@pytest.fixture(scope="module")
def small_fleet(sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small_fleet")
    rows_by_table = build_edge_case_tables()
    session_key = EDGE_CASE_CAPTURE | {
        "site": "busy",
        "inst_id": 1,
        "sid": 2,
        "serial": 3,
    }
    matching_row = session_key | {
        "address": "A",
        "object_id": 4,
        "sofar": 1,
        "totalwork": 2,
    }
    rows_by_table["db_sessions"].append(
        session_key | {"blocking_session": 1, "sql_address": "A"}
    )
    rows_by_table["instance_views"] += [
        matching_row | {"view_name": view}
        for view in ("sqlarea", "longops", "locks", "instances")
    ]
    rows_by_table["db_objects"].append(
        matching_row | {"owner": "o", "object_name": "t"}
    )
    for name in TABLES:
        schema = pq.read_schema(sample_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table[name], schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def test_collect_session_checks_does_not_broadcast(spark, small_fleet, tmp_path):
    with recorded_writes(spark) as plans:
        counts_df = QUERIES["collect_session_checks"](spark, small_fleet, str(tmp_path))
    assert plans and counts_df.collect()
    assert not any(
        "BroadcastExchange" in plan for plan in [*plans, final_plan(counts_df)]
    )


@pytest.mark.parametrize(
    "name",
    ["inactive_sessions", "blocked_session_sql", "long_operations", "locked_objects"],
)
def test_session_listing_does_not_broadcast_views(name, spark, small_fleet):
    listing_df = QUERIES[name](spark, small_fleet)
    assert listing_df.collect() and "BroadcastExchange" not in final_plan(listing_df)
