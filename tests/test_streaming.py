"""Tests that streaming results match batch results regardless of input order, batching and restarts."""

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetvitals.operators import skew
from fleetvitals.operators.alert_logs import CHUNK_LINES
from fleetvitals.plans import sql
from fleetvitals.plans.index import QUERIES
from fleetvitals.sources.fleet import stream_table
from fleetvitals.streaming import alert_counts, filesystem_state
from tests.comparison import assert_matches_sql
from tests.odd_fleet import MARCH, MAY, file_row, log_rows

SOURCES = {
    "stream_bundle_ingest": "bundle_files",
    "stream_filesystem_state": "bundle_files",
    "stream_alert_counts": "alert_lines",
    "stream_log_switch_counts": "archived_logs",
    "stream_standby_gap": "archived_logs",
}


@pytest.mark.parametrize("name", SOURCES)
def test_out_of_order_and_replayed_micro_batches_match_batch_result(
    name, spark, data_dir, tmp_path
):
    source_table = pq.read_table(f"{data_dir}/{SOURCES[name]}.parquet")
    batch_indices = np.array_split(
        np.random.default_rng(5).permutation(len(source_table)), 2
    )
    input_dir = tmp_path / f"{SOURCES[name]}.parquet"
    dest = tmp_path / "dest"
    input_dir.mkdir()
    pq.write_table(
        pq.read_table(f"{data_dir}/db_captures.parquet"),
        tmp_path / "db_captures.parquet",
    )

    pq.write_table(source_table.take(batch_indices[0]), input_dir / "first.parquet")
    QUERIES[name](spark, str(tmp_path), str(dest))
    # Delete the commit log to simulate the stream stopping after writing the batch but before committing it.
    commit_files = list(dest.glob("checkpoints/*/commits/*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()

    pq.write_table(source_table.take(batch_indices[1]), input_dir / "second.parquet")
    old_mtime = time.time() - 90 * 86400
    os.utime(input_dir / "second.parquet", (old_mtime, old_mtime))
    result_df = QUERIES[name](spark, str(tmp_path), str(dest))
    assert_matches_sql(
        result_df.columns, result_df.collect(), sql.build_statement(name), data_dir
    )


def test_running_stream_picks_up_new_files(spark, make_table, tmp_path):
    def append_snapshot(snapshot, use_pct):
        row = file_row(
            "s", snapshot, "N/FS.txt", f"heading\ndisk 1G 1G 1G {use_pct}% /data"
        )
        make_table("bundle_files", [row]).write.parquet(
            str(tmp_path / "bundle_files.parquet"), mode="append"
        )

    append_snapshot(MAY, 60)
    dest = str(tmp_path / "dest")
    query = filesystem_state.start(
        stream_table(spark, str(tmp_path), "bundle_files"), dest, every="1 second"
    )
    try:
        query.processAllAvailable()
        append_snapshot(MARCH, 90)
        query.processAllAvailable()
    finally:
        query.stop()
    assert filesystem_state.read(spark, dest).collect() == [
        ("s", "N", "/data", MAY, "disk", 60, 90, 1)
    ]


def test_late_exclusion_line_retracts_notable_count(spark, make_table, tmp_path):
    header, routine, exclusion, warning = log_rows(
        "s", MARCH, "i", "2025-03-01T10:00:00\nroutine\nORA-00001\nWARNING"
    )
    counts = []
    for batch in [[routine], [warning, header], [exclusion, header]]:
        alert_counts.count_batch(make_table("alert_lines", batch), str(tmp_path))
        counts.append(
            [
                (row.n_blocks, row.n_notable)
                for row in alert_counts.read(spark, str(tmp_path)).collect()
            ]
        )
    assert counts == [[], [(1, 1)], [(1, 0)]]


def test_batch_writes_only_changed_counts(spark, make_table, tmp_path):
    def run_batch(version, numbered_lines):
        log_key = {"site": "s", "snapshot": MARCH, "instance_name": "i"}
        lines_df = make_table(
            "alert_lines",
            [
                log_key | {"line_no": line_no, "line": line}
                for line_no, line in numbered_lines
            ],
        )
        alert_counts.count_batch(lines_df, str(tmp_path))
        rows = pq.read_table(
            next(tmp_path.glob(f"alert_counts/version={version}/*")), partitioning=None
        ).to_pylist()
        return [
            (row["hour_start"].day, row["n_blocks"], row["n_notable"]) for row in rows
        ]

    hourly_headers = [
        (100 * hour, f"2025-03-{1 + hour // 24:02}T{hour % 24:02}:00:00")
        for hour in range(480)
    ]
    assert len(run_batch(1, hourly_headers)) == 480
    assert run_batch(2, [(48_000, "2025-03-21T00:00:00"), (48_001, "routine")]) == [
        (21, 1, 0)
    ]
    # The last block extends across chunks that have no header, until a late-arriving header splits it.
    assert run_batch(3, [(48_000 + 3 * CHUNK_LINES, "WARNING")]) == [(21, 1, 1)]
    assert sorted(run_batch(4, [(48_000 + CHUNK_LINES, "2025-03-22T00:00:00")])) == [
        (21, 1, 0),
        (22, 1, 1),
    ]
    assert alert_counts.read(spark, str(tmp_path)).count() == 482


def test_partition_size_stays_bounded_as_input_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    # Synthetic log with one header per chunk, each in a different hour.
    key_exprs = [
        "'s' AS site",
        "'1' AS snapshot",
        "'i' AS instance_name",
        f"id * {CHUNK_LINES} AS line_no",
    ]
    lines_df = spark.range(4000).selectExpr(
        *key_exprs, "concat(date_add(DATE'2010-01-01', int(id)), 'T12:00:00') AS line"
    )
    alert_counts.count_batch(lines_df, str(tmp_path))
    for table in (alert_counts.LINE_FLAGS, alert_counts.COUNTS):
        sizes = [
            pq.read_metadata(part_file).num_rows
            for part_file in tmp_path.glob(f"{table.name}/*/*/*.parquet")
        ]
        assert sum(sizes) == 4000 and max(sizes) < 300
    sizes = (
        alert_counts.read(spark, str(tmp_path))
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert sizes.selectExpr("sum(count) = 4000 AND max(count) < 300").first()[0]
