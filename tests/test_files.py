"""Tests for the bundle file catalog and parsers, using the edge cases in `odd_fleet`."""

import datetime as dt
import html
import random

import pytest
from fleetvitals.operators.catalog import SPOOL_FILES
from fleetvitals.operators.spools import FIELDS, spool_listing
from tests.odd_fleet import (
    CLUSTER_RESOURCES,
    JANUARY,
    MARCH,
    MAY,
    bundle_path,
    file_row,
)


def edge_case_path(relative_path):
    return bundle_path("odd", MARCH, relative_path)


def test_catalog_ignores_paths_outside_bundle_layout(results):
    actual = results.pick("latest_snapshots", "snapshot recency", site="odd")
    assert actual == [(JANUARY, "previous"), (MARCH, "current")]
    assert not results.where(
        "bundle_catalog", path=edge_case_path("NODE1/too/deep/FS.txt")
    )


def test_awr_selection_compares_ids_numerically_and_requires_matching_node(results):
    assert results.pick(
        "pick_artifact", "path n_candidates", site="odd", kind="awr"
    ) == [(edge_case_path("NODE1/shop1/awrrpt_1_9_10.html"), 2)]


def test_coverage_distinguishes_empty_from_missing(results):
    assert results.pick(
        "artifact_coverage",
        "instance_name status",
        site="odd",
        snapshot=MARCH,
        kind="alert",
    ) == [
        ("shop1", "PRESENT"),
        ("shop2", "EMPTY"),
        ("shopdr", "MISSING"),
        ("ware1", "MISSING"),
    ]
    assert results.pick(
        "artifact_coverage", "status", site="odd", snapshot=MARCH, kind="asm"
    ) == [("EMPTY",)]


def test_spool_parser_drops_page_headers_and_merges_wrapped_lines(results):
    path = edge_case_path("NODE1/shop1/invalid_objects.txt")
    actual = results.pick("spool_unwrap", "row_no row_text", path=path)
    assert actual[1] == (2, "SÄLES      MATERIALIZED         12 VIEW")
    assert results.pick(
        "spool_table_scan", "col_no heading cell num", path=path, row_no=2
    ) == [
        (1, "OWNER", "SÄLES", None),
        (2, "OBJECT_TYPE", "MATERIALIZED", None),
        (3, "COUNT(*)", "12", 12.0),
    ]


@pytest.mark.parametrize(
    "kind", ["backup", "asm", "data_guard", "invalid_objects", "controlfile"]
)
def test_spool_listing_maps_every_column_to_a_field(kind, make_table):
    fields = FIELDS[kind]
    cells = [str(number) for number in range(11, 11 + len(fields))]
    spool = "\n".join(["XX " * len(fields), "-- " * len(fields), " ".join(cells)])
    files_df = make_table(
        "bundle_files", [file_row("s", MAY, f"NODE1/i/{SPOOL_FILES[kind]}", spool)]
    )
    expected = [
        float(cell) if field.is_number else cell
        for cell, field in zip(cells, fields.values())
    ]
    assert spool_listing(files_df, kind).select(*fields).collect() == [tuple(expected)]


def test_missing_spool_columns_are_null(results):
    columns = "cur_mb max_mb total_used total_free u_percent"
    assert results.pick(
        "spooled_tablespaces", columns, site="odd", tablespace_name="EDGE"
    ) == [(None,) * 4 + (80.0,)]


def test_single_number_spool_is_parsed_as_size(results):
    path = edge_case_path("NODE1/shop1/dba_data_files.txt")
    assert results.pick("spool_table_scan", "heading cell num", path=path) == [
        ("SUM(GB)", "112.5", 112.5)
    ]


def test_empty_and_undecodable_spools_return_no_rows(results):
    for file_name in ["check_backup.txt", "controlfile.txt", "ASM.txt"]:
        assert not results.where(
            "spool_table_scan", path=edge_case_path(f"NODE1/shop1/{file_name}")
        )


def test_filesystem_rows_require_six_fields(results):
    assert results.pick("fs_usage_scan", "row_no filesystem use_pct", site="odd") == [
        (1, "/dev/sda1", 70),
        (2, "/dev/mapper/long_name", 71),
        (3, "proc", None),
    ]


def test_raw_captures_are_preserved_verbatim(results):
    assert results.pick(
        "raw_capture_scan", "server content", site="odd", kind="crs"
    ) == [
        ("DR", None),
        ("NODE1", CLUSTER_RESOURCES),
    ]


def test_csv_preserves_quoted_commas_and_skips_malformed_lines(results):
    actual = results.pick(
        "log_switch_csv_scan",
        "line_no db_label day switches",
        path=edge_case_path("switches.csv"),
        hour=7,
    )
    assert actual == [(2, 'A,"B"', dt.date(2025, 3, 5), 7)]


def test_heat_is_min_max_scaled_per_file(results):
    assert results.pick(
        "heat_scale", "row_no heat", path=edge_case_path("NODE1/shop1/tablespace_2.txt")
    ) == [
        (1, 0.0),
        (2, 1.0),
        (3, None),
        (4, 0.05),
    ]


def test_findings_are_cleaned_and_last_marker_takes_precedence(results):
    image_markdown = f'![](odd/{MARCH}/media/chart.PNG){{fig-align="center" width=85%}}'
    columns = "section_key finding_type content"
    actual = results.pick(
        "findings_report", columns, site="odd", snapshot=MARCH, visible=True
    )
    assert actual == [
        ("asm", "caution", "Add a disk."),
        ("db_size", "warning", f"Growth is high. {image_markdown}"),
    ]


def test_missing_document_shows_placeholder_in_every_section(results):
    fallbacks = results.pick(
        "findings_report", "content visible", site="odd", snapshot=JANUARY
    )
    assert fallbacks == [("*(Document not found)*", True)] * 15
