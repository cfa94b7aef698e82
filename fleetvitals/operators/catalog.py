"""Catalog collected files by bundle and kind, find the latest bundles, and report missing files."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    upper,
    when,
)

from fleetvitals.functions.numbers import parse_digits
from fleetvitals.keys import BUNDLE_KEY, LOG_KEY, SERVER_KEY
from fleetvitals.operators.skew import splittable_join
from fleetvitals.operators.topology import site_servers, with_first_database

# Bundle files are stored at SITE/SNAPSHOT_healthcheck_19C/[SERVER/[INSTANCE/]]FILE.
# `Fleet.at` normalizes other folder suffixes to this one.
STANDARD_SUFFIX = "healthcheck_19C"
BUNDLE_FOLDER_PATTERN = rf"\A[^/]+/[0-9]{{8}}_{STANDARD_SUFFIX}/"
BUNDLE_FILE_PATTERN = rf"{BUNDLE_FOLDER_PATTERN}[^/]+(?:/[^/]+){{0,2}}\z"

# File name for each kind of spool, which is a query result saved as fixed-width text.
SPOOL_FILES = {
    "physical_size": "dba_data_files.txt",
    "logical_size": "dba_segments.txt",
    "tablespace": "tablespace_2.txt",
    "controlfile": "controlfile.txt",
    "backup": "check_backup.txt",
    "data_guard": "check_if_sync.txt",
    "invalid_objects": "invalid_objects.txt",
    "asm": "ASM.txt",
}
SPOOL_KINDS = tuple(SPOOL_FILES)
SIZE_KINDS = ("physical_size", "logical_size")

# Path pattern for each kind of file, relative to its bundle folder.
KIND_PATTERNS = {
    "log_switch": r"[^/]*\.csv",
    "findings": r"findings\.md",
    "findings_template": r"template_findings\.md",
    "fs": r"[^/]+/FS\.txt",
    "crs": r"[^/]+/crs\.txt",
    "listener": r"[^/]+/lstnr\.txt",
    "alert": r"[^/]+/(?<instance>[^/]+)/alert_\k<instance>\.log",
    "awr": r"NODE(?<node>[0-9]+)/[^/]+/awrrpt_\k<node>_[^/]*\.html",
    **{kind: rf"[^/]+/[^/]+/\Q{name}\E" for kind, name in SPOOL_FILES.items()},
}

# Placeholder for an expected file that is missing or yields no rows.
NO_DATA_NOTE = "No Data Found."

# Identifies one artifact in a bundle. server and instance_name are null for files stored above that level.
ARTIFACT_KEY = [*SERVER_KEY, "instance_name", "kind"]


def is_kind(*kinds: str) -> Column:
    """Check whether `path` is a bundle file of one of the given kinds."""
    return col("path").rlike(
        rf"{BUNDLE_FOLDER_PATTERN}(?:{'|'.join(KIND_PATTERNS[kind] for kind in kinds)})\z"
    )


def classify_files(files: DataFrame, kinds: Iterable[str] | None = None) -> DataFrame:
    """Parse `path` into site, snapshot, server, instance_name, file_name and kind columns.

    Keeps only files of the given `kinds`, or all files inside a bundle if `kinds` is None.
    """
    selected_kinds = list(KIND_PATTERNS if kinds is None else kinds)
    when_clauses = " ".join(
        rf"WHEN path RLIKE r'{BUNDLE_FOLDER_PATTERN}{KIND_PATTERNS[kind]}\z' THEN '{kind}'"
        for kind in selected_kinds
    )
    return files.where(
        col("path").rlike(BUNDLE_FILE_PATTERN)
        if kinds is None
        else is_kind(*selected_kinds)
    ).selectExpr(
        "*",
        "split_part(path, '/', 1) AS site",
        "left(split_part(path, '/', 2), 8) AS snapshot",
        "CASE WHEN split_part(path, '/', 4) != '' THEN split_part(path, '/', 3) END AS server",
        "CASE WHEN split_part(path, '/', 5) != '' THEN split_part(path, '/', 4) END AS instance_name",
        "split_part(path, '/', -1) AS file_name",
        f"CASE {when_clauses} ELSE 'other' END AS kind",
    )


def with_db_name(df: DataFrame, topology: DataFrame) -> DataFrame:
    """Add `db_name` from the topology by site, server and instance, or null if there is no match."""
    join_key = ["site", "server", "instance_name"]
    return splittable_join(df, topology.select(*join_key, "db_name"), join_key, "left")


def bundle_catalog(files: DataFrame, topology: DataFrame) -> DataFrame:
    """Return one row per collected file, with its location in the fleet, kind and size."""
    file_metadata = (
        classify_files(files)
        .withColumn("n_bytes", length("content").cast("long"))
        .drop("content")
    )
    return with_db_name(file_metadata, topology).select(
        "path", *SERVER_KEY, "instance_name", "db_name", "file_name", "kind", "n_bytes"
    )


def list_bundles(files: DataFrame) -> DataFrame:
    """Return one row per site and snapshot that has at least one file. Only paths are read."""
    return classify_files(files).select(*BUNDLE_KEY).distinct()


def latest_snapshots(files: DataFrame) -> DataFrame:
    """Return each site's two latest bundles, labeled 'current' and 'previous', with their file counts."""
    recency_rank = row_number().over(
        Window.partitionBy("site").orderBy(desc("snapshot"))
    )
    return (
        classify_files(files)
        .groupBy(*BUNDLE_KEY)
        .agg(count("*").alias("n_files"))
        .withColumn("age", recency_rank)
        .where(col("age") <= 2)
        .select(
            *BUNDLE_KEY,
            when(col("age") == 1, "current").otherwise("previous").alias("recency"),
            "n_files",
        )
    )


def get_latest_bundles(df: DataFrame) -> DataFrame:
    """Return one row per site, with its latest `snapshot` and its `previous_snapshot` (null if there is none)."""
    snapshots_desc = sort_array(collect_set("snapshot"), asc=False)
    return df.groupBy("site").agg(
        get(snapshots_desc, 0).alias("snapshot"),
        get(snapshots_desc, 1).alias("previous_snapshot"),
    )


def current_bundles(files: DataFrame) -> DataFrame:
    """Apply `get_latest_bundles` to the bundles that have at least one file. Only paths are read."""
    return get_latest_bundles(classify_files(files))


def with_previous_bundles(latest_bundles: DataFrame) -> DataFrame:
    """Unpivot the output of `current_bundles` into one (site, snapshot) row per current and previous bundle."""
    return latest_bundles.select(
        "site", explode(array("snapshot", "previous_snapshot")).alias("snapshot")
    ).dropna()


def artifact_priority() -> Column:
    """Return a sort key for files that share an `ARTIFACT_KEY`; the highest value takes precedence."""
    end_snap = parse_digits(regexp_extract("file_name", r"_([^_]*)\.html\z", 1))
    return struct(
        when(col("kind") == "awr", end_snap).alias("end_snap"),
        when(col("kind") == "log_switch", col("modified_at")).alias("modified_at"),
        "path",
    )


def pick_artifact(
    files: DataFrame, kinds: Iterable[str] = ("awr", "log_switch")
) -> DataFrame:
    """Select one file per `ARTIFACT_KEY`: the AWR report with the highest end snapshot, or the last modified CSV."""
    return (
        classify_files(files, kinds)
        .groupBy(*ARTIFACT_KEY)
        .agg(
            F.max(artifact_priority())["path"].alias("path"),
            count("*").alias("n_candidates"),
        )
    )


def expected_files(topology: DataFrame) -> DataFrame:
    """Return the files expected in every bundle of a site, as (site, server, instance_name, db_name, kind)."""
    server_kinds = array(lit("fs"), lit("listener"), when(col("has_crs"), "crs"))
    # Disk groups are shared, so only one database per site reports them.
    reports_asm = col("db_name") == col("first_db_name")
    instance_kinds = array(
        lit("alert"),
        when(~col("is_standby"), "awr"),
        *[
            when(col("runs_db_checks") & (reports_asm | lit(kind != "asm")), kind)
            for kind in SPOOL_KINDS
        ],
    )
    server_files = site_servers(topology).select(
        "site", "server", explode(server_kinds).alias("kind")
    )
    instance_files = with_first_database(topology).select(
        "site",
        "server",
        "instance_name",
        "db_name",
        explode(instance_kinds).alias("kind"),
    )
    return instance_files.unionByName(server_files, allowMissingColumns=True).where(
        col("kind").isNotNull()
    )


def locate_expected_files(
    bundles: DataFrame, topology: DataFrame, files: DataFrame
) -> DataFrame:
    """Return one row per bundle and expected file, with the `path` and `n_bytes` of the matching file, if any."""
    join_key = [*SERVER_KEY, "folder", "kind"]
    folder = coalesce("instance_name", lit(""))
    actual = (
        classify_files(files, ["fs", "crs", "listener", "alert", "awr", *SPOOL_KINDS])
        .groupBy(*SERVER_KEY, folder.alias("folder"), "kind")
        .agg(
            F.max(artifact_priority().withField("n_bytes", length("content"))).alias(
                "file"
            )
        )
        .select(*join_key, "file.path", "file.n_bytes")
    )
    expected = splittable_join(expected_files(topology), bundles, ["site"])
    return (
        expected.withColumn("folder", folder)
        .join(actual, join_key, "left")
        .drop("folder")
    )


def artifact_coverage(
    files: DataFrame, alert_lines: DataFrame, topology: DataFrame
) -> DataFrame:
    """Mark every expected file of every bundle as PRESENT, EMPTY or MISSING."""
    non_empty_logs = (
        alert_lines.select(*LOG_KEY).distinct().withColumn("has_lines", lit(True))
    )
    has_content = when(col("kind") == "alert", col("has_lines")).otherwise(
        col("n_bytes") > 0
    )
    status = (
        when(col("path").isNull(), "MISSING")
        .when(has_content, "PRESENT")
        .otherwise("EMPTY")
    )
    expected = locate_expected_files(list_bundles(files), topology, files)
    return splittable_join(expected, non_empty_logs, LOG_KEY, "left").select(
        *ARTIFACT_KEY, "path", status.alias("status")
    )


def unlisted_inputs(
    files: DataFrame, reviews: DataFrame, topology: DataFrame
) -> DataFrame:
    """Return the instance folders and review sheets that have no match in the topology and so receive no verdict."""
    instance_key = ["site", "server", "instance_name"]
    sheet_key = ["site", "sheet_name"]
    folders = (
        classify_files(files)
        .dropna(subset=["instance_name"])
        .groupBy(*SERVER_KEY, "instance_name")
        .count()
    )
    sheets = reviews.groupBy(*BUNDLE_KEY, "sheet_name").count()
    known_sheets = topology.withColumn("sheet_name", upper("instance_name"))
    unlisted_folders = folders.join(topology, instance_key, "left_anti").selectExpr(
        *BUNDLE_KEY,
        "'instance_folder' AS input",
        "concat(server, '/', instance_name) AS name",
        "count AS n_items",
    )
    unlisted_sheets = sheets.join(known_sheets, sheet_key, "left_anti").selectExpr(
        *BUNDLE_KEY, "'review_sheet' AS input", "sheet_name AS name", "count AS n_items"
    )
    return unlisted_folders.unionByName(unlisted_sheets)
