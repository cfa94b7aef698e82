"""Path parsing for dated bundle directories with any suffix, and the tables they are ingested into."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    split_part,
    substr,
    substring_index,
    when,
)

from fleetvitals.keys import BUNDLE_KEY, LOG_KEY
from fleetvitals.operators.catalog import STANDARD_SUFFIX
from fleetvitals.sources.bundle_table import BundleTable
from fleetvitals.sources.log_files import BOOKMARK

# Bundle files can be nested at any depth under SITE/YYYYMMDD or SITE/YYYYMMDD_SUFFIX.
DATED_FOLDER_PATTERN = r"\A[^/]+/[0-9]{8}(?:_[^/]*)?/"
_ALERT_LOG_PATTERN = rf"{DATED_FOLDER_PATTERN}[^/]+/([^/]+)/alert_\1\.log\z"

# Alert logs store a `bookmark` instead of `content`. Logs and previously modified files each get their own
# `shelf` partition, so further changes to them do not rewrite the other files.
FILES = BundleTable(
    "ingested/bundle_files",
    f"""site string, snapshot string, shelf string, path string, modified_at timestamp_ntz, n_bytes bigint,
    content binary, bookmark {BOOKMARK}""",
    order=["path"],
    format="parquet",
    folders=[*BUNDLE_KEY, "shelf"],
    small_files=True,
)
# Each line range of a log is a partition, keyed by its starting byte offset. Its lines are read in order.
LOG_LINES = BundleTable(
    "ingested/alert_lines",
    "site string, snapshot string, log string, start bigint, line_no bigint, line string",
    format="parquet",
    folders=[*BUNDLE_KEY, "log", "start"],
    clustered=True,
    small_files=True,
)
INGESTED_TABLES = {"bundle_files": FILES, "alert_lines": LOG_LINES}


def with_path_columns(files: DataFrame) -> DataFrame:
    """Derive `site`, `snapshot` and `suffix` from `path`, plus `log` (FOLDER/SERVER/INSTANCE) for alert logs."""
    bundle_dir = split_part("path", lit("/"), lit(2))
    log_dir = substring_index(substring_index("path", "/", 4), "/", -3)
    return files.withColumns(
        {
            "site": substring_index("path", "/", 1),
            "snapshot": left(bundle_dir, lit(8)),
            "suffix": when(length(bundle_dir) > 8, substr(bundle_dir, lit(10))),
            "log": when(col("path").rlike(_ALERT_LOG_PATTERN), log_dir),
        }
    )


def as_input_table(name: str, df: DataFrame, suffix: str | None) -> DataFrame:
    """Convert stored rows to the input table `name`, filtering by `suffix` and normalizing it to the standard one."""
    dir_suffix = "/" if suffix is None else f"_{suffix}/"
    if name == "alert_lines":
        lines = df.where(substr("log", lit(9)).startswith(dir_suffix))
        return lines.withColumn(
            "instance_name", substring_index("log", "/", -1)
        ).select(*LOG_KEY, "line_no", "line")
    prefix = regexp_extract("path", r"\A[^/]+/[0-9]{8}", 0)
    relative_path = substr("path", length(prefix) + len(dir_suffix) + 1)
    return df.where(
        (prefix != "") & col("path").startswith(concat(prefix, lit(dir_suffix)))
    ).select(
        concat(prefix, lit(f"_{STANDARD_SUFFIX}/"), relative_path).alias("path"),
        "modified_at",
        "content",
    )
