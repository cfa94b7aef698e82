"""Listings produced by the collection jobs, keyed by spool file name."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetvitals.functions.times import epoch_seconds
from fleetvitals.keys import CAPTURE_KEY
from fleetvitals.operators import backups, objects, redo, sessions, storage, verdicts
from fleetvitals.sources.fleet import Fleet


@dataclass(frozen=True)
class Listing:
    """A query over the fleet and its sort order, where a leading '-' means descending.

    `hidden` lists the columns used only for sorting. If `cluster_wide` is set, an instance's listing
    includes the rows of all instances of its database.
    """

    rows: Callable[[Fleet], DataFrame]
    order: Sequence[str] = ()
    hidden: Sequence[str] = ()
    cluster_wide: bool = False

    @property
    def sort_columns(self) -> list[str]:
        return [key.removeprefix("-") for key in self.order]


def datafile_usage(fleet: Fleet) -> DataFrame:
    views = map(
        fleet.view, ["datafile_names", "free_space", "tempfile_ids", "temp_pool"]
    )
    return storage.datafile_usage(fleet.table("data_files"), *views)


def tablespace_max_usage(fleet: Fleet) -> DataFrame:
    views = map(fleet.view, ["file_ext", "tablespaces", "free_space"])
    return storage.tablespace_max_usage(fleet.table("data_files"), *views)


def locked_objects(fleet: Fleet) -> DataFrame:
    return sessions.locked_objects(
        fleet.view("locks"),
        fleet.table("db_sessions"),
        fleet.view("instances"),
        fleet.table("db_objects"),
    )


def recent_backups(fleet: Fleet, days: int = 4) -> DataFrame:
    return backups.recent_backups(
        fleet.table("backup_jobs"), fleet.table("db_captures"), days
    )


def standby_gap(fleet: Fleet) -> DataFrame:
    return redo.standby_gap(fleet.table("archived_logs"), fleet.table("db_captures"))


def _sum_size_per_capture(fleet: Fleet, size_col: str) -> DataFrame:
    """Return the total size per capture, including captures with no rows to sum."""
    sizes = storage.database_sizes(fleet.table("data_files"), fleet.table("db_objects"))
    return (
        fleet.table("db_captures")
        .join(sizes, CAPTURE_KEY, "left")
        .select(*CAPTURE_KEY, size_col)
    )


SESSION_LISTINGS = {
    "BLOCKING_1": Listing(
        lambda fleet: sessions.blocking_sessions(fleet.table("db_sessions")),
        ["blocking_session"],
        cluster_wide=True,
    ),
    "BLOCKING_2": Listing(
        lambda fleet: sessions.blocked_session_sql(
            fleet.table("db_sessions"), fleet.view("sqlarea")
        ),
        ["-minutes"],
    ),
    "inactive_session": Listing(
        lambda fleet: sessions.inactive_sessions(
            fleet.table("db_sessions"), fleet.view("processes")
        ),
        ["-last_call_et"],
        hidden=["last_call_et"],
    ),
    "LONGOPS": Listing(
        lambda fleet: sessions.long_operations(
            fleet.view("longops"), fleet.view("sqlarea"), fleet.table("db_sessions")
        )
    ),
    "parameter": Listing(lambda fleet: fleet.view("parameters")),
    "session": Listing(
        lambda fleet: sessions.first_session_logon(fleet.table("db_sessions"))
    ),
}

DATABASE_LISTINGS = {
    "dba_data_files": Listing(
        lambda fleet: _sum_size_per_capture(fleet, "physical_gb")
    ),
    "dba_segments": Listing(lambda fleet: _sum_size_per_capture(fleet, "logical_gb")),
    "datafiles": Listing(datafile_usage, ["tablespace_name"]),
    "table_usage": Listing(
        lambda fleet: storage.tablespace_over_threshold(
            fleet.table("data_files"), fleet.view("free_space")
        ),
        ["tablespace_name"],
    ),
    "tablespace_2": Listing(tablespace_max_usage, ["-u_percent"]),
    "tablespace_with_temporaryTBS": Listing(
        lambda fleet: storage.tablespace_allocation(
            fleet.table("data_files"), fleet.table("db_objects")
        )
    ),
    "ASM": Listing(lambda fleet: storage.diskgroup_usage(fleet.view("diskgroups"))),
    "asm_diskgroup": Listing(lambda fleet: fleet.view("disks")),
    "controlfile": Listing(lambda fleet: fleet.view("controlfiles")),
    "dba_indexes": Listing(
        lambda fleet: objects.index_extents(fleet.table("db_objects"))
    ),
    "Vlog": Listing(lambda fleet: fleet.view("logs")),
    "uptime": Listing(
        lambda fleet: sessions.instance_uptime(
            fleet.table("db_captures"), fleet.view("instances")
        )
    ),
    "invalid_objects": Listing(
        lambda fleet: objects.invalid_object_counts(fleet.table("db_objects"))
    ),
    "check_backup": Listing(recent_backups, ["start_time"], hidden=["start_time"]),
    "backup_status": Listing(
        lambda fleet: recent_backups(fleet, days=3),
        ["start_time"],
        hidden=["start_time"],
    ),
    "check_if_sync": Listing(standby_gap),
    "select_all_redo_logs": Listing(
        lambda fleet: redo.redo_log_members(fleet.table("db_captures")),
        ["inst_id", "group_no"],
    ),
    "LOCKED_OBJECTS": Listing(
        locked_objects, ["session_status", "sid"], hidden=["sid"]
    ),
    "archivelog_volume": Listing(
        lambda fleet: redo.archive_volume_daily(
            fleet.table("archived_logs"), fleet.table("db_captures")
        ),
        ["day"],
    ),
}

# Stored alongside the listings, but excluded from the listing count.
DATABASE_TOTALS = {
    "datafile_totals": Listing(
        lambda fleet: storage.datafile_totals(datafile_usage(fleet))
    )
}

# Maps each check kind to the listing it evaluates.
LISTING_BY_CHECK_KIND = {
    "tablespace": "tablespace_2",
    "backup": "check_backup",
    "data_guard": "check_if_sync",
    "asm": "ASM",
}
VIEW_CHECKS = tuple(
    check for check in verdicts.STANDARD_CHECKS if check.kind in LISTING_BY_CHECK_KIND
)


def evaluate_listing_checks(
    bundles: DataFrame,
    topology: DataFrame,
    listings: Mapping[str, DataFrame],
    checks: Sequence[verdicts.Check],
) -> DataFrame:
    """Evaluate checks on typed listings, reporting the fullest tablespace or disk group and earliest backup first."""
    sort_keys = {
        "tablespace": -col("u_percent"),
        "backup": epoch_seconds(col("start_time")),
        "data_guard": col("thread_no"),
        "asm": -col("pct_used"),
    }
    readings = [
        verdicts.table_readings(
            listings[LISTING_BY_CHECK_KIND[check.kind]], check, sort_keys[check.kind]
        )
        for check in checks
    ]
    return verdicts.verdicts(
        bundles, topology, reduce(DataFrame.unionByName, readings), checks
    )
