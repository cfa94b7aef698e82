"""Incident job that writes each site's incidents and their signal timelines as CSV under `dest`."""

from functools import reduce

from pyspark.sql import DataFrame

from fleetvitals.jobs.histories import get_latest_backup_states
from fleetvitals.jobs.parallel import run_together
from fleetvitals.operators.alert_logs import DEFAULT_RULE, NotableRule, notable_events
from fleetvitals.operators.alert_trends import alert_storms, deduplicate_events
from fleetvitals.operators.backups import failed_backups
from fleetvitals.operators.incidents import (
    summarize_incidents,
    build_signals,
    with_incidents,
)
from fleetvitals.operators.log_switches import log_switch_spikes
from fleetvitals.session import smaller_scan_tasks
from fleetvitals.sources.bundle_table import BundleTable
from fleetvitals.sources.fleet import Fleet
from fleetvitals.sources.staging import Staging

# To group log lines into chunks, each scan task sorts its entire input and holds two copies of each line's key plus
# its text. That takes several times the memory per input byte of other scans, so use smaller input partitions.
LOG_SCAN_FACTOR = 8

INCIDENTS = BundleTable(
    "incidents",
    """site string, db_name string, start_ts timestamp_ntz, end_ts timestamp_ntz, n_storms bigint,
    n_failed_backups bigint, n_spikes bigint, n_instances bigint, n_events bigint, top_message string""",
    order=["db_name", "start_ts"],
    folders=["site"],
)
TIMELINES = BundleTable(
    "incident_timelines",
    """site string, db_name string, incident_start timestamp_ntz, start_ts timestamp_ntz, end_ts timestamp_ntz,
    signal string, instance_name string, job_id bigint, n_events bigint, message string""",
    order=["db_name", "start_ts", "end_ts", "signal", "instance_name", "job_id"],
    folders=["site"],
)


def build_fleet_signals(fleet: Fleet, rule: NotableRule = DEFAULT_RULE) -> DataFrame:
    """Build the incident signals for all databases, deduplicated across snapshots."""
    with smaller_scan_tasks(fleet.spark, LOG_SCAN_FACTOR):
        storms = alert_storms(
            deduplicate_events(notable_events(fleet.table("alert_lines"), rule=rule))
        )
    failures = failed_backups(get_latest_backup_states(fleet.table("backup_jobs")))
    return build_signals(
        storms,
        failures,
        log_switch_spikes(fleet.table("archived_logs")),
        fleet.table("topology"),
    )


def record_incidents(
    fleet: Fleet,
    dest: str,
    max_gap_seconds: int = 600,
    rule: NotableRule = DEFAULT_RULE,
) -> DataFrame:
    """Overwrite the incident and timeline partitions of only the sites in `fleet`, and return their incidents."""
    site_dfs = [
        fleet.table(name).select("site")
        for name in ("topology", "backup_jobs", "archived_logs")
    ]
    with Staging(fleet.spark) as stage:
        sites, timeline = run_together(
            fleet.spark,
            lambda: stage(reduce(DataFrame.union, site_dfs).distinct()),
            lambda: stage(
                with_incidents(stage(build_fleet_signals(fleet, rule)), max_gap_seconds)
            ),
        )
        run_together(
            fleet.spark,
            lambda: INCIDENTS.replace(summarize_incidents(timeline), dest, sites),
            lambda: TIMELINES.replace(timeline, dest, sites),
        )
        return INCIDENTS.read(fleet.spark, dest, sites)
