"""Schemas of the input tables and of the system views they contain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CAPTURE_SCHEMA = "site string, snapshot string, db_name string"

TABLES = {
    "topology": """
        site string, server string, instance_name string, db_name string, inst_id bigint,
        db_role string, is_standby boolean, runs_db_checks boolean, has_crs boolean""",
    "bundle_files": "path string, modified_at timestamp_ntz, content binary",
    "alert_lines": "site string, snapshot string, instance_name string, line_no bigint, line string",
    "alert_reviews": """
        site string, snapshot string, sheet_name string, row_no bigint, message string,
        impact string, recommendation string, ticket string""",
    "db_captures": f"""
        {_CAPTURE_SCHEMA}, collected_at timestamp_ntz, db_unique_name string, database_role string,
        log_mode string, open_mode string, resetlogs_change bigint,
        controlfiles array<struct<
            inst_id: bigint, status: string, name: string, is_recovery_dest_file: string,
            block_size: bigint, file_size_blks: bigint>>,
        logs array<struct<
            inst_id: bigint, group_no: bigint, thread_no: bigint, sequence_no: bigint,
            bytes: bigint, archived: string, status: string>>,
        logfiles array<struct<inst_id: bigint, group_no: bigint, type: string, member: string>>,
        diskgroups array<struct<
            name: string, state: string, type: string, total_mb: bigint, free_mb: bigint,
            required_mirror_free_mb: bigint, usable_file_mb: bigint>>,
        disks array<struct<
            group_number: bigint, disk_number: bigint, state: string, path: string,
            total_mb: bigint, free_mb: bigint, name: string>>,
        snap_ids array<bigint>""",
    "db_sessions": f"""
        {_CAPTURE_SCHEMA}, inst_id bigint, sid bigint, serial bigint, username string, status string,
        blocking_instance bigint, blocking_session bigint, wait_class string, event string,
        seconds_in_wait bigint, sql_id string, sql_address string, last_call_et bigint,
        logon_time timestamp_ntz, machine string, port bigint, program string, paddr string""",
    "instance_views": f"""
        {_CAPTURE_SCHEMA}, inst_id bigint, view_name string, instance_name string, host_name string,
        logins string, startup_time timestamp_ntz, param_name string, param_type string,
        param_value string, address string, sql_text string, sid bigint, serial bigint,
        username string, message string, sofar bigint, totalwork bigint, elapsed_seconds bigint,
        time_remaining bigint, object_id bigint, os_user_name string""",
    "data_files": f"""
        {_CAPTURE_SCHEMA}, is_temp boolean, file_id bigint, file_name string, tablespace_name string,
        bytes bigint, maxbytes bigint, autoextensible string""",
    "space_views": f"""
        {_CAPTURE_SCHEMA}, view_name string, tablespace_name string, file_name string, file_id bigint,
        bytes bigint, maxextend bigint, bytes_cached bigint""",
    "db_objects": f"""
        {_CAPTURE_SCHEMA}, object_id bigint, owner string, object_name string, object_type string,
        status string, tablespace_name string, segment_bytes bigint, table_name string,
        initial_extent bigint, min_extents bigint, max_extents bigint""",
    "archived_logs": f"""
        {_CAPTURE_SCHEMA}, resetlogs_change bigint, thread_no bigint, sequence_no bigint,
        first_time timestamp_ntz, completion_time timestamp_ntz, applied string, blocks bigint,
        block_size bigint""",
    "backup_jobs": f"""
        {_CAPTURE_SCHEMA}, job_id bigint, start_time timestamp_ntz, end_time timestamp_ntz,
        output_device_type string, input_type string, status string, time_taken_display string,
        input_bytes_display string, output_bytes_display string""",
}

# Columns of each view in `instance_views`, excluding the instance key.
INSTANCE_VIEWS = {
    "instances": ["instance_name", "host_name", "logins", "startup_time"],
    "parameters": ["param_name", "param_type", "param_value"],
    "sqlarea": ["address", "sql_text"],
    "processes": ["address"],
    "longops": [
        "sid",
        "serial",
        "username",
        "address",
        "message",
        "sofar",
        "totalwork",
        "elapsed_seconds",
        "time_remaining",
    ],
    "locks": ["sid", "object_id", "username", "os_user_name"],
}

# Columns of each view in `space_views`, excluding the capture key.
SPACE_VIEWS = {
    "tablespaces": ["tablespace_name"],
    "datafile_names": ["file_name"],
    "tempfile_ids": ["file_id"],
    "free_space": ["tablespace_name", "file_id", "bytes"],
    "file_ext": ["file_id", "maxextend"],
    "temp_pool": ["file_id", "bytes_cached"],
}

# Views stored in `db_captures` as arrays of structs.
CAPTURE_VIEWS = ["controlfiles", "logs", "logfiles", "diskgroups", "disks"]


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS blank) WHERE false"
    )
