"""Small hand-built test tables that cover edge cases.

All sites, log lines, findings and corrupt files are synthetic. Site 'odd' holds cases with explicit
expected results in the tests; site 'fuzz' holds seeded random rows for the SQL comparison.
"""

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path

from fleetvitals.sources.schemas import SPACE_VIEWS

MB = 2**20
JANUARY = "20250110"
MARCH = "20250310"
MAY = "20250510"
NOW = dt.datetime(2025, 3, 10, 12)
# This local time does not exist in the tests' session time zone: it falls in the daylight saving gap.
DST_GAP_TIME = dt.datetime(2025, 3, 9, 2, 30, 5)
SPECIAL_CHARS_SITE = "Zür ich=100%"

EDGE_CASE_CAPTURE = {"site": "odd", "snapshot": MARCH, "db_name": "shop"}
FUZZ_CAPTURES = [
    {"site": "fuzz", "snapshot": snapshot, "db_name": db_name}
    for snapshot in (JANUARY, MARCH, MAY)
    for db_name in "ab"
]

ALERT_LOG = """ORA-12000: before any header
2025-02-01T00:00:00.120000+08:00
ORA-12170: connect timeout
2025-02-05T09:00:00.000000+08:00
ORA-00600: internal error
2025-03-09T02:30:05-03:00
Warning: disk "a,b" is slow

　  retry�ing\t
2025-02-05T11:00:00.000000+08:00
WARNING: resync completed successfully
2025-13-05T12:00:00.000000+08:00
ORA-12170: connect timeout
2025-06-21T00:00:00Z WARNING: in the header only
2025-06-21T00:00:00
ORA-12170: connect timeout
Mon Jun 20 23:59:59 2025
ORA-12170: connect timeout"""

WRAPPED_SPOOL = """SQL> select ...
OWNER      OBJECT_TYPE    COUNT(*)
---------- ------------ ----------
APP        VIEW                  3

OWNER      OBJECT_TYPE    COUNT(*)
---------- ------------ ----------
SÄLES      MATERIALIZED         12
           VIEW

2 rows selected.
"""

FILESYSTEMS = """Filesystem  Size Used Avail Use% Mounted on
/dev/sda1    50G  35G   15G  70% /
/dev/mapper/long_name
            200G 142G   58G  71% /data
/dev/sdb1    10G   9G    1G  90% /mnt/two words
proc           0    0     0    - /proc
"""

WORKLOAD_REPORT = """
<table summary="This table displays instance efficiency percentages"><tr><td>Buffer  Hit %:</td><td> 99.5</td></tr>
</table><table summary="Something else"><tr><td>ignored</td></tr></table>
<!-- <table summary="This table displays host information"><tr><td>retired</td></tr></table> -->
<TABLE SUMMARY='This table displays host information'>
<tr><th>Host</th><th>CPUs</th><th>Cores</th></tr><tr><td><b>h</b> 1 &amp; 2</td><td>8</td><td>&nbsp;</td></tr>
"""

FINDINGS = r"""Preamble.
> **WARNING: db\_size**
> Growth is high. ![](media/chart.PNG)

TIP: asm
First text.

caution: ASM
---
Add a disk.
"""

CLUSTER_RESOURCES = """   ONLINE OFFLINE before any resource
res.b
      1   ONLINE  INTERMEDIATE node1
      2   ONLINE  OFFLINE
res.a\r
          ONLINE  ONLINE       node1\r
          OFFLINE OFFLINE\r
"""

Tables = dict[str, list[dict]]


def bundle_path(site: str, snapshot: str, relative_path: str) -> str:
    return f"{site}/{snapshot}_healthcheck_19C/{relative_path}"


def write_files(root: Path, files: dict[str, bytes]) -> None:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)


def file_row(
    site: str, snapshot: str, relative_path: str, content: str | bytes | None
) -> dict:
    encoded = content.encode() if isinstance(content, str) else content
    return {
        "path": bundle_path(site, snapshot, relative_path),
        "modified_at": NOW,
        "content": encoded,
    }


def instance_row(
    site: str, server: str, instance_name: str, db_name: str, db_role: str | None = None
) -> dict:
    return {
        "site": site,
        "server": server,
        "instance_name": instance_name,
        "db_name": db_name,
        "db_role": db_role,
        "is_standby": server == "DR",
        "runs_db_checks": server == "NODE1",
        "has_crs": server != "NODE2",
    }


def log_rows(
    site: str, snapshot: str, instance_name: str, text: str, step: int = 1
) -> list[dict]:
    log_key = {"site": site, "snapshot": snapshot, "instance_name": instance_name}
    return [
        log_key | {"line_no": i * step, "line": line}
        for i, line in enumerate(text.split("\n"), start=1)
    ]


def _add_edge_case_files(tables: Tables) -> None:
    tables["topology"] += [
        instance_row("odd", "NODE1", "shop1", "shop", "operating"),
        instance_row("odd", "NODE2", "shop2", "shop"),
        instance_row("odd", "DR", "shopdr", "shop"),
        instance_row("odd", "NODE1", "ware1", "ware"),
        instance_row("ghost", "NODE1", "never1", "never"),
        instance_row(SPECIAL_CHARS_SITE, "NODE1", "x1", "x"),
    ]
    hours = ",".join(f"{hour:02d}" for hour in range(24))
    march_files = {
        "NODE1/shop1/alert_shop1.log": None,
        "NODE2/shop2/alert_shop2.log": None,
        "NODE1/shop1/invalid_objects.txt": WRAPPED_SPOOL,
        "NODE1/shop1/dba_data_files.txt": " 112.5\r\n",
        "NODE1/shop1/dba_segments.txt": "SUM(GB)\n-------\n     90\n",
        "NODE1/ware1/dba_data_files.txt": "5",
        "NODE1/ware1/dba_segments.txt": "101.005",
        "NODE1/shop1/tablespace_2.txt": "NAME  PCT\n----- ---\nEDGE   80\nFULL  100\nODD   n/a\nOVER   81\n",
        "NODE1/shop1/check_if_sync.txt": "DB T PRI SBY GAP\n-- - --- --- ---\nX  1  10   8   2\nX  2   7   7   0\n",
        "NODE1/shop1/check_backup.txt": "\nno rows selected\n",
        "NODE1/shop1/controlfile.txt": b"NAME\n----\n\xff\xfe\n",
        "NODE1/shop1/ASM.txt": "",
        "NODE1/ware1/ASM.txt": "NAME PCT\n---- ---\nDATA  99\n",
        "NODE1/shop1/awrrpt_1_8_9.html": "",
        "NODE1/shop1/awrrpt_1_9_10.html": WORKLOAD_REPORT,
        "NODE1/shop1/awrrpt_2_10_11.html": "written on another node",
        "NODE1/FS.txt": FILESYSTEMS,
        "NODE1/crs.txt": CLUSTER_RESOURCES,
        "NODE1/lstnr.txt": 'Instance "shop1", status READY\nInstance "ware1", status BLOCKED\n',
        "DR/crs.txt": b"\xff",
        "findings.md": FINDINGS,
        "switches.csv": f'NAME,DAY,{hours}\n"A,""B""",05-mar-25,{hours}\nX,30-FEB-25,{hours}\nX,06-MAR-25,1\n',
        "NODE1/too/deep/FS.txt": FILESYSTEMS,
    }
    january_files = {
        "NODE1/shop1/dba_data_files.txt": "100",
        "NODE1/shop1/dba_segments.txt": "1e2",
        "NODE1/ware1/dba_data_files.txt": "0",
        "NODE1/ware1/dba_segments.txt": "100.",
    }
    for snapshot, files in {MARCH: march_files, JANUARY: january_files}.items():
        tables["bundle_files"] += [
            file_row("odd", snapshot, path, content) for path, content in files.items()
        ]
    tables["bundle_files"] += [
        file_row("unlisted", MAY, "notes.txt", "no topology, and no other bundle"),
        file_row(SPECIAL_CHARS_SITE, "00000001", "NODE1/FS.txt", FILESYSTEMS),
        file_row("odd", "2025", "NODE1/FS.txt", FILESYSTEMS),
    ]
    # Widely spaced line numbers make nearly every block span a chunk boundary. Every line is duplicated.
    tables["alert_lines"] += (
        log_rows("odd", MARCH, "shop1", ALERT_LOG, step=5000)[::-1] * 2
    )
    tables["alert_lines"] += log_rows(SPECIAL_CHARS_SITE, "00000001", "x1", ALERT_LOG)
    sheet_key = {"site": "odd", "snapshot": MARCH, "sheet_name": "SHOP1"}
    tables["alert_reviews"] += [
        sheet_key | {"row_no": 1, "message": r"one\ntwo", "impact": "low to high"},
        sheet_key | {"row_no": 2},
        sheet_key
        | {
            "snapshot": JANUARY,
            "row_no": 1,
            "message": "ORA-1: connect timeout",
            "impact": "follow up",
        },
    ]


def _add_edge_case_views(tables: Tables) -> None:
    diskgroups = [
        {"name": "HALF", "total_mb": 20000, "free_mb": 19799},
        {"name": "ZERO", "total_mb": 0, "free_mb": 0},
        None,
    ]
    tables["db_captures"].append(
        EDGE_CASE_CAPTURE
        | {
            "collected_at": NOW,
            "resetlogs_change": 2,
            "diskgroups": diskgroups,
            "snap_ids": [3, None, 9],
        }
    )
    instance_key = EDGE_CASE_CAPTURE | {"inst_id": 1}
    idle_session = instance_key | {
        "serial": 1,
        "status": "INACTIVE",
        "paddr": "P",
        "logon_time": DST_GAP_TIME,
    }
    for sid, seconds in enumerate([59, 60, 3599, 3600, 3780, 86400, None], start=1):
        tables["db_sessions"].append(
            idle_session | {"sid": sid, "last_call_et": seconds}
        )
    for sid, blocker in {
        20: 1,
        21: 20,
        22: 21,
        30: 999,
        40: 41,
        41: 40,
        42: 40,
        50: 50,
    }.items():
        tables["db_sessions"].append(
            instance_key | {"sid": sid, "serial": 1, "blocking_session": blocker}
        )
    tables["instance_views"].append(
        instance_key | {"view_name": "processes", "address": "P"}
    )

    for file_id, (name, is_temp) in enumerate(
        [("EDGE", False), ("FULL", False), ("TEMP", True)], start=1
    ):
        file_key = {
            "file_id": file_id,
            "file_name": name.lower(),
            "tablespace_name": name,
        }
        tables["data_files"].append(
            EDGE_CASE_CAPTURE
            | file_key
            | {"is_temp": is_temp, "bytes": 100 * MB, "autoextensible": "NO"}
        )
        view_names = ["tempfile_ids"] if is_temp else ["datafile_names", "tablespaces"]
        tables["space_views"] += [
            EDGE_CASE_CAPTURE | file_key | {"view_name": view} for view in view_names
        ]
    free_extent = {
        "view_name": "free_space",
        "tablespace_name": "EDGE",
        "file_id": 1,
        "bytes": 10 * MB,
    }
    tables["space_views"] += [EDGE_CASE_CAPTURE | free_extent] * 2

    base_log = EDGE_CASE_CAPTURE | {"resetlogs_change": 2, "first_time": DST_GAP_TIME}
    for thread_no, sequence_no, applied in [
        (1, 5, "YES"),
        (1, 8, "YES"),
        (1, 10, "NO"),
        (2, 3, None),
        (2, 4, "NO"),
    ]:
        log = base_log | {
            "thread_no": thread_no,
            "sequence_no": sequence_no,
            "applied": applied,
        }
        tables["archived_logs"] += [log, log]


def _add_fuzzed_files(tables: Tables, rng: random.Random) -> None:
    def random_text(tokens: list[str], max_tokens: int) -> str:
        return "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))

    def random_lines(tokens: list[str], max_tokens: int) -> str:
        return "".join(
            random_text(tokens, max_tokens) + rng.choice(["\n", "\n", "\r\n", "\r"])
            for _ in range(rng.randint(0, 9))
        )

    cells = [
        "a",
        "é",
        "😀",
        "81",
        ".5",
        "COMPLETED",
        " ",
        "  ",
        "   ",
        "\t",
        " ",
        "-",
        "SQL>",
        "1e999",
    ]
    markdown_tokens = [
        "TIP: asm",
        "note:crs",
        "**Warning: AWR\\_1**",
        "> ",
        ">",
        "**",
        "\n",
        "\r\n",
        " ",
        "---",
        "x",
        "é",
    ]
    crs_tokens = [
        "res.a",
        "res.b",
        " ",
        "  ",
        "\t",
        "1 ",
        " ONLINE ",
        " OFFLINE ",
        "ONLINE",
        "ONLINEX",
    ]
    counts = ["0", "7", " 12 ", '"3"', '" 4 "', "", "###", "-1", "1" * 19]
    days = ["29-FEB-24", "29-FEB-25", "01-dec-99", "1-MAY-25"]
    csv_header = ",".join(["NAME", ' "DAY" ', *(f"{hour:02d}" for hour in range(24))])
    spools = [
        "tablespace_2.txt",
        "ASM.txt",
        "check_backup.txt",
        "check_if_sync.txt",
        "dba_segments.txt",
    ]
    for i in range(12):
        server, instance_name = f"NODE{i + 1}", f"i{i}"
        tables["topology"].append(
            instance_row("fuzz", server, instance_name, "ab"[i % 2])
            | {"is_standby": i == 0}
        )
        for snapshot in (JANUARY, MARCH, MAY):
            day_rows = [
                ",".join([rng.choice(["A", "", '"x,y"']), rng.choice(days)])
                + "".join(
                    f",{count}"
                    for count in rng.choices(counts, k=rng.choice([23, 24, 24, 25]))
                )
                for _ in range(4)
            ]
            files = {
                f"{server}/FS.txt": random_lines(
                    ["a ", "71% ", "%9%\t", "b　", "- - "], 7
                ),
                f"{server}/crs.txt": random_lines(crs_tokens, 4)
                + random_lines(crs_tokens, 4),
                f"{instance_name}.csv": "\r\n".join([csv_header, *day_rows]),
            }
            for spool in spools:
                separator = random_text(["-", "---", "-- ", "--- ", " ", "\t"], 9)
                files[f"{server}/{instance_name}/{spool}"] = (
                    f"{random_text(cells, 8)}\n{separator}\n{random_lines(cells, 9)}"
                )
            tables["bundle_files"] += [
                file_row("fuzz", snapshot, path, content)
                for path, content in files.items()
            ]
        document = random_text([*markdown_tokens, "![](media/a.jpg)", "b.Jpeg)"], 40)
        path = rng.choice(["findings.md", "template_findings.md"])
        tables["bundle_files"].append(
            file_row("fuzz", f"202401{i + 10}", path, document)
        )


def _add_fuzzed_logs(tables: Tables, rng: random.Random) -> None:
    def random_header() -> str:
        ts = DST_GAP_TIME + dt.timedelta(seconds=300 * rng.randint(-15, 15))
        iso = ts.isoformat() + rng.choice(["", "Z", ".5+01:00", "-03:00", " x", "9"])
        legacy = (
            rng.choice(
                ["Sun Mar  9", "mon MAR 09", "Tue Mar 9", "Xyz Mar 9", "Sun Feb 30"]
            )
            + f" {ts:%T} 2025"
        )
        return rng.choice(
            [iso, iso, iso, legacy, f"{legacy} (resumed)", "2025-03-09T24:00:00"]
        )

    def random_message() -> str:
        job = " ".join(rng.choices(["red", "green", "blue"], k=3))
        fixed_messages = [
            "ora-731 x",
            "ORA-00731",
            "ORA-1234567",
            "Fatal NI 7",
            "completed successfully",
            "�",
            " ",
            "a\rb",
        ]
        return rng.choice(
            [*fixed_messages, f"Warning: job {job}", f"Warning: job {job}", "routine"]
        )

    for snapshot in (JANUARY, MARCH):
        for instance_name in ("i0", "i1"):
            line_no = -20
            for _ in range(500):
                line_no += rng.choice([1, 1, 1, 2, 3000, 50000])
                line = random_header() if rng.random() < 0.45 else random_message()
                row = {
                    "site": "fuzz",
                    "snapshot": snapshot,
                    "instance_name": instance_name,
                    "line_no": line_no,
                    "line": line,
                }
                tables["alert_lines"] += [row] * rng.choice([1, 1, 2])


def _add_fuzzed_views(tables: Tables, rng: random.Random) -> None:
    def choice_or_null(*values: object) -> object:
        return rng.choice([None, *values])

    def random_ts() -> dt.datetime:
        return DST_GAP_TIME + dt.timedelta(seconds=300 * rng.randint(-20, 20))

    for capture_index, capture in enumerate(FUZZ_CAPTURES):
        tables["db_captures"].append(
            capture
            | {
                "collected_at": NOW + dt.timedelta(hours=capture_index),
                "resetlogs_change": 1,
            }
        )
        for row_id in rng.sample(range(40), 30):
            instance_key = capture | {"inst_id": row_id % 2 + 1}
            file_key = {"tablespace_name": rng.choice("xyz"), "file_id": row_id // 2}
            file_key["file_name"] = choice_or_null(f"f{row_id // 3}")
            tables["db_sessions"].append(
                instance_key
                | {
                    "sid": row_id // 2,
                    "serial": 123456789,
                    "blocking_instance": choice_or_null(1, 2),
                }
                | {"blocking_session": choice_or_null(*range(22))}
                | {
                    "wait_class": choice_or_null("", "odd"),
                    "seconds_in_wait": choice_or_null(-1, 0, 0, 10**12),
                }
            )
            parameter = {
                "view_name": "parameters",
                "param_name": choice_or_null(*"pqrstu"),
                "param_value": choice_or_null("", "1", "a"),
            }
            tables["instance_views"].append(instance_key | parameter)
            tables["db_objects"].append(
                capture
                | {
                    "object_id": row_id,
                    "owner": "o",
                    "object_name": f"n{capture_index}",
                    "object_type": choice_or_null("INDEX", "VIEW"),
                }
                | {
                    "status": choice_or_null("VALID", "INVALID"),
                    "segment_bytes": choice_or_null(0, MB),
                    "tablespace_name": choice_or_null("x"),
                }
            )
            tables["data_files"].append(
                capture
                | file_key
                | {
                    "is_temp": row_id % 2 == 1,
                    "bytes": choice_or_null(0, 3 * MB, 8 * MB),
                    "maxbytes": choice_or_null(0, 16 * MB),
                }
                | {"autoextensible": choice_or_null("YES", "NO", "yes")}
            )
            sizes = {
                "bytes": choice_or_null(MB // 2, 5 * MB),
                "maxextend": choice_or_null(0, 1024),
                "bytes_cached": choice_or_null(0, MB),
            }
            view_names = rng.choices(list(SPACE_VIEWS), k=4)
            tables["space_views"] += [
                capture | file_key | sizes | {"view_name": view} for view in view_names
            ]
            tables["backup_jobs"].append(
                capture
                | {
                    "job_id": row_id,
                    "start_time": choice_or_null(random_ts(), random_ts()),
                    "end_time": choice_or_null(random_ts(), random_ts()),
                }
                | {
                    "status": choice_or_null("COMPLETED", "FAILED", "RUNNING"),
                    "input_type": choice_or_null("DB FULL", "ARCHIVELOG"),
                }
            )
            tables["archived_logs"].append(
                capture
                | {
                    "resetlogs_change": rng.choice([1, 1, 1, 2]),
                    "thread_no": rng.choice([1, 2]),
                }
                | {
                    "sequence_no": 4096 * rng.randint(0, 4) + rng.randint(-2, 2),
                    "applied": choice_or_null("YES", "YES", "NO"),
                }
                | {
                    "first_time": random_ts(),
                    "completion_time": choice_or_null(random_ts()),
                }
                | {"blocks": choice_or_null(7, 9), "block_size": choice_or_null(512)}
            )


def build_edge_case_tables() -> Tables:
    """Return the rows of every table as dictionaries. Omitted columns are null."""
    tables: Tables = defaultdict(list)
    rng = random.Random(7)
    _add_edge_case_files(tables)
    _add_edge_case_views(tables)
    _add_fuzzed_files(tables, rng)
    _add_fuzzed_logs(tables, rng)
    _add_fuzzed_views(tables, rng)
    return tables
