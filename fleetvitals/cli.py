"""Health checks for a fleet of databases."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetvitals.functions.times import DateRange
from fleetvitals.jobs.extract import unpack_carried_files
from fleetvitals.jobs.health_check import MODES, review_status, run_health_check
from fleetvitals.jobs.ingest import ingest_bundles
from fleetvitals.jobs.manual_inputs import own_inputs, stored_inputs
from fleetvitals.jobs.packaging import verify_archives
from fleetvitals.jobs.team_templates import seed_from_templates
from fleetvitals.operators import verdicts
from fleetvitals.operators.alert_logs import DEFAULT_RULE, NotableRule
from fleetvitals.operators.catalog import STANDARD_SUFFIX, current_bundles
from fleetvitals.plans.index import QUERIES
from fleetvitals.session import build_session
from fleetvitals.sources.fleet import Fleet
from fleetvitals.sources.versioned_table import superseded_folders

# Options of `run` that are forwarded to the query if it accepts them.
_QUERY_OPTIONS = {
    "dest": "folder for the tables that the query stores",
    "start": "first day of the alerts to keep",
    "end": "last day of the alerts to keep",
    "mode": "run only one stage of a job",
    "score_from": "first snapshot whose alerts are rated instead of learned from, as YYYYMMDD",
    "since": "merge or pack only the snapshots from this one on, as YYYYMMDD",
    "every": "keep a stream running, with a batch this often, such as '5 minutes'",
}
# Required by any query that accepts them, since no default date would suit every user.
_DATE_OPTIONS = {"start", "end", "score_from"}
_TEMPLATES_HELP = "folder that holds findings/SITE.md and reviews/site=SITE/"


def _option_to_flag(option: str) -> str:
    return "--" + option.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument("--tables", required=True, help="folder of the input tables")
    bundles = argparse.ArgumentParser(add_help=False, parents=[tables])
    bundles.add_argument(
        "--dest",
        required=True,
        help="folder for extracts, hand-edited inputs and reports",
    )
    bundles.add_argument(
        "--suffix",
        default=STANDARD_SUFFIX,
        help="what follows YYYYMMDD_ in a bundle's folder name",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--out",
        help="write the whole result to this new Parquet folder instead of showing its start",
    )

    parser = argparse.ArgumentParser(prog="fleetvitals", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    commands.add_parser("list", help="list the queries").set_defaults(
        action=_list_queries
    )

    ingest = commands.add_parser(
        "ingest",
        parents=[tables],
        help="add collected bundle folders to the input tables",
    )
    ingest.add_argument(
        "--bundles", required=True, help="folder that holds one folder per site"
    )
    ingest.add_argument(
        "--time-zone",
        default="UTC",
        help="zone whose wall clock gives the times of the files",
    )
    ingest.add_argument(
        "--reread-logs",
        action="store_true",
        help="read a log that has grown from its start again",
    )
    ingest.set_defaults(action=_run_ingest)

    seed = commands.add_parser(
        "seed",
        parents=[bundles, output],
        help="prepare findings and reviews from templates",
    )
    seed.add_argument("--templates", required=True, help=_TEMPLATES_HELP)
    seed.set_defaults(action=_run_seed)

    check = commands.add_parser(
        "health-check",
        parents=[bundles, output],
        help="extract and report on every site",
    )
    check.add_argument("--mode", choices=MODES, default="both")
    check.add_argument(
        "--start", help="first day of the alerts to keep, as YYYYMMDD or YYYY-MM-DD"
    )
    check.add_argument("--end", help="last day of the alerts to keep")
    check.add_argument(
        "--keywords",
        nargs="+",
        default=DEFAULT_RULE.keywords,
        help="what makes an alert notable",
    )
    check.add_argument(
        "--ignore",
        nargs="*",
        default=DEFAULT_RULE.ignore,
        help="what marks an alert as noise",
    )
    check.add_argument("--tablespace-percent", type=int, default=80)
    check.add_argument("--asm-percent", type=int, default=80)
    check.add_argument("--filesystem-percent", type=int, default=70)
    check.add_argument(
        "--documents",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="write Markdown too",
    )
    check.add_argument(
        "--originals",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="copy raw captures",
    )
    check.add_argument(
        "--templates", help=f"{_TEMPLATES_HELP}; without it, blank forms are seeded"
    )
    check.add_argument(
        "--alert-store",
        help="folder that keeps assembled logs, for reruns with other dates",
    )
    check.set_defaults(action=_run_health_check)

    status = commands.add_parser(
        "review-status", parents=[output], help="show what reviewers have edited so far"
    )
    status.add_argument("--dest", required=True, help="folder of a health check")
    status.set_defaults(
        action=lambda args: _write_or_show(
            review_status(build_session(), args.dest), args
        )
    )

    run = commands.add_parser("run", parents=[tables, output], help="run one query")
    run.add_argument("query", choices=QUERIES, metavar="QUERY")
    for option, help_text in _QUERY_OPTIONS.items():
        run.add_argument(_option_to_flag(option), help=help_text)
    run.set_defaults(action=_run)

    verify = commands.add_parser(
        "verify-archives", parents=[output], help="compare archives with their manifest"
    )
    verify.add_argument(
        "--dest", required=True, help="folder that holds archives/ and manifest/"
    )
    verify.set_defaults(action=_run_verify_archives)

    superseded = commands.add_parser(
        "superseded", help="list the folders of a history or state table that can go"
    )
    superseded.add_argument(
        "table", help="the table's folder, which holds the folders version=N"
    )
    superseded.set_defaults(
        action=lambda args: print(
            *superseded_folders(build_session(), args.table), sep="\n"
        )
    )
    return parser


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _load_fleet(args: argparse.Namespace) -> Fleet:
    return Fleet.at(build_session(), args.tables, args.suffix or None)


def _run_ingest(args: argparse.Namespace) -> None:
    ingest_bundles(
        build_session(),
        args.bundles,
        args.tables,
        args.time_zone,
        resume_logs=not args.reread_logs,
    )


def _run_seed(args: argparse.Namespace) -> None:
    files, reviews = map(_load_fleet(args).table, ["bundle_files", "alert_reviews"])
    seed_from_templates(
        current_bundles(files), own_inputs(files, reviews), args.templates, args.dest
    )
    _write_or_show(stored_inputs(current_bundles(files), args.dest), args)


def _run_health_check(args: argparse.Namespace) -> None:
    if args.mode != "generate":
        DateRange.parse(args.start, args.end)
    checks = [
        verdicts.tablespace_check(args.tablespace_percent),
        verdicts.backup_check(),
        verdicts.standby_check(),
        verdicts.asm_check(args.asm_percent),
        verdicts.filesystem_check(args.filesystem_percent),
    ]
    fleet = _load_fleet(args)
    rule = NotableRule(args.keywords, args.ignore)
    options = {
        name: getattr(args, name)
        for name in ("mode", "documents", "templates", "alert_store")
    }
    overview = run_health_check(
        fleet, args.dest, args.start, args.end, rule=rule, checks=checks, **options
    )
    if args.originals and args.mode != "generate":
        unpack_carried_files(current_bundles(fleet.table("bundle_files")), args.dest)
    _write_or_show(overview, args)


def _run(args: argparse.Namespace) -> None:
    query = QUERIES[args.query]
    options = {
        name: getattr(args, name) for name in _QUERY_OPTIONS if getattr(args, name)
    }
    query_params = inspect.signature(query).parameters.keys()
    if unknown := sorted(options.keys() - query_params):
        raise ValueError(f"{args.query} does not take {_option_to_flag(unknown[0])}")
    if missing := sorted((_DATE_OPTIONS & query_params) - options.keys()):
        raise ValueError(
            f"{args.query} needs {' and '.join(map(_option_to_flag, missing))}"
        )
    _write_or_show(query(build_session(), args.tables, **options), args)


def _run_verify_archives(args: argparse.Namespace) -> None:
    results = verify_archives(build_session(), args.dest).drop("members")
    if results.isEmpty():
        raise ValueError(f"{args.dest} holds no manifest of archives")
    _write_or_show(results.orderBy("status", "archive"), args)
    if not results.where("status != 'OK'").isEmpty():
        raise SystemExit(1)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with an error message on invalid arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fleetvitals").setLevel(logging.INFO)
    try:
        args.action(args)
    except ValueError as error:
        parser.error(str(error))
