"""Command-line interface with one subcommand per job, for scheduled or manual runs.

A command exits with 1 when a quality gate, a rule or a health check fails, so that a scheduler can alert.
Results are never truncated: those that scale with the data are written to files, and small ones are printed as CSV.
"""

import csv
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollhouse.analysis.report import build_report, data_profiles
from tollhouse.governance import entitlements, tags
from tollhouse.governance.policies import audit_access, session_user
from tollhouse.governance.sql_access import ReaderSession
from tollhouse.jobs import inventory, layouts, maintenance, tuning
from tollhouse.jobs.build import QualityGateFailed, UnknownRun, repair_build, run_build
from tollhouse.jobs.dashboard import refresh_dashboard
from tollhouse.jobs.dev_slice import ROWS_PER_FILE, SliceConflict, land_slices
from tollhouse.jobs.refresh import refresh_lakehouse
from tollhouse.jobs.release import SlaBreach, check_sla, refresh_release_status
from tollhouse.jobs.replay import replay_rules
from tollhouse.jobs.results import FORMATS, write_results
from tollhouse.jobs.setup import run_setup
from tollhouse.jobs.weather_fetch import land_fetch
from tollhouse.lakehouse import Lakehouse
from tollhouse.models.report import build_estimates
from tollhouse.operators.rules import RuleViolation
from tollhouse.plans import releases
from tollhouse.plans.reconciliation import MAX_QUARANTINE_PCT
from tollhouse.plans.trips import Limits
from tollhouse.session import start_session
from tollhouse.sources.extract import Extract
from tollhouse.sources.files import Location, UnreadablePath
from tollhouse.sources.schemas import OPERATIONAL_SCHEMAS, SchemaConflict
from tollhouse.sources.services import SERVICES
from tollhouse.sources.tables import MissingTable
from tollhouse.streaming.live import refresh_live_tables
from tollhouse.streaming.validate import get_table_limits
from tollhouse.study import STUDY, DateRange

EXPECTED_FAILURES = (
    QualityGateFailed,
    SlaBreach,
    RuleViolation,
    SchemaConflict,
    MissingTable,
    UnreadablePath,
    UnknownRun,
    SliceConflict,
    tags.TagRefused,
)


def setup(lake: Lakehouse, args: Namespace) -> None:
    """Create any missing resources in the environment and load the zone lookup."""
    lake.restore(*args.restore)
    zones = run_setup(lake, args.user or session_user(lake.spark))
    print(f"{zones.inserted_rows} zones loaded, {zones.distinct_ids} known")


def build(lake: Lakehouse, args: Namespace) -> None:
    """Process newly landed trip files and certify a release."""
    run = run_build(lake, args.run_id, args.max_quarantine_pct, args.recheck)
    print(
        f"run {run.run_id}: {run.outcome}; {run.files_registered} files registered, months {run.periods}"
    )


def repair(lake: Lakehouse, args: Namespace) -> None:
    """Rebuild the gold tables and rerun the quality gate for a failed run, without ingesting data."""
    run = repair_build(lake, args.run_id, args.max_quarantine_pct)
    print(f"run {run.run_id}: {run.outcome}; months {run.periods}")


def replay(lake: Lakehouse, args: Namespace) -> None:
    """Update the quality thresholds, revalidate all history from the raw tables, and report reclassified rows."""
    overrides = {
        limit.name: value
        for limit in fields(Limits)
        if (value := getattr(args, limit.name)) is not None
    }
    _export_results(
        lake,
        args,
        {
            "moved rows": replay_rules(
                lake, replace(get_table_limits(lake.table("rule_limits")), **overrides)
            )
        },
    )


def refresh(lake: Lakehouse, args: Namespace) -> None:
    """Refresh all tables without certifying a release, for example after a weather fetch."""
    refresh_lakehouse(lake, args.run_id)
    _print_csv(inventory.published_sizes(lake).orderBy("table_name"))


def live(lake: Lakehouse, args: Namespace) -> None:
    """Refresh the live tables and list the files whose quarantine rate exceeds the threshold."""
    refresh_live_tables(lake)
    _print_csv(lake.read("live_quarantine_rates").filter("over_limit"))


def release(lake: Lakehouse, args: Namespace) -> None:
    """Rebuild the release status from the release log."""
    _print_csv(refresh_release_status(lake, args.source, args.target))


def sla(lake: Lakehouse, args: Namespace) -> None:
    """Fail if registered files have waited over two hours for a release."""
    print(check_sla(lake, args.at).state)


def weather(lake: Lakehouse, args: Namespace) -> None:
    """Write wide-format daily weather records to the landing zone as a new fetch of JSON documents."""
    weather_df = Extract(lake.spark, args.source).read("weather_wide")
    print(
        land_fetch(
            lake, weather_df, DateRange(args.start, args.end), args.fetched_at
        ).path
    )


def dev_slice(lake: Lakehouse, args: Namespace) -> None:
    """Copy a small subset of each trip file to another environment's landing zone."""
    target = Lakehouse(lake.spark, args.root, args.into)
    for service in SERVICES:
        land_slices(target, lake.landing.trips(service), service, args.rows)


def dashboard(lake: Lakehouse, args: Namespace) -> None:
    """Materialize the dashboard datasets for each reader."""
    _print_csv(refresh_dashboard(lake, args.readers).orderBy("reader", "data_set"))


def report(lake: Lakehouse, args: Namespace) -> None:
    """Build the study report from the gold tables, applying the reader's access policies."""
    answers = build_report(lake, args.reader or session_user(lake.spark))
    _export_results(lake, args, {name: answer.rows for name, answer in answers.items()})


def profile(lake: Lakehouse, args: Namespace) -> None:
    """Profile the raw, clean and quarantine tables."""
    _export_results(lake, args, data_profiles(lake))


def show(lake: Lakehouse, args: Namespace) -> None:
    """Show the first rows of any table, such as incidents or a quarantine table. Access policies are not applied."""
    lake.read(args.table).filter(args.where).show(args.rows, truncate=False)


def describe(lake: Lakehouse, args: Namespace) -> None:
    """List each table's columns, row and file counts, size, tags and access rules (read-only)."""
    table_names = args.tables or [
        name for name in lake.table_names() if lake.exists(name)
    ]
    if not table_names:
        raise MissingTable(f"there are no tables in {lake.folder.path}")
    _print_csv(inventory.describe(lake, table_names).orderBy("table_name"))


def estimate(lake: Lakehouse, args: Namespace) -> None:
    """Fit the toll effect models to the stored trips. Access policies are not applied."""
    _export_results(lake, args, build_estimates(lake))


def sql(lake: Lakehouse, args: Namespace) -> None:
    """Run a SQL query on the gold tables, applying the reader's access policies."""
    session = ReaderSession(lake, args.reader or session_user(lake.spark))
    _export_results(lake, args, {"query": session.sql(args.statement)})


def entitle(lake: Lakehouse, args: Namespace) -> None:
    """Add an entitlement, or update all of a user's existing entitlements with --update."""
    apply_edit = (
        entitlements.set_access if args.update else entitlements.add_entitlement
    )
    apply_edit(lake, args.user, args.scope, args.pay)


def apply_changes(lake: Lakehouse, args: Namespace) -> None:
    """Apply the entitlement changes that have arrived since the last run."""
    entitlements.apply_change_stream(
        lake, Extract(lake.spark, args.source).stream("entitlement_changes")
    )


def tag(lake: Lakehouse, args: Namespace) -> None:
    """Tag a column, then list the tags of all gold tables."""
    tags.set_tag(lake, args.table, args.column, tags.Tag(args.name, args.value))
    _print_csv(tags.list_tags(lake, lake.table_names("gold_*")))


def audit(lake: Lakehouse, args: Namespace) -> None:
    """Report runs whose releases are inconsistent with their quality gate result, and each entitled user's access."""
    verdicts_df = lake.read("run_verdicts") if lake.exists("run_verdicts") else None
    runs_df = releases.audit_releases(
        lake.read("reconciliation_log"), lake.read("release_log"), verdicts_df
    )
    access_df = audit_access(lake.read("gold_daily_segment"), lake.read("entitlements"))
    findings_df = runs_df.filter("finding <> 'consistent'").orderBy("run_id")
    _export_results(
        lake, args, {"releases": findings_df, "access": access_df.orderBy("user_email")}
    )


def maintain(lake: Lakehouse, args: Namespace) -> None:
    """Cluster and compact the months of the trip tables that have received new data."""
    print("rewritten:", ", ".join(maintenance.maintain_trip_tables(lake)) or "nothing")


def compact(lake: Lakehouse, args: Namespace) -> None:
    """Compact a fragmented table and list the directories that its current version no longer references."""
    table = lake.table(args.table)
    maintenance.compact(table)
    _print_csv(maintenance.file_summary(table))
    for folder in table.unused_folders():
        print(folder.path)


def tune(lake: Lakehouse, args: Namespace) -> None:
    """Benchmark typical trip queries across shuffle partition counts, split sizes and join strategies."""
    for timing in tuning.run_benchmarks(
        lake, args.shuffle_partitions, args.split_sizes
    ):
        print(f"{timing.question}, {timing.choice}: {timing.seconds:.2f} s")


def compare_layouts(lake: Lakehouse, args: Namespace) -> None:
    """Write one month of trips in partitioned and clustered layouts, and compare the cost of a selective read."""
    tables = layouts.write_layouts(lake, lake.trips_within(lake.study.focus_month))
    _print_csv(
        layouts.compare_costs(
            tables, layouts.pickup_bounds(args.zone, DateRange(args.start, args.end))
        )
    )


def _print_csv(df: DataFrame) -> None:
    """Print every row as CSV, fetching one partition at a time."""
    renamed_df = df.toDF(*[f"column_{index}" for index in range(len(df.columns))])
    string_df = renamed_df.select(
        [col(name).cast("string") for name in renamed_df.columns]
    )
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(string_df.toLocalIterator())


def _export_results(
    lake: Lakehouse, args: Namespace, results: Mapping[str, DataFrame]
) -> None:
    if args.print:
        for title, df in results.items():
            print(f"# {title}")
            _print_csv(df)
        return
    default_dir = (
        lake.folder
        / "results"
        / f"{args.job.__name__}-{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}"
    )
    for location in write_results(
        results,
        Location(lake.spark, args.out) if args.out else default_dir,
        args.format,
    ).values():
        print(location.path)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tollhouse", description="Jobs of the trip lakehouse.")
    parser.add_argument(
        "--root", required=True, help="folder or URI that holds all environments"
    )
    parser.add_argument(
        "--env", default="dev", help="the environment to work in (default: dev)"
    )
    parser.add_argument(
        "--extract",
        help="folder of Parquet tables that count as landed; the same in every run",
    )
    parser.add_argument(
        "--zone-min-pickups",
        type=int,
        default=STUDY.zone_min_pickups,
        help="for a zone to be tolled",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        job: Callable[[Lakehouse, Namespace], None], has_results: bool = False
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        if has_results:
            command.add_argument(
                "--out",
                help="folder for the results (default: a new one in <root>/<env>/results)",
            )
            command.add_argument("--format", choices=FORMATS, default="csv")
            command.add_argument(
                "--print",
                action="store_true",
                help="print all rows instead of writing files",
            )
        return command

    _add_load_commands(add_command)
    _add_read_commands(add_command)
    _add_admin_commands(add_command)
    return parser


def _add_load_commands(add_command: Callable[..., ArgumentParser]) -> None:
    now = datetime.now(UTC)
    run_id_kwargs = {
        "default": f"{now:%Y%m%dT%H%M%S%fZ}",
        "help": "a new id for every run (default: the time)",
    }

    command = add_command(setup)
    command.add_argument(
        "--user",
        help="gets full access if they have no entitlement (default: the session's user)",
    )
    command.add_argument(
        "--restore",
        nargs="+",
        default=[],
        choices=OPERATIONAL_SCHEMAS,
        help="tables to start from --extract",
    )

    command = add_command(build)
    command.add_argument("--run-id", **run_id_kwargs)
    command.add_argument("--max-quarantine-pct", type=float, default=MAX_QUARANTINE_PCT)
    command.add_argument(
        "--recheck",
        nargs="+",
        default=[],
        metavar="MONTH",
        help="months to check and gate again",
    )

    command = add_command(repair)
    command.add_argument("run_id")
    command.add_argument(
        "--max-quarantine-pct", type=float, help="default: the run's own limit"
    )

    command = add_command(replay, has_results=True)
    for limit in fields(Limits):
        command.add_argument(
            f"--{limit.name.replace('_', '-')}",
            type=limit.type,
            help="default: as it is",
        )

    command = add_command(refresh)
    command.add_argument("--run-id", **run_id_kwargs)

    add_command(live)

    command = add_command(release)
    command.add_argument("--source", default="release_log")
    command.add_argument("--target", default="release_status")

    command = add_command(sla)
    command.add_argument(
        "--at",
        type=_instant,
        default=now,
        help="ISO time, UTC unless stated (default: now)",
    )

    command = add_command(weather)
    command.add_argument("source", help="folder that holds weather_wide.parquet")
    command.add_argument("--start", type=date.fromisoformat, default=STUDY.window.first)
    command.add_argument("--end", type=date.fromisoformat, default=STUDY.window.last)
    command.add_argument("--fetched-at", type=_instant, default=now)

    command = add_command(dev_slice)
    command.add_argument(
        "--into", required=True, help="the environment that receives the slices"
    )
    command.add_argument(
        "--rows", type=int, default=ROWS_PER_FILE, help="rows per file"
    )


def _add_read_commands(add_command: Callable[..., ArgumentParser]) -> None:
    command = add_command(dashboard)
    command.add_argument("readers", nargs="+")

    command = add_command(report, has_results=True)
    command.add_argument("--reader", help="default: the session's user")

    add_command(profile, has_results=True)
    add_command(estimate, has_results=True)

    command = add_command(show)
    command.add_argument("table")
    command.add_argument("--where", default="true", help="a SQL condition")
    command.add_argument("--rows", type=int, default=20)

    command = add_command(describe)
    command.add_argument("tables", nargs="*", help="default: all")

    command = add_command(sql, has_results=True)
    command.add_argument("--reader", help="default: the session's user")
    command.add_argument("statement")


def _add_admin_commands(add_command: Callable[..., ArgumentParser]) -> None:
    command = add_command(entitle)
    command.add_argument("user")
    command.add_argument("scope", help="a platform code, or * for all")
    command.add_argument(
        "--pay", action="store_true", help="the user may see driver pay"
    )
    command.add_argument("--update", action="store_true")

    command = add_command(apply_changes)
    command.add_argument("source", help="folder that holds entitlement_changes.parquet")

    command = add_command(tag)
    for name in ("table", "column", "name", "value"):
        command.add_argument(name)

    add_command(audit, has_results=True)

    add_command(maintain)

    command = add_command(compact)
    command.add_argument("table")

    command = add_command(tune)
    command.add_argument(
        "--shuffle-partitions", nargs="+", default=tuning.SHUFFLE_PARTITIONS
    )
    command.add_argument("--split-sizes", nargs="+", default=tuning.SPLIT_SIZES)

    command = add_command(compare_layouts)
    command.add_argument("--zone", type=int, default=layouts.SAMPLE_ZONE)
    command.add_argument(
        "--start", type=date.fromisoformat, default=layouts.SAMPLE_WEEK.first
    )
    command.add_argument(
        "--end", type=date.fromisoformat, default=layouts.SAMPLE_WEEK.last
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tollhouse").setLevel(logging.INFO)
    study = replace(STUDY, zone_min_pickups=args.zone_min_pickups)
    try:
        args.job(
            Lakehouse(
                spark or start_session(), args.root, args.env, args.extract, study
            ),
            args,
        )
    except EXPECTED_FAILURES as error:
        print(error, file=sys.stderr)
        return 1
    return 0
