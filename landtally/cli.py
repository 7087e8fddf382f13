"""Turn the output of a land-use model into the shared reporting template."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from landtally.catalog import QUERIES
from landtally.errors import LandtallyError
from landtally.jobs import reports
from landtally.jobs.loading import load_exports, select_loaded_facts
from landtally.jobs.resumable import open_legacy_export
from landtally.plans.profiles import CURRENT_PRESETS, Profile, load_profile
from landtally.publishing.report_store import ReportStore
from landtally.session import build_session
from landtally.sinks.report_csv import read_report
from landtally.sinks.tables import write_table
from landtally.sources.csv_exports import read_export_lines
from landtally.sources.csv_records import merge_multiline_records
from landtally.sources.settings import validate_settings, export_built_in_settings
from landtally.storage.versioned import VersionedTable
from landtally.streaming import consumers
from landtally.streaming.feed import DEFAULT_STATE_PARTITIONS, read_feed

_PROFILE_OPTIONS = (
    "model",
    "file_name",
    "years",
    "drop_item",
    "drop_region",
    "drop_variable",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("landtally").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        if getattr(args, "settings", None):
            validate_settings(spark, args.settings)
        args.run(spark, args)
    except LandtallyError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the report of a labelled or anonymous export."""
    profile = _build_profile(spark, args)
    reports.run_report(
        spark, args.input, args.output_dir, preset=profile, job_date=args.date
    )


def presets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the reports of all four current presets."""
    reports.run_all_presets(
        spark,
        args.input,
        args.output_dir,
        settings_dir=args.settings,
        job_date=args.date,
    )


def exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the report of many CSV exports with differing headers; quarantine bad lines."""
    records = merge_multiline_records(read_export_lines(spark, args.input))
    loaded = load_exports(records, args.output_dir)
    reports.export_report(
        select_loaded_facts(loaded),
        _build_profile(spark, args),
        args.output_dir,
        args.date,
    )


def legacy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert an eleven-column export the old way, into one CSV output per scenario."""
    if args.progress is None:
        reports.run_legacy_report(
            spark, args.input, args.prefix, settings_dir=args.settings
        )
    else:
        paths = args.input, args.prefix, args.progress
        open_legacy_export(spark, *paths, settings_dir=args.settings).run()


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a written report into a store of reports, which is created if need be."""
    rows = read_report(spark, args.report)
    store = ReportStore(args.store, rows.limit(0))
    if args.whole_scenarios:
        store.replace_scenarios(rows)
    else:
        store.upsert(rows)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the four tables that follow the delivery feed up to date."""
    feed = read_feed(spark, args.feed)
    profile = load_profile(spark, "standard", args.settings)
    consumers.consume_report_rows(feed, profile, args.output_dir, args.partitions)
    consumers.consume_current_facts(feed, args.output_dir, args.partitions)
    consumers.consume_rule_totals(
        feed, profile.rulebook, args.output_dir, args.partitions
    )
    consumers.consume_run_progress(feed, args.output_dir, args.partitions)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a store or a table that follows the feed as one folder, which is quick to read."""
    VersionedTable.open(spark, args.table).compact()


def settings(_: SparkSession, args: argparse.Namespace) -> None:
    """Write the built-in rules, unit maps and filter lists as CSV, to be edited."""
    export_built_in_settings(args.output_dir)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder; store its result or show the first rows."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output_dir:
        write_table(result, args.output_dir, args.name)
    else:
        result.show(truncate=40)


def _build_profile(spark: SparkSession, args: argparse.Namespace) -> Profile:
    given = {
        name: vars(args)[name]
        for name in _PROFILE_OPTIONS
        if vars(args)[name] is not None
    }
    profile = replace(load_profile(spark, args.preset, args.settings), **given)
    if args.gas_divisor is not None:
        profile = profile.with_gas_divisor(args.gas_divisor)
    if args.latest_runs:
        profile = profile.for_latest_runs()
    return profile.for_scenarios(args.scenarios)


def _year_range(text: str) -> range:
    first, last, step = map(int, text.split(":"))
    return range(first, last + 1, step)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landtally", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, **options: object
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        sub = commands.add_parser(
            run.__name__, help=summary, description=summary, **options
        )
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(path)
        if run in (report, presets, exports, legacy, follow):
            sub.add_argument("--settings", help="folder of edited settings tables")
        if run in (report, presets, exports):
            sub.add_argument(
                "--date", type=date.fromisoformat, help="YYYY-MM-DD; default today"
            )
        return sub

    _add_profile_options(command(report, "input", "output_dir"))
    _add_profile_options(command(exports, "input", "output_dir"))
    command(presets, "input", "output_dir")
    command(legacy, "input", "prefix").add_argument(
        "--progress",
        help="folder that records finished scenarios, so that a rerun resumes",
    )
    command(publish, "report", "store").add_argument(
        "--whole-scenarios",
        action="store_true",
        help="replace scenarios instead of single keys",
    )
    command(follow, "feed", "output_dir").add_argument(
        "--partitions",
        type=int,
        default=DEFAULT_STATE_PARTITIONS,
        help="of a new stream's state",
    )
    command(compact, "table")
    command(settings, "output_dir")

    listing = "".join(
        f"\n  {name}\n      {inspect.getdoc(run)}" for name, run in QUERIES.items()
    )
    sub = command(
        query,
        epilog=f"queries:{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    sub.add_argument("name", choices=QUERIES, metavar="name")
    sub.add_argument("data_dir")
    sub.add_argument("output_dir", nargs="?")
    return parser


def _add_profile_options(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "scenarios", nargs="*", help="report only these, in place of the preset's"
    )
    sub.add_argument("--preset", choices=CURRENT_PRESETS, default="standard")
    sub.add_argument("--model", help="text of the Model column")
    sub.add_argument("--file-name", help="name between the date and the suffix")
    sub.add_argument("--years", type=_year_range, metavar="FIRST:LAST:STEP")
    for code in ("item", "region", "variable"):
        sub.add_argument(
            f"--drop-{code}", nargs="*", metavar="CODE", help="replaces the list"
        )
    sub.add_argument(
        "--gas-divisor", type=float, help="1000 by default; 0.001 turns Mt into kt"
    )
    sub.add_argument(
        "--latest-runs", action="store_true", help="ignore all but the latest runs"
    )
