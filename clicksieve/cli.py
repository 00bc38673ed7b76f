"""The command line; each command is one function here."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from clicksieve.functions.times import to_naive_utc
from clicksieve.jobs.audit import restore_history, run_audit, run_rule_audit
from clicksieve.jobs.cleanse import publish_deduplicated, publish_repaired
from clicksieve.jobs.compaction import EVENTS_PER_FILE, compact_days
from clicksieve.jobs.dashboard import export_reports
from clicksieve.jobs.incremental import update_audit, update_mart
from clicksieve.jobs.load import (
    append_events,
    compact_events,
    load_batches,
    merge_batches,
)
from clicksieve.jobs.mart import refresh_mart
from clicksieve.jobs.refresh import Locations, full_refresh
from clicksieve.operators.defects import inject_defects
from clicksieve.operators.history import (
    findings_with_summary,
    latest_run,
    latest_run_report,
    summarise_audit,
)
from clicksieve.operators.impact import summarise_daily_events
from clicksieve.plans.catalogue import discover_queries
from clicksieve.schemas import AUDIT_SCHEMA, EVENTS_SCHEMA, FEED_SCHEMA
from clicksieve.session import build_session
from clicksieve.sources.synthetic import generate_events
from clicksieve.sources.tables import read_events, read_table
from clicksieve.streaming.bursts import write_closed_bursts
from clicksieve.streaming.checkouts import settle_purchases
from clicksieve.streaming.ingest import ingest_feed
from clicksieve.streaming.mart import maintain_channel_mart
from clicksieve.streaming.monitoring import (
    maintain_hourly_check_results,
    validate_and_route_events,
)
from clicksieve.streaming.resends import drop_resends
from clicksieve.streaming.running import read_parquet_stream, run_stream

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_PATHS = {
    "feed": "the batches waiting to be loaded",
    "events": "the event table",
    "to": "the table to write",
    "history": "the audit history",
    "mart": "the channel mart",
    "exports": "the folder for the CSV exports",
    "lines": "the lines of old audit exports",
    "quarantine": "the table for what is set aside",
    "inbox": "the folder in which files arrive",
    "root": "the folder for everything that the command writes",
    "data": "the folder of input tables",
}


def generate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append invented events, some of them defective, to an event table."""
    events = generate_events(spark, options.rows, options.as_of, options.seed)
    corrupted = inject_defects(events, options.defects, options.as_of, options.seed)
    append_events(corrupted, options.events, options.as_of, ["id"])
    return summarise_daily_events(read_events(spark, options.events)).orderBy(
        "event_date"
    )


def load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append the waiting batches, and show those that were refused."""
    ledger = load_batches(spark, options.feed, options.events, options.event_seed)
    return (
        ledger.filter("status = 'ROLLED_BACK'")
        .select("batch_id", "first_bad_line", "reason")
        .orderBy("batch_id")
    )


def merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert the waiting batches by event id."""
    return (
        merge_batches(spark, options.feed, options.events, options.event_seed)
        .groupBy("action")
        .count()
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite each day's small files into few: in place, or with --to in a copy that also joins the commits."""
    if options.to:
        compact_events(spark, options.events, options.to)
    compact_days(spark, options.to or options.events, options.events_per_file)


def audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the standard checks, or a table of your own rules, and add the run to the history."""
    target = options.history, options.as_of, options.audit_seed
    if options.rules:
        run = run_rule_audit(
            spark,
            options.events,
            options.rules,
            *target,
            options.replace_day,
            options.fail_broken,
        )
    else:
        run = run_audit(spark, options.events, *target, replace_day=options.replace_day)
    if options.report:
        return findings_with_summary(read_table(spark, options.history, AUDIT_SCHEMA))
    return run.drop("sample_json").orderBy("id")


def report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the latest audit run, worst findings first, and then its summary."""
    history = read_table(spark, options.history, AUDIT_SCHEMA)
    _show(latest_run_report(history), options)
    return latest_run(summarise_audit(history), history).orderBy("status", "severity")


def mart(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the channel mart."""
    return refresh_mart(spark, options.events, options.mart, options.as_of)


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the history, its summary and the mart as CSV."""
    export_reports(spark, options.history, options.mart, options.exports)


def refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load, audit, rebuild the mart and export. Give the same --as-of to resume after a failure."""
    print(f"Refreshing as of {options.as_of.isoformat()}")
    locations = Locations.under(
        options.root, options.feed, options.event_seed, options.audit_seed
    )
    return full_refresh(spark, locations, options.as_of)


def update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Bring an audit table and a mart up to date, reading only the events that were stored or corrected since."""
    update_audit(spark, options.events, f"{options.root}/audit", options.as_of)
    return update_mart(
        spark,
        options.events,
        f"{options.root}/state",
        f"{options.root}/mart",
        options.as_of,
    )


def restore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the lines of old CSV exports into the history, and count its rows by where they came from."""
    return (
        restore_history(spark, options.lines, options.history, options.quarantine)
        .groupBy("export_id")
        .count()
    )


def deduplicate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the events without the surplus rows of repeated event ids."""
    publish_deduplicated(spark, options.events, options.to, options.quarantine)


def repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the events with missing sessions and channels recovered."""
    repaired = publish_repaired(spark, options.events, options.to)
    return repaired.groupBy("session_id_filled", "source_medium_filled").count()


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    table, quarantine, state = (
        f"{options.root}/{name}" for name in ("table", "quarantine", "state")
    )
    rows = read_parquet_stream(
        spark, options.inbox, FEED_SCHEMA if options.job == "ingest" else EVENTS_SCHEMA
    )
    match options.job:
        case "ingest":
            writer = ingest_feed(rows, table, quarantine)
        case "gate":
            writer = validate_and_route_events(rows, table, quarantine)
        case "hourly":
            writer = maintain_hourly_check_results(rows, table)
        case "resends":
            writer = drop_resends(rows, table, state)
        case "mart":
            writer = maintain_channel_mart(rows, table, "ingested_at")
        case "bursts":
            writer = write_closed_bursts(rows, table, state)
        case _:
            writer = settle_purchases(rows, table, state)
    run_stream(writer, f"{options.root}/checkpoint", options.every)


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a ready-made query."""
    result = discover_queries()[options.name](spark, options.data)
    return result.write.parquet(options.output) if options.output else result


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="clicksieve", description="Event data quality and channel conversion."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *paths: str, seeds: Sequence[str] = (), clock: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATHS[path]
            )
        for table in seeds:
            options.add_argument(
                f"--{table}-seed",
                metavar="PATH",
                help=f"rows to start a missing {table} table with",
            )
        if clock:
            now = datetime.now(timezone.utc).isoformat(timespec="seconds")
            options.add_argument(
                "--as-of",
                type=_clock,
                default=now,
                help="the run's clock; UTC unless it has a zone",
            )
        return options

    inventing = add(generate, "events", clock=True)
    inventing.add_argument(
        "--rows", type=int, required=True, help="how many events to invent"
    )
    inventing.add_argument(
        "--defects", type=int, default=0, help="how many of them get a defect"
    )
    inventing.add_argument(
        "--seed", type=int, default=42, help="the same seed gives the same events"
    )
    add(load, "feed", "events", seeds=["event"])
    add(merge, "feed", "events", seeds=["event"])
    compacting = add(compact, "events")
    compacting.add_argument("--to", metavar="PATH", help=_PATHS["to"])
    compacting.add_argument(
        "--events-per-file",
        type=int,
        default=EVENTS_PER_FILE,
        help="half the most in a file",
    )
    auditing = add(audit, "events", "history", seeds=["audit"], clock=True)
    auditing.add_argument(
        "--replace-day",
        action="store_true",
        help="replace the earlier runs of the clock's day",
    )
    auditing.add_argument(
        "--rules",
        metavar="PATH",
        help="a rule table to run instead of the standard checks",
    )
    auditing.add_argument(
        "--fail-broken",
        action="store_true",
        help="record each broken rule as a failed check",
    )
    auditing.add_argument(
        "--report",
        action="store_true",
        help="show the latest run's findings with their summary",
    )
    add(report, "history")
    add(mart, "events", "mart", clock=True)
    add(export, "history", "mart", "exports")
    add(refresh, "feed", "root", seeds=["event", "audit"], clock=True)
    add(update, "events", "root", clock=True)
    add(restore, "lines", "history", "quarantine")
    add(deduplicate, "events", "to", "quarantine")
    add(repair, "events", "to")
    streaming = add(stream, "inbox", "root")
    streaming.add_argument(
        "job",
        choices=["ingest", "gate", "hourly", "resends", "mart", "bursts", "checkouts"],
    )
    streaming.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "5 minutes", say',
    )
    querying = add(query, "data")
    querying.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    querying.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder to write the result to, as Parquet",
    )
    return parser


def _clock(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def _show(rows: DataFrame, options: argparse.Namespace) -> None:
    rows.show(options.show, truncate=60)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    options = build_parser().parse_args(arguments)
    result = options.command(build_session(options.master), options)
    if result is not None:
        _show(result, options)
