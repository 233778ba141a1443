"""Command-line interface. Run with ``python -m monthwise <command> ...`` or spark-submit."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Collection, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.period import DateRange, Period
from monthwise.plans.clean_store import CleanResponseStore
from monthwise.plans.custom import run_metric, make_sql_metric
from monthwise.plans.exports import ResponseStore
from monthwise.plans.messages import CleanEventLog, RecipientStates
from monthwise.plans.publishing import Reports
from monthwise.plans.refresh import TrackedCard, refresh_reports, find_stale_cards
from monthwise.plans.report import backfill, publish_report
from monthwise.plans.schedule import publish_due
from monthwise.queries.catalog import all_queries
from monthwise.queries.reports import (
    CARDS,
    OPTIONAL_CARDS,
    TRACKED_CARDS,
    select_cards,
    with_clean_store,
)
from monthwise.runtime.session import build_session
from monthwise.sources.tables import (
    SCHEMAS,
    read_stream,
    read_table,
    read_tables,
    read_tables_by_name,
)
from monthwise.streaming import jobs
from monthwise.streaming.sinks import Sink

MAX_DISPLAY_ROWS = 50

# Job name -> (job function, streaming input tables, static input tables).
STREAMS = {
    "daily_transactions": (jobs.keep_daily_transactions, ["payment_transactions"], []),
    "nps": (jobs.keep_nps, ["nps_responses"], []),
    "effort_counts": (jobs.keep_effort_counts, ["survey_responses"], ["survey_specs"]),
    "campaign_stages": (jobs.keep_campaign_stages, ["message_events"], ["campaigns"]),
    "conversions": (
        jobs.keep_same_day_conversions,
        ["message_events", "page_tracks"],
        ["campaigns"],
    ),
    "tickets": (jobs.keep_current_tickets, ["support_tickets"], []),
    "sessions": (jobs.keep_visit_sessions, ["page_tracks"], []),
    "survey_files": (jobs.keep_survey_files, ["survey_export_files"], []),
}


def _save_or_show(df: DataFrame, output_path: str | None) -> int:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=80)
    return 0


def _run_report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish one month's report. The exit code is 1 if a card failed."""
    store = Reports(spark, args.output)
    cards = select_cards(args.cards)
    if args.clean_store:
        cards = with_clean_store(cards, args.clean_store)
    contents_df = publish_report(store, args.source, args.month, cards)
    _save_or_show(contents_df.orderBy("card_no"), None)
    return 0 if contents_df.filter(F.col("status") != "ok").isEmpty() else 1


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the months in a range whose reports are missing or incomplete."""
    store = Reports(spark, args.output)
    published = backfill(
        store, args.source, args.first, args.last, select_cards(args.cards)
    )
    print("published:", ", ".join(period.key for period in published) or "nothing")
    return 0


def _load_tracked_cards(
    spark: SparkSession, source: str, card_names: Collection[str]
) -> tuple[dict[str, DataFrame], list[TrackedCard]]:
    """Return the input tables of the named tracked cards, along with the cards."""
    cards = [card for card in TRACKED_CARDS if card.name in card_names]
    return (
        read_tables_by_name(
            spark, source, *{table for card in cards for table in card.tables}
        ),
        cards,
    )


def _get_published_names(store: Reports) -> set[str]:
    return {
        name
        for edition in store.editions().values()
        for name in edition.notes["outputs"]
    }


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Republish cards in any month that are stale due to new rows or edited lookup tables."""
    store = Reports(spark, args.output)
    inputs = _load_tracked_cards(spark, args.source, _get_published_names(store))
    written = refresh_reports(store, *inputs, verify=args.verify)
    print(
        "republished:",
        ", ".join(f"{month.key} {name}" for month, name in written) or "nothing",
    )
    return 0


def _list_stale(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the cards a refresh would republish, and why. The exit code is 1 if any are stale."""
    store = Reports(spark, args.output)
    inputs = _load_tracked_cards(spark, args.source, _get_published_names(store))
    stale_cards = find_stale_cards(store, *inputs, verify=args.verify)
    for stale in stale_cards:
        reasons = [
            f"{stale.new_rows} new rows",
            *[f"{table} edited" for table in stale.edited],
        ]
        reasons += [f"{table} unconfirmed" for table in stale.unconfirmed]
        print(f"{stale.period.key} {stale.card.name}: {', '.join(reasons)}")
    return 1 if stale_cards else 0


def _publish_due(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish every month with enough data loaded as of a date, and refresh published months."""
    store = Reports(spark, args.output)
    inputs = _load_tracked_cards(spark, args.source, args.cards)
    options = {"shares": args.shares} if args.shares else {}
    return _save_or_show(
        publish_due(store, *inputs, args.first, args.day, **options), None
    )


def _rebuild_index(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild the index of published months."""
    return _save_or_show(
        Reports(spark, args.output).refresh_index().orderBy("list_no"), None
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one of the built-in queries; see the list command."""
    query = all_queries()[args.name]
    forwarded_args = ("output", "questions", "paths", "day", "shares")
    arg_values = {"period": args.month} | {
        name: getattr(args, name) for name in forwarded_args
    }
    options = {name: value for name, value in arg_values.items() if value is not None}
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    return _save_or_show(query(spark, args.source, **options), args.save_to)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the SQL statement in a file, parameterized by the given month."""
    metric = make_sql_metric(args.file.read_text(encoding="utf-8"), args.tables)
    return _save_or_show(
        run_metric(spark, args.source, args.month, metric), args.save_to
    )


def _merge_events(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge message events loaded within a date range into the clean event log."""
    events_df = read_table(spark, args.source, "message_events")
    batch_df = events_df.filter(DateRange(args.since, args.until).contains("loaded_at"))
    CleanEventLog(spark, args.output).merge(batch_df)
    return 0


def _merge_recipients(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge message events loaded within a date range into each recipient's stored state."""
    events_df, campaigns_df = read_tables(
        spark, args.source, "message_events", "campaigns"
    )
    batch_df = events_df.filter(DateRange(args.since, args.until).contains("loaded_at"))
    RecipientStates(spark, args.output).merge(batch_df, campaigns_df)
    return 0


def _merge_responses(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge survey tabs exported within a date range into the store of latest responses."""
    files_df = read_table(spark, args.source, "survey_export_files")
    batch_df = files_df.filter(
        DateRange(args.since, args.until).contains("exported_at")
    )
    ResponseStore(spark, args.output, args.questions or ()).merge(batch_df)
    return 0


def _clean_responses(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load valid survey responses, optionally only those after a row, into the monthly store."""
    responses_df, specs_df = read_tables(
        spark, args.source, "survey_responses", "survey_specs"
    )
    if args.after_row is not None:
        responses_df = responses_df.filter(F.col("row_seq") > args.after_row)
    CleanResponseStore(spark, args.output).load(responses_df, specs_df)
    return 0


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Incrementally update a table from the files that arrive in <landing>/<table>."""
    job, stream_tables, static_tables = STREAMS[args.name]
    if static_tables and not args.source:
        raise SystemExit(f"{args.name} needs --source for {', '.join(static_tables)}")
    streams = [
        read_stream(spark, f"{args.landing}/{table}", table) for table in stream_tables
    ]
    live_table = job(
        *streams,
        *read_tables(spark, args.source, *static_tables),
        Sink(args.output, args.every),
    )
    return _save_or_show(live_table.result(), None)


def _month(text: str) -> Period:
    try:
        return Period.parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="monthwise", description="Monthly metrics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    default_cards = [card.name for card in CARDS]
    all_cards = [*default_cards, *[card.name for card in OPTIONAL_CARDS]]
    options = {
        "source": {"help": "folder of <table>.parquet, or catalog:<namespace>"},
        "output": {"help": "folder that the job keeps its results in"},
        "landing": {
            "help": "folder with one subfolder of arriving Parquet files per table"
        },
        "month": {"type": _month, "metavar": "YYYY-MM"},
        "first": {"type": _month, "metavar": "YYYY-MM"},
        "last": {"type": _month, "metavar": "YYYY-MM"},
        "since": {
            "type": date.fromisoformat,
            "help": "first day of the load, as YYYY-MM-DD",
        },
        "until": {
            "type": date.fromisoformat,
            "help": "last day of the load, as YYYY-MM-DD",
        },
        "cards": {
            "nargs": "+",
            "choices": all_cards,
            "default": default_cards,
            "metavar": "CARD",
        },
        "tables": {"nargs": "+", "choices": SCHEMAS, "default": [], "metavar": "TABLE"},
        "questions": {
            "nargs": "+",
            "metavar": "HEADER",
            "help": "further export headers to read",
        },
        "paths": {
            "nargs": "+",
            "metavar": "PATH",
            "help": "the pages of a funnel, in order",
        },
        "day": {
            "type": date.fromisoformat,
            "help": "day of the decision, as YYYY-MM-DD",
        },
        "shares": {
            "nargs": 2,
            "type": float,
            "help": "of its rows, to publish and to be final",
        },
        "verify": {
            "action": "store_true",
            "help": "also look for altered and removed rows",
        },
        "clean-store": {
            "help": "output of clean-responses, to read the survey cards from"
        },
        "after-row": {"type": int, "help": "a row_seq up to which all has been loaded"},
        "save-to": {
            "help": "new folder for the result as Parquet, instead of showing it"
        },
        "every": {"help": "keep running, with a batch this often, such as '1 minute'"},
    }

    def add_command(name: str, handler: Callable, required: str, optional: str = ""):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option_names, is_required in ((required, True), (optional, False)):
            for option in option_names.split():
                subparser.add_argument(
                    f"--{option}", required=is_required, **options[option]
                )
        return subparser

    add_command("report", _run_report, "source output month", "cards clean-store")
    add_command("backfill", _run_backfill, "source output first last", "cards")
    add_command("refresh", _run_refresh, "source output", "verify")
    add_command("stale", _list_stale, "source output", "verify")
    due_parser = add_command(
        "publish-due", _publish_due, "source output first day", "shares"
    )
    due_parser.add_argument("--cards", **options["cards"] | {"choices": default_cards})
    add_command("index", _rebuild_index, "output")
    query_parser = add_command(
        "query", _run_query, "source", "month output questions paths day shares save-to"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    add_command("sql", _run_sql, "source month", "tables save-to").add_argument(
        "file", type=Path
    )
    add_command("merge-events", _merge_events, "source output since until")
    add_command("merge-recipients", _merge_recipients, "source output since until")
    add_command(
        "merge-responses", _merge_responses, "source output since until", "questions"
    )
    add_command("clean-responses", _clean_responses, "source output", "after-row")
    stream_parser = add_command("stream", _run_stream, "landing output", "source every")
    stream_parser.add_argument("name", choices=STREAMS)
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    return args.run(build_session(), args)
