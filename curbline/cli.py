"""Command-line interface. Run `python -m curbline <command> --help` for details on each command."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.calendar import YearRange
from curbline.functions.projection import UtmZone
from curbline.jobs import dashboard as daily
from curbline.jobs import fact_table, loading
from curbline.jobs.incident_store import IncidentHistory, IncidentStore
from curbline.plans import (
    audits,
    dashboard,
    estimates,
    maintenance,
    matching,
    research,
    spatial,
)
from curbline.plans.inputs import create_fact_builder
from curbline.session import build_session
from curbline.settings import DEFAULT_SETTINGS, GUN_ARREST_BASES, TIE_POLICIES, Settings
from curbline.sources import schemas
from curbline.sources.scratch import temporary_steps
from curbline.sources.tables import SourceError, read_table, write_table
from curbline.streaming.alerts import BeatAlertStream, BlockEpisodeStream
from curbline.streaming.arrests import ArrestMatchStream, union_feeds
from curbline.streaming.corrections import CorrectedTotalStream
from curbline.streaming.facts import FactStream, MonthlyTotalStream
from curbline.streaming.job import StreamJob, read_parquet_stream

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        matching,
        dashboard,
        audits,
        maintenance,
        spatial,
        research,
        estimates,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
STORES = {"incident_store": IncidentStore, "incident_history": IncidentHistory}
LOAD_KINDS = ("all", "incidents", "arrests", "streets", *loading.BOUNDARY_KINDS)
STREAMS_WITH_TABLES = ("facts", "monthly_total", "corrected_totals")
STREAMS = (*STREAMS_WITH_TABLES, "arrest_matches", "beat_alerts", "block_episodes")


def _build_source_format(args: argparse.Namespace) -> loading.SourceFormat:
    return loading.SourceFormat(dict(args.rename), args.derive_ids, args.one_per_line)


def _run_daily(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    limits = {"max_bad_share": args.max_bad_share, "trial_rows": args.trial_rows}
    daily.run_daily(
        spark,
        args.source,
        args.output,
        settings,
        _build_source_format(args),
        args.run_day,
        **limits,
    )


def _load(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    source_format = _build_source_format(args)
    if args.kind == "all":
        sources = loading.read_sources(spark, args.source, source_format)
        print(loading.store_sources(sources, args.output, settings.years))
    elif args.kind in loading.BOUNDARY_KINDS:
        loading.load_boundaries(
            spark, args.source, args.output, args.kind, source_format
        )
    elif args.kind == "streets":
        loading.load_street_network(
            spark, args.source, args.output, settings, source_format
        )
    else:
        load_files = (
            loading.load_incident_files
            if args.kind == "incidents"
            else loading.load_arrest_files
        )
        print(
            load_files(spark, args.source, args.output, settings, source_format).counts
        )


def _compact(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    STORES[args.kind](spark, args.store).compact()


def _backfill(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    backfill = fact_table.Backfill(spark, args.facts)
    backfill.run(
        create_fact_builder(spark, args.tables, settings),
        read_table(spark, args.tables, "incidents"),
    )
    backfill.progress().orderBy("year").show(len(settings.years))


def _refresh(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    snapshot_df = read_table(spark, args.tables, "incidents")
    years = args.years or fact_table.changed_years(
        read_table(spark, args.since, "incidents"), snapshot_df, settings.years
    )
    fact_table.refresh_years(
        create_fact_builder(spark, args.tables, settings),
        snapshot_df,
        args.facts,
        years,
    )
    print(f"refreshed years: {', '.join(map(str, years)) or 'none'}")


def _query(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    query = QUERIES[args.name]
    optional_kwargs = {
        "settings": settings,
        "output": args.output,
        "days": args.as_of or maintenance.AS_OF_DAYS,
    }
    query_params = inspect.signature(query).parameters
    result_df = query(
        spark,
        args.tables,
        **{
            name: value
            for name, value in optional_kwargs.items()
            if name in query_params
        },
    )
    if args.output:
        result_df = write_table(result_df, f"{args.output}/results/{args.name}")
    result_df.show(truncate=40)


def _open_stream(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> tuple[StreamJob, DataFrame]:
    if args.name == "corrected_totals":
        job = CorrectedTotalStream(
            spark, args.output, read_table(spark, args.tables, "incidents"), settings
        )
        return job, read_parquet_stream(
            spark, f"{args.inbox}/incident_updates", schemas.INCIDENT_UPDATES
        )

    incidents_df = read_parquet_stream(
        spark, f"{args.inbox}/incidents", schemas.INCIDENTS
    )
    if args.name == "arrest_matches":
        arrests_df = read_parquet_stream(
            spark, f"{args.inbox}/arrests", schemas.ARRESTS
        )
        return ArrestMatchStream(spark, args.output, settings), union_feeds(
            incidents_df, arrests_df
        )
    if args.name in ("facts", "monthly_total"):
        fact_job_cls = FactStream if args.name == "facts" else MonthlyTotalStream
        return (
            fact_job_cls(
                spark, args.output, create_fact_builder(spark, args.tables, settings)
            ),
            incidents_df,
        )
    alert_job_cls = (
        BeatAlertStream if args.name == "beat_alerts" else BlockEpisodeStream
    )
    return alert_job_cls(spark, args.output, settings), incidents_df


def _stream(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    job, stream_df = _open_stream(spark, args, settings)
    job.start(stream_df, args.every).awaitTermination()


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--first-year", type=int, default=DEFAULT_SETTINGS.years.first)
    parser.add_argument(
        "--last-year", type=int, help="by default the year of the run day"
    )
    parser.add_argument(
        "--run-day",
        type=date.fromisoformat,
        default=date.today(),
        help="by default today",
    )
    parser.add_argument("--utm-zone", type=int, default=DEFAULT_SETTINGS.zone.number)
    parser.add_argument("--ties", choices=TIE_POLICIES, default=DEFAULT_SETTINGS.ties)
    parser.add_argument(
        "--gun-arrest-basis",
        choices=GUN_ARREST_BASES,
        default=DEFAULT_SETTINGS.gun_arrest_basis,
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    return parser


def _renaming(text: str) -> tuple[str, str]:
    source_col, target_col = text.rsplit("=", 1)
    return source_col, target_col


def _add_format_options(parser: argparse.ArgumentParser) -> None:
    rename_kwargs = {
        "type": _renaming,
        "action": "append",
        "default": [],
        "metavar": "THEIRS=OURS",
    }
    parser.add_argument(
        "--rename",
        help="a column that the files call otherwise, such as id=incident_id",
        **rename_kwargs,
    )
    parser.add_argument(
        "--derive-ids",
        action="store_true",
        help="the files have no ids; make them from the records",
    )
    parser.add_argument(
        "--one-per-line",
        action="store_true",
        help="the GeoJSON files hold one feature per line",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbline",
        description="Street-level analytics of police incident records.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")
    tables_help = "folder of the Parquet source tables"

    def add_command(
        name: str, handler: Callable[..., None], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[_build_common_parser()],
            help=help_text,
            description=help_text,
        )
        subparser.set_defaults(run=handler)
        return subparser

    daily_parser = add_command(
        "daily",
        _run_daily,
        "go from downloaded files to the fact table and the published CSV files",
    )
    daily_parser.add_argument(
        "source", help="folder holding incidents/, arrests/, streets/ and communities/"
    )
    daily_parser.add_argument("output")
    daily_parser.add_argument(
        "--trial-rows",
        type=int,
        help="use only so many records per year and so many streets",
    )
    daily_parser.add_argument(
        "--max-bad-share",
        type=float,
        help="publish nothing if more of the records are bad",
    )
    _add_format_options(daily_parser)

    load_parser = add_command(
        "load",
        _load,
        "turn CSV or GeoJSON downloads into Parquet tables that all other commands can read",
    )
    load_parser.add_argument("kind", choices=LOAD_KINDS)
    load_parser.add_argument("source")
    load_parser.add_argument("output")
    _add_format_options(load_parser)

    compact_parser = add_command(
        "compact",
        _compact,
        "fold the updates of a stored incident table or history into its files",
    )
    compact_parser.add_argument("kind", choices=STORES)
    compact_parser.add_argument("store", help="its folder")

    backfill_parser = add_command(
        "backfill",
        _backfill,
        "build the fact table year by year, carrying on after a stop",
    )
    backfill_parser.add_argument("tables", help=tables_help)
    backfill_parser.add_argument("facts", help="folder of the fact table")

    refresh_parser = add_command(
        "refresh", _refresh, "rebuild some years of the fact table"
    )
    refresh_parser.add_argument("tables", help=tables_help)
    refresh_parser.add_argument("facts", help="folder of the fact table")
    years_group = refresh_parser.add_mutually_exclusive_group(required=True)
    years_group.add_argument("--years", type=int, nargs="+")
    years_group.add_argument(
        "--since",
        help="folder of earlier source tables; the years that differ are rebuilt",
    )

    query_parser = add_command("query", _query, "run a ready-made query")
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("tables", help=tables_help)
    query_parser.add_argument(
        "--output", help="folder for the result and for whatever the query stores"
    )
    query_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        nargs="+",
        help="the days of monthly_total_as_of",
    )

    stream_parser = add_command("stream", _stream, "follow arriving Parquet files")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "inbox",
        help="folder whose incidents/, incident_updates/ or arrests/ receive the files",
    )
    stream_parser.add_argument("output")
    stream_parser.add_argument(
        "--tables", help=f"{tables_help}; needed by {', '.join(STREAMS_WITH_TABLES)}"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else stop when caught up",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()))
        return 0
    if (
        args.command == "stream"
        and args.name in STREAMS_WITH_TABLES
        and not args.tables
    ):
        parser.error(f"the stream {args.name} needs --tables")
    try:
        years = YearRange(args.first_year, args.last_year or args.run_day.year)
        zone = UtmZone(args.utm_zone)
    except ValueError as error:
        parser.error(str(error))
    settings = Settings(
        years=years, zone=zone, ties=args.ties, gun_arrest_basis=args.gun_arrest_basis
    )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("curbline").setLevel(logging.INFO)
    try:
        with temporary_steps():
            args.run(build_session(args.master), args, settings)
    except SourceError as error:
        print(f"curbline: {error}", file=sys.stderr)
        return 1
    return 0
