"""Command-line interface: ``python -m searchtide <command> ...``."""

from __future__ import annotations

import argparse
import logging
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from searchtide import schemas
from searchtide.jobs import loads, maintenance, numbered, reporting, staging
from searchtide.jobs.backfill import BackfillTable, backfill
from searchtide.jobs.fetching import REQUESTS_PER_COMMIT, fetch_responses
from searchtide.jobs.refetching import refetch_series_gaps
from searchtide.operators import gaps
from searchtide.operators.alignment import DEFAULT_PAGE_WIDTH
from searchtide.operators.catalog import (
    plan_requests,
    get_non_blank_cells,
    plan_single_keyword_requests,
)
from searchtide.operators.series import series_gaps
from searchtide.plans.index import all_queries
from searchtide.search import (
    DEFAULT_LOCALE,
    DEFAULT_OPTIONS,
    DateRange,
    Locale,
    SearchOptions,
)
from searchtide.session import build_session
from searchtide.sources.client import ResponseTable
from searchtide.sources.database import JDBC_CONF_PREFIX, FactDatabase
from searchtide.sources.fact_table import FactTable
from searchtide.sources.reports import ReportFolder
from searchtide.sources.sheet import KeywordSheet, read_sheet_csv, read_sheet_tables
from searchtide.streaming import feed, responses
from searchtide.workspace import temporary_steps

LOADS = {
    "incremental": loads.load_incremental,
    "replace": loads.load_replacing,
    "positive": loads.load_positive,
}

PUBLISHING = {
    "sync": FactDatabase.sync,
    "replace": FactDatabase.replace,
    "insert": FactDatabase.insert_missing,
}

STREAMS = {
    "first-arrivals": feed.FirstArrivals,
    "latest-values": feed.LatestValues,
    "monthly-totals": feed.SettledMonthlyTotals,
    "leaderboard": feed.LiveLeaderboard,
    "bursts": feed.InterestBursts,
    "settlements": feed.PartialSettlements,
    "response-facts": responses.ResponseFacts,
    "fetch-health": responses.FetchHealth,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a job failed, 2 for invalid input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("searchtide").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:30}{query.summary}")
        return 0
    try:
        with temporary_steps():
            return args.run(build_session(args.master), args) or 0
    except (ValueError, AnalysisException) as error:
        print(f"searchtide {args.command}: {error}", file=sys.stderr)
        return 2


def _run_jobs(spark: SparkSession, args: Namespace) -> int:
    can_load = (
        numbered.LOAD_JOB in args.numbers
        and args.sheet
        and args.responses
        and args.dates
    )
    settings = numbered.JobSettings(
        table=_open_table_or_database(spark, args),
        reports=_get_report_folder(spark, args),
        year=args.year,
        source=_source(spark, args) if can_load else None,
        period=DateRange.parse(*args.dates) if can_load else None,
    )
    return int(
        any(outcome.error for outcome in numbered.run_jobs(args.numbers, settings))
    )


def _fetch(spark: SparkSession, args: Namespace) -> None:
    cells = get_non_blank_cells(_read_sheet(spark, args))
    period = DateRange.parse(*args.dates)
    if args.batch_size == 1:
        requests = plan_single_keyword_requests(
            cells, period, _get_search_options(args)
        )
    else:
        requests = plan_requests(
            cells, period, args.batch_size, _get_search_options(args)
        )
    _send_requests(requests, args)


def _send_requests(requests: DataFrame, args: Namespace) -> None:
    spark = requests.sparkSession
    client = pkgutil.resolve_name(args.client)
    response_table = ResponseTable(spark, args.responses)
    reports = _get_report_folder(spark, args)
    fetch_responses(
        requests,
        client,
        response_table,
        reports,
        args.simultaneous,
        args.commit_every,
        _get_locale(args),
    )


def _fill_gaps(spark: SparkSession, args: Namespace) -> None:
    table = _open_existing_table(spark, args)
    request_params = (_get_search_options(args), _get_locale(args))
    if args.client:
        _send_requests(
            gaps.gap_requests(
                gaps.add_gap_timeframe(series_gaps(table.read()), args.margin),
                *request_params,
            ),
            args,
        )
    refetch_series_gaps(
        table,
        _read_responses(spark, args.responses),
        _get_report_folder(spark, args),
        args.margin,
        *request_params,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    if args.database_table and args.mode != "replace":
        raise ValueError(
            "A database table can only be replaced; load a table of files and publish it"
        )
    load_fn = loads.reload_database if args.database_table else LOADS[args.mode]
    period = DateRange.parse(*args.dates)
    table = _open_table_or_database(spark, args)
    load_fn(_source(spark, args), period, table, _get_report_folder(spark, args))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    table = _open_existing_table(spark, args)
    loads.refresh_year(
        _source(spark, args), args.year, table, _get_report_folder(spark, args)
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    runs = spark.read.schema(schemas.LOAD_RUNS).parquet(args.runs)
    backfill(
        runs,
        _source(spark, args),
        BackfillTable(spark, args.table),
        _get_report_folder(spark, args),
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    source = _source(spark, args)
    period = DateRange.parse(*args.dates)
    reports = _get_report_folder(spark, args)
    if args.format == "csv":
        reporting.export_time_by_keyword(source, period, reports, args.page_width)
    else:
        reporting.export_category_series(source, period, reports)


def _merge(spark: SparkSession, args: Namespace) -> None:
    table = FactTable(spark, args.table)
    reports = _get_report_folder(spark, args)
    if args.kind == "staged":
        staged_rows = spark.read.schema(schemas.STAGED_ROWS).parquet(args.source)
        changes = staging.append_valid_batches(staged_rows, table, reports)
    elif args.kind == "legacy":
        legacy_facts = spark.read.schema(schemas.LEGACY_FACTS).parquet(args.source)
        changes = maintenance.merge_legacy(legacy_facts, table, reports)
    else:
        events = spark.read.schema(schemas.FEED).parquet(args.source)
        changes = maintenance.upsert_settled_values(events, table)
    reports.save(f"{args.kind}_changes", changes)


def _create(spark: SparkSession, args: Namespace) -> None:
    FactTable(spark, args.table).create_if_absent(start_from=args.start_from)


def _clean_up_table(spark: SparkSession, args: Namespace) -> None:
    table = _open_existing_table(spark, args)
    if args.remove_duplicates:
        maintenance.remove_duplicates(table)
    if args.compact:
        maintenance.compact(table)
    for folder in table.unused_folders():
        print(folder)


def _publish(spark: SparkSession, args: Namespace) -> None:
    database = FactDatabase.from_settings(spark, args.database_table)
    PUBLISHING[args.mode](database, _open_existing_table(spark, args).read())


def _stream(spark: SparkSession, args: Namespace) -> None:
    if STREAMS[args.job] is responses.ResponseFacts:
        job = responses.ResponseFacts(
            spark, args.state, _read_sheet(spark, args), _get_search_options(args)
        )
    else:
        job = STREAMS[args.job](spark, args.state)
    response_table = ResponseTable(spark, args.source)
    query = (
        job.follow(response_table, args.interval)
        if response_table.exists
        else job.start(args.source, args.interval)
    )
    query.awaitTermination()
    job.result().show(truncate=False)


def _query(spark: SparkSession, args: Namespace) -> None:
    queries = all_queries()
    if args.name not in queries:
        raise ValueError(
            f"There is no query {args.name!r}; the command 'list' shows all"
        )
    result = queries[args.name].run(spark, args.data)
    if args.reports:
        _get_report_folder(spark, args).save(args.name, result)
    else:
        result.show(truncate=False)


def _read_sheet(spark: SparkSession, args: Namespace) -> KeywordSheet:
    if not args.sheet:
        raise ValueError("This job needs --sheet")
    if args.headers:
        return read_sheet_tables(spark, args.sheet, args.headers)
    return read_sheet_csv(spark, args.sheet)


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    response_table = ResponseTable(spark, path)
    return (
        response_table.read()
        if response_table.exists
        else spark.read.schema(schemas.RESPONSES).parquet(path)
    )


def _get_search_options(args: Namespace) -> SearchOptions:
    return SearchOptions(args.geo, args.cat, args.gprop)


def _get_locale(args: Namespace) -> Locale:
    return Locale(args.hl, args.tz)


def _source(spark: SparkSession, args: Namespace) -> loads.LoadSource:
    return loads.LoadSource(
        _read_sheet(spark, args),
        _read_responses(spark, args.responses),
        _get_search_options(args),
    )


def _get_report_folder(spark: SparkSession, args: Namespace) -> ReportFolder:
    return ReportFolder(spark, args.reports, args.format)


def _open_table_or_database(
    spark: SparkSession, args: Namespace
) -> FactTable | FactDatabase:
    if args.database_table:
        return FactDatabase.from_settings(spark, args.database_table)
    return FactTable(spark, args.table)


def _open_existing_table(spark: SparkSession, args: Namespace) -> FactTable:
    table = FactTable(spark, args.table)
    if not table.exists:
        raise ValueError(f"There is no fact table at {args.table}")
    return table


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="searchtide", description="Search-interest analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, summary: str, *arg_builders: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for add_arguments in arg_builders:
            add_arguments(subparser)
        return subparser

    jobs_parser = add_command(
        "jobs",
        _run_jobs,
        "run the load and the reports by number",
        _add_table_or_database_args,
        _add_report_args,
    )
    jobs_help = "\n".join(
        f"{number}: {job.title}" for number, job in numbered.JOBS.items()
    )
    jobs_parser.add_argument("numbers", type=int, nargs="+", help=jobs_help)
    jobs_parser.add_argument(
        "--year", type=int, required=True, help="the year to report on"
    )
    _add_source_args(jobs_parser, required=False)
    _add_dates_arg(jobs_parser, required=False)

    fetch_parser = add_command(
        "fetch",
        _fetch,
        "land the service's answers for a sheet",
        _add_source_args,
        _add_dates_arg,
        _add_report_args,
    )
    fetch_parser.add_argument(
        "--batch-size", type=int, default=1, help="keywords per request"
    )
    _add_client_args(fetch_parser)

    fill_gaps_parser = add_command(
        "fill-gaps",
        _fill_gaps,
        "request the holes in the stored series again and fill them",
    )
    fill_gaps_parser.add_argument(
        "--margin", type=int, default=gaps.DEFAULT_MARGIN_DAYS, help="days to each side"
    )
    for add_arguments in (
        _add_table_arg,
        _add_responses_arg,
        _add_search_option_args,
        _add_report_args,
    ):
        add_arguments(fill_gaps_parser)
    _add_client_args(fill_gaps_parser, required=False)

    load_parser = add_command(
        "load",
        _load,
        "load a sheet's series into the fact table",
        _add_source_args,
        _add_table_or_database_args,
    )
    load_parser.add_argument("mode", choices=LOADS)
    _add_dates_arg(load_parser)
    _add_report_args(load_parser)
    load_arg_builders = (_add_source_args, _add_table_arg, _add_report_args)
    refresh_parser = add_command(
        "refresh", _refresh, "replace one year of the fact table", *load_arg_builders
    )
    refresh_parser.add_argument("year", type=int)
    backfill_parser = add_command(
        "backfill",
        _backfill,
        "load a list of date ranges, resuming after a stop",
        *load_arg_builders,
    )
    backfill_parser.add_argument(
        "runs", help="Parquet table of run_id, from_date and to_date"
    )
    export_parser = add_command(
        "export",
        _export,
        "save each category's series",
        _add_source_args,
        _add_dates_arg,
        _add_report_args,
    )
    export_parser.add_argument(
        "--page-width",
        type=int,
        default=DEFAULT_PAGE_WIDTH,
        help="keywords in a CSV file",
    )

    merge_parser = add_command(
        "merge",
        _merge,
        "merge other rows into the fact table",
        _add_table_arg,
        _add_report_args,
    )
    merge_parser.add_argument("kind", choices=["staged", "legacy", "feed"])
    merge_parser.add_argument("source", help="Parquet table of that kind")

    create_parser = add_command(
        "create", _create, "create the fact table if it is absent", _add_table_arg
    )
    create_parser.add_argument(
        "--start-from", help="Parquet facts to begin with; they must stay in place"
    )
    tidy_parser = add_command(
        "tidy",
        _clean_up_table,
        "repair the fact table and list its unused folders",
        _add_table_arg,
    )
    tidy_parser.add_argument("--remove-duplicates", action="store_true")
    tidy_parser.add_argument("--compact", action="store_true")

    publish_parser = add_command(
        "publish", _publish, "bring a relational database up to date", _add_table_arg
    )
    publish_parser.add_argument(
        "database_table", help=f"its JDBC options are the settings {JDBC_CONF_PREFIX}*"
    )
    publish_parser.add_argument(
        "--mode", default="sync", choices=PUBLISHING, help="(default: %(default)s)"
    )

    stream_parser = add_command(
        "stream", _stream, "keep a table current from files as they land"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "source",
        help="folder in which Parquet files land, or where fetch lands its answers",
    )
    stream_parser.add_argument(
        "--state", required=True, help="folder for the job's tables and progress"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    _add_sheet_args(stream_parser, required=False)

    query_parser = add_command("query", _query, "show or save a ready-made query")
    query_parser.add_argument("name")
    query_parser.add_argument("--data", required=True, help="folder of input tables")
    _add_report_args(query_parser, required=False)
    add_command("list", None, "list the ready-made queries")
    return parser


def _add_sheet_args(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--sheet",
        required=required,
        help="keyword sheet: CSV, or Parquet with --headers",
    )
    parser.add_argument(
        "--headers", help="Parquet table of the sheet's column_name and header"
    )
    _add_search_option_args(parser)


def _add_search_option_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--geo", default=DEFAULT_OPTIONS.geo, help="region (default: %(default)s)"
    )
    parser.add_argument(
        "--cat", type=int, default=DEFAULT_OPTIONS.cat, help="topic filter"
    )
    parser.add_argument("--gprop", default=DEFAULT_OPTIONS.gprop, help="search type")


def _add_source_args(parser: ArgumentParser, required: bool = True) -> None:
    _add_sheet_args(parser, required)
    _add_responses_arg(parser, required)


def _add_responses_arg(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--responses", required=required, help="where the service's answers land"
    )


def _add_client_args(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--client", required=required, metavar="MODULE:FUNCTION")
    parser.add_argument(
        "--simultaneous", type=int, default=8, help="most requests at one time"
    )
    parser.add_argument(
        "--commit-every",
        type=int,
        default=REQUESTS_PER_COMMIT,
        help="requests per commit",
    )
    parser.add_argument(
        "--hl", default=DEFAULT_LOCALE.hl, help="language (default: %(default)s)"
    )
    parser.add_argument(
        "--tz", type=int, default=DEFAULT_LOCALE.tz, help="time-zone offset in minutes"
    )


def _add_dates_arg(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--dates",
        nargs=2,
        metavar=("FIRST", "LAST"),
        required=required,
        help="yyyy-MM-dd",
    )


def _add_table_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="folder of the fact table")


def _add_table_or_database_args(parser: ArgumentParser) -> None:
    table_group = parser.add_mutually_exclusive_group(required=True)
    table_group.add_argument("--table", help="folder of the fact table")
    table_group.add_argument(
        "--database-table",
        help=f"its JDBC options are the settings {JDBC_CONF_PREFIX}*",
    )


def _add_report_args(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--reports", required=required, help="folder in which reports are saved"
    )
    parser.add_argument("--format", default="csv", choices=["csv", "parquet"])
