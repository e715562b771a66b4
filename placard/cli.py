"""Command-line interface for running the daily job, individual analyses, dashboard views and built-in queries."""

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from placard.catalog import discover_queries
from placard.dashboard.stored import Dashboard
from placard.grades.store import LATEST_GRADE, store_latest_grade, store_summary
from placard.grades.summaries import SUMMARY_BUILDERS
from placard.ingest.load import BAD_RECORDS, INSPECTIONS
from placard.ingest.queries import read_feeds
from placard.ingest.records import CSV_DIALECT
from placard.plans.daily import daily_refresh
from placard.plans.refresh import analysis_refresh
from placard.runtime.scratch import cleanup_scratch
from placard.runtime.session import build_session
from placard.sources.feeds import Feeds, LiveFeeds
from placard.sources.landing import LandingArea
from placard.sources.published import PublishedWarehouse
from placard.sources.warehouse import Warehouse


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_feed(text: str) -> tuple[int, str]:
    feed_id, url = _parse_assignment(text)
    if not feed_id.isdecimal():
        raise argparse.ArgumentTypeError(f"a feed's id is a number, not {feed_id!r}")
    return int(feed_id), url


def _call_with_settings(
    func: Callable[..., DataFrame],
    positional_args: Sequence[object],
    settings: list[tuple[str, str]],
) -> DataFrame:
    """Call ``func`` with the ``--set`` options, casting values for parameters annotated as int or float."""
    signature = inspect.signature(func)
    try:
        bound_args = signature.bind(*positional_args, **dict(settings))
        for name, raw_value in settings:
            param_type = signature.parameters[name].annotation
            bound_args.arguments[name] = (
                param_type(raw_value) if param_type in (int, float) else raw_value
            )
    except (TypeError, ValueError) as exc:
        valid_params = (
            ", ".join(list(signature.parameters)[len(positional_args) :]) or "none"
        )
        raise SystemExit(f"--set: {exc} (parameters: {valid_params})") from exc
    return func(*bound_args.args, **bound_args.kwargs)


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.format(options.format).options(header=True, **CSV_DIALECT).save(
            options.output
        )
    else:
        df.show(options.rows, truncate=60)


def _build_feeds(spark: SparkSession, options: argparse.Namespace) -> Feeds:
    if options.recorded:
        return read_feeds(spark, options.recorded)
    token = options.token_file.read_text().strip() if options.token_file else None
    return LiveFeeds(
        spark.createDataFrame(options.feed, "feed_id bigint, url string"),
        app_token=token,
    )


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.publish:
        return PublishedWarehouse(spark, options.warehouse, options.publish)
    return Warehouse(spark, options.warehouse)


def _handle_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    feeds = _build_feeds(spark, options)
    landing = LandingArea(spark, options.landing)
    run_date = options.date.isoformat()
    report = daily_refresh(
        feeds,
        landing,
        _open_warehouse(spark, options),
        run_date,
        allow_gaps=not options.no_gaps,
    )
    print(json.dumps(asdict(report)))
    if report.failed:
        raise SystemExit(
            "The source could not be fetched; the tables keep their old content."
        )
    if report.skipped_feeds or report.skipped_pages:
        raise SystemExit(
            "Part of the source could not be fetched; the tables were rebuilt from the rest."
        )


def _handle_analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(spark, options)
    if options.only in SUMMARY_BUILDERS:
        store_summary(options.only, warehouse)
        return
    inspections = (
        spark.read.parquet(options.inspections)
        if options.inspections
        else warehouse.read(INSPECTIONS)
    )
    rebuild = store_latest_grade if options.only else analysis_refresh
    rebuild(inspections, warehouse)


def _handle_view(spark: SparkSession, options: argparse.Namespace) -> None:
    panel_method = getattr(
        Dashboard(Warehouse(spark, options.warehouse)), options.panel
    )
    _output_result(_call_with_settings(panel_method, [], options.set), options)


def _handle_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    for table in map(
        warehouse.table, (INSPECTIONS, BAD_RECORDS, LATEST_GRADE, *SUMMARY_BUILDERS)
    ):
        if table.exists():
            table.read().createOrReplaceTempView(table.name)
    _output_result(spark.sql(options.question, args=dict(options.set)), options)


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(
        _call_with_settings(
            discover_queries()[options.query], [spark, options.tables], options.set
        ),
        options,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placard", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    warehouse_parent = argparse.ArgumentParser(add_help=False)
    warehouse_parent.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    publish_parent = argparse.ArgumentParser(add_help=False, parents=[warehouse_parent])
    publish_parent.add_argument(
        "--publish",
        metavar="NAMESPACE",
        help="register the tables in Spark's catalog, under this",
    )
    query_parent = argparse.ArgumentParser(add_help=False)
    query_parent.add_argument(
        "--set",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    query_parent.add_argument(
        "--output",
        help="new folder for the whole result; without it, the first rows are shown",
    )
    query_parent.add_argument(
        "--format", default="parquet", help="any format that Spark can write"
    )
    query_parent.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[publish_parent],
        help="archive, download, load and analyse one day",
    )
    refresh_parser.set_defaults(action=_handle_refresh)
    refresh_parser.add_argument(
        "--date", type=dt.date.fromisoformat, default=dt.date.today(), help="yyyy-MM-dd"
    )
    refresh_parser.add_argument(
        "--landing", required=True, help="folder for the downloaded pages"
    )
    refresh_parser.add_argument(
        "--token-file", type=Path, help="file that holds the API's application token"
    )
    refresh_parser.add_argument(
        "--no-gaps",
        action="store_true",
        help="keep the old tables if any page or feed is missing",
    )
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--feed",
        type=_parse_feed,
        action="append",
        metavar="ID=URL",
        help="a live feed",
    )
    source_group.add_argument(
        "--recorded",
        metavar="FOLDER",
        help="replay source_counts and source_pages from here",
    )

    analyse_parser = subparsers.add_parser(
        "analyse",
        parents=[publish_parent],
        help="rebuild the latest grades and summaries",
    )
    analyse_parser.set_defaults(action=_handle_analyse)
    analyse_parser.add_argument(
        "--inspections", help="Parquet table to read instead of the warehouse's own"
    )
    analyse_parser.add_argument(
        "--only",
        choices=[LATEST_GRADE, *SUMMARY_BUILDERS],
        help="rebuild just this table",
    )

    view_parser = subparsers.add_parser(
        "view",
        parents=[warehouse_parent, query_parent],
        help="get the data of a dashboard panel",
    )
    view_parser.set_defaults(action=_handle_view)
    view_parser.add_argument(
        "panel", choices=[name for name in vars(Dashboard) if not name.startswith("_")]
    )

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[warehouse_parent, query_parent],
        help="query the tables of the daily job by name",
    )
    sql_parser.set_defaults(action=_handle_sql)
    sql_parser.add_argument(
        "question", help="Spark SQL, in which :NAME stands for a value given with --set"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[query_parent], help="run a ready-made query"
    )
    run_parser.set_defaults(action=_handle_run)
    run_parser.add_argument("query", choices=discover_queries(), metavar="QUERY")
    run_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    if options.command == "list":
        lines = [
            f"{name:30} {inspect.getdoc(query).splitlines()[0]}\n"
            for name, query in discover_queries().items()
        ]
        print("".join(lines), end="")
        return

    logging.basicConfig()
    logging.getLogger("placard").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            options.action(spark, options)
        except FileNotFoundError as exc:
            raise SystemExit(str(exc)) from exc
        finally:
            cleanup_scratch()
