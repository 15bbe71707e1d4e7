"""Command-line interface for scheduled and manual runs: `python -m shelflake --lake PATH COMMAND ...`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from shelflake.entities import (
    CUSTOMERS,
    ENTITIES,
    LOADED_AT_COL,
    PRODUCTS,
    UPDATED_COL,
    Entity,
)
from shelflake.operators.checks import Severity
from shelflake.operators.upsert import OnNewColumn
from shelflake.plans.bronze import Source
from shelflake.plans.catalog import (
    BUILD_ORDER,
    Build,
    get_table_inventory,
    select_models,
)
from shelflake.plans.csv_loads import load_extract
from shelflake.plans.daily import DailyRun, QualityGateError
from shelflake.plans.erasure import erase_customers
from shelflake.plans.gates import DEFAULT_GATES, QualityGates
from shelflake.plans.quality import (
    CHECK_STAGES,
    LAYER_CHECKS,
    describe_failures,
    run_checks,
)
from shelflake.plans.silver import SilverPolicy, repair_silver
from shelflake.plans.versioned_sales import VERSION_CHECKS, VERSIONED_SALES
from shelflake.plans.wide_refresh import refresh_wide
from shelflake.reports import discover_reports
from shelflake.runs import Run
from shelflake.session import build_session
from shelflake.sources.database import DatabaseSource
from shelflake.sources.extracts import read_extract_files
from shelflake.sources.feeds import FeedSource, read_listings
from shelflake.sources.lake import GOLD, LAYERS, WIDE, Lake
from shelflake.sources.views import create_session_views, publish_views
from shelflake.streaming.customer_history import customer_history_job
from shelflake.streaming.lines import line_checks_job, line_versions_job
from shelflake.streaming.orders import (
    hourly_sales_job,
    live_orders_job,
    order_lines_job,
)
from shelflake.streaming.runner import StreamJob

logger = logging.getLogger(__name__)

Command = Callable[[Lake, argparse.Namespace], None]

_ENTITIES = {entity.name: entity for entity in ENTITIES}
_STREAMS: dict[str, Callable[[Lake], StreamJob]] = {
    "live-orders": live_orders_job,
    "hourly-sales": hourly_sales_job,
    "order-lines": lambda lake: order_lines_job(lake, lake.silver(PRODUCTS).read()),
    "customer-history": customer_history_job,
    "line-versions": line_versions_job,
    "line-checks": lambda lake: line_checks_job(lake, lake.silver(PRODUCTS).read()),
}
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a freshness or data quality check fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelflake").setLevel(logging.INFO)
    try:
        options.command(Lake(build_session(), options.lake), options)
    except QualityGateError as exc:
        logger.error("stopped: %s", exc)
        return 1
    return 0


def _run_daily(lake: Lake, options: argparse.Namespace) -> None:
    """Sync bronze, then build and check every layer in order."""
    run = Run.past(options.at) if options.replay else Run(options.at)
    DailyRun(
        lake,
        _build_source(lake, options),
        run,
        _build_silver_policy(options),
        options.full_refresh,
        gates=_load_quality_gates(options) or DEFAULT_GATES,
        publish=options.publish,
        listings=options.id_lists
        and partial(read_listings, lake.spark, options.id_lists, run),
    ).execute()


def _build(lake: Lake, options: argparse.Namespace) -> None:
    """Build the selected tables (all by default) without running checks."""
    selection = (options.layer, options.tag, options.table)
    models = select_models(*selection) if any(selection) else select_models(BUILD_ORDER)
    Build(lake, options.at, _build_silver_policy(options), options.full_refresh).run(
        models
    )


def _run_checks(lake: Lake, options: argparse.Namespace) -> None:
    """Run the data quality checks for one layer and log the results."""
    custom_gates = _load_quality_gates(options)
    checks = (custom_gates.checks if custom_gates else LAYER_CHECKS).get(
        options.layer, ()
    )
    if (
        not custom_gates
        and options.layer == GOLD
        and lake.table(GOLD, VERSIONED_SALES).exists
    ):
        checks = (*checks, *VERSION_CHECKS)
    failures = run_checks(lake, options.layer, options.at, checks)
    for severity in (Severity.REPORT, Severity.WARN):
        if summary := describe_failures(failures, severity):
            logger.warning("%s", summary)
    if errors := describe_failures(failures, Severity.ERROR):
        raise QualityGateError(errors)


def _load_csv(lake: Lake, options: argparse.Namespace) -> None:
    """Load one entity's CSV extracts into bronze and quarantine malformed lines."""
    load_extract(
        lake,
        _get_entity(options),
        read_extract_files(lake.spark, options.path),
        options.at,
    )


def _repair_silver(lake: Lake, options: argparse.Namespace) -> None:
    """Backfill one entity's silver table with bronze rows skipped by the incremental cursor."""
    entity = _get_entity(options)
    repair_silver(lake, entity, Build(lake, options.at).bronze(entity), options.at)


def _refresh_wide(lake: Lake, options: argparse.Namespace) -> None:
    """Incrementally refresh the wide layer, rejoining only orders affected by changes in silver."""
    refresh_wide(lake, options.at)


def _erase_customers(lake: Lake, options: argparse.Namespace) -> None:
    """Erase the personal data of customers deleted at the source, and list the folders to delete afterwards."""
    listings_df = read_listings(
        lake.spark, options.id_lists, Run(options.at), CUSTOMERS
    )
    for folder in erase_customers(lake, listings_df):
        print(folder)


def _list_tables(lake: Lake, _: argparse.Namespace) -> None:
    """List the built tables with their row counts and last build times."""
    table_refs = [
        (layer, table.name) for layer in LAYERS for table in lake.tables(layer)
    ]
    _show_or_write(get_table_inventory(lake, table_refs).orderBy("layer", "table_name"))


def _publish(lake: Lake, _: argparse.Namespace) -> None:
    """Register the current table versions as views in the Spark catalog, with one database per layer."""
    publish_views(lake)


def _run_sql(lake: Lake, options: argparse.Namespace) -> None:
    """Run a Spark SQL query on the lake's tables, and show the first rows or write the full result."""
    create_session_views(lake)
    if options.publish:
        publish_views(lake)
    _show_or_write(lake.spark.sql(options.query), options.output)


def _run_report(lake: Lake, options: argparse.Namespace) -> None:
    """Run a built-in audit, report or model on the lake, or list them all."""
    if options.name:
        _show_or_write(
            discover_reports()[options.name](lake.spark, lake.root), options.output
        )
    else:
        for name, report in discover_reports().items():
            print(f"{name}: {inspect.getdoc(report).splitlines()[0]}")


def _stream(lake: Lake, options: argparse.Namespace) -> None:
    """Run a streaming job on an input folder of Parquet files."""
    _STREAMS[options.job](lake).start(options.inbox, options.every).awaitTermination()


def _list_expired_folders(lake: Lake, options: argparse.Namespace) -> None:
    """List the data folders referenced only by expired table versions. Nothing is deleted."""
    for layer in LAYERS:
        # Retain fewer wide and gold versions: each is a full copy, and no incremental load reads old ones.
        keep_versions = options.keep_versions or (2 if layer in (WIDE, GOLD) else 30)
        for table in lake.tables(layer):
            for folder in table.expired_folders(keep_versions):
                print(folder)


def _build_source(lake: Lake, options: argparse.Namespace) -> Source:
    if options.feeds:
        return FeedSource(lake.spark, options.feeds)
    settings = json.loads(options.database.read_text())
    return DatabaseSource(
        lake.spark, settings.pop("url"), settings, options.connections
    )


def _load_quality_gates(options: argparse.Namespace) -> QualityGates | None:
    return options.gates and QualityGates.declared(
        json.loads(options.gates.read_text())
    )


def _build_silver_policy(options: argparse.Namespace) -> SilverPolicy:
    return SilverPolicy(
        cursor=options.cursor,
        lookback=timedelta(days=options.lookback_days),
        on_new_column=OnNewColumn(options.on_new_column),
    )


def _get_entity(options: argparse.Namespace) -> Entity:
    return _ENTITIES[options.entity]


def _show_or_write(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelflake", description="Build and inspect a retail data lake."
    )
    parser.add_argument(
        "--lake", required=True, help="the lake's root, on storage that Spark shares"
    )
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc).replace(tzinfo=None),
        help="the time of the run, without a zone (default: now, in UTC)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    daily = add_command("daily", _run_daily)
    source_group = daily.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--feeds", help="a folder with raw_<entity>.parquet for each entity"
    )
    source_group.add_argument(
        "--database", type=Path, help="a JSON file with a JDBC url and reader options"
    )
    daily.add_argument(
        "--connections", type=int, default=8, help="parallel reads per database table"
    )
    daily.add_argument(
        "--replay", action="store_true", help="ignore feed rows delivered from --at on"
    )
    daily.add_argument(
        "--publish", action="store_true", help="name each written table in the catalog"
    )
    daily.add_argument(
        "--id-lists",
        help="a folder with listed_<entity>.parquet, to record hard deletes",
    )
    _add_silver_options(daily)

    build = add_command("build", _build)
    build.add_argument("--layer", action="append", default=[], choices=BUILD_ORDER)
    build.add_argument("--tag", action="append", default=[], help="gold, dim or fct")
    build.add_argument("--table", action="append", default=[])
    _add_silver_options(build)

    check = add_command("check", _run_checks)
    check.add_argument("layer", choices=CHECK_STAGES)
    for gated_parser in (daily, check):
        gated_parser.add_argument(
            "--gates", type=Path, help="a JSON file of checks and freshness limits"
        )

    load_csv = add_command("load-csv", _load_csv)
    load_csv.add_argument("entity", choices=_ENTITIES)
    load_csv.add_argument("path", help="a CSV file, a folder of them, or a glob")

    add_command("repair", _repair_silver).add_argument("entity", choices=_ENTITIES)
    add_command("refresh-wide", _refresh_wide)
    add_command("erase", _erase_customers).add_argument(
        "id_lists", help="a folder with listed_customers.parquet"
    )
    add_command("tables", _list_tables)
    add_command("publish", _publish)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "inbox", help="a folder with one subfolder of Parquet files per entity"
    )
    stream.add_argument(
        "--every", help="such as '10 minutes' (default: catch up once, then stop)"
    )

    sql = add_command("sql", _run_sql)
    report = add_command("report", _run_report)
    sql.add_argument("query")
    sql.add_argument(
        "--publish", action="store_true", help="publish first, to use layer.table names"
    )
    report.add_argument("name", nargs="?", choices=discover_reports(), metavar="NAME")
    for query_parser in (sql, report):
        query_parser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )

    expired = add_command("expired", _list_expired_folders)
    expired.add_argument(
        "--keep-versions", type=int, help="default: 2 of wide and gold tables, else 30"
    )
    return parser


def _add_silver_options(parser: argparse.ArgumentParser) -> None:
    silver_group = parser.add_argument_group("how silver takes rows from bronze")
    silver_group.add_argument(
        "--full-refresh", action="store_true", help="rebuild it from all of bronze"
    )
    silver_group.add_argument(
        "--cursor", choices=(UPDATED_COL, LOADED_AT_COL), default=UPDATED_COL
    )
    silver_group.add_argument(
        "--lookback-days", type=float, default=0, help="also read behind the cursor"
    )
    silver_group.add_argument(
        "--on-new-column", choices=[mode.value for mode in OnNewColumn], default="fail"
    )
