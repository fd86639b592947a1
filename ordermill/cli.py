"""One command per job. `python -m ordermill COMMAND --help` describes each."""

import argparse
import dataclasses
import datetime as dt
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ordermill import schemas
from ordermill.errors import OrdermillError
from ordermill.functions.order_fields import DEFAULT_STORE_PATTERN
from ordermill.functions.periods import MONTHS_PER_PERIOD, DateRange
from ordermill.operators import anonymise, decomposition, selection
from ordermill.operators.exports import OrderRules, get_valid_rows
from ordermill.operators.rates import conversion_rates
from ordermill.plans import (
    dashboard,
    demo,
    documents,
    forecasts,
    maintenance,
    order_import,
    reports,
    service_load,
)
from ordermill.plans import rates as rate_jobs
from ordermill.session import get_session
from ordermill.sources.csv_tables import publish_csv
from ordermill.sources.returns_tree import watch_returns_tree
from ordermill.sources.tables import (
    read_channels,
    read_dictionary,
    read_table,
    stream_table,
)
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.orders import OrderImportStream
from ordermill.streaming.service import ServiceStream

_SERIES = {
    "channel": forecasts.channel_revenue,
    "company": forecasts.company_revenue,
    "sku": forecasts.sku_demand,
}

_EXTRACT_REPORTS = {
    "headers": (reports.extract_headers, schemas.HEADER_COLUMNS),
    "lines": (reports.extract_lines, schemas.LINE_COLUMNS),
}

_PATH_ARG_HELP = {
    "warehouse": "folder that holds the orders table, the rates and the quarantine",
    "exports": "folder of CSV order exports",
    "rows": "Parquet folder of parsed export rows with file_name, row_no, batch_no and landed_at",
    "rate-feed": "table of rate_date, currency and usd_rate",
    "returns": "folder with a subfolder of returns workbooks per distributor",
    "products": "table of sku, model and price",
    "service": "output folder of load-returns",
    "output": "folder in which the results are published",
    "company-rules": "dictionary of company names: rule_no, regex, replacement",
    "defect-rules": "dictionary of defect classes: rule_no, regex, replacement",
    "channel-rules": "list of sales channels: rule_no, channel",
    "orders": "existing Parquet table of orders",
    "rates": "existing table of order_date, currency_rate and currency",
}


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Start a warehouse from existing orders, existing rates, or both."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.orders:
        warehouse.orders.adopt(args.orders)
    if args.rates:
        warehouse.rates.adopt(args.rates)


def import_orders(spark: SparkSession, args: Namespace) -> None:
    """Import a folder of CSV exports into the orders table."""
    summary = order_import.import_folder(
        args.exports,
        Warehouse(spark, args.warehouse),
        _read_rate_feed(spark, args),
        _load_order_rules(spark, args),
        regenerate_rates=args.regenerate_rates,
        strict=args.strict,
        batch_no=args.batch_no,
    )
    print(json.dumps(dataclasses.asdict(summary)))


def import_batches(spark: SparkSession, args: Namespace) -> None:
    """Import parsed export rows batch by batch, going on where an earlier run stopped."""
    rows = read_table(spark, args.rows, schemas.EXPORT_ROWS)
    warehouse = Warehouse(spark, args.warehouse)
    summary = order_import.import_batches(
        rows, warehouse, _read_rate_feed(spark, args), _load_order_rules(spark, args)
    )
    print(json.dumps(dataclasses.asdict(summary)))


def stream_orders(spark: SparkSession, args: Namespace) -> None:
    """Apply the parsed export rows that have arrived since the last run."""
    warehouse = Warehouse(spark, args.warehouse)
    rates = conversion_rates(warehouse.rates.read(), _read_rate_feed(spark, args))
    stream = OrderImportStream(warehouse, rates, _load_order_rules(spark, args))
    stream.catch_up(stream_table(spark, args.rows, schemas.EXPORT_ROWS))


def update_rates(spark: SparkSession, args: Namespace) -> None:
    """Fetch the rates that a folder of CSV exports needs, without importing it."""
    warehouse = Warehouse(spark, args.warehouse)
    records = order_import.read_export_folder(
        args.exports, warehouse.quarantine, OrderRules(args.stores)
    )
    rows = get_valid_rows(records, args.stores)
    rate_jobs.update_rates(
        rows,
        warehouse.rates,
        _read_rate_feed(spark, args),
        regenerate=args.regenerate_rates,
    )


def maintain(spark: SparkSession, args: Namespace) -> None:
    """Repair the orders table: rates, company names, the prices of replacements. Then compact it."""
    table = _open_existing_warehouse(spark, args).orders
    if args.reset_replacement_prices:
        maintenance.reset_replacement_prices(table)
    if args.rate_feed:
        maintenance.backfill_usd_totals(
            table, _read_rate_feed(spark, args), f"{args.warehouse}/backfill"
        )
    if args.company_rules:
        maintenance.clean_company_names(
            table, read_dictionary(spark, args.company_rules)
        )
    if args.compact or args.buckets:
        print(table.compact(args.buckets))


def show_order(spark: SparkSession, args: Namespace) -> None:
    """Print one order's header and its first lines."""
    orders = _open_existing_warehouse(spark, args).orders.rows_of(
        spark.range(1).select(lit(args.order_id).alias("order_id"))
    )
    selection.select_order_headers(orders, args.order_id).show(
        truncate=False, vertical=True
    )
    selection.select_order_lines(orders, args.order_id).orderBy("line_no").show(
        args.lines, truncate=False
    )


def export_documents(spark: SparkSession, args: Namespace) -> None:
    """Export every order as a JSON document."""
    documents.export_documents(
        _read_orders(spark, args), args.output, buckets=args.buckets
    )


def make_demo(spark: SparkSession, args: Namespace) -> None:
    """Make a new warehouse with disguised orders."""
    demo.make_demo_warehouse(
        _read_orders(spark, args),
        Warehouse(spark, args.output),
        args.columns,
        args.seed,
    )


def load_returns(spark: SparkSession, args: Namespace) -> None:
    """Build the service table and its check lists from the returns workbooks."""
    defects = read_dictionary(spark, args.defect_rules) if args.defect_rules else ()
    products = read_table(spark, args.products, schemas.PRODUCTS)
    service_load.load_workbooks(
        args.returns, products, defects, args.output, args.strict
    )


def stream_returns(spark: SparkSession, args: Namespace) -> None:
    """Bring a service table up to date with the workbooks that have come, changed or gone since the last run."""
    defects = read_dictionary(spark, args.defect_rules) if args.defect_rules else ()
    stream = ServiceStream(
        spark, args.output, read_table(spark, args.products, schemas.PRODUCTS), defects
    )
    stream.catch_up(watch_returns_tree(spark, args.returns))


def extract(spark: SparkSession, args: Namespace) -> None:
    """Publish distributors' order headers or lines as raw rows."""
    select, usual_columns = _EXTRACT_REPORTS[args.kind]
    orders = _read_orders(spark, args)
    dates = DateRange(args.start, args.end)
    rows = select(
        orders, dates, _parse_filter(args), args.columns or usual_columns, args.period
    )
    publish_csv({args.kind: rows}, args.output)


def channel_series(spark: SparkSession, args: Namespace) -> None:
    """Publish gap-free series of one or more measures per channel."""
    dates = DateRange(args.start, args.end)
    reports.publish_channel_series(
        _read_orders(spark, args),
        dates,
        args.measures,
        args.output,
        args.period,
        args.window,
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Publish the revenue, units and return-rate reports."""
    reports.publish_report_pack(
        _read_orders(spark, args),
        service_load.read_service_table(spark, args.service),
        read_table(spark, args.products, schemas.PRODUCTS),
        DateRange(args.start, args.end),
        args.output,
        where=_parse_filter(args),
        revenue_layout=reports.Layout(args.revenue_period, args.revenue_by),
        units_layout=reports.Layout(args.units_period, args.units_by),
    )


def fill_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the data of the dashboard's panels."""
    dates = DateRange(args.start, args.end)
    dashboard.publish_dashboard(
        _read_orders(spark, args), dates, args.output, args.period, args.window
    )


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Diagnose monthly series and forecast them."""
    chosen = {
        field.name: getattr(args, field.name)
        for field in dataclasses.fields(forecasts.ForecastSettings)
    }
    series = _SERIES[args.by](
        _read_orders(spark, args), DateRange(args.start, args.end)
    )
    forecasts.publish_forecast(
        series, args.output, forecasts.ForecastSettings(**chosen)
    )


def compare_models(spark: SparkSession, args: Namespace) -> None:
    """Tune three model families per series and set their forecasts side by side."""
    series = _SERIES[args.by](
        _read_orders(spark, args), DateRange(args.start, args.end)
    )
    forecasts.publish_model_comparison(series, args.output, args.horizon)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ordermill", description="Tables may be Parquet, .csv or .xlsx."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable, *paths: str, optional: Sequence[str] = (), dated: bool = False
    ) -> ArgumentParser:
        added = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        for name in (*paths, *optional):
            added.add_argument(
                f"--{name}",
                required=name in paths,
                metavar="PATH",
                help=_PATH_ARG_HELP[name],
            )
        for name in ("--start", "--end") if dated else ():
            added.add_argument(
                name, required=True, type=dt.date.fromisoformat, metavar="YYYY-MM-DD"
            )
        return added

    command(adopt, "warehouse", optional=["orders", "rates"])

    def importing(job: Callable, source: str) -> ArgumentParser:
        added = command(
            job,
            "warehouse",
            source,
            "rate-feed",
            optional=["company-rules", "channel-rules"],
        )
        added.add_argument(
            "--stores",
            default=DEFAULT_STORE_PATTERN,
            help="pattern that finds the store in a file name",
        )
        return added

    importing(import_batches, "rows")
    importing(stream_orders, "rows")

    added = importing(import_orders, "exports")
    added.add_argument(
        "--batch-no", type=int, default=1, help="number that the imported rows carry"
    )
    added.add_argument(
        "--regenerate-rates",
        action="store_true",
        help="rebuild the rates instead of extending them",
    )
    added.add_argument(
        "--strict", action="store_true", help="stop if a CSV file names no store"
    )

    added = command(update_rates, "warehouse", "exports", "rate-feed")
    added.add_argument(
        "--stores",
        default=DEFAULT_STORE_PATTERN,
        help="pattern that finds the store in a file name",
    )
    added.add_argument(
        "--regenerate-rates",
        action="store_true",
        help="rebuild the rates instead of extending them",
    )

    added = command(maintain, "warehouse", optional=["rate-feed", "company-rules"])
    added.add_argument(
        "--reset-replacement-prices",
        action="store_true",
        help="clear the unit prices of RMA orders",
    )
    added.add_argument(
        "--compact",
        action="store_true",
        help="write one plain Parquet table and print its folder",
    )
    added.add_argument(
        "--buckets", type=int, help="compact into so many hash buckets of the order id"
    )

    added = command(show_order, "warehouse")
    added.add_argument("order_id")
    added.add_argument("--lines", type=int, default=100, help="how many lines to print")

    added = command(export_documents, "warehouse", "output")
    added.add_argument("--buckets", type=int, help="number of subfolders")

    added = command(make_demo, "warehouse", "output")
    added.add_argument(
        "--columns",
        nargs="+",
        default=anonymise.DEMO_COLUMNS,
        help="the columns to disguise",
    )
    added.add_argument("--seed", type=int, default=anonymise.DEMO_SEED)

    added = command(
        load_returns, "returns", "products", "output", optional=["defect-rules"]
    )
    added.add_argument(
        "--strict",
        action="store_true",
        help="stop if a workbook's name holds no quarter",
    )

    command(stream_returns, "returns", "products", "output", optional=["defect-rules"])

    added = command(extract, "warehouse", "output", dated=True)
    added.add_argument("kind", choices=_EXTRACT_REPORTS)
    added.add_argument("--where", help="SQL condition on the orders")
    added.add_argument("--columns", nargs="+", metavar="COLUMN")
    added.add_argument("--period", choices=MONTHS_PER_PERIOD, default="M")

    added = command(channel_series, "warehouse", "output", dated=True)
    added.add_argument("--measures", nargs="+", default=["total_usd"], metavar="COLUMN")
    added.add_argument("--period", choices=MONTHS_PER_PERIOD, default="M")
    added.add_argument(
        "--window", type=int, default=6, help="periods in the rolling mean"
    )

    added = command(report, "warehouse", "service", "products", "output", dated=True)
    added.add_argument("--where", help="SQL condition on the orders")
    for name, layout in (
        ("revenue", reports.BY_COMPANY),
        ("units", reports.BY_PRODUCT_AND_YEAR),
    ):
        added.add_argument(
            f"--{name}-period", choices=MONTHS_PER_PERIOD, default=layout.period
        )
        added.add_argument(
            f"--{name}-by", nargs="+", default=layout.drill_down, metavar="COLUMN"
        )

    added = command(fill_dashboard, "warehouse", "output", dated=True)
    added.add_argument("--period", choices=MONTHS_PER_PERIOD, default="M")
    added.add_argument(
        "--window", type=int, default=6, help="periods in the rolling mean"
    )

    added = command(forecast, "warehouse", "output", dated=True)
    added.add_argument("--by", choices=_SERIES, default="channel")
    added.add_argument("--clip-outliers", action=argparse.BooleanOptionalAction)
    added.add_argument(
        "--model", choices=decomposition.MODELS, help="kind of decomposition"
    )
    for name in ("--window", "--months-shown", "--season-length", "--horizon"):
        added.add_argument(name, type=int, metavar="MONTHS")
    added.set_defaults(**dataclasses.asdict(forecasts.ForecastSettings()))

    added = command(compare_models, "warehouse", "output", dated=True)
    added.add_argument("--by", choices=_SERIES, default="channel")
    added.add_argument("--horizon", type=int, default=3, metavar="MONTHS")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    try:
        args.job(get_session(f"ordermill {args.job.__name__}"), args)
    except OrdermillError as error:
        print(f"ordermill: {error}", file=sys.stderr)
        return 1
    return 0


def _parse_filter(args: Namespace) -> Column | None:
    return expr(args.where) if args.where else None


def _read_rate_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.rate_feed, schemas.RATE_FEED)


def _load_order_rules(spark: SparkSession, args: Namespace) -> OrderRules:
    return OrderRules(
        stores=args.stores,
        companies=(
            read_dictionary(spark, args.company_rules) if args.company_rules else ()
        ),
        channels=read_channels(spark, args.channel_rules) if args.channel_rules else (),
    )


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.orders.versions.require_current()
    return warehouse


def _read_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_existing_warehouse(spark, args).orders.read()
