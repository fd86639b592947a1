"""End-to-end CLI tests, from raw input files to published results."""

import pytest

from ordermill import schemas
from ordermill.cli import main
from ordermill.plans.documents import fetch_document
from ordermill.sources.warehouse import Warehouse
from tests.samples import (
    to_csv_text,
    export_file,
    export_header,
    export_line,
    make_workbook,
)
from tests.support import read_published_csv, table, collect_sorted_tuples

MONTHS = [
    f"{year}-{month:02d}" for year in (2019, 2020, 2021) for month in range(1, 13)
]
THREE_YEAR_ARGS = "--start 2019-01-01 --end 2021-12-31"


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Create a directory of synthetic input files and import the exports into a warehouse."""
    folder = tmp_path_factory.mktemp("merchant")
    buyer = {
        "tags": "Distributor, marine",
        "billing_name": "Acme Limited",
        "currency": "EUR",
    }
    buyer |= {"shipping_name": "Robin Example", "billing_phone": "555-0100"}
    orders = [
        export_header(f"#{number}", created_at=f"{month}-15", **buyer)
        for number, month in enumerate(MONTHS)
    ]
    files = {
        "exports/orders_EU.csv": to_csv_text(
            *orders, export_line("#0", created_at="2019-01-15", lineitem_quantity=28)
        ).encode(),
        "feed.csv": "\n".join(
            ["rate_date,currency,usd_rate", *[f"{month}-15,EUR,2" for month in MONTHS]]
        ).encode(),
        "companies.csv": b"rule_no,regex,replacement\n1,Limited,Ltd\n",
        "channels.csv": b"rule_no,channel\n1,Marine\n",
        "products.xlsx": make_workbook(
            ["sku", "model", "price"], ["LMP-1", "Lamp", 10]
        ),
        "returns/Acme Ltd/2021Q1.xlsx": make_workbook(
            ["LMP-1", "lamp", "12S012345", "dead"]
        ),
    }
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    rule_args = "--company-rules ~/companies.csv --channel-rules ~/channels.csv"
    run(
        folder,
        f"import-orders --warehouse ~/w --exports ~/exports --rate-feed ~/feed.csv --regenerate-rates {rule_args}",
    )
    return folder


def run(home, command: str, expected_status: int = 0) -> None:
    assert (
        main([arg.replace("~", str(home)) for arg in command.split()])
        == expected_status
    )


def test_reports(spark, home):
    run(
        home,
        "load-returns --returns ~/returns --products ~/products.xlsx --output ~/service",
    )
    run(
        home,
        f"report --warehouse ~/w --service ~/service --products ~/products.xlsx --output ~/pack {THREE_YEAR_ARGS}",
    )
    totals = [
        row
        for row in read_published_csv(spark, home / "pack", "orders")
        if row["level"] == "row"
    ]
    assert [(row["billing_company"], row["amount"]) for row in totals] == [
        ("Acme Ltd", "7200.0")
    ]
    assert [
        row["return_rate"]
        for row in read_published_csv(spark, home / "pack", "return_rates")
    ] == ["1.0", "1.0"]

    run(
        home,
        f"fill-dashboard --warehouse ~/w --output ~/dashboard --period Y --window 2 {THREE_YEAR_ARGS}",
    )
    assert {
        row["label"] for row in read_published_csv(spark, home / "dashboard", "amount")
    } == {"Marine", "Total"}


def test_series_and_extracts(spark, home):
    run(
        home,
        f"channel-series --warehouse ~/w --output ~/series --measures total total_usd --period Y {THREE_YEAR_ARGS}",
    )
    series = read_published_csv(spark, home / "series", "series")
    assert {row["measure"]: row["cum"] for row in series} == {
        "total": "3600.0",
        "total_usd": "7200.0",
    }
    run(
        home,
        f"channel-series --warehouse ~/w --output ~/series --measures tags {THREE_YEAR_ARGS}",
        expected_status=1,
    )

    run(
        home,
        f"extract lines --warehouse ~/w --output ~/extract --where lineitem_quantity>2 {THREE_YEAR_ARGS}",
    )
    assert sorted(
        row["lineitem_quantity"]
        for row in read_published_csv(spark, home / "extract", "lines")
    ) == ["2", "28"]


def test_update_rates_does_not_import_orders(spark, home):
    run(
        home,
        "update-rates --warehouse ~/rates --exports ~/exports --rate-feed ~/feed.csv --regenerate-rates",
    )
    warehouse = Warehouse(spark, home / "rates")
    assert (warehouse.rates.read().count(), warehouse.orders.row_count()) == (36, 0)


def test_forecasts(spark, home):
    run(
        home,
        f"forecast --warehouse ~/w --output ~/forecast --by company --clip-outliers --horizon 4 {THREE_YEAR_ARGS}",
    )
    assert float(
        read_published_csv(spark, home / "forecast", "totals")[0]["normal"]
    ) == pytest.approx(800)

    run(
        home,
        f"compare-models --warehouse ~/w --output ~/contest --by company {THREE_YEAR_ARGS}",
    )
    total_row = read_published_csv(spark, home / "contest", "comparison")[-1]
    model_totals = [
        float(total_row[name])
        for name in ("last_actual", "smoothing", "trend_season", "sarima")
    ]
    assert (total_row["period"], model_totals) == ("Total", pytest.approx([600] * 4))


def test_show_order_and_export_documents(spark, home, capsys):
    run(home, "show-order --warehouse ~/w #0-EU")
    assert "Acme Ltd" in capsys.readouterr().out
    run(home, "export-documents --warehouse ~/w --output ~/documents --buckets 2")
    assert fetch_document(spark, str(home / "documents"), "#0-EU")["lineitems"][
        "lineitem_quantity"
    ] == ["2", "28"]


def test_make_demo_adopt_and_maintain(spark, home):
    run(home, "make-demo --warehouse ~/w --output ~/demo")
    run(home, "adopt --warehouse ~/second --orders ~/demo/disguised_orders")
    run(
        home,
        "maintain --warehouse ~/second --company-rules ~/companies.csv --reset-replacement-prices --buckets 2",
    )
    anonymised_df = Warehouse(spark, home / "second").orders.read()
    assert collect_sorted_tuples(
        anonymised_df.groupBy("lineitem_sku", "lineitems_json", "tags").count()
    ) == [("sku0", None, None, 37)]
    assert anonymised_df.dropna(
        how="all", subset=["shipping_name", "billing_phone", "lineitem_discount"]
    ).isEmpty()


@pytest.mark.parametrize("command", ["import-batches", "stream-orders"])
def test_imports_parsed_rows(spark, home, tmp_path, command):
    rows = export_file(
        "US.csv", 1, export_header("#1"), export_header("#2")
    ) + export_file("US 2.csv", 2, export_header("#1", total=7.0))
    table(spark, schemas.EXPORT_ROWS, rows).write.parquet(str(tmp_path / "rows"))
    (tmp_path / "rates.csv").write_text(
        ",order_date,currency_rate,currency\n0,2022-06-30,1.25,EUR\n"
    )
    run(tmp_path, "adopt --warehouse ~/w --rates ~/rates.csv")
    run(
        tmp_path, f"{command} --warehouse ~/w --rows ~/rows --rate-feed {home}/feed.csv"
    )
    orders_df = Warehouse(spark, tmp_path / "w").orders.read()
    assert collect_sorted_tuples(orders_df, "order_id", "total_usd") == [
        ("#1-US", 7.0),
        ("#2-US", 100.0),
    ]


def test_error_prints_message_and_returns_nonzero_status(home, capsys):
    run(home, "show-order --warehouse ~/nowhere #0-EU", expected_status=1)
    assert "nothing has been published" in capsys.readouterr().err
