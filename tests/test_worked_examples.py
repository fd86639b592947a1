"""Test queries against hand-computed results, on a small synthetic dataset with nulls and duplicates and on empty input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill import schemas
from ordermill.queries import exports, reports, returns
from tests.samples import (
    RATE_FEED,
    STORED_RATES,
    day,
    export_file,
    export_header,
    export_line,
    stored_header,
    stored_line,
)
from tests.support import arrow_table, collect_sorted_tuples

STORED_ROWS = [
    *[
        stored_header(
            "#1-US", "2022-06-29", 10.0, currency="EUR", total=8.0, lineitem_quantity=4
        )
    ]
    * 2,
    stored_line("#1-US", "2022-06-29", lineitem_sku="FAN-1", lineitem_quantity=None),
    stored_header(
        "#2-US",
        "2022-06-30",
        None,
        currency="EUR",
        channel="Marine",
        billing_company="Bolt",
        lineitem_quantity=2,
    ),
    stored_header(
        "#8-US", "2022-07-01", 99.0, currency="EUR", total=None, channel=None
    ),
]
EXPORT_ROWS = [
    *export_file(
        "1 US.csv",
        1,
        export_header("#1"),
        *[export_line("#1", cancelled_at="")] * 2,
        export_header(None),
        export_header("#3"),
    ),
    *export_file("1 us.csv", 1, export_header("#9")),
    *export_file(
        "2 US.csv",
        2,
        export_header("#3", financial_status="refunded"),
        export_header("#4", billing_name="Jo", total=None),
    ),
    *export_file(
        "2 US (1).csv",
        2,
        *[
            export_header(
                "#1", billing_name="Kim", tags="distributor", billing_country="CA"
            )
        ]
        * 2,
    ),
]
RETURN_ROWS = [
    *[("Acme", "2021Q1.xlsx", "LMP-1", "No LIGHT at all")] * 2,
    ("acme", "2021Q1.xlsx", "LMP-1", None),
    ("Acme", "2021Q2.xlsx", None, "wobbles when touched"),
    ("Bolt", "_2021Q2.xlsx", "LMP-1", "no light"),
    ("Bolt", "undated.xlsx", "LMP-1", "no light"),
]
TABLES = {
    "order_history": (
        schemas.ORDER_HISTORY,
        [{"row_id": row_id, **row} for row_id, row in enumerate(STORED_ROWS)],
    ),
    "order_exports": (schemas.EXPORT_ROWS, EXPORT_ROWS),
    "return_rows": (
        schemas.RETURN_ROWS,
        [
            dict(zip(("folder", "file_name", "sku", "defect"), row), row_no=n)
            for n, row in enumerate(RETURN_ROWS)
        ],
    ),
    "stored_rates": (
        schemas.RATES,
        [
            *STORED_RATES * 2,
            {"order_date": day("2022-06-29"), "currency": "EUR", "currency_rate": None},
        ],
    ),
    "rate_feed": (schemas.RATE_FEED, RATE_FEED * 2),
    "product_models": (
        schemas.PRODUCTS,
        [{"sku": "LMP-1", "model": model} for model in ("Lamp", "Light", None)]
        + [{"sku": "FAN-1", "model": "Fan"}],
    ),
    "defect_rules": (
        schemas.REWRITE_RULES,
        [{"rule_no": 1, "regex": ".*light.*", "replacement": "dark"}],
    ),
}
REPORTS_WITH_GRAND_TOTAL = (returns.defect_report, reports.daily_channel_revenue)


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("merchant")
    for variant in ("filled", "empty"):
        (root / variant).mkdir()
        for name, (schema, rows) in TABLES.items():
            pq.write_table(
                arrow_table(schema, rows if variant == "filled" else []),
                root / variant / f"{name}.parquet",
            )
    return root


def test_totals_are_zero_for_empty_input(spark, folders):
    assert collect_sorted_tuples(
        reports.orders_report_wide(spark, f"{folders}/empty")
    ) == [(True, "Total", *[0.0] * 8)]
    yoy_df = reports.year_over_year(spark, f"{folders}/empty")
    assert (
        collect_sorted_tuples(yoy_df, "series", "current_cum", "previous_cum")
        == [("Total", 0.0, 0.0)] * 66
    )
