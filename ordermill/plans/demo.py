"""Create an anonymised copy of the orders table for demonstrating reports to external audiences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermill.operators.anonymise import DEMO_COLUMNS, DEMO_SEED, anonymise_orders
from ordermill.sources.warehouse import Warehouse
from ordermill.validation import require

# Columns copied to the demo unchanged. All other columns are either anonymised or left empty.
NON_SENSITIVE_COLUMNS = (
    "row_id order_id store is_order_header distributor region source currency currency_rate billing_country"
    " shipping_country order_date lineitem_date created_at paid_at fulfilled_at financial_status fulfillment_status"
    " lineitem_fulfillment_status lineitem_quantity total_quantity"
).split()


def make_demo_warehouse(
    orders: DataFrame,
    target: Warehouse,
    columns: Sequence[str] = DEMO_COLUMNS,
    seed: int = DEMO_SEED,
) -> None:
    """Write the anonymised orders to a new warehouse that any report job can read.

    Addresses, phone numbers, tags, nested line items and other amounts could identify the real orders, so they are
    omitted unless they are listed in the `columns` to anonymise.
    """
    require(
        target.orders.versions.current() is None, f"{target.root} already holds orders"
    )
    path = f"{target.root}/disguised_orders"
    anonymise_orders(orders, columns, seed).select(
        *dict.fromkeys([*NON_SENSITIVE_COLUMNS, *columns])
    ).write.parquet(path)
    target.orders.adopt(path)
