"""Select order headers and line items from the orders table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, row_number, struct

from ordermill.functions.periods import DateRange
from ordermill.operators.hot_keys import (
    find_hot_keys,
    join_summary,
    add_row_numbers,
    route_hot_keys,
)
from ordermill.schemas import HEADER_COLUMNS, LINE_COLUMNS
from ordermill.sources.scratch import materialise
from ordermill.validation import require_columns

# A single order id, a short list of ids, or a DataFrame of any size with an `order_id` column.
OrderIds = str | Sequence[str] | DataFrame

# Header columns that are propagated to the line items of a distributor order.
INHERITED_COLUMNS = ("billing_company", "channel")


def rows_of(orders: DataFrame, order_ids: OrderIds) -> DataFrame:
    """Return all rows of the given orders. Unknown and duplicate ids are ignored."""
    if isinstance(order_ids, DataFrame):
        return join_summary(
            orders, order_ids.select("order_id").distinct(), ["order_id"], "left_semi"
        )
    return orders.filter(
        col("order_id").isin(
            [order_ids] if isinstance(order_ids, str) else list(order_ids)
        )
    )


def with_line_no(orders: DataFrame) -> DataFrame:
    """Add `line_no`, a 1-based row number within each order, ordered by `row_id`."""
    line_no = (
        row_number().over(Window.partitionBy("order_id").orderBy("row_id")).cast("long")
    )
    return route_hot_keys(
        [orders],
        "order_id",
        find_hot_keys(orders, "order_id"),
        ordinary_step=lambda df: df.withColumn("line_no", line_no),
        hot_step=lambda df: add_row_numbers(df, ["order_id"], "row_id", "line_no"),
    )


def select_order_headers(
    orders: DataFrame, order_ids: OrderIds, columns: Sequence[str] = HEADER_COLUMNS
) -> DataFrame:
    require_columns(orders, columns, "the orders")
    return rows_of(orders.filter("is_order_header"), order_ids).select(
        *dict.fromkeys(["row_id", *columns])
    )


def select_order_lines(
    orders: DataFrame, order_ids: OrderIds, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Return the numbered line items of the given orders. Header rows also count as line items."""
    require_columns(orders, columns, "the orders")
    return with_line_no(rows_of(orders, order_ids)).select("line_no", *columns)


def select_distributor_headers(
    orders: DataFrame, dates: DateRange | None = None, condition: Column | None = None
) -> DataFrame:
    """Return distributor order headers that have an `order_date` within `dates` and match `condition`."""
    headers = orders.filter(col("is_order_header") & col("distributor"))
    if dates is not None:
        headers = headers.filter(dates.contains("order_date"))
    return headers if condition is None else headers.filter(condition)


def select_distributor_lines(
    orders: DataFrame, dates: DateRange | None = None, condition: Column | None = None
) -> DataFrame:
    """Return distributor line items with a `lineitem_date` within `dates`, with their order's company and channel.

    An order is included if it has a distributor row where both are non-null; the first such row supplies the values.
    `condition` is applied at the order level: an order matches if any of its rows does.
    """
    has_owner = (
        col("distributor")
        & col("billing_company").isNotNull()
        & col("channel").isNotNull()
    )
    first_owner = F.min(struct("row_id", *INHERITED_COLUMNS)).alias("owner")
    in_range = lit(True) if dates is None else dates.contains("lineitem_date")
    lines = orders.filter(in_range)
    owner_rows = orders.filter(has_owner)
    if condition is None:
        owners = owner_rows.groupBy("order_id").agg(first_owner)
    else:
        # Nearly every order matches on an in-range line, so out-of-range rows are joined only to the few that do not.
        match_flags = lines.groupBy("order_id").agg(
            bool_or(condition.eqNullSafe(True)).alias("passes")
        )
        owners = (
            owner_rows.groupBy("order_id")
            .agg(first_owner)
            .join(match_flags, "order_id")
        )
        owners = materialise(owners, partition_by=["passes"])
        out_of_range_matches = orders.filter(
            condition & ~in_range.eqNullSafe(True)
        ).select("order_id")
        additional_owners = out_of_range_matches.join(
            owners.filter(~col("passes")), "order_id"
        ).distinct()
        owners = owners.filter("passes").unionByName(additional_owners)
    order_attributes = owners.select("order_id", "owner.*").drop("row_id")
    return join_summary(lines.drop(*INHERITED_COLUMNS), order_attributes, ["order_id"])
