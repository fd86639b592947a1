"""Derived columns and predicates for exported or stored order rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    substring_index,
    try_divide,
    when,
)

from ordermill.functions.text import WHITESPACE_PATTERN, first_match, to_spark_pattern

# Merchant-specific constants.
DEFAULT_STORE_PATTERN = "US|EU|UK"
BASE_CURRENCY = "USD"
NORTH_AMERICA = ("US", "CA")
HEAD_OFFICE_CHANNEL = "HQ"
REPLACEMENT_CHANNEL = "RMA - distributor"
DISTRIBUTOR_TAG_PATTERN = "[Dd]istributor"
REPLACEMENT_TAG_PATTERN = "(?i)rma"


def local_date(time_text: Column) -> Column:
    """Extract the date from a timestamp like '2022-07-05 03:34:11 +0200', ignoring the offset. Null if invalid."""
    date_pattern = (
        rf"\A(?!0000)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:{WHITESPACE_PATTERN}|\z)"
    )
    return regexp_extract(time_text, date_pattern, 1).try_cast("date")


def store_from_file_name(store_pattern: str) -> Column:
    """Return the first match of the store pattern in `file_name`, or null."""
    return first_match(col("file_name"), store_pattern)


def is_header() -> Column:
    """Check whether the row is an order header. Exports populate `currency` only on an order's first row."""
    return col("currency").isNotNull()


def is_foreign_currency() -> Column:
    return col("currency") != BASE_CURRENCY


def is_cancelled() -> Column:
    return col("cancelled_at").isNotNull()


def is_refunded() -> Column:
    """Check whether the order is fully refunded. Partial refunds do not count."""
    return col("financial_status").eqNullSafe("refunded")


def is_cancelled_or_refunded() -> Column:
    return is_cancelled() | is_refunded()


def has_replacement_tag() -> Column:
    """Check whether the order is tagged as a warranty replacement, whose prices are not sales prices."""
    return col("tags").rlike(REPLACEMENT_TAG_PATTERN)


def exclude_channel(name: str = REPLACEMENT_CHANNEL) -> Column:
    """Return a report filter that excludes one channel and keeps rows with a null channel."""
    return ~col("channel").eqNullSafe(name)


def order_date() -> Column:
    """Return a header's fulfilment date, falling back to its creation date if it is unfulfilled."""
    return when(is_header(), local_date(coalesce("fulfilled_at", "created_at")))


def region() -> Column:
    country = col("billing_country")
    return when(country.isin(*NORTH_AMERICA), "NAM").when(country.isNotNull(), "INT")


def is_distributor() -> Column:
    """Check whether a header has a distributor tag. Returns null for non-header rows."""
    return when(
        is_header(), coalesce(col("tags").rlike(DISTRIBUTOR_TAG_PATTERN), lit(False))
    )


def channel(channels: Sequence[str]) -> Column:
    """Return the first of `channels` that matches a distributor order's tags, ignoring case.

    Defaults to the head office channel if none matches. Returns null for non-distributor rows.
    """
    tags = lower("tags")
    matches = [
        when(tags.rlike(to_spark_pattern(name.lower())), name) for name in channels
    ]
    return when(is_distributor(), coalesce(*matches, lit(HEAD_OFFICE_CHANNEL)))


def company_or_buyer(distributors_only: bool) -> Column:
    """Return the billing company. Headers fall back to the billing name, where buyers often enter their company."""
    allow_fallback = is_distributor() if distributors_only else is_header()
    return coalesce("billing_company", when(allow_fallback, col("billing_name")))


def sales_source(company: Column) -> Column:
    """Classify the sale as business (B2B) or direct (DIR)."""
    return when(company.isNotNull(), "B2B").when(col("billing_name").isNotNull(), "DIR")


def total_usd() -> Column:
    return when(~is_foreign_currency(), col("total")).otherwise(
        col("total") * col("currency_rate")
    )


def derived_line_columns() -> dict[str, Column]:
    """Return the derived line item columns, keyed by column name."""
    amount = col("lineitem_quantity") * col("lineitem_price") - col("lineitem_discount")
    return {
        "lineitem_model": substring_index("lineitem_name", "-", 1),
        "lineitem_date": local_date(col("created_at")),
        "lineitem_amount": amount,
        "lineitem_unit_price": try_divide(amount, col("lineitem_quantity")),
    }
