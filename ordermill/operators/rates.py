"""Currency exchange rates. Rate tables have about one row per day and currency, regardless of order volume."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ordermill.functions import order_fields as fields
from ordermill.functions.nulls import all_not_null
from ordermill.functions.numbers import sum_or_zero
from ordermill.operators.exports import VERSION_KEYS
from ordermill.operators.hot_keys import join_summary

RATE_KEYS = ["order_date", "currency"]

# Rates are stored only for dates after this cutoff.
RATES_CUTOFF_DATE = dt.date(2016, 1, 1)


def normalize_rate_feed(
    feed_df: DataFrame, rate_col: str = "currency_rate"
) -> DataFrame:
    """Deduplicate the rate feed to one row per date and currency, with the highest rate in `rate_col`."""
    valid_df = feed_df.filter(all_not_null("rate_date", "currency"))
    return valid_df.groupBy(col("rate_date").alias("order_date"), "currency").agg(
        F.max("usd_rate").alias(rate_col)
    )


def deduplicate_rates(stored_rates_df: DataFrame) -> DataFrame:
    """Deduplicate stored rates by date and currency, keeping the highest rate."""
    valid_df = stored_rates_df.filter(all_not_null(*RATE_KEYS, "currency_rate"))
    return valid_df.groupBy(*RATE_KEYS).agg(
        F.max("currency_rate").alias("currency_rate")
    )


def last_stored_date(stored_rates_df: DataFrame) -> Column:
    """Return the high-water mark: the date up to which stored rates are considered complete for all currencies."""
    return stored_rates_df.agg(
        coalesce(F.max("order_date"), lit(RATES_CUTOFF_DATE))
    ).scalar()


def conversion_rates(stored_rates_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the conversion rates for an import: the stored rates, plus feed rates after the last stored date."""
    new_rates_df = normalize_rate_feed(feed_df).filter(
        fields.is_foreign_currency()
        & (col("order_date") > last_stored_date(stored_rates_df))
    )
    return deduplicate_rates(stored_rates_df).unionByName(new_rates_df)


def select_foreign_currency_headers(export_df: DataFrame) -> DataFrame:
    """Return the exported order headers that need an exchange rate, with their `order_date`."""
    headers_df = export_df.filter(fields.is_foreign_currency()).withColumn(
        "order_date", fields.order_date()
    )
    return headers_df.filter(col("order_date").isNotNull())


def request_rates(
    export_df: DataFrame,
    feed_df: DataFrame,
    after_date: Column,
    versions_df: DataFrame | None = None,
) -> DataFrame:
    """Look up the feed rate, or null, for each date and currency of the non-void order versions after `after_date`.

    If the output of `summarise_order_versions` is available, pass it as `versions_df` to save a scan of `export_df`.
    """
    if versions_df is None:
        void_df = (
            export_df.filter(fields.is_cancelled_or_refunded())
            .select(*VERSION_KEYS)
            .distinct()
        )
    else:
        void_df = versions_df.filter("void").select(*VERSION_KEYS)
    headers_df = join_summary(
        select_foreign_currency_headers(export_df).filter(
            col("order_date") > after_date
        ),
        void_df,
        VERSION_KEYS,
        "left_anti",
    )
    return (
        headers_df.select(*RATE_KEYS)
        .distinct()
        .join(normalize_rate_feed(feed_df), RATE_KEYS, "left")
    )


def find_missing_rates(
    orders_df: DataFrame, stored_rates_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Return order dates and currencies with no stored rate, with the affected order count, amount and feed rate."""
    headers_df = orders_df.filter(
        col("is_order_header")
        & fields.is_foreign_currency()
        & col("order_date").isNotNull()
    )
    required_df = headers_df.groupBy(*RATE_KEYS).agg(
        count("*").alias("header_count"), sum_or_zero("total").alias("amount")
    )
    missing_df = required_df.join(
        stored_rates_df.filter(col("currency_rate").isNotNull()), RATE_KEYS, "left_anti"
    )
    return missing_df.join(normalize_rate_feed(feed_df, "feed_rate"), RATE_KEYS, "left")
