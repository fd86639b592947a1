"""Product return rates. Units sold and units returned are each aggregated by company and SKU before the join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from ordermill.functions.nulls import all_not_null
from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.periods import DateRange
from ordermill.operators.hot_keys import join_summary
from ordermill.operators.selection import select_distributor_lines
from ordermill.operators.service import build_sku_model_lookup

# Returns are compared with all sales since the start of complete records.
ALL_SALES_DATES = DateRange.of("2016-01-01", "2050-12-31")
AVERAGE_LABEL = "--- Average ---"

COMPANY_SKU_KEYS = ["company", "sku"]


def sum_units_sold(
    orders_df: DataFrame, date_range: DateRange = ALL_SALES_DATES
) -> DataFrame:
    lines_df = select_distributor_lines(orders_df, date_range).filter(
        col("lineitem_sku").isNotNull()
    )
    grouped = lines_df.groupBy(
        col("billing_company").alias("company"), col("lineitem_sku").alias("sku")
    )
    return grouped.agg(sum_or_zero("lineitem_quantity").alias("sold"))


def count_units_returned(cases_df: DataFrame) -> DataFrame:
    """Count returns per company and SKU. Only processed cases count, as the unit must have been received back."""
    processed_df = cases_df.filter(col("processed") & col("sku").isNotNull())
    return processed_df.groupBy(col("distributor").alias("company"), "sku").agg(
        count("*").alias("returned")
    )


def reconcile_sales_and_returns(
    sales_df: DataFrame, returns_df: DataFrame
) -> DataFrame:
    """Full outer join sales and returns on company and SKU, with a `status` showing which sides are present."""
    status = when(col("returned").isNull(), "sold_only").when(
        col("sold").isNull(), "returned_only"
    )
    return sales_df.join(returns_df, COMPANY_SKU_KEYS, "full").withColumn(
        "status", status.otherwise("both")
    )


def with_price_weight(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add a `weight`: the SKU's maximum price divided by the overall maximum. SKUs without a price are dropped."""
    max_price = products_df.agg(F.max("price")).scalar()
    prices_df = (
        products_df.filter(all_not_null("sku", "price"))
        .groupBy("sku")
        .agg(F.max("price").alias("price"))
    )
    weights_df = prices_df.select(
        "sku", coalesce(try_divide("price", max_price), lit(0.0)).alias("weight")
    )
    return join_summary(sales_df, weights_df, ["sku"])


def compute_weighted_volumes(
    weighted_sales_df: DataFrame, returns_df: DataFrame
) -> DataFrame:
    """Sum the price-weighted units returned and sold per company, excluding returns of SKUs it never bought."""
    return (
        weighted_sales_df.join(returns_df, COMPANY_SKU_KEYS, "left")
        .groupBy(col("company").alias("billing_company"))
        .agg(
            sum_or_zero("returned").alias("returned_units"),
            sum_or_zero(col("returned") * col("weight")).alias("weighted_returned"),
            sum_or_zero(col("sold") * col("weight")).alias("weighted_sold"),
        )
    )


def weighted_return_rate() -> Column:
    return try_divide(100 * col("weighted_returned"), col("weighted_sold"))


def compute_company_return_rates(
    orders_df: DataFrame, cases_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Compute the price-weighted return rate, in percent, for each company with both purchases and returns."""
    volumes_df = compute_weighted_volumes(
        with_price_weight(sum_units_sold(orders_df), products_df),
        count_units_returned(cases_df),
    )
    return volumes_df.select(
        "billing_company", weighted_return_rate().alias("return_rate")
    ).filter(col("return_rate") != 0)


def append_average_row(rates_df: DataFrame) -> DataFrame:
    """Sort the return rates by company name and append a row with their unweighted mean."""
    average_df = rates_df.agg(avg("return_rate").alias("return_rate")).select(
        lit(True).alias("is_average"),
        lit(AVERAGE_LABEL).alias("billing_company"),
        "return_rate",
    )
    return average_df.unionByName(
        rates_df.withColumn("is_average", lit(False))
    ).orderBy("is_average", "billing_company")


def compute_model_return_rates(
    orders_df: DataFrame, cases_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Compute units sold, units returned and the return rate in percent per model, across all distributors."""
    volumes_df = sum_units_sold(orders_df).join(
        count_units_returned(cases_df), COMPANY_SKU_KEYS, "left"
    )
    return (
        join_summary(volumes_df, build_sku_model_lookup(products_df), ["sku"])
        .groupBy("model")
        .agg(F.sum("sold").alias("sold"), sum_or_zero("returned").alias("returned"))
        .withColumn("return_rate", try_divide(100.0 * col("returned"), col("sold")))
    )
