"""Top-N rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from ordermill.functions.numbers import sum_or_zero


def rank_top_n(
    df: DataFrame, key: str, measure: str, value_col: str, places: int = 10
) -> DataFrame:
    """Return the non-null keys with the largest sums of `measure`, with their rank in the `place` column.

    Sums are compared rounded to cents and ties are broken by key, so summation order does not affect the ranking.
    """
    totals_df = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(sum_or_zero(measure).alias(value_col))
    )
    sort_order = [F.round(value_col, 2).desc(), col(key)]
    # Each task keeps only its local top N, so the unpartitioned window ranks just the final rows.
    top_df = totals_df.orderBy(*sort_order).limit(places)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), key, value_col
    )
