"""Pivot reports that aggregate one measure by drill-down columns and period, with totals.

Reports are in long format. The `level` column is 'cell' (keys and period), 'row' (keys, all periods), 'column' (one
period, all keys) or 'grand'. Rows with a null key are excluded from all cells and totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    explode,
    grouping,
    lit,
    when,
)

from ordermill.functions.nulls import all_not_null
from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.periods import TOTAL_LABEL


def aggregate_cells(
    df: DataFrame, keys: Sequence[str], measure: Column | str, value_col: str
) -> DataFrame:
    """Sum `measure` by `keys` and `period` into the column `value_col`."""
    return (
        df.filter(all_not_null(*keys, "period"))
        .groupBy(*keys, "period")
        .agg(sum_or_zero(measure).alias(value_col))
    )


def aggregate_with_totals(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the non-empty cells and the row, column and grand totals in a single aggregation.

    Accepts raw rows or the output of `aggregate_cells`. In totals over all keys, the first key is set to 'Total' and
    the others to empty strings.
    """
    is_all_keys = col("all_keys") == 1
    is_all_periods = col("all_periods") == 1
    cell_keys = [*keys, "period"]
    # Grouping sets give no grand total on empty input. A placeholder row forces one; its own cells are dropped below.
    placeholder_df = df.sparkSession.sql("SELECT NULL AS period")
    grouped_df = (
        df.filter(all_not_null(*cell_keys))
        .select(*cell_keys, value_col)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupingSets([cell_keys, keys, ["period"], []], *cell_keys)
        .agg(
            sum_or_zero(value_col).alias(value_col),
            grouping(keys[0]).alias("all_keys"),
            grouping("period").alias("all_periods"),
        )
    )
    level = (
        when(is_all_keys & is_all_periods, "grand")
        .when(is_all_keys, "column")
        .when(is_all_periods, "row")
        .otherwise("cell")
    )
    return grouped_df.select(
        level.alias("level"),
        *[
            when(is_all_keys, TOTAL_LABEL if key == keys[0] else "")
            .otherwise(col(key))
            .alias(key)
            for key in keys
        ],
        when(is_all_periods, TOTAL_LABEL).otherwise(col("period")).alias("period"),
        value_col,
    ).filter(all_not_null(*cell_keys))


def densify_with_totals(
    cells_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Apply `aggregate_with_totals` and add a zero cell wherever a key is missing a period that another key has.

    The period arrays are bounded by the calendar. `cells_df` is read three times, so it should be materialised.
    """
    all_periods = (
        cells_df.select("period").distinct().agg(collect_list("period")).scalar()
    )
    zero_cells_df = (
        cells_df.groupBy(*keys)
        .agg(collect_list("period").alias("periods"))
        .select(*keys, array_except(all_periods, "periods").alias("periods"))
        .select(
            lit("cell").alias("level"),
            *keys,
            explode("periods").alias("period"),
            lit(0).alias(value_col),
        )
    )
    return aggregate_with_totals(cells_df, keys, value_col).unionByName(zero_cells_df)


def transpose_report(report_df: DataFrame) -> DataFrame:
    """Swap the 'row' and 'column' levels, so that periods become rows and keys become columns."""
    return report_df.replace({"row": "column", "column": "row"}, subset=["level"])


def pivot_to_wide(
    report_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key, sorted with the total row last. `columns` maps period labels to column names."""
    column_names = {**columns, TOTAL_LABEL: "total"}
    return (
        report_df.groupBy(col("level").isin("column", "grand").alias("is_total"), *keys)
        .pivot("period", list(column_names))
        .agg(F.sum(value_col))
        .withColumnsRenamed(column_names)
        .fillna(0, list(column_names.values()))
        .orderBy("is_total", *keys)
    )
