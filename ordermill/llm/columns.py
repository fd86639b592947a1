"""Column helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lit, struct

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def wrap_row() -> Column:
    """Wrap all columns in a `row` struct to avoid name collisions with an operator's intermediate columns."""
    return struct("*").alias("row")


def unwrap_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_columns`. An extra column replaces a field of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(*(columns | {name: col(name) for name in extra_columns}).values())


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))
