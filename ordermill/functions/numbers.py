"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    lit,
    pi,
    sequence,
    sqrt,
    when,
)
from pyspark.sql.types import DataType, DoubleType

from ordermill.functions.arrays import bind

# Absolute values below this are floating-point error rather than real amounts or quantities.
ZERO_TOLERANCE = 1e-7

_DECIMAL_PATTERN = r"\A\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def snap_columns_to_zero(*columns: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that applies `snap_to_zero` to each column."""
    return {name: snap_to_zero(col(name)) for name in columns}


def is_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < float("inf")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`, or return null. A plain cast would accept 'NaN' or '5f' as numbers."""
    if isinstance(data_type, DoubleType):
        text = when(text.rlike(_DECIMAL_PATTERN), text)
    return text.try_cast(data_type)


def normal_cdf(z: Column) -> Column:
    """Compute the standard normal CDF, accurate far into the lower tail.

    Uses the power series z + z^3/3 + z^5/15 + ... near the centre and Laplace's continued fraction in the tails, where
    the series suffers from catastrophic cancellation. Both are scaled by the normal density.
    """
    term_indices = sequence(lit(60), lit(1))

    def evaluate(x: Column) -> Column:
        density = exp(-x * x / 2) / sqrt(2 * pi())
        series = x * aggregate(
            term_indices, lit(1.0), lambda acc, k: 1 + acc * x * x / (2 * k + 1)
        )
        tail = density / aggregate(
            term_indices, F.abs(x), lambda acc, k: F.abs(x) + k / acc
        )
        return (
            when(x <= -3, tail).when(x >= 3, 1 - tail).otherwise(0.5 + density * series)
        )

    return bind(z, evaluate)


def evaluate_polynomial(x: Column, coefficients: tuple[float, ...]) -> Column:
    """Evaluate a polynomial using Horner's method. Coefficients are in order of increasing degree."""
    result = lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        result = result * x + coefficient
    return result
