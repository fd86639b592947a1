"""Column expressions for short arrays, such as the monthly values of one time series."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    ceil,
    floor,
    from_json,
    get,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
    zip_with,
)


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal from a single JSON string instead of one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark does not apply subexpression elimination inside higher-order functions.
    """
    return transform(array(value), lambda x: func(x))[0]


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    return bind(values, lambda items: try_divide(array_sum(items), size(items)))


def dot(left: Column, right: Column) -> Column:
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def mean_squared_error(actual: Column, predicted: Column) -> Column:
    return array_mean(zip_with(actual, predicted, lambda a, b: (a - b) * (a - b)))


def is_constant(values: Column) -> Column:
    return array_min(values) == array_max(values)


def nonzero_count(values: Column) -> Column:
    return size(F.filter(values, lambda value: value != 0))


def array_percentile(values: Column, quantile: float) -> Column:
    """Return the exact percentile, using linear interpolation between the two nearest values."""

    def interpolate(sorted_values: Column) -> Column:
        rank = (size(sorted_values) - 1) * quantile
        lower = get(sorted_values, floor(rank).cast("int"))
        upper = get(sorted_values, ceil(rank).cast("int"))
        return lower + (rank - floor(rank)) * (upper - lower)

    return bind(sort_array(values), interpolate)
