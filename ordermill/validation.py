"""Input validation that jobs run before writing any output."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType

from ordermill.errors import EmptyInputError, InvalidInputError


def require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidInputError(message)


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    require(
        value in choices, f"{name} must be one of {', '.join(choices)}, not {value!r}"
    )


def require_integer(
    name: str, value: int, min_value: int, max_value: int | None = None
) -> None:
    bounds = (
        f"of at least {min_value}"
        if max_value is None
        else f"from {min_value} to {max_value}"
    )
    is_integer = isinstance(value, int) and not isinstance(value, bool)
    in_bounds = (
        is_integer and value >= min_value and (max_value is None or value <= max_value)
    )
    require(in_bounds, f"{name} must be an integer {bounds}, not {value!r}")


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    actual_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in actual_cols]
    require(
        not missing_cols,
        f"columns missing from {table_name}: {', '.join(missing_cols)}",
    )


def require_text_columns(
    df: DataFrame, columns: Collection[str], table_name: str
) -> None:
    _require_type(df, columns, table_name, StringType, "text")


def require_numeric_columns(
    df: DataFrame, columns: Collection[str], table_name: str
) -> None:
    _require_type(df, columns, table_name, NumericType, "numeric")


def require_rows(df: DataFrame, message: str) -> None:
    """Raise `EmptyInputError` if the DataFrame is empty. Spark stops scanning at the first row."""
    if df.isEmpty():
        raise EmptyInputError(message)


def _require_type(
    df: DataFrame,
    columns: Collection[str],
    table_name: str,
    dtype: type[DataType],
    label: str,
) -> None:
    require_columns(df, columns, table_name)
    invalid_cols = [
        name for name in columns if not isinstance(df.schema[name].dataType, dtype)
    ]
    require(
        not invalid_cols,
        f"columns of {table_name} that are not {label}: {', '.join(invalid_cols)}",
    )
