"""Test helpers for building small tables and comparing results regardless of row order."""

import csv
import json
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.queries.series_sql import POINTS_CTE
from ordermill.sources.versions import VersionedFolder

_JSON_COLUMNS = ("lineitems_json", "document")
_JSON_AMOUNTS = {
    field.name for field in schemas.ORDERS if field.dataType == schemas.DOUBLE
}


def arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dictionaries, filling omitted columns with null."""
    rows = list(rows)
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"not in the schema: {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def run_sql(data_dir: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a directory, optionally overriding tables by name."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in overrides:
                conn.read_parquet(str(path)).create_view(path.stem)
        for name, rows in overrides.items():
            conn.register(name, rows)
        return pa.table(conn.sql(sql))


def revenue_by_company(data_dir: str, active_months: int = 0) -> dict[str, np.ndarray]:
    """Return each distributor's 42 monthly revenue totals, computed with DuckDB."""
    sql = f"""WITH {POINTS_CTE} SELECT billing_company, list(y ORDER BY t) AS ys FROM points
              GROUP BY billing_company HAVING count(*) FILTER (y <> 0) >= {active_months}"""
    return {
        row["billing_company"]: np.array(row["ys"])
        for row in run_sql(data_dir, sql).to_pylist()
    }


def read_published_csv(spark: SparkSession, folder, name: str) -> list[dict[str, str]]:
    """Read a published CSV table in file order, as a non-Spark consumer would."""
    rows = []
    for path in sorted(
        Path(VersionedFolder(spark, folder).require_current().path, name).glob("*.csv")
    ):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert that columns, types and rows match, comparing doubles within the tolerance and ignoring JSON formatting."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(_normalize_rows(actual), _normalize_rows(expected), tolerance)


def assert_rows_equal(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-7
) -> None:
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _is_close(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _normalize_rows(rows: pa.Table) -> list[tuple]:
    columns = [
        [_normalize_json(text) for text in values] if name in _JSON_COLUMNS else values
        for name, values in rows.to_pydict().items()
    ]
    return list(zip(*columns))


def _normalize_json(text: str | None) -> str | None:
    def parse_amount(value):
        if isinstance(value, list):
            return [parse_amount(item) for item in value]
        assert value is None or isinstance(value, str)
        return value and float(value)

    def parse_amount_fields(fields: dict) -> dict:
        return {
            name: parse_amount(value) if name in _JSON_AMOUNTS else value
            for name, value in fields.items()
        }

    return text and json.dumps(
        json.loads(text, object_hook=parse_amount_fields), sort_keys=True
    )


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first, so floating-point error cannot reorder rows with distinct keys."""
    exact_keys = [
        (
            (True, value)
            if value is not None and not isinstance(value, float)
            else (False, 0)
        )
        for value in row
    ]
    return exact_keys + [
        (True, value) if isinstance(value, float) else (False, 0) for value in row
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
