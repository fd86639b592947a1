"""Sample data and builders for the tests. All names, orders and files are synthetic."""

import csv
import datetime as dt
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from xml.sax.saxutils import escape

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from ordermill import schemas
from ordermill.functions.periods import Calendar, DateRange
from ordermill.operators.series import SeriesSet
from ordermill.sources.warehouse import Warehouse
from tests.support import table

day = dt.date.fromisoformat

STORED_RATES = [
    {"order_date": day("2022-06-30"), "currency": "EUR", "currency_rate": 1.25}
]
RATE_FEED = [{"rate_date": day("2022-07-01"), "currency": "EUR", "usd_rate": 1.5}]

MONTHS = np.arange(42)
NOISE = np.random.default_rng(5).normal(size=42)

EDGE_CASE_SERIES = {
    "empty": np.zeros(42),
    "constant": np.full(42, 0.1),
    "line": 3.0 * MONTHS,
    "alternating": MONTHS % 2 * 10.0,
    "late start": np.where(MONTHS >= 30, 50 + 9 * NOISE, 0),
    "early stop": np.where(MONTHS < 12, 50 + 9 * NOISE, 0),
    "noise": 1e9 + 1e7 * NOISE,
    "walk": NOISE.cumsum(),
    "explosive": 1.3**MONTHS + NOISE,
}


def export_line(name: str | None, **values) -> dict:
    """Build an exported line-item row without the order header fields."""
    defaults = {
        "name": name,
        "created_at": "2022-07-01 23:30:00 -0400",
        "lineitem_sku": "LMP-1",
        "lineitem_name": "Lamp-red",
        "lineitem_quantity": 2,
        "lineitem_price": 10.0,
        "lineitem_discount": 4.0,
    }
    return {**defaults, **values}


def export_header(name: str | None, **values) -> dict:
    return export_line(
        name,
        **{"currency": "USD", "total": 100.0, "financial_status": "paid", **values},
    )


def export_file(file_name: str, batch_no: int, *rows: Mapping) -> list[dict]:
    file_metadata = {
        "file_name": file_name,
        "batch_no": batch_no,
        "landed_at": dt.datetime(2022, 7, batch_no),
    }
    return [
        {**file_metadata, "row_no": row_no, **row} for row_no, row in enumerate(rows, 1)
    ]


def to_csv_text(*rows: Mapping) -> str:
    columns = list(
        dict.fromkeys(
            ["name", "created_at", "currency", *[name for row in rows for name in row]]
        )
    )
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow([name.replace("_", " ").title() for name in columns])
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()


def stored_header(
    order_id: str, date: str, amount: float | None = 100.0, **values
) -> dict:
    """Build a stored header row for a distributor order."""
    defaults = {
        "order_id": order_id,
        "is_order_header": True,
        "distributor": True,
        "billing_company": "Acme",
        "channel": "HQ",
        "order_date": day(date),
        "lineitem_date": day(date),
        "total_usd": amount,
        "total_quantity": 1,
        "lineitem_sku": "LMP-1",
        "lineitem_model": "Lamp",
        "lineitem_quantity": 1,
    }
    return {**defaults, **values}


def stored_line(order_id: str, date: str, **values) -> dict:
    return {
        "order_id": order_id,
        "is_order_header": False,
        "lineitem_date": day(date),
        **values,
    }


def stored_orders(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(
        spark,
        schemas.ORDER_HISTORY,
        [{"row_id": row_id, **row} for row_id, row in enumerate(rows, 1)],
    )


def make_warehouse(
    spark: SparkSession, base_dir, orders: Sequence[Mapping] = ()
) -> Warehouse:
    warehouse = Warehouse(spark, base_dir / "warehouse")
    table(spark, schemas.RATES, STORED_RATES).write.parquet(str(base_dir / "old_rates"))
    warehouse.rates.adopt(str(base_dir / "old_rates"))
    if orders:
        stored_orders(spark, orders).write.parquet(str(base_dir / "old_orders"))
        warehouse.orders.adopt(str(base_dir / "old_orders"))
    return warehouse


def monthly_series(
    spark: SparkSession, values_by_name: Mapping[str, Sequence[float]]
) -> SeriesSet:
    """Build a set of equal-length monthly series starting in January 2017, keyed by `name`."""
    years, month = divmod(len(next(iter(values_by_name.values()))) - 1, 12)
    calendar = Calendar(
        DateRange(day("2017-01-01"), dt.date(2017 + years, month + 1, 28))
    )
    schema = schemas.build_schema(name=schemas.TEXT, values=ArrayType(schemas.DOUBLE))
    rows = [
        {"name": name, "values": [float(value) for value in values]}
        for name, values in values_by_name.items()
    ]
    return SeriesSet(table(spark, schema, rows), ("name",), calendar)


def make_workbook_from_xml(sheet_data: str, shared_strings: str | None = None) -> bytes:
    """Build a minimal XLSX workbook whose first sheet is deliberately not sheet1.xml."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    parts = {
        "xl/workbook.xml": f'<workbook {main_ns} {rels_ns}><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main_ns}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_ns}><sheetData>{sheet_data}</sheetData></worksheet>",
    }
    if shared_strings is not None:
        parts["xl/sharedStrings.xml"] = f"<sst {main_ns}>{shared_strings}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_workbook(*rows: Sequence[str | float | None]) -> bytes:
    def render_cell(address: str, value: str | float) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return f'<c r="{address}"><v>{value}</v></c>'

    def render_row_cells(row_no: int, values: Sequence) -> str:
        return "".join(
            render_cell(f"{letter}{row_no}", value)
            for letter, value in zip("ABCDE", values)
            if value is not None
        )

    return make_workbook_from_xml(
        "".join(
            f'<row r="{n}">{render_row_cells(n, values)}</row>'
            for n, values in enumerate(rows, 1)
        )
    )
