"""Parse cell values from .xlsx workbooks on the executors, since Spark has no built-in reader for the format."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, posexplode

from ordermill.validation import require

_SHEET_TYPE = "array<struct<row_no: bigint, cells: array<string>>>"
_SHEET_ARROW_TYPE = pa.list_(
    pa.struct([("row_no", pa.int64()), ("cells", pa.list_(pa.string()))])
)

# Exceptions raised when parsing a corrupt, encrypted or non-xlsx file.
_WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Characters that XML cannot represent are escaped like _x000D_. Surrogates are not characters, so they are excluded.
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def parse_sheet_rows(content: Column) -> Column:
    """Parse the first sheet's non-blank rows into row numbers and string cell values, starting at column A.

    Returns null if the content is null or is not a readable workbook.
    """

    @arrow_udf(_SHEET_TYPE)
    def parse_workbooks(workbooks: pa.Array) -> pa.Array:
        return pa.array(
            [_try_parse_rows(workbook.as_py()) for workbook in workbooks],
            _SHEET_ARROW_TYPE,
        )

    return parse_workbooks(content)


def read_sheet_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a workbook's first sheet as string columns, using its first row as the header."""
    workbook = spark.read.format("binaryFile").load(path)
    rows = workbook.select(
        posexplode(parse_sheet_rows(col("content"))["cells"]).alias("index", "cells")
    )
    header = rows.filter(col("index") == 0).first()
    require(header is not None, f"{path} is empty or not a readable workbook")
    columns = [
        get("cells", col_idx).alias(name)
        for col_idx, name in enumerate(header.cells)
        if name
    ]
    return rows.filter(col("index") > 0).select(*columns)


def _try_parse_rows(content: bytes | None) -> list[tuple[int, list[str | None]]] | None:
    if content is None:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return list(_iter_first_sheet_rows(archive))
    except _WORKBOOK_READ_ERRORS:
        return None


def _iter_first_sheet_rows(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, list[str | None]]]:
    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            _rich_text(item)
            for item in ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
        ]
    sheet = ElementTree.fromstring(archive.read(_find_first_sheet_part(archive)))
    row_no = 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        # Row and cell addresses are optional and default to the position after the previous element.
        row_no = int(row.get("r", row_no + 1))
        values, col_idx = {}, -1
        for cell in row.iterfind("{*}c"):
            col_idx = _column_index(cell.get("r")) if cell.get("r") else col_idx + 1
            if text := _cell_text(cell, shared_strings):
                values[col_idx] = text
        if values:
            yield row_no, [values.get(col_idx) for col_idx in range(max(values) + 1)]


def _find_first_sheet_part(archive: zipfile.ZipFile) -> str:
    """Resolve the first sheet's archive path from the workbook relationships, since it is not always sheet1.xml."""
    first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    attributes = {
        name.rpartition("}")[2]: value for name, value in first_sheet.attrib.items()
    }
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {rel.attrib["Id"]: rel.attrib["Target"] for rel in relationships}
    return posixpath.normpath(posixpath.join("/xl", targets[attributes["id"]])).lstrip(
        "/"
    )


def _column_index(address: str) -> int:
    """Return the zero-based column index of a cell address, e.g. 0 for 'A7' and 27 for 'AB7'."""
    if not (match := re.fullmatch(r"([A-Z]{1,3})[0-9]+", address)):
        raise ValueError(f"not a cell address: {address}")
    return (
        sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(reversed(match[1]))
        )
        - 1
    )


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(_rich_text(item) for item in cell.iterfind("{*}is"))
    if not value:
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    if cell_type == "n" and float(value).is_integer():
        return str(int(Decimal(value)))
    return value


def _rich_text(item: ElementTree.Element) -> str:
    """Concatenate and unescape a string item's plain and rich text runs, ignoring phonetic hints."""
    text = "".join(
        run.text or "" for run in [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
