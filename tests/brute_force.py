"""Independent pure-Python reference implementations of the file readers, used to verify the library's output."""

import csv
import html
import io
import re
import zipfile
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq

from ordermill import schemas


def read_packed_files(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_exports(files: Iterable[Mapping]) -> tuple[list[dict], list[tuple]]:
    """Parse export files and return their typed records, along with each file's status and counts."""
    records, statuses = [], []
    for file in files:
        store = next(iter(re.findall("US|EU|UK", file["file_name"])), None)
        text = file["content"].removeprefix("\N{BYTE ORDER MARK}")
        header, *rows = [
            fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
        ] or [[]]
        columns = [name.lower().replace(" ", "_") for name in header]
        errors = {
            "not_csv": not file["file_name"].endswith(".csv"),
            "no_store": store is None,
            "empty": not columns,
            "missing_column": not {"name", "created_at", "currency"} <= set(columns),
        }
        if any(errors.values()):
            statuses.append(
                (
                    file["file_name"],
                    store,
                    max(errors, key=errors.get),
                    None,
                    None,
                    None,
                )
            )
            continue
        valid_rows = {
            row_no: dict(zip(columns, row))
            for row_no, row in enumerate(rows, 1)
            if len(row) == len(columns)
        }
        num_missing_cols = len(set(schemas.EXPORT_FIELDS.names) - set(columns))
        statuses.append(
            (
                file["file_name"],
                store,
                "ok",
                len(valid_rows),
                len(rows) - len(valid_rows),
                num_missing_cols,
            )
        )
        for row_no, cells in valid_rows.items():
            typed = {
                field.name: _typed(cells.get(field.name), field.dataType)
                for field in schemas.EXPORT_FIELDS
            }
            records.append(
                {
                    "file_name": file["file_name"],
                    "row_no": row_no,
                    "store": store,
                    **typed,
                }
            )
    return records, statuses


def read_workbooks(files: Iterable[Mapping]) -> tuple[list[dict], dict[str, str]]:
    """Parse workbooks and return their sheet rows and each file's status. Only simple .xlsx markup is supported."""
    rows, statuses = [], {}
    for file in files:
        path, parts = file["file_path"], file["file_path"].split("/")
        status_checks = {
            "misplaced": len(parts) != 3 or parts[0] != "returns",
            "not_workbook": not path.endswith(".xlsx"),
            "no_period": not re.search("20[0-9]{2}Q[1-4]", parts[-1]),
            "unreadable": not zipfile.is_zipfile(io.BytesIO(file["content"])),
            "ok": True,
        }
        statuses[path] = max(status_checks, key=status_checks.get)
        if statuses[path] == "ok":
            sheet = _sheet(zipfile.ZipFile(io.BytesIO(file["content"])))
            rows += [
                {"folder": parts[1], "file_name": parts[2], "row_no": n, **cells}
                for n, cells in sheet.items()
            ]
    return rows, statuses


def _typed(text: str | None, data_type):
    try:
        return (
            {"long": int, "double": float, "string": str}[data_type.typeName()](text)
            if text
            else None
        )
    except ValueError:
        return None


def _sheet(archive: zipfile.ZipFile) -> dict[int, dict]:
    def strip_tags(markup: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", markup))

    strings_xml = (
        archive.read("xl/sharedStrings.xml").decode()
        if "xl/sharedStrings.xml" in archive.namelist()
        else ""
    )
    shared_strings = [
        strip_tags(item)
        for item in re.findall("<si>(.*?)</si>", strings_xml, re.DOTALL)
    ]
    sheet = {}
    sheet_xml = archive.read("xl/worksheets/sheet1.xml").decode()
    for column, row_no, attrs, body in re.findall(
        '<c r="([A-D])([0-9]+)"([^>/]*)>(.*?)</c>', sheet_xml, re.DOTALL
    ):
        if text := (
            shared_strings[int(strip_tags(body))]
            if 't="s"' in attrs
            else strip_tags(body)
        ):
            sheet.setdefault(int(row_no), {})[
                schemas.SHEET_COLUMNS["ABCD".index(column)]
            ] = text
    return sheet
