import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from ordermill import schemas
from ordermill.queries import exports
from ordermill.sources import export_files
from ordermill.sources.warehouse import Quarantine
from ordermill.streaming.journal import append_available
from tests import brute_force
from tests.samples import to_csv_text, export_line
from tests.support import assert_rows_equal, table

HEADER = "Name,Created At,Currency"

# Synthetic files, several of them intentionally malformed.
EDGE_CASE_FILES = {
    "US_marked.csv": f'\N{BYTE ORDER MARK}"NAME",currency,Notes,created at\r\n#1,USD,"{"x" * 100_000}", 2022\r\n',
    "EU_quotes.csv": f'{HEADER},Tags\n"#""2""",,"","a,b\r\nc\\"\n5" pipe,"x"y,"""",007',
    "UK_widths.csv": f"\n{HEADER}\n#1,a\n\n \n#2,a,b\n#3,a,b,c\n,,\n",
    "UK_incl_EU.csv": f"{HEADER},Total,Lineitem quantity\n#1,,,tbd,2.5\n#1,,,1e2,3\n",
    "US_cut_off.csv": f'{HEADER}\n#1,a,"never closed\n#2,a,b\n',
    "US_header_only.csv": HEADER,
    "US_empty.csv": "",
    "US_blank.csv": "\N{BYTE ORDER MARK}\r\n\n",
    "US_lacking.csv": "Name,Currency\n#1,USD\n",
    "us_lower.csv": f"{HEADER}\n#1,a,b\n",
    "US.csv.bak": f"{HEADER}\n#1,a,b\n",
}


def assert_matches_reference_parser(spark, contents: dict[str, str]) -> None:
    landed_at = dt.datetime(2022, 7, 1)
    files = [
        {"file_name": name, "landed_at": landed_at, "content": text}
        for name, text in contents.items()
    ]
    records, statuses = brute_force.read_exports(files)
    files_df = table(spark, schemas.EXPORT_FILES, files)
    parsed_df = export_files.parse_export_files(files_df)
    assert_rows_equal(
        export_files.accepted_records(parsed_df).drop("landed_at").collect(),
        [row.values() for row in records],
    )
    assert_rows_equal(export_files.inspect_export_files(files_df).collect(), statuses)
    assert export_files.rejected_records(parsed_df).count() == sum(
        1 if row[4] is None else row[4] for row in statuses
    )


def test_edge_case_files_match_reference_parser(spark):
    assert_matches_reference_parser(spark, EDGE_CASE_FILES)


def test_random_text_matches_reference_parser(spark):
    rng = random.Random(2)
    tokens = ["a", "é", " ", "\\", ",", ",", ",", '"', '""', "\n", "\r\n"]
    contents = {
        f"US{number}.csv": HEADER + "\n" + "".join(rng.choices(tokens, k=60))
        for number in range(500)
    }
    assert_matches_reference_parser(spark, contents)


def test_large_file_is_parsed_evenly_across_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    text = to_csv_text(
        *[export_line(f"#{number}") for number in range(1, 100 * parallelism + 1)]
    )
    files_df = table(
        spark, schemas.EXPORT_FILES, [{"file_name": "US.csv", "content": text}]
    )
    parsed_df = export_files.parse_export_files(files_df)
    rows = parsed_df.select(
        "row_no", "name", spark_partition_id().alias("task")
    ).collect()
    assert all(row.name == f"#{row.row_no}" for row in rows)
    assert list(Counter(row.task for row in rows).values()) == [100] * parallelism


def test_export_file_queries_match_reference_parser(spark, data_dir):
    records, statuses = brute_force.read_exports(
        brute_force.read_packed_files(data_dir, "export_files")
    )
    assert_rows_equal(
        exports.export_files_read(spark, data_dir).collect(),
        [row.values() for row in records],
    )
    assert_rows_equal(exports.export_files_gate(spark, data_dir).collect(), statuses)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "exports").mkdir()
    return tmp_path / "exports"


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, str(tmp_path / "quarantine"))


def test_streaming_parses_large_file_across_partitions(spark, folder, tmp_path):
    (folder / "US.csv").write_text(
        to_csv_text(*[export_line(f"#{number}") for number in range(1000)])
    )
    files_stream = export_files.watch_export_files(spark, str(folder)).poll(
        str(tmp_path / "listing")
    )
    partition_ids_stream = export_files.parse_export_files(files_stream).select(
        spark_partition_id().alias("task")
    )
    partition_ids_df = append_available(
        partition_ids_stream, str(tmp_path / "tasks"), str(tmp_path / "progress")
    )
    assert partition_ids_df.distinct().count() == spark.sparkContext.defaultParallelism
