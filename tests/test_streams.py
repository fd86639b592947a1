"""Test that streams match batch results when input arrives out of order in micro-batches, with restarts in between."""

import itertools
import os
import threading
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from ordermill import schemas
from ordermill.operators import service
from ordermill.queries import returns, streams, streams_sql
from ordermill.queries.dataset import Dataset
from ordermill.sources.export_files import watch_export_files
from ordermill.sources.returns_tree import watch_returns_tree
from ordermill.sources.scratch import get_shared_folder
from ordermill.sources.tables import stream_table
from ordermill.streaming.orders import ChannelRevenueStream, ExportFolderStream
from ordermill.streaming.rates import request_missing_rates, create_small_state_session
from ordermill.streaming.returns import RepeatedSerialStream, ReturnRateStream
from ordermill.streaming.service import ServiceStream
from tests import brute_force
from tests.samples import (
    to_csv_text,
    export_file,
    export_header,
    export_line,
    make_workbook,
)
from tests.support import (
    arrow_table,
    assert_rows_equal,
    assert_tables_equal,
    run_sql,
    settings,
    table,
    collect_sorted_tuples,
)


@pytest.fixture
def data(spark, data_root):
    return Dataset(spark, data_root / "sf0.01")


def simulate_micro_batches(
    dataset: Dataset, table_name: str, base_dir: Path, replay: bool = False
) -> Iterator[DataFrame]:
    """Write the table in random batches of two files each, yielding a streaming DataFrame after each batch."""
    source_table = pq.read_table(dataset.path(table_name))
    batches = np.array_split(
        np.random.default_rng(8).permutation(len(source_table)), 2 if replay else 3
    )
    input_dir = base_dir / "inbox"
    input_dir.mkdir()
    for batch_index, batch in enumerate(batches + batches[:1] * replay):
        for file_index, row_indices in enumerate(np.array_split(batch, 2)):
            pq.write_table(
                source_table.take(row_indices),
                input_dir / f"{batch_index}-{file_index}.parquet",
            )
        yield dataset.spark.readStream.schema(dataset.table(table_name).schema).option(
            "maxFilesPerTrigger", 1
        ).parquet(str(input_dir))


def fail_once_before_publishing(stream, source_df: DataFrame) -> None:
    def raise_interrupt(draft):
        raise KeyboardInterrupt

    stream.versions.publish = raise_interrupt
    with pytest.raises(KeyboardInterrupt):
        stream.catch_up(source_df)


def test_small_micro_batch_skips_history_and_cleans_up_scratch_files(spark, tmp_path):
    stream = RepeatedSerialStream(spark, tmp_path / "stream")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(scratch_dir.iterdir())

    def ingest_batch(quarter: str, serials: range) -> None:
        rows = [
            {
                "folder": "Acme",
                "file_name": quarter,
                "row_no": n,
                "serial_number": str(n),
            }
            for n in serials
        ]
        pq.write_table(
            arrow_table(schemas.RETURN_ROWS, rows), input_dir / f"{quarter}.parquet"
        )
        assert stream.catch_up(stream_table(spark, str(input_dir), schemas.RETURN_ROWS))

    ingest_batch("2021Q1", range(200))
    (required_file,) = stream.tallies.rows_of(
        spark.createDataFrame([("7",)], "serial_number string")
    ).inputFiles()
    # Deliberately corrupt every other journal and state file so that reading any of them fails the test.
    for path in (tmp_path / "stream").rglob("*.parquet"):
        if not required_file.endswith(str(path)):
            path.write_bytes(b"unreadable")
    ingest_batch("2021Q2", range(7, 8))
    assert collect_sorted_tuples(stream.flagged.read()) == [
        ("7", 2, 1, "2021Q1", "2021Q2")
    ]
    assert set(scratch_dir.iterdir()) == existing_paths


def test_service_stream_tracks_added_renamed_and_removed_workbooks(spark, tmp_path):
    returns_dir = tmp_path / "returns"
    products_df = table(spark, schemas.PRODUCTS, [{"sku": "LMP-1", "model": "Lamp"}])
    for distributor in ("Acme", "Bolt"):
        (returns_dir / distributor).mkdir(parents=True)
    source_df = watch_returns_tree(spark, str(returns_dir))

    def run_stream() -> ServiceStream:
        stream = ServiceStream(spark, tmp_path / "stream", products_df)
        stream.catch_up(source_df)
        return stream

    (returns_dir / "Acme/_2021Q1.xlsx").write_bytes(
        make_workbook(["LMP-1", "lamp", "12S012345", "does not work"], ["X", "what"])
    )
    (returns_dir / "Acme/2021Q2.xlsx").write_bytes(b"made up, and broken on purpose")
    assert collect_sorted_tuples(run_stream().summary()) == [
        ("Acme", "2021Q1", 2, 2, 1, 1, 0, 1, 1)
    ]

    (returns_dir / "Bolt/2021Q3.xlsx").write_bytes(
        make_workbook(["LMP-1", "lamp", "12s012345", "dead"], ["LMP-1"])
    )
    fail_once_before_publishing(
        ServiceStream(spark, tmp_path / "stream", products_df), source_df
    )
    summary = collect_sorted_tuples(run_stream().summary())
    assert summary == [
        ("Acme", "2021Q1", 2, 2, 1, 1, 2, 1, 1),
        ("Bolt", "2021Q3", 2, 0, 0, 0, 2, 0, 0),
    ]

    (returns_dir / "Acme/_2021Q1.xlsx").rename(returns_dir / "Acme/2021Q1.xlsx")
    (returns_dir / "Acme/2021Q1.xlsx").write_bytes(
        make_workbook(["LMP-1", "lamp", "12S012345", "dead"])
    )
    stream = run_stream()
    summary = collect_sorted_tuples(stream.summary())
    assert summary == [
        ("Acme", "2021Q1", 1, 0, 0, 0, 1, 0, 0),
        ("Bolt", "2021Q3", 2, 0, 0, 0, 1, 0, 0),
    ]
    assert collect_sorted_tuples(stream.check_lists()["duplicated_serial"], "file") == [
        ("2021Q1.xlsx",),
        ("2021Q3.xlsx",),
    ]
    assert collect_sorted_tuples(stream.quarantine.read("workbooks")) == [
        ("returns/Acme/2021Q2.xlsx", "unreadable")
    ]


def test_service_stream_check_counts_match_batch_load(spark, data_dir):
    cases_df = returns.service_load_workbooks(spark, data_dir)
    batch_dfs = [cases_df, *service.check_lists(cases_df).values()]
    counters = [
        Counter(collect_sorted_tuples(df, "distributor", "return_period"))
        for df in batch_dfs
    ]
    expected = [(*key, *(counter[key] for counter in counters)) for key in counters[0]]
    assert_rows_equal(streams.stream_service_load(spark, data_dir).collect(), expected)


def test_small_state_session_does_not_modify_caller_config(spark):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "5000",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    ):
        session = create_small_state_session(spark)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert (
        int(session.conf.get("spark.sql.shuffle.partitions"))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_channel_revenue_stream_matches_batch_sql(spark, data, tmp_path):
    for source_df in simulate_micro_batches(
        data, "order_exports", tmp_path, replay=True
    ):
        stream = ChannelRevenueStream(
            spark, tmp_path, data.conversion_rates(), data.order_rules()
        )
        stream.catch_up(source_df)
    assert_tables_equal(
        stream.report(), run_sql(data.folder, streams_sql.CHANNEL_REVENUE)
    )


def test_cancellation_retracts_revenue_and_late_row_does_not_restore_it(
    spark, tmp_path
):
    files = [
        export_file("2 US.csv", 2, export_header("#1", tags="distributor", total=0.1)),
        export_file("3 US.csv", 3, export_line("#1", cancelled_at="today")),
        export_file("1 US.csv", 1, export_header("#1", tags="distributor")),
    ]
    stream = ChannelRevenueStream(
        spark, tmp_path / "stream", table(spark, schemas.RATES, [])
    )
    (tmp_path / "inbox").mkdir()
    reports = []
    for batch_index, rows in enumerate(files):
        pq.write_table(
            arrow_table(schemas.EXPORT_ROWS, rows),
            tmp_path / "inbox" / f"{batch_index}.parquet",
        )
        stream.catch_up(
            stream_table(spark, str(tmp_path / "inbox"), schemas.EXPORT_ROWS)
        )
        reports.append(collect_sorted_tuples(stream.report()))
    assert reports == [[("HQ", "2022-07", 1, 0.1)], [], []]


def test_rate_requests_match_batch_sql(data, tmp_path):
    for source_df in simulate_micro_batches(
        data, "order_exports", tmp_path, replay=True
    ):
        requests_df = request_missing_rates(
            source_df,
            data.table("stored_rates"),
            data.table("rate_feed"),
            str(tmp_path),
        )
    assert_tables_equal(requests_df, run_sql(data.folder, streams_sql.RATE_REQUESTS))


def test_return_rate_stream_does_not_double_count_after_failure(spark, data, tmp_path):
    for batch_index, source_df in enumerate(
        simulate_micro_batches(data, "return_rows", tmp_path)
    ):
        stream = ReturnRateStream(
            spark, tmp_path, data.table("order_history"), data.table("product_models")
        )
        if batch_index == 1:
            fail_once_before_publishing(stream, source_df)
        else:
            stream.catch_up(source_df)
    assert_tables_equal(
        stream.report(), run_sql(data.folder, streams_sql.RETURN_VOLUMES)
    )


def test_duplicate_serial_state_persists_across_restarts(spark, data, tmp_path):
    for source_df in simulate_micro_batches(data, "return_rows", tmp_path):
        fail_once_before_publishing(RepeatedSerialStream(spark, tmp_path), source_df)
        stream = RepeatedSerialStream(spark, tmp_path)
        assert stream.catch_up(source_df)
    assert_tables_equal(
        stream.flagged.read(),
        run_sql(data.folder, streams_sql.DUPLICATE_SERIAL_SUMMARY),
    )


def test_follow_runs_until_stop_event_is_set(spark, data, tmp_path):
    class StopWhenIdle(threading.Event):
        def wait(self, timeout=None):
            self.set()

    stream = RepeatedSerialStream(spark, tmp_path)
    stream.follow(data.stream("return_rows"), StopWhenIdle())
    assert stream.versions.notes()["delivery"] == 1


def test_export_folder_stream_keeps_latest_file_per_order(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_files(files: dict[str, tuple[int, str]]) -> list[tuple]:
        for name, (year, text) in files.items():
            (input_dir / name).write_text(text)
            os.utime(input_dir / name, ((year - 1970) * 31_557_600,) * 2)
        stream = ExportFolderStream(spark, tmp_path / "stream")
        stream.catch_up(watch_export_files(spark, str(input_dir)))
        return collect_sorted_tuples(stream.order_sizes())

    assert ingest_files({}) == []
    assert ingest_files(
        {
            "b US.csv": (
                2021,
                to_csv_text(
                    export_header("#1"), export_line("#1"), export_header("#2")
                ),
            ),
            "US.txt": (2021, "note"),
        }
    ) == [
        ("#1-US", "b US.csv", 2, 4),
        ("#2-US", "b US.csv", 1, 2),
    ]
    newer_csv = to_csv_text(
        export_header("#1"), export_header("#2", financial_status="refunded")
    )
    assert ingest_files({"a US.csv": (2022, newer_csv)}) == [
        ("#1-US", "a US.csv", 1, 2)
    ]
    late_csv = to_csv_text(
        export_header("#1"), export_header("#2"), export_header("#3")
    )
    assert ingest_files({"c US.csv": (2019, late_csv)}) == [
        ("#1-US", "a US.csv", 1, 2),
        ("#3-US", "c US.csv", 1, 2),
    ]
    quarantined_df = ExportFolderStream(spark, tmp_path / "stream").quarantine.read(
        "export_files"
    )
    assert collect_sorted_tuples(quarantined_df, "file_name", "reason") == [
        ("US.txt", "not_csv")
    ]


def test_packed_export_files_stream_matches_reference(spark, data_dir):
    files = brute_force.read_packed_files(data_dir, "export_files")
    landed_at_by_file = {file["file_name"]: file["landed_at"] for file in files}
    records = [row for row in brute_force.read_exports(files)[0] if row["name"]]

    def get_version_key(row: dict) -> tuple:
        return (
            f"{row['name']}-{row['store']}",
            landed_at_by_file[row["file_name"]],
            row["file_name"],
        )

    latest_rows_by_order = {
        key[0]: list(rows)
        for key, rows in itertools.groupby(
            sorted(records, key=get_version_key), get_version_key
        )
    }
    expected = [
        (
            order_id,
            rows[0]["file_name"],
            len(rows),
            sum(row["lineitem_quantity"] or 0 for row in rows),
        )
        for order_id, rows in latest_rows_by_order.items()
        if not any(
            row["cancelled_at"] or row["financial_status"] == "refunded" for row in rows
        )
    ]
    assert_rows_equal(streams.stream_export_files(spark, data_dir).collect(), expected)
