"""Scalability tests for large and skewed data, covering physical plans and hot key handling."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, when

from ordermill import schemas
from ordermill.functions.order_fields import exclude_channel
from ordermill.operators import exports, hot_keys
from ordermill.operators.selection import select_distributor_lines
from ordermill.plans.documents import export_documents
from ordermill.queries import exports as export_queries
from ordermill.queries import reports, returns, series
from ordermill.queries.dataset import Dataset
from ordermill.sources import keyed_table
from ordermill.sources.scratch import get_shared_folder
from ordermill.sources.tables import stream_table
from ordermill.streaming.orders import OrderImportStream, merge_latest_order_rows
from tests.samples import (
    RATE_FEED,
    export_file,
    export_header,
    export_line,
    stored_header,
    stored_orders,
    make_warehouse,
)
from tests.support import (
    arrow_table,
    assert_tables_equal,
    read_published_csv,
    settings,
    table,
    collect_sorted_tuples,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LARGE_CLUSTER_CONF = {
    **NO_BROADCASTS,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key and a few have a null key."""
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 1000 > 0, (col("id") % 5000).cast("string")
    )
    return spark.range(0, 90_000, numPartitions=16).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_summary_splits_skewed_partition(spark, skewed, how):
    with settings(spark, LARGE_CLUSTER_CONF):
        joined_df = hot_keys.join_summary(
            skewed, skewed.groupBy("key").count(), ["key"], how
        )
        assert "skew=true" in executed_plan(joined_df)
        assert joined_df.count() == 90_000


def test_add_row_numbers_matches_window_row_number(skewed):
    df = skewed.dropna().withColumn("id", col("id") - 500)
    expected_df = df.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("id")).cast("long")
    )
    assert_tables_equal(
        hot_keys.add_row_numbers(df, ["key"], "id", "n", block_rows=700).select(
            *expected_df.columns
        ),
        expected_df,
    )


def test_line_aggregates_match_on_hot_key_and_default_paths(spark, small_dir):
    valid_df = exports.get_valid_rows(Dataset(spark, small_dir).table("order_exports"))
    sample_df = valid_df.filter(F.hash("order_id") % 2 == 0)
    assert_tables_equal(
        *[
            exports.with_line_aggregates(valid_df, valid_df, hot_df)
            for hot_df in (sample_df, valid_df.limit(0))
        ]
    )


def test_route_hot_keys_handles_many_hot_keys(spark):
    def tag_step(name: str):
        return lambda df: df.withColumn("step", lit(name))

    routed_df = hot_keys.route_hot_keys(
        [spark.range(30_000)],
        "id",
        spark.range(20_000),
        tag_step("ordinary"),
        tag_step("hot"),
    )
    assert collect_sorted_tuples(routed_df.groupBy("step").count()) == [
        ("hot", 20_000),
        ("ordinary", 10_000),
    ]


@pytest.fixture
def wide_shuffles(spark, monkeypatch):
    """Treat all tables as large and record the output path and shuffle keys of each write of full-width order rows."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        if "shipping_zip" in writer._df.columns:
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            shuffle_keys = re.findall(
                r"Exchange hashpartitioning\((.*)\), [A-Z_]+, ", plan
            )
            recorded_writes.append(
                (path, [re.sub(r"#\d+L?", "", keys) for keys in shuffle_keys])
            )
        original_write(writer, path, **options)

    monkeypatch.setattr(keyed_table, "FEW_ROWS", 0)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return recorded_writes


def test_large_micro_batch_updates_state_in_one_shuffle_without_intermediate_writes(
    spark, tmp_path, wide_shuffles
):
    warehouse, input_dir = (
        make_warehouse(spark, tmp_path, [stored_header("#9-US", "2022-01-01")]),
        tmp_path / "inbox",
    )
    input_dir.mkdir()
    older_rows = export_file(
        "1 US.csv", 1, export_header("#1"), export_header("#2"), export_header("#3")
    )
    newer_rows = export_file(
        "2 US.csv",
        2,
        export_header("#1"),
        export_header("#2", cancelled_at="today"),
        export_line("#1"),
    )
    for batch_index, rows in enumerate(
        [newer_rows[:2] * 2, older_rows + newer_rows[1:]]
    ):
        pq.write_table(
            arrow_table(schemas.EXPORT_ROWS, rows), input_dir / f"{batch_index}.parquet"
        )
        wide_shuffles.clear()
        stream = OrderImportStream(warehouse, table(spark, schemas.RATES, []))
        stream.catch_up(stream_table(spark, str(input_dir), schemas.EXPORT_ROWS))
        assert all(path.startswith(warehouse.root) for path, _ in wide_shuffles)
        (shuffle_keys,) = [
            keys
            for path, keys in wide_shuffles
            if re.search("newest_rows/.*/added", path)
        ]
        assert all("order_id" in keys for keys in shuffle_keys)
        if batch_index == 0:
            assert len(shuffle_keys) == 1
    stored_rows = collect_sorted_tuples(warehouse.orders.read(), "order_id", "batch_no")
    assert stored_rows == [("#1-US", 2), ("#1-US", 2), ("#3-US", 1), ("#9-US", None)]


def test_merge_latest_order_rows_handles_hot_key(spark, tmp_path):
    def make_batch(batch_no: int) -> DataFrame:
        return spark.range(hot_keys.ROWS_PER_BLOCK).select(
            when(col("id") < 3, "small").otherwise("hot").alias("order_id"),
            lit(batch_no).alias("batch_no"),
            lit(f"{batch_no} US.csv").alias("file_name"),
            col("id").alias("row_no"),
            *[
                lit(None).cast("string").alias(name)
                for name in ("cancelled_at", "financial_status")
            ],
        )

    state = keyed_table.KeyedTable(
        spark, str(tmp_path), make_batch(1).schema, "order_id"
    )
    merged, _ = merge_latest_order_rows(
        make_batch(2), make_batch(1).union(make_batch(2)), state
    )
    assert_tables_equal(merged.rows, make_batch(2))


def test_filtered_report_does_not_shuffle_rows_outside_date_range(spark, small_dir):
    orders_df = Dataset(spark, small_dir).table("order_history")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "4KB",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        lines_df = select_distributor_lines(
            orders_df, reports.EARLY_2020, exclude_channel()
        ).select("row_id", "channel")
        plan = lines_df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan_indices = [i for i, node in enumerate(plan) if "order_history" in node]
    (unfiltered_scan_index,) = [
        i for i in scan_indices if "IsNotNull(lineitem_date)" not in plan[i]
    ]
    assert "BroadcastHashJoin" in next(
        node
        for node in plan[unfiltered_scan_index::-1]
        if re.search("Join|Exchange|Sort", node)
    )


def test_wide_orderlines_report_does_not_materialize_line_level_rows(spark, small_dir):
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_files = set(scratch_dir.rglob("*.parquet"))
    reports.orderlines_report_wide(spark, small_dir)
    assert not any(
        "row_id" in pq.read_schema(path).names
        for path in set(scratch_dir.rglob("*.parquet")) - existing_files
    )


def test_export_documents_skips_placeholder_id_shared_by_many_orders(spark, tmp_path):
    rows = [stored_header("unknown", "2020-01-01")] * (hot_keys.ROWS_PER_BLOCK + 1) + [
        stored_header("#1-US", "2020-01-01")
    ]
    assert collect_sorted_tuples(
        export_documents(stored_orders(spark, rows), str(tmp_path)), "order_id"
    ) == [("#1-US",)]
    assert [
        row["order_id"]
        for row in read_published_csv(spark, tmp_path, "irregular_orders")
    ] == ["unknown"]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(reports.top_distributors(spark, small_dir))
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert sorted(scanned_columns) == [
        "billing_company",
        "distributor",
        "is_order_header",
        "order_date",
        "total_usd",
    ]
    assert "GreaterThanOrEqual(order_date,2017-01-01)" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "query",
    [
        series.series_summary,
        series.series_pacf,
        series.series_decompose,
        reports.company_quantity_timeseries,
    ],
    ids=lambda query: query.__name__,
)
def test_series_queries_add_no_shuffle_after_building_series(spark, small_dir, query):
    assert len(re.findall(r"\bExchange ", executed_plan(query(spark, small_dir)))) == 2


@pytest.mark.parametrize(
    "query",
    [
        export_queries.export_files_gate,
        export_queries.export_order_totals,
        reports.daily_channel_revenue,
        returns.defect_report,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_cross_joins_and_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", executed_plan(query(spark, small_dir))
    )
