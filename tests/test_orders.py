"""Tests for order lookups, JSON document export and anonymisation."""

import pandas as pd
import pytest
from pyspark.sql.functions import desc

from ordermill.errors import InvalidInputError
from ordermill.operators import anonymise, selection
from ordermill.plans.documents import export_documents, fetch_document
from ordermill.queries import dataset, orders
from tests.samples import stored_header, stored_line, stored_orders
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    read_published_csv,
    collect_sorted_tuples,
)

# Synthetic text with characters that must be escaped in JSON.
SPECIAL_CHARS_TEXT = 'say "hi"\\ \n\t[é] \N{PACKAGE} }'

ROWS = [
    stored_header(
        "#1-US", "2020-01-05", tags=SPECIAL_CHARS_TEXT, lineitem_name=SPECIAL_CHARS_TEXT
    ),
    stored_header("#2-US", "2020-01-06"),
    stored_line("#1-US", "2020-01-05", lineitem_quantity=3),
    stored_header("#2-US", "2020-01-06"),
    stored_line("#3-US", "2020-01-07"),
]


def test_lookups_accept_single_id_and_custom_columns(spark):
    orders_df = stored_orders(spark, ROWS)
    assert collect_sorted_tuples(
        selection.select_order_headers(orders_df, "#2-US", ["channel"])
    ) == [(2, "HQ"), (4, "HQ")]
    assert collect_sorted_tuples(
        selection.select_order_lines(orders_df, "#1-US", ["lineitem_quantity"])
    ) == [(1, 1), (2, 3)]
    assert selection.select_order_lines(orders_df, ["#1-EU"]).isEmpty()
    with pytest.raises(InvalidInputError):
        selection.select_order_headers(orders_df, "#2-US", ["colour"])


def test_fetches_document_by_order_id(spark, tmp_path):
    export_documents(stored_orders(spark, ROWS), str(tmp_path), buckets=3)
    document = fetch_document(spark, str(tmp_path), "#1-US")
    assert len(document["header"]) == 22
    expected = {
        "tags": SPECIAL_CHARS_TEXT,
        "distributor": "True",
        "order_date": "2020-01-05",
        "paid_at": None,
    }
    assert expected.items() <= document["header"].items()
    assert document["lineitems"]["lineitem_name"] == [SPECIAL_CHARS_TEXT, None]
    assert [
        fetch_document(spark, str(tmp_path), order_id)
        for order_id in ("#2-US", "#3-US", "#4-US")
    ] == [None] * 3
    header_counts = {
        row["order_id"]: row["header_count"]
        for row in read_published_csv(spark, tmp_path, "irregular_orders")
    }
    assert header_counts == {"#2-US": "2", "#3-US": "0"}


def test_fetches_document_when_order_id_contains_json_syntax(spark, tmp_path):
    order_id = f'{SPECIAL_CHARS_TEXT},"document":,'
    export_documents(
        stored_orders(spark, [stored_header(order_id, "2020-01-05")]), str(tmp_path)
    )
    assert (
        fetch_document(spark, str(tmp_path), order_id)["header"]["order_id"] == order_id
    )


@pytest.fixture(scope="module")
def original_and_copy(spark, data_dir):
    original = (
        pd.read_parquet(f"{data_dir}/order_history.parquet")
        .set_index("row_id")
        .sort_index()
    )
    return (
        original,
        orders.demo_anonymise(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("row_id")
        .sort_index(),
    )


def test_labels_are_numbered_in_order_of_first_appearance(original_and_copy):
    original, anonymised = original_and_copy
    assert anonymised[["order_id", "total_quantity"]].equals(
        original[["order_id", "total_quantity"]]
    )
    for column, prefix in anonymise.LABEL_PREFIXES.items():
        codes = pd.factorize(original[column])[0]
        assert anonymised[column].tolist() == [
            f"{prefix}{code}" if code >= 0 else None for code in codes
        ]


@pytest.mark.parametrize("column", ["billing_company", "billing_name", "lineitem_name"])
def test_scrambles_distributor_text_and_nulls_other_text(original_and_copy, column):
    original, anonymised = original_and_copy
    distributor_values = set(
        original.loc[original["distributor"].eq(True), column].dropna()
    )
    pairs = set(zip(original[column], anonymised[column]))
    assert len(pairs) == len(dict(pairs))
    assert all(
        sorted(new) == sorted(old) if old in distributor_values else new is None
        for old, new in pairs
    )
    assert sum(
        old == new for old, new in pairs if old in distributor_values
    ) < 0.02 * len(distributor_values)


def test_amounts_are_scaled_by_independent_uniform_factors(original_and_copy):
    original, anonymised = original_and_copy
    amount_columns = [
        "total_usd",
        "total",
        "lineitem_price",
        "lineitem_amount",
        "lineitem_unit_price",
    ]
    assert anonymised[amount_columns].isna().equals(original[amount_columns].isna())
    assert anonymised[amount_columns].round(2).equals(anonymised[amount_columns])
    factors = (
        anonymised[amount_columns]
        / original[amount_columns].where(original[amount_columns] > 10)
    ).dropna()
    for quantile in (0, 0.25, 0.5, 0.75, 1):
        assert factors.quantile(quantile).tolist() == pytest.approx(
            [quantile] * len(amount_columns), abs=0.03
        )
    assert (factors.corr().abs() > 0.06).sum().tolist() == [1] * len(amount_columns)


def test_anonymisation_depends_on_seed_but_not_partitioning(spark, small_dir):
    orders_df = dataset.read_stored_orders(spark, small_dir)
    anonymised_df = anonymise.anonymise_orders(orders_df)
    assert_tables_equal(
        anonymise.anonymise_orders(
            orders_df.repartition(7).sortWithinPartitions(desc("row_id"))
        ),
        anonymised_df,
        tolerance=0,
    )
    assert_tables_equal(
        anonymised_df.drop(*anonymise.DEMO_COLUMNS),
        orders_df.drop(*anonymise.DEMO_COLUMNS),
    )
    assert collect_sorted_tuples(
        anonymise.anonymise_orders(orders_df, ["total"], seed=1), "total"
    ) != collect_sorted_tuples(anonymised_df, "total")
    with pytest.raises(InvalidInputError):
        anonymise.anonymise_orders(orders_df, ["order_date"])


def test_scrambling_preserves_multibyte_characters(spark):
    orders_df = stored_orders(
        spark,
        [
            stored_header("1", "2020-01-01", tags=SPECIAL_CHARS_TEXT),
            stored_header("2", "2020-01-01", tags=""),
        ],
    )
    (_, scrambled), (_, empty) = collect_sorted_tuples(
        anonymise.anonymise_orders(orders_df, ["tags"]), "row_id", "tags"
    )
    assert (sorted(scrambled), empty) == (sorted(SPECIAL_CHARS_TEXT), "")


def test_demo_series_aggregate_anonymised_orders(spark, data_dir, original_and_copy):
    original, anonymised = original_and_copy
    months = pd.period_range("2017-01", "2020-06", freq="M").astype(str)
    with_period = anonymised.assign(
        period=pd.to_datetime(original["order_date"]).dt.strftime("%Y-%m"),
        header_count=1,
    )
    distributor_headers = with_period[
        original["is_order_header"]
        & original["distributor"].eq(True)
        & with_period["period"].isin(months)
    ]
    sums = distributor_headers.groupby(["channel", "period"])[
        ["header_count", "total_quantity", "total_usd"]
    ].sum()
    dense = sums.reindex(
        pd.MultiIndex.from_product([sums.index.unique("channel"), months]), fill_value=0
    )
    expected = (
        dense.astype({"total_quantity": int}).reset_index().itertuples(index=False)
    )
    assert_rows_equal(orders.demo_channel_series(spark, data_dir).collect(), expected)
