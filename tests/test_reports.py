import numpy as np
import pytest
from pyspark.sql.functions import col

from ordermill.errors import EmptyInputError, InvalidInputError
from ordermill.functions.order_fields import exclude_channel
from ordermill.functions.periods import Calendar, DateRange
from ordermill.operators import pivot, trends
from ordermill.operators.ranking import rank_top_n
from ordermill.operators.service import select_dated_returns
from ordermill.plans import dashboard, reports
from ordermill.plans.reports import Layout
from ordermill.queries import reports as queries
from ordermill.queries.dataset import REPORTING_DATES, Dataset
from ordermill.queries.shared_sql import HEADERS_CTE, LINES_CTE
from tests.samples import stored_header, stored_line, stored_orders
from tests.support import read_published_csv, run_sql, collect_sorted_tuples

HALF_YEAR = DateRange.of("2020-01-01", "2020-06-30")


@pytest.fixture(scope="module")
def orders(spark):
    return stored_orders(
        spark,
        [
            stored_header("1", "2020-01-01", 10.0, region="NAM"),
            stored_line("1", "2020-04-02", lineitem_sku="FAN-1", lineitem_quantity=5),
            stored_header("1", "2020-01-01", 10.0, billing_company="Total"),
            stored_header("2", "2020-06-30", 7.0, channel=None),
            stored_header("3", "2020-02-01", None, billing_company="Beta"),
            stored_header("4", "2020-02-01", 1000.0, billing_company=None),
            stored_header("5", "2020-03-01", 2000.0, channel="RMA - distributor"),
            stored_header("6", "2020-03-01", 4000.0, distributor=False),
            stored_header("7", "2020-07-01", 8000.0),
        ],
    )


def test_report_includes_all_cells_and_totals(spark, orders, tmp_path):
    report = reports.revenue_report(
        orders, HALF_YEAR, Layout("Q", ["billing_company"]), exclude_channel()
    )
    assert collect_sorted_tuples(report.table()) == [
        ("cell", "Acme", "2020Q1", 10.0),
        ("cell", "Acme", "2020Q2", 7.0),
        ("cell", "Beta", "2020Q1", 0.0),
        ("cell", "Beta", "2020Q2", 0.0),
        ("cell", "Total", "2020Q1", 10.0),
        ("cell", "Total", "2020Q2", 0.0),
        ("column", "Total", "2020Q1", 20.0),
        ("column", "Total", "2020Q2", 7.0),
        ("grand", "Total", "Total", 27.0),
        ("row", "Acme", "Total", 17.0),
        ("row", "Beta", "Total", 0.0),
        ("row", "Total", "Total", 10.0),
    ]
    assert report.sheet().columns == [
        "is_total",
        "billing_company",
        "q2020_1",
        "q2020_2",
        "total",
    ]
    assert [tuple(row) for row in report.sheet().collect()] == [
        (False, "Acme", 10.0, 7.0, 17.0),
        (False, "Beta", 0.0, 0.0, 0.0),
        (False, "Total", 10.0, 0.0, 10.0),
        (True, "Total", 20.0, 7.0, 27.0),
    ]
    report.publish(str(tmp_path))
    assert len(read_published_csv(spark, tmp_path, "report")) == 12
    assert sorted(
        row["order_id"] for row in read_published_csv(spark, tmp_path, "rows")
    ) == ["1", "1", "2", "3", "4"]


def test_line_filter_selects_entire_orders_grouped_by_first_company(orders):
    layout = Layout("Y", ["billing_company", "lineitem_sku"])
    report = reports.units_report(orders, HALF_YEAR, layout, col("region") == "NAM")
    assert collect_sorted_tuples(
        report.sparse_table().filter("period = 'Total'").drop("period")
    ) == [
        ("grand", "Total", "", 7),
        ("row", "Acme", "FAN-1", 5),
        ("row", "Acme", "LMP-1", 2),
    ]


def test_empty_input_produces_zero_grand_total(orders):
    empty_df = reports.extract_headers(orders, DateRange.of("1999-01-01", "1999-12-31"))
    totals_df = pivot.aggregate_with_totals(
        empty_df, ["billing_company", "order_id"], "total_usd"
    )
    assert collect_sorted_tuples(totals_df) == [("grand", "Total", "", "Total", 0.0)]


@pytest.mark.parametrize("build", [reports.revenue_report, reports.units_report])
def test_rejects_invalid_layouts_and_empty_selections(orders, build):
    for layout in (
        Layout("W", ["channel"]),
        Layout("M", ["total"]),
        Layout("M", ["colour"]),
        Layout("M", []),
    ):
        with pytest.raises(InvalidInputError):
            build(orders, HALF_YEAR, layout)
    with pytest.raises(EmptyInputError):
        build(orders, DateRange.of("1999-01-01", "1999-12-31"))


def test_trend_fills_gaps_and_requires_full_rolling_window(spark):
    sales_df = stored_orders(
        spark,
        [
            stored_header(str(month), f"2020-0{month}-15", 3.0 * (month - 2))
            for month in (3, 4, 5)
        ],
    )
    trend_df = trends.compute_trend(
        sales_df, ["channel"], "total_usd", "amount", Calendar(HALF_YEAR), window=3
    )
    assert [row[2:] for row in collect_sorted_tuples(trend_df)] == [
        (0, 0, 0, 0),
        (0, 0, 0, 0),
        (3, 3, 1, 3),
        (6, 3, 3, 9),
        (9, 3, 6, 18),
        (0, -9, 5, 18),
    ]


def test_channel_report_publishes_one_column_per_channel_and_measure(spark, tmp_path):
    sales_df = stored_orders(
        spark,
        [
            stored_header(name, "2020-02-01", channel=name)
            for name in ("HQ", "hq", "Total", "a.b")
        ],
    )
    reports.build_channel_report(
        sales_df, HALF_YEAR, "Q", "total_quantity", window=2
    ).publish(str(tmp_path))
    first, second = read_published_csv(spark, tmp_path, "series")
    assert len(first) == 1 + 5 * 4
    assert (first["period"], first["Total_amount"]) == ("2020Q1", "4")
    assert (second["Total_diff"], second["HQ_roll"]) == ("-4", "0.5")
    with pytest.raises(InvalidInputError, match="not numeric"):
        reports.build_channel_report(sales_df, HALF_YEAR, measure="tags")
    with pytest.raises(EmptyInputError):
        reports.build_channel_report(sales_df, HALF_YEAR.shifted(400))


def test_prior_year_total_includes_inactive_channels(spark):
    sales_df = stored_orders(
        spark,
        [
            stored_header("1", "2019-02-01", 5.0, channel="Closed"),
            stored_header("2", "2020-01-01", 1.0),
        ],
    )
    yoy_df = trends.compute_year_over_year(
        sales_df, Calendar(DateRange.of("2020-01-01", "2020-02-28"))
    )
    assert collect_sorted_tuples(yoy_df.drop("is_total")) == [
        ("HQ", "2020-01", "2019-01", 1.0, 0.0),
        ("HQ", "2020-02", "2019-02", 1.0, 0.0),
        ("Total", "2020-01", "2019-01", 1.0, 0.0),
        ("Total", "2020-02", "2019-02", 1.0, 5.0),
    ]


def test_top_n_rounds_to_cents_and_breaks_ties_by_name(spark):
    amounts = {"b": 5.001, "a": 5.0, "c": 6.0, "d": 1.0, None: 9.0}
    sales_df = stored_orders(
        spark,
        [
            stored_header("1", "2020-01-01", amount, billing_company=name)
            for name, amount in amounts.items()
        ],
    )
    top_df = rank_top_n(sales_df, "billing_company", "total_usd", "amount", places=3)
    assert collect_sorted_tuples(top_df) == [
        (1, "c", 6.0),
        (2, "a", 5.0),
        (3, "b", 5.001),
    ]


def test_dashboard_extends_short_date_range(spark, orders, tmp_path):
    assert dashboard.extend_short_range(
        DateRange.of("2022-01-01", "2022-06-22")
    ) == DateRange.of("2021-12-24", "2022-06-22")
    assert dashboard.extend_short_range(
        DateRange.of("2022-01-31", "2022-07-01")
    ) == DateRange.of("2022-01-31", "2022-07-01")
    panels_df = dashboard.publish_dashboard(
        orders, DateRange.of("2020-03-01", "2020-03-31"), str(tmp_path), "Q", 2
    )
    assert panels_df.select("panel").distinct().count() == 9
    totals = [
        row
        for row in read_published_csv(spark, tmp_path, "cum")
        if row["is_total"] == "true"
    ]
    assert sorted((row["period"], row["value"]) for row in totals) == [
        ("2019Q4", "0.0"),
        ("2020Q1", "3020.0"),
    ]


def test_report_pack_is_published_atomically(spark, small_dir, tmp_path):
    dataset = Dataset(spark, small_dir)
    orders_df = dataset.table("order_history")
    products_df = dataset.table("product_models")
    returns_df = select_dated_returns(dataset.table("return_rows"))
    (tmp_path / "a_file").write_text("in the way")
    with pytest.raises(InvalidInputError, match="folder"):
        reports.publish_report_pack(
            orders_df,
            returns_df,
            products_df,
            REPORTING_DATES,
            str(tmp_path / "a_file"),
        )
    output_dir = tmp_path / "pack"
    with pytest.raises(EmptyInputError):
        reports.publish_report_pack(
            orders_df,
            returns_df.limit(0),
            products_df,
            REPORTING_DATES,
            str(output_dir),
        )
    assert not list(output_dir.iterdir())
    reports.publish_report_pack(
        orders_df, returns_df, products_df, REPORTING_DATES, str(output_dir)
    )
    assert read_published_csv(spark, output_dir, "return_rates")
    for name in ("orders", "orderlines"):
        assert all(
            read_published_csv(spark, output_dir, name + suffix)
            for suffix in ("", "_sheet", "_rows")
        )


def test_approximate_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    sql = f"""WITH {HEADERS_CTE} SELECT channel, year(order_date) AS year, list(total_usd) AS amounts FROM headers
              WHERE channel IS NOT NULL AND order_date IS NOT NULL AND total_usd IS NOT NULL GROUP BY ALL"""
    groups = {
        (row["channel"], row["year"]): np.array(row["amounts"])
        for row in run_sql(data_dir, sql).to_pylist()
    }
    rows = queries.approx_order_value_quartiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        amounts = groups[row.channel, row.order_year]
        assert (row.header_count, row.minimum, row.maximum) == (
            len(amounts),
            amounts.min(),
            amounts.max(),
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (amounts < estimate).sum() <= (quantile + 0.01) * len(amounts) + 1
            assert (amounts <= estimate).sum() >= (quantile - 0.01) * len(amounts) - 1


def test_approximate_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""WITH {LINES_CTE}
              SELECT lineitem_sku, coalesce(year::VARCHAR, 'Total') AS period,
                     [count(*), count(DISTINCT order_id), count(DISTINCT billing_company)] AS counts
              FROM (SELECT *, year(lineitem_date) AS year FROM lines)
              WHERE lineitem_sku IS NOT NULL AND year IS NOT NULL
              GROUP BY lineitem_sku, ROLLUP (year)"""
    exact_counts = {
        (row["lineitem_sku"], row["period"]): row["counts"]
        for row in run_sql(data_dir, sql).to_pylist()
    }
    rows = queries.approx_sku_reach(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for sku, period, line_count, *estimates in rows:
        assert line_count == exact_counts[sku, period][0]
        assert estimates == pytest.approx(
            exact_counts[sku, period][1:], rel=0.05, abs=2
        )
