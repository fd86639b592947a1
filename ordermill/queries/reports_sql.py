"""DuckDB SQL equivalents of the queries in `reports`."""

from ordermill.queries.imports_sql import IMPORTED_ORDERS
from ordermill.queries.returns_sql import RETURN_RATES
from ordermill.queries.shared_sql import (
    HEADERS_CTE,
    LINES_CTE,
    NOT_REPLACEMENT,
    REPORTING_RANGE,
    month_series_sql,
    quarter_label_sql,
    report,
)

_ORDER_MONTH = "strftime(order_date, '%Y-%m')"
_EARLY_2020_RANGE = "BETWEEN DATE '2020-01-01' AND DATE '2020-07-31'"
_DASHBOARD_RANGE = "BETWEEN DATE '2021-12-24' AND DATE '2022-06-22'"

_CHANNEL_SALES_CTE = f"""{HEADERS_CTE},
sales AS (
    SELECT false AS is_total, channel AS series, * FROM headers WHERE channel IS NOT NULL
    UNION ALL SELECT true, 'Total', * FROM headers WHERE channel IS NOT NULL)"""


def _revenue_sql(
    keys: list[str],
    period_expr: str,
    condition: str,
    dense: bool,
    orders: str = "order_history",
) -> str:
    facts_query = f"""SELECT *, {period_expr} AS period, total_usd AS measure FROM {orders}
                WHERE is_order_header AND distributor AND {condition}"""
    return f"SELECT * FROM {report(facts_query, keys, 'amount', 'DOUBLE', dense)}"


def _revenue_by_month_sql(date_range: str) -> str:
    return _revenue_sql(
        ["billing_company"],
        _ORDER_MONTH,
        f"order_date {date_range} AND {NOT_REPLACEMENT}",
        dense=True,
    )


def _units_sql(keys: list[str], period_expr: str, condition: str, dense: bool) -> str:
    facts_query = f"SELECT *, {period_expr} AS period, lineitem_quantity AS measure FROM lines WHERE {condition}"
    return f"WITH {LINES_CTE} SELECT * FROM {report(facts_query, keys, 'quantity', 'BIGINT', dense)}"


def _units_by_year_sql(date_range: str) -> str:
    condition = f"lineitem_date {date_range} AND order_id IN (SELECT order_id FROM order_history WHERE {NOT_REPLACEMENT})"
    return _units_sql(
        ["lineitem_model", "lineitem_sku"],
        "year(lineitem_date)::VARCHAR",
        condition,
        dense=True,
    )


def _channel_series_sql(
    start: str, end: str, window: int, measure: str = "total_usd"
) -> str:
    return f"""
    WITH {_CHANNEL_SALES_CTE},
    taken AS (
        SELECT *, date_trunc('month', order_date)::DATE AS month FROM sales
        WHERE order_date BETWEEN DATE '{start}' AND DATE '{end}'),
    monthly AS (
        SELECT is_total, series, month, coalesce(sum({measure}), 0)::DOUBLE AS amount
        FROM (SELECT *, {month_series_sql(start, end)} AS month FROM (SELECT DISTINCT is_total, series FROM taken))
        LEFT JOIN taken USING (is_total, series, month) GROUP BY ALL)
    SELECT is_total, series, strftime(month, '%Y-%m') AS period, amount,
           coalesce(amount - lag(amount) OVER in_time, 0) AS diff,
           if(row_number() OVER in_time < {window}, 0, avg(amount) OVER (in_time ROWS {window - 1} PRECEDING)) AS roll,
           sum(amount) OVER in_time AS cum
    FROM monthly WINDOW in_time AS (PARTITION BY is_total, series ORDER BY month)"""


def _unit_prices_sql(end: str) -> str:
    return f"""
    WITH {HEADERS_CTE}
    SELECT strftime(month, '%Y-%m') AS period, coalesce(sum(total_usd), 0) AS amount,
           coalesce(sum(total_quantity), 0)::BIGINT AS quantity, if(quantity = 0, 0, amount / quantity) AS unit_price
    FROM (SELECT {month_series_sql("2016-01-01", end)} AS month)
    LEFT JOIN headers ON date_trunc('month', order_date) = month AND order_date <= DATE '{end}' AND channel IS NOT NULL
    GROUP BY month"""


def _year_over_year_sql(start: str, end: str) -> str:
    return f"""
    WITH {_CHANNEL_SALES_CTE},
    grid AS (
        SELECT *, date_trunc('month', DATE '{start}' - 365)
                  + to_months(datediff('month', DATE '{start}', month)) AS previous_month
        FROM (SELECT *, {month_series_sql(start, end)} AS month FROM (
            SELECT DISTINCT is_total, series FROM sales WHERE order_date BETWEEN DATE '{start}' AND DATE '{end}')))
    SELECT is_total, series, strftime(month, '%Y-%m') AS period, strftime(previous_month, '%Y-%m') AS previous_period,
           coalesce(sum(total_usd) FILTER (
               order_date BETWEEN DATE '{start}' AND least(DATE '{end}', last_day(month))), 0) AS current_cum,
           coalesce(sum(total_usd) FILTER (
               order_date BETWEEN DATE '{start}' - 365 AND least(DATE '{end}' - 365, last_day(previous_month))
           ), 0) AS previous_cum
    FROM grid JOIN sales USING (is_total, series) GROUP BY 1, 2, 3, 4"""


def _top_ten_sql(totals_query: str, key: str, value_col: str) -> str:
    return f"""SELECT (row_number() OVER (ORDER BY round({value_col}, 2) DESC, {key}))::INTEGER AS place, {key}, {value_col}
               FROM ({totals_query}) WHERE {key} IS NOT NULL QUALIFY place <= 10"""


def _top_distributors_sql(date_range: str) -> str:
    totals_query = f"""WITH {HEADERS_CTE} SELECT billing_company, coalesce(sum(total_usd), 0) AS amount
               FROM headers WHERE order_date {date_range} GROUP BY 1"""
    return _top_ten_sql(totals_query, "billing_company", "amount")


def _top_products_sql(key: str, date_range: str) -> str:
    totals_query = f"""WITH {LINES_CTE} SELECT {key}, coalesce(sum(lineitem_quantity), 0)::BIGINT AS quantity
               FROM lines WHERE lineitem_date {date_range} GROUP BY 1"""
    return _top_ten_sql(totals_query, key, "quantity")


REVENUE_BY_MONTH = _revenue_by_month_sql(REPORTING_RANGE)

REVENUE_AFTER_IMPORT = _revenue_sql(
    ["billing_company"],
    quarter_label_sql("order_date"),
    f"year(order_date) = 2022 AND {NOT_REPLACEMENT}",
    dense=True,
    orders=f"({IMPORTED_ORDERS})",
)

REVENUE_BY_ORDER = _revenue_sql(
    ["billing_company", "order_id"],
    quarter_label_sql("order_date"),
    f"order_date {REPORTING_RANGE}",
    False,
)

_MONTH_COLUMNS = ", ".join(
    f"coalesce(sum(total_usd) FILTER (month(order_date) = {month}), 0) AS m2020_{month:02d}"
    for month in range(1, 8)
)

REVENUE_SHEET = f"""
WITH {HEADERS_CTE}
SELECT grouping(company) = 1 AS is_total, coalesce(company, 'Total') AS billing_company, {_MONTH_COLUMNS},
       coalesce(sum(total_usd), 0) AS total
FROM (SELECT billing_company AS company, order_date, total_usd FROM headers)
WHERE order_date {_EARLY_2020_RANGE} AND company IS NOT NULL GROUP BY ROLLUP (company)"""

UNITS_BY_YEAR = _units_by_year_sql(REPORTING_RANGE)

_YEAR_COLUMNS = ", ".join(
    f"coalesce(sum(units) FILTER (year(lineitem_date) = {year}), 0)::BIGINT AS y{year}"
    for year in range(2017, 2023)
)

UNITS_SHEET = f"""
WITH {LINES_CTE}
SELECT grouping(sku) = 1 AS is_total, coalesce(model, 'Total') AS lineitem_model, coalesce(sku, '') AS lineitem_sku,
       {_YEAR_COLUMNS}, coalesce(sum(units), 0)::BIGINT AS total
FROM (SELECT lineitem_model AS model, lineitem_sku AS sku, lineitem_date, lineitem_quantity AS units FROM lines)
WHERE lineitem_date {REPORTING_RANGE} AND model IS NOT NULL AND sku IS NOT NULL GROUP BY GROUPING SETS ((model, sku), ())"""

UNITS_BY_COMPANY = _units_sql(
    ["billing_company", "lineitem_sku"],
    quarter_label_sql("lineitem_date"),
    f"lineitem_date {REPORTING_RANGE}",
    dense=False,
)

DAILY_REVENUE = f"""
SELECT CASE level WHEN 'row' THEN 'column' WHEN 'column' THEN 'row' ELSE level END AS level, period, channel, amount
FROM ({_revenue_sql(["channel"], "order_date::VARCHAR", f"order_date {REPORTING_RANGE}", dense=True)})"""

CHANNEL_SERIES = _channel_series_sql("2017-01-01", "2022-06-30", window=12)

CHANNEL_MEASURE_SERIES = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, is_total, series, period, amount AS value, diff, roll, cum
        FROM ({_channel_series_sql("2016-01-01", "2022-06-30", 6, measure)})"""
    for measure in ("total_usd", "total_quantity")
)

COMPANY_QUANTITY_SERIES = f"""
WITH {HEADERS_CTE},
taken AS (
    SELECT *, date_trunc('quarter', order_date)::DATE AS first_day FROM headers
    WHERE order_date {REPORTING_RANGE} AND billing_company IS NOT NULL),
quarterly AS (
    SELECT billing_company, first_day, coalesce(sum(total_quantity), 0)::BIGINT AS quantity
    FROM (SELECT *, {month_series_sql("2017-01-01", "2022-06-30", 3)} AS first_day
          FROM (SELECT DISTINCT billing_company FROM taken))
    LEFT JOIN taken USING (billing_company, first_day) GROUP BY ALL)
SELECT billing_company, {quarter_label_sql("first_day")} AS period, quantity,
       coalesce(quantity - lag(quantity) OVER in_time, 0) AS diff,
       if(row_number() OVER in_time < 6, 0, avg(quantity) OVER (in_time ROWS 5 PRECEDING)) AS roll,
       (sum(quantity) OVER in_time)::BIGINT AS cum
FROM quarterly WINDOW in_time AS (PARTITION BY billing_company ORDER BY first_day)"""

UNIT_PRICES = _unit_prices_sql("2022-06-30")
YEAR_OVER_YEAR = _year_over_year_sql("2017-01-01", "2022-06-30")
TOP_DISTRIBUTORS = _top_distributors_sql(REPORTING_RANGE)
TOP_SKUS = _top_products_sql("lineitem_sku", REPORTING_RANGE)
TOP_MODELS = _top_products_sql("lineitem_model", REPORTING_RANGE)

DASHBOARD = f"""
WITH shown AS ({_channel_series_sql("2021-12-24", "2022-06-22", window=6)})
SELECT 'amount' AS panel, is_total, series AS label, period, amount AS value FROM shown
UNION ALL SELECT 'diff', is_total, series, period, diff FROM shown
UNION ALL SELECT 'cum', is_total, series, period, cum FROM shown
UNION ALL SELECT 'roll', is_total, series, period, roll
          FROM ({_channel_series_sql("2016-01-01", "2022-06-22", window=6)}) WHERE period >= '2021-12'
UNION ALL SELECT 'unit_price', true, 'Total', period, unit_price
          FROM ({_unit_prices_sql("2022-06-22")}) WHERE period >= '2021-12'
UNION ALL SELECT 'previous_cum', is_total, series, period, previous_cum
          FROM ({_year_over_year_sql("2021-12-24", "2022-06-22")}) WHERE is_total
UNION ALL SELECT 'top_distributors', false, billing_company, 'Total', amount
          FROM ({_top_distributors_sql(_DASHBOARD_RANGE)})
UNION ALL SELECT 'top_skus', false, lineitem_sku, 'Total', quantity
          FROM ({_top_products_sql("lineitem_sku", _DASHBOARD_RANGE)})
UNION ALL SELECT 'top_models', false, lineitem_model, 'Total', quantity
          FROM ({_top_products_sql("lineitem_model", _DASHBOARD_RANGE)})"""

REPORT_PACK = f"""
SELECT 'orders' AS report, level, billing_company AS label, '' AS sub_label, period, amount AS value
FROM ({_revenue_by_month_sql(_EARLY_2020_RANGE)})
UNION ALL SELECT 'orderlines', level, lineitem_model, lineitem_sku, period, quantity
          FROM ({_units_by_year_sql(_EARLY_2020_RANGE)})
UNION ALL SELECT 'return_rates', if(is_average, 'grand', 'row'), billing_company, '', 'Total', return_rate
          FROM ({RETURN_RATES})"""
