"""DuckDB SQL equivalents of the queries in `series`."""

from ordermill.queries.shared_sql import (
    HEADERS_CTE,
    REPORTING_RANGE,
    month_series_sql,
    quarter_label_sql,
)


def _monthly_points_cte(
    source: str, key: str, date_col: str, measure: str, start: str, end: str
) -> str:
    return f"""{HEADERS_CTE},
    taken AS (
        SELECT {key}, date_trunc('month', {date_col})::DATE AS month, {measure} AS measure FROM {source}
        WHERE {date_col} BETWEEN DATE '{start}' AND DATE '{end}' AND {key} IS NOT NULL),
    points AS (
        SELECT {key}, month, datediff('month', DATE '{start}', month) AS t, strftime(month, '%Y-%m') AS period,
               coalesce(sum(measure), 0)::DOUBLE AS y
        FROM (SELECT *, {month_series_sql(start, end)} AS month FROM (SELECT DISTINCT {key} FROM taken))
        LEFT JOIN taken USING ({key}, month) GROUP BY {key}, month)"""


def snap_to_zero_sql(expr: str, alias: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-7 THEN 0 ELSE {expr} END AS {alias}"


POINTS_CTE = _monthly_points_cte(
    "headers", "billing_company", "order_date", "total_usd", "2017-01-01", "2020-06-30"
)

_FIVE_NUMBER_COLUMNS = """min(y) AS minimum, quantile_cont(y, 0.25) AS q1, median(y) AS median,
                   quantile_cont(y, 0.75) AS q3, max(y) AS maximum"""

CLIPPED = f"""
WITH {POINTS_CTE}
SELECT billing_company, period, y AS amount, quantile_cont(y, 0.75) OVER (PARTITION BY billing_company) AS cap,
       least(y, cap) AS clipped
FROM points"""

ROLLING_STATISTICS = f"""
WITH {POINTS_CTE}
SELECT billing_company, period, y AS amount,
       CASE WHEN t >= 29 THEN avg(y) OVER past_year END AS roll_mean,
       CASE WHEN t >= 29 THEN stddev_samp(y) OVER past_year END AS roll_std
FROM points WHERE t >= 18 WINDOW past_year AS (PARTITION BY billing_company ORDER BY t ROWS 11 PRECEDING)"""

SUMMARY = f"""
WITH {POINTS_CTE}
SELECT billing_company, (count(*) FILTER (y <> 0))::INTEGER AS active_months, avg(y) AS mean, stddev_pop(y) AS std,
       {_FIVE_NUMBER_COLUMNS}
FROM points GROUP BY billing_company"""

# The constants in the skewness and kurtosis z-scores are precomputed for series of 42 observations.
NORMALITY = f"""
WITH {POINTS_CTE},
moments AS (
    SELECT billing_company, nullif(avg(e ** 2), 0) AS m2, avg(e ** 3) AS m3, avg(e ** 4) AS m4
    FROM (SELECT *, y - avg(y) OVER (PARTITION BY billing_company) AS e FROM points) GROUP BY billing_company)
SELECT billing_company, m3 / m2 ** 1.5 AS skewness, m4 / m2 ** 2 AS kurtosis,
       (3.0870815935 * asinh(0.9702207728 * skewness)) ** 2
       + (9.2804342530 - 10.9541674098 / cbrt(kurtosis - 1.0905457453)) ** 2 AS statistic,
       exp(-statistic / 2) AS p_value
FROM moments"""

AUTOCORRELATION = f"""
WITH {POINTS_CTE},
centred AS (
    SELECT billing_company, t, y - avg(y) OVER whole AS e, 42 * var_pop(y) OVER whole AS squares FROM points
    WINDOW whole AS (PARTITION BY billing_company) QUALIFY min(y) OVER whole < max(y) OVER whole)
SELECT billing_company, (b.t - a.t)::INTEGER AS lag_months, sum(a.e * b.e) / any_value(a.squares) AS acf
FROM centred AS a JOIN centred AS b USING (billing_company) WHERE b.t - a.t BETWEEN 0 AND 17 GROUP BY 1, 2"""

SEASONAL_PROFILE = f"""
WITH {POINTS_CTE}
SELECT *, avg(amount) OVER (PARTITION BY billing_company, grain, season) AS season_mean FROM (
    SELECT billing_company, 'month' AS grain, period, month(month)::INTEGER AS season, y AS amount FROM points
    UNION ALL
    SELECT billing_company, 'quarter', {quarter_label_sql("month")}, quarter(month)::INTEGER, sum(y)
    FROM points GROUP BY ALL)"""

HISTOGRAMS = f"""
WITH {POINTS_CTE},
samples AS (
    SELECT billing_company, 'level' AS kind, y AS v FROM points
    UNION ALL
    SELECT billing_company, 'second_diff', y - 2 * lag(y) OVER in_time + lag(y, 2) OVER in_time FROM points
    WINDOW in_time AS (PARTITION BY billing_company ORDER BY t) QUALIFY t >= 2),
ranges AS (
    SELECT billing_company, kind,
           min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM samples GROUP BY billing_company, kind)
SELECT billing_company, kind, bin, lo, hi,
       (count(*) FILTER (least(9, floor(10 * (v - lo) / (hi - lo) + 1e-9)) = bin))::INTEGER AS month_count
FROM (SELECT *, unnest(range(10))::INTEGER AS bin FROM ranges) JOIN samples USING (billing_company, kind)
GROUP BY billing_company, kind, bin, lo, hi"""

YEARLY_BOXPLOTS = f"""
WITH {POINTS_CTE}
SELECT billing_company, year(month)::INTEGER AS order_year, count(*)::INTEGER AS month_count, {_FIVE_NUMBER_COLUMNS}
FROM points GROUP BY 1, 2"""

OUTLIER_MONTHS = f"""
WITH {POINTS_CTE},
judged AS (
    SELECT billing_company, period, year(month)::INTEGER AS order_year, y AS amount,
           quantile_cont(y, 0.25) OVER same_year AS q1, quantile_cont(y, 0.75) OVER same_year AS q3,
           CASE WHEN q1 - 1.5 * (q3 - q1) - y > 1e-7 THEN 'low'
                WHEN y - q3 - 1.5 * (q3 - q1) > 1e-7 THEN 'high' ELSE 'none' END AS outlier
    FROM points WINDOW same_year AS (PARTITION BY billing_company, year(month)))
SELECT billing_company, period, order_year, amount,
       least(q1, min(amount) FILTER (outlier = 'none') OVER same_year) AS whisker_low,
       greatest(q3, max(amount) FILTER (outlier = 'none') OVER same_year) AS whisker_high, outlier
FROM judged WINDOW same_year AS (PARTITION BY billing_company, order_year)"""

REVENUE_DECOMPOSITION = f"""
WITH {POINTS_CTE},
trends AS (
    SELECT billing_company, period, t % 6 AS phase, y + 0.0001 AS observed,
           sum(observed) OVER (in_time ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) / 6
           + (lag(observed, 3) OVER in_time + lead(observed, 3) OVER in_time) / 12 AS trend
    FROM points WINDOW in_time AS (PARTITION BY billing_company ORDER BY t)
    QUALIFY min(observed) OVER (PARTITION BY billing_company) > 0),
phases AS (
    SELECT billing_company, phase,
           avg(observed / trend) / avg(avg(observed / trend)) OVER (PARTITION BY billing_company) AS seasonal
    FROM trends GROUP BY billing_company, phase)
SELECT billing_company, period, observed, trend, seasonal, observed / (trend * seasonal) AS residual
FROM trends JOIN phases USING (billing_company, phase)"""

DEMAND_DECOMPOSITION = f"""
WITH {_monthly_points_cte("order_history", "lineitem_sku", "lineitem_date", "lineitem_quantity", "2016-01-01", "2022-06-30")},
trends AS (
    SELECT lineitem_sku, period, t % 12 AS phase, y + 0.0001 AS observed,
           sum(observed) OVER (in_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) / 12
           + (lag(observed, 6) OVER in_time + lead(observed, 6) OVER in_time) / 24 AS trend
    FROM points WINDOW in_time AS (PARTITION BY lineitem_sku ORDER BY t)),
phases AS (
    SELECT lineitem_sku, phase,
           avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY lineitem_sku) AS effect
    FROM trends GROUP BY lineitem_sku, phase)
SELECT lineitem_sku, period, observed, trend,
       {snap_to_zero_sql("effect", "seasonal")}, {snap_to_zero_sql("observed - trend - effect", "residual")}
FROM trends JOIN phases USING (lineitem_sku, phase)"""

INTERPOLATED_PRICES = f"""
WITH {HEADERS_CTE},
prices AS (
    SELECT billing_company, date_trunc('month', order_date)::DATE AS month,
           sum(total_usd) / nullif(sum(total_quantity), 0) AS price
    FROM headers
    WHERE order_date {REPORTING_RANGE} AND billing_company IS NOT NULL AND total_usd IS NOT NULL AND total_quantity IS NOT NULL
    GROUP BY 1, 2),
known AS (SELECT * FROM prices WHERE price IS NOT NULL),
grid AS (SELECT *, {month_series_sql("2017-01-01", "2022-06-30")} AS month FROM (SELECT DISTINCT billing_company FROM prices))
SELECT grid.billing_company, strftime(grid.month, '%Y-%m') AS period,
       CASE WHEN a.month = grid.month THEN a.price END AS unit_price,
       CASE WHEN b.price IS NULL THEN a.price
            ELSE a.price + (b.price - a.price) * datediff('month', a.month, grid.month)
                           / datediff('month', a.month, b.month) END AS filled_price
FROM grid
ASOF LEFT JOIN known AS a ON a.billing_company = grid.billing_company AND grid.month >= a.month
ASOF LEFT JOIN known AS b ON b.billing_company = grid.billing_company AND grid.month < b.month"""
