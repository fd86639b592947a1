"""DuckDB SQL equivalents of the `forecasts` queries, for the models that have a closed form."""

from ordermill.queries.series_sql import POINTS_CTE, snap_to_zero_sql

_PERIOD = "strftime(DATE '2017-01-01' + to_months(t), '%Y-%m')"

# Fit a shared slope and one intercept per calendar month to `training(billing_company, seasonality, t, y)`.
_MONTH_EFFECTS_CTE = """
effects AS (
    SELECT billing_company, seasonality, t % 12 AS phase,
           sum(regr_sxy(y, t)) OVER fit / sum(regr_sxx(y, t)) OVER fit AS slope, avg(y) - slope * avg(t) AS effect
    FROM training GROUP BY 1, 2, 3 WINDOW fit AS (PARTITION BY billing_company, seasonality))"""

TREND_SEASON_FORECAST = f"""
WITH {POINTS_CTE},
training AS (SELECT *, 'additive' AS seasonality FROM points), {_MONTH_EFFECTS_CTE},
errors AS (
    SELECT billing_company, avg((y - slope * t - effect) ** 2) AS error
    FROM points JOIN effects USING (billing_company) WHERE phase = t % 12 GROUP BY 1),
future AS (
    SELECT *, slope * t + effect AS expected, sum(expected) OVER (PARTITION BY billing_company) AS summed
    FROM (SELECT *, unnest(range(42, 48)) AS t FROM errors) JOIN effects USING (billing_company) WHERE phase = t % 12)
SELECT billing_company, {_PERIOD} AS period, {snap_to_zero_sql("expected", "yhat")},
       {snap_to_zero_sql("expected - 1.2816 * sqrt(error)", "yhat_lower")},
       {snap_to_zero_sql("expected + 1.2816 * sqrt(error)", "yhat_upper")},
       {snap_to_zero_sql("error", "mse")}, {snap_to_zero_sql("summed", "horizon_total")}
FROM future"""

SEASONALITY_MODES = f"""
WITH {POINTS_CTE},
training AS (
    SELECT billing_company, 'additive' AS seasonality, t, y FROM points WHERE t < 29
    UNION ALL
    SELECT billing_company, 'multiplicative', t, ln(y)
    FROM (SELECT * FROM points WHERE t < 29 QUALIFY min(y) OVER (PARTITION BY billing_company) > 0)), {_MONTH_EFFECTS_CTE},
errors AS (
    SELECT billing_company, seasonality,
           avg((y - if(seasonality = 'additive', slope * t + effect, exp(slope * t + effect))) ** 2) AS error
    FROM points JOIN effects USING (billing_company) WHERE t >= 29 AND phase = t % 12 GROUP BY 1, 2)
SELECT billing_company, seasonality, {snap_to_zero_sql("error", "test_mse")},
       {snap_to_zero_sql("sqrt(error)", "test_rmse")},
       row_number() OVER (PARTITION BY billing_company
                          ORDER BY test_mse * if(seasonality = 'additive', 1, 1 + 1e-9), seasonality) = 1 AS chosen
FROM errors"""

SMOOTHING_GRID_FORECAST = f"""
WITH RECURSIVE {POINTS_CTE},
candidates AS (
    SELECT billing_company, ys, number, [6, 12][number // 27 + 1] AS s, weights[number // 9 % 3 + 1] AS alpha,
           weights[number // 3 % 3 + 1] AS beta, weights[number % 3 + 1] AS gamma
    FROM (SELECT *, unnest(range(54)) AS number, [0.1, 0.3, 0.5]::DOUBLE[] AS weights
          FROM (SELECT billing_company, list(y ORDER BY t) AS ys FROM points GROUP BY 1))),
states(billing_company, number, seen, level, slope, terms) AS (
    SELECT billing_company, number, s, list_avg(ys[1:s]), (list_avg(ys[s + 1:2 * s]) - list_avg(ys[1:s])) / s,
           [y - list_avg(ys[1:s]) FOR y IN ys[1:s]]
    FROM candidates
    UNION ALL
    SELECT billing_company, number, seen + 1,
           alpha * (ys[seen + 1] - terms[seen + 1 - s]) + (1 - alpha) * (level + slope) AS new_level,
           beta * (new_level - level) + (1 - beta) * slope,
           list_append(terms, gamma * (ys[seen + 1] - level - slope) + (1 - gamma) * terms[seen + 1 - s])
    FROM states JOIN candidates USING (billing_company, number) WHERE seen < 42),
predictions AS (
    SELECT *, level + (t - seen + 1) * slope + terms[seen - s + (t - seen) % s + 1] AS expected
    FROM (SELECT *, unnest(if(seen = 29, range(29, 42), range(42, 45))) AS t FROM states WHERE seen IN (29, 42))
    JOIN candidates USING (billing_company, number)),
tied AS (
    SELECT billing_company, number, avg((ys[t + 1] - expected) ** 2) AS test_mse FROM predictions WHERE seen = 29
    GROUP BY 1, 2 QUALIFY test_mse <= min(test_mse) OVER (PARTITION BY billing_company) * (1 + 1e-9))
SELECT billing_company, {_PERIOD} AS period, s AS season_length, alpha, beta, gamma, test_mse, expected AS yhat
FROM (SELECT * FROM tied QUALIFY number = min(number) OVER (PARTITION BY billing_company))
JOIN predictions USING (billing_company, number) WHERE seen = 42"""
