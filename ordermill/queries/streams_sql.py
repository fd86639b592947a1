"""DuckDB SQL for the expected final results of `streams`. The streaming import has the same result as the batch import."""

from ordermill.queries.returns_sql import CASES_CTE, VOLUMES_CTE
from ordermill.queries.shared_sql import (
    EXPORTED_CTE,
    FEED_CTE,
    TOTAL_USD_EXPR,
    RATES_CTE,
)

CHANNEL_REVENUE = f"""
WITH {EXPORTED_CTE}, {RATES_CTE}
SELECT channel, strftime(order_date, '%Y-%m') AS period, count(*) AS header_count,
       coalesce(sum({TOTAL_USD_EXPR}), 0) AS amount
FROM standing LEFT JOIN rates USING (order_date, currency)
WHERE distributor AND order_date IS NOT NULL GROUP BY 1, 2"""

RATE_REQUESTS = f"""
WITH {EXPORTED_CTE}, {FEED_CTE}
SELECT order_date, currency, usd_rate AS currency_rate FROM (
    SELECT order_date, currency FROM identified WHERE currency <> 'USD' AND order_date IS NOT NULL
    EXCEPT SELECT order_date, currency FROM stored_rates WHERE currency_rate IS NOT NULL)
LEFT JOIN feed USING (order_date, currency)"""

RETURN_VOLUMES = f"WITH {VOLUMES_CTE} SELECT * FROM volumes WHERE returned_units > 0"

DUPLICATE_SERIAL_SUMMARY = f"""
WITH {CASES_CTE}
SELECT serial_number, count(*) AS copies, count(DISTINCT distributor) AS distributor_count,
       min(return_period) AS first_period, max(return_period) AS last_period
FROM cases WHERE serial_number IS NOT NULL GROUP BY serial_number HAVING copies > 1"""
