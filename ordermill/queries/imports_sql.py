"""DuckDB SQL equivalents of the `imports` queries."""

from ordermill import schemas
from ordermill.queries.exports_sql import COMPANY_NAMES, LINEITEMS_JSON
from ordermill.queries.shared_sql import (
    EXPORTED_CTE,
    FEED_CTE,
    TOTAL_USD_EXPR,
    RATES_CTE,
    apply_rewrite_rules_sql,
    strip_whitespace_sql,
)

_IS_REPLACEMENT = "coalesce(bool_or(regexp_matches(tags, '[Rr][Mm][Aa]')) OVER (PARTITION BY order_id), false)"

_MERGED_CTE = f"""{EXPORTED_CTE}, {RATES_CTE},
merged AS (
    SELECT * FROM order_history ANTI JOIN exported USING (order_id)
    UNION ALL BY NAME
    SELECT standing.* EXCLUDE (billing_company, total_quantity), names.billing_company, source, lineitems_json,
           currency_rate, {TOTAL_USD_EXPR} AS total_usd, if(is_order_header, total_quantity, NULL) AS total_quantity
    FROM standing
    JOIN ({COMPANY_NAMES}) AS names USING (file_name, row_no)
    LEFT JOIN (SELECT file_name, row_no, lineitems_json FROM ({LINEITEMS_JSON})) USING (file_name, row_no)
    LEFT JOIN rates USING (order_date, currency))"""

IMPORTED_ORDERS = f"""
WITH {_MERGED_CTE}
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY row_id, file_name, row_no) AS line_no,
       store, is_order_header, order_date, lineitem_date, distributor, channel, region, source, billing_company,
       currency, currency_rate, total, total_usd, total_quantity, lineitem_sku, lineitem_model, lineitem_quantity,
       lineitem_amount, CASE WHEN NOT {_IS_REPLACEMENT} THEN lineitem_unit_price END AS lineitem_unit_price,
       tags, lineitems_json
FROM merged"""

REPAIRED_ORDERS = f"""
WITH {_MERGED_CTE},
repaired AS (
    SELECT merged.* REPLACE (
               if(lacks_rate, usd_rate, currency_rate) AS currency_rate,
               if(lacks_rate AND usd_rate IS NOT NULL, total * usd_rate, total_usd) AS total_usd,
               {strip_whitespace_sql("result")} AS billing_company,
               CASE WHEN NOT {_IS_REPLACEMENT} THEN lineitem_unit_price END AS lineitem_unit_price)
    FROM (SELECT *, is_order_header AND currency_rate IS NULL AND currency <> 'USD' AS lacks_rate FROM merged) AS merged
    LEFT JOIN feed USING (order_date, currency)
    LEFT JOIN {apply_rewrite_rules_sql("SELECT billing_company FROM merged", "company_rules")} ON original = billing_company)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY row_id, file_name, row_no) AS line_no,
       {", ".join(schemas.ORDER_HISTORY.names[2:])}, lineitems_json
FROM repaired"""

_REQUIRED_RATES_CTE = """
wanted AS (
    SELECT DISTINCT order_date, currency FROM exported WHERE order_id IS NOT NULL AND NOT void AND currency <> 'USD')"""

UPDATED_RATES = f"""
WITH {EXPORTED_CTE}, {FEED_CTE}, {_REQUIRED_RATES_CTE}
SELECT order_date, currency, currency_rate, false AS is_new FROM stored_rates
UNION ALL
SELECT order_date, currency, usd_rate, true FROM wanted JOIN feed USING (order_date, currency)
WHERE order_date > (SELECT max(order_date) FROM stored_rates)"""

REGENERATED_RATES = f"""
WITH {EXPORTED_CTE}, {FEED_CTE}, {_REQUIRED_RATES_CTE}
SELECT order_date, currency, usd_rate AS currency_rate FROM wanted LEFT JOIN feed USING (order_date, currency)
WHERE order_date > DATE '2016-01-01'"""

RATE_GAPS = f"""
WITH {FEED_CTE}
SELECT order_date, currency, count(*) AS header_count, coalesce(sum(total), 0) AS amount, usd_rate AS feed_rate
FROM order_history
ANTI JOIN (SELECT * FROM stored_rates WHERE currency_rate IS NOT NULL) USING (order_date, currency)
LEFT JOIN feed USING (order_date, currency)
WHERE is_order_header AND order_date IS NOT NULL AND currency <> 'USD'
GROUP BY order_date, currency, usd_rate"""

CLEARED_UNIT_PRICES = f"""
SELECT row_id, order_id, CASE WHEN NOT replacement THEN price END AS lineitem_unit_price,
       replacement AND price IS NOT NULL AS changed
FROM (SELECT row_id, order_id, lineitem_unit_price AS price, {_IS_REPLACEMENT} AS replacement FROM order_history)"""

BACKFILLED_TOTALS = f"""
WITH {FEED_CTE},
headers AS (
    SELECT *, coalesce(currency_rate IS NULL AND currency <> 'USD' AND usd_rate IS NOT NULL, false) AS repaired
    FROM order_history LEFT JOIN feed USING (order_date, currency) WHERE is_order_header)
SELECT row_id, order_id, if(repaired, usd_rate, currency_rate) AS currency_rate,
       if(repaired, total * usd_rate, total_usd) AS total_usd, repaired
FROM headers"""

COMPANY_RENAMES = f"""
SELECT original AS old_name, {strip_whitespace_sql("result")} AS new_name,
       count(*) AS row_count, count(DISTINCT order_id) AS order_count
FROM order_history
JOIN {apply_rewrite_rules_sql("SELECT billing_company FROM order_history", "company_rules")} ON original = billing_company
GROUP BY 1, 2 HAVING old_name <> new_name"""
