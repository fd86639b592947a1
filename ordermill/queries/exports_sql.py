"""DuckDB SQL equivalents of the `exports` queries."""

from ordermill.queries.shared_sql import (
    EXPORTED_CTE,
    TOTAL_USD_EXPR,
    RATES_CTE,
    collect_lines_sql,
    apply_rewrite_rules_sql,
    strip_whitespace_sql,
)

LINE_VALUES = f"""
WITH {EXPORTED_CTE}
SELECT file_name, row_no, lineitem_model, lineitem_date, lineitem_amount, lineitem_unit_price FROM identified"""

HEADER_LABELS = f"""
WITH {EXPORTED_CTE}
SELECT file_name, row_no, is_order_header, region, distributor, channel FROM exported"""

COMPANY_NAMES = f"""
WITH typed AS (
    SELECT *, CASE WHEN currency IS NULL THEN billing_company
                   ELSE coalesce(billing_company, billing_name) END AS original
    FROM order_exports)
SELECT file_name, row_no, {strip_whitespace_sql("result")} AS billing_company,
       CASE WHEN result IS NOT NULL THEN 'B2B' WHEN billing_name IS NOT NULL THEN 'DIR' END AS source
FROM typed LEFT JOIN {apply_rewrite_rules_sql("SELECT original FROM typed", "company_rules")} USING (original)"""

ORDER_TOTALS = f"""
WITH {EXPORTED_CTE}, {RATES_CTE}
SELECT file_name, row_no, order_id, order_date, currency, currency_rate, {TOTAL_USD_EXPR} AS total_usd, total_quantity
FROM exported LEFT JOIN rates USING (order_date, currency)
WHERE order_id IS NOT NULL AND is_order_header"""

LINEITEMS_JSON = f"""
WITH {EXPORTED_CTE},
nested AS (
    SELECT order_id, batch_no, count(*) AS line_count,
           to_json({{'lineitems': {collect_lines_sql("file_name, row_no")}}})::VARCHAR AS lineitems_json
    FROM identified GROUP BY order_id, batch_no)
SELECT file_name, row_no, order_id, line_count, lineitems_json
FROM identified JOIN nested USING (order_id, batch_no) WHERE is_order_header"""

DROPPED_ORDERS = f"""
WITH {EXPORTED_CTE}
SELECT batch_no, order_id, cancelled, refunded, count(*) AS dropped_rows,
       (SELECT count(*) FROM order_history AS stored WHERE stored.order_id = exported.order_id) AS stored_rows
FROM exported WHERE order_id IS NOT NULL AND void
GROUP BY batch_no, order_id, cancelled, refunded"""

SOURCE_SPLIT = f"""
WITH {EXPORTED_CTE}
SELECT CASE WHEN billing_company IS NOT NULL OR (billing_name IS NOT NULL AND distributor) THEN 'B2B'
            WHEN billing_name IS NOT NULL THEN 'DIR' ELSE 'unknown' END AS source,
       coalesce(region, 'unknown') AS region, currency, count(*) AS header_count, coalesce(sum(total), 0) AS amount
FROM standing WHERE is_order_header GROUP BY 1, 2, 3"""

IMPORT_COUNTS = f"""
WITH {EXPORTED_CTE},
versions AS (
    SELECT order_id, batch_no, count(*) FILTER (NOT void) AS kept
    FROM exported WHERE order_id IS NOT NULL GROUP BY ALL),
deletions AS (
    SELECT batch_no, sum(coalesce(
        (SELECT arg_max(kept, batch_no) FROM versions AS earlier
         WHERE earlier.order_id = versions.order_id AND earlier.batch_no < versions.batch_no),
        (SELECT count(*) FROM order_history AS stored WHERE stored.order_id = versions.order_id))) AS deleted
    FROM versions GROUP BY batch_no),
batches AS (
    SELECT batch_no, count(*) AS rows_read,
           count(*) FILTER (order_id IS NULL) AS rows_set_aside,
           count(order_id) FILTER (void) AS rows_dropped,
           coalesce(any_value(deleted), 0)::BIGINT AS rows_deleted,
           count(order_id) FILTER (NOT void) AS rows_added
    FROM exported LEFT JOIN deletions USING (batch_no) GROUP BY batch_no)
SELECT *, ((SELECT count(*) FROM order_history)
           + sum(rows_added - rows_deleted) OVER (ORDER BY batch_no))::BIGINT AS rows_total
FROM batches"""
