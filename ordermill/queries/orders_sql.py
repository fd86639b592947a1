"""DuckDB SQL equivalents of the `orders` queries."""

from ordermill.queries.shared_sql import (
    EXPORTED_CTE,
    HEADER_COLUMNS,
    HEADERS_CTE,
    LINE_COLUMNS,
    LINES_CTE,
    NOT_REPLACEMENT,
    REPORTING_RANGE,
    collect_lines_sql,
)

HEADER_LOOKUP = f"""
WITH {EXPORTED_CTE}
SELECT row_id, {HEADER_COLUMNS} FROM order_history
WHERE is_order_header AND order_id IN (SELECT order_id FROM identified)"""

LINES_LOOKUP = f"""
SELECT row_number() OVER (PARTITION BY order_id ORDER BY row_id) AS line_no, {LINE_COLUMNS}
FROM order_history WHERE order_id IN ('#1001-US', '#1001-EU', '#1001-UK', '#0-US')"""

DOCUMENTS = f"""
WITH header AS (
    SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * REPLACE (CASE distributor WHEN true THEN 'True' WHEN false THEN 'False' END AS distributor)
        FROM (SELECT {HEADER_COLUMNS} FROM order_history WHERE is_order_header))),
nested AS (
    SELECT order_id, count(*) AS line_count, {collect_lines_sql("row_id")} AS lineitems
    FROM order_history GROUP BY order_id HAVING count(*) FILTER (is_order_header) = 1)
SELECT order_id, line_count, to_json({{'header': header, 'lineitems': lineitems}})::VARCHAR AS document
FROM nested JOIN header USING (order_id)"""

IRREGULAR_ORDERS = """
SELECT order_id, count(*) FILTER (is_order_header) AS header_count, count(*) AS row_count
FROM order_history GROUP BY order_id HAVING header_count <> 1"""

HEADERS_EXTRACT = f"""
WITH {HEADERS_CTE}
SELECT row_id, {HEADER_COLUMNS}, strftime(order_date, '%Y-%m') AS period
FROM headers WHERE order_date {REPORTING_RANGE} AND {NOT_REPLACEMENT}"""

LINES_EXTRACT = f"""
WITH {LINES_CTE}
SELECT row_id, {LINE_COLUMNS}, strftime(lineitem_date, '%Y-%m') AS period, billing_company, channel
FROM lines WHERE lineitem_date {REPORTING_RANGE} AND order_id IN (SELECT order_id FROM order_history WHERE region = 'NAM')"""

LABEL_DICTIONARY = "\nUNION ALL".join(
    f"""
SELECT '{column}' AS column_name, {column} AS original,
       '{prefix}' || (row_number() OVER (ORDER BY min(row_id)) - 1) AS label,
       min(row_id) AS first_row_id, count(*) AS row_count
FROM order_history WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column, prefix in [
        ("channel", "channel"),
        ("lineitem_model", "model"),
        ("lineitem_sku", "sku"),
    ]
)
