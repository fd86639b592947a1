"""DuckDB SQL fragments shared by the `*_sql` modules. Constants ending in `_CTE` are common table expressions."""

REPORTING_RANGE = "BETWEEN DATE '2017-01-01' AND DATE '2022-06-30'"
NOT_REPLACEMENT = "channel IS DISTINCT FROM 'RMA - distributor'"

HEADER_COLUMNS = """
    order_id, billing_company, billing_name, billing_country, financial_status, fulfillment_status, order_date,
    created_at, paid_at, fulfilled_at, currency, subtotal, shipping, total, total_usd, discount_amount,
    total_quantity, source, region, channel, distributor, tags"""

LINE_COLUMNS = """
    order_id, lineitem_date, lineitem_sku, lineitem_name, lineitem_model, lineitem_quantity, lineitem_unit_price,
    lineitem_amount"""

_WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]"


def parse_date_sql(expr: str) -> str:
    return f"try_cast(regexp_extract({expr}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})({_WHITESPACE_PATTERN}|$)', 1) AS DATE)"


def strip_whitespace_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def apply_rewrite_rules_sql(input_query: str, rules_table: str) -> str:
    """Build a subquery that applies `rules_table` to the single-column `input_query`, giving `original` and `result`."""
    return rf"""(
        WITH RECURSIVE entries AS (SELECT *, row_number() OVER (ORDER BY rule_no) AS step FROM {rules_table}),
        steps(original, result, step) AS (
            SELECT DISTINCT text, text, 0::BIGINT FROM ({input_query}) AS texts(text) WHERE text IS NOT NULL
            UNION ALL
            SELECT original,
                   CASE WHEN regexp_matches(original, regex)
                        THEN regexp_replace(result, regex, replace(replacement, '\', '\\'), 'g') ELSE result END,
                   entries.step
            FROM steps JOIN entries ON entries.step = steps.step + 1)
        SELECT original, result FROM steps WHERE step = (SELECT count(*) FROM entries))"""


def collect_lines_sql(order: str) -> str:
    """Build an aggregate expression that collects the line columns into a struct of string lists, sorted by `order`."""
    columns = [name.strip() for name in LINE_COLUMNS.split(",")]
    return (
        "{"
        + ", ".join(
            f"'{name}': list({name}::VARCHAR ORDER BY {order})" for name in columns
        )
        + "}"
    )


def report(
    facts_query: str, keys: list[str], value_col: str, value_type: str, dense: bool
) -> str:
    """Build a subquery of report cells and totals. `facts_query` must select the keys, `period` and `measure`."""
    key_list = ", ".join(keys)
    total_labels = ", ".join(["'Total'"] + ["''"] * (len(keys) - 1))
    sum_expr = f"coalesce(sum(measure), 0)::{value_type}"
    grid = f"""(SELECT *, unnest((SELECT list(DISTINCT period) FROM facts)) AS period
                FROM (SELECT DISTINCT {key_list} FROM facts)) LEFT JOIN facts USING ({key_list}, period)"""
    return f"""(
        WITH facts AS (SELECT * FROM ({facts_query}) WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)})
        SELECT 'cell' AS level, {key_list}, period, {sum_expr} AS {value_col}
        FROM {grid if dense else "facts"} GROUP BY {key_list}, period
        UNION ALL SELECT 'row', {key_list}, 'Total', {sum_expr} FROM facts GROUP BY {key_list}
        UNION ALL SELECT 'column', {total_labels}, period, {sum_expr} FROM facts GROUP BY period
        UNION ALL SELECT 'grand', {total_labels}, 'Total', {sum_expr} FROM facts)"""


def quarter_label_sql(date_col: str) -> str:
    return f"year({date_col}) || 'Q' || quarter({date_col})"


def month_series_sql(start: str, end: str, step: int = 1) -> str:
    """Build a SELECT expression that generates a row for the first day of each month overlapping the date range."""
    return f"unnest(generate_series(date_trunc('month', DATE '{start}'), DATE '{end}', INTERVAL {step} MONTH))::DATE"


HEADERS_CTE = (
    "headers AS (SELECT * FROM order_history WHERE is_order_header AND distributor)"
)

LINES_CTE = """
lines AS (
    SELECT line.* REPLACE (owner.billing_company AS billing_company, owner.channel AS channel)
    FROM order_history AS line
    JOIN (SELECT * FROM order_history
          WHERE distributor AND billing_company IS NOT NULL AND channel IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id) = 1) AS owner USING (order_id))"""

EXPORTED_CTE = f"""
identified AS (
    SELECT *,
           nullif(regexp_extract(file_name, 'US|EU|UK'), '') AS store,
           name || '-' || store AS order_id,
           currency IS NOT NULL AS is_order_header,
           CASE WHEN currency IS NOT NULL THEN {parse_date_sql("coalesce(fulfilled_at, created_at)")} END AS order_date,
           {parse_date_sql("created_at")} AS lineitem_date,
           regexp_extract(lineitem_name, '^[^-]*') AS lineitem_model,
           lineitem_quantity * lineitem_price - lineitem_discount AS lineitem_amount,
           lineitem_amount / nullif(lineitem_quantity, 0) AS lineitem_unit_price,
           CASE WHEN billing_country IN ('US', 'CA') THEN 'NAM'
                WHEN billing_country IS NOT NULL THEN 'INT' END AS region,
           CASE WHEN currency IS NOT NULL
                THEN coalesce(tags LIKE '%Distributor%' OR tags LIKE '%distributor%', false) END AS distributor
    FROM order_exports),
exported AS (
    SELECT *,
           CASE WHEN distributor THEN coalesce(
               (SELECT arg_min(channel, rule_no) FROM channel_rules WHERE regexp_matches(lower(tags), lower(channel))),
               'HQ') END AS channel,
           bool_or(cancelled_at IS NOT NULL) OVER version AS cancelled,
           bool_or(financial_status IS NOT DISTINCT FROM 'refunded') OVER version AS refunded,
           cancelled OR refunded AS void,
           coalesce(sum(lineitem_quantity) OVER version, 0)::BIGINT AS total_quantity,
           batch_no = max(batch_no) OVER (PARTITION BY order_id) AS is_newest
    FROM identified WINDOW version AS (PARTITION BY order_id, batch_no)),
standing AS (SELECT * FROM exported WHERE order_id IS NOT NULL AND is_newest AND NOT void)"""

FEED_CTE = "feed AS (SELECT DISTINCT rate_date AS order_date, currency, usd_rate FROM rate_feed)"

RATES_CTE = f"""{FEED_CTE},
rates AS (
    SELECT order_date, currency, max(currency_rate) AS currency_rate FROM stored_rates GROUP BY ALL
    UNION ALL
    SELECT * FROM feed WHERE currency <> 'USD' AND order_date > (SELECT max(order_date) FROM stored_rates))"""

TOTAL_USD_EXPR = "CASE WHEN currency = 'USD' THEN total ELSE total * currency_rate END"
