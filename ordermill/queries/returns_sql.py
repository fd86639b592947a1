"""DuckDB SQL equivalents of the queries in `returns`."""

from ordermill.queries.shared_sql import LINES_CTE, report, apply_rewrite_rules_sql

_CASE_COLUMNS = "distributor, file, row_no, return_period"

# DuckDB uses one-to-one case mapping, whereas full Unicode mapping uppercases a sharp s to "SS", so replace it first.
CASES_CTE = """
cases AS (
    SELECT folder AS distributor, file_name AS file, row_no, sku, defect,
           (SELECT min(model) FROM product_models AS listed WHERE listed.sku = return_rows.sku) AS model,
           upper(replace(serial_number, 'ß', 'ss')) AS serial_number,
           regexp_extract(file_name, '20[0-9]{2}Q[1-4]') AS return_period,
           NOT starts_with(file_name, '_') AS processed
    FROM return_rows WHERE return_period <> '')"""

_CLASSIFIED_CTE = f"""{CASES_CTE},
classified AS (
    SELECT cases.*, result AS defect_classified
    FROM cases LEFT JOIN {apply_rewrite_rules_sql("SELECT lower(defect) FROM cases", "defect_rules")} ON original = lower(defect))"""

COMPANY_SKU_CTE = f"""{CASES_CTE}, {LINES_CTE},
pairs AS (
    SELECT * FROM (
        SELECT billing_company AS company, lineitem_sku AS sku, coalesce(sum(lineitem_quantity), 0)::BIGINT AS sold
        FROM lines WHERE year(lineitem_date) BETWEEN 2016 AND 2050 AND lineitem_sku IS NOT NULL GROUP BY 1, 2)
    FULL JOIN (
        SELECT distributor AS company, sku, count(*) AS returned
        FROM cases WHERE processed AND sku IS NOT NULL GROUP BY 1, 2) USING (company, sku))"""

VOLUMES_CTE = f"""{COMPANY_SKU_CTE},
weights AS (
    SELECT sku, max(price) / (SELECT max(price) FROM product_models) AS weight FROM product_models GROUP BY sku),
volumes AS (
    SELECT company AS billing_company, coalesce(sum(returned), 0)::BIGINT AS returned_units,
           coalesce(sum(returned * weight), 0) AS weighted_returned, sum(sold * weight) AS weighted_sold,
           100 * weighted_returned / nullif(weighted_sold, 0) AS return_rate
    FROM pairs JOIN weights USING (sku) WHERE sold IS NOT NULL AND weight IS NOT NULL GROUP BY company)"""

SERVICE_TABLE = rf"""
WITH {_CLASSIFIED_CTE}
SELECT distributor, file, row_no, sku, model, serial_number, return_period, defect, defect_classified, processed,
       nullif(regexp_extract(defect, '\[(.+)\]', 1), '') AS tags
FROM classified"""

NEW_CASES = f"WITH {CASES_CTE} SELECT {_CASE_COLUMNS}, sku, model, serial_number, defect FROM cases WHERE NOT processed"

SKU_MISMATCHES = f"WITH {CASES_CTE} SELECT {_CASE_COLUMNS}, sku FROM cases WHERE NOT processed AND model IS NULL"

INVALID_SERIALS = rf"""
WITH {CASES_CTE}
SELECT {_CASE_COLUMNS}, serial_number FROM cases
WHERE NOT processed AND (serial_number IS NULL OR NOT (
    regexp_matches(serial_number, '^[0-9]{{4}}X*[\s\pZ][\pL\pN_][0-9]{{5}}')
    OR regexp_matches(serial_number, '^[0-9]{{2}}S[0O][0-9]{{5}}')))"""

DUPLICATE_SERIAL_CASES = f"""
WITH {CASES_CTE}
SELECT {_CASE_COLUMNS}, processed, serial_number, count(*) OVER (PARTITION BY serial_number) AS copies
FROM cases QUALIFY copies > 1"""

CLASSIFICATION_FAILURES = f"""
WITH {_CLASSIFIED_CTE}
SELECT {_CASE_COLUMNS}, defect, defect_classified,
       CASE WHEN defect_classified IS NULL THEN 'not_classified'
            WHEN length(defect_classified) > 10 THEN 'bad_classification' END AS problem
FROM classified WHERE NOT processed AND problem IS NOT NULL"""

_CASES_BY_CLASS = """
SELECT CASE WHEN length(defect_classified) <= 10 THEN defect_classified ELSE '(unclassified)' END AS defect_class,
       return_period AS period, 1 AS measure
FROM classified"""

DEFECT_REPORT = f"""
WITH {_CLASSIFIED_CTE}
SELECT * FROM {report(_CASES_BY_CLASS, ["defect_class"], "case_count", "BIGINT", dense=False)}"""

SOLD_AND_RETURNED = f"""
WITH {COMPANY_SKU_CTE}
SELECT *, CASE WHEN sold IS NULL THEN 'returned_only' WHEN returned IS NULL THEN 'sold_only' ELSE 'both' END AS status
FROM pairs"""

RETURN_RATES = f"""
WITH {VOLUMES_CTE},
kept AS (SELECT * FROM volumes WHERE weighted_returned <> 0 AND weighted_sold <> 0)
SELECT false AS is_average, billing_company, return_rate FROM kept
UNION ALL SELECT true, '--- Average ---', avg(return_rate) FROM kept"""

MODEL_RETURN_RATES = f"""
WITH {COMPANY_SKU_CTE}
SELECT model, sum(sold)::BIGINT AS sold, coalesce(sum(returned), 0)::BIGINT AS returned,
       100 * coalesce(sum(returned), 0) / nullif(sum(sold), 0) AS return_rate
FROM pairs JOIN (SELECT sku, min(model) AS model FROM product_models GROUP BY sku) USING (sku)
WHERE sold IS NOT NULL AND model IS NOT NULL GROUP BY model"""
