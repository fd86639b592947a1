"""Build the service table of warranty cases and the lists of cases that need manual review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    upper,
    when,
)

from ordermill.functions import return_fields as fields
from ordermill.functions.nulls import all_not_null
from ordermill.functions.text import RewriteRule, apply_rewrite_rules
from ordermill.operators.hot_keys import join_summary
from ordermill.operators.pivot import aggregate_cells, aggregate_with_totals

CASE_KEYS = ("distributor", "file", "row_no")
UNCLASSIFIED = "(unclassified)"


def select_dated_returns(returns: DataFrame) -> DataFrame:
    """Select returns whose file name contains a quarter, with `distributor`, `return_period` and `processed` columns."""
    renamed = returns.withColumnsRenamed({"folder": "distributor", "file_name": "file"})
    parsed = renamed.withColumns(
        {
            "return_period": fields.return_period(col("file")),
            "processed": fields.is_processed(col("file")),
        }
    )
    return parsed.filter(col("return_period").isNotNull())


def select_undated_returns(returns: DataFrame) -> DataFrame:
    """Select returns whose file name does not contain a quarter."""
    return returns.filter(fields.return_period(col("file_name")).isNull())


def build_warranty_cases(returns: DataFrame) -> DataFrame:
    """Select dated returns and upper-case their serial numbers for case-insensitive comparison."""
    return select_dated_returns(returns).withColumn(
        "serial_number", upper("serial_number")
    )


def build_sku_model_lookup(products: DataFrame) -> DataFrame:
    """Return one model per SKU, taking the first alphabetically if the manually maintained list has several."""
    return (
        products.filter(all_not_null("sku", "model"))
        .groupBy("sku")
        .agg(F.min("model").alias("model"))
    )


def with_model(cases: DataFrame, products: DataFrame) -> DataFrame:
    return join_summary(cases, build_sku_model_lookup(products), ["sku"], "left")


def with_defect_class(
    cases: DataFrame, defect_rules: Sequence[RewriteRule]
) -> DataFrame:
    return cases.withColumn(
        "defect_classified", apply_rewrite_rules(lower("defect"), defect_rules)
    )


def build_service_table(
    returns: DataFrame, products: DataFrame, defect_rules: Sequence[RewriteRule]
) -> DataFrame:
    """Return one row per case, with a defect class, tags and the SKU's model instead of the free-text product name."""
    cases = with_defect_class(
        with_model(build_warranty_cases(returns), products), defect_rules
    )
    return cases.select(
        *CASE_KEYS,
        "sku",
        "model",
        "serial_number",
        "return_period",
        "defect",
        "defect_classified",
        "processed",
        fields.defect_tags(col("defect")).alias("tags"),
    )


def build_case_checks() -> dict[str, Column]:
    """Return the row-level data quality checks as predicates that never evaluate to null.

    Only pending cases (goods not yet received) are flagged, since only their sheets can still be corrected.
    """
    is_pending = ~col("processed")
    defect_class = col("defect_classified")
    return {
        "new": is_pending,
        "sku_mismatch": is_pending & col("model").isNull(),
        "bad_serial": is_pending & fields.is_bad_serial(col("serial_number")),
        "unclassified": is_pending & defect_class.isNull(),
        "badly_classified": is_pending
        & fields.is_defect_class(defect_class).eqNullSafe(False),
    }


def find_new_cases(cases: DataFrame) -> DataFrame:
    return cases.filter(build_case_checks()["new"]).orderBy("return_period", *CASE_KEYS)


def find_sku_mismatches(cases: DataFrame) -> DataFrame:
    return cases.filter(build_case_checks()["sku_mismatch"])


def find_invalid_serials(cases: DataFrame) -> DataFrame:
    return cases.filter(build_case_checks()["bad_serial"])


def find_duplicate_serial_cases(cases: DataFrame) -> DataFrame:
    """Return all cases, processed or not, with a duplicate serial number. Missing serials are treated as equal.

    Placeholders such as 'N/A' are hot keys. To avoid skew, counts are partially aggregated before the shuffle and the
    sort includes the case keys.
    """
    duplicates = (
        cases.groupBy("serial_number")
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return join_summary(cases, duplicates, ["serial_number"]).orderBy(
        "serial_number", *CASE_KEYS
    )


def find_classification_failures(cases: DataFrame) -> DataFrame:
    """Return pending cases without a valid defect class, with the failure type in `problem`."""
    checks = build_case_checks()
    problem = when(checks["unclassified"], "not_classified").when(
        checks["badly_classified"], "bad_classification"
    )
    return (
        cases.filter(checks["new"])
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )


def check_lists(cases: DataFrame) -> dict[str, DataFrame]:
    """Return the six review lists produced with each load of the service table, keyed by name."""
    failures = find_classification_failures(cases)
    return {
        "new": find_new_cases(cases),
        "sku_mismatch": find_sku_mismatches(cases),
        "bad_serial": find_invalid_serials(cases),
        "duplicated_serial": find_duplicate_serial_cases(cases),
        "unclassified": failures.filter(col("problem") == "not_classified").drop(
            "problem"
        ),
        "badly_classified": failures.filter(
            col("problem") == "bad_classification"
        ).drop("problem"),
    }


def summarize_duplicate_serials(serial_counts: DataFrame) -> DataFrame:
    """Roll up `copies` per distributor and quarter to one row per serial number returned more than once."""
    serial_totals = serial_counts.groupBy("serial_number").agg(
        F.sum("copies").alias("copies"),
        count_distinct("distributor").alias("distributor_count"),
        F.min("return_period").alias("first_period"),
        F.max("return_period").alias("last_period"),
    )
    return serial_totals.filter(col("copies") > 1)


def build_defect_report(
    cases: DataFrame, defect_rules: Sequence[RewriteRule]
) -> DataFrame:
    """Count cases by defect class and quarter, with totals. Descriptions are pre-aggregated before classification."""
    description_counts = cases.groupBy(
        "defect", col("return_period").alias("period")
    ).count()
    raw_class = col("defect_classified")
    defect_class = coalesce(
        when(fields.is_defect_class(raw_class), raw_class), lit(UNCLASSIFIED)
    )
    classified_counts = with_defect_class(description_counts, defect_rules).withColumn(
        "defect_class", defect_class
    )
    return aggregate_with_totals(
        aggregate_cells(classified_counts, ["defect_class"], "count", "case_count"),
        ["defect_class"],
        "case_count",
    )
