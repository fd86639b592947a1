"""Queries that load and validate warranty returns and reconcile them with sales."""

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.concurrency import ensure_min_partitions
from ordermill.operators import return_rates as rates
from ordermill.operators import service
from ordermill.plans import service_load as loads
from ordermill.plans.reports import build_return_rate_report
from ordermill.queries.dataset import Dataset
from ordermill.sources import returns_tree
from ordermill.sources.csv_tables import publish_csv
from ordermill.sources.scratch import create_work_folder

_CASE_COLUMNS = (*service.CASE_KEYS, "return_period")


def service_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service table from the rows of distributors' returns sheets."""
    data = Dataset(spark, data_dir)
    products = data.table("product_models")
    defect_rules = data.dictionary("defect_rules")
    return loads.load_returns(
        ensure_min_partitions(data.table("return_rows")),
        products,
        defect_rules,
        create_work_folder(spark, "service"),
    )


def service_load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service table directly from the directory tree of returns workbooks."""
    data = Dataset(spark, data_dir)
    products = data.table("product_models")
    defect_rules = data.dictionary("defect_rules")
    return loads.load_workbooks(
        data.path("return_workbooks"),
        products,
        defect_rules,
        create_work_folder(spark, "service"),
    )


def return_workbooks_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the returns workbooks, parsing the distributor, quarter and processed flag from each file path."""
    rows, skipped_files = loads.read_workbooks(
        spark, Dataset(spark, data_dir).path("return_workbooks")
    )
    publish_csv(
        {"skipped_files": skipped_files}, create_work_folder(spark, "workbooks")
    )
    return service.select_dated_returns(rows).select(
        *_CASE_COLUMNS, "processed", *schemas.SHEET_COLUMNS
    )


def return_files_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of every file in the returns directory tree and whether a strict load can proceed."""
    files = returns_tree.load_returns_tree(
        spark, Dataset(spark, data_dir).path("return_workbooks")
    )
    return returns_tree.inspect_workbooks(files)


def service_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List new (unprocessed) cases, whose goods have not been received yet, by quarter."""
    data = Dataset(spark, data_dir)
    cases = service.with_model(_load_cases(data), data.table("product_models"))
    return service.find_new_cases(cases).select(
        *_CASE_COLUMNS, "sku", "model", "serial_number", "defect"
    )


def service_sku_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new cases whose SKU has no matching model in the product table."""
    data = Dataset(spark, data_dir)
    return service.find_sku_mismatches(
        service.with_model(_load_cases(data), data.table("product_models"))
    ).select(*_CASE_COLUMNS, "sku")


def service_bad_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new cases whose serial number is missing or malformed."""
    return service.find_invalid_serials(_load_cases(Dataset(spark, data_dir))).select(
        *_CASE_COLUMNS, "serial_number"
    )


def service_duplicate_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all cases with a duplicate serial number across distributors and quarters, sorted by serial number."""
    duplicates = service.find_duplicate_serial_cases(
        _load_cases(Dataset(spark, data_dir))
    )
    return duplicates.select(*_CASE_COLUMNS, "processed", "serial_number", "copies")


def service_classification_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new cases with a missing or invalid defect class after applying the defect rules."""
    data = Dataset(spark, data_dir)
    cases = service.with_defect_class(
        _load_cases(data), data.dictionary("defect_rules")
    )
    return service.find_classification_failures(cases).select(
        *_CASE_COLUMNS, "defect", "defect_classified", "problem"
    )


def defect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warranty cases by defect class and quarter, with totals."""
    data = Dataset(spark, data_dir)
    return service.build_defect_report(
        _load_cases(data), data.dictionary("defect_rules")
    )


def sold_vs_returned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile units sold and returned per distributor and SKU, including returns with no matching sale."""
    data = Dataset(spark, data_dir)
    return rates.reconcile_sales_and_returns(
        rates.sum_units_sold(data.table("order_history")),
        rates.count_units_returned(_load_cases(data)),
    )


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price-weighted return rate per distributor and the average across distributors."""
    data = Dataset(spark, data_dir)
    report = build_return_rate_report(
        data.table("order_history"), _load_cases(data), data.table("product_models")
    )
    publish_csv({"return_rates": report}, create_work_folder(spark, "report"))
    return report


def model_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate per product model across all distributors."""
    data = Dataset(spark, data_dir)
    return rates.compute_model_return_rates(
        data.table("order_history"), _load_cases(data), data.table("product_models")
    )


def _load_cases(data: Dataset) -> DataFrame:
    return service.build_warranty_cases(data.table("return_rows"))
