"""Load distributor returns into the service table.

Each load fully replaces the contents of its output directory:

    cases/       the service table as Parquet, with each case's source sheet row
    service/     the ten columns of the service table as CSV
    checks/...   six CSV lists of cases flagged for review
    quarantine/  rejected input, with the rejection reason
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from ordermill import schemas
from ordermill.functions.text import RewriteRule
from ordermill.operators import service
from ordermill.sources import returns_tree
from ordermill.sources.csv_tables import write_csv_tables
from ordermill.sources.scratch import materialise
from ordermill.sources.versions import VersionedFolder
from ordermill.validation import require, require_columns


def load_returns(
    returns: DataFrame,
    products: DataFrame,
    defect_rules: Sequence[RewriteRule],
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Build and write the service table from sheet rows, and return the stored table.

    Sheets with no quarter in their file name are quarantined; in strict mode they fail the load before any write.
    """
    require_columns(returns, schemas.RETURN_ROWS.names, "the returns")
    undated = service.select_undated_returns(returns)
    if strict:
        _require_no_undated_files(
            undated.select(concat_ws("/", "folder", "file_name")).distinct()
        )
    return _publish_service_table(
        returns,
        products,
        defect_rules,
        output_dir,
        undated.withColumn("reason", lit("no_period")),
    )


def read_workbooks(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the sheet rows and the skipped files under a returns directory. Each workbook is parsed only once."""
    parsed = materialise(
        returns_tree.parse_workbooks(returns_tree.load_returns_tree(spark, input_dir))
    )
    return returns_tree.workbook_rows(parsed), returns_tree.skipped_workbooks(parsed)


def load_workbooks(
    input_dir: str,
    products: DataFrame,
    defect_rules: Sequence[RewriteRule],
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Like `load_returns`, but read from a directory tree of workbooks. A corrupt file does not fail the load."""
    returns, skipped = read_workbooks(products.sparkSession, input_dir)
    if strict:
        _require_no_undated_files(
            skipped.filter(col("reason") == "no_period").select("file_path")
        )
    return _publish_service_table(returns, products, defect_rules, output_dir, skipped)


def read_service_table(spark: SparkSession, service_dir: str) -> DataFrame:
    """Read the cases written by the last successful load."""
    return spark.read.parquet(
        f"{VersionedFolder(spark, service_dir).require_current().path}/cases"
    )


def _require_no_undated_files(file_names: DataFrame) -> None:
    examples = [row[0] for row in file_names.take(5)]
    require(
        not examples,
        f"some returns files have no quarter in their name: {', '.join(examples)}",
    )


def _publish_service_table(
    returns: DataFrame,
    products: DataFrame,
    defect_rules: Sequence[RewriteRule],
    output_dir: str,
    rejected: DataFrame,
) -> DataFrame:
    require_columns(products, ["sku", "model"], "the product list")
    spark = returns.sparkSession
    service_table = service.build_service_table(returns, products, defect_rules)
    with VersionedFolder(spark, output_dir).next_version() as staging:
        service_table.write.parquet(f"{staging.path}/cases")
        cases = spark.read.schema(service_table.schema).parquet(f"{staging.path}/cases")
        checks = {
            f"checks/{name}": flagged
            for name, flagged in service.check_lists(cases).items()
        }
        csv_outputs = {
            "service": cases.select(*schemas.SERVICE.names),
            "quarantine": rejected,
            **checks,
        }
        write_csv_tables(csv_outputs, staging.path)
    return cases
