"""Transform exported rows into rows of the orders table.

An order can be exported many times. Its rows in one batch form one *version* of it. A version is *void* if any of
its rows is cancelled or refunded, and the table keeps the latest version of each order unless that is void.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from ordermill import schemas
from ordermill.functions import order_fields as fields
from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.text import (
    RewriteRule,
    validate_pattern,
    apply_rewrite_rules,
    strip,
)
from ordermill.operators.documents import Nesting
from ordermill.operators.hot_keys import (
    repartition_by_key,
    is_hot_key,
    join_summary,
    route_hot_keys,
)
from ordermill.validation import require

VERSION_KEYS = ("order_id", "batch_no")
ROW_KEYS = ("file_name", "row_no")


@dataclass(frozen=True)
class OrderRules:
    """The merchant's settings for interpreting exports.

    stores: regex whose leftmost match in the file name is the store.
    companies: rewrite rules that standardise company names.
    channels: sales channels in order of precedence; each name is also the regex matched against an order's tags.
    fill_distributors_only: fill a missing company from the buyer's name for distributors only, not for all buyers.
    """

    stores: str = fields.DEFAULT_STORE_PATTERN
    companies: Sequence[RewriteRule] = ()
    channels: Sequence[str] = ()
    fill_distributors_only: bool = False

    def __post_init__(self) -> None:
        require(bool(self.stores), "the store pattern is empty")
        require(not isinstance(self.channels, str), "channels must be a list of names")
        require(
            all(isinstance(rule, RewriteRule) for rule in self.companies),
            "companies must be Rewrite entries",
        )
        for pattern in (self.stores, *self.channels):
            validate_pattern(pattern)


def with_order_id(
    exports: DataFrame, store_pattern: str = fields.DEFAULT_STORE_PATTERN
) -> DataFrame:
    """Add `store` and `order_id`. Order numbers are unique only within a store, so the id combines both."""
    with_store = exports.withColumn("store", fields.store_from_file_name(store_pattern))
    return with_store.withColumn("order_id", concat("name", lit("-"), "store"))


def get_valid_rows(
    exports: DataFrame, store_pattern: str = fields.DEFAULT_STORE_PATTERN
) -> DataFrame:
    """Return the exported rows for which an `order_id` can be derived."""
    return with_order_id(exports, store_pattern).filter(col("order_id").isNotNull())


def get_rejected_rows(
    exports: DataFrame, store_pattern: str = fields.DEFAULT_STORE_PATTERN
) -> DataFrame:
    """Return the exported rows for which no `order_id` can be derived, each with a rejection `reason`."""
    reason = when(col("store").isNull(), "no_store").otherwise("no_name")
    rejected = with_order_id(exports, store_pattern).filter(col("order_id").isNull())
    return rejected.withColumn("reason", reason).drop("order_id")


def summarise_order_versions(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per order and batch: cancelled, refunded and void flags, row count and total quantity."""
    return (
        rows.groupBy(*VERSION_KEYS)
        .agg(
            bool_or(fields.is_cancelled()).alias("cancelled"),
            bool_or(fields.is_refunded()).alias("refunded"),
            count("*").alias("row_count"),
            sum_or_zero("lineitem_quantity").alias("total_quantity"),
        )
        .withColumn("void", col("cancelled") | col("refunded"))
    )


def get_latest_versions(
    rows: DataFrame, version_columns: Sequence[str] = ("batch_no",)
) -> DataFrame:
    """Return each order's latest version, whether it is `void`, and the `row_count` across all its versions."""
    # Cancelled or refunded rows sort last within a version, so one max yields both the version and its void flag.
    latest = F.max(
        struct(*version_columns, fields.is_cancelled_or_refunded().alias("void"))
    ).alias("newest")
    orders = rows.groupBy("order_id").agg(latest, count("*").alias("row_count"))
    return orders.select("order_id", "newest.*", "row_count")


def get_active_rows(
    rows: DataFrame, versions: DataFrame, version_columns: Sequence[str] = ("batch_no",)
) -> DataFrame:
    """Return the rows that belong to a non-void version in `versions`."""
    return join_summary(
        rows, versions.filter(~col("void")), ["order_id", *version_columns], "left_semi"
    )


def with_derived_line_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(fields.derived_line_columns())


def with_header_labels(rows: DataFrame, channels: Sequence[str]) -> DataFrame:
    return rows.withColumns(
        {
            "is_order_header": fields.is_header(),
            "region": fields.region(),
            "distributor": fields.is_distributor(),
            "channel": fields.channel(channels),
        }
    )


def with_company(
    rows: DataFrame,
    company_rules: Sequence[RewriteRule],
    fill_distributors_only: bool = False,
) -> DataFrame:
    """Fill and standardise `billing_company`, and derive `source` from it."""
    company = strip(
        apply_rewrite_rules(
            fields.company_or_buyer(fill_distributors_only), company_rules
        )
    )
    return rows.withColumn("billing_company", company).withColumn(
        "source", fields.sales_source(col("billing_company"))
    )


def with_usd_total(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `order_date`, `currency_rate` and `total_usd`. `rates` must have at most one row per date and currency."""
    with_date = rows.withColumn("order_date", fields.order_date())
    return join_summary(
        with_date, rates, ["order_date", "currency"], "left"
    ).withColumn("total_usd", fields.total_usd())


def with_line_aggregates(
    rows: DataFrame,
    lines: DataFrame,
    hot_orders: DataFrame,
    versions: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join each row to aggregates over all `lines` of its version. If `versions` is given, keep only their rows.

    Adds `line_count`, `total_quantity`, `is_replacement`, the other columns of `versions` and, on header rows,
    `lineitems_json`. In the result, each version's rows are sorted by file and row number, and orders that are not
    hot keys are hash-partitioned by id into `num_partitions` partitions.
    """
    extra_aggregates = {
        "total_quantity": (sum_or_zero, col("lineitem_quantity")),
        "is_replacement": (bool_or, fields.has_replacement_tag().eqNullSafe(True)),
    }
    nesting = Nesting(VERSION_KEYS, ROW_KEYS, extras=extra_aggregates)
    lineitems_json = when(
        fields.is_header(), concat(lit('{"lineitems":'), "lineitems", lit("}"))
    )

    # The JSON is many times larger than Spark estimates from compressed input; merge hints prevent a broadcast join.
    def process_regular_keys(rows: DataFrame, lines: DataFrame) -> DataFrame:
        nested = nesting.at_once(repartition_by_key(lines, "order_id", num_partitions))
        if versions is not None:
            nested = _join_copartitioned(
                nested.hint("merge"),
                repartition_by_key(versions, "order_id", num_partitions),
            )
        joined = _join_copartitioned(
            repartition_by_key(rows, "order_id", num_partitions), nested.hint("merge")
        )
        with_json = joined.withColumn("lineitems_json", lineitems_json).drop(
            "lineitems"
        )
        return with_json.sortWithinPartitions(*VERSION_KEYS, *ROW_KEYS)

    def process_hot_keys(rows: DataFrame, lines: DataFrame) -> DataFrame:
        nested = nesting.in_blocks(lines)
        if versions is not None:
            nested = nested.join(versions, list(VERSION_KEYS))
        headers = join_summary(
            rows.filter(fields.is_header()), nested.hint("merge"), VERSION_KEYS
        )
        non_headers = join_summary(
            rows.filter(~fields.is_header()), nested.drop("lineitems"), VERSION_KEYS
        )
        with_json = headers.withColumn("lineitems_json", lineitems_json).drop(
            "lineitems"
        )
        # A range-partitioned sort keeps an order's rows in sequence while spreading them over many tasks.
        return with_json.unionByName(non_headers, allowMissingColumns=True).orderBy(
            *VERSION_KEYS, *ROW_KEYS
        )

    return route_hot_keys(
        [rows, with_derived_line_columns(lines)],
        "order_id",
        hot_orders,
        process_regular_keys,
        process_hot_keys,
    )


def build_order_table_rows(
    rows: DataFrame,
    versions: DataFrame,
    rates: DataFrame,
    rules: OrderRules,
    first_row_id: int,
    passthrough_columns: Sequence[str] = (),
    num_partitions: int | None = None,
    hot_orders: DataFrame | None = None,
) -> DataFrame:
    """Convert the rows of the given non-void versions to the orders table schema, with ids from `first_row_id`.

    Each row also gets the `passthrough_columns` of its version. `num_partitions` and `hot_orders` are passed to
    `with_line_aggregates`; by default, hot orders are detected from the row counts in `versions`.
    """
    if hot_orders is None:
        hot_orders = (
            versions.groupBy("order_id")
            .agg(F.sum("row_count").alias("row_count"))
            .filter(is_hot_key())
        )
    active_versions = versions.filter(~col("void")).select(
        *VERSION_KEYS, *passthrough_columns
    )
    sorted_rows = with_line_aggregates(
        with_usd_total(rows, rates), rows, hot_orders, active_versions, num_partitions
    )
    labelled = with_header_labels(
        with_derived_line_columns(sorted_rows), rules.channels
    )
    enriched = with_company(labelled, rules.companies, rules.fill_distributors_only)
    # Rows are totally ordered within each partition, so the ids are deterministic across task retries.
    final_columns = {
        "row_id": monotonically_increasing_id() + first_row_id,
        "total_quantity": when(fields.is_header(), col("total_quantity")),
        "lineitem_unit_price": when(~col("is_replacement"), col("lineitem_unit_price")),
    }
    return enriched.withColumns(final_columns).select(
        *schemas.ORDERS.names, *passthrough_columns
    )


def _join_copartitioned(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Join two DataFrames co-partitioned by `order_id` on the version keys, without a shuffle."""
    right = versions.withColumnsRenamed(
        {name: f"other_{name}" for name in VERSION_KEYS}
    )
    # An equality on batch_no would become a second join key and make Spark reshuffle both sides.
    same_batch = col("batch_no").between(col("other_batch_no"), col("other_batch_no"))
    joined = rows.join(right, (col("order_id") == col("other_order_id")) & same_batch)
    return joined.select(
        *VERSION_KEYS,
        *rows.drop(*VERSION_KEYS).columns,
        *versions.drop(*VERSION_KEYS).columns,
    )
