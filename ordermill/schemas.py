"""Schema definitions and column lists.

Order headers and line items are stored in the same table: an order's first row holds both its header and its first line.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
LONG = LongType()
INTEGER = IntegerType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Billing and shipping address fields in the store exports.
_ADDRESS_PARTS = (
    "name",
    "company",
    "address1",
    "address2",
    "street",
    "city",
    "province",
    "province_name",
    "country",
    "zip",
    "phone",
)
_BILLING_FIELDS = {f"billing_{part}": TEXT for part in _ADDRESS_PARTS}
_SHIPPING_FIELDS = {f"shipping_{part}": TEXT for part in _ADDRESS_PARTS}

# Timestamps are kept as strings because they are in the store's local time and only the date part is used.
_ORDER_STATUS_FIELDS = {
    "created_at": TEXT,
    "financial_status": TEXT,
    "paid_at": TEXT,
    "payment_method": TEXT,
    "fulfillment_status": TEXT,
    "fulfilled_at": TEXT,
}

# Schema of a record in a store's CSV export.
EXPORT_FIELDS = build_schema(
    name=TEXT,
    **_ORDER_STATUS_FIELDS,
    cancelled_at=TEXT,
    currency=TEXT,
    subtotal=DOUBLE,
    shipping=DOUBLE,
    total=DOUBLE,
    discount_amount=DOUBLE,
    shipping_method=TEXT,
    lineitem_quantity=LONG,
    lineitem_name=TEXT,
    lineitem_price=DOUBLE,
    lineitem_sku=TEXT,
    lineitem_discount=DOUBLE,
    lineitem_fulfillment_status=TEXT,
    **_BILLING_FIELDS,
    **_SHIPPING_FIELDS,
    tags=TEXT,
)

# Export records with ingestion metadata. `file_name` and `row_no` form the unique key; a higher `batch_no` is newer.
EXPORT_ROWS = StructType(
    build_schema(
        file_name=TEXT, row_no=LONG, batch_no=INTEGER, landed_at=TIMESTAMP
    ).fields
    + EXPORT_FIELDS.fields
)

EXPORT_FILES = build_schema(file_name=TEXT, landed_at=TIMESTAMP, content=TEXT)

# Stored orders. `row_id` is unique and increases monotonically within an order's lines and across imports.
ORDER_HISTORY = build_schema(
    row_id=LONG,
    order_id=TEXT,
    order_date=DATE,
    **_ORDER_STATUS_FIELDS,
    distributor=BOOLEAN,
    **_BILLING_FIELDS,
    currency=TEXT,
    currency_rate=DOUBLE,
    discount_amount=DOUBLE,
    shipping=DOUBLE,
    subtotal=DOUBLE,
    total=DOUBLE,
    total_usd=DOUBLE,
    total_quantity=LONG,
    is_order_header=BOOLEAN,
    lineitem_date=DATE,
    lineitem_sku=TEXT,
    lineitem_name=TEXT,
    lineitem_model=TEXT,
    lineitem_quantity=LONG,
    lineitem_price=DOUBLE,
    lineitem_discount=DOUBLE,
    lineitem_amount=DOUBLE,
    lineitem_unit_price=DOUBLE,
    lineitem_fulfillment_status=TEXT,
    **_SHIPPING_FIELDS,
    shipping_method=TEXT,
    store=TEXT,
    channel=TEXT,
    region=TEXT,
    source=TEXT,
    tags=TEXT,
)

# The orders table written by imports. Adds the order's line items as JSON on header rows and a batch number on all rows.
ORDERS = StructType(
    ORDER_HISTORY.fields + build_schema(lineitems_json=TEXT, batch_no=INTEGER).fields
)

# Default order header columns for lookups, extracts and documents.
HEADER_COLUMNS = (
    "order_id",
    "billing_company",
    "billing_name",
    "billing_country",
    "financial_status",
    "fulfillment_status",
    "order_date",
    "created_at",
    "paid_at",
    "fulfilled_at",
    "currency",
    "subtotal",
    "shipping",
    "total",
    "total_usd",
    "discount_amount",
    "total_quantity",
    "source",
    "region",
    "channel",
    "distributor",
    "tags",
)

# Default line item columns for lookups, extracts and documents.
LINE_COLUMNS = (
    "order_id",
    "lineitem_date",
    "lineitem_sku",
    "lineitem_name",
    "lineitem_model",
    "lineitem_quantity",
    "lineitem_unit_price",
    "lineitem_amount",
)

# Exchange rates are in US dollars per unit of the currency.
RATES = build_schema(order_date=DATE, currency_rate=DOUBLE, currency=TEXT)
RATE_FEED = build_schema(rate_date=DATE, currency=TEXT, usd_rate=DOUBLE)

PRODUCTS = build_schema(sku=TEXT, model=TEXT, price=DOUBLE)
REWRITE_RULES = build_schema(rule_no=LONG, regex=TEXT, replacement=TEXT)
CHANNEL_RULES = build_schema(rule_no=LONG, channel=TEXT)

# Columns A to D of a distributor's returns sheet.
SHEET_COLUMNS = ("sku", "name", "serial_number", "defect")
RETURN_ROWS = build_schema(
    folder=TEXT, file_name=TEXT, row_no=LONG, **dict.fromkeys(SHEET_COLUMNS, TEXT)
)
BINARY_FILES = build_schema(file_path=TEXT, content=BINARY)

# The service table: one row per warranty case.
SERVICE = build_schema(
    sku=TEXT,
    model=TEXT,
    serial_number=TEXT,
    return_period=TEXT,
    defect=TEXT,
    defect_classified=TEXT,
    distributor=TEXT,
    processed=BOOLEAN,
    tags=TEXT,
    file=TEXT,
)
