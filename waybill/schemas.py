"""Schemas for every dataset in the order pipeline."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)
TIME = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(10, 2)
LANDED_MONEY = DecimalType(12, 4)
MONEY_TOTAL = DecimalType(20, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Map column names to data types, for deriving one schema from another."""
    return {field.name: field.dataType for field in schema}


# The record grain is one row per order, item and payment.
RECORD_KEY = ("order_id", "order_item_id", "payment_sequential")
AMOUNT_COLUMNS = ("payment_value", "price", "freight_value")
ID_COLUMNS = ("order_id", "customer_id")
LIST_COLUMNS = ("product_id", "seller_ids")
MAX_ID_LENGTH = 32

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"

ORDER_HEADER_SCHEMA = build_schema(
    order_id=TEXT,
    customer_id=TEXT,
    order_status=TEXT,
    order_purchase_timestamp=TIME,
    order_approved_at=TIME,
    order_delivered_carrier_date=TIME,
    order_delivered_customer_date=TIME,
    order_estimated_delivery_date=TIME,
)
EXTRACT_SCHEMA = build_schema(
    **get_column_types(ORDER_HEADER_SCHEMA),
    payment_type=TEXT,
    payment_sequential=INT,
    payment_installments=INT,
    payment_value=MONEY,
    order_item_id=INT,
    product_id=TEXT_LIST,
    seller_ids=TEXT_LIST,
    shipping_limit_date=TIME,
    price=MONEY,
    freight_value=MONEY,
)
RECORD = build_schema(log_time=TIME, **get_column_types(EXTRACT_SCHEMA))

# In the landing table, amounts have four decimal places and seller_ids is a JSON string.
LANDED_RECORD_SCHEMA = build_schema(
    **(
        get_column_types(RECORD)
        | dict.fromkeys(AMOUNT_COLUMNS, LANDED_MONEY)
        | {"seller_ids": TEXT}
    )
)
LANDING_SCHEMA = build_schema(
    id=LONG,
    ack_id=TEXT,
    load_timestamp=TIME,
    **get_column_types(LANDED_RECORD_SCHEMA),
    publish_time=TIME,
    ordering_key=TEXT,
    delivery_attempt=INT,
)
ENVELOPE_SCHEMA = build_schema(
    ack_id=TEXT, message=build_schema(data=TEXT, publish_time=TIME, ordering_key=TEXT)
)
ARRIVAL_SCHEMA = build_schema(ack_id=TEXT, arrived_at=TIME)
LINE_SCHEMA = build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

REJECTED_LINE_SCHEMA = build_schema(
    file_name=TEXT, line_no=LONG, reason=TEXT, line_text=TEXT
)
REJECTED_RECORD_SCHEMA = build_schema(**get_column_types(RECORD), errors=TEXT)
REJECTED_MESSAGE_SCHEMA = build_schema(
    ack_id=TEXT, publish_time=TIME, reason=TEXT, data=TEXT
)

ITEM_SCHEMA = build_schema(
    order_id=TEXT,
    order_item_id=INT,
    product_id=TEXT,
    seller_id=TEXT,
    shipping_limit_date=TIME,
    price=MONEY,
    freight_value=MONEY,
)
PAYMENT_SCHEMA = build_schema(
    order_id=TEXT,
    payment_sequential=INT,
    payment_type=TEXT,
    payment_installments=INT,
    payment_value=MONEY,
)
REVIEW_SCHEMA = build_schema(
    review_id=LONG,
    order_id=TEXT,
    review_score=INT,
    review_comment=TEXT,
    review_time=TIME,
)
REVIEW_TEXT_SCHEMA = build_schema(review_id=LONG, review_text=TEXT)
SELLER_SCHEMA = build_schema(
    seller_id=TEXT, seller_zip_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
)
BUYER_SCHEMA = build_schema(
    customer_id=TEXT, customer_zip_prefix=TEXT, customer_city=TEXT, customer_state=TEXT
)
PRODUCT_SCHEMA = build_schema(
    product_id=TEXT, product_category_name=TEXT, product_weight_g=INT
)
GEO_POINT_SCHEMA = build_schema(
    zip_prefix=TEXT,
    lat=DOUBLE,
    lng=DOUBLE,
    geo_city=TEXT,
    geo_state=TEXT,
    macro_region=TEXT,
)
CATEGORY_DICTIONARY_SCHEMA = build_schema(
    product_category_name=TEXT, product_category_name_english=TEXT
)
