"""Marketplace tables, stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from waybill import schemas
from waybill.operators.csv_lines import parse_lines
from waybill.session import configure

ORDER_FILES = "orders/"
PREVIOUS_DICTIONARY = "static/categories_v1.csv"
CURRENT_DICTIONARY = "static/categories_v2.csv"


def _table(name: str, schema: StructType) -> property:
    def read(self: "Marketplace") -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")

    return property(read, doc=f"The {name} table.")


class Marketplace:
    """Reads each table with its declared schema, treating timezone-naive timestamps as UTC."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = str(data_dir).rstrip("/")

    headers = _table("order_headers", schemas.ORDER_HEADER_SCHEMA)
    items = _table("order_items", schemas.ITEM_SCHEMA)
    payments = _table("order_payments", schemas.PAYMENT_SCHEMA)
    csv_lines = _table("csv_lines", schemas.LINE_SCHEMA)
    log = _table("order_log", schemas.RECORD)
    messages = _table("order_messages", schemas.ENVELOPE_SCHEMA)
    arrivals = _table("message_arrivals", schemas.ARRIVAL_SCHEMA)
    landing = _table("order_landing", schemas.LANDING_SCHEMA)
    reviews = _table("order_reviews", schemas.REVIEW_SCHEMA)
    review_texts = _table("review_texts", schemas.REVIEW_TEXT_SCHEMA)
    sellers = _table("sellers", schemas.SELLER_SCHEMA)
    buyers = _table("buyers", schemas.BUYER_SCHEMA)
    products = _table("products", schemas.PRODUCT_SCHEMA)
    geo_points = _table("geo_points", schemas.GEO_POINT_SCHEMA)

    @property
    def order_lines(self) -> DataFrame:
        """The raw CSV lines of the order extracts."""
        return self.csv_lines.filter(col("file_name").startswith(ORDER_FILES))

    def category_dictionary(self, file_name: str = CURRENT_DICTIONARY) -> DataFrame:
        """Read one version of the category translation table."""
        lines = self.csv_lines.filter(col("file_name") == file_name)
        schema = schemas.CATEGORY_DICTIONARY_SCHEMA
        return parse_lines(lines, schema).select(*schema.names)
