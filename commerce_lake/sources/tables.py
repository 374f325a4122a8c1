"""Raw shop tables: schemas and readers.

Every raw table is read with an explicit schema, so a drifting file fails at
the scan instead of silently changing a mart's types, and Catalyst can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "shop_customers": (
        "customer_id string, email string, first_name string, last_name string, "
        "city string, country string, segment string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "shop_products": (
        "product_id string, title string, category string, price decimal(10,2), "
        "description string, image_url string, rating decimal(3,2), rating_count int, "
        "created_at timestamp, updated_at timestamp"
    ),
    "catalog_feed": (
        "fetch_id string, fetched_at timestamp, endpoint string, http_status int, body string"
    ),
    "shop_orders": (
        "order_id string, customer_id string, status string, currency string, "
        "subtotal decimal(12,2), discount_amount decimal(12,2), tax_amount decimal(12,2), "
        "shipping_amount decimal(12,2), total_amount decimal(12,2), "
        "created_at timestamp, updated_at timestamp, _ingested_at timestamp"
    ),
    "shop_order_items": (
        "item_id string, order_id string, product_id string, quantity int, "
        "unit_price decimal(10,2), line_total decimal(12,2), "
        "created_at timestamp, _ingested_at timestamp"
    ),
    "stock_counts": (
        "file_date date, sku_id string, product_name string, product_id string, "
        "warehouse_id string, quantity_on_hand int, reorder_point int, "
        "last_count_date date, supplier_code string"
    ),
    "click_records": (
        "record_offset bigint, record_partition int, record_key string, "
        "record_value string, received_at timestamp"
    ),
    "change_records": (
        "record_offset bigint, topic string, record_key string, record_value string, "
        "received_at timestamp"
    ),
    "run_events": (
        "run_id string, source_name string, dag_id string, run_date date, "
        "started_at timestamp, finished_at timestamp, status string, "
        "rows_extracted int, rows_written int, error_message string, "
        "watermark_from timestamp, watermark_to timestamp, logged_at timestamp"
    ),
    "mark_updates": (
        "source_name string, last_run_at timestamp, last_watermark timestamp, "
        "updated_at timestamp"
    ),
    "check_results": (
        "result_id string, run_id string, check_name string, table_name string, "
        "column_name string, result string, failing_rows int, total_rows int, "
        "details string, checked_at timestamp"
    ),
}

RAW_TABLES = tuple(SCHEMAS)

# The column that identifies a row of each raw table.
KEY_COLUMNS: dict[str, str] = {
    "shop_customers": "customer_id",
    "shop_products": "product_id",
    "catalog_feed": "fetch_id",
    "shop_orders": "order_id",
    "shop_order_items": "item_id",
    "stock_counts": "sku_id",
    "click_records": "record_offset",
    "change_records": "record_offset",
    "run_events": "run_id",
    "check_results": "result_id",
}

# The eight columns of one inventory count file, in file order.
INVENTORY_FILE_SCHEMA = (
    "sku_id string, product_name string, product_id string, warehouse_id string, "
    "quantity_on_hand int, reorder_point int, last_count_date date, supplier_code string"
)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan raw table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class Tables:
    """Lazy access to the raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
