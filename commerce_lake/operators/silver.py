"""Silver layer: one clean, current row per business key.

Each builder deduplicates first and filters second: when the newest version of
a key is invalid the key disappears, and no older version comes back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.functions.dedup import latest_first, latest_per_key, newest_first
from commerce_lake.functions.exprs import utc_date


SILVER_ITEM_COLUMNS = (
    "item_id", "order_id", "product_id", "quantity", "unit_price", "line_total", "created_at",
)


def latest_orders(orders: DataFrame) -> DataFrame:
    """Newest version of each order: greatest updated_at (null counts as newest),
    then the later _ingested_at."""
    return latest_per_key(
        orders, ["order_id"], [newest_first("updated_at"), latest_first("_ingested_at")]
    )


def finish_orders(latest: DataFrame) -> DataFrame:
    """Filter and shape deduplicated order rows into silver orders."""
    return latest.filter(F.col("total_amount") > 0).select(
        "order_id",
        "customer_id",
        "status",
        "currency",
        *[
            F.coalesce(F.col(c), F.lit(0).cast("decimal(12,2)")).alias(c)
            for c in ("subtotal", "discount_amount", "tax_amount", "shipping_amount")
        ],
        "total_amount",
        "created_at",
        "updated_at",
        utc_date("created_at").alias("order_date"),
        F.coalesce(F.col("status") == "delivered", F.lit(False)).alias("is_completed"),
        F.coalesce(F.col("status") == "cancelled", F.lit(False)).alias("is_cancelled"),
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Silver orders from raw order versions.

    Keeps the newest version of each order, then only if its total is positive.
    Null charges become 0.00; adds the UTC ``order_date`` and exact-match
    ``is_completed`` / ``is_cancelled`` flags (a null status gives false).
    """
    return finish_orders(latest_orders(orders))


def latest_items(items: DataFrame) -> DataFrame:
    """Newest copy of each order line: greatest created_at (null counts as newest),
    then the later _ingested_at."""
    return latest_per_key(
        items, ["item_id"], [newest_first("created_at"), latest_first("_ingested_at")]
    )


def finish_items(latest: DataFrame) -> DataFrame:
    """Filter and shape deduplicated lines into silver order lines."""
    return latest.filter((F.col("quantity") > 0) & (F.col("unit_price") > 0)).select(
        *SILVER_ITEM_COLUMNS
    )


def clean_order_items(items: DataFrame) -> DataFrame:
    """Silver order lines: newest copy of each line, positive quantity and price only."""
    return finish_items(latest_items(items))


def latest_products(products: DataFrame) -> DataFrame:
    """Newest load of each product: greatest created_at (null counts as newest),
    then the later updated_at."""
    return latest_per_key(
        products, ["product_id"], [newest_first("created_at"), latest_first("updated_at")]
    )


def finish_products(latest: DataFrame) -> DataFrame:
    """Filter and shape deduplicated loads into silver products."""
    return latest.filter(F.col("price") > 0).select(
        "product_id",
        "title",
        "category",
        "price",
        "description",
        "image_url",
        F.coalesce("rating", F.lit(0).cast("decimal(3,2)")).alias("rating"),
        F.coalesce("rating_count", F.lit(0)).alias("rating_count"),
        "created_at",
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Silver products: newest load by creation time, positive price, ratings zeroed."""
    return finish_products(latest_products(products))


def latest_counts(counts: DataFrame) -> DataFrame:
    """Latest count of each SKU: greatest last_count_date (nulls last), then the
    later file, then the larger quantity."""
    order = [latest_first("last_count_date")]
    if "file_date" in counts.columns:
        order.append(latest_first("file_date"))
    order.append(latest_first("quantity_on_hand"))
    return latest_per_key(counts, ["sku_id"], order)


def finish_inventory(latest: DataFrame) -> DataFrame:
    """Repair and flag the latest counts.

    Negative or missing quantities become 0 and ``had_negative_quantity`` records
    a negative raw value; a missing reorder point becomes 0.
    """
    q = F.col("quantity_on_hand")
    return latest.select(
        "sku_id",
        "product_name",
        "product_id",
        "warehouse_id",
        F.greatest(F.coalesce(q, F.lit(0)), F.lit(0)).alias("quantity_on_hand"),
        F.coalesce("reorder_point", F.lit(0)).alias("reorder_point"),
        "last_count_date",
        "supplier_code",
        F.coalesce(q < 0, F.lit(False)).alias("had_negative_quantity"),
    )


def clean_inventory(counts: DataFrame) -> DataFrame:
    """Silver inventory: the latest count of each SKU, repaired and flagged."""
    return finish_inventory(latest_counts(counts))


def line_totals(items: DataFrame) -> DataFrame:
    """Each line's total recomputed as quantity x unit_price, compared with the stored one."""
    computed = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).try_cast(
        "decimal(12,2)"
    )
    return items.select(
        "item_id",
        "_ingested_at",
        "quantity",
        "unit_price",
        "line_total",
        computed.alias("computed_total"),
        (computed == F.col("line_total")).alias("total_matches"),
    )
