"""Ingest queries: decode raw topic records, feed pages and increments."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.defaults import AS_OF_TS, LAST_COUNT_FILE
from commerce_lake.functions.exprs import ts_lit
from commerce_lake.operators import increments as inc
from commerce_lake.operators import quality
from commerce_lake.operators.silver import latest_orders
from commerce_lake.plans.lake import Lake
from commerce_lake.sources import clickstream, feed, sinks

# Load split used by the incremental-merge examples: rows ingested before it
# form the existing table, the rest the increment.
DEFAULT_CUTOFF = datetime(2026, 6, 1, tzinfo=timezone.utc)


def clickstream_batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of every clickstream record that decodes cleanly."""
    return Lake(spark, root).events


def clickstream_rejects(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.rejected_records(Lake(spark, root).raw.click_records)


def unique_events(spark: SparkSession, root: str) -> DataFrame:
    records = Lake(spark, root).raw.click_records
    events = clickstream.accepted_events(records, clickstream.UNIQUE_EVENT_COLUMNS)
    return clickstream.unique_events(events)


# product feed
def product_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    return feed.flatten_feed(Lake(spark, root).raw.catalog_feed)


def conform_feed_products(spark: SparkSession, root: str) -> DataFrame:
    return feed.conform_products(product_feed_ingest(spark, root))


def product_feed_validation(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Feed records with the checks of the products contract that they fail.

    With a ``lake``, every failure is appended to its quality log."""
    records = feed.validate_feed(Lake(spark, root).raw.catalog_feed)
    if lake is not None:
        log = quality.quality_log_rows(feed.feed_failures(records), "products", str(uuid.uuid4()))
        sinks.append_log(quality.stamp_results(log, F.current_timestamp()), lake, "check_results")
    return records.drop("price_text")


# orders
def orders_incremental_extract(
    spark: SparkSession, root: str, as_of: datetime = AS_OF_TS
) -> DataFrame:
    """Orders changed since the stored high-water mark, with customer fields."""
    raw = Lake(spark, root).raw
    mark = inc.resolve_mark(raw.mark_updates, "orders", as_of)
    return inc.changed_orders(raw.shop_orders, raw.shop_customers, mark, as_of)


def late_order_updates(spark: SparkSession, root: str) -> DataFrame:
    raw = Lake(spark, root).raw
    return inc.late_order_updates(raw.shop_orders, raw.mark_updates)


def _split(spark: SparkSession, root: str, cutoff: datetime):
    orders = Lake(spark, root).raw.shop_orders
    before = F.col("_ingested_at") < ts_lit(cutoff)
    return orders.filter(before), orders.filter(~before)


def idempotent_order_load(
    spark: SparkSession, root: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Order rows loaded before ``cutoff`` plus the newest version of each order
    first seen after it."""
    target, incoming = _split(spark, root, cutoff)
    return inc.insert_missing(target, incoming)


def silver_orders_upsert(
    spark: SparkSession, root: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Silver orders built from rows before ``cutoff``, then merged with the rest."""
    existing, increment = _split(spark, root, cutoff)
    return inc.upsert_silver_orders(latest_orders(existing), increment)


def recompute_order_totals(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return inc.recompute_totals(lake.orders, lake.items)


# inventory
def inventory_file_ingest(
    spark: SparkSession, root: str, run_date: date = LAST_COUNT_FILE
) -> DataFrame:
    """One day's inventory count file as delivered."""
    return inc.count_file(Lake(spark, root).raw.stock_counts, run_date)
