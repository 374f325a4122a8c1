"""Incremental loads: high-water marks, extracts, idempotent appends and merges.

The high-water mark of a source is a single timestamp. It is resolved from the
append-only mark log with one small aggregate and then applied as a literal
filter, so the extract's predicate reaches the Parquet scan of the big table.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.defaults import FIRST_RUN_LOOKBACK_DAYS, TAX_RATE
from commerce_lake.functions.exprs import (
    MICROS_PER_DAY,
    as_timestamp,
    date_lit,
    from_micros,
    ts_lit,
)
from commerce_lake.operators.silver import finish_orders, latest_orders

ORDER_COLUMNS = (
    "order_id", "customer_id", "status", "currency", "subtotal", "discount_amount",
    "tax_amount", "shipping_amount", "total_amount", "created_at", "updated_at",
)


def stored_mark(marks: DataFrame, source: str) -> DataFrame:
    """One row (or none): the source's current mark, its newest write (a null
    updated_at counts as oldest; ties take the larger mark)."""
    rows = marks.filter(F.col("source_name") == source)
    best = F.max_by(
        "last_watermark",
        F.struct(
            F.col("updated_at").isNotNull(),
            F.col("updated_at"),
            F.col("last_watermark"),
        ),
    )
    return rows.agg(best.alias("last_watermark"), F.count(F.lit(1)).alias("n")).filter("n > 0")


def resolve_mark(marks: DataFrame, source: str, as_of: datetime) -> datetime:
    """The stored mark of ``source``, or ``as_of`` minus the first-run look-back."""
    row = stored_mark(marks, source).select(F.unix_micros("last_watermark")).first()
    if row is None or row[0] is None:
        return as_timestamp(as_of) - timedelta(days=FIRST_RUN_LOOKBACK_DAYS)
    return from_micros(row[0])


def changed_orders(
    orders: DataFrame, customers: DataFrame, mark: datetime, as_of: datetime
) -> DataFrame:
    """Orders updated after ``mark`` (strictly) and up to ``as_of``, with the
    customer's email and segment; orders of unknown customers are left out."""
    t = F.col("updated_at")
    batch = orders.filter((t > ts_lit(mark)) & (t <= ts_lit(as_of)))
    people = customers.select(
        "customer_id",
        F.col("email").alias("customer_email"),
        F.col("segment").alias("customer_segment"),
    )
    return batch.join(people, "customer_id", "inner").select(
        *ORDER_COLUMNS, "customer_email", "customer_segment"
    )


def items_of(items: DataFrame, extracted: DataFrame) -> DataFrame:
    """Every line of the extracted orders, whatever the line's own timestamp."""
    return items.join(extracted.select("order_id").distinct(), "order_id", "left_semi")


def mark_intervals(marks: DataFrame, source: str) -> DataFrame:
    """The source's mark history as disjoint validity intervals [valid_from, valid_to).

    Each write holds from its updated_at until the next write; writes at the same
    instant resolve to the larger mark. The history has one row per job run, so
    the ordering window sees a small table.
    """
    writes = (
        marks.filter((F.col("source_name") == source) & F.col("updated_at").isNotNull())
        .groupBy(F.col("updated_at").alias("valid_from"))
        .agg(F.max("last_watermark").alias("mark"))
    )
    nxt = F.lead("valid_from").over(Window.orderBy("valid_from"))
    return writes.select("valid_from", nxt.alias("valid_to"), "mark")


def _day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("bigint")


def late_order_updates(orders: DataFrame, marks: DataFrame) -> DataFrame:
    """Order rows whose update time was already at or below the mark in force
    when they arrived, so an incremental extract had skipped them.

    The mark history is small (one write per run). Its closed intervals are
    expanded over the UTC days they touch and joined to the rows on the arrival
    day; the last, open-ended interval is a single (start, mark) pair applied as
    a literal filter. The orders table is read once for each of the two.
    """
    intervals = mark_intervals(marks, "orders")
    rows = orders.filter(F.col("updated_at").isNotNull()).select(
        "order_id", "updated_at", "_ingested_at"
    )
    t = F.col("_ingested_at")
    closed = intervals.filter(F.col("valid_to").isNotNull())
    last_day = _day(F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND"))
    spans = closed.select(
        "valid_from",
        "valid_to",
        "mark",
        F.explode(F.sequence(_day(F.col("valid_from")), last_day)).alias("_day"),
    )
    in_closed = (
        rows.withColumn("_day", _day(t))
        .join(spans, "_day", "inner")
        .filter((F.col("valid_from") <= t) & (t < F.col("valid_to")))
        .select("order_id", "updated_at", "_ingested_at", "mark")
    )
    last = (
        intervals.filter(F.col("valid_to").isNull())
        .select(F.unix_micros("valid_from").alias("start"), F.unix_micros("mark").alias("mark"))
        .first()
    )
    matched = in_closed
    if last is not None:
        mark = F.timestamp_micros(F.lit(last["mark"]).cast("bigint"))
        in_open = rows.filter(t >= F.timestamp_micros(F.lit(last["start"]))).withColumn("mark", mark)
        matched = in_closed.unionByName(in_open)
    return matched.filter(F.col("updated_at") <= F.col("mark")).select(
        "order_id", "updated_at", "_ingested_at", F.col("mark").alias("mark_at_arrival")
    )


def insert_missing(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Idempotent load: the target unchanged, plus one incoming row (the newest
    version) for each order_id the target lacks. Replays add nothing."""
    fresh = latest_orders(incoming).join(target.select("order_id"), "order_id", "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def merge_order_versions(existing_latest: DataFrame, increment: DataFrame) -> DataFrame:
    """Fold an increment into the per-order newest versions (before filtering).

    Newest-version selection is a total order on rows, so folding increments one
    by one, in any split and with replays, gives the same versions as one pass
    over all rows.
    """
    return latest_orders(existing_latest.unionByName(increment.select(*existing_latest.columns)))


def upsert_silver_orders(existing_latest: DataFrame, increment: DataFrame) -> DataFrame:
    """Silver orders after merging an increment into the stored newest versions."""
    return finish_orders(merge_order_versions(existing_latest, increment))


def recompute_totals(orders: DataFrame, items: DataFrame, tax_rate: str = TAX_RATE) -> DataFrame:
    """Each silver order's totals recomputed from its silver lines at ``tax_rate``:
    subtotal = sum of lines, tax = round((subtotal - discount) x rate, 2),
    total = subtotal - discount + tax + shipping; flags disagreeing stored totals."""
    sums = items.groupBy("order_id").agg(F.sum("line_total").alias("_lines"))
    rate = F.lit(Decimal(tax_rate)).cast("decimal(6,4)")
    subtotal = F.coalesce(F.col("_lines"), F.lit(0)).try_cast("decimal(12,2)")
    joined = orders.join(sums, "order_id", "left").select(
        "order_id",
        subtotal.alias("subtotal"),
        "discount_amount",
        "shipping_amount",
        F.col("total_amount").alias("stored_total"),
    )
    tax = F.round((F.col("subtotal") - F.col("discount_amount")) * rate, 2).try_cast("decimal(12,2)")
    with_tax = joined.withColumn("tax_amount", tax)
    total = (
        F.col("subtotal") - F.col("discount_amount") + F.col("tax_amount") + F.col("shipping_amount")
    ).try_cast("decimal(12,2)")
    return with_tax.select(
        "order_id",
        "subtotal",
        "discount_amount",
        "tax_amount",
        "shipping_amount",
        total.alias("total_amount"),
        "stored_total",
        (total == F.col("stored_total")).alias("total_matches"),
    )


def count_file(counts: DataFrame, run_date: date) -> DataFrame:
    """One day's inventory count file exactly as delivered (eight columns)."""
    return counts.filter(F.col("file_date") == date_lit(run_date)).select(
        "sku_id", "product_name", "product_id", "warehouse_id", "quantity_on_hand",
        "reorder_point", "last_count_date", "supplier_code",
    )
