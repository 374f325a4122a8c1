"""Silver tables kept current from the rows that each run lands.

``land`` writes the source rows that arrived since the run before to bronze, as one batch
named after the newest arrival in it. ``merge`` folds the batches that silver hasn't seen
into the newest row of each key, and builds silver from these. The stored rows carry the
number of the last batch in them, so each batch is read once, a run that stops on the way
is made good by the next one, and no log of what was merged can disagree with the data.

Any series of runs gives the silver tables of one build from all rows: the newest row of a
key is chosen by an order over whole rows. Rows must arrive with stamps that grow; those of
one stamp must be complete when they are first read. Products carry no such stamp, so every
run lands their whole table, and the newest landing counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.operators import silver
from commerce_lake.sources import sinks
from commerce_lake.sources.tables import SCHEMAS, read_table
from commerce_lake.sources.versions import finished_versions


@dataclass(frozen=True)
class Upkeep:
    """How a silver table follows its source: the column that tells when a row arrived,
    the choice of the newest row per key, and the cleaning of these rows."""

    source: str
    silver: str
    arrived: str | None
    newest: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


ORDERS = Upkeep("shop_orders", "silver_orders", "_ingested_at", silver.latest_orders, silver.finish_orders)
ITEMS = Upkeep("shop_order_items", "silver_order_items", "_ingested_at", silver.latest_items, silver.finish_items)
INVENTORY = Upkeep("stock_counts", "silver_inventory", "file_date", silver.latest_counts, silver.finish_inventory)
PRODUCTS = Upkeep("shop_products", "silver_products", None, silver.latest_products, silver.finish_products)
TABLES = (ORDERS, ITEMS, PRODUCTS, INVENTORY)


def _bronze(lake: str, table: Upkeep) -> str:
    return sinks.table_dir(lake, "bronze", table.source)


def _newest_rows(lake: str, table: Upkeep) -> str:
    return sinks.table_dir(lake, "silver", "_newest_rows", table.source)


def _stamp(rows: DataFrame, column: str) -> tuple[Column, Callable[[int], Column]]:
    """The column's value as a whole number, and a value of the column from such a number."""
    if dict(rows.dtypes)[column] == "date":
        return F.unix_date(column), lambda x: F.date_from_unix_date(F.lit(x))
    return F.unix_micros(column), lambda x: F.timestamp_micros(F.lit(x).cast("bigint"))


def _batch(spark: SparkSession, lake: str, table: Upkeep, batches: list[int]) -> DataFrame:
    return spark.read.schema(SCHEMAS[table.source]).parquet(*[f"{_bronze(lake, table)}/batch={x}" for x in batches])


def land(spark: SparkSession, root: str, lake: str, table: Upkeep) -> DataFrame | None:
    """Write the rows of ``root`` that arrived since the last batch to bronze as a batch.

    Returns the batch as read back, or None where nothing arrived.
    """
    rows = read_table(spark, root, table.source)
    landed = finished_versions(spark, _bronze(lake, table), "batch")
    if table.arrived is None:
        number = landed[-1] + 1 if landed else 0
    else:
        column, (whole, value) = F.col(table.arrived), _stamp(rows, table.arrived)
        number = rows.agg(F.max(whole)).first()[0]
        if number is None or landed and number <= landed[-1]:
            return None
        rows = rows.filter(column <= value(number))
        if landed:
            rows = rows.filter(column > value(landed[-1]))
    rows.write.mode("overwrite").parquet(f"{_bronze(lake, table)}/batch={number}")
    return _batch(spark, lake, table, [number])


def merge(spark: SparkSession, lake: str, table: Upkeep) -> DataFrame:
    """Bring the silver table up to the last landed batch, and return it."""
    batches = finished_versions(spark, _bronze(lake, table), "batch")
    folder = _newest_rows(lake, table)
    merged = finished_versions(spark, folder)
    stored = lambda number: spark.read.schema(SCHEMAS[table.source]).parquet(f"{folder}/v={number}")
    new = [x for x in batches if not merged or x > merged[-1]]
    if new:
        rows = _batch(spark, lake, table, new if table.arrived else new[-1:])
        if merged and table.arrived:
            rows = stored(merged[-1]).unionByName(rows)
        table.newest(rows).write.mode("overwrite").parquet(f"{folder}/v={new[-1]}")
        merged.append(new[-1])
    built = finished_versions(spark, sinks.table_dir(lake, "silver", table.silver))
    if merged and (not built or built[-1] < merged[-1]):
        return sinks.write_table(table.finish(stored(merged[-1])), lake, "silver", table.silver, datetime.now(timezone.utc), merged[-1])
    if not built:
        return table.finish(spark.createDataFrame([], SCHEMAS[table.source]))
    return sinks.read_table(spark, lake, "silver", table.silver)
