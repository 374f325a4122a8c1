"""Stored-table loads: idempotent appends and versioned increment merges.

``append_missing_orders`` appends to an order table only the keys it lacks, so
loading the same rows twice adds nothing. ``merge_order_increment`` keeps the
newest version of every order (before the silver filters) as numbered
versions, ``v=0, 1, 2, ...``: each merge reads the newest version and writes
the next one, never the folder it is reading, and silver orders are derived
from the newest version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.operators import increments as inc
from commerce_lake.operators.silver import finish_orders, latest_orders
from commerce_lake.sources.tables import SCHEMAS
from commerce_lake.sources.versions import finished_versions


def append_missing_orders(spark: SparkSession, target_path: str, incoming: DataFrame) -> int:
    """Append the newest incoming row of each order_id missing from the table at
    ``target_path``; returns the number of rows appended."""
    try:
        target = spark.read.schema(SCHEMAS["shop_orders"]).parquet(target_path)
        target.schema
    except AnalysisException:
        target = spark.createDataFrame([], SCHEMAS["shop_orders"])
    fresh = latest_orders(incoming).join(target.select("order_id"), "order_id", "left_anti")
    fresh = fresh.select(*target.columns).cache()
    try:
        appended = fresh.count()
        if appended:
            fresh.write.mode("append").parquet(target_path)
    finally:
        fresh.unpersist()
    return appended


def _versions(spark: SparkSession, root: str) -> DataFrame:
    schema = SCHEMAS["shop_orders"] + ", v bigint"
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def latest_version(spark: SparkSession, root: str) -> tuple[int | None, DataFrame | None]:
    """The newest finished version's number and its rows (None, None when empty)."""
    finished = finished_versions(spark, root)
    if not finished:
        return None, None
    return finished[-1], _versions(spark, root).filter(F.col("v") == finished[-1]).drop("v")


def merge_order_increment(spark: SparkSession, root: str, increment: DataFrame) -> int:
    """Merge raw order rows into the stored newest versions as a new version.

    Returns the version written. Replaying an increment writes a version equal
    to the one before it.
    """
    newest, current = latest_version(spark, root)
    rows = increment.select(*current.columns) if current is not None else increment
    merged = latest_orders(rows) if current is None else inc.merge_order_versions(current, rows)
    version = 0 if newest is None else newest + 1
    merged.write.mode("overwrite").parquet(f"{root.rstrip('/')}/v={version}")
    return version


def current_silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders from the newest stored version."""
    _, current = latest_version(spark, root)
    if current is None:
        current = spark.createDataFrame([], SCHEMAS["shop_orders"])
    return finish_orders(current)
