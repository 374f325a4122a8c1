"""Current tables maintained from the change-data-capture feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.plans.lake import Lake
from commerce_lake.sources import changes as cdc


def _current(spark: SparkSession, root: str, table: cdc.ChangeTable) -> DataFrame:
    records = Lake(spark, root).raw.change_records
    state = cdc.apply_changes(None, cdc.decode_changes(records, table))
    return cdc.current_rows(state, table)


def order_change_apply(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root, cdc.ORDERS)


def order_item_change_apply(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root, cdc.ORDER_ITEMS)


def customer_change_apply(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root, cdc.CUSTOMERS)
