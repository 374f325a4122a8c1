"""Lazy silver and gold views over one folder of raw tables.

``Lake`` wires raw scans to the silver builders and the marts. Except for
product ranking, which stores its table first, nothing runs until a result is
written or collected, so a query that needs only silver
orders scans only the order columns it uses.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from commerce_lake import session
from commerce_lake.defaults import AS_OF_DATE, SALES_LOOKBACK_DAYS
from commerce_lake.operators import funnel, marts, silver
from commerce_lake.sources import clickstream
from commerce_lake.sources.tables import Tables


class Lake:
    def __init__(self, spark: SparkSession, root: str, as_of: date = AS_OF_DATE):
        self.spark = session.prepare(spark)
        self.raw = Tables(spark, root)
        self.as_of = as_of

    # silver
    @cached_property
    def orders(self) -> DataFrame:
        return silver.clean_orders(self.raw.shop_orders)

    @cached_property
    def items(self) -> DataFrame:
        return silver.clean_order_items(self.raw.shop_order_items)

    @cached_property
    def products(self) -> DataFrame:
        return silver.clean_products(self.raw.shop_products)

    @cached_property
    def inventory(self) -> DataFrame:
        return silver.clean_inventory(self.raw.stock_counts)

    @cached_property
    def events(self) -> DataFrame:
        return clickstream.accepted_events(self.raw.click_records)

    @cached_property
    def funnel_events(self) -> DataFrame:
        """Accepted events with only the columns the funnel reads."""
        return clickstream.accepted_events(self.raw.click_records, funnel.event_columns())

    # gold
    @cached_property
    def daily_revenue(self) -> DataFrame:
        return marts.daily_revenue(self.orders)

    @cached_property
    def category_performance(self) -> DataFrame:
        return marts.category_performance(self.items, self.orders, self.products)

    @cached_property
    def top_products(self) -> DataFrame:
        return marts.top_products(self.items, self.orders, self.products)

    def sales_velocity(self, days: int = SALES_LOOKBACK_DAYS) -> DataFrame:
        return marts.sales_velocity(self.items, self.orders, self.as_of, days)

    @cached_property
    def inventory_health(self) -> DataFrame:
        return marts.inventory_health(self.inventory, self.sales_velocity())

    @cached_property
    def daily_funnel(self) -> DataFrame:
        return funnel.daily_funnel(self.funnel_events)
