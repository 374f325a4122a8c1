"""Analyses of orders, customers and products as ready-to-run queries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.defaults import AS_OF_DATE
from commerce_lake.operators import customers, funnel, marts, order_history, products
from commerce_lake.plans.lake import Lake
from commerce_lake.sources import changes, clickstream


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    return order_history.status_history(Lake(spark, root).raw.shop_orders)


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    return order_history.revenue_restatements(Lake(spark, root).raw.shop_orders)


def order_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    state = changes.apply_changes(None, changes.decode_changes(lake.raw.change_records, changes.ORDERS))
    return order_history.reconcile_orders(lake.orders, state)


def revenue_by_traffic_source(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    events = clickstream.accepted_events(lake.raw.click_records, [*funnel.event_columns(), "text_order_id"])
    return funnel.revenue_by_traffic_source(events, lake.orders)


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return customers.customer_summary(lake.raw.shop_customers, lake.orders)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_retention(Lake(spark, root).orders)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return products.bought_together(lake.items, lake.orders)


def price_realisation(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return products.price_realisation(lake.items, lake.orders, lake.raw.shop_products)


def demand_forecast(
    spark: SparkSession, root: str, start: date = AS_OF_DATE - timedelta(days=16), days: int = 14
) -> DataFrame:
    lake = Lake(spark, root)
    return products.demand_forecast(marts.daily_product_sales(lake.items, lake.orders), start, days)


def product_conversion(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    events = clickstream.accepted_events(lake.raw.click_records, ["session_id", "event_type", "product_id"])
    return products.product_conversion(events, marts.daily_product_sales(lake.items, lake.orders))
