"""Silver tables, gold marts and dashboard reports as ready-to-run queries.

Every function takes a Spark session and the folder holding the raw tables and
returns a lazy DataFrame with the report's columns in order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.defaults import AS_OF_DATE, SALES_LOOKBACK_DAYS
from commerce_lake.operators import funnel, marts, reports, silver
from commerce_lake.plans.lake import Lake


# silver
def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).orders


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).items


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).products


def clean_inventory(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).inventory


def item_line_totals(spark: SparkSession, root: str) -> DataFrame:
    return silver.line_totals(Lake(spark, root).raw.shop_order_items)


# gold
def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).daily_revenue


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).category_performance


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).top_products


def sales_velocity(
    spark: SparkSession, root: str, as_of: date = AS_OF_DATE, days: int = SALES_LOOKBACK_DAYS
) -> DataFrame:
    return Lake(spark, root, as_of).sales_velocity(days)


def inventory_health(spark: SparkSession, root: str, as_of: date = AS_OF_DATE) -> DataFrame:
    return Lake(spark, root, as_of).inventory_health


def daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).daily_funnel


def funnel_by_traffic_source(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_by_traffic_source(Lake(spark, root).funnel_events)


def daily_sessions_approx(spark: SparkSession, root: str) -> DataFrame:
    return funnel.daily_sessions_estimate(Lake(spark, root).funnel_events)


def unknown_product_lines(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return marts.unknown_product_lines(lake.items, lake.orders, lake.products)


# dashboard
def recent_revenue(
    spark: SparkSession, root: str, as_of: date = AS_OF_DATE, days: int = 30
) -> DataFrame:
    return reports.recent_revenue(Lake(spark, root).daily_revenue, as_of, days)


def revenue_summary(spark: SparkSession, root: str, as_of: date = AS_OF_DATE) -> DataFrame:
    return reports.revenue_summary(Lake(spark, root).daily_revenue, as_of)


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_trend(Lake(spark, root).daily_revenue)


def recent_categories(
    spark: SparkSession, root: str, as_of: date = AS_OF_DATE, days: int = 30
) -> DataFrame:
    return reports.recent_categories(Lake(spark, root).category_performance, as_of, days)


def category_totals(
    spark: SparkSession, root: str, as_of: date = AS_OF_DATE, days: int = 30
) -> DataFrame:
    return reports.category_totals(recent_categories(spark, root, as_of, days))


def top_n_products(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    lake = Lake(spark, root)
    return reports.leading_products(lake.items, lake.orders, lake.products, limit)


def share_of_leader(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return reports.share_of_leader(top_n_products(spark, root, limit))


def inventory_by_status(
    spark: SparkSession, root: str, status: str | None = None, limit: int = 100
) -> DataFrame:
    return reports.inventory_by_status(Lake(spark, root).inventory_health, status, limit)


def inventory_alerts(spark: SparkSession, root: str) -> DataFrame:
    return reports.inventory_alerts(Lake(spark, root).inventory_health)


def dashboard_kpis(spark: SparkSession, root: str, as_of: date = AS_OF_DATE) -> DataFrame:
    lake = Lake(spark, root, as_of)
    return reports.dashboard_kpis(lake.daily_revenue, lake.inventory_health, as_of)
