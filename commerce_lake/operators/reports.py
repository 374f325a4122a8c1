"""Dashboard queries over the gold marts.

Each takes a mart DataFrame and the request's parameters, checks the parameters
against the same bounds the dashboard API enforces, and returns a lazy
DataFrame. Sorted reports state a total order (with explicit null placement)
so results are stable; top-k cuts compile to TakeOrderedAndProject.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.defaults import AS_OF_DATE
from commerce_lake.functions.exprs import as_date, date_lit, exact_ratio, ts_lit
from commerce_lake.operators import marts

MONEY = "decimal(18,2)"

RECENT_REVENUE_COLUMNS = (
    "date", "total_revenue", "order_count", "avg_order_value", "revenue_7day_avg",
    "prev_day_revenue", "revenue_growth_pct",
)
INVENTORY_REPORT_COLUMNS = (
    "sku_id", "product_name", "product_id", "warehouse_id", "quantity_on_hand",
    "reorder_point", "days_of_stock", "status_flag", "avg_daily_units_sold",
)
ALERT_STATUSES = ("out_of_stock", "low_stock")


def _check_range(name: str, value: int, low: int, high: int) -> int:
    if isinstance(value, bool) or not isinstance(value, int) or not low <= value <= high:
        raise ValueError(f"{name} must be an integer from {low} to {high}, got {value!r}")
    return value


def _window_filter(c: str, as_of: date, days: int) -> Column:
    return F.col(c).between(date_lit(as_of - timedelta(days=days)), date_lit(as_of))


def recent_revenue(daily: DataFrame, as_of: date = AS_OF_DATE, days: int = 30) -> DataFrame:
    """Daily revenue rows of the last ``days`` days up to ``as_of`` (days + 1 dates),
    newest first. Rolling values keep what the whole series gave them."""
    _check_range("days", days, 1, 365)
    return (
        daily.filter(_window_filter("date", as_date(as_of), days))
        .select(*RECENT_REVENUE_COLUMNS)
        .orderBy(F.col("date").desc())
    )


def _month_bounds(as_of: date) -> tuple[date, date]:
    month_start = as_of.replace(day=1)
    prev_start = (month_start - timedelta(days=1)).replace(day=1)
    return prev_start, month_start


def summary_aggregates(as_of: date) -> list[Column]:
    """Month-to-date aggregates over daily revenue rows (see ``revenue_summary``)."""
    prev_start, month_start = _month_bounds(as_of)
    d = F.col("date")
    current = d.between(date_lit(month_start), date_lit(as_of))
    previous = (d >= date_lit(prev_start)) & (d < date_lit(month_start))
    return [
        F.sum(F.when(current, F.col("total_revenue"))).alias("_mtd"),
        F.sum(F.when(current, F.col("order_count"))).alias("_orders"),
        F.sum(F.when(current, F.col("avg_order_value"))).alias("_aov_sum"),
        F.count(F.when(current, F.col("avg_order_value"))).alias("_aov_n"),
        F.sum(F.when(previous, F.col("total_revenue"))).alias("_prev"),
    ]


def summary_columns(as_of: date) -> list[Column]:
    mtd = F.coalesce(F.col("_mtd"), F.lit(0)).cast(MONEY)
    prev = F.coalesce(F.col("_prev"), F.lit(0))
    aov = F.when(
        F.col("_aov_n") > 0, F.col("_aov_sum").cast("double") / F.col("_aov_n")
    ).otherwise(F.lit(0.0))
    return [
        mtd.alias("total_revenue_mtd"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("order_count_mtd"),
        aov.alias("aov"),
        exact_ratio(mtd - prev, prev, 2, 2, 2, factor=100).alias("revenue_growth_pct"),
    ]


def revenue_summary(daily: DataFrame, as_of: date = AS_OF_DATE) -> DataFrame:
    """One headline row: month-to-date revenue and orders, the plain mean of the
    daily mean order values, and growth against the whole previous month.

    Always exactly one row; zeros and null growth for an empty mart.
    """
    as_of = as_date(as_of)
    prev_start, _ = _month_bounds(as_of)
    scoped = daily.filter(F.col("date").between(date_lit(prev_start), date_lit(as_of)))
    return scoped.agg(*summary_aggregates(as_of)).select(
        *summary_columns(as_of), ts_lit(as_of).alias("last_updated")
    )


def recent_categories(
    category: DataFrame, as_of: date = AS_OF_DATE, days: int = 30
) -> DataFrame:
    """Category performance of the last ``days`` days up to ``as_of``, by date
    (newest first), then revenue (highest first), then category."""
    _check_range("days", days, 1, 365)
    return (
        category.filter(_window_filter("date", as_date(as_of), days))
        .select("date", "category", "revenue", "units_sold", "order_count", "revenue_share_pct")
        .orderBy(F.col("date").desc(), F.col("revenue").desc(), F.col("category").asc())
    )


def category_totals(recent: DataFrame) -> DataFrame:
    """Revenue and units per category over recent category rows, highest revenue first."""
    return (
        recent.groupBy("category")
        .agg(
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("units_sold").cast("bigint").alias("units_sold"),
        )
        .orderBy(F.col("revenue").desc(), F.col("category").asc())
    )


def top_n_products(top: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` rows of the product ranking (a row cut may split a tie)."""
    _check_range("limit", limit, 1, 50)
    return (
        top.orderBy(F.col("rank").asc(), F.col("product_id").asc_nulls_last())
        .limit(limit)
        .select(
            "rank", "product_id", "product_name", "category", "total_revenue",
            "units_sold", "order_count", "avg_selling_price",
        )
    )


def leading_products(items: DataFrame, orders: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """The rows of ``top_n_products`` from silver tables, without a stored ranking."""
    _check_range("limit", limit, 1, 50)
    return top_n_products(marts.leading_products(items, orders, products, limit), limit)


def share_of_leader(top_n: DataFrame) -> DataFrame:
    """Each product's revenue as a percentage of the largest among ``top_n``.

    ``top_n`` is a short ranked list (it comes from ``top_n_products``), so the
    leader is taken with an unpartitioned window over those few rows.
    """
    leader = F.max("total_revenue").over(Window.partitionBy(F.lit(1)))
    pct = F.when(
        leader != 0,
        F.col("total_revenue").cast("double") / leader.cast("double") * F.lit(100.0),
    )
    return top_n.select(
        "rank",
        "product_id",
        F.coalesce("product_name", "product_id").alias("display_name"),
        "total_revenue",
        pct.alias("pct_of_leader"),
    )


def inventory_by_status(
    health: DataFrame, status: str | None = None, limit: int = 100
) -> DataFrame:
    """Inventory rows, optionally of one exact status, fewest days of stock first
    (unknown days first), up to ``limit`` rows."""
    _check_range("limit", limit, 1, 500)
    rows = health if status is None else health.filter(F.col("status_flag") == F.lit(status))
    return (
        rows.orderBy(F.col("days_of_stock").asc_nulls_first(), F.col("sku_id").asc_nulls_last())
        .limit(limit)
        .select(*INVENTORY_REPORT_COLUMNS)
    )


def inventory_alerts(health: DataFrame) -> DataFrame:
    """All out-of-stock SKUs, then all low-stock SKUs, each by fewest days of stock."""
    return (
        health.filter(F.col("status_flag").isin(*ALERT_STATUSES))
        .orderBy(
            F.when(F.col("status_flag") == "out_of_stock", 0).otherwise(1),
            F.col("days_of_stock").asc_nulls_first(),
            F.col("sku_id").asc_nulls_last(),
        )
        .select(*INVENTORY_REPORT_COLUMNS)
    )


def dashboard_kpis(daily: DataFrame, health: DataFrame, as_of: date = AS_OF_DATE) -> DataFrame:
    """The dashboard's headline row: revenue summary plus the number of stock alerts.

    Both parts come from one global aggregate over the union of the scoped daily
    rows and the alert rows, so no join is needed to put them side by side.
    """
    as_of = as_date(as_of)
    prev_start, _ = _month_bounds(as_of)
    days = daily.filter(
        F.col("date").between(date_lit(prev_start), date_lit(as_of))
    ).select("date", "total_revenue", "order_count", "avg_order_value", F.lit(0).alias("_alert"))
    alerts = health.filter(F.col("status_flag").isin(*ALERT_STATUSES)).select(
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast(MONEY).alias("total_revenue"),
        F.lit(None).cast("bigint").alias("order_count"),
        F.lit(None).cast(MONEY).alias("avg_order_value"),
        F.lit(1).alias("_alert"),
    )
    both = days.unionByName(alerts)
    return both.agg(*summary_aggregates(as_of), F.sum("_alert").alias("_alerts")).select(
        *summary_columns(as_of),
        F.coalesce(F.col("_alerts"), F.lit(0)).cast("bigint").alias("alert_count"),
    )


def revenue_trend(daily: DataFrame) -> DataFrame:
    """The whole daily revenue series, oldest first, the null date last."""
    return daily.select("date", "total_revenue").orderBy(F.col("date").asc_nulls_last())
