"""Gold marts built from silver tables.

Order lines are joined with their orders once and aggregated by date and product,
with map-side partial aggregation. Category performance, product ranking and sales
velocity follow from these sums: an order has one date, so its count per product
adds up over dates. The catalogue is joined after that. Global windows only ever
see aggregated rows (one per day or per product), never fact rows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.defaults import AS_OF_DATE, SALES_LOOKBACK_DAYS
from commerce_lake.session import materialize
from commerce_lake.functions.exprs import date_lit, exact_ratio
from commerce_lake.functions.ranking import rank_desc

MONEY = "decimal(18,2)"


def daily_order_sums(orders: DataFrame) -> DataFrame:
    """What silver orders add to each order date: counts and totals by status flag."""
    return orders.groupBy(F.col("order_date").alias("date")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast(MONEY).alias("total_revenue"),
        F.count_if("is_cancelled").alias("cancelled_orders"),
        F.count_if("is_completed").alias("completed_orders"),
        F.coalesce(
            F.sum(F.when(F.col("is_completed"), F.col("total_amount"))),
            F.lit(0),
        ).cast(MONEY).alias("completed_revenue"),
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """The daily revenue mart over silver orders; see ``revenue_by_day``."""
    return revenue_by_day(daily_order_sums(orders))


def revenue_by_day(per_day: DataFrame) -> DataFrame:
    """Per order date: orders, revenue, mean order value, cancelled and completed
    counts, completed revenue, 7-row rolling mean, previous row's revenue, growth %.

    ``per_day`` is as ``daily_order_sums`` gives it; cancelled orders count here
    (they are excluded from the other marts). Rolling mean and previous revenue
    step over rows in date order (null date last), not calendar days.
    """
    by_date = Window.orderBy(F.col("date").asc_nulls_last())
    last7 = by_date.rowsBetween(-6, Window.currentRow)
    prev = F.lag("total_revenue").over(by_date)
    return per_day.select(
        "date",
        F.col("order_count").cast("bigint").alias("order_count"),
        "total_revenue",
        exact_ratio("total_revenue", "order_count", 2, 0, 2).alias("avg_order_value"),
        F.col("cancelled_orders").cast("bigint").alias("cancelled_orders"),
        F.col("completed_orders").cast("bigint").alias("completed_orders"),
        "completed_revenue",
        exact_ratio(
            F.sum("total_revenue").over(last7), F.count(F.lit(1)).over(last7), 2, 0, 2
        ).alias("revenue_7day_avg"),
        prev.cast(MONEY).alias("prev_day_revenue"),
        exact_ratio(F.col("total_revenue") - prev, prev, 2, 2, 2, factor=100).alias(
            "revenue_growth_pct"
        ),
    )


def sold_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Silver order lines of orders that exist in silver and are not cancelled,
    with their order date."""
    live = orders.filter(~F.col("is_cancelled")).select("order_id", "order_date")
    return items.join(live, "order_id", "inner")


def daily_product_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Sales per order date and product, over lines of orders that are not cancelled."""
    return sold_lines(items, orders).groupBy(F.col("order_date").alias("date"), "product_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").cast(MONEY).alias("revenue"),
        F.sum("unit_price").cast(MONEY).alias("prices"),
    )


def category_performance(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The category mart over silver tables; see ``categories_by_day``."""
    return categories_by_day(daily_product_sales(items, orders), products)


def categories_by_day(daily: DataFrame, products: DataFrame) -> DataFrame:
    """Per order date and category: lines, units, line revenue and share of the day.

    ``daily`` has the sales per date and product. Unknown products and products
    without a category are dropped before summing. ``order_count`` counts lines.
    """
    catalogue = products.filter(F.col("category").isNotNull()).select("product_id", "category")
    per_cat = daily.join(catalogue, "product_id", "inner").groupBy("date", "category").agg(
        F.sum("lines").cast("bigint").alias("order_count"),
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    day_total = F.sum("revenue").over(Window.partitionBy("date"))
    return per_cat.select(
        "date",
        "category",
        "order_count",
        "units_sold",
        "revenue",
        exact_ratio("revenue", day_total, 2, 2, 2, factor=100).alias("revenue_share_pct"),
    )


def product_sales(daily: DataFrame) -> DataFrame:
    """All-time sales per product from the sales per date and product."""
    return daily.groupBy("product_id").agg(
        F.sum("orders").cast("bigint").alias("order_count"),
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.sum("prices").cast(MONEY).alias("_price_sum"),
        F.sum("lines").cast("bigint").alias("_lines"),
    )


def top_products(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The product ranking over silver tables; see ``ranked_products``."""
    return ranked_products(daily_product_sales(items, orders), products)


def ranked_products(daily: DataFrame, products: DataFrame) -> DataFrame:
    """All-time product ranking by line revenue and by units, with catalogue fields.

    Sold products missing from the catalogue keep null name, category and price.
    Ranks share ties and leave gaps; they are computed over value ranges in
    parallel, never in one task.
    """
    catalogue = products.select(
        "product_id",
        F.col("title").alias("product_name"),
        "category",
        F.col("price").alias("list_price"),
    )
    # computed once: ranking reads the per-product table again
    joined = materialize(product_sales(daily).join(catalogue, "product_id", "left"))
    by_revenue = rank_desc(joined, "total_revenue", "rank")
    ranked = rank_desc(by_revenue, "units_sold", "units_rank")
    return ranked.select(
        "rank",
        "product_id",
        "product_name",
        "category",
        "order_count",
        "units_sold",
        "total_revenue",
        exact_ratio("_price_sum", "_lines", 2, 0, 2).alias("avg_selling_price"),
        "list_price",
        "units_rank",
    )


def leading_products(items: DataFrame, orders: DataFrame, products: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` rows of the revenue ranking, cut before anything is ranked.

    Every product with more revenue than a row's is in the cut too, so ranks within
    it equal those within the whole catalogue.
    """
    order = F.col("total_revenue").desc_nulls_last()
    first = product_sales(daily_product_sales(items, orders)).orderBy(order, F.col("product_id").asc_nulls_last()).limit(limit)
    ranked = first.withColumn("rank", F.rank().over(Window.orderBy(order)).cast("bigint"))
    catalogue = products.select("product_id", F.col("title").alias("product_name"), "category")
    return ranked.join(catalogue, "product_id", "left").withColumn(
        "avg_selling_price", exact_ratio("_price_sum", "_lines", 2, 0, 2)
    )


def sales_velocity(
    items: DataFrame,
    orders: DataFrame,
    as_of: date = AS_OF_DATE,
    days: int = SALES_LOOKBACK_DAYS,
) -> DataFrame:
    """Sales velocity over silver tables; see ``velocity``."""
    return velocity(daily_product_sales(items, orders), as_of, days)


def velocity(daily: DataFrame, as_of: date = AS_OF_DATE, days: int = SALES_LOOKBACK_DAYS) -> DataFrame:
    """Per product: units sold per selling day over ``days`` days ending at ``as_of``.

    Both ends are included (``days + 1`` dates). The divisor is the number of
    dates with a sale, not ``days``.
    """
    recent = F.col("date").between(date_lit(as_of - timedelta(days=days)), date_lit(as_of))
    per_product = daily.filter(recent).groupBy("product_id").agg(
        F.sum("units").cast("bigint").alias("units_sold"),
        F.count(F.lit(1)).cast("bigint").alias("selling_days"),
    )
    return per_product.withColumn(
        "avg_daily_units_sold", exact_ratio("units_sold", "selling_days", 0, 0, 2)
    )


def inventory_health(inventory: DataFrame, velocity: DataFrame) -> DataFrame:
    """Per SKU: stock, reorder point, sales velocity, days of stock and a status.

    Every warehouse's SKU of a product is charged the product's whole velocity.
    Days of stock divide by the rounded velocity and are null without sales.
    Status, first match wins: no stock, below the reorder point, above three
    times it, else healthy.
    """
    rate = velocity.select("product_id", "avg_daily_units_sold")
    joined = inventory.join(rate, "product_id", "left")
    q, rp = F.col("quantity_on_hand"), F.col("reorder_point")
    velocity_col = F.coalesce("avg_daily_units_sold", F.lit(0).cast(MONEY))
    status = (
        F.when(q == 0, "out_of_stock")
        .when(q < rp, "low_stock")
        .when(q > rp.cast("bigint") * 3, "overstock")
        .otherwise("healthy")
    )
    return joined.select(
        "sku_id",
        "product_name",
        "product_id",
        "warehouse_id",
        "quantity_on_hand",
        "reorder_point",
        "supplier_code",
        "last_count_date",
        velocity_col.alias("avg_daily_units_sold"),
        exact_ratio(q, velocity_col, 0, 2, 1).alias("days_of_stock"),
        status.alias("status_flag"),
        "had_negative_quantity",
    )


def unknown_product_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Sales of non-cancelled orders whose product is null or not in the catalogue."""
    lines = sold_lines(items, orders).join(
        products.select("product_id"), "product_id", "left_anti"
    )
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("line_total").cast(MONEY).alias("revenue"),
    )
