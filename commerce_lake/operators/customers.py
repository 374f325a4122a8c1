"""Customers by what they ordered: lifetime figures and monthly retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.functions.exprs import exact_ratio
from commerce_lake.operators.marts import MONEY


def customer_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """A row per customer with orders, revenue and first and last order date.

    ``orders`` is silver orders. Cancelled ones are only counted, apart. Orders of unknown
    customers appear nowhere.
    """
    live = ~F.col("is_cancelled")
    totals = orders.groupBy("customer_id").agg(
        F.count_if(live).alias("order_count"),
        F.count_if("is_cancelled").alias("cancelled_orders"),
        F.sum(F.when(live, F.col("total_amount"))).alias("total_revenue"),
        F.min(F.when(live, F.col("order_date"))).alias("first_order_date"),
        F.max(F.when(live, F.col("order_date"))).alias("last_order_date"),
    )
    found = customers.join(totals, "customer_id", "left").withColumns({
        "order_count": F.coalesce("order_count", F.lit(0)).cast("bigint"),
        "cancelled_orders": F.coalesce("cancelled_orders", F.lit(0)).cast("bigint"),
        "total_revenue": F.coalesce("total_revenue", F.lit(0)).cast(MONEY),
    })
    return found.select(
        "customer_id", "email", "segment", "country", "order_count", "cancelled_orders", "total_revenue",
        exact_ratio("total_revenue", "order_count", 2, 0, 2).alias("avg_order_value"),
        "first_order_date", "last_order_date",
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered in each later month.

    Cancelled orders and those without customer or date don't count. A customer is reduced to
    the set of months with orders, so one with very many orders is as cheap as any other.
    """
    known = orders.filter(~F.col("is_cancelled") & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    number = F.year("order_date") * 12 + F.month("order_date") - 1
    months = known.groupBy("customer_id").agg(F.collect_set(number).alias("months"))
    first = F.array_min("months")
    active = months.select(first.alias("first"), F.explode(F.transform("months", lambda x: x - first)).alias("months_since"))
    counted = active.groupBy("first", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    # Everyone of a cohort ordered in its first month.
    size = F.max("customers").over(Window.partitionBy("first"))
    return counted.withColumn("cohort_size", size).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("customers").cast("bigint").alias("customers"),
        exact_ratio("customers", "cohort_size", 0, 0, 2, factor=100).alias("retention_pct"),
    )
