"""Data-quality queries over the raw, silver and gold tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.defaults import AS_OF_TS, FRESHNESS_ERROR_HOURS, FRESHNESS_WARN_HOURS
from commerce_lake.functions.exprs import MICROS_PER_HOUR, elapsed_micros, ts_lit
from commerce_lake.operators import quality as q
from commerce_lake.plans.lake import Lake
from commerce_lake.sources.tables import KEY_COLUMNS, RAW_TABLES

# Expected ranges of the daily revenue mart.
DAILY_REVENUE_BOUNDS = (("total_revenue", 0, 1_000_000), ("order_count", 1, 10_000))
DAILY_REVENUE_ROWS = (1, 365)


def order_contract_failures(spark: SparkSession, root: str) -> DataFrame:
    return q.order_contract_failures(Lake(spark, root).raw.shop_orders)


def product_contract_failures(spark: SparkSession, root: str) -> DataFrame:
    return q.product_contract_failures(Lake(spark, root).raw.shop_products)


def inventory_contract_failures(spark: SparkSession, root: str) -> DataFrame:
    return q.inventory_contract_failures(Lake(spark, root).raw.stock_counts)


def quality_log_rows(spark: SparkSession, root: str, run_id: str = "adhoc") -> DataFrame:
    return q.quality_log_rows(order_contract_failures(spark, root), "orders", run_id)


def null_value_counts(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return q.union_all([q.null_counts(lake.raw.read(t), t) for t in RAW_TABLES])


def duplicate_key_values(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return q.union_all(
        [q.duplicate_values(lake.raw.read(t), t, c) for t, c in KEY_COLUMNS.items()]
    )


def status_value_violations(spark: SparkSession, root: str) -> DataFrame:
    return q.status_violations(Lake(spark, root).raw.shop_orders)


def orphan_order_items(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return q.orphan_lines(lake.items, lake.orders)


def daily_revenue_range_check(spark: SparkSession, root: str) -> DataFrame:
    return q.range_checks(Lake(spark, root).daily_revenue, DAILY_REVENUE_BOUNDS)


def daily_revenue_row_count_check(spark: SparkSession, root: str) -> DataFrame:
    return q.row_count_check(Lake(spark, root).daily_revenue, *DAILY_REVENUE_ROWS)


def _constraint_row(table: str, name: str, failing) -> DataFrame:
    return failing.select(
        F.lit(table).alias("table_name"),
        F.lit(name).alias("constraint_name"),
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
    )


def _row_checks(df: DataFrame, table: str, checks: list[tuple[str, object]]) -> DataFrame:
    """Several per-row constraints of one table from a single aggregate."""
    agg = df.agg(*[F.count_if(pred).alias(f"c{i}") for i, (_, pred) in enumerate(checks)])
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("constraint_name"), F.col(f"c{i}").alias("n"))
                for i, (name, _) in enumerate(checks)
            ]
        )
    )
    return agg.select(rows.alias("r")).select(
        F.lit(table).alias("table_name"),
        "r.constraint_name",
        F.col("r.n").cast("bigint").alias("failing_rows"),
    )


def _reference(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    missing = child.filter(F.col(col).isNotNull()).join(
        parent.select(F.col(key).alias(col)).distinct(), col, "left_anti"
    )
    return missing.agg(F.count(F.lit(1)).alias("failing_rows"))


def source_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the source tables' keys, uniqueness, references, not-null,
    positivity and length limits (one row per table and constraint)."""
    raw = Lake(spark, root).raw
    customers, orders = raw.shop_customers, raw.shop_orders
    items, products = raw.shop_order_items, raw.shop_products

    def null(c):
        return F.col(c).isNull()

    def longer(c, n):
        return F.length(c) > n

    frames = [
        _constraint_row("shop_customers", "customer_id_unique", q.repeated_value_rows(customers, "customer_id")),
        _constraint_row("shop_customers", "email_unique", q.repeated_value_rows(customers, "email")),
        _row_checks(customers, "shop_customers", [
            ("email_not_null", null("email")),
            ("first_name_not_null", null("first_name")),
            ("last_name_not_null", null("last_name")),
            ("email_length_255", longer("email", 255)),
            ("first_name_length_100", longer("first_name", 100)),
            ("last_name_length_100", longer("last_name", 100)),
            ("city_length_100", longer("city", 100)),
            ("country_length_100", longer("country", 100)),
            ("segment_length_50", longer("segment", 50)),
        ]),
        _constraint_row("shop_orders", "order_id_unique", q.repeated_value_rows(orders, "order_id")),
        _row_checks(orders, "shop_orders", [("status_not_null", null("status"))]),
        _constraint_row("shop_orders", "customer_id_reference",
                        _reference(orders, "customer_id", customers, "customer_id")),
        _constraint_row("shop_order_items", "item_id_unique", q.repeated_value_rows(items, "item_id")),
        _row_checks(items, "shop_order_items", [
            ("quantity_not_null", null("quantity")),
            ("unit_price_not_null", null("unit_price")),
            ("quantity_positive", F.col("quantity") <= 0),
        ]),
        _constraint_row("shop_order_items", "order_id_reference",
                        _reference(items, "order_id", orders, "order_id")),
        _constraint_row("shop_products", "product_id_unique", q.repeated_value_rows(products, "product_id")),
        _row_checks(products, "shop_products", [
            ("title_not_null", null("title")),
            ("title_length_500", longer("title", 500)),
            ("category_length_100", longer("category", 100)),
        ]),
    ]
    return q.union_all(frames)


def orders_source_freshness(
    spark: SparkSession, root: str, as_of: datetime = AS_OF_TS
) -> DataFrame:
    """How old the newest order update is; warn after 12 h, error after 25 h."""
    orders = Lake(spark, root).raw.shop_orders
    newest = orders.agg(F.max("updated_at").alias("max_loaded_at"))
    age = elapsed_micros(ts_lit(as_of), F.col("max_loaded_at")) / F.lit(float(MICROS_PER_HOUR))
    return newest.select(
        F.lit("orders").alias("source_name"),
        "max_loaded_at",
        age.alias("age_hours"),
    ).select(
        "source_name",
        "max_loaded_at",
        "age_hours",
        F.when(F.col("age_hours").isNull() | (F.col("age_hours") > FRESHNESS_ERROR_HOURS), "error")
        .when(F.col("age_hours") > FRESHNESS_WARN_HOURS, "warn")
        .otherwise("pass")
        .alias("status"),
    )
