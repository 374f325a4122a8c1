"""Marts kept from differences equal marts built from all rows."""

import os

import pytest
from pyspark.sql import functions as F

from commerce_lake.operators import marts, silver
from commerce_lake.sources.tables import read_table, schema_of
from commerce_lake.streaming import sales_marts
from tests.compare import normalize


def parts(rows, count, seed):
    """The rows dealt over batches; one row may come in two of them."""
    dealt = rows.withColumn("_b", F.pmod(F.xxhash64(*rows.columns, F.lit(seed)), F.lit(count)))
    return [dealt.filter((F.col("_b") == k) | (F.col("_b") == k - 1) & (F.pmod(F.xxhash64(*rows.columns), F.lit(9)) == 0)).drop("_b") for k in range(count)]


def both_marts(spark, root, products):
    return [normalize(x.collect()) for x in (sales_marts.current_categories(spark, root, products), sales_marts.current_revenue(spark, root))]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_any_batches_equal_a_full_build(spark, which, scratch_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    orders, items, products = (read_table(spark, tables, x) for x in ("shop_orders", "shop_order_items", "shop_products"))
    products = silver.clean_products(products)
    orders_parts, items_parts = parts(orders, 4, 1), parts(items, 4, 2)[::-1]
    for number, batch in enumerate(zip(orders_parts, items_parts)):
        sales_marts.apply_batch(*batch, scratch_dir, number, snapshot_every=2)
        if number == 1:
            seen = [a.unionByName(b) for a, b in (orders_parts[:2], items_parts[:2])]
            full = silver.clean_orders(seen[0])
            expected = marts.category_performance(silver.clean_order_items(seen[1]), full, products), marts.daily_revenue(full)
            assert both_marts(spark, scratch_dir, products) == [normalize(x.collect()) for x in expected]
    full = silver.clean_orders(orders)
    expected = marts.category_performance(silver.clean_order_items(items), full, products), marts.daily_revenue(full)
    expected = [normalize(x.collect()) for x in expected]
    assert both_marts(spark, scratch_dir, products) == expected
    sales_marts.apply_batch(orders_parts[3], items_parts[3], scratch_dir, 3, snapshot_every=2)  # the last batch again
    assert both_marts(spark, scratch_dir, products) == expected


def test_a_line_that_changes_its_order_and_an_order_that_moves(spark, scratch_dir):
    # made-up rows: times are days of January 2026
    at = lambda day: f"2026-01-{day:02d} 00:00:00"

    def orders(*rows):
        made = [(i, status, total, at(created), at(updated), at(updated)) for i, status, total, created, updated in rows]
        return _typed(spark, "shop_orders", made, ["order_id", "status", "total_amount", "created_at", "updated_at", "_ingested_at"])

    def items(*rows):
        made = [(i, order, "p", n, 2, 2 * n, at(created), at(created)) for i, order, n, created in rows]
        return _typed(spark, "shop_order_items", made, ["item_id", "order_id", "product_id", "quantity", "unit_price", "line_total", "created_at", "_ingested_at"])

    products = _typed(spark, "shop_products", [("p", "toys", 3)], ["product_id", "category", "price"])

    def sold():
        found = sales_marts.current_categories(spark, scratch_dir, products).collect()
        return sorted((x.date.day, x.order_count, x.units_sold, float(x.revenue)) for x in found)

    steps = [
        (orders(), items(("i", "a", 3, 5)), []),
        (orders(("a", "pending", 9, 1, 1), ("b", "pending", 9, 2, 2)), items(), [(1, 1, 3, 6.0)]),
        (orders(), items(("i", "b", 4, 6)), [(2, 1, 4, 8.0)]),
        (orders(("a", "shipped", 9, 1, 3), ("b", "shipped", 9, 4, 5)), items(("j", "a", 1, 7)), [(1, 1, 1, 2.0), (4, 1, 4, 8.0)]),
        (orders(("b", "cancelled", 9, 4, 8), ("a", "shipped", 0, 1, 9)), items(), []),
        (orders(("b", "pending", 5, 4, 7)), items(), []),
    ]
    for number, (new_orders, new_items, expected) in enumerate(steps):
        sales_marts.apply_batch(new_orders, new_items, scratch_dir, number, snapshot_every=3)
        assert sold() == expected, number


def _typed(spark, table, rows, names):
    schema = schema_of(table)
    made = spark.createDataFrame([tuple(map(str, x)) for x in rows], ", ".join(f"`{x}` string" for x in names))
    return made.select(*((F.col(x.name) if x.name in names else F.lit(None)).cast(x.dataType).alias(x.name) for x in schema))
