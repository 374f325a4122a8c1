"""Hand-worked cases of the analyses of orders, customers and products.

All rows are made up for the tests; days are days of January 2026.
"""

import os
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from commerce_lake.operators import customers, funnel, order_history, products
from commerce_lake.plans import analysis
from commerce_lake.plans.lake import Lake

def versions(spark, rows):
    """Order versions: (order, status, total, day made, day updated, day extracted)."""
    made = spark.createDataFrame(rows, "order_id string, status string, total_amount double, made int, updated int, extracted int")
    at = lambda x: F.timestamp_micros((F.lit(1767225600) + F.col(x).cast("long") * 86400 - 86400) * 1_000_000)
    return made.select("order_id", "status", F.col("total_amount").cast("decimal(12,2)"), at("made").alias("created_at"), at("updated").alias("updated_at"), at("extracted").alias("_ingested_at"))


def test_a_status_that_returns_opens_a_new_period(spark):
    rows = [("a", "open", 1.0, 1, 1, 1), ("a", "open", 2.0, 1, 2, 2), ("a", None, 2.0, 1, 3, 3), ("a", None, 2.0, 1, 4, 9), ("a", "open", 2.0, 1, 5, 5),
            ("a", "late", 2.0, 1, 5, 4), ("a", "open", 2.0, 1, 5, 5), ("a", "lost", 2.0, 1, None, 6), ("b", "sent", 1.0, 1, 7, 7)]
    found = order_history.status_history(versions(spark, rows).repartition(4)).collect()
    periods = sorted((x.order_id, x.valid_from.day, x.valid_to and x.valid_to.day, x.status, x.is_current) for x in found)
    assert periods == [("a", 1, 3, "open", False), ("a", 3, 5, None, False), ("a", 5, None, "open", True), ("b", 7, None, "sent", True)]


def test_restated_revenue(spark):
    rows = [("a", "open", 10.0, 1, 1, 1), ("a", "open", 12.0, 1, 2, 3), ("b", "open", 5.0, 1, 1, 3), ("a", "open", 9.0, 1, 1, 4),
            ("b", "open", 5.0, 2, 3, 5), ("b", "open", 0.0, 2, 4, 6), ("b", "open", 7.0, 2, 3, 7)]
    found = order_history.revenue_restatements(versions(spark, rows)).collect()
    figures = sorted((x.order_date.day, x.known_on.day, x.order_count, float(x.total_revenue), float(x.revenue_change)) for x in found)
    assert figures == [(1, 1, 1, 10.0, 10.0), (1, 3, 2, 17.0, 7.0), (1, 5, 1, 12.0, -5.0), (2, 5, 1, 5.0, 5.0), (2, 6, 0, 0.0, -5.0)]


def test_findings_between_silver_and_source(spark):
    silver = spark.createDataFrame([("gone", "open", 1), ("same", None, 2), ("status", "Open", 3), ("total", "open", 4), ("unheard", "open", 5)], "order_id string, status string, total int")
    state = [("gone", "d", None, None), ("same", "u", None, 2), ("status", "u", "open", 3), ("total", "u", "open", None), ("missing", "c", "open", 6), ("free", "c", "open", 0), ("both", "d", None, None), (None, "c", "open", 1)]
    state = spark.createDataFrame(state, "_key string, _op string, status string, total_amount int")
    found = order_history.reconcile_orders(silver.withColumnRenamed("total", "total_amount"), state).collect()
    assert {x.order_id: tuple(x)[1:] for x in found} == {
        "gone": ("deleted", "open", None, 1, None), "status": ("differs", "Open", "open", 3, 3),
        "total": ("differs", "open", "open", 4, None), "missing": ("missing", None, "open", None, 6),
    }


def silver_orders(spark, rows):
    """(order, customer, date, total, cancelled)"""
    rows = [(*x[:3], Decimal(x[3]), x[4]) for x in rows]
    return spark.createDataFrame(rows, "order_id string, customer_id string, order_date date, total_amount decimal(12,2), is_cancelled boolean")


def test_customers_and_their_return(spark):
    D = Decimal
    day = lambda month, day_=5, year=2026: date(year, month, day_)
    rows = [("1", "a", day(12, year=2025), D(10), False), ("2", "a", day(2), D(5), False), ("3", "a", day(2, 9), D("0.01"), False), ("4", "b", day(12, year=2025), D(3), False),
            ("5", "b", day(1), D(9), True), ("6", None, day(1), D(9), False), ("7", "c", None, D(1), False), ("8", "x", day(2), D(4), False)]
    orders = silver_orders(spark, rows)
    found = [(x.cohort_month, x.months_since, x.cohort_size, x.customers, str(x.retention_pct)) for x in customers.cohort_retention(orders).collect()]
    assert sorted(found) == [(day(12, 1, 2025), 0, 2, 2, "100.00"), (day(12, 1, 2025), 2, 2, 1, "50.00"), (day(2, 1), 0, 1, 1, "100.00")]
    people = spark.createDataFrame([(x, "same@x", None, None) for x in "abcd"], "customer_id string, email string, segment string, country string")
    found = {x.customer_id: tuple(x)[4:] for x in customers.customer_summary(people, orders).collect()}
    assert found == {
        "a": (3, 0, D("15.01"), D("5.00"), day(12, year=2025), day(2, 9)), "b": (1, 1, D(3), D(3), day(12, year=2025), day(12, year=2025)),
        "c": (1, 0, D(1), D(1), None, None), "d": (0, 0, D(0), None, None, None),
    }


def test_every_order_gets_one_traffic_source(spark):
    at = lambda k: f"2026-01-01 00:00:{k:02d}"
    events = [(1, "s", "page_view", at(1), "mail", None), (2, "s", "purchase_complete", at(5), "ads", "1"), (3, "t", "purchase_complete", at(4), None, "1"),
              (4, "u", "purchase_complete", at(9), "ads", "2"), (5, None, "purchase_complete", at(1), "ads", "3"), (4, "u", "purchase_complete", at(9), "ads", "2")]
    events = spark.createDataFrame(events, "record_offset long, session_id string, event_type string, t string, source string, text_order_id string")
    events = events.select("*", F.col("t").cast("timestamp").alias("event_ts"), F.struct(F.col("source").alias("traffic_source")).alias("properties"))
    orders = silver_orders(spark, [(str(k), "a", date(2026, 1, 1), k, k == 4) for k in range(1, 6)])
    found = funnel.revenue_by_traffic_source(events, orders).collect()
    assert Counter((x.attributed, x.traffic_source, x.orders, int(x.revenue)) for x in found) == Counter([(True, None, 1, 1), (True, "ads", 1, 2), (False, None, 2, 8)])


def lines(spark, rows):
    """(order, product)"""
    return spark.createDataFrame(rows, "order_id string, product_id string")


@pytest.mark.parametrize("block", [2, 500])
def test_pairs_equal_counting_them_one_by_one(spark, block):
    baskets = {str(k): {str(k * m % 17) for m in range(1, 2 + k % 9)} for k in range(60)}
    rows = [(o, p) for o, basket in baskets.items() for p in basket for _ in range(1 + int(p) % 2)] + [("0", None)]
    orders = silver_orders(spark, [(o, "a", None, 1, o == "7") for o in baskets])
    del baskets["7"]
    found = products.bought_together(lines(spark, rows), orders, block).collect()
    pairs, single = Counter(), Counter()
    for basket in baskets.values():
        single.update(basket)
        pairs.update(combinations(sorted(basket), 2))
    assert {(x.product_a, x.product_b): (x.orders_together, x.orders_a, x.orders_b) for x in found} == {(a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    assert all(abs(x.lift - x.orders_together * len(baskets) / (x.orders_a * x.orders_b)) < 1e-9 for x in found)


def test_an_order_of_5000_products(spark):
    items = spark.range(5000).select(F.lit("big").alias("order_id"), F.col("id").cast("string").alias("product_id"))
    found = products.bought_together(items, silver_orders(spark, [("big", "a", None, 1, False)]))
    assert tuple(found.agg(F.count("*"), F.sum("orders_together"), F.max("lift")).first()) == (5000 * 4999 // 2, 5000 * 4999 // 2, 1.0)


def test_forecast_is_close_and_reads_only_the_past(spark):
    root, start = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), date(2026, 8, 30)
    found = {(x.product_id, x.date): x.units_forecast for x in analysis.demand_forecast(spark, root).collect()}
    lake = Lake(spark, root)
    sold = defaultdict(int)
    for x in lake.items.join(lake.orders.filter("not is_cancelled"), "order_id").select("product_id", "order_date", "quantity").collect():
        if x.product_id and x.order_date:
            sold[x.product_id, x.order_date] += x.quantity
    known = {p for p, d in sold if d < start}
    assert set(found) == {(p, start + timedelta(k)) for p in known for k in range(14)}
    assert min(found.values()) >= 0
    means = {p: sum(sold.get((p, start - timedelta(k)), 0) for k in range(1, 29)) / 28 for p in known}
    error = lambda guess: sum((guess(p, d) - sold.get((p, d), 0)) ** 2 for p, d in found)
    assert error(lambda p, d: found[p, d]) < 1.05 * error(lambda p, d: means[p])
    past = spark.createDataFrame([(d, p, n) for (p, d), n in sold.items() if d < start], "date date, product_id string, units int")
    again = products.demand_forecast(past, start, 14).collect()
    assert {(x.product_id, x.date): x.units_forecast for x in again} == found
