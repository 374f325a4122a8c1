"""Hand-worked cases for the cleaning rules, marts, reports and contracts.

Inputs are small frames built here; expected values are worked out by hand
from the rules each function documents.
"""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from commerce_lake.operators import funnel, marts, monitoring, quality, reports, silver
from commerce_lake.operators import increments as inc
from commerce_lake.sources import changes as cdc
from commerce_lake.sources import clickstream

ORDERS = (
    "order_id string, customer_id string, status string, currency string, "
    "subtotal decimal(12,2), discount_amount decimal(12,2), tax_amount decimal(12,2), "
    "shipping_amount decimal(12,2), total_amount decimal(12,2), created_at timestamp, "
    "updated_at timestamp, _ingested_at timestamp"
)
ITEMS = (
    "item_id string, order_id string, product_id string, quantity int, unit_price decimal(10,2), "
    "line_total decimal(12,2), created_at timestamp, _ingested_at timestamp"
)
PRODUCTS = (
    "product_id string, title string, category string, price decimal(10,2), description string, "
    "image_url string, rating decimal(3,2), rating_count int, created_at timestamp, updated_at timestamp"
)
COUNTS = (
    "file_date date, sku_id string, product_name string, product_id string, warehouse_id string, "
    "quantity_on_hand int, reorder_point int, last_count_date date, supplier_code string"
)


def ts(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def order(oid, total, created=ts(2024, 1, 1), updated=ts(2024, 1, 1), status="delivered",
          ingested=ts(2024, 1, 3), customer="c1"):
    return (oid, customer, status, "USD", None, None, None, None,
            None if total is None else D(str(total)), created, updated, ingested)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


# cleaning
def test_newest_version_decides_and_older_valid_rows_do_not_return(spark):
    rows = [order("o1", "10.00", updated=ts(2024, 1, 1)), order("o1", "0.00", updated=ts(2024, 1, 2))]
    assert silver.clean_orders(orders_df(spark, rows)).count() == 0


def test_null_update_time_counts_as_newest(spark):
    rows = [order("o1", "10.00", updated=ts(2024, 1, 5)), order("o1", "20.00", updated=None)]
    out = silver.clean_orders(orders_df(spark, rows)).collect()
    assert [r.total_amount for r in out] == [D("20.00")]


def test_order_date_is_the_utc_date(spark):
    # 23:30 at UTC-05:00 on 1 January is 04:30 UTC on 2 January
    rows = [order("o1", "5.00", created=datetime.fromisoformat("2024-01-01T23:30:00-05:00"))]
    out = silver.clean_orders(orders_df(spark, rows)).first()
    assert out.order_date == date(2024, 1, 2)
    assert out.subtotal == D("0.00") and out.shipping_amount == D("0.00")


def test_status_flags_are_exact_and_null_is_false(spark):
    rows = [order("a", "1.00", status="Delivered"), order("b", "1.00", status=None),
            order("c", "1.00", status="cancelled")]
    out = {r.order_id: (r.is_completed, r.is_cancelled) for r in silver.clean_orders(orders_df(spark, rows)).collect()}
    assert out == {"a": (False, False), "b": (False, False), "c": (False, True)}


def test_dedup_ignores_input_order(spark):
    rows = [order("o1", str(t), updated=ts(2024, 1, 1), ingested=ts(2024, 1, 2, t)) for t in range(1, 9)]
    a = silver.clean_orders(orders_df(spark, rows)).collect()
    b = silver.clean_orders(orders_df(spark, list(reversed(rows))).repartition(3)).collect()
    assert a == b and a[0].total_amount == D("8.00")


def test_inventory_keeps_dated_count_and_flags_negative(spark):
    rows = [
        (date(2024, 1, 2), "S1", "P", "1", "W", -7, 10, date(2024, 1, 1), "X"),
        (date(2024, 1, 3), "S1", "P", "1", "W", 9, None, None, "X"),
    ]
    out = silver.clean_inventory(spark.createDataFrame(rows, COUNTS)).collect()
    assert [(r.quantity_on_hand, r.had_negative_quantity, r.reorder_point) for r in out] == [(0, True, 10)]


# marts
def test_daily_revenue_rolling_mean_and_growth(spark):
    rows = [
        order("order-1", "150.00", created=ts(2024, 1, 1), updated=ts(2024, 1, 2)),
        order("order-2", "89.99", created=ts(2024, 1, 2), updated=ts(2024, 1, 2), status="pending"),
        order("order-3", "230.50", created=ts(2024, 1, 3), updated=ts(2024, 1, 3), status="shipped"),
    ]
    out = marts.daily_revenue(silver.clean_orders(orders_df(spark, rows))).orderBy("date").collect()
    assert [r.revenue_7day_avg for r in out] == [D("150.00"), D("120.00"), D("156.83")]
    assert [r.revenue_growth_pct for r in out] == [None, D("-40.01"), D("156.14")]


def test_daily_revenue_mean_is_rounded_once(spark):
    # 10,000 orders of 1.01 and 10,001 of 1.00: the mean is 1.004999..., so 1.00
    rows = [order(f"a{i}", "1.01") for i in range(10_000)] + [order(f"b{i}", "1.00") for i in range(10_001)]
    out = marts.daily_revenue(silver.clean_orders(orders_df(spark, rows))).first()
    assert out.avg_order_value == D("1.00")


def test_previous_revenue_steps_over_rows_not_days(spark):
    rows = [order("a", "10.00", created=ts(2024, 1, 1)), order("b", "30.00", created=ts(2024, 1, 10))]
    out = marts.daily_revenue(silver.clean_orders(orders_df(spark, rows))).orderBy("date").collect()
    assert out[1].prev_day_revenue == D("10.00") and out[1].revenue_growth_pct == D("200.00")


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, o, p, q, D(u), D(u) * q, ts(2024, 1, 1), ts(2024, 1, 2)) for i, o, p, q, u in rows], ITEMS
    )


def _products(spark, rows):
    return spark.createDataFrame(
        [(p, f"T{p}", c, D(price), "", "", None, None, ts(2023, 1, 1), ts(2023, 1, 1)) for p, c, price in rows],
        PRODUCTS,
    )


def test_category_share_counts_lines_and_drops_unknown_products(spark):
    o = silver.clean_orders(orders_df(spark, [order("o1", "50.00")]))
    items = silver.clean_order_items(_lines(spark, [("i1", "o1", "p1", 1, "10.00"), ("i2", "o1", "p1", 2, "5.00"),
                                                    ("i3", "o1", "zz", 1, "7.00")]))
    prods = silver.clean_products(_products(spark, [("p1", "toys", "10.00")]))
    out = marts.category_performance(items, o, prods).collect()
    assert [(r.order_count, r.units_sold, r.revenue, r.revenue_share_pct) for r in out] == [
        (2, 3, D("20.00"), D("100.00"))
    ]


def test_cancelled_orders_count_only_in_daily_revenue(spark):
    o = silver.clean_orders(orders_df(spark, [order("o1", "50.00", status="cancelled")]))
    items = silver.clean_order_items(_lines(spark, [("i1", "o1", "p1", 1, "10.00")]))
    prods = silver.clean_products(_products(spark, [("p1", "toys", "10.00")]))
    assert marts.daily_revenue(o).first().order_count == 1
    assert marts.category_performance(items, o, prods).count() == 0
    assert marts.top_products(items, o, prods).count() == 0


def test_rank_ties_leave_a_gap_and_mean_price_is_unweighted(spark):
    o = silver.clean_orders(orders_df(spark, [order("o1", "50.00")]))
    items = silver.clean_order_items(_lines(spark, [
        ("i1", "o1", "a", 3, "10.00"), ("i2", "o1", "b", 1, "30.00"), ("i3", "o1", "c", 1, "10.00"),
        ("i4", "o1", "d", 1, "10.00"), ("i5", "o1", "d", 9, "20.00"),
    ]))
    prods = silver.clean_products(_products(spark, [("a", "x", "1.00")]))
    out = {r.product_id: r for r in marts.top_products(items, o, prods).collect()}
    assert (out["a"].rank, out["b"].rank, out["c"].rank) == (2, 2, 4)
    assert out["d"].avg_selling_price == D("15.00") and out["d"].rank == 1
    assert out["b"].product_name is None


def test_velocity_window_and_days_of_stock(spark):
    as_of = date(2024, 3, 31)
    o = silver.clean_orders(orders_df(spark, [
        order("in", "9.00", created=ts(2024, 3, 1)),      # 30 days before: counts
        order("out", "9.00", created=ts(2024, 2, 29)),    # 31 days before: does not
        order("d2", "9.00", created=ts(2024, 3, 10)), order("d3", "9.00", created=ts(2024, 3, 20)),
    ]))
    items = silver.clean_order_items(_lines(spark, [
        ("i1", "in", "p", 4, "1.00"), ("i2", "out", "p", 100, "1.00"),
        ("i3", "d2", "p", 3, "1.00"), ("i4", "d3", "p", 3, "1.00"),
    ]))
    v = marts.sales_velocity(items, o, as_of).first()
    assert (v.units_sold, v.selling_days, v.avg_daily_units_sold) == (10, 3, D("3.33"))
    inv = spark.createDataFrame(
        [(date(2024, 3, 30), "S", "P", "p", "W", 1000, 10, date(2024, 3, 30), "X")], COUNTS
    )
    h = marts.inventory_health(silver.clean_inventory(inv), marts.sales_velocity(items, o, as_of)).first()
    assert h.days_of_stock == D("300.3")


def test_stock_status_boundaries(spark):
    rows = [(date(2024, 1, 1), f"S{q}", "P", "p", "W", q, 10, date(2024, 1, 1), "X") for q in (0, 9, 10, 30, 31)]
    empty = spark.createDataFrame([], "product_id string, avg_daily_units_sold decimal(18,2)")
    out = {r.quantity_on_hand: r.status_flag for r in
           marts.inventory_health(silver.clean_inventory(spark.createDataFrame(rows, COUNTS)), empty).collect()}
    assert out == {0: "out_of_stock", 9: "low_stock", 10: "healthy", 30: "healthy", 31: "overstock"}


# reports
def _daily(spark, rows):
    return spark.createDataFrame(
        [(d, D(r), n, D(a)) for d, r, n, a in rows],
        "date date, total_revenue decimal(18,2), order_count bigint, avg_order_value decimal(18,2)",
    )


def test_summary_of_an_empty_mart_is_one_row_of_zeros(spark):
    out = reports.revenue_summary(_daily(spark, []), date(2024, 2, 10)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.total_revenue_mtd, r.order_count_mtd, r.aov, r.revenue_growth_pct) == (D("0.00"), 0, 0.0, None)


def test_equal_months_give_zero_growth(spark):
    d = _daily(spark, [(date(2024, 1, 5), "100.00", 2, "50.00"), (date(2024, 2, 3), "100.00", 4, "25.00")])
    r = reports.revenue_summary(d, date(2024, 2, 10)).first()
    assert r.revenue_growth_pct == D("0.00") and r.aov == 25.0


def test_report_parameters_are_bounded(spark):
    d = _daily(spark, [])
    with pytest.raises(ValueError):
        reports.recent_revenue(d, date(2024, 1, 1), 0)
    with pytest.raises(ValueError):
        reports.recent_revenue(d, date(2024, 1, 1), 366)
    with pytest.raises(ValueError):
        reports.top_n_products(d, 51)
    with pytest.raises(ValueError):
        reports.inventory_by_status(d, None, 501)


def test_recent_revenue_covers_days_plus_one_dates_newest_first(spark):
    d = _daily(spark, [(date(2024, 1, x), "1.00", 1, "1.00") for x in range(1, 32)])
    d = d.select("*", *[F.lit(None).cast("decimal(18,2)").alias(c) for c in
                       ("revenue_7day_avg", "prev_day_revenue", "revenue_growth_pct")])
    out = reports.recent_revenue(d, date(2024, 1, 31), 7).collect()
    assert [r.date.day for r in out] == list(range(31, 23, -1))


# contracts
def test_orders_contract_cases(spark):
    good = [order("order-1", "150.00"), order("order-2", "89.99", status="pending"),
            order("order-3", "230.50", status="shipped")]
    assert quality.order_contract_failures(orders_df(spark, good)).count() == 0
    cases = {
        "null customer": ([order("x", "1.00", customer=None)], ("customer_id", "not_null")),
        "returned": ([order("x", "1.00", status="returned")], ("status", "accepted_values")),
        "negative": ([order("x", "-50.00")], ("total_amount", "min_value")),
        "repeated id": ([order("x", "1.00"), order("x", "2.00")], ("order_id", "unique")),
        "null id": ([order(None, "1.00")], ("order_id", "not_null")),
    }
    for name, (rows, expected) in cases.items():
        got = {(r.column_name, r.check_name) for r in quality.order_contract_failures(orders_df(spark, rows)).collect()}
        assert expected in got, name
    neg = quality.order_contract_failures(orders_df(spark, [order("x", "-12.30")])).first()
    assert neg.failure_case == "-12.30"


def test_every_violation_of_a_row_is_listed(spark):
    rows = [order("x", None, customer=None, status=None), order("x", "-1.00")]
    out = quality.order_contract_failures(orders_df(spark, rows)).collect()
    assert len(out) == 2 + 3 + 1  # two unique, three not-null, one negative


def test_products_contract_cases(spark):
    rows = [("1", "A", "electronics", D("29.99")), ("2", "B", "jewelery", D("149.99")), ("3", "C", None, D("999.99"))]
    df = spark.createDataFrame(rows, "product_id string, title string, category string, price decimal(10,2)")
    assert quality.product_contract_failures(df).count() == 0
    zero = spark.createDataFrame([("1", "A", None, D("0.00"))], df.schema)
    assert quality.product_contract_failures(zero).first().check_name == "min_exclusive"
    untitled = spark.createDataFrame([("1", None, None, D("1.00"))], df.schema)
    assert quality.product_contract_failures(untitled).first().column_name == "title"


def test_inventory_contract_allows_negatives_and_repeats(spark):
    rows = [(date(2024, 1, 1), "S1", "P", "1", "W", -5, 10, date(2024, 1, 1), "X")] * 2
    assert quality.inventory_contract_failures(spark.createDataFrame(rows, COUNTS)).count() == 0
    missing = [(date(2024, 1, 1), None, "P", "1", "W", 5, 10, date(2024, 1, 1), "X")]
    assert quality.inventory_contract_failures(spark.createDataFrame(missing, COUNTS)).first().column_name == "sku_id"


# marks and monitoring
MARKS = "source_name string, last_run_at timestamp, last_watermark timestamp, updated_at timestamp"


def test_first_run_looks_back_ninety_days(spark):
    empty = spark.createDataFrame([], MARKS)
    assert inc.resolve_mark(empty, "orders", ts(2024, 4, 30)) == ts(2024, 1, 31)


def test_stored_mark_is_the_newest_write(spark):
    marks = spark.createDataFrame([
        ("orders", ts(2024, 1, 10), ts(2024, 1, 10), ts(2024, 1, 10)),
        ("orders", ts(2024, 1, 15), ts(2024, 1, 15, 12), ts(2024, 1, 15)),
        ("orders", ts(2024, 1, 16), ts(2024, 1, 1), None),
    ], MARKS)
    assert inc.resolve_mark(marks, "orders", ts(2024, 2, 1)) == ts(2024, 1, 15, 12)


def test_extract_is_strictly_after_the_mark(spark):
    rows = [order("at", "1.00", updated=ts(2024, 1, 15, 12)), order("after", "1.00", updated=ts(2024, 1, 15, 13))]
    customers = spark.createDataFrame([("c1", "a@x", "consumer")], "customer_id string, email string, segment string")
    out = inc.changed_orders(orders_df(spark, rows), customers, ts(2024, 1, 15, 12), ts(2024, 2, 1)).collect()
    assert [r.order_id for r in out] == ["after"] and out[0].customer_email == "a@x"


def test_freshness_status_is_decided_before_rounding(spark):
    as_of = ts(2024, 1, 2)
    ages = {"a": timedelta(hours=11.96), "b": timedelta(hours=12), "c": timedelta(hours=25)}
    marks = spark.createDataFrame([(s, as_of - a, as_of - a, as_of) for s, a in ages.items()], MARKS)
    out = {r.source_name: (r.hours_since_update, r.status) for r in monitoring.run_freshness(marks, as_of).collect()}
    assert out == {"a": (D("12.0"), "green"), "b": (D("12.0"), "amber"), "c": (D("25.0"), "red")}


def test_run_duration_rounds_to_whole_seconds(spark):
    events = spark.createDataFrame(
        [("r1", "orders", None, date(2024, 1, 1), ts(2024, 1, 1), ts(2024, 1, 1, 0, 0, 2, 600000),
          "success", 5, 5, None, None, None, ts(2024, 1, 1, 0, 0, 3))],
        "run_id string, source_name string, dag_id string, run_date date, started_at timestamp, "
        "finished_at timestamp, status string, rows_extracted int, rows_written int, error_message string, "
        "watermark_from timestamp, watermark_to timestamp, logged_at timestamp",
    )
    out = monitoring.recent_runs(monitoring.run_state(events), ts(2024, 1, 2)).first()
    assert out.duration_seconds == 3


# clickstream
def test_valid_blank_and_truncated_records(spark):
    # made-up clickstream values for the test
    recs = spark.createDataFrame([
        (1, 0, "s", '{"event_id":"e1","session_id":"s","event_type":"page_view","timestamp":"2024-01-01T10:00:00.000Z"}',
         ts(2024, 1, 1)),
        (2, 0, "s", "   ", ts(2024, 1, 1)),
        (3, 0, "s", '{"event_id":"e2","session_id":"s","timest', ts(2024, 1, 1)),
        (4, 0, "s", '{"event_id":"e3","session_id":"s","timestamp":"2024-13-41T25:61:00.000Z"}', ts(2024, 1, 1)),
    ], "record_offset bigint, record_partition int, record_key string, record_value string, received_at timestamp")
    assert [r.event_id for r in clickstream.accepted_events(recs).collect()] == ["e1"]
    assert {r.record_offset: r.reason for r in clickstream.rejected_records(recs).collect()} == {
        3: "malformed", 4: "bad_timestamp"
    }


def test_approximate_sessions_are_within_five_percent(spark, sf_small):
    from commerce_lake.plans.lake import Lake

    events = Lake(spark, sf_small).events
    exact = {r[0]: r[1] for r in events.filter(F.col("session_id").isNotNull())
             .groupBy(F.to_date("event_ts").alias("d")).agg(F.count_distinct("session_id")).collect()}
    approx = {r.date: r.sessions_estimate for r in funnel.daily_sessions_estimate(events).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - n) <= 0.05 * n for d, n in exact.items())


# change feed
def test_create_update_delete_then_replayed_update_leaves_no_row(spark):
    # made-up change records for the test
    def rec(offset, op, lsn, before, after):
        import json

        return (offset, "shopdb.source_data.orders", "o1",
                json.dumps({"before": before, "after": after, "op": op, "source": {"table": "orders", "lsn": lsn}}),
                ts(2024, 1, 1))

    row = {"order_id": "o1", "total_amount": "5.00", "created_at": "2024-01-01T00:00:00Z"}
    recs = [rec(1, "c", 10, None, row), rec(2, "u", 11, row, {**row, "total_amount": "6.00"}),
            rec(3, "d", 12, row, None), (4, "shopdb.source_data.orders", "o1", None, ts(2024, 1, 1)),
            rec(5, "u", 11, row, {**row, "total_amount": "6.00"})]
    df = spark.createDataFrame(recs, "record_offset bigint, topic string, record_key string, record_value string, received_at timestamp")
    state = cdc.apply_changes(None, cdc.decode_changes(df, cdc.ORDERS))
    assert cdc.current_rows(state, cdc.ORDERS).count() == 0
    assert state.first()._op == "d"


def test_validate_coerces_and_reports_bad_values(spark):
    df = spark.createDataFrame(
        [("o1", "c1", "pending", "12.5", "2024-01-01"), ("o2", "c1", "shipped", "abc", None)],
        "order_id string, customer_id string, status string, total_amount string, created_at string",
    )
    data, failures = quality.validate(
        df, quality.ORDERS_CONTRACT, {"total_amount": "decimal(12,2)", "created_at": "timestamp"}, ["order_id"]
    )
    assert data.count() == 2 and dict(data.dtypes)["total_amount"] == "decimal(12,2)"
    got = {(r.order_id, r.column_name, r.check_name) for r in failures.collect()}
    assert ("o2", "total_amount", "dtype") in got and ("o2", "created_at", "not_null") in got


def test_event_lines_decode_like_topic_records(spark, scratch_dir):
    import os

    path = os.path.join(scratch_dir, "events.jsonl")
    with open(path, "w") as f:  # made-up event lines for the test
        f.write('{"event_id":"e1","session_id":"s","event_type":"page_view","timestamp":"2024-01-01T10:00:00Z"}\n')
        f.write("\n")
        f.write('{"event_id":"e2",\n')
    records = clickstream.read_event_lines(spark, path)
    assert [r.event_id for r in clickstream.accepted_events(records).collect()] == ["e1"]
    assert [r.reason for r in clickstream.rejected_records(records).collect()] == ["malformed"]


def test_range_rank_equals_a_global_rank(spark):
    import random

    from pyspark.sql import Window

    from commerce_lake.functions.ranking import rank_desc

    rng = random.Random(7)
    # a third of the rows share one value; nulls and many small ties around it
    rows = [(i, 17 if i % 3 == 0 else rng.choice([None, *range(40)])) for i in range(2_000)]
    df = spark.createDataFrame(rows, "id int, v int")
    want = {r.id: r.rk for r in df.select("id", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("rk")).collect()}
    for ranges in (1, 7, 100):
        got = {r.id: r.rk for r in rank_desc(df, "v", "rk", ranges=ranges).collect()}
        assert got == want, ranges


def test_validate_reports_a_missing_required_column_once(spark):
    df = spark.createDataFrame([("1", "A", D("2.00"))], "product_id string, title string, price decimal(10,2)")
    _, failures = quality.validate(
        df, quality.PRODUCTS_CONTRACT, {}, ["product_id"], quality.PRODUCTS_REQUIRED_COLUMNS
    )
    assert [(r.column_name, r.check_name) for r in failures.collect()] == [("category", "column_in_dataframe")]


def test_surrounding_whitespace_does_not_make_a_record_malformed(spark):
    # made-up clickstream values for the test
    value = '\t{"event_id":"e1","session_id":"s","event_type":"page_view","timestamp":"2024-01-01T10:00:00Z"}\n'
    recs = spark.createDataFrame(
        [(1, 0, "s", value, ts(2024, 1, 1))],
        "record_offset bigint, record_partition int, record_key string, record_value string, received_at timestamp",
    )
    assert [r.event_id for r in clickstream.accepted_events(recs).collect()] == ["e1"]


def test_late_rows_take_the_mark_in_force_when_they_arrived(spark):
    marks = spark.createDataFrame([
        ("orders", ts(2024, 1, 2), ts(2024, 1, 1, 12), ts(2024, 1, 2)),
        ("orders", ts(2024, 1, 2), ts(2024, 1, 1, 18), ts(2024, 1, 2)),   # same instant: larger mark wins
        ("orders", ts(2024, 1, 5), ts(2024, 1, 4), ts(2024, 1, 5)),
        ("orders", ts(2024, 1, 9), ts(2024, 1, 1), None),                 # never in force
        ("events", ts(2024, 1, 3), ts(2024, 2, 1), ts(2024, 1, 3)),       # another source
    ], MARKS)
    rows = orders_df(spark, [
        order("early", "1.00", updated=ts(2024, 1, 1), ingested=ts(2024, 1, 1, 23)),   # before any mark
        order("tie", "1.00", updated=ts(2024, 1, 1, 18), ingested=ts(2024, 1, 3)),     # at the mark: late
        order("fresh", "1.00", updated=ts(2024, 1, 1, 19), ingested=ts(2024, 1, 3)),   # after the mark
        order("old", "1.00", updated=ts(2024, 1, 3), ingested=ts(2024, 1, 20)),        # open last interval
        order("nul", "1.00", updated=None, ingested=ts(2024, 1, 20)),
    ])
    late = inc.late_order_updates(rows, marks).select("order_id", F.unix_micros("mark_at_arrival"))
    micros = {"tie": ts(2024, 1, 1, 18), "old": ts(2024, 1, 4)}
    epoch = ts(1970, 1, 1)
    assert {r[0]: r[1] for r in late.collect()} == {
        k: (v - epoch) // timedelta(microseconds=1) for k, v in micros.items()
    }


def test_feed_pages_of_both_shapes_and_unusable_pages(spark):
    from commerce_lake.sources import feed

    # made-up feed pages for the test
    primary = '[{"id": 7, "title": "Lamp", "price": 9.5, "category": "home", "image": "i.png", "rating": {"rate": 4.2, "count": 10}}, {"id": 8, "title": "Cup", "price": 2.0, "rating": 3.9}]'
    fallback = '{"products": [{"id": 9, "title": "Mug", "price": 3.25, "thumbnail": "t.png", "rating": 4.5, "stock": 12}, {"id": 10}], "total": 2}'
    pages = spark.createDataFrame([
        ("p1", ts(2024, 1, 1), "primary", 200, primary),
        ("p2", ts(2024, 1, 1), "fallback", 200, fallback),
        ("p3", ts(2024, 1, 1), "primary", 204, ""),
        ("p4", ts(2024, 1, 1), "primary", 200, primary[:40]),
    ], "fetch_id string, fetched_at timestamp, endpoint string, http_status int, body string")
    rows = {r.product_id: r for r in feed.flatten_feed(pages).collect()}
    assert set(rows) == {"7", "8", "9", "10"}
    assert (rows["7"].rating_rate, rows["7"].rating_count, rows["7"].image_url) == (4.2, 10, "i.png")
    assert (rows["8"].rating_rate, rows["8"].rating_count, rows["8"].category) == (0.0, 0, None)
    assert (rows["9"].rating_rate, rows["9"].rating_count, rows["9"].image_url) == (4.5, 12, "t.png")
    assert (rows["10"].category, rows["10"].title, rows["10"].price, rows["10"].rating_count) == (
        "general", "", 0.0, 0
    )
    assert sorted(r.fetch_id for r in feed.failed_pages(pages).collect()) == ["p3", "p4"]
    conformed = {r.product_id: r for r in feed.conform_products(feed.flatten_feed(pages)).collect()}
    assert conformed["9"].price == D("3.25") and conformed["8"].rating == D("0.00")


RUN_EVENTS = (
    "run_id string, source_name string, dag_id string, run_date date, started_at timestamp, "
    "finished_at timestamp, status string, rows_extracted int, rows_written int, error_message string, "
    "watermark_from timestamp, watermark_to timestamp, logged_at timestamp"
)


def test_run_state_prefers_the_final_row_and_cuts_long_errors(spark):
    start, end = ts(2024, 1, 1), ts(2024, 1, 1, 0, 5)
    running = ("r1", "orders", None, date(2024, 1, 1), start, None, "running", None, None, None, None, None, end)
    failed = ("r1", "orders", None, date(2024, 1, 1), start, end, "failed", None, None, "x" * 3000, None, None, end)
    still_open = ("r2", "events", None, date(2024, 1, 1), start, end, "running", 5, 5, None, None, None, end)
    events = spark.createDataFrame([running, failed, failed, still_open], RUN_EVENTS)
    out = {r.run_id: r for r in monitoring.run_state(events).collect()}
    assert out["r1"].status == "failed" and len(out["r1"].error_message) == 2000
    assert (out["r1"].rows_extracted, out["r1"].rows_written) == (0, 0)
    assert out["r2"].finished_at is None


HEALTH = (
    "sku_id string, product_name string, product_id string, warehouse_id string, quantity_on_hand int, "
    "reorder_point int, days_of_stock decimal(18,1), status_flag string, avg_daily_units_sold decimal(18,2)"
)


def test_alerts_put_out_of_stock_first_then_fewest_days_unknown_first(spark):
    rows = [
        ("a", "A", "1", "W", 5, 10, D("2.0"), "low_stock", D("2.50")),
        ("b", "B", "1", "W", 0, 10, D("0.0"), "out_of_stock", D("2.50")),
        ("c", "C", "1", "W", 3, 10, None, "low_stock", D("0.00")),
        ("d", "D", "1", "W", 50, 10, D("20.0"), "overstock", D("2.50")),
        ("e", "E", "1", "W", 0, 10, None, "out_of_stock", D("0.00")),
    ]
    health = spark.createDataFrame(rows, HEALTH)
    assert [r.sku_id for r in reports.inventory_alerts(health).collect()] == ["e", "b", "c", "a"]
    assert [r.sku_id for r in reports.inventory_by_status(health, "low_stock", 1).collect()] == ["c"]
    assert reports.inventory_by_status(health, "Low_Stock").count() == 0


def test_top_n_cuts_by_rows_even_inside_a_tie(spark):
    top = spark.createDataFrame(
        [(1, "b", "B", "x", D("9.00"), 1, 1, D("9.00")), (1, "a", "A", "x", D("9.00"), 1, 1, D("9.00")),
         (3, None, None, None, D("1.00"), 1, 1, D("1.00"))],
        "rank bigint, product_id string, product_name string, category string, total_revenue decimal(18,2), "
        "units_sold bigint, order_count bigint, avg_selling_price decimal(18,2)",
    )
    assert [r.product_id for r in reports.top_n_products(top, 1).collect()] == ["a"]
    shares = {r.product_id: r for r in reports.share_of_leader(reports.top_n_products(top, 3)).collect()}
    assert shares[None].display_name is None and shares["b"].pct_of_leader == 100.0


def test_funnel_dates_sessions_by_their_first_event(spark):
    # made-up clickstream values for the test
    def rec(offset, session, etype, when, source="ads"):
        value = json.dumps({
            "event_id": f"e{offset}", "session_id": session, "event_type": etype,
            "timestamp": when, "properties": {"traffic_source": source},
        })
        return (offset, 0, session, value, ts(2024, 1, 3))

    recs = spark.createDataFrame([
        rec(1, "s1", "page_view", "2024-01-02T00:10:00Z"),
        rec(2, "s1", "add_to_cart", "2024-01-02T00:20:00Z"),
        rec(3, "s1", "session_start", "2024-01-01T23:50:00Z", "mail"),   # late record, earlier event
        rec(4, "s2", "purchase_complete", "2024-01-02T09:00:00Z"),
        rec(5, "s2", "Purchase_Complete", "2024-01-02T09:01:00Z"),       # other case does not count
        rec(6, "s3", "Page_View", "2024-01-02T10:00:00Z"),
    ], "record_offset bigint, record_partition int, record_key string, record_value string, received_at timestamp")
    events = clickstream.accepted_events(recs)
    out = {r.date: r for r in funnel.daily_funnel(events).collect()}
    assert set(out) == {date(2024, 1, 1), date(2024, 1, 2)}
    jan1, jan2 = out[date(2024, 1, 1)], out[date(2024, 1, 2)]
    assert (jan1.sessions, jan1.page_views, jan1.add_to_carts, jan1.cart_rate_pct) == (1, 1, 1, D("100.00"))
    assert (jan2.sessions, jan2.page_views, jan2.purchases, jan2.cvr_pct) == (2, 0, 1, D("50.00"))
    by_source = {(r.date, r.traffic_source): r.sessions for r in funnel.funnel_by_traffic_source(events).collect()}
    assert by_source == {(date(2024, 1, 1), "mail"): 1, (date(2024, 1, 2), "ads"): 2}


def test_change_rows_are_typed_from_their_text(spark):
    # made-up change records for the test
    after = {"item_id": "i1", "order_id": "o1", "product_id": "p1", "quantity": "3",
             "unit_price": "12.50", "line_total": "37.50", "created_at": "2024-01-01T10:00:00.000Z"}
    value = json.dumps({"before": None, "after": after, "op": "r", "source": {"table": "order_items", "lsn": 5}})
    other = json.dumps({"before": None, "after": {"order_id": "o1"}, "op": "c", "source": {"table": "orders", "lsn": 6}})
    df = spark.createDataFrame(
        [(1, "shopdb.source_data.order_items", "i1", value, ts(2024, 1, 1)),
         (2, "shopdb.source_data.orders", "o1", other, ts(2024, 1, 1)),
         (3, "shopdb.source_data.order_items", "i2", '{"before": null, "after": {"item_id"', ts(2024, 1, 1))],
        "record_offset bigint, topic string, record_key string, record_value string, received_at timestamp",
    )
    rows = cdc.current_rows(cdc.apply_changes(None, cdc.decode_changes(df, cdc.ORDER_ITEMS)), cdc.ORDER_ITEMS)
    r = rows.select("*", F.unix_micros("created_at").alias("micros")).first()
    assert (r.quantity, r.unit_price, r.line_total, r.last_lsn) == (3, D("12.50"), D("37.50"), 5)
    assert r.micros == (ts(2024, 1, 1, 10) - ts(1970, 1, 1)) // timedelta(microseconds=1)
    assert rows.count() == 1


def test_products_keep_the_newest_load_by_creation_time(spark):
    rows = [
        ("p1", "Old", "toys", D("5.00"), "", "", None, None, ts(2024, 1, 1), ts(2024, 3, 1)),
        ("p1", "New", "toys", D("6.00"), "", "", D("4.10"), 7, ts(2024, 2, 1), ts(2024, 2, 1)),
        ("p2", "Gone", "toys", D("3.00"), "", "", None, None, ts(2024, 1, 1), ts(2024, 1, 1)),
        ("p2", "Free", "toys", D("0.00"), "", "", None, None, ts(2024, 2, 1), ts(2024, 2, 1)),
        ("p3", "Undated", "Toys ", D("2.00"), "", "", None, None, None, ts(2024, 1, 1)),
        ("p3", "Dated", "toys", D("2.00"), "", "", None, None, ts(2024, 2, 1), ts(2024, 2, 1)),
    ]
    out = {r.product_id: r for r in silver.clean_products(spark.createDataFrame(rows, PRODUCTS)).collect()}
    assert set(out) == {"p1", "p3"}
    assert (out["p1"].title, out["p1"].rating, out["p1"].rating_count) == ("New", D("4.10"), 7)
    assert (out["p3"].title, out["p3"].category, out["p3"].rating) == ("Undated", "Toys ", D("0.00"))


def test_order_lines_keep_the_newest_copy_then_filter(spark):
    def line(item, qty, created, ingested):
        return (item, "o1", "p1", qty, D("2.00"), D("2.00") * qty, created, ingested)

    rows = [
        line("i1", 2, ts(2024, 1, 1), ts(2024, 1, 1)),
        line("i1", 0, ts(2024, 1, 1), ts(2024, 1, 2)),     # later copy wins the tie, then fails
        line("i2", 1, ts(2024, 1, 5), ts(2024, 1, 5)),
        line("i2", 3, None, ts(2024, 1, 1)),               # null creation time counts as newest
        line("i3", -1, ts(2024, 1, 1), ts(2024, 1, 1)),
    ]
    out = {r.item_id: r.quantity for r in silver.clean_order_items(spark.createDataFrame(rows, ITEMS)).collect()}
    assert out == {"i2": 3}


def test_summary_in_january_compares_with_the_whole_previous_december(spark):
    d = _daily(spark, [
        (date(2023, 12, 1), "100.00", 1, "100.00"),
        (date(2023, 12, 31), "100.00", 1, "100.00"),
        (date(2024, 1, 1), "50.00", 2, "25.00"),
        (date(2024, 1, 2), "999.00", 1, "999.00"),   # after as_of: left out
    ])
    r = reports.revenue_summary(d, date(2024, 1, 1)).first()
    assert (r.total_revenue_mtd, r.order_count_mtd, r.aov, r.revenue_growth_pct) == (
        D("50.00"), 2, 25.0, D("-75.00")
    )
