"""Incremental loads: any split of increments and any replay give the full build."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from commerce_lake.operators import increments as inc
from commerce_lake.operators import silver
from commerce_lake.plans import refresh
from commerce_lake.sources.tables import read_table
from tests.compare import normalize


def test_increments_in_any_split_equal_one_build(spark, odd_root):
    orders = read_table(spark, odd_root, "shop_orders")
    full = normalize(silver.clean_orders(orders).collect())
    cuts = [datetime(2026, m, 1, tzinfo=timezone.utc) for m in (4, 6, 8)]
    t = F.col("_ingested_at")
    state = silver.latest_orders(orders.filter(t < F.lit(cuts[0])))
    bounds = cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = orders.filter(t >= F.lit(lo)) if hi is None else orders.filter((t >= F.lit(lo)) & (t < F.lit(hi)))
        state = inc.merge_order_versions(state, part)
        state = inc.merge_order_versions(state, part)  # a replayed increment changes nothing
    assert normalize(silver.finish_orders(state).collect()) == full


def test_insert_missing_is_idempotent(spark, odd_root):
    orders = read_table(spark, odd_root, "shop_orders")
    cut = datetime(2026, 6, 1, tzinfo=timezone.utc)
    target = orders.filter(F.col("_ingested_at") < F.lit(cut))
    incoming = orders.filter(F.col("_ingested_at") >= F.lit(cut))
    once = inc.insert_missing(target, incoming)
    twice = inc.insert_missing(once, incoming)
    assert normalize(once.collect()) == normalize(twice.collect())
    assert once.select("order_id").distinct().count() == orders.select("order_id").distinct().count()


def test_daily_refresh_blocks_gold_when_silver_checks_fail(spark, odd_root, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    steps = {r.step: r for r in refresh.daily_refresh(spark, odd_root, lake, tolerated=()).collect()}
    assert steps["ingest_orders"].status == "success"
    assert steps["check_silver"].status == "failed"
    assert steps["build_gold"].status == "skipped"
    runs = spark.read.parquet(os.path.join(lake, "ops", "run_events"))
    assert runs.filter("status = 'running'").count() == 4
    assert runs.filter("status = 'success'").count() == 4


def test_orders_ingest_rerun_adds_no_copy(spark, sf_small, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    as_of = datetime(2026, 9, 15, tzinfo=timezone.utc)
    run_date = datetime(2026, 9, 14).date()
    # the first run lands the batch and advances the mark
    refresh.ingest_orders(spark, sf_small, lake, run_date, as_of)
    first = spark.read.parquet(os.path.join(lake, "bronze", "orders")).count()
    marks = os.path.join(lake, "ops", "mark_updates")
    mark_rows = spark.read.parquet(marks).count()
    assert mark_rows == 1 and first > 0
    # a third run after the mark advanced extracts nothing new and keeps the mark
    refresh.ingest_orders(spark, sf_small, lake, run_date, as_of)
    assert spark.read.parquet(os.path.join(lake, "bronze", "orders")).count() == first
    assert spark.read.parquet(marks).count() == 1


def test_orders_batch_tried_again_a_day_later_lands_once(spark, sf_small, scratch_dir, monkeypatch):
    from datetime import date

    lake, as_of = os.path.join(scratch_dir, "lake"), datetime(2026, 9, 15, tzinfo=timezone.utc)

    def stopped(*_):
        raise RuntimeError("stopped before the mark was written")

    with monkeypatch.context() as patch:
        patch.setattr(refresh.sinks, "mark_write", stopped)
        assert refresh.ingest_orders(spark, sf_small, lake, date(2026, 9, 14), as_of).status == "failed"
    bronze = os.path.join(lake, "bronze", "orders")
    first = spark.read.parquet(bronze).count()
    assert refresh.ingest_orders(spark, sf_small, lake, date(2026, 9, 15), as_of).status == "success"
    assert spark.read.parquet(bronze).count() == first > 0


def test_failed_ingest_leaves_silver_alone(spark, odd_root, scratch_dir, monkeypatch):
    def broken(*_):
        raise RuntimeError("no records")

    monkeypatch.setattr(refresh.clickstream, "accepted_events", broken)
    lake = os.path.join(scratch_dir, "lake")
    steps = {r.step: r.status for r in refresh.daily_refresh(spark, odd_root, lake).collect()}
    assert (steps["ingest_events"], steps["build_silver"]) == ("failed", "skipped")
    assert not os.path.exists(os.path.join(lake, "silver"))


def test_suite_results_are_logged(spark, odd_root, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    results = refresh.quality_suite_run(spark, odd_root, lake=lake)
    logged = refresh.sinks.read_log(spark, lake, "check_results", refresh.sinks.CHECK_RESULT_COLUMNS)
    columns = ["check_name", "table_name", "column_name", "result", "failing_rows", "total_rows", "details"]
    assert normalize(logged.select(*columns).collect()) == normalize(results.select(*columns).collect())


def test_gold_refresh_writes_marts_and_logs_checks(spark, sf_small, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    results = refresh.gold_refresh(spark, sf_small, lake).collect()
    assert len(results) == 18 + 11 + 7
    for mart in ("daily_revenue", "category_performance", "top_products", "inventory_health"):
        assert spark.read.parquet(os.path.join(lake, "gold", mart)).count() > 0


def test_versioned_merges_equal_one_build_and_replays_change_nothing(spark, odd_root, scratch_dir):
    from commerce_lake.plans import loads

    orders = read_table(spark, odd_root, "shop_orders")
    root = os.path.join(scratch_dir, "orders_state")
    t = F.col("_ingested_at")
    cut1 = datetime(2026, 5, 1, tzinfo=timezone.utc)
    cut2 = datetime(2026, 8, 1, tzinfo=timezone.utc)
    first = orders.filter(t < F.lit(cut1))
    second = orders.filter((t >= F.lit(cut1)) & (t < F.lit(cut2)))
    third = orders.filter(t >= F.lit(cut2))
    assert loads.merge_order_increment(spark, root, first) == 0
    assert loads.merge_order_increment(spark, root, second) == 1
    before = normalize(loads.current_silver_orders(spark, root).collect())
    loads.merge_order_increment(spark, root, second)  # replay
    assert normalize(loads.current_silver_orders(spark, root).collect()) == before
    loads.merge_order_increment(spark, root, third)
    full = normalize(silver.clean_orders(orders).collect())
    assert normalize(loads.current_silver_orders(spark, root).collect()) == full


def test_append_missing_orders_twice_adds_nothing(spark, odd_root, scratch_dir):
    from commerce_lake.plans import loads

    orders = read_table(spark, odd_root, "shop_orders")
    path = os.path.join(scratch_dir, "orders_table")
    cut = datetime(2026, 6, 1, tzinfo=timezone.utc)
    orders.filter(F.col("_ingested_at") < F.lit(cut)).write.parquet(path)
    incoming = orders.filter(F.col("_ingested_at") >= F.lit(cut))
    added = loads.append_missing_orders(spark, path, incoming)
    assert added > 0
    assert loads.append_missing_orders(spark, path, incoming) == 0
    table = spark.read.parquet(path)
    assert table.select("order_id").distinct().count() == orders.select("order_id").distinct().count()


def test_reports_served_from_the_lake_equal_reports_from_raw(spark, sf_small, scratch_dir):
    from commerce_lake.plans import dashboard, served

    lake = os.path.join(scratch_dir, "lake")
    refresh.daily_refresh(spark, sf_small, lake)
    for name in ("recent_revenue", "revenue_summary", "recent_categories", "category_totals",
                 "top_n_products", "share_of_leader", "inventory_by_status", "inventory_alerts",
                 "dashboard_kpis", "revenue_trend"):
        from_lake = getattr(served, name)(spark, lake).collect()
        from_raw = getattr(dashboard, name)(spark, sf_small).collect()
        assert normalize(from_lake) == normalize(from_raw), name
    runs = served.recent_runs(spark, lake).collect()
    assert len(runs) == 4 and {r.status for r in runs} == {"success"}
    assert [r.source_name for r in served.data_staleness(spark, lake).collect()] == ["orders"]
    assert [r.source_name for r in served.run_freshness(spark, lake).collect()] == ["orders"]
    assert served.recent_quality(spark, lake).columns[0] == "result_id"


def test_bronze_reads_back_what_an_ingest_landed(spark, sf_small, scratch_dir):
    from commerce_lake.sources import sinks
    from commerce_lake.sources.tables import SCHEMAS

    lake = os.path.join(scratch_dir, "lake")
    refresh.ingest_orders(spark, sf_small, lake, datetime(2026, 9, 14).date(),
                          datetime(2026, 9, 15, tzinfo=timezone.utc))
    schema = SCHEMAS["shop_orders"].replace(", _ingested_at timestamp", "") + (
        ", customer_email string, customer_segment string, _ingested_at timestamp, "
        "_source string, _run_date string, batch_id string"
    )
    landed = sinks.read_bronze(spark, lake, "orders", schema)
    assert landed.count() > 0
    assert {tuple(r) for r in landed.select("year", "month", "day", "_run_date").distinct().collect()} == {
        ("2026", "09", "14", "2026-09-14")
    }


def test_a_day_without_a_count_file_is_a_successful_empty_run(spark, sf_small, scratch_dir):
    from datetime import date

    from commerce_lake.plans import ingest

    assert ingest.inventory_file_ingest(spark, sf_small, date(2020, 1, 1)).count() == 0
    step = refresh.ingest_inventory(spark, sf_small, os.path.join(scratch_dir, "lake"), date(2020, 1, 1))
    assert (step.status, step.rows) == ("success", 0)


def test_length_limits_count_characters_not_bytes(spark, sf_small, scratch_dir):
    from commerce_lake.plans import quality as quality_plans
    from commerce_lake.sources.tables import SCHEMAS, table_path

    root = os.path.join(scratch_dir, "raw")
    for name in ("shop_orders", "shop_order_items", "shop_products"):
        read_table(spark, sf_small, name).write.parquet(table_path(root, name))
    # made-up customers for the test: names of exactly 100 and of 101 accented letters
    now = datetime(2024, 1, 1, tzinfo=timezone.utc)
    customers = spark.createDataFrame(
        [("c1", "a@x", "é" * 100, "Ørsted", None, None, None, now, None),
         ("c2", "b@x", "é" * 101, "O'Neil", None, None, None, now, None)],
        SCHEMAS["shop_customers"],
    )
    customers.write.parquet(table_path(root, "shop_customers"))
    out = {(r.table_name, r.constraint_name): r.failing_rows
           for r in quality_plans.source_constraint_violations(spark, root).collect()}
    assert out[("shop_customers", "first_name_length_100")] == 1
    assert out[("shop_customers", "last_name_length_100")] == 0
