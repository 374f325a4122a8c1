"""Silver kept from landed batches equals silver built from all rows."""

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from commerce_lake.operators import silver
from commerce_lake.plans import arrivals, refresh, served
from commerce_lake.sources import sinks
from commerce_lake.sources.tables import SCHEMAS, read_table, table_path
from commerce_lake.sources.versions import finished_versions, superseded_versions
from tests.compare import normalize

CLEAN = {
    "silver_orders": ("shop_orders", silver.clean_orders),
    "silver_order_items": ("shop_order_items", silver.clean_order_items),
    "silver_products": ("shop_products", silver.clean_products),
    "silver_inventory": ("stock_counts", silver.clean_inventory),
}


def up_to(spark, source, folder, month, count_day):
    """The raw tables as they were at the start of a month."""
    now = datetime(2026, month, 1, tzinfo=timezone.utc)
    for name in SCHEMAS:
        rows = read_table(spark, source, name)
        if "_ingested_at" in rows.columns:
            rows = rows.filter(F.col("_ingested_at") < F.lit(now))
        if name == "stock_counts":
            rows = rows.filter(F.col("file_date") <= F.lit(count_day))
        rows.write.mode("overwrite").parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_runs_read_only_what_is_new_and_equal_a_full_build(spark, which, scratch_dir):
    source, lake = os.path.join(os.environ["TEST_DATA_DIR"], which), os.path.join(scratch_dir, "lake")
    first = up_to(spark, source, os.path.join(scratch_dir, "july"), 7, date(2026, 9, 5))
    for root in (first, source, source):
        landed = [arrivals.land(spark, root, lake, x) for x in arrivals.TABLES]
        tables = refresh.update_silver(spark, lake)
        for name, (raw, clean) in CLEAN.items():
            assert normalize(tables[name].collect()) == normalize(clean(read_table(spark, root, raw)).collect()), name
    assert [x is None for x in landed] == [True, True, False, True]  # only products are landed whole each time
    batches = spark.read.parquet(*[f"{lake}/bronze/shop_orders/batch={x}" for x in finished_versions(spark, f"{lake}/bronze/shop_orders", "batch")])
    assert batches.count() == read_table(spark, source, "shop_orders").count()  # no row was landed twice


def test_a_stopped_write_leaves_the_old_table(spark, scratch_dir):
    rows = spark.range(5)
    sinks.write_table(rows, scratch_dir, "gold", "t")
    broken = spark.range(100, numPartitions=4).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        sinks.write_table(broken, scratch_dir, "gold", "t")
    assert sinks.read_table(spark, scratch_dir, "gold", "t").count() == 5
    sinks.write_table(spark.range(7), scratch_dir, "gold", "t", datetime(2026, 1, 1))
    found = sinks.read_table(spark, scratch_dir, "gold", "t")
    assert (found.count(), found.columns) == (7, ["id"])
    assert len(superseded_versions(spark, f"{scratch_dir}/gold/t")) == 2
    with pytest.raises(FileNotFoundError):
        sinks.read_table(spark, scratch_dir, "gold", "unknown")


def test_a_merge_after_a_stop_between_its_steps_is_made_good(spark, odd_root, scratch_dir, monkeypatch):
    arrivals.land(spark, odd_root, scratch_dir, arrivals.ORDERS)
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "write_table", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            arrivals.merge(spark, scratch_dir, arrivals.ORDERS)
    merged = arrivals.merge(spark, scratch_dir, arrivals.ORDERS)
    assert normalize(merged.collect()) == normalize(silver.clean_orders(read_table(spark, odd_root, "shop_orders")).collect())


def test_an_empty_rerun_clears_the_day(spark, scratch_dir):
    day, now = date(2026, 9, 14), datetime(2026, 9, 14)
    sinks.write_bronze(spark.range(3), scratch_dir, "inventory", day, now)
    sinks.write_bronze(spark.range(4), scratch_dir, "inventory", date(2026, 9, 13), now)
    sinks.write_bronze(spark.range(0), scratch_dir, "inventory", day, now)
    assert sinks.read_bronze(spark, scratch_dir, "inventory", "id long").count() == 4


def test_refresh_builds_gold_from_dirty_sources(spark, odd_root, scratch_dir):
    steps = {x.step: x.status for x in refresh.daily_refresh(spark, odd_root, scratch_dir).collect()}
    assert (steps["check_silver"], steps["build_gold"]) == ("warn", "success")
    assert served.revenue_trend(spark, scratch_dir).count() > 0
    failures = sinks.read_log(spark, scratch_dir, "check_results", sinks.CHECK_RESULT_COLUMNS)
    assert {"orders", "inventory"} <= {x.table_name for x in failures.select("table_name").distinct().collect()}
