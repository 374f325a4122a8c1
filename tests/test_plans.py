"""Physical plans: no Python in the hot path, no pair-producing joins, filters
pushed into scans and newest-row cuts before the shuffle."""

import contextlib
import io

import pytest

from tests.queries import query

PLANNED = [
    "clean_orders", "clean_order_items", "clean_products", "clean_inventory",
    "daily_revenue", "category_performance", "top_products", "sales_velocity",
    "inventory_health", "daily_funnel", "funnel_by_traffic_source", "daily_sessions_approx",
    "recent_revenue", "revenue_summary", "category_totals", "top_n_products",
    "share_of_leader", "inventory_alerts", "dashboard_kpis", "order_contract_failures",
    "null_value_counts", "duplicate_key_values", "source_constraint_violations",
    "run_state", "recent_runs", "run_freshness", "clickstream_rejects", "unique_events",
    "product_feed_ingest", "orders_incremental_extract", "late_order_updates",
    "silver_orders_upsert", "recompute_order_totals", "order_change_apply",
    "customer_change_apply", "quality_suite_run",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_pair_joins(spark, sf_small, name):
    plan = plan_of(query(name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not any(node in plan for node in PAIR_JOINS), name


def test_mark_filter_reaches_the_scan(spark, sf_small):
    plan = plan_of(query("orders_incremental_extract")(spark, sf_small))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at" in plan


def test_newest_row_is_cut_before_the_shuffle(spark, sf_small):
    # one WindowGroupLimit below the exchange (map side) and one above it
    plan = plan_of(query("clean_orders")(spark, sf_small)).split("\n\n")[0]
    assert plan.count("WindowGroupLimit") == 2


def test_only_needed_columns_are_scanned(spark, sf_small):
    plan = plan_of(query("run_freshness")(spark, sf_small))
    assert "ReadSchema: struct<source_name:string,last_run_at:timestamp,last_watermark:timestamp,updated_at:timestamp>" in plan
    plan = plan_of(query("status_value_violations")(spark, sf_small))
    assert "ReadSchema: struct<status:string>" in plan



def simple_plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_sessions_are_combined_before_the_shuffle(spark, sf_small):
    lines = simple_plan_of(query("daily_funnel")(spark, sf_small)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(session_id" in line)
    # the node right below the session exchange is the map-side partial fold
    assert "partial_max" in lines[exchange + 1] and "key=[session_id" in lines[exchange + 1]
