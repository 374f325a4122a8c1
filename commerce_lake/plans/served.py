"""Dashboard and monitoring reports served from a refreshed lake.

The refresh writes the gold marts once; dashboards then read those small
tables instead of recomputing marts from raw data on every request. Each
function takes the lake folder the refresh wrote (``gold/<mart>`` and
``ops/<log>``) and returns the same columns as the report computed from raw.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from commerce_lake import session
from commerce_lake.defaults import AS_OF_DATE, AS_OF_TS
from commerce_lake.operators import monitoring, reports
from commerce_lake.sources import sinks


def _gold(spark: SparkSession, lake: str, mart: str) -> DataFrame:
    session.prepare(spark)
    return sinks.read_table(spark, lake, "gold", mart)


def recent_revenue(spark: SparkSession, lake: str, as_of: date = AS_OF_DATE, days: int = 30) -> DataFrame:
    return reports.recent_revenue(_gold(spark, lake, "daily_revenue"), as_of, days)


def revenue_summary(spark: SparkSession, lake: str, as_of: date = AS_OF_DATE) -> DataFrame:
    return reports.revenue_summary(_gold(spark, lake, "daily_revenue"), as_of)


def revenue_trend(spark: SparkSession, lake: str) -> DataFrame:
    return reports.revenue_trend(_gold(spark, lake, "daily_revenue"))


def recent_categories(
    spark: SparkSession, lake: str, as_of: date = AS_OF_DATE, days: int = 30
) -> DataFrame:
    return reports.recent_categories(_gold(spark, lake, "category_performance"), as_of, days)


def category_totals(
    spark: SparkSession, lake: str, as_of: date = AS_OF_DATE, days: int = 30
) -> DataFrame:
    return reports.category_totals(recent_categories(spark, lake, as_of, days))


def top_n_products(spark: SparkSession, lake: str, limit: int = 10) -> DataFrame:
    return reports.top_n_products(_gold(spark, lake, "top_products"), limit)


def share_of_leader(spark: SparkSession, lake: str, limit: int = 10) -> DataFrame:
    return reports.share_of_leader(top_n_products(spark, lake, limit))


def inventory_by_status(
    spark: SparkSession, lake: str, status: str | None = None, limit: int = 100
) -> DataFrame:
    return reports.inventory_by_status(_gold(spark, lake, "inventory_health"), status, limit)


def inventory_alerts(spark: SparkSession, lake: str) -> DataFrame:
    return reports.inventory_alerts(_gold(spark, lake, "inventory_health"))


def dashboard_kpis(spark: SparkSession, lake: str, as_of: date = AS_OF_DATE) -> DataFrame:
    return reports.dashboard_kpis(
        _gold(spark, lake, "daily_revenue"), _gold(spark, lake, "inventory_health"), as_of
    )


def recent_runs(spark: SparkSession, lake: str, as_of: datetime = AS_OF_TS) -> DataFrame:
    """The newest runs from the lake's own run log."""
    session.prepare(spark)
    log = sinks.read_log(spark, lake, "run_events", sinks.RUN_EVENT_COLUMNS)
    return monitoring.recent_runs(monitoring.run_state(log), as_of)


def run_freshness(spark: SparkSession, lake: str, as_of: datetime = AS_OF_TS) -> DataFrame:
    """Freshness of each source from the lake's own mark log."""
    session.prepare(spark)
    marks = sinks.read_log(spark, lake, "mark_updates", sinks.MARK_COLUMNS)
    return monitoring.run_freshness(marks, as_of)


def data_staleness(spark: SparkSession, lake: str, as_of: datetime = AS_OF_TS) -> DataFrame:
    """Hours since each source's newest loaded data, from the lake's mark log."""
    session.prepare(spark)
    marks = sinks.read_log(spark, lake, "mark_updates", sinks.MARK_COLUMNS)
    return monitoring.data_staleness(marks, as_of)


def recent_quality(spark: SparkSession, lake: str, as_of: datetime = AS_OF_TS) -> DataFrame:
    """The newest quality results of the last day, from the lake's quality log."""
    session.prepare(spark)
    results = sinks.read_log(spark, lake, "check_results", sinks.CHECK_RESULT_COLUMNS)
    return monitoring.recent_quality(results, as_of)
