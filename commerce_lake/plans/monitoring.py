"""Job-run and freshness monitoring queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.defaults import AS_OF_TS
from commerce_lake.operators import monitoring as m
from commerce_lake.plans.lake import Lake


def run_state(spark: SparkSession, root: str) -> DataFrame:
    return m.run_state(Lake(spark, root).raw.run_events)


def recent_runs(
    spark: SparkSession, root: str, as_of: datetime = AS_OF_TS, limit: int = 50
) -> DataFrame:
    return m.recent_runs(run_state(spark, root), as_of, limit)


def run_freshness(spark: SparkSession, root: str, as_of: datetime = AS_OF_TS) -> DataFrame:
    return m.run_freshness(Lake(spark, root).raw.mark_updates, as_of)


def data_staleness(spark: SparkSession, root: str, as_of: datetime = AS_OF_TS) -> DataFrame:
    return m.data_staleness(Lake(spark, root).raw.mark_updates, as_of)


def recent_quality(
    spark: SparkSession, root: str, as_of: datetime = AS_OF_TS, limit: int = 50
) -> DataFrame:
    return m.recent_quality(Lake(spark, root).raw.check_results, as_of, limit)
