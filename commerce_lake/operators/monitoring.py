"""Job-run and freshness monitoring over append-only operational logs.

Run and mark logs are never updated in place: each state change is a new row,
and the current state of a run or a source is its newest row.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.defaults import AS_OF_TS, FRESHNESS_ERROR_HOURS, FRESHNESS_WARN_HOURS
from commerce_lake.functions.dedup import latest_first, latest_per_key
from commerce_lake.functions.exprs import (
    MICROS_PER_HOUR,
    elapsed_micros,
    micros_to_hours,
    micros_to_seconds,
    ts_lit,
)

ERROR_MESSAGE_LIMIT = 2000


def run_state(run_events: DataFrame) -> DataFrame:
    """One current row per run: its newest log row (a final row beats a 'running'
    row logged at the same instant). Counts default to 0, errors are cut to
    2,000 characters and an open run has no finish time."""
    latest = latest_per_key(
        run_events,
        ["run_id"],
        [latest_first("logged_at"), (F.col("status") != "running").desc_nulls_last()],
    )
    running = F.col("status") == "running"
    return latest.select(
        "run_id",
        "source_name",
        "run_date",
        "started_at",
        F.when(running, F.lit(None).cast("timestamp")).otherwise(F.col("finished_at")).alias(
            "finished_at"
        ),
        "status",
        F.coalesce("rows_extracted", F.lit(0)).alias("rows_extracted"),
        F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
        F.substring("error_message", 1, ERROR_MESSAGE_LIMIT).alias("error_message"),
    )


def recent_runs(state: DataFrame, as_of: datetime = AS_OF_TS, limit: int = 50) -> DataFrame:
    """The ``limit`` most recently started runs with their duration in whole
    seconds; an open run is measured up to ``as_of``."""
    end = F.coalesce(F.col("finished_at"), ts_lit(as_of))
    return (
        state.orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").asc_nulls_last())
        .limit(limit)
        .select(
            "run_id",
            "source_name",
            "status",
            "rows_extracted",
            "rows_written",
            "started_at",
            "finished_at",
            micros_to_seconds(elapsed_micros(end, "started_at")).alias("duration_seconds"),
            "error_message",
        )
    )


def current_marks(marks: DataFrame) -> DataFrame:
    """The current high-water mark of each source: its newest write (a null
    updated_at counts as oldest; ties take the later run, then the later mark)."""
    return latest_per_key(
        marks,
        ["source_name"],
        [latest_first("updated_at"), latest_first("last_run_at"), latest_first("last_watermark")],
    )


def run_freshness(marks: DataFrame, as_of: datetime = AS_OF_TS) -> DataFrame:
    """Hours since each source's last run, with a green / amber / red status
    decided on the unrounded age."""
    age = elapsed_micros(ts_lit(as_of), "last_run_at")
    status = (
        F.when(age < F.lit(FRESHNESS_WARN_HOURS * MICROS_PER_HOUR), "green")
        .when(age < F.lit(FRESHNESS_ERROR_HOURS * MICROS_PER_HOUR), "amber")
        .otherwise("red")
    )
    return (
        current_marks(marks)
        .select(
            "source_name",
            "last_run_at",
            "last_watermark",
            micros_to_hours(age, 1).alias("hours_since_update"),
            status.alias("status"),
        )
        .orderBy("source_name")
    )


def data_staleness(marks: DataFrame, as_of: datetime = AS_OF_TS) -> DataFrame:
    """Hours since the newest data each source has loaded, stalest first."""
    age = elapsed_micros(ts_lit(as_of), "last_watermark")
    return (
        current_marks(marks)
        .select("source_name", "last_watermark", micros_to_hours(age, 1).alias("hours_stale"))
        .orderBy(F.col("hours_stale").desc_nulls_last(), F.col("source_name").asc())
    )


def recent_quality(results: DataFrame, as_of: datetime = AS_OF_TS, limit: int = 50) -> DataFrame:
    """The ``limit`` newest quality results of the 24 hours up to ``as_of``."""
    since = as_of - timedelta(hours=24)
    t = F.col("checked_at")
    return (
        results.filter((t > ts_lit(since)) & (t <= ts_lit(as_of)))
        .orderBy(t.desc(), F.col("result_id").asc_nulls_last())
        .limit(limit)
    )
