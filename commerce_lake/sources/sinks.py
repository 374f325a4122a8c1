"""Writers of the lake: bronze landings, whole-table layers and operational logs.

Layout under a lake root::

    bronze/<source>/year=YYYY/month=MM/day=DD                 snapshots by run date
    bronze/<source>/batch_id=...                              increments by batch
    silver/<table>/v=<number>, gold/<table>/v=<number>        whole tables by version
    ops/run_events, ops/mark_updates, ops/check_results,
    ops/refresh_steps                                          append-only logs

A bronze write replaces its day's snapshot or its batch whole, also when it has no
rows, so running one again duplicates nothing and leaves nothing old. A silver or
gold table is written as a new version, which readers take once it is complete.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.functions.exprs import ts_lit
from commerce_lake.sources.versions import finished_versions, next_version

RUN_EVENT_COLUMNS = (
    "run_id string, source_name string, dag_id string, run_date date, started_at timestamp, "
    "finished_at timestamp, status string, rows_extracted int, rows_written int, "
    "error_message string, watermark_from timestamp, watermark_to timestamp, logged_at timestamp"
)
MARK_COLUMNS = (
    "source_name string, last_run_at timestamp, last_watermark timestamp, updated_at timestamp"
)
CHECK_RESULT_COLUMNS = (
    "result_id string, run_id string, check_name string, table_name string, column_name string, "
    "result string, failing_rows bigint, total_rows bigint, details string, checked_at timestamp"
)


def table_dir(lake: str, *parts: str) -> str:
    return "/".join([lake.rstrip("/"), *parts])


def write_bronze(
    df: DataFrame,
    lake: str,
    source: str,
    run_date: date,
    ingested_at: datetime,
    batch_id: str | None = None,
) -> None:
    """Land rows with ingest stamps (_ingested_at, _source, _run_date), under the
    run date or, where it has an id, under the batch. Only that day or batch is
    replaced, so a batch tried again on a later day is still there once."""
    parts = {
        "year": f"{run_date.year:04d}",
        "month": f"{run_date.month:02d}",
        "day": f"{run_date.day:02d}",
    }
    stamped = df.select(
        "*",
        ts_lit(ingested_at).alias("_ingested_at"),
        F.lit(source).alias("_source"),
        F.lit(run_date.isoformat()).alias("_run_date"),
    )
    if batch_id is None:
        folder = [f"{k}={v}" for k, v in parts.items()]
    else:
        stamped = stamped.withColumns({k: F.lit(v) for k, v in parts.items()})
        folder = [f"batch_id={batch_id}"]
    stamped.write.mode("overwrite").parquet(table_dir(lake, "bronze", source, *folder))


def read_bronze(spark: SparkSession, lake: str, source: str, schema: str) -> DataFrame:
    """Read a bronze source back; the run date's parts are text."""
    full = schema + ", year string, month string, day string"
    path = table_dir(lake, "bronze", source)
    return spark.read.schema(full).option("basePath", path).parquet(path)


def write_table(
    df: DataFrame,
    lake: str,
    layer: str,
    name: str,
    run_at: datetime | None = None,
    version: int | None = None,
) -> DataFrame:
    """Replace a silver or gold table whole and return it as read back, with
    the same columns and types.

    The rows become a new version of the table, by default the next one. Until
    it is complete, ``read_table`` gives the version before it. ``run_at``
    stamps every stored row with the run that built it (``_run_at``); the
    returned frame leaves the stamp out.
    """
    spark, folder = df.sparkSession, table_dir(lake, layer, name)
    stored = df if run_at is None else df.withColumn("_run_at", ts_lit(run_at))
    path = f"{folder}/v={next_version(spark, folder) if version is None else version}"
    stored.write.mode("overwrite").parquet(path)
    return spark.read.schema(stored.schema).parquet(path).select(*df.columns)


def read_table(spark: SparkSession, lake: str, layer: str, name: str) -> DataFrame:
    """The newest complete version of a silver or gold table, without its stamp."""
    folder = table_dir(lake, layer, name)
    finished = finished_versions(spark, folder)
    if not finished:
        raise FileNotFoundError(f"no complete version of {layer} table {name} in {lake}")
    return spark.read.parquet(f"{folder}/v={finished[-1]}").drop("_run_at")


def append_log(df: DataFrame, lake: str, name: str) -> None:
    """Append rows to an operational log.

    Each append lands in its own ``write_id=<uuid>`` folder, so jobs running at
    the same time never share a commit folder, and a log is read whole with
    ``read_log``.
    """
    df.write.mode("overwrite").parquet(table_dir(lake, "ops", name, f"write_id={uuid.uuid4().hex}"))


def ensure_log(spark: SparkSession, lake: str, name: str, schema: str) -> None:
    """Give a log an empty first part, so a lake that has not written it yet
    reads as an empty log rather than a missing folder."""
    empty = spark.createDataFrame([], schema)
    empty.write.mode("overwrite").parquet(table_dir(lake, "ops", name, "write_id=empty"))


def read_log(spark: SparkSession, lake: str, name: str, schema: str) -> DataFrame:
    """All rows of an operational log, in its own columns."""
    path = table_dir(lake, "ops", name)
    rows = spark.read.schema(schema + ", write_id string").option("basePath", path).parquet(path)
    return rows.drop("write_id")


def run_event(
    spark: SparkSession,
    run_id: str,
    source: str,
    run_date: date,
    started_at: datetime,
    status: str,
    logged_at: datetime,
    finished_at: datetime | None = None,
    rows_extracted: int = 0,
    rows_written: int = 0,
    error_message: str | None = None,
    watermark_from: datetime | None = None,
    watermark_to: datetime | None = None,
) -> DataFrame:
    """One row of the run log (a run logs 'running' at start and a final row at end)."""
    row = (
        run_id, source, None, run_date, started_at, finished_at, status, rows_extracted,
        rows_written, error_message, watermark_from, watermark_to, logged_at,
    )
    return spark.createDataFrame([row], RUN_EVENT_COLUMNS)


def mark_write(
    spark: SparkSession, source: str, run_at: datetime, mark: datetime, updated_at: datetime
) -> DataFrame:
    return spark.createDataFrame([(source, run_at, mark, updated_at)], MARK_COLUMNS)
