"""The daily refresh: ingest, silver, checks, gold, checks, expectations.

Only counts, marks and step outcomes reach the driver. Each run lands what arrived
since the run before in bronze, folds it into silver and builds gold from silver. A
failed ingest leaves silver and gold as they were. A failed silver check blocks gold
(the previous gold stays in place), unless it is one that the marts tolerate; these
and failed expectations only warn.
Each ingest logs a 'running' row when it starts and a final row when it ends;
every check result goes to the quality log and every step's outcome to
``ops/refresh_steps``.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from commerce_lake import session
from commerce_lake.defaults import AS_OF_DATE, AS_OF_TS, LAST_COUNT_FILE
from commerce_lake.functions.exprs import as_timestamp, from_micros, ts_lit
from commerce_lake.operators import increments as inc
from commerce_lake.operators import marts
from commerce_lake.operators import quality as q
from commerce_lake.operators import suites
from commerce_lake.plans import arrivals
from commerce_lake.plans.lake import Lake
from commerce_lake.sources import clickstream, feed, sinks

STEP_SCHEMA = "step string, status string, rows bigint, detail string"


@dataclass
class Step:
    step: str
    status: str
    rows: int | None = None
    detail: str | None = None


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _count_while_writing(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _log_quality(spark: SparkSession, lake: str, results: DataFrame, run_id: str) -> None:
    rows = results.select(F.lit(run_id).alias("run_id"), "*")
    sinks.append_log(q.stamp_results(rows, ts_lit(_now())), lake, "check_results")


def _ingest(
    spark: SparkSession,
    lake: str,
    source: str,
    run_date: date,
    body,
) -> Step:
    """Run one ingest with 'running' and final run-log rows around it."""
    run_id = str(uuid.uuid4())
    started = _now()
    sinks.append_log(
        sinks.run_event(spark, run_id, source, run_date, started, "running", started), lake, "run_events"
    )
    try:
        extracted, written, marks, note = body(run_id)
    except Exception as exc:  # the failure is logged; the caller decides what may still run
        ended = _now()
        sinks.append_log(
            sinks.run_event(
                spark, run_id, source, run_date, started, "failed", ended, ended,
                error_message=str(exc)[:2000],
            ),
            lake,
            "run_events",
        )
        return Step(f"ingest_{source}", "failed", None, str(exc)[:500])
    ended = _now()
    sinks.append_log(
        sinks.run_event(
            spark, run_id, source, run_date, started, "success", ended, ended,
            rows_extracted=extracted, rows_written=written, error_message=note,
            watermark_from=marks[0] if marks else None, watermark_to=marks[1] if marks else None,
        ),
        lake,
        "run_events",
    )
    return Step(f"ingest_{source}", "success", written, note)


#: Per source: its contract, the types its columns are converted to first, and the column
#: that names a row in the log.
ORDERS_RULES = q.ORDERS_CONTRACT, q.ORDERS_TYPES, "order_id"
INVENTORY_RULES = q.INVENTORY_CONTRACT, q.INVENTORY_TYPES, "sku_id"


def _log_failures(spark: SparkSession, lake: str, rows: DataFrame, rules: tuple, source: str, run_id: str) -> None:
    """Validate rows and log each failure; missing values are named by their row's key."""
    checks, types, key = rules
    _, failures = q.validate(rows, checks, types, [key])
    failures = failures.withColumn("failure_case", F.coalesce("failure_case", F.col(key).cast("string")))
    _log_quality(spark, lake, q.quality_log_rows(failures, source, run_id).drop("run_id"), run_id)


def ingest_order_rows(spark: SparkSession, root: str, lake: str, run_date: date, as_of: datetime):
    """Land the order versions and order lines that arrived since the last run, and
    advance the orders' mark to the newest update among them."""
    sinks.ensure_log(spark, lake, "mark_updates", sinks.MARK_COLUMNS)

    def body(run_id: str):
        orders = arrivals.land(spark, root, lake, arrivals.ORDERS)
        items = arrivals.land(spark, root, lake, arrivals.ITEMS)
        rows = items.count() if items is not None else 0
        if orders is None:
            return rows, rows, None, None
        _log_failures(spark, lake, orders, ORDERS_RULES, "orders", run_id)
        known = F.when(F.col("updated_at") <= ts_lit(as_of), F.unix_micros("updated_at"))
        count, newest = orders.agg(F.count(F.lit(1)), F.max(known)).first()
        if newest is not None:
            mark = from_micros(newest)
            sinks.append_log(sinks.mark_write(spark, "orders", _now(), mark, _now()), lake, "mark_updates")
        return rows + count, rows + count, None, None

    return _ingest(spark, lake, "orders", run_date, body)


def ingest_counts(spark: SparkSession, root: str, lake: str, run_date: date):
    """Land the inventory count files that arrived since the last run."""

    def body(run_id: str):
        counts = arrivals.land(spark, root, lake, arrivals.INVENTORY)
        if counts is None:
            return 0, 0, None, None
        _log_failures(spark, lake, counts, INVENTORY_RULES, "inventory", run_id)
        rows = counts.count()
        return rows, rows, None, None

    return _ingest(spark, lake, "inventory", run_date, body)


def ingest_orders(spark: SparkSession, root: str, lake: str, run_date: date, as_of: datetime):
    """Extract orders past the stored mark (plus their lines), validate, land them
    in bronze under the batch's starting mark, then advance the
    mark. A rerun after a stop starts from the same mark, so it rewrites the same
    bronze batch instead of adding a second copy."""
    raw = Lake(spark, root).raw
    sinks.ensure_log(spark, lake, "mark_updates", sinks.MARK_COLUMNS)
    lake_marks = sinks.read_log(spark, lake, "mark_updates", sinks.MARK_COLUMNS)
    # a lake that has not advanced the mark yet starts from the source's own log
    marks = lake_marks if lake_marks.limit(1).count() else raw.mark_updates
    mark = inc.resolve_mark(marks, "orders", as_of)

    def body(run_id: str):
        batch = inc.changed_orders(raw.shop_orders, raw.shop_customers, mark, as_of)
        _log_failures(spark, lake, batch, ORDERS_RULES, "orders", run_id)
        observed, obs = _count_while_writing(batch, "orders")
        obs_max = Observation("orders_mark")
        observed = observed.observe(obs_max, F.max("updated_at").alias("mark"))
        batch_id = mark.strftime("%Y%m%dT%H%M%S%f")
        sinks.write_bronze(observed, lake, "orders", run_date, _now(), batch_id)
        items = inc.items_of(raw.shop_order_items, batch)
        sinks.write_bronze(items.drop("_ingested_at"), lake, "order_items", run_date, _now(), batch_id)
        rows = obs.get["rows"]
        new_mark = obs_max.get["mark"]
        if new_mark is not None:  # an empty batch leaves the mark where it was
            sinks.append_log(
                sinks.mark_write(spark, "orders", _now(), new_mark, _now()), lake, "mark_updates"
            )
        return rows, rows, (mark, new_mark or mark), None

    return _ingest(spark, lake, "orders", run_date, body)


def ingest_inventory(spark: SparkSession, root: str, lake: str, run_date: date):
    """Land the run date's count file as that day's bronze snapshot (a date
    without a file is a successful run of zero rows)."""
    counts = Lake(spark, root).raw.stock_counts

    def body(run_id: str):
        day = inc.count_file(counts, run_date)
        _log_failures(spark, lake, day, INVENTORY_RULES, "inventory", run_id)
        observed, obs = _count_while_writing(day, "inventory")
        sinks.write_bronze(observed, lake, "inventory", run_date, _now())
        rows = obs.get["rows"] if obs.get else 0
        return rows, rows, None, None

    return _ingest(spark, lake, "inventory", run_date, body)


def ingest_products(spark: SparkSession, root: str, lake: str, run_date: date):
    """Validate the records of the fetched feed pages and land them flattened, with the
    loaded product table beside them; unusable pages are counted in the run log's error
    field."""
    pages = Lake(spark, root).raw.catalog_feed

    def body(run_id: str):
        rows_df = feed.flatten_feed(pages)
        failures = feed.feed_failures(feed.validate_feed(pages))
        _log_quality(spark, lake, q.quality_log_rows(failures, "products", run_id).drop("run_id"), run_id)
        arrivals.land(spark, root, lake, arrivals.PRODUCTS)
        observed, obs = _count_while_writing(rows_df, "products")
        sinks.write_bronze(observed, lake, "products", run_date, _now())
        bad_pages = feed.failed_pages(pages).count()
        rows = obs.get["rows"]
        return rows, rows, None, (f"failed fetches: {bad_pages}" if bad_pages else None)

    return _ingest(spark, lake, "products", run_date, body)


def ingest_events(spark: SparkSession, root: str, lake: str, run_date: date):
    """Decode clickstream records; land events and the quarantined rejects."""
    records = Lake(spark, root).raw.click_records

    def body(run_id: str):
        # counts are observed while writing, so each output costs one pass
        events, obs = _count_while_writing(clickstream.accepted_events(records), "events")
        sinks.write_bronze(events, lake, "events", run_date, _now())
        rejected, obs_rejects = _count_while_writing(clickstream.rejected_records(records), "rejects")
        sinks.write_bronze(rejected, lake, "event_rejects", run_date, _now())
        rows, rejects = obs.get["rows"], obs_rejects.get["rows"]
        return rows, rows, None, (f"rejected records: {rejects}" if rejects else None)

    return _ingest(spark, lake, "events", run_date, body)


def update_silver(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    """Fold the landed rows that silver hasn't seen into it; the tables as read back."""
    with ThreadPoolExecutor(max_workers=len(arrivals.TABLES)) as pool:
        found = {x.silver: pool.submit(arrivals.merge, spark, lake, x) for x in arrivals.TABLES}
        return {name: table.result() for name, table in found.items()}


def gold_marts(silver: dict[str, DataFrame], daily: DataFrame, as_of: date) -> dict[str, DataFrame]:
    """The four gold marts over silver tables and the stored sales per date and product."""
    products = silver["silver_products"]
    return {
        "daily_revenue": marts.daily_revenue(silver["silver_orders"]),
        "category_performance": marts.categories_by_day(daily, products),
        "top_products": marts.ranked_products(daily, products),
        "inventory_health": marts.inventory_health(silver["silver_inventory"], marts.velocity(daily, as_of)),
    }


def build_gold(spark: SparkSession, silver: dict[str, DataFrame], lake: str, as_of: date):
    """Rebuild the four gold marts whole from silver and return them as read back."""
    run_at = _now()
    sales = marts.daily_product_sales(silver["silver_order_items"], silver["silver_orders"])
    daily = sinks.write_table(sales, lake, "gold", "daily_product_sales", run_at)
    return {name: sinks.write_table(df, lake, "gold", name, run_at) for name, df in gold_marts(silver, daily, as_of).items()}


def _check(spark, lake, name, tables, rules, run_id, failed_as="fail", tolerated=()) -> tuple[Step, int]:
    """The step's outcome, and the number of checks that failed and aren't tolerated."""
    results = suites.run_suite(tables, rules, failed_as, tolerated).cache()
    _log_quality(spark, lake, results, run_id)
    failed, blocking = results.agg(F.count_if(F.col("result") != "pass"), F.count_if(F.col("result") == "fail")).first()
    results.unpersist()
    status = "success" if failed == 0 else "failed" if blocking else "warn"
    return Step(name, status, failed, f"{failed} of {len(rules)} checks did not pass"), blocking


def gold_and_checks(
    spark: SparkSession, silver: dict[str, DataFrame], lake: str, as_of: date, run_id: str
) -> list[Step]:
    gold = build_gold(spark, silver, lake, as_of)
    steps = [Step("build_gold", "success", None, ", ".join(sorted(gold)))]
    # both suites only read the stored marts, so they run side by side
    with ThreadPoolExecutor(max_workers=2) as pool:
        checks = pool.submit(_check, spark, lake, "check_gold", gold, suites.GOLD_SUITE, run_id)
        expectations = pool.submit(
            _check, spark, lake, "expectations", gold, suites.EXPECTATION_SUITE, run_id, "warn"
        )
        steps.append(checks.result()[0])
        steps.append(expectations.result()[0])
    return steps


def silver_and_gold(
    spark: SparkSession, root: str, lake: str, as_of: date, run_id: str, tolerated: Collection[str]
) -> list[Step]:
    """Check the sources, update and check silver, then build gold."""
    steps = []
    source_tables = {name: Lake(spark, root).raw.read(name) for name in
                     ("shop_orders", "shop_order_items", "shop_customers", "shop_products", "stock_counts")}
    # source checks only warn, so they run beside the silver build
    with ThreadPoolExecutor(max_workers=2) as pool:
        sources = pool.submit(
            _check, spark, lake, "check_sources", source_tables, suites.SOURCE_SUITE, run_id, "warn"
        )
        built = pool.submit(update_silver, spark, lake)
        steps.append(sources.result()[0])
        silver = built.result()
    steps.append(Step("build_silver", "success", None, ", ".join(sorted(silver))))
    silver_step, blocking = _check(spark, lake, "check_silver", silver, suites.SILVER_SUITE, run_id, tolerated=tolerated)
    steps.append(silver_step)
    if blocking:
        steps.append(Step("build_gold", "skipped", None, "silver checks failed; gold left as it was"))
    else:
        steps.extend(gold_and_checks(spark, silver, lake, as_of, run_id))
    return steps


def daily_refresh(
    spark: SparkSession,
    root: str,
    lake: str | None = None,
    run_date: date = LAST_COUNT_FILE,
    as_of: datetime = AS_OF_TS,
    tolerated: Collection[str] = suites.TOLERATED,
) -> DataFrame:
    """Run the whole refresh into ``lake`` (a fresh folder under the shared work
    folder by default) and return one row per step.

    Failed silver checks named in ``tolerated`` warn; others keep gold as it was."""
    session.prepare(spark)
    lake = lake or session.run_dir(spark, "refresh")
    run_id = str(uuid.uuid4())
    # the four ingests are independent: submit their Spark jobs side by side
    with ThreadPoolExecutor(max_workers=4) as pool:
        ingests = [
            pool.submit(ingest_order_rows, spark, root, lake, run_date, as_timestamp(as_of)),
            pool.submit(ingest_counts, spark, root, lake, run_date),
            pool.submit(ingest_products, spark, root, lake, run_date),
            pool.submit(ingest_events, spark, root, lake, run_date),
        ]
        steps = [f.result() for f in ingests]
    failed = [s.step for s in steps if s.status == "failed"]
    if failed:
        steps.append(Step("build_silver", "skipped", None, f"{', '.join(failed)} failed; silver and gold left as they were"))
    else:
        steps += silver_and_gold(spark, root, lake, as_timestamp(as_of).date(), run_id, tolerated)
    rows = [(s.step, s.status, s.rows, s.detail) for s in steps]
    rows.append(("lake", "info", None, lake))
    outcome = spark.createDataFrame(rows, STEP_SCHEMA)
    sinks.append_log(
        outcome.select(F.lit(run_id).alias("run_id"), "*", ts_lit(_now()).alias("logged_at")),
        lake,
        "refresh_steps",
    )
    return outcome


def gold_refresh(
    spark: SparkSession,
    root: str,
    lake: str | None = None,
    as_of: date = AS_OF_DATE,
    tolerated: Collection[str] = suites.TOLERATED,
) -> DataFrame:
    """Bring silver up to date and check it, rebuild the four gold marts, run the gold
    checks and the daily revenue expectations, and return the logged check results.

    Failed silver checks that aren't ``tolerated`` leave gold as it was."""
    session.prepare(spark)
    lake = lake or session.run_dir(spark, "gold")
    run_id = str(uuid.uuid4())
    for table in arrivals.TABLES:
        arrivals.land(spark, root, lake, table)
    silver = update_silver(spark, lake)
    _, blocking = _check(spark, lake, "check_silver", silver, suites.SILVER_SUITE, run_id, tolerated=tolerated)
    if not blocking:
        gold_and_checks(spark, silver, lake, as_of, run_id)
    logged = sinks.read_log(spark, lake, "check_results", sinks.CHECK_RESULT_COLUMNS)
    return logged.filter(F.col("run_id") == run_id).drop("result_id", "checked_at")


def quality_suite_run(
    spark: SparkSession, root: str, as_of: date = AS_OF_DATE, lake: str | None = None
) -> DataFrame:
    """All four check suites over the source, silver and gold tables as of now.

    Returns one row per check and appends these rows to the quality log of ``lake``
    (a fresh folder under the shared work folder by default). Silver and gold tables
    are computed once and stored before their checks."""
    source = Lake(spark, root, as_of)
    lake = lake or session.run_dir(spark, "quality")
    raw = {name: source.raw.read(name) for name in
           ("shop_orders", "shop_order_items", "shop_customers", "shop_products", "stock_counts")}
    silver = {
        "silver_orders": source.orders,
        "silver_order_items": source.items,
        "silver_products": source.products,
        "silver_inventory": source.inventory,
    }
    silver = {name: session.materialize(df) for name, df in silver.items()}
    daily = session.materialize(marts.daily_product_sales(silver["silver_order_items"], silver["silver_orders"]))
    gold = {name: session.materialize(df) for name, df in gold_marts(silver, daily, as_of).items()}
    parts = [
        suites.run_suite(raw, suites.SOURCE_SUITE).withColumn("suite", F.lit("source")),
        suites.run_suite(silver, suites.SILVER_SUITE).withColumn("suite", F.lit("silver")),
        suites.run_suite(gold, suites.GOLD_SUITE).withColumn("suite", F.lit("gold")),
        suites.run_suite(gold, suites.EXPECTATION_SUITE, "warn").withColumn(
            "suite", F.lit("expectations")
        ),
    ]
    results = q.union_all(parts).select("suite", *[c for c in parts[0].columns if c != "suite"])
    results = session.materialize(results)
    _log_quality(spark, lake, results.drop("suite"), str(uuid.uuid4()))
    return results
