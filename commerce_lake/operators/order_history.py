"""What became of orders: their statuses over time, their revenue as it was known on each
day, and how the stored orders differ from the source's current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.functions.exprs import utc_date
from commerce_lake.operators.marts import MONEY


def status_history(orders: DataFrame) -> DataFrame:
    """The periods that each order spent in a status, from raw order versions.

    Of versions with one update time, the latest extracted counts. Neighbouring versions with
    the same status are one period, which ends where the next begins; a status that returns
    opens a new one. Versions without an update time are ignored.
    """
    versions = orders.filter(F.col("updated_at").isNotNull()).groupBy("order_id", "updated_at").agg(
        F.max(F.struct("_ingested_at", "status"))["status"].alias("status")
    )
    in_time = Window.partitionBy("order_id").orderBy("updated_at")
    before = F.lag(F.struct("status")).over(in_time)
    begins = before.isNull() | ~before["status"].eqNullSafe(F.col("status"))
    periods = versions.withColumn("_begins", begins).filter("_begins")
    following = F.lead("updated_at").over(in_time)
    return periods.select(
        "order_id", "status", F.col("updated_at").alias("valid_from"), following.alias("valid_to"), following.isNull().alias("is_current")
    )


def revenue_restatements(orders: DataFrame) -> DataFrame:
    """How orders and revenue per order date changed from day to day, as rows came in.

    A row per order date and day of extraction on which the known figures changed. On each
    day an order counts by the newest of its versions known by then.
    """
    rest = [x for x in orders.columns if x not in ("order_id", "updated_at", "_ingested_at")]
    # The same order as that of the newest version in silver: no update time counts as newest.
    rank = F.struct(F.col("updated_at").isNull().alias("open"), "updated_at", "_ingested_at", *rest)
    by_day = orders.groupBy("order_id", utc_date("_ingested_at").alias("known_on")).agg(F.max(rank).alias("newest"))
    in_time = Window.partitionBy("order_id").orderBy("known_on")
    known = F.max("newest").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    versions = by_day.withColumn("now", known).withColumn("before", F.lag("now").over(in_time))
    changed = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("x")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("x"))))
    # An order without a positive total isn't in silver, so it adds nothing.
    signed = versions.select("known_on", changed.alias("c")).filter("c.x.total_amount > 0")
    signed = signed.select(utc_date("c.x.created_at").alias("order_date"), "known_on", "c.sign", "c.x.total_amount")
    changes = signed.groupBy("order_date", "known_on").agg(
        F.sum("sign").alias("orders"), F.sum(F.col("total_amount") * F.col("sign")).cast(MONEY).alias("revenue_change")
    ).filter("orders <> 0 or revenue_change <> 0")
    so_far = Window.partitionBy("order_date").orderBy("known_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "order_date",
        "known_on",
        F.sum("orders").over(so_far).cast("bigint").alias("order_count"),
        F.sum("revenue_change").over(so_far).cast(MONEY).alias("total_revenue"),
        "revenue_change",
    )


def reconcile_orders(silver_orders: DataFrame, state: DataFrame) -> DataFrame:
    """Orders that differ between silver and the applied change feed.

    ``state`` holds the winning change per order, deletes included. An order is ``deleted``
    at the source but still in silver, ``missing`` from silver though its total is positive,
    or ``differs`` in status or total. Orders that the feed never mentions aren't reported.
    """
    gone = F.coalesce(F.col("_op") == "d", F.lit(False))
    source = state.filter(F.col("_key").isNotNull()).select(
        F.col("_key").alias("order_id"),
        gone.alias("gone"),
        F.when(~gone, F.col("status")).alias("current_status"),
        F.when(~gone, F.col("total_amount")).alias("current_total"),
    )
    stored = silver_orders.select(
        "order_id", F.lit(True).alias("stored"), F.col("status").alias("silver_status"), F.col("total_amount").alias("silver_total")
    )
    both = source.join(stored, "order_id", "left")
    stored = F.col("stored").isNotNull()
    same = F.col("silver_status").eqNullSafe(F.col("current_status")) & F.col("silver_total").eqNullSafe(F.col("current_total"))
    finding = (
        F.when(F.col("gone"), F.when(stored, "deleted"))
        .when(~stored, F.when(F.col("current_total") > 0, "missing"))
        .when(~same, "differs")
    )
    return both.withColumn("finding", finding).filter("finding is not null").select(
        "order_id", "finding", "silver_status", "current_status", "silver_total", "current_total"
    )
