"""Conversion funnel over clickstream sessions.

Events are first folded into one summary row per session (earliest event,
traffic source of that event, and a flag per funnel stage). The fold is a plain
grouped aggregate, so Spark combines each session's events map-side before the
shuffle: a crawler session with a third of all events still reaches the reducer
as one partial row per input partition. Summaries are mergeable, which lets the
streaming funnel keep them as state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.functions.exprs import exact_ratio, utc_date
from commerce_lake.session import materialize

# Funnel stage columns and the exact event_type that reaches each stage.
STAGES = (
    ("page_views", "page_view"),
    ("product_views", "product_view"),
    ("add_to_carts", "add_to_cart"),
    ("checkouts", "checkout_start"),
    ("purchases", "purchase_complete"),
)
STAGE_FLAGS = tuple(f"has_{name}" for name, _ in STAGES)


def event_columns() -> list:
    """The decoded event columns the funnel reads (see ``accepted_events``)."""
    return [
        "record_offset",
        "session_id",
        "event_type",
        "event_ts",
        F.struct(F.col("properties.traffic_source").alias("traffic_source")).alias("properties"),
    ]


def session_summaries(events: DataFrame) -> DataFrame:
    """One row per non-null session_id: first event time and offset, the traffic
    source of that first event, and a 0/1 flag per funnel stage."""
    first = F.struct(F.col("event_ts"), F.col("record_offset"))
    return (
        events.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min(first).alias("_first"),
            F.min_by(F.col("properties.traffic_source"), first).alias("traffic_source"),
            *[
                F.coalesce(F.max((F.col("event_type") == F.lit(etype)).cast("int")), F.lit(0)).alias(flag)
                for (_, etype), flag in zip(STAGES, STAGE_FLAGS)
            ],
        )
        .select(
            "session_id",
            F.col("_first.event_ts").alias("first_ts"),
            F.col("_first.record_offset").alias("first_offset"),
            "traffic_source",
            *STAGE_FLAGS,
        )
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Fold several summary rows of one session into one (used by the stream)."""
    first = F.struct(F.col("first_ts"), F.col("first_offset"))
    return (
        summaries.groupBy("session_id")
        .agg(
            F.min(first).alias("_first"),
            F.min_by("traffic_source", first).alias("traffic_source"),
            *[F.max(flag).alias(flag) for flag in STAGE_FLAGS],
        )
        .select(
            "session_id",
            F.col("_first.first_ts").alias("first_ts"),
            F.col("_first.first_offset").alias("first_offset"),
            "traffic_source",
            *STAGE_FLAGS,
        )
    )


def funnel_from_summaries(summaries: DataFrame) -> DataFrame:
    """Daily funnel: sessions by the UTC date of their first event, stage counts and rates."""
    daily = summaries.groupBy(utc_date("first_ts").alias("date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        *[
            F.sum(flag).cast("bigint").alias(name)
            for (name, _), flag in zip(STAGES, STAGE_FLAGS)
        ],
    )
    return daily.select(
        "date",
        "sessions",
        *[name for name, _ in STAGES],
        exact_ratio("purchases", "sessions", 0, 0, 2, factor=100).alias("cvr_pct"),
        exact_ratio("add_to_carts", "sessions", 0, 0, 2, factor=100).alias("cart_rate_pct"),
    )


def daily_funnel(events: DataFrame) -> DataFrame:
    """Per day: sessions, sessions reaching each stage, conversion and cart rates.

    A session belongs to the UTC date of its earliest event; a stage counts when
    the session has any event of that exact type. Stage order is not enforced and
    redelivered events change nothing.
    """
    return funnel_from_summaries(session_summaries(events))


def funnel_by_traffic_source(events: DataFrame) -> DataFrame:
    """Daily funnel split by the traffic source of each session's first event."""
    daily = session_summaries(events).groupBy(
        utc_date("first_ts").alias("date"), "traffic_source"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.sum("has_add_to_carts").cast("bigint").alias("add_to_carts"),
        F.sum("has_purchases").cast("bigint").alias("purchases"),
    )
    return daily.select(
        "date",
        "traffic_source",
        "sessions",
        "add_to_carts",
        "purchases",
        exact_ratio("purchases", "sessions", 0, 0, 2, factor=100).alias("cvr_pct"),
    )


def revenue_by_traffic_source(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per order date and traffic source of the session that placed the order.

    ``events`` has the funnel's columns and ``text_order_id``. An order belongs to the session
    of its earliest purchase; orders without one are a group of their own. Cancelled orders
    don't count, and every other one counts once.
    """
    known = materialize(events.filter(F.col("session_id").isNotNull()))
    bought = known.filter((F.col("event_type") == "purchase_complete") & F.col("text_order_id").isNotNull())
    placed = bought.groupBy(F.col("text_order_id").alias("order_id")).agg(F.min_by("session_id", F.struct("event_ts", "record_offset")).alias("session_id"))
    sources = session_summaries(known).select("session_id", "traffic_source")
    origin = placed.join(sources, "session_id").select("order_id", F.lit(True).alias("attributed"), "traffic_source")
    live = orders.filter(~F.col("is_cancelled")).join(origin, "order_id", "left")
    return live.groupBy("order_date", F.coalesce("attributed", F.lit(False)).alias("attributed"), "traffic_source").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(18,2)").alias("revenue")
    )


def daily_sessions_estimate(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sessions per UTC event date (HyperLogLog++).

    A session spanning midnight counts on both dates. ``rsd`` is the relative
    standard deviation of each estimate.
    """
    return (
        events.filter(F.col("session_id").isNotNull())
        .groupBy(utc_date("event_ts").alias("date"))
        .agg(F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions_estimate"))
    )
