"""Clickstream topic records: decode, quarantine and deduplicate.

A record's value is one JSON event. Decoding happens in the JVM with
``whole_json`` and ``try_variant_get``; nothing is parsed in Python.
Blank values are skipped, values that are not a JSON object are rejected as
``malformed`` and events whose timestamp is missing or not ISO 8601 as
``bad_timestamp``. The same functions serve a batch scan or a stream of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.functions.json import whole_json

# ISO 8601 date-time with optional fraction and optional zone (Z or +hh:mm).
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
BLANK = r"^\s*$"

EVENT_FIELDS = ("event_id", "session_id", "user_id", "event_type", "product_id", "page_url")

# Typed fields of an event's ``properties`` object, by the event types that carry them.
PROPERTY_FIELDS = (
    ("device_type", "string"),
    ("traffic_source", "string"),
    ("browser", "string"),
    ("os", "string"),
    ("page_title", "string"),
    ("time_on_page_seconds", "int"),
    ("product_id", "string"),
    ("quantity", "int"),
    ("cart_value", "double"),
    ("num_items", "int"),
    ("order_id", "string"),
    ("order_value", "double"),
    ("payment_method", "string"),
)


def _get(v: Column, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(v, path, typ)


def decode_records(records: DataFrame) -> DataFrame:
    """Attach the decoded event and a reject reason to every record.

    Adds ``is_blank``, ``reason`` (null for accepted events), the event fields,
    ``event_ts`` (UTC), a typed ``properties`` struct and ``text_order_id``, its
    order_id if that is text. Every field is read from the parsed Variant.
    """
    value = F.col("record_value")
    trimmed = F.btrim(value, F.lit(" \t\n\r"))
    parsed = records.select(
        "*",
        whole_json(value).alias("_v"),
        (trimmed.startswith("{") & trimmed.endswith("}")).alias("_braced"),
    ).select(
        "*",
        _get(F.col("_v"), "$.timestamp").alias("_ts_text"),
        _get(F.col("_v"), "$.properties", "variant").alias("_props"),
    )
    doc, props_v, ts_text = F.col("_v"), F.col("_props"), F.col("_ts_text")
    is_object = doc.isNotNull() & F.coalesce(F.col("_braced"), F.lit(False))
    event_ts = F.when(ts_text.rlike(ISO_TIMESTAMP), ts_text.try_cast("timestamp"))
    props = F.struct(*[_get(props_v, f"$.{name}", typ).alias(name) for name, typ in PROPERTY_FIELDS])
    order = _get(props_v, "$.order_id", "variant")
    text_order = F.when(F.schema_of_variant(order) == "STRING", _get(order, "$"))
    is_blank = F.coalesce(value.rlike(BLANK), F.lit(True))
    reason = (
        F.when(is_blank, F.lit(None))
        .when(~is_object, F.lit("malformed"))
        .when(event_ts.isNull(), F.lit("bad_timestamp"))
    )
    return parsed.select(
        *records.columns,
        is_blank.alias("is_blank"),
        reason.cast("string").alias("reason"),
        *[_get(doc, f"$.{name}").alias(name) for name in EVENT_FIELDS],
        event_ts.alias("event_ts"),
        props.alias("properties"),
        text_order.alias("text_order_id"),
    )


EVENT_COLUMNS = (
    "record_offset", "record_partition", "record_key", "received_at",
    *EVENT_FIELDS, "event_ts", "properties",
)


def _keep(decoded: DataFrame, wanted: Column, columns: Sequence[str | Column]) -> DataFrame:
    """Rows of ``decoded`` for which ``wanted`` holds, as a flat-map of each
    record to zero or one output row. Written as a generator rather than a
    filter so the decode is evaluated once per record and never copied into a
    pushed-down predicate. Only the listed columns are decoded."""
    cols = [F.col(c).alias(c) if isinstance(c, str) else c for c in columns]
    row = F.struct(wanted.alias("_wanted"), *cols)
    picked = F.explode(F.filter(F.array(row), lambda r: r["_wanted"])).alias("_r")
    return decoded.select(picked).select("_r.*").drop("_wanted")


def accepted_events(
    records: DataFrame, columns: Sequence[str | Column] = EVENT_COLUMNS
) -> DataFrame:
    """Typed events of every non-blank record that decodes cleanly (repeats kept).

    ``columns`` narrows the output (names or aliased expressions over the
    decoded columns) so a query decodes only the fields it uses."""
    decoded = decode_records(records)
    ok = ~F.col("is_blank") & F.col("reason").isNull()
    return _keep(decoded, ok, columns)


def rejected_records(records: DataFrame) -> DataFrame:
    """Quarantine rows: every non-blank record that could not be decoded, with why."""
    decoded = decode_records(records)
    bad = ~F.col("is_blank") & F.col("reason").isNotNull()
    return _keep(decoded, bad, ["record_offset", "record_key", "reason", "record_value", "received_at"])


def read_event_lines(spark, path: str) -> DataFrame:
    """Landed JSON-lines event files as records (one line each), ready for
    ``accepted_events`` / ``rejected_records``. The file name stands in for the
    topic key; the line's position is not needed downstream."""
    lines = spark.read.text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("record_offset"),
        F.lit(None).cast("int").alias("record_partition"),
        F.col("_metadata.file_name").alias("record_key"),
        F.col("value").alias("record_value"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


UNIQUE_EVENT_COLUMNS = (
    "event_id", "record_offset", "session_id", "user_id", "event_type", "product_id",
    "page_url", "event_ts", "received_at",
)


def unique_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the smallest record offset.

    Redelivered copies share the event_id; events without one are dropped.
    """
    w = Window.partitionBy("event_id").orderBy(F.col("record_offset").asc())
    return (
        events.filter(F.col("event_id").isNotNull())
        .withColumn("_copy", F.row_number().over(w))
        .filter(F.col("_copy") == 1)
        .select(*UNIQUE_EVENT_COLUMNS)
    )
