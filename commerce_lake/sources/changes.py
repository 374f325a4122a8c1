"""Change-data-capture records: decode and apply.

Each record value is ``{"before", "after", "op", "source": {"table", "lsn"},
"ts_ms"}`` with decimals and timestamps inside rows as strings. Deletes carry
only ``before`` and are followed by a tombstone (a null value), which is
skipped. The current table keeps, per key, the change with the largest log
position (lsn); redelivered copies carry the same lsn, so arrival order never
matters. Delete markers stay in the applied state, so a replayed older change
can never bring a deleted row back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.functions.dedup import latest_per_key
from commerce_lake.functions.json import whole_json

TOPIC_PREFIX = "shopdb.source_data."


@dataclass(frozen=True)
class ChangeTable:
    """A captured table: its topic suffix, key column and typed columns."""

    name: str
    key: str
    columns: Sequence[tuple[str, str]]

    @property
    def topic(self) -> str:
        return TOPIC_PREFIX + self.name

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


ORDERS = ChangeTable(
    "orders",
    "order_id",
    (
        ("order_id", "string"),
        ("customer_id", "string"),
        ("status", "string"),
        ("currency", "string"),
        ("subtotal", "decimal(12,2)"),
        ("discount_amount", "decimal(12,2)"),
        ("tax_amount", "decimal(12,2)"),
        ("shipping_amount", "decimal(12,2)"),
        ("total_amount", "decimal(12,2)"),
        ("created_at", "timestamp"),
        ("updated_at", "timestamp"),
    ),
)
ORDER_ITEMS = ChangeTable(
    "order_items",
    "item_id",
    (
        ("item_id", "string"),
        ("order_id", "string"),
        ("product_id", "string"),
        ("quantity", "int"),
        ("unit_price", "decimal(10,2)"),
        ("line_total", "decimal(12,2)"),
        ("created_at", "timestamp"),
    ),
)
CUSTOMERS = ChangeTable(
    "customers",
    "customer_id",
    (
        ("customer_id", "string"),
        ("email", "string"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("city", "string"),
        ("country", "string"),
        ("segment", "string"),
        ("created_at", "timestamp"),
        ("updated_at", "timestamp"),
    ),
)


def _typed(v, path: str, typ: str):
    return F.try_variant_get(v, path, typ)


def decode_changes(records: DataFrame, table: ChangeTable) -> DataFrame:
    """Typed changes of one table: key, lsn, op and the after-image columns.

    Records of other topics, tombstones and values that are not JSON are skipped.
    """
    v = whole_json("record_value")
    parsed = records.filter(
        (F.col("topic") == table.topic) & F.col("record_value").isNotNull()
    ).select("record_offset", v.alias("_v"))
    doc = F.col("_v")
    key = F.coalesce(
        _typed(doc, f"$.after.{table.key}", "string"),
        _typed(doc, f"$.before.{table.key}", "string"),
    )
    return parsed.filter(doc.isNotNull()).select(
        key.alias("_key"),
        _typed(doc, "$.source.lsn", "bigint").alias("last_lsn"),
        _typed(doc, "$.op", "string").alias("_op"),
        *[_typed(doc, f"$.after.{c}", t).alias(c) for c, t in table.columns],
    )


def apply_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Fold decoded changes into an applied state (delete markers included).

    ``state`` and ``changes`` share the decoded layout. Per key the change with
    the largest lsn wins; the fold is associative, so any batching and any
    replay give the same state.
    """
    rows = changes if state is None else state.unionByName(changes)
    return latest_per_key(rows, ["_key"], [F.col("last_lsn").desc_nulls_last()])


def current_rows(state: DataFrame, table: ChangeTable) -> DataFrame:
    """The current table: keys whose winning change is not a delete."""
    live = state.filter(F.col("_key").isNotNull() & ~F.coalesce(F.col("_op") == "d", F.lit(False)))
    return live.select(*table.column_names, "last_lsn")
