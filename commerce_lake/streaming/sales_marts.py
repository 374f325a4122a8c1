"""Daily revenue and category marts kept current from streams of orders and order lines.

The marts are sums, so a batch only adds differences to them: what the new version of an
order or line contributes, less what its old version did. Where ``sales = lines joined with
orders``, the difference is

    changed lines joined with the new orders  +  old lines joined with the changed orders

so a batch looks up only the orders and lines that its rows touch. An order whose newer
version has another status but the same date, and isn't cancelled, changes no line sales.

Each batch appends four layers (newest order versions, newest lines, differences per day,
differences per day and product); every few batches they are folded into snapshots. A batch
that runs again reads what was there before it and rewrites its own layers, so nothing is
counted twice. Readers take the layers up to the last batch that wrote all four.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from commerce_lake import session
from commerce_lake.operators import marts, silver
from commerce_lake.sources.tables import SCHEMAS, schema_of
from commerce_lake.sources.versions import finished_versions
from commerce_lake.streaming import state

DAYS = (
    "date date, order_count bigint, total_revenue decimal(18,2), cancelled_orders bigint, "
    "completed_orders bigint, completed_revenue decimal(18,2)"
)
SALES = "date date, product_id string, lines bigint, units bigint, revenue decimal(18,2)"


def _summed(*keys: str):
    """Add up the rows of each key; keys whose sums are all zero stay, as they do no harm."""
    def merge(rows: DataFrame) -> DataFrame:
        sums = [F.sum(x.name).cast(x.dataType).alias(x.name) for x in rows.schema if x.name not in keys]
        return rows.groupBy(*keys).agg(*sums)

    return merge


def _newest(choose: Callable[[DataFrame], DataFrame]):
    """The newest rows of a state whose layers also hold the rows that they replace (sign -1)."""
    return lambda rows: choose(rows.filter("sign > 0").drop("sign")).withColumn("sign", F.lit(1))


#: Per layer: its columns and how its rows are folded. The last one is written last.
LAYERS = {
    "orders": (SCHEMAS["shop_orders"] + ", sign int", _newest(silver.latest_orders)),
    "items": (SCHEMAS["shop_order_items"] + ", sign int", _newest(silver.latest_items)),
    "days": (DAYS, _summed("date")),
    "sales": (SALES, _summed("date", "product_id")),
}


def _rows(spark: SparkSession, root: str, name: str, before: int) -> DataFrame:
    return state.rows_before(spark, f"{root.rstrip('/')}/{name}", StructType.fromDDL(LAYERS[name][0]), before)


def _versions(spark: SparkSession, root: str, name: str, keys: DataFrame, before: int) -> DataFrame:
    """The newest stored rows of the keys (one column); the rest of the state is only scanned."""
    found = _rows(spark, root, name, before).join(keys.distinct(), keys.columns, "left_semi")
    return LAYERS[name][1](found)


def _signed(changes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Changed raw rows as signed silver rows."""
    new, old = (finish(changes.filter(F.col("sign") == x)).withColumn("sign", F.lit(x)) for x in (1, -1))
    return new.unionByName(old)


def _total(value: Column, kind: str = "bigint") -> Column:
    return F.coalesce(F.sum(value * F.col("sign")), F.lit(0)).cast(kind)


def _day_changes(orders: DataFrame) -> DataFrame:
    """Signed silver orders as differences of the sums per date."""
    one, money = F.lit(1), marts.MONEY
    return orders.groupBy(F.col("order_date").alias("date")).agg(
        _total(one).alias("order_count"),
        _total(F.col("total_amount"), money).alias("total_revenue"),
        _total(F.col("is_cancelled").cast("int")).alias("cancelled_orders"),
        _total(F.col("is_completed").cast("int")).alias("completed_orders"),
        _total(F.when(F.col("is_completed"), F.col("total_amount")), money).alias("completed_revenue"),
    )


def _sale_changes(lines: DataFrame) -> DataFrame:
    """Signed lines with their order's date as differences of the sums per date and product."""
    return lines.groupBy(F.col("order_date").alias("date"), "product_id").agg(
        _total(F.lit(1)).alias("lines"),
        _total(F.col("quantity")).alias("units"),
        _total(F.col("line_total"), marts.MONEY).alias("revenue"),
    )


def apply_batch(orders: DataFrame, items: DataFrame, root: str, batch_id: int, snapshot_every: int = 10) -> None:
    """Bring the marts up to date with a batch of raw order versions and order lines."""
    spark = orders.sparkSession
    path = lambda name: f"{root.rstrip('/')}/{name}"

    def stored(name: str, rows: DataFrame, key: str) -> DataFrame:
        """Store the newest rows of the batch's keys and, with sign -1, those they replace."""
        schema, newest = LAYERS[name]
        old = session.materialize(_versions(spark, root, name, rows.select(key), batch_id))
        new = newest(old.unionByName(rows.withColumn("sign", F.lit(1))))
        state.write_layer(new.unionByName(old.withColumn("sign", F.lit(-1))), path(name), batch_id)
        return spark.read.schema(schema).parquet(state.layer_path(path(name), batch_id))

    changed_orders = _signed(stored("orders", orders, "order_id"), silver.finish_orders)
    changed_lines = _signed(stored("items", items, "item_id"), silver.finish_items)
    state.write_layer(_day_changes(changed_orders), path("days"), batch_id)

    # changed lines with the orders as they are now
    now = _versions(spark, root, "orders", changed_lines.select("order_id"), batch_id + 1)
    first = marts.sold_lines(changed_lines, silver.finish_orders(now))
    # lines as they were, with the orders that began or ceased to count on a date
    moved = changed_orders.filter(~F.col("is_cancelled")).groupBy("order_id", "order_date").agg(F.sum("sign").alias("sign")).filter("sign <> 0")
    # a line may have belonged to another order before, so its newest row is found by its own id
    touched = _rows(spark, root, "items", batch_id).join(moved.select("order_id").distinct(), "order_id", "left_semi")
    before = silver.finish_items(_versions(spark, root, "items", touched.select("item_id"), batch_id))
    second = before.join(moved, "order_id")
    columns = ["order_date", "product_id", "quantity", "line_total", "sign"]
    state.write_layer(_sale_changes(first.select(*columns).unionByName(second.select(*columns))), path("sales"), batch_id)
    for name, (schema, merge) in LAYERS.items():
        state.maybe_snapshot(spark, path(name), StructType.fromDDL(schema), merge, batch_id, snapshot_every)


def _current(spark: SparkSession, root: str, name: str) -> DataFrame:
    complete = finished_versions(spark, f"{root.rstrip('/')}/sales", "batch_id")
    return LAYERS[name][1](_rows(spark, root, name, complete[-1] + 1 if complete else 0))


def current_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The daily revenue mart over all batches."""
    return marts.revenue_by_day(_current(spark, root, "days").filter("order_count > 0"))


def current_categories(spark: SparkSession, root: str, products: DataFrame) -> DataFrame:
    """The category mart over all batches, for silver ``products``."""
    return marts.categories_by_day(_current(spark, root, "sales").filter("lines > 0"), products)


def start_sales_stream(
    orders: DataFrame,
    items: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    snapshot_every: int = 10,
) -> StreamingQuery:
    """Start the upkeep over streaming DataFrames of raw orders and order lines.

    State and marts live under ``root``, progress in ``checkpoint``.
    """
    def packed(rows: DataFrame, name: str) -> DataFrame:
        kinds = {"order": schema_of("shop_orders"), "item": schema_of("shop_order_items")}
        return rows.select(*(F.struct(*kinds[k].fieldNames()).alias(k) if k == name else F.lit(None).cast(kinds[k]).alias(k) for k in kinds))

    def process(batch: DataFrame, batch_id: int) -> None:
        parts = [batch.filter(F.col(x).isNotNull()).select(f"{x}.*") for x in ("order", "item")]
        apply_batch(*parts, root, batch_id, snapshot_every)

    both = packed(orders, "order").unionByName(packed(items, "item"))
    writer = both.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
