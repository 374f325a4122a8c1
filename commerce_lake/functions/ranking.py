"""Ranking over a whole table without funnelling it through one task.

``rank()`` over an unpartitioned window sorts every row in a single task. Here
the table is first reduced to its distinct values with their row counts (a
grouped count, combined map-side, so one value held by a third of the rows
costs no more than any other). The values are sorted into ranges, each range is
ranked by itself, and its ranks are shifted by the row count of the ranges above
it, of which there is one number per range. Rows then take their value's rank
through an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.session import materialize


def rank_desc(df: DataFrame, value: str, out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + number of rows with a larger ``value`` (ties share a
    rank and leave a gap, nulls rank last), as bigint.

    ``df`` is read twice. ``ranges`` defaults to the shuffle partitions."""
    v, order = F.col(value), F.col(value).desc_nulls_last()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    sorted_ = counts.repartitionByRange(order) if ranges is None else counts.repartitionByRange(ranges, order)
    # stored, so that every later pass sees the same ranges
    keyed = materialize(sorted_.withColumn("_range", F.spark_partition_id()))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy("_range").agg(F.sum("_n").alias("_rows"))
    offsets = sizes.select(
        "_range", F.coalesce(F.sum("_rows").over(before.orderBy("_range")), F.lit(0)).alias("_offset")
    )
    inside = F.coalesce(F.sum("_n").over(before.partitionBy("_range").orderBy(order)), F.lit(0))
    ranks = (
        keyed.withColumn("_before", inside)
        .join(F.broadcast(offsets), "_range")
        .select(v.alias("_value"), (F.col("_offset") + F.col("_before") + 1).cast("bigint").alias(out))
    )
    return df.join(ranks, v.eqNullSafe(F.col("_value")), "inner").drop("_value")
