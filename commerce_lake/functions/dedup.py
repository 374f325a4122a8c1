"""Newest row per key.

Written as ``row_number() == 1`` over a key-partitioned window. Spark plans this
as a WindowGroupLimit that runs once before the shuffle and once after it, so a
key with millions of copies is cut to one row per input partition map-side and
never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(c: str) -> Column:
    """Descending with nulls first: a missing timestamp counts as the newest."""
    return F.col(c).desc_nulls_first()


def latest_first(c: str) -> Column:
    """Descending with nulls last."""
    return F.col(c).desc_nulls_last()


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    tie_break_rest: bool = True,
) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order``.

    When ``tie_break_rest`` is set, the remaining columns (in schema order,
    descending, nulls last) finish the order, so the kept row does not depend on
    input order or partitioning.
    """
    named = {c for c in keys}
    ordering = list(order)
    if tie_break_rest:
        ordering += [F.col(c).desc_nulls_last() for c in df.columns if c not in named]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    rn = "__row_in_key"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)
