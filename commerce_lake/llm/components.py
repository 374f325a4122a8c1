"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b), where component is the smallest node reachable.

    Each turn points every node at its smallest neighbour, and all its other
    neighbours at that one too, so long chains shrink by a constant factor and a
    node with many links is only ever the far end of pairs. Nodes without links to
    others do not appear.
    """
    both = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(both)
    while True:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Larger neighbours move to the smallest node around.
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(large.unionByName(least.select("a", F.col("low").alias("b"))).filter("a <> b").distinct())
        # Smaller neighbours, and the node itself, move to the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        new = materialize(small.unionByName(low.select("a", F.col("low").alias("b"))).filter("a <> b").distinct())
        # Done when no node has two targets or is itself a target.
        ends = new.select(F.col("a").alias("node"), F.lit(1).alias("child"), F.lit(0).alias("root")).unionByName(new.select(F.col("b").alias("node"), F.lit(0).alias("child"), F.lit(1).alias("root")))
        mixed = ends.groupBy("node").agg(F.sum("child").alias("child"), F.max("root").alias("root")).filter("child + root > 1")
        if mixed.isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        edges = new
