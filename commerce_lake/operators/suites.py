"""Check suites over source, silver and gold tables.

A suite is a list of column checks. All row-level checks of one table are
fused into a single aggregate pass; each uniqueness check adds one grouped
count and each relationship check one anti-join. Results come back as rows in
the quality-results shape: check, table, column, pass/warn/fail, failing and
total rows, and a short detail.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.defaults import ORDER_STATUSES
from commerce_lake.operators.quality import union_all

STOCK_STATUSES = ("out_of_stock", "low_stock", "healthy", "overstock")


@dataclass(frozen=True)
class Rule:
    """One check of one column (or of the whole table when column is None)."""

    table: str
    column: str | None
    kind: str  # not_null, unique, accepted_values, between, relationship, row_count
    args: tuple = field(default_factory=tuple)

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.table}" + (f"_{self.column}" if self.column else "")


def _rules(table: str, spec: Mapping[str, Sequence[tuple]]) -> list[Rule]:
    return [Rule(table, column, kind, tuple(args)) for column, checks in spec.items() for kind, *args in checks]


NN, UQ = ("not_null",), ("unique",)

SOURCE_SUITE = (
    _rules("shop_orders", {
        "order_id": [NN, UQ],
        "status": [NN, ("accepted_values", ORDER_STATUSES)],
        "total_amount": [NN],
    })
    + _rules("shop_order_items", {"item_id": [NN, UQ], "quantity": [NN]})
    + _rules("shop_customers", {"customer_id": [NN, UQ], "email": [NN, UQ]})
    + _rules("shop_products", {"product_id": [NN, UQ]})
    + _rules("stock_counts", {"sku_id": [NN]})
)

SILVER_SUITE = (
    _rules("silver_orders", {
        "order_id": [NN, UQ],
        "customer_id": [NN],
        "status": [NN, ("accepted_values", ORDER_STATUSES)],
        "total_amount": [NN],
        "order_date": [NN],
    })
    + _rules("silver_order_items", {
        "item_id": [NN, UQ],
        "order_id": [NN, ("relationship", "silver_orders", "order_id")],
        "quantity": [NN],
        "unit_price": [NN],
    })
    + _rules("silver_products", {"product_id": [NN, UQ], "price": [NN]})
    + _rules("silver_inventory", {"sku_id": [NN], "quantity_on_hand": [NN]})
)

GOLD_SUITE = (
    _rules("daily_revenue", {"date": [NN, UQ], "total_revenue": [NN], "order_count": [NN]})
    + _rules("category_performance", {"date": [NN], "category": [NN]})
    + _rules("inventory_health", {"sku_id": [NN], "status_flag": [("accepted_values", STOCK_STATUSES)]})
    + _rules("top_products", {"product_id": [NN, UQ], "rank": [NN]})
)

# Silver checks that dirty sources fail without making the marts wrong: the marts leave
# such rows out or give them a group of their own. They warn; all other checks block gold.
TOLERATED = frozenset({
    "not_null_silver_orders_customer_id",
    "not_null_silver_orders_status",
    "accepted_values_silver_orders_status",
    "not_null_silver_orders_order_date",
    "not_null_silver_order_items_order_id",
    "relationship_silver_order_items_order_id",
    "not_null_silver_inventory_sku_id",
})

# Expectations on the daily revenue mart; a failure only warns.
EXPECTATION_SUITE = _rules("daily_revenue", {
    "date": [NN, UQ],
    "total_revenue": [("between", 0, 1_000_000)],
    "order_count": [("between", 1, 10_000)],
    "avg_order_value": [NN],
}) + [Rule("daily_revenue", None, "row_count", (1, 365))] + _rules(
    "daily_revenue", {"total_revenue": [NN]}
)


def _row_predicate(rule: Rule):
    c = F.col(rule.column) if rule.column else None
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(*rule.args[0])
    if rule.kind == "between":
        return c.isNotNull() & ~c.between(rule.args[0], rule.args[1])
    return None


def run_suite(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    failed_as: str = "fail",
    tolerated: Collection[str] = (),
) -> DataFrame:
    """Evaluate ``rules`` over ``tables`` and return one result row per rule.

    A failed check has the result ``failed_as``, or ``warn`` if it is tolerated.
    """
    frames = []
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        by_table.setdefault(rule.table, []).append(rule)
    for table, table_rules in by_table.items():
        df = tables[table]
        row_rules = [r for r in table_rules if _row_predicate(r) is not None]
        aggs = [F.count(F.lit(1)).alias("__total")] + [
            F.count_if(_row_predicate(r)).alias(f"__r{i}") for i, r in enumerate(row_rules)
        ]
        extra = []
        for r in table_rules:
            if r.kind == "unique":
                # counts per value, nulls included, give both the total and the repeats
                counts = df.groupBy(r.column).count()
                repeated = F.col(r.column).isNotNull() & (F.col("count") > 1)
                extra.append((r, counts.agg(
                    F.coalesce(F.sum(F.when(repeated, F.col("count"))), F.lit(0)).alias("n"),
                    F.coalesce(F.sum("count"), F.lit(0)).alias("__total"),
                    F.count_if(repeated).alias("values"),
                )))
            elif r.kind == "relationship":
                parent = (
                    tables[r.args[0]].select(F.col(r.args[1]).alias(r.column)).distinct()
                    .withColumn("__found", F.lit(True))
                )
                linked = df.select(r.column).join(parent, r.column, "left")
                orphan = F.col(r.column).isNotNull() & F.col("__found").isNull()
                extra.append((r, linked.agg(
                    F.count_if(orphan).alias("n"),
                    F.count(F.lit(1)).alias("__total"),
                    F.lit(None).alias("values"),
                )))
            elif r.kind == "row_count":
                lo, hi = r.args
                n = F.count(F.lit(1))
                extra.append((r, df.agg(
                    F.when(n.between(lo, hi), 0).otherwise(1).alias("n"),
                    n.alias("__total"),
                    F.lit(None).alias("values"),
                )))
        totals = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(
                F.lit(r.name).alias("check_name"),
                F.lit(r.column).cast("string").alias("column_name"),
                F.col(f"__r{i}").cast("bigint").alias("failing_rows"),
            )
            for i, r in enumerate(row_rules)
        ])) if row_rules else None
        if stacked is not None:
            frames.append(totals.select(stacked.alias("s"), "__total").select(
                "s.check_name", F.lit(table).alias("table_name"), "s.column_name",
                "s.failing_rows", F.col("__total").cast("bigint").alias("total_rows"),
                F.lit(None).cast("string").alias("details"),
            ))
        for r, agg in extra:
            detail = (
                F.concat(F.col("values").cast("string"), F.lit(" repeated values"))
                if r.kind == "unique" else F.lit(None).cast("string")
            )
            frames.append(agg.select(
                F.lit(r.name).alias("check_name"), F.lit(table).alias("table_name"),
                F.lit(r.column).cast("string").alias("column_name"),
                F.col("n").cast("bigint").alias("failing_rows"),
                F.col("__total").cast("bigint").alias("total_rows"),
                detail.alias("details"),
            ))
    results = union_all(frames)
    return results.select(
        "check_name", "table_name", "column_name",
        F.when(F.col("failing_rows") == 0, "pass")
        .when(F.col("check_name").isin(*tolerated), "warn").otherwise(failed_as).alias("result"),
        "failing_rows", "total_rows", "details",
    )
