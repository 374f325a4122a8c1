"""Data-quality checks: row contracts, column checks and table-level expectations.

A contract is a list of column checks. ``contract_failures`` evaluates all row
checks of a contract in one projection and explodes the failed ones, so the
table is read once and every violation is reported, not just the first. A
uniqueness check counts each key with a map-side-combined aggregate and joins
the repeated keys back; Spark broadcasts that key set when it turns out small
and otherwise shuffles both sides, splitting a skewed key across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_lake.defaults import ORDER_STATUSES


@dataclass(frozen=True)
class Check:
    """A row check on one column.

    ``fails`` builds a predicate that is true for a failing row; ``case`` builds
    the offending value reported (null for a missing value). ``unique`` checks
    are evaluated with a keyed count instead of a row predicate. Builders keep
    contracts free of Column objects until a session exists.
    """

    column: str
    name: str
    fails: Callable[[], Column] | None = None
    case: Callable[[], Column] | None = None
    unique: bool = False


def not_null(column: str) -> Check:
    return Check(
        column, "not_null", lambda: F.col(column).isNull(), lambda: F.lit(None).cast("string")
    )


def unique(column: str) -> Check:
    return Check(column, "unique", unique=True)


def accepted_values(column: str, values: Sequence[str]) -> Check:
    return Check(
        column,
        "accepted_values",
        lambda: F.col(column).isNotNull() & ~F.col(column).isin(*values),
        lambda: F.col(column).cast("string"),
    )


def min_value(column: str, low) -> Check:
    return Check(
        column, "min_value", lambda: F.col(column) < F.lit(low), lambda: F.col(column).cast("string")
    )


def min_exclusive(column: str, low) -> Check:
    return Check(
        column,
        "min_exclusive",
        lambda: F.col(column) <= F.lit(low),
        lambda: F.col(column).cast("string"),
    )


ORDERS_CONTRACT = (
    not_null("order_id"),
    unique("order_id"),
    not_null("customer_id"),
    not_null("status"),
    accepted_values("status", ORDER_STATUSES),
    not_null("total_amount"),
    min_value("total_amount", 0),
    not_null("created_at"),
)

# category must be present as a column but may be null, so it has no row check.
PRODUCTS_CONTRACT = (
    not_null("product_id"),
    unique("product_id"),
    not_null("title"),
    not_null("price"),
    min_exclusive("price", 0),
)
PRODUCTS_REQUIRED_COLUMNS = ("product_id", "title", "price", "category")

INVENTORY_CONTRACT = tuple(
    not_null(c)
    for c in ("sku_id", "product_id", "warehouse_id", "quantity_on_hand", "reorder_point")
)

# The types that the contracts' columns are converted to before they are checked.
ORDERS_TYPES = {"order_id": "string", "customer_id": "string", "status": "string", "total_amount": "double", "created_at": "timestamp"}
INVENTORY_TYPES = {"sku_id": "string", "product_id": "string", "warehouse_id": "string", "quantity_on_hand": "int", "reorder_point": "int"}


def missing_columns(df: DataFrame, checks: Sequence[Check], required: Sequence[str] = ()) -> list[str]:
    """Columns a contract needs that the frame lacks (a schema-level failure)."""
    wanted = [c.column for c in checks] + list(required)
    have = set(df.columns)
    return sorted({c for c in wanted if c not in have})


def _repeated_keys(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .filter(F.col("count") > 1)
        .select(F.col(column).alias(f"__dup_{column}"), F.lit(True).alias(f"__is_dup_{column}"))
    )


def contract_failures(df: DataFrame, checks: Sequence[Check], keep: Sequence[str]) -> DataFrame:
    """One row per (input row, failed check): ``keep`` columns, then column_name,
    check_name and failure_case. Identical input rows give identical output rows."""
    tagged = df
    for check in checks:
        if check.unique:
            dups = _repeated_keys(df, check.column)
            tagged = tagged.join(
                dups, tagged[check.column] == dups[f"__dup_{check.column}"], "left"
            ).drop(f"__dup_{check.column}")
    entries = []
    for check in checks:
        if check.unique:
            fails = F.coalesce(F.col(f"__is_dup_{check.column}"), F.lit(False))
            case = F.col(check.column).cast("string")
        else:
            fails, case = check.fails(), check.case()
        entries.append(
            F.when(
                fails,
                F.struct(
                    F.lit(check.column).alias("column_name"),
                    F.lit(check.name).alias("check_name"),
                    case.cast("string").alias("failure_case"),
                ),
            )
        )
    failures = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return tagged.select(*keep, F.explode(failures).alias("f")).select(
        "f.column_name", "f.check_name", "f.failure_case", *keep
    )


def validate(
    df: DataFrame,
    checks: Sequence[Check],
    types: dict[str, str],
    keep: Sequence[str],
    required: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Coerce ``df`` to the contract's column types and list every failure.

    A non-null value that does not convert is a ``dtype`` failure; NaN counts as
    missing. A column the contract needs but the frame lacks is one
    ``column_in_dataframe`` failure, and its row checks are skipped. The
    contract's checks run on the coerced values. Rows are never dropped and the
    run is never stopped: the coerced frame is returned together with the
    failures, and callers decide.
    """
    absent = missing_columns(df, checks, required)
    checks = [c for c in checks if c.column not in absent]
    kinds = dict(df.dtypes)
    coerced_cols, raw_cols, type_checks = [], [], []
    for c in df.columns:
        if c not in types:
            coerced_cols.append(F.col(c))
            continue
        raw = F.col(c)
        if kinds[c] in ("double", "float"):
            raw = F.when(~F.isnan(raw), raw)
        coerced_cols.append(raw.try_cast(types[c]).alias(c))
        raw_cols.append(F.col(c).cast("string").alias(f"__raw_{c}"))
        type_checks.append(
            Check(
                c,
                "dtype",
                lambda c=c: F.col(f"__raw_{c}").isNotNull() & F.col(c).isNull(),
                lambda c=c: F.col(f"__raw_{c}"),
            )
        )
    coerced = df.select(*coerced_cols, *raw_cols)
    failures = contract_failures(coerced, [*type_checks, *checks], keep)
    if absent:
        schema_rows = df.sparkSession.createDataFrame(
            [(c, "column_in_dataframe", None, *([None] * len(keep))) for c in absent],
            failures.schema,
        )
        failures = failures.unionByName(schema_rows)
    return coerced.select(*df.columns), failures


def order_contract_failures(orders: DataFrame) -> DataFrame:
    return contract_failures(orders, ORDERS_CONTRACT, ["order_id"])


def product_contract_failures(products: DataFrame) -> DataFrame:
    return contract_failures(products, PRODUCTS_CONTRACT, ["product_id"])


def inventory_contract_failures(counts: DataFrame) -> DataFrame:
    keep = ["file_date", "sku_id"] if "file_date" in counts.columns else ["sku_id"]
    out = contract_failures(counts, INVENTORY_CONTRACT, keep)
    return out.select(*keep, "column_name", "check_name")


def quality_log_rows(failures: DataFrame, table_name: str, run_id: str | None) -> DataFrame:
    """Quality-result log rows for contract failures: one 'fail' row per failure,
    failing_rows 1, total_rows unknown, details cut to 500 characters."""
    return failures.select(
        F.lit(run_id).cast("string").alias("run_id"),
        "check_name",
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.lit("fail").alias("result"),
        F.lit(1).cast("int").alias("failing_rows"),
        F.lit(None).cast("int").alias("total_rows"),
        F.substring("failure_case", 1, 500).alias("details"),
    )


def stamp_results(rows: DataFrame, checked_at: Column) -> DataFrame:
    """Add the write stamps of a quality-result row: a random result_id and checked_at."""
    return rows.select(
        F.expr("uuid()").alias("result_id"),
        "run_id",
        "check_name",
        "table_name",
        "column_name",
        "result",
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        "details",
        checked_at.alias("checked_at"),
    )


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls per column of one table, from a single aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)
    ]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return df.agg(*aggs).select(
        F.lit(table_name).alias("table_name"),
        stacked.alias("s"),
        F.col("__rows").cast("bigint").alias("total_rows"),
    ).select(
        "table_name",
        "s.column_name",
        F.col("s.null_count").cast("bigint").alias("null_count"),
        "total_rows",
    )


def duplicate_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Non-null values of ``column`` held by more than one row, reported as text.

    Rows are grouped on the column's own type (a bigint key shuffles as 8 bytes,
    not as its text) and only the repeated values are turned into text.
    """
    return (
        df.select(column)
        .filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(column).cast("string").alias("key_value"),
            "n_rows",
        )
    )


def status_violations(orders: DataFrame, accepted: Sequence[str] = ORDER_STATUSES) -> DataFrame:
    """Distinct non-null statuses outside the accepted set, with their row counts."""
    s = F.col("status")
    return (
        orders.filter(s.isNotNull() & ~s.isin(*accepted))
        .groupBy("status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )


def orphan_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines with a non-null order_id that matches no order."""
    return items.filter(F.col("order_id").isNotNull()).join(
        orders.select("order_id"), "order_id", "left_anti"
    ).select("item_id", "order_id")


def range_checks(df: DataFrame, bounds: Sequence[tuple[str, object, object]]) -> DataFrame:
    """Inclusive range checks (nulls ignored): one row per column with failing and
    total row counts and pass/fail."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(~F.col(c).between(F.lit(lo), F.lit(hi))).alias(f"__bad{i}")
        for i, (c, lo, hi) in enumerate(bounds)
    ]
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"__bad{i}").alias("failing_rows"))
                for i, (c, _, _) in enumerate(bounds)
            ]
        )
    )
    return df.agg(*aggs).select(rows.alias("r"), "__rows").select(
        "r.column_name",
        F.col("r.failing_rows").cast("bigint").alias("failing_rows"),
        F.col("__rows").cast("bigint").alias("total_rows"),
        F.when(F.col("r.failing_rows") == 0, "pass").otherwise("fail").alias("result"),
    )


def row_count_check(df: DataFrame, low: int, high: int) -> DataFrame:
    n = F.count(F.lit(1))
    return df.agg(
        n.cast("bigint").alias("row_count"),
        F.when(n.between(low, high), "pass").otherwise("fail").alias("result"),
    )


def repeated_value_rows(df: DataFrame, column: str) -> DataFrame:
    """One row, ``failing_rows``: rows whose non-null value of ``column`` is repeated."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    repeated = F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0))
    return counts.agg(F.coalesce(repeated, F.lit(0)).alias("failing_rows"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
