"""Products in baskets, against their list prices and the clickstream, and their demand."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.functions.exprs import date_lit, exact_ratio
from commerce_lake.operators.marts import MONEY, product_sales, sold_lines
from commerce_lake.session import materialize

#: Products of an order that one task pairs with as many others.
BLOCK = 500


def bought_together(items: DataFrame, orders: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance.

    A product counts once per order. The products of an order are dealt into blocks, and each
    pair of blocks is joined by itself, so the pairs of a very large order spread over tasks.
    """
    baskets = materialize(sold_lines(items, orders).filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct())
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("int")
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    # A product's count travels with it, so the many pairs need no further join.
    dealt = baskets.join(counts, "product_id").join(sizes, "order_id").select("order_id", F.struct("product_id", "n").alias("product"), blocks.alias("blocks"), F.pmod(F.xxhash64("product_id"), blocks).cast("int").alias("own"))
    own, last = F.col("own"), F.col("blocks") - 1
    # Blocks are paired in one order only, so each pair of products is made once.
    left = dealt.select("order_id", F.col("product").alias("p"), own.alias("first"), F.explode(F.sequence(own, last)).alias("second"))
    right = dealt.select("order_id", F.col("product").alias("q"), F.explode(F.sequence(F.lit(0), own)).alias("first"), own.alias("second"))
    # Few rows give many pairs, so partitions mustn't be put together by their size.
    keys = ["order_id", "first", "second"]
    parts = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = left.repartition(parts, *keys).join(right.repartition(parts, *keys), keys).filter("first < second and p <> q or p < q")
    pairs = pairs.select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"))
    together = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together")).select(
        F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"), "orders_together",
        F.col("a.n").alias("orders_a"), F.col("b.n").alias("orders_b"),
    )
    total = baskets.agg(F.count_distinct("order_id").alias("total")).first()[0]
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", (F.col("orders_together").cast("double") * total / chance).alias("lift")
    )


def price_realisation(items: DataFrame, orders: DataFrame, loads: DataFrame) -> DataFrame:
    """Revenue per product against the list prices in force when its orders were made.

    ``loads`` are raw product rows; a price holds from its row's created_at until the next.
    Each product's prices travel as one row, so a best seller's lines aren't multiplied.
    """
    priced = loads.filter((F.col("price") > 0) & F.col("created_at").isNotNull())
    newest = priced.groupBy("product_id", "created_at").agg(F.max(F.struct("updated_at", "price"))["price"].alias("price"))
    history = newest.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("created_at", "price"))).alias("prices"))
    ordered = orders.filter(~F.col("is_cancelled")).select("order_id", F.col("created_at").alias("ordered_at"))
    lines = items.join(ordered, "order_id").join(history, "product_id", "left")
    earlier = F.filter("prices", lambda x: x["created_at"] <= F.col("ordered_at"))
    lines = lines.withColumn("list_price", F.get(earlier, F.size(earlier) - 1)["price"])
    has_price = F.col("list_price").isNotNull()
    money = lambda value: F.coalesce(F.sum(F.when(has_price, value)), F.lit(0)).cast(MONEY)
    found = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~has_price).alias("unpriced_lines"),
        money(F.col("line_total")).alias("revenue"),
        money(F.col("quantity") * F.col("list_price")).alias("list_revenue"),
    )
    discount = exact_ratio(F.col("list_revenue") - F.col("revenue"), "list_revenue", 2, 2, 2, factor=100)
    return found.withColumn("discount_pct", discount)


def product_conversion(events: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Per product, sessions that viewed it or put it in a cart, against its sales.

    ``events`` has session_id, event_type and product_id. A session counts once per product,
    however busy it is. ``abandoned_sessions`` put it in a cart and never bought anything.
    """
    kinds = ("product_view", "add_to_cart", "purchase_complete")
    seen = materialize(events.filter(F.col("session_id").isNotNull() & F.col("event_type").isin(*kinds)).distinct())
    is_kind = lambda kind: F.max((F.col("event_type") == kind).cast("int"))
    shown = seen.filter(F.col("product_id").isNotNull() & (F.col("event_type") != kinds[2]))
    per_session = shown.groupBy("session_id", "product_id").agg(is_kind(kinds[0]).alias("viewed"), is_kind(kinds[1]).alias("carted"))
    buyers = seen.filter(F.col("event_type") == kinds[2]).select("session_id").distinct().withColumn("bought", F.lit(1))
    clicks = per_session.join(buyers, "session_id", "left").groupBy("product_id").agg(
        F.sum("viewed").alias("view_sessions"),
        F.sum("carted").alias("cart_sessions"),
        F.sum(F.when(F.col("bought").isNull(), F.col("carted"))).alias("abandoned_sessions"),
    )
    sold = product_sales(daily_sales).filter(F.col("product_id").isNotNull()).select("product_id", "order_count", "units_sold")
    columns = ("view_sessions", "cart_sessions", "abandoned_sessions", "order_count", "units_sold")
    found = clicks.join(sold, "product_id", "full").select("product_id", *(F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in columns))
    return found.withColumn("cart_pct", exact_ratio("cart_sessions", "view_sessions", 0, 0, 2, factor=100))


#: Days that a product's level is taken from; the demand of all products is compared with as
#: many days before.
LEVEL_DAYS = 28
#: Units that damp the growth of small shops, whose figures are mostly chance.
DAMPING = 500


def demand_forecast(daily_sales: DataFrame, start: date, days: int) -> DataFrame:
    """Units that each product is expected to sell on each of ``days`` dates from ``start``.

    A product's mean daily units over the last four weeks, moved on by half of the growth
    of all products over the four weeks before. Only sales before ``start`` are used; every
    product sold by then is there.
    """
    day = lambda back: date_lit(start - timedelta(days=back))
    past = daily_sales.filter((F.col("date") < day(0)) & F.col("product_id").isNotNull())
    units = lambda since, until: F.coalesce(F.sum(F.when((F.col("date") >= day(since)) & (F.col("date") < day(until)), F.col("units"))), F.lit(0))
    levels = materialize(past.groupBy("product_id").agg(units(LEVEL_DAYS, 0).alias("last"), units(2 * LEVEL_DAYS, LEVEL_DAYS).alias("before")))
    last, before = levels.agg(F.coalesce(F.sum("last"), F.lit(0)), F.coalesce(F.sum("before"), F.lit(0))).first()
    growth = min(1.5, max(0.8, (last + DAMPING) / (before + DAMPING)))
    # The level stands for the middle of its days, which lies further back for each date.
    factors = [growth ** (((LEVEL_DAYS + 1) / 2 + ahead) / LEVEL_DAYS / 2) for ahead in range(days)]
    dates = F.explode(F.array(*(F.struct(day(-ahead).alias("date"), F.lit(x).alias("factor")) for ahead, x in enumerate(factors))))
    return levels.select("product_id", "last", dates.alias("d")).select(
        "product_id", "d.date", (F.col("last") / LEVEL_DAYS * F.col("d.factor")).alias("units_forecast")
    )
