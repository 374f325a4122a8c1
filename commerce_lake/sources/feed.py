"""Product-feed pages: flatten either feed shape into catalogue rows.

Two feed shapes exist. The primary endpoint returns a JSON array of products
with a nested ``rating: {rate, count}``; the fallback endpoint returns
``{"products": [...]}`` with a scalar ``rating``, a ``thumbnail`` and a
``stock`` count. Pages are parsed once into a Variant in the JVM and exploded;
each page is one row, so pages spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.functions.json import whole_json
from commerce_lake.operators.quality import union_all

FEED_COLUMNS = (
    "fetch_id", "product_id", "title", "category", "price", "description", "image_url",
    "rating_rate", "rating_count", "endpoint", "fetched_at",
)

# Length limits of the product table's text columns, in characters.
TITLE_LIMIT = 500
CATEGORY_LIMIT = 100
DESCRIPTION_LIMIT = 2000
IMAGE_URL_LIMIT = 500


def _get(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _primary(rec: Column) -> list[Column]:
    rating = _get(rec, "$.rating", "variant")
    rated = _is_object(rating)
    return [
        _get(rec, "$.id", "decimal(38,0)").cast("string").alias("product_id"),
        _get(rec, "$.title", "string").alias("title"),
        _get(rec, "$.category", "string").alias("category"),
        _get(rec, "$.price", "double").alias("price"),
        _get(rec, "$.description", "string").alias("description"),
        _get(rec, "$.image", "string").alias("image_url"),
        F.when(rated, F.coalesce(_get(rating, "$.rate", "double"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("rating_rate"),
        F.when(rated, F.coalesce(_get(rating, "$.count", "int"), F.lit(0))).otherwise(F.lit(0)).alias("rating_count"),
    ]


def _fallback(rec: Column) -> list[Column]:
    def text(path: str, default: str = "") -> Column:
        return F.coalesce(_get(rec, path, "string"), F.lit(default))

    return [
        _get(rec, "$.id", "decimal(38,0)").cast("string").alias("product_id"),
        text("$.title").alias("title"),
        text("$.category", "general").alias("category"),
        F.coalesce(_get(rec, "$.price", "double"), F.lit(0.0)).alias("price"),
        text("$.description").alias("description"),
        text("$.thumbnail").alias("image_url"),
        F.coalesce(_get(rec, "$.rating", "double"), F.lit(0.0)).alias("rating_rate"),
        F.coalesce(_get(rec, "$.stock", "int"), F.lit(0)).alias("rating_count"),
    ]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with their parsed body and shape: 'primary', 'fallback' or null."""
    body = whole_json("body")
    ok = F.col("http_status") == 200
    return pages.select(
        "*",
        F.when(ok, body).alias("_doc"),
    ).select(
        "*",
        F.when(_get(F.col("_doc"), "$", "array<variant>").isNotNull(), F.lit("primary"))
        .when(_get(F.col("_doc"), "$.products", "array<variant>").isNotNull(), F.lit("fallback"))
        .alias("shape"),
    )


def failed_pages(pages: DataFrame) -> DataFrame:
    """Fetched pages that yield no records: bad status, unparseable or unknown shape."""
    return parse_pages(pages).filter(F.col("shape").isNull()).select(
        "fetch_id", "endpoint", "http_status", "fetched_at"
    )


_BASE = ("fetch_id", "endpoint", "fetched_at")
_RECORDS = {"primary": "$", "fallback": "$.products"}


def _records(pages: DataFrame, shape: str) -> DataFrame:
    """One row per record of the usable pages of one shape, with the record as ``rec``."""
    some = parse_pages(pages).filter(F.col("shape") == shape)
    return some.select(*_BASE, F.explode(_get(F.col("_doc"), _RECORDS[shape], "array<variant>")).alias("rec"))


def flatten_feed(pages: DataFrame) -> DataFrame:
    """One catalogue row per product record on a usable page (repeats across
    fetches stay), in either feed shape."""
    primary = _records(pages, "primary").select(*_BASE, *_primary(F.col("rec")))
    fallback = _records(pages, "fallback").select(*_BASE, *_fallback(F.col("rec")))
    return primary.unionByName(fallback).select(*FEED_COLUMNS)


# One decimal number; white space around it is ignored.
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
# What a record of either shape holds where a field is missing altogether.
_MISSING = {"primary": {}, "fallback": {"title": "", "category": "general", "price": 0.0}}
_NUMBERS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _text(shape: str, field: str) -> Column:
    """A text field of a record; a missing one has its default, a JSON null is null."""
    default = F.lit(_MISSING[shape].get(field)).cast("string")
    return F.when(_get(F.col("rec"), f"$.{field}", "variant").isNull(), default).otherwise(_get(F.col("rec"), f"$.{field}", "string"))


def validate_feed(pages: DataFrame) -> DataFrame:
    """Every feed record converted to the products contract's types, with the checks it fails.

    Each JSON value is converted by its own type: numbers become text where text is wanted,
    and text that holds one decimal number becomes a price. ``failed_checks`` is in
    alphabetical order and empty for a valid record; ``price_text`` is the price as given.
    No failure drops a record.
    """
    found = []
    for shape in _RECORDS:
        given = _get(F.col("rec"), "$.price", "variant")
        fields = _records(pages, shape).select(
            "fetch_id",
            _text(shape, "id").alias("product_id"),
            _text(shape, "title").alias("title"),
            _text(shape, "category").alias("category"),
            F.coalesce(F.schema_of_variant(given), F.lit("MISSING")).alias("kind"),
            _get(given, "$", "string").alias("price_text"),
        )
        readable = F.col("kind").rlike(_NUMBERS) | ((F.col("kind") == "STRING") & F.col("price_text").rlike(_NUMBER_TEXT))
        default = F.lit(_MISSING[shape].get("price")).cast("double")
        price = F.when(F.col("kind") == "MISSING", default).when(readable, F.trim(F.regexp_replace("price_text", r"\s", "")).try_cast("double"))
        found.append(fields.withColumn("price", price))
    records = union_all(found)
    # A page's records came in one row, so these groups are no larger than a page.
    copies = F.count(F.lit(1)).over(Window.partitionBy("fetch_id", "product_id"))
    price, kind = F.col("price"), F.col("kind")
    checks = {
        "price_min_exclusive": price <= 0,
        "price_not_null": price.isNull() & kind.isin("VOID", "MISSING"),
        "price_type": price.isNull() & ~kind.isin("VOID", "MISSING"),
        "product_id_not_null": F.col("product_id").isNull(),
        "product_id_unique": F.col("product_id").isNotNull() & (F.col("copies") > 1),
        "title_not_null": F.col("title").isNull(),
    }
    failed = F.array_compact(F.array(*(F.when(fails, F.lit(name)) for name, fails in checks.items())))
    return records.withColumn("copies", copies).select("fetch_id", "product_id", "title", "category", "price", failed.alias("failed_checks"), "price_text")


def feed_failures(records: DataFrame) -> DataFrame:
    """The failed checks of validated records, one row each, as the quality log takes them."""
    each = records.select("*", F.explode("failed_checks").alias("failed"))
    column = F.when(F.col("failed").startswith("price"), "price").when(F.col("failed").startswith("title"), "title").otherwise("product_id")
    case = F.when(column == "price", F.col("price_text")).otherwise(F.col("product_id"))
    name = F.expr("substring(failed, length(column_name) + 2)")
    return each.select(column.alias("column_name"), "failed", case.alias("failure_case"), "product_id").select("column_name", name.alias("check_name"), "failure_case", "product_id")


def conform_products(feed: DataFrame) -> DataFrame:
    """Fit flattened feed rows to the product table's shape and length limits."""
    return feed.select(
        "fetch_id",
        "product_id",
        F.substring("title", 1, TITLE_LIMIT).alias("title"),
        F.substring("category", 1, CATEGORY_LIMIT).alias("category"),
        F.col("price").try_cast("decimal(10,2)").alias("price"),
        F.substring("description", 1, DESCRIPTION_LIMIT).alias("description"),
        F.substring("image_url", 1, IMAGE_URL_LIMIT).alias("image_url"),
        F.coalesce(F.col("rating_rate").try_cast("decimal(3,2)"), F.lit(0).cast("decimal(3,2)")).alias(
            "rating"
        ),
        F.coalesce("rating_count", F.lit(0)).alias("rating_count"),
        F.col("fetched_at").alias("created_at"),
    )
