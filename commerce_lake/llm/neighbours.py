"""Nearest neighbours by inner product, with multiprobe p-stable hashing.

Each of a few tables projects the vectors on random directions and cuts the
projections into steps; the steps a vector falls on name its bucket. A query looks
into its own bucket and into those reached by moving one step along some
directions, in order of how near its projections are to their borders, that is how
likely a neighbour lies there. The candidates of all tables are merged and ranked by
the exact inner product in double precision.

Vectors get one more component that brings them to equal length, so the largest
inner product is the smallest distance. This is done apart for vectors whose lengths
differ by more than a factor of two, as the component would outweigh the others in
short vectors; queries look into the buckets of every such group. A query that finds
fewer than ``k`` others there is compared with all vectors. Equal vectors are searched once, and only
as many of them are candidates as an answer can hold. Large buckets are split, and
every part sees the queries of the bucket.

Vectors that are null, zero, or hold a null or non-finite component take no part.
Vectors of different lengths never meet. Ties go to the smaller id. Fewer than
``k`` candidates are all returned. Ids must be unique.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.session import materialize

TABLES, DIRECTIONS, STEP = 4, 4, 0.25
#: Buckets that a query looks into in each table. With random directions of 64
#: components, this many find more than nine in ten of the true neighbours.
PROBES = 24
#: Vectors of a bucket that are compared in one group.
BUCKET_ROWS = 1_000
_SEED = 17
#: More than there are powers of two among the lengths of vectors.
_GROUPS = 4096


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _projected(vectors: np.ndarray, lengths: np.ndarray, longest: np.ndarray, table: int) -> np.ndarray:
    """The projections in steps, of vectors scaled by the ``longest`` of their group."""
    vectors, extra = vectors / longest[:, None], np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))
    random = np.random.default_rng([_SEED, table, vectors.shape[1]])
    directions = np.linalg.qr(random.normal(size=(vectors.shape[1] + 1, max(1, min(DIRECTIONS, vectors.shape[1])))))[0]
    return (np.column_stack([vectors, extra]) @ directions + random.uniform(0, STEP, directions.shape[1])) / STEP


def _bucket(table: int, dimension: int, group: np.ndarray | int, steps: np.ndarray) -> np.ndarray:
    """One number for table, dimension, group of lengths and steps; a step lies within 16 of 0."""
    out = np.zeros(steps.shape[:-1], np.int64) + (int(dimension) * _GROUPS + group) * TABLES + table
    for k in range(steps.shape[-1]):
        out = out * 32 + steps[..., k].astype(np.int64) + 16
    return out


def _hashed(longest: np.ndarray, probes: int | None):
    """Rows by bucket: a candidate in one of each table, a query in ``probes`` of each group.

    ``longest`` has the greatest length in each group, in ascending order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                vectors = _vectors(part.column("embedding"))
                lengths = np.linalg.norm(vectors, axis=1)
                # Lengths that differ by rounding alone belong together.
                group = np.minimum(np.searchsorted(longest * (1 + 1e-9), lengths), len(longest) - 1)
                for table in range(TABLES):
                    at = _projected(vectors, lengths, longest[group] if probes is None else lengths, table)
                    steps = np.floor(at)
                    if probes is None:
                        found = [(np.arange(len(at)), _bucket(table, size, group, steps))]
                    else:
                        moves = np.array(list(itertools.product((0, -1, 1), repeat=at.shape[1])))
                        inside = at - steps
                        away = np.stack([np.zeros_like(inside), 1 - inside, inside], axis=-1)[:, np.arange(at.shape[1]), moves]
                        order = np.argsort((away**2).sum(-1), axis=1, kind="stable")[:, :probes]
                        rows = np.repeat(np.arange(len(at)), order.shape[1])
                        found = ((rows, _bucket(table, size, k, steps[:, None, :] + moves[order]).ravel()) for k in range(len(longest)))
                    for rows, buckets in found:
                        taken = part.take(pa.array(rows))
                        yield pa.RecordBatch.from_arrays([pa.array(buckets), taken.column("vec_id"), taken.column("embedding")], ["bucket", "vec_id", "embedding"])

    return run


def _ranked(k: int):
    def run(queries: pa.Table, found: pa.Table) -> pa.Table:
        none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(queries) or not len(found):
            return none
        asked, ids = queries.column("vec_id").to_numpy(), found.column("vec_id").to_numpy()
        left, right = (_vectors(x.column("embedding").combine_chunks()) for x in (queries, found))
        out = []
        for low in range(0, len(left), 256):
            rough = left[low : low + 256] @ right.T
            # Rounding must not cut between equal scores.
            least = np.partition(rough, max(0, rough.shape[1] - k), axis=1)[:, max(0, rough.shape[1] - k)]
            row, column = np.nonzero(rough >= (least - 1e-9 * np.maximum(1, abs(least)))[:, None])
            score = (left[low + row] * right[column]).sum(1)
            order = np.lexsort((ids[column], -score, row))
            row, column, score = row[order], column[order], score[order]
            keep = np.arange(len(row)) - np.searchsorted(row, row) < k
            out.append(pa.table({"query_id": asked[low + row[keep]], "vec_id": ids[column[keep]], "score": score[keep]}))
        return pa.concat_tables(out)

    return run


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _against_all(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """query_id, vec_id and score of the best rows for each query, from blocks of both."""
    parts, blocks = (-(-x.count() // BUCKET_ROWS) or 1 for x in (rows, queries))

    def dealt(table: DataFrame, own: int, others: int, place: Column) -> DataFrame:
        table = table.select(F.size("embedding").cast("long").alias("bucket"), "vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias("own"))
        return table.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).withColumn("part", place).drop("own", "other")

    rows = dealt(rows, parts, blocks, F.col("own") * blocks + F.col("other"))
    queries = dealt(queries, blocks, parts, F.col("other") * blocks + F.col("own"))
    return queries.groupBy("bucket", "part").cogroup(rows.groupBy("bucket", "part")).applyInArrow(_ranked(k), "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, is_query: Column, k: int, probes: int = PROBES) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest rows found for each query row.

    ``vectors`` has vec_id and embedding; ``is_query`` says which rows are queries.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asks")).filter(_usable("embedding") & F.col("vec_id").isNotNull())
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    most = rows.agg(F.max(length)).first()[0] or 1.0
    groups = rows.groupBy(F.floor(F.log2(F.lit(most)) - F.log2(length))).agg(F.max(length).alias("longest"))
    longest = np.array(sorted(x.longest for x in groups.collect() if x.longest) or [1.0])
    kinds = "bucket long, vec_id long, embedding array<double>"

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    kept = rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    found = materialize(kept.select("vec_id", "embedding").mapInArrow(_hashed(longest, None), kinds))
    asking = rows.filter("asks")
    distinct = materialize(asking.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")))
    looking = distinct.select("vec_id", "embedding").mapInArrow(_hashed(longest, probes), kinds)

    parts = found.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("parts"))
    found = found.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")
    looking = looking.join(parts, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    pairs = looking.groupBy("bucket", "part").cogroup(found.groupBy("bucket", "part")).applyInArrow(_ranked(k + 1), "query_id long, vec_id long, score double")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    merged = materialize(merged.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k + 1))
    served = merged.filter(F.col("rank") == k + 1).select("query_id")
    short = materialize(distinct.join(served, F.col("vec_id") == F.col("query_id"), "left_anti"))
    if not short.isEmpty():
        rest = _against_all(short, kept.select("vec_id", "embedding"), k + 1)
        rest = rest.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k + 1)
        merged = merged.join(served, "query_id", "left_semi").unionByName(rest)
    answers = merged.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("answers"))

    # Every query with the same vector gets the answer, without itself.
    own = asking.join(distinct.select("embedding", F.col("vec_id").alias("first")), "embedding").select(F.col("vec_id").alias("query_id"), "first")
    own = own.join(answers.withColumnRenamed("query_id", "first"), "first")
    others = F.slice(F.filter("answers", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    listed = own.select("query_id", F.posexplode(others).alias("place", "answer"))
    return listed.select("query_id", (F.col("place") + 1).alias("rank"), "answer.vec_id", "answer.score")
