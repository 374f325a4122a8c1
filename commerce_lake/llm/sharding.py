"""Shuffle documents over shards reproducibly, with equal row counts.

Rows are numbered in the order of their id, text checksum and size. A keyed
permutation sends row number r to p(r); the shard is p(r) modulo the number of
shards and the slot is p(r) divided by it. Where a row lands depends on the key
and the rows alone, and can be computed from its number without a table.

The permutation is a Feistel network on the next even number of bits; a result
beyond the last row goes through it again until it falls inside.

Null texts have size 0 and the checksum of an empty text. Repeated rows take
consecutive numbers. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.llm.textops import mixed
from commerce_lake.session import materialize

#: Bytes that each document takes besides its text.
OVERHEAD = 16
_ROUNDS = 6
#: Copies of one row that are spelled out at a time.
_BLOCK = 100_000


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A one-to-one mapping of 0 .. total - 1 to itself, chosen by ``key``."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & mask
        for turn in range(_ROUNDS):
            secret = mixed(np.array([(key * _ROUNDS + turn) & (1 << 64) - 1], np.uint64))
            left, right = right, left ^ (mixed(right + secret) & mask)
        out[outside] = left << half | right
        outside = out >= total
    return out.astype(np.int64)


def shard(docs: DataFrame, shards: int, key: int = 0) -> DataFrame:
    """Per document (doc_id, text): size, text_crc32, row_number, shard and slot.

    Only ids, sizes and checksums move; equal ones travel as one row with a count.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    order = ["doc_id", "text_crc32", "size"]
    groups = rows.groupBy(*order).agg(F.count("*").alias("copies"))
    groups = materialize(groups.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    before, total = {}, 0
    for part, copies in sorted(groups.groupBy("part").agg(F.sum("copies")).collect()):
        before[part], total = total, total + copies

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            parts, copies = batch.column("part").to_numpy(), batch.column("copies").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
            for low, high in zip(edges[:-1], edges[1:]):
                if low == high:
                    continue
                part, after = int(parts[low]), np.cumsum(copies[low:high])
                begin = seen.get(part, before[part])
                seen[part] = begin + int(after[-1])
                for done in range(0, int(after[-1]), _BLOCK):
                    number = np.arange(done, min(done + _BLOCK, int(after[-1])))
                    own = batch.take(pa.array(low + np.searchsorted(after, number, "right")))
                    at = permuted(begin + number, total, key)
                    made = [begin + number, (at % shards).astype(np.int32), at // shards]
                    yield pa.RecordBatch.from_arrays([*(own.column(x) for x in order), *map(pa.array, made)], [*order, "row_number", "shard", "slot"])

    return groups.mapInArrow(place, f"doc_id {kind}, text_crc32 long, size long, row_number long, shard int, slot long")
