"""Find passages of test sets in training documents.

A test item is cut into windows of 13 consecutive words; an item with fewer
words is one window. A document word inside any occurrence of a window is hit.
Each task indexes the words of its own documents and searches all windows there,
so documents are never shuffled. A run of words that no test item uses cannot
hold a window and stays out of the index.

Null and empty texts have no words. Items without words match nothing. Repeated
documents each get their row; repeated items count once by their id, and an item
without an id marks words but is not listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.llm.fm_index import FmIndex
from commerce_lake.llm.textops import ALPHANUMERIC, hashes_of, slices, word_hashes, words
from commerce_lake.session import materialize

WINDOW = 13
#: Test text that one pass searches for. A larger test set takes several passes.
PASS_BYTES = 16 << 20


@dataclass
class Phrases:
    vocabulary: np.ndarray  # sorted word hashes; word number k + 1 is entry k
    windows: np.ndarray  # word numbers, padded with 0 on the left
    owners: list[np.ndarray]  # items of each window
    items: list[str | None]
    shortest: int


def phrases(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> Phrases:
    """The distinct windows of the (id, text) items."""
    hashed = hashes_of([text or "" for _, text in items], ALPHANUMERIC)
    vocabulary = np.unique(np.concatenate([*hashed, np.empty(0, np.uint64)]))
    owners: dict[tuple[int, ...], set[int]] = {}
    for item, words_ in enumerate(hashed):
        numbers = (np.searchsorted(vocabulary, words_) + 1).tolist()
        for k in range(max(1, len(numbers) - window + 1) if numbers else 0):
            owners.setdefault(tuple(numbers[k : k + window]), set()).add(item)
    table = np.zeros((len(owners), window), np.int64)
    for row, phrase in enumerate(owners):
        table[row, window - len(phrase) :] = phrase
    return Phrases(vocabulary, table, [np.array(sorted(x)) for x in owners.values()], [k for k, _ in items], min(map(len, owners), default=0))


def _indexed(numbers: np.ndarray, rows: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers that can hold a window, with a 0 after each run, and their places."""
    known = numbers > 0
    edge = np.ones(len(numbers), bool)
    edge[1:] = (known[1:] != known[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(edge)
    lengths = np.diff(np.append(starts, len(numbers)))
    keep = known[starts] & (lengths >= shortest)
    starts, lengths = starts[keep], lengths[keep]
    place = np.repeat(starts - np.cumsum(lengths + 1) + lengths + 1, lengths + 1) + np.arange((lengths + 1).sum())
    symbols = numbers[np.minimum(place, len(numbers) - 1)]
    symbols[np.cumsum(lengths + 1) - 1] = 0
    return symbols, place


def hits(data: np.ndarray, offsets: np.ndarray, sought: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Word starts, ends and rows, whether each word is hit, and (row, item) of each item found."""
    starts, ends, rows = words(data, offsets, ALPHANUMERIC)
    hit = np.zeros(len(starts) + 1, np.int64)
    if not len(starts) or not len(sought.windows):
        return starts, ends, rows, hit[:-1] > 0, []
    hashed = word_hashes(data, starts, ends)
    numbers = np.minimum(np.searchsorted(sought.vocabulary, hashed), len(sought.vocabulary) - 1)
    numbers = np.where(sought.vocabulary[numbers] == hashed, numbers + 1, 0)
    symbols, place = _indexed(numbers, rows, sought.shortest)
    if not len(symbols):
        return starts, ends, rows, hit[:-1] > 0, []
    index = FmIndex(symbols)
    phrase, at = index.locate(*index.find(sought.windows))
    first = place[at]
    np.add.at(hit, first, 1)
    np.add.at(hit, first + (sought.windows > 0).sum(1)[phrase], -1)
    pairs = np.unique(np.stack([rows[first], phrase]), axis=1).T.tolist()
    found = sorted({(row, int(item)) for row, k in pairs for item in sought.owners[k]})
    return starts, ends, rows, np.cumsum(hit[:-1]) > 0, found


_FOUND = "n_words long, word_hits array<int>, items array<string>, spans array<struct<start:long,end:long,n_words:long>>"
_TYPES = pa.schema([("n_words", pa.int64()), ("word_hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("n_words", pa.int64())])))])


def _search(sought, carry: bool):
    """A pass over the documents that adds to what earlier passes found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                size = len(offsets) - 1
                part = batch.slice(row, size)
                before = part.column("word_hits").to_pylist(), part.column("items").to_pylist()
                starts, ends, rows, hit, found = hits(data, offsets, sought.value)
                items: list[set[str]] = [set(x or ()) for x in before[1]]
                for k, item in found:
                    if (name := sought.value.items[item]) is not None:
                        items[k].add(name)
                bounds = np.searchsorted(rows, np.arange(size + 1))
                for k, old in enumerate(before[0]):
                    hit[bounds[k] + np.array(old or [], np.int64)] = True
                where = np.flatnonzero(hit)
                edges = np.searchsorted(where, bounds)
                word_hits, spans = [], []
                for k in range(size):
                    own = where[edges[k] : edges[k + 1]]
                    word_hits.append(own - bounds[k])
                    cut = np.flatnonzero(np.diff(own) > 1) + 1
                    spans.append([{"start": int(starts[x[0]] - offsets[k]), "end": int(ends[x[-1]] - offsets[k]), "n_words": len(x)} for x in np.split(own, cut) if len(x)])
                made = [pa.array(np.diff(bounds), pa.int64()), pa.array(word_hits, pa.list_(pa.int32())), pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(spans, _TYPES.field("spans").type)]
                kept = ["doc_id", "text"] if carry else ["doc_id"]
                yield pa.RecordBatch.from_arrays([*(part.column(x) for x in kept), *made], [*kept, *_TYPES.names])

    return run


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Per document (doc_id, text): n_words, n_hit, the ids of the ``items`` found, and ``spans``.

    ``spans`` are the passages to remove: merged ranges of bytes of the UTF-8
    text, with the number of their words. ``benchmark`` has item_id and text. One
    pass over the documents searches about ``pass_bytes`` of test text, which is
    what each task holds; a larger test set takes as many passes as it needs.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // pass_bytes + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", F.lit(None).cast("array<int>").alias("word_hits"), F.lit(None).cast("array<string>").alias("items"))
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        last = k == passes - 1
        sought = spark.sparkContext.broadcast(phrases([(x.item_id, x.text) for x in part], window))
        found = found.mapInArrow(_search(sought, not last), f"doc_id {kind}, " + ("" if last else "text string, ") + _FOUND)
        if not last:
            found = materialize(found)
    return found.select("doc_id", "n_words", F.size("word_hits").cast("long").alias("n_hit"), "items", "spans")


def is_contaminated(n_hit, n_words):
    """At least one word in twenty lies in a passage of a test item."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
