"""Score how likely a document is good text.

Each text becomes a few figures: its length, its shares of letters, digits and
symbols, how often words and lines repeat. A model trained on labelled documents turns
them into a score. Labels, language, source and id are never inputs.

Null texts are read as empty; empty texts are scored too. Repeated rows get equal
scores. Without labelled documents every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_lake.llm.additive_model import AdditiveModel, train
from commerce_lake.llm.textops import SPACED, separators, slices, word_hashes, words
from commerce_lake.session import materialize

#: Labelled documents that the model is fitted on, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Documents scored below this are rejected.
KEEP_FROM = 0.3

_LINES = separators((0x0A, 0x0A))
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:'\"()-", b"!?", b"#$%&*+<=>@[\\]^_`{|}~/"]
_CLASS = np.full(256, len(_CLASSES), np.int64)
for _k, _bytes in enumerate(_CLASSES):
    _CLASS[list(_bytes)] = _k
NAMES = ["words", "word_length", "lower", "upper", "digit", "space", "line", "point", "mark", "symbol", "other", "distinct_words", "distinct_lines", "line_words", "marked_words"]


def _distinct(hashed: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """How many different hashes each row has."""
    keys = np.unique(rows.astype(np.uint64) << np.uint64(40) | hashed >> np.uint64(24))
    return np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=size)


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of figures, as in NAMES, for each text."""
    size = len(offsets) - 1
    lengths = np.maximum(np.diff(offsets), 1)
    kinds = _CLASS[data]
    shares = np.bincount(np.repeat(np.arange(size) * 9, np.diff(offsets)) + kinds, minlength=9 * size).reshape(size, 9)
    starts, ends, rows = words(data, offsets, SPACED)
    count = np.bincount(rows, minlength=size)
    some = np.maximum(count, 1)
    marked = np.bincount(rows[kinds[ends - 1] >= 6], minlength=size) if len(rows) else np.zeros(size)
    line_starts, line_ends, line_rows = words(data, offsets, _LINES)
    lines = np.maximum(np.bincount(line_rows, minlength=size), 1)
    columns = [
        np.log1p(count), np.bincount(rows, ends - starts, size) / some, *(shares / lengths[:, None]).T,
        _distinct(word_hashes(data, starts, ends), rows, size) / some,
        _distinct(word_hashes(data, line_starts, line_ends), line_rows, size) / lines,
        np.log1p(count / lines), marked / some,
    ]
    return np.column_stack(columns)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in slices(batch.column("text")):
            figures = features(data, offsets)
            made = pa.FixedSizeListArray.from_arrays(figures.ravel(), figures.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(figures)), made], ["doc_id", "features"])


def measured(docs: DataFrame) -> DataFrame:
    """The figures of every whole text, stored once: doc_id and features."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return materialize(docs.select("doc_id", "text").mapInArrow(_measure, f"doc_id {kind}, features array<double>"))


def fitted(figures: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """The model learned from at most ``rows`` of the labelled (doc_id, quality) documents."""
    known = labels.select("doc_id", "quality").filter("doc_id is not null and quality in (0, 1)")
    sample = figures.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows).toArrow()
    values = sample.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(NAMES))
    return train(values, sample.column("quality").to_numpy().astype(float))


def scored(figures: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and score, from 0 to 1; higher is better."""
    shared = figures.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(-1, len(NAMES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(values))], ["doc_id", "score"])

    return figures.mapInArrow(run, f"doc_id {figures.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by the checksum of its id: one in five."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
