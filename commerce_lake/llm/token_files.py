"""Token ids of documents as binary record files with an offset index.

A record is

    length of the payload   8 bytes
    masked CRC-32 of these  4 bytes
    payload                 document id (8 bytes), bytes per token id (1 byte), token ids
    masked CRC-32 of it     4 bytes
    line feed               1 byte

Numbers are little-endian. The masked checksum of data that itself holds checksums stays useful: the CRC is
rotated right by 15 bits and a constant is added. Spark's text writer puts the
records into files, so any store that Spark writes to will do, and a task that
runs again leaves no half file. The files are in the order of the documents. A task
hands over all records of a file as one line of text, so that bytes bound a file and
not the number of its records: a reader takes a whole file at a time. The
index has a row per record: its document, file, offset and length, the number of
its ids and of all ids before it, which is what a shuffled reader needs.

Null and empty texts are records that hold only the end id. Documents without an
id come first. Repeated ids keep all their rows. An empty table gives an empty
index.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from commerce_lake.llm.textops import Memory, joined, laid, parts, raw
from commerce_lake.session import materialize

END_ID = 0
#: Bytes of a file after which no other record begins in it.
FILE_BYTES = 16 << 20
#: Parts of texts that go through the tokenizer at once.
TOGETHER = 2_000
_HEAD = struct.Struct("<QI")
_FOOT = struct.Struct("<I")
_DOCUMENT = struct.Struct("<qB")
#: Stands for a document without an id.
_NO_ID = -(1 << 63)


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(document: int, ids: bytes, kind: str) -> bytes:
    """The record of a document's ids, without its line feed."""
    payload = _DOCUMENT.pack(document, np.dtype(kind).itemsize) + ids
    length = struct.pack("<Q", len(payload))
    return length + _FOOT.pack(masked_crc(length)) + payload + _FOOT.pack(masked_crc(payload))


def records(content: bytes) -> Iterator[tuple[int, bytes]]:
    """(offset, payload) of each record; a damaged file raises ValueError."""
    at = 0
    while at < len(content):
        length, check = _HEAD.unpack_from(content, at)
        begin = at + _HEAD.size
        payload = content[begin : begin + length]
        if check != masked_crc(content[at : at + 8]) or len(payload) < length or _FOOT.unpack_from(content, begin + length)[0] != masked_crc(payload):
            raise ValueError(f"damaged record at byte {at}")
        yield at, payload
        at = begin + length + _FOOT.size + 1


@lru_cache(maxsize=1)
def _loaded(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer, and the bytes of text that each id stands for."""
    tokenizer = Tokenizer.from_str(definition)
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, number in vocabulary.items():
        lengths[number] = len(token)  # a byte-level token has a character for each byte
    for number, token in tokenizer.get_added_tokens_decoder().items():
        lengths[number] = len(token.content.encode())
    return tokenizer, lengths


def _tokenized(tokenizer: Tokenizer, lengths: np.ndarray, kind: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the parts, their ids in that order, and how many each has.

    Parts that a text may hold in a row go through the tokenizer together, and the lengths of
    the tokens tell where each ends. Where they don't, as without a byte-level tokenizer, and
    for the other parts, each goes alone.
    """
    data, offsets = raw(texts)
    inner = (data[offsets[:-1]] == 0x20) & ~joined(data)[offsets[1:] - 1]
    alone, order, found, sizes = [np.flatnonzero(~inner)], [], [], []
    inner = np.flatnonzero(inner)
    data, offsets = raw(texts.take(pa.array(inner)))
    for low in range(0, len(inner), TOGETHER):
        borders = offsets[low : low + TOGETHER + 1]
        some = data[borders[0] : borders[-1]].tobytes().decode()
        ids = np.array(tokenizer.encode_batch_fast([some], add_special_tokens=False)[0].ids, kind)
        reached, ends = np.cumsum(lengths[ids]), borders[1:] - borders[0]
        if not len(ids) or reached[-1] != ends[-1] or not np.isin(ends, reached).all():
            alone.append(inner[low : low + TOGETHER])
            continue
        order.append(inner[low : low + TOGETHER])
        found.append(ids)
        sizes.append(np.diff(np.searchsorted(reached, ends, "right"), prepend=0))
    rest = np.concatenate(alone)
    for low in range(0, len(rest), TOGETHER):
        some = texts.take(pa.array(rest[low : low + TOGETHER])).to_pylist()
        ids = [np.array(x.ids, kind) for x in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        found += ids
        sizes.append(np.array([len(x) for x in ids]))
    return np.concatenate([*order, rest]), np.concatenate(found), np.concatenate(sizes)


def encoded(texts: pa.Array, definition: str, kind: str, memory: Memory) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, ids, borders of each text's ids) of consecutive texts. Parts in the memory aren't tokenized again."""
    tokenizer, lengths = _loaded(definition)
    for row, distinct, numbers, borders in parts(texts):
        places = memory.places(distinct, partial(_tokenized, tokenizer, lengths, kind))
        yield row, *laid(memory.ids, memory.sizes, places[numbers], borders)


def _whole(records: list[bytes]) -> pa.RecordBatch:
    """A file's content but for its last line feed, which the text writer adds."""
    return pa.RecordBatch.from_arrays([pa.array([b"\n".join(records)], pa.binary())], ["file"])


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> None:
    """Write the ids of every whole text to ``path``/records, in ascending order of doc_id.

    ``tokenizer`` is the JSON file of the tokenizers library, on this machine. No record
    begins in a file after its first ``file_bytes``.
    """
    definition = Path(tokenizer).read_text()
    size = max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id)
    kind = "<u2" if size < 1 << 16 else "<u4"
    end, shared = np.array([end_id], kind).tobytes(), docs.sparkSession.sparkContext.broadcast(definition)

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, file, size = Memory(kind), [], 0
        for batch in batches:
            documents = batch.column("doc_id").fill_null(_NO_ID).to_pylist()
            for row, ids, borders in encoded(batch.column("text"), shared.value, kind, memory):
                spans = zip(documents[row:], borders[:-1].tolist(), borders[1:].tolist())
                for document, low, high in spans:
                    file.append(framed(document, ids[low:high].tobytes() + end, kind))
                    size += len(file[-1]) + 1
                    if size >= file_bytes:
                        yield _whole(file)
                        file, size = [], 0
        if file:
            yield _whole(file)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(serialize, "file binary").select(F.col("file").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(f"{path}/records")
    _write_index(docs.sparkSession, path)


def _payload(data: bytes) -> tuple[int | None, np.ndarray]:
    """(document, token ids) of a record."""
    document, width = _DOCUMENT.unpack_from(data)
    return None if document == _NO_ID else document, np.frombuffer(data, f"<u{width}", offset=_DOCUMENT.size)


_INDEX = pa.schema([("doc_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            file, found = batch.column("path")[row].as_py(), []
            for at, data in records(batch.column("content")[row].as_py()):
                document, ids = _payload(data)
                found.append((document, file, at, len(data), len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), _INDEX.types)], schema=_INDEX)


def _write_index(spark: SparkSession, path: str) -> None:
    """Read the files back, check every record, and store where each begins."""
    files = spark.read.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile").load(f"{path}/records")
    kinds = "doc_id long, file string, offset long, length long, n_tokens long, ids_crc32 long"
    found = materialize(files.select("path", "content").mapInArrow(_scan, kinds))
    place = [F.regexp_extract("file", r"part-(\d+)-.*?(\d+)\.txt$", k).cast("long") for k in (1, 2)]
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = found.groupBy("file").agg(F.sum("n_tokens").alias("own"))
    totals = totals.select("file", F.coalesce(F.sum("own").over(before.orderBy(*place)), F.lit(0)).alias("earlier"))
    inside = F.coalesce(F.sum("n_tokens").over(before.partitionBy("file").orderBy("offset")), F.lit(0))
    found.withColumn("inside", inside).join(totals, "file").select("doc_id", "file", "offset", "length", (F.col("earlier") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32").write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Per record: doc_id, file, offset, length, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; ids_crc32 is the checksum
    of its ids as 32-bit little-endian numbers, taken from the written files.
    """
    return spark.read.parquet(f"{path}/index")
