"""Write web pages as WARC files and read such files back.

Of pages with equal content of 100 bytes or more, the one with the smallest id is
stored; the others are revisit records that name it. Spark's text writer puts the
records into gzip files: the two line ends that close each record are its separator.

A page can contain text that looks like a record. Readers therefore take every
``WARC/1.0`` line as a candidate only. Each candidate says by its lengths where the
next record would begin. From the start of the file the chain of these places is
followed by pointer jumping, where every pointer doubles its reach in each turn,
and only candidates on the chain are records. The other headers are read for records
alone, as those of quoted text can hold anything.

A reader takes a whole file at a time. So pages are written by classes of size, with
fewer records in a file the larger they are.

Null content is written as empty. Repeated page ids keep all their rows. An empty
table gives an empty archive, which reads as no records.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.session import materialize

#: Shorter pages are always stored.
REVISIT_BYTES = 100
#: Records in one file at most, and bytes of their pages, unless one page has more.
FILE_RECORDS, FILE_BYTES = 2_000, 128 << 20
#: How many times larger the pages of the next class are.
CLASS_STEP = 8
#: The standard's name for revisits of an equal payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_CANDIDATE = re.compile(rb"WARC/1\.0\r\n((?:[\w-]+: ?[^\r\n]*\r\n)+)\r\n")
#: More digits than the length of any file has.
_LENGTH_DIGITS = 18
_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
_KINDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"


def _line(name: str, value: Column | str) -> Column:
    """A header line, or nothing where the value is null."""
    value = F.lit(value) if isinstance(value, str) else value
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _size_class(size: Column, file_bytes: int) -> Column:
    """0 for pages of which a file can hold as many as it may; each class above has larger ones."""
    share = F.greatest(F.lit(1.0), size.cast("double") * FILE_RECORDS / file_bytes)
    return F.ceil(F.log(float(CLASS_STEP), share)).cast("int")


def write(pages: DataFrame, path: str, date: datetime | None = None, file_bytes: int = FILE_BYTES) -> None:
    """Write a record per page (page_id, url, html) to files in ``path``.

    ``date`` is when the pages were fetched, by default now. A file holds at most
    ``file_bytes`` of pages and addresses, or a single page.
    """
    written = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    text = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.regexp_replace("url", r"[\r\n]", " ").alias("url"), text.alias("html"), F.sha2(text, 256).alias("digest"), F.octet_length(text).alias("size"))
    rows = rows.withColumn("class", _size_class(F.col("size") + F.coalesce(F.octet_length("url"), F.lit(0)), file_bytes))
    classes = sorted(x[0] for x in rows.select("class").distinct().collect()) or [0]
    firsts = rows.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    firsts = firsts.filter("copies > 1").select("digest", "first")
    firsts = materialize(firsts) if len(classes) > 1 else firsts
    rows = rows.join(firsts, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first")))
    stored = F.col("refers_to").isNull()
    body = F.when(stored, F.col("html")).otherwise("")
    record = F.concat(
        F.lit("WARC/1.0\r\n"),
        _line("WARC-Type", F.when(stored, "response").otherwise("revisit")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        _line("WARC-Date", written),
        _line("WARC-Profile", F.when(~stored, SAME_PAYLOAD)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Payload-Length", F.col("size")),
        _line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
        _line("Content-Type", "text/html; charset=utf-8"),
        _line("Content-Length", F.octet_length(body)),
        F.lit("\r\n"),
        body,
    )
    for k in classes:
        out = rows.filter(F.col("class") == k).select(record).write.mode("error" if k == classes[0] else "append")
        out = out.option("maxRecordsPerFile", max(1, FILE_RECORDS // CLASS_STEP**k))
        out.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _page(value: bytes | None) -> int | None:
    return int(value[10:-1]) if value else None


def _head(lines: bytes) -> dict[bytes, bytes]:
    head = dict(line.split(b":", 1) for line in lines.splitlines())
    return {name.lower(): value.strip() for name, value in head.items()}


def candidates(content: bytes) -> np.ndarray:
    """(start, start of the body, start of the next record) of each place that looks like a record."""
    out = []
    for found in _CANDIDATE.finditer(content):
        size = _head(found[1]).get(b"content-length", b"")
        if size.isdigit() and len(size) <= _LENGTH_DIGITS and found.end() + int(size) + 4 <= len(content):
            out.append((found.start(), found.end(), found.end() + int(size) + 4))
    return np.array(out, np.int64).reshape(-1, 3)


def _record(content: bytes, start: int, body: int, after: int) -> tuple:
    """The row of a record that lies at these places."""
    head, payload = _head(content[start:body].split(b"\r\n", 1)[1].rstrip()), content[body : after - 4]
    kind = head.get(b"warc-type", b"").decode()
    if kind == "revisit":
        digest, length = head[b"warc-payload-digest"].decode().removeprefix("sha256:"), int(head[b"warc-payload-length"])
    else:
        digest, length = hashlib.sha256(payload).hexdigest(), len(payload)
    url = head[b"warc-target-uri"].decode(errors="replace") if b"warc-target-uri" in head else None
    return _page(head.get(b"warc-record-id")), url, kind, length, digest, _page(head.get(b"warc-refers-to"))


def chained(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which candidates the chain from byte 0 reaches."""
    order = np.argsort(starts)
    sorted_ = starts[order]
    after = np.searchsorted(sorted_, ends[order])
    # One place past the last stands for every end of a chain.
    after = np.append(np.where(np.append(sorted_, -1)[after] == ends[order], after, len(sorted_)), len(sorted_))
    reached = np.append(sorted_ == 0, False)
    while True:
        more = reached.copy()
        more[after[reached]] = True
        if (after == len(sorted_)).all():
            break
        reached, after = more, after[after]
    out = np.empty(len(starts), bool)
    out[order] = more[:-1]
    return out


def read(spark: SparkSession, path: str) -> DataFrame:
    """Per record: page_id, url, record_type, payload_bytes, payload_digest and refers_to.

    Size and digest of a stored page are taken from its content; those of a revisit
    are of the page that it names, as its header has them.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                content = gzip.decompress(content.as_py())
                places = candidates(content)
                if found := [_record(content, *place) for place in places[chained(places[:, 0], places[:, 2])].tolist()]:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), _SCHEMA.types)], schema=_SCHEMA)

    files = spark.read.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile").load(path)
    return files.select("content").mapInArrow(scan, _KINDS)
