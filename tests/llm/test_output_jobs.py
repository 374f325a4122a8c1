import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from commerce_lake.llm import pieces, sharding, token_files, warc
from commerce_lake.llm.textops import Memory, laid
from commerce_lake.session import run_dir
from tests.llm.cases import documents, odd_texts, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_one_to_one(total):
    found = sharding.permuted(np.arange(total), total, 5)
    assert sorted(found.tolist()) == list(range(total))
    assert total < 17 or found.tolist() != list(range(total))


def test_shards_are_even_and_reproducible(spark):
    rows = [*enumerate(odd_texts()), (None, None), *((5, prose(k % 3, 20)) for k in range(40))]
    found = sharding.shard(documents(spark, rows), 7).collect()
    assert Counter((x.doc_id, x["size"], x.text_crc32) for x in found) == Counter((k, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for k, t in rows)
    slots = {}
    for x in found:
        slots.setdefault(x.shard, []).append(x.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shard(documents(spark, rows[::-1]).repartition(5), 7).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))
    assert sharding.shard(documents(spark, []), 7).count() == 0


def test_token_files_round_trip(spark):
    rows = [(3 * k % 19, text) for k, text in enumerate(odd_texts())] + [(40, "a b"), (40, "a b")]
    path = run_dir(spark, "tokens")
    token_files.write(documents(spark, rows), path, TOKENIZER)
    tokenizer, start, expected = Tokenizer.from_file(TOKENIZER), 0, []
    for doc, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = token_files.read_index(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, found)) == expected


def test_token_files_are_bounded_by_bytes(spark):
    rows = [(k, prose(k, 1 + 400 * (k % 5))) for k in range(60)]
    path = run_dir(spark, "tokens")
    token_files.write(documents(spark, rows), path, TOKENIZER, file_bytes=5_000)
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    found = token_files.read_index(spark, path).orderBy("doc_id").collect()
    for (doc, text), x in zip(rows, found, strict=True):
        assert (x.doc_id, x.start, x.n_tokens) == (doc, start, len(tokenizer.encode(text, add_special_tokens=False).ids) + 1)
        assert x.offset < 5_000
        start += x.n_tokens
    assert len({x.file for x in found}) > 10


def test_token_files_of_no_documents_and_damage(spark):
    path = run_dir(spark, "tokens")
    token_files.write(documents(spark, []), path, TOKENIZER)
    assert token_files.read_index(spark, path).count() == 0
    record = token_files.framed(4, b"\x01\x00", "<u2") + b"\n"
    assert [x[0] for x in token_files.records(record * 2)] == [0, len(record)]
    with pytest.raises(ValueError):
        list(token_files.records(record[:14] + b"\xff" + record[15:]))


def test_archive_round_trip(spark):
    # Made-up pages; one holds a whole record that must not be taken for a page.
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    texts = [None, "", "short", "short", "page " * 40, "page " * 40, "é" * 60, inner + "x" * 100, inner, "WARC/1.0\r\n" * 20, inner + "x" * 100]
    rows = [(k, None if k == 3 else f"http://a.example/{k}\r\nX: y", text) for k, text in enumerate(texts)]
    path = run_dir(spark, "warc")
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)).coalesce(1), path)
    first, expected = {}, []
    for page, _, text in rows:
        body = (text or "").encode()
        kept = first.setdefault(body, page) if len(body) >= 100 else page
        expected.append((page, len(body), hashlib.sha256(body).hexdigest(), "response" if kept == page else "revisit", None if kept == page else kept))
    found = warc.read(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found)) == expected


def test_archive_files_are_bounded_by_bytes(spark):
    """Large pages share a file with few others; copies of one are still found among all."""
    import gzip
    from pathlib import Path

    sizes = [10, 900, 900, 5_000, 40_000, 40_000, 300_000, 2_500_000]
    rows = [(k, f"http://a.example/{k}", chr(97 + k % 16) * sizes[k % 8]) for k in range(64)]
    path = run_dir(spark, "warc")
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path, file_bytes=1_000_000)
    found = {x.page_id: (x.payload_bytes, x.payload_digest, x.refers_to) for x in warc.read(spark, path).collect()}
    assert found == {k: (len(text), hashlib.sha256(text.encode()).hexdigest(), k % 16 if k >= 16 and len(text) >= 100 else None) for k, _, text in rows}
    for file in Path(path.removeprefix("file:")).glob("*.gz"):
        content = gzip.decompress(file.read_bytes())
        assert content.count(b"WARC/1.0\r\n") == 1 or sum(len(x) for x in content.split(b"\r\n\r\n")[1::2]) <= 1_000_000


def test_pages_that_quote_other_archives(spark):
    # Made-up records as other programs write them; they are text of the pages here.
    quoted = [
        "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:4b1c0c1e-0000-4000-8000-000000000001>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n",
        "WARC/1.0\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
        "WARC/1.0\r\nWARC-Type: \u00e9\r\nContent-Length: " + "9" * 5000 + "\r\n\r\n\r\n\r\n",
    ]
    rows = [(k, f"http://a.example/{k}", f"{before}{text}") for k, (before, text) in enumerate((b, t) for b in ("", "See: ") for t in quoted)]
    path = run_dir(spark, "warc")
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    found = warc.read(spark, path).select("page_id", "url", "record_type", "payload_digest").collect()
    assert sorted(map(tuple, found)) == [(k, url, "response", hashlib.sha256(text.encode()).hexdigest()) for k, url, text in rows]


def test_archives_have_the_headers_that_the_standard_requires(spark):
    import gzip
    from datetime import datetime, timezone
    from pathlib import Path

    path = run_dir(spark, "warc")
    pages = spark.createDataFrame([(1, "http://a/", "x" * 200), (2, "http://b/", "x" * 200), (3, None, None)], "page_id long, url string, html string")
    warc.write(pages.coalesce(1), path, datetime(2026, 1, 2, tzinfo=timezone.utc))
    content = b"".join(gzip.decompress(x.read_bytes()) for x in Path(path.removeprefix("file:")).glob("*.gz")).decode()
    heads = [x.split("\r\n\r\n")[0] for x in content.split("WARC/1.0\r\n")[1:]]
    assert len(heads) == 3
    for head in heads:
        names = {x.split(": ")[0] for x in head.split("\r\n")}
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= names
        assert ("WARC-Profile" in names) == ("WARC-Type: revisit" in head)
        assert "WARC-Date: 2026-01-02T00:00:00Z" in head


def test_empty_archive(spark):
    path = run_dir(spark, "warc")
    warc.write(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read(spark, path).count() == 0


@pytest.mark.parametrize("frequent", [0, 50, pieces.FREQUENT_WORDS])
def test_pieces_equal_the_models_own(spark, frequent):
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = [(k, text) for k, text in enumerate(odd_texts())]
    rows[15] = 15, prose(2, 300)
    encoded = pieces.encode(documents(spark, rows), PIECES, frequent, decoded=True)
    found = {x.doc_id: (list(x.ids), x.text) for x in pieces.decode(encoded, PIECES).filter("text = decoded").collect()}
    assert found == {k: (own.encode(text or ""), text or "") for k, text in rows}


def test_pieces_of_a_large_batch_take_little_memory():
    """What a task holds doesn't follow the size of its batch or its number of new words."""
    import tracemalloc

    import sentencepiece

    texts = [" ".join(f"{hash((k, j)) % 10**12:x}" for j in range(700)) for k in range(1_000)]
    rows = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(1_000)), "text": pa.array(texts), "text_crc32": pa.array([0] * 1_000)})
    own = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    lattices, memory = pieces.Lattices(pieces.table(PIECES), own.piece_to_id("<0x00>")), Memory("<i4")
    tracemalloc.start()
    try:
        found = [(part.column("doc_id")[0].as_py(), part.column("ids")[0].as_py(), part.num_rows) for part in pieces.coded(rows, lattices, memory)]
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(x[2] for x in found) == 1_000
    assert all(ids == own.encode(texts[k]) for k, ids, _ in found)
    assert most < 80 << 20, most


@pytest.mark.parametrize("most", [0, 60, 1 << 20])
def test_memory_encodes_only_what_it_does_not_know(most):
    asked = []

    def spelled(parts):
        # In another order than given, as an encoder may.
        words = parts.to_pylist()[::-1]
        asked.extend(words)
        return np.arange(len(words))[::-1], np.frombuffer("".join(words).encode(), np.uint8), np.array([len(x) for x in words])

    memory = Memory("u1", most)
    for words in (["a", "bcd", "ef"], ["ef", "a"], ["ghij", "ef"], ["ef"], [], ["bcd", "a", "ghij"]):
        places = memory.places(pa.array(words, pa.large_string()), spelled)
        ids, borders = laid(memory.ids, memory.sizes, places, np.arange(len(words) + 1))
        assert [ids[a:b].tobytes().decode() for a, b in zip(borders, borders[1:])] == words
    assert most < 1000 or sorted(asked) == ["a", "bcd", "ef", "ghij"]


def test_a_worker_gives_its_memory_of_words_back(spark):
    """Tasks that run one after the other in a worker don't add up."""
    import resource

    definition = open(TOKENIZER).read()

    def task(batches):
        memory = Memory("<u2", 1 << 20)
        for batch in batches:
            for _ in token_files.encoded(batch.column("text"), definition, "<u2", memory):
                assert memory.parts.nbytes < 8 << 20
            yield pa.RecordBatch.from_arrays([pa.array([resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024])], ["mb"])

    docs = spark.range(12_000, numPartitions=40).select(F.expr("array_join(transform(sequence(1, 200), k -> uuid()), ' ')").alias("text"))
    used = [x.mb for x in docs.mapInArrow(task, "mb long").collect()]
    assert max(used) < 2 * min(used)
