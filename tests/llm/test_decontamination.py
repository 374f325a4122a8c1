import re

import pytest
from pyspark.sql import functions as F

from commerce_lake.llm import decontamination
from tests.llm.cases import documents, odd_texts, prose


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def expected(rows, items):
    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[k : k + 13]), set()).add(item)
    sizes = {len(x) for x in windows}
    out = []
    for doc, text in rows:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(own[k : k + size])]
        out.append((doc, len(own), len(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out, key=str)


def found(docs, items, **options):
    result = decontamination.contamination(docs, items, **options).collect()
    return sorted(((x.doc_id, x.n_words, x.n_hit, x["items"]) for x in result), key=str), result


@pytest.mark.parametrize("pass_bytes", [decontamination.PASS_BYTES, 600])
def test_hits_equal_direct_search(spark, pass_bytes):
    passage, short = prose(50, 40), "only four words here"
    items = [(1, passage), (1, passage), (2, short), (10, prose(51, 13)), (3, None), (4, "--"), (None, prose(52, 14)), (5, passage + " more")]
    texts = [*odd_texts(), passage.upper().replace(" ", ", "), prose(60, 30) + " " + " ".join(passage.split()[5:25]) + " " + short, " ".join(passage.split()[:12]), prose(51, 13) + prose(52, 14), prose(52, 14), short + " " + short]
    rows = [*enumerate(texts), (None, short), (7, passage)]
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("items", F.lit(0))
    assert found(documents(spark, rows), benchmark, pass_bytes=pass_bytes)[0] == expected(rows, items)


def test_spans_are_the_passages(spark):
    passage = prose(50, 20)
    (row,) = found(documents(spark, [(1, f"é Before. {passage}! After {passage}")]), spark.createDataFrame([(1, passage)], "item_id long, text string"))[1]
    text = f"é Before. {passage}! After {passage}".encode()
    assert [text[x.start : x.end].decode() for x in row.spans] == [passage, passage]
    assert [x.n_words for x in row.spans] == [20, 20]


def test_given_documents(spark, sf_small):
    docs, items = (spark.read.parquet(f"{sf_small}/{x}.parquet") for x in ("documents", "benchmark"))
    rows = [(x.doc_id, x.text) for x in docs.collect()]
    assert found(docs, items)[0] == expected(rows, [(x.item_id, x.text) for x in items.collect()])


def test_without_rows_or_items(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert found(documents(spark, [(1, "a b")]), none)[0] == [(1, 2, 0, [])]
    assert found(documents(spark, []), none)[0] == []
