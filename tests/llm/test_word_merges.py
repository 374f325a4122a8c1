import hashlib
import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from commerce_lake.llm import queries, word_merges
from commerce_lake.llm.textops import Memory
from tests.llm.cases import documents, odd_texts, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = [tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]
    return [(x, tokenizer.decode(x, skip_special_tokens=False)) for x in ids]


def test_documents_get_the_ids_and_text_of_the_library(spark):
    texts = [*odd_texts(), "a<|endoftext|>b<|startoftext|>", "<|endoftext|>", "we'll I'LL 12 ΟΔΟΣ İx\u0085y", "aaaaa aaaa aaa bababa", "é ́"]
    found = word_merges.encode(documents(spark, [*enumerate(texts), (3, texts[3]), (None, "a b")]), TOKENIZER).collect()
    rows = [*enumerate(expected(texts)), (3, expected([texts[3]])[0]), (None, expected(["a b"])[0])]
    assert sorted(((x.doc_id or -1, list(x.ids), x.decoded) for x in found)) == sorted((k or -1, *x) for k, x in rows)
    assert word_merges.encode(documents(spark, []), TOKENIZER).count() == 0


def test_random_letters_and_a_small_memory():
    """Words made of few letters have many equal and overlapping pairs."""
    draw = random.Random(4)
    texts = ["".join(draw.choice(letters) for _ in range(400)) for letters in ("ab ", "aei'st ", "ß漢éA ", "<|endoftxsar>", "an1.\n ") for _ in range(12)]
    with open(TOKENIZER) as file:
        merges = word_merges.WordMerges(file.read())
    memory, found = Memory("<i4", 100), []
    for k in range(0, len(texts), 7):
        for _, ids, borders in merges.encoded(pa.array(texts[k : k + 7], pa.large_string()), memory):
            spans = zip(borders[:-1], borders[1:], merges.decoded(ids, borders).to_pylist())
            found += [(ids[low:high].tolist(), text) for low, high, text in spans]
    assert found == expected(texts)


def test_query_columns(spark, tmp_path):
    texts = [prose(1, 50), None, "", "one two"]
    documents(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    rows = [(k, len(ids), digest(" ".join(map(str, ids))), digest(text)) for k, (ids, text) in enumerate(expected(texts))]
    assert sorted(map(tuple, queries.document_word_tokens(spark, str(tmp_path)).collect())) == rows
