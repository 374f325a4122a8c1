"""Ready-to-run text jobs over a folder of tables.

Each takes the session and the folder that holds documents.parquet, labels.parquet,
benchmark.parquet, pages.parquet and embeddings.parquet, and works on whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.llm import decontamination, licences, near_duplicates, neighbours, pieces, quality, sharding, token_files, urls, warc, word_merges
from commerce_lake.llm.workers import importable
from commerce_lake.session import prepare, run_dir

#: Pages to take or leave whatever their host's other pages are like.
URL_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]
SHARDS = 40
NEIGHBOURS, QUERY_EVERY = 20, 20


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return importable(prepare(spark)).read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices of each document, with the paragraph they stand in."""
    return licences.scan(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score per document, learned from four in five of the labelled ones."""
    figures = quality.measured(_table(spark, root, "documents"))
    model = quality.fitted(figures, _table(spark, root, "labels").filter(~quality.held_out(F.col("doc_id"))))
    scores = quality.scored(figures, model)
    return scores.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return near_duplicates.groups(_table(spark, root, "documents"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its exact text."""
    coded = pieces.encode(_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model"), decoded=True)
    return coded.select("doc_id", "ids", F.size("ids").alias("n_ids"), (F.crc32("decoded") == F.col("text_crc32")).alias("exact"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each web page, judged by its address."""
    return urls.judge(_table(spark, root, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template", "blocked_share")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every web page written to WARC files and read back from them."""
    path = run_dir(spark, "warc")
    warc.write(_table(spark, root, "pages"), path)
    return warc.read(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of test items, how much of them, and where."""
    found = decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    verdict = decontamination.is_contaminated(F.col("n_hit"), F.col("n_words"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), verdict.alias("contaminated"), "spans")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible shuffle of all documents over shards of equal row counts."""
    placed = sharding.shard(_table(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every twentieth vector, by inner product."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids written to record files, and the index of these files."""
    path = run_dir(spark, "tokens")
    token_files.write(_table(spark, root, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.read_index(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32", "offset", "length")


def document_word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of word-level BPE ids, and digests of the ids and of their text."""
    coded = word_merges.encode(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
