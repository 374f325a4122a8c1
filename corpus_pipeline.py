"""Prepare documents for language-model training, stage by stage.

Each stage gets what the stage before it kept, stored as Parquet. The last one returns
the token ids; the others return the columns of the documents they keep.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.llm import decontamination, near_duplicates, pieces, quality
from commerce_lake.llm.workers import importable
from commerce_lake.session import run_dir


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    importable(spark)
    figures = quality.measured(docs)
    model = quality.fitted(figures, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = quality.scored(figures, model).filter(F.col("score") < quality.KEEP_FROM).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    importable(spark)
    copies = near_duplicates.groups(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold test items to a relevant part."""
    importable(spark)
    found = decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    spoiled = found.filter(decontamination.is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id")
    return docs.join(spoiled, "doc_id", "left_anti")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    importable(spark)
    return pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).select("doc_id", "ids")


STAGES = [
    ("quality", good_text),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
