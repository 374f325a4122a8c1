"""Rows made up for these tests: odd texts, repeated rows and extra columns."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = "river stone cloud maple tiger ocean violet candle garden silver window bridge copper meadow falcon".split()


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(words))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(doc_id, text) rows, with columns whose names the jobs use themselves."""
    made = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    clashing = ["node", "label", "component", "size", "part", "score", "word", "features", "spans", "n_words"]
    return made.select("*", *(F.lit("x").alias(name) for name in clashing))


def odd_texts() -> list[str | None]:
    base = prose(1, 60)
    return [None, "", " ", "\n\n\t", "one", "one two three", "ONE two  three", base, base, base.upper(), base + " end", "  " + base, "a\x00b", "漢字 ñandú 🙂 " + base, "x" * 3000, prose(2, 30_000), "…", "<|endoftext|> a  b   c \n d", "\u00a0\u2003wide \u3000 spaces"]
