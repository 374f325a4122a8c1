"""Group the spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Their letters, taken as sets of counted letters, then differ in one or two places. So the
distinct sets of letters are joined first: the alphabet is dealt into parts, and for every
choice of one or two parts to leave out, a set has a signature of the letters that remain.
Near sets share the signature that leaves out the parts where they differ. Two sets with a
common signature tell which letter must go and which must come; this is done to the words
of the smaller set, and what it gives is looked up among the words of the other.

A word's form is its near word with the most occurrences (ties: the first in the order of
code points), if it has enough of them. Its root is the end of the chain of forms.

Null and empty texts have no words. Repeated rows count as often as they occur. Words may
have any length; those with letters beyond ÿ are left out. A table without words gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_lake.llm.textops import mixed
from commerce_lake.session import materialize

#: Shorter and rarer words have too many near words to tell their form.
LETTERS, OCCURRENCES = 7, 2
#: How many times as frequent a word's form is at least.
RATIO = 10
#: Parts of the alphabet. With more of them, signatures are more telling, and more.
PARTS = 7


def runs(docs: DataFrame, letters: int = LETTERS) -> DataFrame:
    """(doc_id, run): each longest run of at least ``letters`` Latin letters, A-Z as a-z."""
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(f"[a-zÀ-ÿ]{{{letters},}}"), F.lit(0))).alias("run"))


def vocabulary(words: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """(word, n, bag) of the words that are long and frequent enough; a bag is a word's letters in order."""
    counted = words.filter((F.length("word") >= letters) & ~F.col("word").rlike("[^\\x00-\\xFF]")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= occurrences)
    return counted.withColumn("bag", F.array_join(F.sort_array(F.split("word", "")), ""))


_SIGNATURES = "signature long, left_out int, bag string, words long, letters long, squares long"


def signatures(bags: DataFrame, out: int, shorter: bool = False) -> DataFrame:
    """A row per bag (bag, words) and choice of ``out`` parts of the alphabet to leave out.

    ``left_out`` numbers the choice. ``letters`` and ``squares`` are the sums of the bag's code
    points and of their squares. Signatures of bags with different lengths differ; with
    ``shorter``, a bag has those of bags with a letter less.
    """
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    schema = pa.schema(list(zip((x.split()[0] for x in _SIGNATURES.split(", ")), kinds)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("bag").to_pylist()
            if not texts:
                continue
            sizes = np.array([len(x) for x in texts])
            points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
            first = np.cumsum(sizes) - sizes
            # A set's signature is the sum of its letters' numbers, so repeated letters count.
            numbers = mixed(points.astype(np.uint64))
            parts = np.stack([np.add.reduceat(np.where(points % PARTS == k, numbers, np.uint64(0)), first) for k in range(PARTS)])
            total = parts.sum(0) + mixed((sizes - shorter).astype(np.uint64))
            sums = [pa.array(np.add.reduceat(x, first)) for x in (points, points * points)]
            for choice, gone in enumerate(combinations(range(PARTS), out)):
                signature = mixed(total - parts[list(gone)].sum(0) + np.uint64(choice + 1)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(signature), pa.array(np.full(len(texts), choice, np.int32)), batch.column("bag"), batch.column("words"), *sums], schema=schema)

    return bags.mapInArrow(run, _SIGNATURES)


def _choice(first: Column, second: Column) -> Column:
    """The choice that is used for bags that differ in two letters: that of their parts.

    Letters of one part are left out by several choices, of which the first is used.
    """
    parts = [F.pmod(F.ascii(x), F.lit(PARTS)) for x in (first, second)]
    other = F.when(parts[0] != parts[1], parts[1]).when(parts[0] == 0, 1).otherwise(0)
    numbers = {pair: k for k, pair in enumerate(combinations(range(PARTS), 2))}
    table = F.array(*(F.lit(numbers.get((min(a, b), max(a, b)), -1)) for a in range(PARTS) for b in range(PARTS)))
    return F.get(table, parts[0] * PARTS + other)


def near_bags(bags: DataFrame) -> DataFrame:
    """(bag, other, gone, come): replacing ``gone`` by ``come`` in one bag may give the other.

    Each pair of near bags is there once: first the one with a letter more, and then ``come``
    is empty; among bags of one length, first the one with fewer words.
    """
    def sides(left: DataFrame, right: DataFrame) -> DataFrame:
        left, right = (side.select(*(F.col(x).alias(f"{name}_{x}") for x in side.columns)) for name, side in (("a", left), ("b", right)))
        return left.join(right, F.col("a_signature") == F.col("b_signature"))

    more, squares = F.col("a_letters") - F.col("b_letters"), F.col("a_squares") - F.col("b_squares")
    longer = sides(signatures(bags, 1, shorter=True), signatures(bags, 1))
    longer = longer.filter((squares == more * more) & (F.pmod(more, F.lit(PARTS)) == F.col("a_left_out")))
    fewer = longer.select(F.col("a_bag").alias("bag"), F.col("b_bag").alias("other"), F.char(more).alias("gone"), F.lit("").alias("come"))

    two = signatures(bags, 2)
    # With gone - come and gone² - come² known, so are both letters.
    both = F.expr("(a_squares - b_squares) div (a_letters - b_letters)")
    gone, come = F.expr("(both + a_letters - b_letters) div 2"), F.expr("(both - a_letters + b_letters) div 2")
    same = sides(two, two).filter((F.col("a_letters") != F.col("b_letters")) & ((F.col("a_words") < F.col("b_words")) | (F.col("a_words") == F.col("b_words")) & (F.col("a_bag") < F.col("b_bag"))))
    same = same.withColumn("both", both).select("a_bag", "b_bag", "a_left_out", F.char(gone).alias("gone"), F.char(come).alias("come"))
    same = same.filter(F.col("a_bag").contains(F.col("gone")) & F.col("b_bag").contains(F.col("come")) & (_choice(F.col("gone"), F.col("come")) == F.col("a_left_out")))
    return fewer.unionByName(same.select(F.col("a_bag").alias("bag"), F.col("b_bag").alias("other"), "gone", "come"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): each pair of near words of the vocabulary, in both orders."""
    bags = materialize(words.groupBy("bag").agg(F.count(F.lit(1)).alias("words")))
    places = F.filter(F.sequence(F.lit(1), F.length("word")), lambda k: F.substring(F.col("word"), k, F.lit(1)) == F.col("gone"))
    changed = F.transform(places, lambda k: F.concat(F.substring(F.col("word"), F.lit(1), k - 1), "come", F.substring(F.col("word"), k + 1, F.length("word"))))
    tried = near_bags(bags).join(words, "bag").select("word", "n", F.col("other").alias("bag"), F.explode(F.array_distinct(changed)).alias("near"))
    found = tried.join(words.select("bag", F.col("word").alias("near"), F.col("n").alias("near_n")), ["near", "bag"]).select("word", "n", "near", "near_n")
    turned = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return found.select(turned.alias("x")).select("x.*")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): each turn doubles the steps that a word has taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return reached


def variants(words: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES, ratio: int = RATIO) -> DataFrame:
    """Per distinct word of ``words`` (word, a row per occurrence): word, form, root, n, n_near, form_n.

    ``n`` counts its occurrences and ``n_near`` its near words. Words without a form are their
    own root.
    """
    known = materialize(vocabulary(words, letters, occurrences))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    around = materialize(near_words(known).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best))
    formed = -F.col("best.n") >= F.col("n") * ratio
    around = around.select("word", "n_near", F.when(formed, F.col("best.word")).alias("form"), F.when(formed, -F.col("best.n")).alias("form_n"))
    roots = _roots(around.filter("form is not null"))
    joined = known.join(around, "word", "left").join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
