import itertools
import re

import pytest

from commerce_lake.llm import near_duplicates
from commerce_lake.llm.components import components
from tests.llm.cases import documents, odd_texts, prose


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def expected(rows):
    sets = [shingle_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 5 * min(len(sets[a]), len(sets[b])) >= 4 * max(len(sets[a]), len(sets[b])):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[b], group[a]
                group = [new if x == old else x for x in group]
    smallest = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in set(group)}
    return sorted((doc, len(own), smallest[g]) for (doc, _), own, g in zip(rows, sets, group))


def variants(seed, size, copies, edits):
    """Copies of one text with a few words replaced, so that only chains join some of them."""
    words = prose(seed, size).split()
    for copy in range(copies):
        own = list(words)
        for edit in range(edits):
            own[(copy * 7 + edit * 31) % size] = f"new{copy % 9}x{edit}"
        yield " ".join(own)


@pytest.mark.parametrize("part_shingles, range_shingles", [(near_duplicates.PART_SHINGLES, near_duplicates.RANGE_SHINGLES), (1500, 700)])
def test_groups_equal_all_pairs(spark, part_shingles, range_shingles):
    texts = [*odd_texts(), *variants(5, 150, 60, 2), *variants(6, 200, 40, 4), *(prose(9, 40) + " " + prose(20 + k, 60) for k in range(30))]
    rows = [(100 - k if k % 2 else 100 + k, text) for k, text in enumerate(texts)]
    found = near_duplicates.groups(documents(spark, rows), part_shingles=part_shingles, range_shingles=range_shingles)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_groups_of_given_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = [(x.doc_id, x.text) for x in docs.collect()]
    assert sorted(map(tuple, near_duplicates.groups(docs).collect())) == expected(rows)


def test_documents_without_id_and_empty_table(spark):
    rows = [(None, prose(1, 20)), (3, prose(1, 20)), (3, prose(1, 20))]
    found = [tuple(x) for x in near_duplicates.groups(documents(spark, rows)).collect()]
    assert sorted(found, key=str) == [(3, 16, 3), (3, 16, 3), (None, 16, None)]
    assert near_duplicates.groups(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 199)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 140)}, 199: 199, 200: 199}
