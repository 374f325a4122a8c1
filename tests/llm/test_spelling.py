import random
from collections import Counter

from commerce_lake.llm import spelling
from tests.llm.cases import documents, odd_texts


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    long, short = sorted((a, b), key=len, reverse=True)
    k = next((k for k, (x, y) in enumerate(zip(long, short)) if x != y), len(short))
    return long[k + 1 :] == short[k if len(long) > len(short) else k + 1 :]


def brute_force(words, letters, occurrences, ratio):
    """Every word compared with every other."""
    counts = {w: n for w, n in Counter(words).items() if len(w) >= letters and n >= occurrences}
    around = {w: [x for x in counts if near(w, x)] for w in counts}
    forms = {}
    for word, others in around.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= ratio * counts[word] else None
    found = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.append((word, forms[word], root, n, len(around[word]), counts.get(forms[word])))
    return sorted(found)


def test_variants_equal_comparing_all_pairs(spark):
    """Few letters make many near words, anagrams, ties and repeated letters."""
    draw = random.Random(5)
    bases = ["".join(draw.choice("aeénßht") for _ in range(draw.randrange(3, 7))) for _ in range(40)] + ["aaaa", "aaaaa", "aaaaaa", "ÿÿÿÿ", "ÿÿÿÿÿ", "naming", "gnamin"]
    words = []
    for base in bases:
        for _ in range(draw.randrange(12)):
            k = draw.randrange(len(base))
            other = draw.choice([base[:k] + base[k + 1 :], base[:k] + draw.choice("aeé") + base[k:], base[:k] + "n" + base[k + 1 :], base])
            words += [other] * draw.choice([1, 2, 3, 30, 400])
    table = spark.createDataFrame([(w,) for w in [*words, None]], "word string").repartition(3)
    for rules in ((3, 2, 10), (4, 1, 2)):
        found = sorted((tuple(x) for x in spelling.variants(table, *rules).collect()))
        expected = brute_force(words, *rules)
        assert found == expected
        assert any(x[1] and x[2] != x[1] for x in expected)
    assert spelling.variants(table.limit(0)).count() == 0


def test_runs_of_letters(spark):
    rows = [*enumerate(odd_texts()), (90, "Über-ALLES straßeÀ x1y ĀbcdÉ"), (90, "d'accord")]
    found = spelling.runs(documents(spark, rows), 4).filter("doc_id = 90").collect()
    assert sorted(x.run for x in found) == sorted(["Über", "alles", "straßeÀ", "bcdÉ", "accord"])
    assert spelling.runs(documents(spark, rows), 2000).collect()[0].run == "x" * 3000
