import re

import numpy as np
from pyspark.sql import functions as F

from commerce_lake.llm import licences, neighbours, quality, urls
from commerce_lake.llm.queries import URL_RULES
from tests.llm.cases import documents, odd_texts, prose


def judged(spark, addresses):
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string").withColumn("template", F.lit(1))
    return sorted(urls.judge(pages, URL_RULES).collect())


def test_rules_decide_by_the_longest_fit(spark):
    addresses = [None, "", "no scheme", "http://A.Example.ORG/es/1?x", "http://example.org/en/12", "x://org", "http://com/fr/", "http://a.com/de/1#f", "http://notcom/de/1", "http://b.net/a?u=http://c.org/", "http://myexample.org/es/1"]
    found = [(x.host, x.path, x.rule) for x in judged(spark, addresses)]
    assert found == [("", "", None)] * 3 + [("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("org", "", None), ("com", "/fr/", "com/fr/"), ("a.com", "/de/1", "com/de/"), ("notcom", "/de/1", None), ("b.net", "/a", None), ("myexample.org", "/es/1", "org/")]
    assert judged(spark, []) == []


def test_templates_learn_from_listed_pages(spark):
    found = judged(spark, [f"http://{host}/{lang}/{k}" for host in ("a.com", "b.com", "c.net") for lang in ("fr", "de") for k in range(20)])
    assert {(x.template, x.verdict) for x in found if x.host == "c.net"} == {("/fr/*", "allow"), ("/de/*", "block")}


def test_branches_without_labels_follow_their_parent_path(spark):
    words = [a + b for a in "klmnprst" for b in ("ado", "ebi", "iru", "ona", "ul")]
    listed = [f"http://a.com/{lang}/{word}" for lang in ("fr", "de") for word in words]
    found = {(x.host, x.path): x for x in judged(spark, [*listed, "http://c.net/de/paris", "http://c.net/fr/paris/x/y/z"])}
    assert (found["c.net", "/de/paris"].verdict, found["c.net", "/fr/paris/x/y/z"].verdict) == ("block", "allow")
    assert {x.template for x in found.values() if x.host == "a.com"} == {"/fr/*", "/de/*"}


def test_deep_branches_are_told_apart(spark):
    rules = [urls.Rule("block", "a.com", "/w/x/y/z/bad/"), urls.Rule("allow", "a.com", "/w/x/y/z/good/")]
    addresses = [f"http://{host}/w/x/y/z/{kind}/{k}" for host in ("a.com", "b.net") for kind in ("bad", "good") for k in range(20)]
    found = urls.judge(spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string"), rules).collect()
    assert {(x.template, x.verdict) for x in found if x.host == "b.net"} == {("/w/x/y/z/bad/*", "block"), ("/w/x/y/z/good/*", "allow")}


def test_neighbours_against_all_vectors(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 64))
    vectors = centres[random.integers(0, 12, 3000)] * 0.5 + random.normal(size=(3000, 64))
    vectors *= random.uniform(0.5, 1, (3000, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[500:900] = vectors[40]  # a group of copies, some of them queries
    rows = [(k, x.tolist()) for k, x in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 64), (9040, [float("nan")] * 64), (9060, [None] + [1.0] * 63), (None, [1.0] * 64)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("bucket", F.lit(1))
    found = {}
    for x in neighbours.nearest(table, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        found.setdefault(x.query_id, []).append((x.rank, x.vec_id, x.score))
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for query, own in found.items():
        scores = (vectors * vectors[query]).sum(1)
        true = [k for k in np.lexsort((np.arange(3000), -scores.round(12))) if k != query][:20]
        assert [x[0] for x in own] == list(range(1, 21))
        assert np.allclose([x[2] for x in own], scores[[x[1] for x in own]], atol=1e-12)
        assert [(-x[2], x[1]) for x in own] == sorted((-x[2], x[1]) for x in own)
        hits += len(set(true) & {x[1] for x in own})
        if query == 40:
            assert [x[1] for x in own] == true
    assert hits >= 0.9 * 20 * len(found)


def test_few_vectors_are_all_returned(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.9, 0.1]), (2, [0.9, 0.1])], "vec_id long, embedding array<float>")
    assert [x.vec_id for x in neighbours.nearest(table, F.col("vec_id") == 0, 20).orderBy("rank").collect()] == [1, 2]
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0, 20).count() == 0


def test_few_long_vectors_are_all_returned(spark):
    vectors = np.random.default_rng(5).normal(size=(15, 64))
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for x in neighbours.nearest(table, F.lit(True), 20).orderBy("query_id", "rank").collect():
        found.setdefault(x.query_id, []).append(x.vec_id)
    products = vectors @ vectors.T
    assert found == {k: [x for x in np.argsort(-products[k]).tolist() if x != k] for k in range(15)}


def test_one_very_long_vector_hides_no_neighbours(spark):
    vectors = np.random.default_rng(6).normal(size=(2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 20
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for x in neighbours.nearest(table, F.col("vec_id") % 20 == 0, 20).collect():
        found.setdefault(x.query_id, set()).add(x.vec_id)
    products = vectors @ vectors.T
    true = {k: {x for x in np.argsort(-products[k])[:21].tolist() if x != k} for k in range(0, 2000, 20)}
    assert {len(x) for x in found.values()} == {20} and len(found) == 100
    assert sum(len(found[k] & set(sorted(true[k], key=lambda x: -products[k][x])[:20])) for k in true) >= 0.95 * 2000


def test_quality_on_documents_kept_from_training(spark, sf_small):
    folder = sf_small.replace("sf0.001", "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    figures = quality.measured(docs)
    model = quality.fitted(figures, labels.filter(~quality.held_out(F.col("doc_id"))))
    rows = quality.scored(figures, model).join(labels, "doc_id").filter(quality.held_out(F.col("doc_id"))).collect()
    good, bad = ([x.score for x in rows if x.quality == label] for label in (1, 0))
    assert np.mean([[a > b for a in good] for b in bad]) > 0.9


def test_quality_of_odd_texts(spark):
    docs = documents(spark, [*enumerate(odd_texts()), (None, "a")])
    figures = quality.measured(docs)
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert {x.score for x in quality.scored(figures, quality.fitted(figures, none)).collect()} == {0.5}
    some = spark.createDataFrame([(k, k % 2) for k in range(19)], "doc_id long, quality int")
    scores = quality.scored(figures, quality.fitted(figures, some)).collect()
    assert len(scores) == 20 and all(0 <= x.score <= 1 for x in scores)


def test_licences_are_found_and_named(spark):
    lines = {"Licensed under the Apache License, Version 2.0.": "apache", "Released under the MIT License.": "mit", "All rights reserved.": "all-rights-reserved", "Licensed under CC BY-NC 4.0.": "cc-by-nc", "This work is licensed under the GNU General Public License, version 3.": "gpl"}
    texts = [f"{prose(k, 80)}\n{prose(k + 50, 30)}\n{line}" for k, line in enumerate(lines)] + odd_texts() + [f"The license of the work was under discussion.\n{prose(90, 50)}"]
    found = {x.doc_id: x for x in licences.scan(documents(spark, list(enumerate(texts)))).collect()}
    assert [found[k].families for k in range(5)] == [[x] for x in lines.values()]
    assert [found[k].notices[0].paragraph for k in range(5)] == [2] * 5
    assert all(found[k].families == [] for k in range(5, len(texts)))
    assert [found[k].n_paragraphs for k in (5, 6, 9)] == [0, 0, 1]


def test_licences_inside_long_lines(spark):
    notices = [(family, notice) for family, texts in zip(licences.FAMILIES, licences.notices()) for notice in texts]
    rows, expected = [], []
    for k, (family, notice) in enumerate(notices):
        for before, after in ((0, 300), (150, 150), (300, 0), (20, 20)):
            rows.append((len(rows), f"{prose(k, before)} {notice} {prose(k + 99, after)}"))
            expected.append([family])
    rows.append((len(rows), f"{prose(1, 90)} Released under the MIT License. Licensed under the Apache License, Version 2.0. {prose(2, 90)} All rights reserved. {prose(3, 9)}"))
    expected.append(["all-rights-reserved", "apache", "mit"])
    found = {x.doc_id: x.families for x in licences.scan(documents(spark, rows)).collect()}
    assert [(rows[k][1], found[k]) for k in found if found[k] != expected[k]] == []


def test_other_notices_get_the_right_family_or_none(spark):
    """None of these is among the notices that the classifier learns from."""
    other = {
        "Distributed under the terms of the MIT license.": "mit", "The source code is licensed under the Apache License 2.0, see LICENSE.": "apache",
        "Code released under the BSD-3-Clause license by its authors.": "bsd", "This package is licensed under the GNU General Public License, version 2 or later.": "gpl",
        "Licensed under the GNU Lesser General Public License, version 2.1.": "lgpl", "Text licensed under CC BY-NC-SA 3.0.": "cc-by-nc", "Sources are licensed under MPL-2.0 terms.": "mpl",
        "SPDX-License-Identifier: PSF-2.0": None, "Licensed under the Microsoft Public License.": None, "Released under the Ruby License.": None, "Licensed under the PostgreSQL License, version 2.0.": None,
        "SPDX-License-Identifier: NCSA": None, "This file is licensed under the Academic Free License 3.0.": None,
    }
    named = {
        "SPDX-License-Identifier: BSD-3-Clause": "bsd", "SPDX-License-Identifier: GPL-2.0-only": "gpl", "SPDX-License-Identifier: MPL-2.0": "mpl", "Released under the Unlicense.": "public-domain",
        "Licensed under the Eclipse Public License, version 2.0.": None, "This file is licensed under the Apache 2.0 license.": "apache", "Licensed under GPL-2.0.": "gpl",
    }
    texts = [f"{prose(k, 60)}\n{line}" for k, line in enumerate([*named, *other])]
    found = {x.doc_id: x.families for x in licences.scan(documents(spark, list(enumerate(texts)))).collect()}
    assert {line: found[k] for k, line in enumerate(named)} == {line: [family] if family else [] for line, family in named.items()}
    wrong = {line: found[k] for k, line in enumerate([*named, *other]) if line in other and found[k] not in ([], [other[line]])}
    assert wrong == {}
    assert sum(bool(found[len(named) + k]) for k in range(len(other))) >= 5


def test_ordinary_lines_come_from_many_texts(spark):
    texts = [f"{prose(k, 9)}\n{prose(k + 500, 9)}" for k in range(100)]
    long = "\n".join(f"line {k}" for k in range(3 * licences.ORDINARY_PARAGRAPHS))
    rows = list(enumerate([*texts, *[prose(999, 9)] * 1000, long, None]))
    lines = licences.ordinary_lines(documents(spark, rows))
    assert len(lines) == len(set(lines)) == licences.ORDINARY_PARAGRAPHS
    assert {line for text in texts for line in text.split("\n")} | {prose(999, 9)} <= set(lines)
    assert licences.ordinary_lines(documents(spark, [])) == []


def test_licences_of_given_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    texts = {x.doc_id: x.text for x in docs.collect()}
    marked = re.compile(r"^(Licensed under .*|Released under .*|All rights reserved\.|This work is licensed .*)$", re.M)
    found = {x.doc_id for x in licences.scan(docs).collect() if x.families}
    assert found == {k for k, text in texts.items() if marked.search(text)}
