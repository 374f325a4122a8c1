"""Find licence notices in documents, paragraph by paragraph.

A paragraph can be a whole text without line ends, so notices are looked for in windows
of one and of two notices' lengths, wherever these share enough words, in order, with a
notice. A logistic regression over hashed words and word pairs names a window's licence
family, or none. It is trained on passages of the notices below, cut and thinned at
random, against passages of the documents at hand and notices of other licences, which
have no family here. The score a window needs is set on passages kept from training, so
that at most one ordinary passage in a thousand passes. A prediction counts only if the
window shares enough words with a notice of that very family, and a word pair that no
other licence's notices have, such as its name. Of windows that overlap, the best one
counts.

Null and empty texts have no paragraphs. Repeated rows get equal results. A document
with several notices lists all their families, also if they stand in one paragraph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.llm.textops import ALPHANUMERIC, hashes_of, mixed, separators, slices, word_hashes, words

#: Usual notices of each licence family.
NOTICES = {
    "agpl": ["This program is free software under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3.", "Licensed under the GNU Affero General Public License, version 3.", "Licensed under AGPL-3.0."],
    "all-rights-reserved": ["All rights reserved.", "Copyright. All rights reserved. No part of this publication may be reproduced without permission.", "Copyright 2020 the author. All rights reserved."],
    "apache": ["Licensed under the Apache License, Version 2.0.", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.', "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "SPDX-License-Identifier: Apache-2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "Released under the BSD 3-Clause License.", "Licensed under the BSD License."],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC-SA 4.0."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "Licensed under GPL-3.0.", "Licensed under the GNU General Public License, version 2."],
    "lgpl": ["This library is free software under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.", "Licensed under the GNU Lesser General Public License, version 3.", "Licensed under LGPL-2.1."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "SPDX-License-Identifier: MIT"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License, version 2.0."],
    "public-domain": ["This is free and unencumbered software released into the public domain.", "This work is dedicated to the public domain under CC0 1.0.", "This work is in the public domain."],
}
#: Names that notices call the families by, and licences of no family here.
NAMES = {
    "agpl": ["AGPL-3.0-only", "AGPL-3.0-or-later", "GNU AGPL"],
    "apache": ["Apache-2.0", "Apache 2.0 license", "Apache License 2.0"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause", "BSD license"],
    "cc-by": ["CC-BY-4.0", "CC-BY-SA-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0", "CC-BY-NC-SA-4.0"],
    "gpl": ["GPL-2.0-only", "GPL-3.0-or-later", "GPL-2.0", "GNU GPL"],
    "lgpl": ["LGPL-2.1-only", "LGPL-3.0-or-later", "GNU LGPL"],
    "mit": ["MIT", "MIT license"],
    "mpl": ["MPL-2.0", "Mozilla Public License 2.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}
OTHERS = ["Artistic-2.0", "BSL-1.0", "Boost Software License 1.0", "CDDL-1.0", "EPL-2.0", "Eclipse Public License, version 2.0", "EUPL-1.2", "European Union Public Licence", "ISC license", "OFL-1.1", "SIL Open Font License", "WTFPL", "Zlib license"]
PHRASES = ["SPDX-License-Identifier: {}", "Licensed under {}.", "This file is licensed under the {}.", "Released under the {}."]
FAMILIES = list(NOTICES)
#: Documents whose paragraphs stand for text without a notice, and paragraphs used; as
#: many passages of these are learned from.
ORDINARY_DOCUMENTS, ORDINARY_PARAGRAPHS = 400, 4_000
PASSED_ORDINARY = 0.001
#: Share of a window's word pairs, or of a notice's, that both must have.
CONFIRMED_FROM = 0.6
#: Windows that are scored at once.
_WINDOWS = 20_000
_SLOTS = 1 << 15
_PARAGRAPHS = separators((0x0A, 0x0A))
_COPIES, _STEPS, _RATE, _THIN = 20, 250, 4.0, 2e-4


def notices() -> list[list[str]]:
    """All notices of each family, with its names in the usual phrases."""
    return [texts + [phrase.format(name) for name in NAMES.get(family, []) for phrase in PHRASES] for family, texts in NOTICES.items()]


@dataclass
class LicenceModel:
    weights: np.ndarray  # slots x (families + none)
    bias: np.ndarray
    least: float
    used: np.ndarray  # slots with any weight
    pairs: list[list[np.ndarray]]  # word pairs of each notice
    lengths: list[int]  # words of each notice, all families in a row
    telling: list[np.ndarray]  # word pairs that only the family's notices have

    def __post_init__(self) -> None:
        notices = [x for family in self.pairs for x in family]
        self.every = np.unique(np.concatenate(notices))
        self.known = np.zeros(_SLOTS, bool)  # slots with any notice's pair
        self.known[self.every % np.uint64(_SLOTS)] = True
        self.holds = [np.isin(self.every, x) for x in notices]


def _terms(hashed: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(slot, owner) of all words and of all pairs inside an owner, and the pairs' hashes."""
    pairs = mixed(hashed[:-1] * np.uint64(3) + hashed[1:])
    inside = owner[:-1] == owner[1:]
    pairs, at = pairs[inside], owner[:-1][inside]
    every = np.concatenate([hashed, pairs])
    return (every % np.uint64(_SLOTS)).astype(np.int64), np.concatenate([owner, at]), pairs


def _chances(slots: np.ndarray, owner: np.ndarray, size: int, model: LicenceModel) -> np.ndarray:
    counts = np.sqrt(np.maximum(1, np.bincount(owner, minlength=size)))
    keep = model.used[slots]
    slots, owner = slots[keep], owner[keep]
    total = np.column_stack([np.bincount(owner, model.weights[slots, k], size) for k in range(len(model.bias))]) / counts[:, None] + model.bias
    total = np.exp(total - total.max(1, keepdims=True))
    return total / total.sum(1, keepdims=True)


def _pairs(hashed: np.ndarray) -> np.ndarray:
    return np.unique(_terms(hashed, np.zeros(len(hashed), np.int64))[2])


def _confirmed(own: np.ndarray, notices: list[np.ndarray]) -> float:
    """The larger share of common word pairs, of the window's or of a notice's."""
    return max((len(np.intersect1d(own, x, assume_unique=True)) / max(1, min(len(own), len(x))) for x in notices), default=0.0)


def train(ordinary: list[str], seed: int = 3) -> LicenceModel:
    """Fit the classifier with passages of ``ordinary`` paragraphs as the class without a licence."""
    random = np.random.default_rng(seed)
    known = [hashes_of(texts, ALPHANUMERIC) for texts in notices()]
    others = hashes_of([phrase.format(name) for name in OTHERS for phrase in PHRASES], ALPHANUMERIC)
    pairs = [[_pairs(x) for x in family] for family in known]
    lengths = [len(x) for family in known for x in family]
    used = [np.unique(np.concatenate([_pairs(x) for x in family])) for family in [*known, others]]
    telling = [np.setdiff1d(used[k], np.concatenate(used[:k] + used[k + 1 :])) for k in range(len(known))]
    every, rows, labels = np.concatenate(used[:-1]), [], []
    for label, family in enumerate([*known, others]):
        for hashed in family:
            for copy in range(_COPIES):
                length = len(hashed) if copy % 2 else int(random.integers(min(3, len(hashed)), len(hashed) + 1))
                first = int(random.integers(0, len(hashed) - length + 1))
                passage = hashed[first : first + length]
                rows.append(passage if length < 6 else passage[random.random(length) > 0.1])
                labels.append(label)
    licences, passages, turns = len(rows), [], []
    for hashed in hashes_of(ordinary, ALPHANUMERIC):
        ends = np.cumsum(random.integers(min(lengths), 2 * max(lengths), len(hashed) // min(lengths) + 1))
        parts = np.split(hashed, ends[ends < len(hashed)])
        passages += parts
        turns.append(random.permutation(len(parts)))
    # One passage of each paragraph comes first, then a second, so that no long one prevails.
    for k in np.argsort(np.concatenate([*turns, np.empty(0, np.int64)]), kind="stable")[:ORDINARY_PARAGRAPHS]:
        hashed = passages[k]
        own = _pairs(hashed)
        if len(hashed) and (not np.isin(own, every).any() or max(_confirmed(own, x) for x in pairs) < CONFIRMED_FROM / 2):
            rows.append(hashed)
            labels.append(len(FAMILIES))
    labels, kept = np.array(labels), random.random(len(labels)) < 0.25
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    slots, owner, _ = _terms(np.concatenate(rows), owner)
    classes = len(FAMILIES) + 1
    model = LicenceModel(np.zeros((_SLOTS, classes)), np.zeros(classes), 0.5, np.ones(_SLOTS, bool), pairs, lengths, telling)
    seen, inverse = np.unique(slots, return_inverse=True)
    scale = 1 / np.sqrt(np.bincount(owner, minlength=len(rows)))
    fitted = ~kept
    truth = np.eye(classes)[labels]
    # Each class weighs the same, however many passages it has.
    weight = fitted / np.maximum(1, np.bincount(labels[fitted], minlength=classes))[labels] / classes
    for _ in range(_STEPS):
        miss = (truth - _chances(slots, owner, len(rows), model)) * weight[:, None]
        change = np.column_stack([np.bincount(inverse, (miss[:, k] * scale)[owner], len(seen)) for k in range(classes)])
        new = model.weights[seen] + _RATE * 10 * change
        model.weights[seen] = np.sign(new) * np.maximum(0, np.abs(new) - _THIN * _RATE)
        model.bias += _RATE * miss.sum(0)
    model.used = (model.weights != 0).any(1)
    chances = _chances(slots, owner, len(rows), model)[:, :-1].max(1)
    plain = chances[licences:][kept[licences:]]
    if len(plain):
        model.least = float(max(0.5, np.quantile(plain, 1 - PASSED_ORDINARY)))
    return model


def _windows(hashed: np.ndarray, owner: np.ndarray, model: LicenceModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, words, whether of two lengths) of windows that share enough pairs with a notice.

    A window begins with a common pair, or ends with its paragraph. Others hold no more.
    """
    pairs = mixed(hashed[:-1] * np.uint64(3) + hashed[1:])
    at = np.flatnonzero(model.known[pairs % np.uint64(_SLOTS)] & (owner[:-1] == owner[1:]))
    number = np.minimum(np.searchsorted(model.every, pairs[at]), len(model.every) - 1)
    same = model.every[number] == pairs[at]
    at, number = at[same], number[same]
    first, last = np.searchsorted(owner, owner[at]), np.searchsorted(owner, owner[at], "right")
    out = [np.empty(0, np.int64)]
    for size, holds in zip(model.lengths, model.holds):
        common = holds[number]
        here, begin, end = at[common], first[common], last[common]
        for wide in (0, 1):
            length = np.minimum(size * (1 + wide), end - begin)
            start = np.minimum(here, end - length)
            shared = np.searchsorted(here, start + length - 1) - np.searchsorted(here, start)
            enough = shared >= CONFIRMED_FROM * np.minimum(holds.sum(), length - 1)
            out.append((start[enough] << 16) + (length[enough] << 1) + wide)
    windows = np.unique(np.concatenate(out))
    return windows >> 16, (windows & 0xFFFF) >> 1, windows & 1


def _judged(hashed: np.ndarray, starts: np.ndarray, lengths: np.ndarray, model: LicenceModel) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest family of each window and its score, 0 where it doesn't pass."""
    families, scores = [np.empty(0, np.int64)], [np.empty(0)]
    for low in range(0, len(starts), _WINDOWS):
        start, length = starts[low : low + _WINDOWS], lengths[low : low + _WINDOWS]
        window = np.repeat(np.arange(len(start)), length)
        places = np.repeat(start - np.cumsum(length) + length, length) + np.arange(len(window))
        slots, window, _ = _terms(hashed[places], window)
        chances = _chances(slots, window, len(start), model)
        best = chances[:, :-1].argmax(1)
        score = chances[np.arange(len(start)), best]
        families.append(best)
        scores.append(np.where((score >= model.least) & (score > chances[:, -1]), score, 0))
    return np.concatenate(families), np.concatenate(scores)


def _found(data: np.ndarray, offsets: np.ndarray, model: LicenceModel) -> tuple[np.ndarray, list[tuple[int, int, str, float, float]]]:
    """Paragraphs per text, and (text, paragraph, family, score, match) of each notice."""
    size = len(offsets) - 1
    begins, ends, texts = words(data, offsets, _PARAGRAPHS)
    count = np.bincount(texts, minlength=size)
    starts, stops, _ = words(data, offsets, ALPHANUMERIC)
    if not len(starts):
        return count, []
    hashed = word_hashes(data, starts, stops)
    owner = np.searchsorted(begins, starts, "right") - 1
    starts, lengths, wide = _windows(hashed, owner, model)
    family, score = _judged(hashed, starts, lengths, model)
    out, first = {}, np.searchsorted(texts, np.arange(size))
    taken = np.zeros(len(hashed), bool)
    order = np.lexsort((-score, wide))
    for k in order[score[order] > 0].tolist():
        low, high = starts[k], starts[k] + lengths[k]
        if taken[low:high].any():
            continue
        own = _pairs(hashed[low:high])
        match = _confirmed(own, model.pairs[family[k]])
        if match >= CONFIRMED_FROM and np.isin(own, model.telling[family[k]]).any():
            taken[low:high] = True
            place = int(owner[low])
            out.setdefault((place, int(family[k])), (int(texts[place]), int(place - first[texts[place]]), FAMILIES[family[k]], float(score[k]), match))
    return count, [out[key] for key in sorted(out)]


_NOTICE = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("score", pa.float64()), ("match", pa.float64())]))


def ordinary_lines(docs: DataFrame) -> list[str]:
    """Lines of some distinct texts, about as many of each, chosen by their hashes."""
    texts = docs.select("text", F.xxhash64("text").alias("key")).filter("text is not null")
    keys = [x.key for x in texts.select("key").distinct().orderBy("key").limit(ORDINARY_DOCUMENTS).collect()]
    some = texts.filter(F.col("key").isin(keys)).dropDuplicates(["key"])
    hashed = F.transform(F.array_distinct(F.split("text", "\n")), lambda x: F.struct(F.xxhash64(x).alias("key"), x.alias("line")))
    lines = some.select(F.posexplode(F.array_sort(hashed)).alias("turn", "found")).groupBy("found").agg(F.min("turn").alias("turn"))
    return [x.line for x in lines.orderBy("turn", "found").limit(ORDINARY_PARAGRAPHS).select("found.line").collect()]


def scan(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """Per document (doc_id, text): n_paragraphs, families, and the notices found.

    A notice has its paragraph (from 0, empty lines not counted), family, the
    classifier's score and the share of words it has in common with the family's text.
    Of a family's notices in one paragraph, the best is given.
    """
    if model is None:
        model = train(ordinary_lines(docs))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                count, found = _found(data, offsets, shared.value)
                notices: list[list[dict]] = [[] for _ in count]
                for text, paragraph, family, score, match in found:
                    notices[text].append({"paragraph": paragraph, "family": family, "score": score, "match": match})
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(count)), pa.array(count, pa.int64()), pa.array(notices, _NOTICE)], ["doc_id", "n_paragraphs", "notices"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_paragraphs long, notices array<struct<paragraph:int,family:string,score:double,match:double>>")
    return found.select("doc_id", "n_paragraphs", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")
