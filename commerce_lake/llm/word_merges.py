"""Encode texts with a BPE tokenizer that marks the ends of words, and decode them.

The words of a slice of text lie one after the other in one array of symbols. In each
round, every word merges its pair of neighbours with the lowest rank, wherever the word
has it; ranks are found by binary search over the sorted keys of all pairs. A word leaves
when none of its pairs has a rank. Only distinct words take part, and a task remembers
those it has met, up to a bound.

The tokenizer's own rules clean the texts and cut them into words. White space is dropped,
so texts are first cut there. Strings of special tokens become their ids.

Null and empty texts, and those of white space only, have no ids and decode to an empty
text. Repeated rows get equal ids. A text is never cut, however long it is.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from commerce_lake.llm.textops import SPACED, Memory, laid, slices, words

#: Text that a task looks at together.
TEXT_BYTES = 4 << 20
#: Bytes of known words that a task keeps.
REMEMBERED = 24 << 20
#: Words that the tokenizer's rules clean and cut together.
TOGETHER = 2_000
_NO_RANK = np.iinfo(np.int64).max


def _spelled(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, borders) of the texts in a row."""
    coded = [x.encode() for x in texts]
    return np.frombuffer(b"".join(coded), np.uint8), np.array([len(x) for x in coded], np.int64)


class WordMerges:
    """A tokenizer of the tokenizers library, from the JSON text that defines it.

    It must be a BPE model over bytes without a decoder, and each merge must join symbols
    that exist by then, so that equal pairs of a word can merge at once.
    """

    def __init__(self, definition: str):
        loaded = json.loads(definition)
        self.rules, model = Tokenizer.from_str(definition), loaded["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        left, right, made = (np.array([vocabulary[x] for x in column], np.int64) for column in (*zip(*pairs), [a + b for a, b in pairs]))
        born = np.full(max(vocabulary.values()) + 1, -1)
        born[made] = np.arange(len(made))
        if loaded["decoder"] or len(set(made.tolist())) < len(made) or (np.maximum(born[left], born[right]) >= np.arange(len(made))).any():
            raise ValueError("the tokenizer's merges can't run in rounds")
        keys = left << 32 | right
        self.order = np.argsort(keys)
        self.keys, self.made = keys[self.order], made
        letters = [x for x in vocabulary if len(x) == 1]
        self.inner, self.last = np.full((2, max(map(ord, letters)) + 1), -1, np.int64)
        for letter in letters:
            self.inner[ord(letter)], self.last[ord(letter)] = vocabulary[letter], vocabulary[letter + end]
        self.special = {x["content"]: x["id"] for x in loaded["added_tokens"]}
        tokens = {number: token for token, number in (vocabulary | self.special).items()}
        self.tokens = _spelled([tokens.get(k, "") + " " for k in range(max(tokens) + 1)])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], _NO_RANK)

    def merged(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of the word each belongs to), both by word, from single symbols."""
        rank = np.full(len(symbols), _NO_RANK)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            over = best == _NO_RANK
            if over.any():
                done.append((symbols[over], word[over]))
                symbols, word, rank, best = (x[~over] for x in (symbols, word, rank, best))
            pair = np.flatnonzero(rank == best)
            # In a run of equal symbols, every second pair merges.
            place = np.arange(len(pair))
            run = np.maximum.accumulate(np.where(np.diff(pair, prepend=-2) > 1, place, 0))
            pair = pair[(place - run) % 2 == 0]
            symbols[pair] = self.made[rank[pair]]
            left = np.ones(len(symbols), bool)
            left[pair + 1] = False
            symbols, word, rank = symbols[left], word[left], rank[left]
            pair -= np.arange(len(pair))
            changed = np.concatenate([pair, pair[pair > 0] - 1])
            rank[changed] = _NO_RANK
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        ids, word = (np.concatenate(x) for x in zip(*done)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def _cut(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """(words, number of the text each belongs to), by the tokenizer's rules."""
        joined = " ".join(texts)
        if joined.split() != texts:  # some hold other white space, so each goes alone
            found = [[x for x, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))] for text in texts]
            return [x for parts in found for x in parts], np.repeat(np.arange(len(texts)), [len(x) for x in found])
        clean = self.rules.normalizer.normalize_str(joined)
        found = self.rules.pre_tokenizer.pre_tokenize_str(clean)
        number = np.cumsum(np.frombuffer(clean.encode("utf-32-le"), np.uint32) == 0x20)
        return [x for x, _ in found], number[[start for _, (start, _) in found]] if found else np.empty(0, np.int64)

    def __call__(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The order of the parts of text, as given; their ids in a row; how many each has."""
        texts = pc.ascii_trim_whitespace(parts).to_pylist()
        found, owners = [], []
        for low in range(0, len(texts), TOGETHER):
            some, owner = self._cut(texts[low : low + TOGETHER])
            found += some
            owners.append(owner + low)
        owner = np.concatenate(owners)
        lengths = np.array([len(x) for x in found], np.int64)
        points = np.frombuffer("".join(found).encode("utf-32-le"), np.uint32)
        symbols = self.inner[points]
        symbols[np.cumsum(lengths) - 1] = self.last[points[np.cumsum(lengths) - 1]]
        ids, word = self.merged(symbols, np.repeat(np.arange(len(found)), lengths))
        sizes = np.bincount(owner[word], minlength=len(texts))
        special = [k for k, text in enumerate(texts) if text in self.special]
        if special:
            lists = np.split(ids, np.cumsum(sizes)[:-1])
            for k in special:
                lists[k] = np.array([self.special[texts[k]]])
            ids, sizes = np.concatenate(lists), np.array([len(x) for x in lists])
        return np.arange(len(texts)), ids.astype("<i4"), sizes

    def encoded(self, texts: pa.Array, memory: Memory) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, borders of each text's ids) of consecutive texts."""
        for token in self.special:
            texts = pc.replace_substring(texts, token, f" {token} ")
        for row, data, offsets in slices(texts, TEXT_BYTES):
            starts, _, _ = words(data, offsets, SPACED)
            buffers = [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)]
            coded = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
            places = memory.places(coded.dictionary, self)
            yield row, *laid(memory.ids, memory.sizes, places[coded.indices.to_numpy()], np.searchsorted(starts, offsets))

    def decoded(self, ids: np.ndarray, borders: np.ndarray) -> pa.Array:
        """The text of each list of ids: its tokens with a space between them."""
        data, borders = laid(*self.tokens, ids, borders)
        # A list's last space goes: each text begins at its border and ends a byte early.
        spaces = np.unique(borders[1:][borders[1:] > borders[:-1]]) - 1
        kept = np.delete(data, spaces)
        offsets = borders - np.searchsorted(spaces, borders)
        return pa.Array.from_buffers(pa.large_string(), len(borders) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(kept)])


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document (doc_id, text): doc_id, ids, and the text that its ids decode to.

    ``tokenizer`` is the path of the tokenizer's JSON file on this machine.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, memory = WordMerges(shared.value), Memory("<i4", REMEMBERED)
        for batch in batches:
            for row, ids, borders in merges.encoded(batch.column("text").cast(pa.large_string()), memory):
                lists = pa.ListArray.from_arrays(borders.astype(np.int32), ids)
                columns = [batch.column("doc_id").slice(row, len(lists)), lists, merges.decoded(ids, borders).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")
