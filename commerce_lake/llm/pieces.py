"""Encode texts with the pieces of a SentencePiece model, and decode them.

The model's pieces are a table. For the words of the documents, a lattice is built
from tables too: every substring up to the length of the longest piece is joined with
the pieces, and the substrings found are the edges of its word. A fold over a word's
edges then picks its pieces. The model merges neighbours by rank, so the fold takes the
edges from the best rank to the worst and joins what lies below an edge when it is two
neighbours by then. That gives the ids of the model's own encoder; a path with the best
sum of scores would not.

The frequent words are encoded this way once and sent to all tasks. Their number is a
parameter and bounds what a task holds. Every other word goes through the same fold in
the task that meets it, together with the other new words of a slice of text. Characters without a piece become the pieces of their bytes.

Null and empty texts have no ids. Repeated rows get equal ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.llm.textops import Memory, laid, parts, raw
from commerce_lake.session import materialize

#: Words encoded beforehand: the most frequent ones.
FREQUENT_WORDS = 100_000
#: Longer words are rare and leave the table of words to the tasks.
WORD_LENGTH = 40
#: Words whose lattices a task holds at once.
WORDS_AT_ONCE = 4_000
#: Rows, and bytes of their text, that a task encodes at once.
ROWS_AT_ONCE, BYTES_AT_ONCE = 1_000, 1 << 20
#: Below this number of words, their edges are folded word by word.
FEW_WORDS = 50
_SPACE = "▁"


def table(model: str) -> list[tuple[str, int, int]]:
    """(piece, id, rank) of the model file's ordinary pieces; rank 0 is the first to merge."""
    loaded = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = [k for k in range(loaded.vocab_size()) if not (loaded.is_byte(k) or loaded.is_control(k) or loaded.is_unknown(k) or loaded.is_unused(k))]
    order = {k: rank for rank, k in enumerate(sorted(ids, key=lambda k: (-loaded.get_score(k), k)))}
    return [(loaded.id_to_piece(k), k, order[k]) for k in ids]


def lattice(words: DataFrame, pieces: DataFrame, longest: int) -> DataFrame:
    """(word, edges): where each piece lies in the word, by rank and place.

    ``words`` are distinct; ``pieces`` has piece, id and rank.
    """
    size = F.length("word")
    starts = words.select("word", F.explode(F.sequence(F.lit(1), size)).alias("start"))
    ends = F.sequence(F.col("start"), F.least(size, F.col("start") + longest - 1))
    parts = starts.select("word", "start", F.explode(ends).alias("last")).withColumn("piece", F.expr("substring(word, start, last - start + 1)"))
    edges = parts.join(F.broadcast(pieces), "piece").select("word", F.struct("rank", "start", (F.col("last") + 1).alias("end"), "id").alias("edge"))
    found = edges.groupBy("word").agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    return words.join(found, "word", "left").withColumn("edges", F.coalesce("edges", F.expr("cast(array() as array<struct<rank:int,start:int,end:int,id:int>>)")))


def folded(lattices: DataFrame) -> DataFrame:
    """(word, path): start, end and id of the pieces chosen; id is null for a character without one."""
    borders = F.aggregate(
        F.filter("edges", lambda x: x["end"] - x["start"] > 1),
        F.sequence(F.lit(1), F.length("word") + 1),
        lambda open_, x: F.when(
            F.array_contains(open_, x["start"]) & (F.array_position(open_, x["end"]) == F.array_position(open_, x["start"]) + 2),
            F.filter(open_, lambda y: (y <= x["start"]) | (y >= x["end"])),
        ).otherwise(open_),
    )
    cut = lattices.select("word", "edges", borders.alias("borders"))
    spans = F.arrays_zip(F.slice("borders", 1, F.size("borders") - 1).alias("start"), F.slice("borders", 2, F.size("borders")).alias("end"))
    id_of = lambda x: F.element_at(F.filter("edges", lambda y: (y["start"] == x["start"]) & (y["end"] == x["end"])), 1)["id"]
    return cut.select("word", F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.when(F.exists("edges", lambda y: (y["start"] == x["start"]) & (y["end"] == x["end"])), id_of(x)).alias("id"))).alias("path"))


class Lattices:
    """The same fold over the lattices of many words at once.

    The pieces are a tree: ``keys`` are a state and the byte that leads on from it, sorted,
    and ``states`` where it leads. A state that ends a piece has its id and rank.
    """

    def __init__(self, pieces: list[tuple[str, int, int]], bytes_from: int):
        steps: dict[int, int] = {}
        ends = {}
        for piece, id_, rank in pieces:
            state = 0
            for byte in piece.replace(_SPACE, " ").encode():
                state = steps.setdefault(state << 8 | byte, len(steps) + 1)
            ends[state] = id_, rank
        self.keys = np.array(sorted(steps), np.int64)
        self.states = np.array([steps[k] for k in self.keys.tolist()], np.int64)
        self.ids, self.ranks = (np.array([ends.get(k, (-1, -1))[x] for k in range(len(steps) + 1)], np.int64) for x in (0, 1))
        self.bytes_from = bytes_from

    def _edges(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """(word, start, end, id) of each piece in the words, by word, rank and start."""
        word = np.searchsorted(offsets, starts, "right") - 1
        state, found, size = np.zeros(len(starts), np.int64), [], 0
        while len(starts):
            inside = starts + size < offsets[word + 1]
            starts, word, state = starts[inside], word[inside], state[inside]
            key = state << 8 | data[starts + size]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            starts, word, state = starts[known], word[known], self.states[at[known]]
            size += 1
            ends = self.ids[state] >= 0
            found.append((word[ends], self.ranks[state[ends]], starts[ends], starts[ends] + size, self.ids[state[ends]]))
        word, rank, start, end, id_ = (np.concatenate(x) for x in zip(*found))
        # Edges of one rank are one piece and lie in order already.
        order = np.argsort(word * len(self.ids) + rank, kind="stable")
        return word[order], start[order], end[order], id_[order]

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The order of the words, as given; their ids in a row; how many each has."""
        made = [self._folded(words.slice(low, WORDS_AT_ONCE)) for low in range(0, len(words), WORDS_AT_ONCE)]
        return np.arange(len(words)), *(np.concatenate(x) for x in zip(*made))

    def _folded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = raw(pc.replace_substring(words, _SPACE, " "))
        border = np.append((data[: offsets[-1]] & 0xC0) != 0x80, True)
        starts = np.flatnonzero(border)
        after = np.zeros(len(border), np.int64)
        after[starts[:-1]] = starts[1:]
        word, start, end, id_ = self._edges(data, offsets, starts[:-1])
        chosen = np.full(len(border), -1, np.int64)
        single = after[start] == end
        chosen[start[single]] = id_[single]
        word, start, end, id_ = (x[~single] for x in (word, start, end, id_))

        # Each turn takes the next edge of every word that has one.
        counts = np.bincount(word, minlength=len(words))
        first, busy = np.cumsum(counts) - counts, np.argsort(-counts, kind="stable")
        left, turn = -counts[busy], 0
        while (some := int(np.searchsorted(left, -turn))) >= FEW_WORDS:
            edge = first[busy[:some]] + turn
            low, high = start[edge], end[edge]
            middle = after[low]
            fits = border[low] & (middle < high) & (after[middle] == high)
            after[low[fits]], border[middle[fits]], chosen[low[fits]] = high[fits], False, id_[edge[fits]]
            turn += 1
        for k in busy[:some].tolist():
            own = slice(first[k] + turn, first[k] + counts[k])
            for low, high, piece in zip(start[own].tolist(), end[own].tolist(), id_[own].tolist()):
                middle = after[low]
                if border[low] and middle < high and after[middle] == high:
                    after[low], border[middle], chosen[low] = high, False, piece

        starts = np.flatnonzero(border[:-1])
        ids = chosen[starts]
        sizes = np.where(ids < 0, after[starts] - starts, 1)
        reached = np.concatenate([[0], np.cumsum(sizes)])
        place = np.repeat(starts - reached[:-1], sizes) + np.arange(reached[-1])
        ids = np.repeat(ids, sizes)
        ids = np.where(ids < 0, self.bytes_from + data[place], ids).astype("<i4")
        return ids, np.diff(reached[np.searchsorted(starts, offsets)])


def _known(frequent: dict[str, bytes]) -> Memory:
    """A task's memory that holds the frequent words."""
    memory = Memory("<i4")
    ids = [np.frombuffer(x, "<i4") for x in frequent.values()]
    if ids:
        memory.add(pa.array([x.replace(_SPACE, " ") for x in frequent], pa.large_string()), np.concatenate(ids), np.array([len(x) for x in ids]))
    return memory


def _bytes_from(model: str) -> int:
    return sentencepiece.SentencePieceProcessor(model_file=model).piece_to_id("<0x00>")


def lexicon(docs: DataFrame, model: str, words: int = FREQUENT_WORDS) -> dict[str, bytes]:
    """The ids of the most frequent words of the documents, from the lattice."""
    spark: SparkSession = docs.sparkSession
    rows = table(model)
    pieces = spark.createDataFrame(rows, "piece string, id int, rank int")
    text = F.concat(F.lit(_SPACE), F.translate("text", " ", _SPACE))
    split = docs.filter("text <> ''").select(F.explode(F.split(text, f"(?<=[^{_SPACE}])(?={_SPACE})")).alias("word"))
    counted = split.filter(F.length("word") <= WORD_LENGTH).groupBy("word").count()
    frequent = materialize(counted.orderBy(F.desc("count"), "word").limit(words).select("word"))
    paths = folded(lattice(frequent, pieces, max(len(x[0]) for x in rows))).toArrow()
    first, out = _bytes_from(model), {}
    for batch in paths.to_batches(max_chunksize=2_000):
        for word, path in zip(batch.column("word").to_pylist(), batch.column("path").to_pylist()):
            ids = [k for x in path for k in ([x["id"]] if x["id"] is not None else [first + y for y in word[x["start"] - 1 : x["end"] - 1].encode()])]
            out[word] = np.array(ids, "<u4").tobytes()
    return out


class Spelling:
    """The text that each id of a model stands for."""

    def __init__(self, model: str):
        loaded = sentencepiece.SentencePieceProcessor(model_file=model)
        spelled = [bytes([int(loaded.id_to_piece(k)[3:5], 16)]) if loaded.is_byte(k) else b"" if loaded.is_control(k) else loaded.id_to_piece(k).replace(_SPACE, " ").encode() for k in range(loaded.vocab_size())]
        self.table = np.frombuffer(b"".join(spelled), np.uint8), np.array([len(x) for x in spelled])

    def texts(self, ids: np.ndarray, borders: np.ndarray) -> list[str]:
        """The text of each list of ids, without the space that the model puts before it."""
        data, borders = laid(*self.table, ids, borders)
        data = data.tobytes()
        return [data[low + 1 : high].decode(errors="replace") for low, high in zip(borders[:-1].tolist(), borders[1:].tolist())]


def coded(rows: pa.RecordBatch, lattices: Lattices, memory: Memory, spelling: Spelling | None = None) -> Iterator[pa.RecordBatch]:
    """The rows (doc_id, text, text_crc32) with ids for their text, and with what these stand for if ``spelling`` is given."""
    text = rows.column("text").cast(pa.large_string())
    # The model reads every text as if it began with a space.
    text = pc.if_else(pc.equal(text, ""), text, pc.binary_join_element_wise(pa.scalar("", pa.large_string()), text, pa.scalar(" ", pa.large_string())))
    for row, distinct, numbers, borders in parts(text, BYTES_AT_ONCE):
        places = memory.places(distinct, lattices)
        ids, borders = laid(memory.ids, memory.sizes, places[numbers], borders)
        part = rows.slice(row, len(borders) - 1)
        columns = {"doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(borders.astype(np.int32), ids), "text_crc32": part.column("text_crc32")}
        if spelling:
            columns["decoded"] = pa.array(spelling.texts(ids, borders), pa.string())
        yield pa.RecordBatch.from_pydict(columns)


def encode(docs: DataFrame, model: str, words: int = FREQUENT_WORDS, decoded: bool = False) -> DataFrame:
    """Per document (doc_id, text): doc_id, ids and the checksum of its text.

    With ``decoded``, the text that the ids stand for is there too. ``model`` is the path of a
    SentencePiece file on this machine.
    """
    spelling = Spelling(model) if decoded else None
    shared = docs.sparkSession.sparkContext.broadcast((Lattices(table(model), _bytes_from(model)), lexicon(docs, model, words), spelling))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices, frequent, spelling = shared.value
        memory = _known(frequent)
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield from coded(batch.slice(low, ROWS_AT_ONCE), lattices, memory, spelling)
                # Arrow would keep what it has freed, and numpy and Spark couldn't use it.
                pa.default_memory_pool().release_unused()

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, ids array<int>, text_crc32 long" + ", decoded string" * decoded
    return docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")).mapInArrow(run, fields)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """The rows with one more column, ``text``: what their ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(Spelling(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                column = part.column("ids")
                borders = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())])
                found = shared.value.texts(column.flatten().to_numpy(), borders)
                texts = [text if valid else None for valid, text in zip(column.is_valid().to_pylist(), found)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, text string")
