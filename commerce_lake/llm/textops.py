"""Words of many texts at once, as numpy arrays over an Arrow batch.

The texts of a batch lie one after the other in one buffer. Finding and hashing
their words there, instead of building a Python string per word, keeps the cost
near that of reading the bytes. A batch is cut into slices of a few megabytes
first, so memory does not follow the number of rows in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
#: Text whose parts are told apart at once; the more, the fewer of them are new.
PART_BYTES = 4 << 20
#: Odd multipliers of the hash functions; any odd 64-bit numbers would do.
_BASE, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table by byte value: True where the byte belongs to a word."""
    word = np.ones(256, bool)
    for low, high in ranges:
        word[low : high + 1] = False
    return word


#: Words are what lies between white space.
SPACED = separators((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a large_string column without nulls."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), offsets


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows with about ``size`` bytes; null reads as empty.

    A text longer than ``size`` is a slice of its own, always whole.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    data, offsets = raw(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of each word; no word crosses the border of two texts."""
    inside = word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    borders = offsets[:-1][filled]
    first[borders] = inside[borders]
    borders = offsets[1:][filled] - 1
    last[borders] = inside[borders]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def joined(data: np.ndarray) -> np.ndarray:
    """Where a character ends that a following space may belong to: white space, or one like it."""
    ends = ~SPACED[data] | (data >= 0x1C) & (data <= 0x1F)
    # White space beyond ASCII, and the mark for a space, begin with one of these bytes.
    ends[1:] |= data[:-1] == 0xC2
    ends[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    return ends


def parts(column: pa.Array, size: int = PART_BYTES) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """(first row, distinct parts, number of each part, borders) of consecutive rows.

    A part begins with a text, and with each space after anything but white space. The
    parts of a row are those between its two borders; null and empty texts have none.
    """
    for row, data, offsets in slices(column, size):
        first = data == 0x20
        first[1:] &= ~joined(data)[:-1]
        first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(first)
        buffers = [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)]
        coded = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
        yield row, coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, offsets)


def laid(flat: np.ndarray, sizes: np.ndarray, numbers: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts, borders of each text's).

    ``flat`` are the ids of all distinct parts in a row, ``sizes`` how many each has.
    """
    lengths = sizes[numbers]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    places = np.repeat((np.cumsum(sizes) - sizes)[numbers] - ends[:-1], lengths) + np.arange(ends[-1])
    return flat[places], ends[borders]


#: Encodes parts in any order: that order, their ids in a row, how many each has.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


class Memory:
    """The ids of parts that a task has met, so that equal parts are encoded once.

    When they take more than ``most`` bytes, only those of the text at hand stay.
    """

    def __init__(self, kind: str, most: int = 32 << 20):
        self.parts, self.most = pa.array([], pa.large_string()), most
        self.ids, self.sizes = np.empty(0, kind), np.empty(0, np.int64)

    def add(self, parts: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.parts = pa.concat_arrays([self.parts, parts])
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])

    def places(self, distinct: pa.Array, encode: Encoder) -> np.ndarray:
        """Where each of the parts is in the memory, which learns those it doesn't know."""
        met = pc.index_in(self.parts, value_set=distinct)
        known = np.flatnonzero(met.is_valid().to_numpy(zero_copy_only=False))
        met = met.drop_null().to_numpy()
        if self.parts.nbytes + self.ids.nbytes + self.sizes.nbytes > self.most:
            self.ids, _ = laid(self.ids, self.sizes, known, np.zeros(1, np.int64))
            self.parts, self.sizes = self.parts.take(pa.array(known)), self.sizes[known]
            known = np.arange(len(known))
        places = np.full(len(distinct), -1, np.int64)
        places[met] = known
        new = np.flatnonzero(places < 0)
        if len(new):
            parts = distinct.take(pa.array(new))
            order, ids, sizes = encode(parts)
            places[new[order]] = len(self.parts) + np.arange(len(new))
            self.add(parts.take(pa.array(order)), ids, sizes)
        return places


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        run = np.ones(1, np.uint64)
        while len(run) < 1 << bits:
            run = np.concatenate([run, run * np.uint64(pow(base, len(run), 1 << 64))])
        out.append(run)
    return out[0], out[1]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A random number for each byte value, the same for A-Z and a-z."""
    table = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
    table[65:91] = table[97:123]
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_MIX)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(_BASE)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, A-Z read as a-z."""
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _powers(max(21, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters()[data] * power[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def hashes_of(texts: list[str], word: np.ndarray) -> list[np.ndarray]:
    """The word hashes of each text."""
    out: list[np.ndarray] = []
    for _, data, offsets in slices(pa.array(texts, pa.large_string())):
        starts, ends, rows = words(data, offsets, word)
        hashed = word_hashes(data, starts, ends)
        out += np.split(hashed, np.searchsorted(rows, np.arange(1, len(offsets) - 1)))
    return out


def shingles(hashed: np.ndarray, rows: np.ndarray, n: int, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of the n-word runs of each of ``size`` texts.

    A text of fewer than n words, but not none, has one: its whole sequence.
    """
    bounds = np.searchsorted(rows, np.arange(size + 1))
    runs = np.zeros(max(0, len(hashed) - n + 1), np.uint64)
    for k in range(n):
        runs += hashed[k : k + len(runs)] * np.uint64((_BASE * (2 * k + 3) ** 7) & _MASK | 1)
    runs = mixed(runs)
    out = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= n:
            run = np.sort(runs[low : high - n + 1])
            keep = np.ones(len(run), bool)
            np.not_equal(run[1:], run[:-1], out=keep[1:])
            out.append(run[keep])
        elif high > low:
            whole = sum(int(h) * (_MIX * (2 * k + 1) | 1) for k, h in enumerate(hashed[low:high])) + high - low
            out.append(mixed(np.array([whole & _MASK], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
