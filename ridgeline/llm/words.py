"""Words of many texts at once, as flat numpy arrays.

Texts arrive as Arrow string columns. Their bytes are scanned in blocks of
limited size, so memory does not depend on the number of rows in a batch,
and no Python object is made per word. A word is a run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return.

Hashes are polynomials modulo 2**64, so the hash of any run of words comes
from two prefix sums (Rabin-Karp).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

_rng = np.random.Generator(np.random.PCG64(20240611))
_LETTER = _rng.integers(1, 2**64 - 1, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _LETTER.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]
_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False

LETTER_BASE, WORD_BASE, OTHER_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, 1 << 16)
        made = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers[base] = (made[0], made[1])
    up, down = _powers[base]
    return up[:n], down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64 (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of runs of a sequence, from prefix sums."""

    def __init__(self, values: np.ndarray, base: int):
        up, self.down = powers(base, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def runs(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each run [first, end)."""
        return mix((self.sums[end] - self.sums[first]) * self.down[first])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every run of ``width`` values."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n]) if n > 0 else np.zeros(0, np.uint64)


@dataclass
class Words:
    """``hashes`` of all words; row i has the words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    def rows(self, at: np.ndarray) -> np.ndarray:
        """The row of each word position."""
        return np.searchsorted(self.first, at, "right") - 1

    def left(self) -> np.ndarray:
        """How many words its row still has from each word on, itself included."""
        n = np.diff(self.first)
        return np.repeat(self.first[1:], n) - np.arange(self.first[-1])


def layout(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, where each word begins and ends in them, and the first
    word of each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return (np.zeros(0, np.uint8), *(np.zeros(0, np.int64) for _ in range(2)), np.zeros(1, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, offsets[0]) if size else np.zeros(0, np.uint8)
    edges = offsets - offsets[0]
    solid = _SOLID[data]
    before = np.zeros(size, bool)
    before[1:] = solid[:-1]
    before[edges[edges < size]] = False
    after = np.zeros(size, bool)
    after[:-1] = solid[1:]
    after[edges[edges > 0] - 1] = False
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    return data, starts, ends, np.searchsorted(starts, edges)


def scan(texts: pa.Array, fold: bool = False) -> Words:
    """The words of each text (null: none); ``fold`` takes A-Z as a-z."""
    data, starts, ends, first = layout(texts)
    letters = (_FOLDED if fold else _LETTER)[data]
    return Words(Rolling(letters, LETTER_BASE).runs(starts, ends), first)


_SPACE, _LETTERS, _MARKS, _DIGIT, _OTHER = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[33:127] = _MARKS
_KIND[[ord("'"), ord("|")]] = _OTHER  # contractions and special tokens stay whole
_KIND[ord("0") : ord("9") + 1] = _DIGIT
_KIND[ord("A") : ord("Z") + 1] = _KIND[ord("a") : ord("z") + 1] = _LETTERS
_KIND[0x80:0xC0] = _KIND[0xC3] = _LETTERS  # U+00C0 to U+00FF; other characters begin with another byte
_KIND[~_SOLID] = _SPACE
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def cut_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the words of a :func:`layout` into runs of letters, runs of marks and
    single digits, in lower case. Words with an apostrophe, a vertical bar or a
    character that is neither ASCII nor a letter up to U+00FF stay as they are."""
    kind, lower = _KIND[data], _LOWER[data]
    accented = np.flatnonzero(data == 0xC3) + 1
    kind[accented[data[accented] | 32 == 0xB7]] = _OTHER  # the signs for times and divided by
    lower[accented[data[accented] < 0x9F]] += 32
    whole = np.logical_or.reduceat(kind == _OTHER, starts)
    if whole.any():
        kept = np.zeros(len(data), bool)
        kept[starts[0] :] = np.repeat(whole, np.diff(np.append(starts, len(data))))
        lower[kept] = data[kept]
        kind[kept & (kind != _SPACE)] = _OTHER
    begins = kind == _DIGIT
    begins[1:] |= kind[1:] != kind[:-1]
    begins &= kind != _SPACE
    begins[starts] = True
    stops = np.ones(len(data), bool)
    stops[:-1] = begins[1:] | (kind[1:] == _SPACE)
    parts = np.flatnonzero(begins)
    opening = np.searchsorted(parts, np.append(starts, len(data))[first])
    return lower, parts, np.flatnonzero(stops & (kind != _SPACE)) + 1, opening


def encode_distinct(
    texts: pa.Array, encode: Callable[[list[bytes]], list[bytes]], gaps: bool = False, cut: bool = False
) -> list[bytes]:
    """Each text's token ids, from those of its distinct words.

    ``encode`` gets distinct words and returns the ids of each as little-endian
    unsigned 32-bit integers. With ``gaps`` a word that is not its text's first
    comes with the one character before it. With ``cut`` it gets the parts that
    :func:`cut_words` makes of them.
    """
    data, starts, ends, first = layout(texts)
    if not len(starts):
        return [b""] * len(texts)
    if cut:
        data, starts, ends, first = cut_words(data, starts, ends, first)
    if gaps:
        starts = starts - 1
        opening = first[:-1][first[:-1] < first[1:]]
        starts[opening] += 1
    hashes = Rolling(_LETTER[data], LETTER_BASE).runs(starts, ends)
    _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    raw = data.tobytes()
    ids = encode([raw[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())])
    size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat, begin = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(size) - size
    many = size[which]
    total = np.concatenate([[0], np.cumsum(many)])
    joined = flat[np.arange(total[-1]) + np.repeat(begin[which] - total[:-1], many)].tobytes()
    cut = (total[first] * 4).tolist()
    return [joined[a:b] for a, b in zip(cut[:-1], cut[1:])]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most 65,536 rows whose values in column
    ``text`` have at most ``most`` bytes together; a longer value is a block of
    its own."""
    for batch in batches:
        column = batch.column(text)
        if not len(column):
            continue
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64))])
        at = 0
        while at < len(column):
            end = max(at + 1, min(int(np.searchsorted(ends, ends[at] + most, "right")) - 1, at + (1 << 16)))
            yield batch.slice(at, end - at)
            at = end
