"""Byte-level byte-pair encoding and decoding of whole texts.

Words that were not seen before are encoded together. The symbols of all of
them lie in one flat array. In each round every word merges its adjacent
pair of lowest rank, wherever the pair occurs in it; ranks come from a binary
search over the sorted keys of all mergeable pairs. Words without a mergeable
pair leave the array. Each Python worker remembers words that it has encoded
lately.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.remembered import Remembered
from ridgeline.llm.words import blocks, encode_distinct

# How texts are split before merging: contractions, letters, numbers and other
# characters, each with one space before it, then white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself if it is visible in Latin-1, else the next one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class BytePairs:
    """Vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary, letters = parts["model"]["vocab"], byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.single = np.array([vocabulary[c] for c in letters], np.int64)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        value = {c: b for b, c in enumerate(letters)}
        self.bytes = {i: bytes(value[c] for c in t) for t, i in vocabulary.items() if t not in self.special}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.remembered = Remembered()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids as little-endian unsigned 32-bit integers."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.single[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), size)
        rank = np.full(len(symbols), NO_RANK)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self._rank(symbols[inside], symbols[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(word)]))
            if (ended := best == NO_RANK).any():
                done.append((word[ended], symbols[ended]))
                left = ~ended
                symbols, word, rank, best = symbols[left], word[left], rank[left], best[left]
            at = np.flatnonzero(rank == best)
            # Of pairs that overlap, as in "aaa", every second one merges.
            run = np.flatnonzero(np.r_[True, np.diff(at) != 1])[: len(at)]
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            at = at - np.arange(len(at))
            symbols, word, rank = symbols[kept], word[kept], rank[kept]
            near = np.zeros(len(word) + 1, bool)
            near[at] = near[at - 1] = True
            changed = np.flatnonzero(near[:-1])
            rank[changed] = NO_RANK
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
        if not done:
            return [b""] * len(words)
        word, symbols = (np.concatenate(x) for x in zip(*done))
        data = symbols[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(word, minlength=len(words))) * 4).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of parts of texts that are encoded independently."""
        split = [PIECES.findall(c.decode()) for c in chunks]
        pieces = list({p for s in split for p in s})
        ids = dict(zip(pieces, self.merge([p.encode() for p in pieces])))
        return [b"".join(map(ids.__getitem__, s)) for s in split]

    def _known(self, chunks: list[bytes]) -> list[bytes]:
        return self.remembered.values(chunks, self._encode_chunks)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        values = [t or "" for t in texts.to_pylist()]
        odd = {i: self._encode_odd(t) for i, t in enumerate(values) if not self._even(t)}
        even = pa.array(["" if i in odd else t for i, t in enumerate(values)]) if odd else texts
        return [odd.get(i, ids) for i, ids in enumerate(encode_distinct(even, self._known, gaps=True))]

    def _even(self, text: str) -> bool:
        """Whether single spaces and line feeds between visible characters are
        the text's only white space. Each then begins a new piece, so words can
        be encoded on their own, with the character before them."""
        return (
            not any(gap in text for gap in ("  ", "\n\n", " \n", "\n "))
            and text.strip(" \n") == text
            and text.replace("\n", "").isprintable()  # of all white space only the space is printable
            and not any(t in text for t in self.special)
        )

    def _encode_odd(self, text: str) -> bytes:
        parts = self.split.split(text) if self.split else [text]
        return b"".join(
            self.special[p].to_bytes(4, "little") if p in self.special else b"".join(self._pieces(p)) for p in parts
        )

    def _pieces(self, text: str) -> list[bytes]:
        pieces = PIECES.findall(text)
        distinct = list(set(pieces))
        ids = dict(zip(distinct, self.merge([p.encode() for p in distinct])))
        return [ids[p] for p in pieces]

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_loaded: dict[str, BytePairs] = {}


def _pairs(definition: str) -> BytePairs:
    if definition not in _loaded:
        _loaded[definition] = BytePairs(definition)
    return _loaded[definition]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's definition, read once where the job is planned and sent
    to the workers. ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _mapped(docs: DataFrame, name: str, kind: T.DataType, source: str, work) -> DataFrame:
    """``docs`` with a column ``name`` that ``work`` makes of ``source``."""
    docs = docs.drop(name)
    names, arrow = docs.columns, {"binary": pa.binary(), "string": pa.string()}[kind.simpleString()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, source, 1 << 19):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(work(batch.column(source)), arrow)], [*names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(name, kind)]))


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``ids``: the token ids of ``text`` as little-endian
    unsigned 32-bit integers in one binary value.

    Special tokens that a text spells out become their ids; none are added.
    A null or empty text has no ids. Other columns are kept; a column ``ids``
    that ``docs`` has already is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    return _mapped(docs, "ids", T.BinaryType(), "text", lambda texts: _pairs(shared.value).encode(texts))


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with ``decoded``: the text that ``ids`` stand for. Null ids
    give an empty text; a column ``decoded`` that is there already is replaced."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    return _mapped(encoded, "decoded", T.StringType(), "ids", lambda ids: [_pairs(shared.value).decode(i or b"") for i in ids.to_pylist()])
