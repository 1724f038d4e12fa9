"""Packing of tokenized documents into sequences of one width.

Each partition keeps a fixed number of open sequences. A document that is
longer than a sequence fills whole ones first. What is left goes into the
open sequence with the least room that still holds all of it. When it fits
nowhere, the fullest sequence takes the head of it and is emitted full.
Sequences that are open at the end of a partition are merged with those of
other partitions, so that only a few sequences have padding at all.
"""

from __future__ import annotations

import json
import os
import re
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridgeline.llm.bpe import byte_letters
from ridgeline.llm.remembered import Remembered
from ridgeline.llm.words import blocks, encode_distinct
from ridgeline.operators.scratch import Scratch

AT_ONCE = 1 << 12  # the tokenizer's results take far more memory than the ids
ID_BYTES = 4
_COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
_KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


# A tokenizer that reads words in lower case, and letters, digits and marks apart.
LOWER_CASE = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
# What such a tokenizer neither changes nor splits.
PART = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+|[0-9]|[!-&(-/:-@[-`{}~]+")


class WordTokens:
    """Ids of texts by a tokenizer that drops white space, so that the runs of
    characters between ASCII white space can be encoded on their own. Each
    distinct run is encoded once while it is remembered.

    If the tokenizer lower-cases words and splits letters, digits and marks, this
    is done here first, as there are fewer distinct parts than words. New parts are
    encoded as one text, in which every part ends with a token that says so.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        self.tokenizer = self._load(definition)
        self.remembered = Remembered()
        parts = json.loads(definition)
        model, suffix = parts["model"], parts["model"].get("end_of_word_suffix")
        split = {"type": "Split", "pattern": {"Regex": APART}, "behavior": "Removed", "invert": True}
        self.cut = (
            parts.get("normalizer") == {"type": "Sequence", "normalizers": LOWER_CASE}
            and parts.get("pre_tokenizer") == {"type": "Sequence", "pretokenizers": [split, BYTES]}
            and parts.get("post_processor") is None
            and all("|" in t["content"] for t in parts.get("added_tokens", []))
            and bool(suffix)
            and all(c + suffix in model["vocab"] for c in byte_letters())
        )
        if self.cut:
            spaces = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, BYTES]}
            self.plain = self._load(json.dumps(parts | {"normalizer": None, "pre_tokenizer": spaces}))
            self.last = np.zeros(max(model["vocab"].values()) + 1, bool)
            self.last[[i for t, i in model["vocab"].items() if t.endswith(suffix)]] = True

    @staticmethod
    def _load(definition: str) -> Tokenizer:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_parts(self, parts: list[bytes]) -> list[bytes]:
        text = b" ".join(parts).decode()
        ids = np.array(self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = ((np.flatnonzero(self.last[ids]) + 1) * ID_BYTES).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ids: dict[bytes, bytes] = {}
        parts = list(filter(PART.fullmatch, words)) if self.cut else []
        for at in range(0, len(parts), AT_ONCE):
            some = parts[at : at + AT_ONCE]
            ids.update(zip(some, self._encode_parts(some), strict=True))
        others = [w for w in words if w not in ids]
        for at in range(0, len(others), AT_ONCE):
            some = others[at : at + AT_ONCE]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            ids.update(zip(some, (pack_ids(e.ids) for e in found)))
        return [ids[w] for w in words]

    def _known(self, words: list[bytes]) -> list[bytes]:
        return self.remembered.values(words, self._encode_words)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return encode_distinct(texts, self._known, cut=self.cut)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_loaded: dict[str, WordTokens] = {}


class _Sequences:
    """Pieces by sequence. A piece is (doc_id, start, length, ids, doc_tokens)."""

    def __init__(self, width: int, first_id: int):
        self.width, self.next_id = width, first_id
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else ([] for _ in _COLUMNS)
        batch = pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, _KINDS)], _COLUMNS)
        self.rows = []
        return batch


def _cut(piece: tuple, at: int) -> tuple[tuple, tuple]:
    """The first ``at`` tokens of a piece, and the others."""
    doc, start, length, ids, total = piece
    return (doc, start, at, ids[: at * ID_BYTES], total), (doc, start + at, length - at, ids[at * ID_BYTES :], total)


def _best_fit(width: int, windows: int, end_id: int, shared):
    """Pack the documents of a partition. Sequences that are still open at its
    end are marked by a negative id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.value not in _loaded:
            _loaded[shared.value] = WordTokens(shared.value)
        tokens = _loaded[shared.value]
        end = pack_ids([end_id])
        full = _Sequences(width, (TaskContext.get().partitionId() + 1) << 32)
        room: list[tuple[int, int]] = []
        held: dict[int, list[tuple]] = {}
        opened = 0
        for batch in blocks(batches):
            encoded = tokens.encode(batch.column("text"))
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids += end
                rest = (doc, 0, len(ids) // ID_BYTES, ids, len(ids) // ID_BYTES)
                while rest[2] >= width:
                    head, rest = _cut(rest, width)
                    full.emit([head])
                if not rest[2]:
                    continue
                at = bisect_left(room, (rest[2], -1))
                if at == len(room) and len(room) == windows:
                    free, window = room.pop(0)
                    head, rest = _cut(rest, free)
                    full.emit([*held.pop(window), head])
                    at = bisect_left(room, (rest[2], -1))
                if at < len(room):
                    free, window = room.pop(at)
                else:
                    free, window, opened = width, opened, opened + 1
                    held[window] = []
                held[window].append(rest)
                if free > rest[2]:
                    insort(room, (free - rest[2], window))
                else:
                    full.emit(held.pop(window))
            if full.rows:
                yield full.take()
        left = _Sequences(width, -full.next_id - len(held))
        for pieces in held.values():
            left.emit(pieces)
        yield left.take()

    return pack


def _merged(width: int):
    """Fill sequences with the pieces of open ones, one after the other."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = _Sequences(width, (1 << 62) + (TaskContext.get().partitionId() << 32))
        pieces, free = [], width
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.select(_COLUMNS[:5]).columns)):
                while row[2] >= free:
                    head, row = _cut(row, free)
                    full.emit([*pieces, head])
                    pieces, free = [], width
                if row[2]:
                    pieces.append(row)
                    free -= row[2]
            yield full.take()
        if pieces:
            full.emit(pieces)
            yield full.take()

    return merge


def pack(
    docs: DataFrame, definition: str, end_id: int = 2, width: int = 4096, windows: int = 64, merged_tasks: int = 64
) -> DataFrame:
    """Pieces of documents, packed into sequences of at most ``width`` tokens.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    A document is the ids of its text and then ``end_id``; a null or empty
    text is ``end_id`` alone. Null and repeated ids and repeated rows are
    packed like any other row.

    Returns ``doc_id, start`` (tokens of the document before the piece),
    ``length, ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``
    (of the whole document), ``sequence_id`` and ``offset`` (place in the
    sequence). Every token lies in exactly one piece. The open sequences of
    ``merged_tasks`` partitions are merged in one task.
    """
    scratch = Scratch(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    packed = scratch.store(
        docs.select("doc_id", "text").mapInArrow(_best_fit(width, windows, end_id, shared), schema)
    )
    left = packed.where("sequence_id < 0").withColumn("task", F.shiftright(-F.col("sequence_id"), 32))
    groups = left.select(F.floor(F.col("task") / merged_tasks).alias("group")).distinct().count()
    merged = (
        left.withColumn("group", F.floor(F.col("task") / merged_tasks))
        .repartition(max(groups, 1), "group")
        .sortWithinPartitions("group", "sequence_id", "offset")
        .mapInArrow(_merged(width), schema)
    )
    return packed.where("sequence_id >= 0").unionByName(merged)
