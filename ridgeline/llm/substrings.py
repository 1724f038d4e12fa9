"""Removal of passages that repeat across a corpus or within one text.

A window is a fixed number of consecutive words. Every word that lies in a
window which starts anywhere else too is removed.

All windows get Rabin-Karp hashes. Counting each of them would shuffle one
row per word of the corpus, so windows are grouped first. The short run of
words with the smallest hash inside a window is its anchor; equal windows
have equal anchors, and successive windows mostly share one. A span is the
run of windows of one text around one anchor. Counts are taken in steps:

1. Anchors that occur once cannot lie in a repeated window.
2. Spans that repeat as a whole consist of repeated windows.
3. Where an anchor has several different spans, one copy of each is expanded
   into its windows, and these are counted by a 128-bit hash.

The repeated windows of a text merge into maximal removal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.prefilter import SLOT, Marks, slotted
from ridgeline.llm.words import OTHER_BASE, WORD_BASE, Rolling, blocks, mix, scan
from ridgeline.operators.scratch import Scratch

LOW_HALF = np.uint64(0xFFFFFFFF)
SALT = np.uint64(0xA0761D6478BD642F)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` successive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _spans(window: int, anchor: int):
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = scan(batch.column("text"))
            at = np.flatnonzero(words.left() >= window)
            grams = Rolling(words.hashes, WORD_BASE).windows(anchor)
            if not len(at):
                continue
            places = np.arange(len(grams), dtype=np.uint64)
            smallest = _sliding_min((grams & ~LOW_HALF) | places, window - anchor + 1)[at] & LOW_HALF
            new = np.ones(len(at), bool)
            new[1:] = smallest[1:] != smallest[:-1]
            first = np.flatnonzero(new)
            lo, hi = at[first], at[np.append(first[1:], len(at)) - 1]
            whole = Rolling(mix(words.hashes ^ SALT), OTHER_BASE).runs(lo, hi + window) ^ (hi - lo).astype(np.uint64)
            rows = words.rows(lo)
            base = words.first[rows]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows)), batch.column("twin").take(pa.array(rows)),
                    pa.array(((lo - base) << 32) | (hi - base)),
                    pa.array(grams[smallest[first].astype(np.int64)].view(np.int64)), pa.array(whole.view(np.int64)),
                ],
                ["doc_id", "twin", "span", "anchor", "whole"],
            )

    return spans


def _intervals(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, first and last window of each packed span."""
    packed = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), counts), packed >> 32, packed & 0xFFFFFFFF


def _windows(window: int):
    """All windows of the given spans, each with two hashes."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = scan(batch.column("text"))
            rows, lo, hi = _intervals(batch.column("spans"))
            many = hi - lo + 1
            rows = np.repeat(rows, many)
            at = np.repeat(lo, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            first = words.first[rows] + at
            hashes = [
                Rolling(values, base).runs(first, first + window).view(np.int64)
                for values, base in ((words.hashes, WORD_BASE), (mix(words.hashes ^ SALT), OTHER_BASE))
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows)), batch.column("twin").take(pa.array(rows)),
                    pa.array((at << 32) | at), *map(pa.array, hashes),
                ],
                ["doc_id", "twin", "span", "w1", "w2"],
            )

    return windows


def _cut(window: int, names: list[str]):
    """Remove the words that the repeated windows of each text cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows, lo, hi = _intervals(batch.column("_spans"))
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            total, removed, kept = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = (text or "").encode().split()
                total.append(len(words))
                if ends[i] < ends[i + 1]:
                    inside = np.zeros(len(words) + 1, np.int64)
                    np.add.at(inside, lo[ends[i] : ends[i + 1]], 1)
                    np.add.at(inside, hi[ends[i] : ends[i + 1]] + window, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(inside)[:-1] == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                [*names, "n_words", "n_removed", "kept_text"],
            )

    return cut


def remove_repeats(docs: DataFrame, window: int = 35, anchor: int = 12) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text`` (the words
    that stay, joined by single spaces) for every row.

    ``docs`` needs ``doc_id`` and ``text``; its other columns are kept, and
    columns that already have one of the three new names are replaced. A null
    or empty text has no words. Rows may repeat, and ids may repeat or be
    null: a row that occurs twice repeats itself, so its windows are removed
    from both. ``anchor`` changes the speed only.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed", "kept_text", "_twin", "_spans")
    given = docs.schema
    texts = docs.select("doc_id", F.hash("text").alias("twin"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    key = f"doc_id {id_type}, twin int, span long"
    spans = texts.mapInArrow(_spans(window, anchor), f"{key}, anchor long, whole long")
    often = spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    spans = scratch.store(spans.join(often, "anchor", "left_semi"))

    kinds = scratch.store(
        spans.groupBy("anchor", "whole").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "twin", "span")).alias("one")
        )
    )
    settled = spans.join(kinds.where("n > 1"), ["anchor", "whole"], "left_semi").select("doc_id", "twin", "span")
    varied = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    expanded = _per_text(kinds.join(varied, "anchor", "left_semi").select("one.*"), "spans")
    expanded = scratch.store(expanded)
    wanted = Marks(expanded, "_of", "_twin").split(texts, "doc_id", "twin").dropDuplicates(["doc_id", "twin"])
    windows = scratch.store(
        _beside(wanted, expanded, "inner")
        .select("doc_id", "twin", "text", "spans")
        .mapInArrow(_windows(window), f"{key}, w1 long, w2 long")
    )
    twice = windows.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = windows.join(twice, ["w1", "w2"], "left_semi").select("doc_id", "twin", "span")

    cuts = scratch.store(_per_text(settled.unionByName(found), "_spans"))
    marks, docs = Marks(cuts, "_of", "_twin"), docs.withColumn("_twin", F.hash("text"))
    schema = T.StructType(
        [*given, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())]
    )
    names, cut, untouched = [c for c in docs.columns if c != "_twin"], _cut(window, given.names), marks.picked(False)
    touched = _beside(marks.split(docs, "doc_id", "_twin").withColumnRenamed("_twin", "twin"), cuts, "left")
    others = slotted(docs, "doc_id", "_twin").withColumn("_spans", F.lit(None).cast("array<bigint>"))
    return touched.select(*names, "_spans").mapInArrow(cut, schema).unionByName(
        others.select(*names, "_spans", SLOT).mapInArrow(lambda batches: cut(untouched(batches)), schema)
    )


def _per_text(spans: DataFrame, name: str) -> DataFrame:
    """The spans of each text, as one array no longer than the text."""
    return spans.groupBy(F.col("doc_id").alias("_of"), F.col("twin").alias("_twin")).agg(F.collect_list("span").alias(name))


def _beside(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    return docs.join(lists, docs["doc_id"].eqNullSafe(lists["_of"]) & (docs["twin"] == lists["_twin"]), how)
