"""Looping text: runs of words that repeat with a period, by internal pattern matching.

A run is a stretch of words in which words one period apart are equal, at least
four periods and six words long, and as long as possible. Language models and
broken page templates write such loops.

Texts are joined into one sequence of words, with an end mark that occurs once
after each. Prefix doubling sorts the suffixes and numbers all blocks of 1, 2, 4 ...
words, equal ones alike. The occurrences of a block are an interval of the suffix
array. A wavelet tree over it finds the next one after a place, and the last one
before it. Occurrences near a block form an arithmetic progression, so the distance
to the nearest is a candidate period:

* Let a run have period q, and let b be the power of two with q <= b < 2q.
* The run holds a block of b words that starts at a multiple of b.
* The run is long enough for that block to occur again q words later or earlier, and
  it occurs at no smaller distance.

So one query each way for every such block finds all runs. The numbers of the
blocks then show how far each candidate extends, in as many steps as there are
block lengths. The work is in proportion to n log n for n words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.words import blocks, scan

PERIODS, WORDS = 4, 6
OUTPUT = "runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
_RUNS = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))


def block_numbers(words: np.ndarray) -> list[np.ndarray]:
    """For each block length 1, 2, 4 ... the number of suffixes that sort before
    the block at each place. The last length tells all places apart."""
    _, which, count = np.unique(words, return_inverse=True, return_counts=True)
    levels = [(np.cumsum(count) - count)[which].astype(np.int64)]
    open_, width = np.flatnonzero(count[which] > 1), 1
    while len(open_):
        ranks = levels[-1]
        own, at = ranks[open_], open_ + width
        after = np.where(at < len(words), ranks[np.minimum(at, len(words) - 1)] + 1, 0)
        order = np.argsort(own * (len(words) + 1) + after)
        own, after, open_ = own[order], after[order], open_[order]
        group = np.r_[True, own[1:] != own[:-1]]
        part = group | np.r_[True, after[1:] != after[:-1]]
        starts = np.flatnonzero(part)
        sizes = np.diff(np.r_[starts, len(own)])
        first = np.repeat(starts, sizes) - np.maximum.accumulate(np.where(group, np.arange(len(own)), 0))
        ranks = ranks.copy()
        ranks[open_] = own + first
        levels.append(ranks)
        open_, width = open_[np.repeat(sizes, sizes) > 1], 2 * width
    return levels


class WaveletTree:
    """A permutation of 0 to n - 1, by bits from the highest; answers many queries at once."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values) - 1).bit_length())
        self.zeros = []
        for bit in reversed(range(self.bits)):
            ones = (values >> bit) & 1 == 1
            self.zeros.append(np.r_[0, np.cumsum(~ones)])
            values = np.r_[values[~ones], values[ones]]

    def _step(self, zeros: np.ndarray, at: np.ndarray, one: np.ndarray) -> np.ndarray:
        return np.where(one, zeros[-1] + at - zeros[at], zeros[at])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values at [low, high) are less than ``limit``."""
        total = np.where(limit >> self.bits > 0, high - low, 0)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            one = (limit >> bit) & 1 == 1
            total += np.where(one & (limit >> self.bits == 0), zeros[high] - zeros[low], 0)
            low, high = self._step(zeros, low, one), self._step(zeros, high, one)
        return total

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value at [low, high) that k others there are less than."""
        value = np.zeros_like(k)
        for zeros in self.zeros:
            left = zeros[high] - zeros[low]
            one = k >= left
            k, value = np.where(one, k - left, k), 2 * value + one
            low, high = self._step(zeros, low, one), self._step(zeros, high, one)
        return value


def _extent(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretch around ``at`` in which words a period apart are equal."""
    n = len(levels[0])
    start, end = at.copy(), at.copy()
    for k in reversed(range(len(levels))):
        ranks, width = levels[k], 1 << k
        fits = end + period < n
        fits &= ranks[np.where(fits, end, 0)] == ranks[np.where(fits, end + period, 0)]
        end += np.where(fits, width, 0)
        fits = start >= width
        fits &= ranks[np.where(fits, start - width, 0)] == ranks[np.where(fits, start - width + period, 0)]
        start -= np.where(fits, width, 0)
    return start, end + period


def runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of every run in a sequence whose texts have at most
    ``longest`` words, by start and then by period."""
    n = len(words)
    levels = block_numbers(words)
    order = np.empty(n, np.int64)
    order[levels[-1]] = np.arange(n)
    tree, found = None, [np.zeros((0, 3), np.int64)]
    for k, ranks in enumerate(levels):
        width = 1 << k
        if 2 * width > longest:
            break
        at = np.arange(0, n - width + 1, width)
        if width <= 8:
            # Few blocks have their first word again at a distance that fits.
            near = np.zeros(len(at), bool)
            for d in range(width // 2 + 1, width + 1):
                near |= (words[np.minimum(at + d, n - 1)] == words[at]) | (words[np.maximum(at - d, 0)] == words[at])
            at = at[near]
        counts = np.bincount(ranks, minlength=n)
        at = at[counts[ranks[at]] > 1]
        if not len(at):
            continue
        tree = tree or WaveletTree(order)
        low = ranks[at]
        high = low + counts[low]
        before = tree.below(low, high, at)
        for other, there in ((before + 1, before + 1 < high - low), (before - 1, before > 0)):
            place = tree.smallest(low[there], high[there], other[there])
            distance = np.abs(place - at[there])
            fits = (2 * distance > width) & (distance <= width)
            period, first = distance[fits], np.minimum(place, at[there])[fits]
            start, end = _extent(levels, first, period)
            long = end - start >= np.maximum(WORDS, PERIODS * period)
            found.append(np.stack([start, end - start, period], 1)[long])
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    # A stretch also has the multiples of its smallest period.
    new = np.r_[True, (np.diff(rows[:, :2], axis=0) != 0).any(1)] if len(rows) else np.zeros(0, bool)
    rows = rows[new]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _in_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repeats."""
    texts = texts.cast(pa.large_string()).fill_null("")
    found = scan(texts)
    sizes = np.diff(found.first)
    ends = found.first[1:] + np.arange(len(sizes))
    sequence = np.zeros(len(found.hashes) + len(sizes), np.int64)
    body = np.ones(len(sequence), bool)
    body[ends] = False
    _, which = np.unique(found.hashes, return_inverse=True)
    sequence[body], sequence[ends] = which, -1 - np.arange(len(ends))
    rows = runs(sequence, int(sizes.max(initial=0)))
    text = np.searchsorted(ends, rows[:, 0])
    begin = ends - sizes
    # Words from the second period of a run on are repeats.
    depth = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(depth, rows[:, 0] + rows[:, 2], 1)
    np.add.at(depth, rows[:, 0] + rows[:, 1], -1)
    kept = np.cumsum(depth[:-1]) == 0
    looping = set(text.tolist())
    collapsed = []
    for i, value in enumerate(texts):
        words = value.as_py().encode().split()
        collapsed.append(b" ".join(compress(words, kept[begin[i] : ends[i]].tolist()) if i in looping else words))
    values = pa.StructArray.from_arrays([pa.array(c) for c in (rows[:, 0] - begin[text], rows[:, 1], rows[:, 2])], fields=list(_RUNS.value_type))
    offsets = np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values, type=_RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())


def find(documents: DataFrame) -> DataFrame:
    """``documents`` with the runs of each whole ``text``.

    ``runs`` lists structs of ``start`` (word number from 0), ``length`` and
    ``period``, by start and then by period. ``collapsed_text`` has the words of
    the text, joined by single spaces, without those that any run repeats. A null
    text has no words. Every row is judged on its own, so repeated rows get equal
    results. Input columns with these two names are replaced; all others stay.
    """
    kept = [c for c in documents.columns if c not in ("runs", "collapsed_text")]
    schema = T.StructType([documents.schema[c] for c in kept] + T.StructType.fromDDL(OUTPUT).fields)

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            columns = [batch.column(c) for c in kept] + list(_in_texts(batch.column("text")))
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "runs", "collapsed_text"])

    return documents.mapInArrow(process, schema)


def summary(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the run that repeats most often (of equals
    the first), and digests of the runs and of the collapsed text."""
    most = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))),
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed_text", most.alias("most")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )
