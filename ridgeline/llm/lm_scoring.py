"""Fluency scores by masked pseudo-likelihood.

A small network predicts each word of a text from the two words before it and
the two after it. The sum of the logarithms of these conditional probabilities
is the text's pseudo-log-likelihood. Texts whose words fit their surroundings
score high; shuffled words, lists and debris score low.

Training covers the whole corpus, every word of it once. Every partition trains
a copy of the network on its own positions, and Spark averages the copies by the
number of positions that each has seen. This repeats for a few rounds, each on
other positions.

The vocabulary grows with the corpus: it holds every word that occurs more than
once. A word is predicted in steps. Two steps tell the most frequent words apart
and choose a band of similar frequency for all others; three more steps choose
the word within its band. Each step depends on the surroundings and starts from
the frequencies of its outcomes. Words that occur only once have one entry
together, and its probability is spread evenly over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.words import Words, blocks, scan
from ridgeline.operators.scratch import Scratch

HALF = 32
ENTRIES = HALF * HALF
BANDS = 63
# The entry of the words that occur once; those before it are frequent words.
ONCE = ENTRIES - BANDS - 1
STEPS = 3
# Vectors besides those of the entries: for places outside of a text, and for
# the steps within a band that a frequent word does not have.
OUTSIDE, NO_STEP, FIRST_STEP = ENTRIES, ENTRIES + 1, ENTRIES + 2
AROUND = (-2, -1, 1, 2)
WIDTH, HIDDEN = 16, 32


def _log(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts).astype(np.float32)


class Vocabulary:
    """The words that occur more than once, numbered by falling frequency.

    The numbers below ``ONCE`` are frequent words. Those above it are all others,
    whose distance from it has one digit for each step within a band.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, n_once: int):
        order = np.lexsort((hashes, -counts))
        numbers = np.empty(len(order), np.int32)
        numbers[order] = np.arange(len(order)) + (np.arange(len(order)) >= ONCE)
        sort = np.argsort(hashes)
        self.hashes, self.numbers, self.n_once = hashes[sort], numbers[sort], n_once
        others = counts[order][ONCE:]
        self.base = 1
        while BANDS * self.base**STEPS < len(others):
            self.base += 1
        places = np.zeros(BANDS * self.base**STEPS)
        places[: len(others)] = others
        # For each step, the logarithms of how often its outcomes occur.
        self.within = [_log(places.reshape(-1, self.base, self.base**k).sum(2)) for k in reversed(range(STEPS))]
        self.entries = np.zeros(ENTRIES)
        self.entries[: min(ONCE, len(order))] = counts[order][:ONCE]
        self.entries[ONCE] = n_once
        self.entries[ONCE + 1 :] = places.reshape(BANDS, -1).sum(1)

    def number(self, words: Words) -> np.ndarray:
        """The number of each word."""
        if not len(self.hashes):
            return np.full(len(words.hashes), ONCE)
        # Each different word is looked up once, in rising order, so that neighbouring searches share memory.
        sought, which = np.unique(words.hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, sought), len(self.hashes) - 1)
        return np.where(self.hashes[at] == sought, self.numbers[at], ONCE)[which]

    def entry(self, ids: np.ndarray) -> np.ndarray:
        return np.where(ids > ONCE, ONCE + 1 + (ids - ONCE - 1) // self.base**STEPS, ids)

    def step(self, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Where step ``k`` within a band starts from, and its outcome."""
        return np.divmod((ids - ONCE - 1) // self.base ** (STEPS - 1 - k), self.base)

    def vectors(self, ids: np.ndarray) -> np.ndarray:
        """The vectors whose sum stands for each word, and in a last row those
        for places outside of a text."""
        made = np.full((len(ids) + 1, 1 + STEPS), NO_STEP)
        made[:-1, 0], made[-1, 0] = self.entry(ids), OUTSIDE
        others = np.flatnonzero(ids > ONCE)
        for k in range(STEPS):
            made[others, 1 + k] = FIRST_STEP + k * self.base + self.step(ids[others], k)[1]
        return made

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The parts of a network, in the order in which they lie in one flat array."""
        return {
            "words": (FIRST_STEP + STEPS * self.base, WIDTH), "inner": (len(AROUND), WIDTH, HIDDEN), "inner_bias": (HIDDEN,),
            "upper": (HIDDEN, HALF), "upper_bias": (HALF,), "lower": (HIDDEN, HALF), "lower_bias": (HALF, HALF),
            "within": (STEPS, HIDDEN, self.base),
        }

    def parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Views of a network's parts in its flat array."""
        # An array that was sent to a worker has a copy of numpy's float type, with which numpy
        # takes slower paths; the view has the original.
        made, at, flat = {}, 0, flat.view(np.float32)
        for name, shape in self.shapes().items():
            made[name] = flat[at : at + int(np.prod(shape))].reshape(shape)
            at += int(np.prod(shape))
        return made

    def untrained(self, seed: int = 5) -> np.ndarray:
        """A network that knows little more than how frequent each word is."""
        size = sum(int(np.prod(s)) for s in self.shapes().values())
        flat = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        net, entries = self.parts(flat), self.entries.reshape(HALF, HALF) + 1e-3
        net["upper_bias"][:], net["lower_bias"][:] = _log(entries.sum(1)), _log(entries)
        return flat


def surroundings(words: Words, at: np.ndarray) -> np.ndarray:
    """The positions around each position; those outside of its text are the
    number of all words."""
    rows = words.rows(at)
    near = at[:, None] + np.array(AROUND)
    inside = (near >= words.first[rows][:, None]) & (near < words.first[rows + 1][:, None])
    return np.where(inside, near, len(words.hashes))


def _below_most(x: np.ndarray) -> np.ndarray:
    """Logarithms less their largest of each column, in place, so that none overflows."""
    x -= x.max(-2, keepdims=True)
    return x


def _chances(x: np.ndarray) -> np.ndarray:
    """The probabilities of each column's outcomes, in place of their logarithms."""
    np.exp(_below_most(x), out=x)
    x /= x.sum(-2, keepdims=True)
    return x


def _log_chance(x: np.ndarray, outcome: np.ndarray) -> np.ndarray:
    """The logarithm of the probability of one outcome of each column."""
    _below_most(x)
    chosen = np.take_along_axis(x, np.expand_dims(outcome, -2), -2)
    return (chosen - np.log(np.exp(x, out=x).sum(-2, keepdims=True))).squeeze(-2)


def _hidden(net: dict[str, np.ndarray], seen: np.ndarray) -> np.ndarray:
    """What the network makes of the vectors around each position, one column each."""
    made = net["inner"].reshape(-1, HIDDEN).T @ seen.T
    made += net["inner_bias"][:, None]
    return np.tanh(made, out=made)


def _entry_logs(net: dict[str, np.ndarray], hidden: np.ndarray, upper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the two steps to an entry choose from, one column for each position."""
    first = net["upper"].T @ hidden
    first += net["upper_bias"][:, None]
    second = net["lower"].T @ hidden
    second += net["lower_bias"].take(upper, 0).T
    return first, second


def log_likelihoods(flat: np.ndarray, known: Vocabulary, words: Words) -> np.ndarray:
    """Logarithm of each word's probability, given the words around it."""
    net, all_ids = known.parts(flat), known.number(words)
    vectors = sum(net["words"].take(v, 0) for v in known.vectors(all_ids).T)
    total, to_step = np.empty(len(all_ids), np.float32), np.hstack(net["within"])
    for a in range(0, len(all_ids), 1 << 11):
        ids = all_ids[a : a + (1 << 11)]
        near = surroundings(words, np.arange(a, a + len(ids)))
        hidden = _hidden(net, vectors.take(near, 0).reshape(len(ids), -1))
        upper, lower = np.divmod(known.entry(ids), HALF)
        first, second = _entry_logs(net, hidden, upper)
        made = _log_chance(first, upper) + _log_chance(second, lower)
        made[ids == ONCE] -= np.log(max(known.n_once, 1))
        others = np.flatnonzero(ids > ONCE)
        some = hidden.take(others, 1)
        each = (to_step.T @ some).reshape(STEPS, known.base, -1)
        starts, outcomes = np.stack([known.step(ids[others], k) for k in range(STEPS)], 1)
        for k in range(STEPS):
            each[k] += known.within[k].take(starts[k], 0).T
        made[others] += _log_chance(each, outcomes).sum(0)
        total[a : a + len(ids)] = made
    return total


def train(flat: np.ndarray, known: Vocabulary, words: Words, at: np.ndarray, rate: float = 0.5, batch: int = 256) -> None:
    """One pass of gradient descent over the given positions, in place."""
    net, all_ids = known.parts(flat), known.number(words)
    # A batch's gradient does not depend on its order: words that need steps within a band come first.
    at = at[np.lexsort((all_ids[at] <= ONCE, np.arange(len(at)) // batch))]
    vectors, all_near, targets = known.vectors(all_ids), surroundings(words, at), all_ids[at]
    all_upper, all_lower = np.divmod(known.entry(targets), HALF)
    n_others = np.add.reduceat(targets > ONCE, np.arange(0, len(at), batch), dtype=np.int64) if len(at) else []
    starts, outcomes = np.stack([known.step(targets, k) for k in range(STEPS)], 1)
    outcomes += np.arange(STEPS)[:, None] * known.base
    # Weights that meet the same input lie side by side, for one product instead of several.
    inner = net["inner"].reshape(-1, HIDDEN)
    to_entry, to_step = np.hstack([net["upper"], net["lower"]]), np.hstack(net["within"])
    places = np.arange(net["words"].size).reshape(net["words"].shape)
    of_step = np.zeros((1 + STEPS * known.base, batch * len(AROUND)), np.float32)
    for a, m in zip(range(0, len(at), batch), n_others):
        upper, lower = all_upper[a : a + batch], all_lower[a : a + batch]
        near = np.ascontiguousarray(vectors.take(all_near[a : a + batch].ravel(), 0).T)
        n, row = len(upper), np.arange(len(upper))
        step = np.float32(rate / n)
        seen = net["words"].take(near[0], 0)
        for k in range(STEPS):
            seen += net["words"].take(near[1 + k], 0)
        seen = seen.reshape(n, -1)
        hidden = _hidden(net, seen)
        off = to_entry.T @ hidden
        off[:HALF] += net["upper_bias"][:, None]
        off[HALF:] += net["lower_bias"].take(upper, 0).T
        _chances(off.reshape(2, HALF, n))
        chosen = np.zeros((HALF, n), np.float32)
        chosen[upper, row] = 1
        off[:HALF] -= chosen
        off[HALF + lower, row] -= 1
        back = to_entry @ off
        to_entry -= step * (hidden @ off.T)
        net["upper_bias"] -= step * off[:HALF].sum(1)
        net["lower_bias"] -= step * (chosen @ off[HALF:].T)
        if m:
            some = hidden[:, :m]
            off = to_step.T @ some
            each = off.reshape(STEPS, known.base, m)
            for k in range(STEPS):
                each[k] += known.within[k].take(starts[k, a : a + m], 0).T
            _chances(each)
            off[outcomes[:, a : a + m], row[:m]] -= 1
            back[:, :m] += to_step @ off
            to_step -= step * (some @ off.T)
        back *= 1 - hidden * hidden
        to_words = (back.T @ inner.T).reshape(-1, WIDTH)
        to_words *= -8 * step
        inner -= step * (seen.T @ back.T)
        net["inner_bias"] -= step * back.sum(1)
        np.add.at(net["words"].reshape(-1), places.take(near[0], 0).ravel(), to_words.ravel())
        # The vector for no step stays as it is: its row of the sums is left out.
        ones = (near[1:] - NO_STEP) * of_step.shape[1] + np.arange(len(to_words))
        of_step.reshape(-1)[ones] = 1
        net["words"][FIRST_STEP:] += (of_step[:, : len(to_words)] @ to_words)[1:]
        of_step.reshape(-1)[ones] = 0
    net["upper"][:], net["lower"][:] = np.hsplit(to_entry, 2)
    net["within"][:] = np.split(to_step, STEPS, 1)


def _counted(most: int = 1 << 22):
    """The different words among up to ``most`` successive ones, with counts."""

    def batch_of(held: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, np.uint64)], 0
        for batch in blocks(batches):
            held.append(scan(batch.column("text")).hashes)
            size += len(held[-1])
            if size >= most:
                yield batch_of(held)
                held, size = [np.zeros(0, np.uint64)], 0
        yield batch_of(held)

    return count


def _trained(shared, rounds: int, turn: int):
    """A partition's copy of the network, one row for each parameter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, known = shared.value
        flat, seen = flat.copy(), 0
        for batch in blocks(batches):
            words = scan(batch.column("text"))
            at = np.random.default_rng(turn).permutation(np.arange(turn, len(words.hashes), rounds))
            train(flat, known, words, at)
            seen += len(at)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat.astype(np.float64) * seen), pa.array(np.full(len(flat), seen))],
                ["parameter", "value", "seen"],
            )

    return run


def _scored(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, known = shared.value
        for batch in blocks(batches):
            words = scan(batch.column("text"))
            each = log_likelihoods(flat, known, words)
            total = np.concatenate([[0.0], np.cumsum(each, dtype=np.float64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(total[words.first[1:]] - total[words.first[:-1]])],
                ["doc_id", "n_words", "log_likelihood"],
            )

    return run


def score(docs: DataFrame, rounds: int = 2) -> DataFrame:
    """``doc_id, n_words, log_likelihood, per_word`` for every row of ``docs``
    (``doc_id, text``; other columns are ignored).

    Each of the ``rounds`` trains the network on an equal share of the positions
    of all texts, and together they train it on every position once. A null or empty text has no words, a
    log-likelihood of 0 and a null ``per_word``. Rows may repeat and ids may be
    null.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    counts = Scratch(spark).store(
        texts.select("text").mapInArrow(_counted(), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    )
    repeated = counts.where("n > 1").toArrow()
    known = Vocabulary(repeated["word"].to_numpy().view(np.uint64), repeated["n"].to_numpy(), counts.where("n = 1").count())
    flat = known.untrained()
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast((flat, known))
        learned = (
            texts.select("text").mapInArrow(_trained(shared, rounds, turn), "parameter int, value double, seen long")
            .groupBy("parameter").agg((F.sum("value") / F.sum("seen")).alias("value")).collect()
        )
        flat = flat.copy()
        for r in learned:
            flat[r.parameter] = r.value
    shared = spark.sparkContext.broadcast((flat, known))
    return texts.mapInArrow(_scored(shared), "doc_id long, n_words long, log_likelihood double").withColumn(
        "per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    )
