"""Quality verdicts by weak supervision.

Several simple rules look at each document. A rule votes for good or bad
text, or abstains. How far a rule can be trusted is not set by hand:
expectation-maximisation estimates each rule's votes among good and among bad
documents from how the rules agree over the whole corpus. A document is kept
if its posterior probability of being good is at least one half, so one
failing rule does not reject what all others support.

Signals and verdicts are built-in column expressions. The model is fitted to
the counts of distinct vote patterns, of which there are at most three to the
power of the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
GOOD, BAD, ABSTAIN = 1, 0, -1


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur again."""

    def covered(windows: Column) -> Column:
        marked = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        again = _bound(
            marked,
            lambda s: F.filter(
                s,
                lambda x, k: ((k > 0) & (F.get(s, k - 1)["w"] == x["w"]))
                | F.coalesce(F.get(s, k + 1)["w"] == x["w"], F.lit(False)),
            ),
        )
        places = F.array_sort(F.transform(again, lambda x: x["i"]))
        total = F.aggregate(
            places,
            F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
        )["n"]
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(total)

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        )

    return F.when(F.size(words) < 3, 0).otherwise(_bound(windows(words), covered))


def with_signals(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``signals`` of what the rules look at.

    Words are runs of characters other than ASCII white space. A null text
    counts as empty. A column ``signals`` that is there already is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")

    def counted(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words"))

    of_words = _bound(words, counted)
    of_lines = _bound(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    return (
        docs.drop("signals").withColumn("_words", of_words).withColumn("_lines", of_lines)
        .withColumn(
            "signals",
            F.struct(
                F.col("_words.n_words"),
                F.char_length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
                F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                F.col("_lines.dup").cast("long").alias("n_dup_lines"),
                F.col("_words.n_repeat_words"),
                F.col("_lines.n").cast("long").alias("n_lines"),
                F.char_length(F.regexp_replace(text, r"[^\p{L}]+", "")).cast("long").alias("n_letters"),
            ),
        )
        .drop("_words", "_lines")
    )


def _votes() -> dict[str, Column]:
    """Each rule's vote on a document. Between its two limits a rule abstains."""
    s = {n: F.col(f"signals.{n}").cast("double") for n in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters")}
    words, lines, chars = (F.greatest(s[n], F.lit(1.0)) for n in ("n_words", "n_lines", "word_chars"))

    def rule(good: Column, bad: Column) -> Column:
        return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    length = s["word_chars"] / words
    return {
        "word_length": rule(length.between(3, 9), ~length.between(2, 14)),
        "symbols": rule(s["n_symbols"] / words <= 0.01, s["n_symbols"] / words > 0.1),
        "lines": rule(s["n_dup_lines"] / lines <= 0.05, s["n_dup_lines"] / lines > 0.3),
        "repetition": rule(s["n_repeat_words"] / words <= 0.1, s["n_repeat_words"] / words > 0.3),
        "letters": rule(s["n_letters"] / chars >= 0.9, s["n_letters"] / chars < 0.7),
        "length": rule(s["n_words"] >= 100, s["n_words"] < 50),
    }


def fit(signals: DataFrame, tolerance: float = 1e-6) -> tuple[float, dict[str, dict[int, float]]]:
    """The prior log-odds of a good document, and for each rule what each of
    its votes adds to them. Starts from rules that are right three times in
    four and runs until the estimates settle."""
    votes = _votes()
    counts = signals.select(*(v.alias(n) for n, v in votes.items())).groupBy(*votes).count().collect()
    total = sum(r["count"] for r in counts)
    prior = 0.8
    # Chance of each vote in good and in bad documents.
    table = {n: {GOOD: (0.6, 0.2), BAD: (0.2, 0.6), ABSTAIN: (0.2, 0.2)} for n in votes}
    moved = 1.0 if total else 0.0
    while moved > tolerance:
        sums = {n: {v: [0.1, 0.1] for v in (GOOD, BAD, ABSTAIN)} for n in votes}
        good = 0.0
        for row in counts:
            odds = math.log(prior / (1 - prior)) + sum(math.log(table[n][row[n]][0] / table[n][row[n]][1]) for n in votes)
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            good += p * row["count"]
            for n in votes:
                sums[n][row[n]][0] += p * row["count"]
                sums[n][row[n]][1] += (1 - p) * row["count"]
        # Away from 0 and 1, where no vote could change a verdict.
        updated = min(max(good / total, 0.001), 0.999)
        moved = abs(updated - prior)
        prior = updated
        for n in votes:
            of = [sum(s[k] for s in sums[n].values()) for k in (0, 1)]
            new = {v: (s[0] / of[0], s[1] / of[1]) for v, s in sums[n].items()}
            moved = max([moved, *(abs(new[v][k] - table[n][v][k]) for v in new for k in (0, 1))])
            table[n] = new
    return math.log(prior / (1 - prior)), {
        n: {v: math.log(p[0] / p[1]) for v, p in of.items()} for n, of in table.items()
    }


def with_verdict(signals: DataFrame, model: tuple[float, dict[str, dict[int, float]]]) -> DataFrame:
    """``signals`` with ``base_failed`` (under 50 words, or over half of them in
    repeated windows), ``quality`` (posterior probability) and ``kept``."""
    prior, weights = model
    odds = F.lit(prior)
    for name, vote in _votes().items():
        odds = odds + F.when(vote == GOOD, weights[name][GOOD]).when(vote == BAD, weights[name][BAD]).otherwise(weights[name][ABSTAIN])
    words, repeated = F.col("signals.n_words"), F.col("signals.n_repeat_words")
    return (
        signals.withColumn("base_failed", (words < 50) | (100 * repeated > 50 * words))
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )
