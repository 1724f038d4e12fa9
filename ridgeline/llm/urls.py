"""URL filtering by rules, and by language models where no rule fits.

A rule names a host with a path, fits that host and its subdomains, and allows
or blocks; the longest fitting rule wins. URLs that rules allow or block also
train two character models. Each model is a smoothed Markov chain of variable
order: the longest known context predicts the next character, mixed with
shorter contexts by how many different characters have followed (Witten-Bell).
The difference of the log-likelihoods per character decides about all other
URLs, against a limit calibrated on URLs that the models have not seen.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, str]  # (host and path, allow or block)
START = "\x02"
UPPER = string.ascii_uppercase


class CharacterModel:
    """A character model of variable order, up to ``order`` characters back."""

    def __init__(self, texts: list[str], order: int = 5):
        self.order = order
        follows: dict[str, Counter] = defaultdict(Counter)
        for text in texts:
            text = START * order + text
            for i in range(order, len(text)):
                for k in range(order + 1):
                    follows[text[i - k : i]][text[i]] += 1
        self.chance: dict[str, dict[str, float]] = {}
        self.rest: dict[str, float] = {}
        for context in sorted(follows, key=len):
            counts = follows[context]
            total, kinds = sum(counts.values()), len(counts)
            self.rest[context] = kinds / (total + kinds)
            self.chance[context] = {c: n / (total + kinds) for c, n in counts.items()}

    def log_likelihood(self, text: str) -> float:
        """Per character; 0 for an empty text."""
        padded = START * self.order + text
        total = 0.0
        for i in range(self.order, len(padded)):
            p, share, c = 0.0, 1.0, padded[i]
            for k in range(self.order, -1, -1):
                context = padded[i - k : i]
                if context in self.chance:
                    p += share * self.chance[context].get(c, 0.0)
                    share *= self.rest[context]
            total += math.log(p + share / 65536)
        return total / max(len(text), 1)


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)


def calibrated(accepted: list[str], rejected: list[str]) -> tuple[CharacterModel, CharacterModel, float]:
    """Models of both kinds, and the limit on their difference that makes the
    mean of both error rates smallest on every fourth text, which the models
    do not see. With texts of one kind only the limit favours that kind."""
    held = [(t, True) for t in accepted[::4]] + [(t, False) for t in rejected[::4]]
    good = CharacterModel([t for i, t in enumerate(accepted) if i % 4])
    bad = CharacterModel([t for i, t in enumerate(rejected) if i % 4])
    if not accepted or not rejected:
        return good, bad, math.inf if rejected else -math.inf
    scores = sorted((good.log_likelihood(t) - bad.log_likelihood(t), ok) for t, ok in held)
    n_good, n_bad = len(accepted[::4]), len(rejected[::4])
    lost = caught = 0
    best, limit = 1.0, scores[0][0]  # nothing is blocked
    for i, (score, ok) in enumerate(scores):
        lost, caught = lost + ok, caught + (not ok)
        error = lost / n_good + 1 - caught / n_bad
        if error < best:
            after = scores[i + 1][0] if i + 1 < len(scores) else score + 1
            best, limit = error, (score + after) / 2
    return good, bad, limit


def judge(pages: DataFrame, rules: list[Rule], most_samples: int = 20_000) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``
    (``page_id, url``; other columns are ignored).

    ``rule`` is null where none fits; ``verdict`` is then the models'. They are
    fitted on at most about ``most_samples`` distinct URLs of each kind, chosen
    by a hash. Rules look at host and path, the models at the whole URL. A null
    URL has empty host and path and is judged like an empty text. ``score`` is
    the difference per character.
    """
    url = F.coalesce("url", F.lit(""))
    marked = F.instr(url, "://") > 0
    # Scheme and host are the same in upper and lower case.
    opening = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    parts = pages.select(
        "page_id",
        F.concat(F.translate(opening, UPPER, UPPER.lower()), url.substr(F.length(opening) + 1, F.length(url))).alias("url"),
        F.when(marked, F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, UPPER.lower())).otherwise("").alias("host"),
        F.when(marked, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)).otherwise("").alias("path"),
    )
    ordered = sorted(rules, key=lambda r: len(r[0]), reverse=True)
    rule, decided = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, verdict in reversed(ordered):
        rule, decided = F.when(_fits(text), text).otherwise(rule), F.when(_fits(text), verdict).otherwise(decided)
    ruled = parts.withColumn("rule", rule).withColumn("decided", decided)

    known = ruled.where("decided is not null").select("url", "decided").distinct()
    counts = {r["decided"]: r["count"] for r in known.groupBy("decided").count().collect()}
    share = F.lit(0.0)
    for verdict, n in counts.items():
        share = F.when(F.col("decided") == verdict, min(1.0, most_samples / n)).otherwise(share)
    sample = known.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < share * (1 << 20)).orderBy(F.xxhash64("url"), "url").collect()
    models = calibrated([r.url for r in sample if r.decided == "allow"], [r.url for r in sample if r.decided == "block"])
    shared = pages.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad, limit = shared.value
        for batch in batches:
            made = [good.log_likelihood(t) - bad.log_likelihood(t) for t in batch.column("url").to_pylist()]
            verdicts = [d or ("allow" if s >= limit else "block") for d, s in zip(batch.column("decided").to_pylist(), made)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "host", "path", "rule")), pa.array(verdicts, pa.string()), pa.array(made, pa.float64())],
                ["page_id", "host", "path", "rule", "verdict", "score"],
            )

    return ruled.mapInArrow(score, "page_id long, host string, path string, rule string, verdict string, score double")
