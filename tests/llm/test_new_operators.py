"""Personal data, hard negatives and periodic runs against brute force, on small
tables with odd rows. All texts and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.llm import hard_negatives, jobs, periodic_runs, personal_data


def _luhn(digits: str) -> bool:
    values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def _plain_spans(text: str) -> list[tuple]:
    def digits(found):
        return re.sub("[^0-9]", "", found)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [
        (m.start(), place, m.end(), kind)
        for place, (kind, pattern, fits) in enumerate(rules)
        for m in re.finditer(pattern, text)
        if fits(m.group())
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_plain_personal_data_matches_brute_force(spark):
    rng = random.Random(3)
    parts = ["a.b@c.d", "x@y", "a@b.c_d@e.f.g", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.2.3.255", "4111 1111 1111 1111",
             "4111111111111111 4111111111111111", "+1 (293) 555-9179", "(293) 555-9179", "12", "7-", "é", "😀", "\n", "-", "+", "@", "order"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", "x"]) for _ in range(rng.randrange(25))) for _ in range(600)]
    texts += ["", None, texts[0], texts[0]]
    rows = spark.createDataFrame([(t, "old") for t in texts], "text string, spans string")
    got = personal_data.find(rows).select("text", F.filter("spans", lambda s: s["plain"]).alias("s")).collect()
    assert len(got) == len(texts)
    for row in got:
        assert [(s.kind, s.start, s.end) for s in row.s] == _plain_spans(row.text or ""), row.text


@pytest.mark.parametrize(
    "text, spans",
    [
        ("4111111111111111 4111111111111111", "card:0:16,card:17:33"),
        ("order 4111111111111111 4111111111111111", ""),
        ("call (293) 555-9179 now", "phone:5:19"),
        ("(293) 555-9179", ""),
        ("pay DE89 3704 0044 0532 0130 00 AND GO", "iban:4:31"),
        ("pay DE88 3704 0044 0532 0130 00", ""),
        ("ssn 123-45-6789", "ssn:4:15"),
        ("part 123-45-6789", ""),
    ],
)
def test_checksums_and_context_decide_on_wider_forms(spark, text, spans):
    found = personal_data.find(spark.createDataFrame([(text,)], "text string"))
    assert found.select(personal_data.listed(F.col("spans"))).first()[0] == spans


@pytest.mark.parametrize("unit, each", [("9", 0), ("a@", 0), ("1.", 0), ("a.b@c.d ", 1), ("1 ", 0), ("A", 0)])
def test_very_long_texts_take_little_time(spark, unit, each):
    text = unit * 30_000
    assert personal_data.find(spark.createDataFrame([(text,)], "text string")).select(F.size("spans")).first()[0] >= 30_000 * each


def test_report_of_personal_data(spark, tmp_path):
    texts = ["mail a@b.cd or 10.0.0.1", "4111111111111111 4111111111111111", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.private_documents(spark, str(tmp_path)).collect()}
    assert [tuple(got[i])[1:5] for i in range(3)] == [(1, 1, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert [got[i].spans for i in range(3)] == ["email:5:11,ip:15:23", "card:0:16,card:17:33", ""]
    assert [got[i].base_sha256 for i in range(3)] == [hashlib.sha256(t).hexdigest() for t in (b"email:5:11,ip:15:23", b"", b"")]


def test_personal_data_of_an_empty_table(spark):
    assert personal_data.find(spark.createDataFrame([], "text string, row int")).collect() == []


def _hard_negatives(rows: list[tuple]) -> set[tuple]:
    usable = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[1])]
    first = {}
    for i, v, label in usable:
        first[i] = min(first.get(i, (label, v)), (label, v))
    points = {i: [int(np.floor(256 * x)) for x in v] for i, (_, v) in first.items()}
    out = set()
    for a in (i for i in first if i % 5 == 0):
        ranked = sorted((-sum(x * y for x, y in zip(points[a], points[i])), i) for i in first if i != a)
        for p, positive in [(-s, i) for s, i in ranked if first[i][0] == first[a][0]][:5]:
            fits = [(-s, i) for s, i in ranked if first[i][0] != first[a][0] and 50 * p <= -100 * s <= 95 * p]
            out |= {(a, positive, r, i, p, s) for r, (s, i) in enumerate(fits[:3], 1)}
    return out


def test_hard_negatives_match_brute_force_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_SHARD", 40)
    monkeypatch.setattr(hard_negatives, "ROWS_PER_CELL", 4)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 8)
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(6, 8))
    rows = [(i, (centers[i % 6] + rng.normal(size=8) * 0.4).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [(1000 + i, rows[3][1], i % 3) for i in range(60)]  # one vector many times
    rows += [rows[5], rows[5], (7, rows[8][1], 0), (2000, rows[1][1][:3], 1)]  # repeated ids, a short vector
    rows += [(3000, None, 1), (3005, [1.0, None], 1), (3010, [float("nan")] * 8, 1), (3015, [1.0] * 8, None), (None, [1.0] * 8, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, shard string")
    got = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _hard_negatives(rows)


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(table, F.col("vec_id") % 5 == 0).collect() == []


def _runs(words: list[bytes]) -> list[tuple]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_periodic_runs_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for t in range(500):
        letters, words = "ab" if t % 3 else "abcdefgh", []
        while len(words) < rng.randrange(1, 90):
            words += [rng.choice(letters) for _ in range(rng.randrange(1, 12))] * rng.randrange(1, 7)
        texts.append("\n".join(words))
    texts += ["", None, " \t", "a", "é é é é é é", "x y z " * 20_000, texts[0], texts[0]]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = periodic_runs.find(rows).collect()
    assert len(got) == len(texts)
    for row in got:
        words = (texts[row.doc_id] or "").encode().split()
        want = _runs(words) if len(words) < 1000 else [(0, 60_000, 3)]
        assert sorted(map(tuple, row.runs)) == want
        repeats = {i for start, length, q in want for i in range(start + q, start + length)}
        assert row.collapsed_text.encode() == b" ".join(w for i, w in enumerate(words) if i not in repeats)


def test_summary_names_the_run_that_repeats_most(spark):
    texts = [(1, "a b c a b c a b c a b c x y y y y y y"), (2, "no loop"), (None, None)]
    got = periodic_runs.summary(periodic_runs.find(spark.createDataFrame(texts, "doc_id long, text string")))
    rows = {r.doc_id: tuple(r)[1:6] for r in got.collect()}
    assert rows == {1: (2, 13, 6, 1, 6000), 2: (0, None, None, None, None), None: (0, None, None, None, None)}
