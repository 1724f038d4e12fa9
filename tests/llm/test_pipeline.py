"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import random

import corpus_pipeline


def test_copies_are_kept_once_whatever_their_ids(spark):
    rng = random.Random(8)
    # Made-up texts without a common passage.
    a, b, c, d, e, f = (" ".join(f"{name}{rng.randrange(10**6)}" for _ in range(60)) for name in "abcdef")
    rows = [(1, a), (1, a), (2, b), (None, b), (3, c), (3, d), (4, d), (None, e), (None, e), (5, f), (6, None), (6, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(1, a), (2, b), (3, c), (3, d), (None, e), (5, f), (6, None), (6, None), (None, "")]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, want))
    texts = [r.text for r in corpus_pipeline.drop_repeated_passages(spark, kept, "").collect()]
    assert sorted(t for t in texts if t) == sorted([a, b, c, d, e, f])
