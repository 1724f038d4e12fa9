"""Corpus operators on small made-up texts, against brute force."""

from __future__ import annotations

import collections
import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridgeline.llm import bpe, html_text, lm_scoring, near_duplicates, packing, quality, substrings, urls, vectors, warc
from ridgeline.llm.words import Words

SCHEMA = "doc_id long, text string, n_words string, ids string, signals string, node string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(4)
    vocabulary = [a + b for a in "bdfgklmnprst" for b in ("a", "eko", "i", "ou.")]
    made = [" ".join(rng.choices(vocabulary, k=rng.randrange(40, 300))) for _ in range(40)]
    base = made[0].split()
    for _ in range(12):
        copy = list(base)
        for _ in range(rng.randrange(1, 8)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        made.append(" ".join(copy))
    passage = " ".join(rng.choices(vocabulary, k=50))
    made += [f"{t}\n{passage}\n{t[:80]}" for t in made[20:26]] + [made[1], made[1].upper(), "a a a a " * 40]
    odd = ["", None, " \n\t ", "one", "two words", "é <|endoftext|> \x00 ß  x"]
    rows = [(i, t) for i, t in enumerate([*made, *odd])]
    rows += [rows[3], (None, made[5]), (None, None), rows[2]]
    return [(i, t, "x", "x", "x", "x") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3).cache()


def test_near_duplicates_match_brute_force(docs, texts):
    def shingles(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = [shingles(t[1]) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {}
    for (doc, *_), g in zip(texts, group):
        smallest[g] = min((i for i in (doc, smallest.get(g)) if i is not None), default=None)
    want = collections.Counter((t[0], len(s), smallest[g] if s else t[0]) for t, s, g in zip(texts, sets, group))
    assert collections.Counter(map(tuple, near_duplicates.near_duplicates(docs).collect())) == want


def test_repeats_match_brute_force(docs, texts):
    words = [(t[1] or "").encode().split() for t in texts]
    count = collections.Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = collections.Counter()
    for (doc, *_), w in zip(texts, words):
        covered = {k for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        want[doc, len(w), len(covered), b" ".join(x for k, x in enumerate(w) if k not in covered).decode()] += 1
    got = substrings.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert collections.Counter(map(tuple, got)) == want


def test_encoding_matches_the_tokenizer_and_decodes_back(docs, texts):
    definition = bpe.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(definition)
    got = bpe.decode(bpe.encode(docs, definition), definition).select("text", "ids", "decoded").collect()
    assert len(got) == len(texts)
    for row in got:
        assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_words_are_encoded_by_parts_like_whole_texts():
    definition = bpe.tokenizer_file("word_bpe_49k.json")
    whole, tokens = Tokenizer.from_str(definition), packing.WordTokens(definition)
    # Made-up texts of characters that split, fold or combine in special ways.
    odd = [*"aAzZhHJ019,.!'|<>/~ \t\n\x00\x1c\x7f", *"éÉ×÷ßÞÿŸœİµªΣ中²½’—\u0331\u0301\u0338\x85\xa0\u212a", "'LL", "</w>"]
    odd += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(odd, k=rng.randrange(25))) for _ in range(20_000)] + [None]
    want = [packing.pack_ids(whole.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert tokens.encode(pa.array(texts)) == want


def test_words_that_differ_in_case_and_marks_are_encoded_once():
    tokens = packing.WordTokens(bpe.tokenizer_file("word_bpe_49k.json"))
    tokens.encode(pa.array(["Été été, ÉTÉ. (été)", "42 Été 24,"]))
    assert sorted({**tokens.remembered.newer}) == sorted(x.encode() for x in ["été", ",", ".", "(", ")", "2", "4"])


def test_packing_places_every_token_once(docs, texts):
    definition = bpe.tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    pieces = packing.pack(docs, definition, width=128, windows=4).collect()
    want = sum(len(tokenizer.encode(t[1] or "", add_special_tokens=False).ids) + 1 for t in texts)
    assert sum(p.length for p in pieces) == want
    sequences = collections.defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    for placed in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(placed)]).tolist()]
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 128
    assert want > 0.95 * 128 * len(sequences)
    one = next(t for t in texts if t[0] == 7)
    found = b"".join(p.ids for p in sorted((p for p in pieces if p.doc_id == 7), key=lambda p: p.start))
    assert np.frombuffer(found, "<u4").tolist() == [*tokenizer.encode(one[1], add_special_tokens=False).ids, 2]


def test_quality_rejects_debris_and_keeps_prose(spark, docs, texts):
    noise = [(1000 + i, "### $$$ ab| " * 60, "x", "x", "x", "x") for i in range(6)]
    signals = quality.with_signals(docs.union(spark.createDataFrame(noise, SCHEMA)))
    got = quality.with_verdict(signals, quality.fit(signals)).collect()
    assert len(got) == len(texts) + 6
    assert not any(r.kept for r in got if (r.doc_id or 0) >= 1000)
    assert all(r.kept for r in got if r.doc_id is not None and r.doc_id < 40 and r.signals.n_words >= 100)


def test_scores_prefer_texts_in_order(spark):
    rng = random.Random(2)
    texts = [" ".join("the red fox eats a big green leaf and then it sleeps".split() * rng.randrange(5, 9)) for _ in range(300)]
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts[:20]]
    rows = [*enumerate(texts), *((1000 + i, t) for i, t in enumerate(mixed)), (None, None)]
    got = {r.doc_id: r for r in lm_scoring.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[None].log_likelihood == 0 and got[None].per_word is None
    assert all(got[i].per_word > got[1000 + i].per_word for i in range(20))


def test_every_repeated_word_has_its_own_probability(spark):
    rng = random.Random(3)
    # Made-up words: 3,000 that occur 12 times each, and 400 that occur once.
    known = [f"word{i}" for i in range(3000)] * 12
    rng.shuffle(known)
    rows = [(i, " ".join(known[i * 100 : i * 100 + 100])) for i in range(360)]
    rows += [(1000 + i, " ".join(f"junk{i}x{k}" for k in range(100))) for i in range(4)]
    got = {r.doc_id: r.per_word for r in lm_scoring.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert min(got[i] for i in range(360)) > max(got[1000 + i] for i in range(4)) + 0.5


def test_training_uses_every_position_once(spark, monkeypatch):
    text = " ".join([f"w{i}" for i in range(50)] * 2)
    made, calls, used = lm_scoring._trained, [], []
    monkeypatch.setattr(lm_scoring, "_trained", lambda *how: calls.append(how) or made(*how))
    lm_scoring.score(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    monkeypatch.setattr(lm_scoring, "train", lambda flat, known, words, at: used.extend(at.tolist()))
    for how in calls:
        list(made(*how)(iter([pa.RecordBatch.from_pydict({"text": [text]})])))
    assert sorted(used) == list(range(100))


def test_probabilities_of_all_words_sum_to_one():
    hashes = np.arange(1, 5001, dtype=np.uint64) * np.uint64(977)
    known = lm_scoring.Vocabulary(hashes, np.arange(2, 5002), 10)
    words = np.append(hashes, np.uint64(5))
    # Each word is a text of its own, so all have the same surroundings.
    each = lm_scoring.log_likelihoods(known.untrained(), known, Words(words, np.arange(len(words) + 1))).astype(float)
    assert np.exp(each[:-1]).sum() + known.n_once * np.exp(each[-1]) == pytest.approx(1, abs=1e-3)


def test_each_different_word_is_looked_up_once(monkeypatch):
    hashes = np.arange(1, 5001, dtype=np.uint64) * np.uint64(977)
    known = lm_scoring.Vocabulary(hashes, np.arange(2, 5002), 10)
    once = known.number(Words(hashes[:10], np.array([0, 10])))
    search, sizes = np.searchsorted, []
    monkeypatch.setattr(np, "searchsorted", lambda a, v, *more: sizes.append(len(v)) or search(a, v, *more))
    assert known.number(Words(np.tile(hashes[:10], 100), np.array([0, 1000]))).tolist() == once.tolist() * 100
    assert sizes == [10]


def test_a_network_sent_to_a_worker_has_the_float_type_of_numpy():
    known = lm_scoring.Vocabulary(np.arange(1, 101, dtype=np.uint64), np.arange(2, 102), 10)
    sent = pickle.loads(pickle.dumps(known.untrained()))
    assert all(part.dtype is np.dtype(np.float32) for part in known.parts(sent).values())


def test_scores_equal_a_computation_word_by_word():
    rng = np.random.default_rng(4)
    hashes = np.arange(1, 5001, dtype=np.uint64) * np.uint64(977)
    known = lm_scoring.Vocabulary(hashes, np.arange(2, 5002), 10)
    # Two texts; the number 5 is a word that occurs once.
    words = Words(np.append(hashes[rng.integers(0, 5000, 199)], np.uint64(5)), np.array([0, 120, 200]))
    flat = known.untrained()
    lm_scoring.train(flat, known, words, np.arange(200))
    net, ids = known.parts(flat), known.number(words)
    vectors = [net["words"][v].sum(0) for v in known.vectors(ids)]

    def chance(logs, outcome):
        return np.exp(logs[outcome]) / np.exp(logs).sum()

    expected = []
    for i, word in enumerate(ids):
        inside = range(0, 120) if i < 120 else range(120, 200)
        near = [vectors[i + d] if i + d in inside else vectors[-1] for d in (-2, -1, 1, 2)]
        hidden = np.tanh(sum(v @ m for v, m in zip(near, net["inner"])) + net["inner_bias"])
        upper, lower = divmod(int(known.entry(word)), lm_scoring.HALF)
        made = chance(hidden @ net["upper"] + net["upper_bias"], upper)
        made *= chance(hidden @ net["lower"] + net["lower_bias"][upper], lower)
        if word == lm_scoring.ONCE:
            made /= known.n_once
        for k in range(lm_scoring.STEPS if word > lm_scoring.ONCE else 0):
            start, outcome = known.step(word, k)
            made *= chance(hidden @ net["within"][k] + known.within[k][start], outcome)
        expected.append(np.log(made))
    assert lm_scoring.log_likelihoods(flat, known, words) == pytest.approx(np.array(expected), abs=1e-3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    definition = bpe.tokenizer_file("word_bpe_49k.json")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert substrings.remove_repeats(docs).count() == 0
    assert packing.pack(docs, definition).count() == 0
    assert lm_scoring.score(docs).count() == 0
    signals = quality.with_signals(docs)
    assert quality.with_verdict(signals, quality.fit(signals)).count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert urls.judge(spark.createDataFrame([], "page_id long, url string"), [("org/", "allow")]).count() == 0


def test_archives_return_every_page(spark):
    long = "x" * 2000
    pages = [(1, "http://a/\r\nb", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long)]
    root = warc.archive_folder(spark)
    assert warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), root) == 6
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, len(r.block)) for r in warc.read_archives(spark, root).collect()}
    assert got == {
        1: ("revisit", 2, 2000, 0), 2: ("response", None, 2000, 2000), 3: ("response", None, 5, 5),
        4: ("response", None, 5, 5), 5: ("response", None, 0, 0), None: ("response", None, 2000, 2000),
    }
    with pytest.raises(ValueError):
        list(warc.read_archive(b"not an archive"))


def test_url_rules_and_models(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]
    pages = [(i, f"https://WWW.site{i}.org/news/{i}?q#f") for i in range(40)] + [(100 + i, f"http://spam{i}.com/de/{i}") for i in range(40)]
    odd = [(200, "https://a.example.org/es/1"), (201, None), (202, "no scheme"), (203, "http://spam9.net/de/77"), (204, "https://www.site7.net/news/7")]
    got = {r.page_id: r for r in urls.judge(spark.createDataFrame(pages + odd, "page_id long, url string"), rules).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("www.site0.org", "/news/0", "org/", "allow")
    assert (got[200].rule, got[200].verdict) == ("example.org/es/", "block")
    assert (got[201].host, got[202].path, got[201].rule) == ("", "", None)
    assert (got[203].verdict, got[204].verdict) == ("block", "allow")


def test_url_models_see_the_whole_url(spark):
    rules = [("good.org/", "allow"), ("bad.org/", "block")]
    pages = [(i, f"http://good.org/p?topic=science{i}") for i in range(40)] + [(100 + i, f"http://bad.org/p?topic=casino{i}") for i in range(40)]
    new = [(200, "http://new.net/p?topic=science7"), (201, "http://new.net/p?topic=casino7"), (202, "new.net/p?topic=science7"), (203, "new.net/p?topic=casino7"), (204, "HTTP://NEW.net/p?topic=casino7")]
    got = {r.page_id: r for r in urls.judge(spark.createDataFrame(pages + new, "page_id long, url string"), rules).collect()}
    assert got[200].score > got[201].score and got[202].score > got[203].score
    assert got[204].score == got[201].score
    assert (got[201].host, got[201].path, got[203].host) == ("new.net", "/p", "")


def test_article_text_leaves_out_its_surroundings():
    page = """<html><head><title>t</title><script>"</p>"</script></head><body class="has-sidebar"><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies, many cookies.</div><div class="post"><h1>Head &amp; line</h1><p>One, two
    and <b>three</b>.<p>Short.</div><div id="comments"><p>Nice, very nice, really nice text.</p></div><footer>&copy;</footer>"""
    assert html_text.main_text(page) == "Head & line\n\nOne, two and three.\n\nShort."
    assert html_text.main_text(None) == html_text.main_text("<p></p>") == ""


def test_article_text_beside_its_largest_part_is_kept():
    long = "".join(f"<p>Paragraph {i}, with some words, and some more of them.</p>" for i in range(10))
    links = "<ul><li><a href=x>Other page</a><li><a href=y>One more page</a></ul>"
    page = f"<body><h1>Title</h1><p>Intro</p>{links}<div><div>{long}</div></div><section><h2>Note</h2><p>Short.</p></section>Bare<p>Closing</p></body>"
    got = html_text.main_text(page).split("\n\n")
    assert got[:2] == ["Title", "Intro"] and got[2].startswith("Paragraph 0") and got[12:] == ["Note", "Short.", "Bare", "Closing"]


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    near = base[:20] + rng.normal(scale=0.02, size=(20, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.concatenate([base, near]))]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None), (104, [1.0, None], 0), (105, [], 0)]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == 86
    assert all(got[i].n_links == 1 and got[i].component_id == i - 60 and not got[i].kept for i in range(60, 80))
    assert all(got[i].n_links == 0 and got[i].kept for i in [*range(20, 60), *range(100, 106)])
