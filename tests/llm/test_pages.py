"""Page texts and web archives on odd, long and hostile pages."""

from __future__ import annotations

import hashlib
import random
import time
from collections import Counter

import pytest
import zstandard

from ridgeline.llm import html_text, warc

LONG = "<p>A paragraph with some words, and some more of them, to the end.</p>" * 5


@pytest.mark.parametrize(
    "part, kept",
    [
        ('<h2 id="notice-periods">Notice periods</h2>', "Notice periods"),
        ('<h2 id="comments">Comments in code</h2>', "Comments in code"),
        ('<section id="related-work"><p>Earlier work</p></section>', "Earlier work"),
        ('<section id="advertising"><h2>Advertising</h2></section>', "Advertising"),
        ("<header><h1>Headline</h1></header>", "Headline"),
        ("<p title=it's>It is</p>", "It is"),
        ('<p title="a > b">Greater</p>', "Greater"),
        ('<p title="a hidden place">Found</p>', "Found"),
        ("<p>1 < 2 &amp; 3</p>", "1 < 2 & 3"),
        ("<p>one<!-- <script> -->two</p>", "onetwo"),
        ('<div class="ad">Buy this</div>', None),
        ('<div id="comment-list"><p>First, nice text</p></div>', None),
        ('<div class="relatedPosts">More of it</div>', None),
        ("<div hidden>Not shown</div>", None),
        ("<div style='display: none'>Not shown</div>", None),
        ("<footer>Imprint</footer>", None),
        ("<script>if (a < b) '</p>'</script>", None),
    ],
)
def test_parts_of_an_article(part, kept):
    page = f"<body><header>Site</header><article>{LONG}{part}{LONG}</article></body>"
    got = html_text.main_text(page).split("\n\n")
    assert got[5:-5] == ([kept] if kept else [])
    assert len(set(got[:5] + got[-5:])) == 1


def test_an_unfinished_tag_ends_the_page():
    assert html_text.main_text("<p>Text</p><a href='x") == "Text"


@pytest.mark.parametrize(
    "page",
    [
        "<script " * 40_000,
        "<script>" * 40_000,
        "<a " * 100_000,
        "<a b='c> " * 40_000 + '"',
        "<!-- " * 60_000,
        "<div>" * 40_000 + "text",
        "<div><p>a, b</p>" * 20_000,
        "<x>" * 40_000 + "</y>" * 40_000,
        "<td><ul>" + "<x>" * 30_000 + "<tr></tr>" * 30_000,
    ],
    ids=lambda page: page[:12],
)
def test_hostile_pages_take_time_in_proportion(page):
    started = time.process_time()
    html_text.main_text(page)
    # Quadratic work takes minutes here.
    assert time.process_time() - started < 15


def test_long_texts_come_out_whole():
    words = [f"w{i}," for i in range(300_000)]
    assert html_text.main_text("<article><p>" + "\n".join(words) + "</p></article>") == " ".join(words)


def test_tables_without_rows_or_with_more_columns(spark):
    schema = "page_id long, url string, html string, text string, digest string, bytes int, holder int, n int"
    nothing = spark.createDataFrame([], schema)
    assert html_text.extract(nothing).collect() == []
    root = warc.archive_folder(spark)
    assert warc.write_archives(nothing, root) == 0
    assert warc.read_archives(spark, root).collect() == []
    page = (1, None, "<p>x</p>", "other", "d", 1, 2, 3)
    rows = spark.createDataFrame([page, page, (None,) * 8], schema)
    assert Counter(map(tuple, html_text.extract(rows).collect())) == {(1, None, "x"): 2, (None, None, ""): 1}
    root = warc.archive_folder(spark)
    assert warc.write_archives(rows, root) == warc.read_archives(spark, root).count() == 3


def test_archives_equal_a_plain_computation(spark):
    # Made-up payloads of all sizes around the limit, many of them shared, one very long.
    rng = random.Random(5)
    texts = [rng.choice("abcé") * n for n in (0, 1, 499, 500, 999, 1000, 1001, 4000)] + ["".join(rng.choices("xyz <>", k=3_000_000)), None]
    pages = [(i, f"http://p/{i}", rng.choice(texts)) for i in range(300)]
    payloads = {i: (text or "").encode() for i, _, text in pages}
    holder = {payload: i for i, payload in sorted(payloads.items())}
    want = {}
    for i, payload in payloads.items():
        revisit = len(payload) >= 1000 and holder[payload] != i
        want[i] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response",
                   holder[payload] if revisit else None, b"" if revisit else payload)
    root = warc.archive_folder(spark)
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), root, archive_bytes=1 << 20)
    got = warc.read_archives(spark, root).collect()
    assert len(got) == 300
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.block)) for r in got} == want


def test_reading_an_archive_finds_every_record_and_every_fault():
    records = [warc.record("response", i, f"http://p/{i}", None, b"payload %d" % i) for i in range(20_000)]
    head, words = warc.dictionary_frame(records[:2000])
    packer = zstandard.ZstdCompressor(dict_data=words)
    archive = head + b"".join(map(packer.compress, records))
    started = time.process_time()
    assert [block for _, block in warc.read_archive(archive)] == [b"payload %d" % i for i in range(20_000)]
    assert time.process_time() - started < 10
    wrong_length = records[0].replace(b"Content-Length: 9", b"Content-Length: 8")
    for fault in (archive[:-3], archive + b"rubbish", head + packer.compress(wrong_length), head + packer.compress(b"HTTP/1.1 200")):
        with pytest.raises(ValueError):
            list(warc.read_archive(fault))
