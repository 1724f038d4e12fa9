"""Main text of web pages by scoring their element tree.

Every paragraph passes points for its length and its commas to its parent,
and half of them to its grandparent. A container's points are discounted by
the share of its text that lies in links. The best container is kept, with all
text beside it that is not mostly links, such as a title, an introduction or a
short section. Elements that never hold article text, such as menus, forms and
scripts, are left out of the tree.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ridgeline.llm.words import blocks

# Elements whose content is not markup, and what ends them.
RAW = {t: re.compile(rf"</{t}[\s/>]", re.I) for t in "script style textarea title noscript iframe xmp".split()}
TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
COMMENT_END = re.compile("--!?>")
# Quotes enclose a value only where they begin it.
TAG_PART = re.compile(r"""=\s*(["'])|>""")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']\S*)))?""")
# Elements that are not part of an article.
DROPPED = frozenset("nav header footer aside form button select input label head template svg canvas object menu dialog".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# What an opening element closes if it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSED = frozenset({"p"}.union(*CLOSES.values()))
SCOPES = frozenset("ul ol dl table article section main div body td th blockquote".split())
# Words in names (class, id, role, aria-label) of what surrounds an article.
AROUND = frozenset(
    "ad ads adv advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr header menu modal nav navbar navigation newsletter notice notification popup promo "
    "promotion related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside them in a name, as in "comment-list" or "site-header".
BESIDE = frozenset(
    "area articles bar bottom box button buttons container form global icons left links list posts right site slot stories thread top unit wrapper".split()
)
WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(("article", "main"))
HIDDEN = re.compile(r"display\s*:\s*none", re.I)


class Element:
    __slots__ = ("tag", "parent", "dropped", "in_article", "open", "points", "chars", "linked", "kept")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False):
        self.tag, self.parent = tag, parent
        self.dropped = dropped or (parent is not None and parent.dropped)
        self.in_article = tag in ARTICLE or (parent is not None and parent.in_article)
        # Tags that a later opening element may close from here.
        self.open = frozenset() if parent is None or tag in SCOPES else parent.open
        if tag in CLOSED:
            self.open |= {tag}
        self.points = self.chars = self.linked = 0.0
        self.kept = False

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


def _tokens(page: str) -> Iterator[tuple[str, str, str, str]]:
    """The page as ``text, slash, tag, attributes``, read once from start to end.
    Either text or tag is empty. What follows an unfinished tag is part of it."""
    at = 0
    unclosed = set()
    while at < len(page):
        start = page.find("<", at)
        if start != at:
            yield page[at : start if start > 0 else len(page)], "", "", ""
        if start < 0:
            return
        tag = TAG.match(page, start + 1)
        if tag is None:
            if page[start + 1 : start + 2] not in ("!", "?", "/"):
                yield "<", "", "", ""
                at = start + 1
                continue
            if page.startswith("<!--", start):
                end = COMMENT_END.search(page, start + 2)
                at = end.end() if end else len(page)
            else:
                at = page.find(">", start) + 1 or len(page)
            continue
        at = tag.end()
        while (part := TAG_PART.search(page, at)) and part[1]:
            at = part.end()
            if part[1] not in unclosed:
                end = page.find(part[1], at)
                if end < 0:
                    unclosed.add(part[1])
                at = max(at, end + 1)
        if part is None:
            return
        at = part.end()
        name = tag[2].lower()
        if name in RAW:
            if not tag[1]:
                end = RAW[name].search(page, at)
                at = page.find(">", end.end() - 1) + 1 or len(page) if end else len(page)
            yield " ", "", "", ""
            continue
        yield "", tag[1], name, page[tag.end() : part.start()]


def _names_surroundings(name: str) -> bool:
    words = {w.lower() for w in WORD.findall(name)}
    return not words.isdisjoint(AROUND) and words <= AROUND | BESIDE


def _is_around(tag: str, attributes: str, in_article: bool, by_name: bool) -> bool:
    """Whether an element surrounds the article. Headings never do by name, nor do
    sections in an article by id, as those ids repeat words of their headings. An
    article's own header has its headline."""
    if tag in DROPPED:
        return not (tag == "header" and in_article)
    if not attributes or tag in ("html", "body", *ARTICLE):
        return False
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in values or values.get("aria-hidden", "").lower() == "true" or HIDDEN.search(values.get("style", "")):
        return True
    if not by_name or tag in HEADINGS:
        return False
    if in_article and tag == "section":
        values.pop("id", None)
        values.pop("aria-label", None)
    names = [*values.get("class", "").split(), *(values.get(a, "") for a in ("id", "role", "aria-label"))]
    return any(map(_names_surroundings, names))


def _blocks(page: str, by_name: bool) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """The elements of a page in order, and its text blocks in order, each with the
    element around it and the number of its characters that lie in links."""
    found: list[tuple[Element, str, int]] = []
    node = Element("html", None)
    elements = [node]
    still_open: Counter[str] = Counter()
    texts: list[str] = []
    linked = 0
    in_link = False

    def end_block() -> None:
        nonlocal texts, linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text and not node.dropped:
            found.append((node, text, min(linked, len(text))))
        texts, linked = [], 0

    def leave() -> None:
        nonlocal node
        still_open[node.tag] -= 1
        node = node.parent

    for text, closing, tag, attributes in _tokens(page):
        if text:
            texts.append(text)
            linked += len(text) * in_link
            continue
        if tag in INLINE and not (tag == "span" and attributes and _is_around(tag, attributes, node.in_article, by_name)):
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                texts.append(" ")
            continue
        end_block()
        if closing:
            if still_open[tag]:
                while node.tag != tag:
                    leave()
                leave()
            continue
        if tag in VOID:
            continue
        closes = CLOSES.get(tag, frozenset()) | {"p"}
        while not node.open.isdisjoint(closes):
            leave()
        node = Element(tag, node, _is_around(tag, attributes, node.in_article, by_name))
        elements.append(node)
        still_open[tag] += 1
    end_block()
    return elements, found


def main_text(page: str | None) -> str:
    """The article of a page: its text blocks in page order, joined by an empty
    line. Empty for a null or empty page and for one without text."""
    elements, found = _blocks(page or "", True)
    if not found:
        elements, found = _blocks(page or "", False)
    if not found:
        return ""
    root = elements[0]
    for node, text, linked in found:
        node.chars += len(text)
        node.linked += linked
        points = min(len(text) / 25, 1) + text.count(",") + min(len(text) // 100, 3)
        parent = node.parent if node.parent not in (None, root) else None
        (parent or node).points += points
        if parent is not None and parent.parent is not root:
            parent.parent.points += points / 2
    # Children come after their parents, so each passes on its whole sum.
    for each in reversed(elements[1:]):
        each.parent.chars += each.chars
        each.parent.linked += each.linked
    best = max(elements, key=Element.score)
    # A container inside an article element stands for the whole article.
    article = best
    while article is not None and article.tag not in ARTICLE:
        article = article.parent
    if article is not None:
        article.kept = True
        around = None
    else:
        # An element that holds nothing else stands for the container in it.
        while best.parent is not None and best.parent.chars == best.chars:
            best = best.parent
        best.kept = True
        around = best.parent
    for each in elements[1:]:
        beside = around is not None and each.parent is around and each.linked < 0.5 * each.chars
        each.kept = each.kept or each.parent.kept or beside
    return "\n\n".join(text for node, text, linked in found if node.kept or (node is around and linked < 0.5 * len(text)))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``;
    other columns are ignored). Rows may repeat and any value may be null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "html"):
            texts = pa.array([main_text(page) for page in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
