"""Personal data in texts, by patterns, checksums and context.

Regular expressions propose spans. Validators confirm them: value ranges for IP
addresses, the Luhn checksum for card numbers, remainders modulo 97 for bank
accounts, digit counts for phone numbers. Words near a span then raise or lower
its score. Spans of the plain forms in ``PATTERNS`` are kept whatever their
score. Those that only the wider rules find need a score of ``KEEP``:

* card numbers inside longer runs of digits, such as two cards side by side
* phone numbers without a country code
* international bank account numbers (IBAN)
* social security numbers

All of it is column expressions in one pass over the table, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds, in the order in which spans with one start are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "ssn"]

# What proposes spans. Possessive repeats (++) and the conditions on the character
# before a match change no match; they keep the time in proportion to the text. They
# follow the first character, so that they are tested only where it fits.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    # Runs of at least nine digits: cards, and what may hold cards or social security numbers.
    "number": r"[0-9](?:[\x20-]?+[0-9]){8,}+",
    "phone": r"[+(0-9](?:(?<=\+)[0-9][\x20().0-9-]+[0-9]"
    r"|(?<![0-9+().-].)(?<![0-9]\x20.)(?:(?<=\()[0-9]{3}\)\x20?|(?<=[0-9])[0-9]{2}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9]))",
    "iban": r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
IP_ADDRESS = rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z"
CARD_IN_NUMBER = r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
SSN_IN_NUMBER = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

# Score of a confirmed span, and words near it that raise or lower the score by SHIFT.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "national phone": 0.4, "iban": 0.8, "ssn": 0.3}
RAISING = {
    "ip": "ip|address|host|server|login|client",
    "card": "card|credit|debit|visa|mastercard|amex|payment",
    "phone": "phone|call|tel|telephone|mobile|cell|fax|contact|whatsapp",
    "iban": "iban|account|bank|transfer",
    "ssn": "ssn|social security",
}
LOWERING = {
    "ip": "version|release|build|section",
    "card": "isbn|order|tracking|serial|invoice|part",
    "phone": "isbn|order|tracking|serial|invoice|part",
    "ssn": "isbn|order|tracking|serial|invoice|part",
}
SHIFT = 0.3
KEEP = 0.5
# Characters on each side of a span in which such words count.
NEARBY = 40

_BLOCK = 1024
_LONGS, _LISTS = "array<bigint>", "array<array<bigint>>"


def _running(steps: Column) -> Column:
    """Running totals of an array column. Blocks keep appending cheap for a text
    with very many spans."""

    def totals(block: Column) -> Column:
        return F.aggregate(
            block, F.array().cast(_LONGS), lambda done, x: F.array_append(done, F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + x)
        )

    starts = F.when(F.size(steps) > 0, F.sequence(F.lit(1), F.size(steps), F.lit(_BLOCK))).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda at: totals(F.slice(steps, at, _BLOCK)))

    def shifted(done: Column, block: Column) -> Column:
        before = done["total"]
        return F.struct(
            (before + F.element_at(block, -1)).alias("total"),
            F.array_append(done["blocks"], F.transform(block, lambda x: x + before)).alias("blocks"),
        )

    empty = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast(_LISTS).alias("blocks"))
    return F.flatten(F.aggregate(blocks, empty, shifted, lambda done: done["blocks"]))


def _length(text: Column) -> Column:
    return F.char_length(text).cast("bigint")


def _steps(found: Column, gaps: Column) -> Column:
    """How far each match's end is from that of the match before it."""
    return F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda match, gap: _length(gap) + _length(match))


def _located(found: Column, gaps: Column, ends: Column) -> Column:
    """Matches with their places and the text on both sides of them."""
    sides = F.zip_with(
        F.slice(gaps, F.lit(1), F.size(found)),
        F.slice(gaps, F.lit(2), F.size(found)),
        lambda left, right: F.concat(F.right(left, F.lit(NEARBY)), F.lit(" "), F.left(right, F.lit(NEARBY))),
    )
    placed = F.zip_with(found, ends, lambda match, end: F.struct((end - _length(match)).alias("start"), end.alias("end"), match.alias("found")))
    return F.zip_with(placed, sides, lambda at, near: F.struct(at["start"].alias("start"), at["end"].alias("end"), at["found"].alias("found"), near.alias("near")))


def _inside(runs: Column, pattern: str) -> Column:
    """Matches of a pattern inside located matches, with the places they have in
    the text and the words near the outer match."""

    def inner(run: Column) -> Column:
        found = F.regexp_extract_all(run["found"], F.lit(pattern), F.lit(0))
        gaps = F.split(run["found"], pattern, -1)
        return F.transform(
            F.zip_with(found, _running(_steps(found, gaps)), lambda match, end: F.struct(match.alias("found"), end.alias("end"))),
            lambda at: F.struct(
                (run["start"] + at["end"] - _length(at["found"])).alias("start"),
                (run["start"] + at["end"]).alias("end"),
                at["found"].alias("found"),
                run["near"].alias("near"),
            ),
        )

    return F.flatten(F.transform(runs, inner))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_card(text: Column) -> Column:
    digits = _digits(text)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _is_iban(text: Column) -> Column:
    """The account number, its first four characters moved to the end and letters
    taken as 10 to 35, is 1 modulo 97."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        return F.when(c >= "A", rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _spans(located: Column, kind: str, score: str | None = None, plain: bool = False) -> Column:
    """Confirmed matches as scored spans; those that are not plain need a score of KEEP."""

    def near(at: Column, words: dict[str, str]) -> Column:
        return F.when(at["near"].rlike(rf"(?i)\b(?:{words[kind]})s?\b"), SHIFT).otherwise(0.0) if kind in words else F.lit(0.0)

    spans = F.transform(
        located,
        lambda at: F.struct(
            at["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("place"),
            at["end"].alias("end"),
            F.lit(kind).alias("kind"),
            at["found"].alias("found"),
            F.round(F.lit(SCORES[score or kind]) + near(at, RAISING) - near(at, LOWERING), 2).alias("score"),
            F.lit(plain).alias("plain"),
        ),
    )
    return spans if plain else F.filter(spans, lambda s: s["score"] >= KEEP)


def find(documents: DataFrame) -> DataFrame:
    """``documents`` with the personal data in each whole ``text``.

    ``spans`` lists structs of ``start`` and ``end`` (code points, end exclusive),
    ``kind``, ``found`` (the text), ``score`` and ``plain`` (whether it has a plain
    form, which is kept whatever its score), by start and then by kind. A null or
    empty text has no spans. Every row is judged on its own, so repeated rows get
    equal spans. An input column ``spans`` is replaced; all others stay.
    """
    rows = documents.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    names = list(PATTERNS)
    found = {n: F.regexp_extract_all("text", F.lit(p), F.lit(0)) for n, p in PATTERNS.items()}
    found["email"] = F.when(F.contains("text", F.lit("@")), found["email"]).otherwise(F.array().cast("array<string>"))
    rows = rows.select("*", *(c.alias(f"{n}_found") for n, c in found.items()))
    rows = rows.select(
        "*",
        *(
            F.when(F.size(f"{n}_found") > 0, F.split("text", p, -1)).otherwise(F.array(F.lit(""))).alias(f"{n}_gaps")
            for n, p in PATTERNS.items()
        ),
    )
    rows = rows.select("*", *(_steps(F.col(f"{n}_found"), F.col(f"{n}_gaps")).alias(f"{n}_steps") for n in names))
    rows = rows.select("*", *(_running(F.col(f"{n}_steps")).alias(f"{n}_ends") for n in names))
    rows = rows.select("row", *(_located(F.col(f"{n}_found"), F.col(f"{n}_gaps"), F.col(f"{n}_ends")).alias(n) for n in names))

    longer = F.filter("number", lambda at: ~_is_card(at["found"]))
    phones = F.filter("phone", lambda at: at["found"].startswith("+") & F.length(_digits(at["found"])).between(10, 15))
    # A group of up to three letters after an account number may belong to the next word.
    accounts = F.flatten(
        F.transform(
            "iban",
            lambda at: F.array(
                at,
                F.struct(
                    at["start"].alias("start"),
                    (at["end"] - _length(F.regexp_extract(at["found"], r"\x20[A-Z0-9]{1,3}\z", 0))).alias("end"),
                    F.regexp_replace(at["found"], r"\x20[A-Z0-9]{1,3}\z", "").alias("found"),
                    at["near"].alias("near"),
                ),
            ),
        )
    )
    spans = F.concat(
        _spans(F.col("email"), "email", plain=True),
        _spans(F.filter("ip", lambda at: at["found"].rlike(IP_ADDRESS)), "ip", plain=True),
        _spans(F.filter("number", lambda at: _is_card(at["found"])), "card", plain=True),
        _spans(phones, "phone", plain=True),
        _spans(F.filter(_inside(longer, CARD_IN_NUMBER), lambda at: _is_card(at["found"])), "card"),
        _spans(F.filter("phone", lambda at: ~at["found"].startswith("+")), "phone", "national phone"),
        _spans(F.array_distinct(F.filter(accounts, lambda at: _is_iban(at["found"]))), "iban"),
        _spans(_inside(longer, SSN_IN_NUMBER), "ssn"),
    )
    kept = [F.col(f"row.`{c}`") for c in documents.columns if c != "spans"]
    return rows.select(*kept, F.array_sort(spans).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
