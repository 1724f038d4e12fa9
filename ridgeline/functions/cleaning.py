"""Cleaning rules as Spark column expressions.

Every rule is a built-in expression, so it runs inside whole-stage codegen
and never leaves the JVM. "Spaces" means U+0020 only: Spark's ``trim`` and
``rtrim`` leave tabs and non-breaking spaces in place, as the rules require.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vocabularies of the source systems. Codes are compared after trimming
# spaces and upper-casing.
# CRM marital status code -> label; anything else is "N/A".
MARITAL_CODES = {"S": "Single", "M": "Married"}
# CRM gender code -> label; anything else is "N/A".
GENDER_CODES = {"F": "Female", "M": "Male"}
# CRM product line code -> label; anything else is "n/a".
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Roads", "S": "Other Sales", "T": "Touring"}
# ERP gender label -> accepted spellings; anything else is "n/a".
ERP_GENDER_SYNONYMS = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
# ERP country label -> accepted spellings; blank or NULL is "n/a", other
# values pass through trimmed in their own case.
COUNTRY_SYNONYMS = {"United States": ["US", "USA", "UNITED STATES"], "Germany": ["DE"]}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(_col(c))


def normalized_code(c: Column | str) -> Column:
    """A code as compared by the decoding rules: spaces trimmed, upper case."""
    return F.upper(F.trim(_col(c)))


def match_key(c: Column | str) -> Column:
    """A business key as compared by lookups: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))


def decode_codes(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Map a normalised code to its label; anything else, NULL included, gets ``default``."""
    norm = normalized_code(c)
    expr = F
    for code, label in mapping.items():
        expr = expr.when(norm == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(default))


def merge_synonyms(
    c: Column | str, groups: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Map several normalised spellings to one label; anything else gets ``default``."""
    norm = normalized_code(c)
    expr = F
    for label, spellings in groups.items():
        expr = expr.when(norm.isin(*spellings), F.lit(label))
    return expr.otherwise(F.lit(default))


def standardize_values(
    c: Column | str, groups: Mapping[str, Sequence[str]], blank: str
) -> Column:
    """Like :func:`merge_synonyms`, but unknown values pass through trimmed.

    Blank or NULL values become ``blank``.
    """
    col = _col(c)
    norm = normalized_code(col)
    expr = F
    for label, spellings in groups.items():
        expr = expr.when(norm.isin(*spellings), F.lit(label))
    return expr.when(col.isNull() | (norm == F.lit("")), F.lit(blank)).otherwise(F.trim(col))


def parse_int_date(c: Column | str, strict: bool = False) -> Column:
    """Read an integer ``yyyymmdd`` as a date.

    NULL, zero, or a value whose decimal text is not eight characters gives
    NULL. An eight-character value that is no calendar date gives NULL, or
    raises when ``strict``.
    """
    col = _col(c)
    text = col.cast("string")
    usable = col.isNotNull() & (col != F.lit(0)) & (F.length(text) == F.lit(8))
    parsed = (
        F.to_date(text, "yyyyMMdd") if strict else F.try_to_date(text, "yyyyMMdd")
    )
    return F.when(usable, parsed)


def repair_amount(amount: Column | str, qty: Column | str, price: Column | str, kind: str = "int") -> Column:
    """Recompute a line amount as ``qty * |price|`` when it is missing, not
    positive, or inconsistent; a positive amount survives a NULL quantity or
    price (SQL three-valued logic). A product that ``kind`` can't hold gives NULL."""
    a, q, p = _col(amount), _col(qty), _col(price)
    expected = q.cast("bigint") * F.abs(p.cast("bigint"))
    return F.when(a.isNull() | (a <= F.lit(0)) | (a != expected), expected.try_cast(kind)).otherwise(a.cast(kind))


def repair_price(amount: Column | str, qty: Column | str, price: Column | str, kind: str = "int") -> Column:
    """Recover a missing or non-positive unit price from the raw amount divided
    by the quantity, truncated toward zero; a zero quantity gives NULL."""
    a, q, p = _col(amount), _col(qty), _col(price)
    recovered = F.call_function("div", a, F.nullif(q, F.lit(0))).cast(kind)
    return F.when(p.isNull() | (p <= F.lit(0)), recovered).otherwise(p.cast(kind))


def strip_prefix_any_case(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any case; no trimming."""
    col = _col(c)
    n = len(prefix)
    has_prefix = F.lower(F.substring(col, 1, n)) == F.lit(prefix.lower())
    return F.when(has_prefix, F.substr(col, F.lit(n + 1))).otherwise(col)


def remove_chars(c: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def null_after(c: Column | str, as_of: dt.date | Column | None = None) -> Column:
    """NULL for values after ``as_of`` (default: today); ``as_of`` itself is kept."""
    col = _col(c)
    limit = F.current_date() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    return F.when(col <= limit, col)


def prefer_unless_unknown(
    primary: Column | str, fallback: Column | str, unknown: str = "n/a"
) -> Column:
    """Take ``primary`` unless it equals ``unknown`` ignoring case; then the
    fallback, or ``unknown`` when that is NULL."""
    p, f = _col(primary), _col(fallback)
    return F.when(F.lower(p) != F.lit(unknown.lower()), p).otherwise(
        F.coalesce(f, F.lit(unknown))
    )
