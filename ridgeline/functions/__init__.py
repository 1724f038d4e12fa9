"""Column expressions for the cleaning rules, built from Spark built-ins."""

from ridgeline.functions.cleaning import (
    COUNTRY_SYNONYMS,
    ERP_GENDER_SYNONYMS,
    GENDER_CODES,
    MARITAL_CODES,
    PRODUCT_LINE_CODES,
    decode_codes,
    match_key,
    merge_synonyms,
    normalized_code,
    null_after,
    parse_int_date,
    prefer_unless_unknown,
    remove_chars,
    repair_amount,
    repair_price,
    standardize_values,
    strip_prefix_any_case,
    trim_spaces,
)

__all__ = [
    "COUNTRY_SYNONYMS",
    "ERP_GENDER_SYNONYMS",
    "GENDER_CODES",
    "MARITAL_CODES",
    "PRODUCT_LINE_CODES",
    "decode_codes",
    "match_key",
    "merge_synonyms",
    "normalized_code",
    "null_after",
    "parse_int_date",
    "prefer_unless_unknown",
    "remove_chars",
    "repair_amount",
    "repair_price",
    "standardize_values",
    "strip_prefix_any_case",
    "trim_spaces",
]
