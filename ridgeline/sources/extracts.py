"""Parser for delivered CSV extract files held as raw text lines.

Each delivered file arrives as rows ``(file_name, line_no, line)``. The
file's name (``crm/cust_info_00001.csv``) names its extract, line 1 is a
header and is skipped whatever it says, one trailing carriage return is
dropped, fields split on every comma (quotes are plain data), values are
not trimmed and an empty field is NULL. Fields bind by position to the
extract's declared columns. A line is malformed when its field count
differs or a non-empty field does not convert: integers are an optional
minus and digits that fit the column type, dates are ``yyyy-mm-dd``.

Everything is column expressions on the line rows, so parsing runs in one
map-only pass whatever the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.schemas import EXTRACT_TABLES, RAW_SCHEMAS

# Whole-field patterns; \z anchors at the very end (a trailing carriage
# return left in a field must not pass as a line end).
_INTEGER = r"^-?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def extract_table(file_name: Column) -> Column:
    """The raw table a delivered file loads, from its name; NULL if unknown."""
    stem = F.regexp_extract(file_name, r"^(.*)_[0-9]+\.csv$", 1)
    expr = F
    for prefix, table in EXTRACT_TABLES.items():
        expr = expr.when(stem == F.lit(prefix), F.lit(table))
    return expr


def split_lines(lines: DataFrame) -> DataFrame:
    """Lines of known extracts, headers included, with ``table_name`` and ``fields``.

    Adds the cleaned ``line`` (one trailing carriage return removed).
    """
    raw = F.col("line")
    cleaned = F.when(raw.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(raw)
    return (
        lines.select("file_name", "line_no", cleaned.alias("line"), extract_table(F.col("file_name")).alias("table_name"))
        .where(F.col("table_name").isNotNull())
        .withColumn("fields", F.split(F.col("line"), ",", -1))
    )


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _converts(raw: Column, dtype: T.DataType) -> Column:
    """Whether a non-empty field converts to ``dtype``."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return raw.rlike(_INTEGER) & raw.try_cast(dtype).isNotNull()
    if isinstance(dtype, T.DateType):
        return raw.rlike(_DATE) & F.try_to_date(raw, "yyyy-MM-dd").isNotNull()
    return F.lit(True)


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        value = raw.try_cast(dtype)
    elif isinstance(dtype, T.DateType):
        value = F.try_to_date(raw, "yyyy-MM-dd")
    else:
        value = raw
    return F.when(raw != F.lit(""), value)


def _first_bad_column(table: str) -> Column:
    schema = RAW_SCHEMAS[table]
    checks = [
        F.when((_field(i) != F.lit("")) & ~_converts(_field(i), f.dataType), F.lit(f.name))
        for i, f in enumerate(schema.fields)
    ]
    return F.coalesce(*checks)


def classify(split: DataFrame) -> DataFrame:
    """Add ``reason`` (``header``, ``field_count``, ``bad_value`` or NULL when
    well formed) and ``column`` (first non-converting column) to split lines."""
    count_ok = F
    bad_col = F
    for table, schema in RAW_SCHEMAS.items():
        is_table = F.col("table_name") == F.lit(table)
        count_ok = count_ok.when(is_table, F.size("fields") == F.lit(len(schema.fields)))
        bad_col = bad_col.when(is_table, _first_bad_column(table))
    with_count = split.withColumn("_count_ok", count_ok)
    column = F.when(F.col("_count_ok") & (F.col("line_no") > 1), bad_col)
    reason = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(~F.col("_count_ok"), F.lit("field_count"))
        .when(column.isNotNull(), F.lit("bad_value"))
    )
    return with_count.select("*", reason.alias("reason"), column.alias("column")).drop("_count_ok")


def rejected(classified: DataFrame) -> DataFrame:
    """Every malformed data line with the reason it was rejected."""
    return classified.where(F.col("reason") != F.lit("header")).select("file_name", "line_no", "line", "reason", "column")


def extract_rejects(lines: DataFrame) -> DataFrame:
    """Every malformed data line of delivered extract lines."""
    return rejected(classify(split_lines(lines)))


def typed_rows(classified: DataFrame, table: str) -> DataFrame:
    """Well-formed lines of ``table`` typed by position against its schema,
    with ``file_name`` and ``line_no`` kept for lineage."""
    schema = RAW_SCHEMAS[table]
    return classified.where((F.col("table_name") == F.lit(table)) & F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        *[_typed(_field(i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
    )


def file_report(classified: DataFrame, max_errors: int = 10) -> DataFrame:
    """One row per delivered file: data lines, rows loaded, rows rejected and
    status (``failed`` when more than ``max_errors`` lines are malformed, in
    which case the file loads nothing). A file may have a header only."""
    per_file = classified.groupBy("file_name", "table_name").agg(
        F.count(F.when(F.col("line_no") > 1, 1)).alias("data_lines"),
        F.count(F.when(F.col("reason") != F.lit("header"), 1)).alias("rows_rejected"),
    )
    failed = F.col("rows_rejected") > F.lit(max_errors)
    return per_file.select(
        "file_name",
        "table_name",
        F.col("data_lines").cast("bigint"),
        F.when(failed, F.lit(0)).otherwise(F.col("data_lines") - F.col("rows_rejected")).cast("bigint").alias("rows_loaded"),
        F.col("rows_rejected").cast("bigint"),
        F.when(failed, F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
    )


def loaded_rows(classified: DataFrame, report: DataFrame, table: str) -> DataFrame:
    """Typed rows of ``table`` from the files that loaded."""
    loaded_files = report.where(
        (F.col("table_name") == F.lit(table)) & (F.col("status") == F.lit("loaded"))
    ).select("file_name")
    return typed_rows(classified, table).join(loaded_files, "file_name", "left_semi")
