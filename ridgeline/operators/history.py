"""Record history operators: newest record per key, version end dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], rank_col: str = "_rank"
) -> DataFrame:
    """Keep the first row per key under ``order_by``.

    The filter on ``row_number() = 1`` lets Catalyst insert a group limit
    below the shuffle, so each map task forwards at most one row per key: a
    key holding a large share of the rows is reduced before it moves.
    ``order_by`` must end in a total order (or in columns that make tied rows
    identical) for the result to be deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def derive_end_dates(
    df: DataFrame, keys: Sequence[str], start: str, tiebreak: Sequence[str], out: str
) -> DataFrame:
    """End each version the day before the next version's start.

    Versions are ordered per key by ``start`` then ``tiebreak``; the last
    version gets NULL (still current).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(start), *[F.col(c) for c in tiebreak])
    return df.withColumn(out, F.date_sub(F.lead(F.col(start)).over(w), 1))


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Versions that are still current: NULL end date."""
    return df.where(F.col(end_col).isNull())
