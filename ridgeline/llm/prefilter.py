"""Leave rows out of a shuffle that a join would not match anyway.

A join of whole texts with a short list of keys shuffles every text. Marking
the keys in a bitmap of fixed size first and dropping the texts without a mark
where they are read leaves little to shuffle. A marked text may still find no
key in the join, so results never depend on the bitmap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26
SLOT = "_slot"


def _slot(columns: tuple[str, ...]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(1 << BITS))


class Marks:
    """A bitmap of 8 MB with one bit for each key's hash."""

    def __init__(self, keys: DataFrame, *columns: str):
        slots = keys.select(_slot(columns).alias("slot"))
        one = F.expr("shiftleft(1L, CAST(slot % 64 AS INT))")
        rows = slots.groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(one).alias("bits")).toPandas()
        bitmap = np.zeros(1 << (BITS - 6), np.int64)
        bitmap[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
        self.shared = keys.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def split(self, rows: DataFrame, *columns: str, marked: bool = True) -> DataFrame:
        """The rows whose key is marked, or those whose key is not."""
        return slotted(rows, *columns).mapInArrow(self.picked(marked), rows.schema)

    def picked(self, marked: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """What ``split`` does to the batches of ``slotted`` rows."""
        shared = self.shared

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slot = batch.column(SLOT).to_numpy()
                found = (shared.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1
                kept = batch.select([n for n in batch.schema.names if n != SLOT]).filter(pa.array(found.astype(bool) == marked))
                if kept.num_rows:
                    yield kept

        return run


def slotted(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the place of their key in a bitmap."""
    return rows.withColumn(SLOT, _slot(columns))
