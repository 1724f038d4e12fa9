"""Numbers, ranks and running sums over the order of a whole table.

``row_number()`` over an unpartitioned window moves the table to one task. Here
Spark's range partitioning splits the order into parts, each part is numbered on
its own, and the totals of the parts before it are added. The plan is the same at
every size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.scratch import Scratch


def ordered_prefix(
    df: DataFrame,
    keys: Sequence[tuple[str, bool]],
    *,
    row_number: str | None = None,
    rank: str | None = None,
    running_sums: dict[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Global row numbers, ranks and running sums over a total order, in parallel.

    ``keys`` lists ``(column, ascending)``; NULLs sort first, strings in
    binary order, and descending keys must be numeric. Outputs:

    * ``row_number``: 1..N in that order (rows equal in every key get
      consecutive numbers in arbitrary order);
    * ``rank``: 1 + rows strictly before (ties share a rank);
    * ``running_sums``: ``{out: column}``, the sum of ``column`` over this
      row and all rows before it in row-number order.

    Rows with equal keys share a part, so order by enough columns to tell most
    rows apart. The parts are stored, so that numbers stay fixed when the result is
    read again. ``partitions`` sets their number (default: Spark's).
    """
    sums = running_sums or {}
    names = [f"_sort{i}" for i in range(len(keys))]
    order = [F.asc_nulls_first(n) for n in names]
    rows = df.select("*", *((F.col(c) if up else -F.col(c)).alias(n) for (c, up), n in zip(keys, names)))
    split = rows.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order)
    # The place grows by one from row to row within a part.
    parts = Scratch(df.sparkSession).store(
        split.withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id())
    )
    # One row per part: a small window.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("_part").agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"), *(F.sum(c).alias(f"_t_{out}") for out, c in sums.items())
    )
    offsets = totals.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        *(F.sum(f"_t_{out}").over(before).alias(f"_o_{out}") for out in sums),
    )
    result = parts.join(offsets, "_part")
    added = []
    if row_number:
        added.append((F.col("_before") + F.col("_place") - F.col("_first") + 1).cast("bigint").alias(row_number))
    if rank:
        added.append((F.col("_before") + F.rank().over(Window.partitionBy("_part").orderBy(*order))).cast("bigint").alias(rank))
    running = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for out, c in sums.items():
        here, earlier = F.sum(c).over(running), F.col(f"_o_{out}")
        added.append(F.coalesce(here + earlier, here, earlier).alias(out))
    return result.select(*df.columns, *added)


def assign_dense_key(df: DataFrame, order_cols: Sequence[str], out: str, *, partitions: int | None = None) -> DataFrame:
    """Add ``out`` numbering all rows 1..N by ``order_cols`` ascending, NULLs first.

    Strings sort in binary order. Rows equal in every order column receive
    consecutive keys in arbitrary order, so order by all columns that can
    tell rows apart.
    """
    return ordered_prefix(df, [(c, True) for c in order_cols], row_number=out, partitions=partitions)


def rows_below(df: DataFrame, column: str, out: str, *, ascending: bool = True) -> DataFrame:
    """Add how many rows have a smaller (or, descending, larger) ``column``.

    Rows are counted per distinct value first, so many equal values stay cheap.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    upto = ordered_prefix(counts, [(column, ascending)], running_sums={"_upto": "_rows"})
    values = upto.select(F.col(column).alias("_value"), (F.col("_upto") - F.col("_rows")).alias(out))
    return df.join(values, df[column].eqNullSafe(values["_value"]), "left").drop("_value")
