"""Approximate aggregates with bounded memory.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna summaries (``percentile_approx``); both merge
partial sketches across tasks. Heavy hitters use mergeable Misra-Gries
summaries: every task keeps at most ``k`` counters (vectorised per Arrow
batch with pandas), summaries are summed and reduced again in Spark, and the
total amount subtracted bounds the error of every estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item string, count long, decrement long"


def misra_gries_partitions(k: int):
    """A ``mapInPandas`` function emitting one Misra-Gries summary per task.

    Each summary row is ``(item, count, decrement)``; one extra row with a
    NULL item carries the task's row count and total decrement. The function
    is self-contained so it ships to Python workers by value.
    """

    def summarize(batches):
        import pandas as pd

        def reduce_to_k(counts):
            # Subtract the (k+1)-th largest count from all and drop those at
            # zero, leaving at most k counters.
            if len(counts) <= k:
                return counts, 0
            cut = int(counts.nlargest(k + 1).iloc[-1])
            reduced = counts - cut
            return reduced[reduced > 0], cut

        summary = pd.Series(dtype="int64")
        decrement = 0
        rows = 0
        for batch in batches:
            items = batch["item"].dropna()
            rows += len(items)
            merged = summary.add(items.value_counts(), fill_value=0).astype("int64")
            summary, cut = reduce_to_k(merged)
            decrement += cut
        out = pd.DataFrame({"item": summary.index.astype(str), "count": summary.values, "decrement": 0})
        total = pd.DataFrame({"item": [None], "count": [rows], "decrement": [decrement]})
        yield pd.concat([out, total], ignore_index=True)

    return summarize


def heavy_hitters(items: Column, df: DataFrame, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Items whose estimated share of non-NULL rows is at least ``share``.

    Estimates are Misra-Gries counts plus the total decrement, so they never
    undercount and overcount by at most N / (k + 1): every item at or above
    the share appears, none below half of it when N / (k + 1) <= share / 2 * N.
    Returns ``item, lines_estimate, share_estimate``.
    """
    summaries = df.select(items.alias("item")).mapInPandas(misra_gries_partitions(k), SUMMARY_SCHEMA)
    totals = summaries.where(F.col("item").isNull())
    n_rows = totals.agg(F.sum("count")).scalar()
    task_decrement = totals.agg(F.sum("decrement")).scalar()
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("count").alias("count"))
    # Final reduction to k counters: the (k+1)-th largest merged count, taken
    # with a bounded top-k.
    cut = merged.orderBy(F.desc("count")).limit(k + 1).agg(
        F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0))
    ).scalar()
    decrement = F.coalesce(task_decrement, F.lit(0)) + cut
    estimate = (F.col("count") - cut + decrement).cast("bigint")
    return (
        merged.where(F.col("count") > cut)
        .select("item", estimate.alias("lines_estimate"))
        .withColumn("share_estimate", F.col("lines_estimate") / n_rows.cast("double"))
        .where(F.col("share_estimate") >= share)
    )


def approx_distinct_per(df: DataFrame, group: Column, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value`` per group (HyperLogLog++, relative
    standard deviation ``rsd``) with the exact row count."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(value, rsd).cast("double").alias("customers_estimate"),
    )


def approx_quantiles_per(
    df: DataFrame, group: Column, value: str, probs: list[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ``value`` per group (rank error at most
    1/accuracy of the group size) with the exact row count."""
    q = F.percentile_approx(value, probs, accuracy)
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
