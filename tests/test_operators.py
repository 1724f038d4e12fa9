"""Parallel dense keys, ranks and running sums equal their global-window
definitions, whatever the bucket count, and samples do not depend on how rows
are partitioned."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from ridgeline.operators.keys import assign_dense_key, ordered_prefix, rows_below
from ridgeline.sources.raw import spread

from comparison import as_bag


def _rows(spark):
    # Made-up rows with NULLs, ties and repeated values.
    data = [(i % 7 if i % 11 else None, f"k{i % 13}", i % 5) for i in range(400)]
    return spark.createDataFrame(data, "a int, b string, v int")


def test_dense_key_equals_global_row_number(spark):
    df = _rows(spark)
    for partitions in (1, 11):
        got = assign_dense_key(df, ["a", "b", "v"], "key", partitions=partitions)
        keys = sorted(r.key for r in got.collect())
        assert keys == list(range(1, 401))
        expected = df.withColumn(
            "key", F.row_number().over(Window.orderBy(F.asc_nulls_first("a"), F.asc_nulls_first("b"), "v"))
        )
        # Rows equal in every order column are interchangeable.
        assert as_bag(got.select("a", "b", "v", "key").collect()) == as_bag(expected.collect())


def test_rank_and_running_sum(spark):
    df = _rows(spark)
    for partitions in (1, 8):
        got = ordered_prefix(
            df.withColumn("id", F.monotonically_increasing_id()),
            [("v", False), ("id", True)],
            row_number="rn",
            running_sums={"cum": "v"},
            partitions=partitions,
        ).collect()
        ordered = sorted(got, key=lambda r: r.rn)
        running = 0
        for i, r in enumerate(ordered, start=1):
            running += r.v
            assert r.rn == i and r.cum == running
        ranked = ordered_prefix(df, [("v", True)], rank="rk", partitions=partitions).collect()
        values = [r.v for r in ranked]
        for r in ranked:
            assert r.rk == 1 + sum(1 for v in values if v < r.v)


def test_rows_below(spark):
    df = _rows(spark)
    values = [r.a for r in df.collect()]
    for r in rows_below(df, "a", "n").collect():
        smaller = 0 if r.a is None else sum(v is None or v < r.a for v in values)
        assert r.n == smaller
    assert {r.n for r in rows_below(df.where("a is not null"), "a", "n", ascending=False).where("a = 6").collect()} == {0}


def test_large_splits_are_spread_over_more_tasks(spark):
    rows = spark.range(4000, numPartitions=spark.sparkContext.defaultParallelism).selectExpr("id", "id % 7 AS n")
    made = spread(rows, most=50)
    assert made.rdd.getNumPartitions() == max(80, spark.sparkContext.defaultParallelism)
    assert max(made.rdd.glom().map(len).collect()) < 150
    assert sorted(map(tuple, made.collect())) == sorted(map(tuple, rows.collect()))
