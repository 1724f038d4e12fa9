"""Structured Streaming jobs over the landing stream of order lines.

Each job reads landed sales files as a stream, keeps its progress in a
checkpoint folder, and writes to a sink that tolerates restarts: the file
sink commits each micro-batch exactly once, and ``foreachBatch`` sinks
give each try of a batch a folder of its own, of which readers take the finished
one, so replaying a batch after a stop neither loses nor doubles rows. ``trigger_once`` drains what has landed and stops
(``availableNow``), which is how a scheduler runs them; leave it off to run
continuously.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ridgeline.plans.silver import SALES_COLUMNS, silver_sales_columns
from ridgeline.plans.quality import landed_late
from ridgeline.schemas import LANDED_SALES_SCHEMA


def landing_stream(
    spark: SparkSession, source: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed order lines (raw columns plus ``landed_at``) as a stream.

    ``source`` is the landing folder, or a single landed file; ``file_glob`` picks
    the files in it that belong to the stream (all files when unset).
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        # Spark streams folders only.
        source, file_glob = path.getParent().toString(), path.getName()
    reader = spark.readStream.schema(LANDED_SALES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, trigger_once: bool) -> None:
    query = (writer.trigger(availableNow=True) if trigger_once else writer).start()
    if trigger_once:
        query.awaitTermination()
        if query.exception():
            raise query.exception()


def silver_sales_stream(stream: DataFrame) -> DataFrame:
    """The silver cleaning rules applied to each arriving line, plus ``landed_at``."""
    return stream.select(*silver_sales_columns(), "landed_at")


def streaming_silver_sales(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    *,
    table: str | None = None,
    file_glob: str | None = None,
    trigger_once: bool = True,
) -> DataFrame:
    """Clean lines as they land and append them to a Parquet sink.

    The file sink with a checkpoint commits every micro-batch exactly once. With
    ``table``, the sink is that table of the session catalog. Returns the sink.
    """
    cleaned = silver_sales_stream(landing_stream(spark, source, file_glob))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .option("path", sink)
    )
    _run(writer, trigger_once)
    # Before the first line lands, the sink holds no file that tells its columns.
    rows = spark.read.schema(cleaned.schema).parquet(sink)
    if table:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{sink}'")
        spark.catalog.refreshTable(table)
        return spark.table(table)
    return rows


# Two hashes name a line, so that no two of very many lines are taken for one.
DEDUP_STATE = T.StructType([T.StructField(n, T.ArrayType(T.LongType())) for n in ("first_hash", "second_hash", "kept_us")])
# Hash buckets of line identities; each bucket's state is one row. More buckets
# hold more lines for the same memory of a task.
DEDUP_BUCKETS = 1024


def _first_arrivals(max_redelivery_days: int, watermark_us: int):
    """A stateful function over one hash bucket of lines. State maps each line to
    when its last kept copy landed, until a next copy would be kept anyway.
    Self-contained so it ships to Python workers by value."""
    window_us = max_redelivery_days * 86_400 * 1_000_000

    def keep(key, batches, state):
        import numpy as np
        import pandas as pd

        frames = [f for f in batches if len(f)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True).sort_values("landed_at", kind="stable").reset_index(drop=True)
        # Timestamps arrive naive in the session time zone, which is UTC.
        landed = rows["landed_at"].astype("datetime64[us]").astype("int64").to_numpy()
        lines = pd.MultiIndex.from_arrays([rows["_line"], rows["_check"]])
        known = dict(zip(zip(*state.get[:2]), state.get[2])) if state.exists else {}
        # Most lines land once and are new.
        kept = ~lines.duplicated(keep=False)
        if known:
            kept &= ~lines.isin(list(known))
        last = dict(zip(lines[kept], landed[kept].tolist()))
        for at in np.flatnonzero(~kept):
            line = lines[at]
            before = last.get(line, known.get(line))
            if before is None or landed[at] - before > window_us:
                kept[at] = True
                last[line] = int(landed[at])
        horizon = landed.max() - watermark_us - window_us
        held = {line: us for line, us in (known | last).items() if us >= horizon}
        state.update(([int(a) for a, _ in held], [int(b) for _, b in held], list(held.values())))
        if kept.any():
            yield rows[kept].drop(columns=["_line", "_check", "_bucket"])

    return keep


def line_hashes() -> tuple[Column, Column]:
    """Two hashes of a line's nine columns that also tell which of them are NULL."""
    missing = [F.col(c).isNull() for c in SALES_COLUMNS]
    return F.xxhash64(*SALES_COLUMNS, *missing), F.xxhash64(*missing, *reversed(SALES_COLUMNS))


def streaming_sales_dedup(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_redelivery_days: int = 30,
    buckets: int = DEDUP_BUCKETS,
    trigger_once: bool = True,
) -> DataFrame:
    """Drop repeated and re-delivered lines, keeping the first arrival.

    Copies are lines equal in all nine raw columns (NULLs equal, text exact). A copy
    that lands at most ``max_redelivery_days`` after the line's last kept copy is
    dropped; a later one is kept as its own row. Dropped copies don't extend the
    time. Lines are grouped into hash buckets, so the Python step runs once per
    bucket and micro-batch, and each bucket's state keeps only lines whose time is
    still running.
    """
    line, check = line_hashes()
    stream = landing_stream(spark, source, file_glob, max_files_per_trigger).select(
        "*", line.alias("_line"), check.alias("_check"), F.pmod(line, F.lit(buckets)).alias("_bucket")
    )
    output = T.StructType(LANDED_SALES_SCHEMA.fields)
    deduped = stream.groupBy("_bucket").applyInPandasWithState(
        _first_arrivals(max_redelivery_days, watermark_us=3_600 * 1_000_000),
        output,
        DEDUP_STATE,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    writer = (
        deduped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .option("path", sink)
    )
    _run(writer, trigger_once)
    return spark.read.schema(output).parquet(sink)


def daily_revenue(lines: DataFrame, lateness_hours: int = 72) -> DataFrame:
    """Per order date of landed raw lines: on-time lines and revenue, and late lines."""
    cleaned = silver_sales_stream(lines).where(F.col("sls_order_dt").isNotNull())
    late = landed_late(F.col("sls_order_dt"), F.col("landed_at"), lateness_hours)
    return cleaned.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.when(~late, 1)).alias("lines"),
        F.sum(F.when(~late, F.col("sls_sales"))).cast("bigint").alias("revenue"),
        F.count(F.when(late, 1)).alias("late_lines"),
    )


def _summed(days: DataFrame) -> DataFrame:
    return days.groupBy("order_date").agg(*(F.sum(c).cast("bigint").alias(c) for c in ("lines", "revenue", "late_lines")))


def _finished(spark: SparkSession, path: str, batch: int | str = "*") -> list[str]:
    """The folders under ``path`` that hold the whole result of a batch, or of any."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{batch}-*/_SUCCESS")
    done = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return [f.getPath().getParent().toString() for f in done or ()]


def _write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Store a batch's rows in a folder of their own, unless an earlier try finished that."""
    if not _finished(rows.sparkSession, path, batch):
        rows.withColumn("batch", F.lit(batch).cast("bigint")).write.parquet(f"{path}/{batch}-{uuid.uuid4().hex}")


DAILY_SCHEMA = "order_date date, lines bigint, revenue bigint, late_lines bigint, landed timestamp, batch bigint"


def streaming_daily_revenue(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness_hours: int = 72,
    trigger_once: bool = True,
) -> DataFrame:
    """Daily revenue by order date from the landing stream.

    A day is open until a line has landed after its lateness limit. It is then
    written to ``<sink>/final`` once, and no later batch touches that row. Lines that
    land for such a day afterwards add a row of their own, so they are still
    counted. ``<sink>/open`` holds the sums of the open days after each batch, with
    the latest landing so far. Both are written by batch from the sums of the batch
    before. A batch that is repeated after a stop writes only what isn't finished.

    Returns the sums per day of all final rows and of the days that are still open.
    """
    final, still_open = f"{sink}/final", f"{sink}/open"

    def stored(path: str, batch: int | str = "*") -> DataFrame:
        return spark.read.schema(DAILY_SCHEMA).parquet(*_finished(spark, path, batch))

    def publish(lines: DataFrame, number: int) -> None:
        lines = lines.persist()
        days = daily_revenue(lines, lateness_hours)
        landed = lines.agg(F.max("landed_at")).first()[0]
        if number > 0:
            before = stored(still_open, number - 1)
            earlier = before.agg(F.max("landed")).first()[0]
            landed = max((t for t in (landed, earlier) if t is not None), default=None)
            days = _summed(days.union(before.where("order_date is not null").select(days.columns)))
        closed = F.coalesce(landed_late(F.col("order_date"), F.lit(landed).cast("timestamp"), lateness_hours), F.lit(False))
        days = days.withColumn("closed", closed).persist()
        _write_batch(days.where("closed").drop("closed"), final, number)
        # The row without a day keeps the latest landing when no day is open.
        clock = spark.range(1).select(*(F.lit(None).alias(c) for c in ("order_date", "lines", "revenue", "late_lines")))
        rest = days.where("not closed").drop("closed").union(clock).withColumn("landed", F.lit(landed).cast("timestamp"))
        _write_batch(rest.coalesce(1), still_open, number)
        days.unpersist()
        lines.unpersist()

    writer = (
        landing_stream(spark, source, file_glob, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    _run(writer, trigger_once)
    days = stored(still_open)
    last = days.agg(F.max("batch")).first()[0]
    rows = stored(final).union(days.where(F.col("batch") == last))
    return _summed(rows.where("order_date is not null"))
