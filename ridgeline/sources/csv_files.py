"""Delivered CSV files read from a folder, each line with its file and position.

Spark splits large files and reads the parts in parallel, so no task sees a whole
file. Lines are first stored with the part that they come from and their order in
it. The line counts of the parts before then give each line's number in its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators.scratch import Scratch


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the CSV files under ``folder``: ``file_name`` (the last folder
    and the file, such as ``crm/cust_info_00001.csv``), ``line_no`` from 1 and
    ``line``, without its newline.

    Files may be UTF-8 of any size, in any number and order. A missing newline at
    the end changes nothing. A file without any line is not seen.
    """
    text = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder)
    )
    scratch = Scratch(spark)
    # The id grows along each part of a file, and by one from line to line.
    stored = scratch.store(
        text.select(
            F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)\z", 1).alias("file_name"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line"),
        )
    )
    parts = stored.groupBy("file_name", "part").agg(F.min("id").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("file_name", "part", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return stored.join(starts, ["file_name", "part"]).select("file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line")
