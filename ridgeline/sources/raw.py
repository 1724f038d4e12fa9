"""Readers for the delivered raw tables (one Parquet dataset per table)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.schemas import LANDED_SALES_SCHEMA, RAW_SCHEMAS

# Rows of sales that one task aggregates.
LINES_PER_TASK = 500_000


def raw_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def file_versions(spark: SparkSession, path: str) -> str:
    """The files under ``path`` with their sizes and times of change, in short."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
    seen = []
    while found.hasNext():
        f = found.next()
        seen.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()


def read_raw(spark: SparkSession, source_dir: str, table: str, *, landed: bool = False) -> DataFrame:
    """Read one raw table with its declared columns and types.

    Only the declared columns are selected, so the scan reads no others.
    ``landed`` keeps the sales table's ``landed_at`` column.
    """
    schema = LANDED_SALES_SCHEMA if (landed and table == "crm_sales_details") else RAW_SCHEMAS[table]
    df = spark.read.parquet(raw_path(source_dir, table))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spread(df: DataFrame, most: int = LINES_PER_TASK) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores, or
    splits of more than ``most`` rows on average.

    A table delivered as one large unsplittable file (a single row group)
    would otherwise run every map-side step in one task. Large splits would fill a
    task's memory with partial sums: those of orders grow with the split's rows.
    Equal rows stay together, so no split is sorted to spread it.
    """
    splits = df.rdd.getNumPartitions()
    needed = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // most))
    return df.repartition(needed, *df.columns) if splits < needed else df


def read_extract_lines(spark: SparkSession, source_dir: str, delivery: str = "extract_lines") -> DataFrame:
    """Read the raw text lines of delivered CSV extract files."""
    return spark.read.parquet(raw_path(source_dir, delivery)).select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"), "line"
    )
