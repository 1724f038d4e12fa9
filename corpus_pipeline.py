"""Turn raw documents into packed training sequences, in four stages.

Each stage takes the documents that the one before it kept and returns a
DataFrame. All but the last return the columns of ``documents``. Results are
written to Parquet between stages, so a stage can be repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import bpe, near_duplicates, packing, quality, substrings
from ridgeline.operators.scratch import Scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, unchanged."""
    seen = quality.with_signals(docs)
    model = quality.fit(Scratch(spark).store(seen.select("signals")))
    return quality.with_verdict(seen, model).where("kept").select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest
    id, or any one if none has an id. Ids may repeat or be null. Documents
    without words are in no group and stay."""
    # The keys are stored, since they could differ if they were computed again.
    keyed = Scratch(spark).store(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    groups = near_duplicates.near_duplicates(keyed.select(F.col("row").alias("doc_id"), "doc.text"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(keyed.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return keyed.join(kept, "row", "left_semi").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur elsewhere
    too. A document that loses words has its others joined by single spaces;
    one that loses all its words is dropped."""
    cut = substrings.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length("kept_text").cast(kind)).otherwise(F.col("n_chars"))
    return cut.select(*(changed.get(c, F.col(c)).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 4096 ids, as the pieces of documents they consist of."""
    return packing.pack(docs, bpe.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
