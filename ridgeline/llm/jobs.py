"""One entry point per corpus job: ``job(spark, source_dir)`` reads the tables
it needs from ``source_dir`` and returns a digest of its operator's output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import (
    bpe, html_text, lm_scoring, near_duplicates, packing, personal_data, quality, substrings, urls, vectors, warc,
)
from ridgeline.operators.scratch import Scratch


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    pieces = packing.pack(_table(spark, source_dir, "documents"), bpe.tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the text
    that the ids decode to."""
    definition = bpe.tokenizer_file("byte_bpe_50k.json")
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, definition).drop("text")
    return bpe.decode(encoded, definition).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words that occur
    elsewhere too, and a digest of the words that stay."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 75% of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the quality rules see in each document, and whether it is kept."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    signals = Scratch(spark).store(quality.with_signals(docs).select("doc_id", "signals"))
    return quality.with_verdict(signals, quality.fit(signals)).select(
        "doc_id",
        *(F.col(f"signals.{n}") for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept", "quality",
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    root = warc.archive_folder(spark)
    warc.write_archives(_table(spark, source_dir, "pages"), root)
    return warc.read_archives(spark, root).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


# Hosts with paths whose pages are allowed or blocked.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages' URLs are allowed, by rule or by the URL models."""
    return urls.judge(_table(spark, source_dir, "pages"), URL_RULES)


def duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of at least 0.98."""
    return vectors.near_duplicates(_table(spark, source_dir, "embeddings"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract(_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_fluency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the words of each document fit their surroundings."""
    return lm_scoring.score(_table(spark, source_dir, "documents"))


def private_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where personal data lies in each document: counts and a digest of the plain
    forms, and all spans."""
    found = personal_data.find(_table(spark, source_dir, "documents").select("doc_id", "text"))
    plain = found.select("doc_id", "spans", F.filter("spans", lambda s: s["plain"]).alias("base"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return plain.select(
        "doc_id",
        *(count(kind) for kind in ("email", "ip", "card", "phone")),
        F.sha2(personal_data.listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"),
    )
