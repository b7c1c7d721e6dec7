"""Corpus jobs over a folder of Parquet tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os
import uuid
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import byte_bpe, byte_dedup, embedding_dedup, line_dedup, mixing, near_dedup, packing, ppm_scoring, quality_rules, substring_dedup, warc
from meterline.llm.components import settle
from meterline.session import work_root
from meterline.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), width=4, threshold=Fraction(4, 5))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many words as the corpus has, with sources evened out to 95 % of the largest entropy."""
    documents = read_table(spark, tables_dir, "documents")
    total = documents.agg(F.sum(mixing.word_count())).first()[0]
    return mixing.mixture(documents, mixing.word_count(), budget=total, entropy=0.95)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict."""
    rows = quality_rules.ledger(read_table(spark, tables_dir, "documents"))
    return rows.withColumns({"base_failed": quality_rules.rejected("base"), "kept": ~quality_rules.rejected("2")})


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return line_dedup.dedup_lines(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing every 50-word passage of an earlier document leaves of each one."""
    rows = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"), width=50)
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "spans")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.98)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as the archives written for it return it."""
    folder = f"{work_root(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_pages(read_table(spark, tables_dir, "pages"), folder, date="2025-01-01T00:00:00Z")
    captures = settle(warc.read_captures(spark, folder).select(
        warc.metadata_field("page-id").alias("page_id"),
        F.coalesce("response.payload_bytes", warc.metadata_field("payload-length")).alias("payload_bytes"),
        F.coalesce("response.payload_sha1", F.substring("response.payload_digest", 6, 40)).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"), "response.record_id", F.col("response.refers_to").alias("origin")))
    origins = captures.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("record_id").alias("origin"))
    return captures.drop("record_id").join(origins, "origin", "left").drop("origin")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model that a seventh of the documents are held out of."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return ppm_scoring.score(documents, held_out)


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing every 50-byte string of an earlier document leaves of each one."""
    rows = byte_dedup.remove_repeated_bytes(read_table(spark, tables_dir, "documents"), width=50)
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))


def byte_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids under a byte-level vocabulary, and the bytes that they decode to, as digests."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = byte_bpe.encode(read_table(spark, tables_dir, "documents"), ranks, decoded=True)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("content", 256).alias("decoded_sha256"))
