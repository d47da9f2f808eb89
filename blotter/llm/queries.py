"""Corpus jobs over a data folder, one function of (session, folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.brown import score_texts
from blotter.llm.chat import format_conversations
from blotter.llm.exact_dedup import find_copies, track_texts
from blotter.llm.latent import find_benchmark_passages
from blotter.llm.near_dup import near_duplicates
from blotter.llm.packing import pack_documents
from blotter.llm.quality_rules import quality_report
from blotter.llm.ranking import rank_quality
from blotter.llm.secret_scan import KINDS, scan_secrets
from blotter.llm.token_store import read_tokens, write_tokens
from blotter.llm.warc_store import archive_round_trip
from blotter.session import run_folder, table_path
from blotter.sources.tables import read_table


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations as training texts, without logs that a longer one continues."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(3, 1))
    scores = rank_quality(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the 2048-token training sequences."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a class-based model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_texts(docs, docs.where(~held_out(7, 2)))
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that give away benchmark items, and which."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def span_list(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, comma-separated."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: plain ones by kind, and all with those in encoded layers."""

    def number(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = scan_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *(number(kind) for kind in KINDS), F.sha2(span_list("plain").cast("binary"), 256).alias("base_sha256"), span_list("spans").alias("spans")
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: three-word shingles, similarity 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, similarity=0.85)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report what the files hold for each."""
    folder = run_folder(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), folder, end_id=2)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive and report each record that is read back."""
    records = archive_round_trip(read_table(spark, data_dir, "pages"), run_folder(spark, "archive"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return quality_report(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    source, store = table_path(data_dir, "documents"), run_folder(spark, "texts")
    track_texts(spark, source, store)
    return find_copies(spark, source, store).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
