"""Prepare a document table for language-model training.

Each stage takes what the one before it kept, and is written before the next one reads
it. All stages but the last return the columns of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.latent import find_benchmark_passages
from blotter.llm.near_dup import near_duplicates
from blotter.llm.packing import pack_documents
from blotter.llm.quality_rules import quality_report
from blotter.llm.secret_scan import redact_secrets
from blotter.session import remove_folder, run_folder
from blotter.sources.tables import read_table


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Texts under a key of their own, as document ids may be missing or repeated.

    Rows with the same id and text share a key, and so the decision about them.
    """
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", "lang")


def with_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join of whole documents with the keys in the only column of ``keys``."""
    keys = keys.toDF("key")
    return docs.join(keys, F.xxhash64(docs["doc_id"], docs["text"]) == keys["key"], how)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules; those without text don't."""
    return with_keys(docs, quality_report(keyed_texts(docs)).where("kept").select("doc_id"), "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest id, if any has one.

    Of repeated rows one stays. Documents without words are no duplicates of each other.
    """
    found = near_duplicates(keyed_texts(docs)).select(F.col("doc_id").alias("key"), "component_id").distinct()
    named = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(F.col("doc_id").isNull(), "doc_id").alias("name"))
    first = found.join(named, "key").groupBy("component_id").agg(F.min_by("key", F.struct("name", "key")).alias("key"))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("doc"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items; those without text hold none."""
    leaks = find_benchmark_passages(keyed_texts(docs), read_table(spark, data_dir, "benchmark"))
    return with_keys(docs, leaks.select("doc_id"), "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind; null and empty texts stay as they are."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences.

    Each row is packed for itself, repeated or not; a null or empty text is one end token.
    """
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table and return the packed sequences.

    What a stage has written is deleted once the next one is done.
    """
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_folder(spark, f"{folder}/{number - 1}")
    return docs
