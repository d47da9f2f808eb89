"""Exact deduplication of texts as they arrive, with state that never expires.

A stream keeps one entry per distinct digest in a state store on disk: how many rows
had it, and the id and place of the row that stays. Which rows are copies is then
settled on the texts themselves: rows that share a digest are compared byte by byte
with each other, so that no text is lost to a chance match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import BROADCAST_MAX_ROWS, materialise_small
from blotter.session import shared_dir

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    f"{ROCKSDB}.changelogCheckpointing.enabled": "true",
    # Many small stores would each reserve several megabytes of disk.
    f"{ROCKSDB}.allowFAllocate": "false",
    f"{ROCKSDB}.boundedMemoryUsage": "true",
    f"{ROCKSDB}.maxMemoryUsageMB": "256",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def with_places(files: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Rows of Parquet files with the digest of their text and their place: file and row."""
    text = F.coalesce("text", F.lit(""))
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
    return files.select("doc_id", text.alias("text"), digest(text).alias("digest"), place)


def track_texts(spark: SparkSession, source: str, store: str, bytes_per_batch: int = 100 << 30, digest: Callable[[Column], Column] = sha256) -> None:
    """Take in the files that have arrived in ``source`` since the last call.

    ``store`` keeps the progress, the state and one row per digest that a batch has
    changed. A stopped run goes on where it was, and a repeated batch replaces its rows.
    """
    shared_dir(spark)
    earlier = {name: spark.conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        schema = spark.read.parquet(source).select("doc_id", "text").schema
        files = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
        # As a pattern, the path may also name a single file.
        files = files.parquet(f"{source}{{}}")
        first = F.struct("doc_id", "place")
        entries = with_places(files, digest).groupBy("digest").agg(F.count(F.lit(1)).alias("rows"), F.max(first).alias("stays"))

        def keep(batch: DataFrame, number: int) -> None:
            batch.write.mode("overwrite").parquet(f"{store}/entries/batch={number}")

        stream = entries.writeStream.outputMode("update").option("checkpointLocation", f"{store}/progress")
        stream.foreachBatch(keep).trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in earlier.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def known_texts(spark: SparkSession, store: str) -> DataFrame:
    """The latest entry of every digest: how many ``rows`` had it and which one ``stays``."""
    entries = spark.read.parquet(f"{store}/entries")
    latest = entries.groupBy("digest").agg(F.max(F.struct("rows", "stays")).alias("entry"))
    return latest.select("digest", "entry.rows", "entry.stays")


def find_copies(spark: SparkSession, source: str, store: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Every row of ``source``, whose files ``track_texts`` has taken in, with the row that stays.

    Of equal texts that is the row with the largest id, and of rows that also share the id
    the last one in the files. Null and empty texts are equal. Rows without an id give way
    to all others. Columns: ``doc_id``, ``digest``, ``keep_id``, ``group_size``, ``kept``.
    """
    rows, known = with_places(spark.read.parquet(source), digest), known_texts(spark, store)
    single = known.where("rows = 1").select("stays.doc_id", "digest", "rows", "stays", F.col("stays.place").alias("place"))
    shared = rows.join(known.where("rows > 1"), "digest").select(single.columns)

    # Copies of a text become one row before they leave their task. A digest that is left
    # with several texts says nothing about its rows, so those are grouped by the text itself.
    texts = rows.select("digest", "text").distinct().groupBy("digest").agg(F.count(F.lit(1)).alias("texts"))
    mixed, count = materialise_small(texts.where("texts > 1").select("digest"))
    mixed = F.broadcast(mixed) if count <= BROADCAST_MAX_ROWS else mixed
    apart = rows.join(mixed, "digest", "left_semi")
    groups = apart.groupBy("digest", "text").agg(F.count(F.lit(1)).alias("rows"), F.max(F.struct("doc_id", "place")).alias("stays"))
    apart = apart.join(groups, ["digest", "text"]).select(single.columns)

    found = single.unionByName(shared.join(mixed, "digest", "left_anti")).unionByName(apart)
    kept = (F.col("place") == F.col("stays.place")).alias("kept")
    return found.select("doc_id", "digest", F.col("stays.doc_id").alias("keep_id"), F.col("rows").alias("group_size"), kept)
