"""Keyed tables on shared storage that micro-batches and batch jobs write into.

Two layouts are offered:

* A **partitioned upsert table**: a Parquet folder partitioned by a column
  (a hash bucket of the key by default, or a caller's column such as a day).
  An upsert reads only the partitions its new rows touch, merges them, cuts the
  lineage with a reliable checkpoint (so the write does not read the files it
  replaces) and overwrites just those partitions. When rows of a batch share a
  partition value, as landing days do, a batch rewrites a small part of the table.
* A **change log**: each micro-batch writes its own rows, merged per key, into
  its own ``batch=<id>`` folder, and the current table is the merge of all
  batches on read. A batch then costs only its own size, whatever the size of
  the table, which suits keys spread evenly over every partition. Compaction
  merges the batches so far, so that readers need not do it again.

Every merge is idempotent, so re-applying a batch after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import shared_dir

BUCKET = "bucket"
BATCH = "batch"
# Spark's readers of the log pass over folders that start with an underscore.
COMPACTED = "_compacted"


def bucket_of(key_cols: list[str], buckets: int) -> Column:
    """Bucket number of a row's key."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets)).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    """True when the folder holds at least one ``column=`` partition."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return False
    return any(status.getPath().getName().startswith(f"{column}=") for status in fs.listStatus(hpath))


def upsert(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    key_cols: list[str],
    merge: Callable[[DataFrame], DataFrame],
    buckets: int = 16,
    partition: Callable[[], Column] | None = None,
) -> None:
    """Merge ``rows`` into the keyed table at ``path``, rewriting only touched partitions.

    ``merge`` turns the union of stored and new rows into one row per key.
    ``partition`` gives each row's partition value; by default a hash bucket of
    the key. The partition value must be a function of the key.
    """
    shared_dir(spark)

    def part() -> Column:
        return partition() if partition else bucket_of(key_cols, buckets)

    incoming = rows.withColumn(BUCKET, part())
    exists = _has_partitions(spark, path, BUCKET)
    if exists:
        # The distinct partition values of one batch are few (bounded by the
        # bucket count or the batch's landing days).
        touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
        if not touched:
            return
        stored = spark.read.parquet(path).filter(F.col(BUCKET).isin(touched))
        combined = stored.unionByName(incoming)
    else:
        combined = incoming
    merged = merge(combined.drop(BUCKET)).withColumn(BUCKET, part())
    if exists:
        # Materialise before overwriting: the new files must not depend on the
        # old ones. Only the touched partitions are materialised.
        merged = merged.checkpoint(eager=True)
    # Ranges of partition value and key: a task writes few partitions, and a hot
    # partition value is written by many tasks.
    spread = merged.repartitionByRange(BUCKET, *[F.col(c) for c in key_cols])
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a partitioned upsert table, without its partition column."""
    return spark.read.parquet(path).drop(BUCKET)


def append_changes(path: str, batch: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write one micro-batch, merged per key, to its own folder of the change log.

    Replaying the same batch id replaces that folder with the same rows.
    """
    merge(batch).write.mode("overwrite").parquet(f"{path}/{BATCH}={int(batch_id):012d}")


def _batches(spark: SparkSession, path: str, finished: bool = False) -> list[int]:
    """Numbers of the batches below a folder, ascending; ``finished`` leaves out partly written ones."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = [status.getPath() for status in fs.listStatus(hpath) if status.getPath().getName().startswith(f"{BATCH}=")]
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(int(p.getName().split("=")[1]) for p in found if not finished or fs.exists(done(p, "_SUCCESS")))


def _read_log(spark: SparkSession, path: str) -> tuple[DataFrame, bool]:
    """The compacted rows of a change log with all later batches, and whether there are such batches."""
    compacted = _batches(spark, f"{path}/{COMPACTED}", finished=True)
    if not compacted:
        return spark.read.parquet(path).drop(BATCH), True
    base = spark.read.parquet(f"{path}/{COMPACTED}/{BATCH}={compacted[-1]:012d}")
    if _batches(spark, path)[-1] == compacted[-1]:
        return base, False
    later = spark.read.parquet(path).where(F.col(BATCH) > compacted[-1]).drop(BATCH)
    return base.unionByName(later), True


def read_changes(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current table of a change log: compacted rows, merged per key with any later batches."""
    rows, unmerged = _read_log(spark, path)
    return merge(rows) if unmerged else rows


def compact_changes(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write the current table of a change log as rows of its own, one per key.

    Readers use them instead of the batches they came from, once they are complete; a
    compaction that was cut short is ignored and done again. Folders that are no longer
    read stay until the table's owner removes them.
    """
    batches = _batches(spark, path)
    rows, unmerged = _read_log(spark, path) if batches else (None, False)
    if unmerged:
        merge(rows).write.mode("overwrite").parquet(f"{path}/{COMPACTED}/{BATCH}={batches[-1]:012d}")
