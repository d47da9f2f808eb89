"""Structured Streaming jobs over incident rows landing as Parquet files.

Each job reads a landing folder with ``readStream``, keeps its progress in a
checkpoint folder on shared storage and writes to tables there, so a stopped
job restarts where it left off: files already committed are not read again and
state (counts, current rows) survives. Sinks are idempotent per micro-batch,
so a batch replayed after a failure changes nothing twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions import label_from_flag, normalize_category
from blotter.operators.cleaning import prepare_incidents
from blotter.operators.figures import first_landed
from blotter.operators.hotspots import beat_bursts
from blotter.operators.models import FITTED_COLUMNS, SCORED_COLUMNS, feature_scores
from blotter.operators.quality import current_incidents
from blotter.streaming.tables import BATCH, append_changes, compact_changes, read_changes

# Landing schema of incident rows.
INCIDENT_SCHEMA = (
    "id bigint, case_number string, date_raw string, block string, iucr string, primary_type string, "
    "description string, location_description string, arrest string, domestic string, beat string, "
    "district string, year string, updated_on timestamp_ntz, ingested_at timestamp_ntz"
)



def landing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Incident rows as they land in a folder of Parquet files, oldest files first."""
    reader = spark.readStream.schema(INCIDENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing)


def _run(query: StreamingQuery, timeout: float | None) -> StreamingQuery:
    """Wait for a stream to read all that has landed; stop it and fail when time runs out."""
    ended = query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    if timeout is not None and not ended:
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout} seconds; start it again to continue")
    return query


# ---------------------------------------------------------------- upserts


def start_upsert_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the streaming merge of landing rows into the current table keyed by id.

    Each micro-batch is merged per id and written to its own folder of the
    table's change log, so a batch costs its own size however large the table
    has grown. The current row of an id is the one with the latest
    ``updated_on`` over all batches, so a late or repeated delivery never rolls
    a record back.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_changes(table, batch, batch_id, current_incidents)

    return (
        landing_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_upsert_incidents(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Run the streaming merge over all landed files, compact the table and return it."""
    _run(start_upsert_stream(spark, landing, table, checkpoint, files_per_batch), timeout)
    compact_changes(spark, table, current_incidents)
    return current_table(spark, table)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The current incident table kept by the streaming merge: one row per id."""
    return read_changes(spark, table, current_incidents)


# ---------------------------------------------------------------- category counts


def start_type_count_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the streaming category count; each batch rewrites the small counts table."""
    counts = (
        landing_stream(spark, landing, files_per_batch)
        .select(normalize_category("primary_type").alias("primary_type"))
        .groupBy("primary_type")
        .agg(F.count(F.lit(1)).alias("count"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over every category's running count; replacing
        # the table with it is idempotent for a replayed batch.
        batch.write.mode("overwrite").parquet(table)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_type_counts(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Run the streaming category count over all landed files and return the counts table."""
    _run(start_type_count_stream(spark, landing, table, checkpoint, files_per_batch), timeout)
    return spark.read.parquet(table)


# ---------------------------------------------------------------- landing-day monitor


def start_landing_day_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the landing monitor: rows and arrests per (landing day, id), kept as a change log.

    Each micro-batch is reduced to one row per (day, id) with its rows and
    arrests and written to its own folder of the log, so a batch costs its own
    size and a replayed batch replaces its folder with the same rows. Days need
    no watermark: a late row simply adds to its day when the report is read.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        day = F.date_trunc("day", F.col("ingested_at")).cast("timestamp_ntz")
        rows = batch.select(day.alias("window_start"), "id", F.lit(1).cast("bigint").alias("rows"), label_from_flag("arrest").alias("arrests"))
        append_changes(table, rows, batch_id, per_day_and_id)

    return (
        landing_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def per_day_and_id(rows: DataFrame) -> DataFrame:
    """Totals per landing day and id."""
    return rows.groupBy("window_start", "id").agg(F.sum("rows").alias("rows"), F.sum("arrests").cast("bigint").alias("arrests"))


def landing_day_report(spark: SparkSession, table: str) -> DataFrame:
    """Rows, arrests and distinct ids per landing day from the monitor's log."""
    per_id = read_changes(spark, table, per_day_and_id)
    return per_id.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("arrests").cast("bigint").alias("arrests"),
        F.count(F.lit(1)).alias("distinct_ids"),
    )


def landing_day_counts(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Run the landing monitor over all landed files, compact its log and return the per-day report."""
    _run(start_landing_day_stream(spark, landing, table, checkpoint, files_per_batch), timeout)
    compact_changes(spark, table, per_day_and_id)
    return landing_day_report(spark, table)


# ---------------------------------------------------------------- bursts


def stream_beat_bursts(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Bursts of incidents per beat as of all landed files, and late incidents, counted apart.

    The stream keeps the first landed row of every incident in a change log at
    ``{table}/incidents`` and writes the bursts to ``{table}/bursts``. It sets no watermark:
    times of occurrence are typed by hand, and one in the future would make all others late.
    """

    def first(rows: DataFrame) -> DataFrame:
        return first_landed(rows, "updated_on", "beat", "date_raw")

    log, bursts = f"{table}/incidents", f"{table}/bursts"
    query = (
        landing_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: append_changes(log, batch, batch_id, first))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query, timeout)
    compact_changes(spark, log, first)
    beat_bursts(read_changes(spark, log, first)).write.mode("overwrite").parquet(bursts)
    return spark.read.parquet(bursts)


# ---------------------------------------------------------------- scoring


def stream_score_incidents(
    spark: SparkSession, landing: str, model: str, table: str, checkpoint: str, files_per_batch: int | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Score incidents for arrest as they land, with the model saved at ``model``.

    Each micro-batch writes its scores to its own folder of the table, so a replayed batch
    scores no row twice. In a batch, the model scores each distinct combination of features
    once, and the rows look their scores up. Rows whose category or domestic flag the model never saw are left
    out. Returns the table: id, ingested_at, label, score and prediction.
    """
    fitted = PipelineModel.load(model)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Both are read twice. Once counted, the scores have a known size, so that few are broadcast to the rows.
        prepared = prepare_incidents(batch, keep=("ingested_at",)).select("id", "ingested_at", *FITTED_COLUMNS)
        prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
        scores = feature_scores(fitted, prepared).persist(StorageLevel.MEMORY_AND_DISK)

        def scored(rows: DataFrame) -> DataFrame:
            found = rows.join(scores, list(SCORED_COLUMNS)).select("id", "ingested_at", "label", "score")
            return found.withColumn("prediction", (F.col("score") > 0.5).cast("double"))

        try:
            scores.count()
            append_changes(table, prepared, batch_id, scored)
        finally:
            scores.unpersist()
            prepared.unpersist()

    query = (
        landing_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query, timeout)
    return spark.read.parquet(table).drop(BATCH)


# DuckDB text of the landing monitor's final report.
LANDING_DAY_COUNTS_SQL = """
SELECT CAST(date_trunc('day', ingested_at) AS TIMESTAMP) AS window_start, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE lower(arrest) IN ('true', '1', 'yes')) AS arrests,
       COUNT(DISTINCT id) AS distinct_ids
FROM incidents GROUP BY 1
"""
