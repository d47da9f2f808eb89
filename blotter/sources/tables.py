"""Readers for the incident tables.

Each reader selects only the columns its callers use, so Parquet scans prune
columns and take pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import table_path

# Columns of the raw incident export as the jobs receive it.
INCIDENT_COLUMNS = (
    "id",
    "case_number",
    "date_raw",
    "block",
    "iucr",
    "primary_type",
    "description",
    "location_description",
    "arrest",
    "domestic",
    "beat",
    "district",
    "year",
    "updated_on",
    "ingested_at",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw incident export: one row per delivered record, text fields as delivered."""
    return read_table(spark, data_dir, "incidents")


def read_placed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw incident export with ``row_place``, the file and position of each row.

    It tells copies of a row apart, so that each can be drawn for itself.
    """
    place = F.struct("_metadata.file_name", "_metadata.row_index").alias("row_place")
    return read_incidents(spark, data_dir).select("*", place)


def read_incident_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV export files as ``(file_name, line_no, line)`` rows."""
    return read_table(spark, data_dir, "incident_lines").select("file_name", "line_no", "line")


def read_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapper output lines ``(task, line)`` for the sum reducer."""
    return read_table(spark, data_dir, "count_lines").select("task", "line")


def read_model_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier settings, one row per model."""
    return read_table(spark, data_dir, "model_configs")
