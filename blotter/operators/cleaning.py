"""The report-and-model cleaning policy, and the row-level views built on it.

``prepare_incidents`` is the typed table every report and model reads. It is a
single projection over the export, so Catalyst prunes the Parquet scan to the
eight source columns and fuses every expression into one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import (
    arrest_status,
    flag_category,
    hour_of_day,
    integer_value,
    label_from_flag,
    normalize_category,
    year_from_date_text,
)
from blotter.operators.sampling import bernoulli_sample

# Columns of the prepared table, in order.
PREPARED_COLUMNS = (
    "id",
    "primary_type",
    "location_description",
    "arrest",
    "domestic",
    "district",
    "year",
    "date_raw",
    "label",
    "domestic_str",
    "hour",
)

# Value that stands for a missing district or hour in model features.
SENTINEL = -1


def project_cast(raw: DataFrame) -> DataFrame:
    """Keep the seven analysis columns and the id; district and year become integers.

    Text columns are unchanged (no trimming, nulls stay null). District and year
    take the integer part of integer text, else null; out-of-range codes stay.
    """
    return raw.select(
        F.col("id").cast("bigint").alias("id"),
        "primary_type",
        "location_description",
        "arrest",
        "domestic",
        integer_value("district").alias("district"),
        integer_value("year").alias("year"),
        "date_raw",
    )


def prepare_incidents(
    raw: DataFrame, fraction: float = 1.0, seed: int = 42, keep: tuple[str, ...] = ("row_place",)
) -> DataFrame:
    """The prepared rows: casts, 0/1 label, lower-case domestic text, hour and sentinels.

    One row per input row; nothing is dropped. Missing district and hour become
    -1 so that the model features keep those rows; a missing year stays null.
    Columns named in ``keep`` stay where the input has them, by default the place of a
    row in the export.
    A ``fraction`` below 1 keeps a seeded Bernoulli sample of the prepared rows.
    """
    prepared = raw.select(
        F.col("id").cast("bigint").alias("id"),
        "primary_type",
        "location_description",
        "arrest",
        "domestic",
        F.coalesce(integer_value("district"), F.lit(SENTINEL)).alias("district"),
        integer_value("year").alias("year"),
        "date_raw",
        label_from_flag("arrest").alias("label"),
        flag_category("domestic").alias("domestic_str"),
        F.coalesce(hour_of_day("date_raw"), F.lit(SENTINEL)).alias("hour"),
        *[c for c in raw.columns if c in keep],
    )
    return prepared if fraction >= 1.0 else bernoulli_sample(prepared, fraction, seed)


def arrest_label(raw: DataFrame) -> DataFrame:
    """``id``, ``arrest`` and its 0/1 label."""
    return raw.select(F.col("id").cast("bigint").alias("id"), "arrest", label_from_flag("arrest").alias("label"))


def domestic_category(raw: DataFrame) -> DataFrame:
    """``id``, ``domestic`` and its lower-case category text."""
    return raw.select(
        F.col("id").cast("bigint").alias("id"), "domestic", flag_category("domestic").alias("domestic_str")
    )


def hour_column(raw: DataFrame) -> DataFrame:
    """``id``, ``date_raw`` and its written hour (null when unparsed)."""
    return raw.select(F.col("id").cast("bigint").alias("id"), "date_raw", hour_of_day("date_raw").alias("hour"))


def year_text_column(raw: DataFrame) -> DataFrame:
    """``id``, ``date_raw`` and the year text cut from it, as the count jobs do."""
    return raw.select(
        F.col("id").cast("bigint").alias("id"), "date_raw", year_from_date_text("date_raw").alias("year")
    )


def normalize_categories(raw: DataFrame) -> DataFrame:
    """``id`` with type and place normalised as the count jobs do."""
    return raw.select(
        F.col("id").cast("bigint").alias("id"),
        normalize_category("primary_type").alias("primary_type"),
        normalize_category("location_description").alias("location_description"),
    )


def arrest_statuses(raw: DataFrame) -> DataFrame:
    """``id`` and Arrested / Not Arrested; rows with any other flag are dropped."""
    return (
        raw.select(F.col("id").cast("bigint").alias("id"), arrest_status("arrest").alias("status"))
        .filter(F.col("status").isNotNull())
    )


def fill_sentinels(raw: DataFrame) -> DataFrame:
    """``id``, district and hour, with -1 where either is missing."""
    return raw.select(
        F.col("id").cast("bigint").alias("id"),
        F.coalesce(integer_value("district"), F.lit(SENTINEL)).alias("district"),
        F.coalesce(hour_of_day("date_raw"), F.lit(SENTINEL)).alias("hour"),
    )


def filter_valid_rows(raw: DataFrame) -> DataFrame:
    """Rows with an integer year; the label domain test (0 or 1) never drops a row."""
    return (
        raw.select(
            F.col("id").cast("bigint").alias("id"),
            integer_value("year").alias("year"),
            label_from_flag("arrest").alias("label"),
        )
        .filter(F.col("label").isin(0, 1))
        .filter(F.col("year").isNotNull())
    )
