"""Counts, rates and top-k reports.

All of them are one-key aggregations. Spark plans them as a partial
aggregate before the shuffle and a final one after it, so a hot key (one place
or district holding a large share of rows) reaches the shuffle as one partial
row per task. Top-k reports keep ``orderBy`` and ``limit`` adjacent so Catalyst
plans a ``TakeOrderedAndProject`` instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import arrest_status, lstrip_ws, normalize_category, year_from_date_text


def count_by(df: DataFrame, key: Column | str, name: str, count_name: str = "count") -> DataFrame:
    """Rows per value of ``key``; null is a group of its own."""
    key_col = F.col(key) if isinstance(key, str) else key
    return df.groupBy(key_col.alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def rate_by(df: DataFrame, key: str | None, label: str = "label") -> DataFrame:
    """``arrest_rate`` (mean label) and ``n`` per key, or over all rows when ``key`` is None."""
    measures = [
        (F.sum(label) / F.count(F.lit(1))).cast("double").alias("arrest_rate"),
        F.count(F.lit(1)).alias("n"),
    ]
    if key is None:
        return df.agg(*measures)
    return df.groupBy(key).agg(*measures).select(key, "arrest_rate", "n")


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; sort and limit stay adjacent for a top-k plan."""
    return df.orderBy(*order).limit(k)


# Count-job policy: categories stripped, blanks become UNKNOWN.


def count_by_type(raw: DataFrame) -> DataFrame:
    """Full distribution of categories under the count-job policy."""
    return count_by(raw, normalize_category("primary_type"), "primary_type")


def count_by_location(raw: DataFrame) -> DataFrame:
    """Full distribution of places under the count-job policy; spelling variants stay apart."""
    return count_by(raw, normalize_category("location_description"), "location_description")


def count_by_date_year(raw: DataFrame) -> DataFrame:
    """Rows per year text cut from the raw date; rows without one are dropped."""
    years = raw.select(year_from_date_text("date_raw").alias("year")).filter(F.col("year").isNotNull())
    return count_by(years, "year", "year")


def count_by_arrest_status(raw: DataFrame) -> DataFrame:
    """Arrested against not-arrested rows, valid flags only."""
    statuses = raw.select(arrest_status("arrest").alias("status")).filter(F.col("status").isNotNull())
    return count_by(statuses, "status", "status")


def arrests_by_district(raw: DataFrame) -> DataFrame:
    """Arrests per raw district text, as the district count job defines them.

    A row counts when the lower-cased, unstripped flag is exactly ``true``. The
    key loses leading white space only; blank keys are dropped.
    """
    keyed = raw.filter(F.lower(F.col("arrest")) == "true").select(lstrip_ws("district").alias("district"))
    return count_by(keyed.filter(F.col("district") != ""), "district", "district")


# Report-job policy, over the prepared rows.


def yearly_trend(prepared: DataFrame) -> DataFrame:
    """Rows per integer year, ascending, with the missing year first as its own group."""
    return count_by(prepared, "year", "year").orderBy(F.asc_nulls_first("year"))


def district_trend(prepared: DataFrame) -> DataFrame:
    """Rows and arrest rate per district and year, and their change from the year before.

    The changes are null when the district has no rows in that year or the year is missing.
    """
    now = prepared.groupBy("district", "year").agg(
        F.count(F.lit(1)).alias("n"), (F.sum("label") / F.count(F.lit(1))).cast("double").alias("arrest_rate")
    )
    before = now.select(
        "district", F.try_add("year", F.lit(1)).alias("year"), F.col("n").alias("n_before"), F.col("arrest_rate").alias("rate_before")
    )
    return now.join(before, ["district", "year"], "left").select(
        "district",
        "year",
        "n",
        "arrest_rate",
        (F.col("n") - F.col("n_before")).alias("n_change"),
        (F.col("arrest_rate") - F.col("rate_before")).alias("arrest_rate_change"),
    )


def yearly_trend_known(prepared: DataFrame) -> DataFrame:
    """Rows per integer year, ascending, without rows whose year is missing."""
    return count_by(prepared.filter(F.col("year").isNotNull()), "year", "year").orderBy("year")


def latest_years(prepared: DataFrame, k: int = 10) -> DataFrame:
    """Counts of the ``k`` latest known years, in ascending order."""
    known = count_by(prepared.filter(F.col("year").isNotNull()), "year", "year")
    return top_k(known, [F.desc("year")], k).orderBy("year")


def arrest_rate_overall(prepared: DataFrame) -> DataFrame:
    """Share of rows with label 1, and the row count; unknown flags stay in the denominator."""
    return rate_by(prepared, None)


def arrest_rate_by_type(prepared: DataFrame) -> DataFrame:
    """Arrest rate and row count per category as written (null a group)."""
    return rate_by(prepared, "primary_type")


def rate_by_group(prepared: DataFrame, key: str) -> DataFrame:
    """``key``, ``n`` and ``arrest_rate`` per group of the prepared rows."""
    return rate_by(prepared, key).select(key, "n", "arrest_rate")


def top_types(prepared: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent categories, ties by category ascending, null last."""
    counts = count_by(prepared, "primary_type", "primary_type")
    return top_k(counts, [F.desc("count"), F.asc_nulls_last("primary_type")], k)


# SQL of the location hotspot report, over a session view of the prepared rows.
TOP_LOCATIONS_VIEW_SQL = """
SELECT location_description, COUNT(*) AS total
FROM {view}
GROUP BY location_description
ORDER BY total DESC, location_description ASC NULLS LAST
LIMIT {k}
"""


def top_locations_sql(spark: SparkSession, prepared: DataFrame, k: int = 10, view: str = "incidents_prepared") -> DataFrame:
    """The ``k`` places with the most rows, answered through a session view and SQL."""
    prepared.createOrReplaceTempView(view)
    return spark.sql(TOP_LOCATIONS_VIEW_SQL.format(view=view, k=int(k)))


def arrest_rate_top_volume(prepared: DataFrame, k: int = 10) -> DataFrame:
    """Arrest rate of the ``k`` categories with the most rows."""
    return top_k(arrest_rate_by_type(prepared), [F.desc("n"), F.asc_nulls_last("primary_type")], k)


def _ranked_by_rate(top: DataFrame, descending: bool) -> DataFrame:
    # At most k rows reach this window, so its single partition stays tiny.
    rate = F.desc("arrest_rate") if descending else F.asc("arrest_rate")
    order = Window.orderBy(rate, F.asc_nulls_last("primary_type"))
    return top.withColumn("rank", F.row_number().over(order).cast("int")).orderBy("rank")


def top_volume_highest_rate(prepared: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest categories ranked by arrest rate, highest first."""
    return _ranked_by_rate(arrest_rate_top_volume(prepared, k), descending=True)


def top_volume_lowest_rate(prepared: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest categories ranked by arrest rate, lowest first."""
    return _ranked_by_rate(arrest_rate_top_volume(prepared, k), descending=False)


def type_year_counts(prepared: DataFrame) -> DataFrame:
    """Rows per (category as written, integer year); nulls are groups."""
    return prepared.groupBy("primary_type", "year").agg(F.count(F.lit(1)).alias("count"))
