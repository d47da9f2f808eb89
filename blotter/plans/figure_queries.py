"""Statistics to publish over the incident table: subtotals, revisions, delays, distinct counts and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import figures
from blotter.operators.quality import current_incidents
from blotter.plans.report_queries import category_sql, int_value_sql
from blotter.session import run_folder
from blotter.sources.tables import read_incidents


def incident_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and arrests with every subtotal by category, district and year."""
    columns = ["id", "updated_on", "primary_type", "district", "year", "arrest"]
    return figures.incident_subtotals(current_incidents(read_incidents(spark, data_dir).select(*columns)))


def figure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the yearly figures changed from one landing month to the next."""
    return figures.figure_revisions(read_incidents(spark, data_dir))


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long new incidents of each category take to land."""
    return figures.reporting_delay(read_incidents(spark, data_dir))


def distinct_incident_rollup(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Distinct incidents per landing day, month and overall, from stored daily summaries."""
    summaries = output or run_folder(spark, "landing-days")
    figures.add_landing_days(read_incidents(spark, data_dir), summaries)
    return figures.distinct_incident_rollup(spark, summaries)


def district_forecast(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Expected and actual incidents of each district in every month of ``year``."""
    columns = ["id", "updated_on", "district", "date_raw"]
    return figures.district_forecast(current_incidents(read_incidents(spark, data_dir).select(*columns)), year)


_LATEST = """
SELECT DISTINCT ON (i.id) i.* FROM incidents i
JOIN (SELECT id, MAX(updated_on) AS last FROM incidents GROUP BY id) m ON i.id = m.id AND i.updated_on = m.last"""

_LABEL = "CASE WHEN lower(arrest) IN ('true', '1', 'yes') THEN 1 ELSE 0 END"

# All eight levels of grouping by category, district and year.
INCIDENT_SUBTOTALS_SQL = f"""
WITH c AS (SELECT {category_sql("primary_type")} AS category, coalesce({int_value_sql("district")}, -1) AS district,
                  {int_value_sql("year")} AS year, {_LABEL} AS label FROM ({_LATEST}))
SELECT array_to_string([name FOR name IN [CASE WHEN GROUPING(category) = 0 THEN 'category' END, CASE WHEN GROUPING(district) = 0 THEN 'district' END,
                        CASE WHEN GROUPING(year) = 0 THEN 'year' END] IF name IS NOT NULL], ',') AS grouped_by,
       category, district, year, COUNT(*) AS incidents, CAST(SUM(label) AS BIGINT) AS arrests, SUM(label) / COUNT(*) AS arrest_rate
FROM c GROUP BY CUBE (category, district, year) HAVING COUNT(*) > 0
"""

# Figures per year at each month's end, from the versions known by then, and what changed since the month before.
FIGURE_REVISIONS_SQL = f"""
WITH d AS (SELECT DISTINCT CAST(date_trunc('month', ingested_at) + INTERVAL 1 MONTH AS DATE) AS report_date FROM incidents),
v AS (SELECT report_date, id, arg_max(struct_pack(year := {int_value_sql("year")}, label := {_LABEL}), updated_on) AS known
      FROM d JOIN incidents ON ingested_at < report_date GROUP BY 1, 2),
f AS (SELECT report_date, known.year AS year, COUNT(*) AS incidents, CAST(SUM(known.label) AS BIGINT) AS arrests FROM v GROUP BY 1, 2),
p AS (SELECT report_date, lag(report_date) OVER (ORDER BY report_date) AS previous FROM d)
SELECT f.report_date, f.year, f.incidents, f.arrests, f.incidents - coalesce(b.incidents, 0) AS incidents_change, f.arrests - coalesce(b.arrests, 0) AS arrests_change
FROM f JOIN p USING (report_date) LEFT JOIN f b ON b.report_date = p.previous AND b.year IS NOT DISTINCT FROM f.year
"""
