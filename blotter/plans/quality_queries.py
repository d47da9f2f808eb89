"""Data-quality and merge queries over the incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.quality import QUARANTINE_CHECKS, current_incidents as merge_current
from blotter.operators.quality import incident_history as versions_of
from blotter.operators.quality import repeat_deliveries_by_day, validation_counts, with_reasons
from blotter.plans.report_queries import WS_CLASS, hour_sql, int_value_sql
from blotter.session import run_folder
from blotter.sources.tables import INCIDENT_COLUMNS, read_incidents
from blotter.streaming.tables import read_keyed, upsert


def current_incidents(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Upsert every delivered row into a current table keyed by id and return that table.

    A row replaces the stored row of its id only with a later ``updated_on``;
    the merge is idempotent, so rerunning the job leaves the table unchanged.
    """
    path = output or run_folder(spark, "current-incidents")
    upsert(spark, path, read_incidents(spark, data_dir).select(*INCIDENT_COLUMNS), ["id"], merge_current)
    return read_keyed(spark, path).select(*INCIDENT_COLUMNS)


def incident_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write every version of every incident with its validity, and return the written table.

    Repeated deliveries change nothing, so a rerun writes the same rows.
    """
    path = output or run_folder(spark, "incident-history")
    versions_of(read_incidents(spark, data_dir).select(*INCIDENT_COLUMNS)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_invalid_incidents(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Split rows into clean and quarantined tables and return the status of each row.

    One pass writes both tables, partitioned by status: ``status=clean`` holds
    the clean rows and ``status=quarantined`` the others with their reasons.
    The returned rows are read back from the written tables.
    """
    path = output or run_folder(spark, "quarantine")
    checked = with_reasons(read_incidents(spark, data_dir), QUARANTINE_CHECKS)
    checked.write.mode("overwrite").partitionBy("status").parquet(path)
    back = spark.read.parquet(path)
    return back.select(
        F.col("id").cast("bigint").alias("id"),
        "updated_on",
        F.col("status").cast("string").alias("status"),
        "reasons",
    )


def incident_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows fail each validation check; every check is always listed."""
    return validation_counts(read_incidents(spark, data_dir))


def _blank_sql(x: str) -> str:
    return f"({x} IS NULL OR regexp_full_match({x}, '{WS_CLASS}*'))"


def _unrecognised_sql(x: str) -> str:
    strip = f"regexp_replace({x}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"
    return f"coalesce(lower({strip}) NOT IN ('true', 'false'), TRUE)"


# DuckDB text of the validation report.
INCIDENT_VALIDATION_REPORT_SQL = f"""
WITH flags AS (
  SELECT ({hour_sql('date_raw')}) IS NULL AS date_unparsed,
         ({int_value_sql('district')}) IS NULL AS district_not_integer,
         ({int_value_sql('year')}) IS NULL AS year_not_integer,
         {_unrecognised_sql('arrest')} AS arrest_unrecognised,
         {_unrecognised_sql('domestic')} AS domestic_unrecognised,
         {_blank_sql('primary_type')} AS type_blank,
         {_blank_sql('location_description')} AS location_blank
  FROM incidents),
counts AS (
  SELECT COUNT(*) FILTER (WHERE date_unparsed) AS date_unparsed,
         COUNT(*) FILTER (WHERE district_not_integer) AS district_not_integer,
         COUNT(*) FILTER (WHERE year_not_integer) AS year_not_integer,
         COUNT(*) FILTER (WHERE arrest_unrecognised) AS arrest_unrecognised,
         COUNT(*) FILTER (WHERE domestic_unrecognised) AS domestic_unrecognised,
         COUNT(*) FILTER (WHERE type_blank) AS type_blank,
         COUNT(*) FILTER (WHERE location_blank) AS location_blank
  FROM flags),
repeats AS (SELECT (SELECT COUNT(*) FROM incidents) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM incidents)) AS exact_repeat),
superseded AS (
  SELECT COUNT(*) AS superseded_version FROM incidents i
  JOIN (SELECT id, MAX(updated_on) AS latest FROM incidents GROUP BY id) m USING (id)
  WHERE i.updated_on < m.latest)
SELECT 'date_unparsed' AS "check", date_unparsed AS rows FROM counts
UNION ALL SELECT 'district_not_integer', district_not_integer FROM counts
UNION ALL SELECT 'year_not_integer', year_not_integer FROM counts
UNION ALL SELECT 'arrest_unrecognised', arrest_unrecognised FROM counts
UNION ALL SELECT 'domestic_unrecognised', domestic_unrecognised FROM counts
UNION ALL SELECT 'type_blank', type_blank FROM counts
UNION ALL SELECT 'location_blank', location_blank FROM counts
UNION ALL SELECT 'exact_repeat', exact_repeat FROM repeats
UNION ALL SELECT 'superseded_version', superseded_version FROM superseded
"""

# DuckDB text of the current version of each incident.
CURRENT_INCIDENTS_SQL = """
SELECT DISTINCT i.* FROM incidents i
JOIN (SELECT id, MAX(updated_on) AS latest FROM incidents GROUP BY id) m
  ON i.id = m.id AND i.updated_on = m.latest
"""

# DuckDB text of the per-row quarantine status and reasons.
QUARANTINE_INVALID_INCIDENTS_SQL = f"""
WITH r AS (
  SELECT CAST(id AS BIGINT) AS id, updated_on,
         list_filter([
           CASE WHEN {_unrecognised_sql('arrest')} THEN 'arrest_unrecognised' END,
           CASE WHEN ({hour_sql('date_raw')}) IS NULL THEN 'date_unparsed' END,
           CASE WHEN ({int_value_sql('district')}) IS NULL THEN 'district_not_integer' END,
           CASE WHEN {_blank_sql('primary_type')} THEN 'type_blank' END,
           CASE WHEN ({int_value_sql('year')}) IS NULL THEN 'year_not_integer' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM incidents)
SELECT id, updated_on, CASE WHEN len(reasons) = 0 THEN 'clean' ELSE 'quarantined' END AS status, reasons FROM r
"""


def repeat_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: rows, exact re-deliveries beyond the first copy, and corrected versions."""
    return repeat_deliveries_by_day(read_incidents(spark, data_dir).select(*INCIDENT_COLUMNS))


# DuckDB text of the per-landing-day repeat report.
REPEAT_DELIVERY_REPORT_SQL = """
WITH copies AS (
  SELECT CAST(date_trunc('day', ingested_at) AS TIMESTAMP) AS day, COUNT(*) AS copies
  FROM incidents GROUP BY ALL_COLUMNS_PLACEHOLDER),
per_day AS (SELECT day, SUM(copies) AS rows, SUM(copies - 1) AS exact_copies FROM copies GROUP BY day),
firsts AS (SELECT id, MIN(updated_on) AS first_version FROM incidents GROUP BY id),
corr AS (
  SELECT CAST(date_trunc('day', i.ingested_at) AS TIMESTAMP) AS day, COUNT(*) AS corrected_versions
  FROM incidents i JOIN firsts f USING (id) WHERE i.updated_on > f.first_version GROUP BY 1)
SELECT p.day AS landing_day, CAST(p.rows AS BIGINT) AS rows, CAST(p.exact_copies AS BIGINT) AS exact_copies,
       CAST(coalesce(c.corrected_versions, 0) AS BIGINT) AS corrected_versions
FROM per_day p LEFT JOIN corr c USING (day)
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(INCIDENT_COLUMNS))

_COMPARED = sorted(set(INCIDENT_COLUMNS) - {"id", "updated_on", "ingested_at"})
_CHANGES = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _COMPARED)

# DuckDB text of the versions of each incident.
INCIDENT_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (id, updated_on) {", ".join(INCIDENT_COLUMNS)} FROM incidents)
SELECT *, row_number() OVER w AS version, lead(updated_on) OVER w AS valid_to,
       lead(updated_on) OVER w IS NULL AS is_current,
       CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([{_CHANGES}], lambda x: x IS NOT NULL) END AS changed_fields
FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_on)
"""
