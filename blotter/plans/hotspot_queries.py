"""Hotspot queries over the incident table: place names, hot blocks, series, followers and record weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import hotspots
from blotter.operators.quality import current_incidents
from blotter.plans.report_queries import hour_sql, int_value_sql, strip_sql
from blotter.sources.tables import read_incidents


def place_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a place with its agreed name, so that hotspots are not split."""
    return hotspots.place_dictionary(read_incidents(spark, data_dir))


def incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One category striking the same beat again within seven days, from current versions."""
    columns = ["id", "updated_on", "beat", "primary_type", "date_raw", "arrest"]
    return hotspots.incident_series(current_incidents(read_incidents(spark, data_dir).select(*columns)))


def district_record_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a district has more incidents than in any week of the year before."""
    columns = ["id", "updated_on", "district", "date_raw"]
    return hotspots.district_record_weeks(current_incidents(read_incidents(spark, data_dir).select(*columns)))


def category_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which category tends to follow which in the same beat within two hours."""
    columns = ["id", "updated_on", "beat", "primary_type", "date_raw"]
    return hotspots.category_followups(current_incidents(read_incidents(spark, data_dir).select(*columns)))


def hot_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest blocks that together hold half of all incidents."""
    columns = ["id", "updated_on", "block", "year"]
    return hotspots.hot_blocks(current_incidents(read_incidents(spark, data_dir).select(*columns)))


# Agreed name of every spelling of a place.
PLACE_DICTIONARY_SQL = r"""
WITH t AS (SELECT location_description, COUNT(*) AS n FROM incidents GROUP BY 1),
k AS (SELECT *, coalesce(regexp_replace(lower(nfc_normalize(location_description)), '[^\p{L}\p{Nd}]', '', 'g'), '') AS place FROM t)
SELECT location_description,
       CASE WHEN place <> '' THEN first_value(location_description) OVER
         (PARTITION BY place ORDER BY n DESC, location_description) END AS place_name,
       n, CAST(SUM(n) OVER (PARTITION BY place) AS BIGINT) AS place_rows
FROM k
"""

# Current versions with their written time of occurrence.
_CURRENT = f"""
WITH latest AS (
  SELECT DISTINCT ON (i.id) i.* FROM incidents i
  JOIN (SELECT id, MAX(updated_on) AS last FROM incidents GROUP BY id) m ON i.id = m.id AND i.updated_on = m.last),
c AS (
  SELECT *, CASE WHEN {hour_sql("date_raw")} IS NOT NULL THEN make_timestamp(
    CAST(substr(date_raw, 7, 4) AS BIGINT), CAST(substr(date_raw, 1, 2) AS BIGINT), CAST(substr(date_raw, 4, 2) AS BIGINT),
    {hour_sql("date_raw")}, CAST(substr(date_raw, 15, 2) AS BIGINT), CAST(substr(date_raw, 18, 2) AS DOUBLE)) END AS occurred
  FROM latest)"""

# Runs of like incidents in one beat, each at most seven days after the one before.
INCIDENT_SERIES_SQL = f"""{_CURRENT},
f AS (SELECT {strip_sql("beat")} AS beat, lower({strip_sql("primary_type")}) AS category, occurred,
             CASE WHEN lower(arrest) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS label FROM c WHERE occurred IS NOT NULL),
g AS (SELECT *, CASE WHEN occurred - lag(occurred) OVER w <= INTERVAL 168 HOURS THEN 0 ELSE 1 END AS starts
      FROM f WHERE beat <> '' AND category <> '' WINDOW w AS (PARTITION BY beat, category ORDER BY occurred)),
r AS (SELECT *, SUM(starts) OVER (PARTITION BY beat, category ORDER BY occurred ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT beat, category, MIN(occurred) AS first_at, MAX(occurred) AS last_at, COUNT(*) AS incidents, CAST(SUM(label) AS BIGINT) AS arrests
FROM r GROUP BY beat, category, run HAVING COUNT(*) > 1
"""

# Weeks above every one of the 52 weeks before, per district.
DISTRICT_RECORD_WEEKS_SQL = f"""{_CURRENT},
n AS (SELECT coalesce({int_value_sql("district")}, -1) AS district, CAST(date_trunc('week', occurred) AS DATE) AS week_start, COUNT(*) AS n
      FROM c WHERE occurred IS NOT NULL GROUP BY 1, 2),
h AS (SELECT a.district, a.week_start, a.n, coalesce(MAX(b.n), 0) AS previous_high
      FROM n a LEFT JOIN n b ON a.district = b.district AND b.week_start < a.week_start AND b.week_start >= a.week_start - 364
      GROUP BY ALL)
SELECT h.* FROM h JOIN (SELECT district, MIN(week_start) AS first_week FROM n GROUP BY 1) f USING (district)
WHERE h.n > previous_high AND week_start - first_week >= 364
"""

# Ordered pairs of categories that strike one beat within two hours.
CATEGORY_FOLLOWUPS_SQL = f"""{_CURRENT},
f AS (SELECT id, {strip_sql("beat")} AS beat, lower({strip_sql("primary_type")}) AS category, occurred FROM c WHERE occurred IS NOT NULL),
p AS (SELECT a.category AS first_category, b.category AS next_category, a.id
      FROM f a JOIN f b ON a.beat = b.beat AND b.occurred > a.occurred AND b.occurred <= a.occurred + INTERVAL 2 HOURS
      WHERE a.beat <> '' AND a.category <> '' AND b.category <> '')
SELECT first_category, next_category, COUNT(*) AS pairs, COUNT(DISTINCT id) AS followed,
       COUNT(DISTINCT id) / (SELECT COUNT(*) FROM f WHERE category = first_category AND beat <> '') AS share
FROM p GROUP BY 1, 2
"""

# Blocks by number of incidents, down to the one with which half of all incidents are reached.
HOT_BLOCKS_SQL = f"""{_CURRENT},
b AS (SELECT {strip_sql("block")} AS block, COUNT(*) AS incidents, COUNT(DISTINCT {int_value_sql("year")}) AS years FROM c GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER w AS rank, SUM(incidents) OVER w AS running, SUM(incidents) OVER () AS total
      FROM b WHERE block <> '' WINDOW w AS (ORDER BY incidents DESC, block ROWS UNBOUNDED PRECEDING))
SELECT rank, block, incidents, running / total AS running_share, years FROM r WHERE 2 * (running - incidents) < total
"""

# Bursts per beat among the first landed rows of all incidents, and late incidents apart.
BEAT_BURSTS_SQL = f"""{_CURRENT.replace("FROM latest", "FROM (SELECT DISTINCT ON (id) * FROM incidents ORDER BY id, ingested_at, updated_on DESC)")},
f AS (SELECT {strip_sql("beat")} AS beat, occurred, ingested_at > occurred + INTERVAL 720 HOURS AS late FROM c WHERE occurred IS NOT NULL),
g AS (SELECT *, CASE WHEN occurred - lag(occurred) OVER w <= INTERVAL 24 HOURS THEN 0 ELSE 1 END AS starts
      FROM f WHERE beat <> '' AND NOT late WINDOW w AS (PARTITION BY beat ORDER BY occurred)),
r AS (SELECT *, SUM(starts) OVER (PARTITION BY beat ORDER BY occurred ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT beat, 'burst' AS kind, MIN(occurred) AS first_at, MAX(occurred) AS last_at, COUNT(*) AS incidents FROM r GROUP BY beat, run HAVING COUNT(*) > 1
UNION ALL SELECT beat, 'late', MIN(occurred), MAX(occurred), COUNT(*) FROM f WHERE late AND beat <> '' GROUP BY beat
"""
