"""Report-side queries over the incident table, one function per named query.

Every function takes a session and the folder that holds the tables and returns
a DataFrame. Beside each query is the same computation written as DuckDB SQL
over views named after the tables; the tests run both and compare them.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import cleaning, reports
from blotter.operators.sampling import DRAW_COLUMNS, bernoulli_sample, uniform_draw, with_split
from blotter.session import run_folder
from blotter.sources.sinks import read_json_report, write_json_report
from blotter.sources.tables import read_incidents, read_placed_incidents

# ---------------------------------------------------------------- SQL pieces
# White space as the count jobs strip it (Unicode spaces included), in RE2.
WS_CLASS = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"


def strip_sql(x: str) -> str:
    """DuckDB text of a Unicode-aware strip of ``x``."""
    return f"regexp_replace({x}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def int_value_sql(x: str) -> str:
    """DuckDB text of the integer value of integer text ``x`` (null when not integer)."""
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '^[ \\t\\n\\x0B\\f\\r]*([+-]?[0-9]+)(?:\\.[0-9]+)?[ \\t\\n\\x0B\\f\\r]*$', 1), '') AS INTEGER)"


def hour_sql(x: str) -> str:
    """DuckDB text of the written hour of ``x`` in either accepted shape, else null."""
    date_ok = f"try_strptime(substr({x}, 1, 10), '%m/%d/%Y') IS NOT NULL"
    return (
        f"(CASE WHEN regexp_full_match({x}, '(\\d{{2}})/(\\d{{2}})/(\\d{{4}}) (0[1-9]|1[0-2]):([0-5]\\d):([0-5]\\d) ([AaPp][Mm])') AND {date_ok} "
        f"THEN CAST(substr({x}, 12, 2) AS INTEGER) % 12 + CASE WHEN upper(substr({x}, 21, 2)) = 'PM' THEN 12 ELSE 0 END "
        f"WHEN regexp_full_match({x}, '(\\d{{2}})/(\\d{{2}})/(\\d{{4}}) ([01]\\d|2[0-3]):([0-5]\\d):([0-5]\\d)') AND {date_ok} "
        f"THEN CAST(substr({x}, 12, 2) AS INTEGER) END)"
    )


def year_text_sql(x: str) -> str:
    """DuckDB text of the year cut from raw date text ``x``."""
    token = f"regexp_extract({strip_sql(x)}, '^([^\\t\\n\\x{{0b}}\\f\\r\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]+)', 1)"
    parts = f"string_split({token}, '/')"
    return f"(CASE WHEN len({parts}) = 3 AND {parts}[3] <> '' THEN {parts}[3] END)"


def category_sql(x: str) -> str:
    """DuckDB text of a count-job category: stripped, blank becomes UNKNOWN."""
    return f"coalesce(NULLIF({strip_sql(x)}, ''), 'UNKNOWN')"


PREPARED_CTE = f"""
WITH prepared AS (
  SELECT CAST(id AS BIGINT) AS id, primary_type, location_description, arrest, domestic,
         coalesce({int_value_sql('district')}, -1) AS district,
         {int_value_sql('year')} AS year,
         date_raw,
         CASE WHEN lower(arrest) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS label,
         lower(domestic) AS domestic_str,
         coalesce({hour_sql('date_raw')}, -1) AS hour
  FROM incidents
)
"""

# ---------------------------------------------------------------- helpers


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_incidents(read_incidents(spark, data_dir))


def _prepared_with_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_incidents(read_placed_incidents(spark, data_dir))


# ---------------------------------------------------------------- row views

PREPARE_INCIDENTS_SQL = PREPARED_CTE + "SELECT * FROM prepared"


def prepare_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed table every report and model reads: casts, label, hour and sentinels."""
    return _prepared(spark, data_dir)


PROJECT_CAST_SQL = f"""
SELECT CAST(id AS BIGINT) AS id, primary_type, location_description, arrest, domestic,
       {int_value_sql('district')} AS district, {int_value_sql('year')} AS year, date_raw
FROM incidents
"""


def project_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven analysis columns and the id, with integer district and year."""
    return cleaning.project_cast(read_incidents(spark, data_dir))


ARREST_LABEL_SQL = """
SELECT CAST(id AS BIGINT) AS id, arrest,
       CASE WHEN lower(arrest) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS label
FROM incidents
"""


def arrest_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0/1 arrest label of every row, as the model jobs define it."""
    return cleaning.arrest_label(read_incidents(spark, data_dir))


DOMESTIC_CATEGORY_SQL = "SELECT CAST(id AS BIGINT) AS id, domestic, lower(domestic) AS domestic_str FROM incidents"


def domestic_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domestic flag as lower-case category text."""
    return cleaning.domestic_category(read_incidents(spark, data_dir))


HOUR_OF_DAY_SQL = f"SELECT CAST(id AS BIGINT) AS id, date_raw, {hour_sql('date_raw')} AS hour FROM incidents"


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day of each incident from its raw date text; null when unparsed."""
    return cleaning.hour_column(read_incidents(spark, data_dir))


YEAR_FROM_DATE_TEXT_SQL = f"SELECT CAST(id AS BIGINT) AS id, date_raw, {year_text_sql('date_raw')} AS year FROM incidents"


def year_from_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year text cut from the raw date text without validation."""
    return cleaning.year_text_column(read_incidents(spark, data_dir))


NORMALIZE_CATEGORY_SQL = f"""
SELECT CAST(id AS BIGINT) AS id, {category_sql('primary_type')} AS primary_type,
       {category_sql('location_description')} AS location_description
FROM incidents
"""


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and place as the count jobs normalise them."""
    return cleaning.normalize_categories(read_incidents(spark, data_dir))


ARREST_STATUS_SQL = f"""
SELECT * FROM (
  SELECT CAST(id AS BIGINT) AS id,
         CASE lower({strip_sql('arrest')}) WHEN 'true' THEN 'Arrested' WHEN 'false' THEN 'Not Arrested' END AS status
  FROM incidents) WHERE status IS NOT NULL
"""


def arrest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrested or Not Arrested per row; rows with other flags are dropped."""
    return cleaning.arrest_statuses(read_incidents(spark, data_dir))


FILL_SENTINELS_SQL = f"""
SELECT CAST(id AS BIGINT) AS id, coalesce({int_value_sql('district')}, -1) AS district,
       coalesce({hour_sql('date_raw')}, -1) AS hour
FROM incidents
"""


def fill_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """District and hour with -1 where missing."""
    return cleaning.fill_sentinels(read_incidents(spark, data_dir))


FILTER_VALID_ROWS_SQL = f"""
SELECT * FROM (
  SELECT CAST(id AS BIGINT) AS id, {int_value_sql('year')} AS year,
         CASE WHEN lower(arrest) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS label
  FROM incidents) WHERE year IS NOT NULL
"""


def filter_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an integer year, with id, year and label."""
    return cleaning.filter_valid_rows(read_incidents(spark, data_dir))


# ---------------------------------------------------------------- count-job policy

COUNT_BY_TYPE_SQL = f"SELECT {category_sql('primary_type')} AS primary_type, COUNT(*) AS count FROM incidents GROUP BY 1"


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full distribution of categories under the count-job policy."""
    return reports.count_by_type(read_incidents(spark, data_dir))


COUNT_BY_LOCATION_SQL = (
    f"SELECT {category_sql('location_description')} AS location_description, COUNT(*) AS count FROM incidents GROUP BY 1"
)


def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full distribution of places under the count-job policy."""
    return reports.count_by_location(read_incidents(spark, data_dir))


COUNT_BY_DATE_YEAR_SQL = f"""
SELECT year, COUNT(*) AS count FROM (SELECT {year_text_sql('date_raw')} AS year FROM incidents)
WHERE year IS NOT NULL GROUP BY year
"""


def count_by_date_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year text cut from the raw date."""
    return reports.count_by_date_year(read_incidents(spark, data_dir))


COUNT_BY_ARREST_STATUS_SQL = f"""
SELECT status, COUNT(*) AS count FROM (
  SELECT CASE lower({strip_sql('arrest')}) WHEN 'true' THEN 'Arrested' WHEN 'false' THEN 'Not Arrested' END AS status
  FROM incidents) WHERE status IS NOT NULL GROUP BY status
"""


def count_by_arrest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrested against not-arrested rows, valid flags only."""
    return reports.count_by_arrest_status(read_incidents(spark, data_dir))


ARRESTS_BY_DISTRICT_SQL = f"""
SELECT district, COUNT(*) AS count FROM (
  SELECT regexp_replace(district, '^{WS_CLASS}+', '') AS district FROM incidents WHERE lower(arrest) = 'true')
WHERE district <> '' GROUP BY district
"""


def arrests_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrests per raw district text."""
    return reports.arrests_by_district(read_incidents(spark, data_dir))


# ---------------------------------------------------------------- report-job policy

YEARLY_TREND_SQL = PREPARED_CTE + "SELECT year, COUNT(*) AS count FROM prepared GROUP BY year ORDER BY year NULLS FIRST"


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per integer year, ascending, missing year first."""
    return reports.yearly_trend(_prepared(spark, data_dir))


YEARLY_TREND_KNOWN_SQL = (
    PREPARED_CTE + "SELECT year, COUNT(*) AS count FROM prepared WHERE year IS NOT NULL GROUP BY year ORDER BY year"
)


def yearly_trend_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per integer year, ascending, without the missing year."""
    return reports.yearly_trend_known(_prepared(spark, data_dir))


LATEST_YEARS_SQL = PREPARED_CTE + """
SELECT * FROM (SELECT year, COUNT(*) AS count FROM prepared WHERE year IS NOT NULL
               GROUP BY year ORDER BY year DESC LIMIT 10) ORDER BY year
"""


def latest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the ten latest known years, ascending."""
    return reports.latest_years(_prepared(spark, data_dir))


ARREST_RATE_OVERALL_SQL = PREPARED_CTE + (
    "SELECT CAST(SUM(label) AS DOUBLE) / COUNT(*) AS arrest_rate, COUNT(*) AS n FROM prepared"
)


def arrest_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows ending in arrest, and the row count."""
    return reports.arrest_rate_overall(_prepared(spark, data_dir))


ARREST_RATE_BY_TYPE_SQL = PREPARED_CTE + """
SELECT primary_type, CAST(SUM(label) AS DOUBLE) / COUNT(*) AS arrest_rate, COUNT(*) AS n
FROM prepared GROUP BY primary_type
"""


def arrest_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest rate and row count per category as written."""
    return reports.arrest_rate_by_type(_prepared(spark, data_dir))


def _rate_by_group_sql(key: str) -> str:
    return PREPARED_CTE + f"""
SELECT {key}, COUNT(*) AS n, CAST(SUM(label) AS DOUBLE) / COUNT(*) AS arrest_rate
FROM prepared GROUP BY {key}
"""


HOUR_OF_DAY_PROFILE_SQL = _rate_by_group_sql("hour")
YEARLY_ARREST_RATE_SQL = _rate_by_group_sql("year")
DISTRICT_ARREST_RATE_SQL = _rate_by_group_sql("district")
DOMESTIC_ARREST_RATE_SQL = _rate_by_group_sql("domestic_str")


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and arrest rate per hour of day, -1 for unparsed times."""
    return reports.rate_by_group(_prepared(spark, data_dir), "hour")


def yearly_arrest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and arrest rate per integer year, missing year as its own group."""
    return reports.rate_by_group(_prepared(spark, data_dir), "year")


def district_arrest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and arrest rate per integer district, -1 for missing codes."""
    return reports.rate_by_group(_prepared(spark, data_dir), "district")


def domestic_arrest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and arrest rate per domestic flag category."""
    return reports.rate_by_group(_prepared(spark, data_dir), "domestic_str")


TYPE_YEAR_COUNTS_SQL = PREPARED_CTE + "SELECT primary_type, year, COUNT(*) AS count FROM prepared GROUP BY 1, 2"


def type_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per category and integer year."""
    return reports.type_year_counts(_prepared(spark, data_dir))


TOP_TYPES_SQL = PREPARED_CTE + """
SELECT primary_type, COUNT(*) AS count FROM prepared GROUP BY primary_type
ORDER BY count DESC, primary_type ASC NULLS LAST LIMIT 10
"""


def top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent categories."""
    return reports.top_types(_prepared(spark, data_dir))


TOP_LOCATIONS_BY_TOTAL_SQL = PREPARED_CTE + """
SELECT location_description, COUNT(*) AS total FROM prepared GROUP BY location_description
ORDER BY total DESC, location_description ASC NULLS LAST LIMIT 10
"""


def top_locations_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten places with the most rows, answered by SQL over a session view."""
    return reports.top_locations_sql(spark, _prepared(spark, data_dir))


ARREST_RATE_TOP_VOLUME_SQL = PREPARED_CTE + """
SELECT primary_type, CAST(SUM(label) AS DOUBLE) / COUNT(*) AS arrest_rate, COUNT(*) AS n
FROM prepared GROUP BY primary_type ORDER BY n DESC, primary_type ASC NULLS LAST LIMIT 10
"""


def arrest_rate_top_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest rate of the ten largest categories."""
    return reports.arrest_rate_top_volume(_prepared(spark, data_dir))


def _ranked_sql(direction: str) -> str:
    return PREPARED_CTE + f"""
, top AS (
  SELECT primary_type, CAST(SUM(label) AS DOUBLE) / COUNT(*) AS arrest_rate, COUNT(*) AS n
  FROM prepared GROUP BY primary_type ORDER BY n DESC, primary_type ASC NULLS LAST LIMIT 10)
SELECT primary_type, arrest_rate, n,
       CAST(row_number() OVER (ORDER BY arrest_rate {direction}, primary_type ASC NULLS LAST) AS INTEGER) AS rank
FROM top ORDER BY rank
"""


TOP_VOLUME_HIGHEST_RATE_SQL = _ranked_sql("DESC")
TOP_VOLUME_LOWEST_RATE_SQL = _ranked_sql("ASC")


def top_volume_highest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among the ten largest categories, ranked by arrest rate, highest first."""
    return reports.top_volume_highest_rate(_prepared(spark, data_dir))


def top_volume_lowest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among the ten largest categories, ranked by arrest rate, lowest first."""
    return reports.top_volume_lowest_rate(_prepared(spark, data_dir))


LOCATION_ARREST_RATE_SQL = PREPARED_CTE + """
SELECT location_description, CAST(SUM(label) AS DOUBLE) / COUNT(*) AS arrest_rate, COUNT(*) AS n
FROM prepared GROUP BY location_description
"""


def location_arrest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest rate and row count per place as written (null a group), for hotspot reports."""
    return reports.rate_by(_prepared(spark, data_dir), "location_description")


DISTRICT_HOTSPOT_TREND_SQL = PREPARED_CTE + """
, g AS (SELECT district, year, COUNT(*) AS n, CAST(SUM(label) AS DOUBLE) / COUNT(*) AS arrest_rate FROM prepared GROUP BY 1, 2)
SELECT g.district, g.year, g.n, g.arrest_rate, g.n - b.n AS n_change, g.arrest_rate - b.arrest_rate AS arrest_rate_change
FROM g LEFT JOIN g b ON g.district = b.district AND g.year = b.year + 1
"""


def district_hotspot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and arrest rate per district and year, with the change from the calendar year before."""
    return reports.district_trend(_prepared(spark, data_dir))


DISTRICT_YEAR_COUNTS_SQL = PREPARED_CTE + "SELECT district, year, COUNT(*) AS count FROM prepared GROUP BY 1, 2"


def district_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per integer district (-1 when missing) and integer year (null a group)."""
    prepared = _prepared(spark, data_dir)
    return prepared.groupBy("district", "year").agg(F.count(F.lit(1)).alias("count"))


TYPE_DOMESTIC_ARREST_RATE_SQL = PREPARED_CTE + """
SELECT primary_type, domestic_str, CAST(SUM(label) AS DOUBLE) / COUNT(*) AS arrest_rate, COUNT(*) AS n
FROM prepared GROUP BY primary_type, domestic_str
"""


def type_domestic_arrest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest rate and rows per (category, domestic flag), the interaction the models learn."""
    prepared = _prepared(spark, data_dir)
    return prepared.groupBy("primary_type", "domestic_str").agg(
        (F.sum("label") / F.count(F.lit(1))).cast("double").alias("arrest_rate"),
        F.count(F.lit(1)).alias("n"),
    )


HOURLY_TYPE_PROFILE_SQL = PREPARED_CTE + """
SELECT primary_type, hour, COUNT(*) AS n, CAST(SUM(label) AS DOUBLE) / COUNT(*) AS arrest_rate
FROM prepared GROUP BY primary_type, hour
"""


def hourly_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and arrest rate per (category as written, hour of day; -1 when unparsed)."""
    prepared = _prepared(spark, data_dir)
    return prepared.groupBy("primary_type", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("label") / F.count(F.lit(1))).cast("double").alias("arrest_rate"),
    )


# ---------------------------------------------------------------- sampling

SAMPLE_FRACTION = 0.05
SEED = 42


def sample_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 5% Bernoulli sample of the prepared rows, rows unchanged."""
    return bernoulli_sample(_prepared_with_place(spark, data_dir), SAMPLE_FRACTION, SEED).drop("row_place")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the prepared rows: id, label and split."""
    return with_split(_prepared_with_place(spark, data_dir), 0.8, SEED).select("id", "label", "split")


def sampled_arrest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest rate per category estimated from the seeded 5% sample."""
    sample = bernoulli_sample(_prepared_with_place(spark, data_dir), SAMPLE_FRACTION, SEED).drop("row_place")
    return reports.arrest_rate_by_type(sample).withColumnRenamed("n", "n_sampled")


RUN_RECORD_SCHEMA = (
    "utc_timestamp string, spark_master string, app_name string, input_path string, output_dir string, "
    "raw_rows bigint, cleaned_rows bigint, sample_fraction double, sampled_rows bigint, seconds_load_and_prepare double"
)


def run_row_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Raw, cleaned and sampled row counts with the sample fraction, from one scan.

    Writes the run record (time, master, application name, input and output
    paths, the counts and the load seconds) as JSON and returns the counts as
    read back from it.
    """
    path = output or run_folder(spark, "run-record")
    start = time.perf_counter()
    prepared = _prepared_with_place(spark, data_dir)
    drawn = uniform_draw(DRAW_COLUMNS, "sample", SEED) < F.lit(SAMPLE_FRACTION)
    counts = prepared.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.lit(1)).alias("cleaned_rows"),
        F.count_if(drawn).alias("sampled_rows"),
    ).first()
    seconds = time.perf_counter() - start
    record = spark.createDataFrame(
        [
            (
                dt.datetime.now(dt.timezone.utc).isoformat(),
                spark.sparkContext.master,
                spark.sparkContext.appName,
                data_dir,
                path,
                int(counts["raw_rows"]),
                int(counts["cleaned_rows"]),
                float(SAMPLE_FRACTION),
                int(counts["sampled_rows"]),
                float(seconds),
            )
        ],
        RUN_RECORD_SCHEMA,
    )
    write_json_report(record, path, single_file=True)
    return read_json_report(spark, path, RUN_RECORD_SCHEMA).select(
        "raw_rows", "cleaned_rows", "sample_fraction", "sampled_rows"
    )
