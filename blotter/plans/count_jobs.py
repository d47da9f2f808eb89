"""Count jobs over raw export lines, and the reduce job over mapper output lines.

Each count job parses the export files as quote-aware CSV per file, takes one
field by position, applies the count-job cleaning rule, counts per key and
writes headerless ``key<TAB>count`` text files in key order, replacing earlier
output. What they return is the written output read back, so a caller sees
exactly what landed on storage.

The counting is one aggregation with map-side combining; the hot key (the most
common place holds about a third of rows) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import arrest_status, integer_value, lstrip_ws, normalize_category, year_from_date_text
from blotter.operators.reports import count_by_type
from blotter.session import run_folder
from blotter.sources.export_files import file_records
from blotter.sources.export_lines import (
    bind_headers,
    count_job_records,
    counted_records,
    field_at,
    export_records,
    positional_field,
    read_incident_export,
)
from blotter.sources.keyed_counts import scan_keyed_counts
from blotter.sources.sinks import escape_breaks, read_text_lines, restore_breaks, write_keyed_counts
from blotter.sources.tables import read_count_lines, read_incident_lines, read_incidents

# Positions of the fields the count jobs read.
TYPE_FIELD = 5
LOCATION_FIELD = 7
DATE_FIELD = 2
ARREST_FIELD = 8
DISTRICT_FIELD = 11


def _field(index: int) -> Column:
    return field_at("fields", index)


def keyed_field_counts(lines: DataFrame, index: int, key: Column, name: str, keep: Column | None = None) -> DataFrame:
    """Count records of export lines per ``key``, a function of field ``index``.

    Records need at least ``index + 1`` fields; ``keep`` filters records first
    and null keys are dropped.
    """
    records = count_job_records(lines, index + 1)
    if keep is not None:
        records = records.filter(keep)
    keyed = records.select(key.alias(name)).filter(F.col(name).isNotNull())
    return keyed.groupBy(name).agg(F.count(F.lit(1)).alias("count"))


def type_counts(lines: DataFrame) -> DataFrame:
    return keyed_field_counts(lines, TYPE_FIELD, normalize_category(_field(TYPE_FIELD)), "primary_type")


def location_counts(lines: DataFrame) -> DataFrame:
    return keyed_field_counts(
        lines, LOCATION_FIELD, normalize_category(_field(LOCATION_FIELD)), "location_description"
    )


def year_counts(lines: DataFrame) -> DataFrame:
    return keyed_field_counts(lines, DATE_FIELD, year_from_date_text(_field(DATE_FIELD)), "year")


def arrest_status_counts(lines: DataFrame) -> DataFrame:
    return keyed_field_counts(lines, ARREST_FIELD, arrest_status(_field(ARREST_FIELD)), "status")


def district_arrest_counts(lines: DataFrame) -> DataFrame:
    key = lstrip_ws(_field(DISTRICT_FIELD))
    return keyed_field_counts(
        lines,
        DISTRICT_FIELD,
        F.when(key != "", key),
        "district",
        keep=F.lower(_field(ARREST_FIELD)) == "true",
    )


# A written count line: the key, which may hold tabs, and its count after the last tab.
KEYED_LINE = r"(?s)^(.*)\t([+-]?[0-9]+)\z"


def read_keyed_output(spark: SparkSession, path: str, key: str, value: str, value_type: str = "bigint") -> DataFrame:
    """Parse written ``key<TAB>value`` lines back into typed rows (split at the last tab)."""
    return read_text_lines(spark, path).select(
        restore_breaks(F.regexp_extract("line", KEYED_LINE, 1)).alias(key),
        F.regexp_extract("line", KEYED_LINE, 2).cast(value_type).alias(value),
    )


def run_count_job(spark: SparkSession, counts: DataFrame, key: str, output: str) -> DataFrame:
    """Write counts as keyed text in key order and return them as read back."""
    write_keyed_counts(counts, output, key, "count")
    return read_keyed_output(spark, output, key, "count")


def _lines_job(spark: SparkSession, data_dir: str, build, key: str, name: str, output: str | None) -> DataFrame:
    lines = read_incident_lines(spark, data_dir)
    return run_count_job(spark, build(lines), key, output or run_folder(spark, name))


def count_job_types(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Count job: incidents per category from export lines, as keyed text."""
    return _lines_job(spark, data_dir, type_counts, "primary_type", "count-job-types", output)


def count_job_locations(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Count job: incidents per place from export lines, as keyed text."""
    return _lines_job(spark, data_dir, location_counts, "location_description", "count-job-locations", output)


def count_job_years(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Count job: incidents per year cut from the raw date text, as keyed text."""
    return _lines_job(spark, data_dir, year_counts, "year", "count-job-years", output)


def count_job_arrest_status(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Count job: arrested against not-arrested incidents, as keyed text."""
    return _lines_job(spark, data_dir, arrest_status_counts, "status", "count-job-arrest-status", output)


def count_job_arrests_by_district(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Count job: arrests per raw district text, as keyed text."""
    return _lines_job(spark, data_dir, district_arrest_counts, "district", "count-job-district-arrests", output)


TASKS = ("type", "location", "year", "arrest", "district")


# The count tasks: name, field read, and the key it yields.
def _all_count_keys() -> list[tuple[str, int, Column]]:
    district = lstrip_ws(_field(DISTRICT_FIELD))
    return [
        ("type", TYPE_FIELD, normalize_category(_field(TYPE_FIELD))),
        ("location", LOCATION_FIELD, normalize_category(_field(LOCATION_FIELD))),
        ("year", DATE_FIELD, year_from_date_text(_field(DATE_FIELD))),
        ("arrest", ARREST_FIELD, arrest_status(_field(ARREST_FIELD))),
        (
            "district",
            DISTRICT_FIELD,
            F.when((F.lower(_field(ARREST_FIELD)) == "true") & (district != ""), district),
        ),
    ]


def all_counts(lines: DataFrame) -> DataFrame:
    """Every count-job distribution from one pass over export lines."""
    return task_counts(count_job_records(lines, 1), TASKS)


def task_counts(records: DataFrame, tasks: tuple[str, ...]) -> DataFrame:
    """The distributions of the named count tasks from one pass over records.

    Each kept record yields one (task, key) pair per count it takes part in; a
    single aggregate, combined map-side, counts them all. Output: task, key, count.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(task).alias("task"), F.when(F.size("fields") >= index + 1, key).alias("key"))
            for task, index, key in _all_count_keys()
            if task in tasks
        ]
    )
    keyed = records.select(F.explode(pairs).alias("p")).select("p.task", "p.key").filter(F.col("key").isNotNull())
    return keyed.groupBy("task", "key").agg(F.count(F.lit(1)).alias("count"))


def write_task_counts(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    """Write ``task, key, count`` rows as one keyed text output per task; return them as read back."""
    lines = counts.orderBy("task", "key").select(
        "task", F.concat_ws("\t", escape_breaks(F.col("key")), F.col("count").cast("string")).alias("value")
    )
    lines.write.mode("overwrite").partitionBy("task").text(path)
    # Task names are text even where they look like numbers.
    back = spark.read.schema("value string, task string").text(path)
    return back.select(
        "task",
        restore_breaks(F.regexp_extract("value", KEYED_LINE, 1)).alias("key"),
        F.regexp_extract("value", KEYED_LINE, 2).cast("bigint").alias("count"),
    )


def count_job_all(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Count job: all five distributions from one parse of the export lines.

    Writes one headerless ``key<TAB>count`` text output per task (folders
    ``task=<name>``), each in key order, replacing earlier output; returns the
    counts as read back.
    """
    counts = all_counts(read_incident_lines(spark, data_dir))
    return write_task_counts(spark, counts, output or run_folder(spark, "count-job-all"))


def csv_count_job(spark: SparkSession, path: str, task: str, output: str | None = None) -> DataFrame:
    """Count job on CSV export files in place: the distribution of one of :data:`TASKS`.

    Written as ``key<TAB>count`` text in key order under ``output/task``, replacing the
    output of an earlier run; returns ``task, key, count`` as read back.
    """
    if task not in TASKS:
        raise ValueError(f"unknown count task {task!r}: choose from {', '.join(TASKS)}")
    counts = task_counts(counted_records(file_records(spark, path), 1), (task,)).drop("task")
    written = run_count_job(spark, counts, "key", f"{output or run_folder(spark, 'csv-counts')}/{task}")
    return written.select(F.lit(task).alias("task"), "key", "count")


def positional_field_scan(spark: SparkSession, data_dir: str, index: int = LOCATION_FIELD) -> DataFrame:
    """One field by position from export lines, as the count jobs read it."""
    return positional_field(read_incident_lines(spark, data_dir), index)


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files read by header name into text columns."""
    return read_incident_export(read_incident_lines(spark, data_dir))


def policy_year_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counts of the count-job policy against the report-job policy on the same files.

    Both policies read the same assembled records in one pass: each record
    yields its count-job year (the year text cut from field 2, digits only) and
    its report-job year (the integer ``Year`` field bound by header name), and
    a single aggregate counts both. One row per year on either side (null
    included), with ``difference`` as report minus count.
    """
    lines = read_incident_lines(spark, data_dir)
    records = bind_headers(lines, export_records(lines))
    count_year = year_from_date_text(_field(DATE_FIELD))
    counted = (
        (F.size("fields") >= DATE_FIELD + 1)
        & (_field(0) != "ID")
        & F.coalesce(count_year.rlike(r"^[0-9]+$"), F.lit(False))
    )
    reported = (F.col("line_no") != F.col("header_line")) & (F.size("fields") > 0)
    report_year = integer_value(field_at("fields", F.col("pos_year")))
    sides = records.select(
        F.when(counted, count_year.try_cast("int")).alias("count_year"),
        counted.alias("counted"),
        report_year.alias("report_year"),
        reported.alias("reported"),
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("count").alias("side"), F.col("count_year").alias("year"), F.col("counted").alias("keep")),
                F.struct(F.lit("report").alias("side"), F.col("report_year").alias("year"), F.col("reported").alias("keep")),
            )
        ).alias("s")
    ).filter(F.col("s.keep"))
    per_year = sides.groupBy(F.col("s.year").alias("year")).agg(
        F.count_if(F.col("s.side") == "count").alias("count_job"),
        F.count_if(F.col("s.side") == "report").alias("report_job"),
    )
    return per_year.select(
        "year",
        F.col("count_job").cast("bigint").alias("count_job"),
        F.col("report_job").cast("bigint").alias("report_job"),
        (F.col("report_job") - F.col("count_job")).cast("bigint").alias("difference"),
    )


# ---------------------------------------------------------------- mapper output


def keyed_counts_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid keyed count lines as ``task, key, value``."""
    return scan_keyed_counts(read_count_lines(spark, data_dir))


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of values per task and key over valid mapper lines."""
    parsed = scan_keyed_counts(read_count_lines(spark, data_dir))
    return parsed.groupBy("task", "key").agg(F.sum("value").cast("decimal(38,0)").alias("total"))


def reduce_mapper_output(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Reduce job: totals per task and key, written as one keyed text output per task.

    The output is range-partitioned on (task, key) and written partitioned by
    task, so each task's files are in key order. Returns the totals read back.
    """
    totals = sum_by_key(spark, data_dir)
    path = output or run_folder(spark, "reduce-mapper-output")
    lines = totals.orderBy("task", "key").select(
        "task", F.concat_ws("\t", escape_breaks(F.col("key")), F.col("total").cast("string")).alias("value")
    )
    lines.write.mode("overwrite").partitionBy("task").text(path)
    # Task names are text even where they look like numbers.
    back = spark.read.schema("value string, task string").text(path)
    return back.select(
        "task",
        restore_breaks(F.regexp_extract("value", KEYED_LINE, 1)).alias("key"),
        F.regexp_extract("value", KEYED_LINE, 2).cast("decimal(38,0)").alias("total"),
    )


def keyed_counts_write(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Category counts of the incident table written as keyed text; returns the lines read back."""
    path = output or run_folder(spark, "keyed-counts")
    write_keyed_counts(count_by_type(read_incidents(spark, data_dir)), path, "primary_type", "count")
    return read_text_lines(spark, path)


# ---------------------------------------------------------------- DuckDB equivalents

_WS = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"

# Valid keyed count lines of the mapper output, typed.
KEYED_COUNTS_SCAN_SQL = f"""
WITH s AS (SELECT task, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS t FROM count_lines),
p AS (SELECT task,
             CASE WHEN instr(t, chr(9)) > 0 THEN substr(t, 1, instr(t, chr(9)) - 1) END AS key,
             CASE WHEN instr(t, chr(9)) > 0 THEN substr(t, instr(t, chr(9)) + 1) END AS rest FROM s)
SELECT task, key, CAST(regexp_extract(rest, '^[ \\t\\n\\x0B\\f\\r]*([+-]?[0-9]{{1,38}})[ \\t\\n\\x0B\\f\\r]*$', 1) AS DECIMAL(38,0)) AS value
FROM p WHERE key IS NOT NULL AND key <> '' AND regexp_full_match(rest, '[ \\t\\n\\x0B\\f\\r]*[+-]?[0-9]{{1,38}}[ \\t\\n\\x0B\\f\\r]*')
"""

# Exact totals per task and key.
SUM_BY_KEY_SQL = f"""
SELECT task, key, CAST(SUM(value) AS DECIMAL(38,0)) AS total FROM ({KEYED_COUNTS_SCAN_SQL}) GROUP BY task, key
"""

# Written lines of the category counts of the incident table.
KEYED_COUNTS_WRITE_SQL = r"""
SELECT primary_type || chr(9) || CAST(COUNT(*) AS VARCHAR) AS line FROM (
  SELECT coalesce(NULLIF(regexp_replace(primary_type,
           '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), ''),
         'UNKNOWN') AS primary_type FROM incidents)
GROUP BY primary_type
"""
