"""CSV export files read in place, as records or by header name.

Spark's CSV reader finds the records, quoted line breaks included; a file is read by one
task, so an export is best delivered as many files. The text of each record is taken from
the reader's column for records that don't fit the schema: with a schema of one field,
that is every record of several fields. The fields are then cut as for export lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.export_lines import EXPORT_HEADER_COLUMNS, bind_headers, named_fields, split_records

# A carriage return that belongs to a line ending.
_LINE_END = r"\r(?=\n|\z)"


def record_texts(spark: SparkSession, path: str) -> DataFrame:
    """The text of all records in the CSV files below ``path``, headers included.

    ``line_no`` rises within a file.
    """
    read = spark.read.schema("only_field string, record string").options(
        multiLine=True,
        lineSep="\n",
        quote='"',
        escape='"',
        nullValue="\u0000",
        columnNameOfCorruptRecord="record",
        recursiveFileLookup=True,
    )
    only = F.regexp_replace("only_field", _LINE_END, "")
    quoted = F.concat(F.lit('"'), F.replace(only, F.lit('"'), F.lit('""')), F.lit('"'))
    text = F.coalesce(F.regexp_replace("record", _LINE_END, ""), F.when(only != "", quoted), F.lit(""))
    return read.csv(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.monotonically_increasing_id().alias("line_no"), text.alias("record")
    )


def file_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of all CSV files below ``path``: ``file_name``, ``line_no`` and ``fields``.

    See :func:`blotter.sources.export_lines.field_at`.
    """
    return split_records(record_texts(spark, path), "file_name", "line_no")


def read_export_files(spark: SparkSession, path: str, columns: dict[str, str] | None = None) -> DataFrame:
    """Records of CSV export files as text columns, bound by the header names of each file.

    Missing and empty fields are null, values are not trimmed, and later copies of the header
    are ordinary records. ``row_place`` holds the file and the number of each record in it,
    however Spark groups the files. Fails when a file lacks a required name.
    """
    columns = columns or EXPORT_HEADER_COLUMNS
    lines = record_texts(spark, path).withColumnRenamed("record", "line")
    bound = bind_headers(lines, file_records(spark, path), columns)
    # A file is read by one task, so its records are numbered without gaps from its header on.
    number = (F.col("line_no") - F.col("header_line")).alias("record_no")
    return bound.where((F.size("fields") > 0) & (number > 0)).select(*named_fields(columns), F.struct("file_name", number).alias("row_place"))
