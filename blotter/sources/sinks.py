"""Writers for keyed counts and reports.

Each writer replaces the output of an earlier run at the same folder (Spark's
``overwrite`` mode) and returns the folder it wrote. Reports go through Spark's
own writers from the executors; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def escape_breaks(text: Column) -> Column:
    """Text on one line: line breaks as ``\\n`` and ``\\r``, a backslash doubled."""
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def restore_breaks(text: Column) -> Column:
    """Undo :func:`escape_breaks`."""

    def restore(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), restore), "\\")


def write_keyed_counts(df: DataFrame, path: str, key: str, value: str) -> str:
    """Headerless ``key<TAB>value`` text part files, files and lines in ascending key order.

    The global sort range-partitions by key, so part files follow key order and
    each is sorted inside; no single task holds the whole output. Line breaks in
    keys are escaped (see :func:`escape_breaks`).
    """
    lines = df.orderBy(F.col(key).asc_nulls_first()).select(
        F.concat_ws("\t", escape_breaks(F.col(key)), F.col(value).cast("string")).alias("value")
    )
    lines.write.mode("overwrite").text(path)
    return path


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files in a folder, as ``line``, in file then line order."""
    return spark.read.text(path).select(F.col("value").alias("line"))


# CSV options that keep values exactly: quote and escape are both the double
# quote, padding is not trimmed, and null is told apart from empty text.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def write_csv_report(df: DataFrame, path: str, *order: Column) -> str:
    """One CSV with a header, rows in ``order``, replacing earlier output.

    Meant for bounded reports (top-k tables, per-category summaries): the rows are
    gathered into one partition and sorted there.
    """
    out = df.repartition(1)
    if order:
        out = out.sortWithinPartitions(*order)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


# Stand-in for a quoted empty field while reading, so that it stays apart from
# an unquoted empty field (null).
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report written by :func:`write_csv_report` back with its schema.

    An unquoted empty field reads as null and a quoted empty field as empty text.
    """
    opts = {**CSV_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true", "mode": "FAILFAST"}
    df = spark.read.options(**opts).schema(schema).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_json_report(df: DataFrame, path: str, partition_by: str | None = None, single_file: bool = False) -> str:
    """JSON records, one object per line, with null fields written as null.

    ``single_file`` merges into one partition; meant for bounded records such
    as run metadata.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)
    return path


def read_json_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read records written by :func:`write_json_report` with a fixed schema."""
    return spark.read.schema(schema).json(path)
