"""Data quality: validation checks, quarantine and the current version of each incident.

Repeats are resolved with aggregates, not windows over whole groups: the
current version of an id is the ``max`` of a struct led by ``updated_on``, which
Spark combines map-side, so an id delivered millions of times still reaches the
shuffle as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import flag_is_recognised, hour_of_day, integer_value, is_blank

# Row checks of the quarantine, in ascending name order.
QUARANTINE_CHECKS = ("arrest_unrecognised", "date_unparsed", "district_not_integer", "type_blank", "year_not_integer")

# All checks of the validation report, in report order.
REPORT_CHECKS = (
    "date_unparsed",
    "district_not_integer",
    "year_not_integer",
    "arrest_unrecognised",
    "domestic_unrecognised",
    "type_blank",
    "location_blank",
    "exact_repeat",
    "superseded_version",
)


def row_checks() -> dict[str, Column]:
    """Boolean failure expressions of the checks that look at one row alone."""
    return {
        "date_unparsed": hour_of_day("date_raw").isNull(),
        "district_not_integer": integer_value("district").isNull(),
        "year_not_integer": integer_value("year").isNull(),
        "arrest_unrecognised": ~flag_is_recognised("arrest"),
        "domestic_unrecognised": ~flag_is_recognised("domestic"),
        "type_blank": is_blank("primary_type"),
        "location_blank": is_blank("location_description"),
    }


def with_reasons(raw: DataFrame, checks: tuple[str, ...] = QUARANTINE_CHECKS) -> DataFrame:
    """Add ``reasons`` (failed checks, ascending) and ``status`` (clean or quarantined)."""
    exprs = row_checks()
    names = sorted(checks)
    reasons = F.filter(
        F.array(*[F.when(exprs[n], F.lit(n)) for n in names]), lambda x: x.isNotNull()
    ).cast("array<string>")
    return raw.withColumn("reasons", reasons).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantined"))
    )


def current_incidents(raw: DataFrame, key: str = "id", version: str = "updated_on") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, values unchanged.

    Rows equal in key and version are identical, so exact repeats collapse. The
    merge is idempotent: applying it to its own output changes nothing.
    """
    others = [c for c in raw.columns if c not in (key, version)]
    latest = raw.groupBy(key).agg(F.max(F.struct(version, *others)).alias("v"))
    return latest.select(key, *[F.col(f"v.{c}").alias(c) for c in (version, *others)]).select(*raw.columns)


def incident_history(raw: DataFrame, key: str = "id", version: str = "updated_on", landed: str = "ingested_at") -> DataFrame:
    """Every version of each ``key``, with its number, validity and changed columns.

    Rows equal in key and version are copies and count once. A version is valid until
    the next one's ``version`` time. ``changed_fields`` names the columns, ascending,
    whose value differs from the version before; key, version and landing time are left out.
    """
    compared = sorted(c for c in raw.columns if c not in (key, version, landed))
    in_order = Window.partitionBy(key).orderBy(version)
    versions = raw.dropDuplicates([key, version]).select(
        "*",
        F.row_number().over(in_order).alias("version"),
        F.lead(version).over(in_order).alias("valid_to"),
        # Column by column: a struct of them would be shuffled in addition to the columns.
        F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(in_order)), F.lit(c)) for c in compared]).alias("changed"),
    )
    no_fields = F.array().cast("array<string>")
    return versions.select(
        *raw.columns,
        "version",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.when(F.col("version") == 1, no_fields).otherwise(F.array_compact("changed")).alias("changed_fields"),
    )


def validation_counts(raw: DataFrame, key: str = "id", version: str = "updated_on") -> DataFrame:
    """``check, rows``: how many rows fail each check; all checks are always present."""
    exprs = row_checks()
    per_row = raw.agg(*[F.count_if(exprs[name]).alias(name) for name in exprs])

    # Rows equal in key and version are copies, so their counts give the copies
    # beyond the first without comparing whole rows.
    versions = raw.groupBy(key, version).agg(F.count(F.lit(1)).alias("rows"))
    exact = versions.agg(F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("exact_repeat"))

    # Rows of an id that has a later version, by joining those counts to each id's
    # latest version; adaptive execution splits a skewed id in the join.
    latest = raw.groupBy(key).agg(F.max(version).alias("latest"))
    superseded = (
        versions.join(latest, key)
        .agg(F.coalesce(F.sum(F.when(F.col(version) < F.col("latest"), F.col("rows"))), F.lit(0)).alias("superseded_version"))
    )
    row_names = [n for n in REPORT_CHECKS if n in exprs]
    stack = ", ".join(f"'{name}', CAST(`{name}` AS BIGINT)" for name in row_names)
    stacked = per_row.selectExpr(f"stack({len(row_names)}, {stack}) AS (check, rows)")
    return stacked.unionByName(
        exact.select(F.lit("exact_repeat").alias("check"), F.col("exact_repeat").cast("bigint").alias("rows"))
    ).unionByName(
        superseded.select(
            F.lit("superseded_version").alias("check"), F.col("superseded_version").cast("bigint").alias("rows")
        )
    )


def repeat_deliveries_by_day(raw: DataFrame, key: str = "id", version: str = "updated_on", landed: str = "ingested_at") -> DataFrame:
    """Per landing day: rows, exact copies beyond the first, and corrected versions.

    A corrected version is a row whose id already has a row with an earlier
    ``version``. Rows equal in key and version are copies and land together, so
    both measures come from counts per key and version, not from whole rows.
    """
    day = F.date_trunc("day", F.col(landed)).cast("timestamp_ntz")
    versions = raw.groupBy(key, version, day.alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    per_day = versions.groupBy("day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.col("rows") - 1).cast("bigint").alias("exact_copies"),
    )
    first = raw.groupBy(key).agg(F.min(version).alias("first_version"))
    corrections = (
        versions.join(first, key)
        .filter(F.col(version) > F.col("first_version"))
        .groupBy("day")
        .agg(F.sum("rows").cast("bigint").alias("corrected_versions"))
    )
    return per_day.join(corrections, "day", "left").select(
        F.col("day").alias("landing_day"),
        "rows",
        "exact_copies",
        F.coalesce("corrected_versions", F.lit(0)).cast("bigint").alias("corrected_versions"),
    )
