"""Published figures over incidents: subtotals, revisions, reporting delay, distinct counts, forecasts.

Each figure is totalled as finely as it needs before rows are combined further, so that
a busy category, district or day reaches the shuffle as a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import integer_value, label_from_flag, normalize_category, occurred_at, strip_ws
from blotter.operators.cleaning import SENTINEL

LEVELS = ("category", "district", "year")
DAY = 86_400_000_000

# Base-2 logarithm of the registers of a distinct-count sketch: a standard error of 0.8 %.
SKETCH_BITS = 14


def count_rows() -> Column:
    return F.count(F.lit(1))


def incident_subtotals(current: DataFrame) -> DataFrame:
    """Incidents and arrests by category, district and year, with every subtotal.

    ``grouped_by`` names the columns a row is grouped by, which tells a missing year from a
    subtotal over years.
    """
    finest = current.select(
        normalize_category("primary_type").alias("category"),
        F.coalesce(integer_value("district"), F.lit(SENTINEL)).alias("district"),
        integer_value("year").alias("year"),
        label_from_flag("arrest").alias("label"),
    )
    finest = finest.groupBy(*LEVELS).agg(count_rows().alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("n_arrests"))
    named = F.concat_ws(",", *(F.when(F.grouping(name) == 0, F.lit(name)) for name in LEVELS))
    totals = finest.cube(*LEVELS).agg(
        named.alias("grouped_by"), F.sum("n").alias("incidents"), F.sum("n_arrests").cast("bigint").alias("arrests")
    )
    return totals.where("incidents > 0").select("grouped_by", *LEVELS, "incidents", "arrests", (F.col("arrests") / F.col("incidents")).alias("arrest_rate"))


def figure_revisions(raw: DataFrame) -> DataFrame:
    """Incidents and arrests per year as known at the end of each landing month.

    An incident counts with its latest version that had landed by then. Its versions are
    turned into additions to one year and removals from another, which are totalled per
    month; running totals over the months give the figures.
    """
    report_date = F.add_months(F.trunc(F.to_date("ingested_at"), "month"), 1)
    version = F.struct("updated_on", integer_value("year").alias("year"), F.coalesce(label_from_flag("arrest"), F.lit(0)).alias("arrests"))
    landed = raw.groupBy("id", report_date.alias("report_date")).agg(F.max(version).alias("version"))
    by_id = Window.partitionBy("id").orderBy("report_date")
    known = landed.withColumn("now", F.max("version").over(by_id.rowsBetween(Window.unboundedPreceding, 0)))
    known = known.withColumn("before", F.lag("now").over(by_id))

    def step(of: str, sign: int) -> Column:
        return F.struct(F.col(f"{of}.year").alias("year"), F.lit(sign).alias("incidents"), (sign * F.col(f"{of}.arrests")).alias("arrests"))

    steps = F.when(F.col("before").isNull(), F.array(step("now", 1))).otherwise(F.array(step("now", 1), step("before", -1)))
    changes = known.select("report_date", F.inline(steps)).groupBy("report_date", "year").agg(
        F.sum("incidents").alias("incidents_change"), F.sum("arrests").cast("bigint").alias("arrests_change")
    )

    # Months without changes to a year repeat its figures.
    per_year = changes.groupBy("year").agg(F.map_from_entries(F.collect_list(F.struct("report_date", F.struct("incidents_change", "arrests_change")))).alias("changes"))
    months = [r[0] for r in raw.select(report_date).distinct().collect()]
    dates = F.array(*(F.lit(month) for month in months)).cast("array<date>")
    filled = per_year.select("year", "changes", F.explode(dates).alias("report_date"))
    so_far = Window.partitionBy("year").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    for name in ("incidents", "arrests"):
        change = F.coalesce(F.try_element_at("changes", F.col("report_date"))[f"{name}_change"], F.lit(0).cast("bigint"))
        filled = filled.withColumn(f"{name}_change", change).withColumn(name, F.sum(f"{name}_change").over(so_far))
    return filled.where("incidents > 0").select("report_date", "year", "incidents", "arrests", "incidents_change", "arrests_change")


def microseconds(start: str, end: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def first_landed(raw: DataFrame, *columns: str) -> DataFrame:
    """The row of each id that landed first, of those the latest version."""
    newest = F.expr("timestampdiff(MICROSECOND, updated_on, TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("newest")
    return raw.groupBy("id").agg(F.min(F.struct("ingested_at", newest, *columns)).alias("row")).select("id", "row.ingested_at", *(f"row.{c}" for c in columns))


def reporting_delay(raw: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 99th percentile of the days from occurrence to landing, by category.

    Incidents from before the first landing day are backfill and left out. The ranks of both
    values are right to one part in ``accuracy``.
    """
    start = raw.agg(F.min("ingested_at")).first()[0]
    found = first_landed(raw, "primary_type", "date_raw").select(
        F.lower(strip_ws("primary_type")).alias("category"), "ingested_at", occurred_at("date_raw").alias("at")
    )
    found = found.where((F.col("category") != "") & (F.col("at") >= F.date_trunc("day", F.lit(start)).cast("timestamp_ntz")))
    delays = found.groupBy("category").agg(
        count_rows().alias("incidents"),
        F.percentile_approx(microseconds("at", "ingested_at") / DAY, [0.5, 0.99], accuracy).alias("days"),
    )
    return delays.select("category", "incidents", F.col("days")[0].alias("median_days"), F.col("days")[1].alias("p99_days"))


def add_landing_days(rows: DataFrame, summaries: str) -> None:
    """Store one summary per landing day of ``rows``: its row count and a sketch of its ids.

    The rows must hold whole landing days. A day that is stored already is replaced; the
    other days are not read.
    """
    days = rows.groupBy(F.to_date("ingested_at").alias("day")).agg(count_rows().alias("rows"), F.hll_sketch_agg("id", SKETCH_BITS).alias("ids"))
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(summaries)


def distinct_incident_rollup(spark: SparkSession, summaries: str) -> DataFrame:
    """Rows and distinct incidents per landing day, per month and overall, from the stored summaries."""
    days = spark.read.parquet(summaries).select(F.col("day").cast("date").alias("day"), "rows", "ids")
    # A sketch joined with itself forgets the order in which it was filled.
    distinct = F.hll_sketch_estimate(F.hll_union("ids", "ids")).alias("incidents")

    def periods(name: str, start: Column) -> DataFrame:
        merged = days.groupBy(start.alias("start")).agg(F.min("day").alias("first_day"), F.sum("rows").alias("rows"), F.hll_union_agg("ids").alias("ids"))
        return merged.select(F.lit(name).alias("period"), F.coalesce("start", "first_day").alias("start"), "rows", distinct)

    all_days = periods("day", F.col("day")).union(periods("month", F.trunc("day", "month").cast("date")))
    return all_days.union(periods("all", F.lit(None).cast("date")))


def district_forecast(current: DataFrame, year: int, base_years: int = 3) -> DataFrame:
    """Expected incidents of each district in every month of ``year``, with what happened.

    Last year's total is dealt out by each district's and each calendar month's share of the
    ``base_years`` before ``year``. Single months of a district are small numbers, so these shares
    foretell them better than the same month of last year does. A district without incidents in
    those years is expected to have none. Incidents without a readable date are left out.
    """
    monthly = (
        current.select(F.coalesce(integer_value("district"), F.lit(SENTINEL)).alias("district"), F.trunc(occurred_at("date_raw"), "month").alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("district", "month")
        .agg(count_rows().alias("n"))
    )
    years_back = year - F.year("month")
    is_base = years_back.between(1, base_years)
    by_month = monthly.where(is_base).groupBy(F.month("month").alias("month"))
    # At most twelve rows.
    base = by_month.agg(F.sum("n").alias("n"), F.sum(F.when(years_back == 1, F.col("n")).otherwise(0)).alias("last")).collect()
    total, last = sum(r["n"] for r in base), sum(r["last"] for r in base)
    # What one incident of a district's base years adds to each calendar month.
    season = dict.fromkeys(range(1, 13), 0.0) | {r["month"]: last * r["n"] / total**2 for r in base}

    # At most 24 months of each district are kept apart.
    recent = F.when(years_back.between(0, 1), F.struct("month", "n"))
    districts = monthly.groupBy("district").agg(
        F.coalesce(F.sum(F.when(is_base, F.col("n"))), F.lit(0)).alias("district_base"),
        F.map_from_entries(F.collect_list(recent)).alias("counts"),
    )
    months = F.expr(f"sequence(DATE'{year}-01-01', DATE'{year}-12-01', INTERVAL 1 MONTH)")
    rows = districts.select("*", F.explode(months).alias("month"))

    def count_of(month: Column) -> Column:
        return F.coalesce(F.try_element_at("counts", month), F.lit(0).cast("bigint"))

    weight = F.element_at(F.array(*(F.lit(season[m]) for m in range(1, 13))), F.month("month"))
    return rows.select(
        "district",
        "month",
        (F.col("district_base") * weight).alias("forecast"),
        count_of(F.col("month")).alias("actual"),
        count_of(F.add_months("month", -12)).alias("last_year"),
    )
