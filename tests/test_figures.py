"""Approximate figures against exact ones, and summaries that grow by landing days."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from blotter.functions import integer_value, occurred_at
from blotter.operators import figures
from blotter.operators.quality import current_incidents
from blotter.plans import figure_queries
from blotter.plans.hotspot_queries import _CURRENT
from blotter.sources.tables import read_incidents


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_delays_have_the_right_ranks(spark, data_root, size):
    path = f"{data_root}/{size}"
    found = {r.category: r for r in figure_queries.reporting_delay(spark, path).collect()}
    con = duckdb.connect()
    con.sql(f"CREATE VIEW incidents AS SELECT * FROM '{path}/incidents.parquet'")
    rows = con.sql(
        f"""{_CURRENT.replace("FROM latest", "FROM (SELECT DISTINCT ON (id) * FROM incidents ORDER BY id, ingested_at, updated_on DESC)")}
        SELECT lower(trim(primary_type)), date_diff('microsecond', occurred, ingested_at) / 86400000000 FROM c
        WHERE occurred >= (SELECT date_trunc('day', MIN(ingested_at)) FROM incidents) AND trim(primary_type) <> ''"""
    ).fetchall()
    delays = {}
    for category, days in rows:
        delays.setdefault(category.strip(), []).append(days)
    assert {c: r.incidents for c, r in found.items()} == {c: len(v) for c, v in delays.items()}
    for category, own in delays.items():
        for q, value in ((0.5, found[category].median_days), (0.99, found[category].p99_days)):
            assert min(abs(d - value) for d in own) < 1e-9
            below, upto = (sum(d < value + e for d in own) / len(own) for e in (-1e-9, 1e-9))
            assert below <= q + 0.005 and upto >= q - 0.005


def test_distinct_counts_from_daily_summaries(spark, sf001, scratch):
    raw = read_incidents(spark, sf001)
    later = F.col("ingested_at") >= F.lit("2025-09-15").cast("timestamp_ntz")
    figures.add_landing_days(raw.where(~later), scratch)
    # New days leave the stored ones alone; a repeated day replaces itself.
    for _ in range(2):
        figures.add_landing_days(raw.where(later).orderBy(F.rand()), scratch)
    found = {(r.period, r.start): r for r in figures.distinct_incident_rollup(spark, scratch).collect()}
    day = F.to_date("ingested_at")
    for period, start in (("day", day), ("month", F.trunc(day, "month")), ("all", F.lit(raw.select(F.min(day)).first()[0]))):
        exact = raw.groupBy(start.alias("start")).agg(F.count("*").alias("rows"), F.countDistinct("id").alias("ids")).collect()
        assert len(exact) == sum(p == period for p, _ in found)
        for r in exact:
            assert found[period, r.start].rows == r.rows
            assert abs(found[period, r.start].incidents - r.ids) <= max(1, 0.05 * r.ids)


def test_changes_of_published_figures(spark):
    # Incident 1 moves to another year and is then cleared up; a late copy of an old version changes nothing.
    rows = [(1, "2020", "false", "2025-01-05", "2025-01-06"), (1, "2021", "false", "2025-02-05", "2025-02-06"), (1, "2021", "true", "2025-04-01", "2025-04-02"), (1, "2020", "false", "2025-01-05", "2025-05-02"), (2, None, "true", "2025-02-01", "2025-02-01")]
    raw = spark.createDataFrame(rows, "id long, year string, arrest string, updated_on string, ingested_at string")
    raw = raw.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("updated_on", "ingested_at")})
    found = sorted((str(r.report_date), str(r.year), *r[2:]) for r in figures.figure_revisions(raw).collect())
    assert found == [
        ("2025-02-01", "2020", 1, 0, 1, 0),
        ("2025-03-01", "2021", 1, 0, 1, 0),
        ("2025-03-01", "None", 1, 1, 1, 1),
        ("2025-05-01", "2021", 1, 1, 0, 1),
        ("2025-05-01", "None", 1, 1, 0, 0),
        ("2025-06-01", "2021", 1, 1, 0, 0),
        ("2025-06-01", "None", 1, 1, 0, 0),
    ]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_last_year(spark, data_root, size):
    path = f"{data_root}/{size}"
    rows = figure_queries.district_forecast(spark, path).collect()
    current = current_incidents(read_incidents(spark, path)).select(
        F.coalesce(integer_value("district"), F.lit(-1)).alias("district"), occurred_at("date_raw").alias("at")
    )
    counts = Counter((r.district, r.at.year, r.at.month) for r in current.where("at IS NOT NULL").collect())
    assert Counter((r.district, r.month.month) for r in rows) == Counter((d, m) for d in {d for d, _, _ in counts} for m in range(1, 13))
    for r in rows:
        assert r.month.year == 2025 and r.month.day == 1 and r.forecast >= 0
        assert (r.actual, r.last_year) == (counts[r.district, 2025, r.month.month], counts[r.district, 2024, r.month.month])
    if sum(r.actual for r in rows) >= 500:
        assert sum(abs(r.forecast - r.actual) for r in rows) <= sum(abs(r.last_year - r.actual) for r in rows)


def test_forecast_rests_on_earlier_years(spark):
    # District 1 has two thirds of the base years' incidents; June has half of them, and 2024 had four.
    dates = {1: ["06/01/2024", "06/02/2024", "01/03/2023", "06/03/2022"], 2: ["01/05/2024", "02/05/2024"], 3: ["01/01/2019"]}
    old = [(str(d), f"{day} 10:00:00 AM") for d, days in dates.items() for day in days]
    new = [("1", "06/09/2025 10:00:00 AM"), ("1", "03/09/2026 10:00:00 AM"), (None, "no date")]

    def forecast(rows):
        table = spark.createDataFrame(rows, "district string, date_raw string")
        return {(r.district, r.month.month): r for r in figures.district_forecast(table, 2025).collect()}

    found, before = forecast(old + new), forecast(old)
    assert {k: r.forecast for k, r in found.items()} == {k: r.forecast for k, r in before.items()} and len(found) == 36
    assert found[1, 6].forecast == pytest.approx(4 * 4 / 6 * 3 / 6)
    assert (found[1, 6].actual, found[1, 6].last_year, found[3, 1].forecast, found[2, 3].forecast) == (1, 2, 0, 0)
    assert sum(r.forecast for r in found.values()) == pytest.approx(4)
    assert forecast(new[2:]) == {}
    assert {r.forecast for r in forecast(new[:1]).values()} == {0}
