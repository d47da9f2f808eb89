"""Streaming jobs: results equal the batch answers, also across a stop and restart."""

from __future__ import annotations

import os
import time

import duckdb
import pytest

from blotter.operators import models
from blotter.operators.cleaning import prepare_incidents
from blotter.operators.models import fit_arrest_model, score
from blotter.operators.quality import current_incidents
from blotter.operators.reports import count_by_type
from blotter.plans.hotspot_queries import BEAT_BURSTS_SQL
from blotter.plans.model_queries import config_of
from blotter.sources.tables import INCIDENT_COLUMNS, read_incidents
from blotter.streaming import jobs
from blotter.streaming.tables import COMPACTED


def land(spark, rows, folder, batches):
    """Write rows as landing files in ingested_at order, oldest modification time first."""
    ordered = rows.repartitionByRange(batches, "ingested_at").sortWithinPartitions("ingested_at")
    ordered.write.mode("overwrite").parquet(folder)
    parts = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    base = time.time() - 1000
    for i, name in enumerate(parts):
        os.utime(os.path.join(folder, name), (base + i, base + i))
    return [os.path.join(folder, p) for p in parts]


def test_upsert_and_counts_survive_restart(spark, sf0001, scratch):
    incidents = read_incidents(spark, sf0001).select(*INCIDENT_COLUMNS)
    landing = os.path.join(scratch, "landing")
    staged = os.path.join(scratch, "staged")
    files = land(spark, incidents, staged, 6)
    os.makedirs(landing)
    for f in files[:3]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    table, ckpt = os.path.join(scratch, "current"), os.path.join(scratch, "ckpt")
    counts, counts_ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "counts_ckpt")
    jobs.stream_upsert_incidents(spark, landing, table, ckpt, files_per_batch=2)
    jobs.stream_type_counts(spark, landing, counts, counts_ckpt, files_per_batch=2)
    # More files land; the restarted jobs read only those.
    for f in files[3:]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    current = jobs.stream_upsert_incidents(spark, landing, table, ckpt, files_per_batch=2)
    typed = jobs.stream_type_counts(spark, landing, counts, counts_ckpt, files_per_batch=2)
    # A rerun with nothing new changes nothing.
    current = jobs.stream_upsert_incidents(spark, landing, table, ckpt)
    want = sorted(map(tuple, current_incidents(incidents).collect()))
    # The compacted table has one row per id by itself. A compaction that was cut short is ignored.
    stored = sorted(os.listdir(os.path.join(table, COMPACTED)))
    assert spark.read.parquet(os.path.join(table, COMPACTED, stored[-1])).count() == len(want)
    os.makedirs(os.path.join(table, COMPACTED, "batch=000000000999"))
    assert jobs.current_table(spark, table).count() == len(want)
    assert sorted(map(tuple, current.select(*INCIDENT_COLUMNS).collect())) == want
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, count_by_type(incidents).collect()))


def test_landing_days(spark, sf0001, scratch):
    incidents = read_incidents(spark, sf0001)
    landing = os.path.join(scratch, "landing")
    land(spark, incidents, landing, 4)
    report = jobs.landing_day_counts(spark, landing, os.path.join(scratch, "t"), os.path.join(scratch, "c"), 1)
    got = {r.window_start: (r.rows, r.arrests, r.distinct_ids) for r in report.collect()}
    want = {}
    for r in incidents.select("ingested_at", "arrest", "id").collect():
        day = r.ingested_at.replace(hour=0, minute=0, second=0, microsecond=0)
        rows, arrests, ids = want.get(day, (0, 0, set()))
        label = 1 if (r.arrest or "").lower() in ("true", "1", "yes") else 0
        want[day] = (rows + 1, arrests + label, ids | {r.id})
    assert got == {d: (a, b, len(c)) for d, (a, b, c) in want.items()}


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_bursts_equal_sql_after_a_restart(spark, data_root, scratch, files_per_batch):
    incidents = read_incidents(spark, os.path.join(data_root, "sf0.01"))
    landing, staged = (os.path.join(scratch, name) for name in ("landing", "staged"))
    files = land(spark, incidents, staged, 5)
    os.makedirs(landing)
    for part in (files[:2], files[2:]):
        for f in part:
            os.rename(f, os.path.join(landing, os.path.basename(f)))
        found = jobs.stream_beat_bursts(spark, landing, os.path.join(scratch, "t"), os.path.join(scratch, "c"), files_per_batch)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW incidents AS SELECT * FROM '{data_root}/sf0.01/incidents.parquet'")
    want = con.sql(BEAT_BURSTS_SQL).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert {r[1] for r in want} == {"burst", "late"}


def test_scores_survive_restart(spark, sf0001, scratch):
    incidents = read_incidents(spark, sf0001)
    prepared = prepare_incidents(incidents)
    model = fit_arrest_model(prepared, config_of("LogisticRegression"))
    saved, landing, staged = (os.path.join(scratch, name) for name in ("model", "landing", "staged"))
    model.save(saved)
    files = land(spark, incidents, staged, 4)
    os.makedirs(landing)
    for part in (files[:2], files[2:]):
        for f in part:
            os.rename(f, os.path.join(landing, os.path.basename(f)))
        table, progress = os.path.join(scratch, "scores"), os.path.join(scratch, "progress")
        found = jobs.stream_score_incidents(spark, landing, saved, table, progress, files_per_batch=1)
    want = score(model, prepared).select("id", "label", "score")
    assert sorted(map(tuple, found.select("id", "label", "score").collect())) == sorted(map(tuple, want.collect()))


def test_stream_scores_each_distinct_combination_once(spark, scratch, monkeypatch):
    # Made-up incidents: 12 distinct combinations of features, each many times, and some without a category.
    rows = spark.range(1300).selectExpr(
        "id", "'H1' AS case_number", "concat('01/02/2025 0', 1 + id % 2, ':00:00 PM') AS date_raw", "'1 A ST' AS block", "'0110' AS iucr",
        "CASE WHEN id < 1200 THEN concat('T', id % 4) END AS primary_type", "'x' AS description", "'STREET' AS location_description",
        "string(id % 4 = 1) AS arrest", "'false' AS domestic", "'0111' AS beat", "string(id % 3) AS district", "'2025' AS year",
        "TIMESTAMP_NTZ'2025-06-01 00:00:00' AS updated_on", "TIMESTAMP_NTZ'2025-06-01 00:00:00' AS ingested_at",
    )
    landing, saved = os.path.join(scratch, "landing"), os.path.join(scratch, "model")
    rows.coalesce(1).write.parquet(landing)
    small = {"model": "small", "family": "random_forest", "num_trees": 3, "max_depth": 2, "random_state": 1}
    model = fit_arrest_model(prepare_incidents(rows), small)
    model.save(saved)
    scored = []

    def recorded(fitted, vectors, **options):
        scored.append(vectors.count())
        return score(fitted, vectors, **options)

    monkeypatch.setattr(models, "score", recorded)
    found = jobs.stream_score_incidents(spark, landing, saved, os.path.join(scratch, "scores"), os.path.join(scratch, "progress"))
    # The combinations without a category are three times two more; they get no score.
    assert scored == [12 + 6]
    want = score(model, prepare_incidents(rows)).select("id", "label", "score").collect()
    assert len(want) == 1200
    assert sorted(map(tuple, found.select("id", "label", "score").collect())) == sorted(map(tuple, want))


def test_stream_out_of_time_fails(spark, sf0001, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, read_incidents(spark, sf0001), landing, 4)
    with pytest.raises(TimeoutError):
        jobs.stream_type_counts(spark, landing, os.path.join(scratch, "t"), os.path.join(scratch, "c"), 1, timeout=0.01)
