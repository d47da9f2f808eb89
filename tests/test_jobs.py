"""End-to-end jobs: what they write and what the files hold."""

from __future__ import annotations

import json
import os

import pytest

from blotter.__main__ import main
from blotter.operators import reports
from blotter.operators.cleaning import prepare_incidents
from blotter.plans import count_jobs, jobs, report_queries
from blotter.sources.export_files import read_export_files
from blotter.sources.export_lines import read_incident_export
from test_export_lines import FILES, lines_frame


def files(folder, suffix):
    return [f for f in os.listdir(folder) if f.endswith(suffix)]


def test_report_export_job(spark, sf0001, scratch):
    out = os.path.join(scratch, "reports")
    counts = {r.report: r.rows for r in jobs.report_export_job(spark, sf0001, out).collect()}
    years = report_queries.yearly_trend(spark, sf0001).count()
    assert counts == {
        "run_record": 1,
        "top_types": 10,
        "top_locations": 10,
        "yearly_trend": years,
        "arrest_overall": 1,
        "arrest_rate_top_volume": 10,
        "top_volume_by_rate": 10,
    }
    record = json.loads(open(os.path.join(out, "run_record", files(os.path.join(out, "run_record"), ".json")[0])).readline())
    assert record["cleaned_row_count"] == spark.read.parquet(os.path.join(sf0001, "incidents.parquet")).count()
    assert record["input_path"] == sf0001
    for name in ("top_types", "yearly_trend"):
        assert len(files(os.path.join(out, name), ".csv")) == 1


def test_model_export_job_writes_artefacts(spark, sf0001, scratch):
    out = os.path.join(scratch, "models")
    comparison = jobs.model_export_job(spark, sf0001, out, sample_fraction=1.0).collect()
    assert {r.model for r in comparison} == {"LogisticRegression", "RandomForest", "GBT"}
    for r in comparison:
        assert r.tn + r.fp + r.fn + r.tp == r.scored_rows <= r.test_rows
    models = sorted(d for d in os.listdir(os.path.join(out, "confusion")) if d.startswith("model="))
    assert models == ["model=GBT", "model=LogisticRegression", "model=RandomForest"]
    meta = json.loads(open(os.path.join(out, "sample_meta", files(os.path.join(out, "sample_meta"), ".json")[0])).readline())
    assert meta["ml_sample_fraction"] == 1.0 and meta["ml_row_count"] > 0
    preview = [json.loads(x) for f in files(os.path.join(out, "features_preview"), ".json")
               for x in open(os.path.join(out, "features_preview", f))]
    assert len(preview) == 5 and all(len(p["features_vector"]) == 4 for p in preview)
    importance = spark.read.option("header", "true").csv(os.path.join(out, "rf_feature_importance")).collect()
    values = [float(r.importance) for r in importance]
    assert values == sorted(values, reverse=True) and abs(sum(values) - 1) < 1e-9


def test_reduce_job_writes_per_task(spark, sf0001, scratch):
    out = os.path.join(scratch, "reduce")
    rows = count_jobs.reduce_mapper_output(spark, sf0001, out).collect()
    tasks = sorted(d for d in os.listdir(out) if d.startswith("task="))
    assert tasks and {r.task for r in rows} == {t.split("=", 1)[1] for t in tasks}
    for t in tasks:
        lines = [line.rstrip("\n") for f in sorted(files(os.path.join(out, t), ".txt")) for line in open(os.path.join(out, t, f))]
        keys = [line.rsplit("\t", 1)[0] for line in lines]
        assert keys == sorted(keys)


def test_reduce_job_keeps_line_breaks_in_keys(spark, scratch):
    rows = [("type", "a\rb\t3"), ("type", "a\\rb\t4"), ("type", "a\rb\t2")]
    spark.createDataFrame(rows, "task string, line string").write.parquet(f"{scratch}/count_lines.parquet")
    assert {(r["key"], int(r.total)) for r in count_jobs.reduce_mapper_output(spark, scratch).collect()} == {("a\rb", 5), ("a\\rb", 4)}


def test_last_year_that_fits_has_no_next_year(spark):
    rows = spark.createDataFrame([(1, 2**31 - 1, 1), (1, 2**31 - 2, 0)], "district int, year int, label int")
    assert {(r.year, r.n_change) for r in reports.district_trend(rows).collect()} == {(2**31 - 1, 0), (2**31 - 2, None)}


@pytest.fixture()
def exports(scratch):
    """The made-up export files as CSV files in one folder."""
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    for name, lines in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines) + "\n")
    return folder


def test_csv_files_read_as_their_lines(spark, exports):
    """Also with columns in another order, CRLF endings and quotes left open."""
    from_files = read_export_files(spark, exports).drop("row_place")
    from_lines = read_incident_export(lines_frame(spark)).drop("file_name", "line_no")
    assert sorted(map(tuple, from_files.collect()), key=repr) == sorted(map(tuple, from_lines.collect()), key=repr)


def test_record_places_do_not_depend_on_how_files_are_grouped(spark, exports):
    def places():
        return sorted(map(str, read_export_files(spark, exports).collect()))

    together = places()
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1)
    apart = places()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert apart == together and len(set(apart)) == len(apart)


def test_csv_file_without_a_required_name_fails(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as file:
        file.write("ID,Date\n1,x\n")
    with pytest.raises(ValueError):
        read_export_files(spark, scratch)


def test_csv_count_job_from_command_line(spark, exports, scratch):
    out = os.path.join(scratch, "counts")
    together = count_jobs.all_counts(lines_frame(spark)).collect()
    for task in ("location", "location", "district"):
        main(["csv-count", "--task", task, "--data", exports, "--out", out])
        written = count_jobs.read_keyed_output(spark, os.path.join(out, task), "key", "count")
        assert {(r["key"], r["count"]) for r in written.collect()} == {(r["key"], r["count"]) for r in together if r.task == task}
    with pytest.raises(ValueError):
        count_jobs.csv_count_job(spark, exports, "no-such-task")


def test_csv_report_job(spark, exports, scratch):
    out = os.path.join(scratch, "reports")
    rows = jobs.csv_report_job(spark, exports, out).collect()
    prepared = prepare_incidents(jobs.csv_incidents(spark, exports))
    overall = next(r for r in rows if r.report == "arrest_overall")
    assert (overall.position, overall.group_value, overall.n) == (1, None, prepared.count())
    types = [(r.position, r.group_value, r.n) for r in rows if r.report == "top_types"]
    want = reports.top_types(prepared).collect()
    assert types == [(i + 1, r.primary_type, r["count"]) for i, r in enumerate(want)]
    years = [r.group_value for r in rows if r.report == "yearly_trend"]
    assert years == sorted(years, key=lambda year: (year is not None, year))
    assert files(os.path.join(out, "run_record"), ".json")
