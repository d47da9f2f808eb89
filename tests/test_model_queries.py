"""Model queries run on the incident table alone."""

from __future__ import annotations

import os

import pytest

from blotter.plans import jobs, model_queries, report_queries
from blotter.sources.tables import read_incidents


@pytest.fixture(scope="module")
def incidents_only(sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("incidents-only")
    os.symlink(os.path.join(sf0001, "incidents.parquet"), folder / "incidents.parquet")
    return str(folder)


@pytest.mark.parametrize("train", [model_queries.train_logistic_regression, model_queries.train_random_forest, model_queries.train_gbt])
def test_classifiers_beat_chance(spark, incidents_only, train):
    rows = read_incidents(spark, incidents_only).count()
    (found,) = train(spark, incidents_only).collect()
    assert found.auc_roc > 0.55
    assert 0.7 * rows < found.train_rows < found.train_rows + found.scored_rows <= rows


def test_every_row_with_known_values_is_scored(spark, incidents_only):
    scored = jobs.batch_score_incidents(spark, incidents_only)
    features = model_queries.fit_feature_dictionaries(spark, incidents_only)
    assert scored.count() == features.count()
    assert scored.where("score < 0 OR score > 1").isEmpty()


def test_importances_and_row_counts(spark, incidents_only):
    importance = model_queries.rf_feature_importance(spark, incidents_only).collect()
    assert sorted(r.rank for r in importance) == [1, 2, 3, 4]
    (run,) = report_queries.run_row_counts(spark, incidents_only).collect()
    assert read_incidents(spark, incidents_only).count() in tuple(run)


def test_ageing_covers_every_later_year(spark, incidents_only):
    report = model_queries.model_ageing_report(spark, incidents_only).collect()
    counts = {r.year: r["count"] for r in report_queries.yearly_trend_known(spark, incidents_only).collect()}
    (until,) = {r.train_until for r in report}
    assert {r.year: r.test_rows for r in report} == {y: n for y, n in counts.items() if y > until}
    past = sum(n for y, n in counts.items() if y <= until)
    assert past >= 0.8 * sum(counts.values()) > past - counts[until]
    assert all(r.scored_rows <= r.test_rows and 0 <= r.mean_score <= 1 for r in report)
