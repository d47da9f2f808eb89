"""Feature dictionaries and classifiers on the sf0.01 tables: laws the results must keep."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from blotter.operators import evaluation, features, models
from blotter.operators.cleaning import prepare_incidents
from blotter.plans import model_queries
from blotter.sources.tables import read_incidents


@pytest.fixture(scope="module")
def comparison(spark, sf001):
    return {r.model: r for r in model_queries.model_comparison(spark, sf001).collect()}


def test_dictionary_order_and_unseen_values(spark):
    train = spark.createDataFrame(
        [("B", "false", 1, 1, 0)] * 3 + [("A", "false", 1, 1, 0)] * 2 + [("C", "true", 1, 1, 1)] * 2
        + [(None, "false", 1, 1, 0)],
        "primary_type string, domestic_str string, district int, hour int, label int",
    ).withColumn("id", F.monotonically_increasing_id())
    rows = train.unionByName(
        spark.createDataFrame([("Z", "false", 2, 3, 1, 99)], "primary_type string, domestic_str string, district int, hour int, label int, id bigint")
    )
    indexed = {r.primary_type: r.type_index for r in features.index_categories(train, rows).collect()}
    assert indexed == {"B": 0.0, "A": 1.0, "C": 2.0}
    fitted = features.fit_feature_pipeline(train)
    vec = {r.id: r.features for r in features.assemble_features(fitted, rows).collect()}
    assert 99 not in vec
    assert all(v[0] == 1.0 and v[2] == 1.0 for v in vec.values())


def test_comparison_laws(comparison):
    assert set(comparison) == {"LogisticRegression", "RandomForest", "GBT"}
    for r in comparison.values():
        assert r.tn + r.fp + r.fn + r.tp == r.scored_rows <= r.test_rows
        assert abs(r.recall - r.accuracy) < 1e-12
        assert r.train_seconds > 0 and r.feature_seconds > 0
    assert comparison["RandomForest"].auc_roc >= 0.70
    assert comparison["GBT"].auc_roc >= 0.70
    assert comparison["LogisticRegression"].auc_roc >= 0.5


def test_importances(spark, sf001, comparison):
    rows = model_queries.rf_feature_importance(spark, sf001).collect()
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert min(r.importance for r in rows) >= 0
    assert [r.rank for r in rows] == [1, 2, 3, 4] and rows[0].feature == "crime_index"


def test_holdout_scores_exclude_training_rows(spark, sf001, comparison):
    scored = model_queries.score_holdout(spark, sf001)
    split = model_queries.trained_split(spark, sf001)
    assert scored.join(split.train, "id", "left_semi").join(split.test, "id", "left_anti").count() == 0
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scored.filter(F.col("prediction") != F.when(F.col("score") > 0.5, 1.0).otherwise(0.0)).count() == 0


def test_preview_laws(spark, sf001):
    preview = model_queries.feature_preview(spark, sf001).collect()
    assert len(preview) == 5
    for r in preview:
        assert r.features_vector[0] == r.district and r.features_vector[2] == r.hour
        assert r.feature_positions_note == "[0]=District [1]=crime_index [2]=Hour [3]=domestic_index"


def test_training_rows_all_survive(spark, sf001):
    split = model_queries.trained_split(spark, sf001)
    kept = split.train.filter(F.col("primary_type").isNotNull() & F.col("domestic_str").isNotNull()).count()
    assert split.train_vectors.count() == kept
    assert prepare_incidents(read_incidents(spark, sf001)).count() == split.train.count() + split.test.count()


def test_binned_auc_close_to_exact(spark, sf001):
    from blotter.operators.evaluation import auc_roc_value, type_mean_scorer

    binned = model_queries.auc_roc_binned(spark, sf001).first().auc_roc
    scored = type_mean_scorer(prepare_incidents(read_incidents(spark, sf001)), ("primary_type", "district", "hour"))
    exact = auc_roc_value(scored, "score", "label")
    assert abs(binned - exact) <= 0.01


def test_sampled_rates_within_bounds(spark, sf001):
    import math

    from blotter.plans import report_queries

    full = {r.primary_type: (r.arrest_rate, r.n) for r in report_queries.arrest_rate_by_type(spark, sf001).collect()}
    for r in report_queries.sampled_arrest_rate(spark, sf001).collect():
        p, n = full[r.primary_type]
        if n == 1:
            # A single row is kept or not; once kept, it lies outside any such bound.
            assert r.n_sampled == 1
            continue
        assert abs(r.n_sampled - 0.05 * n) <= 4 * math.sqrt(0.0475 * n) + 1e-9
        if n >= 2000:
            assert abs(r.arrest_rate - p) <= 4 * math.sqrt(p * (1 - p) / (0.05 * n)) + 1e-9


def test_setting_search_uses_only_earlier_years(spark, sf0001, scratch, monkeypatch):
    seen = []
    fit = models.featurise_split

    def recorded(past, test):
        seen.append((past.agg(F.max("year")).first()[0], test.agg(F.min("year")).first()[0]))
        return fit(past, test)

    monkeypatch.setattr(models, "featurise_split", recorded)
    monkeypatch.setattr(model_queries, "SEARCHED_SETTINGS", ((2, 2), (4, 3)))
    rows = model_queries.forest_setting_search(spark, sf0001, output=scratch).collect()
    assert all(last < first for last, first in seen[:3]) and len(seen) == 4
    assert [(r.num_trees, r.max_depth) for r in rows] == [(2, 2), (4, 3)]
    assert [r.chosen for r in rows] == [r.mean_auc == max(q.mean_auc for q in rows) for r in rows]
    saved = PipelineModel.load(scratch).stages[-1]
    assert saved.getNumTrees == next(r.num_trees for r in rows if r.chosen)


def test_equal_rows_share_weighted_vectors(spark):
    # Made-up incidents: 12 distinct rows, each many times.
    rows = spark.range(6000).selectExpr(
        "id", "int(id % 3) AS district", "concat('T', id % 4) AS primary_type", "int(id % 2) AS hour", "'false' AS domestic_str", "int(id % 4 = 1) AS label"
    )
    split = models.featurise_split(rows, rows.limit(0), single_rows=100)
    weights = [r.weight for r in split.train_vectors.collect()]
    assert sum(weights) == split.train_rows() == 6000
    assert len(weights) <= 100 + 12 and max(weights) <= 60
    single = models.featurise_split(rows, rows.limit(0))
    assert single.train_vectors.count() == single.train_rows() == 6000
    boosted = {"model": "GBT", "family": "gradient_boosted_trees", "max_iter": 3, "max_depth": 2, "random_state": 1}
    found = [{(r.id, round(r.score, 9)) for r in models.score(models.fit_model(s, boosted), single.train_vectors).collect()} for s in (split, single)]
    assert found[0] == found[1]
    split.release()
    single.release()


def test_comparison_scores_each_distinct_vector_once(spark, monkeypatch):
    # Made-up incidents: 12 distinct rows, each many times.
    rows = spark.range(1200).selectExpr(
        "id", "int(id % 3) AS district", "concat('T', id % 4) AS primary_type", "int(id % 2) AS hour", "'false' AS domestic_str", "int(id % 4 = 1) AS label"
    )
    split = models.featurise_split(rows, rows)
    small = {"model": "small", "family": "random_forest", "num_trees": 3, "max_depth": 1, "random_state": 1}
    single = models.score(models.fit_model(split, small), split.test_vectors)
    cells, auc = evaluation.metrics(single).first().asDict(), evaluation.auc_roc_value(single)
    scored = []
    score = models.score

    def recorded(model, vectors, **options):
        scored.append(vectors.count())
        return score(model, vectors, **options)

    monkeypatch.setattr(models, "score", recorded)
    found = models.evaluate(split, small)
    assert scored == [12]
    assert {**cells, "auc_roc": auc, "scored_rows": 1200}.items() <= found.items()
    split.release()
