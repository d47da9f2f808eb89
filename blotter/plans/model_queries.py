"""Model-side queries: features, classifiers, scoring and evaluation.

Each query fits its own dictionaries and classifiers on the rows it reads and
releases what it cached. Test rows are scored by the fitted pipeline on the
executors; only model parameters and scalar metrics reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import evaluation, features, models
from blotter.operators.cleaning import prepare_incidents
from blotter.operators.sampling import with_split
from blotter.plans.report_queries import PREPARED_CTE
from blotter.session import run_folder, shared_dir
from blotter.sources.sinks import read_json_report, write_json_report
from blotter.sources.tables import read_incidents, read_model_configs, read_placed_incidents

SEED = 42
TRAIN_FRACTION = 0.8

def prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows."""
    return prepare_incidents(read_incidents(spark, data_dir))


def known_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """What models use of the prepared rows that have a year."""
    return prepared_rows(spark, data_dir).where(F.col("year").isNotNull()).select("id", "year", *models.FITTED_COLUMNS)


def tagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows with their side of the seeded 80/20 split; copies are drawn one by one."""
    return with_split(prepare_incidents(read_placed_incidents(spark, data_dir)), TRAIN_FRACTION, SEED).drop("row_place")


def trained_split(spark: SparkSession, data_dir: str) -> models.TrainedSplit:
    """Both sides of the split with dictionaries fitted on the training side."""
    shared_dir(spark)
    tagged = tagged_rows(spark, data_dir).select("id", "split", *models.FITTED_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = (tagged.filter(F.col("split") == side).drop("split") for side in ("train", "test"))
    split = models.featurise_split(train, test)
    split.source = tagged
    return split


def configs(spark: SparkSession, data_dir: str) -> list[dict]:
    """The classifier settings of the data folder."""
    return models.config_rows(read_model_configs(spark, data_dir))


def config_of(model: str) -> dict:
    """The standard settings of one named model."""
    return next(c for c in models.DEFAULT_CONFIGS if c["model"] == model)


# ---------------------------------------------------------------- features


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and domestic indexes of every prepared row, dictionaries fitted on all rows."""
    prepared = prepared_rows(spark, data_dir)
    return features.index_categories(prepared, prepared)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector of every prepared row, dictionaries fitted on all rows."""
    prepared = prepared_rows(spark, data_dir)
    fitted = features.fit_feature_pipeline(prepared)
    return features.assemble_features(fitted, prepared)


def fit_feature_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionaries fitted on training rows and applied to both splits."""
    split = trained_split(spark, data_dir)
    split.release()
    return features.assemble_features(split.features, tagged_rows(spark, data_dir), keep=("id", "split", "label"))


PREVIEW_SCHEMA = (
    "primary_type string, district int, hour int, domestic_str string, "
    "feature_positions_note string, features_vector array<double>"
)


def feature_preview(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Five training rows with inputs, feature vector and the position legend, written as JSON.

    Null fields are written as null; the rows are returned as read back.
    """
    split = trained_split(spark, data_dir)
    path = output or run_folder(spark, "feature-preview")
    write_json_report(features.feature_preview(split.features, split.train, 5), path, single_file=True)
    split.release()
    return read_json_report(spark, path, PREVIEW_SCHEMA)


# ---------------------------------------------------------------- classifiers


def _fit_report(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    split = trained_split(spark, data_dir)
    try:
        fitted = models.fit_model(split, config_of(model))
        scored = models.score(fitted, split.test_vectors).persist()
        auc = evaluation.auc_roc_value(scored, "score", "label")
        train_rows, scored_rows = split.train_rows(), scored.count()
        scored.unpersist()
    finally:
        split.release()
    return spark.createDataFrame(
        [(model, int(train_rows), int(scored_rows), auc)],
        "model string, train_rows bigint, scored_rows bigint, auc_roc double",
    )


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression classifier and report held-out row counts and AUC."""
    return _fit_report(spark, data_dir, models.LOGISTIC_REGRESSION)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest classifier and report held-out row counts and AUC."""
    return _fit_report(spark, data_dir, models.RANDOM_FOREST)


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the gradient-boosted tree classifier and report held-out row counts and AUC."""
    return _fit_report(spark, data_dir, models.GBT)


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and 0/1 prediction of each held-out row, by the fitted forest."""
    split = trained_split(spark, data_dir)
    forest = models.fit_model(split, config_of(models.RANDOM_FOREST))
    split.release()
    return models.score(forest, split.test_vectors)


def rf_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four features ranked by their importance in the fitted forest."""
    split = trained_split(spark, data_dir)
    forest = models.fit_model(split, config_of(models.RANDOM_FOREST))
    split.release()
    return models.feature_importance(spark, forest)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configured classifier fitted on one split and compared on held-out rows."""
    split = trained_split(spark, data_dir)
    try:
        return models.compare_models(spark, split, configs(spark, data_dir))
    finally:
        split.release()


def model_ageing_report(spark: SparkSession, data_dir: str, train_share: float = 0.8) -> DataFrame:
    """Fit the forest on past years and see how its quality holds in each later year.

    The training years are the earliest ones that together hold ``train_share`` of the rows
    with a year. One row per later year.
    """
    shared_dir(spark)
    known = known_years(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    # One row per calendar year.
    years = known.groupBy("year").count().orderBy("year").collect()
    least, rows, train_until = train_share * sum(r["count"] for r in years), 0, None
    for year in years:
        if rows < least:
            rows, train_until = rows + year["count"], year["year"]
    later = spark.createDataFrame(
        [(r["year"], train_until, r["count"]) for r in years if r["year"] > train_until],
        "year int, train_until int, test_rows bigint",
    )
    past = known.where(F.col("year") <= F.lit(train_until))
    model = models.fit_arrest_model(past, config_of(models.RANDOM_FOREST))
    known.unpersist()
    scored = models.score(model, known.where(F.col("year") > F.lit(train_until)), keep=("year", "label"))
    quality = evaluation.quality_by(scored, "year")
    return later.join(quality, "year", "left").fillna(0, ["scored_rows"])


SEARCHED_SETTINGS = tuple((trees, depth) for trees in (20, 100) for depth in (5, 10))


def forest_setting_search(
    spark: SparkSession, data_dir: str, test_years: tuple[int, ...] = (2023, 2024, 2025), output: str | None = None
) -> DataFrame:
    """Test each size and depth of the forest on years it has not seen, and save a model with the best.

    For each test year the forests are fitted on all earlier years. The chosen setting has the
    greatest mean AUC over the test years; ties go to the smaller forest. It is then fitted on all
    rows with a year, and that model is saved to ``output``.
    """
    shared_dir(spark)
    known = known_years(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    base = config_of(models.RANDOM_FOREST)
    configs = [base | {"model": f"{n} trees, depth {d}", "num_trees": n, "max_depth": d} for n, d in SEARCHED_SETTINGS]
    tested = [models.aucs_by_setting(known.where(F.col("year") < y), known.where(F.col("year") == y), configs) for y in test_years]
    scored_rows = sum(rows for rows, _ in tested)
    means = []
    for aucs in zip(*(aucs for _, aucs in tested), strict=True):
        found = [auc for auc in aucs if auc is not None]
        means.append(sum(found) / len(found) if found else None)
    # Settings are listed from the smallest forest up, and the first of equal ones is taken.
    best = max(range(len(configs)), key=lambda i: -1.0 if means[i] is None else means[i])
    model = models.fit_arrest_model(known, configs[best])
    model.write().overwrite().save(output or run_folder(spark, "chosen-forest"))
    known.unpersist()
    return spark.createDataFrame(
        [(n, d, scored_rows, means[i], i == best) for i, (n, d) in enumerate(SEARCHED_SETTINGS)],
        "num_trees int, max_depth int, scored_rows bigint, mean_auc double, chosen boolean",
    )


# ---------------------------------------------------------------- evaluation with the type-mean scorer


def _type_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.type_mean_scorer(prepared_rows(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells of the type-mean scorer over all prepared rows."""
    return evaluation.confusion_matrix(_type_scored(spark, data_dir))


def _metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return evaluation.metrics(_type_scored(spark, data_dir)).select(name)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the type-mean scorer."""
    return _metric(spark, data_dir, "accuracy")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-weighted F1 of the type-mean scorer."""
    return _metric(spark, data_dir, "f1")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-weighted precision of the type-mean scorer."""
    return _metric(spark, data_dir, "precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-weighted recall of the type-mean scorer (equals accuracy)."""
    return _metric(spark, data_dir, "recall")


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the type-mean score."""
    return evaluation.auc_frame(spark, evaluation.auc_roc_value(_type_scored(spark, data_dir), "score", "label"))


def auc_roc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve from at most 1,000 thresholds of a (type, district, hour) mean score."""
    scored = evaluation.type_mean_scorer(prepared_rows(spark, data_dir), ("primary_type", "district", "hour"))
    return evaluation.auc_frame(spark, evaluation.auc_roc_value(scored, "score", "label", num_bins=1000))


# DuckDB text of the type-mean scorer's table and its confusion cells.
TYPE_SCORED_CTE = PREPARED_CTE + """
, rows AS (SELECT * FROM prepared WHERE primary_type IS NOT NULL)
, means AS (SELECT primary_type, CAST(SUM(label) AS DOUBLE) / COUNT(*) AS score FROM rows GROUP BY primary_type)
, scored AS (SELECT r.label, m.score, CASE WHEN m.score > 0.4 THEN 1.0 ELSE 0.0 END AS prediction
             FROM rows r JOIN means m USING (primary_type))
, cells AS (SELECT COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
                   COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
                   COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
                   COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM scored)
, d AS (SELECT CAST(tn AS DOUBLE) AS tn, CAST(fp AS DOUBLE) AS fp, CAST(fn AS DOUBLE) AS fn, CAST(tp AS DOUBLE) AS tp,
               CAST(tn + fp + fn + tp AS DOUBLE) AS n FROM cells)
, pr AS (SELECT *, CASE WHEN tn + fn <> 0 THEN tn / (tn + fn) ELSE 0.0 END AS prec0,
                   CASE WHEN tp + fp <> 0 THEN tp / (tp + fp) ELSE 0.0 END AS prec1,
                   CASE WHEN tn + fp <> 0 THEN tn / (tn + fp) ELSE 0.0 END AS rec0,
                   CASE WHEN fn + tp <> 0 THEN tp / (fn + tp) ELSE 0.0 END AS rec1,
                   (tn + fp) / n AS w0, (fn + tp) / n AS w1 FROM d)
, f AS (SELECT *, CASE WHEN prec0 + rec0 > 0 THEN 2.0 * prec0 * rec0 / (prec0 + rec0) ELSE 0.0 END AS f1_0,
                  CASE WHEN prec1 + rec1 > 0 THEN 2.0 * prec1 * rec1 / (prec1 + rec1) ELSE 0.0 END AS f1_1 FROM pr)
"""

CONFUSION_MATRIX_SQL = TYPE_SCORED_CTE + "SELECT tn, fp, fn, tp FROM cells"
ACCURACY_SQL = TYPE_SCORED_CTE + "SELECT CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy FROM f"
WEIGHTED_F1_SQL = TYPE_SCORED_CTE + "SELECT CASE WHEN n > 0 THEN w0 * f1_0 + w1 * f1_1 END AS f1 FROM f"
WEIGHTED_PRECISION_SQL = TYPE_SCORED_CTE + "SELECT CASE WHEN n > 0 THEN w0 * prec0 + w1 * prec1 END AS precision FROM f"
WEIGHTED_RECALL_SQL = TYPE_SCORED_CTE + "SELECT CASE WHEN n > 0 THEN w0 * rec0 + w1 * rec1 END AS recall FROM f"

# Exact AUC by ranks over distinct scores: positives above, plus half the ties.
AUC_ROC_SQL = TYPE_SCORED_CTE + """
, by_score AS (SELECT score, COUNT(*) FILTER (WHERE label = 1) AS p, COUNT(*) FILTER (WHERE label = 0) AS q
               FROM scored GROUP BY score)
, cum AS (SELECT score, p, q, SUM(q) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cq
          FROM by_score)
SELECT CASE WHEN SUM(p) > 0 AND SUM(q) > 0
            THEN CAST(SUM(p * (2 * cq - q)) AS DOUBLE) / CAST(2 * SUM(p) * SUM(q) AS DOUBLE) END AS auc_roc
FROM cum
"""
