"""Arrest classifiers: fitting, scoring and comparison.

A :class:`TrainedSplit` holds one split's shared feature dictionaries and its
featurised training and test rows, persisted once. Every classifier is then fit
on the same cached vectors, so the dictionaries are fitted once per split, not
once per model. In large tables most rows repeat the four features and the label of
others; such rows are fitted as one vector with their number as its weight. Trees see the two category indexes as categorical features
(the assembler carries the dictionary metadata) and ``maxBins`` grows with the
largest dictionary, so any number of categories is accepted.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blotter.operators.evaluation import auc_roc_value, metrics
from blotter.operators.features import FEATURE_NAMES, dictionary_sizes, fit_feature_pipeline

# Model names as reported, and the settings of the three configured classifiers.
LOGISTIC_REGRESSION = "LogisticRegression"
RANDOM_FOREST = "RandomForest"
GBT = "GBT"
DEFAULT_CONFIGS = (
    {"model": "LogisticRegression", "family": "logistic_regression", "max_iter": 100, "reg_param": 0.01},
    {"model": "RandomForest", "family": "random_forest", "num_trees": 100, "max_depth": 5, "random_state": 42},
    {"model": "GBT", "family": "gradient_boosted_trees", "max_iter": 50, "max_depth": 5, "random_state": 42},
)

COMPARISON_SCHEMA = (
    "model string, auc_roc double, accuracy double, f1 double, precision double, recall double, "
    "tn bigint, fp bigint, fn bigint, tp bigint, test_rows bigint, scored_rows bigint, "
    "feature_seconds double, train_seconds double"
)


@dataclass
class TrainedSplit:
    """Feature dictionaries fitted on one training split, with featurised rows.

    A training vector stands for ``weight`` rows. ``source`` is a cached table that both sides
    are read from, if any; it is released with the split.
    """

    features: PipelineModel
    train: DataFrame
    test: DataFrame
    train_vectors: DataFrame
    test_vectors: DataFrame
    feature_seconds: float
    max_bins: int
    source: DataFrame | None = None
    models: dict = field(default_factory=dict)
    seconds: dict = field(default_factory=dict)
    counts: dict = field(default_factory=dict)

    def train_rows(self) -> int:
        """Training rows that survive the dictionaries."""
        return int(self.train_vectors.agg(F.sum("weight")).first()[0] or 0)

    def test_rows(self) -> int:
        """Held-out rows before the dictionaries drop unseen values (counted once)."""
        if "test" not in self.counts:
            self.counts["test"] = self.test.count()
        return self.counts["test"]

    def release(self) -> None:
        self.train_vectors.unpersist()
        self.test_vectors.unpersist()
        if self.source is not None:
            self.source.unpersist()


# Rows per partition of the cached training vectors: small enough that every
# core works on a tree level, large enough that tasks are not all overhead.
ROWS_PER_PARTITION = 8192
MAX_ROWS_PER_PARTITION = 2_000_000
# Up to this many training rows, each is a vector of its own. A forest keeps a count per
# tree for every vector, so beyond that, rows with equal features and label share vectors.
SINGLE_ROWS = 200_000
SCORED_COLUMNS = ("district", "primary_type", "hour", "domestic_str")
FITTED_COLUMNS = (*SCORED_COLUMNS, "label")


def training_partitions(rows: int, parallelism: int) -> int:
    """Partition count for ``rows`` cached training vectors."""
    wanted = min(2 * parallelism, math.ceil(rows / ROWS_PER_PARTITION))
    return max(1, wanted, math.ceil(rows / MAX_ROWS_PER_PARTITION))


def bundle_rows(counted: DataFrame, most: int) -> DataFrame:
    """Split each group of equal rows into bundles of at most ``most`` rows, of nearly equal ``weight``.

    ``counted`` has the number of rows of each group in ``copies``; the weights of its bundles add
    up to it.
    """
    number = F.ceil(F.col("copies") / most)
    extra = F.when(F.col("bundle") <= F.col("copies") % number, 1).otherwise(0)
    bundles = counted.withColumn("bundle", F.explode(F.sequence(F.lit(1).cast("bigint"), number)))
    return bundles.withColumn("weight", (F.floor(F.col("copies") / number) + extra).cast("double"))


def featurise_split(train: DataFrame, test: DataFrame, single_rows: int = SINGLE_ROWS) -> TrainedSplit:
    """Fit the dictionaries on ``train`` and featurise both sides, persisted for the fits.

    The training vectors are spread over a partition count sized from their
    row count, since the tree learners make many passes over them. With more than
    ``single_rows`` rows, equal ones are bundled, and a forest draws each bundle as one. There are
    at most ``single_rows`` bundles more than distinct rows, however many rows there are.
    """
    start = time.perf_counter()
    features = fit_feature_pipeline(train)
    feature_seconds = time.perf_counter() - start
    max_bins = max([32, *dictionary_sizes(features)])
    parallelism = train.sparkSession.sparkContext.defaultParallelism
    rows = train.count()
    if rows <= single_rows:
        vectors = features.transform(train).select("id", "label", "features").repartition(training_partitions(rows, parallelism))
        vectors = vectors.withColumn("weight", F.lit(1.0))
    else:
        counted = train.groupBy(*FITTED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        # The order of the vectors decides which of them a tree draws, so it is fixed.
        order = (*FITTED_COLUMNS, "bundle")
        bundles = bundle_rows(counted, math.ceil(rows / single_rows)).repartition(training_partitions(rows, parallelism), *order)
        vectors = features.transform(bundles.sortWithinPartitions(*order)).select("label", "features", "weight")
    train_vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    test_vectors = features.transform(test).select("id", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    return TrainedSplit(features, train, test, train_vectors, test_vectors, feature_seconds, max_bins)


def build_classifier(config: dict, max_bins: int):
    """The MLlib estimator of one configuration row; null settings keep defaults."""
    family = config.get("family")

    def given(key: str) -> bool:
        return config.get(key) is not None and config.get(key) == config.get(key)

    if family == "logistic_regression":
        est = LogisticRegression(featuresCol="features", labelCol="label")
        if given("max_iter"):
            est = est.setMaxIter(int(config["max_iter"]))
        if given("reg_param"):
            est = est.setRegParam(float(config["reg_param"]))
        return est
    if family == "random_forest":
        est = RandomForestClassifier(featuresCol="features", labelCol="label", maxBins=max_bins)
        if given("num_trees"):
            est = est.setNumTrees(int(config["num_trees"]))
    elif family == "gradient_boosted_trees":
        est = GBTClassifier(featuresCol="features", labelCol="label", maxBins=max_bins)
        if given("max_iter"):
            est = est.setMaxIter(int(config["max_iter"]))
    else:
        raise ValueError(f"unknown model family {family!r}")
    if given("max_depth"):
        est = est.setMaxDepth(int(config["max_depth"]))
    if given("random_state"):
        est = est.setSeed(int(config["random_state"]))
    return est


def fit_model(split: TrainedSplit, config: dict):
    """Fit (once) and return the classifier of ``config`` on the split's training vectors."""
    name = config["model"]
    if name not in split.models:
        estimator = build_classifier(config, split.max_bins).setWeightCol("weight")
        start = time.perf_counter()
        vectors = split.train_vectors
        if config["family"] != "random_forest" and "id" not in vectors.columns:
            # Only forests draw rows, so for the others all equal rows are one vector.
            vectors = vectors.groupBy("features", "label").agg(F.sum("weight").alias("weight"))
            vectors = vectors.repartition(vectors.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
        labelled = vectors.withColumn("label", F.col("label").cast("double"))
        split.models[name] = estimator.fit(labelled)
        split.seconds[name] = time.perf_counter() - start
        if vectors is not split.train_vectors:
            vectors.unpersist()
    return split.models[name]


def fit_arrest_model(prepared: DataFrame, config: dict) -> PipelineModel:
    """Dictionaries and classifier of ``config`` fitted on all ``prepared`` rows, as one model."""
    split = featurise_split(prepared, prepared.limit(0))
    try:
        return PipelineModel([split.features, fit_model(split, config)])
    finally:
        split.release()


def score(model, vectors: DataFrame, keep: tuple[str, ...] = ("id", "label")) -> DataFrame:
    """``keep`` columns with ``score`` (class-1 probability) and 0/1 ``prediction``."""
    scored = model.transform(vectors)
    return scored.select(
        *keep,
        vector_to_array(F.col("probability")).getItem(1).cast("double").alias("score"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def feature_scores(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Each distinct combination of features in ``prepared`` with its ``score`` and ``prediction``.

    Incidents that are equal in ``SCORED_COLUMNS`` have equal scores, so the model need not score
    every one of them. Combinations with a value that it never saw are left out.
    """
    distinct = prepared.select(*SCORED_COLUMNS).distinct()
    spread = distinct.repartition(prepared.sparkSession.sparkContext.defaultParallelism)
    return score(model, spread, keep=SCORED_COLUMNS)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct ``features`` and ``label`` with their number of ``rows``.

    Equal vectors have equal scores, so quality over many rows needs each of them scored only once.
    """
    counted = vectors.groupBy("features", "label").agg(F.count(F.lit(1)).alias("rows"))
    return counted.repartition(vectors.sparkSession.sparkContext.defaultParallelism)


def _record(split: TrainedSplit, name: str, cells: dict, auc: float | None, test_rows: int) -> dict:
    return {
        "model": name,
        "auc_roc": auc,
        "accuracy": cells["accuracy"],
        "f1": cells["f1"],
        "precision": cells["precision"],
        "recall": cells["recall"],
        "tn": int(cells["tn"]),
        "fp": int(cells["fp"]),
        "fn": int(cells["fn"]),
        "tp": int(cells["tp"]),
        "test_rows": int(test_rows),
        "scored_rows": sum(int(cells[c]) for c in ("tn", "fp", "fn", "tp")),
        "feature_seconds": float(split.feature_seconds),
        "train_seconds": float(split.seconds[name]),
    }


def evaluate(split: TrainedSplit, config: dict) -> dict:
    """One comparison record for ``config`` on the split's test rows."""
    return evaluate_all(split, [config])[0]


def evaluate_all(split: TrainedSplit, configs: list[dict]) -> list[dict]:
    """Comparison records of several fitted models from one scoring pass.

    The distinct test vectors are scored by every model and the scored frames unioned,
    so the confusion cells of all models come from one aggregate grouped by
    model; the AUC is then one evaluator pass per model over the cached scores.
    """
    names = [c["model"] for c in configs]
    for c in configs:
        fit_model(split, c)
    scored, vectors = None, distinct_vectors(split.test_vectors).persist(StorageLevel.MEMORY_AND_DISK)
    for name in names:
        part = score(split.models[name], vectors, keep=("label", "rows")).withColumn("model", F.lit(name))
        scored = part if scored is None else scored.unionByName(part)
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cells = {r["model"]: r.asDict() for r in metrics(scored, by="model", rows="rows").collect()}
        test_rows = split.test_rows()
        records = []
        for name in names:
            c = cells.get(name) or {
                **dict.fromkeys(("tn", "fp", "fn", "tp"), 0),
                **dict.fromkeys(("accuracy", "f1", "precision", "recall")),
            }
            one = scored.filter(F.col("model") == name)
            auc = auc_roc_value(one, "score", "label", rows="rows")
            records.append(_record(split, name, c, auc, test_rows))
        return records
    finally:
        scored.unpersist()
        vectors.unpersist()


def fit_models(split: TrainedSplit, configs: list[dict]) -> None:
    """Fit every configuration, one after the other, so that fit times compare."""
    for config in configs:
        fit_model(split, config)


def aucs_by_setting(past: DataFrame, test: DataFrame, configs: list[dict]) -> tuple[int, list[float | None]]:
    """Rows of ``test`` that can be scored, and each configuration's AUC there after a fit on ``past``.

    All fits share one set of cached vectors. Without rows to fit on or to score, every AUC is None.
    """
    split = featurise_split(past, test)
    try:
        rows = 0 if split.train_vectors.isEmpty() else split.test_vectors.count()
        if not rows:
            return 0, [None] * len(configs)
        return rows, [auc_roc_value(score(fit_model(split, c), split.test_vectors)) for c in configs]
    finally:
        split.release()


def compare_models(spark: SparkSession, split: TrainedSplit, configs: list[dict]) -> DataFrame:
    """One row per configuration: held-out metrics, cells, row counts and fit times."""
    fit_models(split, configs)
    records = evaluate_all(split, configs)
    return spark.createDataFrame([Row(**r) for r in records], COMPARISON_SCHEMA)


def feature_importance(spark: SparkSession, forest) -> DataFrame:
    """``feature, importance, rank`` of a fitted forest; rank 1 is the largest importance."""
    values = [float(v) for v in forest.featureImportances.toArray()]
    ordered = sorted(zip(FEATURE_NAMES, values), key=lambda fv: (-fv[1], fv[0]))
    rows = [(name, value, rank) for rank, (name, value) in enumerate(ordered, start=1)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def config_rows(configs: DataFrame) -> list[dict]:
    """Configuration rows as dictionaries, in model name order."""
    return [r.asDict() for r in configs.orderBy("model").collect()]
