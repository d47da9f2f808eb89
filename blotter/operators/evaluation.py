"""Evaluation of 0/1 predictions and scores against binary labels.

The confusion cells come from one aggregate of four conditional counts; every
label-weighted metric is arithmetic on those four numbers, so a scored table is
read once for all of them. The area under the ROC curve ranks scores range by
range, never in one window partition.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.joins import join_with_small
from blotter.session import shared_dir

CELLS = ("tn", "fp", "fn", "tp")


def _rows_where(condition: Column, rows: str | None) -> Column:
    """Number of rows that meet a condition; each counts as many as its ``rows`` column says, if given."""
    if rows is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(rows))), F.lit(0)).cast("bigint")


def confusion_matrix(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", by: str | None = None, rows: str | None = None
) -> DataFrame:
    """One row ``tn, fp, fn, tp`` (per value of ``by`` when given); an empty cell is 0.

    ``rows`` names a column with the number of equal rows that each row stands for.
    """
    y = F.col(label).cast("int")
    p = F.col(prediction).cast("double")
    cells = [
        _rows_where((y == 0) & (p == 0.0), rows).alias("tn"),
        _rows_where((y == 0) & (p == 1.0), rows).alias("fp"),
        _rows_where((y == 1) & (p == 0.0), rows).alias("fn"),
        _rows_where((y == 1) & (p == 1.0), rows).alias("tp"),
    ]
    return scored.groupBy(by).agg(*cells) if by else scored.agg(*cells)


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def metric_columns() -> dict[str, Column]:
    """Accuracy and label-weighted precision, recall and F1 as expressions of the cells.

    Per class: precision is 0 when the class is never predicted, F1 is 0 when
    precision and recall are both 0. Weights are each class's share of labels.
    All are null when there are no rows.
    """
    tn, fp, fn, tp = (F.col(c).cast("double") for c in CELLS)
    n = tn + fp + fn + tp
    neg, pos = tn + fp, fn + tp
    prec0, prec1 = _safe_div(tn, tn + fn), _safe_div(tp, tp + fp)
    rec0, rec1 = _safe_div(tn, neg), _safe_div(tp, pos)
    f1_0 = F.when(prec0 + rec0 > 0, 2.0 * prec0 * rec0 / (prec0 + rec0)).otherwise(F.lit(0.0))
    f1_1 = F.when(prec1 + rec1 > 0, 2.0 * prec1 * rec1 / (prec1 + rec1)).otherwise(F.lit(0.0))
    w0, w1 = neg / n, pos / n

    def guarded(c: Column) -> Column:
        return F.when(n > 0, c)

    return {
        "accuracy": guarded((tp + tn) / n),
        "f1": guarded(w0 * f1_0 + w1 * f1_1),
        "precision": guarded(w0 * prec0 + w1 * prec1),
        "recall": guarded(w0 * rec0 + w1 * rec1),
    }


def metrics(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", by: str | None = None, rows: str | None = None
) -> DataFrame:
    """One row (per value of ``by`` when given): the four cells and accuracy, f1, precision and recall."""
    cells = confusion_matrix(scored, label, prediction, by, rows)
    keys = [by] if by else []
    return cells.select(*keys, *CELLS, *[c.alias(name) for name, c in metric_columns().items()])


def auc_roc_value(scored: DataFrame, score: str = "score", label: str = "label", num_bins: int = 0, rows: str | None = None) -> float | None:
    """Area under the ROC curve of ``score`` against ``label``; None when a class is absent.

    Ties count one half. ``num_bins=0`` is exact; a positive value first cuts the scores at
    fewer than that many approximate quantiles, so the curve has at most that many thresholds.
    ``rows`` names a column with the number of equal rows that each row stands for; it goes with
    the exact area only.

    With ``p`` positives, ``q`` negatives and ``cq`` the negatives at or below each distinct
    score, the area is ``sum(p * (2 cq - q)) / (2 P Q)``, an exact integer over an exact integer.
    Scores are spread over tasks by range; each task ranks its own range, and only one
    total per range reaches the driver.
    """
    data = scored.select(F.col(score).cast("double").alias("raw"), F.col(label).cast("double").alias("y"), *([rows] if rows else []))
    if num_bins:
        cuts = sorted(set(data.approxQuantile("raw", [i / num_bins for i in range(1, num_bins)], 0.1 / num_bins)))
        if not cuts:
            return None
        bins = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="raw", outputCol="bin")
        data = bins.transform(data).select(F.col("bin").alias("raw"), "y")
    shared_dir(scored.sparkSession)
    by_score = (
        data.groupBy("raw")
        .agg(_rows_where(F.col("y") == 1.0, rows).alias("p"), _rows_where(F.col("y") == 0.0, rows).alias("q"))
        .repartitionByRange("raw")
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    wide = "decimal(38,0)"
    own = Window.partitionBy("range").orderBy("raw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = by_score.withColumn("cq", F.sum("q").over(own))
    # Negatives of lower ranges count for every positive of a range; they are added afterwards.
    totals = (
        ranked.groupBy("range")
        .agg(
            F.sum(F.col("p").cast(wide) * (F.col("cq").cast(wide) * 2 - F.col("q").cast(wide))).alias("inside"),
            F.sum("p").alias("p"),
            F.sum("q").alias("q"),
        )
        .orderBy("range")
        .collect()
    )
    area = positives = negatives = 0
    for row in totals:
        area += int(row["inside"]) + 2 * negatives * row["p"]
        positives, negatives = positives + row["p"], negatives + row["q"]
    return area / (2 * positives * negatives) if positives and negatives else None


def quality_by(scored: DataFrame, by: str, score: str = "score", label: str = "label") -> DataFrame:
    """Per value of ``by``: scored rows, mean label, mean score and exact area under the ROC curve.

    Rows are first totalled per score, so a group is ranked over its distinct scores. Meant
    for models with few distinct scores, such as trees on categories. The area is null when a
    class is absent.
    """
    totals = scored.groupBy(by, score).agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("p"))
    below = F.sum(F.col("n") - F.col("p")).over(Window.partitionBy(by).orderBy(score))
    wins = F.col("p") * (below - (F.col("n") - F.col("p")) / 2)
    rows, positives = F.sum("n"), F.sum("p")
    return (
        totals.withColumn("wins", wins)
        .groupBy(by)
        .agg(
            rows.alias("scored_rows"),
            (positives / rows).alias("arrest_rate"),
            (F.sum(F.col(score) * F.col("n")) / rows).alias("mean_score"),
            F.try_divide(F.sum("wins"), positives.cast("double") * (rows - positives)).alias("auc_roc"),
        )
    )


def auc_frame(spark: SparkSession, value: float | None) -> DataFrame:
    """A one-row ``auc_roc`` table."""
    return spark.createDataFrame([(value,)], "auc_roc double")


def type_mean_scorer(prepared: DataFrame, keys: tuple[str, ...] = ("primary_type",), threshold: float = 0.4) -> DataFrame:
    """Score each row by the mean label of its group; predict 1.0 above ``threshold``.

    Rows with a null in any key are left out. The group means are an aggregate
    (combined map-side) joined back to the rows; it is broadcast when its row
    count is proven small, so the rows are never shuffled by group and a hot
    group never lands in one task.
    """
    rows = prepared
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    means = rows.groupBy(*keys).agg((F.sum("label") / F.count(F.lit(1))).cast("double").alias("score"))
    scored = join_with_small(rows, means, list(keys))
    return scored.withColumn(
        "prediction", F.when(F.col("score") > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))
    )
