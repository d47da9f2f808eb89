"""End-to-end jobs: the report export, the model export, training and batch scoring.

Each job takes its inputs and an output folder, reads the incident export once,
prepares it, and writes every artefact with Spark's writers. Only run records,
model metrics and importances (a handful of numbers) are assembled on the driver.
"""

from __future__ import annotations

import datetime as dt
import time
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import models, reports
from blotter.operators.cleaning import prepare_incidents
from blotter.operators.features import feature_preview
from blotter.operators.sampling import bernoulli_sample, with_split
from blotter.plans import model_queries
from blotter.session import run_folder
from blotter.sources.export_files import read_export_files
from blotter.sources.sinks import (
    read_csv_report,
    read_json_report,
    write_csv_report,
    write_json_report,
)
from blotter.sources.tables import read_incidents, read_model_configs, read_placed_incidents

SAMPLE_FRACTION = 0.05
SEED = 42

RATE_SCHEMA = "primary_type string, arrest_rate double, n bigint"

# Columns of each exported report.
REPORT_SCHEMAS = {
    "top_types": "primary_type string, count bigint",
    "top_locations": "location_description string, total bigint",
    "yearly_trend": "year int, count bigint",
    "arrest_overall": "arrest_rate double, n bigint",
    "arrest_rate_top_volume": RATE_SCHEMA,
    "top_volume_by_rate": RATE_SCHEMA,
}


def _falling(value: str, group: str = "primary_type") -> list[Column]:
    """Order by ``value`` descending, ties by ``group``, null last."""
    return [F.desc(value), F.asc_nulls_last(group)]


# ---------------------------------------------------------------- report writers


def csv_report_write(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the per-category arrest rates as one ordered CSV with a header; return it read back."""
    path = output or run_folder(spark, "rate-by-type-csv")
    report = reports.arrest_rate_by_type(prepare_incidents(read_incidents(spark, data_dir)))
    write_csv_report(report, path, *_falling("n"))
    return read_csv_report(spark, path, RATE_SCHEMA)


def json_report_write(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the per-category arrest rates as JSON records with nulls kept; return them read back."""
    path = output or run_folder(spark, "rate-by-type-json")
    report = reports.arrest_rate_by_type(prepare_incidents(read_incidents(spark, data_dir)))
    write_json_report(report, path)
    return read_json_report(spark, path, RATE_SCHEMA)


def single_report(spark: SparkSession, data_dir: str, name: str, output: str | None = None) -> DataFrame:
    """Write the place hotspots or the yearly trend as one CSV; return it read back."""
    path = output or run_folder(spark, name)
    prepared = prepare_incidents(read_incidents(spark, data_dir))
    if name == "top_locations":
        write_csv_report(reports.top_locations_sql(spark, prepared), path, *_falling("total", "location_description"))
    else:
        write_csv_report(reports.yearly_trend(prepared), path, F.asc_nulls_first("year"))
    return read_csv_report(spark, path, REPORT_SCHEMAS[name])


# ---------------------------------------------------------------- report job


def report_export_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    skip_model: bool = True,
    configs: DataFrame | None = None,
    incidents: DataFrame | None = None,
) -> DataFrame:
    """Load the export once, prepare and cache it, and write the run record and six reports.

    ``incidents`` takes the place of the incident table of ``data_dir``. Returns one row per written output with the number of rows it holds. When
    ``skip_model`` is false the model phase runs after the reports.
    """
    out = output or run_folder(spark, "report-export")
    start = time.perf_counter()
    read = read_incidents if skip_model else read_placed_incidents
    raw = incidents if incidents is not None else read(spark, data_dir)
    prepared = prepare_incidents(raw).persist(StorageLevel.MEMORY_AND_DISK)
    cleaned = prepared.count()
    load_seconds = time.perf_counter() - start
    run_record = spark.createDataFrame(
        [
            (
                dt.datetime.now(dt.timezone.utc).isoformat(),
                spark.sparkContext.master,
                spark.sparkContext.appName,
                data_dir,
                out,
                int(cleaned),
                float(load_seconds),
            )
        ],
        "utc_timestamp string, spark_master string, app_name string, input_path string, output_dir string, "
        "cleaned_row_count bigint, seconds_load_and_prepare double",
    )
    write_json_report(run_record, f"{out}/run_record", single_file=True)

    # The per-category aggregate feeds three reports; it is small, so cache it.
    by_type = reports.arrest_rate_by_type(prepared).persist(StorageLevel.MEMORY_AND_DISK)
    top_volume = reports.top_k(by_type, _falling("n"), 10)
    outputs = {
        "top_types": (top_volume.select("primary_type", F.col("n").alias("count")), _falling("count")),
        "top_locations": (reports.top_locations_sql(spark, prepared), _falling("total", "location_description")),
        "yearly_trend": (reports.yearly_trend(prepared), [F.asc_nulls_first("year")]),
        "arrest_overall": (reports.arrest_rate_overall(prepared), []),
        "arrest_rate_top_volume": (top_volume, _falling("n")),
        "top_volume_by_rate": (top_volume, _falling("arrest_rate")),
    }
    counts = [("run_record", 1)]
    for name, (report, order) in outputs.items():
        path = f"{out}/{name}"
        write_csv_report(report, path, *order)
        counts.append((name, read_csv_report(spark, path, REPORT_SCHEMAS[name]).count()))
    by_type.unpersist()
    if not skip_model:
        model_export_job(spark, data_dir, f"{out}/model", prepared=prepared, configs=configs)
    prepared.unpersist()
    return spark.createDataFrame(counts, "report string, rows bigint")


def csv_incidents(spark: SparkSession, path: str) -> DataFrame:
    """CSV export files below ``path`` as incidents; an id that is no number is null."""
    return read_export_files(spark, path).withColumn("id", F.col("id").try_cast("bigint"))


def csv_report_job(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """The report job on a folder of CSV export files.

    Returns the rows of the six reports as read back: ``report``, ``position`` from 1,
    ``group_value``, ``n`` and ``arrest_rate``.
    """
    out = output or run_folder(spark, "csv-report")
    report_export_job(spark, path, out, incidents=csv_incidents(spark, path))
    found = []
    for name, schema in REPORT_SCHEMAS.items():
        report = read_csv_report(spark, f"{out}/{name}", schema)
        counted = next(c for c in report.columns if c in ("n", "count", "total"))
        group = F.lit(None) if name == "arrest_overall" else F.col(report.columns[0])
        rate = F.col("arrest_rate") if "arrest_rate" in report.columns else F.lit(None)
        found.append(
            report.select(
                F.lit(name).alias("report"),
                # A report is one file, so the low bits of the id number its rows from 0.
                (F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1).cast("int").alias("position"),
                group.cast("string").alias("group_value"),
                F.col(counted).alias("n"),
                rate.cast("double").alias("arrest_rate"),
            )
        )
    return reduce(DataFrame.unionByName, found)


# ---------------------------------------------------------------- model jobs


def _split_of(prepared: DataFrame, seed: int = SEED) -> models.TrainedSplit:
    tagged = with_split(prepared, 0.8, seed)
    train = tagged.filter(F.col("split") == "train").drop("split")
    test = tagged.filter(F.col("split") == "test").drop("split")
    return models.featurise_split(train, test)


def model_export_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prepared: DataFrame | None = None,
    configs: DataFrame | list[dict] | None = None,
    sample_fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample, split, fit every configured classifier and write the model artefacts.

    Writes sample metadata and a five-row feature preview as JSON, the
    comparison as CSV, one confusion-cell JSON per model (partitioned by model)
    and the forest's importances as CSV in descending order. Returns the
    comparison.
    """
    out = output or run_folder(spark, "model-export")
    prepared = prepared if prepared is not None else prepare_incidents(read_placed_incidents(spark, data_dir))
    sample = bernoulli_sample(prepared, sample_fraction, seed).persist(StorageLevel.MEMORY_AND_DISK)
    sampled_rows = sample.count()
    write_json_report(
        spark.createDataFrame([(float(sample_fraction), int(sampled_rows))], "ml_sample_fraction double, ml_row_count bigint"),
        f"{out}/sample_meta",
        single_file=True,
    )
    split = _split_of(sample, seed)
    try:
        write_json_report(feature_preview(split.features, split.train, 5), f"{out}/features_preview", single_file=True)
        if not isinstance(configs, list):
            configs = models.config_rows(configs if configs is not None else read_model_configs(spark, data_dir))
        # Built from the metric records on the driver: a few rows, cheap to reuse.
        comparison = models.compare_models(spark, split, configs)
        write_csv_report(comparison, f"{out}/model_comparison", F.asc("model"))
        write_json_report(comparison.select("model", "tn", "fp", "fn", "tp"), f"{out}/confusion", partition_by="model")
        if models.RANDOM_FOREST in split.models:
            importance = models.feature_importance(spark, split.models[models.RANDOM_FOREST])
            write_csv_report(
                importance.select("feature", "importance"),
                f"{out}/rf_feature_importance",
                F.desc("importance"),
                F.asc("feature"),
            )
        return comparison
    finally:
        split.release()
        sample.unpersist()


def csv_model_job(
    spark: SparkSession, path: str, output: str | None = None, sample_fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """The model job on a folder of CSV export files, with the standard classifier settings.

    ``seed`` drives the sample, the split and the tree models.
    """
    settings = [{**c, "random_state": seed} if "random_state" in c else c for c in models.DEFAULT_CONFIGS]
    prepared = prepare_incidents(csv_incidents(spark, path))
    return model_export_job(spark, path, output, prepared, settings, sample_fraction, seed)


def train_compare_job(
    spark: SparkSession, data_dir: str, sample_fraction: float = SAMPLE_FRACTION, log=print
) -> DataFrame:
    """Sample, split and fit the classifiers, printing row counts, the comparison and importances."""
    prepared = prepare_incidents(read_placed_incidents(spark, data_dir))
    sample = bernoulli_sample(prepared, sample_fraction, SEED).persist(StorageLevel.MEMORY_AND_DISK)
    split = _split_of(sample)
    try:
        log(f"sampled rows: {sample.count()}  training rows: {split.train.count()}  test rows: {split.test.count()}")
        comparison = models.compare_models(spark, split, models.config_rows(read_model_configs(spark, data_dir)))
        rows = comparison.collect()
        for r in rows:
            log(
                f"{r['model']:<20} auc={r['auc_roc']:.4f} acc={r['accuracy']:.4f} f1={r['f1']:.4f} "
                f"prec={r['precision']:.4f} rec={r['recall']:.4f} tn={r['tn']} fp={r['fp']} fn={r['fn']} tp={r['tp']} "
                f"fit={r['train_seconds']:.2f}s"
            )
        if models.RANDOM_FOREST in split.models:
            for r in models.feature_importance(spark, split.models[models.RANDOM_FOREST]).collect():
                log(f"  {r['rank']}. {r['feature']:<16} {r['importance']:.4f}")
        return spark.createDataFrame(rows, models.COMPARISON_SCHEMA)
    finally:
        split.release()
        sample.unpersist()


def batch_score_incidents(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Score every prepared row with the fitted forest and write the predictions table."""
    path = output or run_folder(spark, "scored-incidents")
    split = model_queries.trained_split(spark, data_dir)
    forest = models.fit_model(split, model_queries.config_of(models.RANDOM_FOREST))
    # Training and test rows come from the same cached table.
    scored = models.score(forest, split.features.transform(split.source), keep=("id", "split", "label"))
    scored.write.mode("overwrite").parquet(path)
    split.release()
    return spark.read.parquet(path)
