"""Command line: run one job over a data folder, e.g. under spark-submit.

    python -m blotter report-export --data /data/incidents --out /shared/out/reports
    python -m blotter csv-report --data /data/exports --out /shared/out/reports
    python -m blotter csv-count --task location --data /data/exports --out /shared/out/counts
    python -m blotter count-types --data /data/incidents --out /shared/out/types
"""

from __future__ import annotations

import argparse

from blotter.plans import count_jobs, jobs
from blotter.session import build_session

JOBS = {
    "report-export": lambda spark, a: jobs.report_export_job(spark, a.data, a.out, skip_model=a.skip_model),
    "model-export": lambda spark, a: jobs.model_export_job(spark, a.data, a.out, sample_fraction=a.fraction, seed=a.seed),
    "csv-report": lambda spark, a: jobs.csv_report_job(spark, a.data, a.out),
    "csv-model": lambda spark, a: jobs.csv_model_job(spark, a.data, a.out, a.fraction, a.seed),
    "csv-count": lambda spark, a: count_jobs.csv_count_job(spark, a.data, a.task, a.out),
    "hotspots": lambda spark, a: jobs.single_report(spark, a.data, "top_locations", a.out),
    "yearly-trend": lambda spark, a: jobs.single_report(spark, a.data, "yearly_trend", a.out),
    "arrest-rates": lambda spark, a: jobs.csv_report_write(spark, a.data, a.out),
    "train-compare": lambda spark, a: jobs.train_compare_job(spark, a.data, sample_fraction=a.fraction),
    "batch-score": lambda spark, a: jobs.batch_score_incidents(spark, a.data, a.out),
    "count-all": lambda spark, a: count_jobs.count_job_all(spark, a.data, a.out),
    "count-types": lambda spark, a: count_jobs.count_job_types(spark, a.data, a.out),
    "count-locations": lambda spark, a: count_jobs.count_job_locations(spark, a.data, a.out),
    "count-years": lambda spark, a: count_jobs.count_job_years(spark, a.data, a.out),
    "count-arrests": lambda spark, a: count_jobs.count_job_arrest_status(spark, a.data, a.out),
    "count-district-arrests": lambda spark, a: count_jobs.count_job_arrests_by_district(spark, a.data, a.out),
    "reduce": lambda spark, a: count_jobs.reduce_mapper_output(spark, a.data, a.out),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter", description="Incident analytics jobs on Spark.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder of the <table>.parquet inputs, or of CSV exports")
    parser.add_argument("--out", default=None, help="output folder on shared storage")
    parser.add_argument("--fraction", type=float, default=0.05, help="model sample fraction")
    parser.add_argument("--seed", type=int, default=42, help="seed of the model sample, split and trees")
    parser.add_argument("--task", choices=count_jobs.TASKS, default="type", help="what csv-count counts")
    parser.add_argument("--skip-model", action="store_true", help="stop the report job before the model phase")
    parser.add_argument("--master", default=None, help="Spark master; spark-submit usually sets it")
    args = parser.parse_args(argv)
    spark = build_session(f"blotter-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args)
    result.show(50, truncate=False)


if __name__ == "__main__":
    main()
