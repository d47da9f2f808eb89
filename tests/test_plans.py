"""Physical plans: no Python in the hot path, top-k without a global sort, pruned scans."""

from __future__ import annotations

from blotter.plans import count_jobs, report_queries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf0001):
    for query in (
        report_queries.prepare_incidents,
        report_queries.top_volume_highest_rate,
        report_queries.count_by_location,
        report_queries.hour_of_day_profile,
    ):
        plan = plan_of(query(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_uses_take_ordered(spark, sf0001):
    for query in (report_queries.top_types, report_queries.top_locations_sql, report_queries.arrest_rate_top_volume):
        assert "TakeOrderedAndProject" in plan_of(query(spark, sf0001))


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(report_queries.count_by_type(spark, sf0001))
    assert "ReadSchema: struct<primary_type:string>" in plan
    plan = plan_of(count_jobs.sum_by_key(spark, sf0001))
    assert "HashAggregate" in plan and "partial_sum" in plan
