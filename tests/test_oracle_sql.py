"""Each query with a DuckDB equivalent gives the same rows as it, on the small and odd tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

from blotter.plans import count_jobs, figure_queries, hotspot_queries, jobs, model_queries, quality_queries, report_queries
from blotter.streaming import jobs as streaming_jobs

PAIRS = [
    (report_queries.prepare_incidents, report_queries.PREPARE_INCIDENTS_SQL),
    (report_queries.project_cast, report_queries.PROJECT_CAST_SQL),
    (report_queries.arrest_label, report_queries.ARREST_LABEL_SQL),
    (report_queries.domestic_category, report_queries.DOMESTIC_CATEGORY_SQL),
    (report_queries.hour_of_day, report_queries.HOUR_OF_DAY_SQL),
    (report_queries.year_from_date_text, report_queries.YEAR_FROM_DATE_TEXT_SQL),
    (report_queries.normalize_category, report_queries.NORMALIZE_CATEGORY_SQL),
    (report_queries.arrest_status, report_queries.ARREST_STATUS_SQL),
    (report_queries.fill_sentinels, report_queries.FILL_SENTINELS_SQL),
    (report_queries.filter_valid_rows, report_queries.FILTER_VALID_ROWS_SQL),
    (report_queries.count_by_type, report_queries.COUNT_BY_TYPE_SQL),
    (report_queries.count_by_location, report_queries.COUNT_BY_LOCATION_SQL),
    (report_queries.count_by_date_year, report_queries.COUNT_BY_DATE_YEAR_SQL),
    (report_queries.count_by_arrest_status, report_queries.COUNT_BY_ARREST_STATUS_SQL),
    (report_queries.arrests_by_district, report_queries.ARRESTS_BY_DISTRICT_SQL),
    (report_queries.yearly_trend, report_queries.YEARLY_TREND_SQL),
    (report_queries.yearly_trend_known, report_queries.YEARLY_TREND_KNOWN_SQL),
    (report_queries.latest_years, report_queries.LATEST_YEARS_SQL),
    (report_queries.arrest_rate_overall, report_queries.ARREST_RATE_OVERALL_SQL),
    (report_queries.arrest_rate_by_type, report_queries.ARREST_RATE_BY_TYPE_SQL),
    (report_queries.hour_of_day_profile, report_queries.HOUR_OF_DAY_PROFILE_SQL),
    (report_queries.yearly_arrest_rate, report_queries.YEARLY_ARREST_RATE_SQL),
    (report_queries.district_arrest_rate, report_queries.DISTRICT_ARREST_RATE_SQL),
    (report_queries.domestic_arrest_rate, report_queries.DOMESTIC_ARREST_RATE_SQL),
    (report_queries.type_year_counts, report_queries.TYPE_YEAR_COUNTS_SQL),
    (report_queries.location_arrest_rate, report_queries.LOCATION_ARREST_RATE_SQL),
    (report_queries.district_year_counts, report_queries.DISTRICT_YEAR_COUNTS_SQL),
    (report_queries.district_hotspot_trend, report_queries.DISTRICT_HOTSPOT_TREND_SQL),
    (report_queries.type_domestic_arrest_rate, report_queries.TYPE_DOMESTIC_ARREST_RATE_SQL),
    (report_queries.hourly_type_profile, report_queries.HOURLY_TYPE_PROFILE_SQL),
    (quality_queries.repeat_delivery_report, quality_queries.REPEAT_DELIVERY_REPORT_SQL),
    (report_queries.top_types, report_queries.TOP_TYPES_SQL),
    (report_queries.top_locations_sql, report_queries.TOP_LOCATIONS_BY_TOTAL_SQL),
    (report_queries.arrest_rate_top_volume, report_queries.ARREST_RATE_TOP_VOLUME_SQL),
    (report_queries.top_volume_highest_rate, report_queries.TOP_VOLUME_HIGHEST_RATE_SQL),
    (report_queries.top_volume_lowest_rate, report_queries.TOP_VOLUME_LOWEST_RATE_SQL),
    (count_jobs.keyed_counts_scan, count_jobs.KEYED_COUNTS_SCAN_SQL),
    (count_jobs.sum_by_key, count_jobs.SUM_BY_KEY_SQL),
    (count_jobs.reduce_mapper_output, count_jobs.SUM_BY_KEY_SQL),
    (count_jobs.keyed_counts_write, count_jobs.KEYED_COUNTS_WRITE_SQL),
    (jobs.csv_report_write, report_queries.ARREST_RATE_BY_TYPE_SQL),
    (jobs.json_report_write, report_queries.ARREST_RATE_BY_TYPE_SQL),
    (quality_queries.current_incidents, quality_queries.CURRENT_INCIDENTS_SQL),
    (quality_queries.quarantine_invalid_incidents, quality_queries.QUARANTINE_INVALID_INCIDENTS_SQL),
    (quality_queries.incident_validation_report, quality_queries.INCIDENT_VALIDATION_REPORT_SQL),
    (quality_queries.incident_history, quality_queries.INCIDENT_HISTORY_SQL),
    (hotspot_queries.place_dictionary, hotspot_queries.PLACE_DICTIONARY_SQL),
    (hotspot_queries.incident_series, hotspot_queries.INCIDENT_SERIES_SQL),
    (hotspot_queries.district_record_weeks, hotspot_queries.DISTRICT_RECORD_WEEKS_SQL),
    (hotspot_queries.category_followups, hotspot_queries.CATEGORY_FOLLOWUPS_SQL),
    (hotspot_queries.hot_blocks, hotspot_queries.HOT_BLOCKS_SQL),
    (figure_queries.incident_subtotals, figure_queries.INCIDENT_SUBTOTALS_SQL),
    (figure_queries.figure_revisions, figure_queries.FIGURE_REVISIONS_SQL),
    (model_queries.confusion_matrix, model_queries.CONFUSION_MATRIX_SQL),
    (model_queries.accuracy, model_queries.ACCURACY_SQL),
    (model_queries.weighted_f1, model_queries.WEIGHTED_F1_SQL),
    (model_queries.weighted_precision, model_queries.WEIGHTED_PRECISION_SQL),
    (model_queries.weighted_recall, model_queries.WEIGHTED_RECALL_SQL),
    (model_queries.auc_roc, model_queries.AUC_ROC_SQL),
]

TABLES = ("incidents", "incident_lines", "count_lines", "model_configs")


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return int(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("query, sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_sql(spark, folder, query, sql):
    path, con = folder
    assert rows_of(query(spark, path).collect()) == rows_of(con.sql(sql).fetchall())


def test_landing_day_sql_shape():
    assert "distinct_ids" in streaming_jobs.LANDING_DAY_COUNTS_SQL
