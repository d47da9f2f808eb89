"""The count-job and report-job cleaning policies agree on clean rows and differ on dirty ones."""

from __future__ import annotations

from blotter.operators import reports
from blotter.operators.cleaning import prepare_incidents

SCHEMA = "id bigint, date_raw string, primary_type string, location_description string, arrest string, domestic string, district string, year string"

CLEAN = [
    (1, "01/02/2020 01:00:00 PM", "THEFT", "STREET", "true", "false", "001", "2020"),
    (2, "03/04/2021 11:00:00 AM", "THEFT", "ALLEY", "false", "true", "002", "2021"),
    (3, "05/06/2021 23:15:00", "BATTERY", "STREET", "false", "false", "011", "2021"),
    (4, "07/08/2022 12:00:00 AM", "BATTERY", "PARK", "true", "false", "011", "2022"),
]

# Dirty rows, made up for the test: padding, blank, unrecognised flags, bad dates.
DIRTY = [
    (5, " 01/02/2020 01:00:00 PM", " THEFT ", "  ", " true ", "FALSE", " 011 ", "2020.0"),
    (6, "n/a", None, None, "yes", None, "x", None),
]


def as_dict(rows, key, value):
    return {r[key]: r[value] for r in rows}


def test_policies_agree_on_clean_rows(spark):
    raw = spark.createDataFrame(CLEAN, SCHEMA)
    prepared = prepare_incidents(raw)
    assert as_dict(reports.count_by_type(raw).collect(), "primary_type", "count") == as_dict(
        reports.arrest_rate_by_type(prepared).collect(), "primary_type", "n"
    )
    years_text = {int(k): v for k, v in as_dict(reports.count_by_date_year(raw).collect(), "year", "count").items()}
    assert years_text == as_dict(reports.yearly_trend(prepared).collect(), "year", "count")
    statuses = as_dict(reports.count_by_arrest_status(raw).collect(), "status", "count")
    assert statuses["Arrested"] == prepared.agg({"label": "sum"}).first()[0]


def test_policies_differ_on_dirty_rows(spark):
    raw = spark.createDataFrame(CLEAN + DIRTY, SCHEMA)
    prepared = prepare_incidents(raw)
    counted = as_dict(reports.count_by_type(raw).collect(), "primary_type", "count")
    grouped = as_dict(reports.arrest_rate_by_type(prepared).collect(), "primary_type", "n")
    assert counted["THEFT"] == 3 and grouped["THEFT"] == 2 and grouped[" THEFT "] == 1
    assert counted["UNKNOWN"] == 1 and grouped[None] == 1
    statuses = as_dict(reports.count_by_arrest_status(raw).collect(), "status", "count")
    assert statuses == {"Arrested": 3, "Not Arrested": 2}
    assert prepared.agg({"label": "sum"}).first()[0] == 3
    rows = {r.id: r for r in prepared.collect()}
    assert rows[5].district == 11 and rows[5].year == 2020 and rows[5].hour == -1 and rows[5].label == 0
    assert rows[6].district == -1 and rows[6].year is None and rows[6].label == 1 and rows[6].domestic_str is None


# A small export, made up for the test, with the usual dirt: 24-hour and
# impossible dates, padding, a quoted comma and quotes, a decimal district,
# junk values, a missing district and a record cut short.
EXPORT = [
    "ID,c1,Date,c3,c4,Primary Type,c6,Location Description,Arrest,Domestic,c10,District,Year",
    "1,,01/02/2020 12:05:00 AM,,,THEFT,,STREET,true,false,,001,2020",
    '2,,01/02/2020 12:05:00 PM,,,THEFT,"a ""b""","SCHOOL, PUBLIC, BUILDING",TRUE,TRUE,,001,2020',
    "3,,01/02/2021 13:00:00,,, THEFT ,,,false,false,,14.0,2021",
    "4,,junk,,,,,STREET,yes,,,x,x",
    "5,,02/30/2021 01:00:00 AM,,,BATTERY,,STREET, true ,false,,002,2021",
    "6,,03/12/2023 02:30:00 AM,,,BATTERY,,ALLEY,true,true,,,2023",
    "7,,01/02/2002",
]


def test_both_policies_on_a_dirty_export(spark):
    from blotter.plans import count_jobs
    from blotter.sources.export_lines import read_incident_export

    lines = spark.createDataFrame(
        [("x.csv", i + 1, line) for i, line in enumerate(EXPORT)], "file_name string, line_no bigint, line string"
    )
    prepared = {r.id: r for r in prepare_incidents(read_incident_export(lines)).collect()}
    assert {i: (r.label, r.hour, r.district, r.year) for i, r in prepared.items()} == {
        1: (1, 0, 1, 2020),
        2: (1, 12, 1, 2020),
        3: (0, 13, 14, 2021),
        4: (1, -1, -1, None),
        5: (0, -1, 2, 2021),
        6: (1, 2, -1, 2023),
        7: (0, -1, -1, None),
    }
    rate = reports.arrest_rate_overall(prepare_incidents(read_incident_export(lines))).first()
    assert rate.n == 7 and abs(rate.arrest_rate - 4 / 7) < 1e-12

    types = {r.primary_type: r["count"] for r in count_jobs.type_counts(lines).collect()}
    assert types == {"THEFT": 3, "UNKNOWN": 1, "BATTERY": 2}
    statuses = {r.status: r["count"] for r in count_jobs.arrest_status_counts(lines).collect()}
    assert statuses == {"Arrested": 4, "Not Arrested": 1}
    years = {r.year: r["count"] for r in count_jobs.year_counts(lines).collect()}
    assert years == {"2020": 2, "2021": 2, "2023": 1, "2002": 1}
    districts = {r.district: r["count"] for r in count_jobs.district_arrest_counts(lines).collect()}
    assert districts == {"001": 2}
