"""Place names, series, record weeks and versions on made-up rows."""

from __future__ import annotations

import datetime as dt

from blotter.operators.hotspots import category_followups, district_record_weeks, incident_series, place_dictionary
from blotter.operators.quality import current_incidents, incident_history


def test_spellings_share_the_commonest_name(spark):
    texts = ["CAR PARK", "CAR-PARK", "CAR-PARK", "car park", "CAF\u00c9", "CAFE\u0301", "CAFE", None, " - ", ""]
    rows = place_dictionary(spark.createDataFrame([(t,) for t in texts], "location_description string")).collect()
    names = {r.location_description: (r.place_name, r.n, r.place_rows) for r in rows}
    assert names["car park"] == ("CAR-PARK", 1, 4) and names["CAR-PARK"] == ("CAR-PARK", 2, 4)
    # Equal counts: the decomposed form sorts first.
    assert names["CAF\u00c9"] == ("CAFE\u0301", 1, 2) and names["CAFE"] == ("CAFE", 1, 1)
    assert names[None] == names[" - "] == names[""] == (None, 1, 3)


def test_series_end_after_more_than_seven_days(spark):
    schema = "beat string, primary_type string, date_raw string, arrest string"
    rows = [
        ("0101", "THEFT", "01/01/2020 10:00:00 AM", "true"),
        (" 0101", " theft ", "01/08/2020 10:00:00 AM", "false"),
        ("0101", "THEFT", "01/15/2020 10:00:01 AM", "false"),
        ("0101", "THEFT", "01/15/2020 10:00:01 AM", "1"),
        ("0101", "ARSON", "01/15/2020 10:00:01 AM", "true"),
        ("0101", "THEFT", "n/a", "true"),
        (None, "THEFT", "01/08/2020 10:00:00 AM", "true"),
        ("0101", None, "01/08/2020 10:00:00 AM", "true"),
    ]
    found = sorted(incident_series(spark.createDataFrame(rows, schema)).collect())
    assert [tuple(r) for r in found] == [
        ("0101", "theft", dt.datetime(2020, 1, 1, 10), dt.datetime(2020, 1, 8, 10), 2, 1),
        ("0101", "theft", dt.datetime(2020, 1, 15, 10, 0, 1), dt.datetime(2020, 1, 15, 10, 0, 1), 2, 1),
    ]


def test_followups_reach_over_slots_and_end_after_two_hours(spark):
    rows = [
        ("0101", "THEFT", "01/01/2020 07:59:59 AM"),
        (" 0101", "arson ", "01/01/2020 08:00:00 AM"),
        ("0101", "ARSON", "01/01/2020 08:00:00 AM"),
        ("0101", "THEFT", "01/01/2020 09:59:59 AM"),
        ("0101", "FRAUD", "01/01/2020 10:00:00 AM"),
        ("0101", "FRAUD", "01/01/2020 12:00:01 PM"),
        ("0102", "FRAUD", "01/01/2020 08:30:00 AM"),
        ("0102", "THEFT", "01/01/2020 08:30:00 AM"),
        (None, "THEFT", "01/01/2020 08:30:00 AM"),
        ("0101", " ", "01/01/2020 08:30:00 AM"),
        ("0101", "THEFT", None),
        ("0101", "THEFT", "n/a"),
    ]
    found = category_followups(spark.createDataFrame(rows, "beat string, primary_type string, date_raw string")).collect()
    assert sorted(map(tuple, found)) == [
        ("arson", "fraud", 2, 2, 1.0),
        ("arson", "theft", 2, 2, 1.0),
        ("theft", "arson", 2, 1, 1 / 3),
        ("theft", "fraud", 1, 1, 1 / 3),
        ("theft", "theft", 1, 1, 1 / 3),
    ]


def test_followups_equal_a_plain_count_in_a_busy_beat(spark):
    start = dt.datetime(2020, 1, 1)
    made = [(f"{n % 2}", "abc"[n * n % 7 % 3], start + dt.timedelta(minutes=n * 37 % 2000 // 5 * 5)) for n in range(400)]
    rows = [(beat, category, at.strftime("%m/%d/%Y %H:%M:%S")) for beat, category, at in made]
    found = category_followups(spark.createDataFrame(rows, "beat string, primary_type string, date_raw string")).collect()
    want = {}
    for i, (beat, first, at) in enumerate(made):
        for other, following, later in made:
            if other == beat and dt.timedelta(0) < later - at <= dt.timedelta(hours=2):
                want.setdefault((first, following), []).append(i)
    assert {(r.first_category, r.next_category): (r.pairs, r.followed) for r in found} == {k: (len(v), len(set(v))) for k, v in want.items()}


def test_followups_work_out_current_incidents_once(spark):
    rows = spark.range(2000).selectExpr(
        "id % 1900 AS id", "id AS updated_on", "string(id % 5) AS beat", "string(id % 7) AS primary_type",
        "date_format(TIMESTAMP'2020-01-01 00:00:00' + make_dt_interval(0, 0, 11 * id), 'MM/dd/yyyy HH:mm:ss') AS date_raw",
    )
    found = category_followups(current_incidents(rows))
    assert len(found.collect()) == 14
    final = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("[max(struct(updated_on") == 1


def test_record_weeks_beat_a_whole_year(spark):
    monday = dt.date(2019, 1, 7)
    per_week = {0: 2, 10: 3, 51: 9, 52: 9, 60: 10, 61: 10, 113: 1, 166: 1}
    rows = [
        ("011", (monday + dt.timedelta(7 * week + n % 7)).strftime("%m/%d/%Y 10:00:00 PM"))
        for week, n_rows in per_week.items()
        for n in range(n_rows)
    ]
    found = district_record_weeks(spark.createDataFrame([*rows, ("x", None)], "district string, date_raw string")).collect()
    weeks = {(r.week_start - monday).days // 7: (r.district, r.n, r.previous_high) for r in found}
    assert weeks == {60: (11, 10, 9), 166: (11, 1, 0)}


def test_history_lists_what_changed(spark):
    first, second, third = (dt.datetime(2025, month, 1) for month in (1, 2, 3))
    rows = [
        (1, "false", None, first, first),
        (1, "false", None, first, first),
        (1, "true", "", second, second),
        (1, "true", "", third, third),
        (2, None, "x", second, second),
    ]
    schema = "id bigint, arrest string, block string, updated_on timestamp_ntz, ingested_at timestamp_ntz"
    found = incident_history(spark.createDataFrame(rows, schema)).orderBy("id", "version").collect()
    assert [(r.id, r.version, r.valid_to, r.is_current, r.changed_fields) for r in found] == [
        (1, 1, second, False, []),
        (1, 2, third, False, ["arrest", "block"]),
        (1, 3, None, True, []),
        (2, 1, None, True, []),
    ]


def test_history_shuffles_each_column_once(spark):
    landed = "TIMESTAMP_NTZ'2025-01-01 00:00:00' + make_dt_interval(int(id))"
    rows = spark.range(10).selectExpr("id % 4 AS id", "string(id) AS arrest", "string(-id) AS block", f"{landed} AS updated_on", f"{landed} AS ingested_at")
    plan = incident_history(rows)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Window":
        plan = plan.children().head()
    assert plan.children().head().output().size() == len(rows.columns)


def test_history_tells_null_from_blank_and_joins_copies(spark):
    first, second, third = (dt.datetime(2025, month, 1) for month in (1, 2, 3))
    rows = [(1, " ", None, third), (1, None, None, second), (1, "", None, first), (1, "", None, first), (None, "x", "y", first), (None, "x", None, second)]
    made = spark.createDataFrame([(*r, r[-1]) for r in rows], "id bigint, arrest string, block string, updated_on timestamp_ntz, ingested_at timestamp_ntz")
    found = incident_history(made).orderBy("id", "version").collect()
    assert [(r.id, r.version, r.arrest, r.valid_to, r.changed_fields) for r in found] == [
        (None, 1, "x", second, []),
        (None, 2, "x", None, ["block"]),
        (1, 1, "", second, []),
        (1, 2, None, third, ["arrest"]),
        (1, 3, " ", None, ["arrest"]),
    ]
    assert incident_history(made.where("id = 2")).count() == 0
