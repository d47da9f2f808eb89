"""Current versions, validation counts and the quarantine on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from blotter.operators.quality import current_incidents, validation_counts, with_reasons
from blotter.sources.tables import INCIDENT_COLUMNS
from blotter.streaming.tables import read_keyed, upsert

T1, T2 = dt.datetime(2025, 1, 1, 1), dt.datetime(2025, 2, 1, 1)
SCHEMA = ", ".join(
    f"{c} {'bigint' if c == 'id' else 'timestamp_ntz' if c in ('updated_on', 'ingested_at') else 'string'}"
    for c in INCIDENT_COLUMNS
)


def row(i, arrest="true", place="STREET", updated=T1, date="01/02/2020 01:00:00 PM", district="011", year="2020", ptype="THEFT"):
    return (i, "AA1", date, "B", "0210", ptype, "D", place, arrest, "false", "0101", district, year, updated, updated)


ROWS = [
    row(1), row(1),
    row(2, arrest="false"), row(2, arrest="true", place="ALLEY", updated=T2),
    row(3, arrest="maybe", date="n/a", district="x", year="", ptype="  "),
]


def test_current_keeps_latest_and_is_idempotent(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    merged = {r.id: r for r in current_incidents(df).collect()}
    assert set(merged) == {1, 2, 3}
    assert merged[2].location_description == "ALLEY" and merged[2].updated_on == T2
    path = os.path.join(scratch, "current")
    upsert(spark, path, df, ["id"], current_incidents)
    first = sorted(map(tuple, read_keyed(spark, path).select(*INCIDENT_COLUMNS).collect()))
    upsert(spark, path, df, ["id"], current_incidents)
    upsert(spark, path, df.filter("updated_on = timestamp_ntz'2025-01-01 01:00:00'"), ["id"], current_incidents)
    again = sorted(map(tuple, read_keyed(spark, path).select(*INCIDENT_COLUMNS).collect()))
    assert first == again and len(first) == 3


def test_validation_counts(spark):
    counts = {r.check: r.rows for r in validation_counts(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert counts == {
        "date_unparsed": 1,
        "district_not_integer": 1,
        "year_not_integer": 1,
        "arrest_unrecognised": 1,
        "domestic_unrecognised": 0,
        "type_blank": 1,
        "location_blank": 0,
        "exact_repeat": 1,
        "superseded_version": 1,
    }


def test_quarantine_reasons_sorted(spark):
    rows = {r.id: (r.status, list(r.reasons)) for r in with_reasons(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert rows[1] == ("clean", [])
    assert rows[3] == (
        "quarantined",
        ["arrest_unrecognised", "date_unparsed", "district_not_integer", "type_blank", "year_not_integer"],
    )
