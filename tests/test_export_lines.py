"""Export-line parsing against Python's csv module, on made-up files with odd lines."""

from __future__ import annotations

import csv
import io
import random

import pytest

from blotter.operators import joins
from blotter.plans import count_jobs
from blotter.sources import export_lines
from blotter.sources.export_lines import assemble_records, positional_field, read_incident_export, split_fields

HEADER = "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Year,Updated On"

# Made-up export files: repeated header, blank line, short records, a quoted
# line break, doubled quotes, a replacement character and CRLF endings.
FILE_A = [
    HEADER,
    '1,AA1,01/02/2020 12:05:00 AM,001XX A ST,0210,THEFT,X,STREET,true,false,0101,001,2020,01/03/2020 00:00:00',
    '2,AA2,01/02/2020 12:05:00 PM,001XX A ST,0210,THEFT,"a ""b""","SCHOOL, PUBLIC, BUILDING",TRUE,TRUE,0101, 001 ,2020,01/03/2020 00:00:00',
    "",
    "3,AA3,01/02/2021 13:00:00",
    HEADER,
    '4,AA4,02/30/2021 01:00:00 AM,002XX B ST,0486, THEFT ,"OVER',
    'see attached",ALLEY, true ,false,0102,011,2021,03/01/2021 00:00:00',
    '5,AA5,n/a,003XX C ST,0486,BATTERY,Y,CA�FE,false,false,0103,x,x,03/01/2021 00:00:00',
    '6,AA6,01/02/2002,004XX D ST,0486,,Y,"  ",yes,,0104,,2002,03/01/2021 00:00:00',
]
FILE_B = [line + "\r" for line in [
    "Primary Type,ID,Date,Location Description,Arrest,Domestic,District,Year",
    '"NARCOTICS",7,03/12/2023 02:30:00 AM,"STORE ""24/7""",false,false,014.0,2023',
    "ID,8,,,,,,",
]]
FILE_C = [HEADER]
# A record over three lines whose middle line has an even number of quotes,
# then a quote that is never closed.
FILE_D = [
    HEADER,
    '9,AA9,01/02/2020 12:05:00 AM,X,0210,THEFT,"first',
    'middle ""quoted"" part',
    'last",STREET,true,false,0101,001,2020,x',
    '10,AA10,01/02/2020 12:05:00 AM,X,0210,THEFT,"never closed',
    "11,AA11,tail",
]


# Quotes inside unquoted fields, text after a closing quote, and a line that closes one
# field and opens the next.
FILE_E = [
    HEADER,
    '12,AA12,01/02/2020 12:05:00 AM,X,0210,THEFT,5" PIPE YARD,STORE 5",true,false,0101,001,2020,x',
    '13,AA13,01/02/2020 12:05:00 AM,X,0210,THEFT,"a"b"c,"STREET',
    'CORNER","true',
    '",false,0101,001,2020,x',
    '14,AA14,01/02/2020 12:05:00 AM,X,0210,THEFT,"left open',
    '15,AA15,01/02/2020 12:05:00 AM,X,0210,"THEFT",Y,"ALLEY, REAR",true,false,0101,001,2020,x',
]
FILES = {"a.csv": FILE_A, "b.csv": FILE_B, "c.csv": FILE_C, "d.csv": FILE_D, "e.csv": FILE_E}


def lines_frame(spark):
    rows = []
    for name, lines in FILES.items():
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def python_records():
    out = []
    for name, lines in FILES.items():
        text = "\n".join(line[:-1] if line.endswith("\r") else line for line in lines)
        reader = csv.reader(io.StringIO(text, newline=""))
        prev = 0
        for rec in reader:
            out.append((name, prev + 1, rec))
            prev = reader.line_num
    return out


@pytest.mark.parametrize("chunk_lines", [None, 2, 3])
def test_records_match_python_csv(spark, chunk_lines):
    got = {
        (r.file_name, r.line_no): list(r.fields)
        for r in assemble_records(lines_frame(spark), chunk_lines)
        .select("file_name", "line_no", split_fields("record").alias("fields"))
        .collect()
    }
    want = {(f, n): rec for f, n, rec in python_records()}
    assert got == want


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_only_lines_that_may_span_are_shuffled(spark, monkeypatch, words):
    """No size bound applies, and lines marked by chance still become records of their own."""
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(export_lines, "MARK_WORDS", words)
    records = assemble_records(lines_frame(spark))
    got = {(r.file_name, r.line_no): list(r.fields) for r in records.select("file_name", "line_no", split_fields("record").alias("fields")).collect()}
    assert got == {(f, n): rec for f, n, rec in python_records()}
    # Records come from two branches; that of unmarked lines has no shuffle but the bit table's.
    plan = records._jdf.queryExecution().optimizedPlan().children().head()
    names = set()
    while plan.children().size():
        names.add(plan.nodeName())
        plan = plan.children().head()
    assert names <= {"Project", "Filter", "Join"}


def test_positional_field(spark):
    got = {(r.file_name, r.line_no): r.field for r in positional_field(lines_frame(spark), 7).collect()}
    want = {(f, n): rec[7] for f, n, rec in python_records() if len(rec) >= 8 and rec[0] != "ID"}
    assert got == want
    assert got[("a.csv", 3)] == "SCHOOL, PUBLIC, BUILDING"


def test_count_jobs_match_python(spark):
    lines = lines_frame(spark)
    records = [rec for _, _, rec in python_records() if rec and rec[0] != "ID"]

    def cat(v):
        return v.strip() or "UNKNOWN"

    types = {}
    for rec in records:
        if len(rec) >= 6:
            types[cat(rec[5])] = types.get(cat(rec[5]), 0) + 1
    got = {r.primary_type: r["count"] for r in count_jobs.type_counts(lines).collect()}
    assert got == types
    assert got["THEFT"] >= 5

    districts = {}
    for rec in records:
        if len(rec) >= 12 and rec[8].lower() == "true" and rec[11].strip():
            key = rec[11].lstrip()
            districts[key] = districts.get(key, 0) + 1
    got = {r.district: r["count"] for r in count_jobs.district_arrest_counts(lines).collect()}
    assert got == districts
    assert got["001 "] == 1


def test_read_by_header_name(spark):
    rows = {(r.file_name, r.line_no): r for r in read_incident_export(lines_frame(spark)).collect()}
    assert ("a.csv", 1) not in rows and ("a.csv", 4) not in rows
    short = rows[("a.csv", 5)]
    assert short.date_raw == "01/02/2021 13:00:00" and short.primary_type is None and short.year is None
    copy = rows[("a.csv", 6)]
    assert copy.id == "ID" and copy.primary_type == "Primary Type"
    spanning = rows[("a.csv", 7)]
    assert spanning.primary_type == " THEFT " and spanning.arrest == " true " and spanning.district == "011"
    reordered = rows[("b.csv", 2)]
    assert reordered.id == "7" and reordered.primary_type == "NARCOTICS"
    assert reordered.location_description == 'STORE "24/7"' and reordered.district == "014.0"
    assert rows[("a.csv", 10)].location_description == "  "
    assert not any(f == "c.csv" for f, _ in rows)


def test_missing_header_name_fails(spark):
    lines = spark.createDataFrame([("d.csv", 1, "ID,Date"), ("d.csv", 2, "1,x")], "file_name string, line_no bigint, line string")
    with pytest.raises(ValueError):
        read_incident_export(lines)


def test_policy_year_reconciliation_matches_python(spark, monkeypatch):
    import re

    from blotter.plans import count_jobs

    def year_text(value):
        value = value.strip()
        if not value:
            return None
        pieces = value.split()[0].split("/")
        return pieces[2] if len(pieces) == 3 and pieces[2] else None

    def int_value(value):
        m = re.fullmatch(r"\s*([+-]?\d+)(?:\.\d+)?\s*", value or "")
        return int(m.group(1)) if m else None

    count_side, report_side = {}, {}
    headers = {}
    for name, first, rec in python_records():
        if name not in headers:
            headers[name] = rec
            continue
        if rec and rec[0] != "ID" and len(rec) >= 3:
            y = year_text(rec[2])
            if y is not None and y.isdigit():
                count_side[int(y)] = count_side.get(int(y), 0) + 1
        if rec:
            pos = headers[name].index("Year")
            y = int_value(rec[pos]) if pos < len(rec) else None
            report_side[y] = report_side.get(y, 0) + 1
    want = {
        y: (count_side.get(y, 0), report_side.get(y, 0), report_side.get(y, 0) - count_side.get(y, 0))
        for y in set(count_side) | set(report_side)
    }
    monkeypatch.setattr(count_jobs, "read_incident_lines", lambda spark, data_dir: lines_frame(spark))
    got = {r.year: (r.count_job, r.report_job, r.difference) for r in count_jobs.policy_year_reconciliation(spark, "unused").collect()}
    assert got == want


def test_single_pass_counts_equal_separate_jobs(spark):
    from blotter.plans import count_jobs

    lines = lines_frame(spark)
    together = {(r.task, r.key): r["count"] for r in count_jobs.all_counts(lines).collect()}
    separate = {}
    for task, build in (
        ("type", count_jobs.type_counts),
        ("location", count_jobs.location_counts),
        ("year", count_jobs.year_counts),
        ("arrest", count_jobs.arrest_status_counts),
        ("district", count_jobs.district_arrest_counts),
    ):
        for r in build(lines).collect():
            separate[(task, r[0])] = r["count"]
    assert together == separate


@pytest.mark.parametrize("seed", range(3))
def test_random_quotes_match_python_csv(spark, seed):
    """Lines of random quotes, commas and letters, which seldom form proper CSV."""
    pick = random.Random(seed)
    files = {
        f"{n}.csv": ["".join(pick.choices('",ab', [3, 3, 3, 3], k=pick.randrange(9))) for _ in range(40)] for n in range(20)
    }
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    frame = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    records = assemble_records(frame, 7).select("file_name", "line_no", split_fields("record").alias("fields"))
    got = {(r.file_name, r.line_no): list(r.fields) for r in records.collect()}
    want = {}
    for name, lines in files.items():
        reader, before = csv.reader(io.StringIO("\n".join(lines), newline="")), 0
        for record in reader:
            want[(name, before + 1)] = record
            before = reader.line_num
    # A last line without text is no line to Python.
    got = {place: fields for place, fields in got.items() if fields or place in want}
    assert got == want


def test_count_output_keeps_line_breaks_and_tabs_in_keys(spark, scratch):
    keys = ["a\nb", "a\\nb", "tab\there", "back\\\nslash", "cr\r", "\\"]
    counts = spark.createDataFrame([(key, n) for n, key in enumerate(keys)], "key string, count bigint")
    back = count_jobs.run_count_job(spark, counts, "key", scratch + "/one")
    assert {r["key"]: r["count"] for r in back.collect()} == {key: n for n, key in enumerate(keys)}
    tagged = counts.selectExpr("'007' AS task", "key", "count")
    rows = count_jobs.write_task_counts(spark, tagged, scratch + "/all").collect()
    assert {(r.task, r["key"], r["count"]) for r in rows} == {("007", key, n) for n, key in enumerate(keys)}
