"""Column expressions agree with plain-Python definitions on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions import hour_of_day, integer_value, normalize_category, year_from_date_text

ALPHABET = "0123456789/: .+-xAPMapm\t　  \x1c"
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24)), min_size=20, max_size=60)
DATES = st.lists(
    st.builds(
        lambda m, d, y, h, mi, s, fmt, case: fmt.format(m=m, d=d, y=y, h=h, mi=mi, s=s, ap=case),
        st.integers(0, 13), st.integers(0, 32), st.integers(1990, 2030), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61),
        st.sampled_from(["{m:02d}/{d:02d}/{y:04d} {h:02d}:{mi:02d}:{s:02d} {ap}", "{m:02d}/{d:02d}/{y:04d} {h:02d}:{mi:02d}:{s:02d}",
                         "{m}/{d}/{y} {h}:{mi:02d}:{s:02d} {ap}", "{m:02d}/{d:02d}/{y:04d}"]),
        st.sampled_from(["AM", "PM", "am", "pM", "XM"]),
    ),
    min_size=20, max_size=60,
)


def run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.r for r in df.select("i", fn(F.col("v")).alias("r")).orderBy("i").collect()]


def py_integer(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)(?:\.[0-9]+)?[ \t\n\x0b\f\r]*", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


def py_year(text):
    if text is None or not text.strip():
        return None
    pieces = text.strip().split()[0].split("/")
    return pieces[2] if len(pieces) == 3 and pieces[2] else None


def py_category(text):
    return (text or "").strip() or "UNKNOWN"


def py_hour(text):
    if text is None:
        return None
    for fmt, pattern in (
        ("%m/%d/%Y %I:%M:%S %p", r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]"),
        ("%m/%d/%Y %H:%M:%S", r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}"),
    ):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt).hour
            except ValueError:
                return None
    return None


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_integer_value(spark, values):
    assert run(spark, values, integer_value) == [py_integer(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_year_from_date_text(spark, values):
    assert run(spark, values, year_from_date_text) == [py_year(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_normalize_category(spark, values):
    assert run(spark, values, normalize_category) == [py_category(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(DATES)
def test_hour_of_day(spark, values):
    assert run(spark, values, hour_of_day) == [py_hour(v) for v in values]


FIELD_TEXT = st.text(alphabet='ab ,"\n\t', max_size=8)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(FIELD_TEXT, min_size=1, max_size=6), min_size=10, max_size=30))
def test_split_fields_round_trips_csv_writer(spark, records):
    import csv
    import io

    from blotter.sources.export_lines import split_fields

    texts = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        texts.append(buf.getvalue())
    got = run(spark, texts, split_fields)
    want = [next(csv.reader(io.StringIO(t, newline=""))) if t else [] for t in texts]
    assert [list(g) for g in got] == want


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.lists(st.lists(FIELD_TEXT, min_size=1, max_size=4), min_size=1, max_size=8), min_size=1, max_size=3),
    st.sampled_from([None, 2, 3]),
)
def test_assembled_records_match_csv_reader(spark, files, chunk_lines):
    import csv
    import io

    from blotter.sources.export_lines import assemble_records, split_fields

    rows, want = [], {}
    for f, records in enumerate(files):
        buf = io.StringIO()
        csv.writer(buf, lineterminator="\n").writerows(records)
        text = buf.getvalue()
        lines = text[:-1].split("\n")
        rows += [(f"f{f}.csv", i + 1, line) for i, line in enumerate(lines)]
        reader = csv.reader(io.StringIO(text, newline=""))
        prev = 0
        for rec in reader:
            want[(f"f{f}.csv", prev + 1)] = rec
            prev = reader.line_num
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {
        (r.file_name, r.line_no): list(r.fields)
        for r in assemble_records(df, chunk_lines).select("file_name", "line_no", split_fields("record").alias("fields")).collect()
    }
    assert got == want


LINE_TEXT = st.text(alphabet="ab 1-+.\t9", max_size=12)
