"""Column expressions on hand-made rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.functions import (
    arrest_status,
    flag_category,
    hour_of_day,
    integer_value,
    is_blank,
    label_from_flag,
    lstrip_ws,
    normalize_category,
    year_from_date_text,
)


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("011", 11), (" 011 ", 11), ("11.0", 11), ("14.9", 14), ("+7", 7), ("-1", -1), ("031", 31),
        ("x", None), ("N/A", None), ("", None), ("  ", None), (None, None), ("11.", None),
        ("99999999999", None), ("2019.0", 2019), ("1e3", None),
    ],
)
def test_integer_value(spark, text, expected):
    assert one(spark, text, integer_value) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("01/02/2020 12:05:00 AM", 0), ("01/02/2020 12:05:00 PM", 12), ("01/02/2021 13:00:00", 13),
        ("01/02/2020 01:05:00 pm", 13), ("03/12/2023 02:30:00 AM", 2), ("02/30/2021 01:00:00 AM", None),
        ("1/2/2020 1:05:00 PM", None), ("2020-01-02T13:00:00", None), ("01/02/2020", None),
        (" 01/02/2020 01:05:00 PM", None), ("01/02/2020 13:05:00 PM", None), ("01/02/2020 24:00:00", None),
        ("00/00/0000 00:00:00", None), ("n/a", None), ("", None), (None, None), ("02/29/2024 11:59:59 PM", 23),
    ],
)
def test_hour_of_day(spark, text, expected):
    assert one(spark, text, hour_of_day) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("02/30/2021 01:00:00 AM", "2021"), ("00/00/0000 00:00:00", "0000"), ("1/2/2020 1:05:00 PM", "2020"),
        ("  01/02/2002\t", "2002"), ("a/b/c", "c"), ("2020-01-02T13:00:00", None), ("n/a", None),
        ("01/02/", None), ("1/2/3/4", None), ("", None), (" ", None), (None, None),
    ],
)
def test_year_from_date_text(spark, text, expected):
    assert one(spark, text, year_from_date_text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        (" THEFT ", "THEFT"), ("\tALLEY　", "ALLEY"), ("", "UNKNOWN"), ("  ", "UNKNOWN"), (None, "UNKNOWN"),
        ("petty theft", "petty theft"), ("CAR  PARK", "CAR  PARK"), (" CAFÉ ", "CAFÉ"),
    ],
)
def test_normalize_category(spark, text, expected):
    assert one(spark, text, normalize_category) == expected


@pytest.mark.parametrize(
    "flag, label, status, recognised_blank",
    [
        ("true", 1, "Arrested", False), ("TRUE", 1, "Arrested", False), (" true ", 0, "Arrested", False),
        ("false ", 0, "Not Arrested", False), ("YES", 1, None, False), ("1", 1, None, False),
        ("Y", 0, None, False), ("unknown", 0, None, False), ("", 0, None, True), (None, 0, None, True),
    ],
)
def test_flags(spark, flag, label, status, recognised_blank):
    assert one(spark, flag, label_from_flag) == label
    assert one(spark, flag, arrest_status) == status
    assert one(spark, flag, is_blank) == recognised_blank


def test_flag_category_keeps_padding(spark):
    assert one(spark, " TRUE ", flag_category) == " true "
    assert one(spark, None, flag_category) is None
    assert one(spark, True, flag_category, "v boolean") == "true"


def test_lstrip_keeps_trailing(spark):
    assert one(spark, "  011 ", lstrip_ws) == "011 "
