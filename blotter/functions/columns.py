"""Column expressions shared by the count jobs, the report jobs and the models.

Every function takes and returns a ``Column`` built from Spark SQL built-ins, so
they stay inside whole-stage code generation and work in batch and streaming
plans alike. Nothing here raises on bad input under ANSI mode: malformed text
turns into null (or a documented sentinel) instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip and str.split see it: Java's Unicode-aware
# \s plus the four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"

# Arrest flags that the model jobs read as label 1 (after lower-casing only).
POSITIVE_FLAGS = ("true", "1", "yes")

# Category used by the count jobs for a blank or missing value.
UNKNOWN = "UNKNOWN"

# Status names of the arrest count.
ARRESTED = "Arrested"
NOT_ARRESTED = "Not Arrested"

# Integer text: optional white space and sign, digits, an optional dot with
# digits, optional white space. The value is the integer part.
_INTEGER_TEXT = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(?:\.[0-9]+)?[ \t\n\x0B\f\r]*\z"

# Date shapes that carry an hour: 12-hour with an AM/PM marker, then 24-hour.
_DATE_12H = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]\z"
_DATE_24H = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included."""
    return F.regexp_replace(_col(c), rf"(?U)^{_WS}+|{_WS}+\z", "")


def lstrip_ws(c: Column | str) -> Column:
    """Remove leading white space only, keeping trailing white space."""
    return F.regexp_replace(_col(c), rf"(?U)^{_WS}+", "")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def normalize_category(c: Column | str, default: str = UNKNOWN) -> Column:
    """Stripped category; null, empty or white-space-only values become ``default``.

    Case, inner spaces, spelling and Unicode form are kept.
    """
    stripped = strip_ws(c)
    return F.when(F.coalesce(stripped, F.lit("")) == "", F.lit(default)).otherwise(stripped)


def integer_value(c: Column | str) -> Column:
    """Integer part of integer text (``011`` -> 11, `` 11.0 `` -> 11, ``14.9`` -> 14).

    Null for null, blank or non-integer text and for values outside 32-bit range.
    """
    # Text that does not match gives "", which casts to null.
    return F.regexp_extract(_col(c), _INTEGER_TEXT, 1).try_cast("int")


def label_from_flag(c: Column | str) -> Column:
    """1 when the flag text, lower-cased but not stripped, is true, 1 or yes; else 0."""
    return F.when(F.lower(_col(c).cast("string")).isin(*POSITIVE_FLAGS), F.lit(1)).otherwise(F.lit(0))


def flag_category(c: Column | str) -> Column:
    """The flag as lower-case text for indexing; not stripped, null stays null."""
    return F.lower(_col(c).cast("string"))


def flag_is_recognised(c: Column | str) -> Column:
    """True when the stripped, lower-cased flag is exactly true or false."""
    return F.coalesce(F.lower(strip_ws(c)).isin("true", "false"), F.lit(False))


def arrest_status(c: Column | str) -> Column:
    """Arrested / Not Arrested from a stripped, lower-cased flag; null for anything else."""
    flag = F.lower(strip_ws(c))
    return F.when(flag == "true", F.lit(ARRESTED)).when(flag == "false", F.lit(NOT_ARRESTED))


def hour_of_day(c: Column | str) -> Column:
    """Written wall-clock hour of ``MM/dd/yyyy hh:mm:ss a`` or ``MM/dd/yyyy HH:mm:ss`` text.

    The whole text must match (marker in any case) and the calendar date must
    exist; otherwise null. No time zone or daylight-saving rule applies.

    Each shape is checked with one regular expression; its fields then sit at
    fixed positions, so they are cut with substrings and the date is checked
    with integer arithmetic instead of a date parser.
    """
    text = _col(c)
    is12 = text.rlike(_DATE_12H)
    is24 = text.rlike(_DATE_24H)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    month, day, year, hh = part(1, 2), part(4, 2), part(7, 4), part(12, 2)
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days_in_month = (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    date_ok = month.between(1, 12) & day.between(F.lit(1), days_in_month)
    pm = F.upper(F.substring(text, 21, 2)) == "PM"
    hour = F.when(is12, (hh % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))).when(is24, hh)
    # The hour is null in any other shape, so each shape is matched only once.
    return F.when(date_ok, hour).cast("int")


def occurred_at(c: Column | str) -> Column:
    """Written wall-clock time of date text that :func:`hour_of_day` can read, else null."""
    text = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    return F.try_make_timestamp_ntz(
        part(7, 4), part(1, 2), part(4, 2), hour_of_day(text), part(15, 2), part(18, 2)
    )


def year_from_date_text(c: Column | str) -> Column:
    """Year text cut from raw date text without validating the date.

    The stripped text's first white-space-delimited token is split at every
    slash; with exactly three pieces and a non-empty third piece, that piece is
    the year. Otherwise null.
    """
    token = F.regexp_extract(strip_ws(c), rf"(?U)^([^\s\x{{1c}}-\x{{1f}}]+)", 1)
    pieces = F.split(token, "/", -1)
    third = F.get(pieces, 2)
    return F.when((F.size(pieces) == 3) & (third != ""), third)
