"""Column expressions: text cleaning, integer and date parsing, flags."""

from blotter.functions.columns import (
    ARRESTED,
    NOT_ARRESTED,
    POSITIVE_FLAGS,
    UNKNOWN,
    arrest_status,
    flag_category,
    flag_is_recognised,
    hour_of_day,
    integer_value,
    is_blank,
    label_from_flag,
    lstrip_ws,
    normalize_category,
    occurred_at,
    strip_ws,
    year_from_date_text,
)

__all__ = [
    "ARRESTED",
    "NOT_ARRESTED",
    "POSITIVE_FLAGS",
    "UNKNOWN",
    "arrest_status",
    "flag_category",
    "flag_is_recognised",
    "hour_of_day",
    "integer_value",
    "is_blank",
    "label_from_flag",
    "lstrip_ws",
    "normalize_category",
    "occurred_at",
    "strip_ws",
    "year_from_date_text",
]
