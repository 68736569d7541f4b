"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from skyframe.functions.cleaning import FILL_COLUMNS, SENTINEL, fill_unknown, is_missing
from skyframe.functions.dates import (
    ISO_DATE_PREFIX,
    day_number,
    iso_weekday,
    parse_date_text,
    week_start,
)
from skyframe.functions.durations import minutes_between

__all__ = [
    "FILL_COLUMNS",
    "ISO_DATE_PREFIX",
    "SENTINEL",
    "day_number",
    "fill_unknown",
    "is_missing",
    "iso_weekday",
    "minutes_between",
    "parse_date_text",
    "week_start",
]
