"""Date handling: lenient parsing of date text, ISO weekdays and Monday week starts."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date text is usable when, after trimming spaces, it is a YYYY-MM-DD date,
# alone or followed by 'T' or a space and anything else.
ISO_DATE_PREFIX = "^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][\\s\\S]*)?\\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date_text(col: Column | str) -> Column:
    """The date a text gives, or NULL: invalid calendar dates and other forms give NULL.

    Works on string, date and timestamp input alike (non-strings are cast to text first).
    """
    trimmed = F.trim(_col(col).cast("string"))
    return F.when(
        trimmed.rlike(ISO_DATE_PREFIX),
        F.try_to_date(F.substring(trimmed, 1, 10), "yyyy-MM-dd"),
    )


# The parts of a named date format, with their digits.
DATE_PARTS = {"YYYY": 4, "MM": 2, "DD": 2}


def _formatted_date(text: Column, date_format: str) -> Column:
    """The valid calendar date that the whole text gives in a format such as ``DD/MM/YYYY``, else NULL."""
    starts = {part: date_format.find(part) for part in DATE_PARTS}
    if min(starts.values()) < 0:
        raise ValueError(f"a date format needs {', '.join(DATE_PARTS)}: {date_format}")
    pattern = re.escape(date_format)
    for part, digits in DATE_PARTS.items():
        pattern = pattern.replace(part, f"[0-9]{{{digits}}}", 1)
    iso = F.concat_ws("-", *[F.substring(text, starts[part] + 1, digits) for part, digits in DATE_PARTS.items()])
    return F.when(text.rlike(f"^{pattern}\\z"), F.try_to_date(iso, "yyyy-MM-dd"))


def date_from_formats(col: Column | str, formats: Sequence[str] = ()) -> Column:
    """(date, format) of a text: ISO as in ``parse_date_text``, else the first named format that fits, else NULLs."""
    trimmed = F.trim(_col(col).cast("string"))
    found = F.lit(None).cast("struct<date:date,format:string>")
    tries = [("ISO", parse_date_text(col)), *[(f, _formatted_date(trimmed, f)) for f in formats]]
    for name, date in reversed(tries):
        found = F.when(date.isNotNull(), F.struct(date.alias("date"), F.lit(name).alias("format"))).otherwise(found)
    return found


def day_number(col: Column | str) -> Column:
    """Days since 1970-01-01 as an integer, for range windows over dates."""
    return F.unix_date(_col(col))


def iso_weekday(col: Column | str) -> Column:
    """ISO day of week, 1 = Monday to 7 = Sunday."""
    return (F.weekday(_col(col)) + 1).cast("int")


def week_start(col: Column | str) -> Column:
    """The Monday of the Monday-to-Sunday week holding the date."""
    return F.to_date(F.date_trunc("week", _col(col)))
