"""Missing-value handling: the 'UNKNOWN' sentinel and the fill of text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The sentinel that stands for a missing text value.
SENTINEL = "UNKNOWN"

# The six text columns of the flight table that the fill replaces NULL in.
FILL_COLUMNS = ("flight_id", "adep_p", "ades_p", "registration", "model", "typecode")


def fill_unknown(df: DataFrame, columns=FILL_COLUMNS, value: str = SENTINEL) -> DataFrame:
    """Replace NULL with ``value`` in the given string columns; other columns are untouched.

    Columns missing from ``df`` are an error rather than silently skipped, so a
    renamed id column cannot turn into a column of sentinels.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns to fill are not in the table: {missing}")
    wanted = set(columns)
    return df.select(
        *[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def is_missing(col: Column | str, sentinel: str = SENTINEL) -> Column:
    """True when the value is NULL or exactly the sentinel (case-sensitive)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(sentinel))


def is_known(col: Column | str, sentinel: str = SENTINEL) -> Column:
    """True when the value is neither NULL, empty nor exactly the sentinel; never NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(~c.isin("", sentinel), F.lit(False))
