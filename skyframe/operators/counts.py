"""Counting and ranking: group counts, exact global top-k and top-k per group.

All counts are ``count(*)`` over a ``groupBy``, so Spark aggregates partially on
the map side before the shuffle; a hot key (a hub airport, NULL, the sentinel)
is collapsed to one row per task before it moves.  Top-k lists sort only the
aggregated counts: ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``
and a rank filter over a window plans as ``WindowGroupLimit``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FLIGHTS = "flights"


def n_flights() -> Column:
    return F.count(F.lit(1)).alias(FLIGHTS)


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_rows(df: DataFrame) -> DataFrame:
    """One row: ``flights``, the number of rows (0 for an empty table)."""
    return df.agg(n_flights())


def count_by(df: DataFrame, keys: str | Sequence[str], drop_nulls: bool = False) -> DataFrame:
    """Rows per key.  ``drop_nulls=False`` keeps NULL as a group of its own."""
    ks = _keys(keys)
    if drop_nulls:
        df = df.dropna(subset=ks)
    return df.groupBy(*ks).agg(n_flights())


def rank_order(keys: Sequence[str], count_col: str = FLIGHTS) -> list[Column]:
    """Count descending, then keys ascending with NULL last: a total order for ties."""
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, keys: str | Sequence[str], k: int, drop_nulls: bool = False) -> DataFrame:
    """The k largest groups, by count descending then key ascending (NULL last)."""
    ks = _keys(keys)
    return count_by(df, ks, drop_nulls).orderBy(*rank_order(ks)).limit(k)


def top_k_per_group(
    counts: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first k rows of each group under ``order``, numbered 1..k without gaps.

    ``counts`` should already be aggregated; the window then sorts one row per
    key, never raw rows.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def merge_counts(parts: Iterable[DataFrame], keys: str | Sequence[str], count_col: str = FLIGHTS) -> DataFrame:
    """Add count tables computed separately (per file, per batch) key by key."""
    ks = _keys(keys)
    unioned = functools.reduce(DataFrame.unionByName, list(parts))
    return unioned.groupBy(*ks).agg(F.sum(count_col).cast("long").alias(count_col))


def count_from(df: DataFrame, column: str, value: str, fill_value: str | None = None) -> DataFrame:
    """Rows whose ``column`` equals ``value`` after NULL is replaced by ``fill_value``.

    The predicate is written on the stored column (``col = v``, plus ``col IS NULL``
    when ``v`` is the fill value) so that it reaches the Parquet scan as a pushed
    filter; a predicate on ``coalesce(col, fill)`` would not.
    """
    cond = F.col(column) == F.lit(value)
    if fill_value is not None and value == fill_value:
        cond = cond | F.col(column).isNull()
    return df.where(cond).agg(n_flights())
