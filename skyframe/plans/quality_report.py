"""The quality report: row total, per-column NULL profile with types, and a short preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyframe.operators.quality import null_profile, preview


def quality_report(df: DataFrame, preview_rows: int = 5, order_by: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(profile, preview): the profile has column_name, ordinal, data_type, total_rows,
    null_count, null_pct; the preview has up to ``preview_rows`` input rows unchanged."""
    return null_profile(df), preview(df, preview_rows, order_by)
