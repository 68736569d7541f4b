"""Learned estimates meet their accuracy targets on held-out data."""

from __future__ import annotations

import math
from skyframe.plans import jobs


def test_weekly_forecast_error(spark, sf001):
    rows = jobs.weekly_traffic_forecast(spark, sf001).collect()
    assert len(rows) == 8 and all(r.forecast >= 0 for r in rows)
    err = sum(abs(r.actual - r.forecast) for r in rows)
    total = sum(r.actual for r in rows)
    assert err <= max(0.1 * total, 3 * math.sqrt(total))


def test_anomaly_scores_every_flight_and_flags_few(spark, sf0001):
    df = jobs.flight_list(spark, sf0001)
    scored = jobs.flight_anomaly_detection(spark, sf0001).cache()
    assert scored.count() == df.count()
    flagged = scored.where("is_anomaly").count()
    assert 0 < flagged <= 0.03 * df.count()
