"""Results do not depend on the session time zone (all times are zone-less)."""

import pytest

from tidemark.jobs import ledger, source


@pytest.mark.parametrize("job", [source.late_row_report, source.sliding_window_counts, ledger.zone_window_bounds,
                                 ledger.planned_windows, ledger.load_durations, source.version_history])
def test_same_result_in_any_session_zone(spark, sf001, job):
    results = []
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(sorted(map(repr, job(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]
