"""Alert reports against their SQL statements, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tidewater.plans import alerts as A

CASES = [
    (A.clean_alert_fields, A.CLEAN_ALERT_FIELDS_SQL),
    (A.dedupe_alert_deliveries, A.DEDUPE_ALERT_DELIVERIES_SQL),
    (A.late_alert_arrivals, A.LATE_ALERT_ARRIVALS_SQL),
    (A.alerts_per_sensor_day, A.ALERTS_PER_SENSOR_DAY_SQL),
    (A.top_sensors_by_alerts, A.TOP_SENSORS_BY_ALERTS_SQL),
    (A.top_rules_per_sensor, A.TOP_RULES_PER_SENSOR_SQL),
    (A.alert_tag_counts, A.ALERT_TAG_COUNTS_SQL),
    (A.shared_source_ips, A.SHARED_SOURCE_IPS_SQL),
    (A.message_length_stats, A.MESSAGE_LENGTH_STATS_SQL),
    (A.alerts_by_site_severity, A.ALERTS_BY_SITE_SEVERITY_SQL),
    (A.alert_geo_grid_counts, A.ALERT_GEO_GRID_COUNTS_SQL),
    (A.sensor_location_drift, A.SENSOR_LOCATION_DRIFT_SQL),
    (A.orphan_sensor_alerts, A.ORPHAN_SENSOR_ALERTS_SQL),
    (A.inactive_sensor_alerts, A.INACTIVE_SENSOR_ALERTS_SQL),
    (A.sensor_silence_gaps, A.SENSOR_SILENCE_GAPS_SQL),
    (A.alert_burst_sessions, A.ALERT_BURST_SESSIONS_SQL),
    (A.sensor_coverage_by_site, A.SENSOR_COVERAGE_BY_SITE_SQL),
    (A.alert_version_history, A.ALERT_VERSION_HISTORY_SQL),
]

# Their results depend on which of several tied latest rows is picked.
PICKS = [
    A.alerts_per_sensor_day,
    A.top_rules_per_sensor,
    A.alert_tag_counts,
    A.message_length_stats,
    A.alerts_by_site_severity,
    A.alert_geo_grid_counts,
    A.sensor_location_drift,
    A.orphan_sensor_alerts,
    A.inactive_sensor_alerts,
    A.alert_burst_sessions,
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, odd_without_ties, job, sql):
    folder = odd_without_ties if job in PICKS else f"{data_root}/odd"
    assert_same(job(spark, folder), folder, sql)
