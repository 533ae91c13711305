"""Listing and verdict reports against their SQL statements, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tidewater.plans import inventory as I
from tidewater.plans import verdicts as V

CASES = [
    (V.alerts_with_latest_verdict, V.ALERTS_WITH_LATEST_VERDICT_SQL),
    (V.conflicting_verdicts, V.CONFLICTING_VERDICTS_SQL),
    (V.threat_rate_by_rule, V.THREAT_RATE_BY_RULE_SQL),
    (V.verdict_latency_by_severity, V.VERDICT_LATENCY_BY_SEVERITY_SQL),
    (I.small_file_report, I.SMALL_FILE_REPORT_SQL),
    (I.directory_rollup, I.DIRECTORY_ROLLUP_SQL),
    (I.partition_inventory, I.PARTITION_INVENTORY_SQL),
    (I.partition_cleanup_plan, I.PARTITION_CLEANUP_PLAN_SQL),
    (I.missing_success_markers, I.MISSING_SUCCESS_MARKERS_SQL),
    (I.temp_leftovers, I.TEMP_LEFTOVERS_SQL),
    (I.space_by_owner, I.SPACE_BY_OWNER_SQL),
    (I.quota_breach_report, I.QUOTA_BREACH_REPORT_SQL),
    (I.replication_mismatch, I.REPLICATION_MISMATCH_SQL),
    (I.duplicate_file_candidates, I.DUPLICATE_FILE_CANDIDATES_SQL),
    (I.file_age_histogram, I.FILE_AGE_HISTOGRAM_SQL),
    (I.dataset_last_modified, I.DATASET_LAST_MODIFIED_SQL),
    (I.dataset_space_used, I.DATASET_SPACE_USED_SQL),
    (I.listing_snapshot_diff, I.LISTING_SNAPSHOT_DIFF_SQL),
]

# Their results depend on which of several tied latest rows is picked.
PICKS = [V.alerts_with_latest_verdict, V.threat_rate_by_rule, V.verdict_latency_by_severity]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, odd_without_ties, job, sql):
    folder = odd_without_ties if job in PICKS else f"{data_root}/odd"
    assert_same(job(spark, folder), folder, sql)
