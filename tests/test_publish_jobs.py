"""Index, staging, state, catalog and copy-planning jobs against their SQL statements."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tidewater.plans import catalog, copies, enrich, index, staging, state, triage

CASES = [
    (index.parse_alert_dates, index.PARSE_ALERT_DATES_SQL),
    (index.parse_alert_points, index.PARSE_ALERT_POINTS_SQL),
    (index.apply_index_mapping, index.APPLY_INDEX_MAPPING_SQL),
    (index.alert_rejects_by_reason, index.ALERT_REJECTS_BY_REASON_SQL),
    (index.publish_alert_index, index.PUBLISH_ALERT_INDEX_SQL),
    (index.republish_quarantined_alerts, index.REPUBLISH_QUARANTINED_ALERTS_SQL),
    (enrich.publish_enriched_alerts, enrich.PUBLISH_ENRICHED_ALERTS_SQL),
    (index.upsert_index_documents, index.UPSERT_INDEX_DOCUMENTS_SQL),
    (index.incremental_alert_export, index.INCREMENTAL_ALERT_EXPORT_SQL),
    (staging.stage_alert_batch, staging.STAGE_ALERT_BATCH_SQL),
    (staging.write_alerts_by_day, staging.WRITE_ALERTS_BY_DAY_SQL),
    (state.upsert_alert_state, state.UPSERT_ALERT_STATE_SQL),
    (state.inventory_upsert, state.INVENTORY_UPSERT_SQL),
    (catalog.append_verdict_batches, catalog.APPEND_VERDICT_BATCHES_SQL),
    (copies.copy_manifest, copies.COPY_MANIFEST_SQL),
    (copies.invalid_copy_requests, copies.INVALID_COPY_REQUESTS_SQL),
    (triage.alert_arrival_context, triage.ALERT_ARRIVAL_CONTEXT_SQL),
    (triage.rule_follow_ups, triage.RULE_FOLLOW_UPS_SQL),
]

# Their results depend on which of several tied latest rows is picked.
PICKS = [
    index.republish_quarantined_alerts,
    enrich.publish_enriched_alerts,
    index.upsert_index_documents,
    state.upsert_alert_state,
    triage.rule_follow_ups,
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, odd_without_ties, job, sql):
    folder = odd_without_ties if job in PICKS else f"{data_root}/odd"
    assert_same(job(spark, folder), folder, sql)
