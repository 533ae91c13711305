"""Jobs without a plain SQL statement, checked by exact brute force, error bounds and laws."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tidewater.operators.components import connected_components
from tidewater.plans import analytics, catalog, index, staging


def test_approx_distinct_sources_within_error(spark, sf001):
    est = {r.sensor_id: r.sources_est for r in analytics.approx_distinct_sources(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in duck(sf001, "SELECT sensor_id, count(DISTINCT src_ip) FROM alerts_raw GROUP BY 1").itertuples(index=False)}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= (2 if n < 40 else 0.05 * n), (k, est[k], n)


def test_score_quantiles_rank_error(spark, sf001):
    got = analytics.approx_score_quantiles(spark, sf001).toPandas()
    scores = spark.read.parquet(f"{sf001}/alerts_raw.parquet")
    from tidewater.functions.text import normalise_rule

    pdf = (
        scores.select(normalise_rule("rule_name").alias("rule"), "score")
        .filter(F.col("score").isNotNull() & ~F.isnan("score"))
        .toPandas()
    )
    for row in got.itertuples(index=False):
        vals = sorted(pdf[pdf["rule"].isna()]["score"] if row.rule is None else pdf[pdf["rule"] == row.rule]["score"])
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (row.rule, q, v)


def test_heavy_hitters_exact(spark, sf001):
    got = {r.src_ip: r.rows_est for r in analytics.heavy_hitter_source_ips(spark, sf001).collect()}
    counts = duck(sf001, "SELECT src_ip, count(*) AS c FROM alerts_raw WHERE src_ip IS NOT NULL GROUP BY 1")
    n = counts["c"].sum()
    must = set(counts[counts["c"] >= 0.01 * n]["src_ip"])
    never = set(counts[counts["c"] < 0.005 * n]["src_ip"])
    assert must <= set(got) and not (never & set(got))
    exact = dict(zip(counts["src_ip"], counts["c"]))
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_stratified_sample_bound_and_seed(spark, sf001):
    a = analytics.stratified_alert_sample(spark, sf001).toPandas()
    b = analytics.stratified_alert_sample(spark, sf001).toPandas()
    assert sorted(a["alert_id"]) == sorted(b["alert_id"])
    assert a["alert_id"].is_unique
    sizes = duck(
        sf001,
        """WITH c AS (SELECT * FROM alerts_raw QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY ingest_ts DESC) = 1)
           SELECT CASE WHEN lower(trim(severity)) IN ('low','medium','high','critical') THEN lower(trim(severity)) END AS s,
                  count(*) AS n FROM c GROUP BY 1""",
    )
    f = 0.02
    for s, n in zip(sizes["s"], sizes["n"]):
        k = int((a["severity"].isna() if s is None else (a["severity"] == s)).sum())
        assert abs(k - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1, (s, k, n)
        if k:
            sub = a[a["severity"].isna()] if s is None else a[a["severity"] == s]
            assert set(sub["stratum_size"]) == {n}


def _union_find(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for v in vertices:
        comps.setdefault(find(v), []).append(v)
    return {v: (min(members), len(members)) for members in comps.values() for v in members}


def test_components_small_graphs(spark, scratch):
    # made-up vertex names: a chain, a star, a triangle, a self-loop and an isolated pair
    edges = [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("h", "x1"), ("h", "x2"), ("h", "x3"),
             ("t1", "t2"), ("t2", "t3"), ("t3", "t1"), ("s", "s"), ("p", "q"), ("q", "p")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.vertex: r.component for r in connected_components(df, f"{scratch}/cc-small").collect()}
    verts = {v for e in edges for v in e if e[0] != e[1]}
    want = _union_find([e for e in edges if e[0] != e[1]], verts)
    assert got == {v: c for v, (c, _) in want.items() if c != v}


def test_components_of_over_a_million_edges(spark, scratch):
    pairs = spark.range(1_500_000).selectExpr("id - id % 2 + 10000000 AS a", "id AS b")
    found = connected_components(pairs, f"{scratch}/cc-many")
    assert found.count() == 1_500_000 and found.filter("component >= vertex").isEmpty()


def test_campaign_components_brute_force(spark, sf001):
    got = analytics.alert_campaign_components(spark, sf001).toPandas()
    pairs = duck(
        sf001,
        """WITH c AS (SELECT * FROM alerts_raw QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY ingest_ts DESC, batch_id DESC) = 1)
           SELECT nullif(trim(src_ip), '') AS a, nullif(trim(dst_ip), '') AS b FROM c""",
    )
    verts = {v for v in pairs["a"].tolist() + pairs["b"].tolist() if isinstance(v, str)}
    edges = [(a, b) for a, b in zip(pairs["a"], pairs["b"]) if isinstance(a, str) and isinstance(b, str)]
    want = _union_find(edges, verts)
    assert len(got) == len(verts)
    for r in got.itertuples(index=False):
        assert (r.component, r.size) == want[r.ip], r


def test_location_clusters_cover_valid_points(spark, sf001):
    got = analytics.alert_location_clusters(spark, sf001).toPandas()
    valid = duck(
        sf001,
        """WITH c AS (SELECT * FROM alerts_raw QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY ingest_ts DESC, batch_id DESC) = 1)
           SELECT count(*) FROM c WHERE regexp_full_match(location, '-?[0-9]+(\\.[0-9]+)? *, *-?[0-9]+(\\.[0-9]+)?')
             AND CAST(split_part(location, ',', 1) AS DOUBLE) BETWEEN -90 AND 90
             AND CAST(split_part(location, ',', 2) AS DOUBLE) BETWEEN -180 AND 180""",
    ).iloc[0, 0]
    assert got["alerts"].sum() == valid
    assert len(got) <= 8 and got["center_lat"].between(-90, 90).all() and got["center_lon"].between(-180, 180).all()


def _auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = sum(1 for _, y in pairs if y)
    neg = len(pairs) - pos
    rank_sum = sum(ranks[k] for k, (_, y) in enumerate(pairs) if y)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_threat_classifier_held_out_auc(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    scored = analytics.threat_classifier(spark, folder).toPandas()
    labels = duck(
        folder,
        """SELECT alert_id, is_threat FROM alert_verdicts WHERE verdict IS NOT NULL AND is_threat IS NOT NULL
             AND enriched_at IS NOT NULL AND hit_count IS NOT NULL AND confidence IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY enriched_at DESC, batch_id DESC) = 1""",
    )
    held = labels[labels["alert_id"] % 5 == 0].merge(
        duck(folder, "SELECT DISTINCT alert_id FROM alerts_raw"), on="alert_id"
    )
    assert sorted(scored["alert_id"]) == sorted(held["alert_id"])
    assert scored["p_threat"].between(0, 1).all()
    merged = held.merge(scored, on="alert_id")
    if len(merged) >= 1000:
        assert _auc(merged["is_threat"].tolist(), merged["p_threat"].tolist()) >= 0.65


def test_index_definitions(spark, sf001):
    got = {r.index_name: r for r in index.create_index_definitions(spark, sf001).collect()}
    cols = set(spark.read.parquet(f"{sf001}/alerts_raw.parquet").columns)
    for r in duck(sf001, "SELECT * FROM index_mappings").itertuples(index=False):
        dates = list(r.date_cols) if hasattr(r.date_cols, "__len__") else []
        geos = list(r.geo_cols) if hasattr(r.geo_cols, "__len__") else []
        props = {c: {"type": "date", "format": "yyyy-MM-dd HH:mm:ss||epoch_millis"} for c in dates}
        props.update({c: {"type": "geo_point"} for c in geos})
        want = {"settings": {"number_of_shards": r.shards, "number_of_replicas": r.replicas}, "mappings": {"properties": props}}
        g = got[r.index_name]
        assert json.loads(g.body) == want
        missing = sorted({c for c in dates + geos if c not in cols})
        assert list(g.missing_cols) == missing
        bad_name = any(ch.isupper() or ch.isspace() for ch in r.index_name)
        assert g.valid == (not missing and not bad_name)


def test_render_documents(spark, sf001):
    from tidewater.operators.index import DOC_JSON_OPTIONS, document_schema

    rendered = index.render_index_documents(spark, sf001)
    schema = document_schema(spark.read.parquet(f"{sf001}/alerts_raw.parquet"), index.ALERTS_V1)
    parsed = rendered.select("alert_id", F.from_json("doc", schema, DOC_JSON_OPTIONS).alias("d"))
    assert parsed.filter("alert_id <> d.alert_id").isEmpty()
    assert rendered.filter(F.col("doc").contains(":null")).isEmpty()
    assert_same(parsed.select("d.*"), sf001, index.PUBLISH_ALERT_INDEX_SQL)


def test_save_modes_job(spark, sf001):
    got = {r.mode: (r.documents, r.failed) for r in index.export_index_save_modes(spark, sf001).collect()}
    a, b = duck(sf001, "SELECT count(*) FILTER (WHERE batch_id % 2 = 1), count(*) FILTER (WHERE batch_id % 2 = 0) FROM alerts_raw").iloc[0]
    assert got == {"append": (a + b, False), "overwrite": (b, False), "ignore": (a, False), "error": (a, True)}


def test_incremental_export_advances_mark(spark, sf001, scratch):
    target = f"{scratch}/incremental-test"
    first = index.incremental_alert_export(spark, sf001, target=target).count()
    assert first > 0
    assert index.incremental_alert_export(spark, sf001, target=target).count() == 0


def test_upsert_twice_changes_nothing(spark, sf001, scratch):
    target = f"{scratch}/upsert-test"
    once = sorted(map(tuple, index.upsert_index_documents(spark, sf001, target=target).collect()))
    twice = sorted(map(tuple, index.upsert_index_documents(spark, sf001, target=target).collect()))
    assert once == twice


def test_staging_laws(spark, sf001):
    total = spark.read.parquet(f"{sf001}/alerts_raw.parquet").count()
    files = staging.stage_alerts_repartitioned(spark, sf001, partitions=16).collect()
    assert len(files) == 16 and sum(r.row_count for r in files) == total
    assert max(r.row_count for r in files) <= 2 * total / 16
    capped = staging.stage_alerts_capped_files(spark, sf001, max_rows_per_file=1000, partitions=3).collect()
    assert all(0 < r.row_count <= 1000 for r in capped) and sum(r.row_count for r in capped) == total
    assert math.ceil(total / 1000) <= len(capped) <= math.ceil(total / 1000) + 3
    one = staging.stage_alerts_capped_files(spark, sf001, max_rows_per_file=1000, partitions=1).collect()
    assert sorted(r.row_count for r in one)[1:] == [1000] * (len(one) - 1)


def test_verdict_table_jobs(spark, sf001):
    desc = catalog.init_verdict_table_empty(spark, sf001).collect()
    assert [(r.column_name, r.data_type, r.ordinal, r.row_count) for r in desc] == [
        ("alert_id", "bigint", 1, 0), ("verdict", "string", 2, 0), ("is_threat", "boolean", 3, 0),
        ("enriched_at", "timestamp", 4, 0), ("hit_count", "int", 5, 0), ("confidence", "double", 6, 0),
        ("analyst", "string", 7, 0), ("batch_id", "bigint", 8, 0),
    ]
    seeded = catalog.init_verdict_table_seeded(spark, sf001).collect()
    assert len(seeded) == 2 and seeded[0] == seeded[1]
    assert seeded[0].asDict()["verdict"] == "0" and seeded[0].asDict()["confidence"] == 0.0


def test_lower_quantile_brute_force(spark, scratch):
    from tidewater.operators.quantiles import lower_quantile

    # made-up groups: one holding most rows with a heavily repeated value, a NULL group, tiny groups
    rows = [("big", 5.0, i) for i in range(3000)] + [("big", float(i % 97), 10_000 + i) for i in range(1500)]
    rows += [(None, 2.0, 1), (None, 1.0, 2), ("one", 7.0, 3), ("two", 1.0, 4), ("two", 9.0, 5), ("nulls", None, 6)]
    df = spark.createDataFrame(rows, "g string, v double, t long")
    got = {r.g: (r.n, r.quantile) for r in lower_quantile(df, "g", "v", "t", 0.5, f"{scratch}/lq", partitions=7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v, _ in rows if k == g and v is not None)
        if vals:
            k = math.ceil(len(vals) * 0.5)
            want[g] = (len(vals), vals[k - 1])
    assert got == want


def test_incremental_export_repeated_after_lost_mark_adds_no_copies(spark, sf001, scratch):
    import os

    target = f"{scratch}/incremental-retry"
    first = index.incremental_alert_export(spark, sf001, target=target).count()
    # simulate a run that wrote its documents but stopped before recording the mark
    os.remove(f"{target}/state/high_water.json")
    again = index.incremental_alert_export(spark, sf001, target=target).count()
    assert again == first
    assert spark.read.json(f"{target}/indexes/alerts-v1").count() == first


def test_document_size_report_matches_rendered_documents(spark, sf001):
    report = {r.index_name: r for r in index.index_document_size_report(spark, sf001).collect()}
    docs = index.render_index_documents(spark, sf001).select(F.octet_length("doc").alias("n")).toPandas()
    v1 = report["alerts-v1"]
    assert v1.usable and v1.documents == len(docs)
    assert v1.total_bytes == int(docs["n"].sum()) and v1.max_bytes == int(docs["n"].max())
    assert report["alerts-legacy"].usable is False and report["alerts-legacy"].documents is None
    rates = {r.index_name: r.accepted for r in index.mapping_reject_rate(spark, sf001).collect()}
    assert all(report[k].documents == rates[k] for k in report if report[k].usable)


def test_mapping_reject_rate_brute_force(spark, sf001):
    from tidewater.operators.index import IndexMapping, apply_mapping

    got = {r.index_name: r for r in index.mapping_reject_rate(spark, sf001).collect()}
    alerts = spark.read.parquet(f"{sf001}/alerts_raw.parquet")
    for r in spark.read.parquet(f"{sf001}/index_mappings.parquet").collect():
        m = IndexMapping(r.index_name, tuple(r.date_cols or ()), tuple(r.geo_cols or ()))
        g = got[r.index_name]
        assert g.rows_total == alerts.count()
        if set(m.mapped) <= set(alerts.columns):
            accepted = apply_mapping(alerts, m).filter("accepted").count()
            assert (g.usable, g.accepted, g.rejected) == (True, accepted, g.rows_total - accepted)
        else:
            assert (g.usable, g.accepted, g.rejected) == (False, None, None)


@pytest.mark.parametrize(
    "job,sql",
    [
        (catalog.init_verdict_table_empty, catalog.INIT_VERDICT_TABLE_EMPTY_SQL),
        (catalog.init_verdict_table_seeded, catalog.INIT_VERDICT_TABLE_SEEDED_SQL),
        (index.export_index_save_modes, index.EXPORT_INDEX_SAVE_MODES_SQL),
        (analytics.heavy_hitter_source_ips, analytics.HEAVY_HITTER_SOURCE_IPS_SQL),
    ],
    ids=["init_empty", "init_seeded", "save_modes", "heavy_hitters"],
)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_rendered_document_matches_rendered_frame(spark, sf0001):
    from tidewater.operators.index import document_json, render_documents, rendered_document
    from tidewater.plans.index import ALERTS_V1

    alerts = spark.read.parquet(f"{sf0001}/alerts_raw.parquet")
    one_pass = alerts.select("alert_id", "ingest_ts", rendered_document(alerts, ALERTS_V1).alias("doc"))
    framed = render_documents(alerts, ALERTS_V1)
    two_step = framed.select("alert_id", "ingest_ts", document_json(framed).alias("doc"))
    assert one_pass.exceptAll(two_step).count() == 0 and two_step.exceptAll(one_pass).count() == 0
