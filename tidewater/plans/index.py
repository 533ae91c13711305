"""Jobs that publish the alert feed to search indexes.

They read the raw feed and the configured index mappings, check every row
against a mapping, and publish accepted rows as documents. Jobs that write
take a ``target`` folder; when none is given they use a fresh folder below
the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.dates import INDEX_DATE_FORMAT, date_is_bad, date_millis, millis_to_text
from tidewater.functions.geo import normalise_point, point_is_bad, point_lat, point_lon
from tidewater.functions.text import strip_space
from tidewater.operators import fsutil
from tidewater.operators.current import current_alerts
from tidewater.operators.index import (
    DOC_JSON_OPTIONS,
    IndexMapping,
    SearchCluster,
    apply_mapping,
    document_json,
    document_schema,
    export_documents,
    mapping_from_row,
    nan_to_null,
    publish,
    read_documents,
    read_mapping,
    republish,
    split_by_mapping,
)
from tidewater.operators.loads import Load, publish_load
from tidewater.operators.merge import merge_rows, reconcile_rows
from tidewater.plans.sql_parts import DATE_MS, POINT_LAT_RAW, POINT_LON_RAW, POINT_OK, STRIP, sub
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table

INDEXES_AT_ONCE = 4  # Spark shares its executors among the jobs that write them

# The main alert index: two date columns and one geo column.
ALERTS_V1 = IndexMapping("alerts-v1", ("event_time", "first_seen"), ("location",))


def _alerts(spark, folder):
    return read_table(spark, folder, "alerts_raw")


def _mappings(spark, folder):
    return read_table(spark, folder, "index_mappings")


def _target(spark, target, label):
    return target.rstrip("/") if target else fresh_dir(spark, label)


# ---------------------------------------------------------------------------
# Definitions and mapping checks


def index_definitions(mappings: DataFrame, known_columns: list[str]) -> DataFrame:
    """Definition body, missing columns and validity for every configured index.

    Built with column expressions over the mapping table: geo columns win
    over date columns, repeated names appear once, a NULL list adds nothing.
    """
    geo = F.array_distinct(F.coalesce(F.col("geo_cols"), F.array().cast("array<string>")))
    dates = F.array_except(F.coalesce(F.col("date_cols"), F.array().cast("array<string>")), geo)
    date_type = F.struct(F.lit("date").alias("type"), F.lit(INDEX_DATE_FORMAT).alias("format"))
    geo_type = F.struct(F.lit("geo_point").alias("type"), F.lit(None).cast("string").alias("format"))
    entries = F.concat(
        F.transform(dates, lambda c: F.struct(c.alias("key"), date_type.alias("value"))),
        F.transform(geo, lambda c: F.struct(c.alias("key"), geo_type.alias("value"))),
    )
    body = F.to_json(
        F.struct(
            F.struct(F.col("shards").alias("number_of_shards"), F.col("replicas").alias("number_of_replicas")).alias(
                "settings"
            ),
            F.struct(F.map_from_entries(entries).alias("properties")).alias("mappings"),
        )
    )
    known = F.array(*[F.lit(c) for c in known_columns])
    named = F.concat(F.coalesce(F.col("date_cols"), F.array().cast("array<string>")), geo)
    missing = F.array_sort(F.array_distinct(F.filter(named, lambda c: ~F.array_contains(known, c))))
    bad_name = F.col("index_name").rlike(r"\p{Lu}|\s")
    return mappings.select(
        "index_name",
        body.alias("body"),
        missing.alias("missing_cols"),
        ((F.size(missing) == 0) & ~bad_name).alias("valid"),
    )


def create_index_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """The definition body of every configured index, flagging ones that cannot be created."""
    return index_definitions(_mappings(spark, folder), _alerts(spark, folder).columns)


def apply_index_mapping(spark: SparkSession, folder: str, index_name: str = "alerts-v1") -> DataFrame:
    """Every raw alert checked against one index mapping, naming its bad columns."""
    alerts = _alerts(spark, folder)
    mapping = read_mapping(_mappings(spark, folder), index_name)
    return apply_mapping(alerts, mapping).select("alert_id", "ingest_ts", "accepted", "bad_cols")


def parse_alert_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Both text dates of every alert as epoch milliseconds, with bad flags and text rendering."""
    return _alerts(spark, folder).select(
        "alert_id",
        "ingest_ts",
        date_millis("event_time").alias("event_ms"),
        date_is_bad("event_time").alias("event_bad"),
        date_millis("first_seen").alias("first_ms"),
        date_is_bad("first_seen").alias("first_bad"),
        millis_to_text(date_millis("event_time")).alias("event_text"),
    )


def parse_alert_points(spark: SparkSession, folder: str) -> DataFrame:
    """The text point of every alert as latitude and longitude, range-checked and rendered."""
    return _alerts(spark, folder).select(
        "alert_id",
        "ingest_ts",
        point_lat("location").alias("lat"),
        point_lon("location").alias("lon"),
        point_is_bad("location").alias("bad"),
        normalise_point("location").alias("point"),
    )


def render_index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted alert as the JSON document the main index receives."""
    accepted, _ = split_by_mapping(_alerts(spark, folder), ALERTS_V1)
    return accepted.select("alert_id", document_json(accepted).alias("doc"))


def alert_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, missing, invalid and blank value counts for each mapped column of the main index.

    One scan with conditional counts, then the per-column totals are turned
    into rows.
    """
    a = _alerts(spark, folder)
    checks = [(c, date_is_bad(c)) for c in ALERTS_V1.dates] + [(c, point_is_bad(c)) for c in ALERTS_V1.geo]
    aggs = []
    for c, bad in checks:
        col = F.col(c)
        aggs += [
            F.count(F.when(col.isNotNull() & ~bad, 1)).alias(f"{c}__valid"),
            F.count(F.when(col.isNull(), 1)).alias(f"{c}__missing"),
            F.count(F.when(bad, 1)).alias(f"{c}__invalid"),
            F.count(F.when(bad & (strip_space(col) == ""), 1)).alias(f"{c}__blank"),
        ]
    totals = a.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__valid").alias("valid"),
            F.col(f"{c}__missing").alias("missing"),
            F.col(f"{c}__invalid").alias("invalid"),
            F.col(f"{c}__blank").alias("blank"),
        )
        for c, _ in checks
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def mapping_reject_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected raw alerts for every configured index, in one scan of the feed.

    The mapping table is configuration (one row per index). Each mapped
    column is checked once per row (as a date, as a point, or both), and each
    index's reject count is a conditional count over those flags in a single
    aggregation.
    """
    alerts = _alerts(spark, folder)
    configs = _mappings(spark, folder).collect()
    maps = [IndexMapping(r["index_name"], tuple(r["date_cols"] or ()), tuple(r["geo_cols"] or ())) for r in configs]
    usable = [set(m.mapped) <= set(alerts.columns) for m in maps]
    live = [m for m, ok in zip(maps, usable) if ok]
    flags = {}
    for m in live:
        for c in m.dates:
            flags.setdefault(f"_bad_date_{c}", date_is_bad(c))
        for c in m.geo:
            flags.setdefault(f"_bad_geo_{c}", point_is_bad(c))
    measured = alerts.select(F.lit(1).alias("_one"), *[v.alias(k) for k, v in flags.items()])
    aggs = [F.count(F.lit(1)).alias("rows_total")]
    rows = []
    for i, (m, ok) in enumerate(zip(maps, usable)):
        if ok:
            bad = F.lit(False)
            for c in m.dates:
                bad = bad | F.col(f"_bad_date_{c}")
            for c in m.geo:
                bad = bad | F.col(f"_bad_geo_{c}")
            aggs.append(F.count(F.when(bad, 1)).alias(f"rej_{i}"))
            rej = F.col(f"rej_{i}")
            acc = F.col("rows_total") - rej
        else:
            rej = acc = F.lit(None).cast("bigint")
        rows.append(
            F.struct(
                F.lit(m.name).alias("index_name"),
                F.lit(ok).alias("usable"),
                F.col("rows_total").alias("rows_total"),
                acc.alias("accepted"),
                rej.alias("rejected"),
            )
        )
    if not rows:
        schema = "index_name string, usable boolean, rows_total bigint, accepted bigint, rejected bigint"
        return spark.createDataFrame([], schema)
    return measured.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _json_field_bytes(value, name: str):
    # Bytes of '"name":value' in a JSON object, 0 when the field is left out (NULL).
    return F.octet_length(F.to_json(F.struct(value.alias(name)), DOC_JSON_OPTIONS)) - 2


def index_document_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per configured index: the documents it would receive and their rendered JSON size.

    For sizing shards before publishing: ``documents`` (accepted raw alerts),
    ``total_bytes`` and ``max_bytes`` of the UTF-8 JSON documents. A document
    is ``{`` + its non-NULL fields joined by commas + ``}``, so its length is
    additive. One projection serialises the fields no mapping touches (the
    long message among them) once per row and measures each touched column
    in each of its renderings (as is, as a date, as a point) once; the
    per-index sizes and accept flags are then plain arithmetic in one
    aggregation. A mapping naming a missing column is reported with
    ``usable = false`` and NULL measures.
    """
    alerts = _alerts(spark, folder)
    configs = _mappings(spark, folder).collect()
    maps = [IndexMapping(r["index_name"], tuple(r["date_cols"] or ()), tuple(r["geo_cols"] or ())) for r in configs]
    usable = [set(m.mapped) <= set(alerts.columns) for m in maps]
    live = [m for m, ok in zip(maps, usable) if ok]
    touched = sorted({c for m in live for c in m.mapped})
    types = {f.name: f.dataType for f in alerts.schema.fields}

    def plain(name):
        c = F.col(name)
        return F.when(~F.isnan(c), c) if isinstance(types[name], (T.DoubleType, T.FloatType)) else c

    measures = []
    shared = [n for n in alerts.columns if n not in touched]
    if shared:
        shared_json = F.octet_length(F.to_json(F.struct(*[plain(n).alias(n) for n in shared]), DOC_JSON_OPTIONS))
        shared_n = sum(plain(n).isNotNull().cast("int") for n in shared)
        measures += [(shared_json - 2 - F.greatest(shared_n - 1, F.lit(0))).alias("_sb"), shared_n.alias("_sn")]
    else:
        measures += [F.lit(0).alias("_sb"), F.lit(0).alias("_sn")]
    renderings = {"raw": plain, "date": date_millis, "geo": normalise_point}
    for c in touched:
        kinds = {"raw"} | {"date" for m in live if c in m.dates} | {"geo" for m in live if c in m.geo}
        for kind in sorted(kinds):
            v = renderings[kind](c)
            measures += [_json_field_bytes(v, c).alias(f"_b_{kind}_{c}"), v.isNotNull().cast("int").alias(f"_n_{kind}_{c}")]
        if "date" in kinds:
            measures.append(date_is_bad(c).alias(f"_bad_date_{c}"))
        if "geo" in kinds:
            measures.append(point_is_bad(c).alias(f"_bad_geo_{c}"))
    measured = alerts.select(*measures)

    aggs, rows = [], []
    for i, (m, ok) in enumerate(zip(maps, usable)):
        if ok:
            kind = {c: "date" if c in m.dates else "geo" if c in m.geo else "raw" for c in touched}
            field_bytes = sum((F.col(f"_b_{kind[c]}_{c}") for c in touched), F.lit(0))
            count = F.col("_sn") + sum((F.col(f"_n_{kind[c]}_{c}") for c in touched), F.lit(0))
            size = F.lit(2) + F.col("_sb") + field_bytes + F.greatest(count - 1, F.lit(0))
            bad = F.lit(False)
            for c in m.dates:
                bad = bad | F.col(f"_bad_date_{c}")
            for c in m.geo:
                bad = bad | F.col(f"_bad_geo_{c}")
            aggs += [
                F.count(F.when(~bad, 1)).alias(f"d_{i}"),
                F.sum(F.when(~bad, size)).cast("bigint").alias(f"t_{i}"),
                F.max(F.when(~bad, size)).cast("bigint").alias(f"m_{i}"),
            ]
            vals = [F.col(f"d_{i}"), F.coalesce(F.col(f"t_{i}"), F.lit(0)), F.col(f"m_{i}")]
        else:
            vals = [F.lit(None).cast("bigint")] * 3
        rows.append(
            F.struct(
                F.lit(m.name).alias("index_name"),
                F.lit(ok).alias("usable"),
                vals[0].alias("documents"),
                vals[1].alias("total_bytes"),
                vals[2].alias("max_bytes"),
            )
        )
    if not rows:
        schema = "index_name string, usable boolean, documents bigint, total_bytes bigint, max_bytes bigint"
        return spark.createDataFrame([], schema)
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_rows")]
    return measured.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---------------------------------------------------------------------------
# Publishing


def publish_alert_index(
    spark: SparkSession, folder: str, index_name: str = "alerts-v1", target: str | None = None
) -> DataFrame:
    """Publish raw alerts under a configured mapping; quarantine rejects; read the documents back.

    The index's configured save mode applies; its definition body is written
    beside the documents. A mapping that names a column the feed lacks is
    refused before anything is written.
    """
    alerts = _alerts(spark, folder)
    mapping = read_mapping(_mappings(spark, folder), index_name)
    root = _target(spark, target, "publish")
    index_path, _ = publish(alerts, mapping, f"{root}/indexes", f"{root}/quarantine")
    return read_documents(spark, index_path, document_schema(alerts, mapping))


def export_index_save_modes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """How each save mode treats an index that already holds documents.

    Slice A (odd loads) is exported to a fresh index, then slice B (even
    loads) with the mode under test; the result counts the documents held.
    """
    alerts = _alerts(spark, folder)
    a = alerts.filter(F.col("batch_id") % 2 == 1)
    b = alerts.filter(F.col("batch_id") % 2 == 0)
    root = _target(spark, target, "save-modes")
    out = []
    for mode in ("append", "overwrite", "ignore", "error"):
        path = f"{root}/{mode}"
        export_documents(a, path, "append")
        failed = False
        try:
            export_documents(b, path, mode)
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            failed = True
        out.append((mode, spark.read.text(path).count(), failed))
    return spark.createDataFrame(out, "mode string, documents bigint, failed boolean")


def upsert_documents(docs: DataFrame, index_path: str, key: str, version: str) -> DataFrame:
    """Merge documents into an index keyed by ``key``: the greatest ``version`` wins.

    Earlier documents stay where they are, and merging the same documents again changes no result.
    """
    return merge_rows(nan_to_null(docs), index_path, key, [F.col(version).desc()], "json", **DOC_JSON_OPTIONS)


def reconcile_alerts(alerts: DataFrame, index_path: str, work_dir: str) -> DataFrame:
    """Repair an index kept by :func:`upsert_documents` so that it holds the current version of ``alerts`` and nothing else.

    One row per alert whose document was ``missing``, ``stale`` or ``surplus``,
    with the arrival times of the document and of the current version.
    """
    wanted = nan_to_null(current_alerts(alerts))
    found = reconcile_rows(wanted, index_path, "alert_id", "ingest_ts", work_dir, "json", **DOC_JSON_OPTIONS)
    return found.select("alert_id", "state", F.col("held").alias("indexed_ts"), F.col("kept").alias("kept_ts"))


def publish_to_all_indexes(
    alerts: DataFrame, mappings: DataFrame, cluster: SearchCluster, quarantine_root: str
) -> DataFrame:
    """Publish alerts to every index of a mapping table (configuration, one row per index) under its save mode.

    The alerts are read and parsed once for all indexes.

    ``outcome`` is ``published``, ``ignored`` or ``exists`` (published before,
    with save mode ``ignore`` or ``error``) or ``refused`` (a mapped column is missing, or no valid name).
    """

    configured = [mapping_from_row(r) for r in mappings.collect()]
    load = Load(alerts, configured, f"{fresh_dir(alerts.sparkSession, 'load')}/rows")

    def outcome(mapping: IndexMapping) -> str:
        try:
            return "published" if publish_load(load, mapping, cluster, quarantine_root) else "ignored"
        except FileExistsError:
            return "exists"
        except ValueError:
            return "refused"

    load.rows  # stored before the indexes ask for it side by side
    with ThreadPoolExecutor(INDEXES_AT_ONCE) as pool:
        found = list(zip([mapping.name for mapping in configured], pool.map(outcome, configured)))
    return alerts.sparkSession.createDataFrame(found, "index_name string, outcome string")


def republish_quarantined_alerts(
    spark: SparkSession, folder: str, patterns: tuple[str, ...] = ("yyyy-MM-dd",), target: str | None = None
) -> DataFrame:
    """Publish the feed, then check its quarantined rows again with more date forms and publish those that now pass.

    One row per row that was in quarantine: its dates under the wider format,
    the columns that are still invalid, and whether it was published.
    """
    root = _target(spark, target, "republish")
    index_path, quarantine_path = publish(_alerts(spark, folder), ALERTS_V1, f"{root}/indexes", f"{root}/quarantine")
    wider = replace(ALERTS_V1, date_patterns=tuple(patterns))
    checked = republish(spark, index_path, quarantine_path, wider, f"{root}/checked")
    return checked.select(
        "alert_id",
        "ingest_ts",
        date_millis("event_time", patterns).alias("event_ms"),
        date_millis("first_seen", patterns).alias("first_ms"),
        "bad_cols",
        F.col("accepted").alias("published"),
    )


UPSERT_COLUMNS = [
    "alert_id", "sensor_id", "severity", "status", "event_time", "first_seen", "location", "score", "ingest_ts",
]


def upsert_index_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish alerts keyed by alert id, so later versions replace a document instead of adding copies.

    Loads are merged in one pass: keeping the row with the greatest
    ``ingest_ts`` per id gives the same index as exporting the loads one by
    one in ``batch_id`` order.
    """
    accepted, _ = split_by_mapping(_alerts(spark, folder), ALERTS_V1)
    root = _target(spark, target, "upsert")
    return upsert_documents(accepted.select(*UPSERT_COLUMNS), f"{root}/alerts-v1", "alert_id", "ingest_ts")


def incremental_alert_export(
    spark: SparkSession, folder: str, high_water: int = 400, target: str | None = None
) -> DataFrame:
    """Export only the loads newer than the recorded high-water load, then advance the mark.

    The mark lives in ``<target>/state/high_water.json``; ``high_water`` is
    used when no mark is recorded yet. Each run first records the load that it
    will reach, then writes its documents to an ``export_mark`` folder of their
    own, then advances the mark. A run that stopped in between is finished first,
    up to the load it had recorded, by replacing that folder: whatever loads
    have arrived since, every accepted row is exported once.
    """
    root = _target(spark, target, "incremental")
    state, index_path = f"{root}/state/high_water.json", f"{root}/indexes/alerts-v1"
    recorded = json.loads(fsutil.read_text(spark, state) or "{}")
    start = mark = recorded.get("high_water", high_water)
    alerts = _alerts(spark, folder)

    def export(after: int, upto: int) -> None:
        fsutil.write_text(spark, state, json.dumps({"high_water": after, "writing": upto}))
        loads = alerts.filter((F.col("batch_id") > after) & (F.col("batch_id") <= upto))
        for rows, write in zip(
            split_by_mapping(loads, ALERTS_V1),
            (
                lambda w: w.options(**DOC_JSON_OPTIONS).json(index_path),
                lambda w: w.parquet(f"{root}/quarantine/alerts-v1"),
            ),
        ):
            marked = rows.withColumn("export_mark", F.lit(upto)).write.mode("overwrite")
            write(marked.option("partitionOverwriteMode", "dynamic").partitionBy("export_mark"))
        fsutil.write_text(spark, state, json.dumps({"high_water": upto}))

    if "writing" in recorded:
        export(mark, recorded["writing"])
        mark = recorded["writing"]
    newest = alerts.filter(F.col("batch_id") > mark).agg(F.max("batch_id")).first()[0]
    if newest is not None:
        export(mark, int(newest))
        mark = int(newest)
    if mark == start:
        return spark.createDataFrame([], "alert_id bigint, batch_id bigint, ingest_ts timestamp")
    docs = read_documents(spark, index_path, document_schema(alerts, ALERTS_V1).add("export_mark", T.LongType()))
    return docs.filter(F.col("export_mark") > start).select("alert_id", "batch_id", "ingest_ts")


# ---------------------------------------------------------------------------
# SQL statements of the results, for checking the jobs with DuckDB

V1_DATES_OK = (
    f"(event_time IS NULL OR {sub(DATE_MS, 'event_time')} IS NOT NULL) "
    f"AND (first_seen IS NULL OR {sub(DATE_MS, 'first_seen')} IS NOT NULL)"
)
V1_POINT_OK = f"(location IS NULL OR coalesce({sub(POINT_OK, 'location')}, false))"
_V1_POINT_TEXT = (
    f"CAST(CAST({sub(POINT_LAT_RAW, 'location')} AS DECIMAL(9, 6)) AS VARCHAR) || ',' || "
    f"CAST(CAST({sub(POINT_LON_RAW, 'location')} AS DECIMAL(9, 6)) AS VARCHAR)"
)

PARSE_ALERT_DATES_SQL = f"""
SELECT alert_id, ingest_ts,
       {sub(DATE_MS, "event_time")} AS event_ms,
       event_time IS NOT NULL AND {sub(DATE_MS, "event_time")} IS NULL AS event_bad,
       {sub(DATE_MS, "first_seen")} AS first_ms,
       first_seen IS NOT NULL AND {sub(DATE_MS, "first_seen")} IS NULL AS first_bad,
       strftime(make_timestamp({sub(DATE_MS, "event_time")} * 1000), '%Y-%m-%d %H:%M:%S') AS event_text
FROM alerts_raw
"""

PARSE_ALERT_POINTS_SQL = f"""
SELECT alert_id, ingest_ts,
       CASE WHEN {sub(POINT_OK, "location")} THEN {sub(POINT_LAT_RAW, "location")} END AS lat,
       CASE WHEN {sub(POINT_OK, "location")} THEN {sub(POINT_LON_RAW, "location")} END AS lon,
       location IS NOT NULL AND NOT coalesce({sub(POINT_OK, "location")}, false) AS bad,
       CASE WHEN {sub(POINT_OK, "location")} THEN {_V1_POINT_TEXT} END AS point
FROM alerts_raw
"""

APPLY_INDEX_MAPPING_SQL = f"""
WITH b AS (SELECT alert_id, ingest_ts, list_filter([
    CASE WHEN event_time IS NOT NULL AND {sub(DATE_MS, "event_time")} IS NULL THEN 'event_time' END,
    CASE WHEN first_seen IS NOT NULL AND {sub(DATE_MS, "first_seen")} IS NULL THEN 'first_seen' END,
    CASE WHEN location IS NOT NULL AND NOT coalesce({sub(POINT_OK, "location")}, false) THEN 'location' END
  ], lambda x: x IS NOT NULL) AS bad_cols FROM alerts_raw)
SELECT alert_id, ingest_ts, len(bad_cols) = 0 AS accepted, bad_cols FROM b
"""

ALERT_REJECTS_BY_REASON_SQL = f"""
WITH v AS (
  SELECT 'event_time' AS column_name, event_time AS x, {sub(DATE_MS, "event_time")} IS NOT NULL AS ok FROM alerts_raw
  UNION ALL SELECT 'first_seen', first_seen, {sub(DATE_MS, "first_seen")} IS NOT NULL FROM alerts_raw
  UNION ALL SELECT 'location', location, coalesce({sub(POINT_OK, "location")}, false) FROM alerts_raw)
SELECT column_name, count(*) FILTER (WHERE x IS NOT NULL AND ok) AS valid,
       count(*) FILTER (WHERE x IS NULL) AS missing,
       count(*) FILTER (WHERE x IS NOT NULL AND NOT ok) AS invalid,
       count(*) FILTER (WHERE x IS NOT NULL AND NOT ok AND {sub(STRIP, "x")} = '') AS blank
FROM v GROUP BY column_name
"""

PUBLISH_ALERT_INDEX_SQL = f"""
SELECT alert_id, sensor_id, rule_name, severity, status,
       {sub(DATE_MS, "event_time")} AS event_time, {sub(DATE_MS, "first_seen")} AS first_seen,
       CASE WHEN location IS NOT NULL THEN {_V1_POINT_TEXT} END AS location,
       src_ip, dst_ip, message, tags, CASE WHEN isnan(score) THEN NULL ELSE score END AS score, ingest_ts, batch_id
FROM alerts_raw WHERE {V1_DATES_OK} AND {V1_POINT_OK}
"""

UPSERT_INDEX_DOCUMENTS_SQL = f"""
WITH a AS (SELECT * FROM alerts_raw WHERE {V1_DATES_OK} AND {V1_POINT_OK}
           QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY ingest_ts DESC, batch_id DESC) = 1)
SELECT alert_id, sensor_id, severity, status, {sub(DATE_MS, "event_time")} AS event_time,
       {sub(DATE_MS, "first_seen")} AS first_seen,
       CASE WHEN location IS NOT NULL THEN {_V1_POINT_TEXT} END AS location,
       CASE WHEN isnan(score) THEN NULL ELSE score END AS score, ingest_ts
FROM a
"""

INCREMENTAL_ALERT_EXPORT_SQL = f"""
SELECT alert_id, batch_id, ingest_ts FROM alerts_raw
WHERE batch_id > 400 AND {V1_DATES_OK} AND {V1_POINT_OK}
"""

_WIDE_MS = (
    "(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN epoch_ms(try_strptime({x}, '%Y-%m-%d')) ELSE " + DATE_MS + " END)"
)

REPUBLISH_QUARANTINED_ALERTS_SQL = f"""
WITH q AS (SELECT *, {sub(_WIDE_MS, "event_time")} AS event_ms, {sub(_WIDE_MS, "first_seen")} AS first_ms
           FROM alerts_raw WHERE NOT ({V1_DATES_OK} AND {V1_POINT_OK})),
b AS (SELECT *, list_filter([
    CASE WHEN event_time IS NOT NULL AND event_ms IS NULL THEN 'event_time' END,
    CASE WHEN first_seen IS NOT NULL AND first_ms IS NULL THEN 'first_seen' END,
    CASE WHEN NOT {V1_POINT_OK} THEN 'location' END], lambda x: x IS NOT NULL) AS bad_cols FROM q)
SELECT alert_id, ingest_ts, event_ms, first_ms, bad_cols, len(bad_cols) = 0 AS published FROM b
"""

EXPORT_INDEX_SAVE_MODES_SQL = """
WITH n AS (SELECT count(*) FILTER (WHERE batch_id % 2 = 1) AS a, count(*) FILTER (WHERE batch_id % 2 = 0) AS b
           FROM alerts_raw)
SELECT 'append' AS mode, a + b AS documents, false AS failed FROM n
UNION ALL SELECT 'overwrite', b, false FROM n
UNION ALL SELECT 'ignore', a, false FROM n
UNION ALL SELECT 'error', a, true FROM n
"""
