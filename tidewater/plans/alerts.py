"""Reports over the raw alert feed: deliveries, sensors, rules, tags, places and times.

Every job takes ``(spark, folder)``, reads the Parquet tables in ``folder``
and returns a lazy DataFrame. The ``*_SQL`` constants state the same results
in DuckDB SQL; the tests compare the two.

Scale notes. The feed is the largest table and one sensor may send a large
share of it, so nothing here gathers a sensor's rows in one task:

* current versions use a ``row_number`` filter that Spark limits per map
  task before the shuffle (see :mod:`tidewater.operators.current`);
* counts and distinct counts aggregate partially on the map side;
* time-gap and burst detection first collapse each sensor's rows into fixed
  time buckets, which bounds the rows per sensor by the time span instead of
  by the data volume, then walk the buckets in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import date_millis, millis_to_date
from tidewater.functions.geo import haversine_km, point_lat, point_lon
from tidewater.functions.text import (
    clean_message,
    fold_text,
    normalise_rule,
    normalise_severity,
    normalise_tags,
    strip_address,
)
from tidewater.operators.current import current_alerts
from tidewater.plans.sql_parts import (
    CURRENT_ALERTS,
    DATE_MS,
    POINT_LAT_RAW,
    POINT_LON_RAW,
    POINT_OK,
    RULE,
    SEVERITY,
    STRIP,
    sub,
)
from tidewater.sources.tables import read_table

ALERT_COLUMNS = [
    "alert_id", "sensor_id", "rule_name", "severity", "status", "event_time", "first_seen", "location",
    "src_ip", "dst_ip", "message", "tags", "score", "ingest_ts", "batch_id",
]

HOUR_MS = 3600 * 1000


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alerts_raw")


def _sensors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensors")


def floor_div(expr: str, divisor: int):
    """Exact floor division of a bigint SQL expression (no rounding through double)."""
    return F.expr(f"(({expr}) - pmod(({expr}), {divisor})) div {divisor}")


# ---------------------------------------------------------------------------
# Deliveries and arrival delays


def dedupe_alert_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse exact redeliveries to one row each, with the number of deliveries.

    Grouping on all fifteen columns treats NULL as equal to NULL, NaN as
    equal to NaN and compares lists element by element. Partial aggregation
    collapses repeats inside each map task before anything is shuffled.
    """
    return _alerts(spark, folder).groupBy(*ALERT_COLUMNS).agg(F.count(F.lit(1)).alias("deliveries"))


DEDUPE_ALERT_DELIVERIES_SQL = f"""
SELECT {", ".join(ALERT_COLUMNS)}, count(*) AS deliveries
FROM alerts_raw GROUP BY ALL
"""


def late_alert_arrivals(spark: SparkSession, folder: str, late_after_ms: int = HOUR_MS) -> DataFrame:
    """Rows that arrived more than ``late_after_ms`` after their (valid) event time."""
    a = _alerts(spark, folder).select(
        "alert_id", "sensor_id", "batch_id", "ingest_ts", date_millis("event_time").alias("event_ms")
    )
    a = a.filter(F.col("event_ms").isNotNull()).withColumn(
        "_gap_us", F.unix_micros("ingest_ts") - F.col("event_ms") * 1000
    )
    return a.filter(F.col("_gap_us") > late_after_ms * 1000).select(
        "alert_id", "sensor_id", "batch_id", "event_ms", "ingest_ts",
        floor_div("_gap_us", 1000).alias("delay_ms"),
    )


LATE_ALERT_ARRIVALS_SQL = f"""
WITH a AS (
  SELECT alert_id, sensor_id, batch_id, ingest_ts, {sub(DATE_MS, "event_time")} AS event_ms FROM alerts_raw
)
SELECT alert_id, sensor_id, batch_id, event_ms, ingest_ts,
       CAST(floor((epoch_us(ingest_ts) - event_ms * 1000) / 1000) AS BIGINT) AS delay_ms
FROM a WHERE event_ms IS NOT NULL AND epoch_us(ingest_ts) - event_ms * 1000 > 3600000000
"""


# ---------------------------------------------------------------------------
# Text normalisation


def clean_alert_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fold rule names, severities, tags and messages so case and spaces stop splitting values."""
    return _alerts(spark, folder).select(
        "alert_id",
        "ingest_ts",
        normalise_rule("rule_name").alias("rule"),
        normalise_severity("severity").alias("severity"),
        normalise_tags("tags").alias("tags"),
        clean_message("message").alias("message"),
    )


# ---------------------------------------------------------------------------
# Counts over current alerts


def alerts_per_sensor_day(spark: SparkSession, folder: str) -> DataFrame:
    """Current alerts per sensor and UTC event day, with how many are high or critical."""
    cur = current_alerts(
        _alerts(spark, folder).select("alert_id", "sensor_id", "event_time", "severity", "ingest_ts", "batch_id")
    )
    sev = fold_text("severity")
    return (
        cur.select(
            "sensor_id",
            millis_to_date(date_millis("event_time")).alias("day"),
            sev.isin("high", "critical").alias("_high"),
        )
        .groupBy("sensor_id", "day")
        .agg(F.count(F.lit(1)).alias("alerts"), F.count(F.when(F.col("_high"), 1)).alias("high"))
    )


ALERTS_PER_SENSOR_DAY_SQL = f"""
WITH c AS ({CURRENT_ALERTS})
SELECT sensor_id, CAST(make_timestamp({sub(DATE_MS, "event_time")} * 1000) AS DATE) AS day,
       count(*) AS alerts,
       count(*) FILTER (WHERE lower({sub(STRIP, "severity")}) IN ('high', 'critical')) AS high
FROM c GROUP BY 1, 2
"""


def top_sensors_by_alerts(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` sensors by distinct alert ids, with their registered host names.

    The ranking is a top-k (``orderBy().limit()`` plans as a per-partition
    take-ordered followed by one small merge), and the host-name lookup joins
    only the ten winners.
    """
    counts = (
        _alerts(spark, folder).select("sensor_id", "alert_id").distinct().groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    winners = counts.orderBy(F.col("alerts").desc(), F.col("sensor_id").asc()).limit(top)
    hosts = _sensors(spark, folder).select("sensor_id", fold_text("hostname").alias("hostname"))
    ranked = winners.join(hosts, "sensor_id", "left")
    w = Window.orderBy(F.col("alerts").desc(), F.col("sensor_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "sensor_id", "hostname", "alerts"
    )


TOP_SENSORS_BY_ALERTS_SQL = f"""
WITH c AS (SELECT sensor_id, count(DISTINCT alert_id) AS alerts FROM alerts_raw GROUP BY sensor_id),
r AS (SELECT *, row_number() OVER (ORDER BY alerts DESC, sensor_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, r.sensor_id, lower({sub(STRIP, "s.hostname")}) AS hostname, alerts
FROM r LEFT JOIN sensors s USING (sensor_id) WHERE rank <= 10
"""


def top_rules_per_sensor(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """For every sensor, the ``top`` rules behind the most current alerts."""
    cur = current_alerts(_alerts(spark, folder).select("alert_id", "sensor_id", "rule_name", "ingest_ts", "batch_id"))
    counts = (
        cur.select("sensor_id", normalise_rule("rule_name").alias("rule"))
        .filter(F.col("rule").isNotNull())
        .groupBy("sensor_id", "rule")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    w = Window.partitionBy("sensor_id").orderBy(F.col("alerts").desc(), F.col("rule").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("sensor_id", "rank", "rule", "alerts")
    )


TOP_RULES_PER_SENSOR_SQL = f"""
WITH c AS ({CURRENT_ALERTS}),
n AS (SELECT sensor_id, {sub(RULE, "rule_name")} AS rule, count(*) AS alerts FROM c
      WHERE {sub(RULE, "rule_name")} IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY alerts DESC, rule) AS rank FROM n)
SELECT sensor_id, CAST(rank AS INTEGER) AS rank, rule, alerts FROM r WHERE rank <= 3
"""


def alert_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current alerts per normalised tag; a tag repeated in one list counts once."""
    cur = current_alerts(_alerts(spark, folder).select("alert_id", "tags", "ingest_ts", "batch_id"))
    return (
        cur.select(F.explode(normalise_tags("tags")).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )


ALERT_TAG_COUNTS_SQL = f"""
WITH c AS ({CURRENT_ALERTS}),
t AS (SELECT DISTINCT alert_id, lower({sub(STRIP, "tag")}) AS tag FROM c, unnest(tags) AS u(tag))
SELECT tag, count(*) AS alerts FROM t WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag
"""


def shared_source_ips(spark: SparkSession, folder: str, min_sensors: int = 3) -> DataFrame:
    """Source addresses reported by at least ``min_sensors`` distinct sensors."""
    a = _alerts(spark, folder).select(strip_address("src_ip").alias("src_ip"), "sensor_id", "alert_id", "ingest_ts")
    return (
        a.filter(F.col("src_ip").isNotNull())
        .groupBy("src_ip")
        .agg(
            F.count_distinct("sensor_id").alias("sensors"),
            F.count_distinct("alert_id").alias("alerts"),
            F.min("ingest_ts").alias("first_ingest"),
            F.max("ingest_ts").alias("last_ingest"),
        )
        .filter(F.col("sensors") >= min_sensors)
    )


SHARED_SOURCE_IPS_SQL = f"""
WITH a AS (SELECT nullif({sub(STRIP, "src_ip")}, '') AS src_ip, sensor_id, alert_id, ingest_ts FROM alerts_raw)
SELECT src_ip, count(DISTINCT sensor_id) AS sensors, count(DISTINCT alert_id) AS alerts,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM a WHERE src_ip IS NOT NULL GROUP BY src_ip HAVING count(DISTINCT sensor_id) >= 3
"""


def message_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Message sizes per sensor in code points and UTF-8 bytes, over current alerts."""
    cur = current_alerts(_alerts(spark, folder).select("alert_id", "sensor_id", "message", "ingest_ts", "batch_id"))
    return cur.groupBy("sensor_id").agg(
        F.count("message").alias("messages"),
        F.max(F.char_length("message")).cast("bigint").alias("max_chars"),
        F.max(F.octet_length("message")).cast("bigint").alias("max_bytes"),
        F.avg(F.char_length("message")).alias("mean_chars"),
    )


MESSAGE_LENGTH_STATS_SQL = f"""
WITH c AS ({CURRENT_ALERTS})
SELECT sensor_id, count(message) AS messages, CAST(max(length(message)) AS BIGINT) AS max_chars,
       CAST(max(octet_length(encode(message))) AS BIGINT) AS max_bytes, avg(length(message)) AS mean_chars
FROM c GROUP BY sensor_id
"""


def alerts_by_site_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Current alerts by the sensor's site and normalised severity (NULLs are groups)."""
    cur = current_alerts(_alerts(spark, folder).select("alert_id", "sensor_id", "severity", "ingest_ts", "batch_id"))
    sites = _sensors(spark, folder).select("sensor_id", "site")
    return (
        cur.select("sensor_id", normalise_severity("severity").alias("severity")).join(sites, "sensor_id", "left"
        )
        .groupBy("site", "severity")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )


ALERTS_BY_SITE_SEVERITY_SQL = f"""
WITH c AS ({CURRENT_ALERTS})
SELECT s.site, {sub(SEVERITY, "c.severity")} AS severity, count(*) AS alerts
FROM c LEFT JOIN sensors s USING (sensor_id) GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Places


def alert_geo_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current alerts with a valid location per one-degree cell, for a map layer."""
    cur = current_alerts(_alerts(spark, folder).select("alert_id", "sensor_id", "location", "ingest_ts", "batch_id"))
    pts = cur.select("sensor_id", point_lat("location").alias("lat"), point_lon("location").alias("lon")).filter(
        F.col("lat").isNotNull()
    )
    return (
        pts.select(
            F.floor("lat").cast("int").alias("cell_lat"), F.floor("lon").cast("int").alias("cell_lon"), "sensor_id"
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("sensor_id").alias("sensors"))
    )


ALERT_GEO_GRID_COUNTS_SQL = f"""
WITH c AS ({CURRENT_ALERTS}),
p AS (SELECT sensor_id, {sub(POINT_LAT_RAW, "location")} AS lat, {sub(POINT_LON_RAW, "location")} AS lon
      FROM c WHERE {sub(POINT_OK, "location")})
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon,
       count(*) AS alerts, count(DISTINCT sensor_id) AS sensors
FROM p GROUP BY 1, 2
"""


def sensor_location_drift(spark: SparkSession, folder: str, max_km: float = 50.0) -> DataFrame:
    """Current alerts located more than ``max_km`` from their sensor's registered position."""
    cur = current_alerts(_alerts(spark, folder).select("alert_id", "sensor_id", "location", "ingest_ts", "batch_id"))
    pts = cur.select("alert_id", "sensor_id", point_lat("location").alias("lat"), point_lon("location").alias("lon"))
    pts = pts.filter(F.col("lat").isNotNull())
    pos = (
        _sensors(spark, folder)
        .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("sensor_id", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    )
    return (
        pts.join(pos, "sensor_id")
        .select("alert_id", "sensor_id", haversine_km("lat", "lon", "s_lat", "s_lon").alias("distance_km"))
        .filter(F.col("distance_km") > max_km)
    )


SENSOR_LOCATION_DRIFT_SQL = f"""
WITH c AS ({CURRENT_ALERTS}),
p AS (SELECT alert_id, sensor_id, {sub(POINT_LAT_RAW, "location")} AS lat, {sub(POINT_LON_RAW, "location")} AS lon
      FROM c WHERE {sub(POINT_OK, "location")}),
d AS (SELECT alert_id, sensor_id,
        2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(s.lat - p.lat) / 2), 2)
          + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2)))) AS distance_km
      FROM p JOIN sensors s USING (sensor_id) WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL)
SELECT * FROM d WHERE distance_km > 50
"""


# ---------------------------------------------------------------------------
# Sensor register checks


def orphan_sensor_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Current alerts from sensor ids missing from the register, per sensor id."""
    cur = current_alerts(_alerts(spark, folder).select("alert_id", "sensor_id", "ingest_ts", "batch_id"))
    known = _sensors(spark, folder).select("sensor_id")
    return (
        cur.join(known, "sensor_id", "left_anti")
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.min("ingest_ts").alias("first_ingest"),
            F.max("ingest_ts").alias("last_ingest"),
        )
    )


ORPHAN_SENSOR_ALERTS_SQL = f"""
WITH c AS ({CURRENT_ALERTS})
SELECT sensor_id, count(*) AS alerts, min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM c WHERE sensor_id NOT IN (SELECT sensor_id FROM sensors) GROUP BY sensor_id
"""


def inactive_sensor_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Current alerts raised by sensors registered as retired, per sensor."""
    cur = current_alerts(_alerts(spark, folder).select("alert_id", "sensor_id", "ingest_ts", "batch_id"))
    retired = (
        _sensors(spark, folder).filter(~F.col("active")).select("sensor_id", fold_text("hostname").alias("hostname"))
    )
    return (
        cur.join(retired, "sensor_id")
        .groupBy("sensor_id", "hostname")
        .agg(F.count(F.lit(1)).alias("alerts"), F.max("ingest_ts").alias("last_ingest"))
    )


INACTIVE_SENSOR_ALERTS_SQL = f"""
WITH c AS ({CURRENT_ALERTS})
SELECT c.sensor_id, lower({sub(STRIP, "s.hostname")}) AS hostname, count(*) AS alerts, max(ingest_ts) AS last_ingest
FROM c JOIN sensors s USING (sensor_id) WHERE NOT s.active GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Times: silences and bursts


def sensor_silence_gaps(spark: SparkSession, folder: str, min_gap_hours: int = 6) -> DataFrame:
    """Periods longer than ``min_gap_hours`` in which a sensor delivered no rows.

    Two arrival times in the same ``min_gap_hours``-wide bucket are less than
    the threshold apart, so a long gap always separates the last arrival of
    one non-empty bucket from the first of the next. The job keeps only the
    earliest and latest arrival per (sensor, bucket) — a partial aggregation —
    and walks those few rows per sensor in order.
    """
    bucket_us = min_gap_hours * 3600 * 1_000_000
    a = _alerts(spark, folder).select("sensor_id", F.unix_micros("ingest_ts").alias("us"))
    buckets = (
        a.groupBy("sensor_id", floor_div("us", bucket_us).alias("bucket"))
        .agg(F.min("us").alias("lo"), F.max("us").alias("hi"))
    )
    w = Window.partitionBy("sensor_id").orderBy("bucket")
    gaps = buckets.withColumn("prev_hi", F.lag("hi").over(w)).filter(
        F.col("lo") - F.col("prev_hi") > bucket_us
    )
    return gaps.select(
        "sensor_id",
        F.timestamp_micros("prev_hi").alias("gap_start"),
        F.timestamp_micros("lo").alias("gap_end"),
        floor_div("lo - prev_hi", 1_000_000).alias("gap_s"),
    )


SENSOR_SILENCE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT sensor_id, ingest_ts FROM alerts_raw),
g AS (SELECT sensor_id, lag(ingest_ts) OVER (PARTITION BY sensor_id ORDER BY ingest_ts) AS gap_start,
             ingest_ts AS gap_end FROM t)
SELECT sensor_id, gap_start, gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_s
FROM g WHERE epoch_us(gap_end) - epoch_us(gap_start) > 21600000000
"""


def alert_burst_sessions(spark: SparkSession, folder: str, pause_ms: int = 300_000) -> DataFrame:
    """Bursts of each sensor's current alerts: a pause over ``pause_ms`` starts a new one.

    Event times in one ``pause_ms``-wide bucket are never more than the pause
    apart, so only the gaps between consecutive non-empty buckets can split a
    burst. The job aggregates (sensor, bucket) to first time, last time and
    count, numbers the bursts with a running sum over those bucket rows, and
    totals each burst.
    """
    cur = current_alerts(_alerts(spark, folder).select("alert_id", "sensor_id", "event_time", "ingest_ts", "batch_id"))
    t = cur.select("sensor_id", date_millis("event_time").alias("ms")).filter(F.col("ms").isNotNull())
    buckets = (
        t.groupBy("sensor_id", floor_div("ms", pause_ms).alias("bucket"))
        .agg(F.min("ms").alias("lo"), F.max("ms").alias("hi"), F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("sensor_id").orderBy("bucket")
    starts = buckets.withColumn(
        "_new", F.coalesce((F.col("lo") - F.lag("hi").over(w) > pause_ms).cast("int"), F.lit(1))
    ).withColumn("session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("sensor_id", "session").agg(
        F.min("lo").alias("session_start"), F.max("hi").alias("session_end"), F.sum("n").alias("alerts")
    ).select("sensor_id", "session_start", "session_end", "alerts")


ALERT_BURST_SESSIONS_SQL = f"""
WITH c AS ({CURRENT_ALERTS}),
t AS (SELECT sensor_id, {sub(DATE_MS, "event_time")} AS ms FROM c),
v AS (SELECT sensor_id, ms, lag(ms) OVER (PARTITION BY sensor_id ORDER BY ms) AS prev FROM t WHERE ms IS NOT NULL),
s AS (SELECT sensor_id, ms, sum(CASE WHEN prev IS NULL OR ms - prev > 300000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY sensor_id ORDER BY ms ROWS UNBOUNDED PRECEDING) AS session FROM v)
SELECT sensor_id, min(ms) AS session_start, max(ms) AS session_end, count(*) AS alerts
FROM s GROUP BY sensor_id, session
"""


CLEAN_ALERT_FIELDS_SQL = f"""
SELECT alert_id, ingest_ts, {sub(RULE, "rule_name")} AS rule, {sub(SEVERITY, "severity")} AS severity,
       CASE WHEN tags IS NULL THEN NULL ELSE
         list_sort(list_distinct(list_filter(list_transform(tags, lambda t: lower({sub(STRIP, "t")})),
                                              lambda t: t IS NOT NULL AND t <> ''))) END AS tags,
       nullif({sub(STRIP, "message")}, '') AS message
FROM alerts_raw
"""


def sensor_coverage_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and UTC arrival day: active registered sensors, those that delivered rows, and the share.

    A site whose active sensors stay silent for a day is a blind spot. The
    feed is reduced to distinct (sensor, day) pairs with a partial
    aggregation before the small register join; sensors missing from the
    register are not counted. ``reporting`` counts active sensors only, so
    ``coverage`` is at most 1.
    """
    days = (
        _alerts(spark, folder)
        .select("sensor_id", millis_to_date(F.unix_millis("ingest_ts")).alias("day"))
        .distinct()
    )
    register = _sensors(spark, folder).select("sensor_id", "site", "active")
    active = register.filter(F.col("active")).groupBy("site").agg(F.count(F.lit(1)).alias("active_sensors"))
    reporting = (
        days.join(register.filter(F.col("active")), "sensor_id")
        .groupBy("site", "day")
        .agg(F.count(F.lit(1)).alias("reporting"))
    )
    site_days = days.join(register, "sensor_id").select("site", "day").distinct()
    return (
        site_days.join(active, "site", "left")
        .join(reporting, ["site", "day"], "left")
        .select(
            "site",
            "day",
            F.coalesce("active_sensors", F.lit(0)).cast("bigint").alias("active_sensors"),
            F.coalesce("reporting", F.lit(0)).cast("bigint").alias("reporting"),
            F.when(F.col("active_sensors") > 0, F.coalesce("reporting", F.lit(0)) / F.col("active_sensors")).alias(
                "coverage"
            ),
        )
    )


SENSOR_COVERAGE_BY_SITE_SQL = """
WITH d AS (SELECT DISTINCT sensor_id, CAST(timezone('UTC', ingest_ts) AS DATE) AS day FROM alerts_raw),
sd AS (SELECT DISTINCT s.site, d.day FROM d JOIN sensors s USING (sensor_id)),
a AS (SELECT site, count(*) AS active_sensors FROM sensors WHERE active GROUP BY site),
r AS (SELECT s.site, d.day, count(*) AS reporting FROM d JOIN sensors s USING (sensor_id) WHERE s.active GROUP BY 1, 2)
SELECT sd.site, sd.day, coalesce(a.active_sensors, 0) AS active_sensors, coalesce(r.reporting, 0) AS reporting,
       CASE WHEN a.active_sensors > 0 THEN coalesce(r.reporting, 0) / a.active_sensors END AS coverage
FROM sd LEFT JOIN a USING (site) LEFT JOIN r USING (site, day)
"""


def alert_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version (status, severity, score) of each alert and the interval during which it was current.

    Of versions that arrived at the same time the greatest by score, status and
    severity counts. Redeliveries of the current version add nothing.
    """
    version = F.struct("score", "status", normalise_severity("severity").alias("severity"))
    at = _alerts(spark, folder).groupBy("alert_id", "ingest_ts").agg(F.max(version).alias("v"))
    order = Window.partitionBy("alert_id").orderBy("ingest_ts")
    before = F.lag("v").over(order)
    changed = at.withColumn("new", before.isNull() | ~before.eqNullSafe(F.col("v"))).filter("new")
    return changed.select(
        "alert_id",
        F.row_number().over(order).cast("bigint").alias("version"),
        "v.status",
        "v.severity",
        "v.score",
        F.col("ingest_ts").alias("valid_from"),
        F.lead("ingest_ts").over(order).alias("valid_to"),
    )


ALERT_VERSION_HISTORY_SQL = f"""
WITH a AS (SELECT alert_id, ingest_ts, status, {sub(SEVERITY, "severity")} AS severity, score FROM alerts_raw),
o AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY alert_id, ingest_ts
        ORDER BY score DESC NULLS LAST, status DESC NULLS LAST, severity DESC NULLS LAST) = 1),
c AS (SELECT *, row_number() OVER w AS n, lag(status) OVER w AS s, lag(severity) OVER w AS v, lag(score) OVER w AS p
      FROM o WINDOW w AS (PARTITION BY alert_id ORDER BY ingest_ts))
SELECT alert_id, row_number() OVER w AS version, status, severity, score, ingest_ts AS valid_from,
       lead(ingest_ts) OVER w AS valid_to
FROM c WHERE n = 1 OR status IS DISTINCT FROM s OR severity IS DISTINCT FROM v OR score IS DISTINCT FROM p
WINDOW w AS (PARTITION BY alert_id ORDER BY ingest_ts)
"""
