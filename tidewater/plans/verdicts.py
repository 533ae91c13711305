"""Reports that join the alert feed with analyst verdicts.

A verdict row is well formed when its declared non-nullable fields are
present; an alert's latest verdict is its well-formed row with the greatest
``enriched_at``. Both sides are reduced to one row per ``alert_id`` with a
pre-shuffle window limit, and the join that follows reuses that hash
partitioning on ``alert_id`` instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import fold_text, normalise_rule, normalise_severity
from tidewater.operators.current import current_alerts, latest_verdicts, well_formed_verdicts
from tidewater.plans.sql_parts import CURRENT_ALERTS, LATEST_VERDICTS, RULE, SEVERITY, STRIP, WELL_FORMED_VERDICTS, sub
from tidewater.operators.quantiles import lower_quantile
from tidewater.operators.staging import materialize
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table


def _alerts(spark, folder):
    return read_table(spark, folder, "alerts_raw")


def _verdicts(spark, folder):
    return read_table(spark, folder, "alert_verdicts")


def alerts_with_latest_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Every current alert with its most recent well-formed verdict, if any."""
    cur = current_alerts(_alerts(spark, folder).select("alert_id", "sensor_id", "severity", "ingest_ts", "batch_id"))
    lv = latest_verdicts(_verdicts(spark, folder)).select(
        "alert_id", fold_text("verdict").alias("verdict"), "is_threat", "enriched_at"
    )
    return cur.select("alert_id", "sensor_id", normalise_severity("severity").alias("severity")).join(
        lv, "alert_id", "left"
    )


ALERTS_WITH_LATEST_VERDICT_SQL = f"""
WITH c AS ({CURRENT_ALERTS}), v AS ({LATEST_VERDICTS})
SELECT c.alert_id, c.sensor_id, {sub(SEVERITY, "c.severity")} AS severity,
       lower({sub(STRIP, "v.verdict")}) AS verdict, v.is_threat, v.enriched_at
FROM c LEFT JOIN v USING (alert_id)
"""


def conflicting_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts whose well-formed verdicts disagree, with the distinct verdicts and row count."""
    v = well_formed_verdicts(_verdicts(spark, folder)).select("alert_id", fold_text("verdict").alias("verdict"))
    return (
        v.groupBy("alert_id")
        .agg(F.array_sort(F.collect_set("verdict")).alias("verdicts"), F.count(F.lit(1)).alias("rows"))
        .filter(F.size("verdicts") >= 2)
    )


CONFLICTING_VERDICTS_SQL = f"""
WITH v AS (SELECT alert_id, lower({sub(STRIP, "verdict")}) AS verdict FROM ({WELL_FORMED_VERDICTS}))
SELECT alert_id, list_sort(list_distinct(list(verdict))) AS verdicts, count(*) AS rows
FROM v GROUP BY alert_id HAVING count(DISTINCT verdict) >= 2
"""


def threat_rate_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised rule, the share of judged current alerts that were real threats."""
    cur = current_alerts(_alerts(spark, folder).select("alert_id", "rule_name", "ingest_ts", "batch_id"))
    lv = latest_verdicts(_verdicts(spark, folder)).select("alert_id", "is_threat")
    return (
        cur.select("alert_id", normalise_rule("rule_name").alias("rule"))
        .join(lv, "alert_id")
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("judged"), F.count(F.when(F.col("is_threat"), 1)).alias("threats"))
        .withColumn("rate", F.col("threats") / F.col("judged"))
    )


THREAT_RATE_BY_RULE_SQL = f"""
WITH c AS ({CURRENT_ALERTS}), v AS ({LATEST_VERDICTS})
SELECT {sub(RULE, "c.rule_name")} AS rule, count(*) AS judged, count(*) FILTER (WHERE v.is_threat) AS threats,
       count(*) FILTER (WHERE v.is_threat) / count(*) AS rate
FROM c JOIN v USING (alert_id) GROUP BY 1
"""


def verdict_latency_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Wait from an alert's first arrival to its first well-formed verdict, by severity.

    ``median_s`` is the lower median: the smallest latency with at least half
    of the group's values at or below it. It is selected exactly by a
    distributed sort (:func:`tidewater.operators.quantiles.lower_quantile`),
    so a severity holding most alerts is never gathered in one task.
    """
    a = _alerts(spark, folder)
    arrival = a.groupBy("alert_id").agg(F.min("ingest_ts").alias("arrival"))
    sev = current_alerts(a.select("alert_id", "severity", "ingest_ts", "batch_id")).select(
        "alert_id", normalise_severity("severity").alias("severity")
    )
    first = (
        well_formed_verdicts(_verdicts(spark, folder)).groupBy("alert_id").agg(F.min("enriched_at").alias("first_verdict"))
    )
    lat = (
        arrival.join(sev, "alert_id")
        .join(first, "alert_id")
        .select(
            "alert_id",
            "severity",
            ((F.unix_micros("first_verdict") - F.unix_micros("arrival")) / 1e6).alias("latency_s"),
        )
    )
    lat = materialize(lat, fresh_dir(spark, "latency") + "/rows")
    medians = lower_quantile(lat, "severity", "latency_s", "alert_id", 0.5, fresh_dir(spark, "latency-median"))
    maxima = lat.groupBy("severity").agg(F.max("latency_s").alias("max_s"))
    joined = medians.join(maxima, medians["severity"].eqNullSafe(maxima["severity"]))
    return joined.select(
        medians["severity"], F.col("n").alias("alerts"), F.col("quantile").alias("median_s"), "max_s"
    )


VERDICT_LATENCY_BY_SEVERITY_SQL = f"""
WITH arr AS (SELECT alert_id, min(ingest_ts) AS arrival FROM alerts_raw GROUP BY alert_id),
c AS ({CURRENT_ALERTS}),
f AS (SELECT alert_id, min(enriched_at) AS fv FROM ({WELL_FORMED_VERDICTS}) GROUP BY alert_id),
l AS (SELECT {sub(SEVERITY, "c.severity")} AS severity, (epoch_us(f.fv) - epoch_us(arr.arrival)) / 1e6 AS latency_s
      FROM arr JOIN c USING (alert_id) JOIN f USING (alert_id))
SELECT severity, count(*) AS alerts, quantile_disc(latency_s, 0.5) AS median_s, max(latency_s) AS max_s
FROM l GROUP BY severity
"""
