"""Publish current alerts together with what is known about their sensor and verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.catalog import append_table
from tidewater.operators.current import current_alerts, latest_verdicts
from tidewater.operators.index import IndexMapping, document_schema, publish, read_documents, rejected
from tidewater.operators.staging import stage
from tidewater.plans.sql_parts import CURRENT_ALERTS, DATE_MS, LATEST_VERDICTS, POINT_LAT_RAW, POINT_LON_RAW, POINT_OK, sub
from tidewater.session import fresh_dir, fresh_name
from tidewater.sources.tables import read_table

ENRICHED = IndexMapping("alerts-enriched", ("event_time",), ("location",))


def enriched_alerts(alerts: DataFrame, sensors: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Current alerts with their sensor's host name and site and their latest well-formed verdict, null where there is none."""
    columns = ["alert_id", "sensor_id", "severity", "event_time", "location", "src_ip"]
    current = current_alerts(alerts.select(*columns, "ingest_ts", "batch_id")).select(*columns)
    judged = latest_verdicts(verdicts).select("alert_id", "verdict", "is_threat", "enriched_at")
    return current.join(sensors.select("sensor_id", "hostname", "site"), "sensor_id", "left").join(
        judged, "alert_id", "left"
    ).select(*columns, "hostname", "site", "verdict", "is_threat", "enriched_at")


def publish_enriched_alerts(
    spark: SparkSession, folder: str, target: str | None = None, table: str | None = None
) -> DataFrame:
    """Enrich current alerts, stage them, append them to a catalog table and publish them to an index; read its documents back.

    Alerts whose event time or location the index would refuse go to its
    quarantine instead, and not to the table. The table is created if absent.
    """
    root = target.rstrip("/") if target else fresh_dir(spark, "enriched")
    tables = (read_table(spark, folder, name) for name in ("alerts_raw", "sensors", "alert_verdicts"))
    staged = stage(enriched_alerts(*tables), f"{root}/staged")
    append_table(staged.filter(~rejected(ENRICHED)), table or fresh_name("alerts_enriched"), None if table else f"{root}/table")
    index_path, _ = publish(staged, ENRICHED, f"{root}/indexes", f"{root}/quarantine")
    return read_documents(spark, index_path, document_schema(staged, ENRICHED))


PUBLISH_ENRICHED_ALERTS_SQL = f"""
SELECT a.alert_id, a.sensor_id, a.severity, {sub(DATE_MS, "a.event_time")} AS event_time,
       CASE WHEN a.location IS NOT NULL THEN
         CAST(CAST({sub(POINT_LAT_RAW, "a.location")} AS DECIMAL(9, 6)) AS VARCHAR) || ',' ||
         CAST(CAST({sub(POINT_LON_RAW, "a.location")} AS DECIMAL(9, 6)) AS VARCHAR) END AS location,
       a.src_ip, s.hostname, s.site, v.verdict, v.is_threat, v.enriched_at
FROM ({CURRENT_ALERTS}) a LEFT JOIN sensors s USING (sensor_id) LEFT JOIN ({LATEST_VERDICTS}) v USING (alert_id)
WHERE (a.event_time IS NULL OR {sub(DATE_MS, "a.event_time")} IS NOT NULL)
  AND (a.location IS NULL OR coalesce({sub(POINT_OK, "a.location")}, false))
"""
