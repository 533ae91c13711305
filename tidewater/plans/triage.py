"""What came before and after an alert: its context on arrival, and the rules that follow each other.

Both jobs look at periods of one source or one rule, and a busy one may hold a
large share of all alerts. Neither job pairs alerts with each other: they work
on sums and on first and last times per time slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import date_millis
from tidewater.functions.text import normalise_rule, strip_address, strip_space
from tidewater.operators.current import current_alerts, well_formed_verdicts
from tidewater.operators.running import totals_before
from tidewater.operators.staging import materialize
from tidewater.plans.sql_parts import CURRENT_ALERTS, DATE_MS, RULE, STRIP, WELL_FORMED_VERDICTS, sub
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table

HOUR_MS = 3600 * 1000
HOUR_US = HOUR_MS * 1000


def first_arrivals(alerts: DataFrame) -> DataFrame:
    """One row per alert, as it first arrived: ``alert_id``, ``arrived``, ``us`` (the same in microseconds), ``sensor_id``, ``source``, ``rule``.

    Rows that arrived together are ordered by sensor, address and rule, null first. A missing rule is ''.
    """
    first = F.min(F.struct("ingest_ts", "sensor_id", "src_ip", normalise_rule("rule_name").alias("rule")))
    return alerts.groupBy("alert_id").agg(first.alias("first")).select(
        "alert_id",
        F.col("first.ingest_ts").alias("arrived"),
        F.unix_micros("first.ingest_ts").alias("us"),
        "first.sensor_id",
        F.coalesce(strip_space("first.src_ip"), F.lit("")).alias("source"),
        F.coalesce("first.rule", F.lit("")).alias("rule"),
    )


def _source_changes(first: DataFrame, window_us: int) -> DataFrame:
    """When the alerts and the sensors counted for a source go up and down: up at an arrival, down ``window_us`` later."""

    def step(at, alerts: int, sensors: int, asked: bool = False):
        return F.struct(at.alias("us"), F.lit(alerts).alias("source_alerts"), F.lit(sensors).alias("source_sensors"), F.lit(asked).alias("asked"))

    us = F.col("us")
    alerts = first.select("source", F.inline(F.array(step(us, 1, 0, asked=True), step(us + window_us, -1, 0))))
    # A sensor counts until it has been silent for a window. Such a pause never lies inside a slot of that width.
    slot = F.expr(f"us - pmod(us, {window_us})").alias("slot")
    spans = first.groupBy("source", "sensor_id", slot).agg(F.min("us").alias("lo"), F.max("us").alias("hi"))
    order = Window.partitionBy("source", "sensor_id").orderBy("slot")
    before, after = F.lag("hi").over(order), F.lead("lo").over(order)
    spans = spans.select(
        "source",
        F.when(before.isNull() | (F.col("lo") > before + window_us), F.col("lo")).alias("up"),
        F.when(after.isNull() | (after > F.col("hi") + window_us), F.col("hi") + window_us).alias("down"),
    )
    sensors = spans.select("source", F.inline(F.array(step(F.col("up"), 0, 1), step(F.col("down"), 0, -1))))
    return alerts.unionByName(sensors.filter(F.col("us").isNotNull()))


def _rule_changes(first: DataFrame, verdicts: DataFrame) -> DataFrame:
    """When the judged alerts and the threats of a rule go up, and every moment at which an alert asks for them."""
    judged = well_formed_verdicts(verdicts).groupBy("alert_id").agg(
        F.unix_micros(F.min("enriched_at")).alias("judged"),
        F.unix_micros(F.min(F.when(F.col("is_threat"), F.col("enriched_at")))).alias("threat"),
    )
    both = first.select("alert_id", "rule", "us").join(judged, "alert_id")

    def up(since: str, judged: int, threats: int):
        at = F.when(F.col(since).isNotNull(), F.greatest("us", since))
        return F.struct(at.alias("us"), F.lit(judged).alias("rule_judged"), F.lit(threats).alias("rule_threats"), F.lit(False).alias("asked"))

    ups = both.select("rule", F.inline(F.array(up("judged", 1, 0), up("threat", 0, 1)))).filter(F.col("us").isNotNull())
    asked = first.select("rule", "us", F.lit(0).alias("rule_judged"), F.lit(0).alias("rule_threats"), F.lit(True).alias("asked"))
    return asked.unionByName(ups)


def alert_arrival_context(spark: SparkSession, folder: str, window_hours: int = 24) -> DataFrame:
    """What was known about every alert when it first arrived, so that it can be ranked for triage.

    ``source_alerts`` and ``source_sensors`` count the alerts that its source had raised in the
    ``window_hours`` before, and their sensors. ``rule_judged`` and ``rule_threats`` count the alerts of its rule
    that had a verdict by then, and those found to be threats. Rows and verdicts that come later never
    change a result, so the columns can train a model without leaking its answers.
    """
    alerts, verdicts = read_table(spark, folder, "alerts_raw"), read_table(spark, folder, "alert_verdicts")
    first = materialize(first_arrivals(alerts), f"{fresh_dir(spark, 'arrival-context')}/first")
    sources = totals_before(
        _source_changes(first, window_hours * HOUR_US), "source", "us", ["source_alerts", "source_sensors"], HOUR_US, "asked"
    )
    rules = totals_before(_rule_changes(first, verdicts), "rule", "us", ["rule_judged", "rule_threats"], HOUR_US, "asked")
    return first.join(sources, ["source", "us"]).join(rules, ["rule", "us"]).select(
        "alert_id", "arrived", "source_alerts", "source_sensors", "rule_judged", "rule_threats"
    )


ALERT_ARRIVAL_CONTEXT_SQL = f"""
WITH f AS (SELECT alert_id, ingest_ts AS arrived, sensor_id, {sub(STRIP, "src_ip")} AS source,
                  coalesce({sub(RULE, "rule_name")}, '') AS rule FROM alerts_raw
           QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY ingest_ts, sensor_id, src_ip, rule) = 1),
v AS (SELECT alert_id, min(enriched_at) AS judged, min(enriched_at) FILTER (WHERE is_threat) AS threat
      FROM ({WELL_FORMED_VERDICTS}) GROUP BY alert_id),
j AS (SELECT rule, arrived, judged, threat FROM f JOIN v USING (alert_id)),
s AS (SELECT f.alert_id, count(o.alert_id) AS source_alerts, count(DISTINCT o.sensor_id) AS source_sensors
      FROM f LEFT JOIN f o ON o.source = f.source AND o.arrived < f.arrived
        AND o.arrived >= f.arrived - INTERVAL 24 HOUR GROUP BY 1),
r AS (SELECT f.alert_id, count(j.judged) AS rule_judged, count(CASE WHEN j.threat < f.arrived THEN 1 END) AS rule_threats
      FROM f LEFT JOIN j ON j.rule = f.rule AND j.arrived < f.arrived AND j.judged < f.arrived GROUP BY 1)
SELECT alert_id, arrived, source_alerts, source_sensors, rule_judged, rule_threats
FROM f JOIN s USING (alert_id) JOIN r USING (alert_id)
"""


def rule_follow_ups(spark: SparkSession, folder: str, within_ms: int = HOUR_MS) -> DataFrame:
    """How often an alert of a rule is followed by another rule from the same source within ``within_ms``.

    Common pairs are typical steps of an attack. Time is cut into slots as wide as the period: an alert is
    followed by a rule if that rule's last alert in the same slot is later, or its first one in the next slot
    is near enough. So every alert meets each rule of its source once per slot, not each alert. The cleaned alerts
    are needed three times and therefore stored.
    """
    columns = ["alert_id", "event_time", "rule_name", "src_ip", "ingest_ts", "batch_id"]
    current = current_alerts(read_table(spark, folder, "alerts_raw").select(*columns))
    placed = current.select(
        strip_address("src_ip").alias("source"), normalise_rule("rule_name").alias("rule"), date_millis("event_time").alias("ms")
    ).dropna()
    slot = F.expr(f"ms - pmod(ms, {within_ms})")
    counted = placed.groupBy("source", "rule", "ms").agg(F.count(F.lit(1)).alias("n")).withColumn("slot", slot)
    counted = materialize(counted, f"{fresh_dir(spark, 'follow-ups')}/counted")
    spans = counted.groupBy("source", "slot", F.col("rule").alias("next_rule")).agg(F.min("ms").alias("first"), F.max("ms").alias("last"))
    here = F.struct("slot", F.col("last").alias("at"))
    ahead = F.struct((F.col("slot") - within_ms).alias("slot"), F.col("first").alias("at"))
    # Laid out by source and slot, the rows need no other shuffle for the join.
    reach = spans.select("source", "next_rule", F.inline(F.array(here, ahead))).repartition("source", "slot")
    earlier = F.lag("at").over(Window.partitionBy("source", "slot", "next_rule").orderBy("at"))
    reach = reach.withColumn("earlier", earlier)
    # An alert that the rule's last one in the slot follows isn't counted again for the first one in the next slot.
    follows = (F.col("at") > F.col("ms")) & (F.col("at") <= F.col("ms") + within_ms) & (F.col("earlier").isNull() | (F.col("earlier") <= F.col("ms")))
    followed = counted.join(reach, ["source", "slot"]).filter(follows).groupBy("rule", "next_rule").agg(F.sum("n").alias("followed"))
    return followed.join(counted.groupBy("rule").agg(F.sum("n").alias("alerts")), "rule").select(
        "rule", "next_rule", "followed", "alerts", (F.col("followed") / F.col("alerts")).alias("share")
    )


RULE_FOLLOW_UPS_SQL = f"""
WITH c AS ({CURRENT_ALERTS}),
a AS (SELECT * FROM (SELECT alert_id, {sub(RULE, "rule_name")} AS rule, {sub(STRIP, "src_ip")} AS source,
                            {sub(DATE_MS, "event_time")} AS ms FROM c)
      WHERE rule IS NOT NULL AND source <> '' AND ms IS NOT NULL),
n AS (SELECT rule, count(*) AS alerts FROM a GROUP BY rule),
f AS (SELECT a.rule, b.rule AS next_rule, count(DISTINCT a.alert_id) AS followed
      FROM a JOIN a b ON b.source = a.source AND b.ms > a.ms AND b.ms <= a.ms + 3600000 GROUP BY 1, 2)
SELECT rule, next_rule, followed, alerts, followed / alerts AS share FROM f JOIN n USING (rule)
"""
