"""What came before and after an alert. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from tidewater.plans import triage

ALERTS = "alert_id bigint, event_time string, rule_name string, src_ip string, batch_id bigint"


def saved(scratch, **tables) -> str:
    folder = os.path.join(scratch, f"triage-{uuid.uuid4().hex[:8]}")
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_rules_that_follow_within_an_hour(spark, scratch):
    hour = 3600 * 1000
    rows = [
        (1, "0", "Scan", "a", 1),
        (2, "0", " scan ", "a ", 1),  # at the same time as 1: does not follow it
        (3, str(hour), "Login", "a", 1),  # an hour after both, in the next slot
        (4, str(2 * hour + 1), "login", "a", 1),  # too late by a millisecond
        (5, "-1", "login", "a", 1),
        (5, "-1", "login", "a", 1),  # redelivered
        (6, "5", "old name", "b", 1),
        (6, "5", "scan", "b", 2),  # a later version
        (7, "6", "scan", "b", 1),
        (8, "7", None, "b", 1),
        (9, "7", "  ", "b", 1),
        (10, None, "scan", "b", 1),
        (11, "no time", "scan", "b", 1),
        (12, "7", "scan", " ", 1),
        (13, "7", "scan", None, 1),
    ]

    def found(rows):
        alerts = spark.createDataFrame(rows, ALERTS).withColumn("ingest_ts", F.timestamp_seconds("batch_id"))
        pairs = triage.rule_follow_ups(spark, saved(scratch, alerts_raw=alerts)).collect()
        return {(r["rule"], r["next_rule"]): (r["followed"], r["alerts"], r["share"]) for r in pairs}

    assert found(rows) == {
        ("scan", "login"): (2, 4, 0.5),
        ("scan", "scan"): (1, 4, 0.25),
        ("login", "scan"): (1, 3, 1 / 3),
    }
    assert found(rows[7:]) == {("scan", "scan"): (1, 2, 0.5)}
    assert found(rows[9:]) == found([]) == {}


def test_follow_ups_clean_the_feed_once(spark, sf0001):
    found = triage.rule_follow_ups(spark, sf0001)
    assert not [name for name in found.inputFiles() if "alerts_raw" in name]


def at(second: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def context(spark, scratch, alerts, verdicts):
    """The context on arrival by alert id, from alerts (id, second, sensor, address, rule) and verdicts (id, second, threat, verdict)."""
    given = spark.createDataFrame(
        [(i, None if s is None else at(s), *others) for i, s, *others in alerts],
        "alert_id bigint, ingest_ts timestamp, sensor_id bigint, src_ip string, rule_name string",
    )
    judged = spark.createDataFrame(
        [(i, at(s), threat, verdict, 1, 0.5) for i, s, threat, verdict in verdicts],
        "alert_id bigint, enriched_at timestamp, is_threat boolean, verdict string, hit_count int, confidence double",
    )
    return triage.alert_arrival_context(spark, saved(scratch, alerts_raw=given, alert_verdicts=judged))


def test_context_on_arrival(spark, scratch):
    day = 24 * 3600
    alerts = [
        (1, 0, 7, "a", "Scan"),
        (1, 50, 8, "a", "login"),  # a later row changes nothing
        (2, 10, 7, " a", " scan "),
        (2, 10, 7, " a", " scan "),
        (3, 10, 8, "a", None),
        (4, day, 9, "a", "scan"),  # 1 is just near enough
        (5, day + 1, 9, "a", " "),  # 1 no longer counts
        (6, 20, 7, None, "scan"),
        (7, 30, None, None, None),
        (8, None, 7, "a", "scan"),
    ]
    verdicts = [(1, 5, False, "benign"), (1, 15, True, "threat"), (3, 20, True, "threat"), (2, 25, True, None), (8, 12, True, "threat"), (99, 1, True, "threat")]
    found = {r["alert_id"]: tuple(r)[2:] for r in context(spark, scratch, alerts, verdicts).collect()}
    assert found == {
        1: (0, 0, 0, 0),
        2: (1, 1, 1, 0),
        3: (1, 1, 0, 0),
        4: (3, 2, 2, 2),
        5: (3, 3, 1, 1),
        6: (0, 0, 2, 2),
        7: (1, 1, 1, 1),
    }
    assert context(spark, scratch, [], verdicts).collect() == []


def test_context_adds_up_changes_once(spark, scratch):
    found = context(spark, scratch, [(1, 0, 7, "a", "scan")], [(1, 5, True, "threat")])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and "Generate" not in plan  # the changes themselves; only their sums are read from here on
