"""Indexes that follow their sources: enriched alerts, and one index per day. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from tidewater.operators import fsutil
from tidewater.operators.index import IndexMapping
from tidewater.operators.running import totals_before
from tidewater.operators.staging import materialize
from tidewater.plans import refresh
from tidewater.plans.refresh import EnrichedIndex

ALERTS = "alert_id bigint, ingest_ts timestamp, score double, batch_id bigint"
VERDICTS = "alert_id bigint, verdict string, is_threat boolean, enriched_at timestamp, hit_count int, confidence double, analyst string, batch_id bigint"


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc)


def verdict(alert_id, hour, batch, name="benign"):
    return (alert_id, name, name == "threat", None if hour is None else at(hour), 1, 0.5, "ana", batch)


def test_refresh_writes_only_what_changed(spark, scratch):
    path = os.path.join(scratch, f"enriched-{uuid.uuid4().hex[:8]}")
    alerts = [(1, at(1), 0.1, 1), (2, at(1), float("nan"), 1), (2, at(1), float("nan"), 1), (3, at(1), 0.3, 1)]
    verdicts = [verdict(1, 2, 10), verdict(9, 2, 10), verdict(3, None, 10)]

    def refresh():
        frames = spark.createDataFrame(alerts, ALERTS), spark.createDataFrame(verdicts, VERDICTS)
        index = EnrichedIndex(*frames, path)
        return {r["alert_id"]: r["change"] for r in index.refresh().collect()}, index.documents

    assert refresh()[0] == {1: "new", 2: "new", 3: "new"}
    assert refresh()[0] == {}
    old = set(fsutil.list_names(spark, f"{path}/documents"))
    alerts += [(9, at(3), 0.9, 2), (2, at(0), 0.2, 2), (3, at(3), 0.4, 2)]  # 9 had its verdict before; 2 sends an older row
    verdicts += [verdict(1, 4, 11, "threat"), verdict(3, 4, 11), verdict(8, 4, 11)]
    # As if the run before had stopped after writing the documents: they are not written again.
    record = fsutil.read_text(spark, f"{path}/taken.json")
    assert refresh()[0] == {9: "new", 1: "verdict", 3: "both"}
    fsutil.write_text(spark, f"{path}/taken.json", record)
    found, documents = refresh()
    assert found == {} and old < set(fsutil.list_names(spark, f"{path}/documents"))
    held = {r["alert_id"]: (r["score"], r["verdict"]) for r in documents.read().collect()}
    assert held == {1: (0.1, "threat"), 2: (None, None), 3: (0.4, "benign"), 9: (0.9, "benign")}


def test_refresh_takes_odd_rows_as_they_come(spark, scratch):
    path = os.path.join(scratch, f"enriched-{uuid.uuid4().hex[:8]}")
    alerts = [(None, at(1), 0.1, 1), (1, None, 0.1, 1), (2, at(1), 0.2, 1), (3, at(1), 0.3, 1), (4, at(1), 0.4, None)]
    verdicts = [verdict(None, 2, 10), verdict(2, 2, 10), verdict(2, 2, 10), verdict(3, 2, None)]

    def refresh():
        index = EnrichedIndex(spark.createDataFrame(alerts, ALERTS), spark.createDataFrame(verdicts, VERDICTS), path)
        found = index.refresh().select("alert_id", "change", F.hour("enriched_at")).collect()
        return sorted((tuple(r) for r in found), key=str), index.documents

    assert refresh()[0] == [(1, "new", None), (2, "new", 2), (3, "new", None), (None, "new", None)]
    alerts += [(None, at(2), 0.5, 2), (1, None, 0.6, 2), (2, at(2), 0.7, 2), (2, at(2), 0.7, 2)]
    verdicts += [verdict(3, None, 11)]  # not well-formed
    found, documents = refresh()
    assert found == [(1, "new", None), (2, "alert", 2), (None, "new", None)]  # without an id or a time, a document can't be told to be the same
    assert {r["alert_id"] for r in documents.read().collect()} == {None, 1, 2, 3}
    assert refresh()[0] == []


def test_refresh_reads_documents_once_and_only_touched_ones(spark, scratch, monkeypatch):
    path, plans = os.path.join(scratch, f"enriched-{uuid.uuid4().hex[:8]}"), []

    def kept(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df, path)

    monkeypatch.setattr(refresh, "materialize", kept)
    for load in (1, 2):
        alerts = spark.createDataFrame([(1, at(1), 0.1, 1), (2, at(load), 0.2, load)], ALERTS)
        found = EnrichedIndex(alerts, spark.createDataFrame([verdict(1, 2, 10)], VERDICTS), path).refresh()
    assert [r["change"] for r in found.collect()] == ["alert"]
    lines = plans[-1].splitlines()
    assert len([line for line in lines if line.endswith(" json")]) == 1
    scan = next(i for i, line in enumerate(lines) if line.endswith(" json"))
    assert "LeftSemi" in next(line for line in reversed(lines[:scan]) if "Join" in line or "Window" in line)  # before a row per key is picked


def test_totals_before_sum_all_earlier_points(spark):
    changes = [("a", t, n) for t, n in [(-5, 1), (3, 2), (3, 4), (9, -1), (10, 0), (40, 7)]] + [("b", 3, 1), ("", 0, 5)]
    found = totals_before(spark.createDataFrame(changes, "k string, t bigint, n bigint"), "k", "t", ["n"], 10)
    want = {(k, t): sum(m for j, s, m in changes if j == k and s < t) for k, t, _ in changes}
    assert {(r["k"], r["t"]): r["n"] for r in found.collect()} == want
