"""Merges by key, repairs, republishing, cluster publishing and tree backups on made-up rows and files."""

from __future__ import annotations

import json
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from tidewater.operators import catalog, files, fsutil, index, merge, staging
from tidewater.operators.current import latest_per_key
from tidewater.plans.index import reconcile_alerts, upsert_documents


def _dir(scratch, label):
    return os.path.join(scratch, f"{label}-{uuid.uuid4().hex[:8]}")


def _stamps(root):
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(root) for n in names}


def test_a_merge_leaves_all_older_files_alone(spark, scratch):
    path = _dir(scratch, "merged")

    def merged(*rows):
        df = spark.createDataFrame(list(rows), "k bigint, v int, s string")
        return sorted(map(tuple, merge.merge_rows(df, path, "k", [F.col("v").desc()]).collect()), key=str)

    held = merged(*((i, 1, "a") for i in range(500)))
    before = _stamps(path)
    after = merged((7, 2, "b"), (8, 0, "older"), (None, 1, "null key"))
    assert set(after) - set(held) == {(7, 2, "b"), (None, 1, "null key")} and len(after) == 501
    assert before.items() <= _stamps(path).items()
    assert merged((7, 2, "b"), (7, 2, "a tie")) == merged((7, 2, "a tie"), (7, 2, "b"))


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_merges_and_repairs_in_any_order(spark, scratch, monkeypatch, fmt):
    monkeypatch.setattr(merge, "MOST_LAYERS", 3)
    path, schema, pick, held = _dir(scratch, "layers"), "k bigint, v int", random.Random(3), {}
    table = merge.KeyedTable(spark, path, spark.createDataFrame([], schema).schema, "k", [F.col("v").desc()], fmt)
    assert table.read().isEmpty()
    for turn in range(14):
        rows = [(pick.choice([None, *range(12)]), pick.randrange(100)) for _ in range(40 if turn == 0 else 4)]
        if turn % 4 == 2:
            wanted = {k: v for k, v in held.items() if k != pick.randrange(12)} | dict(rows)
            found = merge.reconcile_rows(spark.createDataFrame(list(wanted.items()), schema), path, "k", "v", _dir(scratch, "work"), fmt)
            states = {k: "missing" if k not in held else "surplus" if k not in wanted else "stale" for k in held | wanted if held.get(k) != wanted.get(k)}
            assert {r["k"]: r["state"] for r in found.collect()} == states
            held = wanted
        else:
            table.merge(spark.createDataFrame(rows, schema))
            for k, v in rows:
                held[k] = max(v, held.get(k, v))
        assert {r["k"]: r["v"] for r in table.read().collect()} == held and table.read().count() == len(held)
    assert len(os.listdir(path)) <= 5


def test_reconcile_repairs_and_then_finds_nothing(spark, scratch):
    path, schema = _dir(scratch, "held"), "k bigint, v int"
    merge.merge_rows(spark.createDataFrame([(1, 1), (2, 1), (3, 3)], schema), path, "k", [F.col("v").desc()])
    wanted = spark.createDataFrame([(2, 1), (3, 2), (4, 1)], schema)
    found = merge.reconcile_rows(wanted, path, "k", "v", _dir(scratch, "work")).select("k", "state", "held", "kept")
    assert sorted(map(tuple, found.collect())) == [(1, "surplus", 1, None), (3, "stale", 3, 2), (4, "missing", None, 1)]
    table = merge.KeyedTable(spark, path, wanted.schema, "k", [F.col("v").desc()])
    assert sorted(map(tuple, table.read().collect())) == [(2, 1), (3, 2), (4, 1)]
    assert merge.reconcile_rows(wanted, path, "k", "v", _dir(scratch, "work")).isEmpty()


def test_a_repair_shuffles_the_wanted_rows_once(spark, scratch, monkeypatch, capsys):
    plans, repair = [], merge.KeyedTable.repair

    def seen(table, rows, gone):
        rows.explain()
        plans.append(capsys.readouterr().out)
        repair(table, rows, gone)

    monkeypatch.setattr(merge.KeyedTable, "repair", seen)
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")  # as with more changes than fit in a broadcast
    try:
        rows = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "k bigint, v int")
        merge.reconcile_rows(latest_per_key(rows, "k", [F.col("v").desc()]), _dir(scratch, "once"), "k", "v", _dir(scratch, "work"))
    finally:
        spark.conf.set(broadcast, before)
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2]  # the wanted rows, and the changed keys


def test_replacing_keeps_what_another_process_wrote(spark, scratch):
    path = _dir(scratch, "foreign")
    spark.range(3).write.parquet(path)  # not written by the library
    staging.stage(spark.range(5), path)
    aside = [n for n in os.listdir(scratch) if n.startswith(f".{os.path.basename(path)}.old-")]
    assert len(aside) == 1 and spark.read.parquet(f"{scratch}/{aside[0]}").count() == 3
    staging.stage(spark.range(7), path)
    assert [n for n in os.listdir(scratch) if n.startswith(f".{os.path.basename(path)}.")] == aside


def test_republish_after_a_stop_publishes_once(spark, scratch, monkeypatch):
    base, mapping = _dir(scratch, "again"), index.IndexMapping("made-up", ("at",))
    rows = spark.createDataFrame([(1, "2026-01-01 00:00:00"), (2, "2026-01-02"), (3, "2026-02-30"), (2, "2026-01-02")], "id bigint, at string")
    docs, rejects = index.publish(rows, mapping, f"{base}/i", f"{base}/q")
    wider = index.IndexMapping("made-up", ("at",), date_patterns=("yyyy-MM-dd",))

    def stopped(*args, **kwargs):
        raise OSError("made-up stop before the quarantine is replaced")

    with monkeypatch.context() as m:
        m.setattr(index, "replace_folder", stopped)
        with pytest.raises(OSError):
            index.republish(spark, docs, rejects, wider, _dir(scratch, "work"))
    for left in (3, 1):
        assert index.republish(spark, docs, rejects, wider, _dir(scratch, "work")).count() == left
        assert sorted((r.id, r.at) for r in index.read_documents(spark, docs, index.document_schema(rows, wider)).collect()) == [
            (1, 1767225600000), (2, 1767312000000), (2, 1767312000000)]
    assert [(r.id, r.bad_cols) for r in spark.read.parquet(rejects).collect()] == [(3, ["at"])]


def test_append_refuses_rows_that_do_not_fit(spark, scratch):
    name = f"fits_{uuid.uuid4().hex[:8]}"
    catalog.append_table(spark.createDataFrame([(1, "a")], "k bigint, s string"), name, _dir(scratch, name))
    for schema, row in (("k bigint", (1,)), ("k string, s string", ("x", "a")), ("k bigint, s string, t int", (1, "a", 1))):
        with pytest.raises(Exception):
            catalog.append_table(spark.createDataFrame([row], schema), name)
    assert catalog.append_table(spark.createDataFrame([("a", 1)], "s string, k bigint"), name).count() == 2


def test_sync_makes_trees_equal(spark, scratch):
    source, target = _dir(scratch, "source"), _dir(scratch, "backup #1")
    # made-up trees: a file that becomes a folder, a folder that becomes a file, hidden and odd names
    for root, made in ((source, {"same": "1", "new/a b": "22", "swap/in": "3", "flat": "4", ".hid": "5"}),
                       (target, {"same": "1", "swap": "old", "flat/deep/x": "6", "gone/y": "7", ".hid": "other"})):
        for name, text in made.items():
            os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
            with open(f"{root}/{name}", "w") as f:
                f.write(text)
            os.utime(f"{root}/{name}", ns=(10**18, 10**18 + 123_000))
    os.makedirs(f"{source}/empty")
    untouched = os.stat(f"{target}/same").st_ino
    found = sorted(map(tuple, files.sync_tree(spark, source, target, _dir(scratch, "work")).collect()))
    assert found == [("/.hid", "updated", 1), ("/flat", "added", 1), ("/flat/deep/x", "deleted", 0), ("/gone/y", "deleted", 0),
                     ("/new/a b", "added", 2), ("/swap", "deleted", 0), ("/swap/in", "added", 1)]

    def tree(root):
        return sorted((os.path.relpath(d, root), sorted(dirs), sorted((n, open(f"{d}/{n}").read(), os.stat(f"{d}/{n}").st_mtime_ns) for n in names))
                      for d, dirs, names in os.walk(root))

    assert tree(source) == tree(target) and os.stat(f"{target}/same").st_ino == untouched
    assert files.sync_tree(spark, source, target, _dir(scratch, "work")).isEmpty()


def test_one_level_listing_of_nested_roots(spark, scratch):
    root = _dir(scratch, "nested")
    os.makedirs(f"{root}/a/b")
    requests = spark.createDataFrame([(1, "/"), (2, "/a/"), (3, "/a/b"), (4, "/no")], "request_id bigint, src_path string")
    found = files.preview_sources(spark, requests, _dir(scratch, "work"), base=root).select("request_id", "state", "path")
    assert sorted(map(tuple, found.collect())) == [(1, "listed", "/a"), (2, "listed", "/a/b"), (3, "empty", None), (4, "missing", None)]


def test_documents_take_less_space_than_their_text(spark, scratch):
    rows = spark.range(0, 20_000, 1, 2).selectExpr("id AS alert_id", "timestamp_seconds(id) AS ingest_ts", "concat('made-up message ', id) AS message")
    text = rows.select(F.sum(F.octet_length(index.document_json(rows)))).first()[0]
    path = _dir(scratch, "documents")
    index.export_documents(rows, path)
    assert 0 < fsutil.space(spark, path)[0] < text / 3
    assert index.read_documents(spark, path, rows.schema).exceptAll(rows).isEmpty()


def test_merged_and_repaired_documents_take_less_space_than_their_text(spark, scratch):
    rows = spark.range(0, 20_000, 1, 2).selectExpr("id AS alert_id", "timestamp_seconds(id) AS ingest_ts", "id AS batch_id", "concat('made-up message ', id) AS message")
    text = rows.select(F.sum(F.octet_length(index.document_json(rows)))).first()[0]
    path = _dir(scratch, "merged-documents")
    upsert_documents(rows.filter("alert_id < 10000"), path, "alert_id", "ingest_ts")
    assert reconcile_alerts(rows, path, _dir(scratch, "work")).count() == 10_000
    assert 0 < fsutil.space(spark, path)[0] < text / 3
    assert reconcile_alerts(rows, path, _dir(scratch, "work")).isEmpty()
