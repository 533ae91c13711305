"""Staging, catalog, index export and folder-tree operators on rows and trees built here."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import catalog, copies, files, index, staging


def _dir(scratch, label):
    return os.path.join(scratch, f"{label}-{uuid.uuid4().hex[:8]}")


# ---------------------------------------------------------------------------
# Staging


def test_stage_round_trip_keeps_odd_values(spark, scratch):
    schema = "k bigint, s string, d double, tags array<string>, ts timestamp"
    rows = [
        (1, "é x" * 1000, float("nan"), ["a", "a", None], dt.datetime(2026, 3, 1)),
        (1, "é x" * 1000, float("nan"), ["a", "a", None], dt.datetime(2026, 3, 1)),
        (2, None, None, None, None),
        (3, "", -0.0, [], dt.datetime(1969, 12, 31, 23, 59, 59)),
    ]
    df = spark.createDataFrame(rows, schema)
    out = staging.stage(df, _dir(scratch, "stage"))
    assert sorted(map(str, out.collect())) == sorted(map(str, df.collect()))
    assert out.schema.simpleString() == df.schema.simpleString()


def test_stage_empty_frame_keeps_columns(spark, scratch):
    df = spark.createDataFrame([], "a bigint, b string")
    out = staging.stage(df, _dir(scratch, "empty"))
    assert out.count() == 0 and out.columns == ["a", "b"]


def test_stage_onto_its_own_input(spark, scratch):
    path = _dir(scratch, "self")
    staging.stage(spark.range(100), path)
    again = staging.stage(spark.read.parquet(path).filter("id % 2 = 0"), path)
    assert again.count() == 50
    assert sorted(r.id for r in again.collect()) == list(range(0, 100, 2))


def test_failed_stage_leaves_old_content(spark, scratch):
    path = _dir(scratch, "keep")
    staging.stage(spark.range(10), path)
    bad = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        staging.stage(bad, path)
    assert spark.read.parquet(path).count() == 10


def test_capped_files_without_partitions(spark, scratch):
    path = _dir(scratch, "cap")
    staging.stage(spark.range(10000).coalesce(1), path, max_rows_per_file=3000)
    counts = sorted(r.row_count for r in staging.data_files(spark, path).collect())
    assert counts == [1000, 3000, 3000, 3000]


def test_even_partitions(spark, scratch):
    path = _dir(scratch, "even")
    staging.stage(spark.range(10000), path, partitions=4)
    counts = sorted(r.row_count for r in staging.data_files(spark, path).collect())
    assert counts == [2500, 2500, 2500, 2500]


def test_partitioned_write_replaces_only_present_values(spark, scratch):
    path = _dir(scratch, "byday")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "v int, dt string")
    staging.write_partitioned(df, path, "dt")
    staging.write_partitioned(spark.createDataFrame([(9, "a")], "v int, dt string"), path, "dt")
    got = sorted((r.v, r.dt) for r in spark.read.parquet(path).collect())
    assert got == [(2, "b"), (3, None), (9, "a")]


def test_compact_keeps_rows(spark, scratch):
    path = _dir(scratch, "compact")
    staging.stage(spark.range(5000), path, max_rows_per_file=100)
    before = staging.data_files(spark, path).count()
    out = staging.compact(spark, path, 2000)
    after = staging.data_files(spark, path).collect()
    assert len(after) < before and len(after) <= 2 * 3
    assert all(1 <= r.row_count <= 2000 for r in after)
    assert sorted(r.id for r in out.collect()) == list(range(5000))


# ---------------------------------------------------------------------------
# Catalog tables

SCHEMA = catalog.VERDICT_SCHEMA
NOW = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def test_empty_init_twice_keeps_zero_rows(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    path = _dir(scratch, name)
    catalog.init_table(spark, name, SCHEMA, path=path)
    catalog.init_table(spark, name, SCHEMA, path=path)
    desc = catalog.describe_table(spark, name).collect()
    assert [r.column_name for r in desc] == SCHEMA.fieldNames()
    assert {r.row_count for r in desc} == {0}


def test_seeded_init_appends_each_call(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    path = _dir(scratch, name)
    catalog.init_table(spark, name, SCHEMA, seed=True, now=NOW, path=path)
    rows = catalog.init_table(spark, name, SCHEMA, seed=True, now=NOW, path=path).collect()
    assert len(rows) == 2
    assert rows[0].asDict() == {
        "alert_id": 0, "verdict": "0", "is_threat": False, "enriched_at": dt.datetime(2026, 4, 1),
        "hit_count": 0, "confidence": 0.0, "analyst": "0", "batch_id": 0,
    }


def test_seed_refuses_unsupported_type(spark):
    bad = T.StructType([T.StructField("ok", T.StringType()), T.StructField("arr", T.ArrayType(T.StringType()))])
    with pytest.raises(TypeError, match="arr"):
        catalog.template_frame(spark, bad, seed=True)


def test_append_batches_quarantines_nulls_and_is_once_per_batch(spark, scratch):
    schema = catalog.VERDICT_SCHEMA
    t = dt.datetime(2026, 3, 1)
    rows = [
        (1, "benign", False, t, 1, 0.5, "auto", 10),
        (1, "benign", False, t, 1, 0.5, "auto", 10),
        (2, None, True, t, 1, 0.5, "auto", 10),
        (3, "malicious", True, t, 2, 0.9, "a1", 11),
        (4, "benign", None, t, 2, 0.9, "a1", 11),
    ]
    # columns deliberately in another order: matched by name
    df = spark.createDataFrame(rows, schema.simpleString().replace("struct<", "").rstrip(">").replace(":", " ")).select(
        "batch_id", "analyst", "confidence", "hit_count", "enriched_at", "is_threat", "verdict", "alert_id"
    )
    name = f"v_{uuid.uuid4().hex[:8]}"
    base = _dir(scratch, name)
    catalog.append_batches(df, name, schema, "batch_id", f"{base}/q", f"{base}/t")
    out = catalog.append_batches(df, name, schema, "batch_id", f"{base}/q", f"{base}/t")
    got = sorted((r.alert_id, r.batch_id) for r in out.collect())
    assert got == [(1, 10), (1, 10), (3, 11)]
    q = spark.read.parquet(f"{base}/q").collect()
    assert sorted((r.alert_id, tuple(r.null_fields)) for r in q) == [(2, ("verdict",)), (4, ("is_threat",))]


# ---------------------------------------------------------------------------
# Index export


def test_definition_body_geo_wins_and_repeats_collapse():
    m = index.IndexMapping("x", ("a", "b", "b"), ("b", "g"), shards=3, replicas=3)
    assert m.body() == {
        "settings": {"number_of_shards": 3, "number_of_replicas": 3},
        "mappings": {
            "properties": {
                "a": {"type": "date", "format": "yyyy-MM-dd HH:mm:ss||epoch_millis"},
                "b": {"type": "geo_point"},
                "g": {"type": "geo_point"},
            }
        },
    }


def test_mapping_refuses_missing_column(spark):
    df = spark.createDataFrame([("x",)], "a string")
    with pytest.raises(ValueError, match="nope"):
        index.apply_mapping(df, index.IndexMapping("x", ("nope",)))


@pytest.mark.parametrize(
    "mode,expected,fails", [("append", 5, False), ("overwrite", 2, False), ("ignore", 3, False), ("error", 3, True)]
)
def test_save_modes(spark, scratch, mode, expected, fails):
    path = _dir(scratch, "idx")
    a = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    b = spark.createDataFrame([(3,), (4,)], "k int")
    index.export_documents(a, path, "append", {"d": 1})
    failed = False
    try:
        index.export_documents(b, path, mode, {"d": 2})
    except Exception:
        failed = True
    assert failed is fails
    assert spark.read.json(path).count() == expected
    with open(os.path.join(path, index.DEFINITION_FILE)) as f:
        assert json.load(f) == {"d": 1 if mode in ("ignore", "error") else 2}


def test_connector_options():
    opts = index.connector_options("alerts-v1", ["h1", "h2"], 9200, "u", "p", discovery=False, id_column="alert_id")
    assert opts["es.nodes"] == "h1,h2" and opts["es.nodes.wan.only"] == "true"
    assert opts["es.mapping.id"] == "alert_id" and opts["es.write.operation"] == "upsert"
    assert "es.nodes.discovery" not in opts
    assert index.connector_options("i", ["h"], 1, discovery=True)["es.nodes.discovery"] == "true"


# ---------------------------------------------------------------------------
# Folder trees (made-up names and bytes, created for the test)


def _make_tree(root):
    layout = {
        "a/x.txt": b"hello",
        "a/.hidden": b"h",
        "a/_SUCCESS": b"",
        "a/empty.txt": b"",
        "a/sub/y.dat": b"0123456789",
        "a/.dotdir/z.txt": b"z",
        "b/q 1.txt": b"q",
        "b/ünï.txt": "ü".encode(),
    }
    for rel, body in layout.items():
        p = os.path.join(root, rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as f:
            f.write(body)
    os.makedirs(os.path.join(root, "a/emptydir"), exist_ok=True)
    return layout


def test_list_tree_brute_force(spark, scratch):
    root = _dir(scratch, "tree")
    _make_tree(root)
    got = files.list_tree(spark, [root + "/a", root + "/b"], _dir(scratch, "walk")).collect()
    want = set()
    for top in ("a", "b"):
        for dirpath, dirnames, filenames in os.walk(os.path.join(root, top)):
            for n in dirnames + filenames:
                if not n.startswith("."):
                    want.add(os.path.join(dirpath, n))
    assert {r.path for r in got} == want
    sizes = {r.path: r.size_bytes for r in got}
    assert sizes[root + "/a/sub/y.dat"] == 10 and sizes[root + "/a/emptydir"] == 0


def test_list_tree_missing_root_raises(spark, scratch):
    with pytest.raises(Exception):
        files.list_tree(spark, [_dir(scratch, "missing")], _dir(scratch, "walk")).collect()


def test_glob_tree(spark, scratch):
    root = _dir(scratch, "tree")
    _make_tree(root)
    got = {r.path[len(root):] for r in files.glob_tree(spark, root + "/{a,b}/*.txt", _dir(scratch, "g")).collect()}
    assert got == {"/a/x.txt", "/a/empty.txt", "/b/q 1.txt", "/b/ünï.txt"}
    got = {r.path[len(root):] for r in files.glob_tree(spark, root + "/a/.*", _dir(scratch, "g")).collect()}
    assert got == {"/a/.hidden", "/a/.dotdir"}
    assert files.glob_tree(spark, root + "/nope/*", _dir(scratch, "g")).count() == 0


def test_copy_requests_copy_once_and_keep_sources(spark, scratch):
    root = _dir(scratch, "tree")
    layout = _make_tree(root)
    before = {rel: hashlib.md5(body).hexdigest() for rel, body in layout.items()}
    reqs = spark.createDataFrame(
        [
            (1, "/a/", "/copy/a", False),
            (2, "/a", "/copy/a", False),
            (3, "/b/q 1.txt", "/copy/q.txt", True),
            (4, "/nope", "/copy/n", False),
            (5, "/a", "relative", False),
            (6, "/a", "/a/inside", False),
        ],
        "request_id bigint, src_path string, target_path string, overwrite boolean",
    )
    work = _dir(scratch, "copy")
    status = copies.run_copy_requests(spark, reqs, work, base=root).collect()
    by_req = {}
    for r in status:
        by_req.setdefault(r.request_id, []).append(r)
    assert {r.status for r in by_req[1]} == {"copied"} and len(by_req[1]) == 6
    assert {r.status for r in by_req[2]} == {"exists"} and all(r.bytes == 0 for r in by_req[2])
    assert by_req[3][0].target_file == "/copy/q.txt" and by_req[3][0].bytes == 1
    assert [(r.status, r.src_file) for r in by_req[4]] == [("missing_source", None)]
    assert by_req[5][0].status == "bad_target" and by_req[6][0].status == "target_inside_source"
    for r in by_req[1]:
        with open(root + r.src_file, "rb") as s, open(root + r.target_file, "rb") as t:
            assert s.read() == t.read()
    assert before == {rel: hashlib.md5(open(os.path.join(root, rel), "rb").read()).hexdigest() for rel in layout}
    # a second run of the same plan reports from the ledger instead of copying again
    again = copies.run_copy_requests(spark, reqs, work, base=root).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, status))


def test_newest_and_space_per_root(spark, scratch):
    # made-up listing of two roots and one missing root
    import datetime as _dt

    t1, t2 = _dt.datetime(2026, 3, 1), _dt.datetime(2026, 3, 5)
    entries = spark.createDataFrame(
        [
            ("/r1/a", True, 0, t1),
            ("/r1/a/.x.crc", False, 12, t1),
            ("/r1/a/x", False, 1536, t2),
            ("/r1b/y", False, 999, t2),
            ("/r2/empty", True, 0, t2),
        ],
        "path string, is_dir boolean, size_bytes bigint, modified timestamp",
    )
    roots = spark.createDataFrame([("/r1", 3), ("/r2", 3), ("/r3", 3)], "root_path string, replication int")
    newest = {r.root_path: (r.path_exists, r.newest) for r in files.newest_per_root(entries, roots).collect()}
    assert newest == {"/r1": (True, t2), "/r2": (True, None), "/r3": (False, None)}
    b = {r.root_path: r.space_b for r in files.space_per_root(entries, roots, "B", "replication").collect()}
    assert b == {"/r1": 3 * 1548, "/r2": 0, "/r3": None}
    k = {r.root_path: r.space_k for r in files.space_per_root(entries, roots, "k", 3).collect()}
    assert k["/r1"] == pytest.approx(3 * 1548 / 1024)
    with pytest.raises(ValueError):
        files.space_per_root(entries, roots, "X")


def test_field_parsers_add_no_shuffle_and_no_python(spark, sf001):
    from tidewater.plans import index as index_jobs

    for job in (index_jobs.parse_alert_dates, index_jobs.parse_alert_points, index_jobs.apply_index_mapping):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_filters_reach_the_scan_after_staging(spark, scratch):
    path = _dir(scratch, "push")
    staged = staging.stage(spark.range(1000).withColumn("v", F.col("id") * 2), path)
    plan = staged.filter(F.col("id") > 500).select("id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,500)]" in plan
    assert "ReadSchema: struct<id:bigint>" in plan


def test_retention_purge_swaps_location(spark, scratch):
    import datetime as _dt

    from tidewater.plans.retention import purge_before, table_location

    name = f"r_{uuid.uuid4().hex[:8]}"
    rows = [(i, _dt.datetime(2026, 3, 1 + i % 20)) for i in range(200)]
    spark.createDataFrame(rows, "k int, ts timestamp").write.option("path", _dir(scratch, name)).saveAsTable(name)
    before = table_location(spark, name)
    cutoff = _dt.datetime(2026, 3, 15)
    assert purge_before(spark, name, "ts", cutoff) == [before]  # made by the test, so left for it to drop
    out = spark.table(name)
    want = sorted(k for k, t in rows if t >= cutoff)
    assert sorted(r.k for r in out.collect()) == want
    assert table_location(spark, name) != before
    assert sorted(r.k for r in spark.read.parquet(before).collect()) == list(range(200))
    first = table_location(spark, name)
    assert purge_before(spark, name, "ts", cutoff) == [] and not os.path.exists(first.removeprefix("file:"))
    assert sorted(r.k for r in spark.table(name).collect()) == want


def test_create_index_sends_definition_with_auth():
    import base64

    calls = []

    # a fake transport standing in for the search cluster; the credentials are made up for the test
    def fake(method, url, headers, data, timeout):
        calls.append((method, url, headers, json.loads(data), timeout))
        return 200, '{"acknowledged": true}'

    m = index.IndexMapping("alerts-v1", ("event_time",), ("location",))
    out = index.create_index("alerts-v1", m.body(), "http://search.example:9200", ("user", "pw"), 5.0, fake)
    assert out == {"acknowledged": True}
    method, url, headers, body, timeout = calls[0]
    assert (method, url, timeout) == ("PUT", "http://search.example:9200/alerts-v1", 5.0)
    assert headers["Authorization"] == "Basic " + base64.b64encode(b"user:pw").decode()
    assert body == m.body()

    def refuse(method, url, headers, data, timeout):
        return 400, '{"error": "resource_already_exists_exception"}'

    with pytest.raises(RuntimeError, match="HTTP 400") as err:
        index.create_index("alerts-v1", m.body(), "http://search.example:9200", ("user", "pw"), 5.0, refuse)
    assert "pw" not in str(err.value)


def test_list_tree_nested_roots_give_each_entry_once(spark, scratch):
    root = _dir(scratch, "nested")
    _make_tree(root)
    got = [r.path for r in files.list_tree(spark, [root + "/a", root + "/a/sub"], _dir(scratch, "walk")).collect()]
    assert len(got) == len(set(got)) and root + "/a/sub/y.dat" in got


def test_nested_roots_are_pruned_before_walking(spark):
    from tidewater.operators.files import _outermost

    roots = spark.createDataFrame([("/a",), ("/a/b",), ("/a/b/c",), ("/ab",), ("/a",)], "path string")
    assert sorted(r.path for r in _outermost(roots).collect()) == ["/a", "/ab"]


ODD_NAMES = ["f", "f#1", "a b?c", "100%20", "größe \u65e5", "line\nbreak"]


def test_names_are_plain_text_below_a_uri(spark, scratch):
    root, target = _dir(scratch, "odd names"), _dir(scratch, "copies #2")
    os.makedirs(f"{root}/sub")
    for name in ODD_NAMES:
        with open(f"{root}/{name}", "w") as f:
            f.write(name)
    uri = f"file://{root}"
    listed = files.list_tree(spark, [uri], _dir(scratch, "walk"), max_depth=1).collect()
    assert sorted(r.path for r in listed) == sorted(f"{uri}/{n}" for n in [*ODD_NAMES, "sub"])
    globbed = files.glob_tree(spark, f"{uri}/f*", _dir(scratch, "walk")).collect()
    assert sorted(r.name for r in globbed) == ["f", "f#1"]
    request = spark.createDataFrame([(1, root, target, False)], "request_id bigint, src_path string, target_path string, overwrite boolean")
    status = copies.run_copy_requests(spark, request, _dir(scratch, "work"), base="file://").collect()
    assert {r.status for r in status} == {"copied"} and len(status) == len(ODD_NAMES)
    for name in ODD_NAMES:
        with open(f"{target}/{name}") as f:
            assert f.read() == name


def test_glob_from_the_top(spark, scratch):
    found = {r.path for r in files.glob_tree(spark, "/*", _dir(scratch, "walk")).collect()}
    assert "/tmp" in found and found == {f"/{n}" for n in os.listdir("/")}


def test_missing_empty_and_filled_roots_are_told_apart(spark, scratch):
    top = _dir(scratch, "roots")
    os.makedirs(f"{top}/empty")
    os.makedirs(f"{top}/filled")
    with open(f"{top}/filled/x", "w") as f:
        f.write("12345")
    roots = spark.createDataFrame([(f"{top}/{n}",) for n in ("empty", "filled", "missing")], "root_path string")
    existing = files.stat_paths(spark, roots)
    entries = files.list_tree(spark, existing, _dir(scratch, "walk"))
    space = {r.root_path[len(top) + 1 :]: r[1:] for r in files.space_per_root(entries, roots, existing=existing).collect()}
    assert space == {"empty": (True, 0), "filled": (True, 5), "missing": (False, None)}
    newest = {r.root_path[len(top) + 1 :]: r for r in files.newest_per_root(entries, roots, existing).collect()}
    assert newest["empty"].path_exists and newest["empty"].newest is None
    assert newest["filled"].newest is not None and not newest["missing"].path_exists


def test_failed_swap_leaves_old_content(spark, scratch, monkeypatch):
    from tidewater.operators import fsutil, staging

    path, rename = _dir(scratch, "staged"), fsutil.rename
    staging.stage(spark.range(3), path)

    def failing(session, src, dst):
        if dst == path and ".new-" in src:
            raise OSError("made-up failure")
        rename(session, src, dst)

    monkeypatch.setattr(fsutil, "rename", failing)
    with pytest.raises(OSError):
        staging.stage(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_later_rows_of_a_batch_are_added(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType(), False), T.StructField("v", T.StringType()), T.StructField("batch", T.LongType(), False)])
    name, base = f"appended_{uuid.uuid4().hex[:8]}", _dir(scratch, "appended")

    def append(*rows):
        given = spark.createDataFrame(list(rows), "v string, batch bigint, k bigint")
        return sorted(map(tuple, catalog.append_batches(given, name, schema, "batch", f"{base}/q", f"{base}/t").select("k", "v").collect()), key=str)

    assert append(("a", 1, 1), (None, 1, 2), (None, 1, 2), ("x", 1, None)) == [(1, "a"), (2, None), (2, None)]
    assert append(("c", 1, 9), ("y", 1, None), ("x", 1, None)) == [(1, "a"), (2, None), (2, None), (9, "c")]
    assert append(("c", 1, 9), ("d", 2, 9)) == [(1, "a"), (2, None), (2, None), (9, "c"), (9, "d")]
    assert sorted(r.v for r in spark.read.parquet(f"{base}/q").collect()) == ["x", "y"]
    catalog.init_table(spark, name, schema)
    assert catalog.init_table(spark, name, schema, seed=True).count() == 6


def test_repeated_publish_keeps_save_mode_for_rejects(spark, scratch):
    mapping = index.IndexMapping("made-up", ("at",))
    rows = spark.createDataFrame([(1, "2026-01-01 00:00:00"), (2, "no date")], "id bigint, at string")
    base = _dir(scratch, "published")

    def rejects(mode):
        _, quarantine = index.publish(rows, mapping, f"{base}/i", f"{base}/q", mode)
        return spark.read.parquet(quarantine).count()

    assert [rejects(m) for m in ("ignore", "ignore", "append", "overwrite")] == [1, 1, 2, 1]
    with pytest.raises(Exception, match="(?i)exist"):
        rejects("error")
    assert spark.read.parquet(f"{base}/q/made-up").count() == 1


def test_export_after_a_lost_mark(spark, sf0001, scratch):
    from tidewater.plans import index as plans
    from tidewater.sources.tables import read_table

    alerts, folder, target = read_table(spark, sf0001, "alerts_raw"), _dir(scratch, "loads"), _dir(scratch, "export")
    start, later = 200, 400
    alerts = alerts.filter("batch_id > 150")
    alerts.filter(f"batch_id < {later}").write.parquet(f"{folder}/alerts_raw.parquet")
    plans.incremental_alert_export(spark, folder, start, target)
    state = f"{target}/state/high_water.json"
    reached = json.loads(open(state).read())["high_water"]
    with open(state, "w") as f:  # as after a stop between writing and recording
        json.dump({"high_water": start, "writing": reached}, f)
    for crc in [p for p in os.listdir(f"{target}/state") if p.endswith(".crc")]:
        os.remove(f"{target}/state/{crc}")
    alerts.filter(f"batch_id >= {later}").write.mode("append").parquet(f"{folder}/alerts_raw.parquet")
    plans.incremental_alert_export(spark, folder, start, target)
    accepted, _ = index.split_by_mapping(alerts.filter(f"batch_id > {start}"), plans.ALERTS_V1)
    assert spark.read.json(f"{target}/indexes/alerts-v1").count() == accepted.count() > 0


@pytest.mark.parametrize("parts", [["part"], ["part", "site"]])
def test_purge_changes_only_partitions_with_old_rows(spark, scratch, parts):
    from tidewater.plans.retention import purge_before

    name, cutoff = f"parts_{uuid.uuid4().hex[:8]}", dt.datetime(2026, 2, 1)
    rows = [(i, dt.datetime(2026, 1, 1) + dt.timedelta(days=i), [1, 2, None][i // 28], ["a/b", "it's", None][i % 3]) for i in range(84)]
    rows += [(99, None, 2, "no time"), (100, dt.datetime(2026, 5, 1), 9, "new"), (100, dt.datetime(2026, 5, 1), 9, "new")]
    table = spark.createDataFrame(rows, "k bigint, ts timestamp, part int, site string")
    catalog.append_table(table, name, _dir(scratch, name), parts)
    files = set(spark.table(name).inputFiles())
    untouched = set(spark.table(name).filter("part is null or part = 9").inputFiles())
    wanted = sorted((r for r in rows if r[1] and r[1] >= cutoff), key=str)
    old = purge_before(spark, name, "ts", cutoff)
    assert sorted(map(tuple, spark.table(name).select("k", "ts", "part", "site").collect()), key=str) == wanted
    assert untouched and untouched <= set(spark.table(name).inputFiles()) and spark.table(name).filter("part = 1").isEmpty()
    assert old and all(os.path.exists(p.removeprefix("file:")) for p in old) and files.isdisjoint(set(spark.table(name).inputFiles()) - untouched)
    assert purge_before(spark, name, "ts", cutoff) == []
    assert purge_before(spark, name, "ts", dt.datetime(2027, 1, 1)) != [] and spark.table(name).isEmpty()


def test_compaction_reads_whole_files_and_shuffles_nothing(spark, scratch):
    path = _dir(scratch, "small")
    rows = spark.range(20_000).selectExpr("id", "repeat('x', cast(id % 50 as int)) as text")
    staging.stage(rows, path, max_rows_per_file=100)
    packed = staging._packed_scan(spark, path, 3000)
    assert "Exchange" not in packed._jdf.queryExecution().executedPlan().toString()
    out = staging.compact(spark, path, 3000)
    sizes = [r.row_count for r in staging.data_files(spark, path).collect()]
    assert max(sizes) <= 3000 and sum(sizes) == 20_000 and len(sizes) <= 14
    assert out.distinct().count() == 20_000 and spark.conf.get("spark.sql.files.openCostInBytes") != "0"


def test_space_counts_the_copies_of_each_file(spark, monkeypatch):
    class Storage:
        """A made-up file system whose files have copy counts of their own."""

        held = {"/r1": [(100, 3), (50, 1)], "/r2": []}

        def exists(self, path):
            return path in self.held

        def getContentSummary(self, path):
            files = self.held[path]
            return type("Summary", (), {"getLength": lambda _: sum(n for n, _ in files), "getSpaceConsumed": lambda _: sum(n * c for n, c in files)})()

    monkeypatch.setattr(files.fsutil, "_fs", lambda spark, path: (Storage(), path))
    found = files.stored_space(spark, ["/r1", "/r2", "/r3"])
    assert list(map(tuple, found.collect())) == [("/r1", True, 350), ("/r2", True, 0), ("/r3", False, None)]
    assert files.stored_space(spark, ["/r1"], "k").first()["space_k"] == 350 / 1024
