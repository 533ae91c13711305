"""Copy requests against running them one by one, and retries after a stop, on made-up trees."""

from __future__ import annotations

import os
import random
import shutil
import uuid

import pytest

from tidewater.operators import copies

REQUESTS = "request_id bigint, src_path string, target_path string, overwrite boolean"


def _tree(scratch, files):
    root = os.path.join(scratch, f"copies-{uuid.uuid4().hex[:8]}")
    for path, text in files.items():
        os.makedirs(os.path.dirname(root + path), exist_ok=True)
        with open(root + path, "w") as f:
            f.write(text)
    return root


def _content(root):
    return {os.path.join(d, n)[len(root) :]: open(os.path.join(d, n)).read() for d, _, names in os.walk(root) for n in names}


def _one_by_one(root, requests):
    """What each request does when it runs after those before it."""
    rows = []
    for number, source, target, overwrite in sorted(requests):
        source = source.removesuffix("/")
        if not os.path.exists(root + source):
            rows.append((number, None, None, 0, "missing_source"))
            continue
        if target == source or target.startswith(source + "/"):
            rows.append((number, None, None, 0, "target_inside_source"))
            continue
        held = _content(root)
        for path in [source] if os.path.isfile(root + source) else [p for p in held if p.startswith(source + "/")]:
            to = target + path[len(source) :]
            if to in held and not overwrite:
                rows.append((number, path, to, 0, "exists"))
                continue
            os.makedirs(os.path.dirname(root + to), exist_ok=True)
            shutil.copyfile(root + path, root + to)
            rows.append((number, path, to, len(held[path]), "copied"))
    return sorted(rows, key=str)


CHAINED = [
    (1, "/a", "/b", False), (2, "/b", "/c/deep", False), (3, "/c", "/d", False),  # each reads what the one before wrote
    (4, "/late", "/e", False), (5, "/a/x", "/late/x", False), (6, "/late", "/e", False),  # missing first, there later
    (7, "/a/x", "/f", False), (8, "/g/y", "/a/x", True), (9, "/a/x", "/h", False),  # a source that is written in between
    (10, "/g", "/g/in", False), (11, "/d/deep/x", "/f", True), (12, "/a/x", "/f", True),
]


def test_chained_requests_give_what_running_them_in_turn_gives(spark, scratch):
    files = {"/a/x": "1", "/a/sub/.hid": "22", "/g/y": "333"}
    root, plain = _tree(scratch, files), _tree(scratch, files)
    wanted = _one_by_one(plain, CHAINED)
    found = copies.run_copy_requests(spark, spark.createDataFrame(CHAINED, REQUESTS), f"{root}-work", base=root)
    assert sorted(map(tuple, found.collect()), key=str) == wanted
    assert _content(root) == _content(plain)


@pytest.mark.parametrize("seed", range(2))
def test_random_requests(spark, scratch, seed):
    pick = random.Random(seed)
    folders = ["/a", "/b", "/a/s", "/b/t", "/c"]
    files = {f"{f}/{n}": str(pick.random()) for f in folders[:4] for n in "xy"}
    requests = [(i, pick.choice(folders), pick.choice(folders) + pick.choice(["", "/new"]), pick.random() < 0.5) for i in range(8)]
    root, plain = _tree(scratch, files), _tree(scratch, files)
    wanted = _one_by_one(plain, requests)
    found = copies.run_copy_requests(spark, spark.createDataFrame(requests, REQUESTS), f"{root}-work", base=root)
    assert sorted(map(tuple, found.collect()), key=str) == wanted
    assert _content(root) == _content(plain)


def test_a_repeated_task_copies_only_the_rest(spark, scratch, monkeypatch):
    root = _tree(scratch, {f"/a/{i}": "x" * i for i in range(40)})
    tasks = [(1, f"/a/{i}", f"/b/{i}", f"{root}/a/{i}", f"{root}/b/{i}", True) for i in range(40)]
    tasks = spark.createDataFrame(tasks, "request_id bigint, src_file string, target_file string, src_path string, target_path string, overwrite boolean")
    work = f"{root}-work"
    os.remove(f"{root}/a/39")  # a made-up fault: one task fails after other copies are done
    with pytest.raises(Exception):
        copies.copy_files(spark, tasks, work)
    done = {p: os.stat(root + p).st_ino for p in _content(root) if p.startswith("/b/")}
    ledgers = sum(len(names) for _, _, names in os.walk(f"{work}/ledger"))
    assert done and ledgers <= spark.sparkContext.defaultParallelism
    with open(f"{root}/a/39", "w") as f:
        f.write("x" * 39)
    status = copies.copy_files(spark, tasks, work)
    assert sorted(r.bytes for r in status.collect()) == list(range(40)) and {r.status for r in status.collect()} == {"copied"}
    assert all(os.stat(root + p).st_ino == inode for p, inode in done.items())
