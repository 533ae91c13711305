"""Hard negatives against a plain comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidewater.llm import hard_negatives, jobs, top_k
from tidewater.session import fresh_dir

SCHEMA = "vec_id bigint, embedding array<float>, label bigint, id string, score double"


def brute(rows, asked, positives=5, negatives=10):
    kept = {}
    for i, v, label, *_ in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            kept[i] = min(kept.get(i, ([math.inf], 0)), ([math.floor(256 * float(np.float32(x))) for x in v], label))
    found = set()
    for a in (i for i in kept if asked(i)):
        scores = sorted((-sum(x * y for x, y in zip(kept[a][0], v)), i) for i, (v, _) in kept.items() if i != a)
        for p, positive in [(-s, i) for s, i in scores if kept[i][1] == kept[a][1]][:positives]:
            window = [(-s, i) for s, i in scores if kept[i][1] != kept[a][1] and 30 * p <= -100 * s <= 90 * p]
            found |= {(a, positive, rank + 1, i, p, s) for rank, (s, i) in enumerate(window[:negatives])}
    return found


def made(count):
    random = np.random.default_rng(5)
    centres = random.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] * (1 + i % 3) + random.normal(size=8) / 3).tolist(), int(random.integers(3)) if i % 3 else 0) for i in range(count)]
    rows += [(9000 + i, rows[7][1], i % 2) for i in range(100)]  # copies that tie
    rows += [(9200, None, 1), (9210, [1.0, None], 1), (9220, [float("nan")] * 8, 1), (None, [1.0] * 8, 1), (9230, [1.0] * 8, None)]
    rows += [(9240, [0.0] * 8, 1), (9250, [], 1), (9260, [1.0] * 8, 77), (20, rows[20][1], rows[20][2])]
    return [(*r, "another id", 0.5) for r in rows]


@pytest.mark.parametrize("tree, block", [(512, 16_384), (7, 64)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, tree, block):
    monkeypatch.setattr(hard_negatives, "TREE", tree)
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = made(400)
    data = top_k.scaled_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 256, "label")
    found = hard_negatives.hard_negatives(data, data.filter("id % 10 = 0"), fresh_dir(spark, "negatives")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute(rows, lambda i: i % 10 == 0)


def test_tree_spans_all_anchors_at_least_length():
    x = np.random.default_rng(6).normal(size=(40, 3))
    order, parent, edge = hard_negatives.spanning_tree(x)
    assert sorted(order) == list(range(40)) and parent[0] == -1 and (parent[1:] < np.arange(1, 40)).all()
    assert np.allclose(edge[1:], [np.linalg.norm(x[order[i]] - x[order[parent[i]]]) for i in range(1, 40)])
    joined, length = {i: i for i in range(40)}, 0.0
    for far, a, b in sorted((np.linalg.norm(x[a] - x[b]), a, b) for a in range(40) for b in range(a)):
        if joined[a] != joined[b]:
            length, old = length + far, joined[a]
            joined = {k: joined[b] if v == old else v for k, v in joined.items()}
    assert np.isclose(edge.sum(), length)


def test_no_rows_and_a_single_row(spark):
    for rows in ([], [(0, [1.0], 1, "x", 0.0)]):
        data = top_k.scaled_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 256, "label")
        assert hard_negatives.hard_negatives(data, data, fresh_dir(spark, "negatives")).count() == 0


def test_job_moves_labels_of_every_seventh_vector(spark, tmp_path):
    rows = made(300)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    moved = [(i, v, (x + 1) % 10 if i is not None and x is not None and i % 7 == 0 else x) for i, v, x, *_ in rows]
    found = jobs.mine_hard_negatives(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == brute(moved, lambda i: i % 100 == 0)
