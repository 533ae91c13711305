"""Top-k search against a plain comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidewater.llm import top_k
from tidewater.session import fresh_dir

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def brute(rows, asked, k):
    vectors = {}
    for i, v, _ in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            scaled = [math.floor(256 * float(np.float32(x))) for x in v]
            vectors[i] = min(vectors.get(i, scaled), scaled)
    found = set()
    for q in (i for i in vectors if asked(i)):
        scores = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q]
        found |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])}
    return found


def search(spark, rows, asked, **options):
    data = top_k.scaled_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 256)
    found = top_k.top_k(data, data.filter(asked), fresh_dir(spark, "top-k"), **options).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


@pytest.mark.parametrize("tile", [16_384, 64])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(top_k, "TILE", tile)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] * (1 + i % 3) + random.normal(size=8) / 4).tolist(), "x") for i in range(500)]
    rows += [(1000 + i, rows[7][1], "copy") for i in range(200)]  # a third of the rows are one vector
    rows += [(2000, None, "x"), (2001, [1.0, None], "x"), (2002, [float("nan")] * 8, "x"), (2003, [float("inf")] * 8, "x"), (None, [1.0] * 8, "x")]
    rows += [(2050, [0.0] * 8, "x"), (2100, [], "x"), (50, rows[50][1], "repeated row")]
    assert search(spark, rows, "id % 50 = 0", pivots=16) == brute(rows, lambda i: i % 50 == 0, 5)


def test_large_components(spark):
    random = np.random.default_rng(4)
    rows = [(i, (random.normal(size=8) * 10.0 ** (i % 3 + 4)).tolist(), "x") for i in range(60)]
    assert search(spark, rows, "id % 5 = 0", pivots=8) == brute(rows, lambda i: i % 5 == 0, 5)
    assert search(spark, [(0, [1e7], "x"), (1, [1.0], "x")], "id = 0") == {(0, 1, 1, 655_360_000_000)}
    with pytest.raises(OverflowError):
        search(spark, [(0, [1e30] * 8, "x"), (1, [1e30] * 8, "x")], "id = 0")


def test_few_and_no_candidates(spark):
    rows = [(0, [1.0, 2.0], "x"), (1, [3.0, 1.0], "x"), (2, [3.0, 1.0], "x")]
    assert search(spark, rows, "id = 0") == brute(rows, lambda i: i == 0, 5)
    assert search(spark, rows[:1], "true") == set()
    assert search(spark, [], "true") == set()
