"""Targets against exact water-filling, and repetitions that meet them."""

from __future__ import annotations

import pytest

from tidewater.llm import mixing
from tidewater.session import fresh_dir


def brute(sizes, weights, total, most):
    """Clamp, share the rest again, until no target is above its clamp."""
    fixed = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        share = sum(weights[s] for s in free)
        left = total - sum(fixed.values())
        over = [s for s in free if weights[s] / share * left > most * sizes[s]]
        if not over:
            return fixed | {s: weights[s] / share * left for s in free}
        fixed |= {s: most * sizes[s] for s in over}


def _mix(spark, rows):
    sized = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, target string")
    found = mixing.repeat_documents(sized, mixing.plan_mix(sized, fresh_dir(spark, "mix")))
    return [r.asDict() for r in found.collect()]


def test_targets_and_repetitions(spark):
    of = {"a": 2000, "b": 300, "c": 100, "d": 5, None: 600}
    rows = [(1000 * k + i, s, 10 + i % 7, "x") for k, (s, n) in enumerate(of.items()) for i in range(n)]
    rows += [(90_000, "a", 0, "x"), (None, "a", 12, "x")]
    found = _mix(spark, rows)
    assert len(found) == len(rows)
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in of}
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    want = brute(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for s in of:
        mine = [r for r in found if r["source"] == s]
        assert {r["source_size"] for r in mine} == {sizes[s]}
        assert mine[0]["target"] == pytest.approx(want[s])
        assert sum(r["size"] * r["repeats"] for r in mine) == pytest.approx(want[s], abs=40)
        assert max(r["repeats"] for r in mine) <= 2
    assert sorted(found, key=str) == sorted(_mix(spark, rows[::-1]), key=str), "reruns agree whatever the order of rows"


def test_tables_without_words(spark):
    assert _mix(spark, []) == []
    assert [r["repeats"] for r in _mix(spark, [(1, "a", 0, "x"), (1, "a", 0, "x")])] == [0, 0]


def test_word_count(spark):
    texts = spark.createDataFrame([(None,), ("",), (" \n\t",), ("a b c\x0bd",)], "text string")
    assert [r[0] for r in texts.select(mixing.word_count()).collect()] == [0, 0, 0, 3]
