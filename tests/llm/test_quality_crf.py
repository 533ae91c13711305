"""Marginals against a sum over all labelings, and accuracy on documents kept out of training."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import jobs, quality_crf
from tidewater.sources.tables import read_table


def test_marginals():
    random = np.random.default_rng(1)
    field = quality_crf.LineField(random.normal(size=quality_crf.WIDTH), random.normal(size=(2, 2)))
    x = random.normal(size=(6, quality_crf.WIDTH))
    weights = {}
    for labels in product((0, 1), repeat=6):
        weights[labels] = np.exp(sum(x[i] @ field.lines for i in range(6) if labels[i]) + sum(field.steps[a, b] for a, b in zip(labels, labels[1:])))
    total = sum(weights.values())
    want = [sum(w for labels, w in weights.items() if labels[i]) / total for i in range(6)]
    assert field.marginals(x) == pytest.approx(want, abs=1e-9)


def test_odd_texts(spark):
    field = quality_crf.fit([], [])
    rows = [(None,), ("",), ("\n \n",), ("word",), ("a line of words.\n" * 20_000,)]
    scores = [r[0] for r in spark.createDataFrame(rows, "text string").coalesce(1).select(quality_crf.quality_score("text", field)).collect()]
    assert scores[:3] == [0, 0, 0] and all(0 <= s <= 1 for s in scores)


def test_training_is_bounded_in_lines(spark, monkeypatch):
    rows = [(i, ("A good line ends here.\n" if i % 2 else "### $$ 12 12\n") * 2_000) for i in range(6)] + [(6, None), (7, ""), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)] * 2 + [(None, 1), (1, None)], "doc_id bigint, quality bigint")
    seen = []
    monkeypatch.setattr(quality_crf, "fit", lambda blocks, marks: seen.append((blocks, marks)))
    quality_crf.fit_on_sample(docs, labels, most_blocks=10)
    assert seen[0][1] == [0] * 10 + [1] * 10 and all(b.shape[0] <= quality_crf.BLOCK for b in seen[0][0])
    quality_crf.fit_on_sample(docs.limit(0), labels)
    assert seen[1] == ([], [])


def test_held_out_accuracy(spark, sf001):
    scored = jobs.score_quality(spark, sf001)
    labels = read_table(spark, sf001, "labels").filter("quality in (0, 1)").select("doc_id", "quality")
    rows = scored.filter(F.col("held_out")).join(labels, "doc_id").select("score", "quality").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert len(good) > 10 and len(bad) > 10
    wins = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    assert wins > 0.9, f"area under the curve {wins:.3f}"
