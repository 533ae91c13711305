"""The five stages on made-up documents and on a table of odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from tidewater.llm import simhash

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, code string"


def _document(i):
    return "\n".join(" ".join(f"w{(i * 7919 + k * 104729 + k * k * i) % 9973}" for k in range(j, j + 12)) for j in range(0, 96, 12))


def test_stages(spark, tmp_path):
    footer = "All rights reserved by the made-up example site"
    rows = [(i, f"{_document(i)}\n{footer}", "en", ["web", "books", None][i % 3], 0, "x", "x") for i in range(300)]
    rows += [(1000 + i, rows[i][1], "en", "web", 0, "x", "x") for i in range(0, 100, 10)]  # copies
    rows += [(2000, None, None, None, None, None, None), (2001, "", "en", "web", 0, "x", "x"), (2002, "too short", "en", "web", 9, "x", "x"), rows[0]]
    documents = spark.createDataFrame(rows, SCHEMA)
    documents.write.parquet(str(tmp_path / "documents.parquet"))

    good = corpus_pipeline.keep_good_documents(spark, documents, str(tmp_path))
    assert {r[0] for r in good.select("doc_id").collect()} == {r[0] for r in rows if r[0] < 2000}
    lines = corpus_pipeline.drop_common_lines(spark, good, str(tmp_path))
    assert lines.count() == good.count() and lines.filter(lines.text.contains(footer)).isEmpty()
    single = corpus_pipeline.keep_one_of_each_group(spark, lines, str(tmp_path))
    assert sorted(r[0] for r in single.select("doc_id").collect()) == list(range(300))
    assert single.select(simhash.simhash("text")).distinct().count() == 300
    mixed = corpus_pipeline.mix_sources(spark, single, str(tmp_path))
    assert mixed.columns == documents.columns[:5]
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 2

    ids = corpus_pipeline.run(spark, str(tmp_path))
    assert ids.count() == mixed.count() and ids.filter("size(piece_ids) = 0").isEmpty()


def test_one_of_each_group_with_null_and_repeated_ids(spark, tmp_path):
    a, b, c, d, e = (_document(i) for i in range(5))
    texts = [(1, a), (2, a), (2, b), (2, b), (3, c), (3, d), (None, a), (None, e), (None, e), (None, _document(5))]
    documents = spark.createDataFrame([(i, text, "en", "web", len(text), "x", "x") for i, text in texts], SCHEMA)
    single = corpus_pipeline.keep_one_of_each_group(spark, documents, str(tmp_path))
    found = [tuple(r) for r in single.select("doc_id", "text").collect()]
    assert len(found) == 6 and set(found) == {(1, a), (2, b), (3, c), (3, d), (None, e), (None, _document(5))}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        assert corpus_pipeline.run(spark, odd).count() > 0
