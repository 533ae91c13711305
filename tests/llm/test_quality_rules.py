"""Counts against a plain reading of their definitions, and limits that follow each group."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import quality_rules
from tidewater.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside), len(lines)


@settings(max_examples=300, deadline=None)
@given(st.text("ab#\n \t\r\x0b\x1c\x85 é€😀", max_size=60))
def test_counts(text):
    assert quality_rules._count([text.encode()]) == [brute(text)]


def _docs(spark):
    prose = [f"word{i} other{i * 7 % 113} some{i % 31}" for i in range(40)]
    rows = [(i, " ".join(prose[i % 9 :]) + f" n{i}", "en", "web", "x") for i in range(300)]
    # Made-up code: a source where symbols are normal.
    rows += [(1000 + i, " ".join(f"{p} ${i}<{n}>&" for n, p in enumerate(prose)), "en", "code", "x") for i in range(300)]
    rows += [(5000, " ".join(f"{p} $a<{n}>&" for n, p in enumerate(prose)), "en", "web", "x")]
    rows += [(6000, None, None, None, None), (6001, "", "en", "web", None), (6002, "same few words " * 100, "en", "web", "x")]
    rows += [(6003, " ".join(prose), None, "rare", "x"), (6003, " ".join(prose), None, "rare", "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, kept string")


def test_limits_follow_language_and_source(spark):
    counted = quality_rules.with_counts(_docs(spark))
    judged = quality_rules.judge(counted, fresh_dir(spark, "rules"))
    assert judged.columns.count("kept") == 1
    found = judged.select("doc_id", "base_failed", "kept").collect()
    assert len(found) == 606
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert all(kept[i] for i in range(300)) and all(kept[1000 + i] for i in range(300))
    assert not kept[5000], "symbols that are normal in code are unusual on the web"
    assert kept[6003], "a small group takes the limits of all documents"
    failed = {r["doc_id"] for r in found if r["base_failed"]}
    assert failed == {6000, 6001, 6002} and not any(kept[i] for i in failed)


def test_empty_table(spark):
    counted = quality_rules.with_counts(_docs(spark).limit(0))
    assert quality_rules.judge(counted, fresh_dir(spark, "rules")).count() == 0


def test_limits_move_smoothly_with_the_size_of_a_group(spark):
    rows = [(["a", "b"][i >= 1000], "en", 100, 400 + (i % 7) * (1 + (i >= 1000) * 20)) for i in range(1250)]
    schema = "source string, lang string, n_words int, word_chars int"
    high = {}
    for size in (1, 199, 200, 201):
        counted = spark.createDataFrame(rows[: 1000 + size], schema).selectExpr("*", "0 n_symbols", "0 n_dup_lines", "0 n_repeat_words", "1 n_lines")
        high[size] = {r["source"]: r["word_length_max"] for r in quality_rules.limits(counted).collect()}
    assert abs(high[1]["b"] - high[1]["a"]) < 0.05
    assert abs(high[199]["b"] - high[200]["b"]) < 0.05 > abs(high[200]["b"] - high[201]["b"])
    assert high[200]["b"] > high[200]["a"] + 1
