"""Fingerprints against their definition, and classes against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from tidewater.llm import simhash
from tidewater.session import fresh_dir


def brute_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = [None, "", " \n", "One", "one TWO", "a b c", "É A b\x0bc d", "x y z " * 30_000, "the cat sat on the mat " * 3]
    found = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", simhash.simhash("text")).collect()
    assert {r[0]: r[1] % (1 << 64) for r in found} == {i: brute_fingerprint(t) for i, t in enumerate(texts)}


def brute_classes(rows, distance):
    best = {i: i for i, _ in rows if i is not None}
    known = [(i, c % (1 << 64)) for i, c in rows if i is not None]
    changed = True
    while changed:
        changed = False
        for i, a in known:
            least = min(best[j] for j, b in known if (a ^ b).bit_count() <= distance)
            changed |= least < best[i]
            best[i] = min(best[i], least)
    return {(c, best[i]) for i, c in rows if i is not None}


@pytest.mark.parametrize("group", [4096, 20])
@pytest.mark.parametrize("distance", [0, 3])
def test_classes(spark, monkeypatch, group, distance):
    monkeypatch.setattr(simhash, "GROUP", group)
    random = np.random.default_rng(5)

    def near(code, most):
        for bit in random.choice(64, random.integers(0, most + 1), replace=False):
            code ^= 1 << int(bit)
        return code

    seeds = [int(x) for x in random.integers(0, 1 << 63, 30)] + [0]
    codes = [near(seeds[i % 31], 3) for i in range(150)]
    codes += [near(seeds[0], 4) for _ in range(120)] + [seeds[1]] * 40  # a dense group, and exact copies
    chain = seeds[2]
    for bit in range(0, 40, 2):  # each within reach of the next only
        chain ^= 3 << bit | 1 << 63 - bit // 2
        codes.append(chain)
    rows = [(int(i), c - (1 << 64) if c >> 63 else c) for i, c in zip(random.permutation(len(codes)), codes)] + [(None, 7)]
    marked = spark.createDataFrame(rows, "doc_id bigint, code bigint")
    found = simhash.near_duplicate_classes(marked, fresh_dir(spark, "simhash"), distance)
    assert {tuple(r) for r in found.collect()} == brute_classes(rows, distance)


def test_empty_table(spark):
    marked = spark.createDataFrame([], "doc_id bigint, code bigint")
    assert simhash.near_duplicate_classes(marked, fresh_dir(spark, "simhash")).count() == 0
