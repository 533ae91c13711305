"""Tokenizer alignment against both tokenizers' own ids and a plain count of links."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidewater.llm import alignment, jobs
from tidewater.session import fresh_dir

# Corrupted and unusual text, made up for the test.
ODD = ["", " ", "  two  spaces ", "it's we'll 'sx", "a\n\n b\t\r\nc", "日本語のテキスト、です。 ok", "<|endoftext|> <s></s><unk> <0x41>", "mark ▁ here"]
ODD += ["\0 nul", "é  x　y z\x85", "👩‍👩‍👧 ½²Ⅷ", "x" * 3000, "Ünïcödé wörds, done.", "1234567 3.14", "a  \n", "​﻿"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def made_texts(count, longest):
    pick = random.Random(8)
    words = [w for t in ODD for w in t.split(" ")] + ["the", "of", "and", "tion", "Wort,", "été.", "naïve", "\n", "\t", "don't", "数", "学", "e.g.", "--", "42"]
    return ["".join(pick.choice(words) + pick.choice(["", " ", " ", " ", "  "]) for _ in range(pick.randrange(1, longest))) for _ in range(count)]


def brute(rows, files):
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=files[1])
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shown = {chr(x): x for x in visible} | {chr(0x100 + i): x for i, x in enumerate(x for x in range(256) if x not in visible)}
    found = []
    for doc_id, text in rows:
        spelled = {"a": [(i, bytes(shown[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]}
        ids = b.encode(text or "")
        spelled["b"] = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in ids]
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in spelled.values()):
            spelled = {"a": [], "b": []}
        ends = {side: np.cumsum([len(x) for _, x in tokens]).tolist() for side, tokens in spelled.items()}
        groups, links, start = [], [], 0
        for cut in sorted(set(ends["a"]) & set(ends["b"])):
            group = [[i for (i, _), end in zip(spelled[s], ends[s]) if start < end <= cut] for s in "ab"]
            groups.append("|".join(",".join(map(str, g)) for g in group))
            links.append((group[0][-1], group[1][-1]))
            start = cut
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        found.append((doc_id, len(spelled["a"]), len(spelled["b"]), len(groups), links, digest))
    counts = Counter(link for row in found for link in row[4])
    best = Counter()
    for (_, piece), n in counts.items():
        best[piece] = max(best[piece], n)
    return [
        (doc_id, n_a, n_b, n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(map(counts.get, links)), digest)
        for doc_id, n_a, n_b, n, links, digest in found
    ]


@pytest.mark.parametrize("range_chars, common", [(1 << 18, 1 << 18), (50, 5)])
def test_equals_plain_alignment(spark, files, monkeypatch, range_chars, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    rows = [*enumerate(ODD + made_texts(60, 120)), (None, "no id"), (3, "it's a repeated id"), (900, None)]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id bigint, text string, row int, links string")
    found = alignment.align(docs, *files, fresh_dir(spark, "alignment"), range_chars).collect()
    assert sorted(map(tuple, found), key=str) == sorted(brute(rows, files), key=str)


def test_joining_fragments_is_associative():
    random_ends = np.random.default_rng(9)
    for _ in range(200):
        size = int(random_ends.integers(1, 30))
        sides = []
        for _ in range(2):
            ends = np.unique([*random_ends.integers(1, size + 1, size // 2), size])
            sides.append((random_ends.integers(0, 50_000, len(ends)), ends))
        whole = alignment.Fragment() + alignment.Fragment.of(*sides)
        at = [np.sort([0, len(ids), *random_ends.integers(0, len(ids) + 1, 2)]) for ids, _ in sides]
        parts = [alignment.Fragment.of(*((ids[k[i] : k[i + 1]], ends[k[i] : k[i + 1]]) for (ids, ends), k in zip(sides, at))) for i in range(3)]
        for joined in ((parts[0] + parts[1]) + parts[2], parts[0] + (parts[1] + parts[2])):
            assert joined.pack() == whole.pack()
            assert alignment.Fragment.unpack(joined.pack()).pack() == whole.pack()


def test_empty_table(spark, files, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.align_tokenizers(spark, str(tmp_path)).count() == 0
