"""Packed ids against plain arrays, and the written store against the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import token_store
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=1500))
def test_any_id_is_readable_alone(ids):
    codes = token_store.Codes(token_store.pack(np.array(ids, np.uint32)))
    assert codes.all().tolist() == ids
    assert [codes[i] for i in range(0, len(ids), 7)] == ids[::7]
    with pytest.raises(IndexError):
        codes[len(ids)]


@pytest.fixture(scope="module")
def word_ids():
    return token_store.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


# Texts made up of parts that meet in awkward ways: contractions, signs, marks that join the letter before, special tokens.
PARTS = ["a", "It", "s", "'", "'S", "'ll", "1", "²", ".", "?!", "<", "|", "_", " ", "\n", "\x1c", "\u00a0", "É", "é", "ß", "İ", "\u0301", "\u0338", "ǅ", "中", "\x00", "<|endoftext|>", "<|EndOfText|>"]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), max_size=4))
def test_ids_are_those_of_the_tokenizer(word_ids, texts):
    found = [np.frombuffer(ids, "<u4").tolist() for ids in word_ids.ids([text.encode() for text in texts])]
    assert found == [word_ids.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_a_repeated_word_is_looked_up_once():
    looked_up = []

    class Watched(token_store.WordIds):
        def get(self, word, default=None):
            looked_up.append(word)
            return super().get(word, default)

    known = Watched(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    known.ids([b"Rain, rain; (rain) " * 1000, b"rain"])
    assert len(looked_up) == len(set(looked_up)) and looked_up.count(b"rain") == 1


@pytest.mark.parametrize("segment", [1 << 18, 500])
def test_store(spark, sf0001, monkeypatch, segment):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_store, "SEGMENT_IDS", segment)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    odd = [None, "", " \n", "İSTANBUL ǅ ß É", "a<|endoftext|>b <|STARTOFTEXT|>", "it's 12.5, e.g. x_y--z", "\x00​ é́  x", "don't. STOP.", "word " * 100_000]
    odd_rows = [(10**9 + i, t) for i, t in enumerate(odd)] + [(10**9, None)]
    docs = read_table(spark, sf0001, "documents").select("doc_id", "text").union(spark.createDataFrame(odd_rows, "doc_id bigint, text string"))
    path = fresh_dir(spark, "store")
    token_store.write_token_store(docs, path, tokenizer_file, 1)
    found = sorted(map(tuple, token_store.read_token_store(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32").collect()))
    start, want, ids = 0, [], {}
    for doc_id, text in sorted(docs.collect(), key=lambda r: r[0]):
        ids[doc_id] = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, len(ids[doc_id]), zlib.crc32(np.array(ids[doc_id], "<u4").tobytes())))
        start += len(ids[doc_id])
    assert found == want
    assert [token_store.token_at(spark, path, 10**9 + 5, i) for i in (0, 3)] == [ids[10**9 + 5][i] for i in (0, 3)]


def test_empty_table(spark):
    path = fresh_dir(spark, "store")
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    token_store.write_token_store(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    assert token_store.read_token_store(spark, path).count() == 0
