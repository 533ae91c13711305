"""The transducer against the SentencePiece library on the same model, and exact round trips."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import jobs, sentencepiece_fst
from tidewater.sources.tables import read_table


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(max_size=40), st.text("aeinorst .,\n\t'", max_size=80)))
def test_same_ids_as_library(model_file, library, text):
    machine = sentencepiece_fst._machine(model_file)
    (found,) = machine.encode([text])
    ids = memoryview(found).cast("i").tolist()
    assert ids == library.encode(text)
    assert machine.decode_rows(pa.array([ids, None, []], pa.list_(pa.int32()))).to_pylist() == [text.replace("▁", " "), None, ""]


def test_column_functions(spark, sf0001, model_file, library):
    odd = [(None,), ("",), (" ",), ("  two  spaces ",), ("😀\x00 ünï",), ("ab" * 50_000,), ("long text " * 30_000,)]
    docs = read_table(spark, sf0001, "documents").select("text").union(spark.createDataFrame(odd, "text string"))
    encoded = docs.withColumn("ids", sentencepiece_fst.encode_pieces("text", model_file))
    for row in encoded.withColumn("back", sentencepiece_fst.decode_pieces("ids", model_file)).collect():
        text = row["text"] or ""
        assert row["ids"] == library.encode(text)
        assert row["back"] == text.replace("▁", " ")
    assert encoded.limit(0).count() == 0


def test_job_encodes_every_text_once(spark, tmp_path, library):
    rows = [(1, "a text"), (1, None), (None, "ünï ▁ 😀"), (4, "")]
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, piece_ids string").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.encode_documents(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("apply(") == 1 and plan.count("ArrowEvalPython") == 1
    wanted = [(i, library.encode(t or ""), (t or "").replace("▁", " ")) for i, t in rows]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)
