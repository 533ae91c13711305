"""The operators applied to whole tables, one job each.

Every job takes the session and the folder of the Parquet tables. What a job
writes on the way goes to a fresh folder in the cluster's shared storage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    alignment,
    chat,
    hard_negatives,
    html_template,
    line_dedup,
    mixing,
    pii,
    quality_crf,
    quality_rules,
    sentencepiece_fst,
    simhash,
    token_store,
    top_k,
)
from tidewater.operators.staging import materialize
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, folder, "embeddings")
    data = top_k.scaled_vectors(vectors, "vec_id", "embedding", 256)
    return top_k.top_k(data, data.filter(F.col("id") % 50 == 0), fresh_dir(spark, "top-k"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of every document and whether it passes the limits of its language and source."""
    work = fresh_dir(spark, "quality-rules")
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    counted = materialize(quality_rules.with_counts(docs).drop("text"), f"{work}/counts")
    judged = quality_rules.judge(counted, work)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the table takes."""
    work = fresh_dir(spark, "mixing")
    docs = read_table(spark, folder, "documents")
    sized = materialize(docs.select("doc_id", "source", mixing.word_count().alias("size")), f"{work}/sized")
    mixed = mixing.repeat_documents(sized, mixing.plan_mix(sized, work))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of e-mail and IP addresses, card and phone numbers and secrets in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = pii.personal_data(docs, fresh_dir(spark, "personal-data"))
    strict = F.filter("spans", lambda s: s["base"])

    def count(kind: int) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{pii.KINDS[kind]}")

    counts = [count(kind) for kind in (pii.EMAIL, pii.IP, pii.CARD, pii.PHONE)]
    return found.select(
        "doc_id", *counts, F.sha2(pii.spelled(strict), 256).alias("base_sha256"), pii.spelled(F.col("personal")).alias("spans")
    )


def clean_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page without the lines that its host repeats on many pages."""
    work = fresh_dir(spark, "line-dedup")
    pages = read_table(spark, folder, "pages")
    shown = pages.select("page_id", line_dedup.url_host("url").alias("host"), line_dedup.page_lines("html").alias("text"))
    return line_dedup.drop_boilerplate(materialize(shown, f"{work}/lines"), work)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near-duplicates."""
    work = fresh_dir(spark, "simhash")
    docs = read_table(spark, folder, "documents")
    marked = materialize(docs.select("doc_id", simhash.simhash("text", shingle=3).alias("code")), f"{work}/codes")
    found = simhash.near_duplicate_classes(marked, work, distance=3)
    return marked.join(found, "code", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with its roles repaired, as one rendered piece per turn."""
    return chat.format_conversations(read_table(spark, folder, "conversations"), fresh_dir(spark, "chat"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model that saw no document marked ``held_out``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels").filter(~held_out).select("doc_id", "quality")
    field = quality_crf.fit_on_sample(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_crf.quality_score("text", field).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def encode_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, and the text that they decode to.

    ``model_file`` defaults to the BPE model in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents")
    both = docs.select("doc_id", sentencepiece_fst.encode_and_decode("text", model_file).alias("both"))
    return both.select("doc_id", F.col("both.ids").alias("piece_ids"), "both.decoded")


def store_token_ids(spark: SparkSession, folder: str, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Write every document's token ids to a store, and read back where each starts, its length and checksum.

    ``tokenizer_file`` defaults to the word BPE in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    store = fresh_dir(spark, "token-store")
    token_store.write_token_store(read_table(spark, folder, "documents"), store, tokenizer_file, end_id)
    return token_store.read_token_store(spark, store)


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector and its five positives, the ten best vectors of other labels just below each positive.

    Every seventh vector moves to the next of the ten labels first, so that labels do not follow the ids.
    """
    vectors = read_table(spark, folder, "embeddings")
    label = F.col("label").cast("bigint")
    moved = vectors.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (label + 1) % 10).otherwise(label))
    data = top_k.scaled_vectors(moved, "vec_id", "embedding", 256, "label")
    return hard_negatives.hard_negatives(data, data.filter(F.col("id") % 100 == 0), fresh_dir(spark, "hard-negatives"))


def align_tokenizers(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the ids of a byte-level BPE and of a SentencePiece model correspond in every document.

    ``tokenizer_dir`` defaults to the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    files = (os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align(read_table(spark, folder, "documents"), *files, fresh_dir(spark, "alignment"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text, without what its site puts around it."""
    return html_template.extract_main_text(read_table(spark, folder, "pages"), fresh_dir(spark, "html-template"))
