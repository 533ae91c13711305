"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept and works on all of
them. ``run`` writes every stage's result as Parquet below the cluster's shared
folder and reads it again, so a lost executor repeats part of one stage.
Columns beyond those of ``documents`` are dropped at the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import line_dedup, mixing, quality_rules, sentencepiece_fst, simhash
from tidewater.operators.staging import materialize
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents outside the limits of their language and source; null and empty texts go too."""
    work = fresh_dir(spark, "stage-quality")
    counted = materialize(quality_rules.with_counts(docs.select(*COLUMNS)), f"{work}/counted")
    return quality_rules.judge(counted, work).filter("kept").select(*COLUMNS)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the lines that a source repeats on many documents. Every document stays."""
    docs = line_dedup.drop_boilerplate(docs.select(*COLUMNS), fresh_dir(spark, "stage-lines"), host="source")
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicates keep the document with the smallest id; one without an id stays only if none has one.

    Different texts stay, even if they share an id or have none.
    """
    work, docs = fresh_dir(spark, "stage-simhash"), docs.select(*COLUMNS)
    # Ids can be null or repeat, so every row gets a number, which holds once it is written.
    numbered = docs.withColumns({"row": F.monotonically_increasing_id(), "code": simhash.simhash("text", shingle=3)})
    numbered = materialize(numbered.withColumn("content", F.xxhash64(*COLUMNS)), f"{work}/numbered")
    classes = simhash.near_duplicate_classes(numbered.select(F.col("row").alias("doc_id"), "code"), work, distance=3)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content", "row")
    firsts = numbered.groupBy("code").agg(F.min(order).alias("first")).join(classes, "code")
    chosen = firsts.groupBy("component_id").agg(F.min("first")["row"].alias("chosen"))
    chosen = materialize(classes.join(chosen, "component_id").select("code", "chosen"), f"{work}/chosen")
    copies = numbered.join(chosen, "code").filter(F.col("row") != F.col("chosen")).select("row")
    return numbered.join(materialize(copies, f"{work}/copies"), "row", "left_anti").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until each source comes near its target share. A source above its share loses documents."""
    work, docs = fresh_dir(spark, "stage-mix"), docs.select(*COLUMNS)
    sized = materialize(docs.select("doc_id", "source", mixing.word_count().alias("size")), f"{work}/sized")
    mixed = mixing.repeat_documents(docs, mixing.plan_mix(sized, work))
    return mixed.filter("repeats > 0").withColumn("_pass", F.explode(F.sequence(F.lit(1), "repeats"))).select(*COLUMNS)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, with the model in the folder that TOKENIZER_DIR names."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", "lang", "source", sentencepiece_fst.encode_pieces("text", model_file).alias("piece_ids"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir`` and return the token ids."""
    docs, work = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{work}/{number}")
    return docs
