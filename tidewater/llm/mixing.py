"""Mixing sources to target weights by capped water-filling.

A mix of a given size is shared among sources by weight, but no source may be
repeated more than ``max_epochs`` times: it is clamped there, and what it
cannot take is shared again among the others by weight until no target is
above its clamp. Documents are then repeated: every document the whole number
of times its source needs, and a seeded random part of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.staging import materialize

BUCKETS = 1024  # slices of a source, by hash of the document, among which the extra repetition is cut off

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text column, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def fill_targets(sources: DataFrame, total: float, max_epochs: float, work_dir: str) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``, ``weight``).

    The targets add up to ``total``, or to ``max_epochs`` times all sizes if
    that is less. Only sums come to the driver, whatever the number of sources.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    sources = materialize(sources, f"{work_dir}/sources")
    level = 0.0  # words per unit of weight; it can only rise as sources are clamped
    while True:
        clamped = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(
            F.sum(F.when(clamped, cap).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(~clamped, F.col("weight")).otherwise(0.0)).alias("open"),
        ).first()
        if not row["open"]:
            break
        raised = (total - row["fixed"]) / row["open"]
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def _draw(seed: int) -> Column:
    """A number from 0 to 1 that depends on the document's id only."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)


def plan_repetitions(sized: DataFrame, targets: DataFrame, work_dir: str, seed: int) -> DataFrame:
    """How often to repeat each source: all documents ``whole`` times, those drawn below ``cut`` once more.

    One row per source, written below ``work_dir`` (shared storage).
    """
    slices = sized.groupBy("source", F.floor(_draw(seed) * BUCKETS).alias("slice")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = slices.withColumn("upto", F.sum("words").over(upto)).withColumnRenamed("source", "_source")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    goals = targets.select("source", "source_size", "target", F.floor(rate + 1e-9).alias("whole"))
    extra = F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    # The draw below which documents add up to the extra words: whole slices, then a part of the next.
    reached = goals.join(slices, F.col("source").eqNullSafe(F.col("_source")), "left")
    part = F.try_divide(extra - F.col("upto") + F.col("words"), F.col("words"))
    part = F.least(F.greatest(part, F.lit(0.0)), F.lit(1.0))
    cut = F.max(F.when(part > 0, (F.col("slice") + part) / BUCKETS).otherwise(0.0))
    cuts = reached.groupBy("source", "source_size", "target", "whole").agg(cut.alias("cut"))
    return materialize(cuts, f"{work_dir}/cuts")


def plan_mix(
    sized: DataFrame,
    work_dir: str,
    weights: tuple[float, ...] = (3, 1, 2),
    volume: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Plan a mix of ``sized`` (``doc_id``, ``source``, ``size``): ``volume`` times all its words, at most ``max_epochs`` of each source.

    Sources in code-point order take the ``weights`` in turn, null last (the
    null source is a source of its own). A source that needs 1.3 passes repeats
    every document once and documents with 0.3 of its words once more: those
    with the smallest seeded hash of their id, so runs agree and each source
    comes within about one document of its target.
    """
    sources = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")), f"{work_dir}/sizes")
    # Ranks over distinct sources only.
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    total = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = fill_targets(ranked.select("source", "source_size", weight.alias("weight")), total, max_epochs, work_dir)
    return plan_repetitions(sized, targets, work_dir, seed)


def repeat_documents(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats`` to ``docs`` (``doc_id``, ``source``, ...) by a plan with the same seed.

    Documents without words are repeated like the others; rows that share an
    id are repeated alike. Existing columns with these names are replaced.
    """
    added = ("source_size", "target", "repeats")
    plan = plan.select(*(F.col(c).alias(f"_{c}") for c in plan.columns))
    joined = docs.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
    repeats = (F.col("_whole") + (_draw(seed) < F.col("_cut")).cast("bigint")).cast("bigint")
    return joined.select(
        *(c for c in docs.columns if c not in added),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        repeats.alias("repeats"),
    )
