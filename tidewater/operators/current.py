"""Current versions of keyed rows: the latest delivery of every alert or verdict.

The feed redelivers alerts and sends later versions of them. "Current"
means, per key, the row with the greatest arrival time. The plan is a
``row_number() = 1`` filter, which Spark rewrites into a partial
``WindowGroupLimit`` before the shuffle: each map task forwards only its
newest row per key, so a key that holds a third of all rows sends one row
per map task instead of all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep, per ``key``, the first row in ``order`` (put the newest first)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def current_alerts(alerts: DataFrame) -> DataFrame:
    """One row per ``alert_id``: its row with the greatest ``ingest_ts``.

    ``batch_id`` breaks ties between distinct rows so that a recomputed task
    picks the same row.
    """
    return latest_per_key(alerts, "alert_id", [F.col("ingest_ts").desc(), F.col("batch_id").desc()])


VERDICT_REQUIRED = ("verdict", "is_threat", "enriched_at", "hit_count", "confidence")


def well_formed_verdicts(verdicts: DataFrame) -> DataFrame:
    """Verdict rows whose declared non-nullable fields are all present."""
    cond = None
    for name in VERDICT_REQUIRED:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return verdicts.filter(cond)


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Per alert, its well-formed verdict with the greatest ``enriched_at``."""
    return latest_per_key(
        well_formed_verdicts(verdicts),
        "alert_id",
        [F.col("enriched_at").desc(), F.col("batch_id").desc(), F.col("verdict"), F.col("is_threat")],
    )
