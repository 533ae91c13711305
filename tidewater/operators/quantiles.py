"""Exact per-group order statistics without gathering a group in one task.

``percentile_disc`` keeps every distinct value of a group in one aggregation
buffer, so a group holding a third of the rows lands in one task. Here the
rows are instead sorted across tasks by a range partitioning on
(group, value, tiebreak) -- unique keys, so even a value repeated millions of
times can be split -- and written once. Per-task counts (a table of tasks x
groups) give, for each group, the task holding the wanted rank and the rank
inside that task; only those few tasks' rows are read again to pick the
value. Every step handles at most one range partition per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.staging import materialize


def lower_quantile(
    df: DataFrame, group: str, value: str, tiebreak: str, q: float, work_dir: str, partitions: int | None = None
) -> DataFrame:
    """Per ``group``: the smallest ``value`` with at least ``q`` of the group's rows at or below it.

    Returns (``group``, ``n``, ``quantile``); NULL groups are a group of
    their own and NULL values are ignored.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.col(group).alias("g"), F.col(value).alias("v"), F.col(tiebreak).alias("t")).filter(
        F.col("v").isNotNull()
    )
    ranged = rows.repartitionByRange(parts, "g", "v", "t").withColumn("pid", F.spark_partition_id())
    ranged = materialize(ranged, f"{work_dir}/sorted")
    counts = ranged.groupBy("g", "pid").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("g").orderBy("pid")
    spans = (
        counts.withColumn("upto", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("n", F.sum("c").over(Window.partitionBy("g")))
        .withColumn("k", F.ceil(F.col("n") * F.lit(q)).cast("bigint"))
        .withColumn("k", F.greatest(F.col("k"), F.lit(1)))
        .filter((F.col("upto") >= F.col("k")) & (F.col("upto") - F.col("c") < F.col("k")))
        .select("g", "pid", "n", (F.col("k") - (F.col("upto") - F.col("c"))).alias("local_k"))
    )
    targets = spans.select(F.col("g").alias("tg"), F.col("pid").alias("tp"), "n", "local_k")
    cond = ranged["g"].eqNullSafe(targets["tg"]) & (ranged["pid"] == targets["tp"])
    picked = ranged.join(targets, cond)
    local = Window.partitionBy("g", "pid").orderBy("v", "t")
    chosen = picked.withColumn("r", F.row_number().over(local)).filter(F.col("r") == F.col("local_k"))
    return chosen.select(F.col("g").alias(group), "n", F.col("v").alias("quantile"))
