"""Running totals of keyed changes, however many rows one key has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.staging import materialize
from tidewater.session import fresh_dir


def totals_before(changes: DataFrame, key: str, at: str, values: list[str], slot: int, asked: str | None = None) -> DataFrame:
    """For every ``key`` and whole number ``at`` among ``changes``: the sums of ``values`` over all smaller ``at``.

    If a boolean column ``asked`` is named, only points with a change for which it is true are returned.

    Changes at the same point are added up before anything is shuffled, and
    stored, as their sums are needed twice. The points of a key are then summed
    within slots of width ``slot``, each slot on its own, and the slots' totals
    are carried forward. So no task walks all points of a key, only those of one
    slot or one total per slot.
    """
    start = F.expr(f"{at} - pmod({at}, {slot})")
    wanted = F.coalesce(F.bool_or(asked), F.lit(False)) if asked else F.lit(True)
    points = changes.groupBy(key, at).agg(*(F.sum(v).alias(v) for v in values), wanted.alias("_asked")).withColumn("_slot", start)
    points = materialize(points, f"{fresh_dir(changes.sparkSession, 'totals')}/points")
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = points.groupBy(key, "_slot").agg(*(F.sum(v).alias(v) for v in values), F.bool_or("_asked").alias("_any")).select(
        key, "_slot", "_any", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_carried_{v}") for v in values)
    )
    within = Window.partitionBy(key, "_slot").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    summed = points.select(key, at, "_slot", "_asked", *(F.coalesce(F.sum(v).over(within), F.lit(0)).alias(v) for v in values))
    return summed.filter("_asked").join(carried.filter("_any"), [key, "_slot"]).select(
        key, at, *((F.col(v) + F.col(f"_carried_{v}")).alias(v) for v in values)
    )
