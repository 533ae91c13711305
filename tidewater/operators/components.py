"""Connected components of large undirected graphs.

Alternating large-star and small-star rounds turn every component into a star
around its smallest vertex in a logarithmic number of rounds. Each round's
edges and minima are written once to shared storage: a lost executor repeats
part of one round, and both sides of a join are plain scans, so adaptive
execution can broadcast the minima or split the partition of a vertex that
holds a large share of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.staging import materialize


def connected_components(edges: DataFrame, work_dir: str, max_rounds: int = 200) -> DataFrame:
    """(``vertex``, ``component``) for every vertex on an edge of ``edges`` (``a``, ``b``).

    The component is its smallest vertex. Null ends and loops are ignored.
    Raises if ``max_rounds`` rounds are not enough.
    """
    e = edges.filter(F.col("a") != F.col("b")).select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"))
    e = materialize(e.distinct(), f"{work_dir}/edges-0")
    before = _fingerprint(e)
    for k in range(1, max_rounds + 1):
        if not before[0]:
            break
        e = _large_star(e, f"{work_dir}/large-{k}")
        e = materialize(_small_star(e, f"{work_dir}/small-{k}"), f"{work_dir}/edges-{k}")
        now = _fingerprint(e)
        if now == before:  # only stars around minima stay as they are
            break
        before = now
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return e.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))


def _fingerprint(e: DataFrame) -> tuple:
    """Tells one edge set from another: the number of edges and their hashes combined, which no number of edges can overflow."""
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("lo", "hi"))).first())


def _large_star(e: DataFrame, work_dir: str) -> DataFrame:
    """Link each neighbour larger than ``u`` to the smallest of ``u`` and its neighbours."""
    both = e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )
    least = materialize(both.groupBy("u").agg(F.min("v").alias("m")).filter(F.col("m") < F.col("u")), f"{work_dir}-minima")
    # A vertex without a smaller neighbour keeps its edges as they are.
    moved = e.join(least, e["lo"] == least["u"], "left")
    return materialize(moved.select(F.coalesce("m", "lo").alias("lo"), "hi").distinct(), work_dir)


def _small_star(e: DataFrame, work_dir: str) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of them."""
    least = materialize(e.groupBy("hi").agg(F.min("lo").alias("m")), f"{work_dir}-minima")
    moved = e.join(least, "hi").filter(F.col("lo") != F.col("m"))
    linked = moved.select(F.col("m").alias("lo"), F.col("lo").alias("hi"))
    return linked.unionByName(least.select(F.col("m").alias("lo"), "hi")).distinct()
