"""Exact top-k search by inner product as a Voronoi kNN join.

With one more component that brings every data vector to the same length, the
largest inner products are the smallest distances. Both sides are grouped by
their nearest pivot. Summaries of the data cells (their closest members) bound
how far each query's k-th neighbour can be; the bounds of a query group and
the triangle inequality then say which data vectors the group can need, and
only those are sent to it. A hot cell is no special case: groups and data are
dealt in tiles of bounded size, and each tile is solved as one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.rows import arrow_schema
from tidewater.operators.staging import materialize

TILE = 16_384  # most queries or data vectors in one tile, on average

VECTORS = "id bigint, v array<bigint>, square double"


def scaled_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: float, *others: str) -> DataFrame:
    """``id``, ``v`` (the floor of ``scale`` times every component), ``square`` (its squared length) and the columns ``others``.

    Null ids and vectors, and vectors with a null or non-finite component, are left out.
    """
    x = F.col(vector_column).cast("array<double>")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    found = rows.filter(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & usable)
    v = F.transform(x, lambda c: F.floor(c * scale))
    found = found.select(F.col(id_column).cast("bigint").alias("id"), v.alias("v"), *others)
    square = F.aggregate("v", F.lit(0.0), lambda a, c: a + c.cast("double") * c)
    return found.select("id", "v", square.alias("square"), *others)


def check_scores(reach: float, reach_q: float) -> type:
    """The number type in which inner products are exact, given the largest squared lengths of both sides.

    Raises ``OverflowError`` if a product may not fit in 64 bits.
    """
    if reach * reach_q >= 2.0**126:
        raise OverflowError("the vectors are so long that a score may not fit in 64 bits")
    return float if reach * reach_q < 2.0**104 else np.int64


def matrix(column: pa.Array, width: int, kind: type = float) -> np.ndarray:
    """An array column as rows of ``width`` numbers; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), kind)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def one_per_id(vectors: DataFrame, *others: str) -> DataFrame:
    """Of rows that share an id, the smallest vector."""
    return vectors.groupBy("id").agg(F.min(F.struct("v", "square", *others)).alias("x")).select("id", "x.*")


def _spread(ids: np.ndarray, over: int | np.ndarray) -> np.ndarray:
    """Deal ids evenly, whatever pattern they follow."""
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % over


def top_k(data: DataFrame, queries: DataFrame, work_dir: str, k: int = 5, pivots: int | None = None) -> DataFrame:
    """Each query's ``k`` largest inner products: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``data`` and ``queries`` come from :func:`scaled_vectors`. A query is not
    compared with rows of its own id; ties go to the smaller ``vec_id``, and a
    query with fewer than ``k`` candidates gets them all. Raises ``OverflowError``
    if scores may leave 64 bits. Missing trailing
    components count as zero. Of rows that share an id, the smallest vector counts.
    At most ``pivots`` data vectors (by default half the root of their number, from 128 to 4,096), a table of ``k + 1`` distances for each, and
    bounds per pivot and query group come to the driver.
    """
    spark = data.sparkSession
    data = materialize(one_per_id(data), f"{work_dir}/data")
    queries = materialize(one_per_id(queries), f"{work_dir}/queries")
    rows, reach, width = data.agg(F.count(F.lit(1)), F.max("square"), F.max(F.size("v"))).first()
    asked, reach_q, width_q = queries.agg(F.count(F.lit(1)), F.max("square"), F.max(F.size("v"))).first()
    result = "query_id bigint, vec_id bigint, score bigint"
    if not rows or not asked:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    width = max(width, width_q)
    slack = 1e-3 + 1e-6 * max(reach, reach_q) ** 0.5  # widens the bounds against rounding
    kind = check_scores(reach, reach_q)

    def lifted(batch: pa.RecordBatch, is_data: bool) -> np.ndarray:
        square = batch.column(2).to_numpy()
        return np.column_stack([matrix(batch.column(1), width), np.sqrt(np.maximum(reach - square, 0)) if is_data else 0 * square])

    pivots = pivots or min(4096, max(128, int(rows**0.5) // 2))
    chosen = data.orderBy(F.xxhash64("id"), "id").limit(pivots).toArrow().combine_chunks().to_batches()
    centres = spark.sparkContext.broadcast(np.unique(lifted(chosen[0], True), axis=0))
    count = len(centres.value)

    # Data cells: nearest pivot and distance to it.
    cells = f"{VECTORS}, cell int, far double"
    cell_fields = arrow_schema(cells)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(lifted(batch, True), centres.value)
            cell = far.argmin(axis=1)
            more = [pa.array(cell, pa.int32()), pa.array(far[np.arange(len(cell)), cell])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], schema=cell_fields)

    placed = materialize(data.mapInArrow(assign, cells), f"{work_dir}/cells")
    nearest = Window.partitionBy("cell").orderBy("far")
    closest = placed.select("cell", "far").withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1)
    members = np.array([(r["cell"], r["far"]) for r in closest.collect()])  # at most k + 1 for each pivot

    # Query cells, packed into groups: neighbouring small cells share one, a large cell is dealt over several.
    def home(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = _distances(lifted(batch, False), centres.value).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cell, pa.int32())], names=["id", "cell"])

    sizes = queries.mapInArrow(home, "id bigint, cell int").groupBy("cell").count().collect()
    room = min(TILE, max(256, -(-asked // 8)))
    first, split, groups = np.zeros(count, int), np.ones(count, int), 0
    size_of, taken, order = {r["cell"]: r["count"] for r in sizes}, 0, [0]
    apart = _distances(centres.value, centres.value)
    while len(order) < count:  # each next pivot is the closest one not visited yet
        left = np.setdiff1d(np.arange(count), order)
        order.append(int(left[apart[order[-1], left].argmin()]))
    for cell in order:
        n = size_of.get(cell, 0)
        if taken and taken + n > room:
            groups, taken = groups + 1, 0
        first[cell], split[cell] = groups, -(-n // room) or 1
        groups, taken = groups + split[cell] - 1, (taken + n if split[cell] == 1 else room)
    groups += 1

    # Bounds: a query's k-th neighbour is no farther than the k-th smallest way over a pivot to a member.
    bounds = "grp int, cell int, low double, high double"
    bound_fields = arrow_schema(bounds)

    def bound(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full((groups, count), np.inf), np.full((groups, count), -np.inf)
        for batch in batches:
            far, group = _distances(lifted(batch, False), centres.value), group_of(batch)
            ways = far[:, members[:, 0].astype(int)] + members[:, 1]
            kth = np.partition(ways, k, axis=1)[:, k] if len(members) > k else np.full(len(far), np.inf)
            np.minimum.at(low, group, far - kth[:, None] - slack)
            np.maximum.at(high, group, far + kth[:, None] + slack)
        used = np.flatnonzero(high[:, 0] > -np.inf)
        if len(used):
            columns = [np.repeat(used, count), np.tile(np.arange(count), len(used)), low[used].ravel(), high[used].ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, bound_fields)], schema=bound_fields)

    def group_of(batch: pa.RecordBatch) -> np.ndarray:
        cell = _distances(lifted(batch, False), centres.value).argmin(axis=1)
        return first[cell] + _spread(batch.column(0).to_numpy(), split[cell])

    low, high = np.full((groups, count), np.inf), np.full((groups, count), -np.inf)
    for r in queries.mapInArrow(bound, bounds).groupBy("grp", "cell").agg(F.min("low"), F.max("high")).collect():
        low[r[0], r[1]], high[r[0], r[1]] = r[2], r[3]
    limits = spark.sparkContext.broadcast((low, high))

    def needed(batch: pa.RecordBatch, group: int) -> np.ndarray:
        """Where the data vectors stand that a query group can need."""
        cell, far = batch.column(3).to_numpy(), batch.column(4).to_numpy()
        return np.flatnonzero((far >= limits.value[0][group, cell]) & (far <= limits.value[1][group, cell]))

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.array([len(needed(batch, g)) for g in range(groups)]) for batch in batches), np.zeros(groups, int))
        yield pa.RecordBatch.from_arrays([pa.array(range(groups), pa.int32()), pa.array(total, pa.int64())], names=["grp", "n"])

    # Tiles: a query group meets the data that it can need, in as many blocks as that takes.
    sent = np.zeros(groups)
    for r in placed.mapInArrow(tally, "grp int, n bigint").groupBy("grp").agg(F.sum("n")).collect():
        sent[r[0]] = r[1]
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    blocks = np.maximum(np.ceil(np.maximum(sent / TILE, parallel * sent / max(1, sent.sum()))), 1).astype(int)
    tiles = "grp int, block int, id bigint, v array<bigint>"
    tile_fields = arrow_schema(tiles)

    def dealt(batch: pa.RecordBatch, at: np.ndarray, group: np.ndarray, block: np.ndarray) -> pa.RecordBatch:
        rest = [batch.column(i).take(pa.array(at)) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array(group, pa.int32()), pa.array(block, pa.int32()), *rest], schema=tile_fields)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for g in range(groups):
                at = needed(batch, g)
                yield dealt(batch, at, np.full(len(at), g), _spread(batch.column(0).to_numpy()[at], blocks[g]))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = group_of(batch)
            for b in range(blocks.max()):
                at = np.flatnonzero(blocks[group] > b)
                yield dealt(batch, at, group[at], np.full(len(at), b))

    found_fields = arrow_schema(result)

    def solve(asking: pa.Table, near: pa.Table) -> pa.Table:
        ids = near.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        x = matrix(near.column("v").combine_chunks(), width, kind)[order]
        q, own = matrix(asking.column("v").combine_chunks(), width, kind), asking.column("id").to_numpy()
        out: list[tuple[np.ndarray, ...]] = []
        for at in range(0, len(q), 256):
            scores = q[at : at + 256] @ x.T
            for who, score in zip(own[at : at + 256], scores):
                use = ids != who
                those, score = ids[use], score[use]
                if len(score) > k:
                    best = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
                    those, score = those[best], score[best]
                top = np.argsort(-score, kind="stable")[:k]
                out.append((np.full(len(top), who), those[top], score[top].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=found_fields)

    left = queries.mapInArrow(ask, tiles).groupBy("grp", "block")
    right = placed.mapInArrow(send, tiles).groupBy("grp", "block")
    scored = left.cogroup(right).applyInArrow(solve, result)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
