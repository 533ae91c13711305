"""Hard negatives for contrastive training, bounded along spanning trees of anchors.

An anchor's negatives are rows of other labels that score nearly as high as one
of its positives. Anchors that lie close together are joined into a minimum
spanning tree. Once a parent anchor's score with a candidate is known, a child's
score differs from it by at most the length of the edge between the two anchors
times the candidate's norm. Only candidates whose bounds overlap a window that
the child asks for are scored again; the others hand their wider bounds on.

Trees hold a bounded number of anchors, and the rows are dealt in blocks of
bounded size, whatever their labels are, so a hot label is no special case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.rows import arrow_schema
from tidewater.llm.top_k import check_scores, matrix, one_per_id
from tidewater.operators.staging import materialize

TREE = 512  # anchors in one tree, on average
TREES = 16  # trees that share one copy of the rows
BLOCK = 16_384  # rows in one block, on average

TREE_SCHEMA = "id bigint, v array<bigint>, square double, label bigint, tree int, step int, parent int, edge double"
POSITIVES = "anchor_id bigint, positive_id bigint, positive_score bigint"
NEGATIVES = f"{POSITIVES}, negative_id bigint, negative_score bigint"


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows of ``x`` in an order that visits parents first, each one's parent in that order (-1: root) and edge length."""
    n = len(x)
    away, nearest, reached = np.full(n, np.inf), np.zeros(n, int), np.zeros(n, bool)
    children: list[list[int]] = [[] for _ in range(n)]
    at = 0
    for _ in range(n - 1):
        reached[at] = True
        far = np.sqrt(((x - x[at]) ** 2).sum(1))
        closer = (far < away) & ~reached
        away[closer], nearest[closer] = far[closer], at
        at = int(np.where(reached, np.inf, away).argmin())
        children[nearest[at]].append(at)
    order, parents, waiting = [], [], [(0, -1)]
    while waiting:
        row, parent = waiting.pop()
        waiting += [(child, len(order)) for child in children[row]]
        order.append(row)
        parents.append(parent)
    away[0] = 0
    return np.array(order), np.array(parents), away[order]


def _with_trees(anchors: DataFrame) -> DataFrame:
    """Join the anchors of each partition, which lie close together, into a tree."""
    fields = arrow_schema(TREE_SCHEMA)

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pa.Table.from_batches(batches, schema=pa.schema(list(fields)[:4])).combine_chunks().to_batches():
            order, parents, edges = spanning_tree(matrix(rows.column(1), int(np.diff(rows.column(1).offsets).max())))
            more = [np.full(len(order), TaskContext.get().partitionId()), np.arange(len(order)), parents, edges]
            columns = [*rows.take(pa.array(order)).columns, *(pa.array(c, fields.field(i + 4).type) for i, c in enumerate(more))]
            yield pa.RecordBatch.from_arrays(columns, schema=fields)

    return anchors.mapInArrow(grow, TREE_SCHEMA)


def _walk(
    anchors: pa.Table, x: np.ndarray, norms: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per anchor: the rows of ``x`` that ``wanted(anchor, low, high)`` picks by the bounds of their scores, and these scores."""
    tree, step, parent = (anchors.column(c).to_numpy() for c in ("tree", "step", "parent"))
    edge = anchors.column("edge").to_numpy() * (1 + 1e-9) + 1e-6  # bounds are widened against rounding
    q = matrix(anchors.column("v").combine_chunks(), x.shape[1], x.dtype)
    last_child = {(t, p): s for t, p, s in sorted(zip(tree, parent, step))}
    held: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for i in np.lexsort((step, tree)):
        above = (tree[i], parent[i])
        if parent[i] < 0:
            held.clear()
            score, reach = x @ q[i], np.zeros(len(x))
            picked = np.flatnonzero(wanted(i, score, score))
        else:
            score, reach = held.pop(above) if last_child[above] == step[i] else tuple(a.copy() for a in held[above])
            reach += edge[i]
            slack = reach * norms + 1 + 2.0**-48 * np.abs(score)
            picked = np.flatnonzero(wanted(i, score - slack, score + slack))
            score[picked] = x[picked] @ q[i] if len(picked) < len(x) else x @ q[i]
            reach[picked] = 0
        yield i, picked, score[picked]
        if (tree[i], step[i]) in last_child:
            held[tree[i], step[i]] = score, reach


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` largest scores stand, the earlier of equal ones first."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return at[np.argsort(-scores[at], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")


def _kth(low: np.ndarray, k: int) -> float:
    """The ``k``-th largest lower bound: whatever cannot reach it is not among the best ``k``."""
    return np.partition(low, len(low) - k)[len(low) - k] if len(low) >= k else -np.inf


def hard_negatives(
    data: DataFrame, anchors: DataFrame, work_dir: str, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For each anchor and positive, the best ``negatives`` rows of other labels inside a window below the positive.

    Both frames hold ``id``, ``v``, ``square`` (see :func:`top_k.scaled_vectors`) and a whole number ``label``.
    Positives are the ``positives`` rows of the anchor's label, itself left out, with the highest inner products. A negative's
    score is between ``window[0]`` and ``window[1]`` percent of the positive's. Ties go to the smaller id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without a label or id are left out, and of rows that share an id the smallest vector counts. An anchor without
    positives, or without rows in its windows, gives nothing. Raises ``OverflowError`` if scores may leave 64 bits.
    """
    spark = data.sparkSession
    data = materialize(one_per_id(data.filter("label is not null"), "label"), f"{work_dir}/data")
    anchors = materialize(one_per_id(anchors.filter("label is not null"), "label"), f"{work_dir}/anchors")
    rows, reach, width = data.agg(F.count(F.lit(1)), F.max("square"), F.max(F.size("v"))).first()
    asked, reach_q, width_q = anchors.agg(F.count(F.lit(1)), F.max("square"), F.max(F.size("v"))).first()
    result = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not rows or not asked:
        return spark.createDataFrame([], result)
    kind, width = check_scores(reach, reach_q), max(width, width_q)

    # Neighbours along one direction, that of the first anchor, go to the same tree.
    start = F.array(*(F.lit(c) for c in anchors.orderBy("id").first()["v"])).cast("array<bigint>")
    product = F.zip_with("v", start, lambda a, b: F.coalesce(a.cast("double") * b, F.lit(0.0)))
    along = anchors.withColumn("along", F.aggregate(product, F.lit(0.0), lambda a, b: a + b))
    placed = along.repartitionByRange(-(-asked // TREE), "along", "id").drop("along")
    trees = materialize(_with_trees(placed), f"{work_dir}/trees")

    packs = -(-(trees.agg(F.max("tree")).first()[0] + 1) // TREES)
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    blocks = max(-(-rows // BLOCK), -(-parallel // packs))
    near = data.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)), "pack": F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))})

    def in_tiles(solve: Callable[[pa.Table, pa.Table], pa.Table], asking: DataFrame, schema: str) -> DataFrame:
        dealt = asking.withColumns({"block": F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))), "pack": F.floor(F.col("tree") / TREES).cast("int")})
        return dealt.groupBy("pack", "block").cogroup(near.groupBy("pack", "block")).applyInArrow(solve, schema)

    def unpack(block: pa.Table) -> tuple[np.ndarray, ...]:
        block = block.sort_by("id")  # so that ties go to the smaller id
        x = matrix(block.column("v").combine_chunks(), width, kind)
        return block.column("id").to_numpy(), block.column("label").to_numpy(), np.sqrt(block.column("square").to_numpy()), x

    positive_fields, negative_fields = arrow_schema(POSITIVES), arrow_schema(NEGATIVES)

    def table(columns: list[list], fields: pa.Schema) -> pa.Table:
        return pa.Table.from_arrays([pa.array(np.concatenate(c).astype(np.int64) if c else [], pa.int64()) for c in columns], schema=fields)

    def find_positives(asking: pa.Table, block: pa.Table) -> pa.Table:
        ids, labels, norms, x = unpack(block)
        own, label = asking.column("id").to_numpy(), asking.column("label").to_numpy()

        def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = (labels == label[i]) & (ids != own[i])
            return same & (high >= _kth(low[same], positives))

        out: list[list] = [[], [], []]
        for i, at, scores in _walk(asking, x, norms, wanted):
            best = _best(scores, positives)
            for column, values in zip(out, (np.full(len(best), own[i]), ids[at[best]], scores[best])):
                column.append(values)
        return table(out, positive_fields)

    def find_negatives(asking: pa.Table, block: pa.Table) -> pa.Table:
        ids, labels, norms, x = unpack(block)
        own, label, pairs = asking.column("id").to_numpy(), asking.column("label").to_numpy(), asking.column("positives").to_pylist()
        windows = [[(-(-window[0] * p["positive_score"] // 100), window[1] * p["positive_score"] // 100) for p in those] for those in pairs]

        def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            other, picked = labels != label[i], np.zeros(len(ids), bool)
            for least, most in windows[i]:
                inside = other & (low >= least) & (high <= most)
                picked |= other & (low <= most) & (high >= max(least, _kth(low[inside], negatives)))
            return picked

        out: list[list] = [[], [], [], [], []]
        for i, at, scores in _walk(asking, x, norms, wanted):
            for (least, most), p in zip(windows[i], pairs[i]):
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                best = inside[_best(scores[inside], negatives)]
                pair = (np.full(len(best), value) for value in (own[i], p["positive_id"], p["positive_score"]))
                for column, values in zip(out, (*pair, ids[at[best]], scores[best])):
                    column.append(values)
        return table(out, negative_fields)

    best = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    found = in_tiles(find_positives, trees, POSITIVES).withColumn("n", F.row_number().over(best)).filter(F.col("n") <= positives)
    grouped = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    # Anchors without positives stay, since bounds pass through them.
    asking = materialize(trees.join(grouped, "id", "left").withColumn("positives", F.coalesce("positives", F.array())), f"{work_dir}/asking")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    ranked = in_tiles(find_negatives, asking, NEGATIVES).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
