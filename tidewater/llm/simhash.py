"""SimHash near-duplicates by the generalised pigeonhole principle.

Two 64-bit fingerprints within distance ``k`` must agree closely somewhere: if
the bits are cut into parts with thresholds ``t_1 .. t_m`` and the sum of
``t_i + 1`` is ``k + 1``, some part differs in at most ``t_i`` bits. Parts are
formed of correlated bits, so that the others stay selective, and dynamic
programming spends the thresholds where they cost the fewest candidates.
Probing a part with threshold ``t`` means masking every choice of ``t`` of its
bits; two fingerprints that agree there within ``t`` share a masked value.

Texts with equal fingerprints are one class. Within a group that shares a
probe, a search over exact distances links the classes by a spanning forest,
so a dense group yields one edge per class, not one per pair. Groups too
large for one task are probed again on their remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import arrow_schema, per_text
from tidewater.operators.components import connected_components
from tidewater.operators.staging import materialize

BITS = 64
SAMPLE = 4096  # fingerprints that estimate candidate counts; they steer cost only, never the result
GROUP = 4096  # largest group that is searched as one


def fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text over word shingles, as signed integers."""
    found = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        words = text.lower().split()  # folds ASCII letters and splits at ASCII white space only
        if not words:
            continue
        if len(words) <= shingle:
            found[i] = xxhash.xxh64_intdigest(b" ".join(words), 42)
            continue
        counts, total = np.zeros(BITS, np.int64), len(words) - shingle + 1
        for at in range(0, total, 1 << 16):
            columns = [words[at + k : min(at + (1 << 16), total) + k] for k in range(shingle)]
            hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*columns))], "<u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts += bits.sum(axis=0, dtype=np.int64)
        found[i] = np.packbits(2 * counts > total, bitorder="little").view("<u8")[0]
    return found.view(np.int64)


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a bigint. Null and empty texts have 0."""
    return per_text(lambda texts: fingerprints(texts, shingle).tolist(), "bigint")(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _mask(bits: Iterable[int]) -> int:
    return sum(1 << int(b) for b in bits)


def correlated_parts(sample: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of similar size, each grown from bits that vary together."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0) if len(bits) else 0
    scale = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    alike = np.abs(bits.T @ bits) / np.outer(scale, scale)
    free, found = set(range(BITS)), []
    for k in range(parts):
        group = [max(free, key=lambda b: (alike[b, sorted(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < BITS // parts + (k < BITS % parts):
            group.append(max(free, key=lambda b: (alike[b, group].sum(), -b)))
            free.remove(group[-1])
        found.append(group)
    return found


def allocate(sample: np.ndarray, rows: int, distance: int) -> list[int]:
    """The masks to probe, as the bits that must agree: the cheapest cut and thresholds for ``rows`` fingerprints.

    Cost is the number of probes written plus the pairs expected to share one.
    """
    best: tuple[float, list[int]] = (float("inf"), [])
    everything = (1 << BITS) - 1
    apart = sample[: len(sample) // 2, None] ^ sample[None, len(sample) // 2 : 2 * (len(sample) // 2)]
    for count in range(1, distance + 2):
        parts = correlated_parts(sample, count)
        # spent[s]: the least cost of parts so far that use s of the distance + 1 units, and their masks.
        spent: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            differ = np.bitwise_count(apart & np.uint64(_mask(part)))
            after: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, masks) in spent.items():
                for units in range(distance + 2 - used):
                    if units and comb(len(part), units - 1) > 128:
                        continue
                    more, probes = 0.0, []
                    if units:
                        probes = [_mask(part) & ~_mask(out) & everything for out in combinations(part, units - 1)]
                        share = (np.count_nonzero(differ < units) + 1) / (differ.size + 1)
                        more = rows * len(probes) + share * rows * rows / 2
                    if cost + more < after.get(used + units, (float("inf"),))[0]:
                        after[used + units] = (cost + more, masks + probes)
            spent = after
        best = min(best, spent.get(distance + 1, best), key=lambda x: x[0])
    return best[1]


def _spanning_links(codes: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Index pairs that connect all ``codes`` within ``distance`` of each other, one per newly reached code."""
    left = np.arange(len(codes))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(codes[left] ^ codes[at]) <= distance
            if near.any():
                for i in left[near]:
                    yield at, i
                queue.extend(left[near])
                left = left[~near]


LINKS = "a bigint, b bigint"


def _link_groups(probed: DataFrame, distance: int) -> DataFrame:
    """Spanning links of every group of ``probed`` (``id``, ``code``, ``mask``, ``value``) rows that share mask and value."""
    fields = arrow_schema(LINKS)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[np.ndarray, ...] = tuple(np.empty(0, np.int64) for _ in range(4))
        for batch in _ended(batches):
            if batch is not None:
                new = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
                held = tuple(np.concatenate(p) for p in zip(held, new))
            ids, codes, masks, values = held
            if not len(ids):
                continue
            starts = np.flatnonzero(np.r_[True, (masks[1:] != masks[:-1]) | (values[1:] != values[:-1])])
            ends = np.r_[starts[1:], len(ids)]
            if batch is not None:  # the last group may go on in the next batch
                held = tuple(c[starts[-1] :] for c in held)
                starts, ends = starts[:-1], ends[:-1]
            codes, links = codes.view(np.uint64), []
            for s, e in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
                links += [(ids[s + i], ids[s + j]) for i, j in _spanning_links(codes[s:e], distance)]
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=fields)

    dealt = probed.select("id", "code", "mask", "value").repartition("mask", "value")
    return dealt.sortWithinPartitions("mask", "value", "id").mapInArrow(link, LINKS)


def _ended(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _probe(rows: DataFrame, masks: Column) -> DataFrame:
    return rows.withColumn("mask", F.explode(masks)).withColumn("value", F.col("code").bitwiseAND(F.col("mask")))


def near_duplicate_classes(marked: DataFrame, work_dir: str, distance: int = 3) -> DataFrame:
    """The component of every distinct fingerprint in ``marked`` (``doc_id``, ``code``).

    Returns ``code`` and ``component_id``: the smallest ``doc_id`` that is
    reachable over links of at most ``distance`` differing bits. Null ids take
    no part. Intermediate tables are written below ``work_dir`` (shared storage).
    """
    classes = marked.filter(F.col("doc_id").isNotNull()).groupBy("code").agg(F.min("doc_id").alias("id"))
    classes = materialize(classes, f"{work_dir}/classes")
    rows = classes.count()
    sample = classes.orderBy(F.xxhash64("code"), "code").select("code").limit(SAMPLE).collect()  # bounded
    masks = allocate(np.array([r["code"] for r in sample], np.int64).view(np.uint64), rows, distance)

    probed, links, level = _probe(classes, F.array(*(F.lit(_signed(m)) for m in masks))) if masks else None, [], 0
    while probed is not None:
        sizes = probed.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > GROUP)
        large = materialize(sizes.drop("n"), f"{work_dir}/large-{level}")
        again = None
        if not large.isEmpty():
            # At most `distance` bits differ outside the mask, so one of distance + 1 parts of them agrees.
            narrower = {}
            for m in sorted(set(masks)):
                rest = [b for b in range(BITS) if not m >> b & 1]
                narrower[m] = sorted({m | _mask(rest[k :: distance + 1]) for k in range(distance + 1)})
            wide = F.create_map(*(x for m, ms in narrower.items() for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(n)) for n in ms)))))
            hot = materialize(probed.join(large, ["mask", "value"], "left_semi").select("id", "code", "mask"), f"{work_dir}/hot-{level}")
            again = _probe(hot.select("id", "code", wide[F.col("mask")].alias("masks")), F.col("masks"))
            probed = probed.join(large, ["mask", "value"], "left_anti")
            masks = [n for ms in narrower.values() for n in ms]
        links.append(materialize(_link_groups(probed, distance), f"{work_dir}/links-{level}"))
        probed, level = again, level + 1

    joined = links[0] if links else classes.select(F.col("id").alias("a"), F.col("id").alias("b"))
    for more in links[1:]:
        joined = joined.unionByName(more)
    found = connected_components(joined, f"{work_dir}/rounds")
    out = classes.join(found, classes["id"] == found["vertex"], "left")
    return materialize(out.select("code", F.coalesce("component", "id").alias("component_id")), f"{work_dir}/components")
