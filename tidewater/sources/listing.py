"""Snapshots of a storage tree taken from recursive file listings.

A listing table holds, per watched root, one row per entry each time the
root is listed. Most reports look at a root's latest listing: its rows with
the greatest ``listed_at``. Rows repeated by a retried listing page are
exact copies, so ``distinct`` over the projected columns counts each path once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_listing(listing: DataFrame) -> DataFrame:
    """Rows of each root's most recent listing (copies still present).

    The per-root maxima are a tiny aggregate (one row per root after a
    partial aggregation), joined back with a left-semi join that adaptive
    execution turns into a broadcast once it has measured that side; no
    listing row is shuffled by root, so one huge root does not make a hot task.
    """
    newest = listing.groupBy("root_id").agg(F.max("listed_at").alias("listed_at"))
    return listing.join(newest, ["root_id", "listed_at"], "left_semi")


def listing_stamps(listing: DataFrame) -> DataFrame:
    """Per root: ``latest`` and ``previous`` listing times (``previous`` NULL for a single listing).

    Built from the distinct (root, listed_at) pairs, which number one per
    listing run, so the window below sees a handful of rows per root.
    """
    stamps = listing.select("root_id", "listed_at").distinct()
    w = Window.partitionBy("root_id").orderBy(F.col("listed_at").desc())
    ranked = stamps.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= 2)
    return ranked.groupBy("root_id").agg(
        F.max("listed_at").alias("latest"),
        F.max(F.when(F.col("_k") == 2, F.col("listed_at"))).alias("previous"),
    )


def previous_listing(listing: DataFrame) -> DataFrame:
    """Rows of each root's second most recent listing."""
    prev = listing_stamps(listing).select("root_id", F.col("previous").alias("listed_at")).filter(
        F.col("listed_at").isNotNull()
    )
    return listing.join(prev, ["root_id", "listed_at"], "left_semi")


def latest_entries(listing: DataFrame, *columns: str) -> DataFrame:
    """Distinct rows of the latest listings, projected onto ``columns``.

    ``path`` should be among the columns so that the projection keeps one
    row per path.
    """
    return latest_listing(listing).select(*columns).distinct()


def is_visible_data_file(name="name", is_dir="is_dir") -> Column:
    """A file whose name starts with neither ``.`` nor ``_`` (markers and checksums are not data)."""
    n = F.col(name) if isinstance(name, str) else name
    d = F.col(is_dir) if isinstance(is_dir, str) else is_dir
    return ~d & ~n.startswith(".") & ~n.startswith("_")


def ancestors(path) -> Column:
    """Every proper ancestor of a path: each prefix that ends just before a ``/``.

    ``/a/b/c`` gives ``['', '/a', '/a/b']``. A path starts with ``p + '/'``
    exactly when ``p`` is in this list, so the list serves exact-text
    "below this folder" tests without comparing every folder to every file.
    """
    p = F.col(path) if isinstance(path, str) else path
    parts = F.split(p, "/", -1)
    lengths = F.slice(F.sequence(F.lit(0), F.size(parts) - 1), F.lit(2), F.size(parts))  # none for a path without '/'
    return F.transform(lengths, lambda i: F.array_join(F.slice(parts, 1, i), "/"))
