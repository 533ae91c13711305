"""Staging DataFrames as Parquet with a controlled file layout.

Staging writes a frame to a folder and returns a scan of the written files,
cutting the upstream lineage: later actions read the files instead of
re-running the plan, and predicates and projections on the result reach the
Parquet scan again.

Replacement is safe against failure and against staging a frame onto its
own input. The new files are written to a fresh sibling folder; only when
that write has succeeded is the old folder renamed aside and the new one
renamed into place. A failed write leaves the old content untouched and
readable. Old content that the same process had written is removed
afterwards; any other stays beside the target under a hidden name, for its
owner to drop.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import fsutil


FILLED = 0.95  # how full compacted files are on average; the rest is room for files with shorter rows


def sibling(path: str, tag: str) -> str:
    """A new hidden name beside ``path``."""
    path = path.rstrip("/")
    head, _, name = path.rpartition("/")
    return f"{head}/.{name}.{tag}-{uuid.uuid4().hex[:12]}"


def write_layout(df: DataFrame, partitions: int | None = None, max_rows_per_file: int | None = None):
    """A DataFrameWriter with the requested layout (0 or None means unset)."""
    if partitions:
        df = df.repartition(int(partitions))
    writer = df.write
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    return writer


def replace_folder(df_writer_fn, target: str, spark, keep_previous: bool = False) -> str | None:
    """Run ``df_writer_fn(new_path)``, then swap the result into ``target`` (see :func:`swap_folder`)."""
    target = target.rstrip("/")
    fresh = fsutil.own(sibling(target, "new"))
    try:
        df_writer_fn(fresh)
    except Exception:
        fsutil.delete_own(spark, fresh)
        raise
    return swap_folder(spark, fresh, target, keep_previous)


def swap_folder(spark, fresh: str, target: str, keep_previous: bool = False) -> str | None:
    """Move the folder ``fresh`` to ``target``; return the folder that holds the previous content if it is kept.

    It is kept if ``keep_previous`` is set or another process wrote it.
    """
    previous = None
    if fsutil.exists(spark, target):
        previous = sibling(target, "old")
        fsutil.rename(spark, target, previous)
    try:
        fsutil.rename(spark, fresh, target)
    except Exception:
        if previous is not None:  # leave the old content where readers expect it
            fsutil.rename(spark, previous, target)
        raise
    if previous is not None and not keep_previous and fsutil.delete_own(spark, previous):
        return None
    return previous


def stage(
    df: DataFrame,
    path: str,
    partitions: int | None = None,
    max_rows_per_file: int | None = None,
    keep_previous: bool = False,
) -> DataFrame:
    """Replace ``path`` with ``df`` as Parquet and return a scan of the written files.

    ``partitions`` spreads rows evenly (round-robin, a shuffle) over that
    many tasks, hence files; ``max_rows_per_file`` caps every file, with or
    without ``partitions``. An empty frame still writes a readable folder with
    its schema.
    """
    spark = df.sparkSession
    schema = df.schema
    replace_folder(lambda p: write_layout(df, partitions, max_rows_per_file).parquet(p), path, spark, keep_previous)
    return spark.read.schema(schema).parquet(path)


def materialize(df: DataFrame, path: str, **options) -> DataFrame:
    """Write ``df`` once to ``path`` (a folder in shared storage) and return a scan of it.

    This cuts lineage like ``checkpoint()`` but computes the plan only once
    (an eager checkpoint of an unpersisted plan computes it twice), and the
    files survive lost executors. ``options`` go to the writer.
    """
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_once(spark, path: str, make: Callable[[], DataFrame], **options) -> DataFrame:
    """The table at ``path``, which is made unless an earlier run has finished it."""
    if fsutil.exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    return materialize(make(), path, **options)


def data_files(spark, path: str) -> DataFrame:
    """One row per Parquet data file below ``path``: ``file`` and ``row_count``.

    Counted from the files' rows by a distributed aggregation on the hidden
    ``_metadata.file_path`` column; markers and checksum files are not data.
    """
    df = spark.read.parquet(path)
    return df.select(F.col("_metadata.file_path").alias("file")).groupBy("file").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def cluster_by_value(df: DataFrame, column: str) -> DataFrame:
    """Distribute rows on ``column`` so that each task writes files for few of its values.

    The ``rebalance`` hint hash-distributes on the value and lets adaptive
    execution merge small partitions and split skewed ones, so a value
    holding a large share of the rows is written by several tasks instead of
    one, without a sampling pass.
    """
    return df.hint("rebalance", column)


def write_partitioned(
    df: DataFrame, path: str, column: str, max_rows_per_file: int | None = None
) -> None:
    """Write one folder per value of ``column``, replacing only the values present.

    Dynamic partition overwrite rewrites exactly the partitions that appear in
    ``df`` and leaves the others as they were; NULL goes to Hive's default
    partition folder. Rows are first distributed on the value (see
    :func:`cluster_by_value`), so each task writes files for a few values
    only, while a value with a large share of the rows still spreads over
    several tasks.
    """
    writer = cluster_by_value(df, column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    writer.partitionBy(column).parquet(path)


def compact(spark, path: str, rows_per_file: int) -> DataFrame:
    """Join the small files of a Parquet folder into files of at most ``rows_per_file`` rows, keeping every row.

    No row is shuffled: each task reads as many whole files as hold about ``rows_per_file`` rows, by the rows
    that the files' footers count and the bytes these take on average, and writes them as one file. The new
    files replace the old ones by a folder swap: readers see the old set or the new set, never a mix.
    """
    packed = _packed_scan(spark, path, rows_per_file)
    replace_folder(lambda p: packed.write.option("maxRecordsPerFile", int(rows_per_file)).parquet(p), path, spark)
    return spark.read.schema(packed.schema).parquet(path)


def _packed_scan(spark, path: str, rows_per_file: int) -> DataFrame:
    """The rows of a Parquet folder, with as many whole files in a task as hold about ``rows_per_file`` rows."""
    rows = spark.read.parquet(path).count()
    packing = spark.newSession()  # has settings of its own
    size = fsutil.space(spark, path)[0]
    packing.conf.set("spark.sql.files.maxPartitionBytes", max(1, int(FILLED * size * rows_per_file / max(1, rows))))
    packing.conf.set("spark.sql.files.openCostInBytes", 0)
    packing.conf.set("spark.sql.files.minPartitionNum", 1)
    return packing.read.parquet(path)
