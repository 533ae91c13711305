"""Retention: drop the rows of a catalog table that arrived before a cutoff.

The rows to keep are written to fresh folders beside the old ones, and the
table is then pointed at them in the catalog. Readers going through the
catalog always find every kept row; if the write fails the table is
untouched. A partitioned table is purged partition by partition: those wholly
before the cutoff go, those that it cuts are rewritten, and all others are left alone.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidewater.operators import fsutil
from tidewater.operators.staging import cluster_by_value


def table_location(spark: SparkSession, table: str, partition: str = "") -> str:
    """The storage location of a catalog table, or of one of its partitions."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table} {partition}").filter(F.col("col_name") == "Location").collect()
    if not rows:
        raise ValueError(f"table {table} has no storage location")
    return rows[0]["data_type"].rstrip("/")


def _beside(path: str) -> str:
    """A new folder name beside ``path``, which may be such a name itself."""
    head, _, name = path.rpartition("/")
    return fsutil.own(f"{head}/{name.split('.v-')[0]}.v-{uuid.uuid4().hex[:12]}")


def _write_fresh(spark: SparkSession, path: str, write) -> str:
    fresh = _beside(path)
    try:
        write(fresh)
    except Exception:
        fsutil.delete_own(spark, fresh)
        raise
    return fresh


def _partition_clause(spec: dict[str, str | None]) -> str:
    def literal(value: str | None) -> str:
        return "null" if value is None else f"'{_quoted(value)}'"

    return "PARTITION (" + ", ".join(f"`{name}` = {literal(value)}" for name, value in spec.items()) + ")"


def _purge_partitions(spark: SparkSession, table: str, column: str, cutoff: dt.datetime, names: list[str]) -> list[str]:
    """Purge each partition by its own rows; return the folders that no longer belong to the table."""
    rows = spark.table(table)
    keep = F.coalesce(F.col(column) >= F.lit(cutoff), F.lit(False))
    texts = [F.col(name).cast("string").alias(name) for name in names]
    spec = F.to_json(F.struct(*texts), {"ignoreNullFields": "false"})
    counted = rows.groupBy(spec.alias("spec")).agg(F.count_if(keep).alias("kept"), F.count(F.lit(1)).alias("held"))
    touched = {r["spec"]: r["kept"] for r in counted.filter("kept < held").collect()}  # an entry for each partition to change
    cut = [spec for spec, kept in touched.items() if kept]
    if cut:  # the condition holds partition columns only, so no other partition is read
        kept = cluster_by_value(rows.filter(keep & spec.isin(cut)), names[0])
        fresh = _write_fresh(spark, table_location(spark, table), kept.write.partitionBy(*names).parquet)
    old, folder_name = [], spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for text, kept in touched.items():
        values = json.loads(text)
        clause = _partition_clause(values)
        old.append(table_location(spark, table, clause))
        if kept:
            target = fsutil.own("/".join([fresh, *(folder_name(n, v) for n, v in values.items())]))
        else:  # dropping a partition may delete its files, so it first points to an empty folder made here
            target = _beside(old[-1])
            fsutil.mkdirs(spark, target)
        spark.sql(f"ALTER TABLE {table} {clause} SET LOCATION '{_quoted(target)}'")
        if not kept:
            spark.sql(f"ALTER TABLE {table} DROP {clause}")
            fsutil.delete_own(spark, target)
    return old


def _quoted(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def purge_before(spark: SparkSession, table: str, column: str, cutoff: dt.datetime) -> list[str]:
    """Keep only the rows of ``table`` whose ``column`` is at or after ``cutoff``.

    Returns the folders that held the old content and are left for their owner to drop; those
    that this process had made are deleted. Purging again with the same cutoff changes nothing.
    """
    names = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if names:
        old = _purge_partitions(spark, table, column, cutoff, names)
    else:
        old = [table_location(spark, table)]
        kept = spark.table(table).filter(F.col(column) >= F.lit(cutoff))  # reaches the scan: older row groups are skipped
        fresh = _write_fresh(spark, old[0], kept.write.parquet)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{_quoted(fresh)}'")
    spark.catalog.refreshTable(table)
    return [path for path in old if not fsutil.delete_own(spark, path)]
