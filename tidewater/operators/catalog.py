"""Catalog tables created from a declared schema and appended to safely.

* :func:`template_frame` builds a zero-row frame of a schema, or one row of
  per-type default values (a seed row).
* :func:`init_table` creates the table from that frame when it is absent and
  appends the frame otherwise, so existing rows always stay.
* :func:`append_batches` appends rows under the declared schema: columns are
  matched by name, rows that break a non-nullable field go to a quarantine
  with the names of the fields, and each batch lands in its own table
  partition by dynamic partition overwrite, so re-running a batch after a
  stop replaces it instead of appending it twice.

The declared non-nullability is checked by these functions: a Parquet
catalog table itself accepts NULL in any column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import fsutil
from tidewater.operators.staging import cluster_by_value

# The verdict table as declared: analyst verdicts appended in batches.
VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.LongType(), True),
        T.StructField("verdict", T.StringType(), False),
        T.StructField("is_threat", T.BooleanType(), False),
        T.StructField("enriched_at", T.TimestampType(), False),
        T.StructField("hit_count", T.IntegerType(), False),
        T.StructField("confidence", T.DoubleType(), False),
        T.StructField("analyst", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

# Seed values per type: text '0' (not empty), zero numbers, false.
_SEED_VALUES = {
    T.StringType: "0",
    T.IntegerType: 0,
    T.LongType: 0,
    T.DoubleType: 0.0,
    T.BooleanType: False,
}


def _seed_value(f: T.StructField, now: dt.datetime | None) -> Column:
    if isinstance(f.dataType, T.TimestampType):
        return (F.lit(now) if now is not None else F.current_timestamp()).cast(f.dataType)
    for kind, value in _SEED_VALUES.items():
        if isinstance(f.dataType, kind):
            return F.lit(value).cast(f.dataType)
    raise TypeError(f"field {f.name!r} has type {f.dataType.simpleString()}, which has no seed value")


def template_frame(
    spark: SparkSession, schema: T.StructType, seed: bool = False, now: dt.datetime | None = None
) -> DataFrame:
    """A zero-row frame of ``schema``, or one seed row when ``seed`` is true.

    Every field's type is checked before any frame is built, so an unsupported
    type fails without side effects.
    """
    values = [_seed_value(f, now).alias(f.name) for f in schema.fields] if seed else None
    if not seed:
        return spark.createDataFrame([], schema)
    return spark.range(1).select(*values)


def init_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    seed: bool = False,
    now: dt.datetime | None = None,
    path: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Create ``name`` from the template frame if absent, else append the template to it."""
    return append_table(template_frame(spark, schema, seed, now), name, path, partition_by)


def append_table(
    df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """Append ``df`` to the table ``name``, creating it if absent; return the table.

    Columns are matched by name. Rows that lack a column of the table, have one
    that it lacks, or have text where it has a number are refused before
    anything is written. ``path`` and ``partition_by`` matter only when
    the table is created: an existing table keeps its location and partitions.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        columns = spark.table(name).columns
        if sorted(df.columns) != sorted(columns):
            raise ValueError(f"table {name} has the columns {columns}, the rows have {df.columns}")
        df.select(*columns).write.insertInto(name)
        return spark.table(name)
    writer = df.write.format("parquet")
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return spark.table(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """One row per column: name, SQL type, 1-based position and the table's row count.

    The row count is a lazy aggregate; the column list is catalog metadata.
    """
    table = spark.table(name)
    cols = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(i + 1).cast("int").alias("ordinal"),
            F.col("row_count"),
        )
        for i, f in enumerate(table.schema.fields)
    ]
    counted = table.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.explode(F.array(*cols)).alias("c")).select("c.*")


def null_fields(schema: T.StructType) -> Column:
    """Names of the declared non-nullable fields that hold NULL in a row."""
    checks = [F.when(F.col(f.name).isNull(), F.lit(f.name)) for f in schema.fields if not f.nullable]
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*checks))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast to the declared types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the rows to append: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def guard_not_null(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fail the write if a non-nullable field is NULL (a last line of defence)."""
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if not f.nullable:
            c = F.coalesce(c, F.raise_error(F.lit(f"NULL in non-nullable field {f.name}")).cast(f.dataType))
        out.append(c.alias(f.name))
    return df.select(*out)


def missing_rows(rows: DataFrame, present: DataFrame) -> DataFrame:
    """The rows of ``rows`` that ``present`` lacks. Repeated rows count: a row held once and given twice is missing once."""
    columns = rows.columns
    both = rows.select(*columns, F.lit(1).alias("_n")).unionByName(present.select(*columns, F.lit(-1).alias("_n")))
    lacking = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).filter(F.col("_n") > 0)
    return lacking.withColumn("_n", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n")))).select(*columns)


def append_batches(
    df: DataFrame,
    name: str,
    schema: T.StructType,
    batch_column: str,
    quarantine_path: str,
    table_path: str | None = None,
) -> DataFrame:
    """Append rows to ``name`` batch by batch under ``schema``; quarantine NULL violations.

    Rows are matched to columns by name. Rows that the table already holds in
    the same batch are not added again, so a delivery may be repeated after a
    stop; new rows of a known batch are added to it, and nothing is deleted.
    Repeated rows inside a delivery are kept. The table is partitioned by
    ``batch_column``, so only the batches present in ``df`` are read for this.
    """
    spark = df.sparkSession
    rows = conform(df, schema)
    flagged = rows.withColumn("null_fields", null_fields(schema))
    good = flagged.filter(F.size("null_fields") == 0).drop("null_fields")
    bad = flagged.filter(F.size("null_fields") > 0)
    if not spark.catalog.tableExists(name):
        init_table(spark, name, schema, path=table_path, partition_by=[batch_column])
    batches = rows.select(batch_column).distinct()

    def lacking(given: DataFrame, present: DataFrame) -> DataFrame:
        return cluster_by_value(missing_rows(given, present.join(batches, batch_column, "left_semi")), batch_column)

    if fsutil.exists(spark, quarantine_path):
        bad = lacking(bad, spark.read.schema(bad.schema).parquet(quarantine_path))
    cluster_by_value(bad, batch_column).write.mode("append").partitionBy(batch_column).parquet(quarantine_path)
    return append_table(lacking(guard_not_null(good, schema), spark.table(name)), name)
