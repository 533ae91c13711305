"""Jobs that stage the alert feed as Parquet with a controlled layout.

Each job writes below a ``target`` folder (a fresh folder under the shared
``spark.checkpoint.dir`` when none is given) and returns what it reads back
from the written files, never from the input plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.dates import date_millis, millis_to_date
from tidewater.operators.staging import data_files, stage, write_partitioned
from tidewater.plans.sql_parts import DATE_MS, sub
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table


def _alerts(spark, folder):
    return read_table(spark, folder, "alerts_raw")


def stage_alert_batch(spark: SparkSession, folder: str, batch: int = 300, target: str | None = None) -> DataFrame:
    """Stage one hourly load in ``target``, replacing its content, and return the staged rows.

    The filter on ``batch_id`` is pushed into the Parquet scan of the feed.
    """
    path = target or fresh_dir(spark, "stage-batch")
    return stage(_alerts(spark, folder).filter(F.col("batch_id") == batch), path)


def stage_alerts_repartitioned(
    spark: SparkSession, folder: str, partitions: int = 16, target: str | None = None
) -> DataFrame:
    """Stage the whole feed spread evenly over ``partitions`` files; report the files written."""
    path = target or fresh_dir(spark, "stage-even")
    stage(_alerts(spark, folder), path, partitions=partitions)
    return data_files(spark, path)


def stage_alerts_capped_files(
    spark: SparkSession,
    folder: str,
    max_rows_per_file: int = 50000,
    partitions: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Stage the whole feed with at most ``max_rows_per_file`` rows per file; report the files."""
    path = target or fresh_dir(spark, "stage-capped")
    stage(_alerts(spark, folder), path, partitions=partitions, max_rows_per_file=max_rows_per_file)
    return data_files(spark, path)


def write_alerts_by_day(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the feed into one folder per UTC event day (plus one for unknown days) and read it back.

    Rerunning with a subset of days replaces only those days' folders.
    """
    path = target or fresh_dir(spark, "by-day")
    alerts = _alerts(spark, folder)
    with_day = alerts.withColumn("dt", millis_to_date(date_millis("event_time")))
    write_partitioned(with_day, path, "dt")
    schema = T.StructType(alerts.schema.fields + [T.StructField("dt", T.DateType(), True)])
    return spark.read.schema(schema).parquet(path)


STAGE_ALERT_BATCH_SQL = "SELECT * FROM alerts_raw WHERE batch_id = 300"

WRITE_ALERTS_BY_DAY_SQL = f"""
SELECT *, CAST(make_timestamp({sub(DATE_MS, "event_time")} * 1000) AS DATE) AS dt FROM alerts_raw
"""
