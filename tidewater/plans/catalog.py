"""Jobs that create and append to the verdict catalog table.

Tables get a fresh name and an explicit location below the shared
``spark.checkpoint.dir`` unless the caller names them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.catalog import VERDICT_SCHEMA, append_batches, conform, describe_table, init_table
from tidewater.session import fresh_dir, fresh_name
from tidewater.sources.tables import read_table

SEED_TIME = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _verdicts(spark, folder):
    return read_table(spark, folder, "alert_verdicts")


def init_verdict_table_empty(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Create the verdict table from its declared schema with no rows (twice), and describe it.

    The verdict feed is first checked against the declared schema, so a feed
    that lost a declared column is caught before the table is created.
    """
    conform(_verdicts(spark, folder), VERDICT_SCHEMA)
    name = table or fresh_name("verdicts")
    path = None if table else fresh_dir(spark, name)
    init_table(spark, name, VERDICT_SCHEMA, path=path)
    init_table(spark, name, VERDICT_SCHEMA, path=path)
    return describe_table(spark, name)


def init_verdict_table_seeded(
    spark: SparkSession, folder: str, now: dt.datetime = SEED_TIME, table: str | None = None
) -> DataFrame:
    """Seed the verdict table with one default row per call (called twice) and return it."""
    conform(_verdicts(spark, folder), VERDICT_SCHEMA)
    name = table or fresh_name("verdicts_seeded")
    path = None if table else fresh_dir(spark, name)
    init_table(spark, name, VERDICT_SCHEMA, seed=True, now=now, path=path)
    return init_table(spark, name, VERDICT_SCHEMA, seed=True, now=now, path=path)


def append_verdict_batches(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append all verdict batches to the catalog table, quarantining rows with NULL in declared fields."""
    name = table or fresh_name("verdicts_appended")
    base = fresh_dir(spark, name)
    return append_batches(
        _verdicts(spark, folder),
        name,
        VERDICT_SCHEMA,
        "batch_id",
        quarantine_path=f"{base}/quarantine",
        table_path=None if table else f"{base}/table",
    ).select(*VERDICT_SCHEMA.fieldNames())


APPEND_VERDICT_BATCHES_SQL = """
SELECT alert_id, verdict, is_threat, enriched_at, hit_count, confidence, analyst, batch_id FROM alert_verdicts
WHERE verdict IS NOT NULL AND is_threat IS NOT NULL AND enriched_at IS NOT NULL
  AND hit_count IS NOT NULL AND confidence IS NOT NULL
"""

INIT_VERDICT_TABLE_EMPTY_SQL = """
SELECT * FROM (VALUES ('alert_id', 'bigint', 1, 0), ('verdict', 'string', 2, 0), ('is_threat', 'boolean', 3, 0),
  ('enriched_at', 'timestamp', 4, 0), ('hit_count', 'int', 5, 0), ('confidence', 'double', 6, 0),
  ('analyst', 'string', 7, 0), ('batch_id', 'bigint', 8, 0)) AS t(column_name, data_type, ordinal, row_count)
"""

INIT_VERDICT_TABLE_SEEDED_SQL = """
SELECT 0::BIGINT AS alert_id, '0' AS verdict, false AS is_threat, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS enriched_at,
       0::INTEGER AS hit_count, 0.0::DOUBLE AS confidence, '0' AS analyst, 0::BIGINT AS batch_id
FROM range(2)
"""
