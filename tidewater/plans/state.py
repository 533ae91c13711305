"""Tables kept current by merging new loads: alert state and the file inventory.

Both merges are idempotent, so re-applying a load or restarting after a stop
leaves the table as one uninterrupted run would.

* Alert state keeps the newest version of every alert. "Newest wins" is
  associative, so merging all pending loads at once gives the same table as
  merging them one by one in load order. A load is written as it is, beside
  the files of earlier ones.
* The file inventory is partitioned by root: applying a root's listing
  replaces that root's partition (dynamic partition overwrite), which inserts
  new paths, updates changed ones and deletes vanished ones in one step, and
  never touches other roots. Of several pending listings the newest decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import fsutil
from tidewater.operators.merge import merge_rows
from tidewater.operators.staging import cluster_by_value
from tidewater.plans.sql_parts import CURRENT_ALERTS, LATEST_LISTING
from tidewater.session import fresh_dir
from tidewater.sources.listing import latest_listing
from tidewater.sources.tables import read_table


def merge_alert_loads(loads: DataFrame, state_path: str) -> DataFrame:
    """Merge alert rows into the state folder: per ``alert_id`` the greatest ``ingest_ts`` wins."""
    return merge_rows(loads, state_path, "alert_id", [F.col("ingest_ts").desc(), F.col("batch_id").desc()])


def upsert_alert_state(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The current version of every alert after merging all hourly loads, keyed by ``alert_id``."""
    path = target or fresh_dir(spark, "alert-state")
    return merge_alert_loads(read_table(spark, folder, "alerts_raw"), path)


INVENTORY_COLUMNS = ["root_id", "path", "is_dir", "size_bytes", "modified", "replication", "owner", "listed_at"]


def apply_listings(listing: DataFrame, inventory_path: str) -> DataFrame:
    """Merge listings into the inventory: each root takes its newest listing, unless it already holds that or a newer one.

    A listing replaces all that the inventory held for its root, so those
    between the held and the newest one leave no trace and are not written.
    """
    spark = listing.sparkSession
    rows = listing.select(*INVENTORY_COLUMNS).distinct()
    if fsutil.exists(spark, inventory_path):
        # One small row per root, collected before the folder is rewritten.
        applied = (
            spark.read.parquet(inventory_path).groupBy("root_id").agg(F.max("listed_at").alias("applied")).collect()
        )
        if applied:
            done = spark.createDataFrame(
                [(int(r["root_id"]), r["applied"]) for r in applied], "root_id bigint, applied timestamp"
            )
            rows = rows.join(done, "root_id", "left").filter(
                F.col("applied").isNull() | (F.col("listed_at") > F.col("applied"))
            ).drop("applied")
    newest = cluster_by_value(latest_listing(rows), "root_id").write.mode("overwrite")
    newest.option("partitionOverwriteMode", "dynamic").partitionBy("root_id").parquet(inventory_path)
    return spark.read.schema(rows.schema).parquet(inventory_path).select(*INVENTORY_COLUMNS)


def inventory_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The file inventory after merging every listing of every root in time order."""
    path = target or fresh_dir(spark, "inventory")
    return apply_listings(read_table(spark, folder, "file_listing"), path)


UPSERT_ALERT_STATE_SQL = CURRENT_ALERTS

INVENTORY_UPSERT_SQL = f"""
SELECT root_id, path, is_dir, size_bytes, modified, replication, owner, listed_at FROM ({LATEST_LISTING})
"""
