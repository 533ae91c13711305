"""An index of alerts with their verdicts that follows its sources by writing only what they change."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import fsutil
from tidewater.operators.current import VERDICT_REQUIRED, current_alerts, latest_per_key, latest_verdicts
from tidewater.operators.index import DOC_JSON_OPTIONS, nan_to_null
from tidewater.operators.merge import KeyedTable
from tidewater.operators.staging import materialize
from tidewater.session import fresh_dir


class EnrichedIndex:
    """The index at ``path``: one document per alert, its current row together with its latest well-formed verdict.

    Beside the documents lies the latest verdict of every alert, seen or not yet seen, so a verdict that came
    before its alert is found when the alert arrives, and no older load or batch is ever read again.
    """

    def __init__(self, alerts: DataFrame, verdicts: DataFrame, path: str):
        self.alerts, self.verdicts, self.path, self.spark = alerts, verdicts, path.rstrip("/"), alerts.sparkSession
        held = [f for f in verdicts.schema if f.name in VERDICT_REQUIRED]
        fields = T.StructType([*alerts.schema, *held])
        order = [F.col("ingest_ts").desc(), F.col("enriched_at").desc_nulls_last()]
        self.documents = KeyedTable(self.spark, f"{self.path}/documents", fields, "alert_id", order, "json", **DOC_JSON_OPTIONS)
        self.judged = KeyedTable(
            self.spark, f"{self.path}/verdicts", T.StructType([verdicts.schema["alert_id"], *held]), "alert_id", [F.col("enriched_at").desc()]
        )

    def _new(self, rows: DataFrame, taken: int | None, path: str) -> tuple[DataFrame, DataFrame, int | None]:
        """The rows of batches after ``taken``, the ids of their alerts (stored at ``path``), and the last of these batches.

        What arrives meanwhile is left for the next run.
        """
        rows = rows.filter(F.col("batch_id").isNotNull() if taken is None else F.col("batch_id") > taken)
        ids = materialize(rows.groupBy("alert_id").agg(F.max("batch_id").alias("batch_id")), path)
        last = ids.agg(F.max("batch_id")).first()[0]
        rows = rows.limit(0) if last is None else rows.filter(F.col("batch_id") <= last)
        return rows, ids.select("alert_id"), taken if last is None else last

    def refresh(self) -> DataFrame:
        """Take in the loads and verdict batches that arrived since the last run; return one row per document written.

        ``change`` is ``new``, ``alert`` (a later row), ``verdict`` (a later verdict) or ``both``. The batches are
        recorded as taken in after the documents are written. A run that stopped before is completed by the
        next one, which writes only the documents that are still missing.
        """
        record = f"{self.path}/taken.json"
        taken = json.loads(fsutil.read_text(self.spark, record) or "{}")
        work = fresh_dir(self.spark, "refresh")
        alerts, loaded, last_load = self._new(self.alerts, taken.get("load"), f"{work}/loaded")
        verdicts, rated, last_batch = self._new(self.verdicts, taken.get("verdict_batch"), f"{work}/rated")
        if last_batch != taken.get("verdict_batch"):
            self.judged.merge(latest_verdicts(verdicts))

        touched = loaded.union(rated)
        held = self.documents.read(among=touched)
        held = held.select(*self.alerts.columns, F.col("ingest_ts").alias("_row"), F.col("enriched_at").alias("_verdict"))
        rows = held.unionByName(nan_to_null(current_alerts(alerts)), allowMissingColumns=True)
        order = [F.col("ingest_ts").desc(), F.col("batch_id").desc()]
        # A later row takes over what its alert's document, if any, was made from. So the documents are read only once.
        all_of_alert = Window.partitionBy("alert_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        rows = rows.withColumns({c: F.max(c).over(all_of_alert) for c in ("_row", "_verdict")})
        rows = latest_per_key(rows, "alert_id", order)
        judged = self.judged.read(among=touched)
        both = rows.join(nan_to_null(judged), "alert_id", "left")
        moved, rejudged = F.col("ingest_ts") != F.col("_row"), ~F.col("enriched_at").eqNullSafe(F.col("_verdict"))
        change = F.when(F.col("_row").isNull(), "new").when(moved & rejudged, "both").when(moved, "alert").when(rejudged, "verdict")
        changed = both.withColumn("change", change).filter(F.col("change").isNotNull()).drop("_row", "_verdict")
        changed = materialize(changed, f"{work}/changed")
        if not changed.isEmpty():
            self.documents.merge(changed)
        fsutil.write_text(self.spark, record, json.dumps({"load": last_load, "verdict_batch": last_batch}))
        return changed.select("alert_id", "change", "ingest_ts", "enriched_at")
