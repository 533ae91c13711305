"""One search index per day, so that old days go as whole indexes instead of document by document."""

from __future__ import annotations

import json
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.index import (
    IndexMapping,
    SearchCluster,
    check_columns,
    connector_options,
    count_documents,
    create_index,
    nan_to_null,
    request,
)
from tidewater.operators.loads import DOCUMENT_ID, Load

DAY = "_index_day"  # names the document's index, and is no field of it


def publish_daily(
    load: Load, mapping: IndexMapping, day: Column, cluster: SearchCluster, quarantine_root: str, keep_from: str | None = None
) -> DataFrame:
    """Publish a load to the indexes ``<mapping name>-<yyyy-MM-dd>``, and return ``day``, ``documents`` and ``skipped``.

    ``day`` is a date over the rendered documents. Each day's index is created with its date and geo fields
    before it is written to. Days before ``keep_from`` have expired: their rows are skipped and counted. Rows that
    the indexes would refuse go to quarantine with their bad columns. All days are written in one pass, and
    documents keep their ids, so repeated tasks and repeated runs of the same load add nothing.
    """
    check_columns(load.df, mapping)
    accepted, rejects = load.split(mapping)
    dated = accepted.withColumn(DAY, day)
    expired = F.lit(False) if keep_from is None else F.coalesce(F.col(DAY) < F.lit(keep_from).cast("date"), F.lit(False))
    # One row per day: as few as the indexes that the cluster has to hold.
    days = dated.groupBy(F.col(DAY).cast("string").alias("day"), expired.alias("expired")).count().collect()
    for row in days:
        name = f"{mapping.name}-{row['day']}"
        if not row["expired"] and count_documents(name, cluster.base_url, cluster.auth, transport=cluster.send) is None:
            create_index(name, mapping.body(), cluster.base_url, cluster.auth, transport=cluster.send)
    options = connector_options(
        f"{mapping.name}-{{{DAY}}}", list(cluster.nodes), cluster.port, cluster.user, cluster.password, cluster.discovery
    )
    options |= {"es.mapping.id": DOCUMENT_ID, "es.mapping.exclude": f"{DOCUMENT_ID},{DAY}", "es.write.operation": "index"}
    cluster.write(nan_to_null(dated.filter(~expired).withColumn(DAY, F.col(DAY).cast("string"))), options, "append")
    rejects.write.mode("overwrite").parquet(f"{quarantine_root.rstrip('/')}/{mapping.name}/load={load.name}")
    counts = [(r["day"], 0 if r["expired"] else r["count"], r["count"] if r["expired"] else 0) for r in days]
    found = load.df.sparkSession.createDataFrame(counts, "day string, documents bigint, skipped bigint")
    return found.withColumn("day", F.col("day").cast("date"))


def drop_expired(mapping: IndexMapping, cluster: SearchCluster, keep_from: str) -> list[str]:
    """Drop the daily indexes of ``mapping`` whose day lies before ``keep_from``, and return their names."""
    listed = json.loads(request(cluster, "GET", f"_cat/indices/{quote(mapping.name)}-*?format=json&h=index"))

    def is_old(day: str) -> bool:  # years beyond 9999 start with a plus sign, those before the first with a minus
        return day[:1] == "-" or day[:1].isdigit() and day < keep_from

    old = sorted(i["index"] for i in listed if is_old(i["index"].removeprefix(f"{mapping.name}-")))
    for name in old:
        request(cluster, "DELETE", quote(name, safe=""))
    return old
