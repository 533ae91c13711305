"""Planning copy requests against the latest file listing.

Known entries are the union of every root's latest listing. A request's
source is its ``src_path`` with one trailing ``/`` removed. Folder sources
are expanded to the files below them with an equi-join on ancestors: each
known file lists its ancestor folders, and a request matches the files whose
ancestors include its source. That join is on exact text, so ``/a/b`` never
matches files of ``/a/bc``, and it never compares every request with every
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.listing import ancestors, latest_listing
from tidewater.sources.tables import read_table
from tidewater.plans.sql_parts import LATEST_LISTING


def _source(col="src_path"):
    return F.regexp_replace(F.col(col), r"/\z", "")


def known_entries(listing: DataFrame) -> DataFrame:
    """Distinct (path, is_dir, size_bytes) of all latest listings."""
    return latest_listing(listing).select("path", "is_dir", "size_bytes").dropDuplicates(["path"])


def request_checks(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Each request with its source, the source's kind and its first failing check (or NULL)."""
    src = requests.withColumn("source", _source())
    kinds = known.select(F.col("path").alias("source"), F.col("is_dir").alias("source_is_dir"))
    checked = src.join(kinds, "source", "left")
    w = Window.partitionBy("src_path", "target_path").orderBy("request_id")
    first_id = F.first("request_id").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    tgt = F.col("target_path")
    reason = (
        F.when(F.col("source_is_dir").isNull(), "missing_source")
        .when(~tgt.startswith("/"), "bad_target")
        .when((tgt == F.col("source")) | tgt.startswith(F.concat(F.col("source"), F.lit("/"))), "target_inside_source")
        .when(F.col("request_id") != first_id, "duplicate")
    )
    return checked.withColumn("reason", reason)


def invalid_copy_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Copy requests that cannot or should not run, with their first failing reason."""
    requests = read_table(spark, folder, "copy_requests")
    known = known_entries(read_table(spark, folder, "file_listing"))
    return (
        request_checks(requests, known)
        .filter(F.col("reason").isNotNull())
        .select("request_id", "src_path", "target_path", "reason")
    )


INVALID_COPY_REQUESTS_SQL = f"""
WITH k AS (SELECT DISTINCT path FROM ({LATEST_LISTING})),
r AS (SELECT *, regexp_replace(src_path, '/$', '') AS source FROM copy_requests),
c AS (SELECT r.*, CASE
        WHEN r.source NOT IN (SELECT path FROM k) THEN 'missing_source'
        WHEN NOT starts_with(r.target_path, '/') THEN 'bad_target'
        WHEN r.target_path = r.source OR starts_with(r.target_path, r.source || '/') THEN 'target_inside_source'
        WHEN EXISTS (SELECT 1 FROM copy_requests e WHERE e.src_path = r.src_path AND e.target_path = r.target_path
                     AND e.request_id < r.request_id) THEN 'duplicate' END AS reason FROM r)
SELECT request_id, src_path, target_path, reason FROM c WHERE reason IS NOT NULL
"""


def runnable_requests(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Requests whose source exists and whose target is usable (duplicates included)."""
    checked = request_checks(requests, known)
    ok = F.col("reason").isNull() | (F.col("reason") == "duplicate")
    return checked.filter(ok).drop("reason")


def expand_requests(runnable: DataFrame, known: DataFrame) -> DataFrame:
    """Per-file copy tasks: request_id, src_file, target_file, bytes."""
    files = known.filter(~F.col("is_dir")).select(F.col("path").alias("src_file"), F.col("size_bytes").alias("bytes"))
    file_sources = runnable.filter(~F.col("source_is_dir")).select("request_id", "source", "target_path")
    direct = file_sources.join(files, file_sources["source"] == files["src_file"]).select(
        "request_id", "src_file", F.col("target_path").alias("target_file"), "bytes"
    )
    folder_sources = runnable.filter(F.col("source_is_dir")).select("request_id", "source", "target_path")
    below = files.select("src_file", "bytes", F.explode(ancestors("src_file")).alias("source"))
    nested = below.join(folder_sources, "source").select(
        "request_id",
        "src_file",
        F.concat(F.col("target_path"), F.expr("substring(src_file, length(source) + 1)")).alias("target_file"),
        "bytes",
    )
    return direct.unionByName(nested)


def copy_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every runnable copy request expanded into per-file copy tasks from the latest listing."""
    requests = read_table(spark, folder, "copy_requests")
    known = known_entries(read_table(spark, folder, "file_listing"))
    return expand_requests(runnable_requests(requests, known), known)


COPY_MANIFEST_SQL = f"""
WITH k AS (SELECT DISTINCT path, is_dir, size_bytes FROM ({LATEST_LISTING})),
r AS (SELECT *, regexp_replace(src_path, '/$', '') AS source FROM copy_requests),
ok AS (SELECT r.*, k.is_dir FROM r JOIN k ON k.path = r.source
       WHERE starts_with(r.target_path, '/') AND r.target_path <> r.source
         AND NOT starts_with(r.target_path, r.source || '/'))
SELECT ok.request_id, k.path AS src_file, ok.target_path AS target_file, k.size_bytes AS bytes
FROM ok JOIN k ON k.path = ok.source WHERE NOT ok.is_dir
UNION ALL
SELECT ok.request_id, k.path, ok.target_path || substr(k.path, length(ok.source) + 1), k.size_bytes
FROM ok JOIN k ON starts_with(k.path, ok.source || '/') WHERE ok.is_dir AND NOT k.is_dir
"""
