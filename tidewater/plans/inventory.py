"""Reports over recursive listings of the watched storage roots.

A root's latest listing is its rows with the greatest ``listed_at``; repeated
rows from a retried listing page are exact copies and count once. Every
report here starts from :func:`tidewater.sources.listing.latest_listing`,
projects the few columns it needs (the Parquet scan reads only those), and
aggregates with map-side partial aggregation. Folder-level totals are built
by grouping files on their parent or their ancestors, never by comparing
every folder with every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.listing import ancestors, is_visible_data_file, latest_listing, listing_stamps
from tidewater.sources.tables import read_table
from tidewater.plans.sql_parts import LATEST_LISTING

# Files below this size are "small" for compaction purposes (32 MiB).
SMALL_FILE_BYTES = 33554432


def _listing(spark, folder):
    return read_table(spark, folder, "file_listing")


def _roots(spark, folder):
    return read_table(spark, folder, "dataset_roots")


def _latest(spark, folder, *cols) -> DataFrame:
    return latest_listing(_listing(spark, folder)).select(*cols).distinct()


def small_file_report(spark: SparkSession, folder: str, threshold: int = SMALL_FILE_BYTES) -> DataFrame:
    """Folders directly holding at least two small visible data files (compaction candidates)."""
    files = _latest(spark, folder, "root_id", "path", "parent", "name", "is_dir", "size_bytes").filter(
        is_visible_data_file()
    )
    small = F.col("size_bytes") < threshold
    return (
        files.groupBy("root_id", F.col("parent").alias("folder"))
        .agg(
            F.count(F.lit(1)).alias("data_files"),
            F.count(F.when(small, 1)).alias("small_files"),
            F.coalesce(F.sum(F.when(small, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("small_bytes"),
            F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        )
        .filter(F.col("small_files") >= 2)
    )


SMALL_FILE_REPORT_SQL = f"""
WITH l AS ({LATEST_LISTING})
SELECT root_id, parent AS folder, count(*) AS data_files,
       count(*) FILTER (WHERE size_bytes < 33554432) AS small_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE size_bytes < 33554432), 0) AS BIGINT) AS small_bytes,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM l WHERE NOT is_dir AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')
GROUP BY root_id, parent HAVING count(*) FILTER (WHERE size_bytes < 33554432) >= 2
"""


def directory_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes below every folder and root at any depth.

    Files are first totalled per parent folder (partial aggregation), then
    each parent total is credited to every ancestor of the parent and to the
    parent itself, and totalled again. The work grows with the number of
    folders times their depth, not with folders times files.
    """
    latest = _latest(spark, folder, "root_id", "path", "parent", "is_dir", "size_bytes")
    per_parent = (
        latest.filter(~F.col("is_dir"))
        .groupBy("parent")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
    )
    credited = per_parent.select(
        F.explode(F.array_union(F.array(F.col("parent")), ancestors("parent"))).alias("path"), "files", "bytes"
    )
    totals = credited.groupBy("path").agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
    folders = latest.filter(F.col("is_dir")).select("root_id", "path")
    roots = _roots(spark, folder).select("root_id", F.col("root_path").alias("path"))
    targets = folders.unionByName(roots).dropDuplicates(["path"])
    return targets.join(totals, "path", "left").select(
        "root_id",
        "path",
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


DIRECTORY_ROLLUP_SQL = f"""
WITH l AS ({LATEST_LISTING}),
t AS (SELECT root_id, path FROM l WHERE is_dir UNION SELECT root_id, root_path FROM dataset_roots),
f AS (SELECT path, size_bytes FROM l WHERE NOT is_dir)
SELECT t.root_id, t.path, count(f.path) AS files, CAST(coalesce(sum(f.size_bytes), 0) AS BIGINT) AS bytes
FROM t LEFT JOIN f ON starts_with(f.path, t.path || '/')
GROUP BY t.root_id, t.path
"""


def _folder_file_stats(latest: DataFrame) -> DataFrame:
    """Per parent folder: visible data files, their bytes and newest time, and a success marker."""
    data = is_visible_data_file()
    return latest.groupBy("root_id", "parent").agg(
        F.count(F.when(data, 1)).alias("data_files"),
        F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.max(F.when(data, F.col("modified"))).alias("newest"),
        F.max((~F.col("is_dir") & (F.col("name") == "_SUCCESS")).cast("int")).cast("boolean").alias("has_success"),
    )


DT_FOLDER_REGEX = r"^dt=[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``dt=yyyy-MM-dd`` partition folder with its data files, size, newest file and marker."""
    latest = _latest(spark, folder, "root_id", "path", "parent", "name", "is_dir", "size_bytes", "modified")
    parts = latest.filter(F.col("is_dir") & F.col("name").rlike(DT_FOLDER_REGEX)).select(
        "root_id",
        "path",
        F.col("parent").alias("dataset"),
        F.try_to_date(F.substring("name", 4, 10), "yyyy-MM-dd").alias("dt"),
    ).filter(F.col("dt").isNotNull())
    stats = _folder_file_stats(latest).withColumnRenamed("parent", "path").drop("root_id")
    return parts.join(stats, "path", "left").select(
        "root_id",
        "dataset",
        "dt",
        F.coalesce("data_files", F.lit(0)).cast("bigint").alias("data_files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        "newest",
        F.coalesce("has_success", F.lit(False)).alias("has_success"),
    )


PARTITION_INVENTORY_SQL = f"""
WITH l AS ({LATEST_LISTING}),
p AS (SELECT root_id, path, parent AS dataset, try_strptime(substr(name, 4), '%Y-%m-%d')::DATE AS dt
      FROM l WHERE is_dir AND regexp_full_match(name, 'dt=[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
s AS (SELECT parent,
        count(*) FILTER (WHERE NOT is_dir AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')) AS data_files,
        CAST(coalesce(sum(size_bytes) FILTER (WHERE NOT is_dir AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')), 0) AS BIGINT) AS bytes,
        max(modified) FILTER (WHERE NOT is_dir AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')) AS newest,
        bool_or(NOT is_dir AND name = '_SUCCESS') AS has_success
      FROM l GROUP BY parent)
SELECT p.root_id, p.dataset, p.dt, coalesce(s.data_files, 0) AS data_files, coalesce(s.bytes, 0) AS bytes,
       s.newest, coalesce(s.has_success, false) AS has_success
FROM p LEFT JOIN s ON s.parent = p.path WHERE p.dt IS NOT NULL
"""


DATED_FOLDER_REGEX = r"^dt=[0-9]{4}-[0-9]{2}-[0-9]{2}"


def partition_cleanup_plan(spark: SparkSession, folder: str, share: float = 0.2) -> DataFrame:
    """Which date partitions to delete, oldest first, to free ``share`` of the stored bytes of every root.

    A partition is a folder named ``dt=yyyy-MM-dd``, whatever follows the date,
    below no other partition. ``freed_bytes`` adds up over a root's partitions
    by date, then path. Running totals are taken over days first and over the
    partitions of one day after that, so no task sorts all partitions of a root.
    """
    latest = _latest(spark, folder, "root_id", "path", "parent", "name", "is_dir", "size_bytes", "replication")
    stored = (
        latest.filter(~F.col("is_dir"))
        .groupBy("root_id", "parent")
        .agg(F.sum(F.col("size_bytes") * F.col("replication")).alias("bytes"))
    )
    per_root = stored.groupBy("root_id").agg(F.sum("bytes").alias("root_bytes"))
    dated = latest.filter(F.col("is_dir") & F.col("name").rlike(DATED_FOLDER_REGEX)).select(
        "root_id", "path", F.try_to_date(F.substring("name", 4, 10), "yyyy-MM-dd").alias("dt")
    )
    dated = dated.filter(F.col("dt").isNotNull())
    above = dated.select("root_id", F.col("path").alias("inner"), F.explode(ancestors("path")).alias("path"))
    nested = above.join(dated, ["root_id", "path"], "left_semi").select("root_id", F.col("inner").alias("path"))
    parts = dated.join(nested, ["root_id", "path"], "left_anti")
    credited = stored.select("root_id", F.explode(F.array_append(ancestors("parent"), F.col("parent"))).alias("path"), "bytes")
    below = credited.join(parts, ["root_id", "path"], "left_semi").groupBy("root_id", "path").agg(F.sum("bytes").alias("bytes"))
    parts = parts.join(below, ["root_id", "path"], "left").withColumn("bytes", F.coalesce("bytes", F.lit(0)))

    earlier = Window.partitionBy("root_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    days = parts.groupBy("root_id", "dt").agg(F.sum("bytes").alias("day_bytes"))
    days = days.withColumn("freed_before", F.coalesce(F.sum("day_bytes").over(earlier), F.lit(0))).join(per_root, "root_id")
    days = days.filter(F.col("freed_before") < share * F.col("root_bytes"))
    within = Window.partitionBy("root_id", "dt").orderBy("path").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    freed = F.col("freed_before") + F.sum("bytes").over(within)
    taken = parts.join(days, ["root_id", "dt"]).withColumn("freed", freed)
    return taken.filter(F.col("freed") - F.col("bytes") < share * F.col("root_bytes")).select(
        "root_id",
        "path",
        "dt",
        F.col("bytes").cast("bigint").alias("stored_bytes"),
        F.col("freed").cast("bigint").alias("freed_bytes"),
    )


PARTITION_CLEANUP_PLAN_SQL = f"""
WITH l AS ({LATEST_LISTING}),
s AS (SELECT root_id, sum(size_bytes * replication) AS total FROM l WHERE NOT is_dir GROUP BY root_id),
d AS (SELECT root_id, path, try_strptime(substr(name, 4, 10), '%Y-%m-%d')::DATE AS dt
      FROM l WHERE is_dir AND regexp_matches(name, '^dt=[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
p AS (SELECT * FROM d WHERE dt IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM d o WHERE o.dt IS NOT NULL AND o.root_id = d.root_id AND starts_with(d.path, o.path || '/'))),
b AS (SELECT p.root_id, p.path, p.dt, coalesce(sum(l.size_bytes * l.replication), 0) AS stored
      FROM p LEFT JOIN l ON l.root_id = p.root_id AND NOT l.is_dir AND starts_with(l.path, p.path || '/') GROUP BY ALL),
f AS (SELECT *, sum(stored) OVER (PARTITION BY root_id ORDER BY dt, path) AS freed FROM b)
SELECT root_id, path, dt, CAST(stored AS BIGINT) AS stored_bytes, CAST(freed AS BIGINT) AS freed_bytes
FROM f JOIN s USING (root_id) WHERE 5 * (freed - stored) < total
"""


def missing_success_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Folders of structured roots holding data files but no ``_SUCCESS`` marker."""
    structured = _roots(spark, folder).filter(F.col("layout") != "misc").select("root_id")
    latest = _latest(spark, folder, "root_id", "path", "parent", "name", "is_dir", "size_bytes", "modified").join(structured,
        "root_id",
        "left_semi",
    )
    return (
        _folder_file_stats(latest)
        .filter((F.col("data_files") >= 1) & ~F.col("has_success"))
        .select("root_id", F.col("parent").alias("folder"), "data_files", "newest")
    )


MISSING_SUCCESS_MARKERS_SQL = f"""
WITH l AS ({LATEST_LISTING})
SELECT root_id, parent AS folder,
       count(*) FILTER (WHERE NOT is_dir AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')) AS data_files,
       max(modified) FILTER (WHERE NOT is_dir AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')) AS newest
FROM l WHERE root_id IN (SELECT root_id FROM dataset_roots WHERE layout <> 'misc')
GROUP BY root_id, parent
HAVING count(*) FILTER (WHERE NOT is_dir AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')) >= 1
   AND NOT bool_or(NOT is_dir AND name = '_SUCCESS')
"""

CHECKSUM_REGEX = r"^\.(.*)\.crc\z"


def temp_leftovers(spark: SparkSession, folder: str) -> DataFrame:
    """Entries inside ``_temporary`` folders and checksum files whose data file is gone."""
    latest = _latest(spark, folder, "root_id", "path", "parent", "name", "is_dir", "size_bytes")
    in_temp = F.array_contains(F.split("path", "/"), "_temporary")
    temporary = latest.filter(in_temp).select("root_id", "path", F.lit("temporary").alias("kind"), "size_bytes")
    checksums = latest.filter(~F.col("is_dir") & ~in_temp & F.col("name").rlike(CHECKSUM_REGEX)).select(
        "root_id", "path", "parent", F.regexp_extract("name", CHECKSUM_REGEX, 1).alias("data_name"), "size_bytes"
    )
    data_files = latest.filter(~F.col("is_dir")).select("parent", F.col("name").alias("data_name"))
    orphans = checksums.join(data_files, ["parent", "data_name"], "left_anti").select(
        "root_id", "path", F.lit("orphan_checksum").alias("kind"), "size_bytes"
    )
    return temporary.unionByName(orphans)


TEMP_LEFTOVERS_SQL = f"""
WITH l AS ({LATEST_LISTING})
SELECT root_id, path, 'temporary' AS kind, size_bytes FROM l WHERE list_contains(string_split(path, '/'), '_temporary')
UNION ALL
SELECT c.root_id, c.path, 'orphan_checksum', c.size_bytes FROM l c
WHERE NOT c.is_dir AND NOT list_contains(string_split(c.path, '/'), '_temporary')
  AND regexp_full_match(c.name, '\\.(.*)\\.crc')
  AND NOT EXISTS (SELECT 1 FROM l d WHERE NOT d.is_dir AND d.parent = c.parent
                  AND d.name = regexp_extract(c.name, '^\\.(.*)\\.crc$', 1))
"""


def space_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and stored bytes (all copies) per owning account."""
    files = _latest(spark, folder, "root_id", "path", "owner", "is_dir", "size_bytes", "replication").filter(
        ~F.col("is_dir")
    )
    return files.groupBy("owner").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.sum(F.col("size_bytes") * F.col("replication")).cast("bigint").alias("stored_bytes"),
    )


SPACE_BY_OWNER_SQL = f"""
WITH l AS ({LATEST_LISTING})
SELECT owner, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       CAST(sum(size_bytes * replication) AS BIGINT) AS stored_bytes
FROM l WHERE NOT is_dir GROUP BY owner
"""


def _stored_per_root(spark, folder) -> DataFrame:
    files = _latest(spark, folder, "root_id", "path", "is_dir", "size_bytes", "replication").filter(~F.col("is_dir"))
    stored = F.sum(F.col("size_bytes") * F.col("replication")).cast("bigint")
    return files.groupBy("root_id").agg(stored.alias("stored"))


def quota_breach_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored size of every root with a quota against that quota."""
    roots = _roots(spark, folder).filter(F.col("quota_bytes").isNotNull()).select("root_id", "root_path", "quota_bytes")
    stored = F.coalesce(F.col("stored"), F.lit(0)).cast("bigint")
    return roots.join(_stored_per_root(spark, folder), "root_id", "left").select(
        "root_id",
        "root_path",
        "quota_bytes",
        stored.alias("stored_bytes"),
        F.when(F.col("quota_bytes") != 0, stored / F.col("quota_bytes")).alias("used_share"),
        (stored > F.col("quota_bytes")).alias("over"),
    )


QUOTA_BREACH_REPORT_SQL = f"""
WITH l AS ({LATEST_LISTING}),
s AS (SELECT root_id, CAST(sum(size_bytes * replication) AS BIGINT) AS stored FROM l WHERE NOT is_dir GROUP BY root_id)
SELECT r.root_id, r.root_path, r.quota_bytes, coalesce(s.stored, 0) AS stored_bytes,
       CASE WHEN r.quota_bytes <> 0 THEN coalesce(s.stored, 0) / r.quota_bytes END AS used_share,
       coalesce(s.stored, 0) > r.quota_bytes AS over
FROM dataset_roots r LEFT JOIN s USING (root_id) WHERE r.quota_bytes IS NOT NULL
"""


def replication_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Files stored with a different number of copies than their root prescribes."""
    files = _latest(spark, folder, "root_id", "path", "is_dir", "size_bytes", "replication").filter(~F.col("is_dir"))
    expected = _roots(spark, folder).select("root_id", F.col("replication").alias("expected"))
    return (
        files.join(expected, "root_id")
        .filter(F.col("replication") != F.col("expected"))
        .select("root_id", "path", "replication", "expected", "size_bytes")
    )


REPLICATION_MISMATCH_SQL = f"""
WITH l AS ({LATEST_LISTING})
SELECT l.root_id, l.path, l.replication, r.replication AS expected, l.size_bytes
FROM l JOIN dataset_roots r USING (root_id) WHERE NOT l.is_dir AND l.replication <> r.replication
"""


def duplicate_file_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Visible non-empty files sharing a name and size in different folders."""
    files = _latest(spark, folder, "root_id", "path", "name", "is_dir", "size_bytes").filter(
        is_visible_data_file() & (F.col("size_bytes") > 0)
    )
    paths = files.select("name", "size_bytes", "path").distinct()
    counts = paths.groupBy("name", "size_bytes").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
    # Most files have no such partner: their paths are dropped before any are gathered.
    return (
        paths.join(counts, ["name", "size_bytes"])
        .groupBy("name", "size_bytes", "copies")
        .agg(F.array_sort(F.collect_list("path")).alias("paths"))
    )


DUPLICATE_FILE_CANDIDATES_SQL = f"""
WITH l AS ({LATEST_LISTING}),
p AS (SELECT DISTINCT name, size_bytes, path FROM l
      WHERE NOT is_dir AND size_bytes > 0 AND NOT starts_with(name, '.') AND NOT starts_with(name, '_'))
SELECT name, size_bytes, count(*) AS copies, list_sort(list(path)) AS paths
FROM p GROUP BY name, size_bytes HAVING count(*) >= 2
"""


def file_age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes per root by age band at the time of the root's latest listing."""
    files = _latest(spark, folder, "root_id", "path", "is_dir", "size_bytes", "modified", "listed_at").filter(
        ~F.col("is_dir")
    )
    diff_us = F.unix_micros("listed_at") - F.unix_micros("modified")
    files = files.withColumn("_us", diff_us)
    age = F.expr("(_us - pmod(_us, 86400000000)) div 86400000000")
    band = (
        F.when(age < 0, "future").when(age == 0, "0-1").when(age < 7, "1-7").when(age < 30, "7-30").otherwise("30+")
    )
    return files.groupBy("root_id", band.alias("band")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes")
    )


FILE_AGE_HISTOGRAM_SQL = f"""
WITH l AS ({LATEST_LISTING}),
a AS (SELECT root_id, size_bytes, floor((epoch_us(listed_at) - epoch_us(modified)) / 86400000000) AS age FROM l WHERE NOT is_dir)
SELECT root_id, CASE WHEN age < 0 THEN 'future' WHEN age = 0 THEN '0-1' WHEN age < 7 THEN '1-7'
                     WHEN age < 30 THEN '7-30' ELSE '30+' END AS band,
       count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM a GROUP BY 1, 2
"""


def dataset_last_modified(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each root exists, and the newest modification time of any file below it."""
    listing = _listing(spark, folder)
    seen = listing.select("root_id").distinct().withColumn("seen", F.lit(True))
    newest = (
        latest_listing(listing).filter(~F.col("is_dir")).groupBy("root_id").agg(F.max("modified").alias("newest"))
    )
    return (
        _roots(spark, folder)
        .select("root_id", "root_path")
        .join(seen, "root_id", "left")
        .join(newest, "root_id", "left")
        .select("root_id", "root_path", F.coalesce("seen", F.lit(False)).alias("path_exists"), "newest")
    )


DATASET_LAST_MODIFIED_SQL = f"""
WITH l AS ({LATEST_LISTING})
SELECT r.root_id, r.root_path, r.root_id IN (SELECT root_id FROM file_listing) AS path_exists,
       (SELECT max(modified) FROM l WHERE l.root_id = r.root_id AND NOT l.is_dir) AS newest
FROM dataset_roots r
"""


def dataset_space_used(spark: SparkSession, folder: str) -> DataFrame:
    """Space each root consumes counting every stored copy, in B, K, M, G and T."""
    listing = _listing(spark, folder)
    seen = listing.select("root_id").distinct().withColumn("seen", F.lit(True))
    stored = _stored_per_root(spark, folder)
    out = (
        _roots(spark, folder)
        .select("root_id", "root_path")
        .join(seen, "root_id", "left")
        .join(stored, "root_id", "left")
        .withColumn("path_exists", F.coalesce("seen", F.lit(False)))
        .withColumn("space_b", F.when(F.col("path_exists"), F.coalesce("stored", F.lit(0))).cast("bigint"))
    )
    units = [("space_k", 1), ("space_m", 2), ("space_g", 3), ("space_t", 4)]
    return out.select(
        "root_id", "root_path", "path_exists", "space_b",
        *[(F.col("space_b") / float(1024**k)).alias(name) for name, k in units],
    )


DATASET_SPACE_USED_SQL = f"""
WITH l AS ({LATEST_LISTING}),
s AS (SELECT root_id, CAST(sum(size_bytes * replication) AS BIGINT) AS stored FROM l WHERE NOT is_dir GROUP BY root_id),
b AS (SELECT r.root_id, r.root_path, r.root_id IN (SELECT root_id FROM file_listing) AS path_exists,
             CASE WHEN r.root_id IN (SELECT root_id FROM file_listing) THEN coalesce(s.stored, 0) END AS space_b
      FROM dataset_roots r LEFT JOIN s USING (root_id))
SELECT root_id, root_path, path_exists, space_b, space_b / 1024 AS space_k, space_b / 1048576 AS space_m,
       space_b / 1073741824 AS space_g, space_b / 1099511627776 AS space_t
FROM b
"""


def listing_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Files and folders added, removed or changed between each root's last two listings.

    Both snapshots are tagged and unioned, then grouped once on
    (root, path): one shuffle with partial aggregation instead of a full
    outer join that shuffles both sides.
    """
    listing = _listing(spark, folder)
    cols = ["root_id", "path", "size_bytes", "modified"]
    stamps = listing_stamps(listing).filter(F.col("previous").isNotNull())
    new_keys = stamps.select("root_id", F.col("latest").alias("listed_at"))
    old_keys = stamps.select("root_id", F.col("previous").alias("listed_at"))
    new = listing.join(new_keys, ["root_id", "listed_at"], "left_semi").select(*cols).distinct()
    old = listing.join(old_keys, ["root_id", "listed_at"], "left_semi").select(*cols).distinct()
    new, old = new.withColumn("_new", F.lit(True)), old.withColumn("_new", F.lit(False))
    both = new.unionByName(old)
    is_new, is_old = F.col("_new"), ~F.col("_new")
    g = both.groupBy("root_id", "path").agg(
        F.max(is_new.cast("int")).alias("in_new"),
        F.max(is_old.cast("int")).alias("in_old"),
        F.max(F.when(is_new, F.col("size_bytes"))).alias("new_size"),
        F.max(F.when(is_old, F.col("size_bytes"))).alias("old_size"),
        F.max(F.when(is_new, F.col("modified"))).alias("new_modified"),
        F.max(F.when(is_old, F.col("modified"))).alias("old_modified"),
    )
    change = (
        F.when(F.col("in_old") == 0, "added")
        .when(F.col("in_new") == 0, "removed")
        .when(
            ~F.col("new_size").eqNullSafe(F.col("old_size")) | ~F.col("new_modified").eqNullSafe(F.col("old_modified")),
            "changed",
        )
    )
    return g.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "root_id", "path", "change", "old_size", "new_size", "old_modified", "new_modified"
    )


LISTING_SNAPSHOT_DIFF_SQL = """
WITH stamps AS (SELECT DISTINCT root_id, listed_at FROM file_listing),
ranked AS (SELECT root_id, listed_at, row_number() OVER (PARTITION BY root_id ORDER BY listed_at DESC) AS k FROM stamps),
n AS (SELECT DISTINCT l.root_id, l.path, l.size_bytes, l.modified FROM file_listing l JOIN ranked r USING (root_id, listed_at) WHERE r.k = 1),
o AS (SELECT DISTINCT l.root_id, l.path, l.size_bytes, l.modified FROM file_listing l JOIN ranked r USING (root_id, listed_at) WHERE r.k = 2),
roots2 AS (SELECT root_id FROM ranked WHERE k = 2)
SELECT coalesce(n.root_id, o.root_id) AS root_id, coalesce(n.path, o.path) AS path,
       CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.size_bytes AS old_size, n.size_bytes AS new_size, o.modified AS old_modified, n.modified AS new_modified
FROM (SELECT * FROM n WHERE root_id IN (SELECT root_id FROM roots2)) n
FULL OUTER JOIN o ON n.root_id = o.root_id AND n.path = o.path
WHERE o.path IS NULL OR n.path IS NULL OR n.size_bytes IS DISTINCT FROM o.size_bytes OR n.modified IS DISTINCT FROM o.modified
"""
