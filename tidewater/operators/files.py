"""Folder trees as tables: list, glob and copy files in parallel on executors.

The tree is walked breadth-first. Each depth is one Spark job: the folders
found at the previous depth are spread over tasks, and every task lists its
folders' direct children with ``pyarrow.fs`` (HDFS, object stores and local
disks alike, resolved from each path). Each depth is written to the shared
work folder before the next starts, so lineage stays one depth long and a
lost executor repeats only its own listings. No listing passes through the
driver.

:func:`sync_tree` keeps one tree equal to another. Each file is written under a
temporary name and renamed into place.
"""

from __future__ import annotations

import os
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import fsutil
from tidewater.operators.staging import materialize

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("parent", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("is_dir", T.BooleanType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("modified", T.TimestampType(), True),
    ]
)

_ARROW_ENTRY = pa.schema(
    [
        ("path", pa.string()),
        ("parent", pa.string()),
        ("name", pa.string()),
        ("is_dir", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("modified", pa.timestamp("us", tz="UTC")),
    ]
)


def file_system(path: str):
    """The pyarrow file system of a path, and the path in that file system's terms."""
    from pyarrow import fs as pafs

    if path.startswith("file:") and not path.startswith("file://"):
        return pafs.LocalFileSystem(), path[len("file:") :]
    scheme, mark, rest = path.partition("://")
    if not mark or "/" in scheme:
        return pafs.LocalFileSystem(), path
    # Names are plain text: only scheme and authority are read as a URI, so '#', '%' and spaces keep their meaning.
    authority, _, below = rest.partition("/")
    fs, top = pafs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return fs, f"{top.rstrip('/')}/{below}"


LISTED_AT_ONCE = 10_000  # entries that a listing task holds before it passes them on


def _list_children(batches):
    """mapInArrow body: the direct children of every folder in the batch."""
    from pyarrow import fs as pafs

    for batch in batches:
        out = {k: [] for k in _ARROW_ENTRY.names}
        for folder in batch.column("path").to_pylist():
            fs, local = file_system(folder)
            info = fs.get_file_info(local)
            if info.type == pafs.FileType.NotFound:
                raise FileNotFoundError(folder)
            if info.type != pafs.FileType.Directory:
                continue
            for child in fs.get_file_info(pafs.FileSelector(local, recursive=False)):
                name = child.base_name
                is_dir = child.type == pafs.FileType.Directory
                out["path"].append(f"{folder.rstrip('/')}/{name}")
                out["parent"].append(folder)
                out["name"].append(name)
                out["is_dir"].append(is_dir)
                out["size_bytes"].append(0 if is_dir else int(child.size or 0))
                out["modified"].append(child.mtime)
            if len(out["path"]) >= LISTED_AT_ONCE:
                yield pa.RecordBatch.from_pydict(out, schema=_ARROW_ENTRY)
                out = {k: [] for k in _ARROW_ENTRY.names}
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW_ENTRY)


def ship_by_value(*modules: str) -> None:
    """Send the code of this module and of ``modules`` with each task: executors may not have the package installed."""
    import sys

    from pyspark import cloudpickle

    for name in (__name__, *modules):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def _folders_frame(spark: SparkSession, folders) -> DataFrame:
    if isinstance(folders, DataFrame):
        return folders.select(F.col(folders.columns[0]).alias("path"))
    return spark.createDataFrame([(f.rstrip("/") or "/",) for f in folders], "path string")


def _outermost(roots: DataFrame) -> DataFrame:
    """Distinct roots that lie below no other given root (their subtrees are walked anyway)."""
    from tidewater.sources.listing import ancestors

    roots = roots.distinct()
    nested = roots.select(F.col("path").alias("inner"), F.explode(ancestors("path")).alias("path")).join(
        roots, "path", "left_semi"
    )
    return roots.join(nested.select(F.col("inner").alias("path")), "path", "left_anti")


def walk(
    spark: SparkSession,
    roots,
    work_dir: str,
    keep=None,
    descend=None,
    max_depth: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Breadth-first listing below ``roots`` (a list of folders or a one-column frame).

    ``keep(depth)`` and ``descend(depth)`` give optional Column predicates
    over the entries found at a depth (1 = children of the roots): which to
    return and which folders to list next. Each depth is written below
    ``work_dir``; the result reads them all back.
    """
    ship_by_value()
    frontier = _folders_frame(spark, roots)
    # Without a depth limit, a root below another one is reached anyway.
    frontier = _outermost(frontier) if max_depth is None else frontier.distinct()
    parallelism = tasks or spark.sparkContext.defaultParallelism
    depth = 0
    wrote = False
    while max_depth is None or depth < max_depth:
        depth += 1
        found = frontier.repartition(parallelism).mapInArrow(_list_children, ENTRY_SCHEMA)
        level = f"{work_dir}/found/level-{depth}"
        found.write.mode("overwrite").parquet(level)
        entries = spark.read.schema(ENTRY_SCHEMA).parquet(level)
        nxt = entries.filter(F.col("is_dir"))
        if descend is not None:
            nxt = nxt.filter(descend(depth))
        kept = entries if keep is None else entries.filter(keep(depth))
        kept.write.mode("overwrite").parquet(f"{work_dir}/kept/level-{depth}")
        wrote = True
        if nxt.limit(1).count() == 0:
            break
        frontier = nxt.select("path")
    if not wrote:
        return spark.createDataFrame([], ENTRY_SCHEMA)
    # Nested roots reach the same entries more than once; each entry is returned once.
    return spark.read.schema(ENTRY_SCHEMA).parquet(f"{work_dir}/kept/*").distinct()


def list_tree(
    spark: SparkSession, roots, work_dir: str, hide_dot: bool = True, max_depth: int | None = None
) -> DataFrame:
    """Every entry below ``roots`` at any depth; names starting with ``.`` hidden by default.

    ``max_depth=1`` lists only what lies directly in the roots. Hidden folders are still walked, so a visible entry below one is listed.
    A root that does not exist raises an error.
    """
    keep = (lambda d: ~F.col("name").startswith(".")) if hide_dot else None
    return walk(spark, roots, work_dir, keep=keep, max_depth=max_depth)


# ---------------------------------------------------------------------------
# Globs

_GLOB_SPECIAL = set("*?[{")


def glob_to_regex(segment: str) -> str:
    """A Java regex for one path segment of a glob: ``*``, ``?``, ``[a-z]``, ``[^a]``/``[!a]``, ``{a,b}``."""
    out = []
    i, n = 0, len(segment)
    while i < n:
        c = segment[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = segment.find("]", i + 2 if i + 1 < n and segment[i + 1] in "!^" else i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = segment[i + 1 : j]
                neg = body[:1] in ("!", "^")
                if neg:
                    body = body[1:]
                body = body.replace("\\", "\\\\").replace("[", "\\[")
                out.append(("[^" if neg else "[") + body + "]")
                i = j
        elif c == "{":
            depth, j = 1, i + 1
            while j < n and depth:
                depth += {"{": 1, "}": -1}.get(segment[j], 0)
                j += 1
            if depth:
                out.append(re.escape(c))
            else:
                alts = _split_alternatives(segment[i + 1 : j - 1])
                out.append("(?:" + "|".join(glob_to_regex(a) for a in alts) + ")")
                i = j - 1
        else:
            out.append(c if c.isalnum() else "\\" + c if ord(c) < 128 else c)
        i += 1
    return "".join(out)


def _split_alternatives(body: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for c in body:
        if c == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
            continue
        depth += {"{": 1, "}": -1}.get(c, 0)
        cur.append(c)
    parts.append("".join(cur))
    return parts


def glob_tree(spark: SparkSession, pattern: str, work_dir: str) -> DataFrame:
    """Entries whose whole path matches ``pattern``; wildcards never cross ``/``.

    The literal leading segments name the folder the walk starts from; each
    further depth keeps only the entries matching that segment, so only
    matching branches are listed. A literal part that does not exist gives no
    rows. Names starting with ``.`` or ``_`` are not hidden.
    """
    segments = pattern.rstrip("/").split("/")
    lead = 0
    while lead < len(segments) and not (_GLOB_SPECIAL & set(segments[lead])):
        lead += 1
    base = "/".join(segments[:lead]) or "/"
    rest = segments[lead:]
    if not fsutil.exists(spark, base):
        return spark.createDataFrame([], ENTRY_SCHEMA)
    if not rest:
        return stat_paths(spark, [base])
    regexes = [r"\A" + glob_to_regex(s) + r"\z" for s in rest]
    last = len(regexes)

    def keep(d):
        return F.lit(d == last) & F.col("name").rlike(regexes[d - 1])

    def descend(d):
        return F.lit(d < last) & F.col("name").rlike(regexes[d - 1])

    return walk(spark, [base], work_dir, keep=keep, descend=descend, max_depth=last)


def _stat(batches):
    from pyarrow import fs as pafs

    for batch in batches:
        out = {k: [] for k in _ARROW_ENTRY.names}
        for p in batch.column("path").to_pylist():
            fs, local = file_system(p)
            info = fs.get_file_info(local)
            if info.type == pafs.FileType.NotFound:
                continue
            is_dir = info.type == pafs.FileType.Directory
            head, _, name = p.rpartition("/")
            out["path"].append(p)
            out["parent"].append(head)
            out["name"].append(name)
            out["is_dir"].append(is_dir)
            out["size_bytes"].append(0 if is_dir else int(info.size or 0))
            out["modified"].append(info.mtime)
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW_ENTRY)


def stat_paths(spark: SparkSession, paths) -> DataFrame:
    """The entries that exist among ``paths`` (a list or a one-column frame), checked on executors."""
    ship_by_value()
    return _folders_frame(spark, paths).mapInArrow(_stat, ENTRY_SCHEMA)


def copy_bytes(sfs, s: str, dfs, d: str, modified_ns: int | None = None) -> int:
    """Copy a file under a temporary name, give it its time, and only then its final name."""
    head, _, name = d.rpartition("/")
    tmp = f"{head}/.{name}.copying-{uuid.uuid4().hex}"
    written = 0
    with sfs.open_input_stream(s) as fin, dfs.open_output_stream(tmp) as fout:
        while True:
            chunk = fin.read(1 << 20)
            if not chunk:
                break
            fout.write(chunk)
            written += len(chunk)
    if modified_ns is not None:
        os.utime(tmp, ns=(modified_ns, modified_ns))
    dfs.move(tmp, d)
    return written


def preview_sources(spark: SparkSession, requests: DataFrame, work_dir: str, base: str = "") -> DataFrame:
    """What lies directly in the source of every copy request (``request_id``, ``src_path``), before anything is copied.

    One row per request and entry with ``state`` ``listed``; a source that is a
    file gives itself. Names starting with ``.`` are left out. A source that does not exist gives one row
    with ``missing``, and one with nothing to show one with ``empty``. Paths are
    resolved below ``base`` and reported without it.
    """
    base = base.rstrip("/")
    wanted = requests.select("request_id", F.concat(F.lit(base), F.regexp_replace("src_path", r"/\z", "")).alias("source"))
    found = materialize(stat_paths(spark, wanted.select("source").distinct()), f"{work_dir}/sources")
    inside = list_tree(spark, found.filter("is_dir").select("path"), f"{work_dir}/walk", max_depth=1)
    shown = inside.select(F.col("parent").alias("source"), "path", "is_dir", "size_bytes").unionByName(
        found.filter(~F.col("is_dir") & ~F.col("name").startswith(".")).select(F.col("path").alias("source"), "path", "is_dir", "size_bytes")
    )
    rows = wanted.join(found.select(F.col("path").alias("source"), F.lit(True).alias("found")), "source", "left")
    rows = rows.join(shown, "source", "left")
    state = F.when(F.col("found").isNull(), "missing").when(F.col("path").isNull(), "empty").otherwise("listed")
    path = F.expr(f"substring(path, {len(base) + 1})")
    return rows.select("request_id", state.alias("state"), path.alias("path"), "is_dir", "size_bytes")


# ---------------------------------------------------------------------------
# Backups


def _per_path(work):
    """A mapInArrow body that calls ``work`` with the rows of each batch and returns their number."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                work(row)
            yield pa.RecordBatch.from_pydict({"done": [batch.num_rows]}, schema=pa.schema([("done", pa.int64())]))

    return run


def _for_each(rows: DataFrame, work) -> None:
    rows.repartition(rows.sparkSession.sparkContext.defaultParallelism).mapInArrow(_per_path(work), "done long").agg(
        F.sum("done")
    ).collect()


def sync_tree(spark: SparkSession, source: str, target: str, work_dir: str) -> DataFrame:
    """Make the folder ``target`` equal to ``source``; return one row per file that needed work.

    ``action`` is ``added``, ``updated`` (another length, or another
    modification time in milliseconds) or ``deleted``; ``bytes`` is the file's
    length in ``source``. Other files are not touched, and hidden ones count.
    Nothing is destroyed: what ``source`` lacks is moved to a new hidden folder
    beside ``target``. Copies keep their modification times, which only
    file systems mounted on every executor allow; others raise ``ValueError``.
    A run that stopped half-way is completed by the next one.
    """
    from pyarrow import fs as pafs

    ship_by_value()
    source, target = source.rstrip("/"), target.rstrip("/")
    tfs, top = file_system(target)
    if not isinstance(tfs, pafs.LocalFileSystem):
        raise ValueError(f"modification times cannot be set on the file system of {target}")
    tfs.create_dir(top, recursive=True)

    def entries(root: str, label: str) -> DataFrame:
        relative = F.expr(f"substring(path, {len(root) + 1})").alias("path")
        listed = list_tree(spark, [root], f"{work_dir}/{label}", hide_dot=False)
        return listed.select(relative, *(F.col(c).alias(f"{label}_{c}") for c in ("is_dir", "size_bytes", "modified")))

    new_file, old_file = ~F.col("source_is_dir"), ~F.col("target_is_dir")
    both = entries(source, "source").join(entries(target, "target"), "path", "full").withColumns(
        {"new_file": F.coalesce(new_file, F.lit(False)), "old_file": F.coalesce(old_file, F.lit(False))}
    )
    changed = (F.col("source_size_bytes") != F.col("target_size_bytes")) | (
        F.unix_millis("source_modified") != F.unix_millis("target_modified")
    )
    action = (
        F.when(F.col("new_file") & ~F.col("old_file"), "added")
        .when(F.col("new_file") & changed, "updated")
        .when(F.col("old_file") & ~F.col("new_file"), "deleted")
    )
    plan = materialize(both.withColumn("action", action), f"{work_dir}/plan")

    # An entry goes if the source has none of its kind there. With a folder goes all below it, so move only the outermost.
    gone = plan.filter(
        F.col("target_is_dir").isNotNull() & ~F.col("source_is_dir").eqNullSafe(F.col("target_is_dir"))
    ).select("path")
    head, _, name = target.rpartition("/")
    attic = f"{head}/.{name}.vanished-{uuid.uuid4().hex[:12]}"

    def move_aside(row: dict) -> None:
        fs, old = file_system(target + row["path"])
        _, kept = file_system(attic + row["path"])
        if fs.get_file_info(old).type != pafs.FileType.NotFound:  # else an earlier attempt has moved it
            fs.create_dir(kept.rpartition("/")[0], recursive=True)
            fs.move(old, kept)

    def make_folder(row: dict) -> None:
        fs, folder = file_system(target + row["path"])
        fs.create_dir(folder, recursive=True)

    def copy(row: dict) -> None:
        sfs, s = file_system(source + row["path"])
        dfs, d = file_system(target + row["path"])
        copy_bytes(sfs, s, dfs, d, sfs.get_file_info(s).mtime_ns)

    _for_each(_outermost(gone), move_aside)
    _for_each(plan.filter(F.col("source_is_dir") & ~F.coalesce("target_is_dir", F.lit(False))).select("path"), make_folder)
    _for_each(plan.filter(F.col("action").isin("added", "updated")).select("path"), copy)
    size = F.when(F.col("action") == "deleted", F.lit(0)).otherwise(F.col("source_size_bytes")).cast("bigint")
    return plan.filter(F.col("action").isNotNull()).select("path", "action", size.alias("bytes"))


# ---------------------------------------------------------------------------
# Measures per root over a listing

# Size units: each step is a factor of 1024.
SIZE_UNITS = ("B", "K", "M", "G", "T")
ROOTS_AT_ONCE = 8  # calls to the file system that wait side by side


def _per_root(entries: DataFrame, roots: DataFrame, measure: str, combine) -> DataFrame:
    """Per root with an entry below it: ``measure`` of all files below it, put together by ``combine``.

    Entries are combined per parent folder first, and only these few rows are credited to every folder above.
    """
    from tidewater.sources.listing import ancestors

    folder = F.regexp_replace("path", r"/[^/]*\z", "")
    of_file = F.when(~F.col("is_dir"), F.col(measure))
    per_folder = entries.groupBy(folder.alias("folder")).agg(combine(of_file).alias("found"))
    above = per_folder.select(F.explode(F.array_append(ancestors("folder"), F.col("folder"))).alias("root_path"), "found")
    wanted = above.join(roots.select("root_path"), "root_path", "left_semi")
    return wanted.groupBy("root_path").agg(combine("found").alias("found"), F.lit(True).alias("seen"))


def _with_existence(roots: DataFrame, measured: DataFrame, existing: DataFrame | None, *columns: str) -> DataFrame:
    joined = roots.select("root_path", *columns).join(measured, "root_path", "left")
    if existing is None:
        return joined.withColumn("path_exists", F.coalesce("seen", F.lit(False)))
    there = existing.select(F.col("path").alias("root_path"), F.lit(True).alias("there")).distinct()
    return joined.join(there, "root_path", "left").withColumn("path_exists", F.coalesce("seen", "there", F.lit(False)))


def newest_per_root(entries: DataFrame, roots: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Per root: whether it exists and its newest file time (NULL without files).

    ``entries`` is a listing (``path, is_dir, modified``; hidden files
    included); ``roots`` has a ``root_path`` column. A listing does not show
    empty roots: pass ``existing``, the result of :func:`stat_paths` for the
    roots, to tell them from missing ones.
    """
    newest = _per_root(entries, roots, "modified", F.max)
    return _with_existence(roots, newest, existing).select("root_path", "path_exists", F.col("found").alias("newest"))


def stored_space(spark: SparkSession, roots: list[str], unit: str = "B") -> DataFrame:
    """Per root: whether it exists and the space below it with every file's own number of copies, in ``unit``.

    The file system sums up each root in one call, so nothing is listed. A missing root gives NULL. Where only a
    listing is at hand, :func:`space_per_root` measures that.
    """
    k = _unit_power(unit)

    def measured(root: str) -> tuple:
        if not fsutil.exists(spark, root):
            return root, False, None
        size = fsutil.space(spark, root)[1]
        return root, True, size / 1024**k if k else size

    with ThreadPoolExecutor(ROOTS_AT_ONCE) as pool:
        found = list(pool.map(measured, roots))
    return spark.createDataFrame(found, f"root_path string, path_exists boolean, space_{unit.lower()} {'double' if k else 'bigint'}")


def _unit_power(unit: str) -> int:
    if unit.upper() not in SIZE_UNITS:
        raise ValueError(f"unknown size unit {unit!r}; expected one of {SIZE_UNITS}")
    return SIZE_UNITS.index(unit.upper())


def space_per_root(
    entries: DataFrame,
    roots: DataFrame,
    unit: str = "B",
    replication: int | str = 1,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Per root: bytes of all files below it times their stored copies, in ``unit``.

    ``replication`` is either a number of copies for every file or the name
    of a column of ``roots`` holding each root's copies. ``B`` gives whole
    bytes; the other units give unrounded fractions of ``1024 ** k``. A
    missing root gives NULL; an empty one gives 0 if ``existing`` (see
    :func:`newest_per_root`) names it.
    """
    k = _unit_power(unit)
    named = isinstance(replication, str)
    total = _with_existence(
        roots, _per_root(entries, roots, "size_bytes", F.sum), existing, *([replication] if named else [])
    )
    factor = F.col(replication) if named else F.lit(int(replication))
    stored = F.when(F.col("path_exists"), F.coalesce(F.col("found"), F.lit(0)) * factor)
    size = stored.cast("bigint") if k == 0 else stored / float(1024**k)
    return total.select("root_path", "path_exists", size.alias(f"space_{unit.lower()}"))
