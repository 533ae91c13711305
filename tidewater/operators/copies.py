"""Requested copies of files and folders, in parallel and with the outcome of running them one by one.

Requests are run in steps. One that reads what an earlier one writes, or writes
where an earlier one reads, waits until that one is done; all others of a step
run together. Only the smallest waiting request at or below each path decides,
so the order is found by aggregation, without comparing requests in pairs.

Within a step, all files that go to the same target are one task's work, in the
order of their requests. A task notes every finished copy in a ledger of its
own; the next attempt reads it and copies only the rest.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.files import copy_bytes, file_system, ship_by_value, stat_paths, walk
from tidewater.operators.staging import materialize_once
from tidewater.sources.listing import ancestors

COPY_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("src_file", T.StringType(), True),
        T.StructField("target_file", T.StringType(), True),
        T.StructField("bytes", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
    ]
)

_ARROW_STATUS = pa.schema(
    [
        ("request_id", pa.int64()),
        ("src_file", pa.string()),
        ("target_file", pa.string()),
        ("bytes", pa.int64()),
        ("status", pa.string()),
    ]
)


def _behind(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Ids of ``later`` whose path equals, holds or lies below that of a smaller id in ``earlier`` (both ``path``, ``request_id``)."""
    first = F.min("request_id").alias("first")
    at = earlier.groupBy("path").agg(first)
    below = earlier.select(F.explode(ancestors("path")).alias("path"), "request_id").groupBy("path").agg(first)
    above = later.select(F.explode(ancestors("path")).alias("path"), "request_id")
    met = later.join(at.unionByName(below), "path").unionByName(above.join(at, "path"))
    return met.filter(F.col("first") < F.col("request_id")).select("request_id").distinct()


def _waiting(spark: SparkSession, pending: DataFrame, work_dir: str) -> DataFrame:
    """Ids of the pending requests that cannot run before others are done."""
    reads = pending.select(F.col("source").alias("path"), "request_id")
    valid = _target_problem().isNull()
    writes = pending.filter(valid).select(F.regexp_replace("target_path", r"/+\z", "").alias("path"), "request_id")
    waiting = materialize_once(
        spark, f"{work_dir}/waiting-0", lambda: _behind(reads, writes).unionByName(_behind(writes, reads)).distinct()
    )
    for turn in count(1):  # whatever shares a target with a waiting request must not overtake it
        if waiting.isEmpty():
            return waiting
        held, free = (writes.join(waiting, "request_id", how) for how in ("left_semi", "left_anti"))
        more = materialize_once(spark, f"{work_dir}/overtaking-{turn}", lambda: _behind(free, held))
        if more.isEmpty():
            return waiting
        waiting = materialize_once(spark, f"{work_dir}/waiting-{turn}", lambda: waiting.unionByName(more))


def _target_problem():
    target, source = F.col("target_path"), F.col("source")
    inside = (target == source) | target.startswith(F.concat(source, F.lit("/")))
    return F.when(~target.startswith("/"), "bad_target").when(inside, "target_inside_source")


def run_copy_requests(spark: SparkSession, requests: DataFrame, work_dir: str, base: str = "") -> DataFrame:
    """Carry out copy requests on a real tree, with a status row per request and file.

    ``requests`` holds ``request_id`` (unique), ``src_path, target_path, overwrite``; paths are resolved below
    ``base`` (a mount point, empty for absolute paths) and reported without it. The outcome is that of running the
    requests in the order of their ids. A request whose source does not exist by then (``missing_source``), whose
    target is not absolute (``bad_target``) or lies inside its source (``target_inside_source``) gives one row with
    that status. Otherwise the source file, or every file below the source folder (hidden ones included), is copied
    keeping relative paths, or left alone (``exists``).

    ``work_dir`` belongs to this run. After a stop, the same call goes on where it ended.
    """
    source = F.regexp_replace("src_path", r"/\z", "").alias("source")
    pending, done = requests.select("request_id", "target_path", "overwrite", source), []
    for step in count():
        here = f"{work_dir}/step-{step}"
        pending = materialize_once(spark, f"{here}/pending", lambda: pending)
        waiting = _waiting(spark, pending, here)
        done.append(_copy_together(spark, pending.join(waiting, "request_id", "left_anti"), here, base.rstrip("/")))
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, done)
        pending = pending.join(waiting, "request_id", "left_semi")


def _copy_together(spark: SparkSession, requests: DataFrame, work_dir: str, base: str) -> DataFrame:
    """Carry out requests of which none reads what another one writes."""

    def checked() -> DataFrame:
        found = stat_paths(spark, requests.select(F.concat(F.lit(base), F.col("source")).alias("path")).distinct())
        kinds = found.select(F.expr(f"substring(path, {len(base) + 1})").alias("source"), F.col("is_dir").alias("src_is_dir"))
        problem = F.when(F.col("src_is_dir").isNull(), "missing_source").otherwise(_target_problem())
        return requests.join(kinds, "source", "left").withColumn("reason", problem)

    known = materialize_once(spark, f"{work_dir}/checked", checked)
    ok = known.filter(F.col("reason").isNull())

    def tasks() -> DataFrame:
        single = ok.filter(~F.col("src_is_dir")).select(
            "request_id", F.col("source").alias("src_file"), F.col("target_path").alias("target_file"), "overwrite"
        )
        folders = ok.filter(F.col("src_is_dir"))
        roots = folders.select(F.concat(F.lit(base), F.col("source")).alias("path")).distinct()
        # Nested source folders are walked from each root, so a file may be found twice.
        below = walk(spark, roots, f"{work_dir}/walk").filter(~F.col("is_dir"))
        below = below.select(F.expr(f"substring(path, {len(base) + 1})").alias("src_file")).distinct()
        per_folder = below.select("src_file", F.explode(ancestors("src_file")).alias("source"))
        nested = per_folder.join(folders.select("request_id", "source", "target_path", "overwrite"), "source").select(
            "request_id",
            "src_file",
            F.concat(F.col("target_path"), F.expr("substring(src_file, length(source) + 1)")).alias("target_file"),
            "overwrite",
        )
        return single.unionByName(nested).select(
            "*",
            F.concat(F.lit(base), F.col("src_file")).alias("src_path"),
            F.concat(F.lit(base), F.col("target_file")).alias("target_path"),
        )

    failed = known.filter(F.col("reason").isNotNull()).select(
        "request_id",
        F.lit(None).cast("string").alias("src_file"),
        F.lit(None).cast("string").alias("target_file"),
        F.lit(0).cast("bigint").alias("bytes"),
        F.col("reason").alias("status"),
    )
    return copy_files(spark, materialize_once(spark, f"{work_dir}/tasks", tasks), work_dir).unionByName(failed)


def copy_files(spark: SparkSession, tasks: DataFrame, work_dir: str) -> DataFrame:
    """Execute per-file copy tasks in parallel and return their status rows.

    ``tasks`` holds ``request_id, src_file, target_file, src_path, target_path,
    overwrite`` (``*_file`` as reported, ``*_path`` as accessed). Whether a
    target already exists is decided from a look at the targets taken
    before any copy (on executors) plus the copies that earlier requests made in
    the same run, so a retried task decides exactly as the first attempt did.
    Status rows are written below ``work_dir``: later actions on the returned frame never copy again.
    """
    ship_by_value(__name__)

    def planned() -> DataFrame:
        existing = stat_paths(spark, tasks.select(F.col("target_path").alias("path")).distinct())
        existing = existing.select(F.col("path").alias("target_path"), F.lit(True).alias("target_existed"))
        return tasks.join(existing, "target_path", "left").fillna(False, ["target_existed"])

    def status() -> DataFrame:
        # A number of partitions that is given holds: a retried task gets the same targets, and its ledger again.
        dealt = plan.repartition(spark.sparkContext.defaultParallelism, "target_path")
        return dealt.sortWithinPartitions("target_path", "request_id").mapInArrow(_copy_all(f"{work_dir}/ledger"), COPY_STATUS_SCHEMA)

    plan = materialize_once(spark, f"{work_dir}/plan", planned)
    return materialize_once(spark, f"{work_dir}/status", status)


class Ledger:
    """What the attempts of one task have copied: a file of JSON lines for each attempt.

    Each line is flushed when its copy is done. An object store shows a file only once it is closed; there a retried
    task repeats the copies of an attempt that was lost, with the same outcome.
    """

    def __init__(self, path: str):
        from pyarrow import fs as pafs

        files, folder = file_system(path)
        files.create_dir(folder, recursive=True)
        self.known = {}
        for info in files.get_file_info(pafs.FileSelector(folder)):
            with files.open_input_stream(info.path) as f:
                lines = f.read().split(b"\n")
            for line in lines[:-1]:  # what follows the last line end was cut off
                record = json.loads(line)
                self.known[record["request_id"], record["target_file"]] = record
        self.log = files.open_output_stream(f"{folder}/{uuid.uuid4().hex}.jsonl")

    def add(self, record: dict) -> None:
        self.log.write(json.dumps(record).encode() + b"\n")
        self.log.flush()


def _copy_all(ledger_path: str):
    """mapInArrow body: copy the files of one task and report them."""

    def run(batches):
        ledger = Ledger(f"{ledger_path}/{TaskContext.get().partitionId()}")
        written: set[str] = set()
        with ledger.log:
            for batch in batches:
                out = []
                for row in batch.to_pylist():
                    record = ledger.known.get((row["request_id"], row["target_file"]))
                    if record is None:
                        record = _copy_one(row, row["target_existed"] or row["target_path"] in written)
                        ledger.add(record)
                    if record["status"] == "copied":
                        written.add(row["target_path"])
                    out.append(record)
                yield pa.RecordBatch.from_pylist(out, schema=_ARROW_STATUS)

    return run


def _copy_one(row: dict, present: bool) -> dict:
    record = {"request_id": row["request_id"], "src_file": row["src_file"], "target_file": row["target_file"]}
    if present and not row["overwrite"]:
        return {**record, "bytes": 0, "status": "exists"}
    source_fs, source = file_system(row["src_path"])
    target_fs, target = file_system(row["target_path"])
    if head := target.rpartition("/")[0]:
        target_fs.create_dir(head, recursive=True)
    return {**record, "bytes": copy_bytes(source_fs, source, target_fs, target), "status": "copied"}
