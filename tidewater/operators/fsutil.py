"""Driver-side metadata calls on the Hadoop file system of a path.

Renames, existence checks and small marker files are single metadata
operations; they go through the JVM's Hadoop ``FileSystem`` resolved from
each path (so HDFS, object stores and local disks all work). No table data
passes through these calls.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_own: set[str] = set()  # folders that this process has made; renames carry this along


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs(spark, src)
    _, q = _fs(spark, dst)
    if not fs.rename(p, q):
        raise OSError(f"could not rename {src} to {dst}")
    if src in _own:
        _own.remove(src)
        _own.add(dst)


def own(path: str) -> str:
    """Note that ``path``, which does not exist yet, is about to be made by this process."""
    _own.add(path)
    return path


def delete_own(spark: SparkSession, path: str) -> bool:
    """Delete a folder that this process has made. Any other folder stays, and the result is false."""
    if path not in _own:
        return False
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
    _own.remove(path)
    return True


def space(spark: SparkSession, path: str) -> tuple[int, int]:
    """The bytes of all files below ``path``, and the bytes of all their stored copies, as the file system sums them up."""
    fs, p = _fs(spark, path)
    summary = fs.getContentSummary(p)
    return summary.getLength(), summary.getSpaceConsumed()


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a definition or a progress record), replacing it."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder (metadata only)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
