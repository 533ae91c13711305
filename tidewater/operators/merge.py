"""Tables kept by key, to which a merge adds only what it brings.

A table is a folder of layers. A merge writes its rows as a new layer and leaves
all older files as they are; reading picks the first row of every key. A repair
writes a layer whose rows hold against all older ones, or say that their key is
gone. Once there are many layers, the newest ones, up to those that outweigh
them, are joined into one, so a row is rewritten only a few times however many
loads arrive. A layer appears by one rename, so a failed merge changes nothing, and
merging the same rows again changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import fsutil
from tidewater.operators.current import latest_per_key
from tidewater.operators.staging import materialize, sibling

MOST_LAYERS = 32
LAYER = "_layer"  # n000001, n000002, ...; "r" at the end: holds repairs; "f": joined from several
SINCE, GONE = "_since", "_gone"  # of repairs: the layer from which on rows of their key count, and whether there is none


def _layers(spark: SparkSession, path: str) -> list[str]:
    return sorted(name.removeprefix(f"{LAYER}=") for name in fsutil.list_names(spark, path) if name.startswith(f"{LAYER}="))


def _next(layers: list[str]) -> str:
    return f"n{int(layers[-1][1:7]) + 1 if layers else 1:06d}"


class KeyedTable:
    """The table at ``path`` with one row per ``key``: of all its rows merged so far, the first in ``order``.

    Rows that tie are told apart by a hash of all columns. A null key is a key.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, order: list[Column], fmt: str = "parquet", **options):
        self.spark, self.path, self.key, self.format, self.options = spark, path.rstrip("/"), key, fmt, options
        self.schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
        self.order = [*order, F.xxhash64(*self.schema.names)]

    def _picked(self, start: str = "", repaired: bool = True, among: DataFrame | None = None) -> DataFrame:
        """One row per key of the layers from ``start`` on, with the marks of repairs if there are any."""
        marks = T.StructType(list(self.schema.fields)).add(SINCE, "string").add(GONE, "boolean").add(LAYER, "string")
        rows = self.spark.read.format(self.format).schema(marks).options(**self.options).load(self.path).filter(F.col(LAYER) >= start)
        if among is not None:
            rows = rows.join(among, self.key, "left_semi")
        if not repaired:
            return latest_per_key(rows.drop(SINCE, GONE, LAYER), self.key, self.order)
        since = F.max(SINCE).over(Window.partitionBy(self.key))
        rows = rows.withColumn(SINCE, since).filter(F.col(SINCE).isNull() | (F.col(LAYER) >= F.col(SINCE)))
        return latest_per_key(rows, self.key, [F.coalesce(GONE, F.lit(False)), *self.order]).drop(LAYER)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """The table's rows, or only those with one of the keys ``among``, which are looked up before a row per key is picked."""
        layers = _layers(self.spark, self.path)
        if not layers:
            return self.spark.createDataFrame([], self.schema).limit(0)  # known to be empty, so joins and unions with it cost nothing
        if not any("r" in name for name in layers):
            return self._picked(repaired=False, among=among)
        return self._picked(among=among).filter(~F.coalesce(GONE, F.lit(False))).drop(SINCE, GONE)

    def _add(self, rows: DataFrame, layer: str) -> None:
        fresh = fsutil.own(sibling(self.path, "layer"))
        rows.write.format(self.format).options(**self.options).save(fresh)
        fsutil.mkdirs(self.spark, self.path)
        fsutil.rename(self.spark, fresh, f"{self.path}/{LAYER}={layer}")

    def merge(self, rows: DataFrame) -> None:
        layers = _layers(self.spark, self.path)
        self._add(rows.select(*self.schema.names), _next(layers))
        if len(layers) >= MOST_LAYERS:
            self._join_newest()

    def repair(self, rows: DataFrame, gone: DataFrame) -> None:
        """Put ``rows`` in place of what the table holds for their keys, and drop the keys in ``gone``."""
        layer = _next(_layers(self.spark, self.path))
        marked = rows.select(*self.schema.names).withColumn(GONE, F.lit(False))
        marked = marked.unionByName(gone.select(self.key).withColumn(GONE, F.lit(True)), allowMissingColumns=True)
        self._add(marked.withColumn(SINCE, F.lit(layer)), f"{layer}r")

    def _join_newest(self) -> None:
        layers = _layers(self.spark, self.path)
        sizes = [fsutil.space(self.spark, f"{self.path}/{LAYER}={name}")[0] for name in layers]
        start = len(layers) - 2
        while start and sizes[start - 1] < 2 * sum(sizes[start:]):
            start -= 1
        joined, repaired = layers[start:], any("r" in name for name in layers[start:])
        rows = self._picked(joined[0], repaired)
        if repaired and not start:  # nothing older is left that a repair could hold against
            rows, repaired = rows.filter(~F.coalesce(GONE, F.lit(False))).drop(SINCE, GONE), False
        self._add(rows, f"{joined[-1][:7]}f{'r' * repaired}")
        for name in joined:  # what they hold counts no more, so readers see the same rows at any moment
            aside = sibling(f"{self.path}/{LAYER}={name}", "old")
            fsutil.rename(self.spark, f"{self.path}/{LAYER}={name}", aside)
            fsutil.delete_own(self.spark, aside)


def merge_rows(rows: DataFrame, path: str, key: str, order: list[Column], fmt: str = "parquet", **options) -> DataFrame:
    """Merge ``rows`` into the :class:`KeyedTable` at ``path`` and return its rows."""
    table = KeyedTable(rows.sparkSession, path, rows.schema, key, order, fmt, **options)
    table.merge(rows)
    return table.read()


def reconcile_rows(
    wanted: DataFrame, path: str, key: str, version: str, work_dir: str, fmt: str = "parquet", **options
) -> DataFrame:
    """Make the :class:`KeyedTable` at ``path``, ordered by ``version``, hold exactly ``wanted`` (one row per key).

    Returns one row per key that differed: ``state`` is ``missing`` (not in the table), ``stale``
    (held with another ``version``) or ``surplus`` (not wanted); ``held`` and ``kept`` are the versions in the
    table and in ``wanted``. Only rows of these keys are written.
    """
    table = KeyedTable(wanted.sparkSession, path, wanted.schema, key, [F.col(version).desc()], fmt, **options)
    none = F.lit(None).cast(wanted.schema[version].dataType)
    sides = wanted.select(key, F.col(version).alias("kept"), none.alias("held"), F.lit(1).alias("side")).unionByName(
        table.read().select(key, none.alias("kept"), F.col(version).alias("held"), F.lit(2).alias("side"))
    )
    both = sides.groupBy(key).agg(F.max("held").alias("held"), F.max("kept").alias("kept"), F.sum("side").alias("side"))
    state = F.when(F.col("side") == 1, "missing").when(F.col("side") == 2, "surplus")
    state = state.when(~F.col("held").eqNullSafe(F.col("kept")), "stale")
    differing = both.select(key, state.alias("state"), "held", "kept").filter(F.col("state").isNotNull())
    differing = materialize(differing, f"{work_dir}/differing")
    if not differing.isEmpty():
        changed = differing.filter("state != 'surplus'").select(F.col(key).alias("_changed"))
        # Plain equality finds the rows of ``wanted`` where picking one per key has put them; a null-safe one would shuffle them again.
        rows = wanted.join(changed, F.col(key) == F.col("_changed"), "left_semi")
        if not changed.filter("_changed IS NULL").isEmpty():
            rows = rows.unionByName(wanted.filter(F.col(key).isNull()))
        table.repair(rows, differing.filter("state = 'surplus'"))
    return differing
