"""Search-index mappings, definitions, document rendering and export.

An index mapping declares some columns as dates and some as geo points; the
index infers the rest. Before rows are published they are checked against
the mapping: a row whose mapped value is present but does not parse would be
refused by the index, so it is quarantined instead, with the names of its bad
columns. Accepted rows are rendered as documents (dates as epoch
milliseconds, points as ``'lat,lon'`` text) and written either

* to a **directory target**: one JSON document per line below
  ``<root>/<index>/``, with the index definition beside them in
  ``_definition.json``; or
* to a **cluster target** (:func:`publish_to_cluster`): the index is created from
  its definition if it is absent, then the documents go through the search
  connector's Spark data source, which needs the connector jar.

All checks are built-in column expressions: no Python runs per row.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.dates import INDEX_DATE_FORMAT, date_is_bad, date_millis
from tidewater.functions.geo import normalise_point, point_is_bad
from tidewater.operators import fsutil
from tidewater.operators.staging import materialize, replace_folder

DEFAULT_SHARDS = 3
DEFAULT_REPLICAS = 3
SAVE_MODES = ("append", "overwrite", "ignore", "error")
DEFINITION_FILE = "_definition.json"

# How document timestamps are written: UTC, microseconds, ISO form. Files are compressed, as JSON repeats every field name.
DOC_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
DOC_JSON_OPTIONS = {"timestampFormat": DOC_TIMESTAMP_FORMAT, "timeZone": "UTC", "compression": "gzip"}


@dataclass(frozen=True)
class IndexMapping:
    """Date and geo column declarations of one index, with its layout and save mode.

    ``date_patterns`` are date forms accepted besides the usual two.
    """

    name: str
    date_cols: tuple[str, ...] = ()
    geo_cols: tuple[str, ...] = ()
    shards: int = DEFAULT_SHARDS
    replicas: int = DEFAULT_REPLICAS
    write_mode: str = "append"
    date_patterns: tuple[str, ...] = ()

    @property
    def geo(self) -> list[str]:
        """Geo columns, each once, in declaration order."""
        return list(dict.fromkeys(self.geo_cols or ()))

    @property
    def dates(self) -> list[str]:
        """Date columns not also declared as geo (geo wins), each once."""
        g = set(self.geo)
        return [c for c in dict.fromkeys(self.date_cols or ()) if c not in g]

    @property
    def mapped(self) -> list[str]:
        return sorted(set(self.dates) | set(self.geo))

    def body(self) -> dict:
        """The index definition: settings plus the declared properties."""
        date_format = "||".join([INDEX_DATE_FORMAT, *self.date_patterns])
        props: dict = {c: {"type": "date", "format": date_format} for c in self.dates}
        props.update({c: {"type": "geo_point"} for c in self.geo})
        return {
            "settings": {"number_of_shards": self.shards, "number_of_replicas": self.replicas},
            "mappings": {"properties": props},
        }


def read_mapping(mappings: DataFrame, index_name: str) -> IndexMapping:
    """Look an index up by its exact name in a mapping table (one small config row)."""
    rows = mappings.filter(F.col("index_name") == index_name).limit(2).collect()
    if not rows:
        raise KeyError(f"no index mapping named {index_name!r}")
    if len(rows) > 1:
        raise ValueError(f"index mapping {index_name!r} is defined twice")
    return mapping_from_row(rows[0])


def mapping_from_row(r) -> IndexMapping:
    """The mapping that one row of a mapping table configures."""
    return IndexMapping(
        name=r["index_name"],
        date_cols=tuple(r["date_cols"] or ()),
        geo_cols=tuple(r["geo_cols"] or ()),
        shards=r["shards"],
        replicas=r["replicas"],
        write_mode=r["write_mode"],
    )


def check_columns(df: DataFrame, mapping: IndexMapping) -> None:
    """Refuse a mapping that names columns the frame lacks."""
    missing = sorted(set(mapping.mapped) - set(df.columns))
    if missing:
        raise ValueError(f"index {mapping.name!r} maps columns missing from the data: {missing}")


def bad_columns(mapping: IndexMapping) -> Column:
    """Sorted names of the mapped columns holding a present but invalid value."""
    flags = [F.when(date_is_bad(c, mapping.date_patterns), F.lit(c)) for c in mapping.dates]
    flags += [F.when(point_is_bad(c), F.lit(c)) for c in mapping.geo]
    if not flags:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_compact(F.array(*flags)))


def rejected(mapping: IndexMapping) -> Column:
    """True when any mapped value is present and invalid."""
    cond = F.lit(False)
    for c in mapping.dates:
        cond = cond | date_is_bad(c, mapping.date_patterns)
    for c in mapping.geo:
        cond = cond | point_is_bad(c)
    return cond


def apply_mapping(df: DataFrame, mapping: IndexMapping) -> DataFrame:
    """Add ``bad_cols`` and ``accepted`` to every row (no rows dropped)."""
    check_columns(df, mapping)
    return df.withColumn("bad_cols", bad_columns(mapping)).withColumn("accepted", F.size("bad_cols") == 0)


def render_documents(df: DataFrame, mapping: IndexMapping) -> DataFrame:
    """Mapped dates as epoch milliseconds and points as ``'lat,lon'``; other columns unchanged."""
    out = {c: date_millis(c, mapping.date_patterns) for c in mapping.dates}
    out.update({c: normalise_point(c) for c in mapping.geo})
    return df.withColumns(out) if out else df


def document_json(df: DataFrame) -> Column:
    """One JSON object per row; NULL and NaN fields are left out, timestamps in UTC ISO form."""
    cleaned = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cleaned.append(c.alias(f.name))
    return F.to_json(F.struct(*cleaned), DOC_JSON_OPTIONS)


def rendered_document(df: DataFrame, mapping: IndexMapping) -> Column:
    """The JSON document of each row of ``df`` under ``mapping``, as one column expression.

    Same text as :func:`document_json` over :func:`render_documents`, but
    built from ``df``'s own columns, so several mappings can be rendered in
    one pass over the same rows.
    """
    cols = []
    for f in df.schema.fields:
        if f.name in mapping.dates:
            c = date_millis(f.name, mapping.date_patterns)
        elif f.name in mapping.geo:
            c = normalise_point(f.name)
        else:
            c = F.col(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return F.to_json(F.struct(*cols), DOC_JSON_OPTIONS)


def split_by_mapping(df: DataFrame, mapping: IndexMapping) -> tuple[DataFrame, DataFrame]:
    """(accepted rows rendered as documents, rejected rows with their ``bad_cols``)."""
    checked = apply_mapping(df, mapping)
    accepted = render_documents(checked.filter(F.col("accepted")).drop("bad_cols", "accepted"), mapping)
    rejects = checked.filter(~F.col("accepted")).drop("accepted")
    return accepted, rejects


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating columns with NaN replaced by NULL (an index stores no NaN)."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in cols}) if cols else df


def export_documents(docs: DataFrame, index_path: str, mode: str = "append", definition: dict | None = None) -> None:
    """Write documents as compressed JSON lines below ``index_path`` with a save mode.

    ``append`` adds documents, ``overwrite`` replaces them, ``ignore`` leaves
    an existing index untouched and ``error`` raises when it exists. The
    definition is written after the documents, and only when they were
    written, so an ignored export leaves the old definition in place.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    spark = docs.sparkSession
    existed = fsutil.exists(spark, index_path)
    if not existed:
        fsutil.own(index_path)
    if mode == "overwrite":  # the old documents stay readable until the new ones are written
        replace_folder(lambda p: nan_to_null(docs).write.options(**DOC_JSON_OPTIONS).json(p), index_path, spark)
    else:
        nan_to_null(docs).write.mode(mode).options(**DOC_JSON_OPTIONS).json(index_path)
    if definition is not None and not (mode == "ignore" and existed):
        fsutil.write_text(spark, f"{index_path}/{DEFINITION_FILE}", json.dumps(definition, sort_keys=True))


def read_documents(spark: SparkSession, index_path: str, schema: T.StructType) -> DataFrame:
    """Read an index folder's documents back with a known schema."""
    return spark.read.schema(schema).options(**DOC_JSON_OPTIONS).json(index_path)


def document_schema(df: DataFrame, mapping: IndexMapping) -> T.StructType:
    """Schema of the documents rendered from ``df`` under ``mapping``."""
    fields = []
    for f in df.schema.fields:
        if f.name in mapping.dates:
            fields.append(T.StructField(f.name, T.LongType(), True))
        elif f.name in mapping.geo:
            fields.append(T.StructField(f.name, T.StringType(), True))
        else:
            fields.append(T.StructField(f.name, f.dataType, True))
    return T.StructType(fields)


def publish(
    df: DataFrame,
    mapping: IndexMapping,
    root: str,
    quarantine_root: str,
    mode: str | None = None,
) -> tuple[str, str]:
    """Check rows against the mapping, quarantine rejects and export the rest.

    Returns the index folder and the quarantine folder. Rejected rows keep
    all their columns and gain ``bad_cols``. The save mode holds for both: an
    ignored or refused publish leaves the quarantine as it was, ``overwrite``
    replaces it, and ``append`` adds to it.
    """
    spark, mode = df.sparkSession, mode or mapping.write_mode
    accepted, rejects = split_by_mapping(df, mapping)
    index_path = f"{root.rstrip('/')}/{mapping.name}"
    quarantine_path = f"{quarantine_root.rstrip('/')}/{mapping.name}"
    ignored = mode == "ignore" and fsutil.exists(spark, index_path)
    export_documents(accepted, index_path, mode, mapping.body())
    if not ignored:
        _quarantine(rejects, quarantine_path, mode)
    return index_path, quarantine_path


def _quarantine(rejects: DataFrame, path: str, mode: str) -> None:
    if mode == "overwrite":
        replace_folder(rejects.write.parquet, path, rejects.sparkSession)
    else:
        rejects.write.mode("append").parquet(path)


def republish(
    spark: SparkSession, index_path: str, quarantine_path: str, mapping: IndexMapping, work_dir: str
) -> DataFrame:
    """Check quarantined rows again under ``mapping``: those that now pass move to the index, the others stay.

    Returns every row that was in quarantine, with ``bad_cols`` and ``accepted``
    as they are now. The documents are first written beside the index, under
    a name that belongs to this state of the quarantine, and then moved into
    it file by file; the quarantine is replaced last. A run that stopped on the
    way is therefore completed by the next one, without publishing a row twice.
    """
    names = sorted(fsutil.list_names(spark, quarantine_path))  # file names are unique to the write that made them
    state = hashlib.sha256("/".join(names).encode()).hexdigest()[:16]
    checked = apply_mapping(spark.read.parquet(quarantine_path).drop("bad_cols"), mapping)
    checked = materialize(checked, f"{work_dir}/checked")
    head, _, name = index_path.rstrip("/").rpartition("/")
    recovered = f"{head}/.{name}.recovered-{state}"
    if not fsutil.exists(spark, f"{recovered}/_SUCCESS"):
        docs = nan_to_null(render_documents(checked.filter("accepted").drop("bad_cols", "accepted"), mapping))
        docs.write.mode("overwrite").options(**DOC_JSON_OPTIONS).json(fsutil.own(recovered))
    fsutil.mkdirs(spark, index_path)
    for part in fsutil.list_names(spark, recovered):
        if part.startswith("part-"):
            fsutil.rename(spark, f"{recovered}/{part}", f"{index_path}/{part}")
    replace_folder(checked.filter(~F.col("accepted")).drop("accepted").write.parquet, quarantine_path, spark)
    fsutil.delete_own(spark, recovered)
    return checked


def connector_options(
    index: str,
    nodes: list[str],
    port: int,
    user: str | None = None,
    password: str | None = None,
    discovery: bool = False,
    id_column: str | None = None,
) -> dict[str, str]:
    """Options for the search connector's Spark data source (cluster target).

    ``discovery=True`` lets the connector find the cluster's data nodes from
    one seed host; otherwise it talks only to the listed hosts (the setting
    for clusters behind a load balancer or in the cloud). With ``id_column``
    a write upserts documents by that id instead of adding copies.
    """
    opts = {"es.resource": index, "es.nodes": ",".join(nodes), "es.port": str(port)}
    if user is not None:
        opts["es.net.http.auth.user"] = user
    if password is not None:
        opts["es.net.http.auth.pass"] = password
    if discovery:
        opts["es.nodes.discovery"] = "true"
    else:
        opts["es.nodes.wan.only"] = "true"
    if id_column is not None:
        opts["es.mapping.id"] = id_column
        opts["es.write.operation"] = "upsert"
    return opts


# Spark data source name under which the search cluster's connector registers.
CONNECTOR_FORMAT = "org.elasticsearch.spark.sql"


def export_to_cluster(docs: DataFrame, options: dict[str, str], mode: str = "append") -> None:
    """Write documents through the search connector (needs its jar on the classpath)."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    docs.write.format(CONNECTOR_FORMAT).options(**options).mode(mode).save()


def _send(method: str, url: str, headers: dict, data: bytes | None, timeout: float) -> tuple[int, str]:
    import urllib.error
    import urllib.request

    request = urllib.request.Request(url, data=data, headers=headers, method=method)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _index_url(base_url: str, index: str) -> str:
    from urllib.parse import quote

    return f"{base_url.rstrip('/')}/{quote(index, safe='')}"


def _headers(auth: tuple[str, str] | None) -> dict[str, str]:
    from base64 import b64encode

    headers = {"Content-Type": "application/json"}
    if auth is not None:
        headers["Authorization"] = "Basic " + b64encode(f"{auth[0]}:{auth[1]}".encode()).decode()
    return headers


def create_index(
    index: str,
    body: dict,
    base_url: str,
    auth: tuple[str, str] | None = None,
    timeout_s: float = 30.0,
    transport=None,
) -> dict:
    """Create an index on the search cluster with its definition body (cluster target set-up).

    Sends ``PUT <base_url>/<index>`` with the JSON body and basic
    authentication, with a timeout, and raises when the cluster refuses.
    ``transport(method, url, headers, data, timeout)`` returning
    ``(status, text)`` can be injected; the default uses ``urllib``. Secrets
    are never included in errors.
    """
    data = json.dumps(body).encode("utf-8")
    status, text = (transport or _send)("PUT", _index_url(base_url, index), _headers(auth), data, timeout_s)
    if not 200 <= status < 300:
        raise RuntimeError(f"creating index {index!r} failed with HTTP {status}: {text[:500]}")
    return json.loads(text) if text else {}


def count_documents(
    index: str, base_url: str, auth: tuple[str, str] | None = None, timeout_s: float = 30.0, transport=None
) -> int | None:
    """How many documents an index of the search cluster holds; None if there is no such index."""
    url = f"{_index_url(base_url, index)}/_count"
    status, text = (transport or _send)("GET", url, _headers(auth), None, timeout_s)
    if status == 404:
        return None
    if not 200 <= status < 300:
        raise RuntimeError(f"counting the documents of {index!r} failed with HTTP {status}: {text[:500]}")
    return int(json.loads(text)["count"])


@dataclass(frozen=True)
class SearchCluster:
    """How to reach a search cluster: its hosts, and how requests and documents are sent.

    ``send`` is the transport of :func:`create_index`, ``write`` has the
    signature of :func:`export_to_cluster`.
    """

    nodes: tuple[str, ...]
    port: int = 9200
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    discovery: bool = False
    scheme: str = "https"
    send: Callable = _send
    write: Callable[[DataFrame, dict[str, str], str], None] = export_to_cluster

    @property
    def base_url(self) -> str:
        return f"{self.scheme}://{self.nodes[0]}:{self.port}"

    @property
    def auth(self) -> tuple[str, str] | None:
        return None if self.user is None else (self.user, self.password or "")


def request(cluster: SearchCluster, method: str, path: str, timeout_s: float = 30.0) -> str:
    """The cluster's answer to a request without a body; an error unless it succeeded."""
    status, text = cluster.send(method, f"{cluster.base_url}/{path}", _headers(cluster.auth), None, timeout_s)
    if not 200 <= status < 300:
        raise RuntimeError(f"{method} {path} failed with HTTP {status}: {text[:500]}")
    return text
