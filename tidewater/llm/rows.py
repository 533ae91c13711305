"""Small helpers for per-row work in Arrow batches.

Documents can be long, so a batch is worked on in slices: the Python objects
of one slice are all that a task holds beside the Arrow buffers themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType, _parse_datatype_string

SLICE_ROWS = 512


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_slices(batches: Iterable[pa.RecordBatch], column: int, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts in ``column`` take about ``size`` bytes, or of a single longer text."""
    for batch in batches:
        length = pc.binary_length(batch.column(column)).fill_null(0).to_numpy().astype(np.int64)
        part = (np.cumsum(length) - length) // size
        cuts = [0, *np.flatnonzero(np.diff(part)) + 1, batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null counts as the empty text."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def unknown(parts: Iterable[Iterable], known: dict) -> set:
    """The members of ``parts`` that are no keys of ``known``. Most are, so they are looked up before a set is built."""
    return set(filterfalse(known.__contains__, chain.from_iterable(parts)))


def forget_late(known: dict, most: int) -> None:
    """Once ``known`` has over ``most`` entries, keep the earlier two thirds: frequent words are met early."""
    if len(known) > most:
        for key in list(known)[2 * most // 3 :]:
            del known[key]


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a Spark DDL schema."""
    return to_arrow_schema(_parse_datatype_string(ddl))


def per_text(work: Callable[[list[bytes]], list], ddl: str) -> Callable[[Column | str], Column]:
    """A column function from text to ``ddl``, given a function on a list of UTF-8 texts.

    Only the text column travels to Python; the other columns of the row stay
    in the JVM. A struct type takes tuples in field order.
    """
    kind: DataType = _parse_datatype_string(ddl)

    def apply(texts: pa.Array) -> pa.Array:
        arrow = to_arrow_type(kind)
        parts = []
        for start in range(0, len(texts), SLICE_ROWS):
            found = work(utf8(texts.slice(start, SLICE_ROWS)))
            if isinstance(kind, StructType):
                fields = list(zip(*found)) or [[] for _ in kind.fields]
                arrays = [pa.array(list(v), arrow.field(i).type) for i, v in enumerate(fields)]
                parts.append(pa.StructArray.from_arrays(arrays, fields=[arrow.field(i) for i in range(len(arrays))]))
            else:
                parts.append(pa.array(found, arrow))
        return pa.concat_arrays(parts) if parts else pa.array([], arrow)

    apply.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(apply, kind)
