"""Token ids on disk as directly addressable codes.

A token id is cut into bytes, lowest first. Level 0 holds the lowest byte of
every id, level 1 the next byte of the ids that need one, and so on. A bitmap
per level says which entries continue on the next level, and a directory of
counts (one per 512 bits) turns "how many entries before this one continue"
into one lookup and one short bit count. Any id can therefore be read on its
own, without decoding its neighbours.

The store is a folder of Parquet files whose rows are segments: consecutive
documents in ascending ``doc_id`` order with their packed ids. Spark's own
writer commits the files, so a lost executor leaves no half-written segment,
and any file system that Spark can write will do.
"""

from __future__ import annotations

import os
import re
import string
import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.rows import arrow_schema, forget_late, slices, text_slices, utf8

BLOCK_BITS = 512  # bits of a continuation bitmap covered by one directory entry
SEGMENT_IDS = 1 << 18  # a segment is closed once it holds this many ids
SLICE_BYTES = 1 << 22  # text whose words are numbered together
CACHED_WORDS = 500_000  # words whose ids one Python worker remembers, about 100 MB
CACHED_BYTES = 100  # longer words are tokenized each time
ENCODED_WORDS = 1000  # words given to the tokenizer at once
TOKEN_ID = attrgetter("id")
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch

WHITE_SPACE = b" \t\n\r\v\f"
LOWER = bytes(range(256)).lower()
SPACE, OTHER, LETTER, DIGIT, MARK, APOSTROPHE = range(6)  # kinds of bytes


def _kind(byte: int) -> int:
    char = chr(byte)
    if char in string.punctuation:
        return APOSTROPHE if char == "'" else MARK
    return SPACE if byte in WHITE_SPACE else LETTER if char in string.ascii_letters else DIGIT if char in string.digits else OTHER


def _begins(before: int, kind: int) -> bool:
    """Whether a word begins at a byte of ``kind``. An apostrophe may belong to the letters after it, as in "it's"."""
    if SPACE in (before, kind):
        return kind != SPACE
    if OTHER in (before, kind) or before == APOSTROPHE:
        return False
    return before == DIGIT or (before == LETTER) != (kind == LETTER) or kind == DIGIT


KINDS = bytes(map(_kind, range(256)))
WORD_KINDS = bytes(min(kind, OTHER) for kind in KINDS)
BEGINS = bytes(_begins(pair >> 3, pair & 7) for pair in range(64)).ljust(256, b"\0")

STORE_SCHEMA = (
    "shard int, segment int, first_doc bigint, last_doc bigint, start_in_shard bigint, n_ids bigint, "
    "doc_ids array<bigint>, doc_sizes array<int>, codes binary"
)


def pack(ids: np.ndarray) -> bytes:
    """Encode ids (unsigned, below 2**32) as levels with continuation bitmaps and rank directories."""
    rest = np.asarray(ids, dtype=np.uint32)
    levels = []
    while True:
        low, high = (rest & 0xFF).astype(np.uint8), rest >> 8
        more = high > 0
        bits = np.packbits(more, bitorder="little").tobytes()
        blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK_BITS), dtype=np.uint32) if len(more) else more
        ranks = np.concatenate([[0], np.cumsum(blocks)[:-1]]).astype("<u4") if len(more) else np.empty(0, "<u4")
        levels.append(struct.pack("<I", len(low)) + low.tobytes() + bits + ranks.tobytes())
        rest = high[more]
        if not len(rest):
            return struct.pack("<I", len(levels)) + b"".join(levels)


class Codes:
    """Read packed ids: ``codes[i]`` for one id, ``codes.all()`` for the whole array."""

    def __init__(self, data: bytes):
        (count,) = struct.unpack_from("<I", data, 0)
        self.levels, at = [], 4
        for _ in range(count):
            (n,) = struct.unpack_from("<I", data, at)
            low, at = at + 4, at + 4 + n
            bits, at = at, at + (n + 7) // 8
            blocks = -(-n // BLOCK_BITS)
            self.levels.append((n, low, bits, np.frombuffer(data, "<u4", blocks, at)))
            at += 4 * blocks
        self.data = data

    def __len__(self) -> int:
        return self.levels[0][0]

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for shift, (_, low, bits, ranks) in enumerate(self.levels):
            value |= self.data[low + i] << (8 * shift)
            if not self.data[bits + i // 8] >> (i % 8) & 1:
                return value
            block = i // BLOCK_BITS
            before = int.from_bytes(self.data[bits + block * BLOCK_BITS // 8 : bits + i // 8 + 1], "little")
            i = int(ranks[block]) + (before & ((1 << (i - block * BLOCK_BITS)) - 1)).bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id, decoded level by level from the last one up."""
        above = np.empty(0, np.uint32)
        for n, low, bits, _ in reversed(self.levels):
            values = np.frombuffer(self.data, np.uint8, n, low).astype(np.uint32)
            more = np.unpackbits(np.frombuffer(self.data, np.uint8, (n + 7) // 8, bits), count=n, bitorder="little")
            values[more.astype(bool)] |= above << 8
            above = values
        return above


def binary(offsets: np.ndarray, data: bytes) -> pa.Array:
    """``data`` as an Arrow array of the parts between ``offsets``."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def cut(data: bytes, starts: np.ndarray, inside: bool) -> tuple[pa.Array, np.ndarray]:
    """The words of texts that stand one after the other in ``data`` from ``starts``, and the number of words before each text.

    With ``inside``, ASCII letters are lower-cased, and words are also cut
    between ASCII letters, digits and punctuation, so that fewer are distinct.
    """
    kinds = np.frombuffer(data.translate(KINDS if inside else WORD_KINDS), np.uint8)
    pairs = kinds.copy()
    pairs[1:] |= kinds[:-1] << 3
    firsts = starts[starts < len(data)]
    pairs[firsts] = kinds[firsts]  # no word goes on from one text to the next
    begins = np.frombuffer(pairs.tobytes().translate(BEGINS), bool)
    before = np.searchsorted(np.flatnonzero(begins), starts)
    kept = data.translate(LOWER if inside else None, WHITE_SPACE)
    offsets = np.append(np.flatnonzero(begins[kinds > 0]), len(kept))
    return binary(offsets, kept), before


class WordIds(dict):
    """UTF-8 word -> its token ids as little-endian bytes, for tokenizers that drop white space.

    Such a tokenizer gives a text the ids of its words one after the other, so
    a word that was seen before is not tokenized again.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core; more threads only take memory
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level vocabularies show bytes that are no visible Latin-1 character as those from U+0100 on, in order.
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        self.shown = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in visible)}

    def learn(self, words: list[bytes]) -> None:
        """Tokenize words that are not known yet."""
        rest = []
        for word in words:
            text = word.decode("utf-8", "replace")
            if LATIN(text):
                # Once in lower case, Latin letters pass the tokenizer's normaliser and splitter as they are: ask its model alone.
                shown = text.lower() if text.isascii() else text.lower().encode().decode("latin-1").translate(self.shown)
                self[word] = array("I", map(TOKEN_ID, self.model.tokenize(shown))).tobytes()
            else:
                rest.append((word, text))
        for start in range(0, len(rest), ENCODED_WORDS):
            part = rest[start : start + ENCODED_WORDS]
            for (word, _), found in zip(part, self.tokenizer.encode_batch_fast([t for _, t in part], add_special_tokens=False)):
                self[word] = array("I", found.ids).tobytes()

    def ids(self, texts: list[bytes]) -> list[memoryview]:
        """The ids of each text. Words are numbered first, so that each distinct one is looked up once."""
        data = b"".join(texts)
        starts = np.cumsum([0, *map(len, texts)])
        # A special token is found by its exact letters and may hold punctuation.
        words, before = cut(data, starts, inside=not any(token in data for token in self.special))
        numbered = words.dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        forget_late(self, CACHED_WORDS)
        found = list(map(self.get, distinct))
        new = [i for i, ids in enumerate(found) if ids is None]
        self.learn([distinct[i] for i in new])
        for i in new:
            found[i] = self[distinct[i]]
            if len(distinct[i]) > CACHED_BYTES:
                del self[distinct[i]]
        _, ends, ids = binary(np.cumsum([0, *map(len, found)]), b"".join(found)).take(numbered.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[before].tolist()
        view = memoryview(ids or b"")
        return [view[start:end] for start, end in zip(ends, ends[1:])]


_words: dict[str, WordIds] = {}  # per Python worker, kept between tasks


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write their ids below ``path`` in ascending ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that every executor can
    open, of a tokenizer that drops white space. Each document ends with
    ``end_id``. A null or empty text has only the end id. Null ids come first,
    and rows that share an id are all kept. Other columns are ignored.
    """
    fields = arrow_schema(STORE_SCHEMA)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _words.get(tokenizer_file) or _words.setdefault(tokenizer_file, WordIds(tokenizer_file))
        end = np.array([end_id], "<u4").tobytes()
        shard, segment, start = TaskContext.get().partitionId(), 0, 0
        docs_in, parts, size = [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = [shard, segment, docs_in[0], docs_in[-1], start, len(ids), docs_in, [len(p) // 4 for p in parts], pack(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, fields)], schema=fields)

        for batch in text_slices(batches, 1, SLICE_BYTES):
            for doc, ids in zip(batch.column(0).to_pylist(), known.ids(utf8(batch.column(1)))):
                docs_in.append(doc)
                parts.append(bytes(ids) + end)
                size += len(ids) // 4 + 1
                if size >= SEGMENT_IDS:
                    yield closed()
                    segment, start, docs_in, parts, size = segment + 1, start + size, [], [], 0
        if docs_in:
            yield closed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, STORE_SCHEMA).write.mode("errorifexists").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the store: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers)."""
    store = spark.read.parquet(path)
    out = "shard int, doc_id bigint, start_in_shard bigint, n_tokens bigint, ids_crc32 bigint"
    fields = arrow_schema(out)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            (row,) = batch.to_pylist()
            sizes = np.array(row["doc_sizes"], np.int64)
            ends = np.cumsum(sizes)
            data = memoryview(Codes(row["codes"]).all().astype("<u4").tobytes())
            sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
            columns = [np.full(len(sizes), row["shard"]), row["doc_ids"], row["start_in_shard"] + ends - sizes, sizes, sums]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    found = store.select("shard", "start_in_shard", "doc_ids", "doc_sizes", "codes").mapInArrow(decode, out)
    # One row per write task, so a single task can add them up. Shards are numbered in doc_id order.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = store.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = sizes.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return found.join(before, "shard").select(
        "doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_at(spark: SparkSession, path: str, doc_id: int, index: int) -> int:
    """One token id of one document, read from the single segment that holds it."""
    row = (
        spark.read.parquet(path)
        .filter((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id) & F.array_contains("doc_ids", doc_id))
        .select("doc_ids", "doc_sizes", "codes")
        .first()
    )
    if row is None:
        raise KeyError(doc_id)
    k = row["doc_ids"].index(doc_id)
    if not 0 <= index < row["doc_sizes"][k]:
        raise IndexError(index)
    return Codes(bytes(row["codes"]))[sum(row["doc_sizes"][:k]) + index]
