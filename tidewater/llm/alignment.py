"""Alignment of two tokenizers' ids over the same texts.

Where a token of both tokenizers ends at the same byte, the text can be cut;
the tokens between two cuts are a group, and the two tokens that end it are
linked. How often an id pair is linked in the whole corpus tells how well the
ids translate.

Very long texts are dealt over tasks as byte ranges. A range cannot know where
the other tokenizer's tokens outside it end, so it yields a :class:`Fragment`:
an open beginning, closed groups and an open end. Joining fragments is
associative, so they are joined in a tree, a few neighbours per task. A range
starts for each tokenizer at a place of its own, one that no token can span
whatever stands around it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.rows import arrow_schema, forget_late, slices, text_slices, unknown
from tidewater.operators.staging import materialize

RANGE_CHARS = 1 << 16  # longer texts are dealt over tasks in ranges of about this many characters
FAN_IN = 8  # neighbouring fragments that one task joins
CACHED_WORDS = 200_000  # words that one Python worker remembers
CACHED_CHARS = 100  # longer ones are solved each time
COMMON_PAIRS = 1 << 18  # the most frequent id pairs, sent to every task; the others are joined by a shuffle

MARK = "▁"  # stands for a space inside pieces
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # of byte-level BPE
AFTER_WORD = re.compile(r"[^\W\d_](?=[ .,;:!?\n、。，])")  # a byte-level token ends after this letter


class ByteLevelBpe:
    """The ids and token bytes of a byte-level BPE tokenizer file."""

    def __init__(self, data: bytes):
        import tiktoken

        model = json.loads(data)["model"]
        # Byte-level vocabularies show bytes that are no visible Latin-1 character as those from U+0100 on, in order.
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        byte = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items() if set(token) <= byte.keys()}
        ranks = {token: i for token, i in ranks.items() if len(token) == 1 or i < 256 + len(model["merges"])}
        made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if model["type"] != "BPE" or made != sorted(made):
            raise ValueError("only byte-level BPE files whose ids follow their merges can be read")
        self.tokenizer = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.sizes = np.fromiter(map(len, self.bytes), np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return list(map(self.tokenizer.encode_ordinary, texts))

    def cut(self, text: str, start: int) -> int:
        """The first place at or after ``start`` that no token spans."""
        found = AFTER_WORD.search(text, max(0, start - 1))
        return found.end() if found else len(text)


class Pieces:
    """The ids and token bytes of a SentencePiece BPE model with byte fallback."""

    def __init__(self, data: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=data)
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in ids]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        self.sizes = np.fromiter(map(len, self.bytes), np.int64)
        self.joints = {p[k : k + 2] for i, p in enumerate(pieces) if not self.model.is_byte(i) for k in range(len(p) - 1)}
        self.mark = self.model.piece_to_id(MARK)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of texts that start with a space, or at a :meth:`cut`. The model puts a space in front itself."""
        found = self.model.encode([t.removeprefix(" ") for t in texts], num_threads=1)
        # What the model puts before a text that is cut elsewhere is a token of its own.
        return [[self.mark] if t == " " else ids if t[:1] in ("", " ") else ids[1:] for t, ids in zip(texts, found)]

    def cut(self, text: str, start: int) -> int:
        """The first place at or after ``start`` that no token spans."""
        for at in range(max(1, start), len(text)):
            before, after = text[at - 1 : at + 1].replace(" ", MARK)
            if before + after not in self.joints and (after == MARK or MARK + after not in self.joints):
                return at
        return len(text)


@lru_cache(maxsize=4)  # per Python worker, as is the next one
def _read(kind: type, data: bytes):
    return kind(data)


@lru_cache(maxsize=1)
def _words(byte_level: bytes, pieces: bytes) -> Words:
    return Words(_read(ByteLevelBpe, byte_level), _read(Pieces, pieces))


Tokens = tuple[np.ndarray, np.ndarray]  # ids, and the bytes from the text's start to each one's end
NONE: Tokens = (np.empty(0, np.int64), np.empty(0, np.int64))


def _tokens(ids: list[list[int]], sizes: np.ndarray, starts: np.ndarray) -> Tokens:
    """The tokens of several texts in one row, each text's from its place in ``starts``."""
    flat, counts = np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(map(len, ids), np.int64)
    ends, before = np.cumsum(sizes[flat]), np.cumsum(counts) - counts
    base = starts - np.concatenate([[0], ends])[before]
    return flat, ends + np.repeat(base, counts)


@lru_cache(maxsize=32)
def _digits(count: int) -> np.ndarray:
    """The numbers below ``count`` in decimal ASCII, a row each, with zero bytes in front."""
    return np.array([str(i).rjust(len(str(count)), "\0") for i in range(count)], "S").view(np.uint8).reshape(count, -1)


def _spell(a: Tokens, b: Tokens, cuts: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The groups that end at ``cuts`` as text, ``a1,a2|b1;...;``, and where each one's text ends."""
    group_a, group_b = np.searchsorted(cuts, a[1]), np.searchsorted(cuts, b[1])
    place = np.concatenate([np.arange(len(group_a)) + np.searchsorted(group_b, group_a), np.arange(len(group_b)) + np.searchsorted(group_a, group_b, "right")])
    ids, mark = np.empty(len(place), np.int64), np.full(len(place), ord(","), np.uint8)
    ids[place] = np.concatenate([a[0], b[0]])
    last_a, last_b = np.searchsorted(group_a, np.arange(len(cuts)), "right") - 1, np.searchsorted(group_b, np.arange(len(cuts)), "right") - 1
    mark[place[last_a]], mark[place[len(group_a) + last_b]] = ord("|"), ord(";")
    shown = np.column_stack([_digits(1 << int(ids.max(initial=0)).bit_length())[ids], mark])
    kept = shown != 0
    return shown[kept].tobytes(), np.cumsum(kept.sum(1))[place[len(group_a) + last_b]] if len(cuts) else np.empty(0, np.int64)


@dataclass
class Fragment:
    """What is known about the groups of a byte range.

    ``head`` holds the tokens (of both tokenizers) up to the first known cut, and ``tail`` those after the last one.
    Without a cut, all tokens are in ``head``. ``closed`` is the text of the groups between, ``links`` their id pairs.
    """

    head: tuple[Tokens, Tokens] = (NONE, NONE)
    has_cut: bool = False
    closed: bytes = b""
    links: np.ndarray = field(default_factory=lambda: NONE[0])
    counts: tuple[int, int] = (0, 0)  # tokens of both tokenizers in ``closed``
    tail: tuple[Tokens, Tokens] = (NONE, NONE)
    spelled: bool = True  # the tokens spell the text

    @classmethod
    def of(cls, a: Tokens, b: Tokens) -> Fragment:
        cuts = np.intersect1d(a[1], b[1], assume_unique=True)
        if not len(cuts):
            return cls((a, b))
        (head_a, rest_a), (head_b, rest_b) = _part(a, cuts[0]), _part(b, cuts[0])
        (mid_a, tail_a), (mid_b, tail_b) = _part(rest_a, cuts[-1]), _part(rest_b, cuts[-1])
        closed = _spell(mid_a, mid_b, cuts[1:])[0]
        return cls((head_a, head_b), True, closed, link_codes(mid_a, mid_b, cuts[1:]), (len(mid_a[0]), len(mid_b[0])), (tail_a, tail_b))

    def __add__(self, other: Fragment) -> Fragment:
        """The fragment of both ranges, ``self`` first. Associative, with ``Fragment()`` as its unit."""
        open_end = self.tail if self.has_cut else self.head
        middle = Fragment.of(*(tuple(map(np.concatenate, zip(x, y))) for x, y in zip(open_end, other.head)))
        if not self.has_cut:  # the first cut of all stands in the middle, if anywhere
            head, has_cut, parts = middle.head, middle.has_cut, [middle, other]
        else:
            head, has_cut = self.head, True
            parts = [self, middle.closing_head() if middle.has_cut else Fragment(), middle if middle.has_cut else Fragment(), other]
        tail = other.tail if other.has_cut else middle.tail if middle.has_cut else middle.head if self.has_cut else (NONE, NONE)
        counts = tuple(sum(p.counts[i] for p in parts) for i in (0, 1))
        closed, links = b"".join(p.closed for p in parts), np.concatenate([p.links for p in parts])
        return Fragment(head, has_cut, closed, links, counts, tail, self.spelled and other.spelled)

    def closing_head(self) -> Fragment:
        """The first group, as closed: a cut is known to stand before it."""
        a, b = self.head
        return Fragment(closed=_spell(a, b, a[1][-1:])[0], links=link_codes(a, b, a[1][-1:]), counts=(len(a[0]), len(b[0])))

    def pack(self) -> dict:
        arrays = [x.tolist() for side in (*self.head, *self.tail) for x in side]
        rest = {"closed": self.closed, "links": self.links.tolist(), "counts": list(self.counts), "spelled": self.spelled}
        return {"opened": arrays, "has_cut": self.has_cut} | rest

    @classmethod
    def unpack(cls, row: dict) -> Fragment:
        x = [np.array(v, np.int64) for v in row["opened"]]
        rest = np.array(row["links"], np.int64), tuple(row["counts"]), ((x[4], x[5]), (x[6], x[7])), row["spelled"]
        return cls(((x[0], x[1]), (x[2], x[3])), row["has_cut"], row["closed"], *rest)


FRAGMENT = "opened array<array<bigint>>, has_cut boolean, closed binary, links array<bigint>, counts array<bigint>, spelled boolean"
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<bigint>"


def _part(tokens: Tokens, cut: int) -> tuple[Tokens, Tokens]:
    """The tokens up to ``cut``, and the others."""
    k = np.searchsorted(tokens[1], cut, "right")
    return (tokens[0][:k], tokens[1][:k]), (tokens[0][k:], tokens[1][k:])


def link_codes(a: Tokens, b: Tokens, cuts: np.ndarray) -> np.ndarray:
    """The linked id pairs, one at each cut, as ``b << 32 | a``."""
    return b[0][np.searchsorted(b[1], cuts)] << 32 | a[0][np.searchsorted(a[1], cuts)]


def _digest(groups: bytes) -> str:
    return hashlib.sha256(groups[:-1]).hexdigest()


Closed = tuple[int, bytes, bytes] | None  # tokens of A << 32 | of B, groups, links; None: the tokens do not spell the text


def _close(words: list[str], a: ByteLevelBpe, b: Pieces) -> list[Closed]:
    """The closed groups of each word."""
    raw = [t.encode() for t in words]
    ids = [x.encode(words) for x in (a, b)]
    spelled = [all(b"".join(map(x.bytes.__getitem__, row)) == text for x, row in zip((a, b), rows)) for text, *rows in zip(raw, *ids)]
    ids = [[row if ok else [] for row, ok in zip(rows, spelled)] for rows in ids]
    sizes = np.array([len(t) * ok for t, ok in zip(raw, spelled)], np.int64)
    ends = np.cumsum(sizes)
    left, right = (_tokens(rows, x.sizes, ends - sizes) for rows, x in zip(ids, (a, b)))
    cuts = np.intersect1d(left[1], right[1], assume_unique=True)
    text, at = _spell(left, right, cuts)
    links = link_codes(left, right, cuts).tobytes()
    last = np.searchsorted(cuts, ends, "right")  # groups up to the end of each word
    at = np.concatenate([[0], at])[last].tolist()
    spans = zip([0, *at], at, [0, *last.tolist()], last.tolist())
    return [
        (len(x) << 32 | len(y), text[start:end], links[8 * first : 8 * stop]) if ok else None
        for ok, x, y, (start, end, first, stop) in zip(spelled, *ids, spans)
    ]


class Words(dict):
    """The closed groups of words met before. Both tokenizers end a token where a single space follows a word."""

    def __init__(self, a: ByteLevelBpe, b: Pieces):
        super().__init__()
        self.pair = a, b
        self.cut = re.compile(r"(?<=\S)(?= \S)") if not any(j[1] == MARK != j[0] for j in b.joints) else re.compile(r"(?!)")

    def align(self, texts: list[str]) -> list[tuple]:
        """One row of ``ALIGNED`` for each text, with the links as bytes."""
        forget_late(self, CACHED_WORDS)
        parts = [self.cut.split(" " + t) if t else [] for t in texts]
        new = list(unknown(parts, self))
        self.update(zip(new, _close(new, *self.pair)))
        out = []
        for words in parts:
            found = list(map(self.__getitem__, words))
            if not found or None in found:
                out.append((0, 0, 0, "", b""))
                continue
            counts, groups, links = zip(*found)
            total, links = sum(counts), b"".join(links)
            out.append((total >> 32, total & 0xFFFFFFFF, len(links) // 8, _digest(b"".join(groups)), links))
        for word in new:
            if len(word) > CACHED_CHARS:
                del self[word]
        return out


def _deal(text: str, a: ByteLevelBpe, b: Pieces, size: int) -> Iterator[tuple[str, str, int, int]]:
    """The ranges of a text: what each tokenizer encodes, and at which byte of the text it starts."""
    text, at, byte = " " + text, [0, 0], [0, 0]
    for start in range(size, len(text) + size, size):
        ends = [max(k, x.cut(text, start)) if start < len(text) else len(text) for k, x in zip(at, (a, b))]
        parts = [text[k:end] for k, end in zip(at, ends)]
        if any(parts):
            yield (*parts, *byte)
        byte = [k + len(part.encode()) for k, part in zip(byte, parts)]
        at = ends


def align(docs: DataFrame, byte_level_file: str, piece_file: str, work_dir: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """How the ids of two tokenizers correspond in every row of ``docs`` (``doc_id``, ``text``).

    ``byte_level_file`` is a byte-level BPE of the tokenizers library (A), ``piece_file`` a SentencePiece BPE model with
    byte fallback (B). Both read the text with a space in front; names of special tokens are plain text. Returns ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most frequent one of its B id,
    ties included), ``count_sum`` (the corpus-wide links of each link's pair, summed) and ``groups_sha256``.

    Null and empty texts, and those that tokens do not spell as they are, have zeros and an empty digest. Every row is
    counted and returned, with its ``doc_id`` as it is, be it null or repeated.
    """
    spark = docs.sparkSession
    files = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as file:
            files.append(file.read())
    shipped = spark.sparkContext.broadcast(files)  # tokenizer files, of a few MB

    def tokenizers() -> tuple[ByteLevelBpe, Pieces]:
        return _read(ByteLevelBpe, shipped.value[0]), _read(Pieces, shipped.value[1])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") > range_chars
    short_fields = arrow_schema(f"doc_id bigint, {ALIGNED}")

    def align_short(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            found = list(zip(*_words(*shipped.value).align(batch.column(1).to_pylist())))
            columns = [pa.array(c, f.type) for c, f in zip(found[:4], list(short_fields)[1:])]
            ends = np.cumsum([0, *(len(links) // 8 for links in found[4])])
            links = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found[4]), np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, links], schema=short_fields)

    part_schema = "row bigint, part bigint, a string, b string, at_a bigint, at_b bigint"
    part_fields, fragment_fields = arrow_schema(part_schema), arrow_schema(f"row bigint, part bigint, {FRAGMENT}")

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            for k, part in enumerate(_deal(batch.column(1)[0].as_py(), *tokenizers(), range_chars)):
                values = (batch.column(0)[0].as_py(), k, *part)
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, part_fields)], schema=part_fields)

    def packed(row: int, part: int, fragment: Fragment) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"row": row, "part": part} | fragment.pack()], schema=fragment_fields)

    def fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            (r,) = batch.to_pylist()
            sides, spelled = [], True
            for x, text, at in zip(tokenizers(), (r["a"], r["b"]), (r["at_a"], r["at_b"])):
                ids = x.encode([text])[0]
                spelled &= b"".join(map(x.bytes.__getitem__, ids)) == text.encode()
                sides.append(_tokens([ids], x.sizes, np.array([at])))
            yield packed(r["row"], r["part"], replace(Fragment.of(*sides), spelled=spelled))

    def joined(group: pa.Table) -> Fragment:
        parts = sorted(group.to_pylist(), key=lambda r: r["part"])
        return reduce(Fragment.__add__, map(Fragment.unpack, parts), Fragment())

    def join(key: tuple, group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([packed(key[0].as_py(), key[1].as_py(), joined(group))])

    finished_fields = arrow_schema(f"row bigint, {ALIGNED}")

    def finish(key: tuple, group: pa.Table) -> pa.Table:
        whole = joined(group)
        values = {"n_a": 0, "n_b": 0, "n_groups": 0, "groups_sha256": "", "links": []}
        if whole.spelled:
            first = whole.closing_head()
            links = np.concatenate([first.links, whole.links])
            n_a, n_b = (x + y for x, y in zip(first.counts, whole.counts))
            values = {"n_a": n_a, "n_b": n_b, "n_groups": len(links), "groups_sha256": _digest(first.closed + whole.closed), "links": links.tolist()}
        return pa.Table.from_pylist([{"row": key[0].as_py()} | values], schema=finished_fields)

    aligned = rows.filter(~long).mapInArrow(align_short, f"doc_id bigint, {ALIGNED}")
    numbered = materialize(rows.filter(long).withColumn("row", F.monotonically_increasing_id()), f"{work_dir}/long")
    longest = numbered.agg(F.max(F.length("text"))).first()[0]
    if longest:
        parallel = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        dealt = numbered.select("row", "text").mapInArrow(deal, part_schema).repartition(parallel, "row", "part")
        found = dealt.mapInArrow(fragments, f"row bigint, part bigint, {FRAGMENT}")
        left = -(-(longest + 1) // range_chars)
        while left > FAN_IN:
            found = found.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("run")).applyInArrow(join, f"row bigint, part bigint, {FRAGMENT}")
            left = -(-left // FAN_IN)
        finished = found.groupBy("row").applyInArrow(finish, f"row bigint, {ALIGNED}")
        aligned = aligned.unionByName(finished.join(numbered.select("row", "doc_id"), "row").drop("row"))
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), f"{work_dir}/aligned")
    return _with_counts(aligned, work_dir)


def _with_counts(aligned: DataFrame, work_dir: str) -> DataFrame:
    """Count every linked pair over all rows, and rate each row's links by these counts."""
    spark = aligned.sparkSession
    counted = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(counted, f"{work_dir}/pairs")
    piece = F.shiftright("pair", 32)
    best = counted.groupBy(piece.alias("piece")).agg(F.max("n").alias("most"))
    rated = counted.join(best, piece == F.col("piece")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    rated = materialize(rated, f"{work_dir}/rated")

    common = rated.orderBy(F.col("n").desc(), "pair").limit(COMMON_PAIRS).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast(tuple(common.column(c).to_numpy() for c in ("pair", "n", "best")))
    scored = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, n_links bigint, best bigint, total bigint, rare array<bigint>"
    scored_fields = arrow_schema(scored)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, top = known.value
        for batch in slices(batches, 128):
            *columns, links = batch.columns
            flat, sizes = links.flatten().to_numpy(), np.diff(links.offsets.to_numpy()).astype(np.int64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(pairs, flat), len(pairs) - 1)
            hit = pairs[at] == flat if len(pairs) else np.zeros(len(flat), bool)
            total, best = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
            np.add.at(total, owner[hit], n[at[hit]])
            np.add.at(best, owner[hit], top[at[hit]])
            left = np.cumsum([0, *np.bincount(owner[~hit], minlength=len(sizes))])
            rare = pa.ListArray.from_arrays(pa.array(left, pa.int32()), pa.array(flat[~hit]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes), pa.array(best), pa.array(total), rare], schema=scored_fields)

    found = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links").mapInArrow(score, scored)
    found = materialize(found, f"{work_dir}/scored")
    # None of the pairs left is frequent enough to fill a task.
    others = found.select("row", F.explode("rare").alias("pair")).join(rated, "pair").groupBy("row")
    others = others.agg(F.sum("n").alias("more"), F.sum(F.col("best").cast("bigint")).alias("more_best"))
    sums = {"n_best": F.col("best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("total") + F.coalesce("more", F.lit(0))}
    return found.join(others, "row", "left").withColumns(sums).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
