"""SentencePiece encoding and decoding as a weighted finite-state transducer.

Three machines are compiled from a model file and composed with each text:

* the normaliser maps a space to the word mark and puts one in front;
* the piece machine reads a piece's characters and writes its id, and falls
  back to one byte token per byte for a character that no piece holds;
* for merge-based (BPE) models, an acceptor over pairs of neighbouring pieces
  lets ``a b`` pass only if merging would have left that boundary alone.

Every arc weighs 1, so the tropical shortest path is the shortest sequence of
pieces that the acceptor allows. The acceptor leaves exactly one path to every
position, the one that merging finds, so the search keeps one arc per
position. No piece spans the start of a word, so a text falls into chunks that
are solved alone, and a chunk that was solved before is looked up.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from tidewater.llm.rows import SLICE_ROWS, forget_late, unknown, utf8

MARK = "▁"  # stands for a space inside pieces
CACHED_CHUNKS = 600_000  # solved chunks that one Python worker remembers
BPE = 2  # model type in the trainer settings


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (number, value) pairs of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte, at = data[at], at + 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, data[at : at + size]
        at += size


class PieceTransducer:
    """The compiled machines of one SentencePiece BPE model."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        settings = dict(_fields(model.serialized_model_proto()))  # 2: trainer, 3: normaliser
        normaliser = dict(_fields(settings.get(3, b"")))
        if dict(_fields(settings.get(2, b""))).get(3, 1) != BPE or normaliser.get(2) or normaliser.get(4, 1):
            raise ValueError(f"{model_file}: only BPE models that keep characters and spaces as they are can be compiled")
        self.prefix = " " if normaliser.get(3, 1) else ""
        n = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(n)]
        special = {i for i in range(n) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.byte = {int(self.text[i][1:-1], 16): i for i in range(n) if model.is_byte(i)}
        if len(self.byte) < 256:
            raise ValueError(f"{model_file}: the model has no byte fallback")
        bytes_ = set(self.byte.values())
        self.id = {t: i for i, t in enumerate(self.text) if i not in special and i not in bytes_}
        self.joints = {t[k : k + 2] for t in self.id for k in range(len(t) - 1)}  # neighbours inside a piece
        # Every ending of a piece, with the piece's id where the ending is a piece itself, else -1.
        self.tails = {t[k:]: self.id.get(t[k:], -1) for t in self.id for k in range(len(t))}
        # Merging takes the best score first; single characters are there from the start.
        self.rank = [-model.get_score(i) if len(t) > 1 else -1.0 for i, t in enumerate(self.text)]
        self.parts: dict[int, tuple[int, int] | None] = {}  # piece -> the two pieces of its last merge
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        crossing = any(MARK in t.lstrip(MARK) for t in self.id)
        alone = "" if crossing or any("\n" in t for t in self.id) else "\n"
        self.chunk = re.compile(f" *[^ {alone}]+| +" + (f"|{alone}" if alone else "") if not crossing else r"(?s).+")
        out = [b"" if i in special else t.replace(MARK, " ").encode() for i, t in enumerate(self.text)]
        for value, i in self.byte.items():
            out[i] = bytes([value])
        self.out = pa.array(out, pa.large_binary())

    def _last_merge(self, piece: int) -> tuple[int, int] | None:
        """The two pieces that merging joins last to make ``piece``; None if merging never makes it."""
        if piece not in self.parts:
            row = [self.id.get(c) for c in self.text[piece]]
            last = None
            while len(row) > 1 and None not in row:
                joined = [self.id.get(self.text[a] + self.text[b]) for a, b in zip(row, row[1:])]
                best = min((self.rank[j], k) for k, j in enumerate(joined) if j is not None) if any(j is not None for j in joined) else None
                if best is None:
                    break
                k = best[1]
                last = (row[k], row[k + 1])
                row[k : k + 2] = [joined[k]]
            self.parts[piece] = last if row == [piece] else None
        return self.parts[piece]

    def _reachable(self, piece: int) -> bool:
        return len(self.text[piece]) == 1 or self._last_merge(piece) is not None

    def _passes(self, a: int, b: int) -> bool:
        """Whether merging ``a b``'s characters leaves exactly these two pieces.

        Undo the merges at the boundary, latest first. Had the two symbols then
        facing each other a better merge than the one just undone, merging
        would have crossed the boundary.
        """
        if not (self._reachable(a) and self._reachable(b)):
            return False
        limit, tie_crosses = float("inf"), False
        while True:
            joined = self.id.get(self.text[a] + self.text[b])
            if joined is not None and (self.rank[joined] < limit or tie_crosses and self.rank[joined] == limit):
                return False
            if self.rank[a] > self.rank[b]:
                limit, tie_crosses = self.rank[a], False  # of equal merges the left one comes first
                a = self._last_merge(a)[1]
            elif self.rank[b] > -1.0:
                limit, tie_crosses = self.rank[b], True
                b = self._last_merge(b)[0]
            else:
                return True

    def _solve(self, chunks: list[str]) -> None:
        """Remember the ids on the shortest path through each of ``chunks``.

        Sorted chunks share beginnings, and the search over a beginning is the
        same whatever follows, so it goes on from where the two texts part.
        """
        known, tails, pairs, single = self.known, self.tails.get, self.pairs, self.id.get
        last = [-1]  # the piece that ends at each position; -1: none or a byte; -2: no path ends here
        starts = [0]  # where that arc starts
        previous = ""
        for chunk in sorted(chunks):
            text = chunk.replace(" ", MARK)
            same = 0
            for x, y in zip(text, previous):
                if x != y:
                    break
                same += 1
            del last[same + 1 :], starts[same + 1 :]
            previous = text
            for end in range(same + 1, len(text) + 1):
                for start in range(end - 1, -1, -1):
                    piece = tails(text[start:end])
                    if piece is None:  # no piece ends in this
                        break
                    before = last[start]
                    if piece < 0 or before == -2:
                        continue
                    key = before << 20 | piece
                    fits = pairs.get(key)
                    if fits is None:
                        fits = pairs[key] = self._reachable(piece) if before < 0 else self._passes(before, piece)
                    if fits:
                        last.append(piece)
                        starts.append(start)
                        break
                if len(last) == end:
                    last.append(-1 if single(text[end - 1]) is None else -2)
                    starts.append(end - 1)
            path, at = array("i"), len(text)
            while at:
                if last[at] >= 0:
                    path.append(last[at])
                else:
                    path.extend(self.byte[b] for b in reversed(text[at - 1].encode()))
                at = starts[at]
            path.reverse()
            known[chunk] = path.tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        known = self.known
        forget_late(known, CACHED_CHUNKS)
        if len(self.pairs) > 4 * CACHED_CHUNKS:
            self.pairs.clear()
        found = [self.chunk.findall(self.prefix + t.replace(MARK, " ")) if t else [] for t in texts]
        new = unknown(found, known)
        # Where no piece spans the last boundary, as before a full stop, both sides are solved alone.
        ended = {c for c in new if len(c) > 1 and c[-2:].replace(" ", MARK) not in self.joints}
        parts = (new - ended) | {c[:-1] for c in ended} | {c[-1] for c in ended}
        self._solve([c for c in parts if c not in known])
        for c in ended:
            known[c] = known[c[:-1]] + known[c[-1]]
        return [b"".join(map(known.__getitem__, chunks)) for chunks in found]

    def encode_rows(self, texts: pa.Array) -> pa.Array:
        """The ids of a string column as a list column; null counts as the empty text."""
        parts = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(texts), SLICE_ROWS):
            found = self.encode([t.decode() for t in utf8(texts.slice(start, SLICE_ROWS))])
            ends = np.cumsum([0, *(len(f) // 4 for f in found)])
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4"))))
        return pa.concat_arrays(parts)

    def decode_rows(self, rows: pa.Array) -> pa.Array:
        """The text of each row of ids: pieces and bytes written out, without the space that encoding put in front."""
        parts = [pa.array([], pa.string())]
        for start in range(0, len(rows), SLICE_ROWS):
            part = rows.slice(start, SLICE_ROWS)
            spelled = self.out.take(part.flatten())
            _, ends, data = spelled.buffers()
            ends, data = np.frombuffer(ends, np.int64, len(spelled) + 1), data.to_pybytes() if data else b""
            cuts = ends[np.cumsum([0, *(n or 0 for n in pc.list_value_length(part).to_pylist())])].tolist()
            texts = (data[a:b].decode("utf-8", "replace").removeprefix(self.prefix) for a, b in zip(cuts, cuts[1:]))
            parts.append(pa.array([t if known else None for t, known in zip(texts, part.is_valid().to_pylist())], pa.string()))
        return pa.concat_arrays(parts)


_machines: dict[str, PieceTransducer] = {}  # per Python worker, kept between tasks


def _machine(model_file: str) -> PieceTransducer:
    return _machines.get(model_file) or _machines.setdefault(model_file, PieceTransducer(model_file))


def encode_pieces(text: Column | str, model_file: str) -> Column:
    """The SentencePiece ids of a text column as ``array<int>``; null and empty texts give an empty array.

    ``model_file`` is a BPE model with byte fallback that every executor can open.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return _machine(model_file).encode_rows(texts)

    apply.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(apply, ArrayType(IntegerType()))(text)


def encode_and_decode(text: Column | str, model_file: str) -> Column:
    """:func:`encode_pieces` and the text that the ids decode to, as a struct ``ids``, ``decoded``. Each text is encoded once."""

    def apply(texts: pa.Array) -> pa.Array:
        machine = _machine(model_file)
        ids = machine.encode_rows(texts)
        return pa.StructArray.from_arrays([ids, machine.decode_rows(ids)], ["ids", "decoded"])

    apply.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(apply, "ids array<int>, decoded string")(text)


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """The text of an ``array<int>`` column of SentencePiece ids; null gives null.

    A text comes back as it was, except that a word mark (U+2581) in it becomes a space.
    """

    def apply(rows: pa.Array) -> pa.Array:
        return _machine(model_file).decode_rows(rows)

    apply.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return F.arrow_udf(apply, StringType())(ids)
