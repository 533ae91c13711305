"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad, judged by its own features, those of the lines next
to it, and the label of its neighbours. Forward-backward gives every line's
probability of being good; weighted by length they add up to the quality of
the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import per_text

SYMBOLS = b"#*$%&|<>{}[]=_~^\\!"
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
OWN = ["one", "symbols", "repeats", "adjacent_repeats", "word_length", "digits", "length", "ends_sentence", "capital", "capitals", "seen_before"]
NEAR = [1, 2, 3, 9, 10]  # features also taken from the lines before and after
WIDTH = len(OWN) + 2 * len(NEAR)
BLOCK = 32  # lines of one training sequence; longer documents are cut into several

GOOD = 4.0  # weight of all good lines in training; the bad ones have 1


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The features of every line that has a word, and the lines' lengths in bytes."""
    rows, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        rows.append((
            1.0,
            min(1.0, 5 * (size - len(line.translate(None, SYMBOLS))) / size),
            1 - len(set(words)) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n,
            min(2.0, abs(size / n - 6) / 6),
            (size - len(line.translate(None, DIGITS))) / size,
            min(1.0, n / 50),
            float(words[-1][-1:] in (b".", b"!", b"?")),
            float(words[0][:1].isupper()),
            (size - len(line.translate(None, CAPITALS))) / size,
            float(line in seen),
        ))
        seen.add(line)
        sizes.append(size)
    own = np.array(rows, np.float64).reshape(-1, len(OWN))
    near = np.zeros((len(own) + 2, len(NEAR)))
    near[1:-1] = own[:, NEAR]
    return np.concatenate([own, near[:-2], near[2:]], axis=1), np.array(sizes, np.float64)


@dataclass
class LineField:
    """Weights of the field: ``lines`` for a line being good, ``steps[a, b]`` for label b after label a (0 bad, 1 good)."""

    lines: np.ndarray
    steps: np.ndarray

    def marginals(self, x: np.ndarray) -> np.ndarray:
        """The probability of every line being good."""
        return _forward_backward(x[None] @ self.lines, np.ones((1, len(x)), bool), self.steps)[0][0]

    def quality(self, text: bytes) -> float:
        """The length-weighted mean of the lines' probabilities; 0 for a text without words."""
        x, sizes = line_features(text)
        return float(np.clip(self.marginals(x) @ sizes / sizes.sum(), 0, 1)) if len(x) else 0.0


def _forward_backward(unary: np.ndarray, real: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of "good", and the expected count of each step, for sequences padded at the end."""
    many, longest = unary.shape
    good = 1 / (1 + np.exp(-np.clip(unary, -30, 30)))
    emit, step = np.stack([1 - good, good], axis=2), np.exp(steps - steps.max())
    ahead, after = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, longest):
        now = ahead[:, t - 1] @ step * emit[:, t]
        ahead[:, t] = np.where(real[:, t, None], now / now.sum(1, keepdims=True), ahead[:, t - 1])
    for t in range(longest - 2, -1, -1):
        back = (after[:, t + 1] * emit[:, t + 1]) @ step.T
        after[:, t] = np.where(real[:, t + 1, None], back / back.sum(1, keepdims=True), 1.0)
    both = ahead * after
    pairs = ahead[:, :-1, :, None] * step * (emit * after)[:, 1:, None, :]
    pairs = pairs / np.maximum(pairs.sum((2, 3), keepdims=True), 1e-300) * real[:, 1:, None, None]
    return both[:, :, 1] / both.sum(2), pairs.sum((0, 1))


def blocks_of(text: bytes) -> list[np.ndarray]:
    """The features of a text's lines in training sequences."""
    x, _ = line_features(text)
    return [x[at : at + BLOCK] for at in range(0, len(x), BLOCK)]


def fit(blocks: list[np.ndarray], labels: list[int], rounds: int = 100) -> LineField:
    """Maximum likelihood over training sequences, with every line labelled like its document.

    Good lines weigh ``GOOD`` times as much as bad ones in all, whatever their
    number: losing a clean document costs more than keeping a poor one.
    """
    field = LineField(np.zeros(WIDTH), np.zeros((2, 2)))
    if not blocks:
        return field
    y = np.array(labels, float)
    x, real = np.zeros((len(blocks), BLOCK, WIDTH)), np.zeros((len(blocks), BLOCK), bool)
    for i, b in enumerate(blocks):
        x[i, : len(b)], real[i, : len(b)] = b, True
    lines = np.array([real[y == v].sum() for v in (0, 1)], float)
    weight = real * (np.array([1, GOOD]) / np.maximum(lines, 1))[y.astype(int)][:, None] / (1 + GOOD)
    squares, squares_step = np.full(WIDTH, 1e-8), np.full((2, 2), 1e-8)
    seen = np.zeros((2, 2))
    for v in (0, 1):
        seen[v, v] = real[y == v][:, 1:].sum()
    for _ in range(rounds):
        p, steps = _forward_backward(x @ field.lines, real, field.steps)
        slope = np.einsum("ij,ijk->k", weight * (p - y[:, None]), x) + 1e-4 * field.lines
        squares += slope**2
        field.lines = field.lines - 0.5 * slope / np.sqrt(squares)
        slope = (steps - seen) / max(seen.sum(), 1) + 0.1 * field.steps  # lines share a label by construction: keep steps mild
        squares_step += slope**2
        field.steps = field.steps - 0.1 * slope / np.sqrt(squares_step)
    return field


def fit_on_sample(docs: DataFrame, labels: DataFrame, most: int = 1000, most_blocks: int = 5000) -> LineField:
    """Fit on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``quality``): a sample of each label.

    It has at most ``most`` documents, those with the smallest hashed ids, so runs agree. They
    are chosen by id alone and then sent to the documents, whose texts stay where they are. Of their sequences of
    ``BLOCK`` lines at most ``most_blocks`` are taken, by hash too. Only the features of these lines reach the
    driver: some 30 MB a label, however long the texts are.
    """
    docs = docs.select("doc_id", "text")
    features = per_text(lambda texts: [[b.tobytes() for b in blocks_of(t)] for t in texts], "array<binary>")
    known = labels.select("doc_id", "quality").join(docs.select("doc_id"), "doc_id", "left_semi")
    blocks, marks = [], []
    for label in (0, 1):
        chosen = known.filter(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id")
        found = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", F.posexplode(features("text")).alias("at", "block"))
        for row in found.orderBy(F.xxhash64("doc_id", "at"), "doc_id", "at", "block").limit(most_blocks).toLocalIterator():
            blocks.append(np.frombuffer(row["block"]).reshape(-1, WIDTH))
            marks.append(label)
    return fit(blocks, marks)


def quality_score(text: Column | str, field: LineField) -> Column:
    """The quality of a text column, from 0 to 1. Null and empty texts have 0."""
    return per_text(lambda texts: [field.quality(t) for t in texts], "double")(text)
