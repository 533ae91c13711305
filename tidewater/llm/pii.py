"""Personal data by weak supervision: labelers vote, a model learns whom to trust.

Patterns propose candidate spans. Three labelers judge each one: a regex
labeler (does it have the strict form?), a gazetteer labeler (does it start or
end with a known prefix, country code or top-level domain?) and a context
labeler (do the words before it speak of such data?). Each may also abstain.
Expectation-maximisation over the counts of all vote patterns estimates how
reliable each labeler is, without labelled data. The resulting probabilities
train the final span classifier, a logistic regression on the span's shape and
the words before it, which decides the candidates that strict patterns alone do not settle.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import per_text
from tidewater.operators.staging import materialize

KINDS = ["email", "ip", "card", "phone", "secret"]
EMAIL, IP, CARD, PHONE, SECRET = range(5)

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind spares second tries inside a run of digits, which could not match either.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser forms, proposed as candidates only.
NATIONAL = re.compile(r"(?<![\w.+-])\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,5}){1,5}(?![\w-])")
SPELLED = re.compile(r"[A-Za-z0-9._+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,64}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,64}){1,8}")
OPAQUE = re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/-]{16,}+(?![\w+/-])")
NAMED = re.compile(r"(?i)\b(?:password|passwd|secret|token|api_?key)\b\s{0,3}[=:]\s{0,3}[\"']?([^\s\"',;]{6,})")

# Known beginnings and endings per kind.
GAZETTEER = {
    EMAIL: ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "it", "uk", "eu", "info"),
    PHONE: ("1", "33", "34", "39", "41", "43", "44", "49", "61", "81", "86", "91"),
    CARD: ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65"),
    SECRET: ("AKIA", "ASIA", "ghp_", "gho_", "sk-", "xoxb-", "xoxp-", "AIza", "glpat-"),
}
RESERVED = ("0.", "127.", "255.")  # addresses that name nobody
CUES = {
    EMAIL: r"e-?mail|mail|contact|write|courriel|correo",
    IP: r"\bip\b|host|server|address|client|login",
    CARD: r"card|visa|master|amex|credit|karte|carte|tarjeta",
    PHONE: r"phone|tel|call|fax|mobile|whatsapp|anruf|appel",
    SECRET: r"password|passwd|secret|token|key|credential",
}
CUES = {kind: re.compile(words, re.IGNORECASE) for kind, words in CUES.items()}
OTHER = re.compile(r"(?i)version|\bv\.?$|isbn|issn|section|chapter|order|invoice|page|https?:\S*$|license")

NO, ABSTAIN, YES = range(3)
SHAPE = (5, 4, 4, 4, 3, 3)  # values of each part of a span's shape, kind first
SPANS = "array<struct<start:int,kind:int,end:int,base:boolean,votes:int,shape:int>>"


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every span whose form and checks leave no doubt: leftmost, not overlapping within a kind."""
    found = [(s, EMAIL, e) for s, e in _emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((m.start(), IP, m.end()))
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), CARD, m.end()))
    if "+" in text:
        for m in INTERNATIONAL.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), PHONE, m.end()))
    return found


def _loose_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for m in NATIONAL.finditer(text):
        if 7 <= sum(c.isdigit() for c in m[0]) <= 13:
            found.append((m.start(), PHONE, m.end()))
    if "at)" in text or "at]" in text:
        found += [(m.start(), EMAIL, m.end()) for m in SPELLED.finditer(text)]
    for m in OPAQUE.finditer(text):
        if any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0]):
            found.append((m.start(), SECRET, m.end()))
    if "=" in text or ":" in text:
        found += [(m.start(1), SECRET, m.end(1)) for m in NAMED.finditer(text)]
    return found


def _votes(text: str, start: int, kind: int, end: int, strict: bool) -> int:
    """The three labelers' votes as one number in base 3: regex, gazetteer, context."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    letters = sum(c.isalpha() for c in span)
    form = YES if strict or kind == SECRET and len(span) >= 18 and 0 < letters < len(span) else NO if kind == SECRET else ABSTAIN
    known = ABSTAIN
    if kind == IP:
        known = NO if span.startswith(RESERVED) else ABSTAIN
    elif kind == EMAIL:
        known = YES if re.split(r"[.\s)\]]+", span)[-1].lower() in GAZETTEER[EMAIL] else ABSTAIN
    elif span.lstrip("+(").startswith(GAZETTEER[kind]):
        known = YES
    context = YES if CUES[kind].search(before) else NO if OTHER.search(before) else ABSTAIN
    return form * 9 + known * 3 + context


def _shape(text: str, start: int, kind: int, end: int, context: int) -> int:
    """The classifier's view of a span: kind, length, share of digits, separators, the character and the words before it."""
    span = text[start:end]
    digits = sum(c.isdigit() for c in span)
    length = min(3, (end - start) // 8)
    share = min(3, 4 * digits // len(span))
    parts = min(3, sum(c in " -.()" for c in span))
    left = text[start - 1] if start else " "
    mark = 0 if left.isspace() else 1 if left in "=:\"'" else 2
    return ((((kind * 4 + length) * 4 + share) * 4 + parts) * 3 + mark) * 3 + context


def _find(texts: list[bytes]) -> list[list[tuple]]:
    found = []
    for data in texts:
        text = data.decode("utf-8", "replace")
        strict = strict_spans(text)
        spans = {(s, k, e): True for s, k, e in strict}
        covered = np.array([(s, e) for s, _, e in strict]).reshape(-1, 2)
        for s, k, e in _loose_spans(text):
            if not len(covered) or not np.any((covered[:, 0] < e) & (covered[:, 1] > s)):
                spans.setdefault((s, k, e), False)
        rows = []
        for (s, k, e), base in sorted(spans.items()):
            votes = _votes(text, s, k, e, base)
            rows.append((s, k, e, base, votes, _shape(text, s, k, e, votes % 3)))
        found.append(rows)
    return found


def candidate_spans(text: Column | str) -> Column:
    """Every candidate span of a text column with its votes and shape, by start and kind. Null has none."""
    return per_text(_find, SPANS)(text)


def estimate_truth(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that a candidate of each (kind, votes) pattern is personal data.

    Expectation-maximisation for labelers that err independently: per kind a
    share of true candidates, per labeler and kind the odds of each vote.
    """
    cast = np.stack([votes // 9, votes // 3 % 3, votes % 3], axis=1)
    truth = (cast == YES).sum(1) - (cast == NO).sum(1)
    truth = 1 / (1 + np.exp(-1.5 * truth.astype(float)))  # first guess: the majority
    for _ in range(rounds):
        log_odds = np.zeros(len(truth))
        for kind in set(kinds.tolist()):
            of = kinds == kind
            yes, no = counts[of] * truth[of], counts[of] * (1 - truth[of])
            odds = np.log((yes.sum() + 1) / (no.sum() + 1)) * np.ones(of.sum())
            for labeler in range(3):
                for vote in range(3):
                    hit = cast[of, labeler] == vote
                    # Two imagined candidates keep a labeler from becoming infallible, and yes from meaning no.
                    p_yes = (yes[hit].sum() + 1 + (vote == YES)) / (yes.sum() + 4)
                    p_no = (no[hit].sum() + 1 + (vote == NO)) / (no.sum() + 4)
                    odds[hit] += np.log(p_yes / p_no)
            log_odds[of] = odds
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return truth


def train_classifier(shapes: np.ndarray, truth: np.ndarray, counts: np.ndarray, rounds: int = 400) -> dict[int, float]:
    """Logistic regression from shape to probability, fitted on all candidates; returns the probability of each shape."""
    kind, *fields = np.unravel_index(shapes, SHAPE)
    hot = np.concatenate([np.eye(5)[kind], *(np.eye(5 * n)[kind * n + f] for n, f in zip(SHAPE[1:], fields))], axis=1)
    weight, w = counts / counts.sum(), np.zeros(hot.shape[1])
    squares = np.full(len(w), 1e-8)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-hot @ w))
        slope = hot.T @ (weight * (p - truth)) + 1e-6 * w
        squares += slope**2
        w -= 0.5 * slope / np.sqrt(squares)
    return dict(zip(shapes.tolist(), (1 / (1 + np.exp(-hot @ w))).tolist()))


def find_personal_data(found: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Decide the candidates of ``found``, a written table with a column ``spans`` from :func:`candidate_spans`.

    Adds ``personal``: the spans with a strict form, and those that the
    classifier gives at least ``threshold``. Only counts per vote pattern and
    shape come to the driver, at most one for each of their combinations.
    """
    spans = found.select(F.explode("spans").alias("s")).select("s.*")
    seen = np.array([tuple(r) for r in spans.groupBy("kind", "votes", "shape").count().collect()], np.int64).reshape(-1, 4)
    accepted: list[int] = []
    if len(seen):
        kinds, votes, shapes, counts = seen.T
        truth = estimate_truth(kinds, votes, counts.astype(float))
        accepted = [shape for shape, p in train_classifier(shapes, truth, counts.astype(float)).items() if p >= threshold]
    chosen = F.array(*(F.lit(s) for s in sorted(set(accepted)))).cast("array<int>")
    return found.withColumn("personal", F.filter("spans", lambda s: s["base"] | F.array_contains(chosen, s["shape"])))


def spelled(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` by start and kind, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, work_dir: str, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, plus ``spans`` (all candidates) and ``personal`` (those found to be personal data).

    Null and empty texts have none. The candidates are written once below
    ``work_dir`` (shared storage), so the texts are read once.
    """
    columns = [c for c in docs.columns if c not in (text, "spans")]
    return find_personal_data(materialize(docs.select(*columns, candidate_spans(text).alias("spans")), f"{work_dir}/spans"))
