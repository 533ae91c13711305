"""Quality rules whose limits follow the data: one set per language and source.

A fixed cutoff ("at most 10% symbols") is wrong for code forums and too lax
for encyclopedias. Here every measure's distribution is summarised in a
mergeable quantile sketch per (language, source), and a document is rejected
when it lies far outside the bulk of its own group. Groups with few documents
use the merged sketches of their language, and languages with few documents
those of the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import per_text
from tidewater.operators.staging import materialize

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"

COUNTS = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,n_lines:bigint>"
)


def _count(texts: list[bytes]) -> list[tuple[int, ...]]:
    found = []
    for text in texts:
        words = text.split()
        # Code points: every byte but UTF-8 continuations.
        chars = len(text.decode("utf-8", "replace")) - (len(text) - len(text.translate(None, SPACES)))
        symbols = len(text) - len(text.translate(None, SYMBOLS))
        lines = [line for line in text.split(b"\n") if line.strip()]
        found.append((len(words), chars, symbols, len(lines) - len(set(lines)), _repeated(words), len(lines)))
    return found


def _repeated(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen: set = set()
    again: set = set()
    for w in windows:
        (again if w in seen else seen).add(w)
    count = covered = 0  # covered: the end of the words counted so far
    for start, w in enumerate(windows):
        if w in again:
            count += start + 3 - max(start, covered)
            covered = start + 3
    return count


# Each measure as a ratio of two counts, and the least distance from the group's quartiles that
# counts as unusual. Distances in a group without any spread would otherwise be zero.
MEASURES: dict[str, tuple[str, str, float]] = {
    "symbol_share": ("n_symbols", "word_chars", 0.05),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.5),
    "repeat_share": ("n_repeat_words", "n_words", 0.3),
    "word_length": ("word_chars", "n_words", 2.0),
}
TWO_SIDED = {"word_length"}


def _measure(name: str) -> Column:
    part, whole, _ = MEASURES[name]
    return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus the counts of each whole text. Columns that already have such a name are replaced."""
    found = docs.withColumn("_counts", per_text(_count, COUNTS)(F.col(text)))
    names = [f.name for f in found.schema["_counts"].dataType.fields]
    return found.withColumns({n: F.col(f"_counts.{n}") for n in names}).drop("_counts")


def limits(counted: DataFrame, fence: float = 3.0, full_rows: int = 200) -> DataFrame:
    """Per (``lang``, ``source``), the lowest and highest accepted value of every measure.

    The limits are the quartiles moved outwards by ``fence`` times the
    distance between them. The quartiles of a group of fewer than ``full_rows``
    documents are mixed with those of its language: its own weigh as much as
    their share of ``full_rows``. Those of such a language are mixed with those of all documents.
    Documents without words take no part.
    """
    rows = counted.filter(F.col("n_words") > 0).select("lang", "source", *(_measure(m).alias(m) for m in MEASURES))
    sketched = rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)
    )

    def merged(groups: DataFrame, *keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))

    by_lang = merged(sketched, "lang")
    everything = merged(by_lang)

    def named(groups: DataFrame, prefix: str) -> DataFrame:
        return groups.select(*(F.col(c).alias(f"{prefix}{c}") for c in groups.columns))

    joined = sketched.join(named(by_lang, "l_"), F.col("lang").eqNullSafe(F.col("l_lang")), "left")
    joined = joined.join(named(everything, "a_"), F.lit(True), "left")  # one row

    def bounds(measure: str) -> list[Column]:
        def quartile(q: float) -> Column:
            own, lang, every = (F.kll_sketch_get_quantile_double(F.col(f"{level}{measure}"), F.lit(q)) for level in ("", "l_", "a_"))
            weight, lang_weight = (F.least(F.col(n) / full_rows, F.lit(1.0)) for n in ("n", "l_n"))
            return weight * own + (1 - weight) * (lang_weight * lang + (1 - lang_weight) * every)

        low, high = quartile(0.25), quartile(0.75)
        reach = F.greatest(fence * (high - low), F.lit(MEASURES[measure][2]))
        below = low - reach if measure in TWO_SIDED else F.lit(float("-inf"))
        return [below.alias(f"{measure}_min"), (high + reach).alias(f"{measure}_max")]

    return joined.select("lang", "source", *(b for m in MEASURES for b in bounds(m)))


def judge(counted: DataFrame, work_dir: str, **options) -> DataFrame:
    """``counted`` (see :func:`with_counts`) plus ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows. ``kept``: it passed that and lies within the limits of
    its language and source. Null languages and sources are groups of their
    own; null and empty texts fail. Existing columns with these two names are
    replaced. The limits are written once below
    ``work_dir`` (shared storage); they have one row per language and source.
    """
    found = materialize(limits(counted, **options), f"{work_dir}/limits")
    found = found.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = counted.join(
        found, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    inside = reduce(
        Column.__and__, (_measure(m).between(F.col(f"{m}_min"), F.col(f"{m}_max")) for m in MEASURES)
    )
    columns = [c for c in counted.columns if c not in ("base_failed", "kept")]
    return joined.select(*columns, base.alias("base_failed"), (~base & F.coalesce(inside, F.lit(False))).alias("kept"))
