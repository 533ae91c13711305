"""Boilerplate lines by site-relative frequency.

A navigation bar or footer stands on a large share of one site's pages and on
few others. Per host, the pages that contain a line are divided by the host's
pages, and lines above a ratio are dropped. Since a page holds only so many
lines, a host can have at most (lines per page / ratio) of them, so the lines
to drop fit in one short list per host, however large the host is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.staging import materialize

# Elements that start a new line when a page is shown.
BLOCKS = "address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&copy;": "©", "&middot;": "·", "&amp;": "&"}


def page_lines(html: Column | str) -> Column:
    """The visible text of an HTML column, one line per block element; null gives the empty text."""
    text = F.coalesce(F.col(html) if isinstance(html, str) else html, F.lit(""))
    text = F.regexp_replace(text, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|\s+", " ")
    text = F.regexp_replace(text, rf"(?i) ?</?(?:{BLOCKS})\b[^>]*+> ?", "\n")
    text = F.regexp_replace(F.regexp_replace(text, r"<[^>]*+>", ""), r" *\n[ \n]*", "\n")
    for name, char in ENTITIES.items():
        text = F.replace(text, F.lit(name), F.lit(char))
    return F.btrim(text, F.lit(" \n"))


def url_host(url: Column | str) -> Column:
    """The lower-case host of a URL column, without port or user; null where there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.lower(F.nullif(host, F.lit("")))


def drop_boilerplate(pages: DataFrame, work_dir: str, host: str = "host", text: str = "text", max_ratio: float = 0.1, min_pages: int = 2) -> DataFrame:
    """``pages`` with the boilerplate lines of each host removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line goes if over ``max_ratio`` of the host's pages hold it, and at least
    ``min_pages`` of them do. A line that only copies of one page hold is content
    and stays. Lines are compared without the white space around them; empty
    lines stay. A null host is a host of its own, and a null text stays null with
    no lines. Every row stays, even one that loses all lines.
    """
    lines = F.split(F.col(text), "\n")

    def key(line: Column) -> Column:
        return F.xxhash64(F.btrim(line, F.lit(" \t\r\x0b\x0c")))

    empty = F.xxhash64(F.lit(""))
    keyed = pages.select(F.col(host).alias("_host"), F.array_distinct(F.transform(lines, key)).alias("keys"))
    totals = keyed.groupBy("_host").agg(F.count(F.lit(1)).alias("pages"))
    held = keyed.select("_host", F.xxhash64("keys").alias("page"), F.explode("keys").alias("line")).groupBy("_host", "line")
    held = held.agg(F.count(F.lit(1)).alias("held"), (F.min("page") != F.max("page")).alias("differ"))
    common = held.filter((F.col("held") >= min_pages) & F.col("differ") & (F.col("line") != empty)).withColumnRenamed("_host", "_h")
    common = common.join(totals, F.col("_host").eqNullSafe(F.col("_h"))).filter(F.col("held") > max_ratio * F.col("pages"))
    dropped = materialize(common.groupBy("_host").agg(F.collect_list("line").alias("_drop")), f"{work_dir}/boilerplate")
    joined = pages.join(dropped, F.col(host).eqNullSafe(F.col("_host")), "left")
    kept = F.when(F.col("_drop").isNull(), lines).otherwise(F.filter(lines, lambda x: ~F.array_contains(F.col("_drop"), key(x))))
    out = joined.withColumns({"_kept": kept, "n_lines": F.coalesce(F.size(lines), F.lit(0))})
    out = out.withColumns({"n_dropped": F.coalesce(F.col("n_lines") - F.size("_kept"), F.lit(0)), text: F.array_join("_kept", "\n")})
    return out.select(*pages.columns, *(c for c in ("n_lines", "n_dropped") if c not in pages.columns))
