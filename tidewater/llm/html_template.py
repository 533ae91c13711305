"""Main text of web pages, by the template that the pages of a site share.

A token is an element in its place: its tag, class and id below those of the
elements around it. Tokens that occur equally often on every page of a site
share an occurrence vector and form an equivalence class. Vectors are as long
as the site has pages, so each is summed up as two sums of page hashes, which
merge in any order. Classes whose tokens stand once on a page, each inside a
slot of a class found before, make up the site's template. Its slots are then
told apart by what they hold on all pages: the article, or links and texts that
never change. Names such as ``nav`` or ``cookie-banner`` help, and are all there
is for elements outside the template.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.line_dedup import url_host
from tidewater.llm.rows import arrow_schema, slices
from tidewater.operators.staging import materialize

# Elements inside a line of text. Any other element starts and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label map mark meter output picture "
    "progress q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr link meta param source track".split())  # have no end tag
# Elements that a new element of the named kind closes, where their own end tag was left out.
CLOSES = {"li": "li p", "dt": "dt dd p", "dd": "dt dd p", "tr": "tr td th p", "td": "td th p", "th": "td th p", "option": "option"}
CLOSES |= dict.fromkeys(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split(), "p"
)
CLOSES = {name: frozenset(closed.split()) for name, closed in CLOSES.items()}

# Elements and roles that never hold the article, and words in classes and ids that say so.
OTHER_TAGS = frozenset("head nav footer aside form button select dialog menu noscript template svg object canvas audio video".split())
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
OTHER_WORDS = frozenset(
    "ad ads adbox adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "popup modal overlay newsletter subscribe subscription signup login nav navbar navigation menu breadcrumb breadcrumbs sidebar widget widgets "
    "footer header masthead topbar toolbar share sharing social related recommended recommendations trending pagination pager search skip".split()
)
COMMENT_WORDS = frozenset("comment comments commentlist disqus respond reply replies discussion".split())
ARTICLE_WORDS = frozenset("article articlebody content post entry story main".split())

ATTRIBUTES = r"""(?:[^>"'=]++|=\s*+(?:"[^"]*"|'[^']*')?|["'])*+"""
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|iframe|noembed|xmp)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"""
    rf"""|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>|<[!?/][^>]*>""",
    re.S | re.I,
)
NAMED = re.compile(r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")

ARTICLE, PERHAPS = 2, 1  # how surely an element is named as the article's


class Element(NamedTuple):
    """A token of the template: what an element is called, and where it stands."""

    path: int
    parent: int
    depth: int
    tag: str
    other: bool  # named as something other than the article
    comments: bool
    article: int
    inside: bool  # in an element made for articles


ROOT = Element(0, -1, 0, "", False, False, 0, False)


@lru_cache(maxsize=50_000)  # per Python worker
def _element(above: Element, tag: str, attributes: str) -> Element:
    named: dict[str, str] = {}
    for key, *value in NAMED.findall(attributes):
        named.setdefault(key.lower(), "".join(value))
    shown = re.sub(r"\d+", "0", f"{tag}.{named.get('class', '')}#{named.get('id', '')}")
    path = int.from_bytes(blake2b(f"{above.path}/{shown}".encode(), digest_size=8).digest(), "little", signed=True)
    words = set(WORD.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", f"{named.get('class', '')} {named.get('id', '')}").lower()))
    sure = tag in ("article", "main") or named.get("role") == "main" or named.get("itemprop", "").lower() == "articlebody"
    article = ARTICLE if sure else PERHAPS if words & ARTICLE_WORDS else 0
    comments = tag not in ("html", "body") and bool(words & COMMENT_WORDS) and not (words & ARTICLE_WORDS and words & {"no", "with", "has"})
    other = tag in OTHER_TAGS or tag == "header" and not above.inside or named.get("role") in OTHER_ROLES or comments
    other |= tag not in ("html", "body", "article", "main") and not article and bool(words & OTHER_WORDS)
    return Element(path, above.path, above.depth + 1, tag, other, comments, article, above.inside or tag in ("article", "main"))


def read_page(html: str) -> Iterator[tuple[Element | None, str, int]]:
    """A page as a sequence of ``(element, "", 0)`` where one starts, ``(None, "", 0)`` where the last open one ends,
    and ``(None, text, linked)`` for a block of text, of which about ``linked`` characters are links.
    """
    opened, text, linked, link, at = [ROOT], [], 0, False, 0

    def block() -> Iterator[tuple[None, str, int]]:
        nonlocal linked
        if text:
            line = " ".join(unescape("".join(text)).split())
            if line:
                yield None, line, min(linked, len(line))
            text.clear()
            linked = 0

    for found in MARKUP.finditer(html):
        if found.start() > at:
            text.append(html[at : found.start()])
            linked += link * (found.start() - at)
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in INLINE:
            link = not found[2] if tag == "a" else link
            if tag == "br":
                text.append(" ")
            continue
        yield from block()
        if found[2]:
            if any(e.tag == tag for e in reversed(opened)):
                while opened.pop().tag != tag:
                    yield None, "", 0
                yield None, "", 0
            continue
        while opened[-1].tag in CLOSES.get(tag, ()):
            opened.pop()
            yield None, "", 0
        if tag not in VOID:
            opened.append(_element(opened[-1], tag, found[4]))
            yield opened[-1], "", 0
    text.append(html[at:])
    yield from block()
    for _ in opened[1:]:
        yield None, "", 0


def measure(html: str) -> dict[Element, list[int]]:
    """Per token: how often it occurs on the page, and the characters, linked characters and a hash of the text in it.

    Text inside elements named as something other than the article counts for these alone.
    """
    found: dict[Element, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    opened = [(ROOT, [0, 0, 0])]

    def close() -> None:
        element, (chars, linked, text) = opened.pop()
        own = found[element]
        own[:] = own[0] + 1, own[1] + chars, own[2] + linked, zlib.crc32(b"%d" % text, own[3])
        if opened and not element.other:
            above = opened[-1][1]
            above[:] = above[0] + chars, above[1] + linked, zlib.crc32(b"%d" % text, above[2])

    for element, line, linked in read_page(html):
        if element is not None:
            opened.append((element, [0, 0, 0]))
        elif line:
            held = opened[-1][1]
            held[:] = held[0] + len(line), held[1] + linked, zlib.crc32(line.encode("utf-8", "replace"), held[2])
        else:
            close()
    close()
    return found


class Rules(NamedTuple):
    """What a site's template says about its slots, as paths."""

    article: int | None = None  # the slot that holds the article, if one stands out
    dropped: frozenset = frozenset()  # slots with links or with the same text on all pages
    spared: frozenset = frozenset()  # slots that hold the article in spite of their names


def main_text(html: str, rules: Rules = Rules()) -> str:
    """The blocks of the article, one per line."""
    inside_only, everywhere, seen = [], [], False
    opened = [(False, False)]  # whether an element is left out, and whether it is in the article's slot
    for element, line, _ in read_page(html):
        out, inside = opened[-1]
        if element is not None:
            inside = inside or element.path == rules.article
            seen = seen or inside
            out = out or element.other and element.path not in rules.spared or element.path in rules.dropped and not inside
            opened.append((out, inside))
        elif not line:
            opened.pop()
        elif not out:
            everywhere.append(line)
            if inside:
                inside_only.append(line)
    return "\n".join(inside_only if seen else everywhere)


TOKEN = "host string, path bigint, parent bigint, depth int, other boolean, comments boolean, article int"
COUNTED = f"{TOKEN}, pages bigint, times bigint, chars bigint, linked bigint, low bigint, high bigint, least bigint, most bigint"
RULES = "host string, article bigint, dropped array<bigint>, spared array<bigint>"
LINKS = 0.8  # a slot with at least this share of its text in links is a menu
FREQUENT = 0.1  # a template's tokens stand on at least this share of a site's pages


def deduce(tokens: list[dict]) -> Rules:
    """The template of one site, and what its slots hold, from the counts of its frequent tokens."""
    classes = defaultdict(list)
    for t in tokens:
        if t["times"] == t["pages"]:  # once on each of its pages
            classes[t["pages"], t["low"], t["high"]].append(t)
    template: dict[int, dict] = {}
    for members in sorted(classes.values(), key=lambda c: (-c[0]["pages"], min(t["depth"] for t in c))):
        for t in sorted(members, key=lambda t: t["depth"]):
            if t["depth"] == 0 or t["parent"] in template:  # else it repeats inside a slot
                template[t["path"]] = t
    root, spared = template[0], set()
    for t in sorted(template.values(), key=lambda t: -t["chars"]):  # a slot with most of the text is the article's, whatever its name
        if t["other"] and not t["comments"] and t["chars"] > root["chars"] and 4 * t["linked"] < t["chars"]:
            spared.add(t["path"])
            root = root | {k: root[k] + t[k] for k in ("chars", "linked")}

    def is_open(t: dict) -> bool:
        """Whether no element around a slot, nor itself, is named as something else."""
        while t["depth"] and (not t["other"] or t["path"] in spared):
            t = template[t["parent"]]
        return not t["depth"]

    slots = [t for t in template.values() if t["depth"] and is_open(t)]
    article = root
    for t in sorted(slots, key=lambda t: (-t["article"], t["depth"])):  # of surely named slots the innermost, of others the outermost
        if t["article"] == ARTICLE or t["article"] and article is root:
            if 2 * t["chars"] > article["chars"] and _is_below(t, article["path"], template):
                article = t
    constant = {t["path"] for t in slots if t["pages"] > 2 and t["least"] == t["most"] and 4 * t["chars"] < root["chars"]}
    has_text = root["linked"] < LINKS * root["chars"]  # else the site consists of lists of links
    links = {t["path"] for t in slots if has_text and t["linked"] >= LINKS * t["chars"] > 0}
    return Rules(None if article is root else article["path"], frozenset(constant | links), frozenset(spared))


def _is_below(t: dict, path: int, template: dict[int, dict]) -> bool:
    while t["depth"] and t["path"] != path:
        t = template[t["parent"]]
    return t["path"] == path


def _count(pages: DataFrame) -> DataFrame:
    """Every site's tokens with their counts; a site's pages may lie in any number of tasks."""
    fields = arrow_schema(COUNTED)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple, list[int]] = {}
            for part in slices([batch]):
                for host, page, html in zip(*(c.to_pylist() for c in part.columns)):
                    for e, (times, chars, linked, text) in measure(html or "").items():
                        mixed = int.from_bytes(blake2b(b"%d %d" % (page, times), digest_size=8).digest(), "little")
                        new = [1, times, chars, linked, mixed & 0xFFFFFFFF, mixed >> 32, text, text]
                        key = (host, e.path, e.parent, e.depth, e.other, e.comments, e.article)
                        old = sums.get(key)
                        sums[key] = new if old is None else [*(a + b for a, b in zip(old[:6], new)), min(old[6], text), max(old[7], text)]
            rows = [(*key, *values) for key, values in sums.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)] if rows else [pa.array([], f.type) for f in fields], schema=fields)

    keys = [c.split()[0] for c in TOKEN.split(", ")]
    totals = [F.sum(c).alias(c) for c in ("pages", "times", "chars", "linked", "low", "high")]
    return pages.mapInArrow(count, COUNTED).groupBy(*keys).agg(*totals, F.min("least").alias("least"), F.max("most").alias("most"))


def extract_main_text(pages: DataFrame, work_dir: str) -> DataFrame:
    """``page_id``, ``url``, ``text`` (the article, a line per block) and ``n_chars`` of every page in ``pages`` (with ``html``).

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts and readers' comments. Character
    references are decoded, and white space inside a block becomes one space. A null page has an empty text. Pages without
    a host in their ``url`` count as one site; repeated rows and ids are kept as they are. A site of one page has a
    template too, though only names and links tell its slots apart.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", "html", F.coalesce(url_host("url"), F.lit("")).alias("host"))
    counted = materialize(_count(pages.select("host", F.xxhash64("page_id", "url", "html"), "html")), f"{work_dir}/tokens")
    sizes = counted.filter("path = 0").select("host", F.col("pages").alias("size"))
    # A page holds only so many tokens, so a site has at most ten times as many frequent ones, however large it is.
    frequent = counted.join(sizes, "host").filter(F.col("pages") >= FREQUENT * F.col("size")).drop("size")
    fields = arrow_schema(RULES)

    def site_rules(key: tuple, tokens: pa.Table) -> pa.Table:
        rules = deduce(tokens.to_pylist())
        return pa.Table.from_pylist([{"host": key[0].as_py(), "article": rules.article, "dropped": list(rules.dropped), "spared": list(rules.spared)}], schema=fields)

    rules = materialize(frequent.groupBy("host").applyInArrow(site_rules, RULES), f"{work_dir}/rules")
    found = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    found_fields = arrow_schema(found)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            known = zip(batch.column(3).to_pylist(), *(map(frozenset, batch.column(i).to_pylist()) for i in (4, 5)))
            texts = [main_text(html or "", Rules(*rule)) for html, rule in zip(batch.column(2).to_pylist(), known)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], schema=found_fields)

    joined = pages.join(rules, "host").select("page_id", "url", "html", "article", "dropped", "spared")
    return joined.mapInArrow(extract, found).withColumn("n_chars", F.length("text").cast("bigint"))
