"""Main text of pages that the tests build, with and without telling names."""

from __future__ import annotations

import html
import os
import re

import pytest

from tidewater.llm import html_template, jobs
from tidewater.llm.html_template import main_text
from tidewater.session import fresh_dir

WORDS = "river stone cloud ember meadow lantern harbor thicket willow copper".split()


def sentence(seed, length=12):
    return " ".join(WORDS[(seed * 7 + k * k + k * seed) % 10] for k in range(length)) + f" {seed}."


def article(page):
    """The blocks of a made-up article."""
    return [f"Title {page} & more", *(sentence(page * 31 + k, 10 + k) for k in range(1 + page % 4))]


def paragraphs(page):
    title, *rest = article(page)
    return f"<h1>{html.escape(title)}</h1>" + "".join(f"<p>{t.replace(' ', '  ', 2)}" for t in rest)


# Made-up sites: how a page looks around its article.
SITES = {
    "named.example": "<html><head><title>{n}</title><style>p{{}}</style></head><body class='has-sidebar'><header>Site</header><nav><a href=/>Home {n}</a></nav>"
    "<main><article>{p}</article><section id=comments><article class=comment><p>I like it {n}</article></section></main>"
    "<aside>{s}</aside><form><p>Sign up</p></form><footer>{n} &copy;</footer><script>var x='<p>{n}</p>'</script></body></html>",
    # No telling names: menus are links, the notice is always the same.
    "plain.example": "<table><tr><td><div class=x1><a href=/a>{s}</a> <a href=/b>More {n}</a></div><td class=x2>{p}</td></tr></table><div class=x3>We use your data with care.</div>",
    # A named wrapper around everything, and an advert with changing text.
    "wrapped.example": "<div class='page-header'><div class='entry-content'>{p}<div class=ad>{s}</div></div><div class=x>{s}</div></div>",
}


@pytest.mark.parametrize("pages", [40, 3])
def test_articles_of_sites(spark, pages):
    rows, wanted = [], {}
    for number, (host, template) in enumerate(SITES.items()):
        for page in range(pages):
            rows.append((1000 * number + page, f"http://{host}/{page}", template.format(n=page, p=paragraphs(page), s=sentence(page + 500)), "x", "x"))
            wanted[rows[-1][0]] = "\n".join(article(page))
    rows += [(9000, None, None, "x", "x"), (9001, "http://named.example/empty", "", "x", "x"), (9002, "no url", "Only <b>text</b>", "x", "x"), rows[0]]
    wanted |= {9000: "", 9001: "", 9002: "Only text"}
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string, text string")
    found = html_template.extract_main_text(table, fresh_dir(spark, "html")).collect()
    assert len(found) == len(rows)
    assert {r["page_id"]: r["text"] for r in found} == wanted
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_blocks_and_broken_markup():
    assert main_text("<p>a\n b<br>c&nbsp;&amp;&#x41;<div>d<i>e</i></div>f<!-- <p>g --><hr>h") == "a b c &A\nde\nf\nh"
    assert main_text('<p title="a > b">x<p data-x=it\'s>y</span></div><ul><li>1<li>2</ul><unknown>z') == "x\ny\n1\n2\nz"
    assert main_text("1 < 2 <p>a <script>b") == "1 < 2\na"
    assert main_text("<div>" * 30_000 + "deep") == "deep"
    assert main_text("<p>long " * 100_000).count("\n") == 99_999


def test_empty_table(spark):
    table = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert html_template.extract_main_text(table, fresh_dir(spark, "html")).count() == 0


def test_job_returns_the_article_elements(spark, data_root):
    found = jobs.extract_page_texts(spark, os.path.join(data_root, "sf0.01")).collect()
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).collect()}
    assert len(found) == len(pages)
    for row in found:
        inner = re.search(r"(?s)<article>(.*?)(</article>|\Z)", pages[row["page_id"]])[1]
        blocks = re.split(r"</?(?:p|h1|footer)>", re.sub(r"</?b>", "", inner).replace("<br>", " "))
        assert row["text"].split("\n") == [t for t in (" ".join(html.unescape(b).split()) for b in blocks) if t]
