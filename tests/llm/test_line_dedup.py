"""Site-relative line frequency against a plain count."""

from __future__ import annotations

from collections import Counter

from tidewater.llm import line_dedup
from tidewater.session import fresh_dir


def brute(rows, ratio, least):
    pages, held = Counter(r[1] for r in rows), Counter()
    for _, host, text, _ in rows:
        held.update({(host, line.strip(" \t\r\x0b\x0c")) for line in (text or "").split("\n")} if text is not None else ())
    found = []
    for i, host, text, _ in rows:
        if text is None:
            found.append((i, host, None, 0, 0))
            continue
        lines = text.split("\n")
        n = {line: held[host, line.strip(" \t\r\x0b\x0c")] for line in lines}
        kept = [x for x in lines if not x.strip(" \t\r\x0b\x0c") or n[x] < least or n[x] <= ratio * pages[host]]
        found.append((i, host, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return found


def test_equals_plain_count(spark):
    rows = []
    for i in range(400):
        host = "big" if i % 3 else ["a", "b", None][i // 3 % 3]
        lines = [f"page {i}", " Home | About", "", f"shared by some {i % 50}", "seldom" if i % 20 == 0 else "often"]
        rows.append((i, host, "\n".join(lines[i % 2 :] + [lines[1].strip()]), "x"))
    rows += [(900, "a", None, "x"), (901, "a", "", "x"), (902, "b", "\n\n", "x"), (903, "small", "Home | About", "x"), (5, *rows[5][1:])]
    pages = spark.createDataFrame(rows, "page_id bigint, host string, text string, n_lines string")
    found = line_dedup.drop_boilerplate(pages, fresh_dir(spark, "lines"))
    assert Counter(map(tuple, found.select("page_id", "host", "text", "n_lines", "n_dropped").collect())) == Counter(brute(rows, 0.1, 2))
    assert line_dedup.drop_boilerplate(pages.limit(0), fresh_dir(spark, "lines")).count() == 0


def test_small_hosts(spark):
    rows = [(i, "three", f"Home\npage {i}\nContact", "x") for i in range(3)]
    rows += [(10, "copied", "Home\nonly here", "x")] * 2 + [(11, "copied", "Home\nand here", "x"), (20, "twice", "Home\nonly here", "x"), (21, "twice", "Home\nonly here", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, host string, text string, n_lines string")
    found = line_dedup.drop_boilerplate(pages, fresh_dir(spark, "lines")).select("page_id", "text", "n_dropped").collect()
    want = [(0, "page 0", 2), (1, "page 1", 2), (2, "page 2", 2), (10, "only here", 1), (10, "only here", 1), (11, "and here", 1)]
    assert sorted(map(tuple, found)) == want + [(20, "Home\nonly here", 0), (21, "Home\nonly here", 0)]


def test_page_lines_and_host(spark):
    html = "<html><head><style>p {}</style></head><body><p>One <b>two</b>\n three</p><!-- no --><script>x()</script><div>4 &lt; 5 &amp;lt;</div></body></html>"
    rows = [(html, "HTTPS://User@Example.org:80/a?b"), (None, None), ("", "no url")]
    pages = spark.createDataFrame(rows, "html string, url string")
    found = pages.select(line_dedup.page_lines("html"), line_dedup.url_host("url")).collect()
    assert [tuple(r) for r in found] == [("One two three\n4 < 5 &lt;", "example.org"), ("", None), ("", None)]
