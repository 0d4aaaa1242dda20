"""Lines that pages share, against a plain table of lengths, and pages without an article in any partitioning."""

import random
from functools import cache

from pumpsignal.llm import page_text


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(2)
    for _ in range(300):
        a, b = ([draw.choice("abcd") for _ in range(draw.randrange(9))] for _ in range(2))

        @cache
        def longest(i, j):
            if i == len(a) or j == len(b):
                return 0
            return longest(i + 1, j + 1) + 1 if a[i] == b[j] else max(longest(i + 1, j), longest(i, j + 1))
        assert len(page_text.unshared_lines(a, b)) == (len(a) if a == b else len(a) - longest(0, 0))


def test_long_pages():
    lines = [f"line {i % 5000}" for i in range(20_000)]
    assert page_text.unshared_lines(lines, ["first", *lines[1:]]) == lines[:1]


def test_menus_go_and_partitions_do_not_matter(spark):
    menu = "".join(f"<div>{w}</div>" for w in ("Home", "News", "Shop", "Help"))
    rows = [(i, f"http://h{i % 2}.org/{i:02}", f"{menu}<div>own {i}</div>") for i in range(20)] + [
        (90, "http://x.org/a", "<article><p>Text<article class='comment'>no</article></p><p>more</p></article><article class=comment>no</article>"),
        (91, "http://y.org/a", f"{menu}<div>alone</div>"), (92, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = {i: f"own {i}" for i in range(20)} | {90: "Text more", 91: "Home News Shop Help alone", 92: ""}
    for parts in (1, 7):
        assert {r["page_id"]: r["text"] for r in page_text.main_text(pages.repartition(parts)).collect()} == want


def test_neighbours_decide_which_article_is_the_text(spark):
    teaser = "<article><h2>Our shop</h2><p>Buy now</p></article>"
    rows = [(i, f"http://a.org/{i}", f"{teaser}<article><p>Dear reader</p><p>story {i}</p></article><div>loose {i}</div>") for i in range(4)] + [
        (10, "http://b.org/a", "<article>same</article><p>one</p>"), (11, "http://b.org/b", "<article>same</article><p>two</p>")]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string")
    got = sorted((r["page_id"], r["text"]) for r in page_text.main_text(pages).collect())
    assert got == [(0, "Dear reader story 0")] + [(i, f"Dear reader story {i}") for i in range(4)] + [(10, "same"), (11, "same")]
