"""Main text of web pages: what neighbouring pages of a host do not share, checked against the markup.

Pages are put in the order of host and path, so that each stands next to the page with the
nearest address.  The lines of each page are aligned with that page's by longest common
subsequence: shared lines belong to the site, the others are the page's own.  The markup then
checks this.  Menus, headers, footers, sidebars, notices, adverts, forms and reader comments
never count.  An article that holds a line of the page's own is its text as a whole, also where
a neighbour has some of its lines; an article that the neighbour has line for line, such as a
teaser, is not.  On pages without articles, the own lines are the text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpsignal.llm.common import written
from pumpsignal.llm.url_rules import host_of, path_of
from pumpsignal.operators.ordering import global_row_number

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<!\[CDATA\[|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)", re.S | re.I)
_SKIPPED = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
           "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "label"}
_VOID = {"br", "hr", "img", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track", "param"}
_NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SITE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav",
               "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing",
               "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: Words that may stand beside a site word in the name of a site part, as in share-buttons.
_PART_WORDS = {"", "area", "articles", "bar", "block", "box", "buttons", "container", "form", "icons", "links", "list", "posts",
               "section", "slot", "wrapper"}
_READER_COMMENTS = {"comments", "disqus_thread"}
_COMMENT = {"comment", "comments", "reader", "user"}
_TITLED = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}


def _of_site(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _SKIPPED or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for kind, *values in _NAMED.findall(attributes):
        # Inside an article, and on headings and sections, an id is mostly made from a title.
        from_title = kind.lower() == "id" and (in_article or tag in _TITLED)
        for name in "".join(values).lower().split():
            words = set(re.split(r"[^a-z]+", name))
            if tag == "article":  # pages mark up single comments as articles, too
                found = kind.lower() != "id" and not words.isdisjoint(_COMMENT) and words <= _COMMENT | _PART_WORDS
            elif from_title:
                found = tag in ("div", "section") and name in _READER_COMMENTS
            else:
                found = not words.isdisjoint(_SITE_WORDS) and (not in_article or words <= _SITE_WORDS | _PART_WORDS)
            if found:
                return True
    return False


def page_lines(source: str) -> tuple[list[str], list[str]]:
    """(lines inside article elements, other lines) of a page, site parts left out."""
    lines, articles = numbered_lines(source)
    return [line for line, n in zip(lines, articles) if n], [line for line, n in zip(lines, articles) if not n]


def numbered_lines(source: str) -> tuple[list[str], list[int]]:
    """Lines of a page, site parts left out, and the number of the article each stands in, 0 outside articles.

    A line is the text of a block with its white space made single spaces and its
    character references decoded.  Articles inside another have its number.
    """
    lines, numbers, text = [], [], []
    skipped, depth, articles, at, number = "", 0, 0, 0, 0

    def close() -> None:
        if line := " ".join(html.unescape("".join(text)).split()):
            lines.append(line)
            numbers.append(number if articles else 0)
        text.clear()

    for tag in _TAG.finditer(source):
        if not skipped:
            text.append(source[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if skipped:
            if name == skipped:
                depth += -1 if tag[2] else 1
            # A paragraph or list item that is left open ends with its surroundings.
            if not depth or skipped in ("p", "li") and name not in _INLINE and name not in _VOID and (tag[2] or name == skipped):
                ended, skipped = skipped, ""
                if name not in ("p", "li") or tag[2]:
                    if name == "article" and tag[2] and ended != "article":
                        articles = max(0, articles - 1)
                    continue
            else:
                continue
        if name in _INLINE:
            if tag[2] or not _of_site(name, tag[4], articles > 0):
                continue
        close()
        if tag[2]:
            articles -= name == "article" and articles > 0
        elif name not in _VOID and not tag[4].endswith("/") and _of_site(name, tag[4], articles > 0):
            skipped, depth = name, 1
        elif name == "article":
            number += not articles
            articles += 1
    if not skipped:
        text.append(source[at:])
    close()
    return lines, numbers


def unshared_lines(lines: list, others: list, values: Sequence | None = None) -> list:
    """``lines`` without a longest common subsequence with ``others``; all of them if the two pages are copies.

    With ``values``, one for each line, these are returned in place of the lines.  Each row of the table of lengths is one whole number with a bit for each line: 0 where the length grows.
    """
    values = lines if values is None else values
    if lines == others:
        return list(values)
    places: dict = {}
    for i, line in enumerate(lines):
        places[line] = places.get(line, 0) | 1 << i
    row, rows, full = (1 << len(lines)) - 1, [], (1 << len(lines)) - 1
    for line in others:
        here = row & places.get(line, 0)
        row = (row + here | row - here) & full
        rows.append(row)
    shared, i, j = set(), len(lines), len(others)
    while i and j:
        if rows[j - 1] >> i - 1 & 1:
            i -= 1
        elif j > 1 and not rows[j - 2] >> i - 1 & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            shared.add(i)
    return [value for i, value in enumerate(values) if i not in shared]


def main_places(lines: list, articles: list[int], others: list) -> list[int]:
    """Places of the main text among the ``lines`` of a page whose neighbour has the lines ``others``."""
    own = unshared_lines(lines, others, range(len(lines)))
    if not any(articles):
        return own
    # Where every article is the neighbour's as well, both pages show the same text.
    main = {articles[i] for i in own} - {0} or set(articles) - {0}
    return [i for i, article in enumerate(articles) if article in main]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [numbered_lines(source) for source in batch["html"].to_pylist()]
        lines = [[xxhash.xxh3_64_intdigest(line) - (1 << 63) for line in lines] for lines, _ in pages]
        yield pa.RecordBatch.from_arrays([*batch.drop_columns(["html"]).columns, pa.array(lines, pa.list_(pa.int64())),
                                          pa.array([articles for _, articles in pages], pa.list_(pa.int32()))],
                                         names=["page_id", "page", "url", "lines", "articles"])


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [main_places(lines, articles, others or []) for lines, articles, others in
                  zip(*(batch[c].to_pylist() for c in ("lines", "articles", "others")))]
        yield pa.record_batch({"page_id": batch["page_id"], "page": batch["page"], "places": pa.array(places, pa.list_(pa.int32()))})


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [numbered_lines(source)[0] for source in batch["html"].to_pylist()]
        yield pa.record_batch({"page_id": batch["page_id"], "page": batch["page"], "url": batch["url"],
                               "lines": pa.array(lines, pa.list_(pa.string()))})


def main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text.

    NULL and empty pages have an empty text.  The neighbour of a page is the one before it in the
    order of host, path and page_id among the pages of its host, or the one after it for the
    first.  Repeated rows count as one page there.  How the pages are partitioned makes no difference.

    Pages are compared by hashes of their lines, so texts are sent once: to what was found about their page.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.xxhash64("page_id", "url", "html").alias("page"), "url",
                         F.coalesce("html", F.lit("")).alias("html"))
    hashed = written(pages.mapInArrow(_hashed, "page_id long, page long, url string, lines array<long>, articles array<int>")
                     .dropDuplicates(["page_id", "page"]), "page-lines")
    placed = global_row_number(hashed.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).drop("url"),
                               [F.col(c) for c in ("host", "path", "page_id", "page")], "place").drop("path")

    def moved(by: int, name: str) -> DataFrame:
        return placed.select((F.col("place") + by).alias("place"), F.struct("host", "lines").alias(name))

    others = F.when(F.col("before.host") == F.col("host"), F.col("before.lines")) \
        .when(F.col("after.host") == F.col("host"), F.col("after.lines"))
    found = placed.join(moved(1, "before"), "place", "left").join(moved(-1, "after"), "place", "left") \
        .select("page_id", "page", "lines", "articles", others.alias("others")) \
        .mapInArrow(_placed, "page_id long, page long, places array<int>").alias("found")
    parsed = pages.mapInArrow(_parsed, "page_id long, page long, url string, lines array<string>").alias("parsed")
    same = (F.col("parsed.page") == F.col("found.page")) & F.col("parsed.page_id").eqNullSafe(F.col("found.page_id"))
    return parsed.join(found, same).select(
        "parsed.page_id", "url", F.array_join(F.transform("places", lambda i: F.get("lines", i)), " ").alias("text"))
