"""Main text of web pages, read through a wrapper inferred for each host.

Pages of one host come from a few templates. Their token streams are aligned:
tokens match if the same elements are open around them. An element that some
pages lack is an optional group, one that a page has several times a repeated
group, and a place whose texts differ is a text slot. All this follows from
counts over the host's pages, so Spark aligns every page, however many a host
has. Text that stays the same from page to page is frame.

Each page is then read through its host's wrapper. What elements say of
themselves (``article``, ``nav``, ``class="comments"``) is evidence beside it:
an element named like a sidebar that holds the article is a layout, no sidebar.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podtrail.workspace import fresh_location

# A layout named like a sidebar has to hold this many times the text outside it, if no article element shows what it is.
LAYOUT_RATIO = 10
# From so many pages on, a text need not be on all of them to be frame.
MANY_PAGES = 3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|title|iframe|svg)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*+>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?][^>]*+>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time u var wbr".split())
_ENDED_BY_NEXT = frozenset("dd dt li option p td th tr".split())
_FRAME_TAGS = frozenset("head nav footer aside button select dialog menu".split())
_ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|newsletter|subscribe|subscription|menu|nav|navbar|navigation|"
    r"breadcrumbs?|sidebar|side|widget|related|recommended|share|sharing|social|footer|header|masthead|popup|modal|overlay|"
    r"login|search|pagination|pager|copyright|contentinfo|complementary)(?:$|[\s_-])", re.I)
_READERS_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|replies|respond|disqus)(?:$|[\s_-])", re.I)
_MAIN_NAME = re.compile(r"(?:^|\s)main(?:$|\s)", re.I)


class Element(NamedTuple):
    """An open element: ``place`` identifies the elements open around it, ``aside`` the last one named like an aside.

    ``aside`` is 0 outside of all asides and -1 in frames that their tag tells; ``main`` tells whether an article element opened since.
    """

    tag: str
    place: int
    aside: int
    main: bool


class Part(NamedTuple):
    """Text between two tags that start or end a block; ``apart`` is false if it goes on in the line of the part before."""

    place: int
    aside: int
    main: bool
    apart: bool
    raw: list[str]

    def text(self) -> str:
        return " ".join(unescape("".join(self.raw)).split())


class Page(NamedTuple):
    parts: list[Part]
    named: bool  # An article element stands outside of all asides, be it empty.
    layouts: set[int]  # Asides that hold further asides.
    readers: set[int]  # Asides with what readers wrote.


@lru_cache(maxsize=50_000)
def _element(tag: str, rest: str) -> tuple[str, str]:
    """(key, role) of an opening tag: role is ``frame``, ``readers``, ``aside``, ``main``, ``header`` or empty."""
    names = " ".join(filter(None, (name for found in _NAMES.findall(rest) for name in found)))
    # Numbers in names count pages or posts, not templates.
    key = ".".join([tag, *re.sub(r"\d+", "0", names.lower()).split()])
    if tag in _FRAME_TAGS:
        return key, "frame"
    if tag not in ("html", "body", "article", "main"):
        if _READERS_NAME.search(names):
            return key, "readers"
        if tag == "form" or _ASIDE_NAME.search(names):
            return key, "aside"
    if tag in ("article", "main") or _MAIN_NAME.search(names):
        return key, "main"
    return key, "header" if tag == "header" else ""


def _mark(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text, seed & (1 << 64) - 1) - (1 << 63)


def read(html: str) -> Page:
    """The texts of a page in order, without comments, scripts and styles.

    A closing tag also closes what was left open inside its element. A tag that the page's end cuts off counts as text.
    """
    page = Page([], False, set(), set())
    stack, open_tags, asides, named = [Element("", 0, 0, False)], Counter(), 0, False
    apart, at = True, 0

    def add(raw: str) -> None:
        nonlocal apart
        if apart and raw.isspace():
            return
        top = stack[-1]
        if not apart and page.parts[-1][:3] == top[1:]:
            page.parts[-1].raw.append(raw)
        else:
            page.parts.append(Part(*top[1:], apart, [raw]))
        apart = False

    for found in _TOKEN.finditer(html):
        if found.start() > at:
            add(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        apart = apart or tag not in _INLINE
        if found["end"]:
            while open_tags[tag]:
                closed = stack.pop().tag
                open_tags[closed] -= 1
                if closed == tag:
                    break
        elif tag not in _VOID:
            if tag in _ENDED_BY_NEXT and stack[-1].tag == tag:
                open_tags[stack.pop().tag] -= 1
            key, role = _element(tag, found["rest"])
            _, place, aside, main = stack[-1]
            if tag not in _INLINE:
                place = _mark(key, place)
            if role in ("frame", "readers", "aside") or (role == "header" and not main):
                if aside > 0:
                    page.layouts.add(aside)
                if aside >= 0:
                    asides += 1
                    aside, main = -1 if role in ("frame", "header") else asides, False
                    if role == "readers":
                        page.readers.add(aside)
            elif role == "main":
                main, named = True, named or aside == 0
            stack.append(Element(tag, place, aside, main))
            open_tags[tag] += 1
    if at < len(html):
        add(html[at:])
    return page._replace(named=named)


def main_text(html: str, frame: Collection[int] = ()) -> str:
    """The article of one page: blocks in page order, joined by one space.

    ``frame`` holds the marks of the host's fixed texts and frame places. They
    count outside of article elements only, and not if nothing else is there.
    """
    page = read(html)
    sizes: Counter = Counter()
    fixed = set()
    for k, part in enumerate(page.parts):
        if part.aside >= 0:
            if frame and not part.main and (part.place in frame or _mark(part.text(), part.place) in frame):
                fixed.add(k)
            else:
                sizes[part.aside, part.main] += sum(map(len, part.raw))
    where = 0, page.named
    if not page.named:
        around = sizes[where]
        articles = [w for w in sizes if w[0] and w[1] and w[0] not in page.readers]
        layouts = [w for w in sizes if w[0] in page.layouts and w[0] not in page.readers]
        article, layout = (max(found, key=sizes.__getitem__, default=where) for found in (articles, layouts))
        if sizes[article] > around:
            where = article
        elif sizes[layout] > LAYOUT_RATIO * around:
            where = layout
    chosen = [k for k, part in enumerate(page.parts) if (part.aside, part.main) == where]
    chosen = [k for k in chosen if k not in fixed] or chosen
    text, last = [], -1
    for k in chosen:
        if any(page.parts[j].apart for j in range(last + 1, k + 1)):
            text.append(" ")
        text.append(unescape("".join(page.parts[k].raw)))
        last = k
    return " ".join("".join(text).split())


def host(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, place, mark, page) once for every text outside of article elements; mark = place stands for the place itself.

    Pages with the same longest text count as copies of one page. Place 0 stands for the whole page.
    """
    for batch in batches:
        hosts, rows = [], []
        for name, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            parts = read(html.as_py() or "").parts
            texts = [part.text() for part in parts]
            page = _mark(max(texts, key=len, default=""))
            found = {(0, 0)}
            for part, text in zip(parts, texts):
                if text and part.aside >= 0 and not part.main:
                    found |= {(part.place, part.place), (part.place, _mark(text, part.place))}
            hosts += [name] * len(found)
            rows += [(*f, page) for f in found]
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), *(pa.array(c, pa.int64()) for c in columns)], ["host", "place", "mark", "page"])


def host_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, place, pages, optional, repeated, frame, fixed) for every place of text in a host's templates.

    ``pages`` counts different pages with text there. A place is ``frame`` if most of its different texts recur on
    many pages; ``fixed`` holds the marks of single texts that most pages have there. All pages count.
    """
    spark = pages.sparkSession
    rows = pages.select(host(pages[url]).alias("host"), F.col(html).alias("html")).mapInArrow(_aligned, "host string, place long, mark long, page long")
    location = fresh_location(spark, "page-texts")
    rows.distinct().groupBy("host", "place", "mark").agg(F.count("*").alias("n")).write.parquet(location)
    counts = spark.read.parquet(location)
    totals = counts.where("place = 0").select("host", F.col("n").alias("all_pages"))
    places = counts.where("place != 0").groupBy("host", "place").agg(
        F.max(F.expr("if(mark = place, n, 0)")).alias("pages"),
        F.sum(F.expr("if(mark = place, 0, n)")).alias("filled"),
        F.count_if(F.expr("mark != place")).alias("texts"),
        F.count_if(F.expr(f"mark != place AND n >= {MANY_PAGES}")).alias("recurring"))
    fixed = counts.where("mark != place AND n > 1").join(places.select("host", "place", "pages"), ["host", "place"])
    fixed = fixed.where(f"2 * n > pages AND (n >= {MANY_PAGES} OR n = pages)").groupBy("host", "place").agg(F.collect_list("mark").alias("fixed"))
    return places.join(totals, "host").join(fixed, ["host", "place"], "left").select(
        "host", "place", "pages", F.expr("pages < all_pages AS optional"), F.expr("filled > pages AS repeated"),
        F.expr("2 * recurring > texts AS frame"), F.coalesce("fixed", F.expr("array()")).alias("fixed"))


def extracted(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(id, url, text) for every page; null and empty pages give an empty text.

    Pages without a host share one wrapper. Repeated rows come back as often as they are given.
    """
    location = fresh_location(pages.sparkSession, "wrappers")
    marks = F.concat("fixed", F.expr("if(frame, array(place), array())"))
    frames = host_wrappers(pages, url, html).select("host", F.explode(marks).alias("mark"))
    frames.groupBy("host").agg(F.collect_list("mark").alias("frame")).write.parquet(location)
    # Read back, so that Spark knows the size before it chooses whether to broadcast.
    known = pages.sparkSession.read.parquet(location)

    @F.arrow_udf("string")
    def text_of(htmls: pa.Array, frames: pa.Array) -> pa.Array:
        return pa.array((main_text(h.as_py() or "", frozenset(f.as_py() or ())) for h, f in zip(htmls, frames)), pa.string())

    joined = pages.join(known, host(pages[url]) == known["host"], "left")
    return joined.select(pages[id], pages[url], text_of(pages[html], known["frame"]).alias("text"))
