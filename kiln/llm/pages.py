"""Main text of web pages, without the templates of their sites.

Elements are hashed with everything below them, inside articles too. A hash found beside
several different stories of one host belongs to the site's template, and its elements
are removed; so are those whose tag, role or class says that they hold no article text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import spread_join
from kiln.tables import read_table

# A "<" ends an unfinished tag, which is then text.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(.*?)(?:\]\]>|\Z)|<[!?][^<>]*>|"
                    r"""<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
# Elements that never hold article text.
DROPPED = RAW | frozenset("head nav aside footer header form button select dialog menu object canvas".split())
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements that start and end a block of text.
BLOCKS = HEADINGS | DROPPED | ARTICLE | frozenset(
    "html body address blockquote center dd details div dl dt fieldset figcaption figure hgroup hr li ol p pre "
    "section summary table tbody td tfoot th thead tr ul caption".split())
# An opening tag of the key closes an open element of the value.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
# Parts of an article that recur by chance and count only with the element around them.
SMALL_PARTS = HEADINGS | frozenset("li dt dd tr td th thead tbody tfoot caption figcaption summary hr".split())
ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar".split())
# Names of menus, adverts, notices, side columns and reader comments, and words that such names are joined with. A class
# or id names furniture if it has one of the first and no other words than these, so "share-buttons" does and "share-price" not.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promos promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs cookie cookies consent gdpr notice notices popup modal comment comments replies respond disqus share "
    "sharing social related recommended newsletter subscribe footer header masthead widget widgets toolbar pagination pager skip".split())
JOINED = frozenset(
    "area bar block bottom box btn button buttons col column container content form global group icons inner item items left link links list "
    "main outer page panel primary reader right row secondary section site slot text thread title to tools top unit user wrap wrapper".split())
HASH_PRIME, HASH_BASE = (1 << 61) - 1, 0x1B873593CC9E2D51


def is_furniture(label: str) -> bool:
    """Whether a class or id says that an element is no part of an article."""
    for name in label.lower().split():
        words = [w for w in re.split(r"[-_]+|\d+", name) if w]
        if not FURNITURE.isdisjoint(words) and all(w in FURNITURE or w in JOINED for w in words):
            return True
    return False


@dataclass
class Element:
    tag: str
    furniture: bool
    in_article: bool
    first: int
    last: int = -1
    label: str = ""


@dataclass
class Page:
    """Text runs in page order, None standing for a block border, and the elements over them.

    After ``index`` the size and hash of any stretch of runs are read from running
    totals, so nested elements cost no more than others.
    """

    runs: list[str | None] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)

    def index(self) -> None:
        self.words, self.chars, self.count, self.hashes, self.powers = [0], [0], [0], [0], [1]
        for run in self.runs:
            words = run.split() if run else ()
            self.words.append(self.words[-1] + len(words))
            self.chars.append(self.chars[-1] + sum(map(len, words)) + len(words))
            self.count.append(self.count[-1] + bool(words))
            if words:
                self.hashes.append((self.hashes[-1] * HASH_BASE + _hash(" ".join(words))) % HASH_PRIME)
                self.powers.append(self.powers[-1] * HASH_BASE % HASH_PRIME)
            else:
                self.hashes.append(self.hashes[-1])

    def size(self, first: int, last: int) -> int:
        """Characters between two runs, white space counted once."""
        return self.chars[last] - self.chars[first]

    def stretch_hash(self, first: int, last: int) -> int:
        return (self.hashes[last] - self.hashes[first] * self.powers[self.count[last] - self.count[first]]) % HASH_PRIME

    def subtree_hash(self, e: Element, site: str = "") -> int | None:
        """64 bits of an element's site, tag, class and text below it; None for elements that can't be a template."""
        if e.tag not in BLOCKS or e.tag in ("html", "body", "main") or e.in_article and e.tag in SMALL_PARTS:
            return None
        words = self.words[e.last] - self.words[e.first]
        if not words or e.in_article and not e.label and words < 5:  # short lines recur by chance
            return None
        return _hash(f"{site} {e.tag} {e.label} {self.stretch_hash(e.first, e.last)}")

    def covered(self, elements: Iterable[Element]) -> bytearray:
        """Which runs lie in one of the elements, given in page order."""
        marks, end = bytearray(len(self.runs) + 1), 0
        for e in elements:
            if e.last > end:
                start = max(e.first, end)
                marks[start:e.last], end = b"\1" * (e.last - start), e.last
        return marks

    def recurring_candidates(self, site: str) -> dict[int, int]:
        """Hashes of elements, each with a hash of the longest block of text beside it, which tells stories apart.

        Copies of one story have the same blocks, so they count once. For a part
        of an article only the articles' blocks count, and a whole article counts
        only beside a longer block.
        """
        n = len(self.runs)
        dropped = self.covered(e for e in self.elements if e.furniture)
        articles = self.covered(e for e in self.elements if e.tag in ARTICLE and not e.furniture)
        borders = [-1, *(i for i, run in enumerate(self.runs) if run is None), n]
        blocks = [(self.size(a + 1, b), a + 1, b) for a, b in zip(borders, borders[1:])
                  if self.size(a + 1, b) and not dropped[a + 1]]
        longest = {}
        for inside in (False, True):  # the longest block that ends up to each run, and that starts from it on
            before, after = [(0, 0, 0)] * (n + 1), [(0, 0, 0)] * (n + 1)
            for block in blocks:
                if articles[block[1]] or not inside:
                    before[block[2]] = after[block[1]] = block
            longest[inside] = list(accumulate(before, max)), list(accumulate(reversed(after), max))[::-1]
        found: dict[int, int] = {}
        for e in self.elements:
            if e.furniture or e.first < e.last and dropped[e.first]:
                continue  # removed anyway
            before, after = longest[e.in_article]
            size, first, last = max(before[e.first], after[e.last])
            if not size or e.tag == "article" and size <= self.size(e.first, e.last):
                continue
            own = self.subtree_hash(e, site)
            if own is not None:
                found[own] = self.stretch_hash(first, last)
        return found


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def parse_page(source: str) -> Page:
    """Elements and text runs of a page; open elements end where their parent does, stray end tags are ignored."""
    page, stack, at = Page(), [], 0
    opened: Counter[str] = Counter()

    def close(position: int) -> None:
        while len(stack) > position:
            e = stack.pop()
            opened[e.tag] -= 1
            if e.tag in BLOCKS:
                page.runs.append(None)
            e.last = len(page.runs)

    while True:
        found = MARKUP.search(source, at)
        text = source[at:found.start() if found else len(source)]
        if text:
            page.runs.append(html.unescape(text) if "&" in text else text)
        if not found:
            break
        at = found.end()
        if found[1]:
            page.runs.append(found[1])
        if not found[3]:
            continue
        tag = found[3].lower()
        if found[2]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag))
            continue
        if opened["p"] and tag in BLOCKS and tag not in CLOSES:  # a paragraph ends where the next block starts
            inner = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag in BLOCKS), None)
            if inner is not None and stack[inner].tag == "p":
                close(inner)
        for i in range(len(stack) - 1, -1, -1) if any(opened[t] for t in CLOSES.get(tag, ())) else ():
            if stack[i].tag in CLOSES[tag]:
                close(i)
            elif stack[i].tag in ("ul", "ol", "dl", "table"):
                break
        if tag in EMPTY:
            if tag != "wbr":
                page.runs.append(None if tag == "hr" else " ")
            continue
        values = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(found[4])} if "=" in found[4] else {}
        label = f"{values.get('class', '')} {values.get('id', '')}".strip()
        in_article = bool(stack) and (stack[-1].in_article or stack[-1].tag in ARTICLE)
        holds_page = tag in ("html", "body", "main") or tag == "article" and not in_article
        furniture = tag in DROPPED or not holds_page and (
            values.get("role", "").lower() in ROLES or bool(label) and is_furniture(label))
        if tag in BLOCKS:
            page.runs.append(None)
        e = Element(tag, furniture, in_article, len(page.runs), label=label)
        page.elements.append(e)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            e.last, at = len(page.runs), end.end() if end else len(source)
        else:
            stack.append(e)
            opened[tag] += 1
    close(0)
    page.index()
    return page


def main_text(source: str, template: frozenset[int] = frozenset(), site: str = "") -> str:
    """The article of a page as blocks joined by an empty line.

    ``template`` holds hashes of elements of the ``site`` to remove. If ``article``
    and ``main`` elements hold at least half of the text that is left, only they
    count, else all of the body. Headings survive inside an article's own header.
    An article that would lose most of its text is a slightly changed copy of
    others, and its parts stay.
    """
    page = parse_page(source)
    recurs = [bool(template) and not e.furniture and page.subtree_hash(e, site) in template for e in page.elements]
    lost, total, end = 0, 0, 0
    for e, found in zip(page.elements, recurs):
        if e.tag in ARTICLE and not e.in_article and not e.furniture:
            total += page.size(e.first, e.last)
        elif found and e.in_article and e.first >= end:
            lost, end = lost + page.size(e.first, e.last), e.last
    if 2 * lost > total:
        recurs = [found and not e.in_article for e, found in zip(page.elements, recurs)]
    keep = [True] * len(page.runs)
    # Where these end: the last removed element, article header, heading kept in a header, and element removed from that.
    gone, header, heading, cut = 0, 0, 0, 0
    for e, found in zip(page.elements, recurs):  # parents come before their children
        if e.furniture or found:
            if e.tag == "header" and e.in_article and e.first >= gone:
                header = e.last
            if e.last > gone or e.first < heading and e.last > cut:
                keep[e.first:e.last] = [False] * (e.last - e.first)
                gone, cut = max(gone, e.last), e.last
        elif e.tag in HEADINGS and heading < e.last <= header:
            keep[e.first:e.last] = [True] * (e.last - e.first)
            heading, cut = e.last, e.first
    inside = page.covered(e for e in page.elements if e.tag in ARTICLE and not e.furniture)
    sizes = [len(run.strip()) if run and kept else 0 for run, kept in zip(page.runs, keep)]
    in_articles = sum(n for n, i in zip(sizes, inside) if i)
    if in_articles and 2 * in_articles >= sum(sizes):
        keep = [kept and bool(i) for kept, i in zip(keep, inside)]
    blocks: list[list[str]] = [[]]
    for run, kept in zip(page.runs, keep):
        if run is None:
            blocks.append([])
        elif kept:
            blocks[-1].append(run)
    joined = (" ".join("".join(b).split()) for b in blocks)
    return "\n\n".join(b for b in joined if b)


def host(url: Column) -> Column:
    """Host of a URL in lower case, without port; empty when there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def site_templates(pages: DataFrame, min_stories: int = 5) -> DataFrame:
    """Per page, the hashes of its elements that belong to the template of its host, as ``(page_id, template)``.

    These are the elements found beside ``min_stories`` different stories of the
    host, however many pages the host has.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(page_id, own, story)
                    for page_id, site, source in zip(batch["page_id"].to_pylist(), batch["host"].to_pylist(), batch["html"])
                    for own, story in parse_page(source.as_py() or "").recurring_candidates(site).items()]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(3)],
                                             names=["page_id", "hash", "story"])

    # Both uses below read this one exchange, so pages are parsed once for it: the filter and counting page_id keep them alike.
    elements = pages.select(F.col("page_id").cast("long"), host(F.col("url")).alias("host"), "html") \
        .mapInArrow(hashes, "page_id long, hash long, story long") \
        .filter(F.col("page_id").isNotNull() & F.col("hash").isNotNull()).repartition("hash", "story")
    recurring = elements.groupBy("hash", "story").agg(F.min("page_id").alias("page")) \
        .groupBy("hash").agg(F.count("page").alias("n")).filter(F.col("n") >= min_stories).select("hash")
    return spread_join(elements, recurring, ["hash"], ["story", "page_id"], "inner").groupBy("page_id").agg(F.collect_set("hash").alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``text`` in place of html; null and empty pages have an empty text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py() or "", frozenset(template or ()), site) for source, template, site in zip(
                batch["html"], batch["template"].to_pylist(), batch["host"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html") \
        .join(site_templates(pages).hint("shuffle_hash"), "page_id", "left") \
        .select("page_id", "url", host(F.col("url")).alias("host"), "html", "template").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
