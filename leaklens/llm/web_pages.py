"""The main text of web pages, without what belongs to the site rather than to the page.

A site builds its pages from templates, so its menus, banners and boxes recur from page
to page.  Every element subtree of a page gets a hash, the hashes are counted per host,
and subtrees that recur on many pages of the host are deleted:

* Beside an article the words may change from page to page (another advert, other links),
  so the hash covers the tags and names of the subtree, not its words.
* Within an article, and on pages without one, the hash covers the words as well.  There
  paragraphs and headings are never deleted: quotations and licences recur too.

Elements that are furniture by their tag or name go on every host, however small.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leaklens.llm.arrow_text import text_slices
from leaklens.llm.groups import BROADCAST_ROWS, look_up, stored

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text stands in a line with the text around them; all others begin a block of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output q ruby s samp "
    "small span strike strong sub sup time tt u var wbr rb rp rt".split()
)
#: Elements that end an open paragraph, and elements that end an open one of their kind.
ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)
ENDS_OWN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol menu dl table select".split())
#: Elements that hold no text of the page, and those that hold a site's menus, notes and forms.
SILENT = frozenset("head script style noscript template iframe object svg canvas audio video title".split())
FURNITURE = frozenset("nav aside footer menu dialog form button select textarea".split())
#: Parts of an element's class, id or role that name furniture.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar complementary masthead footer contentinfo cookie cookies consent notice notices alert popup modal newsletter subscribe "
    "subscription signup login search share sharing social comment comments disqus replies respond related".split()
)
ARTICLE = frozenset(["article", "main"])
#: Elements of an article that a template may have put there.
BOXES = frozenset("div section ul ol dl table figure details header center fieldset".split())
ROOTS = frozenset(["html", "body", ""])


def _named(marks: str) -> bool:
    """Whether a class, id or role names furniture; ``with-sidebar`` and the like describe what lies within."""
    return any(not re.match("(has|with|no|without)[-_]", m) and NAMES & set(re.split("[-_]", m)) for m in marks.lower().split())


def _hash(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


class Page(HTMLParser):
    """The elements of a page in order: ``tag``, ``marks`` (class, id and role) and ``parent``."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tag, self.marks, self.parent = [""], [""], [0]
        self.open, self.opened = [0], Counter()
        #: The texts and subtree hashes directly in every element, and the hash of its subtree (0 without text).
        self.parts: list[list[str]] = [[]]
        self.full = [0]
        #: (element, text), and (element, None) where a block begins or ends.
        self.flow: list[tuple[int, str | None]] = []
        self.feed(html)
        if re.match("<[A-Za-z/!?]", self.rawdata):  # a tag or comment that the page's end cuts off
            self.rawdata = ""
        self.close()
        self._close_from(0)

    def _close_from(self, depth: int) -> None:
        for i in reversed(self.open[depth:]):
            tag = self.tag[i]
            self.opened[tag] -= 1
            if tag not in INLINE:
                self.flow.append((i, None))
            if self.parts[i]:
                self.full[i] = _hash("box", tag, self.marks[i], *self.parts[i])
                self.parts[self.parent[i]].append(str(self.full[i]))
                self.parts[i] = []
        del self.open[depth:]

    def _innermost(self, tags, stop=frozenset()) -> int:
        """The depth of the innermost open element with one of ``tags``, 0 if there is none before one of ``stop``."""
        for depth in range(len(self.open) - 1 if any(self.opened[t] for t in tags) else 0, 0, -1):
            tag = self.tag[self.open[depth]]
            if tag in tags:
                return depth
            if tag in stop:
                return 0
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_P and (depth := self._innermost({"p"}, {"button", "td", "th", "object"})):
            self._close_from(depth)
        if tag in ENDS_OWN and (depth := self._innermost(ENDS_OWN[tag], LISTS)):
            self._close_from(depth)
        i = len(self.tag)
        self.tag.append(tag)
        self.marks.append(" ".join(v for k, v in attrs if k in ("class", "id", "role") and v) if attrs else "")
        self.parent.append(self.open[-1])
        self.parts.append([])
        self.full.append(0)
        if tag == "br":
            self.flow.append((i, " "))
        elif tag not in INLINE:
            self.flow.append((i, None))
        if tag not in VOID:
            self.open.append(i)
            self.opened[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if depth := self._innermost({tag}):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        self.flow.append((self.open[-1], data))
        if words := " ".join(data.split()):
            self.parts[self.open[-1]].append(words)

    def furniture(self) -> list[bool]:
        """Which elements are no main text by their tag or name, or lie within such an element."""
        holds = [False] * len(self.tag)
        for i in range(len(self.tag) - 1, 0, -1):
            holds[self.parent[i]] |= holds[i] or self.tag[i] in ARTICLE
        gone = [False] * len(self.tag)
        for i in range(1, len(self.tag)):
            tag, marks = self.tag[i], self.marks[i]
            own = tag in SILENT or (tag in FURNITURE and not (tag == "form" and holds[i])) or (tag not in ROOTS and tag not in ARTICLE and marks and _named(marks))
            gone[i] = gone[self.parent[i]] or bool(own)
        return gone

    def in_article(self, gone: list[bool]) -> list[int]:
        """For every element 1 within an article, -1 around one and 0 beside it."""
        place = [0] * len(self.tag)
        for i in range(1, len(self.tag)):
            place[i] = int(place[self.parent[i]] == 1 or (self.tag[i] in ARTICLE and not gone[i]))
        for i in range(len(self.tag) - 1, 0, -1):
            if place[i] and not place[self.parent[i]]:
                place[self.parent[i]] = -1
        return place


def subtree_hashes(page: Page, place: list[int]) -> dict[int, int]:
    """The hash of every element subtree that a template may have made, by element."""
    found, within = {}, [set() for _ in page.tag]
    some_article = any(p == 1 for p in place)
    for i in range(len(page.tag) - 1, 0, -1):
        tag, parent = page.tag[i], page.parent[i]
        beside = some_article and place[i] == 0
        if beside:
            frame = _hash("frame", tag, page.marks[i], *map(str, sorted(within[i])))
            within[parent].add(frame)
            if tag not in SILENT:
                found[i] = frame
        elif tag in BOXES and place[i] != -1 and page.full[i]:
            found[i] = page.full[i]
    return found


def main_text(page: Page, gone: list[bool], place: list[int], template: set[int], few: bool) -> str:
    """The page's blocks, one per line, without furniture and ``template`` subtrees.

    Where the host has too ``few`` pages to show what recurs, all that lies beside an article is left out.
    """
    gone = gone.copy()
    some_article = any(p == 1 for p in place)
    hashes = subtree_hashes(page, place) if template else {}
    for i in range(1, len(gone)):
        gone[i] |= gone[page.parent[i]] or hashes.get(i) in template or (few and some_article and place[i] == 0)
    blocks, block = [], []
    for i, text in [*page.flow, (0, None)]:
        if text is None:
            if block and (words := " ".join("".join(block).split())):
                blocks.append(words)
            block = []
        elif not gone[i] and not (few and some_article and place[i] < 1):
            block.append(text)
    return "\n".join(blocks)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of every page, each once, with a digest of the page's own text that copies of the page share."""
    for batch in batches:
        for rows in text_slices(batch, "html"):
            hosts, bodies, hashes = [], [], []
            for host, html in zip(rows.column("host").to_pylist(), rows.column("html").to_pylist(), strict=True):
                page = Page(html)
                gone = page.furniture()
                place = page.in_article(gone)
                own = {0, *subtree_hashes(page, place).values()}  # 0 stands for the page itself
                body = _hash(main_text(page, gone, place, set(), True))
                hosts += [host] * len(own)
                bodies += [body] * len(own)
                hashes += own
            yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(bodies, pa.int64()), pa.array(hashes, pa.int64())], ["host", "body", "hash"])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch, "html"):
            texts = []
            for html, template in zip(rows.column("html").to_pylist(), rows.column("template").to_pylist(), strict=True):
                page = Page(html)
                gone = page.furniture()
                texts.append(main_text(page, gone, page.in_article(gone), set(template or ()), template is None))
            carried = rows.column("carried")
            yield pa.record_batch([carried, pa.array(texts, pa.string())], ["carried", "text"])


def page_texts(pages: DataFrame, html: str = "html", url: str = "url", least: int = 5, percent: int = 50) -> DataFrame:
    """Every row of ``pages`` without ``html``, and its main ``text`` (replaces a column of that name).

    A subtree belongs to the template when it recurs on at least ``least`` pages and ``percent``
    hundredths of all pages of its host; copies of a page count once.  So a host has no more
    such subtrees than a few pages hold.

    Character references are decoded, white space within a block becomes one space, and blocks
    stand on lines of their own.  Null and empty pages have an empty text.  Pages without a host
    in their ``url`` are treated like those of a host with too few pages.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    others = [F.col(c) for c in pages.columns if c not in (html, "text")]
    rows = pages.select(host.alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html"), F.struct(*others).alias("carried"))
    seen = rows.where("host != '' and html != ''").select("host", "html").mapInArrow(_hashed, "host string, body bigint, hash bigint")
    counts = stored(seen.distinct().groupBy("host", "hash").count().where(F.col("count") >= least), "subtrees")
    sizes = counts.where("hash = 0").select("host", F.col("count").alias("pages"))
    recurring = counts.join(sizes, "host").where(F.col("count") * 100 >= F.col("pages") * percent)
    templates = stored(recurring.groupBy("host").agg(F.collect_list("hash").alias("template")), "templates")
    # A host's row holds some tens of numbers.
    if templates.count() <= BROADCAST_ROWS // 100:
        joined = rows.join(F.broadcast(templates), "host", "left")
    else:
        joined = look_up(rows, "host", templates, "html")
    schema = StructType([rows.schema["carried"], StructField("text", StringType())])
    return joined.select("html", "template", "carried").mapInArrow(_extracted, schema).select("carried.*", "text")
