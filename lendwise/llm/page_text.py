"""The main text of web pages, without the templates of their sites.

Every element of a page is hashed with all that it holds.  Spark counts on how many pages
of a host each hash occurs, and elements that recur on many are the site's template and
go.  Most hosts have too few pages to tell, so elements that are named as menus, adverts,
comments and the like go as well, and of a page that marks its article only that stays.

Content may recur too: pages are copied, and articles share licence lines.  So an element
with more than half of its page's text stays, and so do headings, paragraphs and list items
inside an article.

Pages need not be well-formed: elements left open end with those around them, a tag cut off
at the end is dropped, and a stray end tag means nothing.  Character references are decoded,
white space inside a block becomes one space, and blocks are joined by an empty line.  A
null page counts as empty and has an empty text.  A page without a host is compared with
no other.  Repeated rows each give a row, and an empty table gives none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.work import written

#: An element is part of a template if it is on so many pages of its host, and on that share
#: of them.  The share bounds how many such elements a host can have.
MANY_PAGES = 10
SHARE = 0.01

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)
    |(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?:(?P<quoted>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|(?P<plain>[^>]*)(?:>|\Z)))""",
                  re.DOTALL | re.VERBOSE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")

#: Elements whose content is not markup, and how each ends.
_RAW = {tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE)
        for tag in ("script", "style", "title", "textarea", "iframe", "noscript", "xmp")}

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s
    samp small span strike strong sub sup time tt u var""".split())

#: Elements that never hold main text, and those that may have been wrapped around all of it.
_APART = frozenset("head nav aside footer template svg math button select dialog object canvas audio video".split())
_AROUND = frozenset(["form"])

#: Words of classes, ids and roles that name what is not main text.
_NAMED = frozenset("""ad ads advert adverts advertisement sponsor sponsored promo promotion cookie cookies consent gdpr
    notice alert banner popup modal dialog newsletter subscribe sidebar complementary widget menu nav navbar navigation
    breadcrumb breadcrumbs pagination pager footer contentinfo masthead comment comments disqus respond share sharing
    social related search login signup toolbar""".split())

#: Inside an article only these can belong to a template.
_CONTAINERS = frozenset("div section ul ol dl table figure details fieldset center header".split())

#: Open elements that the start of another one ends.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
         "tr": ("td", "th", "tr"), "option": ("option",)}


@dataclass(slots=True)
class _Open:
    """An element that has not ended yet."""
    tag: str
    begin: int
    left_out: bool = False
    apart: bool = False
    article: bool = False
    muted: int = 0
    parts: list[str] = field(default_factory=list)


class Page:
    """The blocks of a page's text, and where its elements and articles begin and end among them."""

    def __init__(self, html: str, hashed: bool = True):
        self.blocks: list[str] = []
        self.elements: list[tuple[int, int, int]] = []
        self.articles: list[tuple[int, int]] = []
        self.left_out: list[int] = []
        self._hashed = hashed
        self._said: list[str] = []
        self._open = [_Open("", 0)]
        self._counts: Counter = Counter()
        self._muted = self._apart = self._inside = 0
        at = 0
        while match := _TAG.search(html, at):
            self._text(html[at:match.start()])
            at = match.end()
            if tag := match["tag"]:
                tag = tag.lower()
                if match["end"]:
                    self._end(tag)
                elif tag in _RAW:
                    end = _RAW[tag].search(html, at)
                    at = end.start() if end else len(html)
                else:
                    self._start(tag, match["quoted"] or match["plain"] or "")
        self._text(html[at:])
        while len(self._open) > 1:
            self._close()
        self._flush()

    def _text(self, text: str) -> None:
        if text:
            if not self._muted:
                self._said.append(unescape(text) if "&" in text else text)
            if self._hashed:
                self._open[-1].parts.append(text)

    def _flush(self) -> None:
        if self._said:
            if block := " ".join("".join(self._said).split()):
                self.blocks.append(block)
            self._said = []

    def _innermost(self) -> str:
        """The innermost open block."""
        return next((e.tag for e in reversed(self._open) if e.tag not in _INLINE), "")

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE:
            if tag in ("br", "wbr", "img", "input"):
                if tag == "br":
                    self._text(" ")
                return
            self._flush()
            for ended in (("p",), _ENDS.get(tag, ())):
                while any(self._counts[t] for t in ended) and self._innermost() in ended:
                    self._end(self._innermost())
            if tag in _VOID:
                return
        main = tag in ("article", "main")
        apart = tag in _APART or (tag == "header" and not self._inside)
        left_out = apart or tag in _AROUND or (bool(attributes) and not main and tag not in ("html", "body")
                                               and self._named(attributes))
        element = _Open(tag, len(self.blocks), left_out, apart, main, self._muted)
        if main:
            if not self._inside and not self._apart:
                self._muted = 0
            self._inside += 1
        self._muted += left_out
        self._apart += apart
        self._counts[tag] += 1
        self._open.append(element)

    @staticmethod
    def _named(attributes: str) -> bool:
        return any(word in _NAMED for names in _NAMES.findall(attributes) for word in _WORDS.findall("".join(names).lower()))

    def _end(self, tag: str) -> None:
        if tag not in _INLINE:
            self._flush()
        if self._counts[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        element = self._open.pop()
        tag = element.tag
        if tag not in _INLINE:
            self._flush()
        self._counts[tag] -= 1
        if element.article:
            self._inside -= 1
            if not self._inside and not self._muted and len(self.blocks) > element.begin:
                self.articles.append((element.begin, len(self.blocks)))
        self._apart -= element.apart
        self._muted = element.muted
        if self._hashed and element.parts:
            digest = blake2b("\0".join([tag, *element.parts]).encode("utf-8", "surrogatepass"), digest_size=8).digest()
            self._open[-1].parts.append(digest.hex())
            number = int.from_bytes(digest, "little", signed=True)
            if element.left_out:
                if not self._muted:
                    self.left_out.append(number)
            elif (len(self.blocks) > element.begin and not element.article and tag not in ("html", "body")
                  and (tag in _CONTAINERS if self._inside else tag not in _INLINE)):
                self.elements.append((element.begin, len(self.blocks), number))
        return tag

    def main_text(self, template: frozenset[int] = frozenset()) -> str:
        """The page's text without the elements of ``template``."""
        before = [0, *accumulate(map(len, self.blocks))]
        gone = [0] * (len(self.blocks) + 1)
        for begin, end, number in self.elements:
            if number in template and 2 * (before[end] - before[begin]) <= before[-1]:
                gone[begin] += 1
                gone[end] -= 1
        kept = [not depth for depth in accumulate(gone)]
        spans = self.articles or [(0, len(self.blocks))]
        return "\n\n".join(self.blocks[i] for begin, end in spans for i in range(begin, end) if kept[i])


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's distinct elements; 0 stands for the page itself."""
    for batch in batches:
        hosts, numbers = [], []
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page = Page(html.as_py() or "")
            found = {0, *page.left_out, *(number for _, _, number in page.elements)}
            hosts += [host] * len(found)
            numbers += found
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(numbers, pa.int64())],
                                         ["host", "element"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's main text without the template of its host."""
    host, template = None, frozenset()
    for batch in batches:
        texts = []
        for this, html, elements in zip(batch["host"].to_pylist(), batch["html"], batch["template"]):
            if this != host or this is None:
                host, template = this, frozenset(elements.as_py() or ())
            texts.append(Page(html.as_py() or "", hashed=bool(template)).main_text(template))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def host(url: Column) -> Column:
    """The host that a URL names, or null."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def site_templates(pages: DataFrame) -> DataFrame:
    """One row per host with a template: host and the hashes of its elements."""
    counts = (pages.select(host(F.col("url")).alias("host"), "html").where("host IS NOT NULL")
              .mapInArrow(_hashes, "host string, element long")
              .groupBy("host", "element").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= MANY_PAGES))
    counts = written(counts, "page-elements")
    sizes = counts.where("element = 0").select(F.col("host").alias("site"), F.col("pages").alias("all_pages"))
    return (counts.where("element != 0").join(sizes, F.col("host") == F.col("site"))
            .where(F.col("pages") >= F.col("all_pages") * SHARE)
            .groupBy("host").agg(F.collect_list("element").alias("template")))


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars, its length in code points."""
    templates = written(site_templates(pages), "site-templates").withColumnRenamed("host", "site")
    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
            .join(templates, F.col("host") == F.col("site"), "left")
            .select("page_id", "url", "html", "host", "template")
            .mapInArrow(_texts, f"page_id {kind}, url string, text string, n_chars long"))
