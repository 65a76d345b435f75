"""Main text of web pages, by what the pages of a host have in common.

A page alone may mislead: a short article beside a long menu, say. So each page
votes for the place where its best text lies, written as the tags and classes
that lead there, and all pages of the host are extracted from the winning place.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorank.llm.batches import add_columns
from aerorank.llm.urls import host_and_path
from aerorank.session import shared_dir

BROADCAST_HOSTS = 100_000

# A comment, an element without text, or a tag. A tag ends before the next "<", so no scan runs past it.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])[^<>]*/>"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|iframe|svg|select)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<attributes>(?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)>"
    r"|<[!?][^<>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr img".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset(
    "article aside body button center dialog div fieldset footer form header main menu nav section table td ul ol".split()
)
_ASIDE_TAGS = frozenset("aside button dialog fieldset footer form menu nav".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header login menu modal nav navbar navigation newsletter notice notices popup promo related reply replies "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that leave the sense of such a name as it is (``site-footer``, ``comment-list``), and ones that do only for comments.
_PLAIN_WORDS = frozenset(
    "area bar bottom box block container form global inner item left links list main outer page primary right secondary "
    "section site text top user wrap wrapper".split()
)
_ON_ARTICLE = frozenset("article blog entry news post story".split())
_REMARKS = frozenset("comment comments disqus reply replies".split())


def _names_aside(name: str) -> bool:
    """Whether a whole class, id or role names a menu, advert, comment or the like; ``no-sidebar`` does not."""
    words = frozenset(re.findall(r"[a-z]+", name))
    rest = words - _ASIDE_NAMES - _PLAIN_WORDS
    return bool(words & _ASIDE_NAMES) and (not rest or (bool(words & _REMARKS) and rest <= _ON_ARTICLE))


@dataclass
class Container:
    """An element that holds blocks of text."""

    number: int
    tag: str
    path: str  # stands for the tags and classes of it and of all that holds it, digits left out
    parent: Container | None
    apart: bool = False  # a menu, advert, comment or the like by itself
    within: bool = False  # itself apart or opened inside what is
    article: bool = False  # an article or main part, or inside one
    score: float = 0.0

    def up(self) -> Iterator[Container]:
        found: Container | None = self
        while found:
            yield found
            found = found.parent


@dataclass
class Page:
    """Blocks of text in page order, each with the element that holds it, and all such elements from the outside in."""

    blocks: list[tuple[str, Container]] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)

    def _below(self, test: Callable[[Container], bool]) -> list[bool]:
        """For each container whether it or anything around it passes ``test``."""
        found: list[bool] = []
        for c in self.containers:
            found.append(test(c) or (c.parent is not None and found[c.parent.number]))
        return found

    def best(self) -> str | None:
        """Path of the container with most text outside links; half of a container's text also counts for its parent."""
        aside = self._below(lambda c: c.apart)
        seen = [c for c in self.containers if c.score > 0 and not aside[c.number]]
        found = max(seen, key=lambda c: c.score * (1.5 if c.tag in ("article", "main") else 1), default=None)
        return found.path if found else None

    def text(self, path: str | None) -> str:
        """All blocks inside containers with this path, but for menus and the like; '' if there are none."""
        aside, inside = self._below(lambda c: c.apart), self._below(lambda c: c.path == path)
        return " ".join(text for text, holder in self.blocks if inside[holder.number] and not aside[holder.number])


class _Parser:
    """Reads a page tag by tag. Tags that are never closed, or closed without being open, do no harm."""

    def __init__(self) -> None:
        self.holder = Container(0, "", "", None)
        self.page = Page(containers=[self.holder])
        self.parts: list[str] = []
        self.linked, self.in_link, self.has_article = 0, False, False

    def text(self, text: str) -> None:
        self.parts.append(unescape(text))
        self.linked += len(self.parts[-1]) * self.in_link

    def flush(self) -> None:
        """Ends a block of text."""
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.page.blocks.append((text, self.holder))
            weight = max(len(text) - 2 * self.linked, 0)
            self.holder.score += weight
            if self.holder.parent:
                self.holder.parent.score += weight / 2
        self.linked = 0

    def start(self, tag: str, attributes: str) -> None:
        names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower().split()
        apart = any(map(_names_aside, names))
        if tag in _INLINE and not apart:
            return
        self.flush()
        if tag in _VOID:
            return
        if tag not in _INLINE:
            self._close_before(tag)
        # Inside a part that stands apart every element counts, so that its end is found.
        if tag in _CONTAINERS or apart or self.holder.within:
            self._open(tag, names, apart)

    def _close_before(self, tag: str) -> None:
        """Ends a paragraph that this element cannot stand in, or the item of the list before this one."""
        while self.holder.tag == "p" and self.holder.parent:
            self.holder = self.holder.parent
        if tag == "li":
            for c in self.holder.up():
                if c.tag == "li" and c.parent:
                    self.holder = c.parent
                if c.tag in ("li", "ul", "ol"):
                    break

    def _open(self, tag: str, names: list[str], apart: bool) -> None:
        parent = self.holder
        article = parent.article or tag in ("article", "main")
        if tag == "main" or (tag == "article" and not self.has_article):
            # What holds the article is no side part, whatever its name.
            for c in parent.up():
                c.apart = c.apart and c.tag in _ASIDE_TAGS
            apart, self.has_article = False, True
        apart = apart or tag in _ASIDE_TAGS or (tag == "header" and not article)
        label = ".".join([tag, *sorted({re.sub(r"\d+", "", n) for n in names} - {""})])
        path = blake2b(f"{parent.path}/{label}".encode("utf-8", "replace"), digest_size=16).hexdigest()
        self.holder = Container(len(self.page.containers), tag, path, parent, apart, apart or parent.within, article)
        self.page.containers.append(self.holder)

    def end(self, tag: str) -> None:
        open_ = next((c for c in self.holder.up() if c.tag == tag and c.parent), None)
        if tag not in _INLINE or open_:
            self.flush()
        if open_:
            self.holder = open_.parent


def parse(html: str) -> Page:
    """The text blocks of a page."""
    parser, at = _Parser(), 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parser.text(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            parser.in_link = not token["end"]
        if tag:
            parser.end(tag) if token["end"] else parser.start(tag, token["attributes"])
    parser.text(html[at:])
    parser.flush()
    return parser.page


def _pages(htmls: pa.Array) -> Iterator[Page]:
    return (parse(html.as_py() or "") for html in htmls)


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, empty if there is none.

    Blocks are joined by one space, white space within them is one space. Pages
    whose url is null or has no host vote together. A page that lacks its
    host's winning path is extracted from its own best container.
    """
    shared_dir(pages.sparkSession)
    source = F.col(f"`{html}`").cast("string").alias("html")
    # The page's own columns stay together, so that none can clash with those added here.
    hosted = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("own"), host_and_path(F.col(f"`{url}`"))[0].alias("host"), source)
    voted = add_columns(hosted.select("host", "html"), "html", lambda htmls: [pa.array([p.best() for p in _pages(htmls)], pa.string())], "path string")
    votes = voted.where("path IS NOT NULL").groupBy("host", "path").count()
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path")).checkpoint()
    # One short row for each host: sent to all tasks up to a fixed number, else joined by host.
    side = F.broadcast(winners) if winners.count() <= BROADCAST_HOSTS else winners

    def run(values: pa.Array) -> list[pa.Array]:
        texts = []
        for path, page in zip(values.field("path").to_pylist(), _pages(values.field("html")), strict=True):
            texts.append(page.text(path) or page.text(page.best()))
        return [pa.array(texts, pa.string())]

    both = hosted.join(side, "host", "left").select("own", F.struct("path", "html").alias("page"))
    found = add_columns(both.select("own", "page"), "page", run, "text string")
    return found.select(*(F.col("own")[c].alias(c) for c in pages.columns if c != "text"), "text")
