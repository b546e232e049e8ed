"""The main text of web pages: what remains of a page without its host's boilerplate.

A page is read as a stream of blocks (paragraphs, headings, list items). All streams of a host together have one
suffix array; in it, suffixes that begin alike are neighbours. Where at least ``LEAST_WORDS`` words are alike and come from
different pages, both copies are covered as boilerplate, and the runs between them stay. Only the first words
decide which suffixes are neighbours, so it is enough to group the suffixes by a hash of these.

Markup then corrects what repetition can't tell: an article stays whole even if other pages quote it, and menus, adverts
and the like go even if no other page has them.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import map_batches, read_table, text_or_empty

#: Words that a run needs on different pages of a host to be boilerplate.
LEAST_WORDS = 6
SPACE = re.compile(r"\s+")
#: A comment, a declaration, or a tag: its slash, name and attributes, whose quoted values may hold any character.
TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>|(/?)([A-Za-z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>)""", re.S)
TELLING = re.compile(r"""(?:^|[\s"'])(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s/"']|$)""", re.I)
#: Elements whose content is no markup.
RAW = frozenset("script style title textarea iframe noscript".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin and end a block.
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Elements without any text for readers, and those that never belong to an article.
SILENT = frozenset("script style title template noscript iframe object svg math canvas audio video select datalist textarea button".split())
FURNITURE = frozenset("nav footer header aside form dialog menu search".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split())
#: Words in an element's class or id that tell its purpose.
COMMENTS = frozenset("comment comments disqus respond replies".split())
FURNITURE_NAMES = COMMENTS | frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav
    navbar navigation breadcrumb breadcrumbs pagination pager footer header masthead cookie cookies consent gdpr notice popup modal overlay
    newsletter subscribe subscription signup login share sharing social related recommended widget""".split())
NAME = re.compile(r"[a-z]+")
#: An open element on the left is closed by a start tag on the right.
CLOSED_BY = {"p": BLOCK, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}}
#: What a block is part of.
FREE, ARTICLE, DROPPED, MUTE = range(4)


@lru_cache(maxsize=4096)
def purpose(tag: str, told: tuple[tuple[str, str], ...], around: int, sticky: bool) -> tuple[int, bool]:
    """What an element's text is part of, given its attributes and what surrounds it, and whether an article inside it can't change that."""
    given = dict(told)
    if around == MUTE or tag in SILENT or "hidden" in given:
        return MUTE, True
    if tag in ("html", "body"):
        return around, sticky
    names = set(NAME.findall(f"{given.get('class', '')} {given.get('id', '')}".lower()))
    if tag in ("article", "main") and not sticky and not names & COMMENTS:
        return ARTICLE, False
    if around == DROPPED:
        return DROPPED, sticky or bool(names & COMMENTS)
    if tag in FURNITURE or given.get("role", "").lower() in FURNITURE_ROLES or names & COMMENTS:
        return DROPPED, True
    return (DROPPED, False) if names & FURNITURE_NAMES else (around, sticky)


class BlockReader:
    """Collects ``blocks``, pairs of purpose and text, from a page."""

    def __init__(self):
        self.blocks: list[tuple[int, str]] = []
        self.open: list[tuple[str, int, bool]] = []
        self.text: list[str] = []
        self.kind, self.sticky, self.block_kind = FREE, False, FREE

    def read(self, page: str) -> list[tuple[int, str]]:
        at, tag = 0, TAG.search(page)
        while tag:
            self.add(page[at:tag.start()])
            at, name = tag.end(), (tag[2] or "").lower()
            if tag[1]:
                self.end(name)
            elif name:
                self.start(name, tag[3])
                if name in RAW:
                    close = re.compile(f"</{name}(?![^\\s/>])", re.I).search(page, at)
                    at = close.start() if close else len(page)
            tag = TAG.search(page, at)
        self.add(page[at:])
        self.end_block()
        return self.blocks

    def add(self, text: str) -> None:
        if text and self.kind != MUTE:
            if not self.text:
                self.block_kind = self.kind
            self.text.append(unescape(text) if "&" in text else text)

    def end_block(self) -> None:
        if self.text:
            text = SPACE.sub(" ", "".join(self.text)).strip()
            if text:
                self.blocks.append((self.block_kind, text))
            self.text = []

    def close_implied(self, tag: str) -> None:
        """End the paragraph, list item or the like that ``tag`` ends by its start."""
        for name, _, _ in reversed(self.open):
            if name in CLOSED_BY and tag in CLOSED_BY[name]:
                return self.end(name)
            if name in BLOCK:
                return None

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK:
            self.close_implied(tag)
            self.end_block()
        elif tag in ("br", "td", "th") and self.text:
            self.text.append(" ")
        if tag in VOID:
            return
        told = tuple((n.lower(), a or b or c) for n, a, b, c in TELLING.findall(attributes)) if attributes else ()
        own_header = tag in HEADINGS and self.kind == DROPPED and any(t == "header" and k == ARTICLE for t, k, _ in self.open)
        self.open.append((tag, self.kind, self.sticky))
        before = self.kind
        # An article's own header holds its title.
        self.kind, self.sticky = (ARTICLE, False) if own_header else purpose(tag, told, before, self.sticky)
        if tag not in BLOCK and self.kind == DROPPED != before:
            self.kind = MUTE  # part of a line: the rest of the block goes on after it

    def end(self, tag: str) -> None:
        if tag in BLOCK:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                _, self.kind, self.sticky = self.open[at]
                del self.open[at:]
                break


def page_blocks(html: str) -> list[tuple[int, str]]:
    """The blocks of a page that readers see, in order, each with what it is part of."""
    return BlockReader().read(html)


def suffixes(texts: list[str], host: str) -> list[tuple[int, int, int, int]]:
    """First words of the suffixes of a page's blocks, as (hash with the host, hash of the longest block beside them, first block, last block).

    For each block, as many blocks from it on as make ``LEAST_WORDS`` words, and as many up to it. Together these cover a
    repeated run of any length completely, and nothing else.
    """
    words, hashes, found = [t.count(" ") + 1 for t in texts], [xxhash.xxh64_intdigest(t) for t in texts], set()
    for i in range(len(texts)):
        for step in (1, -1):
            j, n = i, words[i]
            while n < LEAST_WORDS and 0 <= j + step < len(texts):
                j += step
                n += words[j]
            if n >= LEAST_WORDS:
                found.add((min(i, j), max(i, j)))
    longest = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    return [(xxhash.xxh64_intdigest(repr((host, hashes[a:b + 1]))) - 2 ** 63, next((hashes[i] for i in longest if not a <= i <= b), 0) % 2 ** 31, a, b)
            for a, b in sorted(found)]


def boilerplate(pages: DataFrame) -> DataFrame:
    """For each ``_page`` of a ``_host`` the ``covered`` runs (first and last block) that different pages of the host share.

    Pages that also have the same longest block beside the run show the same article, so what only they share isn't boilerplate.
    """
    def prepare():
        def step(batch):
            rows = []
            for page, host, html in zip(*(c.to_pylist() for c in batch.columns)):
                rows += [(page, *s) for s in suffixes([t for _, t in page_blocks(html)], host)]
            return dict(zip(("_page", "start", "beside", "first", "last"), map(list, zip(*rows)) if rows else [[]] * 5))
        return step

    starts = map_batches(pages.select("_page", "_host", "html"), "_page long, start long, beside int, first int, last int", prepare)
    shared = starts.groupBy("start").agg(F.min("beside").alias("a"), F.max("beside").alias("b")).where("a < b").select("start")
    return starts.join(shared, "start", "left_semi").groupBy("_page").agg(F.collect_set(F.struct("first", "last")).alias("covered"))


def candidates(html: str) -> tuple[bool, list[dict]]:
    """Whether the page marks its article, and the blocks that may be its main text: the article's, or else all not known to be something else."""
    blocks = page_blocks(html)
    marked = any(kind == ARTICLE for kind, _ in blocks)
    return marked, [{"at": i, "text": text} for i, (kind, text) in enumerate(blocks) if kind == (ARTICLE if marked else FREE)]


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages``.

    Blocks are joined by a line break, with single spaces inside. A null or empty page, or one that is all boilerplate, has
    an empty text. Rows may repeat; a null or odd url counts as one host. An empty table stays empty.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    # Equal rows get the same key: they have the same blocks and the same boilerplate.
    keyed = pages.select("page_id", "url", text_or_empty("html").alias("html"), host.alias("_host"), F.xxhash64("page_id", "url", "html").alias("_page"))
    kind = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}

    def prepare():
        def step(batch):
            marked, blocks = zip(*map(candidates, batch.column(2).to_pylist()))
            return {"page_id": batch.column(0), "url": batch.column(1), "_page": batch.column(3), "marked": list(marked), "blocks": list(blocks)}
        return step

    # Only text that may stay is shuffled to meet the covered runs.
    read = map_batches(keyed.select("page_id", "url", "html", "_page"), f"page_id {kind['page_id']}, url {kind['url']}, _page long, marked boolean, "
                       "blocks array<struct<at:int,text:string>>", prepare)
    stays = F.filter("blocks", lambda block: F.col("marked") | ~F.exists("covered", lambda run: block["at"].between(run["first"], run["last"])))
    text = F.array_join(F.when(F.col("covered").isNull(), F.col("blocks")).otherwise(stays)["text"], "\n")
    return read.join(boilerplate(keyed), "_page", "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(read_table(spark, root, "pages"))
