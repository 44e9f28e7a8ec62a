"""Main text of web pages, by agreement between the pages of a host.

Elements go by their path of tags and classes, with numbers left out.  Each
page shares one vote among the paths that hold its paragraphs, and reports for
every path how much of its text is links, whether the path occurs several
times, and a digest of the text.  Summed over a host, this names the path of the
article and those to leave out: text that repeats from page to page, and beside
the article menus, comments and teasers, whatever their classes are called.
The host's pages are then read again with these paths.  Other text is kept
wherever it stands.  All steps take time in proportion to the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.llm.staging import staged, unused_name
from brightlake.sources.tables import read_table

#: Comments, declarations and tags.  Quotes count only behind an equals sign, so a stray one does not hide the end of its tag.
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WHITE = re.compile(r"\s+")
#: Elements whose content is no text at all; everything up to their end tag is passed over.
RAW = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "title", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements, and class, id or role names, that hold no article text unless they are wrapped around the page.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "button", "select", "dialog"}
APART = r"comments?|discussions?|replies|respond|disqus|cookies?|consent|gdpr|footer|ads?|advert(?:s|isements?|ising)?|sponsor(?:s|ed)?|related|newsletter|subscribe|popup"
BESIDE = r"banner|breadcrumbs?|header|masthead|menu|nav|navbar|navigation|notice|promos?|promotions?|promoted|share|sharing|sidebar|social|widget"
#: Words that may stand beside those in a name without changing what it says; an article's own header is none.
PLACE = (r"site|page|main|top|bottom|left|right|primary|secondary|global|mobile|desktop|user|reader|google|gpt|dfp|div|area|list|box|block|bar|slot|unit|"
         r"section|container|wrap|wrapper|inner|links?|icons?|buttons?|form|media|message|text|item|posts?|articles?|entry|blog|stories")
ASIDE_NAME = re.compile(rf"(?!(?:post|article|entry|blog)[_-]header)(?:(?:{PLACE})?[_-])*(?:{APART}|{BESIDE})(?:[_-](?:{APART}|{BESIDE}|{PLACE})?)*")
#: Those that have text of their own, often more than a short article has.
WORDY = {"nav", "footer", "aside", "menu", "select", "dialog"}
WORDY_NAME = re.compile(rf"(?:.*[_-])?(?:{APART})(?:[_-].*)?")
PARAGRAPHS = {"p", "pre", "blockquote", "li", "td"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that are no menu even if all their text is a link.
PROSE = HEADINGS | {"p", "pre", "blockquote"}
#: Share of a page's text that the article's container holds.
NEARLY_ALL = 0.95
#: Steps of a path that are kept, counted from the element up; deeper pages share paths further in.
STEPS = 8
#: Containers that hold one item each if a page has several of one path, such as comments and teasers.
ITEMS = {"div", "section", "article"}
#: Pages that must have a path before their agreement on it counts.
ENOUGH = 3
#: Elements that end an open paragraph or list item.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Block(NamedTuple):
    """Text between two block tags, the element it stands in, and how much of it is link text."""

    text: str
    element: int
    linked: int


@dataclass
class Page:
    """A page's elements, each after the one around it, and its blocks of text.  Element 0 is the page itself."""

    around: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: [""])
    steps: list[tuple[str, ...]] = field(default_factory=lambda: [()])
    #: 1 for elements that may hold no article text, 2 for those of them that often have much text of their own.
    aside: list[int] = field(default_factory=lambda: [0])
    blocks: list[Block] = field(default_factory=list)

    def add(self, tag: str, attributes: str, around: int, in_article: bool) -> int:
        names = _names(attributes)
        named = [n for n in names if ASIDE_NAME.fullmatch(n)] if tag not in ("html", "body", "main", "article") else []
        aside = named or tag in ASIDE and not (tag == "header" and in_article)
        wordy = tag in WORDY or any(map(WORDY_NAME.fullmatch, named))
        self.around.append(around)
        self.tags.append(tag)
        self.steps.append((*self.steps[around], ".".join([tag, *names]))[-STEPS:])
        self.aside.append(0 if not aside else 2 if wordy else 1)
        return len(self.tags) - 1

    def path(self, element: int) -> str:
        return ">".join(self.steps[element])

    def weight(self, block: Block) -> float:
        """Its text without links; text outside paragraphs counts half."""
        return max(len(block.text) - 2 * block.linked, 0) * (1 if self.tags[block.element] in PARAGRAPHS else 0.5)

    def sums(self, value: Callable[[Block], float]) -> list[float]:
        """For each element, the sum of ``value`` over all blocks in it."""
        found = [0] * len(self.tags)
        for b in self.blocks:
            found[b.element] += value(b)
        for e in range(len(found) - 1, 0, -1):
            found[self.around[e]] += found[e]
        return found

    def within(self, marked: Callable[[int], bool]) -> list[bool]:
        """For each element, whether it or one around it is marked."""
        found = [marked(0)]
        for e in range(1, len(self.tags)):
            found.append(found[self.around[e]] or marked(e))
        return found

    def leave_out(self, marked: Callable[[int], bool]) -> None:
        gone = self.within(marked)
        self.blocks = [b for b in self.blocks if not gone[b.element]]

    def wrappers(self) -> set[int]:
        """The asides that are wrapped around the page's article, or around most of its text.

        Comments, footers and the like may be longer than the article, so they
        count only if no text is left without them.
        """
        held = self.sums(self.weight)
        in_wordy = self.within(lambda e: self.aside[e] == 2)
        barred = any(self.weight(b) and not in_wordy[b.element] for b in self.blocks)
        found = {e for e, aside in enumerate(self.aside) if aside and held[e] > held[0] / 2 and not (barred and aside == 2)}
        articles = [e for e, tag in enumerate(self.tags) if tag == "article" and held[e] and not (barred and in_wordy[e])]
        in_aside = self.within(lambda e: self.aside[e] > 0)
        inner = [e for e, tag in enumerate(self.tags) if tag == "main"]
        if articles and all(in_aside[e] for e in articles):
            inner.append(max(articles, key=held.__getitem__))
        seen = {0}
        for e in inner:
            while e not in seen:
                seen.add(e)
                e = self.around[e]
        return found | seen

    def scores(self) -> list[float]:
        """For each element that may be the article's container: its text without links, halved with each level further up."""
        found = [0.0] * len(self.tags)
        for b in self.blocks:
            found[b.element] += self.weight(b)
        for e in range(len(found) - 1, 0, -1):
            leaf = self.tags[e] in PARAGRAPHS or self.tags[e] in HEADINGS
            found[self.around[e]] += found[e] if leaf else found[e] / 2
            found[e] *= 0 if leaf else 2 if self.tags[e] in ("article", "main") else 1
        return found


def _names(attributes: str) -> list[str]:
    names = {re.sub(r"\d+", "", n) for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()}
    return sorted(filter(None, names))


def read_page(text: str) -> Page:
    """The page without what its own markup tells apart: menus, adverts, forms and the like."""
    page, open_, count = Page(), [0], Counter()
    pieces: list[str] = []
    linked, in_link, at, last = 0, False, 0, text.rfind(">")

    def block() -> None:
        nonlocal linked
        words = WHITE.sub(" ", html.unescape("".join(pieces))).strip()
        if words:
            page.blocks.append(Block(words, open_[-1], linked))
        pieces.clear()
        linked = 0

    def close() -> None:
        count[page.tags[open_.pop()]] -= 1

    while True:
        token = TOKEN.search(text, at) if at <= last or text.find("<!", at) >= 0 else None
        piece = text[at:token.start() if token else len(text)]
        pieces.append(piece)
        linked += len(WHITE.sub(" ", html.unescape(piece))) if in_link else 0
        if not token:
            block()
            break
        at, tag = token.end(), (token[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not token[1]:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(text, at)
            at = end.end() if end else len(text)
        elif tag in INLINE:
            in_link = not token[1] if tag == "a" else in_link
        elif tag == "br" or tag == "hr":
            pieces.append(" ")
        elif tag not in VOID:
            block()
            in_link = False
            if token[1]:
                while count[tag]:
                    closed = page.tags[open_[-1]]
                    close()
                    if closed == tag:
                        break
                continue
            top = page.tags[open_[-1]]
            if top == "p" or top in ENDS.get(tag, ()):
                close()
            open_.append(page.add(tag, token[3], open_[-1], count["article"] > 0))
            count[tag] += 1
    if any(page.aside):
        wrappers = page.wrappers()
        page.leave_out(lambda e: page.aside[e] > 0 and e not in wrappers)
    return page


def ballots(page: Page) -> dict[str, tuple]:
    """For each path with text: its share of the page's vote, a digest of its text, its length, link text, and whether it occurs several times."""
    scores, digests = page.scores(), page.sums(lambda b: xxhash.xxh64_intdigest(b.text) >> 16)
    lengths, linked = page.sums(lambda b: len(b.text)), page.sums(lambda b: b.linked)
    found: dict[str, tuple] = {}
    total = sum(scores[1:]) or 1
    for e, length in enumerate(lengths):
        if length and page.tags[e] not in PARAGRAPHS and page.tags[e] not in HEADINGS:
            path = page.path(e)
            points, digest, before, links, times = found.get(path, (0, 0, 0, 0, 0))
            found[path] = points + (scores[e] / total if e else 0), digest + digests[e], before + length, links + linked[e], times + 1
    return {path: (p, d % (1 << 62), n, links, int(times > 1 and path.rpartition(">")[2].partition(".")[0] in ITEMS))
            for path, (p, d, n, links, times) in found.items()}


def host_paths(pages: DataFrame) -> DataFrame:
    """``(host, article, repeated, beside)``: what the pages of each host agree on, for ``pages(host, html)``.

    ``article`` is the path with most votes among those in neither list.  ``repeated`` lists paths whose
    text is the same on many pages, ``beside`` those that hold links or
    several items a page and so are left out beside the article.  Only paths
    on at least a tenth of the host's pages are listed, so lists stay short.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host.as_py(), path, *vote) for host, page in zip(batch.column(0), batch.column(1)) for path, vote in ballots(read_page(page.as_py() or "")).items()]
            columns = list(zip(*rows)) or [()] * len(VOTE)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, VOTE.values())], list(VOTE))

    votes = pages.select("host", "html").mapInArrow(run, "host string, path string, points double, digest long, length long, linked long, several int")
    sums = ["points", "length", "linked", "several"]
    texts = votes.groupBy("host", "path", "digest").agg(F.count("*").alias("pages"), *(F.sum(c).alias(c) for c in sums))
    paths = staged(texts.groupBy("host", "path").agg(F.sum("pages").alias("pages"), F.count("*").alias("texts"), *(F.sum(c).alias(c) for c in sums)), "page-paths")
    whole = paths.where("path = ''").select("host", F.col("pages").alias("all_pages"), F.col("texts").alias("all_texts"))
    common = paths.where("path != ''").join(whole, "host").where("10 * pages >= all_pages").withColumns({
        "is_repeated": F.expr(f"pages >= {ENOUGH} and 2 * texts <= least(pages, all_texts)"),
        "is_beside": F.expr(f"pages >= {ENOUGH} and (2 * linked > length or 2 * several > pages)")})
    return common.groupBy("host").agg(
        F.max(F.when(~F.col("is_repeated") & ~F.col("is_beside"), F.struct(F.round("points", 9), "path")))["path"].alias("article"),
        F.collect_list(F.when(F.col("is_repeated"), F.col("path"))).alias("repeated"), F.collect_list(F.when(F.col("is_beside"), F.col("path"))).alias("beside"))


VOTE = {"host": pa.string(), "path": pa.string(), "points": pa.float64(), "digest": pa.int64(), "length": pa.int64(), "linked": pa.int64(), "several": pa.int32()}


def main_text(text: str | None, article: str | None = None, repeated: Collection[str] = (), beside: Collection[str] = ()) -> str:
    """The page's text without what its markup, or the agreement of its host, tells apart.

    The article's container is the one at the host's ``article`` path, or the
    page's own best one if it has none.  Elements at ``repeated`` paths are left out
    anywhere, those at ``beside`` paths outside the container; never one that
    holds the container.  From there the article grows to the lowest element
    that holds nearly all text.  All in it is kept; elsewhere, lists of links are left out.
    """
    page = read_page(text or "")
    held, scores = page.sums(page.weight), page.scores()
    if not held[0]:
        return " ".join(b.text for b in page.blocks)
    chosen = {e for e in range(1, len(held)) if held[e] and page.path(e) == article} or {max(range(len(held)), key=scores.__getitem__)}
    inside, holds = page.within(chosen.__contains__), [e in chosen for e in range(len(held))]
    for e in range(len(held) - 1, 0, -1):
        holds[page.around[e]] |= holds[e]
    if repeated or beside:
        page.leave_out(lambda e: not holds[e] and (page.path(e) in repeated or not inside[e] and page.path(e) in beside))
        held = page.sums(page.weight)
    holder = max(chosen, key=held.__getitem__)
    while holder and held[holder] < NEARLY_ALL * held[0]:
        holder = page.around[holder]
    # Text right in the body stands beside the article, not in it.
    held_in = page.within(lambda e: e == holder) if page.tags[holder] not in ("", "html", "body") or holder in chosen else page.within(chosen.__contains__)
    return " ".join(b.text for b in page.blocks if held_in[b.element] or page.tags[b.element] in PROSE or 2 * b.linked <= len(b.text))


def extract(pages: DataFrame) -> DataFrame:
    """``pages(url, html, ...)`` with ``text`` and ``n_chars`` in place of ``html``.

    Null pages give an empty text.  Pages without a url agree among themselves.
    Columns named ``text`` or ``n_chars`` are replaced.
    """
    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    page_host, host, agreed = (unused_name(pages, name) for name in ("page_host", "host", "agreed"))
    hosted = pages.select(*kept, F.col("html").cast("string"), F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/?#]*)", 1)).alias(page_host))
    paths = staged(host_paths(hosted.select(F.col(page_host).alias("host"), "html")), "host-paths").select(
        F.col("host").alias(host), F.struct("article", "repeated", "beside").alias(agreed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), **(paths.as_py() or {})) for page, paths in zip(batch.column(len(kept)), batch.column(len(kept) + 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                                             [*kept, "text", "n_chars"])

    known = hosted.join(paths, F.col(page_host) == F.col(host), "left").select(*kept, "html", agreed)
    return known.mapInArrow(run, known.select(*kept, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, root, "pages").select("page_id", "url", "html"))
