"""Main text of web pages by the ratios of their tag paths.

Text lies at the end of a path of tags from the root. Paths of an article carry much text and punctuation outside
links for each of their nodes, those of menus and notices little. The logarithms of the ratios are smoothed along
the page, and a threshold between the two groups of scores tells which blocks are the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.sources.tables import read_table

#: Elements that never hold text of an article.
NO_CONTENT = frozenset("""
aside audio button canvas datalist dialog embed footer head header iframe input label menu nav noscript object
script select style svg template textarea title video
""".split())
#: Words that make up a class, id or role of what stands around an article, alone or with words of ``PLACES``.
AROUND = frozenset("""
ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice
notices pager pagination popup promo promoted promotion related replies reply respond search share sharing sidebar
signup skip social sponsor sponsored subscribe subscription toolbar widget
""".split())
PLACES = frozenset("""
area bar block bottom box buttons container content global inner item items left links list main outer page post posts
primary right secondary section site top wrap wrapper
""".split())
#: Shares of the page's text from which an element stays although it is named as beside the article or is a form,
#: and although it holds comments or is hidden; such an element then wraps the page.
MOST, NEARLY_ALL = 0.5, 0.9
#: Elements that are never left out for their name.
OWN = frozenset("html body article main h1 h2 h3 h4 h5 h6 p".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Score from which a block is text on any page, and in a marked article; blocks beside a marked article lose twice the first.
ENOUGH, MARKED_ENOUGH = 3.0, 1.0
#: Elements within a line of text; all others start a new block.
INLINE = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span
strike strong sub sup time tt u var wbr
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when one of the named kind starts beside them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "option": {"option"}}
_MARKED = frozenset(("article", "main"))
_LISTS = frozenset(("ul", "ol", "dl", "table"))

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_MAY_HIDE = re.compile(r"hidden|display\s*:\s*none", re.I)
_NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
#: Names of readers' comments, such as ``commentlist``, but not ``commentary`` or ``commentator``.
_COMMENTS = re.compile(r"comment(?!a(?:ry|ri|to)|ing)|disqus")
_RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "textarea", "title", "noscript", "iframe")}
_POINTS = re.compile(r"[.,;:!?…。，、！？]")


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    free: int  # characters outside links
    doubtful: tuple[tuple[int, float], ...]  # number of each open element that may not belong, and the share from which it stays


def _hidden(attributes: str) -> bool:
    """Whether an element is not shown; the word in a class or other value says nothing."""
    if not _MAY_HIDE.search(attributes):
        return False
    values = {name.lower(): "".join(value).lower() for name, *value in _ATTRIBUTE.findall(attributes)}
    return "hidden" in values or values.get("aria-hidden") == "true" or bool(_NOT_SHOWN.search(values.get("style", "")))


def _stays_from(tag: str, attributes: str) -> float:
    """Share of the page's text that an element must hold to stay; 0 if nothing speaks against it.

    A whole class, id or role must name what stands around an article; comments are known by part of a name.
    """
    if tag in ("html", "body"):
        return 0
    if _hidden(attributes):
        return NEARLY_ALL
    if tag in OWN:
        return 0
    names = [name for found in _NAMES.findall(attributes) for name in "".join(found).lower().split()]
    if any(map(_COMMENTS.search, names)):
        return NEARLY_ALL
    words = [re.findall(r"[a-z]+", name) for name in names]
    around = any(not AROUND.isdisjoint(w) and AROUND.union(PLACES).issuperset(w) for w in words)
    return MOST if around or tag == "form" else 0


def text_blocks(page: str) -> list[Block]:
    """The blocks of text in page order, but for elements that never belong to an article.

    Of an article's own header, the headings count.
    """
    stack: list[tuple[str, bool, tuple | None]] = []  # open block elements, whether their text counts, what makes them doubtful
    out: list[Block] = []
    text: list[str] = []
    linked, link, number = 0, -1, 0  # characters in links; blocks open where the link began, or -1; doubtful elements so far

    def flush() -> None:
        nonlocal linked
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block:
            out.append(Block(tuple(t for t, _, _ in stack), block, max(0, len(block) - linked), tuple(d for _, _, d in stack if d)))
        linked = 0

    at, muted = 0, 0  # muted: open inline elements that do not count
    while True:
        found = _MARKUP.search(page, at)
        if not muted and (not stack or stack[-1][1]):
            text.append(page[at:found.start() if found else len(page)])
            if link >= 0:
                linked += len(" ".join(text[-1].split())) + 1
        if not found:
            flush()
            return out
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if not closing and tag in _RAW:
            end = _RAW[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "a":
            link = len(stack) if not closing and "href" in attributes.lower() else -1
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif closing:
                muted = max(0, muted - 1)
            elif tag not in VOID and (muted or _hidden(attributes)):
                muted += 1
            continue
        flush()
        muted = 0
        if closing:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
            if len(stack) < link:
                link = -1
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in _LISTS:
                break
            if tag in ENDED_BY.get(stack[k][0], ()):
                del stack[k:]
                break
        if tag not in VOID:
            counts = (not stack or stack[-1][1] or tag in HEADINGS and _in_own_header(stack)) and tag not in NO_CONTENT
            share = _stays_from(tag, attributes) if counts else 0
            number += share > 0
            stack.append((tag, counts, (number, share) if share else None))


def _in_own_header(stack: list[tuple]) -> bool:
    """Whether the only open element whose text does not count is the header of an article."""
    mute = next(k for k, (_, counts, _) in enumerate(stack) if not counts)
    return stack[mute][0] == "header" and "article" in [t for t, _, _ in stack[:mute]] and NO_CONTENT.isdisjoint(t for t, _, _ in stack[mute + 1:])


def without_doubtful(blocks: list[Block]) -> list[Block]:
    """``blocks`` without doubtful elements, unless one holds so much of the page's text that it wraps the page."""
    held = np.bincount([n for b in blocks for n, _ in b.doubtful] or [0], [b.free for b in blocks for _ in b.doubtful] or [0])
    whole = sum(b.free for b in blocks)
    return [b for b in blocks if all(held[n] >= share * whole > 0 for n, share in b.doubtful)]


def path_scores(blocks: list[Block]) -> np.ndarray:
    """Score of each block: logarithms of text and punctuation outside links per node of its path, smoothed over its neighbours.

    A block with more than its path has on average counts by its own; a heading counts as what follows it.
    """
    order: dict[tuple[str, ...], int] = {}
    path = np.array([order.setdefault(b.path, len(order)) for b in blocks])
    nodes = np.bincount(path)
    free = np.array([b.free for b in blocks], float)
    points = np.array([len(_POINTS.findall(b.text)) * b.free / len(b.text) for b in blocks])
    ratio = sum(np.log1p(np.maximum(x, (np.bincount(path, x) / nodes)[path])) for x in (free, points))
    near = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    scores = np.convolve(ratio, near)[2:-2] / np.convolve(np.ones(len(blocks)), near)[2:-2]
    scores[ratio == 0] = 0  # a path of nothing but links gains nothing from the text beside it
    for k in range(len(blocks) - 2, -1, -1):
        if not HEADINGS.isdisjoint(blocks[k].path[-1:]):
            scores[k] = max(scores[k], scores[k + 1])
    marked = np.array([not _MARKED.isdisjoint(b.path) for b in blocks])
    return np.maximum(scores + np.where(marked, ENOUGH - MARKED_ENOUGH, -2 * ENOUGH), 0) if marked.any() else scores


def threshold(scores: np.ndarray) -> float:
    """The least score of the upper of two groups that differ most, ``ENOUGH`` at most."""
    ranked = np.sort(scores)
    below = np.arange(1, len(ranked))
    total = np.cumsum(ranked)
    apart = below * below[::-1] * (total[:-1] / below - (total[-1] - total[:-1]) / below[::-1]) ** 2
    return min(ENOUGH, ranked[int(apart.argmax()) + 1]) if len(below) else 0.0


def main_text(page: str | None) -> str:
    """The article of an HTML page, its blocks on lines of their own; empty if the page has none."""
    blocks = without_doubtful(text_blocks(page or ""))
    if not blocks:
        return ""
    scores = path_scores(blocks)
    chosen = (scores >= threshold(scores)) & (scores > 0)
    # Short text beside chosen blocks and in the same element, such as a list or table, belongs to them; links do not.
    for order in (range(len(blocks)), reversed(range(len(blocks)))):
        around = None
        for k in order:
            path, text, free, _ = blocks[k]
            if not chosen[k] and around is not None and scores[k] > 0 and 2 * free > len(text):
                chosen[k] = len(path) > len(around) and path[:len(around)] == around
            elif chosen[k]:
                around = path if path and path[-1] in _MARKED else path[:-1]
            if not chosen[k]:
                around = None
    return "\n".join(b.text for b, c in zip(blocks, chosen) if c)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages``; null and empty pages have the empty text."""
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
