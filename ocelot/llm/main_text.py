"""Main text of web pages by line-block distribution.

The markup is turned into lines, one for each block of text. Elements that are
boilerplate by their kind or by a whole role, class or id (menus, headers, footers,
sidebars, notices, adverts, forms, reader comments) leave a gap of empty lines,
unless they hold an article. Words for a place or a box count for nothing, so an ad-container
is an advert. A name that only contains such a word, as has-sidebar
or search-results do, drops nothing: the element is set apart by gaps, and the
lengths of its text decide. Over the lines runs a window that sums their text lengths: where the sum surges from
nothing a stretch of text begins, and where it dives to nothing it ends. Within
the page's article all stretches are kept. A page that marks no article keeps
its longest stretch, all others in the element around it or in elements of the same
look beside that, and those that are mostly running text.

A null or empty page has the text ''. Unclosed elements end with the block
that follows. Repeated pages are extracted each for itself; extra columns are
ignored.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3

#: a tag whose quotation marks pair up; its parts are never read twice, so the time is linear
TAG = re.compile(r"""<(/?)([a-z][a-z0-9:-]*+)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>""", re.I)
#: a tag that ends with the next >, whatever its quotation marks
PLAIN_TAG = re.compile(r"<(/?)([a-z][a-z0-9:-]*+)([^>]*+)>", re.I)
#: elements without text of their own, and what ends them
HIDDEN = {name: re.compile(rf"</{name}\s*+>", re.I) for name in "script style title noscript template textarea iframe svg object".split()}
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: lines, lists and tables, which a text's container holds
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure table thead tbody tfoot tr".split())
BOILERPLATE = set("nav header footer aside form button select menu dialog".split())
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar "
    "header masthead footer contentinfo sidebar complementary widget related recommended "
    "notice notices cookie cookies consent gdpr banner alert popup modal newsletter subscribe subscription "
    "comment comments disqus respond replies share sharing social login signup search".split()
)
#: words that say nothing of what an element holds, as in ad-container or page-footer
NEUTRAL_NAMES = set("area bar block body bottom box btn button buttons col column container content group inner item items left link links list main outer page panel posts right row section site top widgets wrap wrapper".split())
#: an article's own header holds its title
KEPT_IN_ARTICLE = {"header"}
ARTICLE = {"article", "main"}
#: articles within these are comments, not the page's text
COMMENTS = {"comment", "comments", "disqus", "respond", "replies"}
#: their ids are made from their texts
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


def _words(value: str) -> set[str]:
    return set(re.split(r"[^a-z]+", value.lower())) - {""}


def _is_comment(attributes: str) -> bool:
    """Whether an article is a reader's comment; comments-open and the like say something else."""
    return any("comment" in _words(value) for _, value in NAMED.findall(attributes))


def _boilerplate(name: str, attributes: str, in_article: bool) -> tuple[set[str], bool]:
    """What names an element as boilerplate, and whether some value does so only in part, as in has-sidebar."""
    if name in ARTICLE or name in ("html", "body"):
        return ({"comment"} if name == "article" and _is_comment(attributes) else set()), False
    names, partly = {name} & BOILERPLATE, False
    for kind, value in NAMED.findall(attributes) if attributes else ():
        if kind.lower() == "id" and name in HEADINGS:
            continue
        words = _words(value) - NEUTRAL_NAMES
        if words and words <= BOILERPLATE_NAMES:
            names |= words
        elif words & BOILERPLATE_NAMES:
            partly = True
    return names - KEPT_IN_ARTICLE if in_article else names, partly


class Token(NamedTuple):
    """Markup from ``start`` to ``end``: a tag, or with an empty name a comment, a declaration or a hidden element."""

    start: int
    end: int
    closing: bool = False
    name: str = ""
    attributes: str = ""


def page_tokens(html: str) -> list[Token]:
    """The markup of a page in order; a < that begins none is text.

    A hidden element or a comment that is never closed runs to the end. Where
    quotation marks leave a tag open to the end of the page, they are ignored from there on.
    """
    tokens, at, last, tag = [], 0, html.rfind(">"), TAG
    while (start := html.find("<", at)) >= 0:
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = len(html) if end < 0 else end + 3
            tokens.append(Token(start, at))
        elif start > last:
            break
        elif found := tag.match(html, start):
            at, name = found.end(), found[2].lower()
            if name in HIDDEN and not found[1]:
                end = HIDDEN[name].search(html, at)
                at = end.end() if end else len(html)
                tokens.append(Token(start, at))
            else:
                tokens.append(Token(start, at, bool(found[1]), name, found[3]))
        elif tag is TAG and PLAIN_TAG.match(html, start):
            tag, at = PLAIN_TAG, start
        elif html[start + 1] in "!?/":
            at = html.find(">", start) + 1
            tokens.append(Token(start, at))
        else:
            at = start + 1
    return tokens


class Block(NamedTuple):
    """An element that holds lines: its tokens from ``first`` to ``last``, what its start tag says, and the block around it."""

    first: int
    last: int
    name: str
    attributes: str
    around: Block | None


def page_lines(html: str) -> tuple[list[str], list[bool], list[Block]]:
    """The lines of a page, with gaps for what is left out, whether each stands in an article, and the innermost block of each."""
    tokens = page_tokens(html)
    closes, opened = {}, {}
    for k, token in enumerate(tokens):
        if name := token.name:
            if not token.closing:
                opened.setdefault(name, []).append(k)
            elif opened.get(name):
                closes[opened[name].pop()] = k
    articles = [k for k, token in enumerate(tokens) if token.name in ARTICLE and not token.closing and not _is_comment(token.attributes)]
    lines, inside, blocks, parts = [], [], [], []
    block = Block(-1, len(tokens) + 1, "body", "", None)
    gap_ends: set[int] = set()
    article_ends: list[int] = []

    def end_line(gap: int = 0) -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        for line in ([text] if text else []) + [""] * gap:
            lines.append(line)
            inside.append(bool(article_ends))
            blocks.append(block)

    at = k = 0
    while k < len(tokens):
        token = tokens[k]
        parts.append(html[at : token.start])
        at, name = token.end, token.name
        if name and not token.closing:
            names, partly = _boilerplate(name, token.attributes, bool(article_ends))
            if names and (names & COMMENTS or bisect(articles, closes.get(k, k)) == bisect(articles, k)):
                end = None if name == "p" else closes.get(k)
                if end is None:
                    end = next((j for j in range(k + 1, len(tokens)) if tokens[j].name and tokens[j].name not in INLINE), len(tokens)) - 1
                    at = tokens[end + 1].start if end + 1 < len(tokens) else len(html)
                else:
                    at = tokens[end].end
                if name in INLINE:
                    parts.append(" ")
                else:
                    end_line(WINDOW)
                k = end + 1
                continue
            if partly and name not in INLINE and k in closes:
                end_line(WINDOW)
                gap_ends.add(closes[k])
            if name in ARTICLE:
                end_line()
                article_ends.append(closes.get(k, len(tokens)))
        if name == "br":
            parts.append(" ")
        elif name and name not in INLINE:
            end_line(WINDOW if k in gap_ends else 0)
        if name not in INLINE and not token.closing and k in closes:
            block = Block(k, closes[k], name, token.attributes, block)
        while block.around and k >= block.last:
            block = block.around
        while article_ends and k >= article_ends[-1]:
            article_ends.pop()
        k += 1
    parts.append(html[at:])
    end_line()
    return lines, inside, blocks


def stretches(lengths: list[int], window: int = WINDOW) -> list[tuple[int, int]]:
    """(first, last + 1) of each stretch of lines between a surge and the next dive of the window sums."""
    sums = [0, *accumulate(lengths)]
    found, begin = [], None
    for k in range(len(lengths)):
        ahead = sums[min(k + window, len(lengths))] - sums[k]
        if begin is None and lengths[k]:
            begin = k
        elif begin is not None and not ahead:
            found.append((begin, k))
            begin = None
    return found + [(begin, len(lengths))] * (begin is not None)


def _container(blocks: list[Block]) -> Block:
    """The element around all these lines that is not itself a line, a list or a table."""
    first, last = min(b.first for b in blocks), max(b.first for b in blocks)
    found = blocks[0]
    while found.around and (found.first > first or found.last < last or found.name in TEXT_BLOCKS):
        found = found.around
    return found


def _look(block: Block) -> tuple[str, str]:
    """What elements of the same look share: their class, or without one all attributes."""
    classes = [value.strip("\"'") for kind, value in NAMED.findall(block.attributes) if kind.lower() == "class"]
    return block.name, classes[0] if classes else block.attributes.strip()


def main_stretches(lines: list[str], blocks: list[Block]) -> list[tuple[int, int]]:
    """The longest stretch, those in the same container or one of the same look beside it, and running text."""
    found = [(s, [k for k in range(*s) if lines[k]]) for s in stretches([len(line) for line in lines])]
    if not found:
        return []
    size = {s: sum(len(lines[k]) for k in own) for s, own in found}
    longest, own = max(found, key=lambda one: size[one[0]])
    container = _container([blocks[k] for k in own])
    every: dict[int, Block] = {}
    for block in blocks:
        while block and block.first not in every:
            every[block.first] = block
            block = block.around
    alike = sorted((b.first, b.last) for b in every.values() if b is container or b.around is container.around and b.name != "td" and _look(b) == _look(container))

    def belongs(block: Block) -> bool:
        at = bisect(alike, (block.first, block.last + 1)) - 1
        return at >= 0 and block.first < alike[at][1]

    return [s for s, own in found if size[s] == size[longest] or size[s] >= 80 * len(own) or any(belongs(blocks[k]) for k in own)]


def main_text(html: str | None) -> str:
    """The blocks of the main text, joined by empty lines."""
    lines, inside, blocks = page_lines(html or "")
    if any(line and kept for line, kept in zip(lines, inside, strict=True)):
        lines = [line if kept else "" for line, kept in zip(lines, inside, strict=True)]
        kept = stretches([len(line) for line in lines])
    else:
        kept = main_stretches(lines, blocks)
    return "\n\n".join(line for s in kept for line in lines[slice(*s)] if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text and n_chars, its code points."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return pages.mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
