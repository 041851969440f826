"""The main text of web pages, without their site's recurring template.

Pages are parsed into a tree of elements. What a page always holds apart from its article is
dropped by element and by name: scripts, styles, menus, headers, footers, sidebars, notices,
adverts, forms and comments. Then the subtree of each remaining container is hashed, and the pages
of each host that hold it are counted in Spark; subtrees that recur across many pages of their
host are site template and go too. A heading, cell or list item that recurs beside a page's own
text is part of that text.

Only hashes are stored and shuffled. Each page is parsed twice instead, once to hash it and once to
give its text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.scratch import Scratch
from tidemark.llm.words import text_slices

#: A subtree on so many pages of a host, and on this share of them at least, is template.
TEMPLATE_PAGES, TEMPLATE_SHARE = 10, 0.2
#: Up to so many template subtrees are sent to all tasks, 8 bytes each; more are joined to the pages.
MOST_SENT = 4 << 20
#: Declared articles with less than this share of a page's text are teasers beside its main text.
ARTICLE_SHARE = 1 / 3

RAW = frozenset("script style textarea title iframe noscript template xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
DROPPED = RAW | frozenset("head nav header footer aside menu button select svg math object canvas audio video dialog".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold a part of a text, not a part of a page.
PARTS = frozenset("h1 h2 h3 h4 h5 h6 p li td th tr dt dd caption figcaption legend tbody thead tfoot blockquote pre address summary".split())
#: Whole class names, ids and roles of the parts of a page other than its article.
BESIDE = re.compile(
    r"(?i)(?:\w+[-_]comments?|(?:site|user|reader|page)[-_])?(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|nav|navbar|navigation|menu|breadcrumbs?|sidebar|"
    r"header|masthead|footer|comments?|disqus|replies|respond|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|pagination|pager|"
    r"complementary|contentinfo)(?:[-_](?:area|banner|bar|block|box|container|form|links|list|posts|message|notice|overlay|section|slot|thread|unit|widget|wrapper))?"
)
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)", re.S)
NAMED = re.compile(r"""(?i)\b(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
SPACE = re.compile(r"\s+")
#: Start tags that end an open element of these kinds.
CLOSES = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


#: Whether an element's text is kept, stands beside the article, or is never shown.
KEPT, ASIDE, HIDDEN = range(3)


def _standing(attributes: str, in_article: bool) -> int:
    found = KEPT
    for name, value in NAMED.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"(?i)display\s*:\s*none", value):
            return HIDDEN
        if name in ("class", "id", "role") and any(BESIDE.fullmatch(x) and not (in_article and x.lower() == "header") for x in value.split()):
            found = ASIDE
    return found


@dataclass
class Block:
    """A run of text without markup: the elements around it, and whether an article is one."""

    text: str
    holders: tuple[int, ...]
    article: bool
    wrapped: bool  # whether the article stands in a part that is otherwise dropped
    form: bool  # whether a form that doesn't wrap the article holds it
    part: bool  # whether it is a heading, cell, item or the like


def page_blocks(page: str) -> list[Block]:
    """The page's blocks of text in page order, without those of its named side parts.

    An article in such a part is kept if the page has no other: the part then wraps the page. So
    are forms that hold most of the page's text."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, int, bool]] = []  # name, number, standing, whether in a wrapped article
    run: list[str] = []
    number = at = 0

    def inside_article() -> bool:
        return any(name in ("article", "main") for name, *_ in stack)

    def end_block() -> None:
        text = SPACE.sub(" ", html.unescape("".join(run))).strip()
        run.clear()
        if text:
            around = [(name, n) for name, n, *_ in stack if name not in INLINE]
            form = next((name == "form" for name, _ in reversed(around) if name in ("form", "article", "main")), False)
            holders = tuple(n for name, n in around if name not in PARTS)
            blocks.append(Block(text, holders, inside_article(), bool(stack and stack[-1][3]), form, bool(around) and around[-1][0] in PARTS - {"p"}))

    while at < len(page):
        found = TOKEN.search(page, at)
        text = page[at : found.start()] if found else page[at:]
        if text and not (stack and stack[-1][2] != KEPT):
            run.append(text)
        if not found:
            break
        at = found.end()
        closing, name, attributes = found.groups()
        if not name:
            continue
        name = name.lower()
        if name not in INLINE:
            end_block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name in RAW:
            over = re.compile(rf"(?i)</{re.escape(name)}\s*>").search(page, at)
            at = over.end() if over else len(page)
        elif name not in VOID:
            if stack and stack[-1][0] in CLOSES.get(name, ()):
                stack.pop()
            number += 1
            _, _, around, wrapped = stack[-1] if stack else ("", 0, KEPT, False)
            declared = name in ("article", "main")
            own = KEPT if declared or name in ("html", "body") else _standing(attributes, inside_article())
            if name in DROPPED and not (name == "header" and inside_article()):
                own = max(own, ASIDE)
            if declared and around == ASIDE and not inside_article():
                around, wrapped = KEPT, True
            stack.append((name, number, max(around, own), wrapped))
    end_block()
    if any(b.article and not b.wrapped for b in blocks):
        blocks = [b for b in blocks if not b.wrapped]
    outside = [b for b in blocks if not b.form]
    return outside if 2 * sum(len(b.text) for b in outside) >= sum(len(b.text) for b in blocks) else blocks


def subtree_hashes(blocks: list[Block], host: str) -> dict[int, int]:
    """A hash of the host and the text below each container; one of a lone heading, cell or item
    counts as such a part itself, and has none."""
    below: dict[int, list[Block]] = {}
    for block in blocks:
        for n in block.holders:
            below.setdefault(n, []).append(block)
    return {n: _hash([host, *(b.text for b in held)]) for n, held in below.items() if len(held) > 1 or not held[0].part}


def _hash(texts: list[str]) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(texts).encode("utf-8", "replace")) - (1 << 63)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's container hashes, and a hash of its text."""
    for batch in batches:
        for part in text_slices(batch, "html"):
            found, looks = [], []
            for page, host in zip(part["html"].to_pylist(), part["host"].to_pylist()):
                blocks = page_blocks(page or "")
                found.append(sorted(set(subtree_hashes(blocks, host).values())))
                looks.append(_hash([b.text for b in blocks]))
            columns = [part["host"], part["copy"], pa.array(looks, pa.int64()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "copy", "look", "subtrees"])


def main_text(page: str, host: str, is_template: Callable[[list[int]], Iterable[bool]]) -> str:
    """The page's blocks outside template subtrees; of these, those of a declared article, unless it
    is but a small part."""
    blocks = page_blocks(page)
    hashes = subtree_hashes(blocks, host)
    gone = {n for n, template in zip(hashes, is_template(list(hashes.values()))) if template}
    left = [b for b in blocks if gone.isdisjoint(b.holders)]
    every, article = " ".join(b.text for b in left), " ".join(b.text for b in left if b.article)
    return article if len(article) >= ARTICLE_SHARE * len(every) else every


def extract_text(pages: DataFrame, scratch: Scratch, most_sent: int = MOST_SENT) -> DataFrame:
    """Per row: ``page_id``, ``url`` and ``text``, the main text; empty if there is none.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Character references are decoded, white
    space within a block becomes one space, and blocks are joined in page order by one space.
    Containers that recur on the host's pages are removed. Of what is left, a declared article
    (``article`` or ``main``) is the text, unless it is but a small part. Pages that read alike count as one, so
    copies of an article aren't taken for a template. A null page is empty, pages without a
    valid ``url`` form one host, and repeated rows are each returned.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("url", "html").alias("copy"))
    hashed = pages.select("html", "host", "copy").mapInArrow(_hashed, "host string, copy bigint, look bigint, subtrees array<bigint>")
    hashed = scratch.keep(hashed, "hashes")

    looks = hashed.groupBy("host", "look").agg(F.first("subtrees").alias("subtrees"))
    counts = looks.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(F.count("*").alias("pages"))
    sizes = looks.groupBy("host").agg(F.count("*").alias("all_pages"))
    template = counts.where(F.col("pages") >= TEMPLATE_PAGES).join(sizes, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))
    template = scratch.keep(template.select("subtree"), "template")

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    sent = None
    if template.count() <= most_sent:
        known = np.sort(np.array([r.subtree for r in template.collect()], dtype=np.int64))
        sent = scratch.spark.sparkContext.broadcast(known)
    else:
        held = hashed.select("copy", F.explode("subtrees").alias("subtree")).join(template, "subtree")
        pages = pages.join(held.groupBy("copy").agg(F.collect_set("subtree").alias("gone")), "copy", "left")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                gone = part["gone"].to_pylist() if sent is None else [None] * part.num_rows
                is_template = lambda here: (lambda found: np.isin(found, here or [])) if sent is None else (lambda found: _among(sent.value, found))
                out = [main_text(p or "", h, is_template(g)) for p, h, g in zip(part["html"].to_pylist(), part["host"].to_pylist(), gone)]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(out, pa.string())], ["page_id", "url", "text"])

    return pages.mapInArrow(texts, f"{kinds}, text string")


def _among(known: np.ndarray, found: list[int]) -> np.ndarray:
    """Which of ``found`` are in ``known``, which is sorted."""
    found = np.array(found, dtype=np.int64)
    at = np.searchsorted(known, found)
    return np.append(known, 0)[at] == found if len(known) else np.zeros(len(found), dtype=bool)
