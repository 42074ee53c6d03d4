"""Main text of web pages, with boilerplate found in a site's style tree.

The pages of a host share templates.  Laying their element trees over each other
gives the site's style tree: for each place in the template, how the presentation
and the text there differ between pages.  Text that varies from page to page is
content; text that most pages repeat in one presentation has low entropy and
marks a branch as boilerplate, inside ``article`` and ``main`` elements too.  What
markup names outright (menus, forms, adverts, comments...) is dropped without
statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdata.llm.common import stored
from corpdata.llm.urls import host_of
from corpdata.sources.tables import read_table

RAW = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "title", "object", "canvas", "math"}
"""Elements whose content is skipped up to their end tag."""
DROPPED = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
          "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
          "th", "thead", "tr", "ul"}
"""Elements that start a new text block; all others are part of the block around them."""
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
          "tr": {"tr", "td", "th"}, "option": {"option"}}
"""Open elements that a start tag ends, besides an open ``p`` for every block."""
SCOPES = {"ul", "ol", "dl", "table", "select", "article", "section", "div", "body", "main"}

NOISE_WORDS = {
    "ad", "ads", "adv", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disclaimer", "footer", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "related", "replies", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "topbar", "widget"}
"""Words in a class, id or role that name something other than the article."""
LAYOUT_WORDS = {"has", "with", "no", "without", "main", "content", "page", "wrapper", "layout", "container"}
"""Words that show that a class describes a layout, not a part."""

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                 r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

LOW_IMPORTANCE = 0.3
STYLE_SHARE = 0.1
"""Weight of the presentation's entropy beside the content's."""
LEAST_PAGES = 3


@dataclass
class Block:
    """A run of text: its place in the style tree and the inline elements in it."""

    text: str
    node: int
    style: str


def blocks(html: str | None) -> list[Block]:
    """The page's text blocks in order, without what its markup names as something else."""
    out: list[Block] = []
    if not html:
        return out
    # an open element: tag, place in the style tree, dropped, in the main part
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    text: list[str] = []
    inline: list[str] = []
    at = 0

    def flush() -> None:
        if text:
            joined = " ".join(unescape("".join(text)).split())
            if joined:
                node = next(e for e in reversed(stack) if e[0] in BLOCKS or not e[0])[1]
                out.append(Block(joined, node, " ".join(inline)))
            text.clear()
        inline.clear()

    def close(depth: int) -> None:
        if any(e[0] in BLOCKS for e in stack[depth:]):
            flush()
        del stack[depth:]

    while m := TAG.search(html, at):
        if m.start() > at and not stack[-1][2]:
            text.append(html[at:m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if m[1] or m[4]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                close(depth)
            elif tag == "p":
                flush()
            continue
        attributes = m[3] or m[6] or ""
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            if tag == "hr":
                flush()
            elif tag == "br" and not stack[-1][2]:
                text.append(" ")
            continue
        ends = CLOSES.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
        if ends:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ends:
                    close(i)
                    break
                if stack[i][0] in SCOPES:
                    break
        if tag in BLOCKS:
            flush()
        elif not stack[-1][2]:
            inline.append(tag)
        _, parent, dropped, main = stack[-1]
        names = " ".join(next(filter(None, x), "") for x in NAMES.findall(attributes)).lower() if attributes else ""
        found = set(re.split(r"[^a-z]+", names)) if names else set()
        noise = tag in DROPPED or tag == "header" and not main or (
            tag not in ("html", "body", "main") and bool(found & NOISE_WORDS) and not found & LAYOUT_WORDS)
        if tag in BLOCKS:
            parent = _place(parent, tag, names)
        stack.append((tag, parent, dropped or noise, main or tag in ("article", "main")))
    if at < len(html) and not stack[-1][2]:
        text.append(html[at:])
    flush()
    return out


def _place(parent: int, tag: str, names: str) -> int:
    """A child's place in the style tree; numbers in class names are passed over."""
    return xxhash.xxh64_intdigest(f"{tag} {re.sub('[0-9]+', '', names)}", parent) >> 1


def main_text(html: str | None, noise: set[int] = frozenset()) -> str:
    """The page's blocks but those at the places in ``noise``, joined by empty lines."""
    return "\n\n".join(b.text for b in blocks(html) if b.node not in noise)


def page_blocks(pages: DataFrame) -> DataFrame:
    """``id, url, host, page, nodes, texts, styles``: the blocks of pages given as ``id, url, host, html``.

    ``page`` is equal for pages with equal blocks.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(html.as_py()) for html in batch.column(3)]
            page = [xxhash.xxh64_intdigest("\n".join(f"{b.node} {b.text}" for b in f).encode("utf-8", "replace")) >> 1 for f in found]
            yield pa.record_batch(
                [*batch.columns[:3], pa.array(page, pa.int64()), pa.array([[b.node for b in f] for f in found], pa.list_(pa.int64())),
                 *(pa.array([[getattr(b, x) for b in f] for f in found], pa.list_(pa.string())) for x in ("text", "style"))],
                ["id", "url", "host", "page", "nodes", "texts", "styles"])

    return pages.select("id", "url", "host", "html").mapInArrow(
        parse, f"id {pages.schema['id'].dataType.simpleString()}, url string, host string, page long, "
               "nodes array<long>, texts array<string>, styles array<string>")


def site_noise(parsed: DataFrame) -> DataFrame:
    """Per host, the places of its style tree that hold boilerplate: ``host, noise`` (a list of places).

    ``parsed`` is as :func:`page_blocks` gives it.  A place's importance is the
    entropy of its texts over the pages that have the place, with a small share
    for how its presentation varies; how many other pages the host has doesn't
    matter.  Pages with equal blocks count once.  A place must recur on three pages.
    """
    block = F.explode(F.arrays_zip("nodes", F.transform("texts", lambda t: F.xxhash64(t)).alias("texts"), "styles"))
    found = (parsed.where("host is not null").select("host", "page", block.alias("b"))
             .select("host", "page", F.col("b.nodes").alias("node"), F.col("b.texts").alias("text"), F.col("b.styles").alias("style"))
             .distinct())
    sizes = (found.groupBy("host", "node", "page").agg(F.lit(1).alias("one")).groupBy("host", "node")
             .agg(F.sum("one").alias("pages")).where(F.col("pages") >= LEAST_PAGES))

    def repeated(value: str) -> DataFrame:
        # of the pages on which each value stands
        return (found.groupBy("host", "node", value, "page").agg(F.lit(1).alias("one"))
                .groupBy("host", "node", value).agg(F.sum("one").alias("n"))
                .groupBy("host", "node").agg((F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias(f"same_{value}")))

    importance = 1 - ((1 - STYLE_SHARE) * F.col("same_text") + STYLE_SHARE * F.col("same_style")) / F.log("pages")
    return (sizes.join(repeated("text"), ["host", "node"]).join(repeated("style"), ["host", "node"])
            .where(importance < LOW_IMPORTANCE).groupBy("host").agg(F.collect_set("node").alias("noise")))


def extract_text(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Each page's id, url, main text and its length in code points.

    Null, empty and purely technical pages have an empty text.
    """
    parsed = stored(page_blocks(pages.select(
        F.col(id_col).alias("id"), F.col("url").cast("string"), host_of(F.col("url")).alias("host"), "html")), "page-blocks")
    # stored, so that its size is known and pages needn't be moved to join it
    noise = stored(site_noise(parsed), "site-noise")
    kept = F.filter("texts", lambda _, i: ~F.array_contains(F.coalesce("noise", F.array().cast("array<bigint>")), F.get("nodes", i)))
    return (parsed.join(noise, "host", "left").select(F.col("id").alias(id_col), "url", F.array_join(kept, "\n\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
