"""Main text of web pages, with a site style tree.

The pages of a host are laid over each other.  Containers at the same place in
the document tree, with the same tags and class names on the way there, form one
node, which has all text that lies in them and in no deeper container.  What
pages have there gives the node's importance, from 0 to 1: the entropy of its
text (content) and of its sequence of elements (presentation) over all pages.
Few pages say little, so the entropy is drawn towards 1 the fewer there are; there
is no number of pages from which on a node is judged.

Tags and names count more than entropy where they say something: an article with
its headings and paragraphs has importance 1, and a menu, an advert, comments and
the like have 0.  From each page the branches of low importance are removed.  No
heading or paragraph of an article goes because it recurs, but a box inside it
may that holds neither and says the same on all pages.
"""

from __future__ import annotations

import html as html_entities
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.common import measured, settle

# The weight of the assumption that a node is important, in pages.
ASSUMED_PAGES = 3
# Below this importance a branch is removed.
LOW = 0.3

# Elements whose content is never read as markup or shown as text.
_RAW = "script|style|textarea|title|template|noscript|iframe|svg|canvas|select|object|math"
# No part reaches past the next "<" unless it is quoted or closed, so that broken markup is read in one pass.
_ATTRIBUTES = r"((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + _RAW + r")\b" + _ATTRIBUTES + r".*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*+)" + _ATTRIBUTES + r"|<[!?/][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
_SPACED = frozenset(("br", "td", "th", "img", "option", "wbr"))
_ALONE = frozenset(("hr",))
_CLOSES_PARAGRAPH = _BLOCKS - {"html", "head", "body"}
# Elements that hold a part of the page; other blocks belong to the container around them.
_CONTAINERS = frozenset("article aside center details dialog div fieldset figure footer form header main menu nav search section".split())
# Blocks that lie directly in the page's body and are a branch of their own.
_LOOSE = frozenset(("dl", "ol", "table", "ul"))
_PROSE = frozenset("blockquote figcaption h1 h2 h3 h4 h5 h6 p pre".split())
_ARTICLE_TAGS = frozenset(("article", "main"))
_ARTICLE_NAMES = frozenset(("article", "main", "content", "post", "entry", "story"))
_SIDE_TAGS = frozenset(("nav", "footer", "aside", "form", "head", "menu", "dialog", "search", "button"))
_SIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer gdpr menu modal nav navbar navigation newsletter notice notices notification outbrain pagination popup promo promoted "
    "related replies reply respond share sharing sidebar social sponsor sponsored subscribe subscription taboola toolbar widget".split()
)


class Block(NamedTuple):
    """A run of text without block elements inside.

    ``node`` is its place in the style tree, 0 for text directly in the page's
    body.  Tags and names tell whether it is in an article, whether it is surely
    a part of its text (``prose``), or whether it is something beside one.
    """

    node: int
    tag: str
    text: str
    article: bool
    prose: bool
    side: bool


class _Element(NamedTuple):
    tag: str
    path: int
    node: int
    article: bool
    prose: bool
    side: bool


def _open(tag: str, attributes: str, above: _Element) -> _Element:
    names = {w for _, a, b, c in _NAMES.findall(attributes) for w in re.split(r"[\s_-]+", (a or b or c).lower()) if w}
    side = tag in _SIDE_TAGS or (tag == "header" and not above.article) or (bool(names & _SIDE_NAMES) and tag not in ("body", "html"))
    article = tag in _ARTICLE_TAGS or (tag in ("div", "section") and bool(names & _ARTICLE_NAMES))
    label = ".".join([tag, *sorted(n for n in names if not any(ch.isdigit() for ch in n))])
    # Hashed, so that a deep tree has no long paths.
    path = xxhash.xxh64_intdigest(label, above.path) >> 1
    node = path if tag in _CONTAINERS or (tag in _LOOSE and not above.node) else above.node
    within = above.article or article
    return _Element(tag, path, node, within, article or within and tag in _PROSE, above.side or side)


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order.

    White space inside a block becomes one space; character references are
    decoded.  Tags that are never closed end with the element around them; a tag
    without its ``>`` is text.  The time taken grows in proportion to the length.
    """
    blocks: list[Block] = []
    stack = [_Element("", 0, 0, False, False, False)]
    is_open: Counter = Counter()
    pieces: list[str] = []

    def flush() -> None:
        text = " ".join(html_entities.unescape("".join(pieces)).split())
        if text:
            around = stack[-1]
            blocks.append(Block(around.node, around.tag, text, around.article, around.prose, around.side))
        pieces.clear()

    def close() -> str:
        tag = stack.pop().tag
        is_open[tag] -= 1
        return tag

    at = 0
    for found in _MARKUP.finditer(html):
        pieces.append(html[at : found.start()])
        at = found.end()
        tag = (found[4] or "").lower()
        if tag in _SPACED:
            pieces.append(" ")
        elif tag in _BLOCKS or tag == "button":
            flush()
            if found[3]:
                if is_open[tag]:
                    while close() != tag:
                        pass
            elif tag not in _ALONE:
                if tag in _CLOSES_PARAGRAPH and stack[-1].tag == "p" or tag == "li" and stack[-1].tag == "li":
                    close()
                stack.append(_open(tag, found[5], stack[-1]))
                is_open[tag] += 1
    pieces.append(html[at:])
    flush()
    return blocks


def _nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a node of a host has some text (content) and some sequence of elements (presentation)."""
    for batch in batches:
        seen: Counter = Counter()
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            content, presentation = defaultdict(xxhash.xxh64), defaultdict(xxhash.xxh64)
            marks = {}
            for block in page_blocks(html or ""):
                content[block.node].update(f"{block.text}\n")
                presentation[block.node].update(f"{block.tag} ")
                marks[block.node] = 0.0 if block.side else 1.0 if block.prose else marks.get(block.node)
            for kind, values in (("content", content), ("presentation", presentation)):
                seen.update((host, node, marks[node], kind, value.intdigest() >> 1) for node, value in values.items())
        columns = list(zip(*seen)) or [()] * 5
        types = [pa.string(), pa.int64(), pa.float64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns, types), pa.array(list(seen.values()), pa.int64())], names=["host", "node", "mark", "kind", "value", "n"])


def host_of(url: Column) -> Column:
    """The host name in a URL, in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def node_importance(pages: DataFrame) -> DataFrame:
    """The site style tree: ``host``, ``node``, ``mark`` (what tags and names say, or null), ``n_pages`` and ``importance``."""
    schema = "host string, node long, mark double, kind string, value long, n long"
    nodes = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(_nodes, schema)
    values = nodes.groupBy("host", "node", "mark", "kind", "value").agg(F.sum("n").alias("n"))
    n, logs = F.sum("n"), F.sum(F.col("n") * F.log("n"))
    entropy = F.when(n > 1, (F.log(n) - logs / n) / F.log(n)).otherwise(1.0)
    kinds = values.groupBy("host", "node", "mark", "kind").agg(n.alias("n_pages"), entropy.alias("entropy"))
    told = (F.avg("entropy") * F.max("n_pages") + ASSUMED_PAGES) / (F.max("n_pages") + ASSUMED_PAGES)
    return kinds.groupBy("host", "node", "mark").agg(F.max("n_pages").alias("n_pages"), F.coalesce("mark", told).alias("importance"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are in page order, one to a line.  If a page marks an article, only
    blocks inside it count.  Pages that are null, empty or without content have
    an empty text; pages without a host are judged as those of one site.  Broken
    and very long pages take time in proportion to their length.
    """
    # Marks are known from the page itself; only what other pages tell is joined to it.
    low = node_importance(pages).where((F.col("importance") < LOW) & F.col("mark").isNull() & (F.col("node") != 0))
    removed = low.groupBy("host").agg(F.collect_list("node").alias("low"))
    removed = measured(settle(removed.withColumnRenamed("host", "low_host")), 64 + 8 * F.size("low"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, low in zip(batch.column("html").to_pylist(), batch.column("low").to_pylist()):
                blocks = [b for b in page_blocks(html or "") if not b.side]
                removed = set(low or ())
                texts.append("\n".join(b.text for b in [b for b in blocks if b.article] or blocks if b.prose or b.node not in removed))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    joined = pages.select("page_id", "url", "html").join(removed, host_of(F.col("url")) == F.col("low_host"), "left")
    return joined.select("page_id", "url", "html", "low").mapInArrow(run, "page_id long, url string, text string, n_chars long")
