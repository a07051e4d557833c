"""Main text of web pages by composite text density.

A page becomes a tree of block elements. Each node's density is its number of
characters per tag, lowered where much of the text is links. The sum of its
children's densities tells an article, with many dense paragraphs, from a
single dense block. The smallest density on the path from the body to the
node with the largest sum is the threshold. The article's container holds that
node and all subtrees beside the path that reach the threshold. All text of
the container is returned, so short headings and paragraphs stay.

Elements that never hold an article (menus, footers, forms, scripts) and
those whose class, id or role says so (adverts, notices, comments) are cut
before densities are measured, unless they must hold the article. A NULL or
empty page has an empty text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from crashlake.llm.ragged import pieces
from crashlake.session import ship_library

# A value in quotation marks may hold any character. Where such a mark is never
# closed, the tag ends at the first angle bracket, so no text is searched twice.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+(?=>)|[^>]*+))>""", re.DOTALL
)
#: What is left of a page that was cut off inside a tag.
CUT_OFF = re.compile(r"<[a-zA-Z/!?][^>]*\Z")
HINTS = re.compile(r"""(?:^|\s)(class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Their content isn't markup.
RAW = frozenset("script style textarea title noscript template iframe svg xmp noembed noframes annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the article.
CUT = RAW | frozenset("head nav header footer aside form button select dialog menu canvas object audio video".split())
#: Names for the parts of a page that are no article, as an element's class, id or role.
ASIDE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo promotion related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: What such a name may be followed by, as in "comment-list".
OF_ASIDE = frozenset("area articles bar block box buttons container form icons item items links list posts section slot stories unit wrapper".split())
#: "has-sidebar" tells of a sidebar elsewhere.
ELSEWHERE = frozenset("has no with without".split())
#: Elements of the article itself, whatever they are called.
NEVER_ASIDE = frozenset("article main section h1 h2 h3 h4 h5 h6".split())
#: Elements within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr"
    " math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle"
    " msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: An opening tag of the first kind closes an open element of the second.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
KEEP_OPEN = frozenset("ul ol dl table body article section main div blockquote".split())


class Node:
    """A block element: its parts are texts and nodes in page order."""

    __slots__ = ("aside", "chars", "cut", "density", "link_chars", "link_tags", "name", "parent", "parts", "sum", "tags")

    def __init__(self, name: str, parent: Node | None, cut: bool, aside: bool = False):
        self.name, self.parent, self.cut, self.aside, self.parts = name, parent, cut, aside, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


def names_aside(attributes: str) -> bool:
    """Whether a whole class name, id or role says that an element is no part of the article."""
    for kind, *values in HINTS.findall(attributes):
        for name in "".join(values).lower().split():
            parts = re.split("[_-]+", name)
            if ELSEWHERE.isdisjoint(parts) and (
                parts[-1] in ASIDE or (kind.lower() == "class" and parts[0] in ASIDE and parts[-1] in OF_ASIDE)
            ):
                return True
    return False


def without_asides(root: Node) -> Node:
    """The tree without the parts named as no article.

    One that holds most of the page's text stays, unless an article or main
    element stands outside of all such parts.
    """
    nodes, sizes, within = in_order(root), {}, {id(root): False}
    for node in nodes[1:]:
        within[id(node)] = node.aside or within[id(node.parent)]
    for node in reversed(nodes):
        sizes[id(node)] = sizes.get(id(node), 0) + node.chars
        if node.parent:
            sizes[id(node.parent)] = sizes.get(id(node.parent), 0) + sizes[id(node)]
    marked = any(node.name in ("article", "main") and sizes[id(node)] and not within[id(node)] for node in nodes)
    for node in nodes:
        node.parts = [
            p for p in node.parts if isinstance(p, str) or not p.aside or (not marked and 2 * sizes[id(p)] > sizes[id(root)])
        ]
    return root


def parse(html: str) -> Node:
    """The tree of block elements, with characters and tags counted in each node."""
    root = node = Node("body", None, False)
    at, in_link, end = 0, False, len(html)
    last = html.rfind(">") + 1  # no tag ends after it

    def add(text: str) -> None:
        if text and not node.cut:
            text = unescape(text)
            node.parts.append(text)
            size = len(text.strip())
            node.chars += size
            node.link_chars += size * in_link

    while at < end:
        m = TAG.search(html, at, last)
        if m and m[0].startswith("<!--") and not m[0].endswith("-->"):
            add(html[at : m.start()])
            break
        if not m:
            add(CUT_OFF.sub("", html[at:]))
            break
        add(html[at : m.start()])
        at = m.end()
        closing, name = m[1], (m[2] or "").lower()
        if not name:
            continue
        if closing:
            if name == "a":
                in_link = False
            elif name not in INLINE:
                up = node
                while up.parent and up.name != name:
                    up = up.parent
                if up.parent:
                    node, in_link = up.parent, False
            continue
        if name in RAW:
            stop = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.IGNORECASE).search(html, at)
            at = stop.end() if stop else end
            continue
        if name in INLINE or name in VOID:
            node.tags += 1
            if name == "a":
                in_link = True
                node.link_tags += 1
            elif name in ("br", "hr"):
                add(" ")
            continue
        if name in ("html", "body"):
            continue
        # A block ends an open paragraph; a list item or cell ends the one before it.
        up = node
        closes = CLOSED_BY.get(name, ())
        while up.parent and up.name != "p" and up.name not in closes and up.name not in KEEP_OPEN:
            up = up.parent
        if up.parent and (up.name == "p" or up.name in closes):
            node = up.parent
            while closes and node.parent and node.name in closes:
                node = node.parent
        if name == "head":
            stop = re.compile(r"</head\s*>|(?=<body[\s>])", re.IGNORECASE).search(html, at)
            at = stop.end() if stop else at
            continue
        aside = name not in NEVER_ASIDE and "=" in m[3] and names_aside(m[3])
        child = Node(name, node, node.cut or name in CUT, aside)
        if not child.cut:
            node.parts.append(child)
        node, in_link = child, False
    return without_asides(root)


def in_order(root: Node) -> list[Node]:
    """All nodes, parents before children."""
    nodes = [root]
    for node in nodes:
        nodes.extend(p for p in node.parts if isinstance(p, Node))
    return nodes


def measure(nodes: list[Node]) -> None:
    """Density and density sum of every node."""
    body = nodes[0]
    for node in reversed(nodes):
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    page_share = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        tags, link_chars, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        plain = max(1, node.chars - node.link_chars)
        base = math.log(node.chars / plain * node.link_chars + page_share * node.chars + math.e)
        spread = max(1.0, node.chars / link_chars * tags / link_tags)
        node.density = node.chars / tags * math.log(spread + 1) / max(1.0, math.log(base + 1))
        node.sum = node.sum or node.density
        if node.parent:
            node.parent.sum += node.density


def blocks(node: Node) -> list[str]:
    """Texts of the blocks in a subtree, white space within each made one space."""
    out, line, stack = [], [], [iter(node.parts)]
    while stack:
        part = next(stack[-1], None)
        if isinstance(part, str):
            line.append(part)
            continue
        out.append(" ".join("".join(line).split()))
        line = []
        if part is None:
            stack.pop()
        else:
            stack.append(iter(part.parts))
    return [text for text in out if text]


def container(nodes: list[Node]) -> Node:
    """The node that holds the whole article, among measured nodes."""
    top = max(nodes, key=lambda n: n.sum)
    path = [top]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    for child, node in pairwise(path):
        if any(isinstance(p, Node) and p is not child and p.density >= threshold for p in node.parts):
            top = node
    above = path[path.index(top) :]
    for name in ("article", "main"):
        if named := [n for n in above if n.name == name]:
            return named[-1]
    # Without such an element, the article ends where mostly links would be added.
    for node in above[1:]:
        if 2 * (node.link_chars - top.link_chars) > node.chars - top.chars:
            break
        top = node
    return top


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one a line."""
    nodes = in_order(parse(html or ""))
    measure(nodes)
    return "\n".join(blocks(container(nodes)))


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Every row of ``pages`` with its main text in ``text`` in place of ``html``.

    Other columns stay as they are, except one already named ``text``, which
    is replaced.
    """
    ship_library(pages.sparkSession)
    rest = [c for c in pages.columns if c not in (html, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, html):
            texts = pa.array([main_text(page) for page in batch.column(html).to_pylist()], pa.string())
            yield pa.record_batch([*(batch.column(c) for c in rest), texts], names=[*rest, "text"])

    schema = pages.select(*rest).schema.add("text", "string")
    return pages.select(*rest, html).mapInArrow(run, schema)
