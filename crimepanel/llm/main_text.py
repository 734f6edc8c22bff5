"""Main text of web pages by scoring the page's tree."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html"
    " li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never hold a page's own text.
OUTSIDE = frozenset(
    "applet aside audio button canvas dialog embed footer form head header iframe input label map menu nav noscript object"
    " option script select style svg template textarea title video".split()
)
#: Words in a class, id or role that mark such parts.
MARKS = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments complementary"
    " contentinfo consent cookie cookies dialog discussion disqus footer header login menu modal nav navbar navigation"
    " newsletter notice notices notification pager pagination popup promo promoted related replies reply respond search share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that mark the text itself.  Beside one of the others they leave it open which part it is.
TEXT_MARKS = frozenset("article body content entry main post story text".split())
#: What an opened element closes first, up to the nearest element of the second kind.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
PARAGRAPHS = frozenset("p pre td blockquote li dd".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Node:
    __slots__ = ("tag", "parent", "children", "outside", "open", "score", "lengths", "articles", "titles")

    def __init__(self, tag: str, parent: Node | None, outside: bool, open: bool = False):
        self.tag, self.parent, self.outside, self.open = tag, parent, outside, open
        #: Characters, characters within links, and commas below; articles and first headings in it.
        self.lengths, self.articles, self.titles = (0, 0, 0), 0, 0
        self.children: list[Node | str] = []
        self.score = 0.0


class Tree(HTMLParser):
    """Builds a tree of nodes; unclosed and stray tags are settled by where blocks begin and end."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        node = Node(tag, self.at, *((True, False) if tag in OUTSIDE else _marked(tag, attrs)))
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.at.parent:
            self.at = self.at.parent

    def handle_endtag(self, tag):
        self._close({tag}, BLOCKS | OUTSIDE if tag not in BLOCKS | OUTSIDE else set())

    def handle_data(self, data):
        self.at.children.append(data)

    def _close(self, tags, within):
        node = self.at
        while node.parent and node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        if node.parent:
            self.at = node.parent


def _marked(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Whether an element is outside the text by its attributes, and whether they leave that open."""
    values = {k: (v or "") for k, v in attrs}
    if "hidden" in values or values.get("aria-hidden") == "true" or re.search(r"display:\s*none", values.get("style", "")):
        return True, False
    words = set(re.split(r"[^a-z]+", " ".join(values.get(k, "") for k in ("class", "id", "role")).lower()))
    if tag in ("html", "body") or not words & MARKS:
        return False, False
    unclear = tag in ("article", "main") or bool(words & TEXT_MARKS)
    return not unclear, unclear


def _walk(node: Node):
    """A node's parts in page order: nodes when they open and, with None before, when they close; and texts."""
    stack: list = [node]
    while stack:
        part = stack.pop()
        yield part
        if isinstance(part, Node) and not part.outside:
            stack.append((part,))
            stack.extend(reversed(part.children))


def _blocks(nodes: list[Node]) -> list[str]:
    """The text of each block, white space within it made single spaces."""
    blocks, line = [], []
    for top in nodes:
        for part in _walk(top):
            if isinstance(part, str):
                line.append(part)
                continue
            tag = part[0].tag if isinstance(part, tuple) else part.tag
            if tag in BLOCKS:
                blocks.append("".join(line))
                line = []
            elif tag == "br":
                line.append(" ")
        blocks.append("".join(line))
        line = []
    return [text for block in blocks if (text := " ".join(block.split()))]


def _measure(root: Node) -> None:
    """Work out the lengths of all nodes, and what they hold, in one pass."""
    sums = [[0] * 5]
    for part in _walk(root):
        if isinstance(part, str):
            sums[-1][0] += len(part.strip())
            sums[-1][2] += part.count(",") + part.count("،") + part.count("、") + part.count("，")
        elif isinstance(part, tuple):
            node, own = part[0], sums.pop()
            own[1] = own[0] if node.tag == "a" else own[1]
            own[3] += node.tag in ("article", "main") and not node.open
            own[4] += node.tag == "h1"
            node.lengths, node.articles, node.titles = tuple(own[:3]), own[3], own[4]
            sums[-1] = [a + b for a, b in zip(sums[-1], own)]
        elif part.outside:
            part.lengths = 0, 0, 0
        else:
            sums.append([0] * 5)


def _settle(root: Node) -> None:
    """Decide which open elements hold the article; the mark of the others puts them outside.

    One does if an article or a first heading is in it, or, on pages without an
    article element, most of the text.
    """
    _measure(root)
    for part in _walk(root):
        if isinstance(part, Node) and part.open and not part.articles and not part.titles:
            part.outside = root.articles > 0 or 2 * part.lengths[0] < root.lengths[0]
    _measure(root)


def _whole(best: Node, holders: list[Node]) -> Node:
    """The nearest article or main element around ``best``, else the nearest element around all ``holders``."""
    around = [best]
    while around[-1].parent:
        around.append(around[-1].parent)
    for node in around:
        if node.tag in ("article", "main"):
            return node
    place = {node: i for i, node in enumerate(around)}
    seen, top = set(), 0
    for node in holders:
        while node not in place and node not in seen:
            seen.add(node)
            node = node.parent
        top = max(top, place.get(node, 0))
    return around[top]


def _leave_out_links(best: Node, whole: Node) -> None:
    """Mark groups beside ``best`` that are mostly links as outside, up to ``whole``; headings and paragraphs stay."""
    node = best
    while node is not whole:
        for other in node.parent.children:
            if isinstance(other, Node) and other is not node and other.tag in BLOCKS - PARAGRAPHS - HEADINGS:
                size, linked, _ = other.lengths
                other.outside = other.outside or linked > size / 2
        node = node.parent


def main_text(html: str | None) -> str:
    """The article of a page: all of the element that holds its best-scored container, and what belongs to it.

    A paragraph gives points for its length and commas, all to its parent, half to
    its grandparent, a third to the next; a container's points are discounted by
    the share of its text that is links.  The article is the article or main element
    around the best container, else what holds all paragraphs; short parts of it stay,
    groups of links don't.  Its siblings stay if they score a fifth as well as the best
    container or are long paragraphs with few links.  Pages without a paragraph give all
    text outside menus and the like; null and empty pages give an empty text.
    """
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    _settle(tree.root)
    scored: list[Node] = []
    holders: list[Node] = []
    for part in _walk(tree.root):
        if not isinstance(part, Node) or part.outside or part.tag not in PARAGRAPHS:
            continue
        size, linked, commas = part.lengths
        points = (1 + commas + min(size / 100, 3)) * (1 - linked / size) if size else 0
        if points:
            holders.append(part.parent)
        above, share = part.parent, 1
        while above and share <= 3 and points:
            if above.tag in BLOCKS:
                if not above.score:
                    scored.append(above)
                above.score += points / share
                share += 1
            above = above.parent
    if not scored:
        return " ".join(_blocks([tree.root]))

    def discounted(node: Node) -> float:
        size, linked, _ = node.lengths
        return node.score * (1 - linked / size) if size else 0.0

    best = max(scored, key=discounted)
    least = max(10.0, discounted(best) / 5)
    whole = _whole(best, holders)
    _leave_out_links(best, whole)
    if not whole.parent:
        return " ".join(_blocks([whole]))
    kept = []
    for sibling in whole.parent.children:
        if isinstance(sibling, str) or sibling.outside:
            continue
        size, linked, _ = sibling.lengths
        long = sibling.tag == "p" and size >= 80 and linked < size / 4
        if sibling is whole or discounted(sibling) >= least or long or sibling.tag in ("h1", "h2") and not linked:
            kept.append(sibling)
    return " ".join(_blocks(kept))


def extract_main_text(pages: DataFrame, html: str = "html") -> Column:
    """Column with the main text of whole pages."""

    @F.pandas_udf("string")
    def text(batch: pd.Series) -> pd.Series:
        return batch.map(main_text, na_action=None)

    return text(pages[html])
