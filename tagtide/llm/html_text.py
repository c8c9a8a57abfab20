"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and little link text. Each block element is assigned a text
density and the sum of its children's densities. The element with the highest sum is the core of the
article. The minimum density on its path to the body is the threshold for selecting other content.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from tagtide.llm.columns import as_text, map_values

# HTML tag categories.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Each start tag implicitly closes the listed elements when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus footer
    gdpr masthead menu menubar modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Names such as "has-sidebar" that describe an element's context or topic, not the element itself.
_MODIFIER = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Long numeric character references are truncated to stay within Python's integer parsing limit.
# Eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_LINK_LIST_RATIO = 0.8


def extract_main_text(df: DataFrame) -> DataFrame:
    """Replace `html` with `text`: the article's blocks in document order, separated by blank lines.

    Character references are decoded and whitespace within each block is collapsed. Pages that are
    null, empty or have no article produce an empty string. Each page is parsed independently with
    no length or depth limit, so duplicate rows are preserved and no shuffle is needed. Density sum
    ties resolve to the outer, earlier element. An existing `text` column is overwritten and other
    columns are preserved. Empty input produces an empty result.
    """
    return df.withColumn("text", map_values(main_text, as_text("html"), "STRING")).drop(
        "html"
    )


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    parser = _PageParser()
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    _compute_densities(parser.nodes)
    _select_content_nodes(parser.nodes)
    blocks = (
        " ".join("".join(parts).split()) for node, parts in parser.runs if node.selected
    )
    return "\n\n".join(filter(None, blocks))


@dataclass(slots=True)
class _Counts:
    chars: int = 0
    tags: int = 1
    link_chars: int = 0
    link_tags: int = 0

    def add(self, other: "_Counts", as_links: bool = False) -> None:
        self.chars += other.chars
        self.tags += other.tags
        self.link_chars += other.chars if as_links else other.link_chars
        self.link_tags += other.tags if as_links else other.link_tags

    def density(self, page_link_ratio: float) -> float:
        """Return characters per tag, weighted by how rare links are relative to the whole page."""
        if not self.chars:
            return 0.0
        plain_chars = max(self.chars - self.link_chars, 1)
        link_penalty = (
            self.chars / plain_chars * self.link_chars + page_link_ratio * self.chars
        )
        inv_link_ratio = (
            self.chars / max(self.link_chars, 1) * self.tags / max(self.link_tags, 1)
        )
        return (
            self.chars
            / self.tags
            * math.log(inv_link_ratio, math.log(link_penalty + math.e))
        )


@dataclass(slots=True, eq=False)
class _Node:
    """A block element, with counts for its direct content (`own`) and its subtree (`whole`)."""

    tag: str
    parent: "_Node | None" = None
    previous: "_Node | None" = None
    last_child: "_Node | None" = None
    article: "_Node | None" = None
    furniture: bool = False
    holds_title: bool = False
    own: _Counts = field(default_factory=_Counts)
    whole: _Counts = field(default_factory=lambda: _Counts(tags=0))
    density: float = 0.0
    density_sum: float = 0.0
    best: "_Node | None" = None
    reached: bool = False
    selected: bool = False


class _PageParser(HTMLParser):
    """Collect block elements in document order, and the text runs between block boundaries."""

    def __init__(self):
        super().__init__()
        self.nodes = [_Node("body")]
        self.runs: list[tuple[_Node, list[str]]] = [(self.nodes[0], [])]
        # Stack of open elements, each stored as (tag, nearest block, in_link, hidden).
        self._open = [("body", self.nodes[0], False, False)]
        self._open_tags = Counter()

    def handle_starttag(self, tag, attrs):
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCK_TAGS:
            while not self._open[-1][3] and self._open[-1][1].tag in {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            }:
                self.handle_endtag(self._open[-1][1].tag)
        _, block, in_link, hidden = self._open[-1]
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.runs.append((block, []))
            return
        attributes = dict(attrs)
        hidden = hidden or tag in _NON_TEXT_TAGS
        if tag not in _BLOCK_TAGS:
            hidden = hidden or _is_boilerplate(tag, attributes, block)
        elif not hidden:
            block = self._add_block(tag, attributes, block)
        if tag == "a" and "href" in attributes and not hidden:
            in_link = True
            block.own.add(_Counts(link_tags=1))
        self._open.append((tag, block, in_link, hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        block, closed_tag = self._open[-1][1], None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
        if self._open[-1][1] is not block:
            self.runs.append((self._open[-1][1], []))

    def handle_data(self, data):
        _, block, in_link, hidden = self._open[-1]
        if not hidden:
            self.runs[-1][1].append(data)
            n_chars = len(data.strip())
            block.own.chars += n_chars
            block.own.link_chars += n_chars * in_link

    def parse_marked_section(self, i, report=1):
        """Parse `<![...>` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _add_block(self, tag: str, attributes: dict, parent: _Node) -> _Node:
        node = _Node(
            tag, parent, previous=parent.last_child, holds_title=tag in ("h1", "main")
        )
        node.article = node if tag in ("article", "main") else parent.article
        node.furniture = _is_boilerplate(tag, attributes, parent)
        parent.last_child = node
        self.nodes.append(node)
        self.runs.append((node, []))
        return node


def _is_boilerplate(tag: str, attributes: dict, parent: _Node) -> bool:
    """Return whether an element is hidden or marked as boilerplate by its tag or attributes."""
    in_article = parent.article is not None
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article):
        return True
    if not attributes or parent.tag == "pre":
        return False
    if "hidden" in attributes or _HIDING_STYLE.search(attributes.get("style") or ""):
        return True
    # Ignore heading ids, which are usually slugs of the heading text.
    attr_names = ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    attr_text = " ".join(attributes.get(name) or "" for name in attr_names)
    keywords = {
        word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", attr_text))
    }
    return bool(keywords & _BOILERPLATE_NAMES) or (
        "header" in keywords and not in_article
    )


def _compute_densities(nodes: list[_Node]) -> None:
    """Set each node's `density`, `density_sum` and `best` (the highest-sum node in its subtree)."""
    page_chars = sum(node.own.chars for node in nodes)
    page_link_ratio = max(sum(node.own.link_chars for node in nodes), 1) / max(
        page_chars, 1
    )
    for node in reversed(nodes):
        node.whole.add(node.own)
        totals, parent = node.whole, node.parent
        # An element with the title and most of the text is a page wrapper, regardless of its name.
        wraps_page = 2 * totals.chars > page_chars and node.tag in (
            "div",
            "form",
            "section",
        )
        if node.holds_title and (wraps_page or node.article is node):
            node.furniture = False
        node.density = totals.density(page_link_ratio)
        node.density_sum += node.own.density(page_link_ratio)
        if node.best is None or node.density_sum >= node.best.density_sum:
            node.best = node
        if parent is None:
            return
        parent.whole.add(totals, as_links=node.furniture)
        if not node.furniture:
            parent.holds_title |= node.holds_title
            parent.density_sum += node.density
            if parent.best is None or node.best.density_sum >= parent.best.density_sum:
                parent.best = node.best


def _select_content_nodes(nodes: list[_Node]) -> None:
    """Traverse nodes meeting the density threshold top-down, selecting each one's best subtree."""
    body = nodes[0]
    core = node = body.best
    threshold = core.density
    while node := node.parent:
        threshold = min(threshold, node.density)

    for node in nodes:
        is_eligible = node is body or (node.parent.reached and not node.furniture)
        node.reached = is_eligible and node.density >= threshold
        # If the core is within <article> or <main>, ignore content outside those elements.
        if node.reached and (node.best.article or not core.article):
            content = node.best.article or node.best
            content.selected = True
            if content.previous and content.previous.tag in _HEADING_TAGS:
                content.previous.selected = True

    visible_counts = {node: _Counts(tags=0) for node in nodes}
    for node in reversed(nodes[1:]):
        counts = visible_counts[node]
        counts.add(node.own)
        is_link_list = (
            counts.link_tags > 1 and counts.link_chars > _LINK_LIST_RATIO * counts.chars
        )
        node.furniture |= is_link_list and node.tag != "p" and not node.holds_title
        if not node.furniture:
            visible_counts[node.parent].add(counts)
    for node in nodes[1:]:
        node.furniture |= node.parent.furniture
        node.selected = (node.selected or node.parent.selected) and not node.furniture
