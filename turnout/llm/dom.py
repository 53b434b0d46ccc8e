"""Lenient HTML parser that builds a tree of elements and decoded text nodes.

The standard library parser raises on some malformed markup and takes quadratic time on other
inputs, and crawled data contains both. This parser tokenizes with a single regex instead, and
closes any remaining open elements at the end of the document.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

# Element categories, based on the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
EMPHASIS_TAGS = set("b big em font i small strong u".split())
BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
NON_TEXT_TAGS = set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
TEXT_NODE_TAG = "#text"

MARKUP_PATTERN = re.compile(
    r"""<!-- (?: -?> | .*? (?: --!?> | \Z ) )
      | <(?P<ends>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
         (?P<attributes> (?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+ ) >?
      | <[!?/] [^>]*+ >?""",
    re.VERBOSE | re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# End tag patterns for raw text elements, whose content is not parsed as markup.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?=</{tag}[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes script style textarea title".split()
}
# Used to truncate numeric character references. Eight digits already exceed the Unicode range,
# and Python raises when parsing integers with thousands of digits.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node:
    """An element or text node. Its subtree, in document order, is `nodes[node.index : node.end]`."""

    __slots__ = ("tag", "attributes", "text", "parent", "index", "end")

    def __init__(
        self, tag: str, attributes: dict, text: str, parent: "Node | None", index: int
    ):
        self.tag = tag
        self.attributes = attributes
        self.text = text
        self.parent = parent
        self.index = index
        self.end = index + 1

    @property
    def is_link(self) -> bool:
        return self.tag == "a" and "href" in self.attributes

    @property
    def is_article(self) -> bool:
        return self.tag == "article" or self.attributes.get("role") == "article"

    @property
    def is_main(self) -> bool:
        return self.tag == "main" or self.attributes.get("role") == "main"

    def contains(self, other: "Node") -> bool:
        return self.index <= other.index < self.end

    def path(self) -> list["Node"]:
        """Return this node and its ancestors, ending with the body."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


class DomTree:
    """A page's `nodes` in document order, body first, with per-node properties in parallel lists."""

    def __init__(self, html: str):
        builder = _TreeBuilder()
        builder.read(html.removeprefix("\N{BYTE ORDER MARK}"))
        self.nodes = builder.nodes
        for node in self.nodes[:0:-1]:
            node.parent.end = max(node.parent.end, node.end)
        self.in_link = self.inherited(node.is_link for node in self.nodes)
        # Each node's outermost enclosing article element, falling back to the main element.
        self.landmark: list[Node | None] = [None]
        for node in self.nodes[1:]:
            enclosing = self.landmark[node.parent.index]
            is_landmark = (node.is_article or node.is_main) and not (
                enclosing and enclosing.is_article
            )
            self.landmark.append(node if is_landmark else enclosing)

    def children(self, parent: Node) -> Iterator[Node]:
        index = parent.index + 1
        while index < parent.end:
            yield self.nodes[index]
            index = self.nodes[index].end

    def totals(self, values: Iterable[int]) -> list[int]:
        """Return the sum of `values` over each node's subtree, including the node itself."""
        totals = list(values)
        for node in self.nodes[:0:-1]:
            totals[node.parent.index] += totals[node.index]
        return totals

    def inherited(self, flags: Iterable[bool]) -> list[bool]:
        """Return, for each node, whether it or any of its ancestors is flagged."""
        flags = list(flags)
        for node in self.nodes[1:]:
            flags[node.index] |= flags[node.parent.index]
        return flags

    def chars(self, exclude_mask: list[bool]) -> list[int]:
        """Return each subtree's character count, ignoring nodes flagged in `exclude_mask`."""
        pairs = zip(self.nodes, exclude_mask)
        return self.totals(
            0 if excluded else len(node.text.strip()) for node, excluded in pairs
        )

    def first_texts(self, char_counts: list[int]) -> list[Node | None]:
        """Return the first text node with a nonzero character count in each subtree."""
        first_nodes = [
            node if node.text and count else None
            for node, count in zip(self.nodes, char_counts)
        ]
        for node in self.nodes[:0:-1]:
            first_nodes[node.parent.index] = (
                first_nodes[node.index] or first_nodes[node.parent.index]
            )
        return first_nodes


class _TreeBuilder:
    """Builds the tree with constant work per tag and no recursion, so any nesting depth is safe."""

    def __init__(self) -> None:
        self.nodes = [Node("body", {}, "", None, 0)]
        self._open = self.nodes.copy()
        self._depths: dict[str, list[int]] = defaultdict(list)

    def read(self, html: str) -> None:
        pos = 0
        while markup := MARKUP_PATTERN.search(html, pos):
            self._text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if markup["ends"]:
                self._end_tag(tag)
            elif not (tag in NON_TEXT_TAGS and markup["attributes"].endswith("/")):
                self._start_tag(tag, markup["attributes"])
                if tag in RAW_TEXT_END_PATTERNS:
                    pos = RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        self._text(html[pos:])

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end(("p",), ("button", "object", "template", "noscript"))
        if tag in IMPLIED_END_TAGS:
            self._end(*IMPLIED_END_TAGS[tag])
        attributes = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        node = self._add(tag, attributes, "")
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(node)

    def _end_tag(self, tag: str) -> None:
        # A misnested emphasis end tag must not close blocks opened after its start tag.
        if tag in EMPHASIS_TAGS and self._open[-1].tag in BLOCK_TAGS:
            return
        closed = self._end(HEADING_TAGS if tag in HEADING_TAGS else (tag,), ())
        if not closed and tag in ("p", "br"):
            self._add("br", {}, "")

    def _text(self, raw: str) -> None:
        if raw:
            self._add(
                TEXT_NODE_TAG, {}, unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
            )

    def _add(self, tag: str, attributes: dict, text: str) -> Node:
        self.nodes.append(Node(tag, attributes, text, self._open[-1], len(self.nodes)))
        return self.nodes[-1]

    def _innermost(self, tags: tuple | set) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )

    def _end(self, tags: tuple | set, boundary_tags: tuple) -> bool:
        """Close the innermost of `tags` and its descendants, unless a boundary tag is open in it."""
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(boundary_tags):
            return False
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        return True
