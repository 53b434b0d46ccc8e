"""Main text extraction from web pages using composite text density.

Based on Sun, Song and Liao, "DOM based content extraction via text density" (2011). A node's text
density is its characters per tag, penalized by its link density. The article is the subtree whose
children have the highest density sum. The minimum density on the path from that subtree to the body
is the threshold for including additional content blocks.

Density alone cannot distinguish an article from a long cookie notice or comment, so boilerplate
identified from the markup is pruned first, and elements marked up as the article are preferred.
"""

import math
from collections.abc import Callable
from itertools import dropwhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.batches import map_texts
from turnout.llm.columns import pack_row, unpack_row
from turnout.llm.dom import BLOCK_TAGS, HEADING_TAGS, Node, DomTree
from turnout.llm.furniture import detect_boilerplate, has_article_keyword

# Blocks that can contain an entire article, and the paragraph-level blocks within an article.
CONTAINER_TAGS = set(
    "article aside body center div form header main section td".split()
)
PARAGRAPH_TAGS = set("blockquote dl ol p pre ul".split())
# Density sum multipliers for nodes in an article or main element, and for each weaker hint.
LANDMARK_WEIGHT = 25
HINT_WEIGHT = 3
# Minimum density sum of an additional content block, as a fraction of the best candidate's.
MIN_SECONDARY_BLOCK_RATIO = 0.3
# Fraction of characters inside links above which a block is treated as a menu.
MENU_LINK_DENSITY = 0.7


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's main `text` and its length in code points, `n_chars`, without a shuffle.

    The text is empty if the HTML is null, empty or only boilerplate. Pages are parsed in full
    regardless of length or depth, and density ties resolve to the last subtree. Each input row
    produces one output row. Existing `text` and `n_chars` columns are overwritten.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [parse_main_text(page) for page in batch.to_pylist()], pa.string()
        )

    packed = pack_row(pages, text=map_texts(extract, html, "string"))
    return unpack_row(packed, text=F.col("text"), n_chars=F.length("text").cast("long"))


def parse_main_text(html: str) -> str:
    """Return the article text in document order, with whitespace collapsed to single spaces."""
    page = _ParsedPage(DomTree(html))
    return " ".join("".join(map(page.text_of, page.article_parts())).split())


def composite_density(
    num_chars: int,
    num_tags: int,
    link_chars: int,
    num_links: int,
    page_link_density: float,
) -> float:
    """Return characters per tag, scaled by a log factor that increases as link density decreases."""
    if not num_chars:
        return 0.0
    num_tags = max(num_tags, 1)
    num_links = max(num_links, 1)
    clamped_link_chars = max(link_chars, 1)
    link_penalty = (
        num_chars / max(num_chars - link_chars, 1) * clamped_link_chars
        + page_link_density * num_chars
    )
    inverse_link_ratio = num_chars / clamped_link_chars * num_tags / num_links
    return (
        num_chars
        / num_tags
        * math.log(inverse_link_ratio, math.log(link_penalty + math.e))
    )


class _ParsedPage:
    """A page with boilerplate pruned, and per-node metrics stored in lists by node index."""

    def __init__(self, tree: DomTree):
        self.tree, nodes = tree, tree.nodes
        self.pruned = detect_boilerplate(tree)
        self.chars = char_counts = tree.chars(self.pruned)
        self.first_text = tree.first_texts(char_counts)
        self.in_heading = tree.inherited(node.tag in HEADING_TAGS for node in nodes)

        nonempty_nodes = [
            node if count else None for node, count in zip(nodes, char_counts)
        ]
        self.titles = tree.totals(
            bool(node and node.tag == "h1") for node in nonempty_nodes
        )
        self.links = tree.totals(bool(node and node.is_link) for node in nonempty_nodes)
        self.link_chars = tree.chars(
            [
                pruned or not in_link
                for pruned, in_link in zip(self.pruned, tree.in_link)
            ]
        )
        # Count only blocks and links as tags, so emphasis does not lower a paragraph's density.
        block_counts = tree.totals(
            bool(node and node.tag in BLOCK_TAGS) for node in nonempty_nodes
        )
        page_link_density = self.link_chars[0] / max(char_counts[0], 1)
        self.density = []
        self.density_sum = [0.0] * len(nodes)
        for i, node in enumerate(nodes):
            num_links = self.links[i]
            link_chars = self.link_chars[i]
            num_tags = num_links + block_counts[i] - (node.tag in BLOCK_TAGS)
            self.density.append(
                composite_density(
                    char_counts[i], num_tags, link_chars, num_links, page_link_density
                )
            )
            if node.parent:
                self.density_sum[node.parent.index] += self.density[i]

    def article_parts(self) -> list[Node]:
        """Return the subtrees that make up the article, in document order."""
        containers = [
            node
            for node in self.tree.nodes
            if node.tag in CONTAINER_TAGS and self.chars[node.index]
        ]
        if not containers:
            return []
        densest = max(reversed(containers), key=self._weighted_sum)
        threshold = min(self.density[node.index] for node in densest.path())
        min_density_sum = MIN_SECONDARY_BLOCK_RATIO * self.density_sum[densest.index]

        def is_dense(node: Node) -> bool:
            sums = self.density_sum[node.index : node.end]
            return (
                self.density[node.index] >= threshold and max(sums) >= min_density_sum
            )

        candidate = self._whole_text(densest)
        if not candidate.parent:
            return self._without_frame(candidate, is_dense)
        parts = self._with_continuations(candidate, is_dense)
        return [*self._title_before(parts[0]), *parts]

    def text_of(self, part: Node) -> str:
        """Return a subtree's text with spaces around blocks, skipping menus and pruned nodes."""
        fragments, block_ends, i = [], set(), part.index
        while i < part.end:
            node = self.tree.nodes[i]
            if node.tag in BLOCK_TAGS or node.tag == "br":
                fragments.append(" ")
                block_ends.add(node.end)
            skipped = self.pruned[i] or self._is_menu(node)
            fragments.append("" if skipped else node.text)
            i = node.end if skipped else i + 1
            fragments.append(" " if i in block_ends else "")
        return "".join(fragments)

    def _weighted_sum(self, node: Node) -> float:
        weight = HINT_WEIGHT ** (self._has_title(node) + has_article_keyword(node))
        if landmark := self.tree.landmark[node.index]:
            # Teasers and comments can also be article elements, but they do not contain the title.
            is_primary = self.titles[landmark.index] or not self.titles[0]
            weight *= LANDMARK_WEIGHT if is_primary else HINT_WEIGHT
        return weight * self.density_sum[node.index]

    def _whole_text(self, candidate: Node) -> Node:
        """Expand an article fragment to the ancestor that contains the full article.

        A fragment is a section, a container among paragraphs, or a row of a table nested in a
        layout table.
        """
        landmark = self.tree.landmark[candidate.index]
        if landmark and landmark.is_article:
            return landmark
        path = candidate.path()
        nested_rows = set([node for node in path if node.tag == "tr"][:-1])
        for ancestor in path[1:-1]:
            is_wrapper = self.chars[ancestor.index] == self.chars[candidate.index]
            in_article_body = self._paragraphs(ancestor) and self._is_headed(ancestor)
            is_fragment = (
                candidate.tag == "section"
                or candidate in nested_rows
                or in_article_body
            )
            if candidate is landmark or not (
                is_wrapper or is_fragment and not self._has_title(candidate)
            ):
                break
            candidate = ancestor
        return candidate

    def _with_continuations(
        self, candidate: Node, is_dense: Callable[[Node], bool]
    ) -> list[Node]:
        """Return `candidate` and matching siblings that continue the article, e.g. after an ad."""
        min_blocks = min(2, self._paragraphs(candidate))

        def is_continuation(node: Node) -> bool:
            same_markup = (
                node.tag == candidate.tag and node.attributes == candidate.attributes
            )
            if not (same_markup and self._is_prose(node)):
                return False
            if node.tag == "section" and self.tree.landmark[node.index]:
                return True
            if self._is_headed(node if node.index > candidate.index else candidate):
                return False
            num_blocks = self._paragraphs(node) + self._is_headed(node)
            return (
                has_article_keyword(node) or is_dense(node) and num_blocks >= min_blocks
            )

        return [
            node
            for node in self.tree.children(candidate.parent)
            if node is candidate or is_continuation(node)
        ]

    def _without_frame(
        self, body: Node, is_dense: Callable[[Node], bool]
    ) -> list[Node]:
        """Of an article that lies loose in the body: all from its title on, but for thin boxes."""
        parts = list(self.tree.children(body))
        parts_from_title = list(
            dropwhile(lambda node: not self.titles[node.index], parts)
        )
        if 2 * sum(self.chars[node.index] for node in parts_from_title) > self.chars[0]:
            parts = parts_from_title
        if not self._paragraphs(body):
            return parts
        return [
            node for node in parts if node.tag not in CONTAINER_TAGS or is_dense(node)
        ]

    def _title_before(self, part: Node) -> list[Node]:
        """Return the heading directly before `part`, unless `part` starts with its own heading."""
        preceding = self.tree.nodes[part.index :: -1]
        prev_text = next(
            (node for node in preceding if node.text and self.chars[node.index]), None
        )
        if not prev_text or self._is_headed(part):
            return []
        return [
            node
            for node in prev_text.path()
            if node.tag in HEADING_TAGS and not node.contains(part)
        ][:1]

    def _paragraphs(self, node: Node) -> int:
        return sum(
            child.tag in PARAGRAPH_TAGS and self._is_prose(child)
            for child in self.tree.children(node)
        )

    def _is_headed(self, node: Node) -> bool:
        return self.in_heading[self.first_text[node.index].index]

    def _has_title(self, node: Node) -> bool:
        return any(
            child.tag == "h1" and self.chars[child.index]
            for child in self.tree.children(node)
        )

    def _is_prose(self, node: Node) -> bool:
        return 2 * self.link_chars[node.index] < self.chars[node.index]

    def _is_menu(self, node: Node) -> bool:
        """Return whether a block has multiple links and little other text.

        A paragraph with any alphanumeric text outside its links is not a menu.
        """
        i = node.index
        if node.tag not in BLOCK_TAGS or self.links[i] < 2:
            return False
        if node.tag == "p":
            non_link_nodes = (
                n
                for n in self.tree.nodes[i : node.end]
                if not self.tree.in_link[n.index]
            )
            return not any(char.isalnum() for n in non_link_nodes for char in n.text)
        return self.link_chars[i] > MENU_LINK_DENSITY * self.chars[
            i
        ] and not self._paragraphs(node)
