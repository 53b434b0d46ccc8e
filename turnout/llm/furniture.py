"""Boilerplate detection based on a page's markup, independent of text density."""

import re
from collections import Counter

from turnout.llm.dom import (
    BLOCK_TAGS,
    HEADING_TAGS,
    NON_TEXT_TAGS,
    TEXT_NODE_TAG,
    Node,
    DomTree,
)

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav search".split())
BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split()
)
HEADER_KEYWORDS = set("header masthead topbar".split())
COMMENT_KEYWORDS = set(
    "comment commentlist comments discussion replies reply respond".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs
    consent cookie cookies copyright disclaimer foot footer gdpr login menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related share sharing side
    sidebar signup skip social sponsor sponsored subscribe toolbar trending""".split()
)
# Keywords that identify the article, or a header that belongs to it.
ARTICLE_KEYWORDS = set("article content entry post story".split())

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as `has-sidebar` or `tag-social` do not indicate an element's own role.
MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Number of leading nodes compared to decide whether containers have the same structure.
MAX_SIGNATURE_NODES = 40


def detect_boilerplate(tree: DomTree) -> list[bool]:
    """Return, for each node, whether it or any of its ancestors is invisible or boilerplate."""
    invisible_mask = tree.inherited(map(_is_invisible, tree.nodes))
    char_counts = tree.chars(invisible_mask)
    landmark_counts = tree.totals(
        tree.landmark[node.index] is node for node in tree.nodes
    )
    h1_counts = tree.totals(node.tag == "h1" for node in tree.nodes)

    def is_boilerplate(node: Node) -> bool:
        i, tokens = node.index, _extract_name_tokens(node)
        # Per the HTML standard, a nested article represents a comment on the outer article.
        if (
            tokens & COMMENT_KEYWORDS
            or node.is_article
            and tree.landmark[i] is not node
        ):
            return node.tag in BLOCK_TAGS
        is_header = node.tag == "header" or bool(tokens & HEADER_KEYWORDS)
        if is_header and (
            tree.landmark[i]
            or tokens & ARTICLE_KEYWORDS
            or _is_content_header(tree, node)
        ):
            return False
        is_explicit = (
            node.tag in BOILERPLATE_TAGS
            or node.attributes.get("role") in BOILERPLATE_ROLES
        )
        if node.is_main or not (
            is_explicit or is_header or tokens & BOILERPLATE_KEYWORDS
        ):
            return False
        # A form or a "sidebar-layout" element may wrap the entire page.
        wraps_page = (
            landmark_counts[i] or h1_counts[i] and not is_header
        ) and 2 * char_counts[i] > char_counts[0]
        return node.tag == "aside" or not wraps_page

    boilerplate_mask = tree.inherited(
        hidden or node.tag != TEXT_NODE_TAG and is_boilerplate(node)
        for node, hidden in zip(tree.nodes, invisible_mask)
    )
    entry_indices = _find_repeated_entries(tree, tree.chars(boilerplate_mask))
    return tree.inherited(
        flag or i in entry_indices for i, flag in enumerate(boilerplate_mask)
    )


def has_article_keyword(node: Node) -> bool:
    return bool(_extract_name_tokens(node) & ARTICLE_KEYWORDS)


def _is_invisible(node: Node) -> bool:
    attributes = node.attributes
    return node.tag in NON_TEXT_TAGS or bool(
        attributes
        and (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
    )


def _extract_name_tokens(node: Node) -> set[str]:
    names = node.attributes.get("class", "").split()
    # Skip heading ids, which are generated from the heading text.
    if "id" in node.attributes and node.tag not in HEADING_TAGS:
        names.append(node.attributes["id"])
    semantic_names = (name for name in names if not MODIFIER_CLASS_PATTERN.search(name))
    return {
        token.lower()
        for name in semantic_names
        for token in NAME_TOKEN_PATTERN.findall(name)
    }


def _is_content_header(tree: DomTree, header: Node) -> bool:
    following = (tree.nodes[i] for i in range(header.end, header.parent.end))
    next_element = next((node for node in following if node.tag != TEXT_NODE_TAG), None)
    return (
        header.parent.index > 0 and next_element is not None and next_element.tag == "p"
    )


def _find_repeated_entries(tree: DomTree, char_counts: list[int]) -> set[int]:
    """Return the node indices of comments and teasers that the markup does not label as such.

    These are sibling containers with the same structure, each a link followed by a text block.
    If the page has no other text, they are its main content and nothing is returned.
    """
    first_texts = tree.first_texts(char_counts)
    candidates = {
        node.parent
        for node in tree.nodes[1:]
        if node.tag in BLOCK_TAGS
        and node.parent.tag in ("article", "div", "li")
        and char_counts[node.index]
        and not tree.in_link[first_texts[node.index].index]
        and tree.in_link[first_texts[node.parent.index].index]
    }
    signatures = {
        node: (node.parent, node.tag, *_get_leading_tags(tree, node))
        for node in candidates
    }
    signature_counts = Counter(signatures.values())
    entries = [node for node in candidates if signature_counts[signatures[node]] > 1]
    if sum(char_counts[entry.index] for entry in entries) >= char_counts[0]:
        return set()
    return {entry.index for entry in entries}


def _get_leading_tags(tree: DomTree, container: Node) -> list[str]:
    leading_nodes = tree.nodes[
        container.index : min(container.index + MAX_SIGNATURE_NODES, container.end)
    ]
    return [node.tag for node in leading_nodes]
