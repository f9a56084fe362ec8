"""Separate article content from surrounding boilerplate using single-page heuristics."""

import re
from collections import Counter
from collections.abc import Collection, Sequence

from storemart.llm.html_tree import Block, Element, Page

MAX_LINK_DENSITY = 0.6

_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _SUBHEADINGS | frozenset("h1 p blockquote pre li".split())
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?comments?(?: \(\d+\))?:?|\d+ (?:responses|replies)|leave a (?:reply|comment)",
    re.I,
)


def _find_comment_blocks(page: Page) -> set[Block]:
    """Return the blocks of comment sections: a heading such as "3 Comments" and all its following siblings."""
    headings = {
        block.parent
        for block in page.blocks
        if block.parent.tag in _SUBHEADINGS and _COMMENTS_HEADING.fullmatch(block.text)
    }
    comment_nodes = []
    for container in {heading.parent for heading in headings}:
        heading_idx = next(
            index for index, child in enumerate(container.children) if child in headings
        )
        comment_nodes += container.children[heading_idx:]
    return page.blocks_within(comment_nodes) | {
        node for node in comment_nodes if isinstance(node, Block)
    }


def _find_largest_text_container(blocks: Sequence[Block]) -> Element:
    """Return the element with the most text in its direct child paragraphs. Ties go to the first element."""
    text_lengths = Counter()
    for block in blocks:
        text_lengths[
            block.parent.parent if block.parent.tag in _PARAGRAPH_TAGS else block.parent
        ] += len(block.text)
    return max(text_lengths, key=text_lengths.get)


def _find_article_root(headline: Element, blocks: Sequence[Block]) -> Element:
    """Return the article element enclosing the headline, or else its lowest common ancestor with the body text."""
    if headline.in_article:
        return next(
            element for element in headline.lineage() if not element.parent.in_article
        )
    headline_ancestors = set(headline.lineage())
    return next(
        element
        for element in _find_largest_text_container(blocks).lineage()
        if element in headline_ancestors
    )


def _filter_by_link_density(blocks: Sequence[Block]) -> list[Block]:
    return [
        block
        for block in blocks
        if block.link_share <= MAX_LINK_DENSITY or block.parent.tag == "h1"
    ]


def extract_article_blocks(page: Page, excluded: Collection[Block] = ()) -> list[Block]:
    """Return the article's blocks in document order, omitting those in `excluded`.

    Marked-up boilerplate and reader comments are removed first. The rest is narrowed to the main element, then to
    the headline's article root and its continuations, and finally to article elements unless the body lies outside
    them. Each step is skipped if the page lacks that structure. Link lists outside article elements are also removed.
    """
    boilerplate = page.blocks_within(
        element for element in page.elements if element.is_chrome
    ) | _find_comment_blocks(page)
    blocks = [
        block
        for block in page.blocks
        if block not in boilerplate and block not in excluded
    ]
    blocks = [block for block in blocks if block.parent.in_main] or blocks
    if headlines := [block.parent for block in blocks if block.parent.tag == "h1"]:
        root = _find_article_root(
            max(headlines, key=lambda headline: headline.in_article),
            _filter_by_link_density(blocks),
        )
        article_blocks = page.blocks_within(
            element for element in page.elements if element.place == root.place
        )
        blocks = [block for block in blocks if block in article_blocks]
        if not _find_largest_text_container(_filter_by_link_density(blocks)).in_article:
            return _filter_by_link_density(blocks)
    return [
        block for block in blocks if block.parent.in_article
    ] or _filter_by_link_density(blocks)
