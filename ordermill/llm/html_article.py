"""Select the DOM subtree that contains the article from the blocks left after template removal.

Teasers and user comments vary between pages just as the article does, so only their DOM position distinguishes them.
"""

from collections import Counter
from collections.abc import Iterator

from ordermill.llm.html_blocks import Block, Element

_CONTAINER_TAGS = set("article body center div form main section td".split())


def select_article_blocks(blocks: list[Block]) -> list[Block]:
    """Return the blocks marked up as the article, falling back to the subtree with the headline and the most text."""
    blocks = _select_by_markup(blocks, prominence=1) or blocks
    return (
        _select_by_markup(blocks, prominence=2)
        or _select_by_longest_prose(blocks)
        or blocks
    )


def _select_by_markup(blocks: list[Block], prominence: int) -> list[Block]:
    """Return the blocks with at least the given prominence, adding the page's headline if they have none."""
    marked = [block for block in blocks if block.prominence >= prominence]
    if any(block.element.tag == "h1" for block in marked):
        return marked
    with_headline = [
        block
        for block in blocks
        if block.prominence >= prominence or block.element.tag == "h1"
    ]
    return with_headline if _is_substantial(marked, blocks) else []


def _select_by_longest_prose(blocks: list[Block]) -> list[Block]:
    """Select the subtree that contains the most text and its headline.

    Siblings with the same tag and classes are included, since an article may span several sections.
    """
    containers = [_nearest_container(block) for block in blocks]
    text_lengths = Counter()
    for container, block in zip(containers, blocks):
        text_lengths[container] += len(block.text)
    if not text_lengths:
        return []
    subtree = max(text_lengths, key=text_lengths.get)
    preceding = [block.element for block in blocks[containers.index(subtree) :: -1]]
    if headline := next(
        (
            element
            for tag in ("h1", "h2", "h3")
            for element in preceding
            if element.tag == tag
        ),
        None,
    ):
        headline_ancestors = set(_iter_ancestors(headline))
        subtree = next(
            element
            for element in _iter_ancestors(subtree)
            if element in headline_ancestors
        )

    def is_in_article(block: Block) -> bool:
        return any(
            e.parent is subtree.parent and e.look == subtree.look
            for e in _iter_ancestors(block.element)
        )

    selected = list(filter(is_in_article, blocks))
    return selected if _is_substantial(selected, blocks) else []


def _is_substantial(selected: list[Block], all_blocks: list[Block]) -> bool:
    """Check that the selection has at least a quarter of the text. This rejects teasers marked up as articles."""
    return 4 * sum(len(block.text) for block in selected) >= sum(
        len(block.text) for block in all_blocks
    )


def _nearest_container(block: Block) -> Element:
    """Return the nearest enclosing container. One with only text nodes is treated as a paragraph and skipped."""
    return next(
        element
        for element in _iter_ancestors(block.element)
        if not element.parent
        or element.tag in _CONTAINER_TAGS
        and element.children.keys() != {"#text"}
    )


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
