"""Extract a page's article text from the slots of a populated wrapper."""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from playshelf.llm.html_tokens import HEADINGS, LINKS, is_furniture
from playshelf.llm.wrappers import Node, Slot, text_hash

# Text counts as template text if it appears in its slot on every page, and on at least this many.
MIN_TEMPLATE_PAGES = 3

_CONTAINER_TAGS = frozenset("article center div main page section td".split())
_PROSE_TAGS = HEADINGS | frozenset("blockquote dd dt li p pre td th".split())


class _Block(NamedTuple):
    place: int
    path: tuple[Node, ...]
    is_links: bool
    is_constant: bool
    differs_elsewhere: bool
    weight: float

    @property
    def is_title(self) -> bool:
        return _tag(self.path[-1]) == "h1"

    @property
    def varies(self) -> bool:
        return not (self.is_links or self.is_constant)


def extract_article_text(
    wrapper: Node,
    texts: list[str],
    n_host_pages: int,
    slot_overrides: dict[int, Slot] | None = None,
) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    Drops slots under boilerplate elements, then selects an `article` element, falling back to the
    container with most of the variable text. Menus and template text inside it are also removed.
    `slot_overrides` replaces slots by block index when the wrapper covers only some host pages.
    """
    min_pages = max(MIN_TEMPLATE_PAGES, n_host_pages / 2)
    blocks = _remove_boilerplate(
        sorted(
            _iter_weighted_blocks(
                wrapper, (), texts, slot_overrides or {}, min_pages, 1.0
            )
        )
    )
    article_blocks = _select_article_blocks(blocks) or _select_densest_container(blocks)
    return "\n\n".join(texts[block.place] for block in article_blocks)


def _iter_weighted_blocks(
    node: Node,
    path: tuple[Node, ...],
    texts: list[str],
    slot_overrides: dict[int, Slot],
    min_pages: float,
    factor: float,
) -> Iterator[_Block]:
    """Yield blocks weighted by text length plus their slot's mean, down-weighting record lists."""
    if not node.is_group:
        path = (*path, node)
        if node.repeated and len(node.children) > 1:
            factor /= 8
    for child in node.children:
        if not child.slot:
            yield from _iter_weighted_blocks(
                child, path, texts, slot_overrides, min_pages, factor
            )
            continue
        for index in child.slot.blocks:
            slot = slot_overrides.get(index, child.slot)
            differs = not (slot.constants and text_hash(texts[index]) in slot.constants)
            is_constant = not differs and slot.pages >= min_pages
            weight = len(texts[index]) + slot.chars / slot.pages / len(slot.blocks)
            yield _Block(
                index, path, child.label == LINKS, is_constant, differs, factor * weight
            )


def _remove_boilerplate(blocks: list[_Block]) -> list[_Block]:
    """Drop blocks under boilerplate elements, exempting page-level containers.

    A container is exempt, even with a name like `sidebar-left`, if it holds the title and most of
    the text or is returned by `_find_content_ancestors`.
    """
    weights = _sum_weights_by_element([block for block in blocks if block.varies])
    half_weight = max(weights.values(), default=0) / 2
    exempt_ids = {
        id(node)
        for title in blocks
        if title.is_title
        for node in title.path
        if _tag(node) in (*_CONTAINER_TAGS, "form")
        and weights[id(node)] - title.weight > half_weight
    }
    exempt_ids.update(
        id(node) for block in blocks for node in _find_content_ancestors(block.path)
    )

    def is_content(block: _Block) -> bool:
        in_article = False
        for node in block.path:
            if is_furniture(node.label) and id(node) not in exempt_ids:
                # A header may contain the site name or the page title; keep only the page title.
                is_page_title = block.is_title and (
                    in_article or block.differs_elsewhere
                )
                return is_page_title and "header" in node.label.split(".")
            in_article = in_article or node.label.startswith(("article", "main"))
        return True

    return list(filter(is_content, blocks))


def _find_content_ancestors(path: tuple[Node, ...]) -> Sequence[Node]:
    """Return all ancestors of a `main` element, or the `form` ancestors of an `article`."""
    for depth, node in enumerate(path):
        if node.label.startswith("main"):
            return path[:depth]
        if node.label.startswith("article"):
            return [ancestor for ancestor in path[:depth] if _tag(ancestor) == "form"]
    return ()


def _select_article_blocks(blocks: list[_Block]) -> list[_Block]:
    """Select blocks from the `article` with the title or a substantial share of the text.

    Nested `article` elements are treated as comments and excluded.
    """
    articles = {}
    for block in blocks:
        article_ancestors = [
            node for node in block.path if node.label.startswith("article")
        ]
        if len(article_ancestors) == 1:
            articles.setdefault(id(article_ancestors[0]), []).append(block)

    def score_article(article: list[_Block]) -> tuple[bool, float]:
        return any(block.is_title for block in article), sum(
            block.weight for block in article
        )

    best_article = max(articles.values(), key=score_article, default=[])
    has_title, weight = score_article(best_article)
    if not has_title and 3 * weight < sum(
        block.weight for block in blocks if block.varies
    ):
        return []
    all_constant = not any(block.varies for block in best_article)

    def is_article_content(block: _Block) -> bool:
        label = block.path[-1].label
        if block.is_links:
            return block.is_title or (label in _PROSE_TAGS and label != "li")
        return block.varies or block.is_title or label in _PROSE_TAGS or all_constant

    return list(filter(is_article_content, best_article))


def _select_densest_container(blocks: list[_Block]) -> list[_Block]:
    """Select blocks from the deepest container with at least two thirds of the variable text.

    If the container has no title, extend the selection back to the nearest preceding title.
    """
    candidates = [block for block in blocks if block.varies]
    candidates = candidates or [block for block in blocks if not block.is_links]
    if not candidates:
        return []
    weights = _sum_weights_by_element(candidates)
    min_weight = 2 / 3 * max(weights.values())
    _, container_id = max(
        (depth, id(node))
        for block in candidates
        for depth, node in enumerate(block.path)
        if weights[id(node)] >= min_weight and _tag(node) in _CONTAINER_TAGS
    )
    container_blocks = [
        block for block in candidates if container_id in map(id, block.path)
    ]
    start, end = container_blocks[0].place, container_blocks[-1].place
    if not any(block.is_title for block in container_blocks):
        title_indexes = [
            block.place
            for block in candidates
            if block.is_title and block.place < start
        ]
        start = max(title_indexes, default=start)
    return [block for block in candidates if start <= block.place <= end]


def _sum_weights_by_element(blocks: list[_Block]) -> Counter:
    """Return the total block weight under each element, keyed by `id(node)`."""
    weights = Counter()
    for block in blocks:
        for node in block.path:
            weights[id(node)] += block.weight
    return weights


def _tag(node: Node) -> str:
    return node.label.partition(".")[0]
