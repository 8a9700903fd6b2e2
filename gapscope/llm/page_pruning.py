"""Extract a page's main content by pruning DOM subtrees using site-wide node importance scores."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from itertools import takewhile

from gapscope.llm.page_tree import HEADINGS, Block, Node, Page

# Maps a node or block key to (style count, presentation importance, content importance).
Importances = Mapping[int, tuple[int, float, float]]

# Controls how fast a node's presentation score outweighs its descendants as its style count grows.
_ATTENUATION = 0.9
_DEFAULT_IMPORTANCE = (0, 1.0, 1.0)
_MAX_LINK_DENSITY = 0.6
_BYLINE_CHARS = 60
# Above this length, text next to a headline is the article body rather than a summary and byline.
_SUMMARY_CHARS = 400
_ATOMIC_TAGS = {"dl", "ol", "table", "ul"}
_ARTICLE_HEADER = re.compile("(?:article|entry|post|story).*header", re.IGNORECASE)


def extract_page_text(
    page: Page, importances: Importances, min_importance: float
) -> str:
    """Return the text blocks left in the main subtree after pruning, joined by blank lines."""
    blocks = _remove_boilerplate(page)
    if not blocks:
        return ""
    blocks = _remove_comment_threads(page, blocks)
    content_scores = [
        importances.get(node.key, _DEFAULT_IMPORTANCE)[2] for node in page.nodes
    ]
    core = _find_core_node(page, blocks, content_scores)
    # The threshold is relative to the core node, so an article repeated across a site is kept.
    threshold = min_importance * content_scores[core.number]
    prune_mask = _compute_prune_mask(
        page, blocks, importances, content_scores, core, threshold
    )

    def should_keep(block: Block) -> bool:
        if prune_mask[block.node.number]:
            return False
        is_boilerplate = importances.get(block.key, _DEFAULT_IMPORTANCE)[2] < threshold
        return not is_boilerplate or content_scores[block.node.number] < min_importance

    main_subtree = _find_main_subtree(page, list(filter(should_keep, blocks)), core)
    in_subtree = _subtree_mask(page, [main_subtree])
    # Articles may share a headline, but one outside every container may be the site's name.
    keep_headline = main_subtree.parent is not None
    return "\n\n".join(
        block.text
        for block in blocks
        if in_subtree[block.node.number]
        if should_keep(block) or (keep_headline and block.element == "h1")
    )


def _remove_boilerplate(page: Page) -> list[Block]:
    """Drop blocks that the markup identifies as boilerplate, such as menus, ads and comments.

    A wrapper around the main content is kept regardless of its label, as are the headings in an
    article's own header.
    """
    prose_chars = _subtree_sums(page, page.blocks, map(_count_prose_chars, page.blocks))
    headline_counts = _subtree_sums(
        page, page.blocks, (block.element == "h1" for block in page.blocks)
    )
    main_nodes = [node for node in page.nodes if node.tag.main]
    wrappers = _collect_ancestors(
        node
        for node in main_nodes
        if node.tag.name != "article" or headline_counts[node.number]
    )
    boilerplate_ancestors = _collect_ancestors(
        node.parent for node in page.nodes if node.tag.side
    )

    def wraps_main_content(node: Node) -> bool:
        is_layout_wrapper = node in boilerplate_ancestors and (
            node.tag.name == "form" or "side" in node.tag.label
        )
        has_most_prose = 2 * prose_chars[node.number] > prose_chars[
            0
        ] and not _is_header(node)
        return node in wrappers or (
            has_most_prose and (is_layout_wrapper or headline_counts[node.number] > 0)
        )

    # Treat an article nested inside the headlined article as a comment.
    headlined_articles = [
        node
        for node in main_nodes
        if node.tag.name == "article" and headline_counts[node.number]
    ]
    in_article = _subtree_mask(page, headlined_articles)
    in_main = _subtree_mask(page, main_nodes)
    boilerplate = {
        node for node in page.nodes if node.tag.side and not wraps_main_content(node)
    }
    boilerplate |= {
        n for n in main_nodes if n.tag.name == "article" and in_article[n.number]
    } - set(headlined_articles)

    def is_article_header(node: Node) -> bool:
        label_matches = _ARTICLE_HEADER.search(node.tag.label) is not None
        return label_matches or (_is_header(node) and in_main[node.number])

    drop_text = _subtree_mask(page, boilerplate)
    drop_heading = _subtree_mask(
        page, [n for n in boilerplate if not is_article_header(n)]
    )
    return [
        b
        for b in page.blocks
        if not (drop_heading if b.element in HEADINGS else drop_text)[b.node.number]
    ]


def _remove_comment_threads(page: Page, blocks: list[Block]) -> list[Block]:
    """Drop unlabelled comment threads: similar sibling nodes with bylines after the main text."""
    leading_indices: dict[Node, list[int]] = defaultdict(list)
    for block_idx, block in enumerate(blocks):
        for node in _iter_path_to_root(block.node):
            if len(leading_indices[node]) == 2:
                break
            leading_indices[node].append(block_idx)

    def has_byline(node: Node) -> bool:
        if len(leading_indices[node]) < 2:
            return False
        first, second = (blocks[block_idx] for block_idx in leading_indices[node])
        markup_differs = (first.node.key, first.element) != (
            second.node.key,
            second.element,
        )
        return (
            markup_differs
            and len(first.text) <= _BYLINE_CHARS
            and first.element not in HEADINGS
        )

    sibling_groups = defaultdict(list)
    for node in page.nodes[1:]:
        if leading_indices[node] and node.tag.name in ("article", "div", "li"):
            sibling_groups[node.parent, node.tag.name, node.tag.label].append(node)
    first_prose_idx = next(
        (i for i, b in enumerate(blocks) if _count_prose_chars(b) > _BYLINE_CHARS), 0
    )
    threads = [
        parent
        for (parent, _, _), posts in sibling_groups.items()
        if len(posts) > 1
        and leading_indices[parent][0] > first_prose_idx
        and all(map(has_byline, posts))
    ]
    in_thread = _subtree_mask(page, threads)
    if any(in_thread[block.node.number] and block.element == "h1" for block in blocks):
        return blocks
    return [block for block in blocks if not in_thread[block.node.number]]


def _find_core_node(
    page: Page, blocks: list[Block], content_scores: list[float]
) -> Node:
    """Return the node with the most prose, weighted by content importance.

    If content marked up as main contains a headline, nodes in main content take priority.
    """
    in_main = _subtree_mask(page, [node for node in page.nodes if node.tag.main])
    weights: dict[Node, float] = defaultdict(float)
    for block in blocks:
        weights[block.node] += _count_prose_chars(block) * (
            0.1 + content_scores[block.node.number]
        )
    has_main_headline = any(
        block.element == "h1" and in_main[block.node.number] for block in blocks
    )
    return max(
        weights,
        key=lambda node: (has_main_headline and in_main[node.number], weights[node]),
    )


def _compute_prune_mask(
    page: Page,
    blocks: list[Block],
    importances: Importances,
    content_scores: list[float],
    core: Node,
    threshold: float,
) -> list[bool]:
    """Flag subtrees with low importance or high link density, unless they contain the core node.

    A subtree's composite importance blends its root's presentation importance with the
    length-weighted importance of the text it contains.
    """
    chars = _subtree_sums(page, blocks, (len(block.text) for block in blocks))
    link_chars = _subtree_sums(
        page, blocks, (b.link_chars * (b.element != "h1") for b in blocks)
    )
    weighted_sums = [0.0] * len(chars)
    composite = [0.0] * len(chars)
    for block in blocks:
        weighted_sums[block.node.number] += (
            len(block.text) * content_scores[block.node.number]
        )
    for node in reversed(page.nodes[1:]):
        i, (n_styles, presentation, _) = node.number, importances.get(
            node.key, _DEFAULT_IMPORTANCE
        )
        content_weight = _ATTENUATION**n_styles if node.children else 1.0
        composite[i] = (
            1 - content_weight
        ) * presentation + content_weight * weighted_sums[i] / max(chars[i], 1)
        weighted_sums[node.parent.number] += composite[i] * chars[i]

    core_path = set(_iter_path_to_root(core))
    atomic_nodes = [
        node
        for node in page.nodes
        if node.tag.name in _ATOMIC_TAGS and node not in core_path
    ]
    in_atomic = _subtree_mask(
        page, [child for node in atomic_nodes for child in node.children]
    )
    pruned_roots = [
        node
        for i, node in enumerate(page.nodes)
        if node not in core_path and not in_atomic[i]
        if composite[i] < threshold or link_chars[i] > _MAX_LINK_DENSITY * chars[i]
    ]
    return _subtree_mask(page, pruned_roots)


def _find_main_subtree(page: Page, blocks: list[Block], core: Node) -> Node:
    """Find the smallest subtree containing the article.

    The search walks up from the headline, or from the core node if there is no headline.
    """
    prose_chars = _subtree_sums(page, blocks, map(_count_prose_chars, blocks))
    in_main = _subtree_mask(page, [node for node in page.nodes if node.tag.main])
    # Prefer the last headline before the core node: it is the article title, not the site name.
    body_start = next(
        (i for i, b in enumerate(blocks) if b.node is core and _count_prose_chars(b)), 0
    )
    headlines = [
        b.node
        for b in [*reversed(blocks[:body_start]), *blocks[body_start:]]
        if b.element == "h1"
    ]
    start_node = max(headlines, key=lambda node: in_main[node.number], default=core)
    if in_main[start_node.number]:
        main_ancestors = [
            node for node in _iter_path_to_root(start_node) if node.tag.main
        ]
        return next(
            n
            for n in main_ancestors
            if 3 * prose_chars[n.number] >= prose_chars[main_ancestors[-1].number]
        )

    def is_fragment(node: Node) -> bool:
        """Return whether the node is a single paragraph or one of several named sections."""
        if [block.element for block in node.blocks] == [
            node.tag.name
        ] and not node.children:
            return True
        is_named = bool(node.tag.label) or node.tag.name == "section"
        same_tag_siblings = [
            sibling for sibling in node.parent.children if sibling.tag == node.tag
        ]
        return (
            is_named
            and sum(prose_chars[sibling.number] > 0 for sibling in same_tag_siblings)
            > 1
        )

    min_chars = (
        min(prose_chars[0] / 3, _SUMMARY_CHARS) if headlines else prose_chars[0] * 2 / 3
    )
    *candidates, root = _iter_path_to_root(start_node)
    return next(
        (
            n
            for n in candidates
            if prose_chars[n.number] >= min_chars and not is_fragment(n)
        ),
        root,
    )


def _is_header(node: Node) -> bool:
    return "header" in node.tag.name + node.tag.label.lower()


def _count_prose_chars(block: Block) -> int:
    return (
        0 if block.element in HEADINGS else max(len(block.text) - block.link_chars, 0)
    )


def _iter_path_to_root(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _collect_ancestors(nodes: Iterable[Node | None]) -> set[Node]:
    """Return the given nodes and all their ancestors."""
    visited: set[Node] = set()
    for node in nodes:
        visited.update(
            takewhile(
                lambda ancestor: ancestor not in visited, _iter_path_to_root(node)
            )
        )
    return visited


def _subtree_mask(page: Page, roots: Collection[Node]) -> list[bool]:
    """Return a per-node boolean mask that is true for ``roots`` and their descendants."""
    mask = [False] * len(page.nodes)
    if roots:
        for node in roots:
            mask[node.number] = True
        for node in page.nodes[1:]:
            mask[node.number] |= mask[node.parent.number]
    return mask


def _subtree_sums(page: Page, blocks: list[Block], values: Iterable[int]) -> list[int]:
    """Sum the per-block ``values`` over each node's subtree."""
    totals = [0] * len(page.nodes)
    for block, value in zip(blocks, values, strict=True):
        totals[block.node.number] += value
    for node in reversed(page.nodes[1:]):
        totals[node.parent.number] += totals[node.number]
    return totals
