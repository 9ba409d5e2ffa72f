"""Select the text slots of a wrapper that contain a page's article.

The article body is the region with the most varying non-link text across all pages of the host,
unless a region nearer the headline has a comparable score. The selection expands to an enclosing
``article`` element, or else back to the headline. Boilerplate, navigation and template text are excluded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, takewhile
from math import sqrt

from starsift.llm.html_tokens import BOILERPLATE_MARKER, BOILERPLATE_TAGS, HEADING_TAGS
from starsift.llm.wrappers import FIRST_CHILD_MARKER, TEXT_LABEL, WrapperNode

# Elements that divide a page into regions.
REGION_TAGS = frozenset("article body center div form main section td".split())
# Text counts as template text if it is identical on this many pages: the current page and three others.
TEMPLATE_MIN_PAGES = 4
# Notices look like ordinary article paragraphs, so they need a higher threshold.
NOTICE_MIN_PAGES = 8
# Minimum average length for a paragraph in the article header to count as the lead. Bylines and dates are shorter.
MIN_LEAD_CHARS = 80

# Nonzero so that regions can still be ranked when a host shows the same article on every page.
_TEMPLATE_WEIGHT = 0.01
# Weight of text in a list of records or under a template heading, such as reader comments.
_WIDGET_WEIGHT = 0.1
# Boost for text near the headline.
_HEADLINE_WEIGHT = 3
# Boost for text inside an element marked up as the article or the main content.
_ARTICLE_WEIGHT = 5

# The nodes from the root of a wrapper down to a given node.
_NodePath = tuple[WrapperNode, ...]


def find_article_blocks(wrapper: WrapperNode) -> list[int]:
    """Return the article's block indices, given a wrapper that has been merged with the current page."""
    headline_path, body_path = _locate_article(wrapper)
    body = body_path[-1]
    article = next(filter(_is_article, reversed(body_path)), None)
    body_end = max(
        _iter_block_indices(slot for slot, _ in _iter_own_text_nodes(body)), default=-1
    )
    comment_section = _find_comment_section(body)

    def is_excluded(part: WrapperNode) -> bool:
        if any(part is node for node in body_path):
            return False
        if part is comment_section or _is_boilerplate(part, wrapper):
            return True
        if not _is_region(part):
            return False
        if (
            _is_widget(part)
            and min(_iter_block_indices(part.walk()), default=body_end) > body_end
        ):
            return True
        return _is_article(part) if article else body is wrapper or _is_repeated(part)

    content_nodes = (
        [article]
        if article
        else [body, *_iter_continuations(headline_path, body_path, body_end)]
    )
    content_nodes += _find_lead_paragraphs(headline_path)
    slots = [
        slot
        for node in content_nodes
        for slot in _iter_text_nodes(node, is_excluded)
        if not slot.is_navigation
    ]
    if not all(map(_is_template, slots)):
        slots = [
            slot
            for slot in slots
            if not _is_template(slot) or 2 * slot.pages < content_nodes[0].pages
        ]
    title_nodes = list(headline_path[-1].walk()) if headline_path else []
    # Pages with the same headline are versions of one article, so a shared first or last paragraph need not be a notice.
    are_different_articles = any(
        slot.label == TEXT_LABEL and slot.checksum is None for slot in title_nodes
    )
    return sorted(
        set(_iter_block_indices(slots + title_nodes)).difference(
            _iter_notice_blocks(slots) if are_different_articles else ()
        )
    )


def _locate_article(root: WrapperNode) -> tuple[_NodePath, _NodePath]:
    """Return the paths to the headline (empty if there is none) and to the article body."""
    regions = sorted(
        ((_score_region(path), path) for path in _iter_regions((root,))),
        key=lambda entry: -entry[0],
    )
    candidates = [
        (score, path)
        for score, path in regions
        if score * _HEADLINE_WEIGHT >= regions[0][0]
    ]

    def find_nearest_region(headline_path: _NodePath) -> tuple[float, _NodePath]:
        return max(
            candidates, key=lambda entry: _common_path_depth(headline_path, entry[1])
        )

    def rank_headline(headline_path: _NodePath) -> tuple:
        score, path = find_nearest_region(headline_path)
        is_site_header = any(map(_is_header, headline_path)) and not any(
            map(_is_article, headline_path)
        )
        tag = headline_path[-1].tag
        return (
            tag == "h1",
            not is_site_header,
            score,
            tag == "h2",
            _common_path_depth(headline_path, path),
        )

    def is_valid_headline(headline_path: _NodePath) -> bool:
        _, path = find_nearest_region(headline_path)
        precedes_body = min(_iter_block_indices(headline_path[-1].walk())) <= min(
            _iter_block_indices(path[-1].walk()), default=0
        )
        return (
            headline_path[-1].tag == "h1"
            or precedes_body
            and _common_path_depth(headline_path, path) > 1
        )

    headline_path = max(
        filter(is_valid_headline, _iter_headlines((root,))),
        key=rank_headline,
        default=(),
    )
    return headline_path, find_nearest_region(headline_path)[1]


def _iter_continuations(
    headline_path: _NodePath, body_path: _NodePath, body_end: int
) -> Iterator[WrapperNode]:
    """Yield the paragraphs between the headline and the body, and nodes that continue the body after a break such as an ad."""
    common_depth = _common_path_depth(headline_path, body_path)
    if common_depth < 2:
        return
    headline_start = min(_iter_block_indices(headline_path[-1].walk()))
    for parent, path_child in pairwise(body_path[common_depth - 1 :]):
        content_nodes = (
            node
            for node in parent.children
            if not node.is_navigation and not _is_boilerplate(node, body_path[0])
        )
        siblings = [
            (min(_iter_block_indices(node.walk()), default=-1), node)
            for node in content_nodes
            if node is not path_child
        ]
        for start, node in siblings:
            if (
                headline_start <= start < body_end
                and not _is_widget(node)
                and any(descendant.tag == "p" for descendant in node.walk())
            ):
                yield node
        yield from takewhile(
            lambda part: part.label == path_child.label,
            (node for start, node in siblings if start > body_end),
        )


def _find_lead_paragraphs(headline_path: _NodePath) -> list[WrapperNode]:
    """Return the lead paragraphs in the article header that contains the headline."""
    if (
        len(headline_path) < 2
        or not _is_header(headline_path[-2])
        or not any(map(_is_semantic_content, headline_path))
    ):
        return []
    paragraphs = (
        node
        for node in headline_path[-2].children
        if node.tag == "p" and not _is_boilerplate(node, headline_path[0])
    )
    return [
        node for node in paragraphs if node.chars >= MIN_LEAD_CHARS * node.instances
    ]


def _find_comment_section(body: WrapperNode) -> WrapperNode | None:
    """Return the body's trailing list of records if it follows a template heading, as reader comments typically do."""
    if len(body.children) < 3:
        return None
    *_, heading, list_node = body.children
    items = [
        item for item in list_node.children if item.tag == "li" and _is_repeated(item)
    ]
    has_records = any(
        sum(field.tag not in ("ol", "ul") for field in item.children) > 1
        for item in items
    )
    return list_node if has_records and _is_template_heading(heading) else None


def _iter_notice_blocks(slots: Iterable[WrapperNode]) -> Iterator[int]:
    """Yield the first or last block of a run of paragraphs if it is identical on every page of the host."""
    for slot in slots:
        if slot.blocks and slot.checksum is None and slot.pages >= NOTICE_MIN_PAGES:
            if slot.first is not None:
                yield min(slot.blocks)
            if slot.last is not None:
                yield max(slot.blocks)


def _iter_regions(path: _NodePath) -> Iterator[_NodePath]:
    """Yield the path to each region of the current page, skipping boilerplate."""
    if _is_region(path[-1]):
        yield path
    for child in path[-1].children:
        if (
            child.blocks is not None
            and child.label != TEXT_LABEL
            and not _is_boilerplate(child, path[0])
        ):
            yield from _iter_regions((*path, child))


def _iter_headlines(path: _NodePath) -> Iterator[_NodePath]:
    """Yield the path to each candidate article headline on the current page, skipping site-wide headings."""
    for child in path[-1].children:
        if (
            child.blocks is None
            or child.label == TEXT_LABEL
            or _is_boilerplate(child, path[0])
            and not _is_header(child)
        ):
            continue
        if child.tag not in ("h1", "h2", "h3"):
            yield from _iter_headlines((*path, child))
        elif slots := [slot for slot in child.walk() if slot.blocks]:
            is_site_header = any(map(_is_header, (*path, child)[:2])) and all(
                slot.checksum is not None for slot in slots
            )
            if any(map(_is_article, path)) or not (
                is_site_header or all(map(_is_template, slots))
            ):
                yield (*path, child)


def _score_region(path: _NodePath) -> float:
    """Score a region by the weighted length of its own non-link text per page. Repeated regions score lower."""
    region = path[-1]
    weighted_chars = sum(
        (slot.chars - slot.link_chars)
        * (_TEMPLATE_WEIGHT if _is_template(slot) or tag in HEADING_TAGS else 1)
        for slot, tag in _iter_own_text_nodes(region)
    )
    in_semantic_content = any(
        _is_semantic_content(node) and not _is_repeated(node) for node in path
    )
    in_widget = any(map(_is_widget, path[1:][-2:]))
    weight = (_ARTICLE_WEIGHT if in_semantic_content else 1) * (
        _WIDGET_WEIGHT if in_widget else 1
    )
    return weight * weighted_chars / sqrt(region.pages * region.instances)


def _iter_own_text_nodes(part: WrapperNode) -> Iterator[tuple[WrapperNode, str]]:
    """Yield each text slot with its parent's tag, skipping nested regions and boilerplate."""
    for child in part.children:
        if child.label == TEXT_LABEL:
            yield child, part.tag
        elif not _is_region(child) and not _is_boilerplate(child, part):
            yield from _iter_own_text_nodes(child)


def _iter_text_nodes(
    part: WrapperNode, is_excluded: Callable[[WrapperNode], bool]
) -> Iterator[WrapperNode]:
    for child in part.children:
        if child.label == TEXT_LABEL:
            yield child
        elif not is_excluded(child):
            yield from _iter_text_nodes(child, is_excluded)


def _iter_block_indices(nodes: Iterable[WrapperNode]) -> Iterator[int]:
    return (block for node in nodes for block in node.blocks or ())


def _common_path_depth(left_path: _NodePath, right_path: _NodePath) -> int:
    return sum(
        left_node is right_node for left_node, right_node in zip(left_path, right_path)
    )


def _is_article(part: WrapperNode) -> bool:
    return part.tag == "article"


def _is_semantic_content(part: WrapperNode) -> bool:
    return part.tag in ("article", "main") or ".articleBody" in part.label


def _is_header(part: WrapperNode) -> bool:
    return "header" in part.label.partition(FIRST_CHILD_MARKER)[0]


def _is_repeated(part: WrapperNode) -> bool:
    return part.instances > part.pages


def _is_template(slot: WrapperNode) -> bool:
    return slot.checksum is not None and slot.pages >= TEMPLATE_MIN_PAGES


def _is_template_heading(part: WrapperNode) -> bool:
    return part.tag in HEADING_TAGS - {"h1"} and any(map(_is_template, part.children))


def _is_boilerplate(part: WrapperNode, root: WrapperNode) -> bool:
    """Return whether an element is marked up as boilerplate and does not enclose the article.

    An element encloses the article (e.g. a form around the whole page) if it contains all headlines
    that vary between pages. If none is known to vary, it must contain a headline and have either
    most of the text or article markup.
    """
    if not part.label.endswith(BOILERPLATE_MARKER) and part.tag not in BOILERPLATE_TAGS:
        return False
    if _is_header(part) or not any(
        descendant.label.startswith(("h1", "main")) for descendant in part.walk()
    ):
        return True
    if varying_count := _count_varying_headlines(root):
        return _count_varying_headlines(part) < varying_count
    has_most_text = (
        2 * (part.chars - part.link_chars) / part.pages
        > (root.chars - root.link_chars) / root.pages
    )
    return not (has_most_text or _is_semantic_content(part) and not _is_repeated(part))


def _count_varying_headlines(part: WrapperNode) -> int:
    """Count the headlines on the current page whose text differs on other pages."""
    headlines = (descendant for descendant in part.walk() if descendant.tag == "h1")
    return sum(
        slot.checksum is None
        for headline in headlines
        for slot in headline.children
        if slot.blocks
    )


def _is_region(part: WrapperNode) -> bool:
    """Return whether a node is a region. Repeated sections and text-only elements are not, as they form a single text."""
    if part.tag not in REGION_TAGS or not _is_repeated(part) or _is_article(part):
        return part.tag in REGION_TAGS
    is_section = part.tag == "section" or any(
        child.tag == "h2" for child in part.children[:1]
    )
    return not is_section and any(child.label != TEXT_LABEL for child in part.children)


def _is_widget(part: WrapperNode) -> bool:
    """Return whether a region is a repeated record (with fields such as author and comment) or has a template heading."""
    if not _is_region(part) or not part.children:
        return False
    has_template_heading = _is_template_heading(part.children[0])
    if not (has_template_heading or _is_repeated(part)) or any(
        descendant.tag == "h1" for descendant in part.walk()
    ):
        return False
    slots = [descendant for descendant in part.walk() if descendant.label == TEXT_LABEL]
    return len(slots) > 1 if _is_repeated(part) else not all(map(_is_template, slots))
