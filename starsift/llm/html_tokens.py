"""Tokenize possibly malformed HTML into a balanced stream of block tags and text blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Inline elements and void (contentless) elements.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements, ARIA roles and class or id keywords that indicate boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav noscript select svg template".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies dialog discussion disqus foot "
    "footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related replies reply respond search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar".split()
)
# Suffix appended to the label of an element whose attributes mark it as boilerplate.
BOILERPLATE_MARKER = "!"
# Elements nested deeper than this are flattened into their parent; their text is kept.
MAX_DEPTH = 100

# For elements with optional end tags: the open tags they implicitly close, and the tags that bound that search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
}
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Class names such as has-sidebar or tag-social describe an element's context or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:has|no|with|without|tag|category)[-_]")


class TextBlock(NamedTuple):
    """Decoded, whitespace-normalized text between two block tags, with the number of characters inside links."""

    text: str
    link_chars: int


def tokenize_html(html: str) -> Iterator[str | TextBlock | None]:
    """Yield a label when a block element opens, a :class:`TextBlock` for text, and ``None`` when an element closes.

    A label is the tag name followed by its classes and id with digits removed, joined by dots. Scripts,
    styles, comments and the title are skipped, and missing end tags are inferred.
    """
    open_tags: list[str] = []
    # For each open element, the number of unlabelled inline elements with the same tag that are open inside it.
    same_tag_counts: list[int] = []
    text_buffer = []
    link_chars = 0
    in_link = False
    position = 0
    for match in (*_MARKUP_PATTERN.finditer(html), None):
        if raw_text := html[position : match.start() if match else None]:
            text_buffer.append(_decode_entities(raw_text))
            link_chars += len(text_buffer[-1].strip()) if in_link else 0
        depth, label = 0, None
        if match:
            position, (_, is_end_tag, tag, attributes) = match.end(), match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            if (
                tag in VOID_TAGS
                or tag in ("html", "head", "body")
                or tag in ("svg", "path")
                and attributes.endswith("/")
            ):
                text_buffer.append("" if tag in INLINE_TAGS else " ")
                continue
            label = None if is_end_tag else _build_label(tag, attributes)
            if tag in INLINE_TAGS and not (
                label and label.endswith(BOILERPLATE_MARKER)
            ):
                if not open_tags or open_tags[-1] != tag:
                    continue
                same_tag_counts[-1] += -1 if is_end_tag else 1
                if same_tag_counts[-1] >= 0:
                    continue
            depth = (
                _depth_after_end_tag(open_tags, tag)
                if is_end_tag
                else _depth_for_start_tag(open_tags, tag)
            )

        if text_buffer and (text := " ".join("".join(text_buffer).split())):
            yield TextBlock(text, min(link_chars, len(text)))
        text_buffer, link_chars = [], 0
        if depth < len(open_tags):
            yield from [None] * (len(open_tags) - depth)
            del open_tags[depth:], same_tag_counts[depth:]
            in_link = False
        if label and depth < MAX_DEPTH:
            open_tags.append(tag)
            same_tag_counts.append(0)
            yield label


def _decode_entities(raw_text: str) -> str:
    if "&" not in raw_text:
        return raw_text
    # Truncate very long numeric references: Python refuses to parse them, and they are not valid code points anyway.
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw_text))


def _build_label(tag: str, attributes: str) -> str:
    if not attributes:
        return tag
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [
        name
        for key in ("class", "id", "role", "itemprop")
        for name in attrs.get(key, "").split()
    ]
    words = re.findall(
        r"[A-Z]?[a-z0-9]+|[A-Z]+",
        " ".join(name for name in names if not _MODIFIER_CLASS_PATTERN.match(name)),
    )
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    is_hidden = is_hidden or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    is_boilerplate = is_hidden or any(
        word.lower().rstrip("0123456789") in BOILERPLATE_KEYWORDS for word in words
    )
    label = ".".join([tag, *sorted({re.sub(r"[\d.!]", "", name) for name in names})])
    return label + BOILERPLATE_MARKER if is_boilerplate else label


def _depth_after_end_tag(open_tags: list[str], tag: str) -> int:
    matching_tags = HEADING_TAGS if tag in HEADING_TAGS else (tag,)
    return next(
        (
            depth
            for depth in reversed(range(len(open_tags)))
            if open_tags[depth] in matching_tags
        ),
        len(open_tags),
    )


def _depth_for_start_tag(open_tags: list[str], tag: str) -> int:
    if tag in _IMPLIED_END_TAGS:
        tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
        for depth in reversed(range(len(open_tags))):
            if open_tags[depth] in tags_to_close:
                return depth
            if open_tags[depth] in boundary_tags:
                break
    is_in_paragraph = bool(open_tags) and (
        open_tags[-1] == "p" or open_tags[-1] in HEADING_TAGS
    )
    return len(open_tags) - (is_in_paragraph and tag not in INLINE_TAGS)
