"""Wrapper induction with union-free regular expressions over token streams (Crescenzi, Mecca and Merialdo, VLDB 2001).

Each page starts as the simplest expression that matches it. Aligning expressions generalizes them: differing
texts become slots, runs of similar nodes become repeated groups, and nodes missing from some become optional.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from itertools import chain, groupby

from starsift.llm.html_tokens import BOILERPLATE_MARKER, TextBlock, tokenize_html

TEXT_LABEL = "#text"
# Label prefix of a multi-node group.
GROUP_LABEL = "("
MAX_GROUP_NODES = 4
# In a container's label, precedes the tag of its leading content.
FIRST_CHILD_MARKER = ".:"
# Nodes with a higher fraction of their text in links are treated as navigation.
MAX_LINK_DENSITY = 0.7
# Layout elements, whose tags carry no information about their content.
CONTAINER_TAGS = frozenset("center div table tbody td tr".split())


@dataclass(slots=True)
class WrapperNode:
    """An element, group or text node, with totals over the ``pages`` that contain it.

    ``checksum`` is the hash of its text if that is identical on all of those pages, and is None for a slot.
    ``first`` and ``last`` are the equivalent checksums for the first and last text in a run.
    ``blocks`` is set only on nodes of the current page; on a text node, it holds indices into that page's text blocks.
    """

    label: str
    children: Sequence[WrapperNode] = ()
    chars: int = 0
    link_chars: int = 0
    checksum: int | None = None
    pages: int = 1
    instances: int = 1
    is_repeated: bool = False
    is_optional: bool = False
    first: int | None = None
    last: int | None = None
    blocks: Sequence[int] | None = None

    @property
    def tag(self) -> str:
        """The label without classes or markers."""
        return self.label.partition(".")[0].rstrip(BOILERPLATE_MARKER)

    @property
    def is_navigation(self) -> bool:
        """Whether the link density exceeds ``MAX_LINK_DENSITY``."""
        return self.link_chars > MAX_LINK_DENSITY * self.chars

    def walk(self) -> Iterator[WrapperNode]:
        """Yield this node and all its descendants, in no particular order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children

    def shape(self) -> str:
        """Return the nested label structure as a string. Merging nodes of the same shape is order-independent."""
        return f"{self.label}<{''.join([child.shape() for child in self.children])}>"

    def expression(self) -> str:
        """Render the node as a regular expression, with ``#text`` for a slot and ``#fixed`` for template text."""
        body = "".join(child.expression() for child in self.children)
        if self.label == TEXT_LABEL:
            body = TEXT_LABEL if self.checksum is None else "#fixed"
        elif not self.label.startswith(GROUP_LABEL):
            body = f"<{self.label}>{body}</>"
        quantifier = ("", "?", "+", "*")[2 * self.is_repeated + self.is_optional]
        return f"({body}){quantifier}" if quantifier else body

    def to_json(self) -> str:
        """Serialize all fields except ``blocks``."""

        def serialize_node(node: WrapperNode) -> list:
            totals = (
                node.chars,
                node.link_chars,
                node.checksum,
                node.pages,
                node.instances,
            )
            metadata = (node.is_repeated, node.is_optional, node.first, node.last)
            return [
                node.label,
                list(map(serialize_node, node.children)),
                *totals,
                *metadata,
            ]

        return json.dumps(serialize_node(self), separators=(",", ":"))

    @staticmethod
    def from_json(text: str) -> WrapperNode:
        """Deserialize the output of :meth:`to_json`."""

        def deserialize_node(label: str, children: list, *fields) -> WrapperNode:
            return WrapperNode(
                label, [deserialize_node(*child) for child in children], *fields
            )

        return deserialize_node(*json.loads(text))


def read_page(html: str) -> tuple[WrapperNode, list[str]]:
    """Parse a page into its expression tree and its text blocks in document order."""
    texts, label_stack, sibling_stack = [], [], [[]]
    for token in tokenize_html(html):
        if token is None:
            children = _collapse_repeats(sibling_stack.pop())
            sibling_stack[-1].append(_make_element_node(label_stack.pop(), children))
        elif isinstance(token, TextBlock):
            checksum = zlib.crc32(token.text.encode())
            char_counts = (len(token.text), token.link_chars)
            sibling_stack[-1].append(
                WrapperNode(
                    TEXT_LABEL,
                    (),
                    *char_counts,
                    checksum,
                    first=checksum,
                    last=checksum,
                    blocks=[len(texts)],
                )
            )
            texts.append(token.text)
        else:
            label_stack.append(token)
            sibling_stack.append([])
    return _make_parent_node("body", _collapse_repeats(sibling_stack[0])), texts


def merge_nodes(nodes: Sequence[WrapperNode], on_one_page: bool = False) -> WrapperNode:
    """Merge nodes with the same label into an expression that matches everything any of them matches."""
    if len(nodes) == 1:
        return nodes[0]
    children = []
    for column in _align_sequences([node.children for node in nodes]):
        child = merge_nodes(column, on_one_page)
        is_newly_optional = len(column) < len(nodes) and not child.is_optional
        children.append(
            replace(child, is_optional=True) if is_newly_optional else child
        )

    merged = WrapperNode(
        nodes[0].label, children, checksum=nodes[0].checksum, pages=0, instances=0
    )
    merged.first, merged.last = nodes[0].first, nodes[-1].last
    for node in nodes:
        merged.chars += node.chars
        merged.link_chars += node.link_chars
        merged.pages += node.pages
        merged.instances += node.instances
        merged.is_repeated |= node.is_repeated
        merged.is_optional |= node.is_optional
        if node.checksum != merged.checksum:
            merged.checksum = None
        if node.first != merged.first and not on_one_page:
            merged.first = None
        if node.last != merged.last and not on_one_page:
            merged.last = None
        if node.blocks is not None:
            merged.blocks = merged.blocks or []
            merged.blocks += node.blocks
    if on_one_page:
        # Combine the checksums so that a menu counts as template text even though its entries differ.
        merged.pages, merged.checksum = 1, sum(node.checksum or 0 for node in nodes)
    return merged


def _make_parent_node(label: str, children: Sequence[WrapperNode]) -> WrapperNode:
    node = WrapperNode(label, children, blocks=[])
    for child in children:
        node.chars += child.chars
        node.link_chars += child.link_chars
    return node


def _make_element_node(label: str, children: Sequence[WrapperNode]) -> WrapperNode:
    """Build an element node. Container labels include their leading tag, so a menu and an article don't look like repeats."""
    element = leading_node = _make_parent_node(label, children)
    while leading_node.children and (
        leading_node.tag in CONTAINER_TAGS or leading_node.label.startswith(GROUP_LABEL)
    ):
        leading_node = leading_node.children[0]
    if leading_node is not element and not label.endswith(BOILERPLATE_MARKER):
        element.label += FIRST_CHILD_MARKER + (
            "a" if leading_node.is_navigation else leading_node.tag
        )
    return element


def _labels(nodes: Sequence[WrapperNode]) -> list[str]:
    return [node.label for node in nodes]


def _make_group_node(nodes: Sequence[WrapperNode]) -> WrapperNode:
    group = _make_parent_node(f"{GROUP_LABEL}{' '.join(_labels(nodes))})", nodes)
    group.pages = group.instances = max(node.pages for node in nodes)
    if all(node.blocks is None for node in nodes):
        group.blocks = None
    return group


def _collapse_repeats(nodes: list[WrapperNode]) -> list[WrapperNode]:
    """Collapse each run of siblings that repeats a short label sequence into a single repeated node."""
    if len(nodes) < 2:
        return nodes
    runs = (list(run) for _, run in groupby(nodes, lambda node: node.label))
    nodes = [_make_repeated_node(run) if len(run) > 1 else run[0] for run in runs]
    for period in range(2, min(MAX_GROUP_NODES, len(nodes) // 2) + 1):
        labels, collapsed, start = _labels(nodes), [], 0
        while start < len(nodes):
            end = start + period
            while labels[end : end + period] == labels[start : start + period]:
                end += period
            if end - start > period:
                collapsed.append(
                    _make_repeated_node(
                        [
                            _make_group_node(nodes[i : i + period])
                            for i in range(start, end, period)
                        ]
                    )
                )
                start = end
            else:
                collapsed.append(nodes[start])
                start += 1
        nodes = collapsed
    return nodes


def _make_repeated_node(instances: list[WrapperNode]) -> WrapperNode:
    repeated = merge_nodes(instances, on_one_page=True)
    repeated.is_repeated = True
    return repeated


def _align_sequences(
    sequences: list[Sequence[WrapperNode]],
) -> list[Sequence[WrapperNode]]:
    """Progressively align node sequences and return the columns of corresponding nodes."""
    first_labels = _labels(sequences[0])
    if all(_labels(sequence) == first_labels for sequence in sequences[1:]):
        return list(zip(*sequences))

    groups = {
        node.label: _labels(node.children)
        for node in chain(*sequences)
        if node.label.startswith(GROUP_LABEL)
    }
    columns: list[list[WrapperNode]] = []
    for sequence in sequences:
        for group_labels in groups.values():
            sequence = _wrap_single_groups(sequence, group_labels)
        matcher = SequenceMatcher(
            None, [column[0].label for column in columns], _labels(sequence)
        )
        aligned = []
        for opcode, col_start, col_end, seq_start, seq_end in matcher.get_opcodes():
            aligned += columns[col_start:col_end]
            if opcode == "equal":
                for column, node in zip(
                    columns[col_start:col_end], sequence[seq_start:seq_end]
                ):
                    column.append(node)
            else:
                aligned += [[node] for node in sequence[seq_start:seq_end]]
        columns = aligned
    return columns


def _wrap_single_groups(
    nodes: Sequence[WrapperNode], group_labels: list[str]
) -> list[WrapperNode]:
    """Wrap single occurrences of ``group_labels`` in group nodes, so they align with another sequence's repeated group."""
    labels, grouped, i = _labels(nodes), [], 0
    while i < len(nodes):
        is_match = (
            len(group_labels) > 1 and labels[i : i + len(group_labels)] == group_labels
        )
        grouped.append(
            _make_group_node(nodes[i : i + len(group_labels)]) if is_match else nodes[i]
        )
        i += len(group_labels) if is_match else 1
    return grouped
