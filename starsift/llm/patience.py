"""Align two sequences of lines with patience diff and detect moved blocks."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise


def find_matching_blocks(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the matching blocks of lines in order, as ``(source_start, target_start, length)`` tuples.

    The common prefix and suffix are matched first. The longest common subsequence of the lines that
    are unique on both sides is then used as anchors, and the gaps between anchors are aligned the same way.
    """
    matches = []
    gaps = [(0, len(source), 0, len(target))]
    while gaps:
        start, end, target_start, target_end = gaps.pop()
        while (
            start < end
            and target_start < target_end
            and source[start] == target[target_start]
        ):
            matches.append((start, target_start))
            start, target_start = start + 1, target_start + 1
        while (
            start < end
            and target_start < target_end
            and source[end - 1] == target[target_end - 1]
        ):
            end, target_end = end - 1, target_end - 1
            matches.append((end, target_end))
        source_index, target_index = _index_unique_lines(
            source, start, end
        ), _index_unique_lines(target, target_start, target_end)
        if anchors := _longest_increasing_subsequence(
            [
                (i, target_index[line])
                for line, i in source_index.items()
                if line in target_index
            ]
        ):
            matches += anchors
            bounds = pairwise(
                [(start - 1, target_start - 1), *anchors, (end, target_end)]
            )
            gaps += [
                (i1 + 1, i2, j1 + 1, j2)
                for (i1, j1), (i2, j2) in bounds
                if i1 + 1 < i2 and j1 + 1 < j2
            ]

    diagonals = groupby(
        enumerate(sorted(matches)),
        lambda entry: (entry[1][0] - entry[0], entry[1][1] - entry[0]),
    )
    return [
        (*run[0][1], len(run)) for run in (list(entries) for _, entries in diagonals)
    ]


def find_moved_blocks(
    source: Sequence[Hashable],
    target: Sequence[Hashable],
    matching_blocks: Iterable[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Yield blocks of equal lines that are moved relative to ``matching_blocks`` or duplicated in ``source``.

    Each unmatched line, rarest first, is matched to its first occurrence in ``target``, and the match
    is extended in both directions (Heckel, CACM 1978). Blocks may overlap.
    """
    counts = Counter(target)
    first_positions = {line: i for i, line in reversed(list(enumerate(target)))}
    matched = {
        i for start, _, length in matching_blocks for i in range(start, start + length)
    }
    for _, i in sorted(
        (counts[line], i) for i, line in enumerate(source) if line in counts
    ):
        if i in matched:
            continue
        start, end, shift = i, i + 1, first_positions[source[i]] - i
        while (
            min(start, start + shift) > 0
            and source[start - 1] == target[start - 1 + shift]
        ):
            start -= 1
        while (
            end < min(len(source), len(target) - shift)
            and source[end] == target[end + shift]
        ):
            end += 1
        matched.update(range(start, end))
        yield start, start + shift, end - start


def _index_unique_lines(
    lines: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions = {}
    for i in range(start, end):
        positions[lines[i]] = None if lines[i] in positions else i
    return {line: i for line, i in positions.items() if i is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs increasing in the second element, using patience sort with backpointers."""
    pile_tops, nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1], nodes[pile : pile + 1] = [pair[1]], [
            (pair, nodes[pile - 1] if pile else None)
        ]
    subsequence = []
    node = nodes[-1] if nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
