"""Maximal repeats from an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    size = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:size]) ^ int.from_bytes(other[:size])
    return size - (diff_bits.bit_length() + 7) // 8


def iter_lcp_intervals(
    strings: Sequence[bytes], min_depth: int
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree of sorted strings bottom-up, using a stack over their LCP array.

    Yields ``(depth, start, end)`` for each maximal range of two or more strings whose longest common
    prefix is exactly ``depth`` bytes, where ``depth`` is at least ``min_depth``.
    """
    stack: list[tuple[int, int]] = []
    for end, depth in enumerate(
        chain(map(common_prefix, strings, strings[1:]), [-1]), 1
    ):
        start = end - 1
        while stack and stack[-1][0] > depth:
            closed_depth, start = stack.pop()
            yield closed_depth, start, end
        if depth >= min_depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, start))


def iter_maximal_repeats(
    suffixes: Sequence[bytes], left_contexts: Sequence[bytes], min_length: int
) -> Iterator[tuple[list[int], int, int]]:
    """Yield the repeats of at least ``min_length`` bytes that cannot be extended without losing an occurrence.

    ``suffixes`` must be sorted, and ``left_contexts`` holds the bytes preceding each suffix, reversed.
    Each repeat is yielded as the indexes of all suffixes where it occurs, followed by the number of
    bytes it extends to the left and to the right of their start.

    Every LCP interval is right-maximal. Its suffixes are then extended to the left until their
    preceding bytes differ, and the same is done for each subgroup that still matches.
    """
    for depth, start, end in iter_lcp_intervals(suffixes, 1):
        min_left_length = min_length - depth
        candidates = sorted(
            (i for i in range(start, end) if len(left_contexts[i]) >= min_left_length),
            key=left_contexts.__getitem__,
        )
        for left_length, group_start, group_end in iter_lcp_intervals(
            [left_contexts[i] for i in candidates], max(min_left_length, 0)
        ):
            group = candidates[group_start:group_end]
            # A group contained in one child interval extends further right, and is reported for that child.
            if common_prefix(suffixes[min(group)], suffixes[max(group)]) == depth:
                yield group, left_length, depth
