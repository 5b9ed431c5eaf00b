"""Align two sequences of lines using patience diff."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class MatchingBlock(NamedTuple):
    """A run of ``length`` matching lines, starting at index ``later`` in one sequence and ``earlier`` in the other."""

    later: int
    earlier: int
    length: int


def find_matching_blocks(
    later: Sequence[Hashable], earlier: Sequence[Hashable]
) -> list[MatchingBlock]:
    """Return the blocks of ``later`` that match ``earlier``, ordered and non-overlapping in ``later``.

    A diff preserves line order, so it misses moved or duplicated blocks. A second pass finds these by
    matching each remaining line to its first occurrence in ``earlier`` and extending in both directions.
    """
    matches = align(later, earlier)
    first_positions = {line: j for j, line in reversed(list(enumerate(earlier)))}
    unique_lines = _unique_line_positions(earlier, 0, len(earlier))
    for seed in sorted(range(len(later)), key=lambda i: later[i] not in unique_lines):
        if seed in matches or later[seed] not in first_positions:
            continue
        matches[seed] = first_positions[later[seed]]
        for step in (1, -1):
            i, j = seed + step, matches[seed] + step
            while 0 <= i < len(later) and 0 <= j < len(earlier) and i not in matches:
                if later[i] != earlier[j]:
                    break
                matches[i] = j
                i, j = i + step, j + step

    blocks = []
    for i, j in sorted(matches.items()):
        if matches.get(i - 1) == j - 1:
            blocks[-1] = blocks[-1]._replace(length=blocks[-1].length + 1)
        else:
            blocks.append(MatchingBlock(i, j, 1))
    return blocks


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> dict[int, int]:
    """Return an order-preserving mapping from ``left`` indices to matching ``right`` indices using patience diff.

    The common prefix and suffix are matched first, then the longest common subsequence of the lines that
    occur exactly once on each side. The same steps are applied to the gaps between these anchors.
    """
    matches = {}
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            matches[left_start] = right_start
            left_start, right_start = left_start + 1, right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches[left_end] = right_end
        right_pos = _unique_line_positions(right, right_start, right_end)
        common = [
            (i, right_pos[line])
            for line, i in _unique_line_positions(left, left_start, left_end).items()
            if line in right_pos
        ]
        for i, j in _longest_increasing_subsequence(common):
            matches[i] = j
            gaps.append((left_start, i, right_start, j))
            left_start, right_start = i + 1, j + 1
        if common:
            gaps.append((left_start, left_end, right_start, right_end))
    return matches


def _unique_line_positions(
    lines: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions = {}
    for i in range(start, end):
        positions[lines[i]] = None if lines[i] in positions else i
    return {line: i for line, i in positions.items() if i is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        nodes[pile : pile + 1] = [(pair, nodes[pile - 1] if pile else None)]
    subsequence = []
    node = nodes[-1] if nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
