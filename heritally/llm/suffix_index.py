"""An incremental suffix array index for detecting previously seen fixed-length substrings.

Uses the logarithmic method of Bentley and Saxe. Each batch gets its own suffix array, which is checked
against the existing levels and then added as a new level. Levels in the same size class merge like
carries in a binary counter, which keeps both the number of levels and the merges per suffix low.
"""

from typing import NamedTuple

import numpy as np

from heritally.llm.arrays import (
    changes,
    lengths_to_offsets,
    concat_ranges,
    merge_intervals,
)

_SUFFIXES_PER_SCAN = 1 << 12
_SUFFIXES_PER_MERGE = 1 << 16


class Level(NamedTuple):
    """A ``text`` buffer and the start offsets of its indexed ``suffixes``, sorted by prefix."""

    text: np.ndarray
    suffixes: np.ndarray


class SuffixIndex:
    """Suffix arrays sorted by the first ``depth`` bytes of each suffix. Each distinct prefix is indexed once."""

    def __init__(self, depth: int):
        self.depth = depth
        self.levels: list[Level] = []

    def add(self, text: bytes, starts: np.ndarray) -> np.ndarray:
        """Index the suffixes at ascending ``starts`` and return a mask of those whose prefix was already seen."""
        data = np.frombuffer(text, np.uint8)
        prefixes = self._heads(data)[starts]
        order = np.argsort(prefixes, kind="stable")
        prefixes = prefixes[order]
        is_new = changes(prefixes)
        for level in self.levels:
            order, prefixes = order[is_new], prefixes[is_new]
            successors = level.suffixes.take(
                self._merge_places(level, prefixes), mode="clip"
            )
            is_new = self._heads(level.text)[successors] != prefixes
        order = order[is_new]

        if len(order):
            self.levels.append(self._trimmed(Level(data, starts[order])))
        while len(self.levels) > 1 and _size_class(self.levels[-2]) <= _size_class(
            self.levels[-1]
        ):
            self.levels[-2:] = [self._merged(*self.levels[-2:])]
        is_duplicate = np.ones(len(starts), bool)
        is_duplicate[order] = False
        return is_duplicate

    def _heads(self, text: np.ndarray) -> np.ndarray:
        """Return a zero-copy view of the first ``depth`` bytes of every suffix."""
        return np.ndarray(
            len(text) - self.depth + 1, f"S{self.depth}", text, strides=(1,)
        )

    def _merge_places(self, level: Level, prefixes: np.ndarray) -> np.ndarray:
        """Find the insertion points of sorted ``prefixes`` in a level's suffix array using a blockwise merge scan."""
        level_prefixes = self._heads(level.text)
        positions = np.full(len(prefixes), len(level.suffixes))
        cursor = 0
        for start in range(0, len(level.suffixes), _SUFFIXES_PER_SCAN):
            block = level.suffixes[start : start + _SUFFIXES_PER_SCAN]
            end = np.searchsorted(prefixes, level_prefixes[block[-1:]], "right")[0]
            if end > cursor:
                positions[cursor:end], cursor = (
                    start
                    + np.searchsorted(level_prefixes[block], prefixes[cursor:end]),
                    end,
                )
        return positions

    def _merged(self, older: Level, newer: Level) -> Level:
        blocks = np.array_split(
            newer.suffixes, 1 + len(newer.suffixes) // _SUFFIXES_PER_MERGE
        )
        positions = np.concatenate(
            [
                self._merge_places(older, self._heads(newer.text)[block])
                for block in blocks
            ]
        )
        suffixes = np.insert(
            older.suffixes, positions, newer.suffixes + len(older.text)
        )
        return Level(np.concatenate((older.text, newer.text)), suffixes)

    def _trimmed(self, level: Level) -> Level:
        """Compact a level by dropping bytes that are not part of any indexed prefix."""
        starts, ends = merge_intervals(level.suffixes, level.suffixes + self.depth)
        shifts = starts - lengths_to_offsets(ends - starts)[:-1]
        remapped_suffixes = (
            level.suffixes
            - shifts[np.searchsorted(starts, level.suffixes, "right") - 1]
        )
        return Level(
            level.text[concat_ranges(starts, ends - starts)], remapped_suffixes
        )


def _size_class(level: Level) -> int:
    return len(level.suffixes).bit_length()
