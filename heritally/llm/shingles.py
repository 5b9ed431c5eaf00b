"""Convert texts to sets of word shingles, sorted in a corpus-wide order with frequent shingles last."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from heritally.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from heritally.llm.frames import count_slots
from heritally.llm.texts import Texts

# Number of low bits in a token that hold the shingle hash. The high bits hold its frequency level.
HASH_BITS = 57


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sets of integer tokens, each representing a shingle of ``width`` words.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``width`` words yields
    one shingle, or none if it has no words. ``levels`` holds the frequency level of each hash table slot.
    """

    width: int
    levels: Broadcast

    def sets(self, texts: Texts) -> Iterator[np.ndarray]:
        """Yield the distinct tokens of each text in ascending order."""
        hashes, offsets = _shingle_hashes(texts, self.width)
        levels = self.levels.value[
            _hash_to_slots(hashes, len(self.levels.value))
        ].astype(np.int64)
        tokens = levels << HASH_BITS | (hashes >> (64 - HASH_BITS)).view(np.int64)
        for start, end in pairwise(offsets.tolist()):
            sorted_tokens = np.sort(tokens[start:end])
            yield sorted_tokens[changes(sorted_tokens)]


def fit_shingler(docs: DataFrame, width: int, sketch_bits: int) -> Shingler:
    """Fit a ``Shingler`` by counting all shingles in a sketch of ``2 ** sketch_bits`` counters.

    Counters within the collision noise of rare shingles get level 0; the rest get the bit length of their
    excess over the median. The ordering is only an optimization: the join is exact under any token order.
    """
    n_slots = 1 << sketch_bits
    levels = count_slots(
        docs,
        lambda texts: _hash_to_slots(_shingle_hashes(texts, width)[0], n_slots),
        n_slots,
        _frequency_levels,
    )
    return Shingler(width, docs.sparkSession.sparkContext.broadcast(levels))


def _frequency_levels(counters: np.ndarray) -> np.ndarray:
    median, median_plus_sigma = np.quantile(counters, (0.5, 0.84))
    is_frequent = counters > median + 3 * (median_plus_sigma - median) + 1
    levels = np.zeros(len(counters), np.uint8)
    levels[is_frequent] = 1 + np.log2(counters[is_frequent] - median)
    return levels


def _shingle_hashes(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.lowered()
    words = texts.words()
    word_counts = words.counts()
    shingle_counts = np.where(
        word_counts < width, word_counts > 0, word_counts - width + 1
    )
    offsets = lengths_to_offsets(shingle_counts)
    hashes = np.empty(offsets[-1], np.uint64)
    for n, ngram_hashes in rolling_hashes(texts.hashes(words), width):
        text_indices = np.flatnonzero(np.minimum(word_counts, width) == n)
        hashes[concat_ranges(offsets[text_indices], shingle_counts[text_indices])] = (
            ngram_hashes[
                concat_ranges(words.bounds[text_indices], shingle_counts[text_indices])
            ]
        )
    return mix64(hashes), offsets


def _hash_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return hashes.view(np.int64) & (n_slots - 1)
