"""Filter repetitive texts by the fraction of their characters in duplicate lines and n-grams.

Each text is evaluated independently during the scan. Word n-grams are compared by 64-bit rolling hashes.
An n-gram can repeat only if its first n - 1 words do, so each larger n has fewer candidate positions.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from heritally.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    find_run_offsets,
)
from heritally.llm.frames import Columns, apply_text_udf, with_struct_fields
from heritally.llm.texts import TextSegments, Texts

# Maximum allowed repetition fractions, from Rae et al. (2021), appendix A.
REPETITION_LIMITS = {
    "dup_line_share": 0.30,
    "dup_line_char_share": 0.20,
    "top_2gram_share": 0.20,
    "top_3gram_share": 0.18,
    "top_4gram_share": 0.16,
    "dup_5gram_share": 0.15,
    "dup_6gram_share": 0.14,
    "dup_7gram_share": 0.13,
    "dup_8gram_share": 0.12,
    "dup_9gram_share": 0.11,
    "dup_10gram_share": 0.10,
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_WINDOW = 3
_LONGEST_TOP_GRAM = 4
_LONGEST_GRAM = 10
_SYMBOL_MASK = bytes(byte in b"#*$%&|<>" for byte in range(256))
_UTF8_CONTINUATION_MASK = bytes(0x80 <= byte < 0xC0 for byte in range(256))


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. The first two are the base rules; a value equal to its threshold passes."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_word: float = 0.1
    repetition_limits: Mapping[str, float] = field(
        default_factory=REPETITION_LIMITS.copy
    )


def measure_repetition(docs: DataFrame) -> DataFrame:
    """Add repetition metrics for each text.

    Words are split on ASCII whitespace and compared case-sensitively.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line. ``dup_line_share`` is their fraction
      of all non-blank lines, and ``dup_line_char_share`` is the fraction of ``word_chars`` they contain.
    * ``n_repeat_words``: words in a repeated 3-gram, including its first occurrence.
    * ``top_2gram_share`` to ``top_4gram_share``: fraction of word characters covered by the most frequent
      repeated n-gram, with ties broken by highest coverage.
    * ``dup_5gram_share`` to ``dup_10gram_share``: fraction of word characters in previously seen n-grams.

    Characters in overlapping n-grams are counted once. All metrics are 0 for null and blank texts.
    """
    fields = [f"{name} long" for name in _COUNT_COLUMNS] + [
        f"{name} double" for name in REPETITION_LIMITS
    ]
    return with_struct_fields(
        docs, apply_text_udf(_compute_repetition_metrics, ", ".join(fields))
    )


def evaluate_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Add the ``measure_repetition`` metrics, ``base_failed``, the names of the ``failed_rules``, and ``kept``.

    Null and empty texts fail the minimum word count. Duplicate rows are evaluated independently and get
    the same result.
    """
    rules, n_words = rules or QualityRules(), col("n_words")
    base_violations: dict[str, Column] = {
        "n_words": n_words < rules.min_words,
        "n_repeat_words": 100 * col("n_repeat_words")
        > rules.max_repeat_word_percent * n_words,
    }
    violations = base_violations | {
        "n_symbols": col("n_symbols") > rules.max_symbols_per_word * n_words
    }
    violations |= {
        name: col(name) > limit for name, limit in rules.repetition_limits.items()
    }
    failed = array_compact(
        array(*(when(condition, name) for name, condition in violations.items()))
    )
    results = {
        "base_failed": base_violations["n_words"] | base_violations["n_repeat_words"],
        "failed_rules": failed,
    }
    return (
        measure_repetition(docs)
        .withColumns(results)
        .withColumn("kept", size("failed_rules") == 0)
    )


def _compute_repetition_metrics(texts: Texts) -> Columns:
    words = texts.words()
    text_ids = words.owners()
    # UTF-8 continuation bytes are never whitespace, so each belongs to the last word that starts before it.
    word_indices = (
        np.searchsorted(
            words.starts, np.flatnonzero(texts.flags(_UTF8_CONTINUATION_MASK)), "right"
        )
        - 1
    )
    char_offsets = lengths_to_offsets(
        words.ends - words.starts - np.bincount(word_indices, minlength=len(text_ids))
    )
    word_chars = np.diff(char_offsets[words.bounds])

    def sum_by_text(
        positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids[positions], values, len(texts)).astype(np.int64)

    starts, ends, is_duplicate = _find_nonblank_lines(texts, words)
    metrics = {
        "n_words": words.counts(),
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(texts.flags(_SYMBOL_MASK)), texts.starts)
        ),
        "n_dup_lines": sum_by_text(starts[is_duplicate]),
        "dup_line_share": sum_by_text(starts[is_duplicate])
        / np.maximum(sum_by_text(starts), 1),
    }
    coverage = {
        "dup_line_char_share": sum_by_text(
            starts, (char_offsets[ends] - char_offsets[starts]) * is_duplicate
        )
    }

    for n, positions, bounds in _find_repeated_ngrams(
        texts.hashes(words), words, text_ids
    ):
        if n == _REPEAT_WINDOW:
            sorted_pos = np.sort(positions)
            metrics["n_repeat_words"] = sum_by_text(
                sorted_pos, _non_overlapping_ends(sorted_pos, n) - sorted_pos
            )
        if n <= _LONGEST_TOP_GRAM:
            coverage[f"top_{n}gram_share"] = _top_ngram_chars(
                positions, bounds, n, char_offsets, text_ids, len(texts)
            )
        else:
            duplicate_pos = np.sort(np.delete(positions, bounds[:-1]))
            chars = (
                char_offsets[_non_overlapping_ends(duplicate_pos, n)]
                - char_offsets[duplicate_pos]
            )
            coverage[f"dup_{n}gram_share"] = sum_by_text(duplicate_pos, chars)
    return metrics | {
        name: chars / np.maximum(word_chars, 1) for name, chars in coverage.items()
    }


def _find_nonblank_lines(
    texts: Texts, words: TextSegments
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's word index range and whether it duplicates an earlier line in the same text."""
    lines = texts.lines()
    starts = np.searchsorted(words.starts, lines.starts)
    ends = np.searchsorted(words.starts, lines.ends)
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[
        np.unique(
            texts.hashes(lines) + mix64(lines.owners().view(np.uint64)),
            return_index=True,
        )[1]
    ] = False
    has_words = ends > starts
    return starts[has_words], ends[has_words], is_duplicate[has_words]


def _find_repeated_ngrams(
    hashes: np.ndarray, words: TextSegments, text_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the start positions of n-grams repeated within a text (grouped by n-gram), and group bounds."""
    positions = np.arange(len(hashes))
    words_remaining = words.bounds[text_ids + 1] - positions
    ngram_hashes = mix64(text_ids.view(np.uint64)) * GOLDEN_RATIO_64 + hashes
    for n in range(2, _LONGEST_GRAM + 1):
        in_bounds = words_remaining[positions] >= n
        positions = positions[in_bounds]
        ngram_hashes = (
            ngram_hashes[in_bounds] * GOLDEN_RATIO_64 + hashes[positions + n - 1]
        )
        order = np.argsort(ngram_hashes)
        counts = np.diff(find_run_offsets(ngram_hashes[order]))
        repeated = order[np.repeat(counts > 1, counts)]
        repeated = repeated[np.lexsort((positions[repeated], ngram_hashes[repeated]))]
        positions = positions[repeated]
        ngram_hashes = ngram_hashes[repeated]
        yield n, positions, lengths_to_offsets(counts[counts > 1])


def _non_overlapping_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the end positions of n-grams with sorted ``starts``, clipping each to the start of the next."""
    ends = starts + n
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends


def _top_ngram_chars(
    starts: np.ndarray,
    bounds: np.ndarray,
    n: int,
    char_offsets: np.ndarray,
    text_ids: np.ndarray,
    text_count: int,
) -> np.ndarray:
    ends = _non_overlapping_ends(starts, n)
    last = bounds[1:] - 1
    ends[last] = starts[last] + n
    chars = np.add.reduceat(char_offsets[ends] - char_offsets[starts], bounds[:-1])
    packed_max = np.zeros(text_count, np.int64)
    np.maximum.at(packed_max, text_ids[starts[last]], np.diff(bounds) << 32 | chars)
    return packed_max & 0xFFFFFFFF
