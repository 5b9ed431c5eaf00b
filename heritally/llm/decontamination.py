"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Tasks compute the same windows over their
documents, look up the hashes, and verify each match word by word. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from heritally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    row_sums,
    find_run_offsets,
    merge_intervals,
)
from heritally.llm.frames import (
    Columns,
    stage,
    apply_text_udf,
    encode_utf8,
    with_struct_fields,
)
from heritally.llm.texts import ALPHANUMERIC_MASK, SPANS_TYPE, TextSegments, Texts
from heritally.scratch import release

_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_items array<string>, hit_spans {SPANS_TYPE}"
)
_SLOTS_PER_WINDOW = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_items`` and ``hit_spans`` to the documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared after ASCII lowercasing.
    A window is ``window`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or
    all words of a shorter item. A document's word is a hit if it falls within a matching window.
    ``hit_spans`` holds the byte spans of consecutive hit words, and ``hit_items`` holds the distinct
    ids of the matching items as sorted strings.

    Null texts and texts without words never match. An item with a null id can match but is not listed.
    The benchmark size is computed eagerly: if it exceeds ``broadcast_bytes``, the benchmark is split into
    shards of about that size, and the corpus is scanned once per shard.
    """
    hits_df = docs.withColumns(
        {
            "hit_items": lit(None).cast("array<string>"),
            "hit_spans": lit(None).cast(SPANS_TYPE),
        }
    )
    staged_dfs = []
    for shard_id, shard in enumerate(_shard_benchmark(benchmark, broadcast_bytes)):
        if shard_id:
            hits_df = stage(hits_df)
            release(*staged_dfs)
            staged_dfs = [hits_df]
        hits_df = _accumulate_hits(
            hits_df,
            docs.sparkSession.sparkContext.broadcast(_build_index(shard, window)),
        )
    return hits_df


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return, unchanged, the rows for which ``find_contamination`` reports no hits."""
    nested_df = docs.select(struct("*").alias("row"), "text")
    return (
        find_contamination(nested_df, benchmark, **options)
        .where(col("n_hit") == 0)
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Run ``find_contamination`` and remove the hit spans from ``text``. Null text becomes an empty string."""

    def remove_spans(texts: Texts, spans: pa.ListArray) -> Columns:
        return {"text": texts.without(texts.pieces(*texts.from_spans(spans)))}

    hits_df = find_contamination(docs, benchmark, **options)
    return with_struct_fields(
        hits_df, apply_text_udf(remove_spans, "text string", col("hit_spans"))
    )


class _WindowIndex(NamedTuple):
    """An index of the distinct benchmark windows of one length, sorted by hash."""

    occupied: np.ndarray
    hashes: np.ndarray
    words: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    def candidates(self, ngram_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``ngram_hashes`` and the window id of every hash match."""
        positions = np.flatnonzero(
            self.occupied[_hash_to_slots(ngram_hashes, len(self.occupied))]
        )
        starts = np.searchsorted(self.hashes, ngram_hashes[positions])
        match_counts = (
            np.searchsorted(self.hashes, ngram_hashes[positions], "right") - starts
        )
        return np.repeat(positions, match_counts), concat_ranges(starts, match_counts)


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(col("item_id").cast("string"), encode_utf8().alias("text"))
    total_bytes = items.agg(
        F.sum(F.length("text") + zeroifnull(octet_length("item_id")) + 1)
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)
    for shard_id in range(num_shards):
        yield items.where(
            pmod(xxhash64("item_id", "text"), num_shards) == shard_id
        ).distinct().toArrow()


def _build_index(items: pa.Table, window: int) -> tuple[list, dict, dict]:
    """Return the item ids, a word-to-id vocabulary, and the ``_WindowIndex`` fields for each window length."""
    texts = Texts(items["text"].to_pylist()).lowered()
    words = texts.words(ALPHANUMERIC_MASK)
    vocabulary = {}
    word_ids = [
        vocabulary.setdefault(word, len(vocabulary))
        for word in _iter_word_bytes(texts, words, slice(None))
    ]
    word_ids = np.array(word_ids, np.int32)
    word_counts = words.counts()

    tables = {}
    for length, ngram_hashes in rolling_hashes(texts.hashes(words), window):
        item_indices = np.flatnonzero(np.minimum(word_counts, window) == length)
        if not len(item_indices):
            continue
        window_counts = word_counts[item_indices] - length + 1
        starts = concat_ranges(words.bounds[item_indices], window_counts)
        order = np.argsort(ngram_hashes[starts])
        hashes = ngram_hashes[starts[order]]
        ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[
            starts[order]
        ]
        offsets = find_run_offsets(
            np.ascontiguousarray(ngrams).view(f"S{4 * length}").ravel()
        )
        occupied = np.zeros(1 << (_SLOTS_PER_WINDOW * len(offsets)).bit_length(), bool)
        occupied[_hash_to_slots(hashes, len(occupied))] = True
        distinct = offsets[:-1]
        tables[length] = (
            occupied,
            hashes[distinct],
            ngrams[distinct],
            offsets,
            np.repeat(item_indices, window_counts)[order],
        )
    return items["item_id"].to_pylist(), vocabulary, tables


def _accumulate_hits(hits_df: DataFrame, index: Broadcast) -> DataFrame:
    """Merge the hits from one benchmark shard with those from previous shards."""

    def add_hits(
        raw_texts: Texts, previous_items: pa.ListArray, previous_spans: pa.ListArray
    ) -> Columns:
        item_ids, vocabulary, tables = index.value
        texts = raw_texts.lowered()
        words = texts.words(ALPHANUMERIC_MASK)
        hit_items = [set(ids or ()) for ids in previous_items.to_pylist()]
        starts, ends = (
            [np.searchsorted(words.starts, offsets)]
            for offsets in texts.from_spans(previous_spans)
        )
        for length, ngram_hashes in rolling_hashes(
            texts.hashes(words), max(tables, default=1)
        ):
            if length not in tables:
                continue
            windows = _WindowIndex(*tables[length])
            positions, text_indices, window_ids = _verify_hash_matches(
                texts, words, vocabulary, windows, ngram_hashes
            )
            starts.append(positions)
            ends.append(positions + length)
            for text_index, window_id in set(
                zip(text_indices.tolist(), window_ids.tolist(), strict=True)
            ):
                item_indices = windows.items[
                    windows.item_bounds[window_id] : windows.item_bounds[window_id + 1]
                ]
                hit_items[text_index].update(
                    item_ids[item_index] for item_index in item_indices.tolist()
                )

        merged_starts, merged_ends = _merge_ranges_per_text(
            np.concatenate(starts), np.concatenate(ends), words
        )
        spans = texts.pieces(words.starts[merged_starts], words.ends[merged_ends - 1])
        sorted_ids = [sorted(ids - {None}) for ids in hit_items]
        flat_ids = pa.array(
            [item_id for ids in sorted_ids for item_id in ids], pa.string()
        )
        return {
            "n_words": words.counts(),
            "n_hit": row_sums(merged_ends - merged_starts, spans.bounds),
            "hit_items": to_list_array(
                lengths_to_offsets([len(ids) for ids in sorted_ids]), flat_ids
            ),
            "hit_spans": texts.to_spans(spans),
        }

    return with_struct_fields(
        hits_df,
        apply_text_udf(add_hits, _HITS_SCHEMA, col("hit_items"), col("hit_spans")),
    )


def _verify_hash_matches(
    texts: Texts,
    words: TextSegments,
    vocabulary: dict[bytes, int],
    windows: _WindowIndex,
    ngram_hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start word index, text index and window id of each exact match that lies within a single text."""
    positions, window_ids = windows.candidates(ngram_hashes)
    length = windows.words.shape[1]
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    word_indices, inverse = np.unique(
        positions[:, None] + np.arange(length), return_inverse=True
    )
    word_ids = np.array(
        [
            vocabulary.get(word, -1)
            for word in _iter_word_bytes(texts, words, word_indices)
        ],
        np.int32,
    )
    is_exact = (word_ids[inverse.reshape(-1, length)] == windows.words[window_ids]).all(
        axis=1
    )
    is_valid = is_exact & (positions + length <= words.bounds[text_indices + 1])
    return positions[is_valid], text_indices[is_valid], window_ids[is_valid]


def _merge_ranges_per_text(
    starts: np.ndarray, ends: np.ndarray, words: TextSegments
) -> tuple[np.ndarray, np.ndarray]:
    """Merge word index ranges, inserting a gap between texts so that ranges in adjacent texts stay separate."""
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    starts, ends = merge_intervals(starts + text_indices, ends + text_indices)
    text_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), starts, "right")
        - 1
    )
    return starts - text_indices, ends - text_indices


def _iter_word_bytes(
    texts: Texts, words: TextSegments, indices: np.ndarray | slice
) -> Iterator[bytes]:
    for start, end in zip(
        words.starts[indices].tolist(), words.ends[indices].tolist(), strict=True
    ):
        yield texts.buffer[start:end]


def _hash_to_slots(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    return (hashes >> (65 - num_slots.bit_length())).view(np.int64)
