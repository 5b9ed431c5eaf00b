"""Exact substring deduplication using sharded suffix arrays.

A *window* is the first ``min_bytes`` of a suffix. Its signature is a minimizer (the minimum hash of its short
substrings), so identical windows always share a signature and adjacent windows usually do. A run of windows
with the same signature is a *fragment*.

1. Count signatures without shuffling any text. A fragment whose signature occurs once has no match.
2. Extract the remaining fragments and shard them by signature. Fragments with a hot signature are
   sharded by individual window, so that boilerplate cannot skew a shard.
3. Add each shard's fragments to a ``SuffixIndex``, in batches and in document order.

Hashes are only used to route windows. Every match is found by comparing bytes, so the result is exact.
"""

import math
import zlib
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from heritally.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    flatten_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_run_offsets,
    merge_intervals,
)
from heritally.llm.corpus import Corpus, shuffle_join_results
from heritally.llm.frames import (
    Columns,
    map_batches,
    stage,
    apply_text_udf,
    encode_utf8,
)
from heritally.llm.suffix_index import SuffixIndex
from heritally.llm.texts import CHUNK_BYTES, SPANS_TYPE, Texts, iter_chunks
from heritally.scratch import release
from heritally.session import choose_num_partitions

_MAX_FRAGMENT_WINDOWS = 1 << 12
_COMBINED_FRAGMENTS = 100_000
_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
)


def dedup_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    shard_windows: int = 1 << 19,
    batch_windows: int = 1 << 16,
    hot_fragments: int = 1 << 14,
) -> DataFrame:
    """Deduplicate substrings, adding ``n_bytes``, ``n_removed``, the merged ``removed_spans`` and ``kept_bytes``.

    A UTF-8 byte is removed if it is part of a substring of ``min_bytes`` that also starts in an earlier
    document, or earlier in the same one. Matches may overlap, never cross documents, and are computed on
    the original input. Removal may split a character; use ``drop_repeated_substrings`` to get valid text.
    Nothing is removed from null, empty or short texts. Duplicate rows are treated as a single document.

    The other options only affect performance: ``shard_windows`` and ``batch_windows`` set the windows per
    shard and per batch, and ``hot_fragments`` is the fragment count above which a signature is a hot key.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    corpus = Corpus.of(docs)
    candidates = _find_candidate_fragments(corpus.texts, min_bytes, hot_fragments)
    n_shards = max(
        math.ceil((candidates.agg(F.sum("windows")).first()[0] or 0) / shard_windows), 1
    )
    fragments = _extract_fragment_text(
        shuffle_join_results(corpus.texts, candidates, "doc"), min_bytes, n_shards
    )
    sorted_fragments = _partition_round_robin(fragments, n_shards).sortWithinPartitions(
        "shard", "doc", "start"
    )
    schema = "doc long, start long, end long"
    duplicate_spans = map_batches(
        sorted_fragments,
        lambda batches: _find_repeats(batches, min_bytes, batch_windows),
        schema,
    )
    spans_by_doc = stage(
        duplicate_spans.groupBy("doc").agg(
            collect_list(struct("start", "end")).alias("spans")
        )
    )
    release(candidates)

    def remove_spans(texts: Texts, spans: pa.ListArray) -> Columns:
        removed = texts.pieces(*merge_intervals(*texts.from_spans(spans)))
        return {
            "n_bytes": texts.lengths,
            "n_removed": row_sums(removed.ends - removed.starts, removed.bounds),
            "removed_spans": texts.to_spans(removed),
            "kept_bytes": texts.without(removed),
        }

    return corpus.annotate(
        spans_by_doc,
        apply_text_udf(remove_spans, _RESULT_SCHEMA, corpus.found("spans")),
    )


def drop_repeated_substrings(docs: DataFrame, **options: int) -> DataFrame:
    """Replace ``text`` with the bytes kept by ``dedup_substrings``, dropping partial characters; null becomes empty."""

    def decode(texts: Texts) -> Columns:
        return {
            "text": [kept_bytes.decode(errors="ignore") for kept_bytes in texts.items]
        }

    text = apply_text_udf(decode, "text string", text="kept_bytes")["text"]
    return dedup_substrings(docs, **options).withColumn("text", text).drop("kept_bytes")


def _find_candidate_fragments(
    texts: DataFrame, min_bytes: int, hot_fragments: int
) -> DataFrame:
    """Materialize one row per ``doc`` with its candidate duplicate ``fragments`` and their total ``windows``."""

    def generate_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, chunk in iter_chunks(batch[1]):
                for offset in range(0, len(chunk.buffer) - min_bytes, 2 * CHUNK_BYTES):
                    yield _compute_fragments(
                        batch[0][rows].to_numpy(),
                        chunk,
                        offset,
                        2 * CHUNK_BYTES,
                        min_bytes,
                    )

    schema = "doc long, start int, windows int, signature long, sightings int"
    fragments = stage(
        map_batches(texts.select("doc", encode_utf8()), generate_fragments, schema)
    )
    signature_counts = (
        fragments.groupBy("signature")
        .agg(F.sum("sightings").alias("total"))
        .where(col("total") > 1)
    )
    repeated_signatures = stage(
        signature_counts.select(
            "signature", (col("total") > hot_fragments).alias("is_hot")
        )
    )
    fragment_list = collect_list(
        struct("start", "windows", "signature", "is_hot")
    ).alias("fragments")
    by_document = fragments.join(repeated_signatures, "signature").groupBy("doc")
    candidates = stage(
        by_document.agg(fragment_list, F.sum("windows").alias("windows"))
    )
    release(fragments, repeated_signatures)
    return candidates


def _compute_fragments(
    docs: np.ndarray, texts: Texts, offset: int, max_windows: int, min_bytes: int
) -> Columns:
    """Compute the fragments for up to ``max_windows`` windows, starting at ``offset`` in the buffer.

    In periodic text the minimizer recurs within a fragment, so its windows may duplicate each other.
    ``sightings`` is therefore incremented whenever the minimizer leaves the window but the run continues.
    """
    hashes = mix64(texts.octets()[offset : offset + max_windows + min_bytes - 8])
    width = 8
    while 6 * width <= min_bytes:
        hashes = hashes[:-width] * (GOLDEN_RATIO_64 + np.uint64(width)) + hashes[width:]
        width = 2 * width
    signatures, n_covered = hashes, 1
    while step := min(n_covered, min_bytes - width + 1 - n_covered):
        signatures = np.minimum(signatures[:-step], signatures[step:])
        n_covered = n_covered + step

    text_starts = texts.starts[:-1] - offset
    window_ends = text_starts + np.maximum(texts.lengths - min_bytes + 1, 0)
    text_bounds = np.concatenate((text_starts, window_ends))
    is_start = changes(signatures)
    is_start[text_bounds[(text_bounds >= 0) & (text_bounds < len(is_start))]] = (
        is_start[::_MAX_FRAGMENT_WINDOWS]
    ) = True
    fragment_bounds = np.append(np.flatnonzero(is_start), len(is_start))
    recurrences = np.flatnonzero(
        (hashes[: len(is_start) - 1] == signatures[:-1]) & ~is_start[1:]
    )
    text_indices = np.searchsorted(text_starts, fragment_bounds[:-1], "right") - 1
    valid_indices = np.flatnonzero(fragment_bounds[:-1] < window_ends[text_indices])
    return {
        "doc": docs[text_indices[valid_indices]],
        "start": fragment_bounds[valid_indices]
        - text_starts[text_indices[valid_indices]],
        "windows": np.diff(fragment_bounds)[valid_indices],
        "signature": signatures[fragment_bounds[valid_indices]].view(np.int64),
        "sightings": 1
        + np.diff(np.searchsorted(recurrences, fragment_bounds))[valid_indices],
    }


def _extract_fragment_text(
    candidates: DataFrame, min_bytes: int, n_shards: int
) -> DataFrame:
    """Return fragments with their ``shard`` and ``text``. Within a batch, only the first occurrence keeps its text."""

    def slice_fragments(
        docs: np.ndarray, texts: list[bytes], fragment_lists: pa.ListArray
    ) -> Iterator[tuple[int, int, int, bytes]]:
        rows, fragments = flatten_list_array(fragment_lists)
        order = np.lexsort((fragments.field("start").to_numpy(), docs[rows]))
        columns = (
            column.to_numpy(zero_copy_only=False)[order].tolist()
            for column in fragments.flatten()
        )
        for row, start, n_windows, signature, is_hot in zip(
            rows[order].tolist(), *columns, strict=True
        ):
            text = texts[row]
            if is_hot:
                for offset in range(start, start + n_windows):
                    yield zlib.crc32(
                        window := text[offset : offset + min_bytes]
                    ), row, offset, window
            else:
                yield signature, row, start, text[
                    start : start + n_windows + min_bytes - 1
                ]

    def combine_duplicates(
        docs: np.ndarray, fragments: list[tuple[int, int, int, bytes]]
    ) -> Columns:
        first_seen, duplicates = {}, []
        for shard_key, row, start, text in fragments:
            if text not in first_seen:
                first_seen[text] = shard_key % n_shards, row, start, start + len(text)
            elif duplicates and duplicates[-1][1] == row and duplicates[-1][3] >= start:
                duplicates[-1][3] = start + len(text)
            else:
                duplicates.append(
                    [hash((docs[row], start)) % n_shards, row, start, start + len(text)]
                )
        shard, row, start, end = np.array(
            [*first_seen.values(), *duplicates], np.int64
        ).T
        return {
            "shard": shard,
            "doc": docs[row],
            "start": start,
            "end": end,
            "text": [*first_seen] + [None] * len(duplicates),
        }

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            docs = batch[0].to_numpy()
            fragments = slice_fragments(docs, batch[1].to_pylist(), batch[2])
            while chunk := list(islice(fragments, _COMBINED_FRAGMENTS)):
                yield combine_duplicates(docs, chunk)

    schema = "shard long, doc long, start int, end int, text binary"
    return map_batches(
        candidates.select("doc", encode_utf8(), "fragments"), process_batches, schema
    )


def _partition_round_robin(fragments: DataFrame, n_shards: int) -> DataFrame:
    """Assign shards to partitions round-robin. Hash partitioning would give some partitions twice the average."""
    n_partitions = choose_num_partitions(fragments.sparkSession, n_shards, 1)
    return fragments.repartitionById(
        n_partitions, (col("shard") % n_partitions).cast("int")
    )


def _find_repeats(
    batches: Iterator[pa.RecordBatch], min_bytes: int, batch_windows: int
) -> Iterator[Columns]:
    """Yield the duplicate spans to remove. Fragments must be grouped by shard and in document order."""
    current_shard, index = None, None
    for batch in batches:
        yield batch.filter(batch["text"].is_null())
        batch = batch.filter(batch["text"].is_valid())
        shards, docs, starts, ends = (
            batch[name].to_numpy() for name in ("shard", "doc", "start", "end")
        )
        window_counts = ends - starts - min_bytes + 1
        split_points = np.union1d(
            find_run_offsets(shards),
            find_run_offsets(lengths_to_offsets(window_counts)[:-1] // batch_windows),
        )
        for start_row, end_row in pairwise(split_points.tolist()):
            if shards[start_row] != current_shard:
                current_shard = shards[start_row]
                index = SuffixIndex(min_bytes)
            texts = Texts(batch["text"][start_row:end_row].to_pylist())
            suffixes = concat_ranges(
                texts.starts[:-1], window_counts[start_row:end_row]
            )
            duplicate_starts = suffixes[index.add(texts.buffer, suffixes)]
            spans = texts.pieces(
                *merge_intervals(duplicate_starts, duplicate_starts + min_bytes)
            )
            text_indices = spans.owners()
            shifts = starts[start_row + text_indices] - texts.starts[text_indices]
            yield {
                "doc": docs[start_row + text_indices],
                "start": spans.starts + shifts,
                "end": spans.ends + shifts,
            }
