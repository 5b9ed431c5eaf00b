"""Batches of texts packed into a single byte buffer for vectorized tokenization and hashing."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heritally.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_list_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    find_true_runs,
)

# Lookup tables marking which byte values belong to a word. Bytes of non-ASCII characters always do.
NON_SPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Text spans as zero-based, end-exclusive UTF-8 byte offsets.
SPANS_TYPE = "array<struct<start: long, end: long>>"

CHUNK_BYTES = 1 << 18

_ROW_COST_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TextSegments(NamedTuple):
    """Words, lines or other segments of ``Texts``. The segments of text i are at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of segments in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each segment."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


class Texts:
    """UTF-8 texts in one ``buffer``, each followed by a line feed; text i begins at ``starts[i]``."""

    def __init__(self, items: list[bytes]):
        self.items = items
        self.lengths = np.fromiter(map(len, items), np.int64, len(items))
        self.starts = lengths_to_offsets(self.lengths + 1)
        self.buffer = b"\n".join([*items, b" " * 8])

    def __len__(self) -> int:
        return len(self.items)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts([item.lower() for item in self.items])

    def flags(self, lookup_table: bytes) -> np.ndarray:
        """Map each byte of the buffer to a boolean using a lookup table such as ``NON_SPACE_MASK``."""
        return np.frombuffer(self.buffer.translate(lookup_table), bool)

    def octets(self) -> np.ndarray:
        """Return a view of the eight bytes at each buffer offset as a little-endian uint64."""
        return np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> TextSegments:
        """Group sorted buffer ranges by the text that contains them."""
        return TextSegments(starts, ends, np.searchsorted(starts, self.starts))

    def words(self, lookup_table: bytes = NON_SPACE_MASK) -> TextSegments:
        """Tokenize the texts into maximal runs of word bytes."""
        return self.pieces(*find_true_runs(self.flags(lookup_table)))

    def lines(self) -> TextSegments:
        """Split the texts on line feeds, keeping empty lines."""
        ends = np.flatnonzero(np.frombuffer(self.buffer, np.uint8) == ord("\n"))
        return self.pieces(np.concatenate(([0], ends + 1))[:-1], ends)

    def hashes(self, segments: TextSegments) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each segment."""
        blocks = self.octets()

        def hash_blocks(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (blocks[offsets] & _LOW_BYTE_MASKS.take(n_remaining, mode="clip"))
                + (n_remaining + 1).view(np.uint64) * GOLDEN_RATIO_64
            )

        lengths = segments.ends - segments.starts
        hashes = hash_blocks(segments.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_indices] - 1) >> 3
        segment_indices = np.repeat(long_indices, tail_block_counts)
        block_offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_hashes = hash_blocks(
            segments.starts[segment_indices] + block_offsets,
            lengths[segment_indices] - block_offsets,
        )
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_block_counts)[:-1]
        )
        return hashes

    def to_spans(self, segments: TextSegments) -> pa.ListArray:
        """Convert segments to a ``SPANS_TYPE`` column."""
        text_starts = self.starts[segments.owners()]
        spans = pa.StructArray.from_arrays(
            [segments.starts - text_starts, segments.ends - text_starts],
            ["start", "end"],
        )
        return to_list_array(segments.bounds, spans)

    def from_spans(self, column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert a ``SPANS_TYPE`` column to start and end offsets in the buffer."""
        rows, spans = flatten_list_array(column)
        return (
            self.starts[rows] + spans.field("start").to_numpy(),
            self.starts[rows] + spans.field("end").to_numpy(),
        )

    def without(self, segments: TextSegments) -> list[bytes]:
        """Return each text with the given segments removed. The segments must not overlap."""
        result = list(self.items)
        for text_index in np.flatnonzero(segments.counts()).tolist():
            segment_slice = slice(
                segments.bounds[text_index], segments.bounds[text_index + 1]
            )
            starts = [self.starts[text_index], *segments.ends[segment_slice].tolist()]
            ends = [
                *segments.starts[segment_slice].tolist(),
                self.starts[text_index + 1] - 1,
            ]
            result[text_index] = b"".join(
                self.buffer[start:end] for start, end in zip(starts, ends, strict=True)
            )
        return result


def iter_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split a non-null binary column at row boundaries into (row slice, texts) chunks of about ``chunk_bytes``."""
    sizes = pc.binary_length(column).to_numpy().astype(np.int64) + _ROW_COST_BYTES
    for start, end in pairwise(
        find_run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_bytes).tolist()
    ):
        yield slice(start, end), Texts(column[start:end].to_pylist())
