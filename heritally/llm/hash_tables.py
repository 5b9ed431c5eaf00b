"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays in memory-mapped files.

The upper 32 bits of a hash select a shard and a bucket of about a dozen entries within it. Unless the table is
``exact``, only the lower 32 bits are stored, in sorted order, giving a false positive rate of about three in a
billion. Few rows of counts are distinct, so they are dictionary-encoded: each entry stores an index into a palette.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from heritally.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    narrowed,
    lengths_to_offsets,
    find_run_offsets,
)
from heritally.llm.files import memory_map, write_atomically

_BUCKET_ENTRIES = 12
_MAX_MAPPED_SHARDS = 8192


class HashTable:
    """A hash table stored as ``shards`` files in ``folder``, with ``width`` counts per row."""

    def __init__(self, folder: str, shards: int, width: int, *, exact: bool = False):
        self.folder = folder
        self.shards = shards
        self.width = width
        self.exact = exact
        self._mapped: dict[int, list[np.ndarray]] = {}

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id for each key."""
        return narrowed((keys >> 32) * self.shards >> 32)

    def write(self, shard: int, keys: np.ndarray, rows: np.ndarray) -> None:
        """Write all of a shard's distinct keys and their rows. Every shard must be written, even if empty."""
        row_hashes = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            row_hashes = mix64(row_hashes + GOLDEN_RATIO_64) + column.astype(np.uint64)
        _, unique_indices, codes = np.unique(
            row_hashes, return_index=True, return_inverse=True
        )
        bucket_count = 1 + len(keys) // _BUCKET_ENTRIES
        buckets = self._buckets(keys, bucket_count)
        order = (
            np.lexsort((keys, buckets))
            if self.exact
            else np.argsort(buckets << 32 | self._stored(keys))
        )
        arrays = {
            "directory": narrowed(
                lengths_to_offsets(
                    np.bincount(buckets.view(np.int64), minlength=bucket_count)
                )
            ),
            "keys": self._stored(keys[order]),
            "places": narrowed(codes[order]),
            "palette": rows[unique_indices].astype(np.int64).ravel(),
        }
        batch = pa.record_batch(
            {
                name: to_list_array([0, len(values)], values)
                for name, values in arrays.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        write_atomically(self._file(shard), sink.getvalue())

    def rows(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows and the number of keys that map to each."""
        _, _, codes, palette = self._arrays(shard)
        return palette.reshape(-1, self.width), np.bincount(codes)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up the row for each key, returning zeros for missing keys."""
        shard_ids = self.shard_of(keys)
        order = np.argsort(shard_ids, kind="stable")
        rows = np.zeros((len(keys), self.width), np.int64)
        for start, end in pairwise(find_run_offsets(shard_ids[order]).tolist()):
            indices = order[start:end]
            offsets, stored_keys, codes, palette = self._arrays(
                int(shard_ids[indices[0]])
            )
            if not len(stored_keys):
                continue
            query_keys = self._stored(keys[indices])
            buckets = self._buckets(keys[indices], len(offsets) - 1).view(np.int64)
            positions = offsets.take(buckets).astype(np.int64)
            remaining = offsets.take(buckets + 1).astype(np.int64) - positions
            for _ in range(int(remaining.max() - 1).bit_length()):
                half = remaining >> 1
                positions += half * (
                    stored_keys.take(positions + half, mode="clip") <= query_keys
                )
                remaining -= half
            found = (stored_keys.take(positions, mode="clip") == query_keys) & (
                remaining > 0
            )
            rows[indices[found]] = palette.reshape(-1, self.width).take(
                codes.take(positions[found]), axis=0
            )
        return rows

    def _buckets(self, keys: np.ndarray, bucket_count: int) -> np.ndarray:
        return ((keys >> 32) * self.shards & 0xFFFFFFFF) * bucket_count >> 32

    def _stored(self, keys: np.ndarray) -> np.ndarray:
        return keys if self.exact else keys.astype(np.uint32)

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            if len(self._mapped) == _MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            batch = pa.ipc.open_file(memory_map(self._file(shard))).get_batch(0)
            self._mapped[shard] = [column.values.to_numpy() for column in batch.columns]
        return self._mapped[shard]

    def _file(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:06}.arrow"
