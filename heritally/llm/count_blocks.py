"""Shuffle counts as compressed blocks, using a few bytes per record instead of the dozens a Spark row needs."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from heritally.llm.arrays import narrowed, row_sums, find_run_offsets
from heritally.llm.frames import Columns, map_batches

BLOCK_SCHEMA = "shard long, block binary"


def encode_blocks(shard_ids: np.ndarray, columns: Sequence[np.ndarray]) -> Columns:
    """Encode columns of non-negative integers as one compressed ``BLOCK_SCHEMA`` row per shard.

    The first column is sorted and delta-encoded. Each byte plane of a column is compressed separately,
    so small values compress to nearly their entropy.
    """
    order = np.argsort(columns[0])
    order = order[np.argsort(shard_ids[order], kind="stable")]
    shard_ids, columns = shard_ids[order], [
        narrowed(column)[order] for column in columns
    ]
    offsets = find_run_offsets(shard_ids)
    base_values = columns[0][offsets[:-1]]
    columns[0][1:] = np.diff(columns[0])
    columns[0][offsets[:-1]] = base_values
    planes = [
        plane.tobytes()
        for column in columns
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T
    ]

    compressor = zstandard.ZstdCompressor(1)
    header = bytes([len(columns), *(column.itemsize for column in columns)])
    blocks = []
    for start, end in pairwise(offsets.tolist()):
        stream = compressor.compressobj((end - start) * len(planes))
        parts = [header]
        for plane in planes:
            parts += stream.compress(plane[start:end]), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        blocks.append(b"".join([*parts, stream.flush()]))
    return {"shard": shard_ids[offsets[:-1]], "block": blocks}


def reduce_shards(
    blocks: DataFrame,
    num_shards: int,
    num_columns: int,
    reduce_fn: Callable[[int, list[np.ndarray]], Iterable[Columns]],
    schema_ddl: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Repartition blocks by shard and apply ``reduce_fn`` to each shard's decoded columns, including empty shards."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True)
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            yield from reduce_fn(
                shard,
                _decode_blocks(
                    (block for _, block in shard_rows if block), num_columns
                ),
            )

    placeholders = blocks.sparkSession.range(num_shards, numPartitions=1).withColumn(
        "block", lit(b"")
    )
    return map_batches(
        blocks.union(placeholders).repartition("shard").sortWithinPartitions("shard"),
        reduce_partition,
        schema_ddl,
    )


def sum_by_key(
    keys: np.ndarray, labels: Sequence[np.ndarray], counts: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Return the distinct keys, the ``labels`` of one record per key, and the ``counts`` summed by key."""
    order = np.argsort(keys)
    offsets = find_run_offsets(keys[order])
    unique_indices = order[offsets[:-1]]
    sums = [narrowed(row_sums(column[order], offsets)) for column in counts]
    return keys[unique_indices], [column[unique_indices] for column in labels], sums


def _decode_blocks(blocks: Iterable[bytes], num_columns: int) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    columns = [[np.zeros(0, np.uint8)] for _ in range(num_columns)]
    for block in blocks:
        item_sizes = block[1 : 1 + block[0]]
        planes = np.frombuffer(
            decompressor.decompress(block[1 + block[0] :]), np.uint8
        ).reshape(sum(item_sizes), -1)
        for parts, size in zip(columns, item_sizes, strict=True):
            parts.append(np.frombuffer(planes[:size].T.tobytes(), f"<u{size}"))
            planes = planes[size:]
        columns[0][-1] = np.cumsum(columns[0][-1], dtype=columns[0][-1].dtype)
    return [np.concatenate(parts) for parts in columns]
