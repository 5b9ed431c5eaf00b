"""Upserts on plain Parquet."""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, pmod, xxhash64

from heritally import folders
from heritally.operators.lookups import join_lookup
from heritally.scratch import scratch_table
from heritally.sinks.batch_folder import BatchFolder

DEFAULT_BUCKETS = 16

_BEFORE_FIRST_BATCH = -1
_MAX_FILES_PER_TASK = 64
# With this many distinct keys per bucket, the probability that a given bucket is empty is below e ** -32.
_INITIAL_ROWS_PER_BUCKET = 32


class _TableState(NamedTuple):
    """The state of a table at a point in time: its snapshots and the change batches since the latest one."""

    snapshot_ids: list[int]
    change_ids: list[int]
    changes: BatchFolder

    @property
    def batch_ids(self) -> list[int]:
        return self.snapshot_ids + self.change_ids


class KeyedTable:
    """A merge-on-read table in which the rows of a batch replace all earlier rows with the same key.

    Rows are hash-partitioned into ``buckets`` and sorted by key; the first write fixes the bucket count.
    An upsert writes only the affected rows, to ``changes/``, and a merge reads only their buckets. Once
    ``compact_every`` batches have accumulated, the affected buckets are compacted into ``snapshots/``.
    A merge also records in ``replaced/`` which of its keys already existed. As long as these are few enough
    to broadcast, neither merges nor reads shuffle the stored rows.

    Nothing is rewritten in place, so a failed write loses no data. Data older than the last two
    snapshots of a bucket is never read again and may be expired. Key comparison is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_every: int = 20,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._compact_every = compact_every
        self._snapshots = BatchFolder(spark, f"{path}/snapshots")
        self._replaced = BatchFolder(spark, f"{path}/replaced")
        # An empty table stores the schema, and its directory name encodes the bucket count.
        self._layout = min(
            folders.glob_paths(spark, f"{path}/layout_*"),
            default=f"{path}/layout_{buckets}",
        )
        self._buckets = int(self._layout.rpartition("_")[2])

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table has already been written to."""
        if not self._layers().batch_ids:
            self._write(self._snapshots, df, _BEFORE_FIRST_BATCH)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to ``buckets``. No rows are scanned until an action runs."""
        state = self._layers()
        versions = self._versions(state, buckets)
        if not state.change_ids or len(state.batch_ids) == 1:
            return versions.drop("batch_id")
        is_last_batch = col("batch_id") == state.change_ids[-1]
        unchanged_df = self._latest(
            versions.where(~is_last_batch), self._replacing_keys(state, versions)
        )
        return unchanged_df.unionByName(versions.where(is_last_batch).drop("batch_id"))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert ``df``, replacing existing rows with the same keys. The last batch can be safely replayed."""
        self._write(self._layers(before=batch_id).changes, df, batch_id)
        self._compact_if_due(batch_id)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
        *,
        keeps_keys: bool = False,
    ) -> None:
        """Apply ``combine`` to the union of ``df`` and the stored rows with matching keys, and upsert the result.

        Only rows stored before ``batch_id`` are used, so replaying a batch is idempotent even if
        ``combine`` computes sums. ``batch_id`` defaults to the next batch id.

        Set ``keeps_keys`` if ``combine`` returns exactly its input keys, as an aggregation by key
        does. This avoids reading the batch back to determine which keys it replaced.
        """
        if batch_id is None:
            batch_id = max(self._layers().batch_ids, default=_BEFORE_FIRST_BATCH) + 1
        state = self._layers(before=batch_id)
        # Combining already partitions by key. A second shuffle to reduce the file count only pays with many buckets.
        rebalance = self._buckets > _MAX_FILES_PER_TASK
        if state.batch_ids:
            # A committed batch is left unchanged, even if its replay has different keys.
            is_replay = batch_id in state.changes.batch_ids()
            stored_df = self._versions(state, self._touched_buckets(df))
            with scratch_table(
                self.spark, self._shared_keys(stored_df, df)
            ) as matched_keys:
                current_df = join_lookup(
                    stored_df, matched_keys, [*self.key, "batch_id"], nulls_match=True
                ).drop("batch_id")
                self._write(
                    state.changes,
                    combine(current_df.unionByName(df)),
                    batch_id,
                    rebalance,
                )
                replaced_keys = (
                    matched_keys
                    if keeps_keys and not is_replay
                    else self._replaced_by(state, batch_id)
                )
                self._replaced.write(replaced_keys.select(*self.key), batch_id)
        else:
            self._write(state.changes, combine(df), batch_id, rebalance)
        self._compact_if_due(batch_id)

    def _compact_if_due(self, batch_id: int) -> None:
        state = self._layers()
        if len(state.change_ids) >= self._compact_every:
            touched_buckets = {
                bucket for bucket, _ in self._folders(state.changes, state.change_ids)
            }
            self._write(self._snapshots, self.read(touched_buckets), batch_id)

    def _touched_buckets(self, df: DataFrame) -> set[int]:
        """Return the buckets that ``df`` maps to, skipping the full scan if its first rows cover every bucket."""
        buckets_df = df.select(self._bucket())
        sample_size = _INITIAL_ROWS_PER_BUCKET * self._buckets
        sample = [row.bucket for row in buckets_df.take(sample_size)]
        if len(sample) < sample_size or len(set(sample)) == self._buckets:
            return set(sample)
        return {row.bucket for row in buckets_df.distinct().collect()}

    def _shared_keys(self, stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the distinct keys in both inputs, with their latest stored ``batch_id``. No other column is read."""
        new_keys = new_df.select(*self.key, lit(None).alias("batch_id"))
        return (
            stored_df.select(*self.key, "batch_id")
            .union(new_keys)
            .groupBy(*self.key)
            .agg(
                bool_or(col("batch_id").isNull()).alias("_in_new"),
                F.max("batch_id").alias("batch_id"),
            )
            .where(col("_in_new") & col("batch_id").isNotNull())
            .drop("_in_new")
        )

    def _replaced_by(self, previous_state: _TableState, batch_id: int) -> DataFrame:
        """Derive the replaced keys from the stored batch, so a failure cannot leave the two inconsistent."""
        touched_buckets = {
            bucket for bucket, _ in self._folders(previous_state.changes, [batch_id])
        }
        batch_df = self._versions(
            _TableState([], [batch_id], previous_state.changes), touched_buckets
        )
        return self._shared_keys(
            self._versions(previous_state, touched_buckets), batch_df
        )

    def _replacing_keys(self, state: _TableState, versions: DataFrame) -> DataFrame:
        """Return the keys each batch may overwrite: its ``replaced/`` entry if there is one, otherwise all its keys."""
        later_ids = set(state.change_ids) - {state.batch_ids[0]}
        recorded_ids = later_ids.intersection(self._replaced.batch_ids())
        keys = versions.where(
            col("batch_id").isin(sorted(later_ids - recorded_ids))
        ).select(*self.key, "batch_id")
        return (
            keys.unionByName(self._replaced.read(sorted(recorded_ids)))
            if recorded_ids
            else keys
        )

    def _bucket(self) -> Column:
        key_hash = xxhash64(*(col(name).cast("string") for name in self.key))
        return pmod(key_hash, self._buckets).alias("bucket")

    def _write(
        self, target: BatchFolder, df: DataFrame, batch_id: int, rebalance: bool = True
    ) -> None:
        if not folders.glob_paths(self.spark, f"{self._layout}/*.parquet"):
            df.limit(0).write.mode("append").parquet(self._layout)
        bucketed_df = df.select("*", self._bucket())
        if rebalance:
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        target.write(
            bucketed_df.sortWithinPartitions("bucket", *self.key), batch_id, "bucket"
        )

    def _layers(self, before: float = math.inf) -> _TableState:
        """Return the table state. Each snapshot starts a new changes directory, so older changes are never listed."""
        snapshot_ids = [n for n in self._snapshots.batch_ids() if n < before]
        first_change_id = max(snapshot_ids, default=_BEFORE_FIRST_BATCH) + 1
        changes = BatchFolder(self.spark, f"{self.path}/changes/from_{first_change_id}")
        return _TableState(
            snapshot_ids, [n for n in changes.batch_ids() if n < before], changes
        )

    def _folders(
        self, source: BatchFolder, batch_ids: list[int]
    ) -> Iterator[tuple[int, str]]:
        """Yield the number and path of each bucket in the given batches, oldest batch first."""
        for batch_id in batch_ids:
            for path in folders.glob_paths(
                self.spark, f"{source.path}/batch_id={batch_id}/bucket=*"
            ):
                yield int(path.rpartition("=")[2]), path

    def _versions(
        self, state: _TableState, buckets: Collection[int] | None
    ) -> DataFrame:
        """Read the latest snapshot of each bucket and its subsequent changes, with their ``batch_id``."""
        layout_df = self.spark.read.parquet(self._layout)
        dfs = [layout_df.limit(0).withColumn("batch_id", lit(_BEFORE_FIRST_BATCH))]
        snapshot_dirs = dict(self._folders(self._snapshots, state.snapshot_ids)).items()
        change_dirs = self._folders(state.changes, state.change_ids)
        for source, bucket_dirs in (
            (self._snapshots, snapshot_dirs),
            (state.changes, change_dirs),
        ):
            if paths := [
                path
                for bucket, path in bucket_dirs
                if buckets is None or bucket in buckets
            ]:
                reader = self.spark.read.schema(layout_df.schema).option(
                    "basePath", source.path
                )
                dfs.append(reader.parquet(*paths).drop("bucket"))
        return reduce(DataFrame.unionByName, dfs)

    def _latest(self, versions: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the row versions that have not been superseded by ``changes``."""
        latest_batches = changes.groupBy(*self.key).agg(
            F.max("batch_id").alias("latest")
        )
        joined_df = join_lookup(
            versions, latest_batches, self.key, "left", nulls_match=True
        )
        return joined_df.where(col("batch_id") == coalesce("latest", "batch_id")).drop(
            "batch_id", "latest"
        )
