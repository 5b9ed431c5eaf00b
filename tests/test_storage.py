"""Tests for sources and sinks."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, udf

from heritally import scratch
from heritally.sinks.keyed_table import KeyedTable
from tests.support import to_multiset, make_df, list_scratch_dirs


@pytest.mark.parametrize("compact_every", [2, 100])
def test_upsert_replaces_all_rows_for_key(spark, tmp_path, compact_every):
    def make_batch(*values):
        return make_df(spark, "key string, value long", values)

    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every)
    table.initialize(make_batch(("a", 1), ("a", 1), ("b", 2), ("b", 2), (None, 3)))
    table.upsert(make_batch(("a", 4), ("c", 5)), 0)
    table.upsert(make_batch((None, 6), ("c", 7), ("c", 7)), 1)
    table.upsert(make_batch(), 2)
    table.initialize(make_batch(("z", 0)))
    assert to_multiset(table.read()) == to_multiset(
        [("a", 4), ("b", 2), ("b", 2), (None, 6), ("c", 7), ("c", 7)]
    )


def test_merge_is_idempotent_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    for batch_id, increment in ((0, 1), (1, 10), (1, 10), (2, 100)):
        batch_df = make_df(spark, "key string, value long", [(None, increment)])
        table.merge(
            batch_df,
            lambda rows: rows.groupBy("key").agg(F.sum("value").alias("value")),
            batch_id,
        )
    assert table.read().collect() == [(None, 111)]


@pytest.mark.parametrize("buckets", [2, 100])
def test_interleaved_merges_and_upserts_tolerate_uncommitted_replaced_keys(
    spark, tmp_path, buckets
):
    def make_batch(*values):
        return make_df(spark, "key string, value long", values)

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = KeyedTable(spark, str(tmp_path), ["key"], buckets=buckets)
    table.initialize(make_batch(("a", 1), ("b", 2), ("b", 2), (None, 3)))
    table.merge(make_batch(("a", 10), ("c", 20), (None, 30)), sum_by_key, 0)
    table.upsert(make_batch(("c", 5), ("d", 6)), 1)
    table.merge(make_batch(("d", 100), ("e", 200)), sum_by_key, 2)
    expected = to_multiset(
        [("a", 11), ("b", 2), ("b", 2), ("c", 5), ("d", 106), ("e", 200), (None, 33)]
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/replaced")) == to_multiset(
        [("a", 0), (None, 0), ("d", 2)]
    )
    assert to_multiset(table.read()) == expected

    (tmp_path / "replaced" / "batch_id=0" / "_SUCCESS").unlink()
    assert to_multiset(table.read()) == expected


def create_key_value_df(spark, *values):
    return make_df(spark, "key string, value long", values)


def totals(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


def test_key_preserving_merge_records_replaced_keys_from_stored_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], buckets=2)
    table.initialize(create_key_value_df(spark, ("a", 1), ("a", 1), ("", 2), (None, 3)))
    table.merge(
        create_key_value_df(spark, ("a", 10), ("c", 20), (None, 30)),
        totals,
        0,
        keeps_keys=True,
    )
    table.merge(create_key_value_df(spark), totals, 1, keeps_keys=True)
    table.merge(
        create_key_value_df(spark, ("a", 100), (None, 100)), totals, 2, keeps_keys=True
    )
    expected = to_multiset([("a", 112), ("", 2), ("c", 20), (None, 133)])
    assert to_multiset(table.read()) == expected

    (tmp_path / "replaced" / "batch_id=2" / "_SUCCESS").unlink()
    table.merge(create_key_value_df(spark, ("", 100)), totals, 2, keeps_keys=True)
    assert to_multiset(spark.read.parquet(f"{tmp_path}/replaced")) == to_multiset(
        [("a", 0), (None, 0), ("a", 2), (None, 2)]
    )
    assert to_multiset(table.read()) == expected


def test_merge_preserves_existing_rows_for_keys_dropped_by_combiner(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], buckets=2)
    table.initialize(create_key_value_df(spark, ("a", 1), ("b", 2)))
    table.merge(
        create_key_value_df(spark, ("a", -1), ("b", 1)),
        lambda rows: totals(rows).where("value > 0"),
    )
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 3)])


def test_bucket_pruning_avoids_full_scan_of_large_batch(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("string")
    def make_key_and_count_read(row_id):
        rows_read.add(1)
        return str(row_id)

    table = KeyedTable(spark, str(tmp_path), ["key"], buckets=2)
    table.initialize(create_key_value_df(spark, ("4999", 1)))
    table.merge(
        spark.range(0, 5000, 1, 10).select(
            make_key_and_count_read("id").alias("key"), col("id").alias("value")
        ),
        totals,
    )
    assert rows_read.value < 2.5 * 5000
    assert dict(table.read().collect()) == {str(n): n for n in range(5000)} | {
        "4999": 5000
    }


def test_merge_matches_keys_after_hot_key_in_skewed_batch(spark, tmp_path):
    other_rows = [(str(n), 1) for n in range(20)]
    table = KeyedTable(spark, str(tmp_path), ["key"], buckets=4)
    table.initialize(create_key_value_df(spark, *other_rows))
    table.merge(
        create_key_value_df(spark, *[(None, 1)] * 1000, *other_rows),
        totals,
        keeps_keys=True,
    )
    assert to_multiset(table.read()) == to_multiset(
        [(None, 1000), *((key, 2) for key, _ in other_rows)]
    )


def test_merge_reads_and_compacts_only_affected_bucket(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"], buckets=8).initialize(
        spark.range(400).withColumn("value", col("id"))
    )
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_every=2)
    keys_by_file = {
        file: pq.ParquetFile(file).read()["id"].to_pylist()
        for file in tmp_path.glob("snapshots/*/*/*.parquet")
    }
    assert len(keys_by_file) == 8 and all(
        keys == sorted(keys) for keys in keys_by_file.values()
    )

    # Corrupt all other buckets during the merges so that reading any of them fails.
    file_backups = {
        file: file.read_bytes() for file, keys in keys_by_file.items() if 7 not in keys
    }
    for file in file_backups:
        file.write_bytes(b"not Parquet")
    scratch_dirs_before = list_scratch_dirs(spark)
    for _ in range(3):
        batch_df = make_df(spark, "id long, value long", [(7, 1000)])
        table.merge(
            batch_df, lambda rows: rows.groupBy("id").agg(F.sum("value").alias("value"))
        )
    table.read()
    assert len(list(tmp_path.glob("snapshots/batch_id=1/bucket=*"))) == 1
    assert list_scratch_dirs(spark) == scratch_dirs_before

    for file, content in file_backups.items():
        file.write_bytes(content)
    assert dict(table.read().collect()) == {n: n for n in range(400)} | {7: 3007}


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/table")
    with pytest.raises(KeyError):
        scratch.release(spark.read.parquet(f"{tmp_path}/table"))


def test_scratch_table_uses_shared_dir_and_is_deleted_on_context_exit(spark):
    shared_dir = (
        spark.conf.get(scratch.SCRATCH_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch.scratch_table(spark, spark.range(3)) as scratch_df:
        data_file = Path(urlparse(scratch_df.inputFiles()[0]).path)
        assert scratch_df.count() == 3 and data_file.is_relative_to(
            urlparse(shared_dir).path
        )
    assert not data_file.exists()


def test_scratch_path_raises_on_cluster_without_shared_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SCRATCH_SETTING):
        scratch.scratch_path(
            SimpleNamespace(conf={}, sparkContext=fake_context), "rows"
        )
