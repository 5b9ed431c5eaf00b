"""Ranks, positions and medians within groups that are too large to sort in one task.

A window partitioned by group sends all of a group's rows to one task, and a contest has only a few years
and regions. These operators split each group into ordered blocks instead. Only the block totals go
through a group-level window; the rows stay distributed and are joined to their block's cumulative offset.
The input is read twice, so it is eagerly materialized to a scratch table when the operator is called.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from heritally.operators.lookups import join_lookup
from heritally.scratch import materialize

_TIE_BLOCKS = 1024
_MEDIAN_BLOCK_BITS = 20


def with_ranking(df: DataFrame, group_keys: Sequence[str], count: str) -> DataFrame:
    """Add ``ranking``: 1 plus the number of rows in the group with a higher ``count``.

    Each distinct count forms one block. Counts that sum to n have fewer than sqrt(2n) + 1
    distinct values, which bounds the window size.
    """
    with_offsets = _with_block_offsets(df, group_keys, block=-col(count), weight=lit(1))
    return with_offsets.select(
        *df.columns, (col("_ahead") + 1).cast("int").alias("ranking")
    )


def with_position(
    df: DataFrame, group_keys: Sequence[str], count: str, key: str
) -> DataFrame:
    """Add ``position``: the 1-based row number within the group, by descending ``count``.

    Ties can make up most of a group, so they are distributed across blocks by a hash of the unique
    ``key``. Their order is arbitrary but deterministic.
    """
    block = struct(
        (-col(count)).alias("order"), pmod(xxhash64(key), _TIE_BLOCKS).alias("tie")
    )
    block_window = Window.partitionBy(*group_keys, "_block").orderBy(key)
    with_offsets = _with_block_offsets(df, group_keys, block, weight=lit(1))
    return with_offsets.select(
        *df.columns, (col("_ahead") + row_number().over(block_window)).alias("position")
    )


def exact_median(df: DataFrame, group_keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of an integer column per group, averaging the two middle values.

    Spark's built-in median holds all distinct values of a group in one task's memory. Here each block
    spans 2**20 values, so for values below 2**40 no window partition exceeds 2**20 rows.
    """
    value_counts = (
        df.where(col(column).isNotNull())
        .groupBy(*group_keys, column)
        .agg(F.count("*").alias("_copies"))
    )
    with_offsets = _with_block_offsets(
        value_counts, group_keys, shiftright(column, _MEDIAN_BLOCK_BITS), col("_copies")
    )
    block_window = Window.partitionBy(*group_keys, "_block").orderBy(column)
    cumulative_count = col("_up_to_here")
    total = col("_total")
    return (
        with_offsets.withColumn(
            "_up_to_here", col("_ahead") + F.sum("_copies").over(block_window)
        )
        .where(
            (2 * cumulative_count >= total)
            & (2 * (cumulative_count - col("_copies")) <= total)
        )
        .groupBy(*group_keys)
        .agg(avg(column).alias("median"))
    )


def _with_block_offsets(
    df: DataFrame, group_keys: Sequence[str], block: Column, weight: Column
) -> DataFrame:
    """Add ``_block``, the weight of the group's preceding blocks (``_ahead``) and its total weight (``_total``)."""
    with_blocks = materialize(df).withColumn("_block", block)
    group_window = Window.partitionBy(*group_keys)
    offsets = (
        with_blocks.groupBy(*group_keys, "_block")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *group_keys,
            "_block",
            (
                F.sum("_weight").over(group_window.orderBy("_block")) - col("_weight")
            ).alias("_ahead"),
            F.sum("_weight").over(group_window).alias("_total"),
        )
    )
    return join_lookup(with_blocks, offsets, [*group_keys, "_block"], nulls_match=True)
