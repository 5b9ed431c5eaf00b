"""Multiple exact distinct counts over skewed data: many small groups and a few too large for one task.

Spark's default plan shuffles one copy of each row per count and spreads each group across all tasks, so
it then shuffles nearly as many partial counts. This implementation shuffles each row once, by group key.
Only the values of hot groups are distributed across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    least,
    lit,
    posexplode,
    when,
)

from heritally.scratch import materialize

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
_HOT_KEY_PARTITION_FRACTION = 0.25


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the hot values of ``key`` with a broadcast hint.

    Regardless of input size, there are fewer than ``1 / _HOT_KEY_PARTITION_FRACTION`` per shuffle partition.
    """
    counts = materialize(df.groupBy(key).agg(count("*").alias("_rows")))
    rows_per_partition = counts.agg(F.sum("_rows")).scalar() / _shuffle_partitions(df)
    return broadcast(
        counts.where(
            col("_rows") > _HOT_KEY_PARTITION_FRACTION * rows_per_partition
        ).select(key)
    )


def distinct_counts(
    df: DataFrame, keys: Sequence[str], value_cols: Mapping[str, Column], is_hot: Column
) -> DataFrame:
    """Count the distinct non-null values of each string column in ``value_cols``, grouped by ``keys``.

    ``is_hot`` must be constant within a group. It selects the aggregation strategy and never affects the result.
    Hot and non-hot rows are scanned separately, so flag them before expensive steps to process each row only once.
    """
    col_index, value = col("_kind"), col("_value")
    exploded_values = posexplode(array(*value_cols.values())).alias("_kind", "_value")
    # Set the partition count explicitly, because adaptive execution would base it on compressed size.
    non_hot_rows = df.where(~is_hot.eqNullSafe(True)).repartition(
        _shuffle_partitions(df), *keys
    )
    # A hot group's value may appear in several tasks, so group by the value too and count it once.
    hot_values = (
        df.where(is_hot).select(*keys, exploded_values).withColumn("_hot_value", value)
    )
    values = (
        non_hot_rows.select(*keys, exploded_values)
        .distinct()
        .unionByName(hot_values, allowMissingColumns=True)
    )
    partial_counts = values.groupBy(*keys, "_hot_value").agg(
        *(
            count(when(col_index == i, value)).alias(name)
            for i, name in enumerate(value_cols)
        )
    )

    def merge_counts(name: str) -> Column:
        return F.sum(
            when(col("_hot_value").isNull(), col(name)).otherwise(least(name, lit(1)))
        ).alias(name)

    return partial_counts.groupBy(*keys).agg(*map(merge_counts, value_cols))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
