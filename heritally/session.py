"""Helpers for Spark session configuration and caching."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Short values compress so well that adaptive query execution would coalesce millions of them into one task.
NO_PARTITION_COALESCING_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


def choose_num_partitions(
    spark: SparkSession, size: int, size_per_partition: int
) -> int:
    """Return the number of partitions needed for ``size``, between 1 and the session's shuffle partition count."""
    return min(
        max(math.ceil(size / size_per_partition), 1),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Apply config overrides within a ``with`` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
