"""Compact, mergeable upload summaries for computing running totals without rescanning the uploads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from heritally.functions import times
from heritally.operators.uploads import timed_pairs

# 2**13 buckets: a sketch takes at most 8 KiB and has a standard error of about 1.1%.
SKETCH_BITS = 13


def window_summaries(
    uploads: DataFrame, window_days: int = times.WINDOW_DAYS
) -> DataFrame:
    """Count ``pairs`` and build HyperLogLog sketches of ``monuments`` and ``authors`` per region and window."""
    window_start = times.window_start(
        times.window_number("upload_date_ts", window_days), window_days
    )
    return (
        timed_pairs(uploads)
        .groupBy("region", window_start.alias("window_start"))
        .agg(
            count("*").alias("pairs"),
            _distinct_sketch("monument").alias("monuments"),
            _distinct_sketch("author").alias("authors"),
        )
    )


def running_totals(summaries: DataFrame) -> DataFrame:
    """Compute totals up to and including each window, per region and overall (null ``region``).

    The input may have several summaries per window and region, for example one per export.
    """
    merged = summaries.groupingSets(
        [("region", "window_start"), ("window_start",)], "region", "window_start"
    ).agg(
        F.sum("pairs").alias("pairs"),
        hll_union_agg("monuments").alias("monuments"),
        hll_union_agg("authors").alias("authors"),
    )
    cumulative_window = Window.partitionBy("region").orderBy("window_start")
    return merged.select(
        "region",
        "window_start",
        F.sum("pairs").over(cumulative_window).alias("pairs_so_far"),
        hll_sketch_estimate(hll_union_agg("monuments").over(cumulative_window)).alias(
            "monuments_so_far"
        ),
        hll_sketch_estimate(hll_union_agg("authors").over(cumulative_window)).alias(
            "authors_so_far"
        ),
    )


def _distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first, because the sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), SKETCH_BITS)
