"""Detection of first-seen keys for streaming deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def sightings(
    stream_df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key in each micro-batch, with its ``aggregates`` and an ``is_new`` flag. Use in update mode.

    Streaming ``dropDuplicates`` sends every duplicate of a key to one task, whereas an aggregation combines them
    before the shuffle. In a stream, ``current_timestamp`` is the logged start time of the micro-batch and is
    stable across replays, so a key is new if and only if its minimum and maximum batch times are equal. This
    holds unless two batches start in the same millisecond, which would require the clock to be set back.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*key_cols).agg(is_new.alias("is_new"), *aggregates)
