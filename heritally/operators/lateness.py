"""Late data audit: the uploads that the windowed leaderboard would drop under each watermark delay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from heritally.functions import times
from heritally.operators.lookups import join_lookup
from heritally.operators.uploads import timed_pairs
from heritally.scratch import materialize


def late_upload_audit(
    uploads: DataFrame,
    delays_in_days: Sequence[int] = (1, 7, 31),
    window_days: int = times.WINDOW_DAYS,
) -> DataFrame:
    """Count the pairs ``behind`` the watermark and those ``dropped`` as too late, per export and delay.

    ``cutoff`` is the watermark when the export arrives: the maximum event time of all earlier exports
    minus the delay. A pair behind the watermark is dropped only if its window has closed.
    """
    pairs = timed_pairs(uploads, "export_no")
    prior_exports = (
        Window.partitionBy("delay_days")
        .orderBy("export_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = materialize(
        pairs.groupBy("export_no")
        .agg(F.max("upload_date_ts").alias("latest"))
        .withColumn("delay_days", explode(lit(list(delays_in_days))))
        .select(
            "export_no",
            "delay_days",
            _subtract_delay(F.max("latest").over(prior_exports)).alias("cutoff"),
        )
    )
    window_end = times.window_start(
        times.window_number("upload_date_ts", window_days) + 1, window_days
    )
    return (
        join_lookup(pairs, watermarks, "export_no")
        .groupBy(*watermarks.columns)
        .agg(
            count("*").alias("pairs"),
            count_if(col("upload_date_ts") < col("cutoff")).alias("behind"),
            count_if(window_end <= col("cutoff")).alias("dropped"),
        )
    )


def _subtract_delay(timestamp: Column) -> Column:
    """Subtract ``delay_days`` as fixed 24-hour days; an interval would follow DST in the session time zone."""
    return timestamp_micros(
        unix_micros(timestamp) - col("delay_days") * (times.SECONDS_PER_DAY * 1_000_000)
    )
