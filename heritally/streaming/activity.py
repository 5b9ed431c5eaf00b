"""Contest activity streams: sliding windows per region and session windows per author."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    sequence,
    session_window,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from heritally.functions.times import DEFAULT_DELAY, window_bounds
from heritally.operators.lookups import join_lookup
from heritally.operators.uploads import contest_entries, timed_pairs
from heritally.scratch import scratch_table
from heritally.sinks.batch_folder import BatchFolder, worth_storing
from heritally.streaming.clock import StreamClock
from heritally.streaming.runtime import StreamSettings

SLIDING_ACTIVITY = "sliding_activity"
SESSIONS = "sessions"

_STANDARD_ERROR = 0.035

# Merge each task's rows into sessions before the shuffle to reduce skew from the most active author.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_sliding_activity(
    spark: SparkSession,
    settings: StreamSettings,
    *,
    window: str = "7 days",
    slide: str = "1 day",
    delay: str = DEFAULT_DELAY,
) -> StreamingQuery:
    """Append per-region pair, author and monument counts for each closed window to ``sliding_activity/``.

    The two distinct counts are approximate, so a window's state has a fixed size until it closes.
    """
    clock = StreamClock.in_steps_of(spark, slide)
    activity = (
        clock.watermarked(timed_pairs(settings.watch(spark)), "upload_date_ts", delay)
        .groupBy(F.window("upload_date_ts", window, slide), "region")
        .agg(
            count("*").alias("pairs"),
            approx_count_distinct("author", _STANDARD_ERROR).alias("authors"),
            approx_count_distinct("monument", _STANDARD_ERROR).alias("monuments"),
        )
        .select(*window_bounds(), "region", "pairs", "authors", "monuments")
        .transform(clock.restored, "window_start", "window_end")
    )
    sink = BatchFolder(spark, settings.output(SLIDING_ACTIVITY))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(spark, batch_df) as closed_windows:
            if worth_storing(closed_windows, batch_id):
                sink.write(closed_windows, batch_id)

    return settings.start(
        spark,
        SLIDING_ACTIVITY,
        activity.writeStream.outputMode("append").foreachBatch(write_batch),
    )


def read_sliding_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published sliding window counts."""
    return (
        BatchFolder(spark, f"{output_dir}/{SLIDING_ACTIVITY}").read().drop("batch_id")
    )


def start_author_sessions(
    spark: SparkSession,
    settings: StreamSettings,
    *,
    gap_minutes: int = 30,
    delay: str = DEFAULT_DELAY,
) -> StreamingQuery:
    """Append each author's sessions to ``sessions/`` once they have closed.

    A session ends after more than ``gap_minutes`` of inactivity. Its distinct ``monuments`` are counted
    exactly, but without keeping a set in state, which would grow without bound for a bot that never pauses.
    Instead Spark also tracks visits: sessions keyed by author and monument. A visit lies within an author
    session and closes no later, so closed visits are buffered in a table and counted when that session closes.
    """
    sink = BatchFolder(spark, settings.output(SESSIONS))

    def get_buffer_path(batch_id: int) -> str:
        """Alternate between two directories, so a replayed batch can still read the previous batch's pending visits."""
        return f"{settings.checkpoint(SESSIONS)}/waiting_visits/{batch_id % 2}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(spark, batch_df) as closed_sessions:
            visits = closed_sessions.where(col("monument").isNotNull()).select(
                "author", "monument", "first_upload"
            )
            if batch_id:
                visits = (
                    spark.read.schema(visits.schema)
                    .parquet(get_buffer_path(batch_id - 1))
                    .union(visits)
                )
            author_sessions = closed_sessions.where(col("monument").isNull())
            joined_visits = _with_session(visits, author_sessions, gap_minutes)
            visits_by_session = joined_visits.where(col("sitting").isNotNull()).groupBy(
                "author", "sitting"
            )
            monument_counts = visits_by_session.agg(
                count_distinct("monument").alias("monuments")
            )
            sink.write(
                monument_counts.select("author", "sitting.*", "monuments"), batch_id
            )
            pending_visits = joined_visits.where(col("sitting").isNull()).drop(
                "sitting"
            )
            pending_visits.write.mode("overwrite").parquet(get_buffer_path(batch_id))

    clock = StreamClock.in_steps_of(spark, "1 day")
    sessions = (
        clock.watermarked(
            contest_entries(settings.watch(spark)), "upload_date_ts", delay
        )
        .withColumn("monument", explode(array("monument", lit(None))))
        .groupBy(
            "author",
            "monument",
            session_window("upload_date_ts", f"{gap_minutes} minutes"),
        )
        .agg(
            F.min("upload_date_ts").alias("first_upload"),
            F.max("upload_date_ts").alias("last_upload"),
            count("*").alias("pairs"),
        )
        .drop("session_window")
        .transform(clock.restored, "first_upload", "last_upload")
    )
    writer = sessions.writeStream.outputMode("append").foreachBatch(write_batch)
    return settings.start(spark, SESSIONS, writer, _LOCAL_SESSION_MERGE_CONF)


def read_author_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published author sessions."""
    return BatchFolder(spark, f"{output_dir}/{SESSIONS}").read().drop("batch_id")


def _with_session(
    visits: DataFrame, sessions: DataFrame, gap_minutes: int
) -> DataFrame:
    """Add a ``sitting`` column with the session in which each visit began, or null if it is not in ``sessions``.

    Sessions are more than ``gap_minutes`` apart, so a time slot of that length overlaps at most one per author.
    This turns the range join into an equi-join with at most one match per visit.
    """

    def to_slot(timestamp_col: str) -> Column:
        return floor(unix_seconds(timestamp_col) / (gap_minutes * 60))

    slots = sessions.select(
        "author",
        struct("first_upload", "last_upload", "pairs").alias("sitting"),
        explode(sequence(to_slot("first_upload"), to_slot("last_upload"))).alias(
            "slot"
        ),
    )
    in_session = col("first_upload").between(
        col("sitting.first_upload"), col("sitting.last_upload")
    )
    joined_df = join_lookup(
        visits.withColumn("slot", to_slot("first_upload")),
        slots,
        ["author", "slot"],
        "left",
    )
    return joined_df.select(
        *visits.columns, when(in_session, col("sitting")).alias("sitting")
    )
