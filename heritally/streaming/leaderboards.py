"""Windowed and cumulative streaming leaderboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heritally.functions.times import DEFAULT_DELAY, DEFAULT_WINDOW
from heritally.operators import leaderboards
from heritally.operators.uploads import timed_pairs, upload_pairs
from heritally.schemas import Language
from heritally.scratch import materialize, scratch_table
from heritally.sinks.batch_folder import BatchFolder, worth_storing
from heritally.sinks.parquet import preview
from heritally.sinks.snapshot_folder import SnapshotFolder
from heritally.streaming.clock import StreamClock
from heritally.streaming.runtime import StreamSettings

WINDOWED = "windowed"
CUMULATIVE = "cumulative"

# By default Spark filters late rows using the previous batch's watermark, to support chained
# stateful operators. Whether a late row is counted would then depend on whether a no-data batch happened
# to run before it. With a single stateful operator, the current watermark can be used.
_SINGLE_STATEFUL_OPERATOR_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def start_windowed_leaderboard(
    spark: SparkSession,
    settings: StreamSettings,
    gazetteer: DataFrame,
    *,
    window: str = DEFAULT_WINDOW,
    delay: str = DEFAULT_DELAY,
    language: Language = Language.EN,
) -> StreamingQuery:
    """Append each window's leaderboard to ``windowed/`` once, when the window has closed.

    A window closes when an upload arrives with an event time ``delay`` past its end. Its state is then evicted
    and late uploads for it are dropped; use ``jobs.history.backfill_windows`` to include them.
    """
    region_names = materialize(leaderboards.region_names(gazetteer, language))
    sink = BatchFolder(spark, settings.output(WINDOWED))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(spark, batch_df) as closed_windows:
            if worth_storing(closed_windows, batch_id):
                leaderboard = leaderboards.best_first(closed_windows)
                sink.write(leaderboard, batch_id)
                preview(leaderboard, settings.preview_rows)

    clock = StreamClock.in_steps_of(spark, window)
    pairs = clock.watermarked(
        timed_pairs(settings.watch(spark)), "upload_date_ts", delay
    )
    counts = clock.restored(
        leaderboards.windowed_counts(pairs, window), "window_start", "window_end"
    )
    writer = (
        leaderboards.with_region_name(counts, region_names)
        .writeStream.outputMode("append")
        .foreachBatch(write_batch)
    )
    return settings.start(spark, WINDOWED, writer, _SINGLE_STATEFUL_OPERATOR_CONF)


def read_windowed_leaderboard(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published leaderboards, each with the ``batch_id`` that closed its window."""
    return BatchFolder(spark, f"{output_dir}/{WINDOWED}").read()


def start_cumulative_leaderboard(
    spark: SparkSession,
    settings: StreamSettings,
    gazetteer: DataFrame,
    *,
    language: Language = Language.EN,
) -> StreamingQuery:
    """Overwrite ``cumulative/`` with the full all-time leaderboard after each batch.

    No rows are dropped as late, and state is one sketch per author and region. Every batch writes a full
    snapshot alongside the previous one, which is kept until the write completes. For incremental writes,
    see ``standings.start_exact_leaderboard``.
    """
    region_names = materialize(leaderboards.region_names(gazetteer, language))
    sink = SnapshotFolder(spark, settings.output(CUMULATIVE))
    sink.recover()

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_table(spark, batch_df) as snapshot:
            leaderboard = leaderboards.best_first(snapshot)
            sink.replace(leaderboard)
            preview(leaderboard, settings.preview_rows)

    counts = leaderboards.cumulative_counts(upload_pairs(settings.watch(spark)))
    writer = leaderboards.with_region_name(counts, region_names).writeStream.outputMode(
        "complete"
    )
    return settings.start(spark, CUMULATIVE, writer.foreachBatch(write_batch))


def read_cumulative_leaderboard(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest leaderboard snapshot in rank order."""
    return leaderboards.best_first(
        SnapshotFolder(spark, f"{output_dir}/{CUMULATIVE}").read()
    )
