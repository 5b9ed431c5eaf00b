"""Exact streaming aggregates, maintained incrementally by writing only each micro-batch's changes.

These jobs never drop late data, so they retain one small state row per distinct key indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from heritally.functions.measures import percentage
from heritally.operators import monuments
from heritally.operators.uploads import contest_entries, upload_pairs
from heritally.scratch import materialize, scratch_table
from heritally.sinks.batch_folder import BatchFolder
from heritally.sinks.keyed_table import DEFAULT_BUCKETS, KeyedTable
from heritally.streaming.runtime import StreamSettings
from heritally.streaming.sightings import sightings

LEADERBOARD = "leaderboard"
FIRST_PHOTOS = "first_photos"
COVERAGE = "coverage"


def start_exact_leaderboard(
    spark: SparkSession, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the exact ``monuments_pictured`` and ``last_upload`` per author and region in ``leaderboard/``.

    State is keyed by author and monument rather than held as a set per author, so a very active author
    does not skew one partition. Each micro-batch adds its new monuments to the affected stored counts.
    """
    table = _leaderboard_table(spark, settings.output_dir, settings.buckets)

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.key).agg(
            F.sum("monuments_pictured").alias("monuments_pictured"),
            F.max("last_upload").alias("last_upload"),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.withColumn(
            "monuments_pictured", col("is_new").cast("long")
        )
        with scratch_table(spark, aggregate_by_key(counts_df)) as increments_df:
            table.merge(increments_df, aggregate_by_key, batch_id)

    pairs = upload_pairs(settings.watch(spark))
    updates = sightings(
        pairs, [*table.key, "monument"], F.max("upload_date_ts").alias("last_upload")
    )
    return settings.start(
        spark,
        LEADERBOARD,
        updates.writeStream.outputMode("update").foreachBatch(write_batch),
    )


def read_exact_leaderboard(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current exact leaderboard."""
    return _leaderboard_table(spark, output_dir).read()


def start_first_photos(
    spark: SparkSession, settings: StreamSettings, catalog: DataFrame
) -> StreamingQuery:
    """Upsert the first photographer of each monument without a catalog image into ``first_photos/``.

    A late-arriving photo with an earlier upload time replaces the stored record.
    """
    table = _first_photos_table(spark, settings.output_dir, settings.buckets)
    unpictured_df = materialize(monuments.unpictured_ids(catalog))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(spark, batch_df) as staged_df:
            table.upsert(
                staged_df.join(unpictured_df, "monument").withColumnRenamed(
                    "monument", "id"
                ),
                batch_id,
            )

    updates = monuments.first_photos(contest_entries(settings.watch(spark)))
    return settings.start(
        spark,
        FIRST_PHOTOS,
        updates.writeStream.outputMode("update").foreachBatch(write_batch),
    )


def read_first_photos(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current first-photo records, with columns ``id``, ``author`` and ``first_upload``."""
    return _first_photos_table(spark, output_dir).read()


def start_live_coverage(
    spark: SparkSession, settings: StreamSettings, linked: DataFrame, area: str = "adm2"
) -> StreamingQuery:
    """After each micro-batch, write per-area image coverage from the catalog and uploads to ``coverage/``.

    Each snapshot adds the monuments first pictured in the batch to the previous snapshot. The
    linked catalog must therefore stay the same for as long as the checkpoint is used.
    """
    snapshots = BatchFolder(spark, settings.output(COVERAGE))
    status_df = materialize(monuments.image_status(linked, area))
    baseline_df = status_df.select(
        area, lit(1).alias("monuments"), col("has_image").cast("int").alias("pictured")
    )
    unpictured_df = status_df.where(~col("has_image"))
    total = F.sum("monuments")
    pictured = F.sum("pictured")
    agg_exprs = (
        total.alias("monuments"),
        pictured.alias("pictured"),
        percentage(pictured, total).alias("percentage"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = (
            snapshots.read([batch_id - 1]).select(*baseline_df.columns)
            if batch_id
            else baseline_df
        )
        with scratch_table(spark, batch_df.where("is_new")) as newly_pictured_df:
            increments_df = unpictured_df.join(newly_pictured_df, "id").select(
                area, lit(0), lit(1)
            )
            snapshots.write(
                previous_df.union(increments_df).groupBy(area).agg(*agg_exprs), batch_id
            )

    updates = sightings(
        upload_pairs(settings.watch(spark)).withColumnRenamed("monument", "id"), ["id"]
    )
    return settings.start(
        spark,
        COVERAGE,
        updates.writeStream.outputMode("update").foreachBatch(write_batch),
    )


def read_live_coverage(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest complete coverage snapshot."""
    snapshots = BatchFolder(spark, f"{output_dir}/{COVERAGE}")
    return snapshots.read(snapshots.batch_ids()[-1:]).drop("batch_id")


def _leaderboard_table(
    spark: SparkSession, output_dir: str, buckets: int = DEFAULT_BUCKETS
) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/{LEADERBOARD}", ["author", "region"], buckets=buckets
    )


def _first_photos_table(
    spark: SparkSession, output_dir: str, buckets: int = DEFAULT_BUCKETS
) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/{FIRST_PHOTOS}", ["id"], buckets=buckets)
