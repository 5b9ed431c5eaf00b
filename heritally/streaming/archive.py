"""Streams that archive incoming upload-monument pairs for downstream batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from heritally.functions.times import utc_year
from heritally.operators.uploads import upload_pairs
from heritally.sinks.batch_folder import BatchFolder
from heritally.streaming.runtime import StreamSettings
from heritally.streaming.sightings import sightings

PAIRS = "pairs"
DISTINCT_UPLOADS = "distinct_uploads"

_ARCHIVE_SCHEMA = "author string, monument string, region string, upload_date_ts timestamp, upload_year int"


def start_pairs_archive(
    spark: SparkSession, settings: StreamSettings
) -> StreamingQuery:
    """Append every pair to ``pairs/``, partitioned by UTC year, without state or shuffle.

    Spark's file sink logs the files of each batch, so a restart does not create duplicates.
    """
    pairs = upload_pairs(settings.watch(spark)).withColumn(
        "upload_year", utc_year("upload_date_ts")
    )
    writer = (
        pairs.writeStream.format("parquet")
        .partitionBy("upload_year")
        .option("path", settings.output(PAIRS))
    )
    return settings.start(spark, PAIRS, writer)


def read_pairs_archive(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the archived pairs. ``upload_year`` is null for pairs without a timestamp."""
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(f"{output_dir}/{PAIRS}")


def start_distinct_uploads(
    spark: SparkSession, settings: StreamSettings
) -> StreamingQuery:
    """Deduplicate uploads by page and monument, appending each key to ``distinct_uploads/`` when first seen.

    Duplicates may arrive years apart, so there is no watermark and keys stay in state indefinitely.
    """
    sink = BatchFolder(spark, settings.output(DISTINCT_UPLOADS))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_pairs = batch_df.where("is_new").select(
            "page_id", "monument", "pair.author", "pair.upload_date_ts"
        )
        sink.write(new_pairs, batch_id)

    pairs = upload_pairs(
        settings.watch(spark).where(col("page_id").isNotNull()), "page_id"
    )
    flagged_df = sightings(
        pairs,
        ["page_id", "monument"],
        F.max(struct("upload_date_ts", "author")).alias("pair"),
    )
    return settings.start(
        spark,
        DISTINCT_UPLOADS,
        flagged_df.writeStream.outputMode("update").foreachBatch(write_batch),
    )


def read_distinct_uploads(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the deduplicated uploads written so far."""
    return (
        BatchFolder(spark, f"{output_dir}/{DISTINCT_UPLOADS}").read().drop("batch_id")
    )
