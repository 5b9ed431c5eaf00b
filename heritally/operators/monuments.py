"""Join catalog monuments to the uploads that reference them.

Uploads are aggregated to one row per monument before joining the catalog, so even a landmark that
appears in a third of all photos does not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    regexp_replace,
    struct,
    when,
)

from heritally.functions.codes import normalize_id
from heritally.functions.measures import has_picture
from heritally.operators.lookups import flag_matches, join_lookup
from heritally.operators.uploads import timed_pairs, upload_pairs


def catalog_ids(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-null catalog ids as ``monument``."""
    return catalog.select(col("id").alias("monument")).dropna().distinct()


def unpictured_ids(catalog: DataFrame) -> DataFrame:
    """Return the ids with no picture in any listing, as ``monument``."""
    return (
        image_status(catalog)
        .where(~col("has_image"))
        .select(col("id").alias("monument"))
    )


def image_status(listings: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per ``id`` and ``group_cols``, with ``has_image`` true if any listing has a picture."""
    listings_with_id = listings.where(col("id").isNotNull())
    return listings_with_id.groupBy(*group_cols, "id").agg(
        bool_or(has_picture()).alias("has_image")
    )


def filter_in_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows whose ``monument`` exactly matches a catalog id."""
    return join_lookup(df, catalog_ids(catalog), "monument")


def photos_per_monument(catalog: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return distinct photo and author counts and the first and last upload times for every catalog id."""
    photo_stats = (
        upload_pairs(uploads, "page_id")
        .groupBy(col("monument").alias("id"))
        .agg(
            count_distinct("page_id").alias("photos"),
            count_distinct("author").alias("authors"),
            F.min("upload_date_ts").alias("first_upload"),
            F.max("upload_date_ts").alias("last_upload"),
        )
    )
    return (
        image_status(catalog)
        .join(photo_stats, "id", "left")
        .fillna({"photos": 0, "authors": 0})
    )


def unknown_monument_ids(catalog: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return ids found in uploads but not in the catalog, with a ``corrected_id`` if the normalized id matches."""
    counts = (
        upload_pairs(uploads)
        .groupBy("monument")
        .agg(count("*").alias("pairs"), count_distinct("author").alias("authors"))
    )
    ids = catalog_ids(catalog)
    # Avoid an anti join: Spark would push it below the aggregate and shuffle every pair of a hot key.
    unmatched = flag_matches(counts, ids, "listed").where(~col("listed"))
    normalized = flag_matches(
        unmatched.withColumn("repaired", normalize_id("monument")),
        ids.toDF("repaired"),
        "mended",
    )
    return normalized.select(
        *counts.columns, when(col("mended"), col("repaired")).alias("corrected_id")
    )


def most_photographed(uploads: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return monuments, listed or not, with at least ``1 / share_denominator`` of all pairs. Counts are exact."""
    counts = upload_pairs(uploads).groupBy("monument").agg(count("*").alias("pairs"))
    total = counts.agg(F.sum("pairs")).scalar()
    return counts.withColumn("total_pairs", total).where(
        col("pairs") * share_denominator >= col("total_pairs")
    )


def fill_images(catalog: DataFrame, uploads: DataFrame) -> DataFrame:
    """Fill each missing image with the monument's earliest contest photo and flag the row as ``filled``.

    Photos must have a timestamp and a title. Ties are broken by smallest title. Other columns are unchanged.
    """
    earliest_title = F.min(struct("upload_date_ts", "title"))["title"]
    earliest_photos = (
        timed_pairs(uploads.where(col("title").isNotNull()), "title")
        .groupBy(col("monument").alias("id"))
        .agg(regexp_replace(earliest_title, r"\AFile:", "").alias("photo"))
    )
    return (
        join_lookup(catalog, earliest_photos, "id", "left")
        .withColumns(
            {
                "image": coalesce("image", "photo"),
                "filled": ~has_picture() & col("photo").isNotNull(),
            }
        )
        .drop("photo")
    )


def first_photos(entries: DataFrame) -> DataFrame:
    """Return the ``author`` and timestamp (``first_upload``) of each monument's earliest contest entry.

    Ties are broken by smallest author. Also supports streaming input, with one small state row per monument.
    """
    earliest = F.min(
        struct(col("upload_date_ts").alias("first_upload"), "author")
    ).alias("earliest")
    return (
        entries.groupBy("monument")
        .agg(earliest)
        .select("monument", "earliest.author", "earliest.first_upload")
    )
