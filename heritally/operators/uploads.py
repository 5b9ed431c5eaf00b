"""Operators that explode raw uploads into pairs: one row per upload and referenced monument.

They support both batch and streaming DataFrames. Ids are neither trimmed nor deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, when

from heritally.functions.codes import leading_digits
from heritally.functions.text import split_list
from heritally.functions.times import parse_iso_time, utc_year


def upload_pairs(uploads: DataFrame, *extra_columns: str) -> DataFrame:
    """Return all pairs with ``author``, ``monument``, ``region``, ``upload_date_ts`` and any ``extra_columns``.

    Pairs with an unparseable date are kept with a null timestamp. ``region`` is empty if the id has no leading digit.
    """
    return _explode_pairs(uploads, col("monument_id"), extra_columns)


def timed_pairs(uploads: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the pairs that have a valid upload timestamp."""
    # Predicate pushdown would make a filter parse the timestamp twice; a null id list drops the row at no cost.
    return _explode_pairs(
        uploads,
        when(col("upload_date_ts").isNotNull(), col("monument_id")),
        extra_columns,
    )


def contest_entries(uploads: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the eligible pairs, those with an author and a valid timestamp, adding ``contest_year``."""
    return timed_pairs(filter_with_author(uploads), *extra_columns).withColumn(
        "contest_year", utc_year("upload_date_ts")
    )


def filter_with_author(uploads: DataFrame) -> DataFrame:
    """Return the uploads with a non-null author."""
    return uploads.where(col("author").isNotNull())


def _explode_pairs(
    uploads: DataFrame, id_list: Column, extra_columns: tuple[str, ...]
) -> DataFrame:
    parsed = uploads.withColumn("upload_date_ts", parse_iso_time(col("upload_date")))
    exploded = parsed.select(
        "author",
        "upload_date_ts",
        *extra_columns,
        explode(split_list(id_list)).alias("monument")
    )
    return exploded.where(col("monument") != "").select(
        "author",
        "monument",
        leading_digits("monument").alias("region"),
        "upload_date_ts",
        *extra_columns
    )
