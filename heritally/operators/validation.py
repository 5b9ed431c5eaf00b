"""Row-level validation that adds one boolean flag column per error type. Flags are never null."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, count, count_if, greatest, lit, trim

from heritally.functions import codes
from heritally.functions.place_names import clean_place_name
from heritally.functions.text import LIST_SEPARATOR, is_missing, strip_blanks
from heritally.functions.times import parse_iso_time
from heritally.operators import territories
from heritally.operators.linking import with_old_codes
from heritally.operators.lookups import flag_matches
from heritally.schemas import Level

UPLOAD_ERROR_FLAGS = ("no_author", "bad_time", "no_monument", "bad_monument")
CATALOG_ERROR_FLAGS = ("bad_id", "unknown_region", "no_place", "blank_image")


def has_any_error(error_flags: Iterable[str]) -> Column:
    """Return whether any of the given error flags is set."""
    return greatest(*error_flags)


def with_upload_error_flags(uploads: DataFrame) -> DataFrame:
    """Add ``UPLOAD_ERROR_FLAGS`` for errors that would keep an upload off a leaderboard or put it on the wrong one."""
    return uploads.withColumns(
        {
            "no_author": is_missing(trim("author")),
            "bad_time": parse_iso_time(col("upload_date")).isNull(),
            "no_monument": is_missing(btrim("monument_id", lit(LIST_SEPARATOR))),
            "bad_monument": codes.contains_malformed_id(col("monument_id")),
        }
    )


def upload_errors_per_export(flagged_uploads: DataFrame) -> DataFrame:
    """Count total rows, rows with each error, and error-free (``accepted``) rows per export."""
    return flagged_uploads.groupBy("export_no").agg(
        count("*").alias("upload_rows"),
        *(count_if(flag).alias(flag) for flag in UPLOAD_ERROR_FLAGS),
        count_if(~has_any_error(UPLOAD_ERROR_FLAGS)).alias("accepted"),
    )


def with_catalog_error_flags(catalog: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``CATALOG_ERROR_FLAGS`` for errors that would silently corrupt linking or the coverage report."""
    regions = territories.area_codes(gazetteer, Level.REGION)
    return flag_matches(with_old_codes(catalog), regions, "region_known").select(
        *catalog.columns,
        (col("id").isNull() | ~codes.is_well_formed_id(col("id"))).alias("bad_id"),
        (~col("region_known")).alias("unknown_region"),
        is_missing(clean_place_name(col("municipality"))).alias("no_place"),
        strip_blanks("image").eqNullSafe("").alias("blank_image"),
    )
