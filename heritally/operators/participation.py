"""Contest participation metrics: author activity, camera usage and capture-to-upload lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    lower,
    nullifzero,
    percentile_approx,
    replace,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from heritally.functions.measures import percentage
from heritally.functions.text import empty_as_null
from heritally.functions.times import parse_iso_time, utc_date, utc_year
from heritally.operators.lookups import join_lookup
from heritally.operators.ranking import exact_median
from heritally.operators.uploads import contest_entries, filter_with_author, timed_pairs
from heritally.scratch import materialize
from heritally.session import NO_PARTITION_COALESCING_CONF, session_settings

LAG_QUANTILES = {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}


def contest_year_summary(uploads: DataFrame) -> DataFrame:
    """Count distinct photos, authors and monuments by year and region, by year, by region, and overall.

    Each value is mapped to the set of (year, region) cells it occurs in, and the number of values per set is
    materialized to a scratch table. Each count then contributes to every output row that covers any of its
    cells, which avoids duplicating the values for each subtotal.
    """
    metric_columns = {"photos": "page_id", "authors": "author", "monuments": "monument"}
    kinds = {name: kind for kind, name in enumerate(metric_columns)}
    pairs = timed_pairs(uploads, "page_id").withColumn(
        "contest_year", utc_year("upload_date_ts")
    )

    def unpivot_metrics(*names: str) -> DataFrame:
        values = (
            struct(
                col(metric_columns[name]).alias("value"), lit(kinds[name]).alias("kind")
            )
            for name in names
        )
        return pairs.select(inline(array(*values)), "contest_year", "region").dropna(
            subset="value"
        )

    # Page ids are nearly unique, so they are shuffled only once. Authors and monuments have many duplicates and
    # are deduplicated in a separate scan, because collect_set sorts all of a task's input rows.
    cell_set_counts = (
        unpivot_metrics("photos")
        .union(unpivot_metrics("authors", "monuments").distinct())
        .groupBy("value", "kind")
        .agg(sort_array(collect_set(struct("contest_year", "region"))).alias("cells"))
        .groupBy("kind", "cells")
        .agg(count("*").alias("values"))
    )
    with session_settings(uploads.sparkSession, NO_PARTITION_COALESCING_CONF):
        cell_set_counts = materialize(cell_set_counts)

    def group_key(
        grain: str, year: Column | None = None, region: Column | None = None
    ) -> Column:
        return struct(
            lit(grain).alias("grain"),
            lit(year).alias("contest_year"),
            lit(region).alias("region"),
        )

    group_keys = concat(
        transform(
            "cells",
            lambda cell: group_key("year_region", cell["contest_year"], cell["region"]),
        ),
        transform(
            array_distinct("cells.contest_year"),
            lambda year: group_key("year", year=year),
        ),
        transform(
            array_distinct("cells.region"),
            lambda region: group_key("region", region=region),
        ),
        array(group_key("total")),
    )
    metrics = (
        F.sum(when(col("kind") == kinds[name], col("values")).otherwise(0)).alias(name)
        for name in kinds
    )
    return (
        cell_set_counts.select("kind", "values", inline(group_keys))
        .groupBy("grain", "contest_year", "region")
        .agg(*metrics)
    )


def daily_totals(pairs: DataFrame) -> DataFrame:
    """Count ``pairs`` and distinct ``monuments`` per region and UTC day."""
    return pairs.groupBy("region", utc_date("upload_date_ts").alias("upload_day")).agg(
        count("*").alias("pairs"), count_distinct("monument").alias("monuments")
    )


def author_retention(uploads: DataFrame) -> DataFrame:
    """Count the authors of each cohort (``first_year``) who are active in each ``contest_year``."""
    active_years = contest_entries(uploads).select("author", "contest_year").distinct()
    years_by_author = active_years.groupBy("author").agg(
        collect_set("contest_year").alias("years")
    )
    # Every author is active in their first year, so the maximum yearly count is the cohort size.
    cohort_size = F.max("authors").over(Window.partitionBy("first_year"))
    return (
        years_by_author.select(
            array_min("years").alias("first_year"),
            explode("years").alias("contest_year"),
        )
        .groupBy("first_year", "contest_year")
        .agg(count("*").alias("authors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("percentage", percentage(col("authors"), col("cohort_size")))
    )


def author_name_variants(uploads: DataFrame) -> DataFrame:
    """Find author names that differ from a more frequent one only in case or spaces, splitting a ranking entry.

    ``usual_name`` is the spelling with the most ``upload_rows``; ties go to the name that sorts first.
    """
    spellings = (
        filter_with_author(uploads)
        .groupBy("author")
        .agg(count("*").alias("upload_rows"))
        .withColumn("person", lower(replace(col("author"), lit(" "))))
    )
    most_frequent = F.min(struct(-col("upload_rows"), "author"))["author"]
    canonical_names = spellings.groupBy("person").agg(most_frequent.alias("usual_name"))
    joined = join_lookup(spellings, canonical_names, "person", nulls_match=True)
    return joined.where(col("author") != col("usual_name")).select(
        "author", "usual_name", "upload_rows"
    )


def camera_profile(uploads: DataFrame) -> DataFrame:
    """Compute ``photos``, ``authors`` and the exact ``median_megapixels`` per camera model, ignoring case."""
    photos = uploads.withColumn("camera_model", empty_as_null(lower(trim("camera"))))
    usage = photos.groupBy("camera_model").agg(
        count_distinct("page_id").alias("photos"),
        count_distinct("author").alias("authors"),
    )
    pixel_counts = (
        photos.where(col("page_id").isNotNull())
        .select("camera_model", "page_id", "width", "height")
        .distinct()
        .select(
            "camera_model",
            (
                _parse_image_dimension(col("width"))
                * _parse_image_dimension(col("height"))
            ).alias("pixels"),
        )
    )
    medians = exact_median(pixel_counts, ["camera_model"], "pixels")
    return join_lookup(usage, medians, "camera_model", "left", nulls_match=True).select(
        *usage.columns, (col("median") / 1_000_000).alias("median_megapixels")
    )


def capture_lag_quantiles(uploads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate quantiles of the capture-to-upload lag, in whole seconds, per upload year.

    Each quantile is an observed lag with a relative rank error of at most ``1 / accuracy``.
    Photos whose EXIF timestamp is unparseable or later than the upload are excluded.
    """
    timestamps = uploads.select(
        parse_iso_time(col("upload_date")).alias("uploaded"),
        parse_iso_time(col("exif_date")).alias("taken"),
    )
    lag_seconds = expr("(unix_micros(uploaded) - unix_micros(taken)) div 1000000")
    lags = timestamps.select(
        utc_year("uploaded").alias("contest_year"),
        when(col("taken") <= col("uploaded"), lag_seconds).alias("lag"),
    )
    quantiles = percentile_approx("lag", list(LAG_QUANTILES.values()), accuracy)
    return (
        lags.groupBy("contest_year")
        .agg(
            count("lag").alias("upload_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)),
        )
        .where(col("upload_rows") > 0)
    )


def _parse_image_dimension(text: Column) -> Column:
    """Parse a width or height in pixels; return null unless it is a positive integer of one to six digits."""
    return when(text.rlike(r"\A[0-9]{1,6}\z"), nullifzero(text.try_cast("long")))
