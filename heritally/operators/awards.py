"""Exact rankings used to award prizes. Authors with equal counts share a rank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    first,
    lower,
    trim,
)

from heritally.functions import codes
from heritally.functions.measures import percentage
from heritally.functions.text import split_list
from heritally.functions.times import utc_year
from heritally.operators import territories
from heritally.operators.distinct_counts import distinct_counts, find_hot_keys
from heritally.operators.lookups import flag_matches, join_lookup
from heritally.operators.monuments import filter_in_catalog, unpictured_ids
from heritally.operators.ranking import with_ranking
from heritally.operators.uploads import (
    contest_entries,
    filter_with_author,
    upload_pairs,
)
from heritally.schemas import Level
from heritally.scratch import materialize
from heritally.session import NO_PARTITION_COALESCING_CONF, session_settings


def top_authors_per_region(
    uploads: DataFrame, gazetteer: DataFrame, top: int = 10
) -> DataFrame:
    """Return the ``top`` authors per year for each region in the gazetteer, including ties."""
    group_cols = ["contest_year", "region"]
    counts = _count_pictured_monuments(contest_entries(uploads), *group_cols)
    regions = territories.area_codes(gazetteer, Level.REGION)
    matched_counts = join_lookup(
        counts.withColumn("adm1", codes.region_code("region")), regions, "adm1"
    ).drop("adm1")
    return with_ranking(matched_counts, group_cols, "monuments_pictured").where(
        col("ranking") <= top
    )


def national_author_ranking(uploads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank all authors per year by catalog monuments photographed, and add their previous year's rank."""
    flagged = flag_matches(
        uploads,
        find_hot_keys(upload_pairs(filter_with_author(uploads)), "author"),
        "is_busy",
    )
    entries = filter_in_catalog(contest_entries(flagged, "page_id", "is_busy"), catalog)
    # Recompute the region from the monument id to avoid shuffling an extra column.
    distinct_exprs = {
        "monuments_pictured": col("monument"),
        "regions": codes.leading_digits("monument"),
        "photos": col("page_id"),
    }
    counts = distinct_counts(
        entries, ["contest_year", "author"], distinct_exprs, col("is_busy")
    )
    previous_year_window = (
        Window.partitionBy("author").orderBy("contest_year").rangeBetween(-1, -1)
    )
    with session_settings(uploads.sparkSession, NO_PARTITION_COALESCING_CONF):
        ranked = with_ranking(counts, ["contest_year"], "monuments_pictured")
    return ranked.withColumn(
        "previous_ranking", first("ranking").over(previous_year_window)
    )


def district_leaderboard(uploads: DataFrame, linked_monuments: DataFrame) -> DataFrame:
    """Rank authors in each current district by the share of its linked monuments they photographed."""
    districts = materialize(
        linked_monuments.select(col("id").alias("monument"), "adm2").distinct()
    )
    author_monuments = (
        upload_pairs(filter_with_author(uploads))
        .select("author", "monument")
        .distinct()
    )
    counts = (
        join_lookup(author_monuments, districts, "monument")
        .groupBy("adm2", "author")
        .agg(count("*").alias("monuments_pictured"))
    )
    district_totals = districts.groupBy("adm2").agg(
        count("*").alias("district_monuments")
    )
    return join_lookup(
        with_ranking(counts, ["adm2"], "monuments_pictured"), district_totals, "adm2"
    ).select(
        *counts.columns,
        "district_monuments",
        percentage(col("monuments_pictured"), col("district_monuments")).alias(
            "percentage"
        ),
        "ranking",
    )


def first_photo_leaderboard(uploads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank authors per year by the unpictured monuments they were first, or tied for first, to photograph."""
    first_uploads = (
        contest_entries(uploads)
        .groupBy("monument", "author")
        .agg(F.min("upload_date_ts").alias("first_upload"))
    )
    first_uploads = materialize(
        join_lookup(first_uploads, unpictured_ids(catalog), "monument")
    )
    earliest_per_monument = first_uploads.groupBy("monument").agg(
        F.min("first_upload").alias("first_upload")
    )
    counts = (
        join_lookup(first_uploads, earliest_per_monument, ["monument", "first_upload"])
        .groupBy(utc_year("first_upload").alias("contest_year"), "author")
        .agg(count("*").alias("first_photos"))
    )
    return with_ranking(counts, ["contest_year"], "first_photos")


def nomination_leaderboard(uploads: DataFrame) -> DataFrame:
    """Rank authors per year and special nomination. Nomination names are trimmed and lowercased."""
    group_cols = ["contest_year", "nomination"]
    entries = (
        contest_entries(
            uploads.where(col("special_nominations").isNotNull()), "special_nominations"
        )
        .withColumn("piece", explode(split_list("special_nominations")))
        .where(trim("piece") != "")
        .withColumn("nomination", lower(trim("piece")))
    )
    return with_ranking(
        _count_pictured_monuments(entries, *group_cols),
        group_cols,
        "monuments_pictured",
    )


def _count_pictured_monuments(entries: DataFrame, *group_cols: str) -> DataFrame:
    return entries.groupBy(*group_cols, "author").agg(
        count_distinct("monument").alias("monuments_pictured")
    )
