"""Link catalog listings to current territories.

A listing has two location attributes: the pre-reform district code in its id and a manually entered
settlement name. Together they form the join key to the crosswalk, which provides the current code
used to join the gazetteer.

The catalog is only projected and joined to the territory lookup tables. It is never shuffled as long
as those tables are small enough for Spark to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from heritally.functions import codes
from heritally.functions.place_names import (
    CLEANING_REPLACEMENTS,
    Replacements,
    clean_place_name,
)
from heritally.functions.text import is_missing
from heritally.operators import territories
from heritally.operators.lookups import flag_matches, join_lookup
from heritally.schemas import Language, Level

PLACE_KEY = ("old_district", "place")


def with_old_codes(catalog: DataFrame) -> DataFrame:
    """Add the region code (``adm1``) and the old district code (``adm2koatuu``) parsed from the id."""
    return catalog.withColumns(
        {
            "adm1": codes.region_code(codes.old_region("id")),
            "adm2koatuu": codes.old_code_of_id("id"),
        }
    )


def listings_with_old_codes(catalog: DataFrame) -> DataFrame:
    """Return the listings before linking, with ``adm2`` set to the old district code from the id."""
    return with_old_codes(catalog).select(
        "id", "name", "municipality", "image", "adm1", col("adm2koatuu").alias("adm2")
    )


def clean_listings(
    catalog: DataFrame, replacements: Replacements = CLEANING_REPLACEMENTS
) -> DataFrame:
    """Return ``listings_with_old_codes`` with markup and settlement type words removed from ``municipality``."""
    cleaned_name = clean_place_name(col("municipality"), replacements)
    return listings_with_old_codes(catalog).withColumn("municipality", cleaned_name)


def with_place_key(
    catalog: DataFrame, replacements: Replacements = CLEANING_REPLACEMENTS
) -> DataFrame:
    """Add the join key columns: ``old_district`` and the cleaned ``place`` name."""
    return catalog.withColumns(
        {
            "old_district": codes.old_district(codes.old_code_of_id("id")),
            "place": clean_place_name(col("municipality"), replacements),
        }
    )


def match_place_names(
    catalog: DataFrame,
    crosswalk: DataFrame,
    replacements: Replacements = CLEANING_REPLACEMENTS,
) -> DataFrame:
    """Return listings whose place matches exactly one unit in their old district, with its ``katotth`` code."""
    units = territories.unambiguous_place_names(crosswalk).select(
        col("koatuu_prefix").alias("old_district"),
        col("name").alias("place"),
        "katotth",
    )
    return join_lookup(with_place_key(catalog, replacements), units, PLACE_KEY)


def link_catalog(
    catalog: DataFrame,
    crosswalk: DataFrame,
    gazetteer: DataFrame,
    language: Language = Language.EN,
    replacements: Replacements = CLEANING_REPLACEMENTS,
) -> DataFrame:
    """Return linked listings with their current codes and the gazetteer name as ``municipality``.

    Unmatched listings are dropped; ``with_link_outcome`` reports the reason. ``adm1`` comes from the
    id and the lower levels from the match, so they are inconsistent where a settlement changed region.
    """
    matched = match_place_names(catalog, crosswalk, replacements).select(
        "id",
        "name",
        "image",
        "katotth",
        codes.area_code("katotth", Level.SETTLEMENT).alias("adm4"),
    )
    settlements = territories.area_names(gazetteer, Level.SETTLEMENT, language).toDF(
        "adm4", "municipality"
    )
    return join_lookup(matched, settlements, "adm4").select(
        "id",
        "name",
        "municipality",
        "image",
        codes.region_code(codes.old_region("id")).alias("adm1"),
        codes.area_code("adm4", Level.DISTRICT).alias("adm2"),
        codes.area_code("adm4", Level.COMMUNITY).alias("adm3"),
        "adm4",
        "katotth",
    )


def with_link_outcome(
    catalog: DataFrame, crosswalk: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return one row per listing with its place key, link ``outcome`` and, if linked, ``adm4``.

    The outcome is ``linked`` or the first failed check: ``no_id``, ``no_place``, ``unknown_district``,
    ``unknown_name``, ``ambiguous``, or ``no_settlement`` if the matched code is not in the gazetteer.
    """
    official_places = territories.official_places(crosswalk)
    place_lookup = official_places.groupBy(*PLACE_KEY).agg(
        count("*").alias("namesakes"), F.min("adm4").alias("adm4")
    )
    listings = join_lookup(with_place_key(catalog), place_lookup, PLACE_KEY, "left")
    listings = flag_matches(
        listings, official_places.select("old_district"), "district_known"
    )
    listings = flag_matches(
        listings,
        territories.area_codes(gazetteer, Level.SETTLEMENT),
        "settlement_known",
    )

    match_count = col("namesakes")
    is_linked = (match_count == 1) & col("settlement_known")
    outcome = (
        when(is_linked, "linked")
        .when(col("id").isNull(), "no_id")
        .when(is_missing(col("place")), "no_place")
        .when(~col("district_known"), "unknown_district")
        .when(match_count.isNull(), "unknown_name")
        .when(match_count > 1, "ambiguous")
        .otherwise("no_settlement")
    )
    return listings.select(
        *catalog.columns,
        *PLACE_KEY,
        outcome.alias("outcome"),
        when(is_linked, col("adm4")).alias("adm4")
    )
