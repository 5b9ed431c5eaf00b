"""Fuzzy and fallback matching for listings whose place name has no exact match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, struct, when

from heritally.functions import codes
from heritally.functions.place_names import clean_place_name
from heritally.operators import territories
from heritally.operators.linking import PLACE_KEY, with_link_outcome, with_place_key
from heritally.operators.lookups import join_lookup
from heritally.operators.similar_names import join_similar
from heritally.schemas import Level
from heritally.scratch import materialize


def place_name_suggestions(
    catalog: DataFrame, crosswalk: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest corrections for unmatched place names in known districts.

    Each row has a ``catalog_rows`` count and, as ``suggestion``, the district's closest official
    name if one is within ``max_edits``. Ties go to the name that sorts first.
    """
    official = territories.official_places(crosswalk).select(*PLACE_KEY).distinct()
    unmatched = join_lookup(with_place_key(catalog), official, PLACE_KEY, "left_anti")
    unmatched = join_lookup(
        unmatched,
        official.select("old_district").distinct(),
        "old_district",
        "left_semi",
    )
    unmatched_counts = materialize(
        unmatched.groupBy(*PLACE_KEY).agg(count("*").alias("catalog_rows"))
    )
    unmatched_counts = unmatched_counts.where(col("place") != "")
    candidates = join_similar(
        unmatched_counts,
        official.withColumnRenamed("place", "suggestion"),
        text="place",
        name="suggestion",
        within=["old_district"],
        max_edits=max_edits,
    )
    best_matches = candidates.groupBy(*PLACE_KEY).agg(
        F.min(struct("edits", "suggestion")).alias("best")
    )
    return join_lookup(unmatched_counts, best_matches, PLACE_KEY, "left").select(
        *PLACE_KEY, "catalog_rows", "best.suggestion", "best.edits"
    )


def link_with_fallbacks(
    catalog: DataFrame, crosswalk: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return one row per listing with its ``adm4`` and the matching strategy used (``matched_by``).

    The standard ``strict`` match is tried first. The fallbacks clean and lowercase both sides and
    require the name to identify exactly one gazetteer settlement, first in the listing's old
    ``district``, then in its ``region``. Unmatched listings are marked ``none``.
    """
    official = (
        territories.official_places(crosswalk)
        .join(territories.area_codes(gazetteer, Level.SETTLEMENT), "adm4", "left_semi")
        .withColumn("place", clean_place_name(col("place")))
        .transform(_with_fallback_key)
    )
    listings = with_link_outcome(catalog, crosswalk, gazetteer).transform(
        _with_fallback_key
    )
    listings = listings.withColumnRenamed("adm4", "strict")
    for scope in ("district", "region"):
        join_keys = [f"old_{scope}", "loose_place"]
        unique_adm4 = when(
            (F.min("adm4") == F.max("adm4")) & (col("loose_place") != ""), F.min("adm4")
        )
        listings = join_lookup(
            listings,
            official.groupBy(*join_keys).agg(unique_adm4.alias(scope)),
            join_keys,
            "left",
        )

    strategies = ("strict", "district", "region")
    matched_by = coalesce(
        *(when(col(strategy).isNotNull(), strategy) for strategy in strategies),
        lit("none"),
    )
    return listings.select(
        *catalog.columns,
        coalesce(*strategies).alias("adm4"),
        matched_by.alias("matched_by"),
    )


def _with_fallback_key(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"old_region": codes.old_region("old_district"), "loose_place": lower("place")}
    )
