"""Predict a settlement, with a confidence score, for each unlinked listing.

Candidates come from four sources: fuzzy name matches, the settlements of listings with nearby serial
numbers, the settlement nearest to the listing's coordinates, and the most common settlement in its
district. Linked listings are the training data, both for the feature weights and for how editors'
type words map to settlement categories. Spelling features are masked for half of them, so that the
model also learns to match listings whose place name is missing, outdated or ambiguous.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    length,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from heritally.functions import codes, geo
from heritally.functions.place_names import clean_place_name, loose_spelling, type_word
from heritally.models.logistic import fit_probability
from heritally.operators import proximity
from heritally.operators.linking import with_link_outcome
from heritally.operators.lookups import join_lookup
from heritally.operators.near_sites import join_near_sites
from heritally.operators.similar_names import join_similar
from heritally.schemas import Level
from heritally.scratch import materialize

MAX_EDITS = 2

_SETTLEMENT_SIZE_KM = 3.0
_COUNTRY_SIZE_KM = 1000.0
_TYPED = ("old_district", "spelling_no")
_NAME = ("scope", "official")

# Editors number a settlement's monuments consecutively, so listings at these serial offsets get a vote.
_NEIGHBOUR_STEPS = (-3, -2, -1, 1, 2, 3)


def propose_settlements(
    catalog: DataFrame, crosswalk: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return one row per unlinked listing with its link ``outcome``, predicted ``adm4`` and ``confidence``.

    ``settlement`` is the local name of ``adm4``. With no candidates, both are null and the confidence is 0.
    Listings are deduplicated before training, so duplicates neither bias the model nor add work.
    """
    raw_listings = catalog.select("id", "municipality", "lat", "lon")
    listings = materialize(
        _prepare_listings(raw_listings.distinct(), crosswalk, gazetteer)
    )
    settlements = materialize(_prepare_settlements(crosswalk, gazetteer))
    name_matches = materialize(_match_official_names(listings, settlements))
    candidate_dfs = [
        _candidates_by_spelling(listings, settlements, name_matches),
        _candidates_by_list_neighbours(listings),
        _candidates_by_coordinates(listings, gazetteer),
        _candidates_by_district(listings),
    ]
    raw_candidates = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), candidate_dfs
    )
    candidates = materialize(
        _with_features(raw_candidates, listings, settlements, name_matches)
    )

    has_label = col("correct").isNotNull()
    scored = candidates.where(~has_label).withColumn(
        "probability", fit_probability(candidates.where(has_label), "correct")
    )
    # At most one candidate is correct, so normalize the odds over all candidates plus a "no match" option.
    odds = col("probability") / greatest(1 - col("probability"), lit(1e-15))
    predictions = scored.groupBy("listing").agg(
        F.max(struct(odds, "adm4", "settlement")).alias("best"),
        (F.max(odds) / (1 + F.sum(odds))).alias("share"),
    )
    unlinked = listings.where(col("linked_to").isNull()).join(
        predictions, "listing", "left"
    )
    return join_lookup(
        raw_listings, unlinked, raw_listings.columns, nulls_match=True
    ).select(
        "id",
        "municipality",
        "outcome",
        "best.adm4",
        "best.settlement",
        zeroifnull("share").alias("confidence"),
    )


def _prepare_listings(
    catalog: DataFrame, crosswalk: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Add a surrogate key and the columns used for candidate generation. Ids are parsed with any separator."""
    monument_id = regexp_replace(
        "id", r"(?s)\A\D*(\d\d)\D?(\d{3})\D?(\d+).*", "$1-$2-$3"
    )
    listings = with_link_outcome(catalog, crosswalk, gazetteer).select(
        monotonically_increasing_id().alias("listing"),
        "id",
        "municipality",
        "lat",
        "lon",
        "outcome",
        col("adm4").alias("linked_to"),
        codes.old_district(codes.old_code_of_id(monument_id)).alias("old_district"),
        substring(monument_id, 1, 6).alias("list"),
        substring_index(monument_id, "-", -1)
        .try_cast("int")
        .cast("long")
        .alias("serial"),
        loose_spelling("place").alias("spelling"),
        type_word("municipality").alias("type_word"),
    )
    return listings.withColumn("spelling_no", xxhash64("spelling"))


def _prepare_settlements(crosswalk: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return one row per settlement found in the crosswalk or the gazetteer."""
    admin_units = (
        crosswalk.where(codes.is_settlement(col("category")))
        .groupBy(codes.area_code("katotth", Level.SETTLEMENT).alias("adm4"))
        .agg(
            F.max(
                struct(
                    codes.old_district("koatuu").alias("district"), "name", "category"
                )
            ).alias("unit")
        )
    )
    return (
        proximity.with_point(gazetteer.where(col("adm4_pcode").isNotNull()))
        .groupBy(col("adm4_pcode").alias("adm4"))
        .agg(F.min("adm4_uk").alias("settlement"), F.min("point").alias("centre"))
        .join(admin_units.where(col("adm4").isNotNull()), "adm4", "full")
        .select(
            "adm4",
            coalesce("settlement", "unit.name").alias("settlement"),
            "centre",
            "unit.category",
            col("unit.district").alias("home_district"),
            loose_spelling(clean_place_name(coalesce("unit.name", "settlement"))).alias(
                "official"
            ),
        )
    )


def _match_official_names(listings: DataFrame, settlements: DataFrame) -> DataFrame:
    """Map each spelling to its candidate ``official`` names, with the edit distance in ``edits``.

    Candidates are the spelling itself and any names in the district that fuzzy-match it or one of its words.
    """
    spellings = (
        listings.where(col("spelling") != "").select(*_TYPED, "spelling").distinct()
    )
    search_terms = array_distinct(array_append(split("spelling", " "), col("spelling")))
    phrases = spellings.select(*_TYPED, explode(search_terms).alias("phrase"))
    fuzzy = join_similar(
        phrases.select("old_district", "phrase").distinct(),
        settlements.select(
            col("home_district").alias("old_district"), "official"
        ).distinct(),
        text="phrase",
        name="official",
        within=["old_district"],
        max_edits=MAX_EDITS,
    ).where(2 * col("edits") < length("phrase"))
    exact = spellings.select(
        *_TYPED, col("spelling").alias("official"), lit(0).alias("edits")
    )
    name_matches = exact.union(
        phrases.join(fuzzy, ["old_district", "phrase"]).select(*exact.columns)
    )
    return name_matches.groupBy(*_TYPED, "official").agg(F.min("edits").alias("edits"))


def _candidates_by_spelling(
    listings: DataFrame, settlements: DataFrame, readings: DataFrame
) -> DataFrame:
    """Generate candidates from fuzzy name matches in the district and exact matches in the region or country.

    ``readings`` is the output of ``_match_official_names``. When settlements in an area share a name
    (counted in ``namesakes``), keep only the most linked one per category, plus the one nearest to the
    listing in the smallest area that has the name.
    """
    region = codes.region_code(codes.old_region("old_district"))
    scopes = when(col("edits") == 0, array("old_district", region, lit(""))).otherwise(
        array("old_district")
    )
    settlement_scopes = array(
        "home_district", codes.area_code("adm4", Level.REGION), lit("")
    )
    link_counts = listings.groupBy(col("linked_to").alias("adm4")).agg(
        count("*").alias("links")
    )
    scoped_settlements = settlements.join(link_counts, "adm4", "left").withColumn(
        "scope", explode(settlement_scopes)
    )
    name_stats = (
        scoped_settlements.groupBy(*_NAME, "category")
        .agg(
            count("*").alias("namesakes"),
            F.max(struct("links", "adm4"))["adm4"].alias("favourite"),
        )
        .groupBy(*_NAME)
        .agg(
            F.sum("namesakes").alias("namesakes"),
            collect_list("favourite").alias("favourites"),
        )
    )
    matches = materialize(
        join_lookup(
            readings.select("*", posexplode(scopes).alias("width", "scope")),
            name_stats,
            _NAME,
        )
    )
    top_matches = matches.select(
        *_TYPED, explode("favourites").alias("adm4"), "namesakes"
    )
    most_linked = join_lookup(listings, top_matches, _TYPED, nulls_match=True).select(
        "listing", "adm4", "namesakes"
    )

    narrowest = matches.groupBy(*_TYPED, "official").agg(
        F.min(struct("width", "scope", "namesakes")).alias("area")
    )
    ambiguous = narrowest.select(*_TYPED, "official", "area.*").where(
        col("namesakes") > 1
    )
    geotagged = (
        proximity.with_point(listings)
        .where(col("point").isNotNull())
        .select("listing", "point", *_TYPED)
    )
    sites = scoped_settlements.where(col("centre").isNotNull()).select(
        *_NAME, "adm4", "centre"
    )
    nearby = join_near_sites(
        join_lookup(geotagged, ambiguous, _TYPED, nulls_match=True),
        sites,
        _NAME,
        _COUNTRY_SIZE_KM,
    )
    nearest_adm4 = F.min(struct(geo.distance_km(col("point"), col("centre")), "adm4"))[
        "adm4"
    ].alias("adm4")
    nearest_matches = (
        nearby.groupBy("listing", "official", "namesakes").agg(nearest_adm4).dropna()
    )
    return most_linked.unionByName(nearest_matches.drop("official"))


def _candidates_by_list_neighbours(listings: DataFrame) -> DataFrame:
    """Generate candidates from nearby serial numbers that link unambiguously, weighting votes by inverse offset."""
    unambiguous_adm4 = when(
        F.min("linked_to") == F.max("linked_to"), F.min("linked_to")
    )
    votes = (
        listings.groupBy("list", "serial")
        .agg(unambiguous_adm4.alias("adm4"))
        .dropna()
        .withColumn("step", explode(lit(list(_NEIGHBOUR_STEPS))))
        .withColumns(
            {"serial": col("serial") + col("step"), "votes": 1 / F.abs("step")}
        )
    )
    return join_lookup(listings, votes, ["list", "serial"]).select(
        "listing", "adm4", "votes"
    )


def _candidates_by_coordinates(listings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    nearest = proximity.nearest_settlement(
        listings.select("listing", "lat", "lon"), gazetteer
    )
    return nearest.select("listing", "adm4", lit(1).alias("nearest"))


def _candidates_by_district(listings: DataFrame) -> DataFrame:
    """Return the most linked settlement in each listing's district, with its leave-one-out share of the links."""
    top_settlements = (
        listings.where(col("linked_to").isNotNull())
        .groupBy("old_district", "linked_to")
        .agg(count("*").alias("own"))
        .groupBy("old_district")
        .agg(
            F.max(struct("own", col("linked_to").alias("adm4"))).alias("top"),
            F.sum("own").alias("all"),
        )
    )
    settlement_links = col("top.own") - col("linked_to").eqNullSafe(
        col("top.adm4")
    ).cast("int")
    district_links = col("all") - col("linked_to").isNotNull().cast("int")
    share = (settlement_links / (district_links + 1)).alias("usual")
    return join_lookup(listings, top_settlements, "old_district").select(
        "listing", "top.adm4", share
    )


def _category_shares_by_type_word(
    listings: DataFrame, settlements: DataFrame
) -> DataFrame:
    """For each type word, compute the share of linked listings in each settlement category."""
    categories = settlements.select(col("adm4").alias("linked_to"), "category")
    counts = (
        join_lookup(listings, categories, "linked_to")
        .groupBy("type_word", "category")
        .count()
    )
    share = col("count") / (1 + F.sum("count").over(Window.partitionBy("type_word")))
    return counts.where(col("type_word") != "").select(
        "type_word", "category", share.alias("habit")
    )


def _with_features(
    nominations: DataFrame,
    listings: DataFrame,
    settlements: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Build features per listing and candidate settlement. The ``correct`` label is null for unlinked listings."""
    signal_sums = (
        F.sum(signal).alias(signal) for signal in ("votes", "nearest", "usual")
    )
    candidates = nominations.groupBy("listing", "adm4").agg(
        *signal_sums, F.min("namesakes").alias("namesakes")
    )
    candidates = join_lookup(
        candidates.join(proximity.with_point(listings), "listing"), settlements, "adm4"
    )
    candidates = join_lookup(
        candidates, readings, [*_TYPED, "official"], "left", nulls_match=True
    )
    candidates = join_lookup(
        candidates,
        _category_shares_by_type_word(listings, settlements),
        ["type_word", "category"],
        "left",
    )

    listing_window = Window.partitionBy("listing")
    spelling_masked = col("linked_to").isNotNull() & (xxhash64("id") < 0)
    edit_distance = when(~spelling_masked, col("edits"))
    distance_km = geo.distance_km(col("point"), col("centre"))
    district_known = col("outcome") != "unknown_district"
    features = {
        "has the closest spelling": edit_distance
        == F.min(edit_distance).over(listing_window),
        "some candidate is spelt alike": F.min(edit_distance)
        .over(listing_window)
        .isNotNull(),
        "shares the name with others": when(
            edit_distance.isNotNull(), log("namesakes")
        ),
        "lies in another district": district_known
        & (col("old_district") != col("home_district")),
        "votes of list neighbours": col("votes"),
        "votes for all candidates": F.sum("votes").over(listing_window),
        "is the nearest settlement": col("nearest"),
        "distance is known": distance_km.isNotNull(),
        "closeness": exp(-distance_km / _SETTLEMENT_SIZE_KM),
        "share of the district's listings": col("usual"),
        "fits the type word": col("habit"),
        "best fit of any candidate": F.max("habit").over(listing_window),
    }
    return candidates.select(
        "listing",
        "adm4",
        "settlement",
        (col("adm4") == col("linked_to")).alias("correct"),
        array(
            *(zeroifnull(feature.cast("double")) for feature in features.values())
        ).alias("features"),
    )
