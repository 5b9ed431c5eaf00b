"""Spatial matching of monuments to settlements by their coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    sequence,
    spark_partition_id,
    struct,
    translate,
    when,
    zeroifnull,
)

from heritally.functions import geo
from heritally.operators import territories
from heritally.operators.linking import PLACE_KEY, with_link_outcome
from heritally.operators.lookups import join_lookup
from heritally.operators.near_sites import join_near_sites
from heritally.schemas import Level
from heritally.scratch import materialize

SEARCH_RADIUS_KM = 10.0

_COUNTRY_EXTENT_KM = 1000.0


def with_point(rows: DataFrame) -> DataFrame:
    """Add ``point``, parsed from the ``lat`` and ``lon`` strings; null if they are invalid."""
    return rows.withColumn("point", geo.parse_point(col("lat"), col("lon")))


def settlement_centres(gazetteer: DataFrame) -> DataFrame:
    """Return (``adm4``, ``centre``) for the gazetteer rows where both are non-null."""
    return (
        with_point(gazetteer)
        .select(col("adm4_pcode").alias("adm4"), col("point").alias("centre"))
        .dropna()
    )


def nearest_settlement(
    catalog: DataFrame, gazetteer: DataFrame, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Return listings with valid coordinates, adding the nearest settlement's ``adm4`` and ``distance_km``.

    Both are null if no settlement lies within the radius; ties go to the smallest code. Settlements
    are replicated to every grid cell that their radius overlaps, so an equi-join on a point's cell
    finds all of its candidates.
    """
    centres = _deduplicate_by_centre(settlement_centres(gazetteer))
    centres_by_cell = centres.withColumn(
        "cell", explode(geo.neighbouring_grid_cells(col("centre"), radius_km))
    )

    # Duplicate rows are collapsed before the search and restored afterwards. They are counted per input
    # partition to avoid skew from exploding a heavily duplicated row in a single task.
    group_keys = [*catalog.columns, "partition"]
    point, centre = col("point"), col("centre")
    geolocated = (
        with_point(catalog)
        .where(point.isNotNull())
        .withColumn("partition", spark_partition_id())
        .groupBy(*group_keys)
        .agg(count("*").alias("copies"), first(point).alias("point"))
        .withColumn("cell", geo.grid_cell(point, radius_km))
    )
    in_radius = geo.is_within_latitude_range(point, centre, radius_km) & (
        geo.distance_km(point, centre) <= radius_km
    )
    return (
        join_near_sites(
            geolocated, centres_by_cell, ["cell"], radius_km, condition=in_radius
        )
        .transform(_with_distance)
        .groupBy(*group_keys)
        .agg(first("copies").alias("copies"), _min_by_distance().alias("nearest"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(*catalog.columns, "nearest.adm4", "nearest.distance_km")
    )


def resolve_ambiguous(
    catalog: DataFrame, crosswalk: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Resolve ``adm4`` for listings whose place name is ambiguous within its district.

    ``candidates`` counts the same-named settlements in the gazetteer. A single candidate is always chosen.
    Of several, the nearest is chosen at any distance; without coordinates to compare, ``adm4`` is null.
    """
    ambiguous = materialize(
        with_link_outcome(catalog, crosswalk, gazetteer)
        .where(col("outcome") == "ambiguous")
        .select("id", "municipality", "lat", "lon", *PLACE_KEY)
    )
    settlement_codes = territories.area_codes(gazetteer, Level.SETTLEMENT)
    candidates = (
        territories.official_places(crosswalk)
        .join(settlement_codes, "adm4", "left_semi")
        .distinct()
    )
    candidate_counts = candidates.groupBy(*PLACE_KEY).agg(
        count("*").alias("candidates"), F.min("adm4").alias("only")
    )
    points = with_point(ambiguous.select(*PLACE_KEY, "lat", "lon").distinct()).where(
        col("point").isNotNull()
    )
    centres = _deduplicate_by_centre(
        candidates.join(settlement_centres(gazetteer), "adm4"), *PLACE_KEY
    )
    nearest = (
        join_near_sites(points, centres, PLACE_KEY, _COUNTRY_EXTENT_KM)
        .transform(_with_distance)
        .groupBy(*PLACE_KEY, "lat", "lon")
        .agg(_min_by_distance()["adm4"].alias("nearest"))
    )
    listings = join_lookup(ambiguous, candidate_counts, PLACE_KEY, "left")
    listings = join_lookup(listings, nearest, [*PLACE_KEY, "lat", "lon"], "left")
    return listings.select(
        "id",
        "municipality",
        zeroifnull("candidates").alias("candidates"),
        when(col("candidates") == 1, col("only"))
        .otherwise(col("nearest"))
        .alias("adm4"),
    )


def coordinate_audit(
    catalog: DataFrame,
    crosswalk: DataFrame,
    gazetteer: DataFrame,
    radius_km: float = SEARCH_RADIUS_KM,
) -> DataFrame:
    """Find linked listings whose coordinates are invalid or more than ``radius_km`` from their settlement.

    ``problem`` is ``decimal_comma`` or ``swapped`` if correcting that error puts the point within the radius;
    ``fixed_lat`` and ``fixed_lon`` then hold the corrected values. Otherwise it is ``far`` or ``unusable``.
    Listings without coordinates, or whose settlement has no centre, are skipped.
    """
    centres = (
        settlement_centres(gazetteer)
        .groupBy("adm4")
        .agg(F.min("centre").alias("centre"))
    )
    geolocated = catalog.where(coalesce("lat", "lon").isNotNull())
    listings = _with_distance(
        with_point(
            join_lookup(
                with_link_outcome(geolocated, crosswalk, gazetteer), centres, "adm4"
            )
        )
    )

    def try_fix(problem: str, lat_column: str, lon_column: str) -> Column:
        lat, lon = (translate(column, ",", ".") for column in (lat_column, lon_column))
        in_radius = (
            geo.distance_km(geo.parse_point(lat, lon), col("centre")) <= radius_km
        )
        return when(
            in_radius,
            struct(lit(problem).alias("problem"), lat.alias("lat"), lon.alias("lon")),
        )

    fallback_problem = when(col("point").isNull(), "unusable").otherwise("far")
    return (
        listings.where(~(col("distance_km") <= radius_km).eqNullSafe(True))
        .withColumn(
            "fix",
            coalesce(
                try_fix("decimal_comma", "lat", "lon"), try_fix("swapped", "lon", "lat")
            ),
        )
        .select(
            "id",
            "adm4",
            "lat",
            "lon",
            coalesce("fix.problem", fallback_problem).alias("problem"),
            "distance_km",
            col("fix.lat").alias("fixed_lat"),
            col("fix.lon").alias("fixed_lon"),
        )
    )


def _deduplicate_by_centre(settlements: DataFrame, *group_keys: str) -> DataFrame:
    """Keep the smallest code per group and centre, since distance ties always resolve to it."""
    return settlements.groupBy(*group_keys, "centre").agg(F.min("adm4").alias("adm4"))


def _min_by_distance() -> Column:
    return F.min(when(col("adm4").isNotNull(), struct("distance_km", "adm4")))


def _with_distance(rows: DataFrame) -> DataFrame:
    return rows.withColumn("distance_km", geo.distance_km(col("point"), col("centre")))
