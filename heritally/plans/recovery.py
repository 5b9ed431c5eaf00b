"""Fuzzy name and geospatial matching queries for listings that strict linking drops."""

from pyspark.sql import DataFrame, SparkSession

from heritally.operators import place_recovery, proximity
from heritally.plans.shared_sql import LINKED, clean_place_sql
from heritally.sources.tables import Tables

_POINT = r"""
CASE WHEN regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(lon, '-?[0-9]+(\.[0-9]+)?')
      AND abs(TRY_CAST(lat AS DOUBLE)) <= 90 AND abs(TRY_CAST(lon AS DOUBLE)) <= 180
      AND (TRY_CAST(lat AS DOUBLE) <> 0 OR TRY_CAST(lon AS DOUBLE) <> 0)
     THEN {'lat': TRY_CAST(lat AS DOUBLE), 'lon': TRY_CAST(lon AS DOUBLE)} END"""

_CENTRES = f"""
centres AS (SELECT adm4_pcode AS adm4, {_POINT} AS centre FROM populated_places WHERE adm4 IS NOT NULL)"""

_DISTANCE_KM = """
2 * 6371 * asin(sqrt(sin(radians(centre.lat - point.lat) / 2) ^ 2
    + cos(radians(point.lat)) * cos(radians(centre.lat)) * sin(radians(centre.lon - point.lon) / 2) ^ 2))"""


def place_name_suggestions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return unmatched place names with the closest official name in their district by edit distance."""
    tables = Tables(spark, table_dir)
    return place_recovery.place_name_suggestions(tables.catalog, tables.crosswalk)


# DuckDB computes edit distance on bytes, so map each pair of names to single-byte characters first.
PLACE_NAME_SUGGESTIONS_SQL = f"""
WITH {LINKED},
worklist AS (
    SELECT old_district, place, count(*) AS catalog_rows FROM outcomes WHERE outcome = 'unknown_name' GROUP BY ALL
),
rivals AS (
    SELECT w.old_district, w.place, o.place AS suggestion,
           list_distinct(string_split(w.place || o.place, '')) AS letters
    FROM worklist w JOIN official o ON o.old_district = w.old_district AND abs(len(o.place) - len(w.place)) <= 2
),
closest AS (
    SELECT old_district, place, suggestion, levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN string_split(place, '')], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN string_split(suggestion, '') IF c <> ''], '')
    )::INT AS edits
    FROM rivals WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY old_district, place ORDER BY edits, suggestion) = 1
)
FROM worklist LEFT JOIN closest USING (old_district, place)
"""


def link_with_fallbacks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Match listings to settlements by exact name, falling back to normalized names in the district, then region."""
    tables = Tables(spark, table_dir)
    matched_df = place_recovery.link_with_fallbacks(
        tables.catalog, tables.crosswalk, tables.gazetteer
    )
    return matched_df.select("id", "municipality", "adm4", "matched_by")


LINK_WITH_FALLBACKS_SQL = f"""
WITH {LINKED},
loose AS (
    SELECT old_district AS district, nullif(lower({clean_place_sql("place")}), '') AS spelling, adm4 AS code
    FROM official WHERE adm4 IN (SELECT adm4_pcode FROM populated_places)
),
attempts AS (
    SELECT id, municipality, CASE WHEN outcome = 'linked' THEN adm4 END AS exact,
           (SELECT min(code) FROM loose WHERE district = old_district AND spelling = lower(place)
            HAVING count(DISTINCT code) = 1) AS nearby,
           (SELECT min(code) FROM loose WHERE district[1:2] = old_district[1:2] AND spelling = lower(place)
            HAVING count(DISTINCT code) = 1) AS farther
    FROM outcomes
)
SELECT id, municipality, coalesce(exact, nearby, farther) AS adm4,
       CASE WHEN exact IS NOT NULL THEN 'strict' WHEN nearby IS NOT NULL THEN 'district'
            WHEN farther IS NOT NULL THEN 'region' ELSE 'none' END AS matched_by
FROM attempts
"""


def nearest_settlement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the nearest settlement within 10 km of each listing with valid coordinates."""
    tables = Tables(spark, table_dir)
    return proximity.nearest_settlement(
        tables.catalog.select("id", "lat", "lon"), tables.gazetteer
    )


NEAREST_SETTLEMENT_SQL = f"""
WITH {_CENTRES},
located AS (SELECT id, lat, lon, {_POINT} AS point FROM monuments WHERE point IS NOT NULL),
nearest AS (
    SELECT lat, lon, adm4, {_DISTANCE_KM} AS distance_km
    FROM located JOIN centres ON centre.lat BETWEEN point.lat - 0.1 AND point.lat + 0.1
    WHERE distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY distance_km, adm4) = 1
)
SELECT id, lat, lon, adm4, distance_km FROM located LEFT JOIN nearest USING (lat, lon)
"""


def resolve_ambiguous_by_distance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Disambiguate settlements with the same name in a district by distance to the monument."""
    tables = Tables(spark, table_dir)
    return proximity.resolve_ambiguous(
        tables.catalog, tables.crosswalk, tables.gazetteer
    )


RESOLVE_AMBIGUOUS_BY_DISTANCE_SQL = f"""
WITH {LINKED}, {_CENTRES},
ambiguous AS (
    SELECT row_number() OVER () AS row_no, id, municipality, old_district, place, {_POINT} AS point
    FROM outcomes WHERE outcome = 'ambiguous'
),
choices AS (
    SELECT row_no, id, municipality, adm4, {_DISTANCE_KM} AS km
    FROM ambiguous LEFT JOIN (FROM official JOIN centres USING (adm4)) USING (old_district, place)
)
SELECT id, municipality, count(DISTINCT adm4) AS candidates,
       CASE WHEN candidates = 1 THEN min(adm4)
            ELSE first(adm4 ORDER BY km, adm4) FILTER (km IS NOT NULL) END AS adm4
FROM choices GROUP BY row_no, id, municipality
"""


def coordinate_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report linked listings whose coordinates are invalid or far from their settlement, with any correction."""
    tables = Tables(spark, table_dir)
    return proximity.coordinate_audit(
        tables.catalog, tables.crosswalk, tables.gazetteer
    )


COORDINATE_AUDIT_SQL = f"""
WITH {LINKED}, {_CENTRES},
checked AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, adm4, lat, lon, centre
    FROM outcomes JOIN (SELECT adm4, min(centre) AS centre FROM centres GROUP BY adm4) USING (adm4)
    WHERE outcome = 'linked' AND centre IS NOT NULL AND coalesce(lat, lon) IS NOT NULL
),
readings(row_no, reading, lat, lon, centre) AS (
    SELECT row_no, 'as_typed', lat, lon, centre FROM checked
    UNION ALL SELECT row_no, 'decimal_comma', replace(lat, ',', '.'), replace(lon, ',', '.'), centre FROM checked
    UNION ALL SELECT row_no, 'swapped', replace(lon, ',', '.'), replace(lat, ',', '.'), centre FROM checked
),
measured AS (SELECT *, {_DISTANCE_KM} AS km FROM (SELECT *, {_POINT} AS point FROM readings)),
fitting AS (FROM measured WHERE km <= 10 QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY reading) = 1)
SELECT id, adm4, checked.lat, checked.lon,
       coalesce(fitting.reading, CASE WHEN typed.km IS NULL THEN 'unusable' ELSE 'far' END) AS problem,
       typed.km AS distance_km, fitting.lat AS fixed_lat, fitting.lon AS fixed_lon
FROM checked JOIN measured typed USING (row_no) LEFT JOIN fitting USING (row_no)
WHERE typed.reading = 'as_typed' AND problem <> 'as_typed'
"""
