"""Queries for gazetteer and crosswalk lookups, audits and administrative reform analysis."""

from pyspark.sql import DataFrame, SparkSession

from heritally.operators import reform, territories, territory_audits
from heritally.plans.linking import linked_rows
from heritally.plans.shared_sql import LINKED
from heritally.sources.tables import Tables

_SETTLEMENTS = """
settlements AS (FROM code_crosswalk WHERE category IN ('K', 'M', 'T', 'C', 'X')),
recoded AS (SELECT koatuu[1:5] AS old_district, katotth FROM settlements WHERE koatuu || katotth IS NOT NULL)"""


def area_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build the code-to-name lookup for all five administrative levels in English and Ukrainian."""
    return territories.area_directory(Tables(spark, table_dir).gazetteer)


AREA_NAMES_SQL = " UNION ".join(
    f"SELECT {level} AS adm_level, '{lang}' AS lang, adm{level}_pcode AS code, adm{level}_{lang} AS name FROM populated_places"
    for level in range(5)
    for lang in ("en", "uk")
)


def settlement_names_bilingual(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the English and Ukrainian settlement names for each gazetteer row."""
    return territories.settlement_names(Tables(spark, table_dir).gazetteer)


SETTLEMENT_NAMES_BILINGUAL_SQL = "SELECT adm4_en, adm4_uk FROM populated_places"


def place_name_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count crosswalk rows per old district and official name, keeping each group's first row in sort order."""
    return territories.place_name_groups(Tables(spark, table_dir).crosswalk)


PLACE_NAME_GROUPS_SQL = """
SELECT koatuu[1:5] AS koatuu_prefix, name, count(*) OVER namesakes AS cnt, katotth, koatuu, category
FROM code_crosswalk
WINDOW namesakes AS (PARTITION BY koatuu[1:5], name)
QUALIFY row_number() OVER (namesakes ORDER BY katotth NULLS FIRST, koatuu NULLS FIRST, category NULLS FIRST) = 1
"""


def unambiguous_place_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return place names that are unique within their old district; only these can be used for linking."""
    return territories.unambiguous_place_names(Tables(spark, table_dir).crosswalk)


UNAMBIGUOUS_PLACE_NAMES_SQL = (
    f"SELECT * EXCLUDE (cnt) FROM ({PLACE_NAME_GROUPS_SQL}) WHERE cnt = 1"
)


def ambiguous_place_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return place names that are duplicated within an old district and therefore cannot be linked."""
    return territories.ambiguous_place_names(Tables(spark, table_dir).crosswalk)


AMBIGUOUS_PLACE_NAMES_SQL = f"FROM ({PLACE_NAME_GROUPS_SQL}) WHERE cnt > 1"


def gazetteer_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return gazetteer codes with conflicting names or an inconsistent parent code."""
    return territory_audits.gazetteer_conflicts(Tables(spark, table_dir).gazetteer)


GAZETTEER_CONFLICTS_SQL = " UNION ALL ".join(f"""
    SELECT {level} AS adm_level, adm{level}_pcode AS code, count(*) AS gazetteer_rows,
           count(DISTINCT [adm{level}_en]) AS names_en, count(DISTINCT [adm{level}_uk]) AS names_uk,
           count(*) FILTER (starts_with(adm{level}_pcode, adm{max(level - 1, 0)}_pcode) IS NOT TRUE) AS stray_rows
    FROM populated_places WHERE code IS NOT NULL
    GROUP BY code HAVING names_en > 1 OR names_uk > 1 OR stray_rows > 0
    """ for level in range(5))


def crosswalk_gazetteer_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return settlements missing from either the crosswalk or the gazetteer, or named differently in each."""
    tables = Tables(spark, table_dir)
    return territory_audits.crosswalk_gazetteer_gaps(tables.crosswalk, tables.gazetteer)


CROSSWALK_GAZETTEER_GAPS_SQL = f"""
WITH {_SETTLEMENTS}
SELECT coalesce(katotth[1:12], adm4_pcode) AS adm4,
       CASE WHEN count(adm4_pcode) = 0 THEN 'crosswalk_only'
            WHEN count(katotth) = 0 THEN 'gazetteer_only'
            WHEN count(*) FILTER (name = adm4_uk) = 0 THEN 'name_differs' END AS problem
FROM settlements FULL JOIN populated_places ON katotth[1:12] = adm4_pcode
WHERE adm4 IS NOT NULL GROUP BY adm4 HAVING problem IS NOT NULL
"""


def district_reform_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the distribution of each old district's settlements and monuments across current districts."""
    tables = Tables(spark, table_dir)
    return reform.district_reform_matrix(tables.crosswalk, linked_rows(tables))


DISTRICT_REFORM_MATRIX_SQL = f"""
WITH {LINKED}, {_SETTLEMENTS},
cells AS (
    SELECT old_district, katotth[1:6] AS new_district, count(DISTINCT katotth) AS settlements
    FROM recoded GROUP BY ALL
),
moved AS (
    SELECT old_district, adm2 AS new_district, count(DISTINCT id) AS ids
    FROM linked JOIN (SELECT DISTINCT id, old_district FROM keyed) USING (id) GROUP BY ALL
)
SELECT cells.*, 100 * settlements / sum(settlements) OVER (PARTITION BY old_district) AS percentage,
       coalesce(ids, 0) AS monuments
FROM cells LEFT JOIN moved USING (old_district, new_district)
"""


def comparable_territories(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the smallest territories that split no old district or new community (connected components)."""
    return reform.comparable_territories(Tables(spark, table_dir).crosswalk)


COMPARABLE_TERRITORIES_SQL = f"""
WITH RECURSIVE {_SETTLEMENTS},
ties AS (SELECT DISTINCT old_district, katotth[1:9] AS community FROM recoded),
reach(old_district, reached) AS (
    SELECT old_district, old_district FROM ties
    UNION
    SELECT r.old_district, b.old_district
    FROM reach r JOIN ties a ON a.old_district = r.reached JOIN ties b ON b.community = a.community
)
SELECT old_district, community, territory,
       count(DISTINCT old_district) OVER (PARTITION BY territory) AS old_districts,
       count(DISTINCT community) OVER (PARTITION BY territory) AS communities
FROM ties JOIN (SELECT old_district, min(reached) AS territory FROM reach GROUP BY ALL) USING (old_district)
"""
