"""Audit queries for catalog data quality and records dropped or mismatched during linking."""

from pyspark.sql import DataFrame, SparkSession

from heritally.operators import catalog_audits
from heritally.plans.linking import linked_rows
from heritally.plans.shared_sql import CLEANING_STEPS, LINKED
from heritally.sources.tables import Tables


def unmapped_code_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return listings whose old district code is missing from the crosswalk."""
    tables = Tables(spark, table_dir)
    return catalog_audits.unmapped_listings(tables.catalog, tables.crosswalk)


UNMAPPED_CODE_AUDIT_SQL = f"""
WITH {LINKED}
SELECT id, name, municipality, image, adm1, old_code AS adm2
FROM coded WHERE NOT EXISTS (FROM code_crosswalk WHERE koatuu = old_code)
"""


def unmapped_codes_by_district(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count listings for each old district code that is missing from the crosswalk."""
    tables = Tables(spark, table_dir)
    return catalog_audits.unmapped_codes(tables.catalog, tables.crosswalk)


UNMAPPED_CODES_BY_DISTRICT_SQL = f"""
SELECT adm1, adm2, count(*) AS monuments FROM ({UNMAPPED_CODE_AUDIT_SQL}) GROUP BY ALL
"""


def link_rate_by_region(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each region's link rate and its photo coverage with and without unlinked listings."""
    tables = Tables(spark, table_dir)
    return catalog_audits.link_rate_by_region(
        tables.catalog, tables.crosswalk, tables.gazetteer
    )


LINK_RATE_BY_REGION_SQL = f"""
WITH {LINKED}
SELECT adm1, count(*) AS catalog_rows, count(*) FILTER (outcome = 'linked') AS linked_rows,
       100 * linked_rows / catalog_rows AS link_percentage, 100 * count(image) / catalog_rows AS coverage_all,
       100 * count(image) FILTER (outcome = 'linked') / nullif(linked_rows, 0) AS coverage_linked
FROM outcomes GROUP BY adm1
"""


def region_mismatch_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return monuments whose id encodes a different region from that of their linked settlement."""
    return catalog_audits.region_mismatches(linked_rows(Tables(spark, table_dir)))


REGION_MISMATCH_AUDIT_SQL = f"""
WITH {LINKED}
SELECT DISTINCT id, adm4, adm1 AS id_region, adm4[1:4] AS settlement_region FROM linked WHERE adm1 <> adm4[1:4]
"""


def repeated_catalog_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report duplicate catalog ids and whether their rows conflict."""
    tables = Tables(spark, table_dir)
    return catalog_audits.duplicate_ids(
        tables.catalog, tables.crosswalk, tables.gazetteer
    )


REPEATED_CATALOG_IDS_SQL = f"""
WITH {LINKED}
SELECT id, count(*) AS catalog_rows, count(DISTINCT [name, municipality, image]) AS variants,
       count(image) AS pictured_rows,
       (SELECT count(DISTINCT adm4) FROM linked WHERE linked.id = monuments.id) AS settlements
FROM monuments WHERE id IS NOT NULL GROUP BY id HAVING catalog_rows > 1
"""


def cleaning_rule_hits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the catalog and crosswalk place names changed by each cleaning step."""
    tables = Tables(spark, table_dir)
    return catalog_audits.cleaning_rule_hits(tables.catalog, tables.crosswalk)


_CLEANING_STAGE_COLUMNS = ", ".join(
    f"{step.format(f'text_{n}')} AS text_{n + 1}"
    for n, step in enumerate(CLEANING_STEPS)
)

CLEANING_RULE_HITS_SQL = f"""
WITH texts AS (
    SELECT true AS listed, municipality AS text_0 FROM monuments UNION ALL SELECT false, name FROM code_crosswalk
),
stages AS MATERIALIZED (SELECT *, {_CLEANING_STAGE_COLUMNS} FROM texts)
""" + " UNION ALL ".join(
    f"""
    SELECT {n + 1} AS step_no, count(*) FILTER (listed) AS catalog_rows, count(*) FILTER (NOT listed) AS crosswalk_rows
    FROM stages WHERE text_{n} <> text_{n + 1}
    """ for n in range(len(CLEANING_STEPS))
)
