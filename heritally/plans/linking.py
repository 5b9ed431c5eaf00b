"""Queries that link the catalog to current administrative areas, per stage and end to end."""

from pyspark.sql import DataFrame, SparkSession

from heritally.jobs.linking import store_link_outcomes
from heritally.operators import linking
from heritally.plans.shared_sql import LINKED
from heritally.scratch import scratch_path
from heritally.sinks.parquet import save
from heritally.sources.tables import Tables


def old_codes_from_id(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extract the region code and old district code from each listing's id."""
    return linking.with_old_codes(Tables(spark, table_dir).catalog).select(
        "id", "adm1", "adm2koatuu"
    )


OLD_CODES_FROM_ID_SQL = (
    f"WITH {LINKED} SELECT id, adm1, old_code AS adm2koatuu FROM coded"
)


def clean_place_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Strip wiki markup and settlement type words from each listing's place name."""
    return linking.clean_listings(Tables(spark, table_dir).catalog)


CLEAN_PLACE_NAMES_SQL = f"""
WITH {LINKED} SELECT id, name, place AS municipality, image, adm1, old_code AS adm2 FROM keyed
"""


def matched_place_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the current code of each listing that matches the crosswalk, even if the gazetteer lacks it."""
    tables = Tables(spark, table_dir)
    matched_df = linking.match_place_names(tables.catalog, tables.crosswalk)
    return matched_df.select("id", "municipality", "old_district", "place", "katotth")


MATCHED_PLACE_NAMES_SQL = f"""
WITH {LINKED}
SELECT id, municipality, old_district, place, katotth
FROM keyed JOIN namesakes USING (old_district, place) WHERE cnt = 1
"""


def link_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write and return the linked listings with their settlement, community and district."""
    return save(linked_rows(Tables(spark, table_dir)), scratch_path(spark, "linked"))


LINK_CATALOG_SQL = f"WITH {LINKED} FROM linked"


def link_outcomes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the unlinked listings and return every listing's outcome: linked, or the failure reason."""
    tables = Tables(spark, table_dir)
    unlinked_dir = scratch_path(spark, "unlinked")
    outcomes_df = store_link_outcomes(
        tables.catalog, tables.crosswalk, tables.gazetteer, unlinked_dir
    )
    return outcomes_df.select("id", "municipality", "place", "old_district", "outcome")


LINK_OUTCOMES_SQL = (
    f"WITH {LINKED} SELECT id, municipality, place, old_district, outcome FROM outcomes"
)


def linked_rows(tables: Tables) -> DataFrame:
    """Return the linked catalog with English settlement names, a shared input for downstream queries."""
    return linking.link_catalog(tables.catalog, tables.crosswalk, tables.gazetteer)
