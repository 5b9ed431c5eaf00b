"""Incremental updates to the linked catalog from a stream of catalog edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from heritally.operators.linking import link_catalog
from heritally.operators.versions import winning_edits
from heritally.schemas import CATALOG_EDITS, Language
from heritally.scratch import scratch_table
from heritally.sinks.keyed_table import DEFAULT_BUCKETS, KeyedTable
from heritally.streaming.runtime import StreamSettings

LINKED_CATALOG = "linked_catalog"


def start_relinking(
    spark: SparkSession,
    settings: StreamSettings,
    catalog: DataFrame,
    crosswalk: DataFrame,
    gazetteer: DataFrame,
    *,
    language: Language = Language.EN,
) -> StreamingQuery:
    """Link the full catalog into ``linked_catalog/`` once, then relink and upsert only edited listings.

    The state holds the latest edit for each id, so an older edit that arrives out of order cannot
    override a newer edit or delete. An id that is deleted, or can no longer be linked, is stored as a
    tombstone: a row with only the id, which supersedes its earlier rows.
    """
    table = _linked_catalog_table(spark, settings.output_dir, settings.buckets)
    table.initialize(link_catalog(catalog, crosswalk, gazetteer, language))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(spark, batch_df) as edits:
            relinked_df = link_catalog(
                edits.where(~col("removed")), crosswalk, gazetteer, language
            )
            table.upsert(edits.select("id").join(relinked_df, "id", "left"), batch_id)

    latest_edits = winning_edits(settings.watch(spark, CATALOG_EDITS))
    return settings.start(
        spark,
        LINKED_CATALOG,
        latest_edits.writeStream.outputMode("update").foreachBatch(upsert_batch),
    )


def read_linked_catalog(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the linked catalog with all processed edits applied, excluding tombstones."""
    return (
        _linked_catalog_table(spark, output_dir).read().where(col("adm4").isNotNull())
    )


def _linked_catalog_table(
    spark: SparkSession, output_dir: str, buckets: int = DEFAULT_BUCKETS
) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/{LINKED_CATALOG}", ["id"], buckets=buckets)
