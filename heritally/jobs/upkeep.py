"""Maintenance jobs that update the uploads and catalog tables. All of them are safe to rerun."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from heritally.operators import monuments, versions
from heritally.schemas import CATALOG, CATALOG_EDITS
from heritally.session import session_settings
from heritally.sinks.keyed_table import DEFAULT_BUCKETS, KeyedTable
from heritally.sinks.parquet import append_new, replace_partitions, save

# Keep input partitions small: each task sorts its uploads, which take about 10x their on-disk size in memory.
_IN_MEMORY_SORT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


def merge_exports(
    exports: DataFrame, output_dir: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Upsert complete exports into the ``pages/`` table of current uploads and return the table.

    New pages are inserted and existing pages are updated to their latest export. The merge is idempotent
    and order-independent. Rows with a null page ID go to ``quarantine/``, partitioned by export.
    """
    replace_partitions(
        exports.where(col("page_id").isNull()), f"{output_dir}/quarantine", "export_no"
    )
    pages_table = KeyedTable(
        exports.sparkSession, f"{output_dir}/pages", ["page_id"], buckets=buckets
    )
    with session_settings(exports.sparkSession, _IN_MEMORY_SORT_CONF):
        pages_table.merge(
            versions.page_versions(exports), versions.current_pages, keeps_keys=True
        )
    return pages_table.read()


def merge_catalog_edits(
    catalog: DataFrame,
    edits: DataFrame,
    output_dir: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge edits into the ``catalog/`` table and return its listings, each with its latest ``edit_id``.

    ``catalog`` is the initial snapshot and is not read again once the table exists. The table retains
    tombstones and edit timestamps, so a stale edit that arrives out of order has no effect.
    Edits with a null ``id`` go to ``quarantine/``.
    """
    append_new(edits.where(col("id").isNull()), f"{output_dir}/quarantine", "edit_id")
    catalog_table = KeyedTable(
        catalog.sparkSession, f"{output_dir}/catalog", ["id"], buckets=buckets
    )
    catalog_table.initialize(
        catalog.withColumn("removed", lit(False)).to(CATALOG_EDITS)
    )
    catalog_table.merge(edits.where(col("id").isNotNull()), versions.winning_edits)
    return catalog_table.read().where(~col("removed")).select(*CATALOG.names, "edit_id")


def fill_catalog_images(
    catalog: DataFrame, uploads: DataFrame, output_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Fill missing catalog images with contest photos, then write and return the result."""
    return save(monuments.fill_images(catalog, uploads), output_dir, mode)
