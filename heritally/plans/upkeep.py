"""Queries that apply incremental updates to the uploads and catalog tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from heritally.jobs import upkeep
from heritally.operators import versions
from heritally.plans.shared_sql import EDITED_CATALOG, PAIRS
from heritally.schemas import UPLOAD_FILE
from heritally.scratch import scratch_path
from heritally.sources.tables import Tables


def upsert_current_uploads(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load the earlier exports, upsert the later ones and return the latest version of each page."""
    uploads_df = Tables(spark, table_dir).uploads
    output_dir = scratch_path(spark, "current-uploads")
    is_later_export = in_later_half(uploads_df, "export_no")
    upkeep.merge_exports(uploads_df.where(~is_later_export), output_dir)
    return upkeep.merge_exports(uploads_df.where(is_later_export), output_dir)


UPSERT_CURRENT_UPLOADS_SQL = f"""
SELECT *, min(export_no) OVER (PARTITION BY page_id) AS first_export_no
FROM uploads WHERE page_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY export_no DESC, {", ".join(f"{name} NULLS FIRST" for name in UPLOAD_FILE.names)}
) = 1
"""


def merge_catalog_edits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all inserts, updates and deletes to the catalog, then write and return the result."""
    tables = Tables(spark, table_dir)
    return upkeep.merge_catalog_edits(
        tables.catalog, tables.catalog_edits, scratch_path(spark, "edited")
    )


MERGE_CATALOG_EDITS_SQL = f"WITH {EDITED_CATALOG} FROM edited"


def catalog_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return every version of each listing with its validity interval (SCD Type 2)."""
    tables = Tables(spark, table_dir)
    return versions.listing_history(tables.catalog, tables.catalog_edits)


CATALOG_HISTORY_SQL = """
WITH spans AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, edit_id) AS replaced_at
    FROM monument_edits WHERE id IS NOT NULL
)
SELECT id, name, municipality, image, adm2, lat, lon, edit_id,
       make_timestamp(epoch_us(changed_at)) AS valid_from, make_timestamp(epoch_us(replaced_at)) AS valid_to
FROM spans WHERE NOT removed AND replaced_at IS DISTINCT FROM changed_at
UNION ALL
SELECT *, NULL, NULL, (SELECT make_timestamp(epoch_us(min(changed_at))) FROM spans WHERE spans.id = monuments.id)
FROM monuments
"""


def fill_catalog_images(spark: SparkSession, table_dir: str) -> DataFrame:
    """Backfill missing images with each listing's earliest contest photo, then write and return the catalog."""
    tables = Tables(spark, table_dir)
    filled_df = upkeep.fill_catalog_images(
        tables.catalog, tables.uploads, scratch_path(spark, "filled")
    )
    return filled_df.select("id", "name", "image", "filled")


FILL_CATALOG_IMAGES_SQL = f"""
WITH {PAIRS},
photos AS (
    SELECT monument AS id, regexp_replace(first(title ORDER BY ts, title), '^File:', '') AS photo
    FROM timed WHERE title IS NOT NULL GROUP BY monument
)
SELECT id, name, coalesce(m.image, photo) AS image, m.image IS NULL AND photo IS NOT NULL AS filled
FROM monuments m LEFT JOIN photos USING (id)
"""


def in_later_half(df: DataFrame, sequence_col: str) -> Column:
    """Return a predicate for rows above the midpoint of ``sequence_col``'s range, to split data into two batches."""
    min_value, max_value = df.agg(F.min(sequence_col), F.max(sequence_col)).first()
    return col(sequence_col) > ((min_value or 0) + (max_value or 0)) // 2
