"""Batch jobs that link the catalog to current administrative areas, save it, and report photo coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from heritally.operators import coverage, linking
from heritally.schemas import Language, Level
from heritally.sinks.parquet import preview, save, save_partitioned_by_verdict
from heritally.sources import csv_files

LINKED_PREVIEW_ROWS = 20
REPORT_PREVIEW_ROWS = 30


def link_and_report(
    spark: SparkSession,
    catalog_csv: str,
    crosswalk_csv: str,
    gazetteer_csv: str,
    output_dir: str,
    *,
    language: Language = Language.EN,
    level: Level = Level.REGION,
    mode: str = "errorifexists",
    show: bool = True,
    **csv_options: str | bool,
) -> DataFrame:
    """Write the linked catalog to ``output_dir`` and return its photo coverage at ``level``.

    The catalog is read and linked once; the report and previews use the saved output. By default
    the job fails if the output already exists. ``csv_options`` are passed to the CSV readers.
    """
    catalog = csv_files.read_catalog(spark, catalog_csv, **csv_options)
    crosswalk = csv_files.read_crosswalk(spark, crosswalk_csv, **csv_options)
    gazetteer = csv_files.read_gazetteer(spark, gazetteer_csv, **csv_options)
    linked_df = save(
        linking.link_catalog(catalog, crosswalk, gazetteer, language), output_dir, mode
    )
    report_df = coverage.photo_coverage(
        linked_df, gazetteer, [Level(level)], language
    ).drop("adm_level")
    if show:
        preview(linked_df, LINKED_PREVIEW_ROWS)
        preview(report_df, REPORT_PREVIEW_ROWS)
    return report_df


def store_link_outcomes(
    catalog: DataFrame,
    crosswalk: DataFrame,
    gazetteer: DataFrame,
    output_dir: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write and return the link outcome of every listing.

    Listings that linking would drop are written to the ``verdict=unlinked/`` partition with the reason.
    """
    outcomes_df = linking.with_link_outcome(catalog, crosswalk, gazetteer).drop("adm4")
    verdict = when(col("outcome") == "linked", "linked").otherwise("unlinked")
    return save_partitioned_by_verdict(
        outcomes_df.withColumn("verdict", verdict), output_dir, mode
    ).drop("verdict")
