"""Linked monument counts and photo coverage per area.

Reports count rows, not distinct ids. They accept any number of levels, scan the linked catalog once,
and join area names after aggregating. Areas whose code is missing from the gazetteer are dropped.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, inline, lit, struct

from heritally.functions.codes import COUNTRY_CODE
from heritally.functions.measures import has_picture, percentage
from heritally.operators import territories
from heritally.schemas import Language, Level


def filter_pictured(monuments: DataFrame) -> DataFrame:
    """Return the rows that have a picture."""
    return monuments.where(has_picture())


def monuments_per_area(
    linked: DataFrame,
    gazetteer: DataFrame,
    levels: Collection[Level] = Level,
    language: Language = Language.EN,
) -> DataFrame:
    """Count ``monuments`` per area, sorted descending within each level. Areas with none are omitted."""
    counts = _count_per_area(linked, gazetteer, levels, language).drop("pictured")
    return _sort_by_metric_desc(counts, "monuments")


def pictured_monuments_per_area(
    linked: DataFrame,
    gazetteer: DataFrame,
    levels: Collection[Level] = Level,
    language: Language = Language.EN,
) -> DataFrame:
    """Count ``pictured`` monuments per area. Areas with none are omitted rather than reported as 0."""
    counts = _count_per_area(filter_pictured(linked), gazetteer, levels, language).drop(
        "monuments"
    )
    return _sort_by_metric_desc(counts, "pictured")


def photo_coverage(
    linked: DataFrame,
    gazetteer: DataFrame,
    levels: Collection[Level] = Level,
    language: Language = Language.EN,
) -> DataFrame:
    """Return total and pictured counts per area, sorted by descending coverage ``percentage`` within each level."""
    counts = _count_per_area(linked, gazetteer, levels, language)
    coverage = counts.withColumn(
        "percentage", percentage(col("pictured"), col("monuments"))
    )
    return _sort_by_metric_desc(coverage, "percentage")


def _count_per_area(
    linked: DataFrame,
    gazetteer: DataFrame,
    levels: Collection[Level],
    language: Language,
) -> DataFrame:
    """Aggregate at the finest grain, then roll up, so only pre-aggregated rows are replicated per level."""
    base_counts = linked.groupBy(
        *(_area_code_column(level).alias(level.name) for level in levels)
    ).agg(count("*").alias("monuments"), count_if(has_picture()).alias("pictured"))
    areas = [
        struct(lit(level.value).alias("adm_level"), col(level.name).alias("code"))
        for level in levels
    ]
    counts = base_counts.select(inline(array(*areas)), "monuments", "pictured")
    if len(levels) > 1:
        counts = counts.groupBy("adm_level", "code").agg(
            F.sum("monuments").alias("monuments"), F.sum("pictured").alias("pictured")
        )
    area_names = territories.area_directory(gazetteer, levels, [language])
    return counts.join(area_names, ["adm_level", "code"]).select(
        "adm_level", "code", "name", "monuments", "pictured"
    )


def _area_code_column(level: Level) -> Column:
    return lit(COUNTRY_CODE) if level is Level.COUNTRY else col(f"adm{level.value}")


def _sort_by_metric_desc(report: DataFrame, metric_col: str) -> DataFrame:
    return report.orderBy("adm_level", desc(metric_col), "code", "name")
