"""Consistency checks for the gazetteer and the crosswalk, which every report depends on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from heritally.functions import codes
from heritally.schemas import Language, Level


def gazetteer_conflicts(gazetteer: DataFrame) -> DataFrame:
    """Find codes with multiple names, which cause join fan-out in reports, or with a missing or wrong parent."""
    # Wrap the name in a struct so that count_distinct includes nulls.
    name_counts = [
        count_distinct(struct(str(language))).alias(f"names_{language}")
        for language in Language
    ]
    return (
        gazetteer.select(inline(array(*map(_area_entry, Level))))
        .where(col("code").isNotNull())
        .groupBy("adm_level", "code")
        .agg(
            count("*").alias("gazetteer_rows"),
            *name_counts,
            count_if("stray").alias("stray_rows"),
        )
        .where((col("names_en") > 1) | (col("names_uk") > 1) | (col("stray_rows") > 0))
    )


def crosswalk_gazetteer_gaps(crosswalk: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find mismatched settlements and label them ``crosswalk_only``, ``gazetteer_only`` or ``name_differs``."""
    crosswalk_names = crosswalk.where(codes.is_settlement(col("category"))).select(
        codes.area_code("katotth", Level.SETTLEMENT).alias("adm4"),
        "name",
        lit(True).alias("official"),
    )
    name_sources = (
        crosswalk_names.union(gazetteer.select("adm4_pcode", "adm4_uk", lit(False)))
        .where(col("adm4").isNotNull())
        .groupBy("adm4", "name")
        .agg(
            bool_or("official").alias("in_crosswalk"),
            bool_or(~col("official")).alias("in_gazetteer"),
        )
    )
    names_match = col("in_crosswalk") & col("in_gazetteer") & col("name").isNotNull()
    problem = (
        when(~bool_or("in_gazetteer"), "crosswalk_only")
        .when(~bool_or("in_crosswalk"), "gazetteer_only")
        .when(~bool_or(names_match), "name_differs")
    )
    return (
        name_sources.groupBy("adm4")
        .agg(problem.alias("problem"))
        .where(col("problem").isNotNull())
    )


def _area_entry(level: Level) -> Column:
    code = col(level.code_column)
    parent_code = (
        lit("") if level is Level.COUNTRY else col(Level(level - 1).code_column)
    )
    return struct(
        lit(level.value).alias("adm_level"),
        code.alias("code"),
        *(
            col(level.name_column(language)).alias(str(language))
            for language in Language
        ),
        (parent_code.isNull() | ~code.startswith(parent_code)).alias("stray"),
    )
