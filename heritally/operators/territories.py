"""Lookup tables derived from the two territorial tables: the gazetteer and the code crosswalk."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from heritally.functions import codes
from heritally.schemas import Language, Level


def area_names(
    gazetteer: DataFrame, level: Level, language: Language = Language.EN
) -> DataFrame:
    """Return the distinct (``code``, ``name``) pairs of one level, ordered by code.

    A code with two spellings produces two rows, causing fan-out in downstream joins;
    ``territory_audits.gazetteer_conflicts`` finds such codes. Spark eliminates the sort below a join.
    """
    code = col(level.code_column)
    name = col(level.name_column(language))
    return (
        gazetteer.select(code.alias("code"), name.alias("name"))
        .distinct()
        .orderBy("code", "name")
    )


def area_directory(
    gazetteer: DataFrame,
    levels: Iterable[Level] = Level,
    languages: Iterable[Language] = Language,
) -> DataFrame:
    """Return the distinct (``adm_level``, ``lang``, ``code``, ``name``) rows of several levels in one scan."""
    entries = [
        struct(
            lit(level.value).alias("adm_level"),
            lit(str(language)).alias("lang"),
            col(level.code_column).alias("code"),
            col(level.name_column(language)).alias("name"),
        )
        for level, language in product(levels, languages)
    ]
    directory = gazetteer.select(inline(array(*entries))).distinct()
    return directory.orderBy(*directory.columns)


def area_codes(gazetteer: DataFrame, level: Level) -> DataFrame:
    """Return the distinct codes of one level, using the linked catalog's column name (e.g. ``adm4``)."""
    return (
        gazetteer.select(col(level.code_column).alias(f"adm{level.value}"))
        .dropna()
        .distinct()
    )


def settlement_names(gazetteer: DataFrame) -> DataFrame:
    """Return the English and local settlement names of every gazetteer row, including duplicates."""
    return gazetteer.select(*map(Level.SETTLEMENT.name_column, Language))


def place_name_groups(crosswalk: DataFrame) -> DataFrame:
    """Return the row count (``cnt``) and the row that sorts first for each old district and name."""
    return (
        crosswalk.groupBy(codes.old_district("koatuu").alias("koatuu_prefix"), "name")
        .agg(
            count("*").alias("cnt"),
            F.min(struct("katotth", "koatuu", "category")).alias("unit"),
        )
        .select("koatuu_prefix", "name", "cnt", "unit.*")
    )


def unambiguous_place_names(crosswalk: DataFrame) -> DataFrame:
    """Return names that occur once in their old district. Even an exact duplicate row excludes a name."""
    return place_name_groups(crosswalk).where(col("cnt") == 1).drop("cnt")


def ambiguous_place_names(crosswalk: DataFrame) -> DataFrame:
    """Return names that occur more than once in their old district and are therefore never linked."""
    return place_name_groups(crosswalk).where(col("cnt") > 1)


def official_places(crosswalk: DataFrame) -> DataFrame:
    """Project every crosswalk row to (``old_district``, ``place``, ``adm4``) for matching against listings."""
    return crosswalk.select(
        codes.old_district("koatuu").alias("old_district"),
        col("name").alias("place"),
        codes.area_code("katotth", Level.SETTLEMENT).alias("adm4"),
    )


def recoded_settlements(crosswalk: DataFrame) -> DataFrame:
    """Filter the crosswalk to settlements that have both a KOATUU and a KATOTTH code."""
    return crosswalk.where(
        codes.is_settlement(col("category"))
        & col("koatuu").isNotNull()
        & col("katotth").isNotNull()
    )
