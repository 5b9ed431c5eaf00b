"""Queries for monument photo coverage by administrative area."""

from pyspark.sql import DataFrame, SparkSession

from heritally.jobs import linking as linking_jobs
from heritally.operators import contest_coverage, coverage
from heritally.operators.linking import link_catalog
from heritally.plans.linking import linked_rows
from heritally.plans.shared_sql import LINKED, PAIRS, linked_catalog
from heritally.schemas import Language, Level
from heritally.scratch import scratch_path
from heritally.sinks.csv_files import write_csv
from heritally.sources.tables import Tables


def _coverage_sql(level: int, language: str = "en") -> str:
    area_expr = f"adm{level}" if level else "'UA'"
    return f"""
    SELECT code, name, monuments, pictured, 100 * pictured / monuments AS percentage
    FROM (SELECT {area_expr} AS code, count(*) AS monuments, count(image) AS pictured FROM linked GROUP BY code)
    JOIN (SELECT DISTINCT adm{level}_pcode AS code, adm{level}_{language} AS name FROM populated_places)
    USING (code)
    """


def _picture_status_sql(area_col: str) -> str:
    return f"""
    status AS (
        SELECT {area_col}, id, count(image) > 0 AS has_image, id IN (SELECT monument FROM pairs) AS uploaded
        FROM linked GROUP BY {area_col}, id
    )"""


def photo_coverage_by_region(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the percentage of linked monuments with an image per region, in descending order."""
    tables = Tables(spark, table_dir)
    return coverage.photo_coverage(
        linked_rows(tables), tables.gazetteer, [Level.REGION]
    ).drop("adm_level")


PHOTO_COVERAGE_BY_REGION_SQL = f"WITH {LINKED} {_coverage_sql(1)}"


def link_and_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the three input tables as CSV, their published format, and run the full batch job on them."""
    tables = Tables(spark, table_dir)
    staging_dir = scratch_path(spark, "link-and-report")
    inputs = {
        "catalog": tables.catalog,
        "crosswalk": tables.crosswalk,
        "gazetteer": tables.gazetteer,
    }
    for name, df in inputs.items():
        write_csv(df, f"{staging_dir}/{name}")
    return linking_jobs.link_and_report(
        spark, *(f"{staging_dir}/{name}" for name in inputs), f"{staging_dir}/linked"
    )


LINK_AND_REPORT_SQL = f"""
WITH monuments AS (SELECT nullif(COLUMNS(*), '') FROM main.monuments),
code_crosswalk AS (SELECT nullif(COLUMNS(*), '') FROM main.code_crosswalk),
populated_places AS (SELECT nullif(COLUMNS(*), '') FROM main.populated_places),
{LINKED} {_coverage_sql(1)}
"""


def photo_coverage_all_levels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute photo coverage at every administrative level, from country to settlement."""
    tables = Tables(spark, table_dir)
    return coverage.photo_coverage(linked_rows(tables), tables.gazetteer)


PHOTO_COVERAGE_ALL_LEVELS_SQL = f"WITH {LINKED} " + " UNION ALL ".join(
    f"SELECT {level} AS adm_level, * FROM ({_coverage_sql(level)})"
    for level in range(5)
)


def monuments_per_area(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count linked monuments per area, omitting areas with none."""
    tables = Tables(spark, table_dir)
    return coverage.monuments_per_area(linked_rows(tables), tables.gazetteer)


MONUMENTS_PER_AREA_SQL = (
    f"SELECT adm_level, code, name, monuments FROM ({PHOTO_COVERAGE_ALL_LEVELS_SQL})"
)


def pictured_monuments_per_area(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count linked monuments with an image per area, omitting areas with none."""
    tables = Tables(spark, table_dir)
    return coverage.pictured_monuments_per_area(linked_rows(tables), tables.gazetteer)


PICTURED_MONUMENTS_PER_AREA_SQL = f"""
SELECT adm_level, code, name, pictured FROM ({PHOTO_COVERAGE_ALL_LEVELS_SQL}) WHERE pictured > 0
"""


def settlement_coverage_local(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute photo coverage per settlement, using Ukrainian settlement names."""
    tables = Tables(spark, table_dir)
    linked_df = link_catalog(
        tables.catalog, tables.crosswalk, tables.gazetteer, Language.UK
    )
    return coverage.photo_coverage(
        linked_df, tables.gazetteer, [Level.SETTLEMENT], Language.UK
    ).drop("adm_level")


SETTLEMENT_COVERAGE_LOCAL_SQL = (
    f"WITH {linked_catalog(language='uk')} {_coverage_sql(4, 'uk')}"
)


def coverage_with_uploads(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare each community's photo coverage before and after including contest uploads."""
    tables = Tables(spark, table_dir)
    return contest_coverage.coverage_with_uploads(linked_rows(tables), tables.uploads)


COVERAGE_WITH_UPLOADS_SQL = f"""
WITH {LINKED}, {PAIRS}, {_picture_status_sql("adm3")}
SELECT adm3, count(*) AS monuments, count(*) FILTER (has_image) AS pictured_before,
       count(*) FILTER (uploaded AND NOT has_image) AS newly_pictured,
       100 * pictured_before / count(*) AS percentage_before,
       100 * (pictured_before + newly_pictured) / count(*) AS percentage_after
FROM status GROUP BY adm3
"""


def coverage_growth(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute cumulative contest photo coverage of linked monuments by region and time window."""
    tables = Tables(spark, table_dir)
    return contest_coverage.coverage_growth(linked_rows(tables), tables.uploads)


COVERAGE_GROWTH_SQL = f"""
WITH {LINKED}, {PAIRS},
firsts AS (SELECT adm1, id, min(window_start) AS debut FROM linked LEFT JOIN timed ON monument = id GROUP BY ALL),
calendar AS (
    SELECT *, unnest((SELECT generate_series(min(debut), max(debut), INTERVAL 31 DAY) FROM firsts)) AS window_start
    FROM firsts
)
SELECT adm1, window_start, count(*) FILTER (debut = window_start) AS newly_pictured,
       count(*) FILTER (debut <= window_start) AS pictured_so_far, 100 * pictured_so_far / count(*) AS percentage
FROM calendar GROUP BY adm1, window_start
"""


def most_wanted_settlements(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each region's top ten settlements by number of monuments with no image or upload."""
    tables = Tables(spark, table_dir)
    return contest_coverage.most_wanted_settlements(linked_rows(tables), tables.uploads)


MOST_WANTED_SETTLEMENTS_SQL = f"""
WITH {LINKED}, {PAIRS}, {_picture_status_sql("adm4")},
counts AS (
    SELECT adm4[1:4] AS region_code, adm4, count(*) AS monuments,
           count(*) FILTER (NOT has_image AND NOT uploaded) AS wanted
    FROM status GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY region_code ORDER BY wanted DESC))::INT AS ranking
FROM counts WHERE wanted > 0 QUALIFY ranking <= 10
"""
