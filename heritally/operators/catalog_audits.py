"""Data quality audits for catalog rows that linking drops or maps inconsistently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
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
from heritally.functions.measures import has_picture, percentage
from heritally.functions.place_names import (
    CLEANING_REPLACEMENTS,
    Replacements,
    cleaning_steps,
)
from heritally.operators.linking import (
    listings_with_old_codes,
    with_link_outcome,
    with_old_codes,
)
from heritally.operators.lookups import join_lookup
from heritally.schemas import Level


def unmapped_listings(catalog: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return listings whose old district code (``adm2``) is not in the crosswalk, including those with no id."""
    mapped_codes = crosswalk.select(col("koatuu").alias("adm2")).distinct()
    return join_lookup(
        listings_with_old_codes(catalog), mapped_codes, "adm2", "left_anti"
    )


def unmapped_codes(catalog: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count ``monuments`` for each old district code that is missing from the crosswalk."""
    return (
        unmapped_listings(catalog, crosswalk)
        .groupBy("adm1", "adm2")
        .agg(count("*").alias("monuments"))
    )


def link_rate_by_region(
    catalog: DataFrame, crosswalk: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Compute the link rate and the photo coverage of all rows and of linked rows, by the region in the id."""
    is_linked = col("outcome") == "linked"
    total_count = count("*")
    linked_count = count_if(is_linked)
    return (
        with_old_codes(with_link_outcome(catalog, crosswalk, gazetteer))
        .groupBy("adm1")
        .agg(
            total_count.alias("catalog_rows"),
            linked_count.alias("linked_rows"),
            percentage(linked_count, total_count).alias("link_percentage"),
            percentage(count_if(has_picture()), total_count).alias("coverage_all"),
            percentage(count_if(is_linked & has_picture()), linked_count).alias(
                "coverage_linked"
            ),
        )
    )


def region_mismatches(linked: DataFrame) -> DataFrame:
    """Return linked ids whose region code differs from the region of their settlement."""
    regions = linked.select(
        "id",
        "adm4",
        col("adm1").alias("id_region"),
        codes.area_code("adm4", Level.REGION).alias("settlement_region"),
    )
    return regions.where(col("id_region") != col("settlement_region")).distinct()


def duplicate_ids(
    catalog: DataFrame, crosswalk: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return duplicate ids with their counts of distinct row ``variants`` and linked ``settlements``."""
    variants = (
        catalog.where(col("id").isNotNull())
        .groupBy("id", "name", "municipality", "image")
        .agg(count("*").alias("copies"))
    )
    return (
        with_link_outcome(variants, crosswalk, gazetteer)
        .groupBy("id")
        .agg(
            F.sum("copies").alias("catalog_rows"),
            count("*").alias("variants"),
            F.sum(when(has_picture(), col("copies")).otherwise(0)).alias(
                "pictured_rows"
            ),
            count_distinct("adm4").alias("settlements"),
        )
        .where(col("catalog_rows") > 1)
    )


def cleaning_rule_hits(
    catalog: DataFrame,
    crosswalk: DataFrame,
    replacements: Replacements = CLEANING_REPLACEMENTS,
) -> DataFrame:
    """Count the catalog place names and official names changed by each cleaning step.

    A step with no hits is unused. A step that changes official names prevents those places from linking.
    """
    place_names = catalog.select(
        lit("catalog_rows").alias("source"), col("municipality").alias("after_0")
    )
    place_names = place_names.union(crosswalk.select(lit("crosswalk_rows"), "name"))
    step_counts = []
    for step_no, step in enumerate(cleaning_steps(replacements), start=1):
        input_col = col(f"after_{step_no - 1}")
        output_name = f"after_{step_no}"
        place_names = place_names.withColumn(output_name, step(input_col))
        is_changed = col(output_name) != input_col
        hit_counts = (
            count_if((col("source") == source) & is_changed).alias(source)
            for source in ("catalog_rows", "crosswalk_rows")
        )
        step_counts.append(struct(lit(step_no).alias("step_no"), *hit_counts))
    return place_names.agg(array(*step_counts).alias("steps")).select(inline("steps"))
