"""Mappings from old districts to new areas, for comparing metrics across the territorial reform."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if

from heritally.functions import codes
from heritally.functions.measures import percentage
from heritally.operators.graphs import connected_components
from heritally.operators.lookups import join_lookup
from heritally.operators.territories import recoded_settlements
from heritally.schemas import Level


def district_reform_matrix(crosswalk: DataFrame, linked: DataFrame) -> DataFrame:
    """Count the ``settlements`` and linked ``monuments`` transferred from each old district to each new one."""
    join_keys = ["old_district", "new_district"]
    settlement_counts = (
        recoded_settlements(crosswalk)
        .groupBy(
            codes.old_district("koatuu").alias("old_district"),
            codes.area_code("katotth", Level.DISTRICT).alias("new_district"),
        )
        .agg(count_distinct("katotth").alias("settlements"))
    )
    old_district_total = F.sum("settlements").over(Window.partitionBy("old_district"))
    shares = settlement_counts.withColumn(
        "percentage", percentage(col("settlements"), old_district_total)
    )
    monument_counts = linked.groupBy(
        codes.old_district(codes.old_code_of_id("id")).alias("old_district"),
        col("adm2").alias("new_district"),
    ).agg(count_distinct("id").alias("monuments"))
    return shares.join(monument_counts, join_keys, "left").fillna({"monuments": 0})


def comparable_territories(crosswalk: DataFrame) -> DataFrame:
    """Find the smallest territories that consist of both whole old districts and whole new communities.

    Each settlement defines an edge between its old district and its community, and a territory is a
    connected component, identified by its smallest old district. Returns one row per distinct edge.
    """
    edges = (
        recoded_settlements(crosswalk)
        .select(
            codes.old_district("koatuu").alias("old_district"),
            codes.area_code("katotth", Level.COMMUNITY).alias("community"),
        )
        .distinct()
    )
    # Represent each community by its smallest district, so the graph contains only district nodes.
    anchors = edges.groupBy("community").agg(F.min("old_district").alias("anchor"))
    edges = join_lookup(edges, anchors, "community")
    components = connected_components(edges.select("anchor", "old_district"))
    edges = join_lookup(
        edges,
        components.withColumnRenamed("node", "old_district"),
        "old_district",
        "left",
    )
    edges = edges.withColumn("component", coalesce("component", "old_district"))
    territories = edges.groupBy("component").agg(
        F.min("old_district").alias("territory"),
        count_distinct("old_district").alias("old_districts"),
        count_if(col("anchor") == col("old_district")).alias("communities"),
    )
    return join_lookup(edges, territories, "component").drop("anchor", "component")
