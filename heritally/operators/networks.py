"""Graph analyses of uploads: monument co-occurrence in photos and the author-monument network."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    sha2,
    struct,
    unhex,
)

from heritally.functions.text import LIST_SEPARATOR, list_items
from heritally.operators import graphs
from heritally.operators.lookups import join_lookup
from heritally.operators.monuments import filter_in_catalog
from heritally.operators.uploads import filter_with_author, upload_pairs
from heritally.scratch import materialize


def multi_monument_photos(uploads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode each distinct multi-id list into (``shot``, ``monument``) rows, keeping only catalog monuments.

    ``shot`` is a hash of the list, which avoids repeating a long list for each of its members.
    """
    id_lists = (
        uploads.select("monument_id")
        .where(col("monument_id").contains(LIST_SEPARATOR))
        .distinct()
    )
    members = id_lists.withColumn("shot", unhex(sha2("monument_id", 256))).select(
        "shot", explode(array_distinct(list_items("monument_id"))).alias("monument")
    )
    # Both sides grow with the contest, so use a sort-merge join instead of broadcasting.
    return filter_in_catalog(members.hint("merge"), catalog)


def monument_ensembles(uploads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find connected components of monuments that share photos.

    Returns ``id``, ``ensemble`` (the component's minimum id) and ``members`` (its size). A shot of n
    monuments produces n edges, all to its minimum id, which gives the same connectivity as all pairs.
    """
    hub = F.min("monument").over(Window.partitionBy("shot"))
    edges = multi_monument_photos(uploads, catalog).select("monument", hub.alias("hub"))
    components = graphs.connected_components(edges).withColumnRenamed("node", "id")
    ensembles = components.groupBy("component").agg(
        F.min("id").alias("ensemble"), count("*").alias("members")
    )
    return join_lookup(components, ensembles, "component").drop("component")


def place_from_ensemble(
    uploads: DataFrame, catalog: DataFrame, linked: DataFrame
) -> DataFrame:
    """Suggest settlements for unlinked ids from the nearest linked ids in the photo co-occurrence graph.

    ``hops`` is the shortest path length, ``candidates`` is the number of settlements at that
    distance, and ``adm4`` is the smallest of their codes.
    """
    memberships = materialize(
        multi_monument_photos(uploads, catalog).toDF("group", "node")
    )
    labelled = materialize(
        linked.select(col("id").alias("node"), col("adm4").alias("label")).distinct()
    )
    return graphs.nearest_labels(memberships, labelled).toDF(
        "id", "hops", "adm4", "candidates"
    )


def monument_prominence(uploads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute PageRank on the bipartite graph of authors and catalog monuments; ``kind`` is the node type."""
    edges = filter_in_catalog(
        upload_pairs(filter_with_author(uploads))
        .select("author", "monument")
        .distinct(),
        catalog,
    )
    endpoints = (
        struct(lit(kind).alias("kind"), col(kind).alias("node"))
        for kind in ("author", "monument")
    )
    return graphs.page_rank(edges.select(*endpoints)).select(
        "node.*", "neighbours", "score"
    )
