"""Iterative graph algorithms implemented with joins and aggregations.

Results are checkpointed to a scratch table on shared storage after every iteration, or every few. This
truncates the query plan and limits recomputation after an executor failure to work since the last checkpoint.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from heritally.operators.lookups import join_lookup
from heritally.scratch import (
    materialize,
    release,
    scratch_path,
    scratch_table,
    replace_materialized,
)
from heritally.session import cached, choose_num_partitions
from heritally.sinks.batch_folder import BatchFolder

_ARCS_PER_PARTITION = 50_000
_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated ``node`` to a ``component``, identified by one of its nodes.

    ``edges`` is an undirected edge list with two columns of the same type. Uses randomised contraction,
    following Bögeholz, Brand and Todor (ICDE 2020): nodes get random priorities and merge into a nearby
    leader. Each iteration removes a constant fraction of the nodes regardless of topology, so even a
    path graph needs only a logarithmic number of iterations, each on a smaller graph.
    """
    graph = materialize(_canonicalize_edges(edges))
    mappings = []
    while not graph.isEmpty():
        mappings.append(materialize(_assign_leaders(graph, seed=len(mappings))))
        contracted = graph
        for endpoint in ("a", "b"):
            joined = join_lookup(
                contracted, mappings[-1].withColumnRenamed("node", endpoint), endpoint
            )
            contracted = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        graph = replace_materialized(graph, _canonicalize_edges(contracted))
    if not mappings:
        return replace_materialized(graph, graph.toDF("node", "component"))
    components = materialize(reduce(_compose_component_mappings, reversed(mappings)))
    release(graph, *mappings)
    return components


def nearest_labels(memberships: DataFrame, labelled: DataFrame) -> DataFrame:
    """Find the labels nearest to each unlabelled node using multi-source breadth-first search.

    Nodes are neighbours if they share a group in ``memberships`` (distinct ``group``, ``node`` rows).
    ``labelled`` contains (``node``, ``label``). For each reached ``node``, returns the shortest distance
    in ``hops``, the minimum ``label`` at that distance, and the number of distinct ``labels`` there.

    The search propagates only label set ids, one per group and one per node, so it needs one row per
    membership regardless of group size. Each distinct set is summarized once after the search.
    """
    spark = memberships.sparkSession
    layers = BatchFolder(spark, scratch_path(spark, "layers"))
    frontier = sources = labelled.withColumn("set", struct(*_hash_columns("label")))
    prev_unvisited = memberships
    unvisited = materialize(
        _shuffle_join(
            memberships, labelled.select("node").distinct(), "node", "left_anti"
        )
    )
    for hops in count(1):
        active_memberships = _shuffle_join(
            prev_unvisited, unvisited.select("group").distinct(), "group", "left_semi"
        )
        messages = _shuffle_join(active_memberships, frontier, "node")
        with scratch_table(spark, _assign_union_ids(messages, "group")) as group_sets:
            node_sets = _assign_union_ids(
                _shuffle_join(unvisited, group_sets.where("is_first"), "group"), "node"
            )
            layers.write(
                node_sets.unionByName(
                    group_sets.drop("group"), allowMissingColumns=True
                ),
                hops,
            )
        if hops > 1:
            release(prev_unvisited)
        frontier = layers.read([hops]).where(col("node").isNotNull() & col("is_first"))
        if frontier.isEmpty():
            break
        prev_unvisited = unvisited
        unvisited = materialize(_shuffle_join(unvisited, frontier, "node", "left_anti"))
    release(unvisited)

    unions = layers.read().withColumnRenamed("batch_id", "hops")
    reached = unions.where(col("node").isNotNull() & col("is_first"))
    stats = _summarize_label_sets(
        reached.select("set").distinct(),
        unions,
        sources.select("set", "label").distinct(),
    )
    return _shuffle_join(reached, stats, "set", nulls_match=True).select(
        "node", "hops", "label", "labels"
    )


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    *,
    edges_per_shard: int = 100_000,
    broadcast_arcs: int = 500_000,
) -> DataFrame:
    """Compute the PageRank ``score`` and degree (``neighbours``) of each ``node`` in an undirected graph.

    ``edges`` has two columns of the same type and lists each edge once. Nodes get numeric ids first, so
    iterations shuffle only numbers. Edges are partitioned once and never reshuffled. A high-degree node's
    edges are salted into shards of about ``edges_per_shard``, and its score is replicated to each shard.
    The graph is broadcast instead if it has at most ``broadcast_arcs`` edges, counting both directions.
    """
    edges = materialize(edges.toDF("a", "b"))
    arcs = _symmetrize_edges(edges)
    degrees = arcs.groupBy("node").agg(F.count("*").alias("neighbours"))
    nodes = materialize(degrees.withColumn("number", monotonically_increasing_id()))
    node_count, arc_count = nodes.agg(F.count("*"), F.sum("neighbours")).first()
    if not node_count:
        return degrees.withColumn("score", lit(0.0))
    uniform_score = 1 / node_count
    # Adaptive execution does not resize cached partitions, so set the partition count explicitly.
    num_partitions = choose_num_partitions(
        edges.sparkSession, arc_count, _ARCS_PER_PARTITION
    )

    shard_count = ceil(col("neighbours") / edges_per_shard)
    targets = nodes.select(
        col("node").alias("neighbour"), col("number").alias("target")
    )
    indexed_arcs = join_lookup(join_lookup(arcs, nodes, "node"), targets, "neighbour")
    sharded_arcs = (
        indexed_arcs.select(
            "number", pmod(xxhash64("target"), shard_count).alias("shard"), "target"
        )
        .repartition(num_partitions, "number", "shard")
        .sortWithinPartitions("number", "shard")
    )
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") / col("neighbours")
    )
    agg_exprs = F.count("*").alias("neighbours"), new_score.alias("score")
    shard_ids = explode(sequence(lit(0), shard_count - 1))
    scores = nodes.select("number", "neighbours", lit(uniform_score).alias("score"))
    checkpoint = None
    with cached(sharded_arcs):
        # count() also populates the cache, so the planner can rely on its partitioning and sort order.
        hinted_arcs = sharded_arcs.hint(
            "broadcast" if sharded_arcs.count() <= broadcast_arcs else "merge"
        )
        for iteration in range(1, iterations + 1):
            contributions = scores.withColumn("shard", shard_ids).join(
                hinted_arcs, ["number", "shard"]
            )
            scores = contributions.groupBy(col("target").alias("number")).agg(
                *agg_exprs
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint = (
                    materialize(scores)
                    if checkpoint is None
                    else replace_materialized(checkpoint, scores)
                )
    release(edges)
    return nodes.select("node", "number").join(scores, "number").drop("number")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order endpoints so that ``a`` < ``b``, and deduplicate the edges."""
    a, b = map(col, edges.columns)
    return (
        edges.where(a != b)
        .select(least(a, b).alias("a"), greatest(a, b).alias("b"))
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def make_arc(src: str, dst: str) -> Column:
        return struct(col(src).alias("node"), col(dst).alias("neighbour"))

    return edges.select(inline(array(make_arc("a", "b"), make_arc("b", "a"))))


def _assign_leaders(graph: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the leader it is contracted into (``component``).

    A node's parent is its neighbour with the lowest seeded hash. Its leader is its parent or grandparent,
    whichever has the lower hash. Mutual parents therefore merge, and a star contracts in one iteration.
    """
    priority = struct(
        xxhash64(lit(seed), "neighbour").alias("lot"), col("neighbour").alias("holder")
    )
    parents = (
        _symmetrize_edges(graph).groupBy("node").agg(F.min(priority).alias("pick"))
    )
    grandparents = parents.toDF("picked", "next_pick")
    joined = join_lookup(
        parents.withColumn("picked", col("pick.holder")),
        grandparents,
        "picked",
        nulls_match=True,
    )
    return joined.select(
        "node", least("pick", "next_pick")["holder"].alias("component")
    )


def _compose_component_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Remap the components of ``earlier`` through ``later``, leaving unmatched components unchanged."""
    joined = join_lookup(earlier, later.toDF("component", "final"), "component", "left")
    return joined.select("node", coalesce("final", "component").alias("component"))


def _shuffle_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run ``join_lookup`` as a sort-merge join so that neither side is broadcast.

    A search joins new parts of the graph at every hop. Each may be small enough to broadcast, but
    together they would send the whole graph through the Spark driver several times.
    """
    return join_lookup(df, lookup.hint("merge"), on, how, nulls_match=nulls_match)


def _hash_columns(col_name: str) -> list[Column]:
    return [xxhash64(lit(half), col_name).alias(half) for half in ("high", "low")]


def _assign_union_ids(df: DataFrame, key: str) -> DataFrame:
    """Assign an id to the union of each key's sets, returning one row per key and distinct input set.

    ``part`` is the input set id, ``set`` is the union id, and ``is_first`` flags the key's minimum part.
    A union of one set reuses that set's id. Any other gets a 128-bit hash that depends only on its parts.
    """
    parts = df.select(key, col("set").alias("part")).distinct()
    combined_hash = struct(*(bit_xor(half).alias(half) for half in ("high", "low")))
    union_id = when(F.count("*") == 1, F.min("part")).otherwise(combined_hash)
    ids = (
        parts.select("*", *_hash_columns("part"))
        .groupBy(key)
        .agg(union_id.alias("set"), F.min("part").alias("first"))
    )
    is_first = (col("part") == col("first")).alias("is_first")
    return _shuffle_join(parts, ids, key).select(key, "part", "set", is_first)


def _summarize_label_sets(
    set_ids: DataFrame, unions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute the minimum ``label`` and the number of distinct ``labels`` for each ``set`` in ``set_ids``.

    Only two kinds of subset are expanded into labels: a group's set in the first hop, and the labels from
    a node's first-hop groups other than its largest. Every set is resolved to these subsets and counted as
    the size of its largest subset plus the additional labels in the others. This avoids replicating a
    large group or a high-degree node for each of its neighbours.
    """

    def join_null_safe(
        left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
    ) -> DataFrame:
        return _shuffle_join(left, right, on, how, nulls_match=True)

    def summarize(df: DataFrame) -> DataFrame:
        stats = struct(
            F.count("*").alias("size"),
            F.min("label").alias("least"),
            col("part").alias("piece"),
        )
        return df.groupBy("part").agg(stats.alias("about"))

    def select_edges(condition: Column) -> DataFrame:
        return unions.where(condition).select("set", "part").distinct()

    is_first_hop = col("hops") == 1
    is_group = col("node").isNull()
    is_merge = col("set") != col("part")
    expanded = join_null_safe(
        select_edges(is_first_hop & is_group), labels.toDF("part", "label"), "part"
    )
    group_labels = materialize(expanded.select(col("set").alias("part"), "label"))
    merges = select_edges(is_first_hop & ~is_group & is_merge)
    bases = (
        join_null_safe(merges, summarize(group_labels), "part")
        .groupBy("set")
        .agg(F.max("about")["piece"].alias("base"))
    )
    bases = materialize(bases)
    non_base = join_null_safe(
        join_null_safe(merges, bases, "set").where(col("part") != col("base")),
        group_labels,
        "part",
    )
    subset_labels = replace_materialized(
        group_labels, group_labels.union(non_base.select("set", "label")).distinct()
    )

    lineage = select_edges(~is_first_hop & is_merge).toDF("part", "earlier")
    resolved = materialize(set_ids.withColumn("part", col("set")))
    while not join_null_safe(resolved, lineage, "part", "left_semi").isEmpty():
        parents = join_null_safe(resolved, lineage, "part", "left").select(
            "set", coalesce("earlier", "part").alias("part")
        )
        resolved = replace_materialized(resolved, parents.distinct())

    subsets = join_null_safe(resolved, bases.toDF("part", "base"), "part", "left")
    subsets = subsets.select(
        "set", explode(array("part", "base")).alias("part")
    ).distinct()
    subsets = replace_materialized(
        resolved, join_null_safe(subsets, summarize(subset_labels), "part")
    )
    release(bases)
    largest = subsets.groupBy("set").agg(
        F.max("about").alias("largest"), F.min("about.least").alias("least")
    )
    others = join_null_safe(subsets, largest, "set").where(
        col("about") != col("largest")
    )
    candidates = join_null_safe(others, subset_labels, "part").select(
        "set", col("largest.piece").alias("part"), "label"
    )
    extra_labels = join_null_safe(
        candidates, subset_labels, ["part", "label"], "left_anti"
    )
    extra_counts = extra_labels.groupBy("set").agg(
        count_distinct("label").alias("gain")
    )
    size = (col("largest.size") + zeroifnull("gain")).alias("labels")
    return largest.join(extra_counts.hint("merge"), "set", "left").select(
        "set", col("least").alias("label"), size
    )
