"""An exact Jaccard self-join on word shingles using set-relation skipping (Wang et al., VLDB 2017).

1. Identical sets are deduplicated. The prefix of each set (its rarest tokens) goes into an inverted index.
2. A set that appears highly similar to the head of its posting lists joins that set's *family*, and the
   lists keep one entry per family. A million near duplicates therefore probe the index only once.
3. *Index-level skipping*: posting lists are split into blocks by set size and sorted by position. A probe
   skips every block whose best position leaves too few tokens to reach the threshold.
4. *Answer-level skipping*: only the leaders of two candidate families are compared in full. Results for
   their members are derived from that comparison (see ``set_families``), or skipped when not needed.

``find_similar_pairs`` returns every matching pair. The grouping operators skip pairs already known to be connected.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from heritally.llm.arrays import to_list_array, lengths_to_offsets
from heritally.llm.corpus import Corpus, shuffle_join_results
from heritally.llm.frames import (
    Columns,
    map_batches,
    stage,
    apply_text_udf,
    with_struct_fields,
)
from heritally.llm.set_families import (
    Members,
    JaccardThreshold,
    label_connected_components,
    compute_similarity_matrix,
)
from heritally.llm.shingles import HASH_BITS, Shingler, fit_shingler
from heritally.llm.texts import Texts
from heritally.operators.graphs import connected_components
from heritally.operators.lookups import join_lookup
from heritally.scratch import release

# Prefixes are long enough that matching sets share this many posting lists, which rarely happens by chance.
_VOTES = 3
_BLOCK_LEVEL = 12
_PIECE_SETS, _PIECE_TOKENS = 512, 400_000
_MAX_BROADCAST_DOCS = 2_000_000
_NO_TOKENS = np.zeros(0, np.int64)


def find_near_duplicate_groups(
    docs: DataFrame, *, width: int = 5, similarity: float = 0.8, sketch_bits: int = 22
) -> DataFrame:
    """Group near duplicates, adding ``n_shingles``, ``component_id``, ``component_size`` and ``is_first``.

    Each document is represented by its set of shingles of ``width`` words (see ``Shingler``). Two documents
    match if the Jaccard similarity of their sets is at least ``similarity``, and the groups are the connected
    components of the match graph. ``component_id`` is the ``doc_id`` of the component's first document,
    which is flagged by ``is_first``.

    Null and wordless texts have empty sets and match nothing, not even each other. Duplicate rows count
    as one document. Increase ``sketch_bits`` for larger corpora, so that less frequent boilerplate is still
    detected and kept out of the index; it has no effect on the result.
    """
    corpus = Corpus.of(docs)
    groups = _assign_components(
        _build_index(corpus.texts, width, similarity, sketch_bits)
    )
    annotations = corpus.with_id(groups, "first", "component_id").withColumn(
        "is_first", col("doc") == col("first")
    )
    output_columns = "n_shingles", "component_id", "component_size", "is_first"
    return corpus.annotate(
        annotations,
        struct(*(corpus.found(name).alias(name) for name in output_columns)),
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, similarity: float = 0.8, sketch_bits: int = 22
) -> DataFrame:
    """Keep one unchanged row for the first document of each group (see ``find_near_duplicate_groups``)."""
    corpus = Corpus.of(docs)
    duplicates = _assign_components(
        _build_index(corpus.texts, width, similarity, sketch_bits)
    ).where(col("doc") != col("first"))
    duplicate_keys = duplicates.select(col("doc").alias(corpus.key))
    return shuffle_join_results(
        corpus.distinct_rows, duplicate_keys, corpus.key, "left_anti"
    ).drop(corpus.key)


class SimilarPairs(NamedTuple):
    """The full join result. Documents with identical sets form a class, identified by its first document's ``doc_id``.

    Attributes:
        members: The documents, each with its ``class_id``.
        pairs: One row per matching pair of classes: ``earlier_id``, ``later_id`` and their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, *, width: int = 5, similarity: float = 0.8, sketch_bits: int = 22
) -> SimilarPairs:
    """Return all matching pairs, as defined by ``find_near_duplicate_groups``.

    Each wordless document forms its own class. Exact duplicates are not expanded into pairs, but n distinct
    texts that all match each other unavoidably produce n (n - 1) / 2 pairs.
    """
    corpus = Corpus.of(docs)
    nodes, parts, leader_distances, threshold = index = _build_index(
        corpus.texts, width, similarity, sketch_bits
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for left, right, similarities in _compare_tiles(batches, threshold):
            rows, columns = similarities.nonzero()
            a, b = np.sort((left.docs[rows], right.docs[columns]), axis=0)
            yield {"a": a, "b": b, "similarity": similarities[rows, columns]}

    within_part_tiles = parts.select(array().cast("array<long>"), "members", "members")
    edges = map_batches(
        _build_comparison_tiles(index, lit(True)).union(within_part_tiles),
        emit_edges,
        "a long, b long, similarity double",
    )
    pairs = stage(edges.where(col("a") != col("b")).distinct())
    release(parts, leader_distances)
    pairs_with_ids = corpus.with_id(
        corpus.with_id(pairs, "a", "earlier_id"), "b", "later_id"
    )
    class_id = struct(corpus.found("class_id").alias("class_id"))
    members = corpus.annotate(corpus.with_id(nodes, "node", "class_id"), class_id)
    return SimilarPairs(
        members, pairs_with_ids.select("earlier_id", "later_id", "similarity")
    )


class _SimilarityIndex(NamedTuple):
    """Staged tables: the ``doc`` to ``node`` mapping, and the ``_split_families`` and ``_compute_leader_distances`` outputs."""

    nodes: DataFrame
    parts: DataFrame
    gaps: DataFrame
    threshold: JaccardThreshold


def _build_index(
    texts: DataFrame, width: int, similarity: float, sketch_bits: int
) -> _SimilarityIndex:
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError("width must be positive, and similarity above 0 and at most 1")
    threshold = JaccardThreshold(
        *Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
    )
    shingler = fit_shingler(texts, width, sketch_bits)
    profiles = stage(_build_set_profiles(texts, shingler, threshold))
    postings = stage(_build_shared_postings(profiles, threshold))
    canonical_docs = (
        profiles.where(col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc").alias("original"))
    )
    with_canonical = join_lookup(profiles, canonical_docs, "digest", "left")
    nodes = stage(
        with_canonical.select(
            "doc",
            col("size").alias("n_shingles"),
            coalesce("original", "doc").alias("node"),
        )
    )
    release(profiles)

    followers = stage(_assign_followers(postings, threshold))
    candidates = stage(_find_candidate_family_pairs(postings, followers, threshold))
    pairs = followers.select("doc", "family").union(candidates)
    required_docs = stage(
        pairs.select(explode(array("doc", "family")).alias("doc")).distinct()
    )
    token_sets = stage(_build_token_sets(texts, required_docs, shingler))
    parts = stage(_split_families(token_sets, followers, threshold))
    leader_distances = stage(
        _compute_leader_distances(candidates, token_sets, parts, threshold)
    )
    release(postings, followers, candidates, required_docs, token_sets)
    return _SimilarityIndex(nodes, parts, leader_distances, threshold)


def _assign_components(index: _SimilarityIndex) -> DataFrame:
    """Return each ``doc`` with its ``n_shingles`` and its component's ``first`` document and ``component_size``."""
    nodes, parts, leader_distances, threshold = index

    def build_spanning_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Reduce each tile's edges to a spanning forest with the same connectivity."""
        for left, right, similarities in _compare_tiles(batches, threshold):
            adjacency = np.pad(
                similarities > 0, ((0, len(right.labels)), (len(left.labels), 0))
            )
            labels = np.concatenate((left.labels, right.labels))
            a, b = np.unique(
                (labels, labels[label_connected_components(adjacency | adjacency.T)]),
                axis=1,
            )
            yield {"a": a, "b": b}

    connected_by_leaders = col("linked") & col("attached_a") & col("attached_b")
    forest_edges = map_batches(
        _build_comparison_tiles(index, ~connected_by_leaders),
        build_spanning_forests,
        "a long, b long",
    )
    cross_part_edges = stage(
        leader_distances.where("linked").select("a", "b").union(forest_edges)
    )
    components = connected_components(
        parts.select(inline("links")).union(cross_part_edges)
    )
    release(parts, leader_distances, cross_part_edges)

    assignments = join_lookup(nodes, components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    component_stats = assignments.groupBy("component").agg(
        F.min("doc").alias("first"), count("*").alias("component_size")
    )
    return join_lookup(assignments, component_stats, "component").select(
        "doc", "n_shingles", "first", "component_size"
    )


def _build_set_profiles(
    texts: DataFrame, shingler: Shingler, threshold: JaccardThreshold
) -> DataFrame:
    """Compute each set's ``size``, ``digest``, ``prefix`` and ``rarity`` (the fraction of level-0 tokens)."""

    def compute_profiles(chunk: Texts) -> Columns:
        token_sets = list(shingler.sets(chunk))
        max_unmatched = [
            threshold.allowance(len(tokens)) // threshold.denominator
            for tokens in token_sets
        ]
        return {
            "size": [len(tokens) for tokens in token_sets],
            "digest": [
                hashlib.blake2b(tokens, digest_size=16).digest()
                for tokens in token_sets
            ],
            "rarity": [
                tokens.searchsorted(1 << HASH_BITS) / max(len(tokens), 1)
                for tokens in token_sets
            ],
            "prefix": _to_token_lists(
                [
                    tokens[: n + _VOTES]
                    for tokens, n in zip(token_sets, max_unmatched, strict=True)
                ]
            ),
        }

    schema = "size long, digest binary, rarity float, prefix array<long>"
    return with_struct_fields(texts, apply_text_udf(compute_profiles, schema)).drop(
        "text"
    )


def _build_shared_postings(
    profiles: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Build the inverted index of the distinct sets, dropping rare tokens that occur in only one prefix.

    Token position is encoded as ``reach``: the largest set size that the remaining tokens could still match
    if the sets share fewer than ``_VOTES`` earlier tokens. Two postings are compatible if each one's size
    is within the other's reach.
    """
    profile_aggs = (first(name).alias(name) for name in ("size", "rarity", "prefix"))
    distinct_sets = profiles.groupBy("digest").agg(
        F.min("doc").alias("doc"), *profile_aggs
    )
    postings = distinct_sets.select(
        "doc", "size", "rarity", posexplode("prefix").alias("position", "token")
    )
    # The sketch never undercounts, so level-0 posting lists are short. Salt the others to avoid skew.
    salt = when(shiftright("token", HASH_BITS) > 0, col("doc"))
    may_be_shared = col("spread").isNotNull() | (
        count("*").over(Window.partitionBy("token", "spread")) > 1
    )
    shared_postings = (
        postings.withColumn("spread", salt)
        .withColumn("has_company", may_be_shared)
        .where("has_company")
    )
    max_overlap = col("size") - greatest(col("position") - (_VOTES - 1), lit(0))
    reach = floor(threshold.cost(max_overlap) / threshold.numerator) - col("size")
    return shared_postings.select(
        "token", "doc", "size", "rarity", reach.alias("reach")
    )


def _assign_followers(postings: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Assign sets to the ``family`` of the lowest-rarity head they are compatible with in enough posting lists.

    Each posting list has one head per narrow size band. Otherwise near duplicates of a passage would find
    only a longer document that quotes it, and would have to be compared pairwise. A set that has followers
    leads its own family. The assignment affects performance, never the result.
    """
    band_width = max(1 - threshold.numerator / threshold.denominator, 0.001) / 4
    postings = postings.withColumn("band", floor(log("size") / band_width))
    heads = postings.groupBy("token", "band").agg(
        F.min(struct("rarity", "doc", "size", "reach")).alias("head")
    )
    is_compatible = (col("size") <= col("head.reach")) & (
        col("head.size") <= col("reach")
    )
    assignments = (
        join_lookup(postings, heads, ["token", "band"])
        .where(is_compatible & (col("doc") != col("head.doc")))
        .groupBy("doc", "size", struct("head.rarity", "head.doc").alias("head"))
        .count()
        .where(col("count") >= _VOTES)
        .groupBy("doc", "size")
        .agg(F.min("head")["doc"].alias("family"))
    )
    return join_lookup(
        assignments,
        assignments.select(col("family").alias("doc")).distinct(),
        "doc",
        "left_anti",
    )


def _find_candidate_family_pairs(
    postings: DataFrame, followers: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return all pairs of families ``a`` < ``b`` whose members may match."""
    family_postings = (
        join_lookup(postings, followers.drop("size"), "doc", "left")
        .groupBy("token", coalesce("family", "doc").alias("family"))
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    # The larger set probes for the smaller. A token's frequency level sets how many buckets its blocks are split into.
    n_buckets = F.pow(
        2, greatest(shiftright("token", HASH_BITS) - _BLOCK_LEVEL, lit(0))
    ).cast("long")
    blocks = (
        family_postings.where(col("reach") >= col("size"))
        .groupBy(
            "token",
            col("size").alias("block_size"),
            pmod(xxhash64("family"), n_buckets),
        )
        .agg(
            sort_array(collect_list(struct("reach", "family")), asc=False).alias(
                "block"
            )
        )
    )
    size = col("size")
    block_size = col("block_size")
    other_family = col("other.family")
    block_may_match = (block_size <= least(size, "reach")) & (
        col("block")[0]["reach"] >= size
    )
    pair_counts = (
        join_lookup(family_postings, blocks, "token")
        .where(block_may_match)
        .withColumn(
            "other", explode(F.filter("block", lambda entry: entry["reach"] >= size))
        )
        .where((block_size < size) | (other_family < col("family")))
        .groupBy(
            least("family", other_family).alias("a"),
            greatest("family", other_family).alias("b"),
        )
        .agg(count("*").alias("votes"), F.min(size).alias("size"))
    )
    min_overlap = size * threshold.numerator / threshold.denominator
    return pair_counts.where(col("votes") >= least(lit(_VOTES), min_overlap)).select(
        "a", "b"
    )


def _build_token_sets(
    texts: DataFrame, required_docs: DataFrame, shingler: Shingler
) -> DataFrame:
    """Compute all ``tokens`` of each required ``doc``. Small key sets are broadcast to avoid shuffling the texts."""
    if required_docs.count() <= _MAX_BROADCAST_DOCS:
        required_docs = broadcast(required_docs)
    tokens = apply_text_udf(
        lambda chunk: {"tokens": _to_token_lists(list(shingler.sets(chunk)))},
        "tokens array<long>",
    )
    return texts.join(required_docs, "doc", "left_semi").select(
        "doc", tokens["tokens"].alias("tokens")
    )


def _split_families(
    token_sets: DataFrame, followers: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Split the families into pieces of bounded size, and find the edges (``links``) within each.

    Each piece yields up to two parts: the ``members`` connected to the leader by those edges (``attached``),
    and the rest. A part's ``credit`` is the most that any of its members can offset against the distance
    between two leaders.
    """

    def split_piece(
        family: int, leader_tokens: np.ndarray, piece_followers: pa.StructArray | None
    ) -> Iterator[tuple]:
        docs, member_tokens = np.array([family]), [leader_tokens]
        if piece_followers is not None:
            docs = np.append(docs, piece_followers.field("doc").to_numpy())
            member_tokens += [
                tokens.values.to_numpy() for tokens in piece_followers.field("tokens")
            ]
        deltas = [_NO_TOKENS] + [
            np.setxor1d(tokens, leader_tokens, assume_unique=True)
            for tokens in member_tokens[1:]
        ]
        members = Members(
            docs, docs, np.array([len(tokens) for tokens in member_tokens]), deltas
        )
        members = members._replace(
            labels=docs[
                label_connected_components(
                    compute_similarity_matrix(members, members, _NO_TOKENS, threshold)
                )
            ]
        )
        for attached in (True, False):
            if (mask := (members.labels == family) == attached).any():
                part = members.where(mask)
                credit = (
                    threshold.cost(part.lengths()) + threshold.allowance(part.sizes)
                ).max()
                yield attached, credit, part.pack(), list(
                    zip(docs[mask], part.labels, strict=True)
                )

    def split_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        output_columns = "family", "piece", "attached", "credit", "members", "links"
        for batch in batches:
            rows = [
                (family.as_py(), piece.as_py(), *part)
                for family, piece, leader_tokens, piece_followers in zip(
                    *batch.columns, strict=True
                )
                for part in split_piece(
                    family.as_py(),
                    leader_tokens.values.to_numpy(),
                    piece_followers.values,
                )
            ]
            yield dict(zip(output_columns, zip(*rows, strict=True), strict=True))

    n_pieces = ceil(greatest(count("*") / _PIECE_SETS, F.sum("size") / _PIECE_TOKENS))
    with_piece_counts = join_lookup(
        followers, followers.groupBy("family").agg(n_pieces.alias("pieces")), "family"
    )
    followers_by_piece = (
        with_piece_counts.join(token_sets, "doc")
        .groupBy("family", pmod(xxhash64("doc"), "pieces").alias("piece"))
        .agg(collect_list(struct("doc", "tokens")).alias("others"))
    )
    leaders = token_sets.join(followers, "doc", "left_anti").withColumnRenamed(
        "doc", "family"
    )
    pieces = join_lookup(leaders, followers_by_piece, "family", "left").select(
        "family", zeroifnull("piece"), "tokens", "others"
    )
    fields = "family long, piece long, attached boolean, credit long, members binary"
    return map_batches(
        pieces, split_pieces, f"{fields}, links array<struct<a: long, b: long>>"
    )


def _compute_leader_distances(
    candidates: DataFrame,
    token_sets: DataFrame,
    parts: DataFrame,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Compute the symmetric difference (``gap``) of each candidate pair's leaders and whether they match (``linked``).

    A family that was split into several pieces is also paired with itself.
    """
    for side in "ab":
        candidates = join_lookup(
            candidates, token_sets.toDF(side, f"tokens_{side}"), side
        )
    symmetric_diff = concat(
        array_except("tokens_a", "tokens_b"), array_except("tokens_b", "tokens_a")
    )
    is_match = threshold.cost(_token_count("gap")) <= threshold.allowance(
        _token_count("tokens_a") + _token_count("tokens_b")
    )
    multi_piece_families = parts.where(col("piece") > 0).select("family").distinct()
    cross_family_pairs = candidates.withColumn("gap", symmetric_diff).select(
        "a", "b", "gap", is_match.alias("linked")
    )
    return cross_family_pairs.union(
        multi_piece_families.select(
            "family", "family", array().cast("array<long>"), lit(True)
        )
    )


def _build_comparison_tiles(index: _SimilarityIndex, condition: Column) -> DataFrame:
    """Return the ``gap`` and members of each pair of parts that satisfies ``condition`` and has enough credit to match."""
    tiles = index.gaps
    for side in "ab":
        tiles = tiles.withColumn(
            f"attached_{side}", explode(array(lit(True), lit(False)))
        )
    tiles = tiles.where(condition)
    for side in "ab":
        part_columns = (
            col(name).alias(f"{name}_{side}")
            for name in ("piece", "attached", "credit", "members")
        )
        tiles = join_lookup(
            tiles,
            index.parts.select(col("family").alias(side), *part_columns),
            [side, f"attached_{side}"],
        )
    is_new_pair = (col("a") != col("b")) | (col("piece_a") < col("piece_b"))
    may_match = index.threshold.cost(_token_count("gap")) <= col("credit_a") + col(
        "credit_b"
    )
    return tiles.where(is_new_pair & may_match).select("gap", "members_a", "members_b")


def _compare_tiles(
    tiles: Iterator[pa.RecordBatch], threshold: JaccardThreshold
) -> Iterator[tuple[Members, Members, np.ndarray]]:
    """Yield both sides and the similarity matrix of each tile that has at least one match."""
    for batch in tiles:
        for leader_diff, *packed_members in zip(*batch.columns, strict=True):
            left, right = (
                Members.unpack(members.as_py()) for members in packed_members
            )
            if (
                similarities := compute_similarity_matrix(
                    left, right, leader_diff.values.to_numpy(), threshold
                )
            ).any():
                yield left, right, similarities


def _token_count(tokens: str) -> Column:
    return F.size(tokens).cast("long")


def _to_token_lists(token_sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        lengths_to_offsets([len(tokens) for tokens in token_sets]),
        np.concatenate(token_sets),
    )
