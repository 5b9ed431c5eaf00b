"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heritally.llm import jaccard_join
from heritally.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from heritally.llm.set_families import (
    Members,
    JaccardThreshold,
    compute_similarity_matrix,
)
from tests.llm.corpora import (
    collect_and_assert_preserved,
    documents,
    edited,
    sorted_distinct_documents,
    edge_case_rows,
    prose,
)
from tests.support import to_multiset

token_sets = st.frozensets(st.integers(0, 11), min_size=1)
families = st.lists(token_sets, min_size=1, max_size=4)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def similarity(left, right):
    return len(left & right) / max(len(left | right), 1)


def expected_representatives(docs, width, percent):
    """Map each of the sorted documents to the first document in its connected component."""
    sets, roots = [shingles(text, width) for _, text in docs], list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(sets[a] & sets[b])
        if (
            roots[a] != roots[b]
            and overlap
            and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return {doc: docs[root] for doc, root in zip(docs, roots, strict=True)}


def edge_case_texts():
    """Generate clusters near the similarity threshold, a chain, nested texts, shared passages and very short texts."""
    rng = random.Random(0)
    template = prose(1, 110)
    chain_words = prose(2, 400).split()
    texts = [edited(template, n, rng.randint(2, 3)) for n in range(150)]
    texts += [edited(prose(3, 200), n, rng.randint(0, 6)) for n in range(80)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        " ".join(prose(4, 120).split()[:n]) for n in (20, 23, 24, 44, 54, 88, 103, 120)
    ]
    texts += [f"{prose(5, 90)} {prose(100 + n, rng.randint(1, 25))}" for n in range(60)]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 14))) for _ in range(150)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "sketch_bits", "piece_sets"), [(4, 85, 18, 512), (5, 80, 3, 7)]
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, width, percent, sketch_bits, piece_sets
):
    monkeypatch.setattr(jaccard_join, "_PIECE_SETS", piece_sets)
    rows = [*enumerate(edge_case_texts()), *(edge_case_rows() if width == 4 else ())]
    roots = expected_representatives(sorted_distinct_documents(rows), width, percent)
    sizes = Counter(roots.values())

    docs = documents(spark, rows)
    result_df = find_near_duplicate_groups(
        docs, width=width, similarity=percent / 100, sketch_bits=sketch_bits
    )
    for row in collect_and_assert_preserved(result_df, docs):
        root = roots[doc := (row["doc_id"], row["text"])]
        assert row["n_shingles"] == len(shingles(row["text"], width))
        assert (row["component_id"], row["component_size"], row["is_first"]) == (
            root[0],
            sizes[root],
            root == doc,
        )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PIECE_SETS", 20)
    sets = {
        3 * n: frozenset(shingles(text, 5))
        for n, text in enumerate([*edge_case_texts(), None, ""])
    }
    class_ids = {
        n: min(other for other in sets if sets[other] == tokens) if tokens else n
        for n, tokens in sets.items()
    }
    scored_pairs = (
        (a, b, similarity(sets[a], sets[b]))
        for a, b in combinations(sorted({*class_ids.values()}), 2)
    )

    rows = list(zip(sets, [*edge_case_texts(), None, ""], strict=True))
    docs = documents(spark, rows + rows[:1])
    members, pairs = find_similar_pairs(docs)
    assert {
        row["doc_id"]: row["class_id"]
        for row in collect_and_assert_preserved(members, docs)
    } == class_ids
    assert to_multiset(pairs) == to_multiset(
        pair for pair in scored_pairs if pair[2] >= 0.8
    )


@settings(deadline=None, database=None)
@given(token_sets, token_sets, families, families)
def test_similarity_matrix_is_exact_for_any_leaders(
    left_leader, right_leader, left_sets, right_sets
):
    def to_array(tokens):
        return np.array(sorted(tokens), np.int64)

    def make_members(sets, leader):
        sizes = np.array([len(tokens) for tokens in sets])
        deltas = [to_array(tokens ^ leader) for tokens in sets]
        return Members.unpack(
            Members(np.arange(len(sets)), np.arange(len(sets)), sizes, deltas).pack()
        )

    leader_delta = to_array(left_leader ^ right_leader)
    matrix = compute_similarity_matrix(
        make_members(left_sets, left_leader),
        make_members(right_sets, right_leader),
        leader_delta,
        JaccardThreshold(1, 2),
    )
    assert matrix.tolist() == [
        [similarity(a, b) * (similarity(a, b) >= 0.5) for b in right_sets]
        for a in left_sets
    ]


def test_scales_linearly_with_thousands_of_exact_and_near_duplicates(
    spark, monkeypatch
):
    stage_stats = []

    def spy_stage(df, stage=jaccard_join.stage):
        staged_df = stage(df)
        stage_stats.append((staged_df.columns, staged_df.count()))
        return staged_df

    monkeypatch.setattr(jaccard_join, "stage", spy_stage)
    texts = (
        [edited(prose(1, 150), n, 1) for n in range(2000)]
        + [prose(2, 50)] * 2000
        + [prose(3, 50), None, None]
    )
    texts.append(f"{prose(1, 150)} {prose(2, 50)}")
    docs = documents(spark, [*enumerate(texts), (0, texts[0])])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        0,
        2000,
        4000,
        4001,
        4002,
        4003,
    ]
    assert all(count < 100 for columns, count in stage_stats if "a" in columns)


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
