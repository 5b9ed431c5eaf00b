"""Tests for the cube method's invariants, and for source mixing against hand-computed targets."""

import random
from collections import defaultdict

import numpy as np
import pytest

from heritally.llm.cube import run_flight_phase, run_landing_phase, is_fractional
from heritally.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tests.llm.corpora import collect_and_assert_preserved, documents, edge_case_rows
from tests.support import to_multiset, make_df

WEIGHT_SCHEMA = "source string, weight double"
SKEWED_SIZES = np.random.default_rng(0).lognormal(5, 1.5, 3000).round()


@pytest.mark.parametrize("sizes", [SKEWED_SIZES, np.full(50, 7), np.zeros(9)])
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(sizes):
    balancing_vars = np.column_stack((sizes, np.ones(len(sizes))))
    probs = np.full(len(sizes), 0.37)
    flight_probs = run_flight_phase(probs, balancing_vars, np.random.default_rng(1))
    assert flight_probs @ balancing_vars == pytest.approx(probs @ balancing_vars)
    assert (
        is_fractional(flight_probs).sum() <= 2
        and 0 <= flight_probs.min()
        and flight_probs.max() <= 1
    )

    selection = run_landing_phase(flight_probs, balancing_vars)
    assert not is_fractional(selection).any()
    assert (
        abs((selection - probs) @ sizes)
        <= sizes[is_fractional(flight_probs)].max() / 2 + 1e-6
    )
    assert abs((selection - probs).sum()) < 2


def test_flight_phase_preserves_inclusion_probabilities():
    probs = np.linspace(0.1, 0.9, 9)
    rng = np.random.default_rng(0)
    balancing_vars = np.column_stack((rng.integers(1, 500, 9), np.ones(9)))
    assert np.mean(
        [run_flight_phase(probs, balancing_vars, rng) for _ in range(600)], axis=0
    ) == pytest.approx(probs, abs=0.07)


@pytest.mark.parametrize("seed", range(5))
def test_outlier_is_resolved_in_flight_phase_and_landing_error_stays_bounded(seed):
    rng = np.random.default_rng(seed)
    sizes = np.append(rng.integers(1, 400, 1000), 20_000)
    balancing_vars = np.column_stack((sizes, np.ones(len(sizes))))
    probs = np.full(len(sizes), 0.5)
    selection = run_landing_phase(
        run_flight_phase(probs, balancing_vars, rng), balancing_vars
    )
    assert abs((selection - probs) @ sizes) <= 200


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["b", None, "é", "Z", "a10", "a9", "b"]
    docs = documents(
        spark, [(n, "x", None, source) for n, source in enumerate(sources)]
    )
    assert dict(cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "Z": 5,
        "a10": 2,
        "a9": 1,
        "b": 5,
        "é": 2,
        None: 1,
    }


def test_balances_skewed_source_over_multiple_rounds_and_redistributes_excess(spark):
    rng = random.Random(0)
    counts = {"hot": 900, "small": 3, "middle": 60, None: 200, "unlisted": 10}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = documents(
        spark,
        [
            (n, "w " * rng.randint(1, 200), None, source)
            for n, source in enumerate(sources)
        ],
    )
    weights = make_df(
        spark,
        WEIGHT_SCHEMA,
        [("hot", 2.0), ("small", 10.0), ("middle", 1.0), (None, 0.5), (None, 0.5)],
    )
    plan_df = plan_mix(docs, weights, block_size=32)

    by_source = defaultdict(list)
    for row in collect_and_assert_preserved(plan_df, docs):
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(len(row["text"].split()) for row in rows)
        for source, rows in by_source.items()
    }
    remaining = sum(sizes.values()) - 3 * sizes["small"] - 3 * sizes["middle"]
    targets = {
        "hot": remaining * 2 / 3,
        "small": 3 * sizes["small"],
        "middle": 3 * sizes["middle"],
        None: remaining / 3,
    }
    for source, rows in by_source.items():
        target = targets.get(source, 0)
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in rows
        )
        assert abs(sum(row["size"] * row["copies"] for row in rows) - target) <= 100
        assert (
            abs(sum(row["copies"] for row in rows) - len(rows) * target / sizes[source])
            < 2
        )
        assert all(abs(row["copies"] - target / sizes[source]) < 1 for row in rows)

    mixed_df = mix_sources(docs.repartition(5, "text"), weights, block_size=32)
    assert mixed_df.columns == [*docs.columns, "copy_no"]
    expected = [
        (row["doc_id"], n + 1)
        for rows in by_source.values()
        for row in rows
        for n in range(row["copies"])
    ]
    assert to_multiset(mixed_df.select("doc_id", "copy_no")) == to_multiset(expected)


def test_edge_case_rows_when_every_source_is_at_upsampling_cap(spark):
    docs = documents(spark, [*edge_case_rows(), (1, "", None, "wordless")])
    for row in collect_and_assert_preserved(
        plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), share=4), docs
    ):
        assert row["size"] == len((row["text"] or "").encode().split())
        assert (row["target"], row["copies"]) == (
            3 * row["source_size"],
            0 if row["source"] == "wordless" else 3,
        )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, cyclic_weights(docs, (1,))).collect() == []
