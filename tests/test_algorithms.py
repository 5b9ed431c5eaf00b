"""Test the distributed algorithms against brute-force references on small random inputs."""

import math
import random
import statistics
from collections import Counter, defaultdict
from functools import cache, partial

import pytest

from heritally import schemas, scratch
from heritally.operators import graphs, proximity, ranking
from heritally.operators.distinct_counts import distinct_counts, find_hot_keys
from heritally.operators.near_sites import join_near_sites
from heritally.operators.similar_names import join_similar
from tests.support import to_multiset, make_df, list_scratch_dirs, settlement


@pytest.fixture
def dice():
    return random.Random(7)


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    return neighbours


def bfs_levels(neighbours, start):
    """Yield the sets of nodes at distance 0, 1, 2, ... from ``start``."""
    visited, frontier = {start}, {start}
    while frontier:
        yield frontier
        frontier = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - visited
        visited |= frontier


def km(a, b):
    def to_unit_vector(lat, lon):
        lat = math.radians(float(lat))
        lon = math.radians(float(lon))
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2, 1))
    )


def test_rank_is_one_plus_count_of_higher_scores(spark, dice):
    rows = [(dice.choice(["a", "b", None]), n, dice.randrange(6)) for n in range(200)]
    ranked_df = ranking.with_ranking(
        make_df(spark, "grp string, key int, score long", rows), ["grp"], "score"
    )
    expected = [
        (*row, 1 + sum(other[0] == row[0] and other[2] > row[2] for other in rows))
        for row in rows
    ]
    assert to_multiset(ranked_df) == to_multiset(expected)


def test_positions_are_consecutive_and_ordered_by_descending_score(spark, dice):
    rows = [(dice.choice("ab"), n, dice.choice([1, 1, 1, 2, 9])) for n in range(3000)]
    ranked_df = ranking.with_position(
        make_df(spark, "grp string, key int, score long", rows), ["grp"], "score", "key"
    )
    for group, size in Counter(row[0] for row in rows).items():
        group_rows = (
            ranked_df.where(ranked_df.grp == group).orderBy("position").collect()
        )
        assert [row.position for row in group_rows] == list(range(1, size + 1))
        assert [row.score for row in group_rows] == sorted(
            (row[2] for row in rows if row[0] == group), reverse=True
        )


def test_median_is_exact_across_blocks(spark, dice):
    pool = [1, 2, 2, 2**20 - 1, 2**20, 3 * 2**20, 10**12]
    groups = {group or None: dice.choices(pool, k=1 + group % 8) for group in range(60)}
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    medians = ranking.exact_median(
        make_df(spark, "grp int, value long", rows), ["grp"], "value"
    )
    assert dict(medians.collect()) == {
        group: statistics.median(values) for group, values in groups.items()
    }


@pytest.mark.parametrize("hot_groups", [[], ["a", None], ["a", "", "b", None]])
def test_distinct_counts_are_exact_regardless_of_hot_keys(spark, dice, hot_groups):
    pool = [None, "", *map(str, range(60))]
    rows = [
        (dice.choice(["a", "", None]), *dice.choices(pool, k=2)) for _ in range(200)
    ] + [("b", None, None)]
    flagged_rows = [(*row, row[0] in hot_groups) for row in rows]
    df = make_df(
        spark, "grp string, x string, y string, hot boolean", flagged_rows * 2
    ).repartition(5)
    counts = distinct_counts(df, ["grp"], {"xs": df.x, "ys": df.y}, df.hot)
    assert to_multiset(counts) == to_multiset(
        (
            group,
            *(
                len({row[n] for row in rows if row[0] == group} - {None})
                for n in (1, 2)
            ),
        )
        for group in {row[0] for row in rows}
    )


@pytest.mark.parametrize("copies", [1, 20])
def test_hot_keys_are_detected_by_relative_frequency(spark, copies):
    keys = ["a"] * 50 + [None] * 50 + [str(n) for n in range(150)]
    assert to_multiset(
        find_hot_keys(make_df(spark, "key string", zip(keys * copies)), "key")
    ) == to_multiset([("a",), (None,)])


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_similarity_join_finds_all_pairs_within_edit_distance(spark, dice, max_edits):
    @cache
    def levenshtein(a, b):
        if not a or not b:
            return len(a + b)
        return min(
            levenshtein(a[1:], b) + 1,
            levenshtein(a, b[1:]) + 1,
            levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
        )

    def generate_words():
        return {
            (dice.randrange(2), "".join(dice.choices("aя𝔄", k=dice.randrange(11))))
            for _ in range(250)
        }

    texts, names = generate_words(), generate_words()
    matches_df = join_similar(
        make_df(spark, "grp int, text string", [*texts, (0, None)]),
        make_df(spark, "grp int, name string", [*names, (0, None)]),
        text="text",
        name="name",
        within=["grp"],
        max_edits=max_edits,
    )
    expected = {
        (g, t, n, levenshtein(t, n))
        for g, t in texts
        for h, n in names
        if g == h and levenshtein(t, n) <= max_edits
    }
    assert set(matches_df.select("grp", "text", "name", "edits").collect()) == expected


@pytest.mark.parametrize("radius_km", [10.0, 300.0])
def test_nearest_settlement_handles_poles_and_antimeridian(spark, dice, radius_km):
    def sample_point():
        lat, lon = dice.choice(
            [(48, 30), (0, 0), (70, 180), (-30, -180), (90, 0), (-90, 0)]
        )
        spread = radius_km / 20
        lon += (
            dice.uniform(-180, 180) if abs(lat) == 90 else dice.uniform(-spread, spread)
        )
        lat = dice.uniform(max(lat - spread, -90), min(lat + spread, 90))
        return f"{lat:.5f}", f"{(lon + 180) % 360 - 180:.5f}"

    centres = {f"UA{n:010}": sample_point() for n in range(200)}
    centres["UA9999999999"] = centres["UA0000000000"]
    points = [
        *(sample_point() for _ in range(600)),
        ("90", "0"),
        ("70", "180"),
        centres["UA0000000000"],
    ]
    gazetteer = make_df(
        spark,
        schemas.GAZETTEER,
        [settlement(code, "", *centre) for code, centre in centres.items()],
    )
    actual = proximity.nearest_settlement(
        make_df(spark, "lat string, lon string", points), gazetteer, radius_km
    ).collect()

    assert len(actual) == len(points)
    assert 100 < sum(row.adm4 is None for row in actual) < 500
    for row in actual:
        distance, code = min(
            (km((row.lat, row.lon), centre), code) for code, centre in centres.items()
        )
        expected = (
            (code, pytest.approx(distance)) if distance <= radius_km else (None, None)
        )
        assert (row.adm4, row.distance_km) == expected


def test_join_near_sites_caps_candidates_and_includes_nearest_in_dense_areas(
    spark, dice
):
    def sample_points(group, count, stddev):
        return [
            (group, (48 + dice.gauss(0, stddev), 30 + dice.gauss(0, stddev)))
            for _ in range(count)
        ]

    sites = (
        sample_points("crowded", 1500, 0.01)
        + sample_points("crowded", 100, 1)
        + sample_points("sparse", 5, 1)
    )
    points = (
        sample_points("crowded", 200, 0.02)
        + sample_points("crowded", 100, 2)
        + sample_points("sparse", 20, 1)
    )
    candidates = defaultdict(list)
    for row in join_near_sites(
        make_df(
            spark,
            "grp string, point struct<lat double, lon double>",
            [*points, ("empty", (1.0, 1.0))],
        ),
        make_df(spark, "grp string, centre struct<lat double, lon double>", sites),
        ["grp"],
        extent_km=50,
        max_sites=100,
    ).collect():
        candidates[row.point].append(row.centre)

    assert candidates[1.0, 1.0] == [None]
    for group, point in points:
        assert (
            min((centre for g, centre in sites if g == group), key=partial(km, point))
            in candidates[point]
        )
        assert len(candidates[point]) <= 100


def test_connected_components_on_chain_star_and_sparse_graphs(spark, dice):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1000, 1300)]
        + [(5000, 5000)]
    )
    edges += [
        (dice.randrange(2000, 2300), dice.randrange(2000, 2300)) for _ in range(150)
    ] * 2
    neighbours = build_adjacency(edges)
    components = defaultdict(list)
    for node, component in graphs.connected_components(
        make_df(spark, "a int, b int", edges)
    ).collect():
        components[component].append(node)

    expected = {
        tuple(sorted(set().union(*bfs_levels(neighbours, node)))) for node in neighbours
    }
    assert {tuple(sorted(members)) for members in components.values()} == expected
    assert all(component in members for component, members in components.items())


def test_nearest_labels_counts_all_labels_at_minimum_distance(spark, dice):
    groups = [dice.sample(range(400), dice.randint(1, 4)) for _ in range(400)]
    labels = {(node, dice.choice("stuvwxyz")) for node in dice.choices(range(20), k=30)}
    neighbours = build_adjacency(
        (a, b) for group in groups for a in group for b in group
    )
    expected = []
    for node in set(neighbours) - {node for node, _ in labels}:
        for hops, frontier in enumerate(bfs_levels(neighbours, node)):
            if reached_labels := {
                label for source, label in labels if source in frontier
            }:
                expected.append((node, hops, min(reached_labels), len(reached_labels)))
                break

    memberships = make_df(
        spark,
        "group int, node int",
        [(n, node) for n, group in enumerate(groups) for node in group],
    )
    assert any(hops > 2 and label_count > 3 for _, hops, _, label_count in expected)
    assert to_multiset(
        graphs.nearest_labels(
            memberships, make_df(spark, "node int, label string", labels)
        )
    ) == to_multiset(expected)


def test_intermediate_row_counts_stay_linear_for_large_groups_and_hubs(
    spark, monkeypatch
):
    seeds, one_hop, two_hop, leaf_seeds = (
        range(2000 * n, 2000 * (n + 1)) for n in range(4)
    )
    groups = [
        [*seeds, *one_hop],
        [*one_hop, *two_hop],
        *zip(one_hop, leaf_seeds, strict=True),
    ]
    memberships = [
        (group_id, node) for group_id, group in enumerate(groups) for node in group
    ]
    labels = make_df(
        spark, "node int, label int", [(node, node) for node in [*seeds, *leaf_seeds]]
    )
    row_counts, initial_dirs = [], list_scratch_dirs(spark)

    def store_and_count(*args, original_store=scratch._store):
        stored_df = original_store(*args)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_count)
    actual = graphs.nearest_labels(
        make_df(spark, "group int, node int", memberships), labels
    )
    assert to_multiset(actual) == to_multiset(
        [(node, 1, 0, 2001) for node in one_hop]
        + [(node, 2, 0, 4000) for node in two_hop]
    )

    remaining_dirs = list_scratch_dirs(spark) - initial_dirs
    row_counts += [
        spark.read.parquet(path, recursiveFileLookup=True).count()
        for path in remaining_dirs
    ]
    assert len(remaining_dirs) == 3 and max(row_counts) <= len(memberships)


def test_iterative_algorithms_clean_up_stale_scratch_tables(spark):
    chain_df = make_df(spark, "a int, b int", [(n, n + 1) for n in range(40)])
    initial_dirs = list_scratch_dirs(spark)
    assert (
        graphs.connected_components(chain_df).select("component").distinct().count()
        == 1
    )
    assert len(list_scratch_dirs(spark) - initial_dirs) == 1
    assert graphs.page_rank(chain_df, 11).count() == 41
    assert len(list_scratch_dirs(spark) - initial_dirs) == 3


@pytest.mark.parametrize("layout", [{}, {"edges_per_shard": 4, "broadcast_arcs": 0}])
def test_page_rank_does_not_depend_on_sharding(spark, dice, layout):
    edges = {
        (dice.choice([0, dice.randrange(10)]), dice.randrange(10, 60))
        for _ in range(120)
    }
    neighbours = build_adjacency(edges)
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(7):
        contributions = {
            node: score / len(neighbours[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(map(contributions.get, neighbours[node]))
            for node in scores
        }

    actual = graphs.page_rank(
        make_df(spark, "a int, b int", edges), 7, **layout
    ).collect()
    assert {row.node: row.score for row in actual} == pytest.approx(scores)
    assert {row.node: row.neighbours for row in actual} == {
        node: len(adjacent) for node, adjacent in neighbours.items()
    }
