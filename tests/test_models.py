"""Tests for model accuracy on held-out data and for data leakage."""

from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, regexp_replace, upper, when

from heritally import schemas
from heritally.models import (
    place_matcher,
    propensity,
    recommendations,
    returns,
    segments,
)
from heritally.operators.linking import link_catalog
from heritally.plans import models
from heritally.plans.shared_sql import LINKED, PAIRS
from heritally.sources.tables import Tables
from tests.support import to_multiset, make_df, run_sql, settlement, make_upload


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def query_pictured_monuments_by_author(
    table_dir: str, condition: str
) -> dict[str, set]:
    sql = f"""
    WITH {PAIRS} SELECT author, list(monument) FROM entries
    WHERE monument IN (SELECT id FROM monuments) AND {condition} GROUP BY author
    """
    return {
        author: set(monuments)
        for author, monuments in run_sql(table_dir, sql).fetchall()
    }


def test_propensity_is_accurate_and_calibrated(spark, sample_dir):
    scored_pdf = models.pictured_propensity(spark, sample_dir).toPandas()
    assert area_under_curve(scored_pdf.pictured, scored_pdf.probability) > 0.75
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.pictured.mean(), abs=0.02
    )


def test_propensity_learns_rare_non_leading_token_among_frequent_tokens(spark):
    def make_filler_token(index):
        return "".join("abcdefghij"[int(digit)] for digit in str(index % 2000))

    def make_listing(index):
        is_rare = index % 2001 == 0
        name = f"Church {'splendid' if is_rare else 'plain'} {' '.join(make_filler_token(index + 500 * n) for n in range(4))}"
        return (
            f"01-101-{index:06}",
            name,
            "Яр",
            "x.jpg" if is_rare or index % 7 == 0 else None,
        )

    scored_pdf = propensity.pictured_propensity(
        make_df(spark, schemas.CATALOG, map(make_listing, range(120_000)))
    ).toPandas()
    has_rare_token = scored_pdf.id.str[-6:].astype(int) % 2001 == 0
    assert (
        scored_pdf.probability[has_rare_token].min()
        > scored_pdf.probability[~has_rare_token].max()
    )


def test_propensity_has_no_target_leakage(spark, awkward_dir):
    catalog_df = Tables(spark, awkward_dir).catalog
    monument_id = "01-101-0007"
    scores = [
        propensity.pictured_propensity(
            catalog_df.withColumn(
                "image",
                when(catalog_df.id == monument_id, image).otherwise(catalog_df.image),
            ),
            folds=2,
        )
        .toPandas()
        .set_index("id")
        for image in (None, "x.jpg")
    ]
    ids = (
        run_sql(awkward_dir, "SELECT DISTINCT id FROM monuments WHERE id IS NOT NULL")
        .df()
        .id
    )

    assert (
        sorted(scores[0].index) == sorted(ids)
        and scores[0].probability.between(0, 1).all()
    )
    assert [scored_pdf.pictured[monument_id] for scored_pdf in scores] == [False, True]
    assert scores[0].probability[monument_id] == pytest.approx(
        scores[1].probability[monument_id]
    )


def test_return_forecast_is_accurate(spark, sample_dir):
    forecast_pdf = models.author_return_forecast(spark, sample_dir).toPandas()
    assert area_under_curve(forecast_pdf.returned, forecast_pdf.probability) > 0.75


def test_return_forecast_has_no_lookahead_bias(spark, table_dir):
    uploads_df = Tables(spark, table_dir).uploads
    full_forecast_df = returns.forecast_author_returns(uploads_df, 2024)
    cutoff_forecast_df = returns.forecast_author_returns(
        uploads_df.where(~uploads_df.upload_date.rlike("2024-1|202[5-9]-")), 2024
    )
    expected_sql = f"""
    WITH {PAIRS}
    SELECT author, count(DISTINCT contest_year) FILTER (contest_year < 2024) AS years, bool_or(contest_year = 2024)
    FROM entries GROUP BY author HAVING years > 0
    """
    assert to_multiset(full_forecast_df.drop("probability")) == to_multiset(
        run_sql(table_dir, expected_sql).fetchall()
    )
    probabilities = [
        dict(df.select("author", "probability").collect())
        for df in (full_forecast_df, cutoff_forecast_df)
    ]
    assert probabilities[0] == pytest.approx(probabilities[1])


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    table_dir = str(data_dir / "sf0.1")
    history = query_pictured_monuments_by_author(table_dir, "contest_year < 2024")
    held_out = query_pictured_monuments_by_author(table_dir, "contest_year >= 2024")
    new_by_author = {
        author: new_ids
        for author in history.keys() & held_out.keys()
        if (new_ids := held_out[author] - history[author])
    }
    authors_per_monument = Counter(
        monument for monuments in history.values() for monument in monuments
    )
    popularity_ranking = sorted(
        authors_per_monument,
        key=lambda monument: (-authors_per_monument[monument], monument),
    )

    recommended = models.monument_recommendations(spark, table_dir).collect()
    hits = {
        row.author
        for row in recommended
        if row.monument in new_by_author.get(row.author, ())
    }
    baseline_hits = [
        a
        for a in new_by_author
        if new_by_author[a]
        & set(islice((m for m in popularity_ranking if m not in history[a]), 10))
    ]
    assert len(hits) > 1.2 * len(baseline_hits)


def test_recommendations_match_brute_force_scoring(spark, awkward_dir):
    history = query_pictured_monuments_by_author(awkward_dir, "contest_year < 2024")
    all_monuments = set().union(*history.values())
    history |= {
        "Has seen all": all_monuments,
        "Has seen most": set(sorted(all_monuments)[3:]),
    }
    prolific_author_rows = [
        make_upload(name, "2020-01-01", ";".join(history[name]))
        for name in ("Has seen all", "Has seen most")
    ]
    authors_per_monument = Counter(
        monument for monuments in history.values() for monument in monuments
    )
    authors_per_district = Counter(
        district
        for monuments in history.values()
        for district in {m[:6] for m in monuments}
    )

    def score(author, monument):
        district_share = sum(m[:6] == monument[:6] for m in history[author]) / len(
            history[author]
        )
        return authors_per_monument[monument] * max(
            1 / (len(history) + 5),
            9 * district_share / (authors_per_district[monument[:6]] + 5),
        )

    tables = Tables(spark, awkward_dir)
    uploads_df = tables.uploads.union(
        make_df(spark, schemas.UPLOADS, prolific_author_rows)
    )
    cutoff = datetime(2024, 1, 1, tzinfo=UTC)
    recommended = defaultdict(list)
    for row in sorted(
        recommendations.recommend_monuments(
            uploads_df, tables.catalog, cutoff, loyalty=9
        ).collect()
    ):
        recommended[row.author].append(row.monument)
        assert (
            row.ranking == len(set(recommended[row.author]))
            and row.monument not in history[row.author]
        )
    for author, seen in history.items():
        top_scores = sorted(
            (score(author, monument) for monument in all_monuments - seen), reverse=True
        )[:10]
        assert [
            score(author, monument) for monument in recommended[author]
        ] == pytest.approx(top_scores)


def test_segments_are_compact_and_non_empty(spark, table_dir):
    result_df = models.author_segments(spark, table_dir)
    counts_sql = f"""
    WITH {PAIRS}
    SELECT author, count(DISTINCT page_id), count(DISTINCT monument), count(DISTINCT region), count(DISTINCT ts::DATE)
    FROM pairs WHERE author IS NOT NULL GROUP BY author
    """
    assert to_multiset(result_df.drop("segment")) == to_multiset(
        run_sql(table_dir, counts_sql).fetchall()
    )

    authors_pdf = result_df.toPandas()
    assert set(authors_pdf.segment) == set(range(5))
    features = np.log1p(authors_pdf[list(segments.ACTIVITY_COLUMNS)])
    centroids = features.groupby(authors_pdf.segment).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == authors_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[authors_pdf.index, authors_pdf.segment].sum()
        <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, distinct):
    monument_counts = [1] * 500 + list(range(2, distinct + 1))
    rows = [
        make_upload(f"author {n}", None, ";".join("abcde"[:count]))
        for n, count in enumerate(monument_counts)
    ]
    segments_df = segments.segment_authors(
        make_df(spark, schemas.UPLOADS, rows)
    ).select("monuments", "segment")
    assert sorted(segments_df.distinct().collect()) == [
        (segment + 1, segment) for segment in range(distinct)
    ]


def test_empty_clusters_are_reseeded(spark):
    authors_df = spark.createDataFrame(
        [(n, n, 1, 1) for n in (1, 2, 30, 900)], segments.ACTIVITY_COLUMNS
    )
    centroids = segments.reseed_empty_clusters(authors_df, [[1.0] * 4, [99.0] * 4], 3)
    assert [centroid[0] for centroid in centroids] == pytest.approx(
        [1.0, np.log(31), np.log(901)]
    )
    with pytest.raises(ValueError, match="fewer than 5"):
        segments.reseed_empty_clusters(authors_df, centroids, 5)


def test_place_matcher_recovers_held_out_settlements(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    ground_truth_pdf = (
        link_catalog(tables.catalog, tables.crosswalk, tables.gazetteer)
        .select("id", "adm4")
        .toPandas()
    )
    # Deliberately null out or misspell a sample of place names so that the ground truth is known.
    place = col("municipality")
    hash_bucket = pmod(F.hash("id"), 20)
    corrupted_place = (
        when(hash_bucket == 0, None)
        .when(hash_bucket == 1, upper(regexp_replace(place, "о", "а")))
        .otherwise(place)
    )
    catalog_df = tables.catalog.withColumn("municipality", corrupted_place)

    proposals_pdf = place_matcher.propose_settlements(
        catalog_df, tables.crosswalk, tables.gazetteer
    ).toPandas()
    held_out_pdf = proposals_pdf.merge(
        ground_truth_pdf.drop_duplicates("id", keep=False),
        on="id",
        suffixes=("", "_true"),
    )
    is_correct = held_out_pdf.adm4 == held_out_pdf.adm4_true
    is_missing = held_out_pdf.municipality.isna()

    assert is_missing.sum() > 100 and (~is_missing).sum() > 100
    assert is_correct[~is_missing].mean() > 0.95
    assert is_correct[is_missing].mean() > 0.8
    assert is_correct[held_out_pdf.confidence > 0.9].mean() > 0.95
    assert held_out_pdf.confidence.mean() == pytest.approx(is_correct.mean(), abs=0.05)


def test_place_matcher_disambiguates_many_settlements_with_same_name(
    spark, sample_dir, monkeypatch
):
    places_per_region = {"97": 21, "98": 2000}
    place_indices = [
        (region, n) for region, count in places_per_region.items() for n in range(count)
    ]
    places = [
        (region, f"UA{region}01{n:06}", f"{40 + n / 200:.3f}")
        for region, n in place_indices
    ]
    crosswalk = [
        (f"{code}0000000", f"{region}10100000", "C", f"Тезка {region}")
        for region, code, _ in places
    ]
    gazetteer = [
        settlement(code, "Namesake", lat, region) for region, code, lat in places
    ]
    catalog = [
        (f"{region}-101-{code[6:]}", None, f"Тезка {region}", None, None, lat, region)
        for region, code, lat in places
    ]
    catalog += [
        (f"{region}-101-999999", None, f"Тезка {region}")
        for region in places_per_region
    ]

    candidate_counts = []

    def with_features_spy(
        candidates_df, *args, with_features=place_matcher._with_features
    ):
        candidate_counts.append(candidates_df.where(col("adm4") >= "UA97").count())
        return with_features(candidates_df, *args)

    monkeypatch.setattr(place_matcher, "_with_features", with_features_spy)
    tables = Tables(spark, sample_dir)
    inputs = zip(
        (tables.catalog, tables.crosswalk, tables.gazetteer),
        (catalog, crosswalk, gazetteer),
        strict=True,
    )
    proposals_df = place_matcher.propose_settlements(
        *(df.union(make_df(spark, df.schema, extra_rows)) for df, extra_rows in inputs)
    )
    adm4_by_id = dict(
        proposals_df.where(col("confidence") > 0).select("id", "adm4").collect()
    )
    assert all(
        adm4_by_id[f"{region}-101-{code[6:]}"] == code for region, code, _ in places
    )
    assert all(
        adm4_by_id[f"{region}-101-999999"].startswith(f"UA{region}")
        for region in places_per_region
    )
    assert candidate_counts[0] < 10 * len(catalog)


def test_place_matcher_returns_every_unlinked_row(spark, awkward_dir):
    unlinked_sql = (
        "SELECT id, municipality, outcome FROM outcomes WHERE outcome <> 'linked'"
    )
    proposals = models.learned_place_matcher(spark, awkward_dir).collect()
    assert to_multiset(row[:3] for row in proposals) == to_multiset(
        run_sql(awkward_dir, f"WITH {LINKED} {unlinked_sql}").fetchall()
    )
    assert all(
        0 <= row.confidence <= 1 and (row.adm4 or row.confidence == 0)
        for row in proposals
    )
