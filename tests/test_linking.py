"""Tests for record linkage and coverage reports, using a catalog small enough to verify by hand."""

from types import SimpleNamespace

import pytest

from heritally import Language, Level, schemas
from heritally.operators import (
    catalog_audits,
    coverage,
    linking,
    place_recovery,
    territories,
)
from heritally.plans import coverage as coverage_queries
from heritally.sources.tables import Tables
from tests.support import to_multiset, make_df, settlement

# Synthetic territories and listings.
CROSSWALK = [
    ("UA14020000000000001", "1410100000", "P", "Долинський"),
    ("UA14020010010000002", "1410180001", "C", "Зоря"),
    ("UA14020010020000003", "1410180002", "C", "Гай"),
    ("UA14020010030000004", "1410180003", "C", "Гай"),
    ("UA14020010040000005", "1410180004", "C", "Луг"),
    ("UA51040030010000006", "1410180005", "C", "Межа"),
    ("UA80000000000000007", "8000000000", "K", "Столиця"),
]
GAZETTEER = [
    settlement("UA1402001001", "Zoria"),
    settlement("UA1402001002", "Hai"),
    settlement("UA5104003001", "Mezha"),
    settlement("UA8000000000", "Stolytsia"),
]
EXPECTED_LINK_STATUSES = {
    ("14-101-0001", "Церква", "с. [[Зоря]]", "a.jpg"): "linked",
    ("14-101-0002", "Млин", "Зоря", None): "linked",
    ("14-101-0003", "Брама", "Межа", " "): "linked",
    ("80-391-0001", "Палац", "м. Столиця", None): "linked",
    (None, "Курган", "Зоря", None): "no_id",
    ("14-101-0004", "Курган", "(?)", None): "no_place",
    ("14-999-0001", "Курган", "Зоря", None): "unknown_district",
    ("14-101-0005", "Курган", "зоря", "b.jpg"): "unknown_name",
    ("14-101-0006", "Курган", "Гай", None): "ambiguous",
    ("14-101-0007", "Курган", "Луг", None): "no_settlement",
}


@pytest.fixture(scope="module")
def given(spark):
    catalog_df = make_df(spark, schemas.CATALOG, EXPECTED_LINK_STATUSES)
    crosswalk_df = make_df(spark, schemas.CROSSWALK, CROSSWALK)
    gazetteer_df = make_df(spark, schemas.GAZETTEER, GAZETTEER)
    return SimpleNamespace(
        catalog=catalog_df,
        crosswalk=crosswalk_df,
        gazetteer=gazetteer_df,
        all=(catalog_df, crosswalk_df, gazetteer_df),
    )


def test_linked_rows_have_current_codes_and_names(given):
    linked_df = linking.link_catalog(*given.all).select(
        "id", "municipality", "adm1", "adm2", "adm3", "adm4"
    )
    assert sorted(linked_df.collect()) == [
        ("14-101-0001", "Zoria", "UA14", "UA1402", "UA1402001", "UA1402001001"),
        ("14-101-0002", "Zoria", "UA14", "UA1402", "UA1402001", "UA1402001001"),
        ("14-101-0003", "Mezha", "UA14", "UA5104", "UA5104003", "UA5104003001"),
        ("80-391-0001", "Stolytsia", "UA80", "UA8000", "UA8000000", "UA8000000000"),
    ]


def test_link_outcome_reports_first_failure_reason(given):
    outcomes = linking.with_link_outcome(*given.all).collect()
    assert {row[:4]: row.outcome for row in outcomes} == EXPECTED_LINK_STATUSES


def test_alternate_spelling_fans_out_linked_rows_but_not_outcomes(spark, given):
    gazetteer_df = make_df(
        spark,
        schemas.GAZETTEER,
        [*GAZETTEER, *GAZETTEER, settlement("UA8000000000", "Capital")],
    )
    assert (
        linking.link_catalog(given.catalog, given.crosswalk, gazetteer_df).count() == 5
    )
    assert linking.with_link_outcome(
        given.catalog, given.crosswalk, gazetteer_df
    ).count() == len(EXPECTED_LINK_STATUSES)


def test_duplicate_crosswalk_rows_prevent_linking(given):
    assert linking.link_catalog(
        given.catalog, given.crosswalk.union(given.crosswalk), given.gazetteer
    ).isEmpty()


def test_area_without_photos_has_zero_coverage_and_no_pictured_count(given):
    linked_df = linking.link_catalog(*given.all)
    assert coverage.photo_coverage(
        linked_df, given.gazetteer, [Level.COUNTRY, Level.REGION]
    ).collect() == [
        (0, "UA", "Area UA", 4, 2, 50.0),
        (1, "UA14", "Area UA14", 3, 2, 200 / 3),
        (1, "UA80", "Area UA80", 1, 0, 0.0),
    ]
    pictured_df = coverage.pictured_monuments_per_area(
        linked_df, given.gazetteer, [Level.REGION], Language.UK
    )
    assert pictured_df.collect() == [(1, "UA14", "Край UA14", 2)]


def test_audits_find_unmapped_codes_and_region_mismatches(given):
    unmapped_df = catalog_audits.unmapped_codes(given.catalog, given.crosswalk)
    assert to_multiset(unmapped_df) == to_multiset(
        [(None, None, 1), ("UA14", "1499900000", 1)]
    )
    mismatches_df = catalog_audits.region_mismatches(linking.link_catalog(*given.all))
    assert mismatches_df.collect() == [("14-101-0003", "UA5104003001", "UA14", "UA51")]


def test_fallbacks_ignore_case_then_district(given):
    matched_df = place_recovery.link_with_fallbacks(*given.all).where(
        "matched_by in ('district', 'region')"
    )
    assert sorted(matched_df.select("id", "adm4", "matched_by").collect()) == [
        ("14-101-0005", "UA1402001001", "district"),
        ("14-101-0006", "UA1402001002", "district"),
        ("14-999-0001", "UA1402001001", "region"),
    ]


def test_sample_gazetteer_has_one_country_and_27_sorted_regions(spark, sample_dir):
    gazetteer_df = Tables(spark, sample_dir).gazetteer
    regions = [
        row.code for row in territories.area_names(gazetteer_df, Level.REGION).collect()
    ]

    assert [
        row.code
        for row in territories.area_names(gazetteer_df, Level.COUNTRY).collect()
    ] == ["UA"]
    assert len(regions) == 27 and regions == sorted(regions)
    assert territories.area_names(gazetteer_df, Level.SETTLEMENT).count() > 29_000


def test_coverage_reports_are_sorted_and_consistent(spark, sample_dir):
    total_rows = coverage_queries.monuments_per_area(spark, sample_dir).collect()
    pictured_rows = coverage_queries.pictured_monuments_per_area(
        spark, sample_dir
    ).collect()
    coverage_rows = coverage_queries.photo_coverage_all_levels(
        spark, sample_dir
    ).collect()

    for report in (total_rows, pictured_rows, coverage_rows):
        sort_keys = [(row.adm_level, -row[-1]) for row in report]
        assert sort_keys == sorted(sort_keys)
    assert to_multiset(row[:4] for row in coverage_rows) == to_multiset(total_rows)
    assert to_multiset(
        (*row[:3], row.pictured) for row in coverage_rows if row.pictured
    ) == to_multiset(pictured_rows)
