"""Edge case tests for rankings and summaries, using synthetic uploads and hand-computed results."""

from datetime import datetime

from heritally import schemas
from heritally.operators import (
    awards,
    contest_coverage,
    lateness,
    monuments,
    networks,
    participation,
    summaries,
)
from tests.support import to_multiset, make_df, settlement, make_upload


def create_catalog_df(spark, ids):
    return make_df(spark, schemas.CATALOG, [(monument_id,) for monument_id in ids])


def test_top_authors_includes_ties_at_cutoff(spark):
    ids_by_author = {
        "Ann": "14-1;14-2;14-3",
        "Bo": "14-1;14-2",
        "Cy": "14-2;14-3;14-3",
        "Di": "14-1;99-1;99-2;99-3",
    }
    uploads_df = make_df(
        spark,
        schemas.UPLOADS,
        [
            make_upload(author, "2023-10-01", ids)
            for author, ids in ids_by_author.items()
        ],
    )
    gazetteer_df = make_df(
        spark, schemas.GAZETTEER, [settlement("UA1402001001", "Zoria")]
    )
    winners_df = awards.top_authors_per_region(uploads_df, gazetteer_df, top=2)
    assert sorted(winners_df.select("author", "ranking").collect()) == [
        ("Ann", 1),
        ("Bo", 2),
        ("Cy", 2),
    ]


def test_previous_ranking_is_null_after_skipped_year(spark):
    rows = [make_upload("Ann", f"{year}-10-01", "a") for year in (2021, 2022, 2024)] + [
        make_upload("Bo", "2021-10-01", "a;b")
    ]
    ranked_df = awards.national_author_ranking(
        make_df(spark, schemas.UPLOADS, rows), create_catalog_df(spark, "ab")
    )
    rank_history_df = ranked_df.where("author = 'Ann'").select(
        "contest_year", "ranking", "previous_ranking"
    )
    assert sorted(rank_history_df.collect()) == [
        (2021, 2, None),
        (2022, 1, 2),
        (2024, 1, None),
    ]


def test_high_and_low_volume_authors_are_ranked_consistently(spark):
    def make_author_uploads(author):
        return [
            make_upload(author, "2022-10-01", "14-1;14-1;;15-1", page_id="14"),
            make_upload(author, "2022-10-02", "14-2;99-1", page_id="14"),
            make_upload(author, "2022-10-03", "x", page_id=""),
            make_upload(author, "2022-10-04", "99-1", page_id="2"),
            make_upload(author, "2023-10-01", "14-1"),
            make_upload(author, "2024-10-01", None, page_id="3"),
            make_upload(author, None, "14-1", page_id="4"),
        ]

    catalog_df = create_catalog_df(
        spark, ["14-1", "14-1", "14-2", "15-1", "x", "", None]
    )
    uploads_df = make_df(
        spark,
        schemas.UPLOADS,
        make_author_uploads("Ann") * 200
        + make_author_uploads("") * 2
        + make_author_uploads(None),
    )
    yearly_metrics = [(2022, 4, 3, 2, 1, None), (2023, 1, 1, 0, 1, 1)]
    expected = [
        (year, author, *metrics)
        for author in ("Ann", "")
        for year, *metrics in yearly_metrics
    ]
    assert to_multiset(
        awards.national_author_ranking(uploads_df, catalog_df)
    ) == to_multiset(expected)
    assert awards.national_author_ranking(
        make_df(spark, schemas.UPLOADS, []), catalog_df
    ).isEmpty()
    assert awards.national_author_ranking(
        uploads_df, create_catalog_df(spark, [])
    ).isEmpty()


def test_first_photo_credits_all_authors_tied_on_timestamp(spark):
    upload_times = {
        "Ann": "2022-12-31T23:00:00Z",
        "Bo": "2023-01-01T01:00:00+02:00",
        "Cy": "2023-01-01",
        None: "2020-01-01",
    }
    uploads_df = make_df(
        spark,
        schemas.UPLOADS,
        [
            make_upload(author, timestamp, "a")
            for author, timestamp in upload_times.items()
        ],
    )
    leaderboard_df = awards.first_photo_leaderboard(
        uploads_df, create_catalog_df(spark, "a")
    )
    assert sorted(leaderboard_df.collect()) == [(2022, "Ann", 1, 1), (2022, "Bo", 1, 1)]


def test_pair_behind_watermark_is_dropped_only_if_window_is_closed(spark):
    upload_times = [
        "2022-10-16T23:59:59Z",
        "2022-10-17T00:00:00Z",
        "2022-10-18T00:00:00Z",
    ]
    rows = [
        make_upload("Ann", "2022-10-19", "a"),
        *(
            make_upload("Ann", timestamp, "a", export_no=5)
            for timestamp in upload_times
        ),
    ]
    audit_df = lateness.late_upload_audit(
        make_df(spark, schemas.UPLOADS, rows), delays_in_days=[1, 2, 3]
    )
    assert sorted(
        audit_df.where("export_no = 5")
        .select("delay_days", "behind", "dropped")
        .collect()
    ) == [
        (1, 2, 1),
        (2, 1, 1),
        (3, 0, 0),
    ]


def test_coverage_growth_includes_windows_and_regions_without_uploads(spark):
    linked_df = make_df(
        spark,
        "adm1 string, id string",
        [("R1", "a"), ("R1", "b"), ("R1", "b"), ("R2", "c")],
    )
    uploads_df = make_df(
        spark,
        schemas.UPLOADS,
        [make_upload("Ann", "2022-10-01", "a"), make_upload("Bo", "2022-12-01", "a;b")],
    )
    growth = sorted(contest_coverage.coverage_growth(linked_df, uploads_df).collect())
    assert [row.percentage for row in growth] == [50.0, 50.0, 100.0, 0.0, 0.0, 0.0]
    assert growth[1].window_start == datetime(2022, 10, 17)


def test_subtotals_recompute_distinct_counts(spark):
    rows = [
        make_upload("Ann", "2022-10-01", "14-1;51-1", page_id="1"),
        make_upload("Ann", "2023-10-01", "14-1", page_id="2"),
    ]
    summary_df = participation.contest_year_summary(
        make_df(spark, schemas.UPLOADS, rows)
    )
    expected = [
        ("total", None, None, 2, 1, 2),
        ("year", 2022, None, 1, 1, 2),
        ("year", 2023, None, 1, 1, 1),
    ]
    assert to_multiset(summary_df.where("region is null")) == to_multiset(expected)


def test_year_summary_counts_distinct_non_null_values_per_column_including_empty_strings(
    spark,
):
    rows = [
        make_upload("7", "2022-10-01", "7;7", page_id="7"),
        make_upload("", "2022-10-01", "07;;7", page_id=""),
        make_upload(None, "2023-10-01", "x"),
        make_upload("Ann", None, "7", page_id="8"),
        make_upload("Bo", "2024-10-01", None, page_id="9"),
    ]
    assert to_multiset(
        participation.contest_year_summary(make_df(spark, schemas.UPLOADS, rows * 2))
    ) == to_multiset(
        [
            ("year_region", 2022, "7", 2, 2, 1),
            ("year_region", 2022, "07", 1, 1, 1),
            ("year_region", 2023, "", 0, 0, 1),
            ("year", 2022, None, 2, 2, 2),
            ("year", 2023, None, 0, 0, 1),
            ("region", None, "7", 2, 2, 1),
            ("region", None, "07", 1, 1, 1),
            ("region", None, "", 0, 0, 1),
            ("total", None, None, 2, 2, 3),
        ]
    )
    for rows_without_pairs in ([], rows[-2:]):
        assert participation.contest_year_summary(
            make_df(spark, schemas.UPLOADS, rows_without_pairs)
        ).isEmpty()


def test_running_totals_merge_summaries_from_separate_exports(spark):
    first_df = make_df(
        spark, schemas.UPLOADS, [make_upload("Ann", "2022-10-01", "14-1;14-2")]
    )
    second_df = make_df(
        spark,
        schemas.UPLOADS,
        [
            make_upload("", "2022-10-02", "14-2"),
            make_upload(None, "2022-11-01", "14-1"),
        ],
    )
    totals_df = summaries.running_totals(
        summaries.window_summaries(first_df).union(
            summaries.window_summaries(second_df)
        )
    )
    assert sorted(totals_df.where("region = '14'").collect()) == [
        ("14", datetime(2022, 9, 16), 3, 2, 2),
        ("14", datetime(2022, 10, 17), 4, 2, 2),
    ]


def test_unknown_ids_are_corrected_only_for_formatting_typos(spark):
    uploads_df = make_df(
        spark, schemas.UPLOADS, [make_upload("Ann", None, "1-1; 1-1;1–1\t;1–1\t;1-2")]
    )
    unknown_df = monuments.unknown_monument_ids(
        create_catalog_df(spark, ["1-1", None]), uploads_df
    )
    assert sorted(unknown_df.collect()) == [
        (" 1-1", 1, 1, "1-1"),
        ("1-2", 1, 1, None),
        ("1–1\t", 2, 1, "1-1"),
    ]


def test_unknown_ids_do_not_connect_ensembles(spark):
    uploads_df = make_df(
        spark,
        schemas.UPLOADS,
        [make_upload(None, None, ids) for ids in ("c;b", "?;b;a", "?;d;e", "f;f;?")],
    )
    ensembles_df = networks.monument_ensembles(
        uploads_df, create_catalog_df(spark, "abcdef")
    )
    assert sorted(ensembles_df.collect()) == [
        *((m, "a", 3) for m in "abc"),
        *((m, "d", 2) for m in "de"),
    ]
