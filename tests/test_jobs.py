"""Tests for batch job output and idempotency."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from heritally import schemas
from heritally.jobs import intake, linking, upkeep
from heritally.operators import versions
from heritally.plans import upkeep as upkeep_queries
from heritally.sources.tables import Tables
from tests.support import to_multiset, make_df, run_sql


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_unlinked_listings_are_written_with_their_outcome(spark, tables, output):
    outcomes_df = linking.store_link_outcomes(
        tables.catalog, tables.crosswalk, tables.gazetteer, output
    )
    unlinked_df = spark.read.parquet(f"{output}/verdict=unlinked")
    assert to_multiset(unlinked_df) == to_multiset(
        row for row in outcomes_df.collect() if row.outcome != "linked"
    )


def test_validation_writes_every_row_once_and_unchanged(tables, output):
    validations = [
        (tables.uploads, intake.validate_uploads(tables.uploads, f"{output}/uploads")),
        (
            tables.catalog,
            intake.validate_catalog(
                tables.catalog, tables.gazetteer, f"{output}/catalog"
            ),
        ),
    ]
    for input_df, result in validations:
        assert not result.accepted.isEmpty()
        assert to_multiset(result.accepted) + to_multiset(
            result.quarantine.select(*input_df.columns)
        ) == to_multiset(input_df)
        assert all(
            any(row[len(input_df.columns) :]) for row in result.quarantine.collect()
        )


def test_malformed_lines_are_quarantined_with_raw_text(spark, output):
    # Synthetic export lines, three of them deliberately malformed.
    raw_lines = ["header", '"a ""b"", c",""' + "," * 13, "", "a,b", "," * 15, '"open']
    lines_df = make_df(
        spark,
        schemas.UPLOAD_LINES,
        [(7, line_no, text) for line_no, text in enumerate(raw_lines, 1)],
    )
    result = intake.ingest_upload_files(lines_df, output)

    assert result.accepted.collect() == [(7, 2, 'a "b", c', *[None] * 14)]
    assert sorted(
        result.quarantine.select("file_id", "line_no", "status", "line_text").collect()
    ) == [
        (7, 4, "short", "a,b"),
        (7, 5, "long", "," * 15),
        (7, 6, "bad_quotes", '"open'),
    ]


def test_merge_exports_is_idempotent_and_order_independent(spark, tables, output):
    for export_filter in ("export_no > 6", "export_no <= 6", "export_no in (2, 8)"):
        pages_df = upkeep.merge_exports(tables.uploads.where(export_filter), output)

    assert to_multiset(pages_df) == to_multiset(
        run_sql(tables.folder, upkeep_queries.UPSERT_CURRENT_UPLOADS_SQL).fetchall()
    )
    assert to_multiset(spark.read.parquet(f"{output}/quarantine")) == to_multiset(
        tables.uploads.where("page_id is null")
    )


def test_merge_catalog_edits_is_idempotent_and_order_independent(spark, tables, output):
    for edit_filter in (
        "edit_id > 120",
        "edit_id <= 120",
        "edit_id between 60 and 180",
    ):
        catalog_df = upkeep.merge_catalog_edits(
            tables.catalog, tables.catalog_edits.where(edit_filter), output
        )

    assert to_multiset(catalog_df) == to_multiset(
        run_sql(tables.folder, upkeep_queries.MERGE_CATALOG_EDITS_SQL).fetchall()
    )
    assert to_multiset(spark.read.parquet(f"{output}/quarantine")) == to_multiset(
        tables.catalog_edits.where("id is null")
    )


def test_point_in_time_snapshot_matches_catalog_with_edits_up_to_cutoff(tables, output):
    cutoff = datetime(2024, 7, 2, tzinfo=UTC)
    prior_edits_df = tables.catalog_edits.where(col("changed_at") <= lit(cutoff))
    snapshot_df = versions.listings_as_of(
        versions.listing_history(tables.catalog, tables.catalog_edits), cutoff
    )
    assert to_multiset(snapshot_df) == to_multiset(
        upkeep.merge_catalog_edits(tables.catalog, prior_edits_df, output)
    )


def test_image_backfill_preserves_other_columns_and_is_idempotent(tables, output):
    first_run_df = upkeep.fill_catalog_images(
        tables.catalog, tables.uploads, f"{output}/once"
    )
    second_run_df = upkeep.fill_catalog_images(
        first_run_df, tables.uploads, f"{output}/twice"
    )

    assert to_multiset(first_run_df.drop("image", "filled")) == to_multiset(
        tables.catalog.drop("image")
    )
    assert not first_run_df.where("filled").isEmpty()
    assert to_multiset(second_run_df) == to_multiset(
        first_run_df.withColumn("filled", lit(False))
    )
