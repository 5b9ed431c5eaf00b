"""Tests for upload-monument pairs used by the batch leaderboards, with manually computed expected results."""

from datetime import datetime

import pytest
from pyspark.sql.types import StructType
from heritally.operators.uploads import contest_entries, timed_pairs, upload_pairs
from heritally.schemas import UPLOADS
from tests.support import make_df, make_upload

TIMESTAMP_10AM = "2022-10-01T10:00:00Z"


def test_id_lists_are_split_without_trimming_or_deduplication(spark):
    pairs_df = upload_pairs(
        make_df(
            spark,
            UPLOADS,
            [make_upload("Ann", TIMESTAMP_10AM, "47-1;;47-1; 50-2;1234x")],
        )
    )
    expected = [("47-1", "47"), ("47-1", "47"), (" 50-2", ""), ("1234x", "1234")]
    assert pairs_df.collect() == [
        ("Ann", *pair, datetime(2022, 10, 1, 10)) for pair in expected
    ]


def test_uploads_without_ids_produce_no_pairs(spark):
    assert upload_pairs(
        make_df(
            spark,
            UPLOADS,
            [make_upload("Ann", TIMESTAMP_10AM, ids) for ids in (None, "", ";;")],
        )
    ).isEmpty()


def test_only_filtered_views_drop_pairs_with_null_timestamp_or_author(spark):
    uploads_df = make_df(
        spark,
        UPLOADS,
        [
            make_upload("Ann", None, "a"),
            make_upload("Ann", "soon", "b"),
            make_upload(None, TIMESTAMP_10AM, "c"),
        ],
    )
    assert [row.upload_date_ts for row in upload_pairs(uploads_df).collect()] == [
        None,
        None,
        datetime(2022, 10, 1, 10),
    ]
    assert [row.monument for row in timed_pairs(uploads_df).collect()] == ["c"]
    assert contest_entries(uploads_df).isEmpty()


def test_upload_pairs_accepts_minimal_schema_and_declares_non_nullable_columns(spark):
    pairs_df = upload_pairs(
        make_df(spark, "author string, upload_date string, monument_id string", [])
    )
    expected_ddl = "author string, monument string not null, region string not null, upload_date_ts timestamp"
    assert pairs_df.schema == StructType.fromDDL(expected_ddl)
