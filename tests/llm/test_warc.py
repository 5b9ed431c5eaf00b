"""Test WARC archives with round trips, and the capture index against a full sort."""

import base64
import gzip
import hashlib
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from heritally.llm.capture_index import build_capture_index, merge_runs, url_key
from heritally.llm.warc import (
    fetch_record,
    list_archives,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tests.llm.corpora import prose, with_colliding_columns
from tests.support import to_multiset, make_df

PAGE_SCHEMA = "page_id long, url string, html string, fetched timestamp"
# Synthetic pages, including a payload that mimics a WARC record and a URL that attempts header injection.
ROWS = [
    (1, "https://example.org/a", "<p>Grüße</p>", datetime(2024, 5, 1, 12, 30)),
    (7, "https://example.org/b", "<p>Grüße</p>"),
    (7, "https://example.org/b", "<p>Grüße</p>"),
    (None, None, "<p>Grüße</p>"),
    (
        2,
        "https://example.org/ü c\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00",
    ),
    (3, "", None),
    (4, "https://example.org/empty", ""),
    (5, "https://example.org/long", prose(1, 150_000)),
]


def pages(spark, rows):
    return (
        with_colliding_columns(make_df(spark, PAGE_SCHEMA, rows))
        .withColumn("payload", lit(1))
        .repartition(3)
    )


def test_payloads_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    archives_df = write_warc(
        pages(spark, ROWS),
        str(tmp_path),
        captured_at=col("fetched"),
        max_file_bytes=700,
    )
    assert {row.file: row.bytes for row in archives_df.collect()} == {
        str(p): p.stat().st_size for p in tmp_path.iterdir()
    }
    assert archives_df.count() > 3
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.iterdir()
    )

    records = resolve_revisits(
        read_warc(list_archives(spark, f"{tmp_path}/*.warc.gz"))
    ).collect()
    revisits = {1: "7", None: "7", 3: "4"}
    assert to_multiset(
        (r.page_id, r.record_type, r.refers_to, bytes(r.payload)) for r in records
    ) == to_multiset(
        (
            n and str(n),
            "revisit" if n in revisits else "response",
            revisits.get(n),
            (html or "").encode(),
        )
        for n, _, html, *_ in ROWS
    )
    for record in records:
        assert (
            record.payload_digest
            == base64.b32encode(hashlib.sha1(record.payload).digest()).decode()
        )
        assert record.payload_bytes == len(record.payload)
        assert record.date == (
            "2024-05-01T12:30:00Z" if record.page_id == "1" else "1970-01-01T00:00:00Z"
        )
        assert (
            fetch_record(record.file, record.offset, record.length)["record_id"]
            == record.record_id
        )
    assert build_capture_index(read_warc(archives_df)).count() == len(ROWS)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    records = read_warc(
        write_warc(pages(spark, ROWS[:-1]), str(tmp_path), min_revisit_bytes=1)
    )
    assert {
        row.page_id for row in records.where("record_type = 'revisit'").collect()
    } == {"1", None}


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda data: data[:-9], "ends within the record"),
        (
            lambda data: gzip.compress(gzip.decompress(data).replace(b"<p>", b"<b>")),
            "does not match its digest",
        ),
        (
            lambda data: gzip.compress(gzip.decompress(data) * 2),
            "exactly one WARC record",
        ),
    ],
)
def test_corrupt_archive_raises_error(spark, tmp_path, damage, complaint):
    archives_df = write_warc(pages(spark, ROWS[:1]), str(tmp_path))
    archive_path = Path(archives_df.first().file)
    # Deliberately corrupt the archive.
    archive_path.write_bytes(damage(archive_path.read_bytes()))
    with pytest.raises(PythonException, match=complaint):
        read_warc(archives_df).collect()


def test_capture_index_is_globally_sorted_when_hot_url_spans_ranges(spark, tmp_path):
    def make_url(n):
        return (
            "http://www.hot.example/"
            if n % 3 == 0
            else f"https://site{n % 40}.example/page?n={n % 7}"
        )

    rows = [
        (
            n,
            make_url(n),
            f"version {n % 500}",
            datetime(2000 + n * 7 % 24, 1 + n % 12, 1 + n % 28),
        )
        for n in range(900)
    ]
    records = read_warc(
        write_warc(pages(spark, rows), str(tmp_path), captured_at=col("fetched"))
    )
    captures = build_capture_index(records, run_lines=70, range_lines=100).collect()
    assert [row.position for row in captures] == list(range(900))
    assert [(row.url_key, row.timestamp) for row in captures] == sorted(
        (url_key(page_url), f"{fetched_at:%Y%m%d%H%M%S}")
        for _, page_url, _, fetched_at in rows
    )
    assert sorted((int(row.page_id), row.url) for row in captures) == [
        row[:2] for row in rows
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text("abc", max_size=3)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(line for run in runs for line in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/A?z=1&b=2#top", "org,example)/a?b=2&z=1"),
        ("http://user@m.example.org.:80", "org,example,m)/"),
        ("http://example.org:8080/a b", "org,example:8080)/a%20b"),
        ("about:invalid", "about:invalid"),
        (None, "-"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_empty_table(spark, tmp_path):
    assert (
        build_capture_index(
            read_warc(write_warc(pages(spark, []), str(tmp_path)))
        ).collect()
        == []
    )
    assert not list(tmp_path.iterdir())
