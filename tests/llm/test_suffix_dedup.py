"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from heritally.llm.suffix_dedup import (
    _partition_round_robin,
    dedup_substrings,
    drop_repeated_substrings,
)
from heritally.llm.suffix_index import SuffixIndex
from tests.llm.corpora import (
    collect_and_assert_preserved,
    documents,
    edited,
    sorted_distinct_documents,
    edge_case_rows,
    prose,
)
from tests.support import to_multiset


def removed_spans(docs, window_size):
    """Scan the documents in order and map each to its maximal byte spans covered by previously seen windows."""
    seen, spans = set(), {}
    for doc in docs:
        text = (doc[1] or "").encode()
        mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if text[i : i + window_size] in seen:
                mask[i : i + window_size] = b"x" * window_size
            seen.add(text[i : i + window_size])
        spans[doc] = [match.span() for match in re.finditer(b"x+", mask)]
    return spans


def without(text, spans):
    remaining = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del remaining[start:end]
    return bytes(remaining)


def test_index_finds_all_repeats_and_keeps_levels_sorted_and_compacted():
    rng = random.Random(0)
    index = SuffixIndex(9)
    seen = set()
    for _ in range(60):
        text = bytes(rng.choices(b"\0a\xff", k=rng.randint(9, 700)))
        expected = []
        for i in range(len(text) - 8):
            expected.append(text[i : i + 9] in seen)
            seen.add(text[i : i + 9])
        assert index.add(text, np.arange(len(text) - 8)).tolist() == expected

    prefixes_by_level = [
        [bytes(level.text[i : i + 9]) for i in level.suffixes] for level in index.levels
    ]
    assert all(prefixes == sorted(prefixes) for prefixes in prefixes_by_level)
    assert sorted(
        prefix for prefixes in prefixes_by_level for prefix in prefixes
    ) == sorted(seen)
    size_classes = [len(prefixes).bit_length() for prefixes in prefixes_by_level]
    assert size_classes == sorted(set(size_classes), reverse=True)


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (100, {}),
        (100, {"shard_windows": 3000, "batch_windows": 200, "hot_fragments": 5}),
        (13, {"hot_fragments": 20}),
    ],
)
def test_removed_bytes_match_brute_force(spark, length, options):
    rng, passage = random.Random(0), prose(1, 300)
    texts = [
        f"<{n}>{passage[40 * n : 40 * n + size]}</{n}>"
        for n, size in enumerate((99, 100, 101, 250) * 8)
    ]
    texts += [
        passage,
        *(edited(passage, n, 4) for n in range(8)),
        *[prose(2, 30, "uk")] * 3,
    ]
    texts += [
        f"{prose(10 + n, 9)} {prose(3, 11)} {prose(50 + n, 9)}" for n in range(40)
    ]
    texts += [
        "b" * 100,
        "c" * 101,
        "abc" * 34 + "a",
        "xy" * 6000,
        (prose(4, 6) + " ") * 5,
    ]
    texts += ["".join(rng.choices("ab", (30, 1), k=400)) for _ in range(10)]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *(() if options else edge_case_rows())]
    expected = removed_spans(sorted_distinct_documents(rows), length)

    docs = documents(spark, rows)
    for row in collect_and_assert_preserved(
        dedup_substrings(docs, min_bytes=length, **options), docs
    ):
        spans = expected[row["doc_id"], row["text"]]
        assert [(span["start"], span["end"]) for span in row["removed_spans"]] == spans
        assert row["kept_bytes"] == without(row["text"], spans)
        assert (
            row["n_bytes"]
            == len((row["text"] or "").encode())
            == row["n_removed"] + len(row["kept_bytes"])
        )


@pytest.mark.parametrize(("shards", "loads"), [(3, [1] * 3), (40, [5] * 8)])
def test_shards_are_balanced_across_partitions(spark, shards, loads):
    partitioned_df = _partition_round_robin(spark.range(shards).toDF("shard"), shards)
    assert (
        list(to_multiset(partitioned_df.select(spark_partition_id())).values()) == loads
    )


def test_splitting_multibyte_character_leaves_valid_utf8(spark):
    passage = prose(1, 30)
    deduped_df = drop_repeated_substrings(
        documents(spark, [(1, f"A{passage}ä"), (2, f"B{passage}ö!")])
    )
    assert [row.text for row in deduped_df.orderBy("doc_id").collect()] == [
        f"A{passage}ä",
        "B!",
    ]


def test_empty_table(spark):
    assert dedup_substrings(documents(spark, [])).collect() == []
