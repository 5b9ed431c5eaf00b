"""Tests for patience diff alignment, and for line deduplication against a single-pass reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from heritally.llm.line_dedup import dedup_lines
from heritally.llm.patience import MatchingBlock, align, find_matching_blocks
from tests.llm.corpora import (
    collect_and_assert_preserved,
    documents,
    sorted_distinct_documents,
    edge_case_rows,
    prose,
)


def test_unique_lines_anchor_the_alignment():
    assert align("x}a}b}y", "a}c}b}") == {2: 0, 3: 1, 4: 4, 5: 5}
    assert find_matching_blocks("def}abc}", "abc}def}") == [
        MatchingBlock(0, 4, 4),
        MatchingBlock(4, 0, 3),
        MatchingBlock(7, 7, 1),
    ]


@settings(deadline=None, database=None)
@given(st.text("abcdefg", max_size=25), st.text("cdefghi", max_size=25))
def test_blocks_are_equal_on_both_sides_and_cover_every_shared_line(later, earlier):
    earlier_indices = [j for _, j in sorted(align(later, earlier).items())]
    assert earlier_indices == sorted(set(earlier_indices))
    blocks = find_matching_blocks(later, earlier)
    assert all(later[i : i + n] == earlier[j : j + n] for i, j, n in blocks)
    covered_indices = [index for i, _, n in blocks for index in range(i, i + n)]
    assert covered_indices == [i for i, line in enumerate(later) if line in earlier]


@pytest.mark.parametrize("max_rare_documents", [3, 1000])
def test_keeps_long_lines_only_in_first_document_regardless_of_frequency(
    spark, max_rare_documents
):
    rng = random.Random(0)
    line_pool = [prose(n, 8) for n in range(300)]
    rows = [
        (n, "\n".join([*rng.choices(line_pool, k=rng.randint(1, 9)), line_pool[0]]))
        for n in range(120)
    ]
    rows += [(n, rows[5][1]) for n in range(200, 260)] + edge_case_rows()
    seen, expected = set(), {}
    for doc_id, text in sorted_distinct_documents(rows):
        lines = (text or "").split("\n")
        expected[doc_id, text] = text and "\n".join(
            line for line in lines if line not in seen
        )
        seen.update(line for line in lines if len(line) >= 20)

    docs = documents(spark, rows).withColumn("before", col("text"))
    for row in collect_and_assert_preserved(
        dedup_lines(docs, max_rare_documents=max_rare_documents), docs
    ):
        assert row["text"] == expected[row["doc_id"], row["before"]]
        assert row["n_lines"] == (
            len(row["before"].split("\n")) if row["before"] else 0
        )
        assert row["n_removed_lines"] == len(row["removed_lines"])


def test_removes_short_lines_only_within_aligned_block(spark):
    first = prose(1, 10)
    second = prose(2, 10)
    unshared = prose(3, 10)
    texts = [
        f"{first}\nYes.\n\n{second}\n}}",
        f"New\n  {first}\r\nYes.\n\n{second}\nEnd",
        f"{unshared}\nYes.\n{unshared}\n}}",
    ]
    deduped_df = (
        dedup_lines(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select("text", "removed_lines")
    )
    assert [tuple(row) for row in deduped_df.collect()] == [
        (texts[0], []),
        ("New\nEnd", [1, 2, 3, 4]),
        (texts[2], []),
    ]


def test_removes_duplicate_passages_across_section_boundaries(spark):
    passages = [
        "\n".join(f"{passage_no}:{line_no}" for line_no in range(7))
        for passage_no in range(600)
    ]
    texts = [*passages[::2], "\n".join(passages), *passages[1::2]]
    deduped_df = dedup_lines(documents(spark, enumerate(texts))).orderBy("doc_id")
    assert [row.text for row in deduped_df.collect()] == [
        *passages[::2],
        "\n".join(passages[1::2]),
        *[""] * 300,
    ]


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
