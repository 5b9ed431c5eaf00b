"""Tests for benchmark decontamination against a brute-force n-gram search."""

import re

import numpy as np
import pyarrow as pa
import pytest

from heritally.llm import decontamination
from heritally.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from heritally.llm.texts import ALPHANUMERIC_MASK, Texts
from tests.llm.corpora import (
    collect_and_assert_preserved,
    documents,
    edge_case_rows,
    prose,
)
from tests.support import make_df

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = prose(1, 25)
ITEMS = [
    (2, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (3, "Short item, four words"),
    (3, "lonely"),
    (None, "nameless item"),
    (4, None),
    (5, "?!"),
    (6, prose(900, 80)),
]
ROWS = [
    (1, f"{prose(2, 30)} {QUESTION.upper().replace(' ', ' -- ')} {prose(3, 5)}"),
    (2, " ".join(QUESTION.split()[3:12])),
    (3, " ".join(QUESTION.split()[12:22])),
    (4, "a SHORT item (four words) and a lonely, nameless item"),
    (5, "short item"),
    (6, "four words lonely"),
    (7, "lonely"),
    *edge_case_rows(),
]


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_contamination(text):
    doc_words = words(text)
    hit_positions = set()
    hit_item_ids = set()
    for item_id, item_text in ITEMS:
        n = min(len(words(item_text)), 10)
        ngrams = {
            tuple(words(item_text)[start : start + n])
            for start in range(len(words(item_text)) - n + 1)
            if n
        }
        for start in range(len(doc_words) - n + 1):
            if tuple(doc_words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                hit_item_ids.add(item_id)
    return len(doc_words), len(hit_positions), sorted(map(str, hit_item_ids - {None}))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 600])
def test_hits_match_brute_force_with_one_or_multiple_broadcast_shards(
    spark, broadcast_bytes
):
    docs = documents(spark, ROWS).coalesce(1).sortWithinPartitions("doc_id")
    result_df = find_contamination(
        docs, make_df(spark, BENCHMARK_SCHEMA, ITEMS), broadcast_bytes=broadcast_bytes
    )
    for row in collect_and_assert_preserved(result_df, docs):
        assert (
            row["n_words"],
            row["n_hit"],
            row["hit_items"],
        ) == expected_contamination(row["text"])
        spans = [
            row["text"].encode()[span["start"] : span["end"]].decode()
            for span in row["hit_spans"]
        ]
        assert len(words(" ".join(spans))) == row["n_hit"]


def test_removes_contaminated_spans_or_drops_documents(spark):
    docs = documents(spark, [(1, f"Grüße: {QUESTION}. Bye"), (2, "clean"), (3, None)])
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, ITEMS)
    assert {
        row.doc_id: row.text
        for row in remove_contaminated_spans(docs, benchmark_df).collect()
    } == {
        1: "Grüße: . Bye",
        2: "clean",
        3: "",
    }
    assert sorted(drop_contaminated(docs, benchmark_df).collect()) == sorted(
        docs.where("doc_id > 1").collect()
    )


def test_hash_collision_is_not_a_hit():
    _, vocabulary, tables = decontamination._build_index(
        pa.table({"item_id": ["1"], "text": [b"red fox"]}), 10
    )
    index = decontamination._WindowIndex(*tables[2])
    texts = Texts([b"fox red fox"])
    colliding_hashes = np.repeat(index.hashes, 2)
    assert list(
        decontamination._verify_hash_matches(
            texts, texts.words(ALPHANUMERIC_MASK), vocabulary, index, colliding_hashes
        )[0]
    ) == [1]


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, ITEMS)
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, ROWS[:3]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert [row.n_hit for row in result_df.collect()] == [0, 0, 0]


def test_drop_contaminated_uses_single_pass_without_shuffle(spark):
    clean_df = drop_contaminated(
        make_df(spark, "doc_id long, text string", ROWS[:3]),
        make_df(spark, BENCHMARK_SCHEMA, ITEMS),
    )
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
