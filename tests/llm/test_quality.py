"""Test repetition metrics against brute-force counts, and the quality filter against labelled documents."""

import random
import re
from collections import defaultdict

import pytest

from heritally.llm.quality import QualityRules, evaluate_quality
from heritally.llm.queries import read_table
from tests.llm.corpora import (
    collect_and_assert_preserved,
    documents,
    edge_case_rows,
    prose,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def expected_quality_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    word_chars = sum(map(len, words))
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_char_share": sum(
            map(len, re.findall(WORD_PATTERN, " ".join(duplicate_lines)))
        )
        / max(word_chars, 1),
    }

    def get_covered_positions(starts, n):
        return {i for start in starts for i in range(start, start + n)}

    def compute_char_share(starts, n):
        return sum(len(words[i]) for i in get_covered_positions(starts, n)) / max(
            word_chars, 1
        )

    for n in range(2, 11):
        starts_by_ngram = defaultdict(list)
        for i in range(len(words) - n + 1):
            starts_by_ngram[tuple(words[i : i + n])].append(i)
        repeated = [starts for starts in starts_by_ngram.values() if len(starts) > 1]
        if n == 3:
            metrics["n_repeat_words"] = len(
                get_covered_positions([i for starts in repeated for i in starts], n)
            )
        if n <= 4:
            metrics[f"top_{n}gram_share"] = max(
                (
                    (len(offsets), compute_char_share(offsets, n))
                    for offsets in repeated
                ),
                default=(0, 0),
            )[1]
        else:
            metrics[f"dup_{n}gram_share"] = compute_char_share(
                [i for starts in repeated for i in starts[1:]], n
            )
    return metrics | {
        "base_failed": len(words) < 50
        or 100 * metrics["n_repeat_words"] > 50 * len(words)
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "A ", "éé ", "#|\n", "\n"], (9, 1, 4, 1, 1), k=n))
        for n in range(150)
    ]
    docs = documents(spark, [*enumerate(repetitive_texts), *edge_case_rows()])
    for row in collect_and_assert_preserved(evaluate_quality(docs), docs):
        expected = expected_quality_metrics(row["text"] or "")
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert row["kept"] == (not row["failed_rules"]) and not (
            row["kept"] and row["base_failed"]
        )


def test_failed_rules_are_reported_by_name(spark):
    texts = {
        "clean": prose(1, 50),
        "n_words": prose(2, 49),
        "n_repeat_words": " ".join([prose(3, 30)] * 2),
        "n_symbols": prose(4, 60).replace(" ", " | "),
        "dup_line_share": "\n".join([prose(5, 200), "Menu", "Menu", "Menu"]),
        "dup_10gram_share": f"{prose(6, 30)} {prose(7, 150)} {prose(6, 30)}",
    }
    docs = documents(
        spark, [(n, text, None, name) for n, (name, text) in enumerate(texts.items())]
    )
    for row in evaluate_quality(docs).collect():
        assert row.kept if row.source == "clean" else row.source in row.failed_rules
    assert (
        evaluate_quality(docs, QualityRules(0, 100, 1.0, {}))
        .where("NOT kept")
        .isEmpty()
    )


def test_quality_filter_agrees_with_labels(spark, sample_dir):
    evaluated_df = evaluate_quality(read_table(spark, sample_dir, "documents")).where(
        "n_words >= 50"
    )
    rows = (
        evaluated_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
        .select("kept", "quality")
        .collect()
    )
    assert sum(kept == quality for kept, quality in rows) > 0.97 * len(rows)


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
