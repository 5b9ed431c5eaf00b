"""Test the array helpers shared by all corpus operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from heritally.llm.arrays import merge_intervals
from heritally.llm.corpus import Corpus
from heritally.llm.frames import count_slots
from heritally.llm.texts import ALPHANUMERIC_MASK, NON_SPACE_MASK, Texts, iter_chunks
from tests.llm.corpora import documents, sorted_distinct_documents, edge_case_rows
from tests.support import make_df

byte_texts = st.lists(
    st.text("aB1 \n\t\x00_é", max_size=40).map(str.encode), min_size=1, max_size=6
)


def extract_spans(texts, spans):
    return [
        texts.buffer[start:end]
        for start, end in zip(spans.starts, spans.ends, strict=True)
    ]


@settings(deadline=None, database=None)
@given(byte_texts)
def test_word_and_line_splitting_respects_text_boundaries(items):
    texts = Texts(items)
    for mask, pattern in (
        (NON_SPACE_MASK, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC_MASK, rb"[0-9A-Za-z\x80-\xff]+"),
    ):
        words = texts.words(mask)
        assert extract_spans(texts, words) == [
            word for item in items for word in re.findall(pattern, item)
        ]
        assert list(words.counts()) == [
            len(re.findall(pattern, item)) for item in items
        ]
    assert extract_spans(texts, texts.lines()) == [
        line for item in items for line in item.split(b"\n")
    ]


def test_hashes_depend_on_every_byte_and_ignore_span_position():
    lines = [b"a" * n for n in range(40)] + [b"\0" * n for n in range(1, 40)]
    lines += [b"a" * n + b"b" + b"a" * (300 - n) for n in range(301)]
    texts = Texts([b"\n".join(lines), b"\n".join(lines[::-1])])
    forward_hashes, reversed_hashes = np.split(texts.hashes(texts.lines()), 2)
    assert len(set(forward_hashes)) == len(lines)
    assert list(forward_hashes) == list(reversed_hashes[::-1])


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 8))))
def test_merge_intervals_returns_maximal_covered_ranges(intervals):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    covered = "".join(
        "x" if any(0 <= i - start < n for start, n in intervals) else " "
        for i in range(50)
    )
    assert list(zip(*merge_intervals(starts, starts + lengths), strict=True)) == [
        m.span() for m in re.finditer("x+", covered)
    ]


def test_chunking_preserves_whole_texts_in_order():
    items = [b"x" * n for n in (0, 5, 900, 0, 0, 30, 70, 2000)]
    chunks = list(iter_chunks(pa.array(items), 100))
    assert len(chunks) > 2
    assert [item for _, texts in chunks for item in texts.items] == items
    assert all(items[row_slice] == texts.items for row_slice, texts in chunks)


def test_count_slots_aggregates_across_partitions(spark):
    docs = documents(spark, [(n, "x" * (n % 7)) for n in range(2100)])
    counts = count_slots(docs, lambda texts: texts.lengths * 9000, 1 << 16)
    assert {int(slot): counts[slot] for slot in np.flatnonzero(counts)} == {
        n * 9000: 300 for n in range(7)
    }


def test_documents_are_numbered_in_sort_order_for_arbitrary_ids(spark):
    numbered = (
        Corpus.of(documents(spark, edge_case_rows())).texts.orderBy("doc").collect()
    )
    assert [tuple(row) for row in numbered] == [
        (n, text)
        for n, (_, text) in enumerate(sorted_distinct_documents(edge_case_rows()))
    ]

    string_id_df = make_df(
        spark, "doc_id string, text string", [("b", "second"), ("a", "first")]
    )
    assert [
        row.text for row in Corpus.of(string_id_df).texts.orderBy("doc").collect()
    ] == ["first", "second"]
