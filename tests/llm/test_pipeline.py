"""Test the corpus pipeline on a table with an injected defect for each stage."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    documents,
    edited,
    edge_case_rows,
    prose,
)
from tests.support import make_arrow_table, to_multiset

QUESTION, BANNER = prose(500, 20), prose(501, 12)
CLEAN_DOCS = {n: prose(n, 120, "de" if n % 2 else "en") for n in range(60)}
INJECTED_DOCS = {
    100: f"{prose(100, 80)}\n{BANNER}",
    101: f"{BANNER}\n{prose(101, 80)}",
    102: CLEAN_DOCS[0],
    103: edited(CLEAN_DOCS[2], 0, 1),
    104: f"{prose(104, 50)} {QUESTION} {prose(105, 50)}",
    105: "404 !!!",
}


@pytest.fixture
def tables_of(spark, tmp_path):
    def write_tables(rows):
        documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        benchmark = make_arrow_table(
            StructType.fromDDL("item_id long, text string"),
            [(1, QUESTION), (None, None)],
        )
        pq.write_table(benchmark, tmp_path / "benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_injected_defect_and_keeps_clean_documents(
    spark, tables_of, monkeypatch
):
    results = []

    def record_stage(df, original_stage=corpus_pipeline.stage):
        staged_df = original_stage(df)
        results.append(staged_df.toArrow().to_pylist())
        return staged_df

    monkeypatch.setattr(corpus_pipeline, "stage", record_stage)
    rows = [
        (n, text, "de" if n % 2 else "en", "ab"[n % 2], len(text))
        for n, text in CLEAN_DOCS.items()
    ]
    rows += [(n, text, "en", "a", len(text)) for n, text in INJECTED_DOCS.items()]
    mix_df = corpus_pipeline.run(spark, tables_of(rows + edge_case_rows()))

    columns = documents(spark, []).columns
    assert [list(result[0]) for result in results] == [columns] * 4 + [
        [*columns, "copy_no"]
    ]
    assert all(
        row[name] == name
        for result in results
        for row in result
        for name in COLLIDING_COLUMNS
    )
    stage_texts = [{row["doc_id"]: row["text"] for row in result} for result in results]
    dropped_ids = [sorted(INJECTED_DOCS.keys() - texts) for texts in stage_texts[:4]]
    assert dropped_ids == [[105], [102, 105], [102, 103, 105], [102, 103, 104, 105]]
    assert all(CLEAN_DOCS.items() <= texts.items() for texts in stage_texts[:4])
    assert not {9001, 9002, 9003, 9005} & stage_texts[0].keys()
    assert [sum(row["doc_id"] == 9007 for row in result) for result in results[:3]] == [
        2,
        2,
        1,
    ]
    assert (stage_texts[1][100], stage_texts[1][101]) == (
        INJECTED_DOCS[100],
        prose(101, 80),
    )
    assert all(
        row["n_chars"] == len(row["text"])
        for row in results[1]
        if row["doc_id"] in INJECTED_DOCS
    )
    assert stage_texts[4].keys() <= stage_texts[3].keys() and mix_df.count() == len(
        results[4]
    )
    assert {row["copy_no"] for row in results[4] if row["source"] == "b"} == {1, 2, 3}


@pytest.mark.parametrize("name", ["line_dedup", "decontamination"])
def test_downstream_stage_preserves_null_and_blank_texts(spark, tables_of, name):
    docs = documents(spark, edge_case_rows())
    is_blank = r"text IS NULL OR NOT text RLIKE r'\S'"
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, tables_of([]))
    assert result.dtypes == docs.dtypes
    assert (
        to_multiset(result.where(is_blank)) == to_multiset(docs.where(is_blank))
        and docs.where(is_blank).count() == 4
    )


def test_empty_table(spark, tables_of):
    assert corpus_pipeline.run(spark, tables_of([])).collect() == []
