"""Test the built-in corpus reports on the sample tables against reference SQL or expected properties."""

import html
import re

import pytest

from heritally.llm import queries
from tests.support import to_multiset, run_sql

REPORTS = {
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
    queries.repetition_quality: queries.REPETITION_COUNTS_SQL,
    queries.language_model_scores: queries.UNIGRAM_SCORES_SQL,
    queries.archived_captures: queries.PAYLOAD_REVISITS_SQL,
    queries.near_duplicate_components: queries.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.repeated_substrings: queries.REPEATED_SUBSTRINGS_SQL,
}


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_sql(spark, sample_dir, report):
    expected = run_sql(sample_dir, REPORTS[report])
    assert to_multiset(
        report(spark, sample_dir).select(*expected.columns)
    ) == to_multiset(expected.fetchall())


def test_source_mix_matches_corpus_size_and_approximates_source_targets(
    spark, sample_dir
):
    mix = queries.source_mix(spark, sample_dir).toPandas()
    sources = mix.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max"), longest=("size", "max")
    )
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources.longest / 2).all()


def test_page_main_texts_match_article_content(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = run_sql(sample_dir, "FROM pages").fetchall()
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert to_multiset(queries.page_main_texts(spark, sample_dir)) == to_multiset(
        expected
    )


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).where("held_out")
    held_out = predictions_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    ).toPandas()
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert accuracy > 0.98 and held_out.score.mean() == pytest.approx(
        accuracy, abs=0.04
    )


def test_line_dedup_keeps_each_long_line_in_exactly_one_document(spark, sample_dir):
    def count_long_lines(rows):
        return to_multiset(
            (line,)
            for (text,) in rows
            for line in {*map(str.strip, text.split("\n"))}
            if len(line) >= 20
        )

    before = count_long_lines(
        run_sql(sample_dir, "SELECT text FROM documents").fetchall()
    )
    after = count_long_lines(
        queries.deduplicated_lines(spark, sample_dir).select("text").collect()
    )
    assert after == dict.fromkeys(before, 1)
