"""Tests for language identification on held-out texts, the FTRL optimiser and temperature calibration."""

import numpy as np
import pytest

from heritally.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from heritally.llm.language_id import (
    identify_language,
    filter_by_language_score,
    load_language_classifier,
    save_language_classifier,
    train_language_classifier,
)
from tests.llm.corpora import (
    SYLLABLES,
    collect_and_assert_preserved,
    documents,
    edge_case_rows,
    prose,
)
from tests.support import to_multiset

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    languages = ["en"] * 500 + ["de"] * 60 + ["uk"] * 15
    rows = [(n, prose(n, 40, lang), lang) for n, lang in enumerate(languages)]
    return train_language_classifier(
        documents(spark, rows + edge_case_rows()), max_examples=150
    )


def test_classifies_held_out_texts_regardless_of_existing_labels(spark, model):
    docs = documents(
        spark, [(n, prose(5000 + n, 12, LANGUAGES[n % 3]), "fr") for n in range(90)]
    )
    rows = collect_and_assert_preserved(identify_language(docs, model), docs)
    assert all(
        row["lang_pred"] == LANGUAGES[row["doc_id"] % 3] and 0.5 < row["score"] <= 1
        for row in rows
    )


def test_saved_model_round_trips_and_is_never_overwritten(spark, model, tmp_path):
    docs = documents(spark, edge_case_rows()[:-1])
    path = str(tmp_path / "languages.npz")
    save_language_classifier(model, path)
    with pytest.raises(FileExistsError):
        save_language_classifier(model, path)
    assert to_multiset(
        identify_language(docs, load_language_classifier(path))
    ) == to_multiset(identify_language(docs, model))


def test_prediction_uses_full_text(spark, model):
    docs = documents(spark, [(1, f"{prose(1, 3000, 'en')} {prose(2, 30_000, 'de')}")])
    assert identify_language(docs, model).first().lang_pred == "de"


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs = documents(spark, edge_case_rows())
    rows = collect_and_assert_preserved(identify_language(docs, model), docs)
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in LANGUAGES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        row["score"] >= 0.5 for row in rows
    )


def test_empty_training_set_predicts_undetermined(spark, model):
    untrained_model = train_language_classifier(documents(spark, []))
    assert identify_language(documents(spark, [(1, "text")]), untrained_model).first()[
        -2:
    ] == ("und", 0)
    assert identify_language(documents(spark, []), model).collect() == []


def test_filtering_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(
        spark, [(1, prose(1, 20)), (2, "中文"), (3, "404 !!!"), (4, ""), (5, None)]
    )
    assert sorted(
        row.doc_id
        for row in filter_by_language_score(
            docs, train_language_classifier(docs)
        ).collect()
    ) == [1, 2]


def test_l1_penalty_zeroes_noise_weights_and_keeps_signal():
    rng = np.random.default_rng(0)
    examples = [
        Example(np.array([n % 2, rng.integers(2, 400)]), np.array([1, 0.3]), n % 2)
        for n in range(300)
    ]
    sparse, dense = (Ftrl(l1=l1).fit(examples, 400, 2) for l1 in (0.5, 0))
    assert list(np.flatnonzero(sparse.any(axis=1))) == [0, 1] and list(
        sparse[:2].argmax(axis=1)
    ) == [0, 1]
    assert dense.any(axis=1).sum() > 100


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (3000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.12)
