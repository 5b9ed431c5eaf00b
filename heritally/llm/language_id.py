"""Language identification using logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled texts. The weights are fitted on a bounded sample,
and the model, whose size does not depend on the corpus, is applied during the scan.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    lit,
    pmod,
    struct,
    xxhash64,
)

from heritally.llm.arrays import to_list_array, row_sums, find_run_offsets
from heritally.llm.files import load_arrays, save_arrays
from heritally.llm.frames import (
    Columns,
    count_slots,
    map_batches,
    apply_text_udf,
    with_struct_fields,
)
from heritally.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from heritally.llm.texts import Texts

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_CALIBRATION_STRIDE = 5
_SAMPLE_KEY_RANGE = 1 << 40
_LETTER_PATTERN = r"\p{L}"
# An odd number near 2**32 divided by the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained model. ``weights`` has rows only for the ``features`` that remain nonzero after L1 regularization."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float


def train_language_classifier(
    docs: DataFrame, *, max_examples: int = 4000, optimizer: Ftrl | None = None
) -> LanguageClassifier:
    """Train a classifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    The weights and the temperature are fitted on at most ``max_examples`` whole texts, sampled by hash and
    balanced across languages as far as the data allows. Every fifth example of each language is held out
    for calibration. Duplicate texts count as one example. If no row is usable, the model has no languages.
    """
    has_letter = col("text").rlike(_LETTER_PATTERN)
    labelled = docs.where(col("lang").isNotNull() & has_letter).select(
        col("lang").cast("string"), "text"
    )
    keyed_docs = labelled.withColumn(
        "lot", pmod(xxhash64("text", "lang"), _SAMPLE_KEY_RANGE) / _SAMPLE_KEY_RANGE
    )
    language_counts = dict(
        keyed_docs.groupBy("lang").agg(count_distinct("lot")).take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(language_counts)

    doc_frequencies = count_slots(
        labelled, lambda texts: _term_counts(texts)[1], _FEATURES
    ).astype(np.float32)
    # Feature 0 represents word separators. It occurs in every text, so its frequency is the document count.
    idf = 1 + np.log((1 + doc_frequencies[0]) / (1 + doc_frequencies))
    idf[0] = 0
    if not languages:
        return LanguageClassifier(
            [], idf, np.zeros(0, np.int64), np.zeros((0, 0), np.float32), 1.0
        )

    fit = partial(_fit, languages, optimizer or Ftrl())
    schema = "features binary, weights binary, temperature double"
    [(features, weights, temperature)] = map_batches(
        _sample_per_language(keyed_docs, language_counts, idf, max_examples),
        fit,
        schema,
    ).collect()
    weights = np.frombuffer(weights, np.float32).reshape(-1, len(languages))
    return LanguageClassifier(
        languages, idf, np.frombuffer(features, np.int64), weights, temperature
    )


def save_language_classifier(model: LanguageClassifier, file: str) -> None:
    """Save the model to a new file that ``load_language_classifier`` can read."""
    save_arrays(file, vars(model))


def load_language_classifier(file: str) -> LanguageClassifier:
    """Load a saved model, so that a classifier trained on one corpus can be applied to an unlabelled one."""
    arrays = load_arrays(file)
    return LanguageClassifier(
        **arrays
        | {name: arrays[name].tolist() for name in ("languages", "temperature")}
    )


def identify_language(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred``, the most probable language of the text, and its calibrated probability ``score``.

    Only ``text`` is read. Texts that are null or contain no letters get ``und`` and a score of 0, as do all
    texts if the model has no languages. Ties go to the language that sorts first.
    """
    feature_to_row = np.zeros(_FEATURES, np.int32)
    feature_to_row[model.features] = 1 + np.arange(len(model.features))
    scaled_weights = np.zeros(
        (1 + len(model.features), max(len(model.languages), 1)), np.float32
    )
    scaled_weights[1:, : len(model.languages)] = model.weights / model.temperature
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.idf, feature_to_row, scaled_weights)
    )

    def predict(texts: Texts) -> Columns:
        languages, idf, row_indices, weights = broadcast_model.value
        offsets, features, values = _tf_idf(texts, idf)
        probabilities = softmax(
            row_sums(weights[row_indices[features]] * values[:, None], offsets)
        )
        is_classifiable = (row_sums(values, offsets) > 0) & bool(languages)
        predicted_labels = np.where(
            is_classifiable, probabilities.argmax(axis=1), len(languages)
        )
        return {
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(predicted_labels),
            "score": probabilities.max(1) * is_classifiable,
        }

    return with_struct_fields(
        docs, apply_text_udf(predict, "lang_pred string, score double")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageClassifier, *, min_score: float = 0.5
) -> DataFrame:
    """Return the unchanged rows for which ``identify_language`` predicts a language with at least ``min_score``.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(col("text").rlike(_LETTER_PATTERN))
    predictions = identify_language(
        docs.select(struct("*").alias("row"), "text"), model
    )
    return predictions.where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _sample_per_language(
    keyed_docs: DataFrame,
    language_counts: dict[str, int],
    idf: np.ndarray,
    max_examples: int,
) -> DataFrame:
    """Return a stratified sample of TF-IDF vectors in a single partition.

    Selects the lowest sampling keys (``lot``) per language. A key times its language's count approximates its rank.
    """
    broadcast_idf = keyed_docs.sparkSession.sparkContext.broadcast(idf)

    def vectorize(texts: Texts) -> Columns:
        offsets, features, values = _tf_idf(texts, broadcast_idf.value)
        return {
            "features": to_list_array(offsets, features),
            "values": to_list_array(offsets, values),
        }

    language_count = create_map(
        *(lit(item) for entry in language_counts.items() for item in entry)
    )[col("lang")]
    sampled_docs = keyed_docs.withColumn("rank", col("lot") * language_count).where(
        col("rank") < max_examples / len(language_counts)
    )
    vectors = with_struct_fields(
        sampled_docs.distinct(),
        apply_text_udf(vectorize, "features array<int>, values array<float>"),
    )
    return (
        vectors.select("rank", "lang", "features", "values")
        .orderBy("rank", "lang")
        .limit(max_examples)
        .coalesce(1)
    )


def _fit(
    languages: list[str], optimizer: Ftrl, sample: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Fit and calibrate the model, yielding its nonzero ``features``, their ``weights`` and the ``temperature``."""
    training = []
    calibration = []
    label_counts = [0] * len(languages)
    for batch in sample:
        for _, language, features, values in zip(*batch.columns, strict=True):
            label = languages.index(language.as_py())
            label_counts[label] += 1
            example = Example(
                features.values.to_numpy(), values.values.to_numpy(), label
            )
            (
                training if label_counts[label] % _CALIBRATION_STRIDE else calibration
            ).append(example)
    weights = optimizer.fit(training, _FEATURES, len(languages))
    logits = np.array(
        [example.values @ weights[example.features] for example in calibration]
    )
    temperature = fit_temperature(
        logits, np.array([example.label for example in calibration])
    )
    nonzero_features = np.flatnonzero(weights.any(axis=1))
    yield {
        "features": [nonzero_features.tobytes()],
        "weights": [weights[nonzero_features].tobytes()],
        "temperature": [temperature],
    }


def _tf_idf(texts: Texts, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets, features and values of L2-normalized TF-IDF vectors with sublinear term frequencies.

    Texts without letters get a zero vector.
    """
    offsets, features, counts = _term_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(row_sums(values**2, offsets)).clip(1e-9).astype(np.float32)
    return offsets, features, values / np.repeat(norms, np.diff(offsets))


def _term_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets, features and counts of each text's hashed lowercase n-grams. Non-letters act as separators."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    padded = [padding + item.decode(errors="replace").lower() for item in texts.items]
    code_points = np.frombuffer(
        ("".join(padded) + padding).encode("utf-32-le"), np.uint32
    )
    alphabet = np.arange(code_points.max() + 1, dtype=np.uint32)
    letters = (alphabet * np.strings.isalpha(alphabet.view("U1"))).take(code_points)

    key_type = np.promote_types(np.uint32, np.min_scalar_type(len(texts) * _FEATURES))
    text_base_keys = np.arange(len(texts) + 1, dtype=key_type) << _FEATURE_BITS
    char_base_keys = np.repeat(text_base_keys[:-1], [len(text) for text in padded])
    keys = np.empty((_MAX_NGRAM_LENGTH, len(char_base_keys)), key_type)
    ngram_hashes = np.zeros(len(char_base_keys), np.uint32)
    for n in range(_MAX_NGRAM_LENGTH):
        ngram_hashes ^= ngram_hashes >> 15
        ngram_hashes += letters[n : n + len(char_base_keys)]
        ngram_hashes *= _HASH_MULTIPLIER
        np.bitwise_or(char_base_keys, ngram_hashes >> (32 - _FEATURE_BITS), out=keys[n])
    keys = keys.ravel()
    keys.sort()
    run_offsets = find_run_offsets(keys)
    distinct_keys = keys[run_offsets[:-1]]
    return (
        np.searchsorted(distinct_keys, text_base_keys),
        (distinct_keys % _FEATURES).astype(np.int64),
        np.diff(run_offsets),
    )
