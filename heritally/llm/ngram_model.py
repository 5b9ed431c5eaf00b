"""Train and score with an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Training first counts words and assigns their IDs, then counts the highest-order n-grams. Each lower order
derives its continuation counts and context statistics from the order above. All aggregations are sums
over uniformly hashed keys, so frequent words and contexts do not cause data skew.
No n-grams are pruned. Each order is stored in a ``HashTable``, which scoring tasks memory-map.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from heritally import folders
from heritally.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    narrowed,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from heritally.llm.count_blocks import (
    BLOCK_SCHEMA,
    reduce_shards,
    sum_by_key,
    encode_blocks,
)
from heritally.llm.files import load_arrays, save_arrays
from heritally.llm.frames import (
    Columns,
    map_batches,
    stage,
    apply_text_udf,
    encode_utf8,
    with_struct_fields,
)
from heritally.llm.hash_tables import HashTable
from heritally.llm.texts import Texts, iter_chunks
from heritally.scratch import release, scratch_path

# Table lookups return 0 for missing keys, so word ID 0 represents out-of-vocabulary words.
_BEGIN, _FIRST_WORD = 1, 2
_END_OF_TEXT_HASH = GOLDEN_RATIO_64
_CHUNK_BYTES = 4 << 20
_SCORE_CHUNK_BYTES = 2 << 20
_METADATA_FILE = "figures.npz"

# Row layout: the n-gram's count, then its context statistics: the total count of following words, and the
# number of words that follow it 1, 2 and 3+ times. The highest order stores only the n-gram's count.
_ROW_WIDTH = 5
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramModel:
    """The storage location and global statistics of a trained model.

    Attributes:
        tokens: The number of training tokens, including one end-of-text token per text.
        types: The number of distinct training tokens.
        discounts: The discounts for counts of 1, 2 and 3+, per order.
        root: The context statistics of the empty context, laid out as in an n-gram row.
    """

    folder: str
    order: int
    shards: int
    tokens: int = 0
    types: int = 0
    discounts: tuple[tuple[float, ...], ...] = ()
    root: tuple[int, ...] = ()

    def vocabulary(self) -> HashTable:
        """Return the table of word IDs and counts. Frequent words have low IDs."""
        return HashTable(f"{self.folder}/vocabulary", self.shards, 2, exact=True)

    def grams(self, n: int) -> HashTable:
        """Return the n-gram table for order ``n``."""
        return HashTable(
            f"{self.folder}/{n}-grams",
            self.shards,
            1 if n == self.order else _ROW_WIDTH,
        )


def train_ngram_model(
    docs: DataFrame,
    *,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 6 << 20,
) -> NgramModel:
    """Count the n-grams of all texts, and store the model in a new ``folder`` or in scratch space.

    Texts are lowercased (A to Z only), split on ASCII whitespace and terminated with an end-of-text token.
    A null or empty text has only that token, and duplicate rows are all counted. A model trained on an
    empty DataFrame assigns probability 1 to every text.

    One shard is created per ``shard_bytes`` of text. Increase it for larger corpora as far as task memory
    allows, because counting and scoring access every shard for every few megabytes of text.
    """
    spark = docs.sparkSession
    texts = docs.select(encode_utf8().alias("text"))
    if order < 1:
        raise ValueError("order must be positive")
    if folder and folders.glob_paths(spark, folder):
        raise FileExistsError(folder)
    total_bytes = texts.agg(F.sum(length("text") + 2)).first()[0] or 1
    model = NgramModel(
        folder or scratch_path(spark, "model"),
        order,
        math.ceil(total_bytes / shard_bytes),
    )

    word_counts = map_batches(texts, partial(_count_words, model), BLOCK_SCHEMA)
    stats = reduce_shards(
        word_counts,
        model.shards,
        2,
        partial(_assign_word_ids, model),
        "tokens long, types long",
    )
    tokens, types = _collect_and_clean_up(
        stats.agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types"))
    )[0]

    blocks = map_batches(texts, partial(_count_ngrams, model), BLOCK_SCHEMA)
    for n in range(order, 0, -1):
        blocks = reduce_shards(
            blocks,
            model.shards,
            n + model.grams(n).width,
            partial(_write_ngram_shard, model, n),
        )
    _collect_and_clean_up(blocks)

    count_of_counts = map_batches(
        spark.range(model.shards),
        partial(_compute_count_of_counts, model),
        "n int, count int, grams long, total long",
    )
    grams, totals = np.zeros((2, order + 1, 6), np.int64)
    for n, count, *sums in (
        count_of_counts.groupBy("n", "count").sum("grams", "total").collect()
    ):
        grams[n, count], totals[n, count] = sums
    root = tuple(
        map(int, (totals[1].sum(), grams[1, 1], grams[1, 2], grams[1, 3:].sum()))
    )
    metadata = {
        "tokens": tokens,
        "types": types,
        "discounts": tuple(map(_estimate_discounts, grams[1:].tolist())),
        "root": root,
    }
    if folder:
        save_arrays(
            f"{folder}/{_METADATA_FILE}",
            metadata | {"order": order, "shards": model.shards},
        )
    return replace(model, **metadata)


def load_ngram_model(folder: str) -> NgramModel:
    """Load a model saved by ``train_ngram_model``. The folder may have been moved since training.

    Metadata is written last, so loading the output of an interrupted run raises ``FileNotFoundError``.
    """
    metadata = {
        name: values.tolist()
        for name, values in load_arrays(f"{folder}/{_METADATA_FILE}").items()
    }
    discounts = tuple(map(tuple, metadata.pop("discounts")))
    root = tuple(metadata.pop("root"))
    return NgramModel(folder, **metadata, discounts=discounts, root=root)


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (seen in training), ``unigram_score``, ``score`` and ``perplexity``.

    ``score`` is the log10 probability of the text, including its end-of-text token. ``unigram_score`` is the
    same under a unigram baseline with add-0.5 smoothing. Both treat all out-of-vocabulary words as one
    type. A null or empty text is scored as a single end-of-text token.
    """
    vocabulary = model.vocabulary()
    tables = [model.grams(n) for n in range(1, model.order + 1)]

    def score_chunk(texts: Texts) -> Columns:
        sequence, positions, bounds, counts = _encode(texts, vocabulary, model.order)
        probs = np.full(len(positions), 1 / (model.types + 1))
        contexts = np.array([model.root])
        for n, (table, discounts) in enumerate(
            zip(tables, model.discounts, strict=True), 1
        ):
            rows = table.get(
                _ngram_keys(
                    [
                        sequence[offset : len(sequence) - n + 1 + offset]
                        for offset in range(n)
                    ]
                )
            )
            count = rows[positions - n + 1, 0]
            total = contexts[:, 0]
            discounted_count = count - np.take((0, *discounts), count, mode="clip")
            backoff_mass = contexts[:, 1:] @ np.array(discounts)
            probs = np.where(
                total > 0,
                (discounted_count + backoff_mass * probs) / np.maximum(total, 1),
                probs,
            )
            contexts = rows[positions - n, 1:]
        scores = row_sums(np.log10(probs), bounds)
        return {
            "n_tokens": np.diff(bounds),
            "n_known": row_sums(counts > 0, bounds),
            "unigram_score": row_sums(
                np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.types + 1))),
                bounds,
            ),
            "score": scores,
            "perplexity": 10 ** (-scores / np.diff(bounds)),
        }

    schema = "n_tokens long, n_known long, unigram_score double, score double, perplexity double"
    return with_struct_fields(
        docs, apply_text_udf(score_chunk, schema, chunk_bytes=_SCORE_CHUNK_BYTES)
    )


def _collect_and_clean_up(df: DataFrame) -> list:
    """Collect the small result of a job that writes tables, and release its shuffle data immediately."""
    staged = stage(df)
    rows = staged.collect()
    release(staged)
    return rows


def _token_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens, including end-of-text tokens, and each text's bounds."""
    texts = texts.lowered()
    words = texts.words()
    return np.insert(
        mix64(texts.hashes(words)), words.bounds[1:], _END_OF_TEXT_HASH
    ), lengths_to_offsets(words.counts() + 1)


def _encode(texts: Texts, vocabulary: HashTable, order: int) -> tuple[np.ndarray, ...]:
    """Return word IDs with ``order - 1`` start tokens before each text, plus token positions, bounds and counts."""
    hashes, bounds = _token_hashes(texts)
    word_ids, counts = vocabulary.get(hashes).T
    positions = concat_ranges(
        bounds[:-1] + (order - 1) * np.arange(1, len(bounds)), np.diff(bounds)
    )
    sequence = np.full(positions[-1] + 1, _BEGIN)
    sequence[positions] = word_ids
    return narrowed(sequence), positions, bounds, counts


def _ngram_keys(words: list[np.ndarray]) -> np.ndarray:
    keys = np.zeros(len(words[0]), np.uint64)
    for word_ids in words:
        keys += GOLDEN_RATIO_64
        keys += word_ids
        keys = mix64(keys)
    return keys


def _count_words(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        hashes = np.concatenate(
            [_token_hashes(texts)[0] for _, texts in iter_chunks(batch[0])]
        )
        hashes, counts = np.unique(hashes, return_counts=True)
        yield encode_blocks(model.vocabulary().shard_of(hashes), [hashes, counts])


def _assign_word_ids(
    model: NgramModel, shard: int, records: list[np.ndarray]
) -> Iterator[Columns]:
    hashes, _, (counts,) = sum_by_key(records[0].astype(np.uint64), [], records[1:])
    by_count = np.argsort(counts, kind="stable")[::-1]
    word_ids = _FIRST_WORD + shard + model.shards * np.arange(len(hashes))
    model.vocabulary().write(
        shard,
        hashes[by_count],
        np.column_stack((word_ids, counts[by_count].astype(np.int64))),
    )
    yield {"tokens": [int(counts.sum())], "types": [len(hashes)]}


def _count_ngrams(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    vocabulary = model.vocabulary()
    for batch in batches:
        for _, texts in iter_chunks(batch[0], _CHUNK_BYTES):
            sequence, positions, _, _ = _encode(texts, vocabulary, model.order)
            words = [sequence[positions - lag] for lag in reversed(range(model.order))]
            yield _combine_into_blocks(
                model, words, [np.ones(len(positions), np.uint8)]
            )


def _write_ngram_shard(
    model: NgramModel, n: int, shard: int, records: list[np.ndarray]
) -> Iterator[Columns]:
    """Write one shard of order ``n``, and yield its suffix and context counts for the next lower order."""
    keys, words, stats = sum_by_key(_ngram_keys(records[:n]), records[:n], records[n:])
    model.grams(n).write(shard, keys, np.column_stack(stats))
    if n > 1:
        count = stats[0]
        seen = np.minimum(count, 1)
        zeros = np.zeros(len(count), np.uint8)
        # N-grams at the start of a text have no preceding word, so they use raw rather than continuation counts.
        yield _combine_into_blocks(
            model, words[1:], [np.where(words[1] == _BEGIN, count, seen), *[zeros] * 4]
        )
        count_buckets = [
            flags.view(np.uint8) for flags in (count == 1, count == 2, count > 2)
        ]
        yield _combine_into_blocks(model, words[:-1], [zeros, count, *count_buckets])


def _combine_into_blocks(
    model: NgramModel, words: list[np.ndarray], stats: list[np.ndarray]
) -> Columns:
    keys, words, stats = sum_by_key(_ngram_keys(words), words, stats)
    return encode_blocks(model.grams(len(words)).shard_of(keys), [*words, *stats])


def _compute_count_of_counts(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the number of n-grams and their summed counts by order and count. Counts of 5+ share one bucket."""
    for shard in (shard for batch in batches for shard in batch[0].to_pylist()):
        for n in range(1, model.order + 1):
            rows, grams = model.grams(n).rows(shard)
            yield {
                "n": [n] * len(rows),
                "count": rows[:, 0].clip(max=5),
                "grams": grams,
                "total": rows[:, 0] * grams,
            }


def _estimate_discounts(grams: list[int]) -> tuple[float, ...]:
    """Estimate the three discounts for one order from its count-of-counts."""
    if not all(grams[1:4]):
        return _FALLBACK_DISCOUNTS
    scale = grams[1] / (grams[1] + 2 * grams[2])
    discounts = tuple(
        count - (count + 1) * scale * grams[count + 1] / grams[count]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS
