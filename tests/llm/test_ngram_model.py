"""Test the n-gram model against a pure-Python Kneser-Ney reference, and its storage with round trips."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from heritally.llm import count_blocks, files
from heritally.llm.hash_tables import HashTable
from heritally.llm.ngram_model import load_ngram_model, score_texts, train_ngram_model
from tests.llm.corpora import collect_and_assert_preserved, documents, edge_case_rows
from tests.support import to_multiset

BEGIN, END = "<s>", "</s>"
FALLBACK_DISCOUNTS = (0.5, 1, 1.5)


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


class KneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokens(text))
        counts = {order: Counter(ngram for text in texts for ngram in self.grams(text))}
        for n in range(order - 1, 0, -1):
            counts[n] = Counter()
            for ngram, count in counts[n + 1].items():
                counts[n][ngram[1:]] += count if ngram[1] == BEGIN else 1
        self.kept = Counter()
        self.total = Counter()
        self.freed = defaultdict(float)
        for ngram_counts in counts.values():
            count_of_counts = Counter(ngram_counts.values())
            scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            discounts = [
                k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            for ngram, count in ngram_counts.items():
                discount = (discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS)[
                    min(count, 3) - 1
                ]
                self.kept[ngram] = count - discount
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += discount

    def grams(self, text):
        padded = [BEGIN] * (self.order - 1) + tokens(text)
        return [
            tuple(padded[i : i + self.order])
            for i in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        total = self.total[ngram[:-1]]
        return (
            (self.kept[ngram] + self.freed[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )


def zipf_texts(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(0, 80)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(3, 100_000), (4, 1 << 20), (1, 1 << 20)]
)
def test_scores_match_reference_model(spark, order, shard_bytes):
    rows = [
        *enumerate(zipf_texts(0, 500)),
        *edge_case_rows()[:-1],
        (1, " ".join(zipf_texts(2, 3000 if order == 3 else 1))),
    ]
    reference = KneserNey([row[1] for row in rows], order)
    context = ((BEGIN,) * order + (b"w1",))[2:]
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.words, "unknown"]
    ) == pytest.approx(1)

    model = train_ngram_model(
        documents(spark, rows), order=order, shard_bytes=shard_bytes
    )
    assert (model.tokens, model.types) == (
        reference.words.total(),
        len(reference.words),
    )
    assert (FALLBACK_DISCOUNTS in model.discounts) == (order != 3)
    docs = documents(spark, rows[400:] + list(enumerate(zipf_texts(1, 50))))
    for row in collect_and_assert_preserved(score_texts(docs, model), docs):
        counts = [reference.words[token] for token in tokens(row["text"])]
        unigram_score = sum(
            math.log10((count + 0.5) / (model.tokens + 0.5 * (model.types + 1)))
            for count in counts
        )
        score = sum(
            math.log10(reference.probability(ngram))
            for ngram in reference.grams(row["text"])
        )
        expected = (
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            score,
            10 ** (-score / len(counts)),
        )
        assert list(row.values())[-5:] == pytest.approx(expected)


def test_tiny_and_empty_tables(spark, tmp_path):
    docs = documents(spark, [(1, "a b"), (2, None)])
    empty_df = documents(spark, [])
    model = train_ngram_model(docs, folder=str(tmp_path / "model"))
    assert all(-9 < row.score < 0 for row in score_texts(docs, model).collect())
    assert score_texts(empty_df, model).collect() == []
    assert [
        row.score for row in score_texts(docs, train_ngram_model(empty_df)).collect()
    ] == [0, 0]
    with pytest.raises(FileExistsError):
        train_ngram_model(docs, folder=str(tmp_path / "model"))


def test_saved_model_gives_same_scores_after_move(spark, tmp_path):
    docs = documents(spark, enumerate(zipf_texts(0, 30)))
    expected = to_multiset(
        score_texts(
            docs, train_ngram_model(docs, order=2, folder=str(tmp_path / "model"))
        )
    )
    moved_dir = (tmp_path / "model").rename(tmp_path / "moved")
    assert to_multiset(score_texts(docs, load_ngram_model(str(moved_dir)))) == expected
    with pytest.raises(FileNotFoundError):
        load_ngram_model(str(tmp_path))


@pytest.mark.parametrize("exact", [False, True])
def test_hash_table_returns_stored_rows_and_zeros_for_missing_keys(tmp_path, exact):
    rng = np.random.default_rng(0)
    keys, missing_keys = rng.integers(2**64, size=(2, 20_000), dtype=np.uint64)
    rows = rng.integers(1, 40, (len(keys), 2)) ** 9
    table = HashTable(str(tmp_path), 5, 2, exact=exact)
    for shard in range(5):
        in_shard = table.shard_of(keys) == shard
        table.write(shard, keys[in_shard], rows[in_shard])
    assert (table.get(keys) == rows).all() and not table.get(missing_keys).any()


def test_block_encoding_round_trips_per_shard():
    rng = np.random.default_rng(0)
    shards = rng.integers(4, size=500)
    columns = [
        rng.integers(upper_bound, size=500, dtype=np.uint64)
        for upper_bound in (2**64, 300)
    ]
    blocks = count_blocks.encode_blocks(shards, columns)
    for shard, block in zip(blocks["shard"], blocks["block"], strict=True):
        expected = list(
            zip(*(column[shards == shard] for column in columns), strict=True)
        )
        assert sorted(
            zip(*count_blocks._decode_blocks([block, block], 2), strict=True)
        ) == sorted(expected * 2)


def test_remote_file_is_downloaded_before_memory_mapping(spark, tmp_path, monkeypatch):
    store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    locate = files.locate
    monkeypatch.setattr(
        files,
        "locate",
        lambda uri: (store, uri[8:]) if uri.startswith("store://") else locate(uri),
    )
    files.write_atomically("store://bucket/table", b"content")
    assert files.memory_map("store://bucket/table").to_pybytes() == b"content"
    assert [path.name for path in (tmp_path / "bucket").iterdir()] == ["table"]
