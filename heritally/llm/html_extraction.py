"""Main-text extraction from web pages with a recurrent block labeller, based on Leonhardt et al. (2020).

Each page is parsed into a sequence of leaf blocks. Each block is encoded as a feature vector of its tag
path, hashed words and layout, and a bidirectional LSTM classifies it using the whole page as context.
The model has a few thousand parameters and is applied during the scan.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from heritally.llm.arrays import lengths_to_offsets
from heritally.llm.frames import (
    Columns,
    apply_text_udf,
    encode_utf8,
    with_struct_fields,
)
from heritally.llm.html_blocks import (
    MARKUP_FLAGS,
    ROLE_WORDS,
    Block,
    extract_leaf_blocks,
)
from heritally.llm.lstm import Batch, Weights, init_weights, predict, train
from heritally.llm.page_layouts import SyntheticPageGenerator
from heritally.llm.texts import ALPHANUMERIC_MASK, Texts

_WORD_HASH_BUCKETS = 128
_NUM_LAYOUT_FEATURES = 9
_HIDDEN_SIZE = 32
_PAGES_PER_STEP = 32
_BOILERPLATE_FLAGS = (
    "aside",
    "button",
    "footer",
    "form",
    "nav",
    *(f"role:{role}" for role in ROLE_WORDS if role != "content"),
)


def train_block_labeller(
    pages: DataFrame,
    *,
    main_text: str | None = None,
    max_pages: int = 100,
    composed_pages: int = 1200,
    steps: int = 700,
    seed: int = 0,
) -> Weights:
    """Train the labeller on at most ``max_pages`` distinct pages, sampled by hash, plus synthetic pages.

    If ``main_text`` names a column, a block of the page's ``html`` is labelled as main content if it matches
    a line of that column, and pages where it is null are skipped. Otherwise, labels are inferred from the
    markup of pages with exactly one ``<article>``. ``composed_pages`` synthetic pages with varied layouts
    are generated from the sample's words, so the model generalizes to other markup and can be trained
    even on an empty table.

    Returns the weights as named arrays, which can be saved with ``files.save_arrays`` for later runs.
    """
    labels = col(main_text) if main_text else lit("")
    eligible_pages = pages.where(labels.isNotNull()).select(
        xxhash64("html").alias("lot"), encode_utf8("html"), labels
    )
    sample_keys = [
        row.lot
        for row in eligible_pages.select("lot")
        .distinct()
        .orderBy("lot")
        .take(max_pages)
    ]
    sample = (
        eligible_pages.toDF("lot", "html", "text")
        .where(col("lot").isin(sample_keys))
        .groupBy("lot")
    )
    examples, words = [], []
    for _, (html, text) in sorted(sample.agg(F.min(struct("html", "text"))).collect()):
        blocks = extract_leaf_blocks(html.decode(errors="replace"))
        words += (word for block in blocks for word in block.text.split())
        examples.append(
            (
                blocks,
                (
                    _labels_by_text(blocks, text)
                    if main_text
                    else _labels_by_markup(blocks)
                ),
            )
        )
    page_generator = SyntheticPageGenerator(words, seed)
    for html, text in (page_generator.compose() for _ in range(composed_pages)):
        examples.append(
            (blocks := extract_leaf_blocks(html), _labels_by_text(blocks, text))
        )
    return _fit(
        [(blocks, labels) for blocks, labels in examples if labels],
        steps,
        np.random.default_rng(seed),
    )


def extract_main_text(pages: DataFrame, labeller: Weights) -> DataFrame:
    """Extract the main content of ``html`` into ``text`` and add the total block count as ``n_blocks``.

    Main-content blocks are written in page order, one per line. Null, empty and textless pages produce
    an empty string. Malformed HTML never raises, and there is no limit on the number of blocks per page.
    """

    def extract(texts: Texts) -> Columns:
        parsed_pages = [
            extract_leaf_blocks(html.decode(errors="replace")) for html in texts.items
        ]
        block_counts = np.array([len(blocks) for blocks in parsed_pages])
        is_main = iter(
            (
                predict(labeller, vectorize_blocks(parsed_pages), block_counts) > 0
            ).tolist()
        )
        main_texts = [
            "\n".join(block.text for block in blocks if next(is_main))
            for blocks in parsed_pages
        ]
        return {"text": main_texts, "n_blocks": block_counts}

    return with_struct_fields(
        pages,
        apply_text_udf(
            extract, "text string, n_blocks long", text="html", chunk_bytes=1 << 20
        ),
    )


def vectorize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build one feature row per block: path, box and landmark flags, hashed bag of words, layout and length."""
    blocks = [block for page in pages for block in page]
    masks = np.array(
        [(block.box.path, block.box.marks, block.box.landmark) for block in blocks],
        "<u8",
    )
    markup_flags = np.unpackbits(
        masks.reshape(-1, 3, 1).view(np.uint8),
        axis=2,
        count=len(MARKUP_FLAGS),
        bitorder="little",
    )

    texts = Texts([block.text.encode(errors="replace") for block in blocks]).lowered()
    words = texts.words(ALPHANUMERIC_MASK)
    bucket_indices = (
        words.owners() * _WORD_HASH_BUCKETS
        + texts.hashes(words).view(np.int64) % _WORD_HASH_BUCKETS
    )
    bag_of_words = np.bincount(
        bucket_indices, minlength=len(blocks) * _WORD_HASH_BUCKETS
    ).reshape(-1, _WORD_HASH_BUCKETS)

    layout_features = np.array(
        [row for page in pages for row in _extract_layout_features(page)], np.float32
    ).reshape(-1, _NUM_LAYOUT_FEATURES)
    feature_groups = (
        markup_flags.reshape(-1, 3 * len(MARKUP_FLAGS)),
        bag_of_words / (words.counts()[:, None] + 4),
        layout_features,
    )
    return np.hstack(
        (*feature_groups, np.log1p(texts.lengths)[:, None] / 2 - 2), dtype=np.float32
    )


def _extract_layout_features(page: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """Yield each block's link density, nesting depth changes, prose ratios, and punctuation and heading flags."""
    h1_parents = {block.box.parent for block in page if block.box.tag == "h1"}
    root = page[0].box if page else None
    while root and root.parent:
        root = root.parent
    for block, next_block in pairwise([*page, None]):
        parent = block.box.parent or root
        grandparent = parent.parent or root
        n_opened = block.box.depth - block.fork
        n_closed = block.box.depth - (next_block.fork if next_block else 0)
        prose_ratios = (
            box.prose / max(root.prose, 1) for box in (block.box, parent, grandparent)
        )
        flags = block.text[-1] in ".!?", parent in h1_parents, grandparent in h1_parents
        yield block.link_share, min(n_opened, 5) / 2, min(
            n_closed, 5
        ) / 2, *prose_ratios, *flags


def _labels_by_text(blocks: list[Block], main_text: str) -> list[bool]:
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    return [block.text in lines for block in blocks]


def _labels_by_markup(blocks: list[Block]) -> list[bool]:
    """Label non-boilerplate blocks of the only article as main content. Return no labels for ambiguous markup."""
    article_mask = 1 << MARKUP_FLAGS.index("article")
    boilerplate_mask = sum(1 << MARKUP_FLAGS.index(flag) for flag in _BOILERPLATE_FLAGS)
    article_flags = [bool(block.box.path & article_mask) for block in blocks]
    labels = [
        in_article and (block.box.tag == "h1" or not block.box.path & boilerplate_mask)
        for block, in_article in zip(blocks, article_flags, strict=True)
    ]
    main_parents = {
        block.box.parent
        for block, is_main in zip(blocks, labels, strict=True)
        if is_main
    }
    return (
        labels if len(main_parents) == 1 and main_parents.pop().tag == "article" else []
    )


def _fit(
    examples: list[tuple[list[Block], list[bool]]], steps: int, rng: np.random.Generator
) -> Weights:
    if not examples:
        raise ValueError("there is no page to learn from")
    lengths = np.array([len(labels) for _, labels in examples])
    vectors = np.split(
        vectorize_blocks([blocks for blocks, _ in examples]),
        lengths_to_offsets(lengths)[1:-1],
    )

    def sample_batches() -> Iterator[Batch]:
        while True:
            page_indices = rng.integers(len(examples), size=_PAGES_PER_STEP)
            labels = np.array(
                [label for i in page_indices for label in examples[i][1]], np.float32
            )
            yield Batch(
                np.concatenate([vectors[i] for i in page_indices]),
                lengths[page_indices],
                labels,
            )

    return train(
        init_weights(vectors[0].shape[1], _HIDDEN_SIZE, rng), sample_batches(), steps
    )
