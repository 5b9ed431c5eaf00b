"""Line-level deduplication: removes blocks of lines that a document shares with an earlier one.

Documents are reduced to the hash and size of each line. Every document that repeats a rare line is paired
with the first document containing it, so n duplicates produce n - 1 pairs. The line hashes of each pair
are aligned with patience diff. Only the line numbers to delete are joined back to the texts.

Long documents are paired in overlapping sections, so they are not replicated in full for each text they quote.
"""

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    col,
    collect_set,
    count,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from heritally.llm.corpus import Corpus, shuffle_join_results
from heritally.llm.frames import Columns, map_batches, stage, apply_text_udf
from heritally.llm.patience import find_matching_blocks
from heritally.llm.texts import Texts
from heritally.operators.lookups import join_lookup
from heritally.scratch import release

_WHITE_SPACE = " \t\v\f\r"
_SECTION_LINES, _MARGIN_LINES = 128, 32
_RESULT_SCHEMA = (
    "text string, n_lines long, n_removed_lines long, removed_lines array<int>"
)


def dedup_lines(
    docs: DataFrame, *, min_block_bytes: int = 20, max_rare_documents: int = 100
) -> DataFrame:
    """Remove duplicate blocks from ``text``; add ``n_lines``, ``n_removed_lines`` and ``removed_lines`` (line numbers).

    Lines are split on line feeds, numbered from 0, and compared by 64-bit hash after trimming whitespace.
    A block that aligns with an earlier document is removed if its lines total at least ``min_block_bytes``,
    so an isolated ``}`` or ``Yes.`` is kept. All blocks are matched against the original input, and the
    first document containing a line keeps it. Repeats within one document are not deduplicated.

    A line in more than ``max_rare_documents`` documents is treated as boilerplate rather than evidence of
    overlap. It generates no candidate pairs but can still be removed: runs of such lines also count as
    blocks, except in the document where they first occur.

    Null texts stay null, and both null and empty texts have zero lines. A document whose lines are all
    removed is kept with an empty text.
    """
    corpus = Corpus.of(docs)
    sections = stage(_hash_sections(corpus.texts, max(_MARGIN_LINES, min_block_bytes)))
    repeated_lines = stage(_find_repeated_lines(sections, max_rare_documents))
    pairs = repeated_lines.where("is_rare").select("section", "first_holder").distinct()
    aligned_lines = _find_aligned_lines(pairs, sections, min_block_bytes)
    common_lines = repeated_lines.where(~col("is_rare")).select(
        "section.doc", col("line").alias("common")
    )
    lines_by_doc = aligned_lines.unionByName(
        common_lines, allowMissingColumns=True
    ).groupBy("doc")
    flagged_lines = stage(
        lines_by_doc.agg(
            *(collect_set(name).alias(name) for name in ("aligned", "common"))
        )
    )
    release(sections, repeated_lines)

    def remove_lines(
        texts: Texts, is_null: pa.Array, aligned: pa.ListArray, common: pa.ListArray
    ) -> Columns:
        deduped_texts, removed_lines = [], []
        for text, aligned_numbers, common_numbers in zip(
            texts.items, aligned.to_pylist(), common.to_pylist(), strict=True
        ):
            lines = text.split(b"\n")
            to_remove = {
                *(aligned_numbers or ()),
                *(
                    _iter_lines_in_long_runs(
                        lines, set(common_numbers), min_block_bytes
                    )
                    if common_numbers
                    else ()
                ),
            }
            deduped_texts.append(
                b"\n".join(line for n, line in enumerate(lines) if n not in to_remove)
                if to_remove
                else text
            )
            removed_lines.append(sorted(to_remove))
        return {
            "text": pa.array(
                deduped_texts, pa.binary(), mask=is_null.to_numpy(zero_copy_only=False)
            ).view(pa.string()),
            "n_lines": [text.count(b"\n") + bool(text) for text in texts.items],
            "n_removed_lines": [len(line_numbers) for line_numbers in removed_lines],
            "removed_lines": removed_lines,
        }

    udf_args = isnull("text"), corpus.found("aligned"), corpus.found("common")
    return corpus.annotate(
        flagged_lines, apply_text_udf(remove_lines, _RESULT_SCHEMA, *udf_args)
    )


def _hash_sections(texts: DataFrame, margin: int) -> DataFrame:
    """Return each ``section`` with its line ``hashes`` and ``sizes``. The first ``lead`` lines overlap the previous section."""
    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITE_SPACE))
    )

    def build_section(start: Column) -> Column:
        leading_overlap = least(start, lit(margin))
        lines = F.slice(
            "lines",
            start - leading_overlap + 1,
            leading_overlap + _SECTION_LINES + margin,
        )
        return struct(
            struct("doc", start.alias("start")).alias("section"),
            leading_overlap.alias("lead"),
            transform(lines, lambda line: xxhash64(line)).alias("hashes"),
            transform(lines, lambda line: octet_length(line)).alias("sizes"),
        )

    section_starts = sequence(lit(0), array_size("lines") - 1, lit(_SECTION_LINES))
    return texts.select("doc", trimmed_lines.alias("lines")).select(
        inline(transform(section_starts, build_section))
    )


def _find_repeated_lines(sections: DataFrame, max_rare_documents: int) -> DataFrame:
    """Return each ``line`` of a ``section`` that also occurs in an earlier document.

    ``first_holder`` is the section where it first occurs, and ``is_rare`` is false for boilerplate.
    """
    exploded_lines = sections.select(
        "section", posexplode(F.slice("hashes", col("lead") + 1, _SECTION_LINES))
    )
    lines = exploded_lines.toDF("section", "place", "hash").where(
        col("hash") != xxhash64(lit(""))
    )
    shared_hashes = (
        lines.groupBy("hash", "section.doc")
        .agg(F.min("section.start").alias("start"))
        .groupBy("hash")
        .agg(
            F.min(struct("doc", "start")).alias("first_holder"),
            count("*").alias("holders"),
        )
        .where(col("holders") > 1)
    )
    repeated_lines = join_lookup(lines, shared_hashes, "hash").where(
        col("section.doc") > col("first_holder.doc")
    )
    line_number = col("section.start") + col("place")
    is_rare = col("holders") <= max_rare_documents
    return repeated_lines.select(
        "section", line_number.alias("line"), "first_holder", is_rare.alias("is_rare")
    )


def _find_aligned_lines(
    pairs: DataFrame, sections: DataFrame, min_block_bytes: int
) -> DataFrame:
    """Return the line numbers (``aligned``) of each ``doc`` that match an earlier document in a large enough block."""

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            docs, line_numbers = [], []
            for row in zip(*batch.columns, strict=True):
                doc, line_offset = (value.as_py() for value in row[:2])
                hashes, sizes, earlier_hashes = (
                    value.values.to_numpy().tolist() for value in row[2:]
                )
                for start, _, length in find_matching_blocks(hashes, earlier_hashes):
                    if sum(sizes[start : start + length]) >= max(min_block_bytes, 1):
                        docs += [doc] * length
                        line_numbers += range(
                            line_offset + start, line_offset + start + length
                        )
            yield {"doc": docs, "aligned": line_numbers}

    earlier_sections = sections.select(
        col("section").alias("first_holder"), col("hashes").alias("earlier")
    )
    section_pairs = shuffle_join_results(
        shuffle_join_results(pairs, sections, "section"),
        earlier_sections,
        "first_holder",
    )
    line_offset = col("section.start") - col("lead")
    section_pairs = section_pairs.select(
        "section.doc", line_offset.alias("origin"), "hashes", "sizes", "earlier"
    )
    return map_batches(section_pairs, align_pairs, "doc long, aligned int")


def _iter_lines_in_long_runs(
    lines: list[bytes], flagged_lines: set[int], min_bytes: int
) -> Iterator[int]:
    """Yield the line numbers in runs of flagged lines totalling at least ``min_bytes``. Blank lines do not break a run."""
    nonblank_numbers = (number for number, line in enumerate(lines) if line.strip())
    for is_flagged, group in groupby(nonblank_numbers, flagged_lines.__contains__):
        run = list(group)
        if (
            is_flagged
            and sum(len(lines[number].strip()) for number in run) >= min_bytes
        ):
            yield from range(run[0], run[-1] + 1)
