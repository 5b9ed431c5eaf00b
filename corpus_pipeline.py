"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from heritally.llm.decontamination import drop_contaminated
from heritally.llm.frames import stage
from heritally.llm.jaccard_join import drop_near_duplicates
from heritally.llm.language_id import (
    filter_by_language_score,
    train_language_classifier,
)
from heritally.llm.line_dedup import dedup_lines
from heritally.llm.mixing import cyclic_weights, mix_sources
from heritally.llm.queries import SOURCE_WEIGHT_CYCLE, read_table
from heritally.scratch import release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no language with a probability above 0.5.

    The classifier is trained on documents with a ``lang`` label. Without labels, only the letter check applies.
    """
    return filter_by_language_score(docs, train_language_classifier(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and drop documents that become blank.

    ``n_chars`` is recomputed for modified text. Unmodified documents, including null and empty ones, pass through.
    """
    other_columns = struct("*").withField("text", lit("")).alias("row")
    deduped_df = dedup_lines(docs.select(other_columns, "doc_id", "text"))
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        deduped_df.where(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (5-word shingles, Jaccard 0.8), and all without words."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights 5, 2, 1, with up to three copies per document, numbered by ``copy_no``."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    staged_dfs = []
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
        release(*staged_dfs)
        staged_dfs = [docs]
    return docs
