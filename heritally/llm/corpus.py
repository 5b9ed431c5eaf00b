"""Assign each document an integer surrogate key that operators use for ordering and joins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, sha2
from pyspark.sql.types import IntegralType

from heritally.llm.frames import (
    with_row_number,
    unused_column_name,
    encode_utf8,
    with_struct_fields,
)
from heritally.operators.lookups import join_lookup


@dataclass(frozen=True)
class Corpus:
    """A document table that may have null or duplicate ids, with a deduplicated view in ``texts``.

    Attributes:
        rows: The input rows, with each document's surrogate key in the column named by ``key``.
        distinct_rows: The same rows, deduplicated to one per document.
    """

    rows: DataFrame
    key: str
    distinct_rows: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Assign surrogate keys in ``doc_id`` order, reusing the ids if they are all unique, non-null integers."""
        key = unused_column_name(docs)
        is_integral = isinstance(docs.select("doc_id").schema[0].dataType, IntegralType)
        if is_integral and docs.agg(count("*") == count_distinct("doc_id")).first()[0]:
            rows = docs.withColumn(key, col("doc_id").cast("long"))
            return cls(rows, key, rows)

        natural_key = F.struct(
            isnull("doc_id").alias("last"),
            "doc_id",
            sha2(encode_utf8(), 256).alias("digest"),
        )
        keyed_df = docs.withColumn(key, natural_key)
        key_map = with_row_number(
            keyed_df.select(key).distinct(), key
        ).withColumnRenamed("number", f"{key}number")
        rows = (
            join_lookup(keyed_df, key_map, key, nulls_match=True)
            .drop(key)
            .withColumnRenamed(f"{key}number", key)
        )
        return cls(rows, key, rows.dropDuplicates([key]))

    @property
    def texts(self) -> DataFrame:
        """One row per document, with its surrogate key ``doc`` and its ``text``."""
        return self.distinct_rows.select(
            col(self.key).alias("doc"), col("text").cast("string")
        )

    def with_id(
        self, results_df: DataFrame, key_col: str, output_col: str
    ) -> DataFrame:
        """Look up the ``doc_id`` for the surrogate key in ``key_col`` and add it as ``output_col``."""
        id_lookup = (
            self.rows.select(self.key, "doc_id").distinct().toDF(key_col, output_col)
        )
        return shuffle_join_results(results_df, id_lookup, key_col)

    def found(self, name: str) -> Column:
        """Reference a result column in the struct passed to ``annotate``. It is null for documents with no result."""
        return col(self.key + name)

    def annotate(self, results_df: DataFrame, struct: Column) -> DataFrame:
        """Left-join results (at most one row per ``doc``) to the input rows and add the fields of ``struct``."""
        names = [
            self.key if name == "doc" else self.key + name
            for name in results_df.columns
        ]
        return with_struct_fields(
            shuffle_join_results(self.rows, results_df.toDF(*names), self.key, "left"),
            struct,
        ).drop(*names)


def shuffle_join_results(
    rows: DataFrame, results_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join documents to their results with a sort-merge join, regardless of size.

    Results are never broadcast: they grow with the corpus, and their array columns use twenty times more
    memory than the planner estimates from the Parquet size.
    """
    return join_lookup(rows, results_df.hint("merge"), key, how, nulls_match=True)
