"""DataFrame helpers for applying vectorised functions to a text column and adding the results as columns."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heritally.llm.arrays import narrowed
from heritally.llm.texts import CHUNK_BYTES, Texts, iter_chunks
from heritally.scratch import materialize
from heritally.session import session_settings

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
_COUNTERS_PER_SLICE = 1 << 14
# monotonically_increasing_id() stores the row index in this many low bits, and the partition id above them.
_ROW_BITS = 33


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and clean up its upstream shuffle files, which can be as large as the corpus."""
    with session_settings(rows.sparkSession, _STAGE_SETTINGS):
        return materialize(rows)


def encode_utf8(text: str = "text") -> Column:
    """Encode a text column as UTF-8, replacing nulls with empty bytes."""
    return coalesce(col(text).cast("binary"), lit(b""))


def apply_text_udf(
    func: Callable[..., Columns],
    schema_ddl: str,
    *extra_cols: Column,
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``Texts`` chunks and the matching rows of ``extra_cols``, returning a ``schema_ddl`` struct."""
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(column: pa.Array, *extras: pa.Array) -> pa.Array:
        results = (
            func(texts, *(extra[rows] for extra in extras))
            for rows, texts in iter_chunks(column, chunk_bytes)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(columns, arrow_schema).to_struct_array()
                for columns in results
            ]
        )

    return arrow_udf(process_batch, spark_schema)(encode_utf8(text), *extra_cols)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns by name, casting them to the types in ``schema_ddl``."""
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names.

    The struct is wrapped in a generator (``explode``) so that a downstream filter on a field does not recompute it.
    """
    temp_col = unused_column_name(rows)
    df = rows.select("*", explode(array(struct)).alias(temp_col))
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def unused_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that is not a substring of any existing column name."""
    name = "_work"
    while any(name in column.lower() for column in rows.columns):
        name += "_"
    return name


def count_slots(
    docs: DataFrame,
    slot_fn: Callable[[Texts], np.ndarray],
    num_slots: int,
    finalize_fn: Callable[[np.ndarray], np.ndarray] = narrowed,
) -> np.ndarray:
    """Count how often ``slot_fn`` returns each slot across all texts, using the smallest dtype that fits.

    Each task computes partial counts, which are merged by slice so that no task receives every partial result.
    Only the output of ``finalize_fn`` for each slice of totals is collected; it must map zero to zero.
    """

    def iter_slices(
        counters: np.ndarray, convert_fn: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[Columns]:
        for start in range(0, num_slots, _COUNTERS_PER_SLICE):
            if (slice_counts := counters[start : start + _COUNTERS_PER_SLICE]).any():
                slice_counts = convert_fn(slice_counts)
                yield {
                    "first": [start],
                    "type": [slice_counts.dtype.str],
                    "counts": [slice_counts.tobytes()],
                }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(num_slots, np.int64)
        for batch in batches:
            for _, texts in iter_chunks(batch[0]):
                np.add.at(counters, slot_fn(texts), 1)
        return iter_slices(counters, narrowed)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(num_slots, np.uint64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            counters[
                row["first"] : row["first"] + _COUNTERS_PER_SLICE
            ] += np.frombuffer(row["counts"], row["type"])
        return iter_slices(counters, finalize_fn)

    schema_ddl = "first long, type string, counts binary"
    partial_counts = map_batches(
        docs.select(encode_utf8()), count_partition, schema_ddl
    ).repartition("first")
    slices = map_batches(partial_counts, merge_counts, schema_ddl).collect()
    totals = np.zeros(
        num_slots, np.result_type(np.uint8, *{row.type for row in slices})
    )
    for start, dtype, counts in slices:
        totals[start : start + _COUNTERS_PER_SLICE] = np.frombuffer(counts, dtype)
    return totals


def with_row_number(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a zero-based row number column, ``number``. The ordering must have no ties.

    Only the per-partition row counts are shuffled to a single task.
    """
    sorted_df = stage(
        rows.orderBy(*order_by).withColumn("number", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_part", shiftright("number", _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("_part")) - col("count")
    partition_offsets = (
        sorted_df.groupBy("_part").count().select("_part", offset.alias("_ahead"))
    )
    row_number = col("_ahead") + col("number") % (1 << _ROW_BITS)
    return sorted_df.join(partition_offsets, "_part").select(
        *rows.columns, row_number.alias("number")
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(
        values: Sequence | np.ndarray | pa.Array, dtype: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
