"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from heritally import folders

SCRATCH_SETTING = "spark.checkpoint.dir"

_OWN_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new directory on shared storage that is deleted when the application exits."""
    return f"{_create_scratch_dir(spark)}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a later join broadcasts the table if and only if it is small.
    """
    return _store(rows.sparkSession, rows)


def release(*tables: DataFrame) -> None:
    """Delete tables from ``materialize`` that are no longer needed. Any other DataFrame raises ``KeyError``."""
    for table in tables:
        fs, hadoop_path = folders.resolve_hadoop_path(
            table.sparkSession, _OWN_FOLDERS.pop(table)
        )
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def replace_materialized(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, which may derive from ``table``, then release ``table``."""
    new_table = materialize(rows)
    release(table)
    return new_table


@contextmanager
def scratch_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, as streams need to for each micro-batch.

    The table is bound to ``spark``, whereas a micro-batch is bound to a cloned session in which adaptive
    query execution (AQE), and therefore skew handling, is disabled. Every scan of a micro-batch, even a cached
    one, also runs one task per state partition, and each task sends the driver the metrics of all partitions.
    """
    table = _store(spark, rows)
    try:
        yield table
    finally:
        release(table)


def _store(spark: SparkSession, rows: DataFrame) -> DataFrame:
    scratch_dir = _create_scratch_dir(spark)
    rows.write.parquet(f"{scratch_dir}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    _OWN_FOLDERS[table] = scratch_dir
    return table


def _create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory named with the application id, to distinguish crash leftovers from a running job's tables."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/heritally-{spark.sparkContext.applicationId}-{uuid.uuid4().hex}"
    fs, hadoop_path = folders.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if configured_dir := spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir():
        return configured_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SCRATCH_SETTING} to a folder that every executor can reach"
    )
