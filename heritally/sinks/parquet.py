"""Parquet table writers and console previews."""

from pyspark.sql import DataFrame

from heritally import folders


def save(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` and return the stored table, so that downstream steps do not recompute it."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_partitioned_by_verdict(
    df: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` in one pass, partitioned by ``verdict`` (its last column), and return the stored table."""
    df.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(
        "verdict"
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``.

    Rebalancing keeps the file count per partition low and splits partitions that are too large for one task.
    """
    writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def append_new(df: DataFrame, path: str, key: str) -> None:
    """Append the rows whose unique ``key`` is not already in the table."""
    spark = df.sparkSession
    if folders.glob_paths(spark, path):
        df = df.join(
            spark.read.schema(df.schema).parquet(path), key, "left_anti"
        ).select(*df.columns)
    df.write.mode("append").parquet(path)


def preview(df: DataFrame, limit: int) -> None:
    """Print the first ``limit`` rows without truncation, or nothing if ``limit`` is 0."""
    if limit:
        df.show(limit, truncate=False)
