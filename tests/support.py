"""Helpers for building small inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heritally import folders
from heritally.scratch import SCRATCH_SETTING


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading column values. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_upload(
    author: str | None, upload_date: str | None, monument_ids: str | None, **overrides
) -> dict:
    return {
        "author": author,
        "upload_date": upload_date,
        "monument_id": monument_ids,
        "export_no": 1,
        **overrides,
    }


def settlement(
    code: str,
    name: str | None,
    lat: str | None = None,
    lon: str | None = None,
    **overrides,
) -> dict:
    """Build a gazetteer row whose parent administrative areas are named after their codes."""
    row = {
        "adm4_pcode": code,
        "adm4_en": name,
        "adm4_uk": name and f"{name} (uk)",
        "lat": lat,
        "lon": lon,
    }
    for level, prefix_length in enumerate((2, 4, 6, 9)):
        area_code = code[:prefix_length]
        row |= {
            f"adm{level}_pcode": area_code,
            f"adm{level}_en": f"Area {area_code}",
            f"adm{level}_uk": f"Край {area_code}",
        }
    return row | overrides


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for order-insensitive comparison, rounding floats to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def list_scratch_dirs(spark: SparkSession) -> set[str]:
    """Return this application's current scratch directories. Other applications may share the scratch root."""
    scratch_root = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    return set(
        folders.glob_paths(
            spark, f"{scratch_root}/heritally-{spark.sparkContext.applicationId}-*"
        )
    )


def run_sql(table_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against the Parquet tables in ``table_dir``."""
    connection = duckdb.connect()
    for path in Path(table_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def assert_estimates(
    result: DataFrame, exact: duckdb.DuckDBPyRelation, *approx_columns: str
) -> None:
    """Assert that ``approx_columns`` are within tolerance of the exact values and all other columns are equal."""
    assert result.columns == exact.columns

    def index_by_exact_columns(rows: list[tuple]) -> dict[tuple, dict]:
        records = [dict(zip(result.columns, row, strict=True)) for row in rows]
        rows_by_key = {
            tuple(v for name, v in row.items() if name not in approx_columns): row
            for row in records
        }
        assert len(rows_by_key) == len(rows)
        return rows_by_key

    actual = index_by_exact_columns(result.collect())
    expected = index_by_exact_columns(exact.fetchall())
    assert expected and actual.keys() == expected.keys()
    for column in approx_columns:
        errors = [
            (abs(actual[key][column] - row[column]), row[column])
            for key, row in expected.items()
        ]
        assert all(error <= 3 + 0.25 * value for error, value in errors)
        assert (
            sum(error / max(value, 1) for error, value in errors) / len(errors) <= 0.05
        )
