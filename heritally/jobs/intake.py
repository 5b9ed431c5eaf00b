"""Ingestion and validation jobs for incoming data.

In a single pass, each job writes valid rows to ``checked/verdict=accepted/`` and invalid rows, with their
error details, to ``checked/verdict=quarantine/``. No rows are dropped, and invalid rows never fail the job.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from heritally.operators import upload_files, validation
from heritally.operators.validation import (
    CATALOG_ERROR_FLAGS,
    UPLOAD_ERROR_FLAGS,
    has_any_error,
)
from heritally.sinks.parquet import save_partitioned_by_verdict


class ValidationResult(NamedTuple):
    """The accepted and quarantined rows written by a validation job. Only ``quarantine`` has error columns."""

    accepted: DataFrame
    quarantine: DataFrame

    def together(self) -> DataFrame:
        """Union the quarantined and accepted rows. Error columns are null for accepted rows."""
        return self.quarantine.unionByName(self.accepted, allowMissingColumns=True)


def ingest_upload_files(
    lines: DataFrame,
    output_dir: str,
    mode: str = "errorifexists",
    *,
    by_header: bool = False,
) -> ValidationResult:
    """Parse raw export lines and quarantine malformed ones with their ``status`` and ``line_text``."""
    parsed_df = upload_files.parse_upload_lines(lines, by_header=by_header)
    return _write_with_quarantine(
        parsed_df, col("status") != "ok", ("status", "line_text"), output_dir, mode
    )


def validate_uploads(
    uploads: DataFrame, output_dir: str, mode: str = "errorifexists"
) -> ValidationResult:
    """Validate uploads. Each invalid row is quarantined once, with a flag for every error."""
    flagged_df = validation.with_upload_error_flags(uploads)
    return _write_with_quarantine(
        flagged_df,
        has_any_error(UPLOAD_ERROR_FLAGS),
        UPLOAD_ERROR_FLAGS,
        output_dir,
        mode,
    )


def upload_error_report(result: ValidationResult) -> DataFrame:
    """Count validation errors per export from the output of ``validate_uploads``."""
    return validation.upload_errors_per_export(
        result.together().fillna(False, UPLOAD_ERROR_FLAGS)
    )


def validate_catalog(
    catalog: DataFrame,
    gazetteer: DataFrame,
    output_dir: str,
    mode: str = "errorifexists",
) -> ValidationResult:
    """Validate catalog listings. Each invalid row is quarantined once, with a flag for every error."""
    flagged_df = validation.with_catalog_error_flags(catalog, gazetteer)
    return _write_with_quarantine(
        flagged_df,
        has_any_error(CATALOG_ERROR_FLAGS),
        CATALOG_ERROR_FLAGS,
        output_dir,
        mode,
    )


def _write_with_quarantine(
    df: DataFrame,
    is_invalid: Column,
    error_columns: Sequence[str],
    output_dir: str,
    mode: str,
) -> ValidationResult:
    verdict_df = df.withColumn(
        "verdict", when(is_invalid, "quarantine").otherwise("accepted")
    )
    is_quarantined = col("verdict") == "quarantine"
    output_df = verdict_df.withColumns(
        {name: when(is_quarantined, col(name)) for name in error_columns}
    )
    saved_df = save_partitioned_by_verdict(output_df, f"{output_dir}/checked", mode)
    return ValidationResult(
        saved_df.where(~is_quarantined).drop("verdict", *error_columns),
        saved_df.where(is_quarantined).drop("verdict"),
    )
