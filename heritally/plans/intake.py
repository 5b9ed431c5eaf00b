"""Ingestion and validation queries for export files, uploads and catalog listings."""

from pyspark.sql import DataFrame, SparkSession

from heritally.jobs import intake
from heritally.operators import upload_files
from heritally.operators.validation import CATALOG_ERROR_FLAGS
from heritally.plans.shared_sql import (
    WELL_FORMED_ID,
    clean_place_sql,
    parse_timestamp_sql,
)
from heritally.schemas import UPLOAD_FILE
from heritally.scratch import scratch_path
from heritally.sources.tables import Tables

_FIELD = '("([^"]|"")*"|[^",]*)'
_UNQUOTED = (
    """CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END"""
)
_HEADERS = r"""
headers AS (
    SELECT file_id, string_split(regexp_replace(line_text, '^\x{FEFF}', ''), ',') AS found
    FROM upload_lines WHERE line_no = 1
)"""


def _records_sql(index_template: str) -> str:
    """Build the CSV parsing query; ``index_template`` maps a column's ``{name}`` and ``{number}`` to a field index."""
    column_exprs = (
        f"nullif(fields[{index_template.format(name=name, number=ordinal)}], '') AS {name}"
        for ordinal, name in enumerate(UPLOAD_FILE.names, 1)
    )
    return f"""
    WITH {_HEADERS},
    records AS (
        SELECT file_id, line_no,
               CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*')
                    THEN [{_UNQUOTED} FOR f IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)] END AS fields
        FROM upload_lines WHERE line_no <> 1 AND line_text <> ''
    )
    SELECT file_id, line_no,
           CASE WHEN fields IS NULL THEN 'bad_quotes' WHEN len(fields) < 15 THEN 'short'
                WHEN len(fields) = 15 THEN 'ok' ELSE 'long' END AS status,
           {", ".join(column_exprs)}
    FROM records LEFT JOIN headers USING (file_id)
    """


def _read_stored_records(result: intake.ValidationResult) -> DataFrame:
    return (
        result.together()
        .fillna({"status": "ok"})
        .select("file_id", "line_no", "status", *UPLOAD_FILE.names)
    )


def ingest_upload_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ingest the raw export files and return every record with its parse status."""
    lines_df = Tables(spark, table_dir).upload_lines
    return _read_stored_records(
        intake.ingest_upload_files(lines_df, scratch_path(spark, "ingested"))
    )


INGEST_UPLOAD_FILES_SQL = _records_sql("{number}")


def ingest_upload_files_by_header(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ingest the raw export files, mapping reordered columns by header name, and return every record."""
    lines_df = Tables(spark, table_dir).upload_lines
    return _read_stored_records(
        intake.ingest_upload_files(
            lines_df, scratch_path(spark, "ingested"), by_header=True
        )
    )


INGEST_UPLOAD_FILES_BY_HEADER_SQL = _records_sql(
    f"CASE WHEN list_sort(found) = {sorted(UPLOAD_FILE.names)} THEN list_position(found, '{{name}}') "
    "ELSE {number} END"
)


def upload_header_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare each export file's header with the expected schema."""
    return upload_files.header_audit(Tables(spark, table_dir).upload_lines)


UPLOAD_HEADER_AUDIT_SQL = f"""
WITH {_HEADERS},
files AS (SELECT file_id, count(*) FILTER (line_no <> 1 AND line_text <> '') AS records FROM upload_lines GROUP BY 1),
compared AS (
    SELECT *, [n FOR n IN generate_series(1, greatest(len(found), 15))
               IF found[n] IS DISTINCT FROM {UPLOAD_FILE.names}[n]] AS wrong
    FROM files LEFT JOIN headers USING (file_id)
)
SELECT file_id, len(wrong)::INT AS wrong_positions, wrong[1]::INT AS first_wrong, records FROM compared
"""


def validate_uploads(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write valid and invalid uploads separately and return validation error counts per export."""
    result = intake.validate_uploads(
        Tables(spark, table_dir).uploads, scratch_path(spark, "validated-uploads")
    )
    return intake.upload_error_report(result)


VALIDATE_UPLOADS_SQL = f"""
WITH listed AS (SELECT *, [m FOR m IN string_split(coalesce(monument_id, ''), ';') IF m <> ''] AS ids FROM uploads),
checked AS (
    SELECT export_no, regexp_full_match(coalesce(author, ''), ' *') AS unsigned,
           {parse_timestamp_sql("upload_date")} IS NULL AS untimed, len(ids) = 0 AS empty,
           len([m FOR m IN ids IF NOT regexp_full_match(m, {WELL_FORMED_ID})]) > 0 AS malformed
    FROM listed
)
SELECT export_no, count(*) AS upload_rows, count(*) FILTER (unsigned) AS no_author,
       count(*) FILTER (untimed) AS bad_time, count(*) FILTER (empty) AS no_monument,
       count(*) FILTER (malformed) AS bad_monument,
       count(*) FILTER (NOT (unsigned OR untimed OR empty OR malformed)) AS accepted
FROM checked GROUP BY export_no
"""


def validate_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write valid and invalid listings separately and return the quarantined rows with their error flags."""
    tables = Tables(spark, table_dir)
    result = intake.validate_catalog(
        tables.catalog, tables.gazetteer, scratch_path(spark, "validated-catalog")
    )
    return result.quarantine.select("id", "name", "municipality", *CATALOG_ERROR_FLAGS)


VALIDATE_CATALOG_SQL = rf"""
FROM (
    SELECT id, name, municipality, regexp_full_match(id, {WELL_FORMED_ID}) IS NOT TRUE AS bad_id,
           NOT EXISTS (FROM populated_places WHERE adm1_pcode = 'UA' || id[1:2]) AS unknown_region,
           coalesce({clean_place_sql("municipality")}, '') = '' AS no_place,
           regexp_full_match(image, '[\x00-\x20]*') IS TRUE AS blank_image
    FROM monuments
)
WHERE bad_id OR unknown_region OR no_place OR blank_image
"""
