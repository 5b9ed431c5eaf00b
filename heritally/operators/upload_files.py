"""Line-level parsing and validation of upload export files, before their columns are used downstream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    count_if,
    get,
    lit,
    nullifzero,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from heritally.functions import csv_lines
from heritally.operators.lookups import join_lookup
from heritally.schemas import UPLOAD_FILE
from heritally.scratch import materialize

HEADER_LINE = 1


def parse_upload_lines(lines: DataFrame, *, by_header: bool = False) -> DataFrame:
    """Parse each non-empty, non-header line into a ``status`` and the upload columns.

    The status is ``ok``, ``short`` or ``long`` depending on the field count, or ``bad_quotes``, in which
    case the fields are unreliable and all set to null. ``line_text`` is kept. Columns are mapped by position.
    With ``by_header``, files whose header is a permutation of the expected names are mapped by name.
    """
    text = col("line_text")
    names = UPLOAD_FILE.names
    records = lines.where((col("line_no") != HEADER_LINE) & (text != ""))
    positions = [lit(i) for i in range(len(names))]
    if by_header:
        records = join_lookup(
            records, materialize(_reordered_files(lines)), "file_id", "left"
        )
        positions = [coalesce(get("positions", i), i) for i in positions]
    status = (
        when(csv_lines.has_valid_quoting(text, len(names)), "ok")
        .when(~csv_lines.has_valid_quoting(text), "bad_quotes")
        .when(size(csv_lines.split_raw_fields(text)) < len(names), "short")
        .otherwise("long")
    )
    values = (
        csv_lines.field_value(get("fields", i)).alias(name)
        for i, name in zip(positions, names, strict=True)
    )
    return (
        records.withColumn("status", status)
        .withColumn(
            "fields",
            when(col("status") != "bad_quotes", csv_lines.split_raw_fields(text)),
        )
        .select("file_id", "line_no", "status", *values, "line_text")
    )


def header_audit(lines: DataFrame) -> DataFrame:
    """Report each file's number of header mismatches, first mismatched position and ``records`` count.

    Columns are mapped by position, so a file with reordered columns would be silently misread.
    """
    is_record = (col("line_no") != HEADER_LINE) & (col("line_text") != "")
    record_counts = lines.groupBy("file_id").agg(count_if(is_record).alias("records"))
    names = coalesce("names", array().cast("array<string>"))
    mismatches = zip_with(
        names,
        lit(UPLOAD_FILE.names),
        lambda actual, expected: ~actual.eqNullSafe(expected),
    )
    return record_counts.join(_headers(lines), "file_id", "left").select(
        "file_id",
        size(array_remove(mismatches, False)).alias("wrong_positions"),
        nullifzero(array_position(mismatches, True)).cast("int").alias("first_wrong"),
        "records",
    )


def _headers(lines: DataFrame) -> DataFrame:
    names = split(regexp_replace("line_text", r"\A\x{FEFF}", ""), ",")
    return lines.where(col("line_no") == HEADER_LINE).select(
        "file_id", names.alias("names")
    )


def _reordered_files(lines: DataFrame) -> DataFrame:
    """Return the upload column ``positions`` for files whose header has the expected names in a different order."""
    names = col("names")
    expected = lit(UPLOAD_FILE.names)
    positions = transform(
        expected, lambda name: (array_position(names, name) - 1).cast("int")
    )
    reordered = _headers(lines).where(
        (names != expected) & (sort_array(names) == sort_array(expected))
    )
    return reordered.select("file_id", positions.alias("positions"))
