"""Strict parsing of individual CSV lines.

Spark's CSV parser repairs invalid quoting heuristically, which makes it unsuitable for jobs that
must detect malformed lines. The patterns use possessive quantifiers, so matching takes linear time
and constant stack space regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, when

_UNQUOTED_FIELD_PATTERN = r'[^",]*+'
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN})'


def has_valid_quoting(line: Column, num_fields: int | None = None) -> Column:
    """Check whether every field either contains no quotes or is quoted with its inner quotes doubled.

    If ``num_fields`` is given, the line must also have exactly that many fields.
    """
    quantifier = "*" if num_fields is None else f"{{{num_fields - 1}}}"
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}+\z")


def split_raw_fields(line: Column) -> Column:
    """Split a validly quoted line into fields, removing enclosing quotes but leaving inner quotes escaped."""
    return regexp_extract_all(
        concat(line, lit(",")),
        lit(rf'\G"?+((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?,'),
        1,
    )


def field_value(raw_field: Column) -> Column:
    """Unescape the doubled quotes in a raw field, or return null if it is empty."""
    return when(raw_field != "", replace(raw_field, lit('""'), lit('"')))
