"""String expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, btrim, coalesce, lit, nullif, split

LIST_SEPARATOR = ";"

_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def strip_blanks(text: Column | str) -> Column:
    """Strip every character up to U+0020 from both ends. Spark's ``trim`` strips only spaces."""
    return btrim(text, lit(_SPACE_AND_CONTROLS))


def is_missing(text: Column) -> Column:
    """Check whether the string is null or empty. The result is never null."""
    return coalesce(text, lit("")) == ""


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def split_list(text: Column | str) -> Column:
    """Split a ``;``-separated list without trimming, keeping empty and duplicate items."""
    return split(text, LIST_SEPARATOR)


def list_items(text: Column | str) -> Column:
    """Return the non-empty items of a ``;``-separated list, or an empty array for null input."""
    return array_remove(split_list(coalesce(text, lit(""))), "")
