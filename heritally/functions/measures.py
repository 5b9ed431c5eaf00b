"""Metric expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, try_divide


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` without rounding, or null if the denominator is zero."""
    return try_divide(lit(100.0) * numerator, denominator)


def has_picture() -> Column:
    """Check whether a catalog row has a non-null ``image``. A blank value counts as an image."""
    return col("image").isNotNull()
