"""Joins between a large, possibly skewed DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on key columns that have the same name on both sides.

    No broadcast hint is set: Spark broadcasts the lookup if it is small enough and shuffles both
    sides otherwise. Join keys use null-safe equality even when nulls must not match, because it
    produces a better plan than plain equality:

    * A lookup is usually an aggregate on the join key. With plain equality, Spark joins in the
      final aggregation stage, where adaptive execution cannot split skewed partitions.
      Null-safe keys get their own exchange, so a hot key is spread across many tasks.
    * With plain equality, Spark infers a not-null filter on the key and pushes it down, so a
      derived key, such as a cleaned name, is computed twice per row.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        lookup = lookup.dropna(subset=keys)
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def flag_matches(df: DataFrame, lookup: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row has a match on all columns of ``lookup``."""
    flagged_keys = lookup.distinct().withColumn(flag_col, lit(True))
    return join_lookup(df, flagged_keys, lookup.columns, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )
