"""Operators that select the current version of an upload or a listing.

Each selection is an aggregation that can be reapplied to its own output. Versions may therefore arrive
out of order or more than once, and hot keys are partially aggregated before the shuffle.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lead, lit, struct, unix_seconds

from heritally.operators.lookups import join_lookup
from heritally.schemas import UPLOAD_FILE
from heritally.scratch import materialize


def page_versions(uploads: DataFrame) -> DataFrame:
    """Return the uploads that have a page id, initializing ``first_export_no`` to each row's ``export_no``."""
    return uploads.where(col("page_id").isNotNull()).withColumn(
        "first_export_no", col("export_no")
    )


def current_pages(versions: DataFrame) -> DataFrame:
    """Keep the row that sorts first in the latest export of each ``page_id``, with the page's ``first_export_no``."""
    value_columns = [name for name in UPLOAD_FILE.names if name != "page_id"]
    latest_first = (-col("export_no").cast("long")).alias("age")
    return (
        versions.groupBy("page_id")
        .agg(
            F.min(struct(latest_first, *value_columns, "export_no")).alias("winner"),
            F.min("first_export_no").alias("first_export_no"),
        )
        .select("page_id", "first_export_no", "winner.*")
        .select(*UPLOAD_FILE.names, "export_no", "first_export_no")
    )


def winning_edits(edits: DataFrame, *, at_each_time: bool = False) -> DataFrame:
    """Return the latest edit per id; ties go to the highest ``edit_id``. Also supports streaming input.

    With ``at_each_time``, return one edit per (``id``, ``changed_at``) instead.
    """
    group_keys, sort_keys = (
        (["id", "changed_at"], ["edit_id"])
        if at_each_time
        else (["id"], ["changed_at", "edit_id"])
    )
    value_columns = [
        name for name in edits.columns if name not in group_keys + sort_keys
    ]
    return (
        edits.where(col("id").isNotNull())
        .groupBy(*group_keys)
        .agg(F.max(struct(*sort_keys, *value_columns)).alias("winner"))
        .select(*group_keys, "winner.*")
        .select(*edits.columns)
    )


def listing_history(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of all listings, with each version valid for [``valid_from``, ``valid_to``).

    ``valid_from`` is null for original catalog rows and ``valid_to`` is null for current versions. A removal
    closes a version without opening a new one. Of simultaneous edits, only the highest ``edit_id`` applies.
    Edits are partitioned by id and hour, so the full history of a hot key is not sorted in a single task.
    """
    effective_edits = materialize(winning_edits(edits, at_each_time=True))
    effective_edits = effective_edits.withColumn(
        "hour", floor(unix_seconds("changed_at") / 3600)
    )
    hourly_buckets = effective_edits.groupBy("id", "hour").agg(
        F.min("changed_at").alias("opens")
    )
    next_buckets = hourly_buckets.withColumn(
        "next", lead("opens").over(Window.partitionBy("id").orderBy("hour"))
    )
    next_in_bucket = lead("changed_at").over(
        Window.partitionBy("id", "hour").orderBy("changed_at")
    )
    edited_versions = (
        effective_edits.join(next_buckets, ["id", "hour"])
        .withColumns(
            {
                "valid_from": col("changed_at"),
                "valid_to": coalesce(next_in_bucket, "next"),
            }
        )
        .where(~col("removed"))
        .select(*catalog.columns, "edit_id", "valid_from", "valid_to")
    )
    first_edits = hourly_buckets.groupBy("id").agg(F.min("opens").alias("valid_to"))
    return edited_versions.unionByName(
        join_lookup(catalog, first_edits, "id", "left"), allowMissingColumns=True
    )


def listings_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the catalog, for example at the start of a contest."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= lit(as_of))
    not_expired = col("valid_to").isNull() | (col("valid_to") > lit(as_of))
    return history.where(has_started & not_expired).drop("valid_from", "valid_to")
