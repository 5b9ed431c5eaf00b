"""Recommend monuments to each author based on popularity and the author's area preferences.

A monument's score is the probability that the author visits its area, times the share of that area's
visitors who photographed it. An author's areas are the whole country, which surfaces national landmarks,
and the districts they have visited, each weighted by its share of their history.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    substring,
    when,
)

from heritally.operators.lookups import join_lookup
from heritally.operators.monuments import filter_in_catalog
from heritally.operators.ranking import with_position
from heritally.operators.uploads import contest_entries
from heritally.scratch import materialize

# An area key is a monument id prefix: empty for the country, ``RR-DDD`` for a district.
_COUNTRY_AREA_KEY = ""
_DISTRICT_PREFIX_LENGTH = 6

# Smoothing term added to each area's visitor count, so that areas with few visitors don't get inflated scores.
_PRIOR_VISITORS = 5


def recommend_monuments(
    uploads: DataFrame,
    catalog: DataFrame,
    cutoff: datetime,
    count: int = 10,
    loyalty: float = 0.4,
) -> DataFrame:
    """Return each author's top ``count`` unvisited monuments, based on uploads before ``cutoff``.

    Only monuments that someone has photographed are eligible; if there are too few, all are returned.
    ``loyalty`` is the probability of revisiting a district. A monument takes its highest score across
    areas, so only the top unvisited monuments in each of the author's areas need to be scored. This
    gives the same result as scoring every author-monument pair while avoiding the cross join.
    """
    entries = contest_entries(uploads).where(col("upload_date_ts") < lit(cutoff))
    history = materialize(
        filter_in_catalog(entries.select("author", "monument").distinct(), catalog)
    )
    areas = array(
        lit(_COUNTRY_AREA_KEY), substring("monument", 1, _DISTRICT_PREFIX_LENGTH)
    )
    visits = history.withColumn("area", explode(areas))
    preferences = materialize(_compute_area_preferences(visits, loyalty))
    rankings = materialize(_rank_by_popularity(visits, preferences))

    visited_ranks = join_lookup(visits, rankings, ["area", "monument"]).select(
        "author", "area", "position"
    )
    candidates = join_lookup(
        _top_unvisited_ranks(visited_ranks, preferences, count),
        rankings,
        ["area", "position"],
    )
    score_window = Window.partitionBy("author").orderBy(desc("score"), "monument")
    return (
        candidates.groupBy("author", "monument")
        .agg(F.max(col("chance") * col("appeal")).alias("score"))
        .select("author", row_number().over(score_window).alias("ranking"), "monument")
        .where(col("ranking") <= count)
    )


def _compute_area_preferences(visits: DataFrame, loyalty: float) -> DataFrame:
    """Compute the monument count (``visited``) and next-visit probability (``chance``) per author and area."""
    visit_counts = visits.groupBy("author", "area").agg(F.count("*").alias("visited"))
    is_country = col("area") == _COUNTRY_AREA_KEY
    totals = visit_counts.where(is_country).select(
        "author", col("visited").alias("in_all")
    )
    probability = when(is_country, 1.0).otherwise(
        loyalty * col("visited") / col("in_all")
    )
    return join_lookup(visit_counts, totals, "author").select(
        *visit_counts.columns, probability.alias("chance")
    )


def _rank_by_popularity(visits: DataFrame, preferences: DataFrame) -> DataFrame:
    """Compute the popularity rank (``position``) and smoothed visitor share (``appeal``) per area and monument."""
    author_counts = visits.groupBy("area", "monument").agg(F.count("*").alias("fans"))
    visitor_counts = preferences.groupBy("area").agg(F.count("*").alias("visitors"))
    popularity = col("fans") / (col("visitors") + _PRIOR_VISITORS)
    rankings = join_lookup(
        with_position(author_counts, ["area"], "fans", key="monument"),
        visitor_counts,
        "area",
    )
    return rankings.select("area", "monument", "position", popularity.alias("appeal"))


def _top_unvisited_ranks(
    visited_ranks: DataFrame, preferences: DataFrame, count: int
) -> DataFrame:
    """Return unvisited ranks per author and area, including at least the top ``count``.

    These are within ``count`` ranks after the start or after a visited rank, and never exceed ``count``
    plus the number of visits. They can therefore be generated per row, without collecting an author's history.
    """
    start_rows = preferences.withColumn("position", lit(0))
    anchors = join_lookup(visited_ranks, preferences, ["author", "area"]).unionByName(
        start_rows
    )
    rank = col("position")
    max_rank = col("visited") + count
    next_ranks = sequence(rank + 1, least(rank + count, max_rank))
    candidate_ranks = anchors.where(rank < max_rank).withColumn(
        "position", explode(next_ranks)
    )
    return candidate_ranks.join(
        visited_ranks, ["author", "area", "position"], "left_anti"
    )
