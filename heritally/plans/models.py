"""Queries for prediction, recommendation and segmentation models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from heritally.models import (
    place_matcher,
    propensity,
    recommendations,
    returns,
    segments,
)
from heritally.sources.tables import Tables

TARGET_YEAR = 2024


def pictured_propensity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict the probability that each monument has an image, without using its own label."""
    return propensity.pictured_propensity(Tables(spark, table_dir).catalog)


def author_return_forecast(
    spark: SparkSession, table_dir: str, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Return each past author's probability of participating in the target year, with the actual outcome."""
    return returns.forecast_author_returns(
        Tables(spark, table_dir).uploads, target_year
    )


def monument_recommendations(
    spark: SparkSession, table_dir: str, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Recommend ten monuments for each author to photograph in the target year."""
    tables = Tables(spark, table_dir)
    cutoff = datetime(target_year, 1, 1, tzinfo=UTC)
    return recommendations.recommend_monuments(tables.uploads, tables.catalog, cutoff)


def author_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cluster authors into five segments by activity."""
    return segments.segment_authors(Tables(spark, table_dir).uploads)


def learned_place_matcher(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict a settlement for each unlinked listing, with a confidence score."""
    tables = Tables(spark, table_dir)
    return place_matcher.propose_settlements(
        tables.catalog, tables.crosswalk, tables.gazetteer
    )
