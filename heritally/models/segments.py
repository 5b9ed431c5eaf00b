"""Segment authors by activity level, from one-time participants to regular nationwide contributors."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    count,
    count_distinct,
    lit,
    log1p,
    struct,
)

from heritally.functions.times import utc_date
from heritally.operators.uploads import filter_with_author, upload_pairs
from heritally.scratch import materialize

ACTIVITY_COLUMNS = ("photos", "monuments", "regions", "active_days")

Centres = list[Sequence[float]]


def author_activity(uploads: DataFrame) -> DataFrame:
    """Count each author's distinct photos, monuments, regions and active UTC days."""
    columns = ("page_id", "monument", "region", utc_date("upload_date_ts"))
    counts = (
        count_distinct(column).alias(name)
        for name, column in zip(ACTIVITY_COLUMNS, columns, strict=True)
    )
    return (
        upload_pairs(filter_with_author(uploads), "page_id")
        .groupBy("author")
        .agg(*counts)
    )


def segment_authors(
    uploads: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return ``author_activity`` with a ``segment`` column, numbered from 0 for the least active.

    Segments are k-means clusters of the log-transformed counts. No segment is empty as long as there
    are at least ``num_segments`` distinct activity vectors.
    """
    authors = materialize(author_activity(uploads))
    # Many authors have identical counts, so fit on the distinct points weighted by frequency.
    points = authors.groupBy(*ACTIVITY_COLUMNS).agg(count("*").alias("weight"))
    centres = sorted(
        (row[0] for row in points.select(_activity_vector()).take(num_segments + 1)),
        key=sum,
    )
    if not centres:
        return authors.withColumn("segment", lit(0))
    if len(centres) > num_segments:
        kmeans = KMeans(
            k=num_segments,
            initSteps=num_segments,
            seed=seed,
            weightCol="weight",
            maxIter=100,
        )
        model = kmeans.fit(
            points.withColumn("features", array_to_vector(_activity_vector()))
        )
        centres = reseed_empty_clusters(
            authors,
            [centre.tolist() for centre in model.clusterCenters()],
            num_segments,
        )
    return authors.withColumn("segment", _nearest_centre(centres)["segment"])


def reseed_empty_clusters(
    authors: DataFrame, centres: Centres, num_clusters: int
) -> Centres:
    """Reseed each empty or missing k-means cluster at the point farthest from its nearest centre.

    Requires at least ``num_clusters`` distinct points. Returns the centres sorted from least to most active.
    """
    while True:
        centres = sorted(centres, key=sum)
        farthest_per_cluster = (
            authors.select(
                _nearest_centre(centres).alias("nearest"),
                _activity_vector().alias("point"),
            )
            .groupBy("nearest.segment")
            .agg(F.max(struct("nearest.distance", "point")).alias("author"))
            .collect()
        )
        if len(farthest_per_cluster) == num_clusters:
            return centres
        farthest = max(row.author for row in farthest_per_cluster)
        if farthest.distance == 0:
            raise ValueError(f"there are fewer than {num_clusters} distinct points")
        centres = [
            *(centres[row.segment] for row in farthest_per_cluster),
            farthest.point,
        ]


def _activity_vector() -> Column:
    return array(*map(log1p, ACTIVITY_COLUMNS))


def _nearest_centre(centres: Centres) -> Column:
    """Return a struct with the index of the nearest centre (``segment``) and the squared ``distance`` to it."""

    def build_distance_struct(index: int, centre: Sequence[float]) -> Column:
        squared_diffs = (
            (log1p(name) - value) ** 2
            for name, value in zip(ACTIVITY_COLUMNS, centre, strict=True)
        )
        return struct(
            reduce(add, squared_diffs).alias("distance"), lit(index).alias("segment")
        )

    return array_min(
        array(
            *(
                build_distance_struct(index, centre)
                for index, centre in enumerate(centres)
            )
        )
    )
