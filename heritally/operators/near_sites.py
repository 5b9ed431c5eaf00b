"""Spatial join of points to their nearest-neighbour candidate sites, for groups of any size.

By default, a point is compared with every site in its group. In groups with too many sites, points are
recursively partitioned into smaller cubes. Each cube keeps only those sites of its parent whose distance
from the cube's centre is at most the nearest site's distance plus the cube's diagonal. By the triangle
inequality, no other site can be nearest to any point in the cube, so pruning is exact and leaves few
candidates per point.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, sqrt, struct, when

from heritally.functions import geo
from heritally.operators.lookups import flag_matches, join_lookup
from heritally.scratch import materialize

MAX_SITES = 300

_CUBE_SHRINK_FACTOR = 4
_MIN_CUBE_EDGE_KM = 0.001
_AXES = "xyz"

# sqrt(3), rounded up to allow for floating-point error.
_UNIT_CUBE_DIAGONAL = 1.74


def join_near_sites(
    points: DataFrame,
    sites: DataFrame,
    group_cols: Sequence[str],
    extent_km: float,
    *,
    condition: Column | None = None,
    max_sites: int = MAX_SITES,
) -> DataFrame:
    """Left join each ``point`` to candidate sites in its group, including all whose ``centre`` is nearest.

    ``extent_km`` is the approximate spatial extent of a group and only affects performance.
    ``condition`` is an optional additional join predicate.
    """
    keys = [*group_cols, "_cube"]
    points = points.withColumn("_cube", _root_cube())
    candidates = materialize(sites.withColumn("_cube", _root_cube()))
    leaf_candidates = []
    edge_km = extent_km
    is_dense = col("_crowded")
    while edge_km > _MIN_CUBE_EDGE_KM:
        dense_cubes = (
            candidates.groupBy(*keys)
            .count()
            .where(col("count") > max_sites)
            .select(*keys)
        )
        if dense_cubes.isEmpty():
            break
        dense_cubes = materialize(dense_cubes)
        edge_km = edge_km / _CUBE_SHRINK_FACTOR
        leaf_candidates.append(join_lookup(candidates, dense_cubes, keys, "left_anti"))
        child_cube = _cube(len(leaf_candidates), edge_km)
        points = flag_matches(points, dense_cubes, "_crowded")
        occupied_cubes = (
            points.where(is_dense).select(*keys, child_cube.alias("_inner")).distinct()
        )
        points = points.withColumn(
            "_cube", when(is_dense, child_cube).otherwise(col("_cube"))
        ).drop("_crowded")
        child_sites = (
            join_lookup(candidates, occupied_cubes, keys)
            .withColumn("_cube", col("_inner"))
            .drop("_inner")
        )
        candidates = materialize(_prune_candidate_sites(child_sites, keys, edge_km))

    aliases = {name: f"_site_{name}" for name in keys}
    spatial_index = reduce(
        DataFrame.unionByName, leaf_candidates, candidates
    ).withColumnsRenamed(aliases)
    join_conditions = [col(name) == col(alias) for name, alias in aliases.items()]
    joined = points.join(
        spatial_index,
        join_conditions if condition is None else [*join_conditions, condition],
        "left",
    )
    return joined.drop("_cube", *aliases.values())


def _root_cube() -> Column:
    return struct(
        lit(0).alias("level"), *(lit(0).cast("long").alias(axis) for axis in _AXES)
    )


def _cube(level: int, edge_km: float) -> Column:
    indices = (
        floor(km / edge_km).alias(axis)
        for axis, km in zip(_AXES, geo.to_cartesian_km(col("point")), strict=True)
    )
    return struct(lit(level).alias("level"), *indices)


def _prune_candidate_sites(
    candidates: DataFrame, keys: Sequence[str], edge_km: float
) -> DataFrame:
    """Drop sites that cannot be nearest to any point in their cube.

    Uses Euclidean (chord) distance, which ranks sites in the same order as great-circle distance.
    """
    cube_centre = ((col("_cube")[axis] + 0.5) * edge_km for axis in _AXES)
    dx, dy, dz = (
        site_km - cube_km
        for site_km, cube_km in zip(
            geo.to_cartesian_km(col("centre")), cube_centre, strict=True
        )
    )
    distances = candidates.withColumn("_km", sqrt(dx * dx + dy * dy + dz * dz))
    search_radii = distances.groupBy(*keys).agg(
        (F.min("_km") + _UNIT_CUBE_DIAGONAL * edge_km).alias("_reach")
    )
    return (
        join_lookup(distances, search_radii, keys)
        .where(col("_km") <= col("_reach"))
        .select(*candidates.columns)
    )
