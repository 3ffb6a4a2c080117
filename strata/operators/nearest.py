"""Exact nearest-neighbor search within a maximum distance for geographic coordinates.

Coordinates are indexed in a 3D Cartesian grid, so the poles and the antimeridian need no special
handling and Euclidean distance is a lower bound on great-circle distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.geo import EARTH_RADIUS_METERS, great_circle_meters
from strata.operators.aggregates import top_n_per_group
from strata.operators.joins import lookup_join
from strata.runtime import materialize

MAX_LISTED_SITES = 256

_AXES = ("x", "y", "z")
_CELL = [f"cell_{axis}" for axis in _AXES]
# Well above the floating-point error of these distances, so pruning never drops a valid candidate.
_TOLERANCE_METERS = 1e-5
_SPLIT_FACTOR = 4
_SITES_PER_LEAF = 16


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    site_id: str,
    max_meters: float,
    max_candidates: int = MAX_LISTED_SITES,
) -> DataFrame:
    """Add ``site_id`` and ``meters`` of the nearest site to each point; both null if none is within ``max_meters``.

    Both DataFrames must have valid ``lat`` and ``lon`` columns. Ties are broken by the smallest id.

    Each grid cell stores the candidate sites within the search radius, so a point needs only one join and
    a short array scan. Points in *dense* cells, which have more than ``max_candidates`` candidates, use an
    exact branch-and-bound search over progressively finer cells to avoid a cross join of points and sites.
    """
    unique_sites = sites.groupBy("lat", "lon").agg(F.min(site_id).alias("id"))
    unique_sites = _with_cartesian_coordinates(unique_sites).selectExpr(
        "struct(id, lat, lon) AS site", *_AXES
    )
    radius = max_meters + _TOLERANCE_METERS
    cell_size = 2 * radius

    candidates = top_n_per_group(
        _explode_nearby_cells(unique_sites, radius, cell_size),
        _CELL,
        ["site"],
        max_candidates + 1,
    )
    cells = materialize(
        candidates.groupBy(*_CELL).agg(F.collect_list("site").alias("sites")),
        "site-cells",
    )
    is_dense = F.coalesce(F.array_size("sites") > max_candidates, F.lit(False))

    def select_result(df: DataFrame, nearest: Column) -> DataFrame:
        nearest_df = df.select(*points.columns, nearest.alias("best"))
        match = F.when(F.col("best.meters") <= max_meters, F.col("best"))
        return nearest_df.select(
            *points.columns, match["id"].alias(site_id), match["meters"].alias("meters")
        )

    def join_cells(df: DataFrame) -> DataFrame:
        return (
            _with_cartesian_coordinates(df)
            .select("*", *_grid_cell_columns(cell_size))
            .join(cells, _CELL, "left")
        )

    nearest_candidate = F.array_min(F.transform("sites", _build_candidate))
    if cells.filter(is_dense).isEmpty():
        return select_result(join_cells(points), nearest_candidate)

    indexed_points = join_cells(materialize(points, "points"))
    dense_positions = (
        indexed_points.filter(is_dense).select("lat", "lon", *_AXES).distinct()
    )
    nearest_by_position = _branch_and_bound(
        dense_positions, materialize(unique_sites, "sites"), radius
    )
    dense_df = lookup_join(
        indexed_points.filter(is_dense).drop("sites"),
        nearest_by_position,
        ["lat", "lon"],
        "left",
    )
    return select_result(indexed_points.filter(~is_dense), nearest_candidate).union(
        select_result(dense_df, F.col("best"))
    )


def _branch_and_bound(
    positions: DataFrame, sites: DataFrame, radius: float
) -> DataFrame:
    """Find the nearest site (``best``) for each distinct position using branch and bound.

    Each position tracks the cells that may contain its nearest site. Each iteration subdivides those
    cells and prunes any subcell whose bounding box is farther away than a known site.
    """
    position_columns = ["lat", "lon", *_AXES]
    cell_size = 2 * radius
    open_cells = _explode_nearby_cells(positions, radius, cell_size)
    bbox_distance_sq = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in _AXES
    )
    sample_distance_sq = " + ".join(f"pow(sample.{a} - {a}, 2)" for a in _AXES)
    while cell_size > _TOLERANCE_METERS:
        subcells = sites.groupBy(
            *_grid_cell_columns(cell_size),
            *_grid_cell_columns(cell_size / _SPLIT_FACTOR, "part"),
        ).agg(
            F.count("*").alias("size"),
            F.min(F.struct(*_AXES)).alias("sample"),
            *(
                F.expr(f"{bound}({axis}) AS {bound}_{axis}")
                for axis in _AXES
                for bound in ("min", "max")
            ),
        )
        upper_bound = F.min(F.expr(f"sqrt({sample_distance_sq})")).over(
            Window.partitionBy("lat", "lon")
        )
        candidate_cells = (
            lookup_join(open_cells, subcells, _CELL)
            .withColumn(
                "bound", F.least(upper_bound + _TOLERANCE_METERS, F.lit(radius))
            )
            .filter(f"sqrt({bbox_distance_sq}) <= bound")
            .selectExpr(
                *position_columns,
                "size",
                *(f"part_{axis} AS cell_{axis}" for axis in _AXES),
            )
        )
        candidate_cells = materialize(candidate_cells, "open-cells")
        open_cells = candidate_cells.drop("size")
        cell_size = cell_size / _SPLIT_FACTOR
        if candidate_cells.filter(F.col("size") > _SITES_PER_LEAF).isEmpty():
            break
    candidates = open_cells.join(
        sites.select("site", *_grid_cell_columns(cell_size)), _CELL
    )
    return candidates.groupBy("lat", "lon").agg(
        F.min(_build_candidate(F.col("site"))).alias("best")
    )


def _build_candidate(site: Column) -> Column:
    """Build a struct for ``site`` that sorts by distance from the row's position, then by id."""
    meters = great_circle_meters(F.col("lat"), F.col("lon"), site["lat"], site["lon"])
    return F.struct(meters.alias("meters"), site["id"].alias("id"))


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    radius = f"{EARTH_RADIUS_METERS}d"
    return df.selectExpr(
        "*",
        f"{radius} * cos(radians(lat)) * cos(radians(lon)) AS x",
        f"{radius} * cos(radians(lat)) * sin(radians(lon)) AS y",
        f"{radius} * sin(radians(lat)) AS z",
    )


def _grid_cell_columns(cell_size: float, prefix: str = "cell") -> list[Column]:
    return [
        F.floor(F.col(axis) / cell_size).alias(f"{prefix}_{axis}") for axis in _AXES
    ]


def _explode_nearby_cells(df: DataFrame, radius: float, cell_size: float) -> DataFrame:
    """Explode each row into one row per grid cell within ``radius`` along all three axes."""
    for axis in _AXES:
        low, high = (
            F.floor((F.col(axis) + offset) / cell_size) for offset in (-radius, radius)
        )
        df = df.withColumn(f"cell_{axis}", F.explode(F.sequence(low, high)))
    return df
