"""Exact geospatial radius counts and nearest-neighbour search without a cross join.

Sites are indexed in a hierarchical grid, where each cell has a total weight and a bounding box.
Every point traverses the index with one equi-join per level. A cell entirely inside the radius
contributes its weight directly. A cell is expanded only if it intersects the radius boundary or
may contain the nearest site, so in dense areas the cost depends mostly on the boundary cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from orderloom.functions.geo import EARTH_RADIUS_KM, squared_chord_to_km, unit_vector
from orderloom.operators.skew import (
    is_broadcastable,
    lookup_join,
    repartition_across_cores,
)
from orderloom.scratch import materialize

_AXES = "xyz"

# Each level splits a cell into four along every axis. The finest cells are about 12 metres wide.
_BITS_PER_LEVEL = 2
_FINEST_LEVEL = 10
_BITS = _BITS_PER_LEVEL * _FINEST_LEVEL

# Traversal switches to individual sites once no cell contains more than this many.
_SITES_PER_LEAF = 32


def summarize_nearby_sites(
    points: DataFrame, key_col: str, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return each point's total `weight_within` the radius and distance to the nearest site.

    `points` needs a unique `key_col`, `lat` and `lng`; `sites` needs `lat`, `lng` and `weight`.
    `nearest_km` is not limited by the radius. The result is empty if there are no sites.
    """
    max_squared_chord = (
        2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    ) ** 2
    sites = _index_sites(sites)
    frontier = (
        repartition_across_cores(points, key_col)
        .withColumns(unit_vector("lat", "lng"))
        .selectExpr(key_col, *_AXES, "false AS decided", "0L AS within")
        .withColumn("parent", expr(_cell_id_expr(_grid_code_expr(), 0)))
    )
    depth = _compute_tree_depth(sites)
    point_window = Window.partitionBy(key_col)
    for level in range(1, depth + 1):
        frontier = (
            _expand_frontier(
                frontier, _aggregate_cells(sites, level), max_squared_chord
            )
            .withColumns(
                {
                    "within": col("within") + F.sum("counted").over(point_window),
                    "bound": F.min("far").over(point_window),
                }
            )
            .filter("NOT decided OR near <= bound")
            .selectExpr(key_col, *_AXES, "decided", "within", "cell AS parent")
        )
    leaf_sites = sites.selectExpr(
        f"{_cell_id_expr('code', depth)} AS parent",
        "weight",
        *(f"{axis} AS {bound}_{axis}" for axis in _AXES for bound in ("min", "max")),
    )
    return (
        _expand_frontier(frontier, leaf_sites, max_squared_chord)
        .groupBy(key_col)
        .agg(
            (F.max("within") + F.sum("counted")).alias("weight_within"),
            squared_chord_to_km(F.min("near")).alias("nearest_km"),
        )
    )


def _grid_code_expr() -> str:
    """Return SQL that packs a position's three finest-level grid coordinates into one integer."""
    coords = (
        f"least(floor(({axis} + 1) * {2 ** (_BITS - 1)}), {2**_BITS - 1})"
        for axis in _AXES
    )
    return " + ".join(
        f"shiftleft({coord}, {n * _BITS})" for n, coord in enumerate(coords)
    )


def _cell_id_expr(code_expr: str, level: int) -> str:
    axis_mask = 2**_BITS - 2 ** (_BITS - level * _BITS_PER_LEVEL)
    return (
        f"({code_expr}) & {sum(axis_mask << (n * _BITS) for n in range(len(_AXES)))}L"
    )


def _index_sites(sites: DataFrame) -> DataFrame:
    positions = sites.groupBy("lat", "lng").agg(F.sum("weight").alias("weight"))
    vectors = positions.withColumns(unit_vector("lat", "lng"))
    return materialize(
        vectors.selectExpr(*_AXES, "weight", f"{_grid_code_expr()} AS code")
    )


def _compute_tree_depth(sites: DataFrame) -> int:
    cell_ids = ", ".join(_cell_id_expr("code", level) for level in range(_FINEST_LEVEL))
    site_cells = sites.selectExpr(f"posexplode(array({cell_ids})) AS (level, cell)")
    oversized_cells = (
        site_cells.groupBy("level", "cell")
        .count()
        .filter(col("count") > _SITES_PER_LEAF)
    )
    return oversized_cells.agg(zeroifnull(F.max("level") + 1)).first()[0]


def _aggregate_cells(sites: DataFrame, level: int) -> DataFrame:
    site_cells = sites.selectExpr(
        "*",
        f"{_cell_id_expr('code', level - 1)} AS parent",
        f"{_cell_id_expr('code', level)} AS cell",
    )
    return site_cells.groupBy("parent", "cell").agg(
        F.sum("weight").alias("weight"),
        *(
            expr(f"{bound}({axis}) AS {bound}_{axis}")
            for axis in _AXES
            for bound in ("min", "max")
        ),
    )


def _expand_frontier(
    frontier: DataFrame, children: DataFrame, max_squared_chord: float
) -> DataFrame:
    """Replace cells with their children, adding the minimum and maximum squared distance to each.

    `decided` marks cells entirely inside or outside the radius. `counted` is the weight of a child
    that is entirely inside it and was not already counted through an ancestor.
    """
    if not is_broadcastable(children):
        frontier = materialize(frontier)
    min_deltas = (
        f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)" for axis in _AXES
    )
    max_deltas = (
        f"greatest({axis} - min_{axis}, max_{axis} - {axis})" for axis in _AXES
    )
    distance_cols = {
        "near": expr(" + ".join(f"{delta} * {delta}" for delta in min_deltas)),
        "far": expr(" + ".join(f"{delta} * {delta}" for delta in max_deltas)),
    }
    containment_cols = {
        "counted": expr(f"if(NOT decided AND far <= {max_squared_chord}D, weight, 0)"),
        "decided": expr(
            f"decided OR far <= {max_squared_chord}D OR near > {max_squared_chord}D"
        ),
    }
    return (
        lookup_join(frontier, children, "parent")
        .withColumns(distance_cols)
        .withColumns(containment_cols)
    )
