"""Exact nearest-neighbour and radius searches, implemented as equi-joins on grid cells.

Coordinates are converted to points on the unit sphere and bucketed into cubic cells. Chord distance
gives the same ordering as great-circle distance, and needs no special handling for the poles or
the antimeridian.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    min_by,
    sequence,
    struct,
)

from landfall.functions.geo import EARTH_RADIUS_KM, great_circle_km
from landfall.session import checkpoint_to_scratch

AXES = ("x", "y", "z")

# Cell edge length at each grid level, from the eight octants down to about 25 metres.
_CELL_SIZES = [2.000001 / 2 ** (1 + 3 * level) for level in range(7)]

# Floating-point tolerance for accepting or pruning a cell; about 6 mm on the Earth's surface.
_DISTANCE_TOLERANCE = 1e-9

# Minimum and maximum squared distance from the point (x, y, z) to a bounding box.
_MIN_SQUARED_DISTANCE_SQL = " + ".join(
    f"pow(greatest({a}_low - {a}, {a} - {a}_high, 0.0D), 2)" for a in AXES
)
_MAX_SQUARED_DISTANCE_SQL = " + ".join(
    f"pow(greatest({a} - {a}_low, {a}_high - {a}), 2)" for a in AXES
)


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "cos(radians(lat)) * cos(radians(lon)) AS x",
        "cos(radians(lat)) * sin(radians(lon)) AS y",
        "sin(radians(lat)) AS z",
    )


def _encode_cell_id(x: int, y: int, z: int) -> int:
    return (x << 40) + (y << 20) + z


def _cell_id_sql(cell_size: float) -> str:
    """Return a SQL expression for the ID of the cell containing the point (x, y, z)."""
    x, y, z = (f"floor(({axis} + 1) / {cell_size!r}D)" for axis in AXES)
    return f"shiftleft({x}, 40) + shiftleft({y}, 20) + {z}"


def _bounding_box_aggregates() -> list:
    """Return aggregate expressions for the bounding box of a cell's points."""
    bounds = (("min", "low"), ("max", "high"))
    return [
        expr(f"{agg_func}({axis}) AS {axis}_{suffix}")
        for axis in AXES
        for agg_func, suffix in bounds
    ]


def find_nearest_sites(
    locations: DataFrame,
    sites: DataFrame,
    tie_break: Sequence[str],
    max_sites_per_cell: int = 64,
) -> DataFrame:
    """Return each distinct location with the columns of its nearest site and `distance_km`.

    Both DataFrames must have `lat` and `lon` in degrees and no other column names in common. There
    is no distance limit. The search descends a hierarchical grid, pruning cells that cannot contain
    the nearest site, until cells hold at most `max_sites_per_cell` sites or no finer level exists.
    """
    location_key = [name for name in locations.columns if name not in ("lat", "lon")]
    site_columns = [name for name in sites.columns if name not in ("lat", "lon")]
    sites = checkpoint_to_scratch(_with_cartesian_coordinates(sites))
    depth = _choose_grid_depth(sites, max_sites_per_cell)

    octant_ids_sql = ", ".join(
        f"{_encode_cell_id(*octant)}L" for octant in product((0, 1), repeat=3)
    )
    candidates = _with_cartesian_coordinates(locations).selectExpr(
        "*", f"explode(array({octant_ids_sql})) AS cell"
    )
    upper_bound = F.min(expr(f"sqrt({_MAX_SQUARED_DISTANCE_SQL})")).over(
        Window.partitionBy(*location_key)
    )
    for outer_size, inner_size in zip(_CELL_SIZES[:depth], _CELL_SIZES[1:]):
        cell_ids = expr(f"{_cell_id_sql(outer_size)} AS cell"), expr(
            f"{_cell_id_sql(inner_size)} AS inner_cell"
        )
        candidates = (
            candidates.join(
                sites.groupBy(*cell_ids).agg(*_bounding_box_aggregates()), "cell"
            )
            .withColumn("bound", upper_bound)
            .filter(
                f"sqrt({_MIN_SQUARED_DISTANCE_SQL}) <= bound + {_DISTANCE_TOLERANCE}"
            )
            .selectExpr(*locations.columns, *AXES, "inner_cell AS cell")
        )

    indexed_sites = sites.selectExpr(
        f"{_cell_id_sql(_CELL_SIZES[depth])} AS cell",
        "lat AS site_lat",
        "lon AS site_lon",
        *site_columns,
    )
    # Round distances to the micrometre so that floating-point error cannot break a tie.
    sort_key = struct(F.round("distance_km", 9), *tie_break)
    return (
        candidates.join(indexed_sites, "cell")
        .withColumn(
            "distance_km", great_circle_km("lat", "lon", "site_lat", "site_lon")
        )
        .groupBy(*location_key)
        .agg(min_by(struct(*site_columns, "distance_km"), sort_key).alias("site"))
        .select(*location_key, "site.*")
    )


def _choose_grid_depth(sites: DataFrame, max_sites_per_cell: int) -> int:
    """Return the first level below the octants with no cell over the limit, or the finest level."""
    cell_ids_sql = ", ".join(_cell_id_sql(cell_size) for cell_size in _CELL_SIZES[1:-1])
    site_counts = (
        sites.selectExpr(f"posexplode(array({cell_ids_sql}))")
        .groupBy("pos", "col")
        .count()
    )
    cells_over_limit = site_counts.filter(col("count") > max_sites_per_cell)
    return cells_over_limit.selectExpr("coalesce(max(pos) + 2, 1)").first()[0]


def build_proximity_edges(locations: DataFrame, radius_km: float) -> DataFrame:
    """Build edges that give the same connected components as all code pairs within `radius_km`.

    `locations` must have `code`, `lat` and `lon`. Cells are sized so that all points in a cell are
    within the radius of each other. Each code therefore needs only an edge to its cell's minimum
    code, and two cells need only one edge between them. Individual points are compared only when
    the bounding box check is inconclusive.
    """
    chord_length = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    cell_size = (chord_length - _DISTANCE_TOLERANCE) / math.sqrt(3)
    if cell_size < _CELL_SIZES[-1]:
        raise ValueError("radius_km must be at least 0.05")
    points = checkpoint_to_scratch(
        _with_cartesian_coordinates(
            locations.select("code", "lat", "lon").distinct()
        ).selectExpr("*", f"{_cell_id_sql(cell_size)} AS cell")
    )
    cells = checkpoint_to_scratch(
        points.groupBy("cell").agg(
            F.min("code").alias("leader"), *_bounding_box_aggregates()
        )
    )
    points_with_leader = points.join(cells.select("cell", "leader"), "cell")

    offsets = (_encode_cell_id(*offset) for offset in product(range(-2, 3), repeat=3))
    positive_offsets_sql = ", ".join(f"{offset}L" for offset in offsets if offset > 0)
    candidates = checkpoint_to_scratch(
        points_with_leader.selectExpr(
            "*", f"explode(array({positive_offsets_sql})) AS offset"
        )
        .withColumn("cell", expr("cell + offset"))
        .join(cells.withColumnRenamed("leader", "other_leader"), "cell")
        .filter(
            f"sqrt({_MIN_SQUARED_DISTANCE_SQL}) <= {chord_length + _DISTANCE_TOLERANCE!r}D"
        )
        .withColumn(
            "certain",
            expr(f"sqrt({_MAX_SQUARED_DISTANCE_SQL})")
            <= chord_length - _DISTANCE_TOLERANCE,
        )
        .select("leader", "other_leader", "cell", "lat", "lon", "certain")
    )
    edge_columns = ["leader", "other_leader"]
    certain_edges = candidates.filter("certain").select(edge_columns)
    verified_edges = (
        candidates.filter("NOT certain")
        .join(certain_edges, edge_columns, "left_anti")
        .join(points.selectExpr("cell", "lat AS other_lat", "lon AS other_lon"), "cell")
        .filter(great_circle_km("lat", "lon", "other_lat", "other_lon") <= radius_km)
        .select(edge_columns)
    )
    return (
        points_with_leader.select("code", "leader")
        .union(certain_edges)
        .union(verified_edges)
    )


def match_by_edit_distance(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match each `name` to the `candidate` with the smallest Levenshtein `distance`.

    Ties are broken lexicographically, and there is no distance limit. Candidates that share a prefix
    or suffix with a name give an upper bound on the distance. Candidates whose length differs from
    the name's by more than that bound cannot be closer and are pruned.
    """

    def explode_affixes(df: DataFrame, column: str) -> DataFrame:
        return df.selectExpr(
            column, f"posexplode(array(left({column}, 3), right({column}, 3)))"
        )

    max_length = candidates.select(F.max(length("candidate"))).scalar()
    candidate_lengths = sequence(
        greatest(length("name") - col("bound"), lit(0)),
        coalesce(length("name") + col("bound"), "longest"),
    )
    return (
        explode_affixes(names, "name")
        .join(explode_affixes(candidates, "candidate"), ["pos", "col"], "left")
        .groupBy("name")
        .agg(F.min(levenshtein("name", "candidate")).alias("bound"))
        .withColumn("longest", max_length)
        .select("name", explode(candidate_lengths).alias("length"))
        .join(candidates.withColumn("length", length("candidate")), "length")
        .withColumn("distance", levenshtein("name", "candidate"))
        .groupBy("name")
        .agg(F.min(struct("distance", "candidate")).alias("best"))
        .select("name", "best.candidate", "best.distance")
    )
