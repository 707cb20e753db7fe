"""Single-linkage clustering of geographic points that avoids pairwise comparisons in dense areas.

Space is divided into cubic grid cells small enough that any two points in a cell are within the clustering radius;
working in three dimensions avoids special cases at the poles and the date line. Two nearby cells are connected if any
pair of their points is within the radius. A sample point from each can confirm this, and their bounding boxes can rule
it out. The boxes are subdivided and checked again only when both tests are inconclusive.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.operators.graphs import connected_components
from brackish.operators.sets import union_all
from brackish.scratch import materialize, materialize_measured

EARTH_RADIUS_KM = 6371.0
# With a smaller radius, cell IDs would overflow a bigint.
MIN_RADIUS_KM = 0.02

# Coordinates are integer grid units. A cell is 2^32 units wide, and the radius is slightly larger than its diagonal.
_CELL_BITS = 32
_RADIUS_GRID_UNITS = 2**_CELL_BITS * math.sqrt(3) * 1.0001
_BITS_PER_SPLIT = 2
# Boxes with at most this many points are split directly into individual points.
_SMALL_BOX_POINTS = 16

# Cell ID increment for one step along each axis.
_STRIDES = {"x": 2**42, "y": 2**21, "z": 1}
# Cell ID offsets of all cells that may be within the radius.
_NEIGHBOUR_OFFSETS = [
    x * _STRIDES["x"] + y * _STRIDES["y"] + z * _STRIDES["z"]
    for x, y, z in itertools.product(range(-2, 3), repeat=3)
]


def cluster_by_proximity(
    df: DataFrame, latitude: str, longitude: str, radius_km: float
) -> DataFrame:
    """Add a cluster ID, `group`. Points within a great-circle distance of `radius_km` are clustered transitively."""
    if radius_km < MIN_RADIUS_KM:
        raise ValueError(f"The reach must be at least {MIN_RADIUS_KM} km.")
    sphere_radius = _RADIUS_GRID_UNITS / (
        2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    )
    lat = f"radians(`{latitude}`)"
    lon = f"radians(`{longitude}`)"
    unit_vector = {
        "x": f"cos({lat}) * cos({lon})",
        "y": f"cos({lat}) * sin({lon})",
        "z": f"sin({lat})",
    }
    point_sql = ", ".join(
        f"floor({coord} * {sphere_radius}D) AS {axis}"
        for axis, coord in unit_vector.items()
    )
    cell_sql = " + ".join(
        f"shiftright(_point.{axis}, {_CELL_BITS}) * {stride}"
        for axis, stride in _STRIDES.items()
    )
    points = df.selectExpr("*", f"struct({point_sql}) AS _point").withColumn(
        "_cell", F.expr(cell_sql)
    )
    points = materialize(points, "places")

    components = materialize(
        connected_components(_find_connected_cells(points)), "components"
    ).toDF("_cell", "_component")
    cluster_id = F.coalesce("_component", "_cell").alias("group")
    return points.join(components, "_cell", "left").select(*df.columns, cluster_id)


def _per_axis_sql(template: str) -> str:
    """Build SQL for a struct with one field per axis, substituting the axis name for `{0}` in `template`."""
    return f"struct({', '.join(f'{template.format(axis)} AS {axis}' for axis in _STRIDES)})"


def _within_radius_sql(delta_template: str) -> str:
    """Build a SQL predicate for distance <= radius, given a template for the difference along axis `{0}`."""
    return (
        " + ".join(f"pow({delta_template.format(axis)}, 2)" for axis in _STRIDES)
        + f" <= {_RADIUS_GRID_UNITS**2}D"
    )


def _build_bounding_boxes(points: DataFrame, bits: int, parent: str) -> DataFrame:
    """Return `(parent, box)` per non-empty cube of width 2^bits. A box has its key, bounds, size and a sample point."""
    low = _per_axis_sql("min(_point.{0})")
    high = _per_axis_sql("max(_point.{0})")
    box_sql = f"struct(key, {low} AS low, {high} AS high, min(_point) AS sample, count(*) AS size) AS box"
    keyed = points.selectExpr(
        "_point", f"{parent} AS parent", f"{_box_key(bits)} AS key"
    )
    return keyed.groupBy("parent", "key").agg(F.expr(box_sql)).drop("key")


def _box_key(bits: int) -> str:
    return _per_axis_sql(f"shiftright(_point.{{0}}, {bits})")


def _find_candidate_cell_pairs(points: DataFrame) -> DataFrame:
    """Return each pair of non-empty cells that may be connected, once, with their boxes: `(cell, other_cell, a, b)`."""
    cells = _build_bounding_boxes(points, _CELL_BITS, parent="_cell")
    neighbours_sql = ", ".join(
        f"parent + {offset}" for offset in _NEIGHBOUR_OFFSETS if offset > 0
    )
    candidates = cells.selectExpr(
        "parent AS cell", "box AS a", f"explode(array({neighbours_sql})) AS other_cell"
    )
    return candidates.join(cells.toDF("other_cell", "b"), "other_cell")


def _find_connected_cells(points: DataFrame) -> DataFrame:
    """Return `(cell, other_cell)` edges between cells that have a pair of points within the radius."""
    pair_key = ["cell", "other_cell"]
    boxes_in_range = _within_radius_sql(
        "greatest(a.low.{0} - b.high.{0}, b.low.{0} - a.high.{0}, 0)"
    )
    is_linked = _within_radius_sql("a.sample.{0} - b.sample.{0}")
    pairs = _find_candidate_cell_pairs(points)
    bits = _CELL_BITS
    edges = []
    while True:
        checked = pairs.filter(boxes_in_range).selectExpr(
            *pair_key,
            "a.key AS a_key",
            "b.key AS b_key",
            "greatest(a.size, b.size) AS size",
            f"{is_linked} AS linked",
        )
        checked, metrics = materialize_measured(
            checked, "box-pairs", largest=F.expr("max(if(linked, NULL, size))")
        )
        edges.append(checked.filter("linked").select(pair_key).distinct())
        if metrics["largest"] is None:
            return union_all(edges)
        next_bits = (
            0 if metrics["largest"] <= _SMALL_BOX_POINTS else bits - _BITS_PER_SPLIT
        )
        child_boxes = _build_bounding_boxes(points, next_bits, parent=_box_key(bits))
        bits = next_bits
        pairs = (
            checked.join(edges[-1], pair_key, "left_anti")
            .join(child_boxes.toDF("a_key", "a"), "a_key")
            .join(child_boxes.toDF("b_key", "b"), "b_key")
        )
