"""Exact k-nearest-neighbour search for low-dimensional data, without an all-pairs comparison.

Points are sorted along a Z-order curve. A point's neighbours on the curve are its initial candidates and
give an upper bound on its search radius. Consecutive points are grouped into a tree of bounding boxes,
a packed R-tree (Kamel and Faloutsos, 1993). Each point traverses the tree with one join per level,
pruning boxes outside its radius. The curve affects only performance, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, expr, lag, struct

from filingforge.operators.groups import top_n_per_group
from filingforge.operators.lookup import lookup_join
from filingforge.operators.ordered import group_size, with_window_measures, position
from filingforge.session import materialize

FAN_OUT = 32
POINTS_PER_STRETCH = 4096
MAX_CURVE_AXES = 5
BITS_PER_AXIS = 12


def _z_order(coordinates: Sequence[str]) -> str:
    """Build SQL for the Z-order value: quantise the zero-centred coordinates and interleave their bits.

    Parsing a number's binary digits in base 2**n leaves room for n - 1 other bits between them.
    """
    axes = coordinates[:MAX_CURVE_AXES]
    cells = [
        f"bigint((atan({name}) / pi() + 0.5) * {2**BITS_PER_AXIS - 1})" for name in axes
    ]
    return " + ".join(
        f"bigint(conv(bin({cell}), {2 ** len(axes)}, 10)) * {2**axis}"
        for axis, cell in enumerate(cells)
    )


def _squared_distance_to_box(coordinates: Sequence[str], low: str, high: str) -> str:
    """Build SQL for the squared distance from a point to the box bounded by ``<low>name`` and ``<high>name``."""
    deltas = [
        f"greatest({low}{name} - {name}, {name} - {high}{name}, 0D)"
        for name in coordinates
    ]
    return " + ".join(f"{delta} * {delta}" for delta in deltas)


def _initial_neighbours(
    points: DataFrame, coordinates: Sequence[str], count: int
) -> DataFrame:
    """Index the points in Z-order from 0 and find each one's ``count`` nearest among nearby points on the curve."""
    encoded = points.selectExpr("id", *coordinates, f"{_z_order(coordinates)} AS z")
    indexed = with_window_measures(
        encoded, [], ["z", *coordinates, "id"], number=position(), total=group_size()
    )
    # Merge the final partial bucket into the previous one so every point has enough candidates.
    bucket = expr(
        f"least((number - 1) DIV {POINTS_PER_STRETCH}, total DIV {POINTS_PER_STRETCH} - 1)"
    )
    window = Window.partitionBy(bucket).orderBy("number")
    vector = struct(*coordinates)
    distances = f"transform(beside, p -> struct({_squared_distance_to_box(coordinates, 'p.', 'p.')} AS gap, p.id AS neighbour))"
    return indexed.select(
        "id",
        *coordinates,
        expr("number - 1 AS place"),
        collect_list(struct("id", *coordinates))
        .over(window.rowsBetween(-2 * count, 2 * count))
        .alias("beside"),
        lag(vector, count + 1).over(window).eqNullSafe(vector).alias("is_spare_copy"),
    ).selectExpr(
        "* EXCEPT (beside)",
        f"slice(sort_array(filter({distances}, p -> p.neighbour != id)), 1, {count}) AS nearest",
    )


def nearest_neighbours(
    points: DataFrame, coordinates: Sequence[str], count: int
) -> DataFrame:
    """Return the ``count`` nearest other points for each ``id``, as ``rank_no``, ``neighbour`` and ``distance``.

    ``coordinates`` must be finite double columns; the search is fastest when they are standardised.
    """
    initial_knn = materialize(_initial_neighbours(points, coordinates, count))
    num_points = initial_knn.count()
    initial_knn = initial_knn.withColumn(
        "radius", expr("try_element_at(nearest, -1).gap")
    )
    # Only a few duplicates of a point are needed. Drop the rest so they do not slow down the search.
    targets = initial_knn.filter("NOT is_spare_copy")

    query_cols = ["id", *coordinates, "radius"]
    levels = 1 + int(math.log(max(num_points, 1), FAN_OUT))
    frontier = initial_knn.filter("radius > 0").selectExpr(
        *query_cols, f"place DIV {FAN_OUT**levels} AS box"
    )
    bounds = [
        expr(f"{agg}({name}) AS {agg}_{name}")
        for agg in ("min", "max")
        for name in coordinates
    ]
    intersects_box = expr(
        f"{_squared_distance_to_box(coordinates, 'min_', 'max_')} < radius"
    )
    for level in range(levels - 1, 0, -1):
        boxes = targets.groupBy(expr(f"place DIV {FAN_OUT**level} AS inner_box")).agg(
            *bounds
        )
        boxes = boxes.withColumn("box", expr(f"inner_box DIV {FAN_OUT}"))
        matched_boxes = lookup_join(
            frontier, boxes, "box", "inner", spread="id", where=intersects_box
        )
        frontier = materialize(
            matched_boxes.selectExpr(*query_cols, "inner_box AS box")
        )

    squared_distance = _squared_distance_to_box(coordinates, "at_", "at_")
    leaves = targets.selectExpr(
        f"place DIV {FAN_OUT} AS box",
        "id AS neighbour",
        *[f"{name} AS at_{name}" for name in coordinates],
    )
    is_closer = expr(f"{squared_distance} < radius AND neighbour != id")
    within_radius = lookup_join(
        frontier, leaves, "box", "inner", spread="id", where=is_closer
    )
    on_boundary = initial_knn.selectExpr(
        "id", "inline(filter(nearest, p -> p.gap = radius))"
    )
    candidates = within_radius.selectExpr(
        "id", f"{squared_distance} AS gap", "neighbour"
    ).unionByName(on_boundary)
    ranked = top_n_per_group(candidates, ["id"], ["gap", "neighbour"], count)
    return ranked.selectExpr("id", "rank_no", "neighbour", "sqrt(gap) AS distance")
