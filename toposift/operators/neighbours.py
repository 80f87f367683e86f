"""Fixed-radius neighbour search and single-linkage clustering.

Points must have a unique `id` and a valid `latitude` and `longitude`. Only points with the same
values in the `by` columns can be neighbours.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.functions import geo
from toposift.functions.values import null_as_false
from toposift.operators.components import choose_leaders, connected_components
from toposift.operators.joins import skew_join, spread
from toposift.operators.nearest import find_k_nearest
from toposift.sources.scratch import materialize

# Dense grid cells are salted into blocks of about this many points, each joined by its own task.
BLOCK_POINTS = 500

_CELL_COLUMNS = geo.axis_columns("cube_")


def _grid_cell_columns(cell_size: float, offset: float = 0.0) -> dict[str, Column]:
    return {
        name: F.floor((F.col(axis) + offset) / cell_size)
        for name, axis in zip(_CELL_COLUMNS, geo.AXES)
    }


def _find_close_pairs(
    points: DataFrame, by: Sequence[str], max_chord: float
) -> DataFrame:
    """Return each pair of vectors at most `max_chord` apart once, as structs `a` and `b`."""
    cell_size = 2 * max_chord
    cell_keys = [*by, *_CELL_COLUMNS]
    point = F.struct(*[name for name in points.columns if name not in by])
    left = points.withColumns(_grid_cell_columns(cell_size)).select(
        *cell_keys, point.alias("a")
    )
    block_counts = left.groupBy(*cell_keys).agg(
        F.ceil(F.count("*") / BLOCK_POINTS).alias("blocks")
    )
    left = skew_join(left, block_counts, cell_keys).select(
        *cell_keys, "a", F.pmod(F.xxhash64("a.id"), "blocks").alias("block")
    )

    # All neighbours of a point lie in the two nearest cells along each axis.
    right = points.withColumns(_grid_cell_columns(cell_size, -max_chord)).select(
        *cell_keys, point.alias("b")
    )
    for cell_column in _CELL_COLUMNS:
        right = right.withColumn(
            cell_column, F.explode(F.array(cell_column, F.col(cell_column) + 1))
        )
    right = skew_join(right, block_counts, cell_keys).select(
        *cell_keys,
        "b",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )

    join_keys = [*cell_keys, "block"]
    pairs = spread(left, *join_keys).join(spread(right, *join_keys), join_keys)
    is_close = (F.col("a.id") < F.col("b.id")) & (
        geo.chord_distance("a.", "b.") <= max_chord
    )
    return pairs.filter(is_close).select(*by, "a", "b")


def _pair_distance_m() -> Column:
    return geo.chord_to_metres(geo.chord_distance("a.", "b."))


def find_pairs_within_radius(
    points: DataFrame, radius_m: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return all pairs at most `radius_m` apart, with `by`, ids `a` < `b`, and `distance_m`."""
    vectors = points.select(*by, "id", *geo.unit_vector())
    pairs = _find_close_pairs(
        vectors, by, geo.metres_to_chord(radius_m) + geo.CHORD_TIE_TOLERANCE
    )
    distances = pairs.select(
        *by,
        F.col("a.id").alias("a"),
        F.col("b.id").alias("b"),
        _pair_distance_m().alias("distance_m"),
    )
    return distances.filter(F.col("distance_m") <= radius_m)


def _filter_unresolved_pairs(pairs: DataFrame) -> DataFrame:
    """Return the cell pairs that are neither linked nor known to be transitively connected."""
    leaders = materialize(choose_leaders(pairs.filter("linked")), "leaders")
    unlinked = pairs.filter("NOT linked")
    for endpoint in ("a", "b"):
        unlinked = unlinked.join(
            leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint, "left"
        )
    return unlinked.filter(
        ~null_as_false(F.col("leader_a") == F.col("leader_b"))
    ).select("a", "b")


def _find_cell_edges(
    cells: DataFrame, members: DataFrame, by: Sequence[str], radius_m: int
) -> DataFrame:
    """Return edges that connect cells whose closest points are at most `radius_m` apart."""
    max_chord = geo.metres_to_chord(radius_m) + geo.CHORD_TIE_TOLERANCE
    candidates = _find_close_pairs(cells, by, 3 * max_chord).filter(
        geo.box_distance(("a.low_", "a.high_"), ("b.low_", "b.high_")) <= max_chord
    )
    endpoints = [F.col("a.id").alias("a"), F.col("b.id").alias("b")]
    pairs = materialize(
        candidates.select(*endpoints, (_pair_distance_m() <= radius_m).alias("linked")),
        "cells",
    )

    # If the representative points are inconclusive, search cell `b` from every point in cell `a`.
    unresolved = materialize(_filter_unresolved_pairs(pairs), "cells")
    probes = skew_join(members.withColumnRenamed("cell", "a"), unresolved, ["a"])
    targets = skew_join(
        members.withColumnRenamed("cell", "b"), unresolved, ["b"], "left_semi"
    )
    neighbours = find_k_nearest(probes, targets, by=["b"], within_m=radius_m)
    probe_cells = members.select(F.col("id").alias("probe"), F.col("cell").alias("a"))
    extra_edges = (
        skew_join(neighbours, probe_cells, ["probe"]).select("a", "b").distinct()
    )
    return pairs.filter("linked").select("a", "b").union(extra_edges)


def cluster_by_distance(
    points: DataFrame, radius_m: int, by: Sequence[str] = ()
) -> DataFrame:
    """Assign each `id` a `cluster`: the smallest id reachable in hops of at most `radius_m`.

    Neighbour pairs are never enumerated, as their number is quadratic in dense areas. Points are
    binned into cells small enough that all points in a cell are neighbours; only cells are linked.
    """
    cell_keys = [*by, *_CELL_COLUMNS]
    cell_size = geo.metres_to_chord(radius_m) / math.sqrt(3)
    binned = points.select(
        *by, "id", "latitude", "longitude", *geo.unit_vector()
    ).withColumns(_grid_cell_columns(cell_size))
    cell_aggs = [
        agg_expr
        for axis in geo.AXES
        for agg_expr in (
            F.min_by(axis, "id").alias(axis),
            F.min(axis).alias(f"low_{axis}"),
            F.max(axis).alias(f"high_{axis}"),
        )
    ]
    cells = materialize(
        binned.groupBy(*cell_keys).agg(F.min("id").alias("id"), *cell_aggs), "cells"
    )
    members = skew_join(
        binned, cells.select(*cell_keys, F.col("id").alias("cell")), cell_keys
    )
    members = materialize(
        members.select("id", "latitude", "longitude", "cell"), "members"
    )

    components = connected_components(
        _find_cell_edges(cells.drop(*_CELL_COLUMNS), members, by, radius_m)
    )
    labelled = skew_join(
        members, components.withColumnRenamed("node", "cell"), ["cell"], "left"
    )
    return labelled.select("id", F.coalesce("component", "cell").alias("cluster"))
