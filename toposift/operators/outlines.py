"""Outlines of first-order subdivisions, estimated from the places with each subdivision code.

An outline is the smallest bounding polygon whose edges face a fixed set of directions (a k-DOP).
It needs only the maximum extent in each direction, which aggregates in parallel, whereas a convex
hull would collect all places of a subdivision in one task. Edges are straight lines in longitude
and latitude, matching how maps render them.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    chord_distance,
    chord_to_metres,
    has_valid_position,
    unit_vector,
)
from toposift.functions.rules import is_general_code
from toposift.operators.joins import skew_join
from toposift.operators.maps import with_distance_from_centre
from toposift.sources.scratch import materialize

POLYGON_SIDES = 24

# Buffer around the outermost places, so that even a single place has a non-zero area.
MARGIN_M = 1_000

OUTLIER_DISTANCE_FACTOR = 10.0
INLIER_RADIUS_M = 25_000

_ANGLE_STEP = 2 * math.pi / POLYGON_SIDES
_METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def _with_centre_offsets(places: DataFrame) -> DataFrame:
    """Add `north` and `east` offsets from the centre, both scaled to degrees of latitude."""
    centred = places.withColumns(
        {
            "centre_latitude": F.expr(
                "degrees(atan2(centre_z, hypot(centre_x, centre_y)))"
            ),
            "centre_longitude": F.expr("degrees(atan2(centre_y, centre_x))"),
            "shrink": F.expr("greatest(hypot(centre_x, centre_y), 1e-3D)"),
        }
    )
    return centred.withColumns(
        {
            "east": F.expr(
                "(pmod(longitude - centre_longitude + 180, 360) - 180) * shrink"
            ),
            "north": F.expr("latitude - centre_latitude"),
        }
    )


def _point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def _polygon_vertex(reach: Column, side: Column) -> Column:
    """Return longitude `x` and latitude `y` where a side intersects the next, counterclockwise."""
    next_reach = F.col("reaches")[(side + 1) % POLYGON_SIDES]
    angle = side * _ANGLE_STEP
    next_angle = (side + 1) * _ANGLE_STEP
    east = (reach * F.sin(next_angle) - next_reach * F.sin(angle)) / math.sin(
        _ANGLE_STEP
    )
    north = (next_reach * F.cos(angle) - reach * F.cos(next_angle)) / math.sin(
        _ANGLE_STEP
    )
    return _point(
        F.col("meridian") + east / F.col("shrink"), F.col("centre_latitude") + north
    )


def _next_vertex(idx: Column) -> Column:
    return F.col("ring")[(idx + 1) % F.size("ring")]


def _clip_ring(axis: str, sign: int, limit: Column) -> Column:
    """Clip the convex `ring` along `axis` to an upper (`sign` 1) or lower (`sign` -1) limit."""

    def clip_edge(start: Column, idx: Column) -> Column:
        end = _next_vertex(idx)
        start_dist, end_dist = (sign * (point[axis] - limit) for point in (start, end))
        intersection = (
            start[a] + (end[a] - start[a]) * start_dist / (start_dist - end_dist)
            for a in "xy"
        )
        return F.array(
            F.when(start_dist <= 0, start),
            F.when(start_dist * end_dist < 0, _point(*intersection)),
        )

    return F.array_compact(F.flatten(F.transform("ring", clip_edge)))


def _split_at_antimeridian(shapes: DataFrame) -> DataFrame:
    """Build each shape's `ring` within map bounds, or two rings if it crosses the antimeridian."""
    meridians = F.explode(
        F.array(*[F.col("centre_longitude") + offset for offset in (-360, 0, 360)])
    )
    shifted = shapes.withColumn("meridian", meridians)
    parts = shifted.withColumn("ring", F.transform("reaches", _polygon_vertex))
    # Limit shapes near a pole to just under 360 degrees of longitude so their parts never touch.
    max_half_width = 179.9999
    for boundary in (
        ("x", 1, F.least(F.lit(180), F.col("meridian") + max_half_width)),
        ("x", -1, F.greatest(F.lit(-180), F.col("meridian") - max_half_width)),
        ("y", 1, F.lit(90)),
        ("y", -1, F.lit(-90)),
    ):
        parts = parts.withColumn("ring", _clip_ring(*boundary))
    return parts


def _area_km2() -> Column:
    def signed_edge_area(start: Column, idx: Column) -> Column:
        end = _next_vertex(idx)
        return F.radians(start["x"] - end["x"]) * F.sin(
            F.radians(start["y"] + end["y"]) / 2
        )

    total = F.aggregate(
        F.transform("ring", signed_edge_area), F.lit(0.0), lambda acc, x: acc + x
    )
    return total * (EARTH_RADIUS_M / 1_000) ** 2


def _build_outlines(shapes: DataFrame) -> DataFrame:
    """Compute the `area_km2` and WKT `outline` for each subdivision code."""
    vertices = F.transform(
        "ring", lambda vertex: F.format_string("%.5f %.5f", vertex["x"], vertex["y"])
    )
    closed_ring = F.array_join(F.array_append("corners", F.get("corners", 0)), ", ")
    polygon = F.when(F.size("corners") > 2, F.format_string("((%s))", closed_ring))
    outlines = (
        _split_at_antimeridian(shapes)
        .withColumn("corners", F.array_distinct(vertices))
        .groupBy("adm1", "places", "centre_latitude", "centre_longitude")
        .agg(
            F.round(F.sum(_area_km2()), 2).alias("area_km2"),
            F.sort_array(F.collect_list(polygon)).alias("outline"),
        )
    )
    wkt_body = F.array_join("outline", ", ")
    multipolygon = F.when(
        F.size("outline") > 1, F.format_string("MULTIPOLYGON (%s)", wkt_body)
    )
    return outlines.withColumn(
        "outline", multipolygon.otherwise(F.format_string("POLYGON %s", wkt_body))
    )


def _summarize_codes(places: DataFrame) -> DataFrame:
    """Return each code's place count (`coded`), most common country and its count (`votes`)."""
    country_counts = places.groupBy("adm1", "cc_ft").agg(F.count("*").alias("votes"))
    sort_key = F.struct(F.isnull("cc_ft"), -F.col("votes"), "cc_ft")
    top_country = [F.min_by(name, sort_key).alias(name) for name in ("cc_ft", "votes")]
    return country_counts.groupBy("adm1").agg(
        *top_country, F.sum("votes").alias("coded")
    )


def _find_country_outliers(
    places: DataFrame, codes: DataFrame, is_outlier: Column
) -> DataFrame:
    """Find places far from the centre of their code's country, excluding overseas subdivisions.

    A code with only two places, or one used by many countries, is not enough on its own to
    identify outliers.
    """
    with_country = skew_join(
        places.withColumnRenamed("cc_ft", "named"), codes, ["adm1"]
    )
    outliers = with_distance_from_centre(with_country, ["cc_ft"]).filter(is_outlier)
    outlier_counts = outliers.filter("named = cc_ft").groupBy("adm1", "votes").count()
    overseas_codes = outlier_counts.filter("2 * count > votes").select("adm1")
    return skew_join(outliers, overseas_codes, ["adm1"], "left_anti").select("ufi")


def _with_distance_from_inliers(places: DataFrame, inliers: DataFrame) -> DataFrame:
    """Add each place's distance to the centre of its code's `inliers`, and their `median` distance.

    This keeps a subdivision intact when it straddles its country's outlier threshold.
    """
    centre_columns = [f"centre_{axis}" for axis in AXES]
    inlier_stats = with_distance_from_centre(inliers, ["adm1"]).select(
        "adm1", *centre_columns, "median"
    )
    with_centre = skew_join(
        places.select("*", *unit_vector()), inlier_stats.distinct(), ["adm1"]
    )
    return with_centre.withColumn(
        "distance_m", chord_to_metres(chord_distance("", "centre_"))
    )


def build_subdivision_outlines(
    gazetteer: DataFrame,
    outlier_factor: float = OUTLIER_DISTANCE_FACTOR,
    inlier_radius_m: float = INLIER_RADIUS_M,
) -> DataFrame:
    """Return the main country, place count, centre, area and WKT outline per specific ADM1 code.

    A place is an outlier, counted in `strays` and excluded from the outline, if its distance from
    its code's centre exceeds both `inlier_radius_m` and `outlier_factor` times the median distance.
    Country-level outliers by the same rule contribute to neither the centre nor the median. Raising
    the factor above the default barely improves coverage of held-out places; an infinite radius
    encloses every place. Places with several codes belong to no single subdivision and are ignored.
    """
    # Prepend a dash to also match general codes that are missing their country prefix.
    is_general = is_general_code(F.concat(F.lit("-"), "adm1"))
    eligible = gazetteer.filter(
        has_valid_position() & ~is_general & ~F.col("adm1").contains(",")
    )
    places = materialize(
        eligible.select("ufi", "cc_ft", "adm1", "latitude", "longitude"), "places"
    )
    threshold_m = F.greatest(outlier_factor * F.col("median"), F.lit(inlier_radius_m))
    is_outlier = F.col("distance_m") > threshold_m
    codes = _summarize_codes(places)
    inliers = materialize(
        places.join(
            _find_country_outliers(places, codes, is_outlier), "ufi", "left_anti"
        ),
        "places",
    )
    extent_exprs = [
        f"max(IF(inside, east * cos({side * _ANGLE_STEP}D) + north * sin({side * _ANGLE_STEP}D), NULL))"
        f" + {MARGIN_M / _METRES_PER_DEGREE}D"
        for side in range(POLYGON_SIDES)
    ]
    shapes = (
        _with_centre_offsets(_with_distance_from_inliers(places, inliers))
        .withColumn("inside", ~is_outlier)
        .groupBy("adm1", "centre_latitude", "centre_longitude", "shrink")
        .agg(
            F.count_if("inside").alias("places"),
            F.expr(f"array({', '.join(extent_exprs)})").alias("reaches"),
        )
    )
    outlier_count = (F.col("coded") - F.col("places")).alias("strays")
    geometry = ("centre_latitude", "centre_longitude", "area_km2", "outline")
    return (
        _build_outlines(shapes)
        .join(codes, "adm1")
        .select("cc_ft", "adm1", "places", outlier_count, *geometry)
    )
