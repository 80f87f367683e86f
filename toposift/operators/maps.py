"""Compute bounding boxes and map grids for divisions, and detect coordinate outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.functions import geo
from toposift.operators.joins import skew_join
from toposift.operators.ranking import Groups, compute_exact_medians
from toposift.sources.scratch import materialize

# Grid cell size in degrees for each zoom level, starting at 0.
CELL_DEGREES = (8.0, 1.0, 0.125)

# Arc lengths that differ by at most this many degrees are treated as equal.
ARC_TOLERANCE = 1e-9

# A division is an outlier if its distance to its country's centre exceeds this multiple of the
# median distance, and the country has enough divisions for that median to be meaningful.
OUTLIER_DISTANCE_FACTOR = 5
MIN_COUNTRY_SIZE = 10

# Common data entry errors, mapped to SQL expressions for the corrected latitude and longitude.
COORDINATE_CORRECTIONS = {
    "swapped": ("longitude", "latitude"),
    "latitude_sign": ("-latitude", "longitude"),
    "longitude_sign": ("latitude", "-longitude"),
}


def compute_country_extents(divisions: DataFrame) -> DataFrame:
    """Compute each country's bounding box; `west` exceeds `east` if it crosses the antimeridian."""
    valid_positions = divisions.dropna(subset="cc_ft").filter(geo.has_valid_position())
    meridians = valid_positions.groupBy(
        "cc_ft", geo.wrap_longitude().alias("east")
    ).agg(
        F.count("*").alias("divisions"),
        F.min("latitude").alias("south"),
        F.max("latitude").alias("north"),
    )
    meridians = materialize(meridians, "meridians")
    country_bounds = meridians.groupBy("cc_ft").agg(
        F.sum("divisions").alias("divisions"),
        F.min("south").alias("south"),
        F.max("north").alias("north"),
        F.min("east").alias("least"),
        F.max("east").alias("greatest"),
    )

    # An arc covering all longitudes either runs from the minimum to the maximum, or skips the gap
    # between two consecutive longitudes and crosses the antimeridian instead.
    gaps = Groups.of(meridians, "cc_ft").least_so_far(
        meridians.select("cc_ft", "east"), [F.desc("east")], "west", F.col("east")
    )
    arcs = skew_join(gaps, country_bounds, ["cc_ft"]).withColumns(
        {
            "length": F.expr("coalesce(360 - (west - east), greatest - least)"),
            "west": F.coalesce("west", "least"),
        }
    )
    # Prune early: few gaps are wide enough to give an arc as short as the non-crossing one.
    candidate_arcs = arcs.filter(
        F.col("length") <= F.col("greatest") - F.col("least") + ARC_TOLERANCE
    )
    min_lengths = candidate_arcs.groupBy("cc_ft").agg(F.min("length").alias("shortest"))
    return (
        skew_join(candidate_arcs, min_lengths, ["cc_ft"])
        .filter(F.col("length") <= F.col("shortest") + ARC_TOLERANCE)
        .groupBy("cc_ft", "divisions", "south", "north")
        .agg(F.min("west").alias("west"), F.min_by("east", "west").alias("east"))
    )


def build_map_grid(
    divisions: DataFrame, cell_degrees: Sequence[float] = CELL_DEGREES
) -> DataFrame:
    """Count divisions per zoom and grid cell, and label each cell by its highest-level division."""
    zooms = F.posexplode(F.lit(list(cell_degrees))).alias("zoom", "degrees")
    label = F.min(F.struct("desig_cd", "ufi", "full_name"))
    return (
        divisions.filter(geo.has_valid_position())
        .select("*", zooms)
        .groupBy(
            "zoom",
            F.floor(F.col("latitude") / F.col("degrees")).cast("int").alias("cell_row"),
            F.floor(geo.wrap_longitude() / F.col("degrees"))
            .cast("int")
            .alias("cell_col"),
        )
        .agg(
            F.count("*").alias("divisions"),
            F.count_distinct("cc_ft").alias("countries"),
            label["ufi"].alias("label_ufi"),
            label["full_name"].alias("label_name"),
        )
    )


def with_distance_from_centre(places: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's distance from its group's outlier-robust centre. Expects valid positions.

    The centre (`centre_x` to `centre_z`) is the normalized per-axis median of the unit vectors.
    Each row gets its `distance_m` from the centre, plus its group's `median` distance and `size`.
    Groups whose median vector is zero have no centre and are dropped.
    """
    vectors = places.dropna(subset=list(keys)).select("*", *geo.unit_vector())
    components = vectors.unpivot([*keys, "ufi"], list(geo.AXES), "axis", "value")
    axis_medians = compute_exact_medians(components, [*keys, "axis"], "value", "ufi")
    median_vectors = axis_medians.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
            for axis in geo.AXES
        ]
    )
    length = geo.vector_length(geo.AXES)
    centres = median_vectors.filter(length > 0).select(
        *keys,
        *[F.try_divide(axis, length).alias(f"centre_{axis}") for axis in geo.AXES],
    )
    distance = geo.chord_to_metres(geo.chord_distance("", "centre_"))
    distances = skew_join(vectors, centres, keys).withColumn("distance_m", distance)
    distances = materialize(distances, "distances")
    return skew_join(
        distances, compute_exact_medians(distances, keys, "distance_m", "ufi"), keys
    )


def _materialize_positions(divisions: DataFrame) -> DataFrame:
    return materialize(
        divisions.select("ufi", "cc_ft", "latitude", "longitude"), "positions"
    )


def _filter_large_countries(positions: DataFrame) -> DataFrame:
    distances = with_distance_from_centre(
        positions.filter(geo.has_valid_position()), ["cc_ft"]
    )
    return distances.filter(F.col("size") >= MIN_COUNTRY_SIZE)


def _is_distance_outlier() -> Column:
    return F.col("distance_m") > OUTLIER_DISTANCE_FACTOR * F.col("median")


def _find_outliers(positions: DataFrame, distances: DataFrame) -> DataFrame:
    invalid_positions = positions.filter(~geo.has_valid_position()).withColumn(
        "problem", F.when(geo.is_in_range(), "zero").otherwise("out_of_range")
    )
    distance_outliers = distances.filter(_is_distance_outlier()).select(
        *positions.columns, F.lit("far").alias("problem"), "distance_m"
    )
    return distance_outliers.unionByName(invalid_positions, allowMissingColumns=True)


def find_coordinate_outliers(divisions: DataFrame) -> DataFrame:
    """Find divisions that are `out_of_range`, at `zero`, or `far` from their country's centre."""
    positions = _materialize_positions(divisions)
    return _find_outliers(positions, _filter_large_countries(positions))


def suggest_coordinate_repairs(divisions: DataFrame) -> DataFrame:
    """Suggest the fix nearest the country's centre for outliers explained by a data entry error."""
    positions = _materialize_positions(divisions)
    distances = _filter_large_countries(positions)
    centres = distances.select(
        "cc_ft", *geo.axis_columns("centre_"), "median"
    ).distinct()
    repaired_cols = ("repaired_latitude", "repaired_longitude")
    fixes = [
        f"'{error_type}', {latitude}, {longitude}"
        for error_type, (latitude, longitude) in COORDINATE_CORRECTIONS.items()
    ]
    candidate_repairs = (
        skew_join(_find_outliers(positions, distances), centres, ["cc_ft"])
        .select(
            "*",
            F.expr(f"stack({len(fixes)}, {', '.join(fixes)})").alias(
                "slip", *repaired_cols
            ),
        )
        .filter(geo.has_valid_position(*repaired_cols))
        .select("*", *geo.unit_vector("", *repaired_cols))
        .withColumn(
            "distance_m", geo.chord_to_metres(geo.chord_distance("", "centre_"))
        )
    )
    best_repair = F.min(F.struct("distance_m", "slip", *repaired_cols)).alias("best")
    repairs = (
        candidate_repairs.filter(~_is_distance_outlier())
        .groupBy(*positions.columns)
        .agg(best_repair)
    )
    return repairs.select(*positions.columns, "best.*")
