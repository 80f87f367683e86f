"""Spatial clustering: detect duplicate divisions and group localities into settlements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toposift.functions.geo import has_valid_position
from toposift.functions.text import name_key
from toposift.operators.joins import skew_join, with_group_size
from toposift.operators.nearest import find_k_nearest
from toposift.operators.neighbours import cluster_by_distance, find_pairs_within_radius
from toposift.sources.scratch import materialize

DUPLICATE_RADIUS_M = 3_000
SETTLEMENT_RADIUS_M = 2_000
MIN_CORE_NEIGHBOURS = 3

_BLOCKING_KEYS = ["cc_ft", "desig_cd", "name_key"]


def _filter_comparable(divisions: DataFrame) -> DataFrame:
    """Keep divisions with a valid position and non-null blocking keys (country, level, name key)."""
    geolocated = divisions.filter(has_valid_position()).select(
        F.col("ufi").alias("id"),
        "latitude",
        "longitude",
        "cc_ft",
        "desig_cd",
        name_key("full_name").alias("name_key"),
    )
    return materialize(geolocated.dropna(subset=_BLOCKING_KEYS), "divisions")


def _find_duplicate_candidates(divisions: DataFrame) -> DataFrame:
    """Return the comparable divisions that share their blocking keys with at least one other."""
    comparable = _filter_comparable(divisions)
    duplicate_keys = (
        comparable.groupBy(*_BLOCKING_KEYS).count().filter(F.col("count") > 1)
    )
    return materialize(
        skew_join(comparable, duplicate_keys, _BLOCKING_KEYS, "left_semi"), "namesakes"
    )


def find_duplicate_pairs(
    divisions: DataFrame, radius_m: int = DUPLICATE_RADIUS_M
) -> DataFrame:
    """Pairs of divisions with the same country, level and name that lie close together.

    A place entered n times has n * (n - 1) / 2 pairs; `duplicate_clusters` stays linear.
    """
    return find_pairs_within_radius(
        _find_duplicate_candidates(divisions), radius_m, _BLOCKING_KEYS
    ).select(
        F.col("a").alias("ufi_a"), F.col("b").alias("ufi_b"), "name_key", "distance_m"
    )


def cluster_duplicates(
    divisions: DataFrame, radius_m: int = DUPLICATE_RADIUS_M
) -> DataFrame:
    """Group likely duplicates into connected components, each identified by its smallest feature id."""
    clusters = cluster_by_distance(
        _find_duplicate_candidates(divisions), radius_m, _BLOCKING_KEYS
    )
    members = materialize(clusters.toDF("ufi", "cluster_ufi"), "clusters")
    sized_members = with_group_size(members, ["cluster_ufi"], "cluster_size")
    return sized_members.filter(F.col("cluster_size") > 1).select(
        "ufi", "cluster_ufi", "cluster_size"
    )


def match_delivered_divisions(
    delivered: DataFrame, stored: DataFrame, radius_m: int = DUPLICATE_RADIUS_M
) -> DataFrame:
    """Match each delivered division against the stored ones, returning any match as `stored_ufi`.

    The `outcome` is `known_id` if the id is already stored, `duplicate` if a stored division with the
    same country, level and name lies within the radius, and `added` otherwise. Delivered divisions
    are not compared with each other.
    """
    stored_ids = stored.select("ufi", F.col("ufi").alias("same_ufi"))
    probes = _filter_comparable(delivered.join(stored_ids, "ufi", "left_anti"))
    targets = materialize(
        skew_join(_filter_comparable(stored), probes, _BLOCKING_KEYS, "left_semi")
    )
    nearest = find_k_nearest(probes, targets, by=_BLOCKING_KEYS, within_m=radius_m)
    matches = nearest.select(F.col("probe").alias("ufi"), "target", "distance_m")
    outcome = (
        F.when(F.isnotnull("same_ufi"), "known_id")
        .when(F.isnotnull("target"), "duplicate")
        .otherwise("added")
    )
    stored_ufi = F.coalesce("same_ufi", "target").alias("stored_ufi")
    joined = delivered.join(stored_ids, "ufi", "left").join(matches, "ufi", "left")
    return joined.select(
        "ufi", "full_name", "cc_ft", outcome.alias("outcome"), stored_ufi, "distance_m"
    )


def cluster_settlements(
    localities: DataFrame,
    radius_m: int = SETTLEMENT_RADIUS_M,
    min_neighbours: int = MIN_CORE_NEIGHBOURS,
) -> DataFrame:
    """Cluster the localities that have a valid position using DBSCAN.

    A `core` point has at least `min_neighbours` others within the radius, and neighbouring cores form
    a cluster. An `edge` (border) point joins the cluster of its nearest core. The rest are `isolated`.
    """
    geolocated = localities.filter(has_valid_position()).select(
        F.col("ufi").alias("id"), "latitude", "longitude"
    )
    points = materialize(geolocated, "localities")

    # A point's k-NN result includes itself. Points with k results are cores; shorter results are exhaustive.
    knn = materialize(
        find_k_nearest(points, points, min_neighbours + 1, within_m=radius_m),
        "neighbours",
    )
    core_ids = knn.filter(F.col("rank_no") > min_neighbours).select(
        F.col("probe").alias("id")
    )
    cores = materialize(
        cluster_by_distance(points.join(core_ids, "id", "left_semi"), radius_m), "cores"
    )

    nearest_core = (
        skew_join(knn, cores.withColumnRenamed("id", "target"), ["target"])
        .groupBy(F.col("probe").alias("id"))
        .agg(F.min_by("cluster", "rank_no").alias("nearest_cluster"))
    )
    member_kind = (
        F.when(F.col("cluster").isNotNull(), "core")
        .when(F.col("nearest_cluster").isNotNull(), "edge")
        .otherwise("isolated")
    )
    members = (
        points.join(cores, "id", "left")
        .join(nearest_core, "id", "left")
        .select(
            F.col("id").alias("ufi"),
            member_kind.alias("member_kind"),
            F.coalesce("cluster", "nearest_cluster").alias("cluster_ufi"),
        )
    )
    sized_members = with_group_size(members, ["cluster_ufi"], "cluster_size")
    return sized_members.select(*members.columns, "cluster_size")
