"""Derive the division hierarchy from administrative codes and spatial proximity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toposift.functions.geo import has_valid_position
from toposift.functions.rules import is_general_code
from toposift.functions.values import null_as_zero
from toposift.operators.joins import broadcast_if_small, skew_join
from toposift.operators.nearest import find_k_nearest
from toposift.schemas import ORDERED_LEVELS, SUBDIVISION_CODE
from toposift.sources.scratch import materialize

_REGION_KEYS = ["cc_ft", "adm1"]


def link_first_order_parents(divisions: DataFrame, codes: DataFrame) -> DataFrame:
    """Join each lower-level division to its ADM1 parent and the name listed for its `adm1` code."""
    divisions = materialize(
        divisions.select("ufi", "full_name", "desig_cd", *_REGION_KEYS), "divisions"
    )
    has_specific_code = ~is_general_code("adm1")
    parents = (
        divisions.filter((F.col("desig_cd") == "ADM1") & has_specific_code)
        .groupBy(*_REGION_KEYS)
        .agg(
            F.count("*").alias("parents"),
            F.min("ufi").alias("parent_ufi"),
            F.min_by("full_name", "ufi").alias("parent_name"),
        )
    )
    code_names = (
        codes.groupBy(F.col(SUBDIVISION_CODE).alias("adm1"))
        .agg(F.min("name").alias("listed_name"))
        .filter(has_specific_code)
    )
    children = divisions.filter(~F.col("desig_cd").startswith("ADM1"))
    with_parents = skew_join(children, parents, _REGION_KEYS, "left")
    return with_parents.join(broadcast_if_small(code_names), "adm1", "left").select(
        "ufi",
        "adm1",
        null_as_zero("parents").alias("parents"),
        "parent_ufi",
        "parent_name",
        "listed_name",
    )


def rollup_hierarchy(divisions: DataFrame) -> DataFrame:
    """Roll up counts by country, first-order code and level, with the grand total at depth 0."""
    keys = [*_REGION_KEYS, "desig_cd"]
    leaf_counts = divisions.groupBy(*keys).agg(
        F.count("*").alias("divisions"),
        F.sum("candidates").alias("name_rows"),
        F.count_if(F.col("nt") == "N").alias("approved"),
    )
    depths = F.explode(F.sequence(F.lit(0), F.lit(len(keys))))
    masked_keys = {
        name: F.when(F.col("depth") > i, F.col(name)) for i, name in enumerate(keys)
    }
    # Unlike `rollup`, this emits a grand total row even if the input is empty.
    total_row = divisions.sparkSession.range(1).select(F.lit(0).alias("depth"))
    return (
        leaf_counts.withColumn("depth", depths)
        .withColumns(masked_keys)
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("depth", *keys)
        .agg(
            *[
                null_as_zero(F.sum(name)).alias(name)
                for name in ("divisions", "name_rows", "approved")
            ]
        )
    )


def assign_localities(gazetteer: DataFrame) -> DataFrame:
    """Assign each locality in a combined gazetteer to the nearest ADM2 division in its country."""
    filtered = gazetteer.filter("kind = 'locality' OR desig_cd = 'ADM2'").select(
        F.col("ufi").alias("id"), "kind", "full_name", "cc_ft", "latitude", "longitude"
    )
    places = materialize(filtered, "places")
    localities = places.filter("kind = 'locality'")
    districts = places.filter("kind = 'division'")
    names = districts.select(
        F.col("id").alias("target"), F.col("full_name").alias("division_name")
    )
    nearest = skew_join(
        find_k_nearest(localities, districts, by=["cc_ft"]), names, ["target"]
    )
    return localities.join(nearest, F.col("id") == F.col("probe"), "left").select(
        F.col("id").alias("locality_ufi"),
        F.col("target").alias("division_ufi"),
        "division_name",
        "distance_m",
    )


def _with_tiers(nodes: DataFrame) -> DataFrame:
    """Return each node's `region_no`, `depth` among that region's levels, and `is_lowest` flag."""
    level_masks = (
        nodes.dropna().groupBy(*_REGION_KEYS).agg(F.bit_or("order_bit").alias("orders"))
    )
    regions = materialize(
        level_masks.withColumn("region_no", F.monotonically_increasing_id()), "orders"
    )
    depth = F.expr(
        "IF(id IS NULL, 0, bit_count(coalesce(orders, 0) & (order_bit - 1))) AS depth"
    )
    joined = skew_join(nodes, broadcast_if_small(regions), _REGION_KEYS, "left")
    is_lowest = F.expr("orders < 2 * order_bit AS is_lowest")
    return joined.select("id", "region_no", depth, is_lowest, "latitude", "longitude")


def _infer_parents(nodes: DataFrame) -> DataFrame:
    """Find each node's nearest `parent` one tier up in its region, and that parent's `depth`."""
    probes = nodes.filter("depth > 0").withColumn("depth", F.col("depth") - 1)
    nearest = find_k_nearest(
        probes, nodes.filter("NOT is_lowest"), by=["region_no", "depth"]
    )
    return nearest.selectExpr("probe AS ufi", "target AS parent", "depth")


def infer_hierarchy(divisions: DataFrame) -> DataFrame:
    """Infer the parent and root-first ancestry of divisions with a valid position and known level."""
    eligible = divisions.filter(
        has_valid_position() & F.col("desig_cd").isin(*ORDERED_LEVELS)
    ).select(
        F.col("ufi").alias("id"),
        F.expr("shiftleft(1, try_cast(right(desig_cd, 1) AS int)) AS order_bit"),
        *_REGION_KEYS,
        "latitude",
        "longitude",
    )
    nodes = _with_tiers(materialize(eligible, "divisions"))
    edges = materialize(_infer_parents(nodes), "parents")

    # Build ancestry paths top-down, so each division joins only to the tier directly above it.
    paths = nodes.filter("depth = 0").selectExpr("id AS ufi", "array(id) AS ancestry")
    tier = edges.filter("depth = 0").selectExpr("ufi", "array(parent, ufi) AS ancestry")
    for depth in range(1, len(ORDERED_LEVELS) - 1):
        paths = paths.union(tier)
        parents = tier.withColumnRenamed("ufi", "parent")
        children = skew_join(
            edges.filter(F.col("depth") == depth), parents, ["parent"], "left"
        )
        tier = children.selectExpr("ufi", "concat(ancestry, array(ufi)) AS ancestry")
    parent = F.try_element_at("ancestry", F.lit(-2)).alias("parent_ufi")
    root = F.col("ancestry")[0].alias("root_ufi")
    return paths.union(tier).select("ufi", parent, root, "ancestry")
