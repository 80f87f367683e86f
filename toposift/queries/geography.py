"""Where divisions and localities lie, what lies in what, and what lies close together."""

from pyspark.sql import DataFrame, SparkSession

from toposift.operators import clusters, codes, estimates, hierarchy, maps, outlines
from toposift.plans import cleaning
from toposift.queries.inputs import QueryInputs


def cross_border_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """Explode divisions that span multiple countries into one row per country."""
    inputs = QueryInputs(spark, folder)
    return codes.explode_cross_border_divisions(inputs.divisions, inputs.countries)


def first_order_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Link each lower-level division to its first-order parent and code list subdivision name."""
    inputs = QueryInputs(spark, folder)
    return hierarchy.link_first_order_parents(inputs.divisions, inputs.codes)


def hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up division and name counts by country, code and level, with a grand total."""
    return hierarchy.rollup_hierarchy(QueryInputs(spark, folder).divisions)


def inferred_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each division's parent and ancestor path from level and proximity."""
    return hierarchy.infer_hierarchy(QueryInputs(spark, folder).divisions)


def assign_localities(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each locality to the nearest second-order division in the same country."""
    return hierarchy.assign_localities(QueryInputs(spark, folder).gazetteer)


def country_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country's bounding box, handling antimeridian crossings."""
    return maps.compute_country_extents(QueryInputs(spark, folder).divisions)


def map_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counts and a label for each cell of three map grids."""
    return maps.build_map_grid(QueryInputs(spark, folder).divisions)


def coordinate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find divisions whose coordinates are numeric but implausible."""
    return maps.find_coordinate_outliers(QueryInputs(spark, folder).divisions)


def coordinate_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest corrections for outliers caused by swapped coordinates or a missing sign."""
    return maps.suggest_coordinate_repairs(QueryInputs(spark, folder).divisions)


def approx_coordinate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate coordinate quantiles for each country."""
    return estimates.estimate_coordinate_quantiles(QueryInputs(spark, folder).divisions)


def duplicate_division_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of features that are likely duplicates."""
    return clusters.find_duplicate_pairs(QueryInputs(spark, folder).divisions)


def duplicate_division_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster likely duplicates transitively and pick one canonical ID per cluster."""
    return clusters.cluster_duplicates(QueryInputs(spark, folder).divisions)


def cleaned_master(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a deduplicated master with valid coordinates and return each division's outcome."""
    inputs = QueryInputs(spark, folder)
    output = inputs.new_output()
    cleaning.run_cleaning(
        spark, inputs.path("admin_names"), inputs.path("country_codes"), output
    )
    place_cols = (
        "full_name",
        "desig_cd",
        "cc_ft",
        "country_name",
        "latitude",
        "longitude",
    )
    return cleaning.read_cleaned(spark, output).select(
        "ufi", "outcome", "master_ufi", *place_cols
    )


def locality_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster localities into settlements by density and identify isolated localities."""
    return clusters.cluster_settlements(
        QueryInputs(spark, folder).gazetteer.filter("kind = 'locality'")
    )


def subdivision_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Build an outline enclosing the divisions and localities of each first-order subdivision."""
    return outlines.build_subdivision_outlines(QueryInputs(spark, folder).gazetteer)
