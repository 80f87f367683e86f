"""Clean raw divisions: repair coordinates, quarantine invalid positions and deduplicate places."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toposift.functions.geo import has_valid_position
from toposift.operators.clusters import DUPLICATE_RADIUS_M, cluster_duplicates
from toposift.operators.joins import broadcast_if_small, skew_join
from toposift.operators.maps import suggest_coordinate_repairs
from toposift.sources.scratch import materialize

KEPT = "kept"
MERGED = "merged"
QUARANTINED = "quarantined"


def repair_positions(divisions: DataFrame) -> DataFrame:
    """Correct coordinates that match a common data-entry error, and record the error type in `slip`."""
    repairs = suggest_coordinate_repairs(divisions).drop(
        "cc_ft", "latitude", "longitude"
    )
    coordinate_exprs = {
        axis: F.coalesce(f"repaired_{axis}", axis) for axis in ("latitude", "longitude")
    }
    repaired = divisions.join(repairs, "ufi", "left").withColumns(coordinate_exprs)
    return repaired.select(*divisions.columns, "slip")


def _with_country_name(divisions: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `country_name`, using the minimum short name per code so duplicates don't fan out the join."""
    country_names = countries.groupBy(F.col("country_code").alias("cc_ft")).agg(
        F.min("short_name").alias("country_name")
    )
    joined = skew_join(divisions, broadcast_if_small(country_names), ["cc_ft"], "left")
    return joined.select(*divisions.columns, "country_name")


def clean_divisions(
    divisions: DataFrame, countries: DataFrame, radius_m: int = DUPLICATE_RADIUS_M
) -> DataFrame:
    """Return every division with its repaired coordinates, `outcome` and `master_ufi`.

    Divisions without a valid position are `quarantined` and have a null `master_ufi`. Duplicates are
    clustered after repair; the smallest id in each cluster is `kept` and the rest are `merged` into it.
    """
    repaired = materialize(
        repair_positions(materialize(divisions, "divisions")), "repaired"
    )
    clusters = cluster_duplicates(repaired, radius_m).select("ufi", "cluster_ufi")
    master_ufi = F.when(has_valid_position(), F.coalesce("cluster_ufi", "ufi"))
    outcome = F.when(master_ufi.isNull(), QUARANTINED).when(
        master_ufi == F.col("ufi"), KEPT
    )
    classified = repaired.join(clusters, "ufi", "left").select(
        "ufi",
        outcome.otherwise(MERGED).alias("outcome"),
        master_ufi.alias("master_ufi"),
        *repaired.drop("ufi").columns,
    )
    return _with_country_name(classified, countries)
