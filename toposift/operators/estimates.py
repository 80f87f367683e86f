"""Approximate profiling of a large gazetteer with fixed-size sketches and a reproducible sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toposift.functions.geo import has_valid_position
from toposift.functions.values import null_as_zero
from toposift.operators.ranking import top_n_per_group
from toposift.sources.scratch import materialize

# 2 ** 14 registers give HyperLogLog a standard error of 0.8 percent.
SKETCH_BITS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (1, 25, 50, 75, 99)

SAMPLE_SIZE = 5
SAMPLE_SEED = 42


def estimate_country_cardinality(names: DataFrame) -> DataFrame:
    """Estimate distinct features and spellings per country, and overall by merging the sketches."""
    sketch_columns = {"features": "ufi", "spellings": "full_name"}
    country_sketches = (
        names.dropna(subset="cc_ft")
        .groupBy("cc_ft")
        .agg(
            F.count("*").alias("name_rows"),
            *[
                F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in sketch_columns.items()
            ],
        )
        .withColumn("grain", F.explode(F.lit(["country", "all"])))
    )
    total_placeholder = names.sparkSession.range(1).select(F.lit("all").alias("grain"))
    country_key = (
        F.when(F.col("grain") == "country", F.col("cc_ft")).otherwise("").alias("cc_ft")
    )
    return (
        country_sketches.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("grain", country_key)
        .agg(
            null_as_zero(F.sum("name_rows")).alias("name_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ],
        )
    )


def estimate_coordinate_quantiles(
    divisions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate latitude and longitude quantiles per country, as a bounding box without outliers."""
    valid_divisions = divisions.dropna(subset="cc_ft").filter(has_valid_position())
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        valid_divisions.unpivot("cc_ft", ["latitude", "longitude"], "axis", "value")
        .groupBy("cc_ft", "axis")
        .agg(
            F.count("*").alias("divisions"),
            F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return quantiles.select(
        "*", F.explode(percentile_map).alias("pct", "degrees")
    ).select("cc_ft", "axis", "pct", "divisions", "degrees")


def stratified_sample(
    divisions: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample up to `n` divisions from each country and level.

    Rows are ranked by a hash of the seed and id, so the sample is independent of input
    partitioning and deterministic across task retries.
    """
    country = F.coalesce("cc_ft", F.lit("")).alias("cc_ft")
    population = materialize(
        divisions.select(country, "desig_cd", "ufi", "full_name"), "divisions"
    )
    stratum_keys = ["cc_ft", "desig_cd"]
    sample = top_n_per_group(
        population, stratum_keys, [F.xxhash64(F.lit(seed), "ufi"), "ufi"], n, "pick_no"
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    sample_with_sizes = sample.join(stratum_sizes, stratum_keys)
    return sample_with_sizes.select(
        *stratum_keys, "pick_no", "stratum_size", "ufi", "full_name"
    )
