"""Build labels that disambiguate divisions with the same name in lookup results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toposift.functions.rules import is_general_code
from toposift.functions.text import name_key
from toposift.operators.joins import skew_join, with_group_size
from toposift.schemas import SUBDIVISION_CODE
from toposift.sources.scratch import materialize

UNKNOWN = "?"

# Appended to a name in this order until it is unique. The feature id is the always-unique fallback.
_SHARED_QUALIFIERS = ("country", "subdivision", "desig_cd")


def _with_qualifiers(
    divisions: DataFrame, countries: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return named divisions with their `key` and `qualifiers`, using the minimum name per code."""
    country_names = countries.groupBy(F.col("country_code").alias("cc_ft")).agg(
        F.min("short_name").alias("country")
    )
    specific_codes = codes.filter(~is_general_code(SUBDIVISION_CODE))
    subdivision_names = specific_codes.groupBy(
        F.col(SUBDIVISION_CODE).alias("adm1")
    ).agg(F.min("name").alias("subdivision"))
    joined = skew_join(divisions, country_names, ["cc_ft"], "left")
    joined = skew_join(joined, subdivision_names, ["adm1"], "left")
    qualifiers = F.array(*_SHARED_QUALIFIERS, F.col("ufi").cast("string")).alias(
        "qualifiers"
    )
    return (
        joined.withColumn("country", F.coalesce("country", "cc_ft"))
        .select("ufi", "full_name", name_key("full_name").alias("key"), qualifiers)
        .dropna(subset="key")
    )


def build_unique_labels(
    divisions: DataFrame, countries: DataFrame, codes: DataFrame
) -> DataFrame:
    """Append country, subdivision, level and id to each name, stopping once it is unique.

    Names are compared by key. Returns `ufi`, `label`, `depth` (the number of qualifiers used) and
    `namesakes` (the number of other divisions with that key). Divisions with no key are dropped.
    """
    qualified = materialize(_with_qualifiers(divisions, countries, codes), "divisions")
    depths = range(len(_SHARED_QUALIFIERS) + 1)
    unique_labels = (
        qualified.withColumn("depth", F.explode(F.lit(list(depths))))
        .groupBy("key", "depth", F.slice("qualifiers", 1, F.col("depth")))
        .agg(F.count("*").alias("sharing"), F.min("ufi").alias("ufi"))
        .filter("sharing = 1")
    )
    min_depths = unique_labels.groupBy("ufi").agg(F.min("depth").alias("depth"))
    labelled = with_group_size(qualified, ["key"], "sharing").join(
        min_depths, "ufi", "left"
    )
    parts = F.array_prepend(
        F.slice("qualifiers", 1, F.col("depth")), F.col("full_name")
    )
    return labelled.fillna({"depth": len(depths)}).select(
        "ufi",
        F.array_join(parts, ", ", UNKNOWN).alias("label"),
        "depth",
        (F.col("sharing") - 1).alias("namesakes"),
    )
