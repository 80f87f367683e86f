"""Aggregations over name variants, including those dropped during deduplication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toposift.functions.text import name_key
from toposift.operators.joins import skew_join
from toposift.operators.names import first_filled

# Matches an integer of up to nine digits as an element of a comma-separated list.
_DISPLAY_CONTEXT_REGEX = r"(?U)(?:\A|,)\s*+([0-9]{1,9})\s*+(?=,|\z)"


def deduplicate_names(candidates: DataFrame) -> DataFrame:
    """Return one row per feature and spelling, keeping the best (lowest) preference."""
    return candidates.groupBy("ufi", "full_name").agg(
        F.min("preference").alias("preference")
    )


def aggregate_alternate_names(candidates: DataFrame) -> DataFrame:
    """Collect each division's alternate spellings into an array ordered by preference.

    Names are deduplicated first, so the aggregation buffers no more than the output row
    holds. Use `deduplicate_names` to get the same spellings as separate rows.
    """
    spelling = F.when(
        F.col("full_name").isNotNull(), F.struct("preference", "full_name")
    )
    names = F.sort_array(F.collect_list(spelling))["full_name"].alias("names")
    names_by_feature = deduplicate_names(candidates).groupBy("ufi").agg(names)
    return names_by_feature.select(
        "ufi",
        F.get("names", 0).alias("full_name"),
        F.slice("names", 2, F.size("names")).alias("alternates"),
    ).withColumn("alternate_count", F.size("alternates"))


def select_localized_names(candidates: DataFrame) -> DataFrame:
    """Select the top-ranked name per division and language, skipping names with no language."""
    name = F.struct("line_no", "uni", "full_name", "nt", "script_cd")
    named_rows = candidates.dropna(subset="full_name")
    best_per_language = (
        named_rows.dropna(subset="lang_cd")
        .groupBy("ufi", "lang_cd")
        .agg(F.min_by(name, "preference").alias("name"))
    )
    master_names = named_rows.groupBy("ufi").agg(
        F.min_by("full_name", "preference").alias("master_name")
    )
    is_master_name = F.col("name.full_name") == F.col("master_name")
    return skew_join(best_per_language, master_names, ["ufi"]).select(
        "ufi", "lang_cd", "name.*", is_master_name.alias("is_master_name")
    )


def compute_language_coverage(candidates: DataFrame) -> DataFrame:
    """Count, per country, the divisions named in each language and those where it ranks first."""
    divisions = (
        candidates.groupBy("ufi")
        .agg(
            first_filled("cc_ft"),
            F.min_by("lang_cd", "preference").alias("winning_language"),
        )
        .dropna(subset="cc_ft")
    )
    # Also count each division once under a null language to get the country total.
    languages = F.explode(F.array("lang_cd", F.lit(None))).alias("lang_cd")
    division_languages = candidates.select("ufi", languages).distinct()
    counts = (
        skew_join(division_languages, divisions, ["ufi"])
        .groupBy("cc_ft", "lang_cd")
        .agg(
            F.count("*").alias("divisions"),
            F.count_if(F.col("lang_cd") == F.col("winning_language")).alias("won"),
        )
    )
    country_total = F.max("divisions").over(Window.partitionBy("cc_ft"))
    coverage = counts.withColumn("coverage", F.col("divisions") / country_total)
    return coverage.dropna(subset="lang_cd")


def find_homonyms(divisions: DataFrame) -> DataFrame:
    """Find names shared by multiple divisions in the same country, ignoring accents and case."""
    keyed = divisions.dropna(subset="cc_ft").withColumn(
        "name_key", name_key("full_name")
    )
    groups = (
        keyed.dropna(subset="name_key")
        .groupBy("cc_ft", "name_key")
        .agg(
            F.count("*").alias("divisions"),
            F.count_distinct("desig_cd").alias("levels"),
            F.count_distinct("adm1").alias("first_order_codes"),
            F.count_distinct("full_name").alias("spellings"),
            F.min("ufi").alias("first_ufi"),
        )
    )
    return groups.filter(F.col("divisions") > 1)


def display_context_counts(candidates: DataFrame) -> DataFrame:
    """Parse `display` into context IDs and count names and features per context and level."""
    contexts = F.regexp_extract_all("display", F.lit(_DISPLAY_CONTEXT_REGEX), 1).cast(
        "array<int>"
    )
    exploded = candidates.withColumn("context", F.explode(F.array_distinct(contexts)))
    return exploded.groupBy("context", "desig_cd").agg(
        F.count("*").alias("name_rows"), F.count_distinct("ufi").alias("features")
    )
