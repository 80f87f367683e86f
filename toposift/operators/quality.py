"""Data quality metrics for a dump and for the rows that a build filters out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.functions import rules
from toposift.functions.values import (
    nullify_missing_markers,
    null_as_false,
    normalize_missing,
    null_as_zero,
)
from toposift.operators.joins import broadcast_if_small
from toposift.operators.names import (
    coalesce_best_name,
    filter_administrative,
    first_filled,
    passes_display_filter,
    preference_key,
    with_coordinates,
)
from toposift.operators.ranking import top_n, top_n_per_group
from toposift.profiles import PROFILES, Profile
from toposift.schemas import DUMP_COLUMNS

# A name that passes the first k filters counts toward stages 0 through k.
_NAME_STAGES = ("names_loaded", "administrative", "displayable", "with_coordinates")
_NUM_FILTERS = len(_NAME_STAGES) - 1

FUNNEL_COUNTS = ("countries_loaded", *_NAME_STAGES, "features", "master_rows")


def build_divisions_with_drop_counts(
    names: DataFrame, profiles: Sequence[Profile]
) -> DataFrame:
    """Build each profile's divisions and count its dropped names in a single scan and shuffle.

    Dropped names are aggregated into rows with a null `ufi`, one per number of filters `passed`.
    On those rows, the `candidates` count is the only meaningful aggregate.
    """

    def evaluate_profile(profile: Profile) -> Column:
        is_displayable = F.col("is_administrative") & passes_display_filter(
            names, profile
        )
        filters_passed = (
            F.when(is_displayable & F.col("is_located"), _NUM_FILTERS)
            .when(is_displayable, 2)
            .when(F.col("is_administrative"), 1)
            .otherwise(0)
        )
        return F.struct(
            F.lit(profile.name).alias("profile"),
            filters_passed.alias("passed"),
            preference_key(names, profile).alias("preference"),
        )

    rule_flags = {
        "is_administrative": rules.is_administrative(),
        "is_located": rules.has_coordinates(),
    }
    evaluated = (
        with_coordinates(names.withColumns(rule_flags))
        .select("*", F.inline(F.array(*map(evaluate_profile, profiles))))
        .withColumn("ufi", F.when(F.col("passed") == _NUM_FILTERS, F.col("ufi")))
    )
    return coalesce_best_name(evaluated, "profile", "passed")


def count_stages(
    divisions: DataFrame, countries: DataFrame, profiles: Sequence[Profile]
) -> DataFrame:
    """Return one row per profile with the row count after each stage.

    `divisions` is the output of `build_divisions_with_drop_counts`. `retained_pct` is the master
    row count as a percentage of the names that passed the filters.
    """
    country_counts = broadcast_if_small(
        countries.groupBy("country_code").agg(F.count("*").alias("listed"))
    )
    is_division = F.col("ufi").isNotNull()
    counts = divisions.join(
        country_counts, F.col("cc_ft").eqNullSafe(F.col("country_code")), "left"
    ).select(
        "profile",
        *[
            F.when(F.col("passed") >= num_filters, F.col("candidates")).alias(stage)
            for num_filters, stage in enumerate(_NAME_STAGES)
        ],
        F.when(is_division, 1).alias("features"),
        F.when(is_division, F.coalesce("listed", F.lit(1))).alias("master_rows"),
    )
    countries_loaded = countries.agg(F.count("*").alias("countries_loaded")).withColumn(
        "profile", F.explode(F.lit([profile.name for profile in profiles]))
    )
    totals = (
        counts.unionByName(countries_loaded, allowMissingColumns=True)
        .groupBy("profile")
        .agg(*[null_as_zero(F.sum(metric)).alias(metric) for metric in FUNNEL_COUNTS])
    )
    retained_pct = F.try_divide(F.col("master_rows") * 100.0, "with_coordinates")
    return totals.withColumn("retained_pct", retained_pct)


def compute_quality_funnel(
    names: DataFrame, countries: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Return one row per profile with the row count after each build stage."""
    return count_stages(
        build_divisions_with_drop_counts(names, profiles), countries, profiles
    )


def compute_coverage_ratio(
    names: DataFrame, countries: DataFrame, profile: Profile
) -> DataFrame:
    """Return the percentage of filtered names retained after deduplication."""
    return compute_quality_funnel(names, countries, [profile]).select(
        "profile", "retained_pct"
    )


def top_designations(names: DataFrame, n: int = 10) -> DataFrame:
    """Return the most frequent administrative designations, before any other filter."""
    counts = (
        filter_administrative(names)
        .groupBy("desig_cd")
        .agg(F.count("*").alias("name_rows"))
    )
    return top_n(counts, [F.desc("name_rows"), "desig_cd"], n)


def top_display_values(names: DataFrame, n: int = 5) -> DataFrame:
    """Return the most frequent display values for administrative names and their flagged subset."""
    with_display = filter_administrative(names).dropna(subset="display")
    counts = with_display.groupBy("display").agg(F.count("*").alias("name_rows"))
    stages = F.array(
        F.lit("administrative"), F.when(rules.has_display_flag("display"), "flagged")
    )
    stage_counts = counts.withColumn("stage", F.explode(F.array_compact(stages)))
    ranked = top_n_per_group(
        stage_counts, ["stage"], [F.desc("name_rows"), "display"], n
    )
    return ranked.select("stage", "rank_no", "display", "name_rows")


def _explode_profiles(names: DataFrame) -> DataFrame:
    """Return one row per name and profile, with the display filter result in `shown`."""
    profile_results = [
        F.struct(
            F.lit(profile.name).alias("profile"),
            null_as_false(passes_display_filter(names, profile)).alias("shown"),
        )
        for profile in PROFILES
    ]
    return names.select("*", F.inline(F.array(*profile_results)))


def find_rejected_names(raw_names: DataFrame) -> DataFrame:
    """Return the raw rows that each profile rejects, with the first rule they fail."""
    names = nullify_missing_markers(raw_names.withColumn("stored", F.struct("*")))
    evaluated = _explode_profiles(
        names.withColumn("is_located", null_as_false(rules.has_coordinates()))
    )
    reason = (
        F.when(~null_as_false(rules.is_administrative()), "designation")
        .when(~F.col("shown"), "display")
        .when(~F.col("is_located"), "coordinates")
        .when(F.col("ufi").isNull(), "no_feature_id")
    )
    return evaluated.select("profile", reason.alias("reason"), "stored.*").dropna(
        subset="reason"
    )


def find_dropped_features(names: DataFrame) -> DataFrame:
    """Return, per profile, the administrative features with no name that passes the filters."""
    admin_names = filter_administrative(names).dropna(subset="ufi")
    features = (
        _explode_profiles(
            admin_names.withColumn("is_located", null_as_false(rules.has_coordinates()))
        )
        .groupBy("profile", "ufi")
        .agg(
            F.bool_or(F.col("shown") & F.col("is_located")).alias("survives"),
            F.when(F.bool_or("shown"), "coordinates")
            .otherwise("display")
            .alias("lost_at"),
            F.count("*").alias("name_rows"),
            first_filled("full_name", "line_no").alias("first_name"),
        )
    )
    return features.filter(~F.col("survives")).drop("survives")


def find_duplicate_name_ids(names: DataFrame) -> DataFrame:
    """Find duplicate name IDs. One version means exact duplicates; more indicate a conflict."""
    versions = (
        names.dropna(subset="uni")
        .groupBy(*[name for name in DUMP_COLUMNS if name in names.columns])
        .agg(
            F.count("*").alias("lines"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )
    id_stats = versions.groupBy("uni").agg(
        F.sum("lines").alias("name_rows"),
        F.count("*").alias("versions"),
        F.count_distinct("ufi").alias("features"),
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
    )
    return id_stats.filter(F.col("name_rows") > 1)


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile each string column of a raw table, counting nulls and missing markers separately."""
    columns = [name for name, dtype in raw_df.dtypes if dtype == "string"]
    grouped = raw_df.unpivot([], columns, "column_name", "value").groupBy(
        "column_name", "value"
    )
    zero_counts = raw_df.sparkSession.range(1).select(
        F.explode(F.lit(columns)).alias("column_name"), F.lit(0).alias("count")
    )
    value_counts = grouped.count().unionByName(zero_counts, allowMissingColumns=True)
    is_null = F.col("value").isNull()
    is_filled = F.col("filled").isNotNull()

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    frequency_order = F.when(is_filled, F.struct(-F.col("count"), "filled"))
    return (
        value_counts.withColumn("filled", normalize_missing("value"))
        .groupBy("column_name")
        .agg(
            F.sum(row_count_if(is_null)).alias("null_rows"),
            F.sum(row_count_if(~is_null & ~is_filled)).alias("marker_rows"),
            F.sum(row_count_if(is_filled)).alias("filled_rows"),
            F.count("filled").alias("distinct_values"),
            F.max(F.length("filled")).alias("max_length"),
            F.min_by("filled", frequency_order).alias("top_value"),
            F.max(row_count_if(is_filled)).alias("top_rows"),
        )
    )
