"""Name selection diagnostics: candidate ranks, deciding rules and inherited values.

Every function takes the candidates of the lenient profile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.operators.joins import skew_join
from toposift.operators.names import passes_display_filter
from toposift.operators.ranking import Groups, top_n_per_group
from toposift.profiles import STRICT

# Columns that may be null on a candidate.
INHERITABLE_COLUMNS = (
    "uni",
    "full_name",
    "nt",
    "cc_ft",
    "adm1",
    "name_rank",
    "lang_cd",
    "transl_cd",
    "script_cd",
    "generic",
)


def _strict_preference() -> Column:
    return F.col("preference").withField(
        "language", STRICT.language_priority("lang_cd")
    )


def rank_candidates(candidates: DataFrame) -> DataFrame:
    """Return each candidate's priorities and its rank within its feature under both profiles."""
    scored = candidates.select(
        "line_no",
        "ufi",
        "uni",
        F.col("preference.type").alias("type_priority"),
        F.col("preference.rank").alias("rank_priority"),
        F.col("preference.language").alias("english_priority"),
        STRICT.language_priority("lang_cd").alias("tiered_priority"),
        passes_display_filter(candidates, STRICT).alias("flagged"),
    )

    def get_sort_order(language_col: str) -> list[str]:
        return ["type_priority", "rank_priority", language_col, "line_no"]

    feature_groups = Groups.of(scored, "ufi")
    ranked = feature_groups.number(
        scored, get_sort_order("english_priority"), "lenient_no"
    )
    ranked = feature_groups.number(
        ranked, get_sort_order("tiered_priority"), "strict_no", F.col("flagged")
    )
    rank_cols = [F.col(name).cast("int") for name in ("lenient_no", "strict_no")]
    return ranked.select(*scored.drop("flagged").columns, *rank_cols)


def compare_profiles(candidates: DataFrame) -> DataFrame:
    """Return the features that the strict profile drops or resolves to a different source line."""
    is_flagged = passes_display_filter(candidates, STRICT)
    record = F.struct("line_no", "full_name", is_flagged.alias("flagged"))
    winners = candidates.groupBy("ufi").agg(
        F.min_by(record, "preference").alias("lenient"),
        F.min_by(record, F.when(is_flagged, _strict_preference())).alias("strict"),
    )
    cause = (
        F.when(F.col("strict").isNull(), "dropped")
        .when(F.col("lenient.flagged"), "language")
        .otherwise("display")
    )
    return winners.filter(
        ~F.col("lenient.line_no").eqNullSafe(F.col("strict.line_no"))
    ).select(
        "ufi",
        cause.alias("cause"),
        F.col("lenient.line_no").alias("lenient_line"),
        F.col("strict.line_no").alias("strict_line"),
        F.col("lenient.full_name").alias("lenient_name"),
        F.col("strict.full_name").alias("strict_name"),
    )


def find_inherited_values(candidates: DataFrame) -> DataFrame:
    """Return values inherited from lower-ranked candidates, with the winner and source lines."""

    def get_value_lineage(column: str) -> Column:
        lineage = F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("inherited_value"),
            F.col("line_no").alias("source_line"),
        )
        return F.min_by(lineage, F.when(F.col(column).isNotNull(), F.col("preference")))

    features = candidates.groupBy("ufi").agg(
        F.min("preference")["line_no"].alias("winner_line"),
        F.array(*map(get_value_lineage, INHERITABLE_COLUMNS)).alias("sources"),
    )
    value_sources = features.select("ufi", "winner_line", F.inline("sources"))
    return value_sources.filter("source_line != winner_line").select(
        "ufi", "column_name", "inherited_value", "winner_line", "source_line"
    )


def explain_winners(candidates: DataFrame) -> DataFrame:
    """Return the deciding rule and count of names tied for first per multi-candidate feature."""
    top_two = top_n_per_group(
        candidates.select("ufi", "preference"), ["ufi"], ["preference"], 2
    )
    top_pairs = (
        top_two.groupBy("ufi")
        .agg(
            F.min("preference").alias("winner"), F.max("preference").alias("runner_up")
        )
        .filter("winner != runner_up")
    )
    names_by_score = candidates.groupBy(
        "ufi", F.col("preference").dropFields("line_no").alias("scores")
    ).agg(F.count_distinct("full_name").alias("names"))
    ties = names_by_score.groupBy("ufi").agg(
        F.min_by("names", "scores").alias("tied_names")
    )
    decided_by = (
        F.when(F.expr("winner.type != runner_up.type"), "name_type")
        .when(F.expr("winner.rank != runner_up.rank"), "name_rank")
        .when(F.expr("winner.language != runner_up.language"), "language")
        .otherwise("file_order")
    )
    return top_pairs.join(ties, "ufi").select(
        "ufi",
        F.col("winner.line_no").alias("winner_line"),
        F.col("runner_up.line_no").alias("runner_up_line"),
        decided_by.alias("decided_by"),
        "tied_names",
    )


def find_variant_conflicts(candidates: DataFrame) -> DataFrame:
    """Find features whose candidates differ in level, country, first-order code or coordinates."""
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    coordinates = F.concat_ws(" ", F.col("latitude") + 0.0, F.col("longitude") + 0.0)
    unpivoted = candidates.withColumn("coordinates", coordinates).unpivot(
        ["ufi", "line_no", "preference"],
        ["desig_cd", "cc_ft", "adm1", "coordinates"],
        "attribute",
        "value",
    )
    group_keys = ["ufi", "attribute"]
    value_stats = (
        unpivoted.dropna(subset="value")
        .groupBy(*group_keys, "value")
        .agg(
            F.count("*").alias("lines"),
            F.min("line_no").alias("first_line"),
            F.min("preference").alias("best"),
        )
    )
    conflicts = (
        value_stats.groupBy(*group_keys)
        .agg(F.count("*").alias("distinct_values"), F.min("best").alias("chosen"))
        .filter(F.col("distinct_values") > 1)
    )
    unselected_values = skew_join(value_stats, conflicts, group_keys).filter(
        "best != chosen"
    )
    return unselected_values.groupBy(*group_keys, "distinct_values").agg(
        F.sum("lines").alias("dissenting_rows"),
        F.min("first_line").alias("first_dissenting_line"),
    )
