"""Filter, rank and merge each feature's name variants into a single record.

A feature's *candidates* are its names that pass the filters. Its *division* is the record they are
merged into. Inputs are names as returned by the readers, with missing markers already set to null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.functions import rules
from toposift.functions.values import nullify_missing_markers
from toposift.profiles import LENIENT, STRICT, Profile

FEATURE_COLUMNS = (
    "uni",
    "full_name",
    "nt",
    "latitude",
    "longitude",
    "desig_cd",
    "cc_ft",
    "adm1",
    "name_rank",
    "lang_cd",
    "transl_cd",
    "script_cd",
    "generic",
)

# Optional boolean column that flags rows whose source file has no display column.
DISPLAY_ABSENT = "display_absent"


def passes_display_filter(names: DataFrame, profile: Profile) -> Column:
    """Return the profile's display predicate. Rows from a source without that column all pass."""
    if "display" not in names.columns:
        return F.lit(True)
    is_displayable = profile.displayable("display")
    return (
        is_displayable | F.col(DISPLAY_ABSENT)
        if DISPLAY_ABSENT in names.columns
        else is_displayable
    )


def filter_administrative(names: DataFrame) -> DataFrame:
    return names.filter(rules.is_administrative())


def select_administrative_names(stored_names: DataFrame) -> DataFrame:
    """Filter a raw table to administrative rows, then replace its missing markers with nulls.

    Filtering on the designation as stored allows predicate pushdown to the scan.
    """
    return nullify_missing_markers(filter_administrative(stored_names))


def filter_display_flag(names: DataFrame) -> DataFrame:
    """Keep names whose display flag is Y (case-insensitive)."""
    return names.filter(passes_display_filter(names, STRICT))


def filter_display_present(names: DataFrame) -> DataFrame:
    """Keep names with any display value, including N."""
    return names.filter(passes_display_filter(names, LENIENT))


def with_coordinates(names: DataFrame) -> DataFrame:
    """Add numeric `latitude` and `longitude`, valid for names that pass the coordinate filter."""
    return names.withColumns(
        {
            "latitude": F.col("lat_dd").try_cast("double"),
            "longitude": F.col("long_dd").try_cast("double"),
        }
    )


def filter_coordinates(names: DataFrame) -> DataFrame:
    """Keep names whose coordinates are both numeric, and add those as double columns."""
    return with_coordinates(names.filter(rules.has_coordinates()))


def preference_key(names: DataFrame, profile: Profile) -> Column:
    """Build a sort key struct that puts the best name first. `line_no`, else `uni`, breaks ties."""
    return F.struct(
        rules.name_type_priority("nt").alias("type"),
        rules.name_rank_priority("name_rank").alias("rank"),
        profile.language_priority("lang_cd").alias("language"),
        F.col("line_no" if "line_no" in names.columns else "uni").alias("line_no"),
    )


def with_preference(names: DataFrame, profile: Profile = LENIENT) -> DataFrame:
    """Add the `preference` key used to rank a feature's names, without sorting the rows."""
    return names.withColumn("preference", preference_key(names, profile))


def select_usable_names(names: DataFrame, profile: Profile = LENIENT) -> DataFrame:
    """Return the candidates for features of any designation."""
    displayable = names.filter(
        F.col("ufi").isNotNull() & passes_display_filter(names, profile)
    )
    return with_preference(filter_coordinates(displayable), profile)


def select_candidates(names: DataFrame, profile: Profile = LENIENT) -> DataFrame:
    """Return the candidates for administrative features."""
    return select_usable_names(filter_administrative(names), profile)


def first_filled(column: str, order: str = "preference") -> Column:
    """Return an aggregate for the first non-null value of `column`, ordered by `order`."""
    return F.expr(
        f"min_by(`{column}`, IF(`{column}` IS NULL, NULL, `{order}`)) AS `{column}`"
    )


def coalesce_best_name(candidates: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge candidates into one division per feature, taking each column's best non-null value.

    For example, a top-ranked name with no language inherits one from a lower-ranked name. Partial
    aggregation runs before the shuffle, so a feature may have any number of names. This also works
    unchanged on a streaming DataFrame. `extra_keys` are additional columns to group by.
    """
    return candidates.groupBy("ufi", *extra_keys).agg(
        *[first_filled(column) for column in FEATURE_COLUMNS],
        F.count("*").alias("candidates"),
    )


def select_best_name_row(candidates: DataFrame) -> DataFrame:
    """Return the top-ranked candidate row for each feature, without filling its nulls."""
    best_row = F.min_by(F.struct(*FEATURE_COLUMNS, "preference.line_no"), "preference")
    return (
        candidates.groupBy("ufi")
        .agg(best_row.alias("winner"))
        .select("ufi", "winner.*")
    )


def combine_gazetteer(divisions: DataFrame, locality_names: DataFrame) -> DataFrame:
    """Merge divisions and localities into one table. A feature in both keeps its division row."""
    place = F.struct(
        "uni", "full_name", "desig_cd", "cc_ft", "adm1", "latitude", "longitude"
    )
    localities = coalesce_best_name(select_usable_names(locality_names)).select(
        "ufi", place.alias("locality")
    )
    joined = divisions.select("ufi", place.alias("division")).join(
        localities, "ufi", "full"
    )
    is_division = F.col("division").isNotNull()
    return joined.select(
        "ufi",
        F.when(is_division, "division").otherwise("locality").alias("kind"),
        (is_division & F.col("locality").isNotNull()).alias("in_both"),
        F.coalesce("division", "locality").alias("place"),
    ).select("ufi", "kind", "in_both", "place.*")
