"""Build the master table: one row per division and matching row of the country list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toposift.functions.text import export_name
from toposift.operators.joins import broadcast_if_small
from toposift.operators.names import coalesce_best_name, select_candidates
from toposift.operators.ranking import number_rows, top_n
from toposift.profiles import LENIENT, STRICT, Profile
from toposift.schemas import MASTER_COLUMNS

# Maps the dump's column names to their published names.
PUBLISHED_NAMES = {
    "desig_cd": "administrative_level",
    "full_name": "administrative_name",
    "adm1": "adm1_code",
    "ufi": "unique_feature_id",
    "uni": "unique_name_id",
    "nt": "name_type",
    "lang_cd": "language_code",
    "transl_cd": "transliteration_code",
    "script_cd": "script_code",
    "generic": "generic_term",
}

SORT_COLUMNS = (
    "country_name",
    "administrative_level",
    "administrative_name",
    "unique_feature_id",
)


def project_countries(countries: DataFrame) -> DataFrame:
    """Select the country columns, renamed to avoid a collision with the dump's `full_name`."""
    return countries.select(
        "country_code",
        F.col("short_name").alias("country_name"),
        F.col("full_name").alias("country_full_name"),
    )


def join_division_country(divisions: DataFrame, countries: DataFrame) -> DataFrame:
    """Left-join divisions to every country row with exactly the same code (null-safe)."""
    lookup = broadcast_if_small(project_countries(countries))
    return divisions.join(
        lookup, F.col("cc_ft").eqNullSafe(F.col("country_code")), "left"
    )


def project_divisions(joined: DataFrame) -> DataFrame:
    return joined.withColumnsRenamed(PUBLISHED_NAMES).select(*MASTER_COLUMNS)


def attach_countries(divisions: DataFrame, countries: DataFrame) -> DataFrame:
    """Join divisions to countries and project the result to the master schema."""
    return project_divisions(join_division_country(divisions, countries))


def build_divisions(
    names: DataFrame, countries: DataFrame, profile: Profile = LENIENT
) -> DataFrame:
    """Build the master table from a names dump with one scan, one shuffle and a country join."""
    return attach_countries(
        coalesce_best_name(select_candidates(names, profile)), countries
    )


def build_divisions_strict(names: DataFrame, countries: DataFrame) -> DataFrame:
    return build_divisions(names, countries, STRICT)


def master_sort_order() -> list[Column]:
    """Return the published sort order. The trailing id lets range partitioning split a hot name."""
    return [F.asc_nulls_last(name) for name in SORT_COLUMNS]


def sort_divisions(master: DataFrame) -> DataFrame:
    return master.orderBy(*master_sort_order())


def number_divisions(master: DataFrame) -> DataFrame:
    """Add `sort_no`, the row number in the published sort order."""
    return number_rows(master, master_sort_order(), "sort_no").select(
        "sort_no", *master.columns
    )


def preview_divisions(master: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` rows of the master table, for a quick check after a build."""
    projected = master.select(*SORT_COLUMNS, "latitude", "longitude")
    preview = top_n(projected, master_sort_order(), n, "sort_no").drop(
        "unique_feature_id"
    )
    return preview.withColumn("sort_no", F.col("sort_no").cast("bigint"))


def filter_by_level(master: DataFrame, *levels: str) -> DataFrame:
    """Keep rows that exactly match one of `levels`; `ADM2` does not match `ADM2H`."""
    return master.filter(F.col("administrative_level").isin(*levels))


def filter_by_country(master: DataFrame, country_name: str) -> DataFrame:
    return master.filter(F.col("country_name") == country_name)


def with_export_name(master: DataFrame) -> DataFrame:
    """Prepend the country's `export_name` column, dropping rows without a country name."""
    exportable = master.filter(F.col("country_name").isNotNull())
    return exportable.select(export_name("country_name").alias("export_name"), "*")


def distinct_countries(master: DataFrame) -> DataFrame:
    """List each country name, including null, with its export name and how many names share it."""
    country_counts = master.groupBy("country_name").agg(
        F.count("*").alias("master_rows"),
        F.count_distinct("country_code").alias("codes"),
    )
    names_per_export = F.count("country_name").over(Window.partitionBy("export_name"))
    exports = country_counts.withColumn("export_name", export_name("country_name"))
    return exports.withColumn("sharing_names", names_per_export)
