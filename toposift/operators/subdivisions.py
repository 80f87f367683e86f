"""Join first-order subdivision codes with country names and compute summary counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.functions.rules import is_general_code
from toposift.operators.joins import broadcast_if_small
from toposift.operators.master import project_countries
from toposift.operators.ranking import rank_small_table, top_n
from toposift.schemas import SUBDIVISION_CODE

TOP_COUNTRIES = 20

_COUNTRY_COLUMNS = ("country_code", "country_short_name")


def join_subdivision_country(codes: DataFrame, countries: DataFrame) -> DataFrame:
    """Left join every country row with the same code. Unmatched rows keep their country code."""
    country_lookup = project_countries(countries).withColumnRenamed(
        "country_code", "listed_code"
    )
    join_condition = F.col("country_code").eqNullSafe(F.col("listed_code"))
    return codes.join(broadcast_if_small(country_lookup), join_condition, "left").drop(
        "listed_code"
    )


def project_subdivisions(joined: DataFrame) -> DataFrame:
    return joined.select(
        "country_code",
        F.col("country_name").alias("country_short_name"),
        "country_full_name",
        F.col(SUBDIVISION_CODE).alias("subdivision_code"),
        F.col("name").alias("subdivision_name"),
        "genc_short_urn_based_identifier",
    )


def build_subdivisions(codes: DataFrame, countries: DataFrame) -> DataFrame:
    return project_subdivisions(join_subdivision_country(codes, countries))


def is_specific() -> Column:
    """Return whether an entry is a specific (non-general) subdivision; null if it has no code."""
    return ~is_general_code("subdivision_code")


def with_entry_kind(subdivisions: DataFrame) -> DataFrame:
    kind = F.when(is_specific(), "specific").when(~is_specific(), "general")
    return subdivisions.withColumn("entry_kind", kind)


def filter_specific_subdivisions(subdivisions: DataFrame) -> DataFrame:
    return subdivisions.filter(is_specific())


def filter_general_subdivisions(subdivisions: DataFrame) -> DataFrame:
    return subdivisions.filter(~is_specific())


def subdivision_counts(subdivisions: DataFrame) -> DataFrame:
    """Count specific subdivisions per country, excluding rows without a country code or name."""
    with_country = filter_specific_subdivisions(subdivisions).dropna(
        subset=list(_COUNTRY_COLUMNS)
    )
    return with_country.groupBy(*_COUNTRY_COLUMNS).agg(
        F.count("*").alias("number_of_subdivisions")
    )


def _order_by_count_desc() -> list[Column]:
    return [F.desc("number_of_subdivisions"), *map(F.asc, _COUNTRY_COLUMNS)]


def subdivision_summary(subdivisions: DataFrame) -> DataFrame:
    return rank_small_table(subdivision_counts(subdivisions), _order_by_count_desc())


def top_subdivision_countries(
    subdivisions: DataFrame, n: int = TOP_COUNTRIES
) -> DataFrame:
    return top_n(subdivision_counts(subdivisions), _order_by_count_desc(), n)


def subdivision_stats(codes: DataFrame, countries: DataFrame) -> DataFrame:
    """Return a single row counting loaded codes, entries by kind and distinct countries."""
    entries = build_subdivisions(codes, countries).withColumn("is_entry", F.lit(True))
    loaded = codes.select(F.lit(False).alias("is_entry"))
    return entries.unionByName(loaded, allowMissingColumns=True).agg(
        F.count_if(~F.col("is_entry")).alias("rows_loaded"),
        F.count_if("is_entry").alias("total_entries"),
        F.count_if(is_specific()).alias("specific_entries"),
        F.count_if(~is_specific()).alias("general_entries"),
        F.count_distinct("country_code").alias("countries"),
    )
