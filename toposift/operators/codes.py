"""Reconcile division codes with the country and subdivision reference tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toposift.functions.rules import is_general_code
from toposift.functions.text import name_key, trim_space
from toposift.operators.joins import broadcast_if_small
from toposift.schemas import SUBDIVISION_CODE


def _aggregate_by_country_code(countries: DataFrame) -> DataFrame:
    return countries.groupBy("country_code").agg(
        F.count("*").alias("country_rows"), F.min("short_name").alias("country_name")
    )


def audit_country_codes(
    divisions: DataFrame, countries: DataFrame, codes: DataFrame
) -> DataFrame:
    """Report each country code's row count per source, with a `status` flagging join key problems."""
    division_counts = divisions.groupBy(F.col("cc_ft").alias("country_code")).agg(
        F.count("*").alias("divisions")
    )
    subdivision_counts = codes.groupBy("country_code").agg(
        F.count("*").alias("subdivision_rows")
    )
    count_columns = ["divisions", "country_rows", "subdivision_rows"]
    status = (
        F.when(F.col("country_rows") == 0, "unlisted")
        .when(F.col("country_rows") > 1, "repeated")
        .when(F.col("country_name").isNull(), "unnamed")
        .when(F.col("divisions") == 0, "unused")
        .otherwise("ok")
    )
    return (
        division_counts.join(
            _aggregate_by_country_code(countries), "country_code", "full"
        )
        .join(subdivision_counts, "country_code", "full")
        .dropna(subset="country_code")
        .fillna(0, count_columns)
        .select("country_code", *count_columns, status.alias("status"))
    )


def audit_subdivision_codes(divisions: DataFrame, codes: DataFrame) -> DataFrame:
    """Check that each non-general first-order code maps to exactly one division with a matching name."""
    is_first_order = F.col("desig_cd") == "ADM1"
    division_counts = divisions.groupBy(F.col("adm1").alias("subdivision_code")).agg(
        F.count_if(is_first_order).alias("first_order"),
        F.count_if(~is_first_order).alias("other_divisions"),
        F.min(F.when(is_first_order, F.col("full_name"))).alias("full_name"),
    )
    reference = codes.select(
        F.col(SUBDIVISION_CODE).alias("subdivision_code"), name_key("name").alias("key")
    )
    reference_counts = reference.groupBy("subdivision_code").agg(
        F.count("*").alias("listed_rows")
    )
    reference_names = reference.distinct().withColumn("name_agrees", F.lit(True))
    count_columns = ["listed_rows", "first_order", "other_divisions"]
    status = (
        F.when(F.col("listed_rows") == 0, "unlisted")
        .when(F.col("first_order") == 0, "no_feature")
        .when(F.col("first_order") > 1, "several_features")
        .when(F.col("name_agrees"), "ok")
        .otherwise("name_differs")
    )
    return (
        division_counts.withColumn("key", name_key("full_name"))
        .join(reference_names, ["subdivision_code", "key"], "left")
        .join(reference_counts, "subdivision_code", "full")
        .filter(~is_general_code("subdivision_code"))
        .fillna(0, count_columns)
        .select("subdivision_code", *count_columns, status.alias("status"))
    )


def explode_cross_border_divisions(
    divisions: DataFrame, countries: DataFrame
) -> DataFrame:
    """Explode multi-country divisions, which get no country in the master, into one row per country."""
    country_codes = F.transform(F.split("cc_ft", ","), trim_space)
    cross_border = divisions.filter(F.col("cc_ft").contains(",")).select(
        "ufi",
        "full_name",
        F.array_remove(F.array_distinct(country_codes), "").alias("listed"),
    )
    exploded = cross_border.select(
        "*", F.posexplode("listed").alias("position", "country_code")
    )
    country_names = broadcast_if_small(_aggregate_by_country_code(countries))
    return exploded.join(country_names, "country_code", "left").select(
        "ufi",
        "country_code",
        (F.col("position") + 1).alias("list_no"),
        F.size("listed").alias("countries"),
        "country_name",
        "full_name",
    )
