"""Publish a cleaned master and audit tables covering every excluded division."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toposift.operators.cleaning import KEPT, MERGED, QUARANTINED, clean_divisions
from toposift.operators.names import coalesce_best_name, select_candidates
from toposift.sources.readers import read_countries, read_names
from toposift.sources.scratch import materialize, short_lived_scratch
from toposift.sources.store import Store

OUTCOME_TABLES = {
    KEPT: "Cleaned_Master",
    MERGED: "Merged_Divisions",
    QUARANTINED: "Unplaced_Divisions",
}


def run_cleaning(
    spark: SparkSession,
    names_path: str,
    countries_path: str,
    output: str,
    format: str = "parquet",
) -> dict[str, int]:
    """Atomically publish one table per `clean_divisions` outcome.

    Returns the division count per outcome and the number of `repaired` positions.
    """
    countries = read_countries(spark, countries_path)
    divisions = coalesce_best_name(select_candidates(read_names(spark, names_path)))
    with short_lived_scratch(spark), Store(spark, output).release() as release:
        cleaned = materialize(clean_divisions(divisions, countries), "cleaned")
        filters = {outcome: F.col("outcome") == outcome for outcome in OUTCOME_TABLES}
        release.write_all(
            {
                OUTCOME_TABLES[key]: cleaned.filter(filters[key])
                for key in OUTCOME_TABLES
            },
            format,
        )
        counts = [
            F.count_if(filters[outcome]).alias(outcome) for outcome in OUTCOME_TABLES
        ]
        return cleaned.agg(*counts, F.count("slip").alias("repaired")).first().asDict()


def read_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Read and union the three outcome tables from the current snapshot."""
    return reduce(
        DataFrame.union, map(Store(spark, root).current().read, OUTCOME_TABLES.values())
    )
