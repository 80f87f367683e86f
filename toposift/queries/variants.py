"""Queries for division name variants: spellings, languages, display contexts and history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from toposift.operators import labels, timeline, variants
from toposift.queries.inputs import QueryInputs

SNAPSHOT_DAYS = (date(1980, 1, 1), date(2000, 1, 1), date(2020, 1, 1))


def alternate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each division with an ordered list of its alternate spellings."""
    return variants.aggregate_alternate_names(QueryInputs(spark, folder).candidates)


def localized_names(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best name per division and language."""
    return variants.select_localized_names(QueryInputs(spark, folder).candidates)


def language_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the divisions that have a name in each language, per country."""
    return variants.compute_language_coverage(QueryInputs(spark, folder).candidates)


def homonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Find names shared by multiple divisions in the same country."""
    return variants.find_homonyms(QueryInputs(spark, folder).divisions)


def unique_division_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Build a minimal label that disambiguates each division from others with the same name."""
    inputs = QueryInputs(spark, folder)
    return labels.build_unique_labels(inputs.divisions, inputs.countries, inputs.codes)


def display_context_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count names and features per display context and level."""
    return variants.display_context_counts(QueryInputs(spark, folder).candidates)


def divisions_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return division snapshots as of the start of 1980, 2000 and 2020."""
    return timeline.divisions_as_of(
        QueryInputs(spark, folder).candidates, SNAPSHOT_DAYS
    )


def rename_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each terminated name with the successor that took effect on the same date."""
    return timeline.build_rename_timeline(QueryInputs(spark, folder).candidates)
