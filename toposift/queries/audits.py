"""Audit queries that profile a dump, report dropped records and explain name selection."""

from pyspark.sql import DataFrame, SparkSession

from toposift.operators import codes, estimates, quality, selection
from toposift.queries.inputs import QueryInputs


def quality_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows remaining after each stage of the strict and lenient builds."""
    inputs = QueryInputs(spark, folder)
    return quality.compute_quality_funnel(inputs.names, inputs.countries)


def top_designations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent administrative designations in the raw dump."""
    return quality.top_designations(QueryInputs(spark, folder).stored_names)


def top_display_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent display values to show how the dump encodes that field."""
    return quality.top_display_values(QueryInputs(spark, folder).names)


def rejected_names(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rows dropped by each build and return them with their rejection reason."""
    inputs = QueryInputs(spark, folder)
    quarantine = inputs.publish(
        "Rejected_Names", quality.find_rejected_names(inputs.stored_names)
    )
    return quarantine.select("profile", "line_no", "ufi", "uni", "reason")


def lost_features(spark: SparkSession, folder: str) -> DataFrame:
    """Find the administrative features that each build drops entirely."""
    return quality.find_dropped_features(QueryInputs(spark, folder).names)


def repeated_name_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate name IDs and report whether their rows are consistent."""
    return quality.find_duplicate_name_ids(QueryInputs(spark, folder).names)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the dump's text columns: nulls, markers, distinct values and most frequent value."""
    return quality.profile_columns(QueryInputs(spark, folder).stored_names)


def rank_name_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Score each candidate name and rank it within its feature under both profiles."""
    return selection.rank_candidates(QueryInputs(spark, folder).candidates)


def profile_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Find features that are dropped or named differently under the strict profile."""
    return selection.compare_profiles(QueryInputs(spark, folder).candidates)


def inherited_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find master values that were filled from a lower-ranked name."""
    return selection.find_inherited_values(QueryInputs(spark, folder).candidates)


def winner_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Report which rule selected the name for each feature with multiple candidates."""
    return selection.explain_winners(QueryInputs(spark, folder).candidates)


def variant_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find features whose variants conflict on level, country, first-order code or coordinates."""
    return selection.find_variant_conflicts(QueryInputs(spark, folder).candidates)


def country_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare country codes across the divisions and both code lists, flagging mismatches."""
    inputs = QueryInputs(spark, folder)
    return codes.audit_country_codes(inputs.divisions, inputs.countries, inputs.codes)


def subdivision_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare first-order codes between the divisions and the code list, flagging mismatches."""
    inputs = QueryInputs(spark, folder)
    return codes.audit_subdivision_codes(inputs.divisions, inputs.codes)


def approx_country_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct feature and spelling counts, per country and overall."""
    return estimates.estimate_country_cardinality(QueryInputs(spark, folder).names)


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic stratified sample of five divisions per country and level."""
    return estimates.stratified_sample(QueryInputs(spark, folder).divisions)
