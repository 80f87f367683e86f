"""Queries for logged lookup requests, geocoding of user records and search indexes."""

import logging

from pyspark.sql import DataFrame, SparkSession

from toposift.concurrency import run_concurrently
from toposift.operators import (
    country_search,
    division_search,
    geocoding,
    indexes,
    similarity,
)
from toposift.plans import lookups, updates
from toposift.plans.division_report import read_report
from toposift.queries.inputs import QueryInputs
from toposift.sources.store import Store

logger = logging.getLogger(__name__)


def lookup_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """List all divisions in the stored master for each requested country and optional level."""
    inputs = QueryInputs(spark, folder)
    master = read_report(spark, inputs.store_master())
    return division_search.list_divisions(master, inputs.table("division_requests"))


def search_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 hits in the stored master for each search by country, level and name."""
    inputs = QueryInputs(spark, folder)
    requests = inputs.table("division_requests")
    count_invalid = division_search.find_invalid_requests(requests).count
    report_path, num_invalid = run_concurrently(
        spark, inputs.store_master, count_invalid
    )
    if num_invalid:
        logger.warning(
            "%d requests have an invalid pattern; invalid_searches lists them",
            num_invalid,
        )
    master = read_report(spark, report_path)
    return division_search.lookup_divisions(
        master, requests, division_search.DEFAULT_HIT_LIMIT
    )


def _run_lookup_job(data: QueryInputs, report: str, table: str) -> DataFrame:
    requests_path = data.path("division_requests")
    output = data.new_output()
    lookups.run_division_lookups(
        data.spark, report, requests_path, output, division_search.DEFAULT_HIT_LIMIT
    )
    return read_report(data.spark, output, table)


def search_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Run the lookup job and read back each search's status and number of returned hits."""
    inputs = QueryInputs(spark, folder)
    return _run_lookup_job(inputs, inputs.store_master(), lookups.STATUSES_TABLE)


def indexed_search(spark: SparkSession, folder: str) -> DataFrame:
    """Build a name index on the stored master and use it to find the first 20 hits per search."""
    inputs = QueryInputs(spark, folder)
    report_path = inputs.store_master()
    lookups.write_name_index(spark, report_path)
    return _run_lookup_job(inputs, report_path, lookups.HITS_TABLE)


def search_updated_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 hits per search using an index refreshed from the change feed."""
    inputs = QueryInputs(spark, folder)
    report_path = inputs.new_output()
    updates.start_from_dump(
        Store(spark, report_path), inputs.stored_names, inputs.countries
    )
    lookups.write_name_index(spark, report_path)
    input_paths = map(inputs.path, ("admin_names", "name_changes", "country_codes"))
    updates.run_incremental_refresh(spark, *input_paths, report_path)
    return _run_lookup_job(inputs, report_path, lookups.HITS_TABLE)


def invalid_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Find division searches that return no results because their pattern is invalid."""
    return division_search.find_invalid_requests(
        QueryInputs(spark, folder).table("division_requests")
    )


def lookup_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hit count and the first hit's country name for each division search."""
    inputs = QueryInputs(spark, folder)
    return division_search.summarize_lookups(
        inputs.master, inputs.table("division_requests")
    )


def unanswered_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return zero-hit searches and their frequencies."""
    inputs = QueryInputs(spark, folder)
    return division_search.find_zero_hit_searches(
        inputs.master, inputs.table("division_requests")
    )


def resolve_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each requested code or name to a country, or report why it has no unique match."""
    inputs = QueryInputs(spark, folder)
    return country_search.resolve_countries(
        inputs.subdivisions, inputs.table("country_requests")
    )


def country_subdivisions(spark: SparkSession, folder: str) -> DataFrame:
    """List the first-order subdivisions for each requested country code or name."""
    inputs = QueryInputs(spark, folder)
    return country_search.list_subdivisions(
        inputs.subdivisions, inputs.table("country_requests")
    )


def ambiguous_country_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """List the candidate countries for each query with multiple matches."""
    inputs = QueryInputs(spark, folder)
    return country_search.list_ambiguous_candidates(
        inputs.subdivisions, inputs.table("country_requests")
    )


def suggest_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest countries for each query with no match."""
    inputs = QueryInputs(spark, folder)
    return country_search.suggest_countries(
        inputs.subdivisions, inputs.table("country_requests")
    )


def geocode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode records whose text matches any name of a division."""
    inputs = QueryInputs(spark, folder)
    return geocoding.geocode(inputs.table("place_records"), inputs.candidates)


def fuzzy_geocode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Match each record to divisions with a name within edit distance 2 of its text."""
    inputs = QueryInputs(spark, folder)
    return geocoding.fuzzy_geocode(inputs.table("place_records"), inputs.candidates)


def reverse_geocode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find the three nearest divisions within 50 km of each record."""
    inputs = QueryInputs(spark, folder)
    return geocoding.reverse_geocode(inputs.table("place_records"), inputs.divisions)


def name_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Publish an inverted index from words to divisions, sorted by word for file skipping."""
    inputs = QueryInputs(spark, folder)
    return inputs.publish(
        "Word_Index", indexes.build_word_index(inputs.candidates).orderBy("word", "ufi")
    )


def autocomplete_index(spark: SparkSession, folder: str) -> DataFrame:
    """Publish five suggestions per country and prefix, sorted by those two keys."""
    inputs = QueryInputs(spark, folder)
    suggestions = indexes.build_autocomplete_index(inputs.divisions)
    return inputs.publish(
        "Suggestions", suggestions.orderBy("cc_ft", "typed_text", "rank_no")
    )


def frequent_name_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find words that occur in at least 1% of a language's names, for use as search stop words."""
    return indexes.find_frequent_words(QueryInputs(spark, folder).names)


def similar_name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-identical spellings within each country, which may be search synonyms or typos."""
    return similarity.find_similar_names(QueryInputs(spark, folder).candidates)
