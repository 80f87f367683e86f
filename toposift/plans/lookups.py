"""Search a stored master, using its n-gram name index when available.

An indexed search does three key lookups: the counts of the pattern's n-grams, the postings of the
rarest ones, and the divisions with those names. Cost scales with the number of candidates rather
than the size of the master, and the results match a full scan.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toposift.concurrency import run_concurrently
from toposift.operators import division_search, pattern_join
from toposift.operators.joins import skew_join
from toposift.plans.division_report import (
    GRAM_COUNTS_TABLE,
    MASTER_TABLE,
    NAMED_TABLE,
    POSTINGS_TABLE,
    read_for_lookup,
)
from toposift.sources.readers import read_table, require_columns
from toposift.sources.scratch import materialize
from toposift.sources.store import Release, Snapshot, Store

HITS_TABLE = "Hits"
STATUSES_TABLE = "Request_Statuses"
INVALID_TABLE = "Invalid_Requests"

REQUEST_COLUMNS = ("request_id", "req_country", "req_level", "req_name")

_NAME_COLUMN = "administrative_name"


def with_text_id(master: DataFrame) -> DataFrame:
    """Drop rows with a null name and add `text_id`, the join key to the postings table."""
    return master.dropna(subset=_NAME_COLUMN).withColumn(
        "text_id", pattern_join.text_id(_NAME_COLUMN)
    )


def _add_gram_tables(release: Release, master: DataFrame) -> None:
    # Recomputing the posting lists from the names is cheaper than materializing them.
    texts = materialize(pattern_join.distinct_texts(master, _NAME_COLUMN), "texts")
    posting_lists = pattern_join.build_posting_lists(texts)
    counts = posting_lists.groupBy("anchor").agg(
        F.sum(F.size("text_id")).alias("count")
    )
    run_concurrently(
        master.sparkSession,
        lambda: release.write(
            POSTINGS_TABLE, posting_lists, bucket_by="anchor", unfold="text_id"
        ),
        lambda: release.write(GRAM_COUNTS_TABLE, counts, bucket_by="anchor"),
    )


def write_name_index(spark: SparkSession, root: str) -> None:
    """Build the name index for a stored master. Later updates and merges keep it in sync."""
    with Store(spark, root).release() as release:
        named_rows = with_text_id(release.read(MASTER_TABLE))
        run_concurrently(
            spark,
            lambda: release.write(NAMED_TABLE, named_rows, bucket_by="text_id"),
            lambda: _add_gram_tables(release, named_rows),
        )


def _fetch_indexed_candidates(
    stored: Snapshot, patterns: DataFrame, scopes: pattern_join.PatternScopes | None
) -> DataFrame:
    """Pair each `pattern` with the master rows containing the rarest anchor of any alternative.

    Each posting and row is fetched once, regardless of how many patterns reference it.
    """
    all_anchors = pattern_join.explode_candidate_anchors(patterns)
    counts = skew_join(
        stored.read(GRAM_COUNTS_TABLE, all_anchors),
        all_anchors,
        ["anchor"],
        "left_semi",
    )
    rarest_anchors = materialize(
        pattern_join.select_rarest_anchors(all_anchors, counts), "anchors"
    )
    anchor_keys = materialize(
        rarest_anchors.select(F.explode("anchors").alias("anchor")).distinct()
    )
    postings = stored.lookup(POSTINGS_TABLE, anchor_keys).groupBy("text_id")
    candidates = materialize(
        postings.agg(F.collect_set("anchor").alias("posted")), "candidates"
    )
    rows = skew_join(
        stored.read(NAMED_TABLE, candidates), candidates, ["text_id"]
    ).drop("text_id")
    return pattern_join.find_indexed_candidate_pairs(rows, rarest_anchors, scopes)


def _get_name_index(stored: Snapshot) -> division_search.NameIndex | None:
    return (
        partial(_fetch_indexed_candidates, stored)
        if POSTINGS_TABLE in stored.tables
        else None
    )


def search_report(
    spark: SparkSession,
    root: str,
    country_code: str | None = None,
    admin_level: str | None = None,
    name_filter: str | None = None,
) -> DataFrame:
    """Run `search_divisions` on a stored master, using any available indexes to prune the scan."""
    rows = None
    index = _get_name_index(Store(spark, root).current())
    if name_filter and index:
        patterns = pattern_join.parse_patterns(
            spark.range(1).select(F.lit(name_filter).alias("pattern"))
        )
        rows = (
            index(patterns.table, None).drop("pattern")
            if patterns.all_anchored
            else None
        )
    if rows is None:
        rows = read_for_lookup(spark, root, country_code)
    return division_search.search_divisions(
        rows, country_code, admin_level, name_filter
    )


def answer_from_report(
    stored: Snapshot, requests: DataFrame, limit: int | None = None
) -> division_search.SearchResults:
    """Call `run_searches` on a stored master, using its name index when available."""
    master = stored.read(MASTER_TABLE)
    index = _get_name_index(stored)
    return division_search.run_searches(master, requests, limit, index=index)


def run_division_lookups(
    spark: SparkSession,
    report: str,
    requests_path: str,
    output: str,
    limit: int | None = None,
    format: str = "parquet",
) -> dict[str, int]:
    """Publish the search hits, request statuses and requests with an invalid pattern.

    Returns the request count per status.
    """
    requests = require_columns(
        read_table(spark, requests_path), REQUEST_COLUMNS, requests_path
    )
    hits, statuses = answer_from_report(Store(spark, report).current(), requests, limit)
    invalid_requests = division_search.find_invalid_requests(requests)
    with Store(spark, output).release() as release:
        tables = {
            HITS_TABLE: hits,
            STATUSES_TABLE: statuses,
            INVALID_TABLE: invalid_requests,
        }
        release.write_all(tables, format)
    return dict(
        sorted(release.read(STATUSES_TABLE).groupBy("status").count().collect())
    )
