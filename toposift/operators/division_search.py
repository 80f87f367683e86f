"""Search the master table for divisions by country, level and name, individually or in batch.

Null or empty search fields are ignored. Requests with the same criteria share one *filter*, which
is evaluated once. A request never gets partial results. Its status is `ok`, `no_match`,
`invalid_pattern`, or `undecided_pattern` if the pattern cannot be evaluated in reasonable time on
some name within the request's own country and level.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.concurrency import run_concurrently
from toposift.functions.patterns import (
    CASE_INSENSITIVE_FLAGS,
    INVALID,
    UNDECIDED,
    is_valid_pattern,
    quote_pattern,
    require_valid_pattern,
)
from toposift.functions.text import equals_ignore_case
from toposift.functions.values import null_as_zero
from toposift.operators.joins import broadcast_or_shuffle, skew_join, spread
from toposift.operators.master import SORT_COLUMNS, master_sort_order, sort_divisions
from toposift.operators.pattern_join import (
    PatternScopes,
    parse_patterns,
    find_candidate_pairs,
    decide,
    has_long_texts,
    is_anchored,
    filter_by_pattern,
)
from toposift.operators.ranking import top_n_per_group
from toposift.sources.scratch import materialize

logger = logging.getLogger(__name__)

DEFAULT_HIT_LIMIT = 20

HIT_COLUMNS = (
    "unique_feature_id",
    "country_name",
    "administrative_level",
    "administrative_name",
    "latitude",
    "longitude",
)

_SCOPE_KEYS = ["filter_country", "filter_level"]
_FILTER_KEYS = [*_SCOPE_KEYS, "pattern"]
_NAME_COLUMN = "administrative_name"
_SCOPE_SOURCE_COLUMNS = ["country_code", "administrative_level"]
_SEARCH_COLUMNS = [*_SCOPE_SOURCE_COLUMNS, _NAME_COLUMN]

# Maps parsed patterns to the master rows containing one of their anchors, each with its `pattern`.
NameIndex = Callable[[DataFrame, PatternScopes | None], DataFrame]


class SearchResults(NamedTuple):
    """The `hits` and per-request `statuses` for a batch of requests."""

    hits: DataFrame
    statuses: DataFrame


class _MatchResult(NamedTuple):
    """The requests with their filters, the matching (row, filter) pairs, and undecided filters."""

    asked: DataFrame
    hits: DataFrame
    undecided: DataFrame


def divisions_by_country(master: DataFrame, code: str) -> DataFrame:
    return master.filter(equals_ignore_case("country_code", code))


def divisions_by_level(master: DataFrame, level: str) -> DataFrame:
    return master.filter(equals_ignore_case("administrative_level", level))


def divisions_by_name(master: DataFrame, pattern: str) -> DataFrame:
    """Return the rows whose name contains a case-insensitive match of the regular expression.

    A pattern that is invalid, or undecided on any name, raises an error.
    """
    require_valid_pattern(master.sparkSession, pattern)
    return filter_by_pattern(
        master, F.col(_NAME_COLUMN), pattern, CASE_INSENSITIVE_FLAGS
    )


def search_divisions(
    master: DataFrame,
    country_code: str | None = None,
    admin_level: str | None = None,
    name_filter: str | None = None,
) -> DataFrame:
    """Return the master rows that match all provided criteria."""
    criteria = (
        (divisions_by_country, country_code),
        (divisions_by_level, admin_level),
        (divisions_by_name, name_filter),
    )
    for filter_fn, value in criteria:
        if value:
            master = filter_fn(master, value)
    return master


def get_first_matches(matches: DataFrame, n: int = DEFAULT_HIT_LIMIT) -> DataFrame:
    return sort_divisions(matches).limit(n)


def first_value(column: str, order_by: Sequence[str]) -> Column:
    """Aggregate to the first value of `column` by `order_by`, ascending with nulls last."""
    sort_keys = [key for name in order_by for key in (F.isnull(name), F.col(name))]
    return F.min_by(column, F.struct(*sort_keys))


def summarize_matches(
    matches: DataFrame,
    name_column: str = "country_name",
    order_by: Sequence[str] = SORT_COLUMNS,
) -> DataFrame:
    """Return one lookup's `heading` (the name on its first row) and `total` (its row count)."""
    heading = first_value(name_column, order_by).alias("heading")
    return matches.agg(heading, F.count("*").alias("total"))


def _filter_fields(regex: bool = True) -> list[Column]:
    """Return a request's normalized filter columns, with empty strings for missing fields."""
    blank = F.lit("")
    name = F.coalesce("req_name", blank)
    return [
        F.upper(F.coalesce("req_country", blank)).alias("filter_country"),
        F.upper(F.coalesce("req_level", blank)).alias("filter_level"),
        (name if regex else quote_pattern(name)).alias("pattern"),
    ]


def search_key() -> Column:
    """Return a hash key that two requests share if and only if they have the same filter."""
    return F.sha2(F.concat(*[F.sha2(field, 256) for field in _filter_fields()]), 256)


def _build_request_filters(
    requests: DataFrame, *passthrough_columns: str, regex: bool = True
) -> DataFrame:
    """Return the deduplicated requests with their filter columns."""
    return requests.select(
        "request_id", *passthrough_columns, *_filter_fields(regex)
    ).distinct()


def _explode_with_wildcard(column: str) -> Column:
    return F.explode(F.array_distinct(F.array(F.upper(column), F.lit(""))))


def _explode_country_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn("filter_country", _explode_with_wildcard("country_code"))


def _explode_level_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn("filter_level", _explode_with_wildcard("administrative_level"))


def _explode_scopes(df: DataFrame) -> DataFrame:
    """Explode each row over its own and the wildcard country and level, to allow an equi-join."""
    return _explode_level_scopes(_explode_country_scopes(df))


def _get_unanchored_candidates(
    divisions: DataFrame, patterns: DataFrame, limit: int | None
) -> DataFrame:
    """Return the candidate rows for filters without an anchor.

    If none of those filters has a name pattern, the first `limit` rows per scope are sufficient.
    """
    if (
        limit is not None
        and patterns.filter(~is_anchored() & (F.col("pattern") != "")).isEmpty()
    ):
        return top_n_per_group(
            divisions, _SCOPE_SOURCE_COLUMNS, master_sort_order(), limit
        ).drop("rank_no")
    return spread(divisions, *divisions.columns)


def _search(
    divisions: DataFrame,
    filters: DataFrame,
    index: NameIndex | None = None,
    limit: int | None = None,
) -> _MatchResult:
    """Match divisions against all request filters, finding at least the first `limit` hits of each.

    A pattern is evaluated last, and only on rows in the filter's country and level. If it has
    literal parts, those rows are also prefiltered by its anchors, which are looked up only in the
    countries for which the pattern was requested.
    """
    source, request_filters, patterns = run_concurrently(
        divisions.sparkSession,
        lambda: divisions if index else materialize(divisions, "master"),
        lambda: materialize(filters, "requests"),
        lambda: parse_patterns(filters),
    )
    anchored_patterns = patterns.table.filter(is_anchored())
    candidate_key = (
        F.when(is_anchored(), F.col("pattern")).otherwise("").alias("proposer")
    )
    pattern_shapes = patterns.table.select("pattern", "shape", candidate_key)
    valid_filters = materialize(
        skew_join(
            request_filters[_FILTER_KEYS].distinct(), pattern_shapes, ["pattern"]
        ),
        "filters",
    )
    scopes = PatternScopes(
        valid_filters[["pattern", "filter_country"]].distinct(),
        _explode_with_wildcard("country_code"),
    )
    if index:
        anchor_matches = index(anchored_patterns, scopes)
    else:
        anchor_matches = find_candidate_pairs(
            source, _NAME_COLUMN, anchored_patterns, scopes=scopes
        )
    candidates = anchor_matches.select(
        *divisions.columns, "filter_country", F.col("pattern").alias("proposer")
    )
    if not patterns.all_anchored:
        unanchored_candidates = _explode_country_scopes(
            _get_unanchored_candidates(source, patterns.table, limit)
        )
        candidates = candidates.union(
            unanchored_candidates.withColumn("proposer", F.lit(""))
        )
    in_scope = skew_join(
        _explode_level_scopes(candidates),
        broadcast_or_shuffle(valid_filters),
        [*_SCOPE_KEYS, "proposer"],
    )
    scanned_rows = candidates if index and patterns.all_anchored else source
    risk_flags = patterns.any_hazardous, has_long_texts(scanned_rows, _NAME_COLUMN)
    hits, undecided = decide(
        in_scope.drop("proposer"),
        _NAME_COLUMN,
        _FILTER_KEYS,
        CASE_INSENSITIVE_FLAGS,
        *risk_flags,
    )
    if any(risk_flags) and (undecided_count := undecided.count()):
        logger.warning(
            "%d distinct searches could not be decided and get no hits", undecided_count
        )
    return _MatchResult(request_filters, hits, undecided)


def _with_status(
    filters: DataFrame, totals: DataFrame, undecided: DataFrame
) -> DataFrame:
    """Add each filter's `status`, its `hits` count and any other columns of `totals`."""
    results = totals.withColumn("status", F.lit("ok")).unionByName(
        undecided.withColumn("status", F.lit(UNDECIDED)), allowMissingColumns=True
    )
    default_status = F.when(is_valid_pattern("pattern"), "no_match").otherwise(INVALID)
    filled_columns = {
        "status": F.coalesce("status", default_status),
        "hits": null_as_zero("hits"),
    }
    return skew_join(filters, results, _FILTER_KEYS, "left").withColumns(filled_columns)


def _count_hits(hits: DataFrame) -> DataFrame:
    return hits.groupBy(*_FILTER_KEYS).agg(F.count("*").alias("hits"))


def list_divisions(master: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all divisions of each country, or country and level, requested without a name."""
    request_filters = _build_request_filters(requests).filter(
        "filter_country != '' AND pattern = ''"
    )
    filters = request_filters.groupBy(*_SCOPE_KEYS).agg(F.count("*").alias("requests"))
    matches = skew_join(_explode_scopes(master), filters, _SCOPE_KEYS)
    return matches.select(*_SCOPE_KEYS, "requests", *HIT_COLUMNS)


def run_searches(
    master: DataFrame,
    requests: DataFrame,
    limit: int | None = None,
    regex: bool = True,
    index: NameIndex | None = None,
) -> SearchResults:
    """Return each request's hits, or its first `limit` hits in master order, ranked by `hit_no`.

    The statuses have one row per `request_id`, with its `status` and the number of `listed` hits.
    `regex=False` treats names as literals. An `index` of this master avoids the candidate scan.
    """
    divisions = master.select("country_code", *HIT_COLUMNS)
    if limit is not None and not index:
        # Rows with equal search columns match the same filters, so only the first `limit` matter.
        divisions = top_n_per_group(
            divisions, _SEARCH_COLUMNS, master_sort_order(), limit
        ).drop("rank_no")
    request_filters, hits, undecided = _search(
        divisions, _build_request_filters(requests, regex=regex), index, limit
    )
    if limit is None:
        request_hits = skew_join(hits, request_filters, _FILTER_KEYS).select(
            "request_id", *HIT_COLUMNS
        )
    else:
        hits = materialize(
            top_n_per_group(hits, _FILTER_KEYS, master_sort_order(), limit, "hit_no"),
            "hits",
        )
        request_hits = skew_join(request_filters, hits, _FILTER_KEYS).select(
            "request_id", "hit_no", *HIT_COLUMNS
        )
    statuses = _with_status(request_filters, _count_hits(hits), undecided)
    return SearchResults(
        request_hits, statuses.selectExpr("request_id", "status", "hits AS listed")
    )


def lookup_divisions(
    master: DataFrame, requests: DataFrame, limit: int | None = None, regex: bool = True
) -> DataFrame:
    """Return only the hits from `run_searches`."""
    return run_searches(master, requests, limit, regex).hits


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """The requests whose name is no valid regular expression."""
    name_requests = (
        requests.select("request_id", "req_name")
        .filter(F.col("req_name") != "")
        .distinct()
    )
    return name_requests.filter(~is_valid_pattern("req_name"))


def summarize_lookups(master: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's status, hit count and the country name of its first hit."""
    # The master is sorted by country name first, so the minimum name belongs to the first hit.
    grouped_divisions = master.groupBy(*_SEARCH_COLUMNS).agg(
        F.count("*").alias("hits"), F.min("country_name").alias("first_country_name")
    )
    request_filters, hits, undecided = _search(
        grouped_divisions, _build_request_filters(requests)
    )
    totals = hits.groupBy(*_FILTER_KEYS).agg(
        F.sum("hits").alias("hits"),
        F.min("first_country_name").alias("first_country_name"),
    )
    summaries = _with_status(request_filters, totals, undecided)
    return summaries.select("request_id", "status", "hits", "first_country_name")


def find_zero_hit_searches(master: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the `no_match` filters with request and caller counts, to reveal coverage gaps."""
    filters = _build_request_filters(requests, "caller_id", "requested_at")
    request_filters, hits, undecided = _search(
        master.select(*_SEARCH_COLUMNS).distinct(), filters
    )
    request_stats = request_filters.groupBy(*_FILTER_KEYS).agg(
        F.count("*").alias("requests"),
        F.count_distinct("caller_id").alias("callers"),
        F.max("requested_at").alias("last_requested_at"),
    )
    statuses = _with_status(request_stats, _count_hits(hits), undecided)
    return statuses.filter("status = 'no_match'").select(*request_stats.columns)
