"""Process streaming division search requests against a stored master that may change between batches.

Most requests repeat an earlier search, so each distinct search runs once per master release and
its results are cached by search key for later batches. Patterns with an undecided status are
cached too, so their evaluation cost is paid only once, however often they are resubmitted.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from toposift.concurrency import run_concurrently
from toposift.operators.division_search import DEFAULT_HIT_LIMIT, search_key
from toposift.operators.joins import skew_join
from toposift.plans.lookups import (
    HITS_TABLE,
    REQUEST_COLUMNS,
    STATUSES_TABLE,
    answer_from_report,
)
from toposift.sources.scratch import materialize
from toposift.sources.store import Release, Snapshot, Store
from toposift.streaming.repeats import once_each
from toposift.streaming.runner import start_store_stream

CACHED_HITS_TABLE = "Known_Hits"
CACHED_STATUSES_TABLE = "Known_Statuses"

CACHE_VERSION_KEY = "known_under"

_SEARCH_KEY = "search_key"


def _get_uncached_searches(release: Release, batch: DataFrame) -> DataFrame:
    """Return one request per distinct uncached search, using the search key as its request ID."""
    searches = batch.drop("request_id").dropDuplicates([_SEARCH_KEY])
    if CACHED_STATUSES_TABLE in release.tables:
        searches = searches.join(
            release.read(CACHED_STATUSES_TABLE, batch), _SEARCH_KEY, "left_anti"
        )
    return materialize(
        searches.withColumnRenamed(_SEARCH_KEY, "request_id"), "searches"
    )


def _write_and_cache_results(
    release: Release, batch: DataFrame, fresh: DataFrame, known_table: str, table: str
) -> None:
    """Append each request's cached or new results to `table` and upsert new results into the cache."""
    results = fresh = materialize(
        fresh.withColumnRenamed("request_id", _SEARCH_KEY), "answers"
    )
    if known_table in release.tables:
        results = fresh.unionByName(release.read(known_table, near=batch))
    request_results = skew_join(
        batch.select("request_id", _SEARCH_KEY), results, [_SEARCH_KEY]
    ).drop(_SEARCH_KEY)
    run_concurrently(
        release.store.spark,
        lambda: release.append(table, request_results),
        lambda: release.upsert(
            known_table, fresh, [_SEARCH_KEY], bucket_by=_SEARCH_KEY
        ),
    )


def _process_search_batch(
    release: Release, batch: DataFrame, report: Snapshot, limit: int
) -> None:
    cache_version = {
        "report": report.store.root,
        "release": report.number,
        "limit": limit,
    }
    if release.notes.get(CACHE_VERSION_KEY) != cache_version:
        release.retire(CACHED_HITS_TABLE, CACHED_STATUSES_TABLE)
        release.notes[CACHE_VERSION_KEY] = cache_version
    hits, statuses = answer_from_report(
        report, _get_uncached_searches(release, batch), limit
    )
    statuses = statuses.withColumn("master_release", F.lit(report.number))
    run_concurrently(
        release.store.spark,
        partial(
            _write_and_cache_results,
            release,
            batch,
            hits,
            CACHED_HITS_TABLE,
            HITS_TABLE,
        ),
        partial(
            _write_and_cache_results,
            release,
            batch,
            statuses,
            CACHED_STATUSES_TABLE,
            STATUSES_TABLE,
        ),
    )


def keep_search_answers(
    requests: DataFrame,
    report: str,
    output: str,
    interval: str | None = None,
    limit: int = DEFAULT_HIT_LIMIT,
) -> StreamingQuery:
    """Start a stream that deduplicates requests by ID and appends each one's first hits and status.

    Each batch queries the latest release of `report`, using its name index if available, and each
    status records that release in `master_release`. Previously written results are never updated.
    """
    spark = requests.sparkSession
    unique_requests = once_each(requests.select(*REQUEST_COLUMNS), "request_id")

    def process_batch(release: Release, batch: DataFrame) -> None:
        _process_search_batch(release, batch, Store(spark, report).current(), limit)

    keyed_requests = unique_requests.withColumn(_SEARCH_KEY, search_key())
    return start_store_stream(
        keyed_requests, Store(spark, output), process_batch, interval, reread=True
    )
