"""Queries that backfill the streaming jobs by replaying a stored table in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from toposift.queries.inputs import QueryInputs
from toposift.sources.store import Store
from toposift.streaming import names, requests, searches
from toposift.streaming.runner import replay_table

# The column that defines row arrival order for each table.
ARRIVAL_ORDER_COLUMNS = {
    "admin_names": "line_no",
    "name_changes": "published_at",
    "country_requests": "request_id",
    "division_requests": "request_id",
}


def _run_backfill(
    data: QueryInputs,
    table: str,
    job: Callable[..., StreamingQuery],
    result_table: str,
    *job_args: object
) -> DataFrame:
    output = data.new_output()
    stream = replay_table(data.spark, data.path(table), ARRIVAL_ORDER_COLUMNS[table])
    job(stream, *job_args, output).awaitTermination()
    return Store(data.spark, output).read(result_table)


def stream_best_names(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the dump in micro-batches and return the best name for each feature."""
    inputs = QueryInputs(spark, folder)
    return _run_backfill(
        inputs, "admin_names", names.keep_best_names, names.BEST_NAMES_TABLE
    )


def stream_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the change feed and return the latest state of each changed name."""
    inputs = QueryInputs(spark, folder)
    return _run_backfill(
        inputs, "name_changes", names.keep_name_states, names.NAME_STATES_TABLE
    )


def stream_change_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the change feed and count changes and late arrivals by day and change type."""
    inputs = QueryInputs(spark, folder)
    return _run_backfill(
        inputs, "name_changes", names.keep_change_activity, names.ACTIVITY_TABLE
    )


def stream_country_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the change feed on top of the dump and count divisions by country and level."""
    inputs = QueryInputs(spark, folder)
    job = names.keep_country_level_counts
    static_dfs = (inputs.stored_names, inputs.countries)
    return _run_backfill(inputs, "name_changes", job, names.COUNTS_TABLE, *static_dfs)


def stream_resolve_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve country requests as a stream and return daily counts by outcome."""
    inputs = QueryInputs(spark, folder)
    job = requests.keep_country_answers
    return _run_backfill(
        inputs, "country_requests", job, requests.OUTCOMES_TABLE, inputs.subdivisions
    )


def stream_search_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """Process division searches as a stream and return the first 20 hits per search."""
    inputs = QueryInputs(spark, folder)
    job = searches.keep_search_answers
    return _run_backfill(
        inputs, "division_requests", job, searches.HITS_TABLE, inputs.store_master()
    )


def stream_lookup_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the request log and sessionize division lookups by caller."""
    inputs = QueryInputs(spark, folder)
    job = requests.keep_lookup_sessions
    return _run_backfill(inputs, "division_requests", job, requests.SESSIONS_TABLE)
