"""Streaming jobs for names and name change events.

A better name or a newer change can arrive at any time, so these jobs set no watermark. Their state
is one small row per feature, name or change, and each micro-batch writes only the rows it changed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from toposift.functions.values import to_microseconds, utc_day
from toposift.operators.changes import is_valid_change, latest_changes
from toposift.operators.names import (
    select_administrative_names,
    coalesce_best_name,
    select_usable_names,
)
from toposift.operators.summaries import country_level_counts
from toposift.plans.division_report import MASTER_TABLE
from toposift.plans.updates import merge_into_master, start_from_dump
from toposift.sources.store import Release, Store
from toposift.streaming.repeats import once_each
from toposift.streaming.runner import start_store_stream

BEST_NAMES_TABLE = "Best_Names"
NAME_STATES_TABLE = "Name_States"
ACTIVITY_TABLE = "Change_Activity"
COUNTS_TABLE = "Country_Level_Counts"

# A change is late if it is published more than this long after it was made.
LATENESS_THRESHOLD = timedelta(hours=24)


def _start_upsert_stream(
    updates: DataFrame, output: str, table: str, key: list[str], interval: str | None
) -> StreamingQuery:
    store = Store(updates.sparkSession, output)
    return start_store_stream(
        updates,
        store,
        lambda release, batch_df: release.upsert(table, batch_df, key),
        interval,
    )


def keep_best_names(
    names: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each feature's division as a dump is ingested incrementally."""
    divisions = coalesce_best_name(
        select_usable_names(select_administrative_names(names))
    )
    return _start_upsert_stream(divisions, output, BEST_NAMES_TABLE, ["ufi"], interval)


def keep_name_states(
    changes: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest state of each changed name, using soft deletes."""
    name_columns = ("ufi", "full_name", "nt", "name_rank")
    states = latest_changes(changes, name_columns).select(
        "uni",
        "change_id",
        "changed_at",
        (F.col("op") == "delete").alias("is_deleted"),
        *name_columns
    )
    return _start_upsert_stream(states, output, NAME_STATES_TABLE, ["uni"], interval)


def change_activity(changes: DataFrame) -> DataFrame:
    """Count total and late changes per UTC day and change kind, deduplicated by `change_id`."""
    deduplicated_df = changes.select(
        "change_id",
        "published_at",
        utc_day("changed_at").alias("change_day"),
        F.when(is_valid_change(), F.col("op"))
        .otherwise("invalid")
        .alias("change_kind"),
        (F.unix_micros("published_at") - F.unix_micros("changed_at")).alias("delay"),
    ).transform(once_each, "change_id")
    return deduplicated_df.groupBy("change_day", "change_kind").agg(
        F.count("*").alias("changes"),
        F.count_if(F.col("delay") > to_microseconds(LATENESS_THRESHOLD)).alias(
            "late_changes"
        ),
        F.max("published_at").alias("last_published_at"),
    )


def keep_change_activity(
    changes: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts deduplicated change counts per day and change kind."""
    activity = change_activity(changes)
    return _start_upsert_stream(
        activity, output, ACTIVITY_TABLE, ["change_day", "change_kind"], interval
    )


def _apply_count_deltas(
    counts: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    decrements = country_level_counts(removed).withColumn(
        "divisions", -F.col("divisions")
    )
    counts_and_deltas = counts.unionByName(decrements).unionByName(
        country_level_counts(added)
    )
    totals = counts_and_deltas.groupBy(*counts.drop("divisions").columns).agg(
        F.sum("divisions").alias("divisions")
    )
    return totals.filter(F.col("divisions") > 0)


def keep_country_level_counts(
    changes: DataFrame,
    stored_names: DataFrame,
    countries: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the master table and its counts per country and level, bootstrapped from a dump.

    A delete can promote any of a feature's other names, so the stored names table serves as the
    state. Counts are updated incrementally with the deltas of the features each batch affects.
    """
    store = Store(stored_names.sparkSession, output)
    start_from_dump(store, stored_names, countries)
    if COUNTS_TABLE not in store.current().tables:
        with store.release() as release:
            release.write(
                COUNTS_TABLE, country_level_counts(release.read(MASTER_TABLE))
            )

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        affected_keys = merge_into_master(release, batch_df, countries)
        removed = store.current().lookup(MASTER_TABLE, affected_keys)
        added = release.upserted(MASTER_TABLE)
        release.write(
            COUNTS_TABLE,
            _apply_count_deltas(release.read(COUNTS_TABLE), removed, added),
        )

    return start_store_stream(changes, store, process_batch, interval, reread=True)
