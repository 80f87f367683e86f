"""Test batch and streaming change feed processing with late data, duplicates and restarts."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from tests.support import (
    make_dump,
    make_df,
    utc_timestamp,
    name,
    collect_tuples,
    write_tables,
)
from toposift import Store
from toposift.plans.division_report import MASTER_TABLE
from toposift.queries.inputs import QueryInputs
from toposift.streaming import names as name_streams
from toposift.streaming import requests as request_streams
from toposift.streaming.runner import read_folder_stream, replay_table

NAMES = make_dump(
    name(1, "Winner", uni=11),
    name(1, "Runner-up", uni=12, nt="V"),
    name(2, "Only", uni=21),
    name(3, "Mover", uni=31, desig_cd="ADM1"),
)


def make_change(
    change_id: int, changed_on: str, published_on: str, op: str | None, **values
) -> dict:
    timestamps = {
        "changed_at": utc_timestamp(f"2025-{changed_on}"),
        "published_at": utc_timestamp(f"2025-{published_on}"),
    }
    return {"change_id": change_id, "op": op, **timestamps, **values}


JANUARY_CHANGES = [
    make_change(1, "01-10", "01-10", "delete", uni=11),
    make_change(2, "01-11", "01-11", None, uni=21),
]
FEBRUARY_CHANGES = [
    make_change(3, "01-05", "02-01", "update", **name(1, "Too late", uni=11)),
    make_change(4, "02-02", "02-02", "update", **name(4, "Moved", uni=31)),
]
MARCH_CHANGES = [make_change(5, "03-01", "03-01", "delete", uni=21)]


@pytest.fixture
def tables(spark, tmp_path):
    def write_inputs(label: str, changes: list[dict]) -> QueryInputs:
        folder = write_tables(
            tmp_path / label,
            admin_names=NAMES,
            name_changes=changes,
            country_codes=[("AAA", "Guinea")],
            subdivision_codes=[("AAA", "AA-01", "North")],
        )
        return QueryInputs(spark, folder)

    return write_inputs


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends a file to the feed folder and streams it, one file per micro-batch."""

    def append_batch(table: str, rows: list):
        make_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "feed")
        )
        return read_folder_stream(spark, str(tmp_path / "feed"), files_per_batch=1)

    return append_batch


def master_names(spark, output) -> list[tuple]:
    master = Store(spark, output).read(MASTER_TABLE)
    return collect_tuples(master, "unique_feature_id", "administrative_name")


@pytest.mark.parametrize(
    "after", [False, True], ids=["before publishing", "after publishing"]
)
def test_restarted_stream_processes_rows_exactly_once(
    spark, deliver, output, stop_at_release, after
):
    rows = make_dump(
        name(1, "Worst", nt="V", lang_cd="spa"),
        name(1, "Fair", nt="C"),
        name(1, "Best"),
    )
    name_streams.keep_best_names(
        deliver("admin_names", rows[1:2]), output
    ).awaitTermination()
    stop_at_release(2, after)
    with pytest.raises(StreamingQueryException):
        name_streams.keep_best_names(
            deliver("admin_names", rows[2:]), output
        ).awaitTermination()
    name_streams.keep_best_names(
        deliver("admin_names", rows[:1]), output
    ).awaitTermination()
    best_names = Store(spark, output).read(name_streams.BEST_NAMES_TABLE)
    assert collect_tuples(best_names, "full_name", "lang_cd", "candidates") == [
        ("Best", "spa", 3)
    ]


def test_streaming_counts_increase_and_decrease(spark, tables, deliver, output):
    inputs = tables("static", [])
    for batch, expected_counts in (
        (MARCH_CHANGES + JANUARY_CHANGES, [("ADM1", 1), ("ADM2", 1)]),
        (FEBRUARY_CHANGES + MARCH_CHANGES, [("ADM2", 2)]),
    ):
        changes = deliver("name_changes", batch)
        name_streams.keep_country_level_counts(
            changes, inputs.stored_names, inputs.countries, output
        ).awaitTermination()
        counts_df = Store(spark, output).read(name_streams.COUNTS_TABLE)
        assert (
            collect_tuples(counts_df, "administrative_level", "divisions")
            == expected_counts
        )


def test_late_request_merges_two_sessions(spark, deliver, output):
    def make_request(request_id: int, time: str, pattern: str | None = None) -> tuple:
        return request_id, utc_timestamp(f"2025-01-01 {time}"), 7, None, None, pattern

    initial_requests = [
        make_request(1, "10:00", "x"),
        make_request(2, "11:00", ""),
        make_request(3, "11:30:00.000001"),
    ]
    for batch, expected_sessions in (
        (initial_requests, [(1, 0), (1, 0), (1, 1)]),
        ([make_request(4, "10:30"), initial_requests[0]], [(1, 0), (3, 1)]),
    ):
        stream = deliver("division_requests", batch)
        request_streams.keep_lookup_sessions(stream, output).awaitTermination()
        sessions_df = Store(spark, output).read(request_streams.SESSIONS_TABLE)
        assert (
            collect_tuples(sessions_df, "requests", "name_searches")
            == expected_sessions
        )


def test_requests_are_deduplicated_across_runs(spark, tables, deliver, output):
    first, second = [
        (request_id, utc_timestamp("2025-01-01 23:59"), 7, "guinea")
        for request_id in (1, 2)
    ]
    subdivisions = tables("static", []).subdivisions
    for batch in ([first, first], [first, second]):
        stream = deliver("country_requests", batch)
        request_streams.keep_country_answers(
            stream, subdivisions, output
        ).awaitTermination()
    snapshot = Store(spark, output).current()
    assert collect_tuples(
        snapshot.read(request_streams.ANSWERS_TABLE), "request_id"
    ) == [(1,), (2,)]
    outcomes = snapshot.read(request_streams.OUTCOMES_TABLE)
    assert collect_tuples(outcomes, "status", "requests", "callers", "countries") == [
        ("ok", 2, 1, 1)
    ]


def test_table_is_replayed_in_multiple_micro_batches(spark, tables, output):
    path = tables("all", JANUARY_CHANGES + FEBRUARY_CHANGES + MARCH_CHANGES).path(
        "name_changes"
    )
    query = name_streams.keep_name_states(
        replay_table(spark, path, "published_at"), output
    )
    query.awaitTermination()
    batch_sizes = [progress["numInputRows"] for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 5
    (state_operator,) = query.lastProgress["stateOperators"]
    assert state_operator["numShufflePartitions"] == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert any(
        metric.startswith("rocksdb") for metric in state_operator["customMetrics"]
    )
    states = Store(spark, output).read(name_streams.NAME_STATES_TABLE)
    assert collect_tuples(states, "uni", "is_deleted") == [
        (11, True),
        (21, True),
        (31, False),
    ]
