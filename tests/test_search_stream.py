"""Tests for streaming division search: exactly-once results, cached per master version."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import make_df, collect_tuples
from tests.test_index_upkeep import master, replace
from tests.test_undecided_searches import ENDLESS, PALINDROME_PATTERN
from toposift import Store
from toposift.operators.division_search import search_key
from toposift.operators.pattern_join import PATTERN_TIMEOUT_SETTING
from toposift.plans.division_report import write_master
from toposift.plans.lookups import (
    HITS_TABLE,
    STATUSES_TABLE,
    answer_from_report,
    write_name_index,
)
from toposift.streaming import searches
from toposift.streaming.runner import read_folder_stream


def requests(spark, rows):
    return make_df(
        spark,
        "division_requests",
        [(request_id, None, 7, *filters) for request_id, *filters in rows],
    )


def test_only_equivalent_requests_share_a_search_key(spark):
    equivalent_rows = [(1, "aaa", None, r"\d"), (1, "AAA", "", r"\d")]
    distinct_rows = [
        (2, "AAA", None, r"\D"),
        (3, None, "AAA", r"\d"),
        (4, "AA", "A", r"\d"),
    ]
    keyed_df = (
        requests(spark, equivalent_rows + distinct_rows)
        .select("request_id", search_key())
        .distinct()
    )
    assert len({key for _, key in collect_tuples(keyed_df)}) == keyed_df.count() == 4


def test_results_are_cached_until_master_changes(
    spark, tmp_path, output, configure, monkeypatch, stop_at_release
):
    configure({PATTERN_TIMEOUT_SETTING: 0.1})
    report_dir = f"{tmp_path}/report"
    source_dir = f"{tmp_path}/feed"
    searched_patterns = []
    write_master(
        master(spark, [(1, "AAA", "Old Town"), (2, "BBB", ENDLESS)]), report_dir
    )
    write_name_index(spark, report_dir)

    def spy_answer_from_report(snapshot, requests_df, limit):
        searched_patterns.append(
            {pattern for (pattern,) in collect_tuples(requests_df, "req_name")}
        )
        return answer_from_report(snapshot, requests_df, limit)

    def run_stream(*new_requests):
        if new_requests:
            batch_df = requests(
                spark,
                [
                    (request_id, None, None, pattern)
                    for request_id, pattern in new_requests
                ],
            )
            batch_df.write.mode("append").parquet(source_dir)
        searches.keep_search_answers(
            read_folder_stream(spark, source_dir), report_dir, output
        ).awaitTermination()

    monkeypatch.setattr(searches, "answer_from_report", spy_answer_from_report)
    run_stream((1, "town"), (1, "town"), (2, PALINDROME_PATTERN), (3, "new"))
    run_stream((1, "town"), (4, "town"), (5, PALINDROME_PATTERN), (6, "(town"))
    replace(Store(spark, report_dir), [1, 3], [(3, "AAA", "New Town")])
    stop_at_release(3, after=True)
    with pytest.raises(StreamingQueryException):
        run_stream((7, "town"), (8, "new"))
    run_stream()

    assert searched_patterns == [
        {"town", PALINDROME_PATTERN, "new"},
        {"(town"},
        {"town", "new"},
    ]
    hits = collect_tuples(
        Store(spark, output).read(HITS_TABLE), "request_id", "unique_feature_id"
    )
    assert hits == [(1, 1), (4, 1), (7, 3), (8, 3)]
    assert collect_tuples(Store(spark, output).read(STATUSES_TABLE)) == [
        (1, "ok", 1, 2),
        (2, "undecided_pattern", 0, 2),
        (3, "no_match", 0, 2),
        (4, "ok", 1, 2),
        (5, "undecided_pattern", 0, 2),
        (6, "invalid_pattern", 0, 2),
        (7, "ok", 1, 3),
        (8, "ok", 1, 3),
    ]
