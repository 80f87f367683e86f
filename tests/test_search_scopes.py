"""Tests that a pattern is only matched against names in the requested countries."""

import pytest

from tests.support import make_df, collect_tuples
from tests.test_index_upkeep import master
from toposift import Store
from toposift.operators import division_search, joins
from toposift.plans import lookups
from toposift.plans.division_report import write_master
from toposift.plans.lookups import answer_from_report, write_name_index


@pytest.mark.parametrize("way", ["index", "broadcast", "shuffle"])
def test_candidates_are_limited_to_requested_countries(spark, output, monkeypatch, way):
    write_master(
        master(spark, [(i, f"C{i}", "Santa Maria") for i in range(200)]), output
    )
    if way == "index":
        write_name_index(spark, output)
    if way == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    candidate_ids = []
    original_skew_join = division_search.skew_join

    def spy_skew_join(left, right, keys, *args):
        if "proposer" in keys:
            candidate_ids.append(collect_tuples(left[["unique_feature_id"]].distinct()))
        return original_skew_join(left, right, keys, *args)

    monkeypatch.setattr(division_search, "skew_join", spy_skew_join)
    request_rows = [
        (1, None, 7, "c3", None, "santa|maria"),
        (2, None, 7, "C5", None, "maria"),
    ]
    requests_df = make_df(spark, "division_requests", request_rows)
    hits = answer_from_report(Store(spark, output).current(), requests_df, 20).hits
    assert collect_tuples(hits, "request_id", "unique_feature_id") == [(1, 3), (2, 5)]
    assert candidate_ids == [[(3,), (5,)]]


def test_index_candidates_are_deduplicated_across_patterns(spark, output, monkeypatch):
    write_master(master(spark, [(i, "AAA", f"Santa {i}") for i in range(50)]), output)
    write_name_index(spark, output)
    materialized = {}
    original_materialize = lookups.materialize

    def spy_materialize(df, label="rows"):
        materialized[label] = original_materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(lookups, "materialize", spy_materialize)
    request_rows = [
        (i, None, 7, None, None, pattern)
        for i, pattern in enumerate(["santa", "^Santa", "ant"])
    ]
    requests_df = make_df(spark, "division_requests", request_rows)
    assert (
        answer_from_report(Store(spark, output).current(), requests_df).hits.count()
        == 150
    )
    assert materialized["candidates"].count() == 50
