"""Tests that a batch search derives both its hits and its statuses from a single execution."""

from tests.support import make_df, collect_tuples
from tests.test_index_upkeep import master
from tests.test_plans import get_executed_plan
from toposift.operators.division_search import run_searches


def test_hits_and_statuses_do_not_recompute_ranking(spark):
    master_df = master(spark, [(i, "AAA", f"Town {i}") for i in range(5)])
    requests_df = make_df(
        spark, "division_requests", [(1, None, 7, None, None, "town")]
    )
    hits, statuses = run_searches(master_df, requests_df, limit=2)
    assert collect_tuples(hits, "unique_feature_id") == [(0,), (1,)] and collect_tuples(
        statuses
    ) == [(1, "ok", 2)]
    assert "Window" not in get_executed_plan(hits) + get_executed_plan(statuses)
