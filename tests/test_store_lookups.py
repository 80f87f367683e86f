"""Test key lookups on a patched table: results, rows scanned and broadcast joins."""

import pytest

from tests.support import assert_same_rows, make_df, rows_scanned, collect_tuples
from tests.test_plans import get_executed_plan
from toposift import Store
from toposift.sources import store as stores


@pytest.mark.parametrize("by", ["id", "home"])
def test_lookup_broadcasts_only_lookup_keys(spark, output, by):
    store = Store(spark, output)
    for step in (1, 2, 3):
        affected_keys = spark.range(0, 300, step)
        updates = affected_keys.filter(f"id % 7 != {step}").selectExpr(
            "id", f"id DIV {step} AS home"
        )
        with store.release() as release:
            release.upsert("T", updates, ["id"], affected_keys, bucket_by=by)
    keys = spark.range(20, 60).toDF(by)
    result = store.current().lookup("T", keys)
    assert_same_rows(
        result, store.read("T").join(keys, by, "left_semi").select("id", "home")
    )
    broadcasts = [
        line
        for line in get_executed_plan(result).splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert not any("LeftAnti" in line or "_patch_no" in line for line in broadcasts)


def test_patches_are_scanned_once_for_keys_and_once_for_rows(spark, output):
    store = Store(spark, output)
    for step in (0, 1, 2):
        with store.release() as release:
            release.upsert(
                "T", spark.range(100).selectExpr("id", f"{step} AS step"), ["id"]
            )
    result = store.current().lookup("T", spark.range(2, 3).toDF("step"))
    assert sorted(result.collect()) == [(i, 2) for i in range(100)]
    assert rows_scanned(result, "_patch_no") <= 2 * 200


def test_patches_preserve_null_and_duplicate_keys_in_base(spark, output):
    store = Store(spark, output)
    base_rows = [(1, 0), (1, 0), (2, 0), (2, 0), (None, 0)]
    for rows in (base_rows, [(2, 1), (3, 1), (None, 1)], [(3, 2), (3, 2)]):
        with store.release() as release:
            release.upsert("T", make_df(spark, "id bigint, step int", rows), ["id"])
    result = store.current().lookup("T", make_df(spark, "step int", [(0,), (1,), (2,)]))
    assert collect_tuples(result) == [(1, 0), (1, 0), (2, 1), (3, 2), (3, 2), (None, 0)]


def test_excerpt_reflects_patches_and_is_invalidated_by_base_rewrite(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_PATCHES", 2)
    store = Store(spark, output)
    keys = spark.range(1).toDF("home")
    with store.release() as release:
        release.write(
            "T", spark.range(8).selectExpr("id", "id DIV 4 AS home"), bucket_by="home"
        )
    excerpt = store.current().excerpt("T", keys)
    for moved_id in (0, 1, 2):
        with store.release() as release:
            release.upsert(
                "T", make_df(spark, "id bigint, home bigint", [(moved_id, 1)]), ["id"]
            )
        result = store.current().lookup("T", keys, excerpt)
        assert collect_tuples(result) == [(i, 0) for i in range(moved_id + 1, 4)]
        assert any("/excerpt-" in file for file in result.inputFiles()) == (
            moved_id < 2
        )
