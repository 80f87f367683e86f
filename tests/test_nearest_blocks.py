"""Tests that k-nearest-neighbour search across many blocks is exact and shuffles few rows per point."""

import pytest

from tests.costs import measured
from tests.support import make_df, haversine_m, collect_tuples
from tests.test_spatial import POINTS_SCHEMA, random_clustered_points
from toposift.operators import nearest as search

NUM_POINTS = 20_000


def make_uniform_points(spark):
    return spark.range(NUM_POINTS).selectExpr(
        "id",
        "10 + pmod(xxhash64(id), 100000) / 1e5 AS latitude",
        "20 + pmod(hash(id), 100000) / 1e5 AS longitude",
    )


@pytest.mark.parametrize("k, label", [(1, int), (5, str)])
def test_small_blocks_with_many_probes_match_brute_force(spark, monkeypatch, k, label):
    monkeypatch.setattr(search, "BLOCK_TARGETS", 70)
    monkeypatch.setattr(search, "BLOCK_VISITORS", 10)
    probes = random_clustered_points(1, 150)
    targets = [
        (label(target_id), *rest)
        for target_id, *rest in random_clustered_points(2, 1_500)
    ]
    expected = []
    for probe_id, zone, *position in probes:
        ranked = sorted(
            (haversine_m(position, coords), target_id)
            for target_id, target_zone, *coords in targets
            if target_zone == zone
        )
        expected += [(probe_id, rank, *pair) for rank, pair in enumerate(ranked[:k], 1)]
    schema = (
        POINTS_SCHEMA if label is int else POINTS_SCHEMA.replace("bigint", "string")
    )
    nearest_df = search.find_k_nearest(
        make_df(spark, POINTS_SCHEMA, probes),
        make_df(spark, schema, targets),
        k,
        ["zone"],
    )
    assert collect_tuples(
        nearest_df, "probe", "rank_no", "distance_m", "target"
    ) == sorted(expected)


def test_k_nearest_shuffles_few_rows_per_point(spark):
    with measured(spark) as metrics:
        assert (
            search.find_k_nearest(
                make_uniform_points(spark), make_uniform_points(spark), 5
            ).count()
            == 5 * NUM_POINTS
        )
    assert NUM_POINTS < metrics.shuffled_rows < 13 * NUM_POINTS
