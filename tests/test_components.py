"""Test that a small graph takes a fixed number of steps, regardless of the partition count."""

from tests.costs import measured
from tests.support import collect_tuples
from toposift.operators.components import connected_components


def test_small_graph_is_resolved_without_shuffling_edges(spark):
    edges = spark.range(500, numPartitions=16).selectExpr(
        "id * 7 % 500 AS a", "a + 1 AS b"
    )
    with measured(spark) as costs:
        assert collect_tuples(connected_components(edges)) == [
            (node, 0) for node in range(501)
        ]
    assert costs.shuffles == 1 and costs.shuffled_rows <= 16
