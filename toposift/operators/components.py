"""Connected components of a graph represented as an edge list."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.operators.joins import skew_join
from toposift.sources.scratch import materialize

# Number of Arrow batches of edges that a task processes per chunk. Bounds task memory.
BATCHES_AT_ONCE = 100

# Finish in a single task once at most this many edges remain and they fit in one chunk.
LOCAL_EDGE_THRESHOLD = 200_000


def _find_local_leaders(
    edges: DataFrame,
    priority_fn: Callable[[str], Column],
    batches_per_chunk: int | None,
) -> DataFrame:
    """Per chunk of edges, map each node to the connected node with the lowest priority value."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            a, b, *priorities = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            nodes, first_idx, endpoints = np.unique(
                np.append(a, b), return_index=True, return_inverse=True
            )
            priority_order = np.argsort(np.append(*priorities)[first_idx])
            endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
            roots = np.arange(len(nodes))
            while (roots[endpoints[0]] != roots[endpoints[1]]).any():
                np.minimum.at(
                    roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            sorted_nodes = nodes[priority_order]
            yield pa.record_batch(
                [sorted_nodes, sorted_nodes[roots]], names=["node", "leader"]
            )

    prioritized = edges.select(
        "a",
        "b",
        *[priority_fn(endpoint).alias(f"ticket_{endpoint}") for endpoint in ("a", "b")],
    )
    return prioritized.mapInArrow(union_find, "node bigint, leader bigint")


def choose_leaders(edges: DataFrame, iteration: int = 0) -> DataFrame:
    """Assign each `node` a `leader`. Nodes that share a leader are connected; others may be too."""
    priority_fn = partial(F.xxhash64, F.lit(iteration))
    best_leader = F.min_by("leader", priority_fn("leader")).alias("leader")
    return (
        _find_local_leaders(edges, priority_fn, BATCHES_AT_ONCE)
        .groupBy("node")
        .agg(best_leader)
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each node with its leader, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = skew_join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    leader_columns = ("leader_a", "leader_b")
    remaining = edges.filter("leader_a != leader_b")
    return remaining.select(
        F.least(*leader_columns).alias("a"), F.greatest(*leader_columns).alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with the smallest node of its `component`.

    Uses randomized graph contraction. Each iteration assigns pseudo-random priorities and merges
    each node into the node with the lowest value that any task can connect it to. This always
    considers all direct neighbours, so the graph shrinks by a constant factor regardless of its
    topology or partitioning. There is no iteration limit; the loop ends when too few edges remain
    to justify further shuffles.
    """
    batch_rows = int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    max_local_edges = (
        min(LOCAL_EDGE_THRESHOLD, BATCHES_AT_ONCE * batch_rows)
        if batch_rows > 0
        else LOCAL_EDGE_THRESHOLD
    )
    edges = materialize(edges.select("a", "b"), "edges")
    leader_mappings = []
    while edges.count() > max_local_edges:
        leader_mappings.append(
            materialize(choose_leaders(edges, len(leader_mappings)), "leaders")
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]), "edges")

    labels = materialize(_find_local_leaders(edges.coalesce(1), F.col, None), "leaders")
    if not leader_mappings:
        return labels.toDF("node", "component")
    for leaders in reversed(leader_mappings):
        propagated = skew_join(
            leaders, labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = propagated.select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return skew_join(labels, component_ids, ["leader"]).select("node", "component")
