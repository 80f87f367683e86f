"""Exact nearest neighbours on the sphere, at any density and any distance.

A grid of fixed cells turns quadratic as places crowd together, and cannot find a neighbour that
is far away. Here the targets are sorted along a space-filling curve and cut into blocks of equal
counts. A probe is first shuffled to its *home*, the block at its own place on the curve. What it
finds there sets a bar, and it then visits only those other blocks whose boxes could beat that.
So a probe costs a few shuffled rows, however many targets there are. Boxes also know their
smallest ids, which rules most of them out where very many targets tie to the metre.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from toposift.functions import boxes, geo
from toposift.functions.boxes import (
    UNBOUNDED,
    BoundingBoxes,
    Probes,
    kd_tree_order,
    build_box_hierarchy,
    find_candidate_boxes,
    set_initial_bounds,
)
from toposift.functions.geo import AXES
from toposift.functions.values import null_as_zero
from toposift.operators.joins import broadcast_if_small, skew_join, spread
from toposift.operators.ranking import number_rows, top_n_per_group
from toposift.sources.scratch import materialize

# A probe is simply held against every target of a group that has no more than this.
MAX_BRUTE_FORCE_TARGETS = 32

# Blocks grow beyond their usual size rather than beyond this number. That bounds the directory of
# their boxes, which every task gets, at three times as many rows.
BLOCK_TARGETS = 8_192
MAX_BLOCKS = 30_000

# A block with more visitors than this is copied, and each copy gets a share of them.
BLOCK_VISITORS = 20_000

# The tasks of a search get at most this many rows on average, however few partitions a session has.
TASK_ROWS = 250_000

_POSITION_COLUMNS = ["latitude", "longitude"]
_BLOCK_KEYS = ["group_no", "block"]
_BLOCK_PROBE_COLUMNS = ["probe", *_POSITION_COLUMNS, *_BLOCK_KEYS]
_BOUND_COLUMNS = ["bar_m", "bar_id"]

# The helpers travel with the tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(boxes)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_vectors(rows: pa.Table | pa.RecordBatch, prefix: str = "") -> np.ndarray:
    return np.stack([rows[prefix + axis].to_numpy() for axis in AXES])


def _to_probes(rows: pa.Table | pa.RecordBatch) -> Probes:
    return Probes(
        _to_vectors(rows), *(rows[name].to_numpy().copy() for name in _BOUND_COLUMNS)
    )


def _build_block_index(members: DataFrame, k: int) -> pa.Table:
    """The blocks in the order of the curve, each with its box, its smallest ids and its end."""
    ids = F.concat(F.collect_list("target"), F.array_repeat(F.lit(UNBOUNDED), k))
    blocks = (
        members.select("*", *geo.unit_vector())
        .groupBy(*_BLOCK_KEYS)
        .agg(
            *[F.min(axis).alias(f"low_{axis}") for axis in AXES],
            *[F.max(axis).alias(f"high_{axis}") for axis in AXES],
            F.slice(F.sort_array(ids), 1, k).alias("first_ids"),
            F.max("curve").alias("curve"),
        )
    )
    return blocks.toArrow().sort_by([(name, "ascending") for name in _BLOCK_KEYS])


def _assign_initial_blocks(probes: DataFrame, directory: pa.Table) -> DataFrame:
    """Give each probe the `block` of its home. A group that is not listed has only block 0."""
    visits = probes.withColumn("block", F.lit(0).cast("bigint")).select(
        *_BLOCK_PROBE_COLUMNS
    )
    if not len(directory):
        return visits
    groups, blocks, ends = (
        directory[name].to_numpy() for name in (*_BLOCK_KEYS, "curve")
    )
    is_last = np.append(groups[1:] != groups[:-1], True)
    borders = np.rec.fromarrays([groups, np.where(is_last, UNBOUNDED, ends)])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch["group_no"].to_numpy()
            curve = batch["curve"].to_numpy()
            at = np.searchsorted(borders[:-1], np.rec.fromarrays([group, curve]))
            home = np.where(groups[at] == group, blocks[at], 0)
            yield pa.record_batch(
                {name: batch[name] for name in _BLOCK_PROBE_COLUMNS} | {"block": home}
            )

    return visits.withColumn("curve", geo.z_order()).mapInArrow(
        route, _schema_ddl(visits)
    )


def _find_candidate_blocks(
    at_home: DataFrame, directory: pa.Table, k: int
) -> DataFrame:
    """Each probe once for every other `block` that could beat its bar."""
    groups, blocks = (directory[name].to_numpy() for name in _BLOCK_KEYS)
    low = _to_vectors(directory, "low_")
    high = _to_vectors(directory, "high_")
    first_ids = (
        directory["first_ids"].combine_chunks().flatten().to_numpy().reshape(-1, k)
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def blocks_of(group: int) -> tuple[np.ndarray, list[BoundingBoxes]]:
            own = slice(*np.searchsorted(groups, [group, group + 1]))
            return blocks[own], build_box_hierarchy(
                BoundingBoxes(low[:, own], high[:, own], first_ids[own])
            )

        for batch in batches:
            probes = _to_probes(batch)
            asked = batch["group_no"].to_numpy()
            for group in np.intersect1d(asked, groups):
                numbers, levels = blocks_of(group)
                probe, box, _ = find_candidate_boxes(
                    levels, probes, np.flatnonzero(asked == group)
                )
                is_away = numbers[box] != batch["block"].to_numpy()[probe]
                probe, block = probe[is_away], numbers[box[is_away]]
                visit = {
                    name: batch[name].take(probe) for name in _BLOCK_PROBE_COLUMNS
                } | {"block": block}
                bar = {"bar_m": probes.bar_m[probe], "bar_id": probes.bar_id[probe]}
                yield pa.record_batch(visit | bar)

    visits = at_home.select(*_BLOCK_PROBE_COLUMNS, *_BOUND_COLUMNS)
    return visits.select("*", *geo.unit_vector()).mapInArrow(route, _schema_ddl(visits))


def _block_size(targets: int) -> int:
    return max(BLOCK_TARGETS, -(-targets // MAX_BLOCKS))


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)


def _search_blocks(
    visits: DataFrame, members: DataFrame, total: int, k: int
) -> DataFrame:
    """Each visit with the best k `targets` of its block that meet its bar, and their `metres`."""

    def search(visitors: pa.Table, block: pa.Table) -> pa.Table:
        block = block.take(kd_tree_order(_to_vectors(block)))
        points = _to_vectors(block)
        ids = block["target"].to_numpy()
        first_ids = np.column_stack([ids, np.full((len(ids), k - 1), UNBOUNDED)])
        levels = build_box_hierarchy(BoundingBoxes(points, points, first_ids))
        probes = _to_probes(visitors)
        set_initial_bounds(levels, probes)
        probe, point, metres = find_candidate_boxes(
            levels, probes, np.arange(len(visitors))
        )
        rank = np.arange(len(probe)) - np.searchsorted(probe, probe)
        best = np.lexsort((ids[point], metres, probe))[rank < k]
        bounds = np.searchsorted(probe[best], np.arange(len(visitors) + 1)).astype(
            np.int32
        )
        found = {"targets": ids[point[best]], "metres": metres[best]}
        lists = {
            name: pa.ListArray.from_arrays(bounds, values)
            for name, values in found.items()
        }
        return pa.table({name: visitors[name] for name in _BLOCK_PROBE_COLUMNS} | lists)

    visits = materialize(visits, "visits")
    tile = [*_BLOCK_KEYS, "share"]
    counts = materialize(visits.groupBy(*_BLOCK_KEYS).count(), "blocks")
    visiting, visited = counts.agg(null_as_zero(F.sum("count")), F.count("*")).first()
    tasks = -(-(visiting + min(total, visited * _block_size(total))) // TASK_ROWS)
    shares = F.ceil(F.col("count") / BLOCK_VISITORS).alias("shares")
    loads = broadcast_if_small(counts.select(*_BLOCK_KEYS, shares))

    def dealt(rows: DataFrame, share: Column) -> DataFrame:
        shared = (
            skew_join(rows, loads, _BLOCK_KEYS)
            .withColumn("share", share)
            .drop("shares")
        )
        return spread(shared, *tile, at_least=tasks).select("*", *geo.unit_vector())

    visitors = dealt(visits, F.pmod(F.xxhash64("probe"), "shares"))
    every_share = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    blocks = dealt(
        members.select(*_BLOCK_KEYS, "target", *_POSITION_COLUMNS), every_share
    )
    schema = f"{_schema_ddl(visits.select(*_BLOCK_PROBE_COLUMNS))}, targets array<bigint>, metres array<bigint>"
    return (
        visitors.groupBy(*tile)
        .cogroup(blocks.groupBy(*tile))
        .applyInArrow(search, schema)
    )


def _block_search_pairs(
    probes: DataFrame, targets: DataFrame, total: int, k: int, reach: int
) -> DataFrame:
    """Pairs that include each probe's k nearest among the `total` targets, by `group_no`."""
    size = _block_size(total)
    is_cut = (F.col("group_size") > size).alias("is_cut")
    target = F.col("target").cast("bigint").alias("target")
    curve = geo.z_order().alias("curve")
    on_curve = targets.select("group_no", is_cut, target, *_POSITION_COLUMNS, curve)
    members = number_rows(
        on_curve, ["group_no", "curve", "target"], "block"
    ).withColumn("block", F.expr(f"IF(is_cut, block DIV {size}, 0)"))
    directory = _build_block_index(members.filter("is_cut"), k)

    no_bar = {"bar_m": F.lit(reach).cast("bigint"), "bar_id": F.lit(UNBOUNDED)}
    found = _search_blocks(
        _assign_initial_blocks(probes, directory).withColumns(no_bar), members, total, k
    )
    if len(directory):
        found = materialize(found, "neighbours")
        kth = {"bar_m": F.get("metres", k - 1), "bar_id": F.get("targets", k - 1)}
        at_home = found.withColumns(
            {name: F.coalesce(kth[name], no_bar[name]) for name in _BOUND_COLUMNS}
        )
        further = _find_candidate_blocks(at_home, directory, k)
        found = found.union(_search_blocks(further, members, total, k))
    pairs = F.inline(F.arrays_zip("targets", "metres")).alias("target", "distance_m")
    return found.select("probe", "group_no", pairs)


def _brute_force_pairs(
    probes: DataFrame, targets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Each probe with every target of its group."""
    pairs = skew_join(
        probes.select("probe", *by, *geo.unit_vector("probe_")),
        targets.select("target", *by, *geo.unit_vector("target_")),
        by,
    )
    distance = geo.chord_to_metres(geo.chord_distance("probe_", "target_")).alias(
        "distance_m"
    )
    return pairs.select("probe", *by, "target", distance)


def find_k_nearest(
    probes: DataFrame,
    targets: DataFrame,
    k: int = 1,
    by: Sequence[str] = (),
    within_m: int | None = None,
) -> DataFrame:
    """The `k` nearest targets of each probe that agree with it in the columns `by`.

    Both sides have `id`, `latitude` and `longitude`; rows that are not placed take no part.
    Distances are whole metres, and ties go to the smaller target id. The result has `probe`,
    the `by` columns, `target`, `distance_m` and `rank_no`.
    """
    columns = ["probe", *by, "target", "distance_m", "rank_no"]
    if not isinstance(targets.schema["id"].dataType, IntegralType):
        named = targets.select(
            F.col("id").alias("own_id"), *by, *_POSITION_COLUMNS
        ).dropna()
        numbered = number_rows(named, ["own_id"], "id")
        ids = numbered.selectExpr("id AS target", "own_id")
        found = skew_join(
            find_k_nearest(probes, numbered, k, by, within_m), ids, ["target"]
        )
        return found.withColumn("target", F.col("own_id")).select(*columns)

    keys = list(by) or ["everywhere"]
    reach = UNBOUNDED if within_m is None else within_m

    def placed(rows: DataFrame, role: str) -> DataFrame:
        known = rows.select(F.col("id").alias(role), *by, *_POSITION_COLUMNS).dropna()
        return (known if by else known.withColumn(keys[0], F.lit(True))).filter(
            geo.has_valid_position()
        )

    def best(pairs: DataFrame, *group: str) -> DataFrame:
        reached = pairs.filter(F.col("distance_m") <= reach)
        return top_n_per_group(reached, ["probe", *group], ["distance_m", "target"], k)

    sides = placed(probes, "probe"), placed(targets, "target")
    sizes = sides[1].groupBy(*keys).agg(F.count("*").alias("group_size"))
    crowded = sizes.filter(F.col("group_size") > (MAX_BRUTE_FORCE_TARGETS if by else 0))
    crowded = materialize(
        crowded.withColumn("group_no", F.monotonically_increasing_id()), "groups"
    )
    (total,) = crowded.agg(F.sum("group_size")).first()
    if not total:
        return best(_brute_force_pairs(*sides, keys), *keys).select(*columns)

    crowded = broadcast_if_small(crowded)
    pairs = _block_search_pairs(
        *(skew_join(side, crowded, keys) for side in sides), total, k, reach
    )
    found = skew_join(best(pairs, "group_no"), crowded, ["group_no"]).select(*columns)
    if not by:
        return found
    others = (skew_join(side, crowded, by, "left_anti") for side in sides)
    return found.unionByName(best(_brute_force_pairs(*others, by), *by))
