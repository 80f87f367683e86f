"""Exact hard negative mining with a branch-and-bound vertical scan (BOND; de Vries et al., 2002).

Vectors are stored in columnar blocks. For each anchor, a block's dimensions are read in descending
order of the anchor's absolute values. The min and max of each unread dimension bound the remaining
contribution to every score, and rows that can no longer reach the top k of any requested score
window are pruned from the candidate bitmap. Rows that remain after the last dimension have exact
scores.

Each pair of an anchor block and a vector block is processed in a task of bounded size. Both sides
are hash-partitioned by id, so frequent labels and duplicate vectors cannot cause skew, and a task
emits only its block's top k rows per window. Blocks are scanned in waves of increasing size. Each
wave's results raise the windows' lower bounds for the next, so later blocks prune earlier and
mostly return nothing: the number of emitted rows is logarithmic, not linear, in the block count.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from toposift.llm.documents import deduplicate_by_id
from toposift.llm.vectors import as_matrix, filter_complete_vectors, most_common_length
from toposift.operators.joins import spread
from toposift.operators.ranking import top_n_per_group
from toposift.sources.scratch import materialize

HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * entry::DOUBLE) FOR entry IN embedding] AS entries
    FROM embeddings
    WHERE label IS NOT NULL
      AND list_bool_and([coalesce(isfinite(entry), false) FOR entry IN embedding])
), scored AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS same_label,
           list_dot_product(a.entries, b.entries)::BIGINT AS score
    FROM vectors a JOIN vectors b ON a.vec_id % 100 = 0 AND a.vec_id <> b.vec_id
), positives AS (
    FROM scored WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT
           AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.same_label AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""

# Number of dimensions read between pruning checks.
_DIMENSIONS_PER_STEP = 8

_INT32 = np.iinfo(np.int32)
_INT64 = np.iinfo(np.int64)
_BLOCK_SCHEMA = "block bigint, ids array<bigint>, labels array<bigint>, dtype string, dimensions binary"
_WINDOW_KEYS = ["anchor_id", "window_id"]
_RESULT_COLUMNS = (*_WINDOW_KEYS, "vec_id", "score")

ScoreWindow = tuple[int, int]


@dataclass(frozen=True)
class MiningRule:
    """How many `positives` to select per anchor, and how many `negatives` per positive.

    Negatives must score within a percentage range of the positive's score. Rows above
    `highest_percent` are likely to be mislabelled, and rows below `lowest_percent` are too easy.
    """

    positives: int = 5
    negatives: int = 10
    lowest_percent: int = 30
    highest_percent: int = 90

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("at least one positive and one negative must be asked for")
        if not 0 <= self.lowest_percent <= self.highest_percent <= 100:
            raise ValueError("needed: 0 <= lowest_percent <= highest_percent <= 100")


@dataclass(frozen=True)
class BlockSizes:
    """Number of vector and anchor entries per task. These settings do not affect the result.

    The first wave has `wave_growth` blocks, and each later wave multiplies the total number of
    scanned blocks by `wave_growth`.
    """

    vector_entries: int = 1 << 21
    anchor_entries: int = 1 << 19
    wave_growth: int = 8

    def __post_init__(self) -> None:
        if min(self.vector_entries, self.anchor_entries) < 1 or self.wave_growth < 2:
            raise ValueError(
                "blocks must hold some entries, and waves must at least double"
            )

    def waves(self, n_blocks: int) -> Iterator[range]:
        start, stop = 0, self.wave_growth
        while start < n_blocks:
            yield range(start, min(stop, n_blocks))
            start, stop = stop, stop * self.wave_growth


DEFAULT_RULE = MiningRule()
DEFAULT_SIZES = BlockSizes()


def _top_k_candidate_mask(
    partial_scores: np.ndarray,
    min_remaining: int,
    max_remaining: int,
    window: ScoreWindow,
    k: int,
) -> np.ndarray:
    """Return a mask of the rows that can still reach the window's top `k`.

    Each partial score will change by between `min_remaining` and `max_remaining`. Once `k` rows are
    guaranteed to end up inside the window, they raise its lower bound.
    """
    low, high = window
    guaranteed = partial_scores[
        (partial_scores >= low - min_remaining)
        & (partial_scores <= high - max_remaining)
    ]
    if len(guaranteed) >= k:
        low = int(np.partition(guaranteed, -k)[-k]) + min_remaining
    return (partial_scores >= low - max_remaining) & (
        partial_scores <= high - min_remaining
    )


class ColumnarBlock:
    """A block of integer vectors, stored as a `dimensions` matrix of shape (n_dims, n_vectors)."""

    def __init__(self, dimensions: np.ndarray):
        self._dimensions = dimensions
        self._extremes = np.stack(
            [dimensions.min(axis=1), dimensions.max(axis=1)]
        ).astype(object)
        self.entries_read = 0

    def _plan(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the dimensions in scan order, their weights and their min and max contributions.

        The weights are cast to the narrowest dtype in which no sum can overflow.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")[: np.count_nonzero(anchor)]
        bounds = np.sort(
            self._extremes[:, order] * anchor[order].astype(object), axis=0
        )
        max_abs_score = np.abs(bounds).max(axis=0).sum()
        dtype = (
            np.int32
            if max_abs_score < _INT32.max
            else np.int64 if max_abs_score < _INT64.max else object
        )
        return order, anchor[order].astype(dtype), bounds

    def best(
        self,
        anchor: np.ndarray,
        candidates: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and scores of each window's top `k` candidates, with ties by index."""
        order, weights, bounds = self._plan(anchor)
        indices = np.arange(len(candidates))
        partial_scores = np.zeros(len(candidates), weights.dtype)
        for start in range(0, len(order), _DIMENSIONS_PER_STEP):
            # Compact a sparse bitmap into an index list so that pruned rows are no longer read.
            if 4 * np.count_nonzero(candidates) < len(candidates):
                indices = indices[candidates]
                partial_scores = partial_scores[candidates]
                candidates = candidates[candidates]
            if not len(indices):
                break
            step = slice(start, start + _DIMENSIONS_PER_STEP)
            is_dense = len(indices) == self._dimensions.shape[1]
            entries = self._dimensions[
                order[step] if is_dense else np.ix_(order[step], indices)
            ]
            partial_scores += np.einsum(
                "d,dn->n", weights[step], entries.astype(weights.dtype)
            )
            self.entries_read += entries.size

            min_remaining, max_remaining = bounds[:, step.stop :].sum(axis=1)
            # Skip pruning while the bounds are wider than the score range: it would remove little.
            if max_remaining - min_remaining <= int(partial_scores.max()) - int(
                partial_scores.min()
            ):
                candidate_scores = partial_scores[candidates]
                masks = [
                    _top_k_candidate_mask(
                        candidate_scores, min_remaining, max_remaining, window, k
                    )
                    for window in windows
                ]
                candidates = candidates.copy()
                candidates[candidates] = np.logical_or.reduce(masks)
        indices = indices[candidates]
        scores = partial_scores[candidates]
        for window in windows:
            in_window = np.flatnonzero(_top_k_candidate_mask(scores, 0, 0, window, k))
            top_k = in_window[np.argsort(-scores[in_window], kind="stable")[:k]]
            yield indices[top_k], scores[top_k].astype(np.int64)


def _hash_to_block(n_blocks: int, key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _explode_block_range(blocks: range) -> Column:
    return F.explode(F.sequence(F.lit(blocks[0]).cast("bigint"), F.lit(blocks[-1])))


def _pack_block(rows: pa.Table) -> pa.Table:
    """Pack rows into one block sorted by id, using the narrowest dtype that fits the entries."""
    rows = rows.sort_by("vec_id")
    matrix = as_matrix(rows["embedding"])
    dtype = np.min_scalar_type(min(matrix.min(), -matrix.max() - 1))
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "labels": [rows["label"].to_numpy()],
            "dtype": [dtype.str],
            "dimensions": [matrix.T.astype(dtype).tobytes()],
        }
    )


def _scan_blocks(
    tiles: DataFrame, queries: DataFrame, same_label: bool, k: int
) -> DataFrame:
    """Return each block's top `k` rows for each of the anchors' `windows`."""

    def search_block(packed_block: pa.Table, anchors: pa.Table) -> pa.Table:
        results = [np.empty((len(_RESULT_COLUMNS), 0), np.int64)]
        if packed_block.num_rows and anchors.num_rows:
            ids, labels = (
                packed_block[name][0].values.to_numpy() for name in ("ids", "labels")
            )
            entries = np.frombuffer(
                packed_block["dimensions"][0].as_buffer(),
                packed_block["dtype"][0].as_py(),
            )
            block = ColumnarBlock(entries.reshape(-1, len(ids)))
            requests = anchors.select(["anchor_id", "label", "windows"]).to_pylist()
            for request, anchor in zip(requests, as_matrix(anchors["embedding"])):
                anchor_id, label, windows = request.values()
                candidates = ((labels == label) == same_label) & (ids != anchor_id)
                bounds = [(window["low"], window["high"]) for window in windows]
                top_k = block.best(anchor, candidates, bounds, k)
                for window, (indices, scores) in zip(windows, top_k):
                    if len(indices):
                        row = anchor_id, window["window_id"], ids[indices], scores
                        results.append(np.broadcast_arrays(*row))
        return pa.table(dict(zip(_RESULT_COLUMNS, np.hstack(results))))

    tile_keys = ("block", "anchor_block")
    grouped_blocks, grouped_anchors = (
        spread(side, *tile_keys).groupBy(*tile_keys) for side in (tiles, queries)
    )
    return grouped_blocks.cogroup(grouped_anchors).applyInArrow(
        search_block, " bigint, ".join(_RESULT_COLUMNS) + " bigint"
    )


def _windows(
    rows: DataFrame, window_id: Column, low: Column, high: Column
) -> DataFrame:
    """Build one score window per row, keyed by `anchor_id`, and drop the empty windows."""
    expressions = {"window_id": window_id, "low": low, "high": high}
    columns = [expr.cast("bigint").alias(name) for name, expr in expressions.items()]
    return rows.select("anchor_id", *columns).filter("low <= high")


def _raise_lower_bounds(windows: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Raise the lower bound of each window that already has `k` results to its k-th score.

    The bound is inclusive because a row with a smaller id can still win a tie.
    """
    kth_scores = top_k.filter(F.col("rank") == k).select(*_WINDOW_KEYS, "score")
    joined = windows.join(kth_scores, _WINDOW_KEYS, "left")
    return joined.withColumn("low", F.coalesce("score", "low")).drop("score")


def _top_k_per_window(
    tiles: DataFrame,
    waves: Sequence[range],
    anchors: DataFrame,
    windows: DataFrame,
    same_label: bool,
    k: int,
) -> DataFrame:
    """Return the top `k` rows per window across all blocks, with their `rank`."""
    top_k = None
    for wave in waves:
        wave_windows = (
            windows if top_k is None else _raise_lower_bounds(windows, top_k, k)
        )
        window_list = F.collect_list(F.struct("window_id", "low", "high")).alias(
            "windows"
        )
        queries = anchors.join(
            wave_windows.groupBy("anchor_id").agg(window_list), "anchor_id"
        )
        wave_tiles = tiles.filter(F.col("block").between(wave[0], wave[-1]))
        results = _scan_blocks(
            wave_tiles,
            queries.withColumn("block", _explode_block_range(wave)),
            same_label,
            k,
        )
        results = (
            results if top_k is None else results.union(top_k.select(*_RESULT_COLUMNS))
        )
        ranked = top_n_per_group(
            results, _WINDOW_KEYS, [F.desc("score"), "vec_id"], k, "rank"
        )
        top_k = materialize(ranked, "best")
    return top_k


def _prepare_labelled_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    if not isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType):
        raise TypeError(
            "exact scores need embeddings of integers; see vectors.quantised"
        )
    # Hash labels of any type to bigint. Distinct integer labels never collide.
    return vectors.filter(F.isnotnull("label")).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.xxhash64("label").alias("label"),
        F.col("embedding").cast("array<bigint>").alias("embedding"),
        is_anchor.alias("is_anchor"),
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    rule: MiningRule = DEFAULT_RULE,
    sizes: BlockSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Mine training triplets from `vec_id`, `label` and an integer `embedding`.

    Rows are ranked by descending inner product with the anchor, with ties broken by the smaller id.
    Positives are other rows with the anchor's label, and negatives have a different label. Returns
    `anchor_id`, `positive_id`, a 1-based `rank`, `negative_id`, `positive_score` and
    `negative_score`; positives without a negative are omitted.

    Rows are excluded if their label or vector is null, or if the vector has a null entry or differs
    from the table's most common length. Pairs whose score overflows 64 bits are also excluded. Null
    and duplicate ids are handled by `deduplicate_by_id`, other columns are ignored, and empty input
    returns no rows.
    """
    rows = materialize(_prepare_labelled_vectors(vectors, is_anchor), "vectors")
    n_dims = most_common_length(rows)
    rows = deduplicate_by_id(
        filter_complete_vectors(rows, n_dims), "vec_id", "embedding"
    )
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    n_blocks = max(math.ceil(n_rows * n_dims / sizes.vector_entries), 1)
    n_anchor_blocks = max(math.ceil(n_anchors * n_dims / sizes.anchor_entries), 1)

    rows_by_block = rows.withColumn(
        "block", _hash_to_block(n_blocks, "vec_id")
    ).groupBy("block")
    blocks = materialize(
        rows_by_block.applyInArrow(_pack_block, _BLOCK_SCHEMA), "blocks"
    )
    tiles = blocks.withColumn(
        "anchor_block", _explode_block_range(range(n_anchor_blocks))
    )
    anchors = (
        rows.filter("is_anchor")
        .withColumnRenamed("vec_id", "anchor_id")
        .drop("is_anchor")
    )
    anchors = anchors.withColumn(
        "anchor_block", _hash_to_block(n_anchor_blocks, "anchor_id")
    )

    def find_top_k(windows: DataFrame, same_label: bool, k: int) -> DataFrame:
        waves = list(sizes.waves(n_blocks))
        return _top_k_per_window(tiles, waves, anchors, windows, same_label, k)

    unbounded_windows = _windows(
        anchors, F.lit(0), F.lit(_INT64.min), F.lit(_INT64.max)
    )
    positives = find_top_k(unbounded_windows, True, rule.positives).selectExpr(
        "anchor_id", "vec_id AS positive_id", "score AS positive_score"
    )

    one_percent = F.col("positive_score").cast("decimal(19, 0)") / 100
    bounds = F.ceil(one_percent * rule.lowest_percent), F.floor(
        one_percent * rule.highest_percent
    )
    negative_windows = _windows(positives, F.col("positive_id"), *bounds)
    negatives = find_top_k(negative_windows, False, rule.negatives).withColumnsRenamed(
        {"window_id": "positive_id", "vec_id": "negative_id", "score": "negative_score"}
    )
    return negatives.join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )
