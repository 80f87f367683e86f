"""Near-duplicate detection with a chosen-path similarity join (Christiani, Pagh, Sivertsen, 2018).

Each tree partitions the documents by one of their MinHash tokens, then recursively splits large
nodes by one or two more. Similar documents tend to land in the same node, and enough independent
trees are built to reach the target recall. Within a small node all pairs are compared, first by
sketch and then by full shingle set; the task emits only the connected components.

Duplicates never multiply the work. Documents with identical shingle sets enter the trees as one
representative. A large node whose members are too similar for splitting to shrink it is a *dense
node* (`crowd` in column names): comparing within random blocks connects most members at linear cost.
If few outliers (`stray` in column names) remain, they are compared with the whole node. If there
are many, as with templated texts, each is compared only with the documents that share one of its
deviations from the template (see `templates`).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.llm import templates
from toposift.llm.batches import lengths_to_offsets, to_list_array, slice_text_batches
from toposift.llm.documents import (
    with_join_hint,
    deduplicate_by_id,
    select_unique_texts,
    anti_join,
)
from toposift.llm.shingles import (
    NUM_MINHASHES,
    iter_component_masks,
    compute_minhash_tokens,
    match_by_jaccard,
    compute_shingle_sets,
    match_sketches,
)
from toposift.operators.components import connected_components
from toposift.operators.joins import (
    broadcast_if_small,
    force_shuffle_join,
    skew_join,
    spread,
)
from toposift.sources.scratch import materialize

# Expected number of child nodes in which a pair at the threshold stays together. Above 1, the
# pair's probability of reaching a small node has a lower bound regardless of tree depth.
_BRANCHING_FACTOR = 1.15

# A node of any size is dense if its members' mean similarity reaches this fraction of the
# threshold. This applies only from this depth on, once earlier splits have separated out the
# documents that share only a line with the rest.
_DENSE_NODE_RATIO = 0.75
_DENSE_NODE_DEPTH = 3
_SIMILARITY_BITS = 64

# Shingles per unit of document weight. Weighting bounds the amount of text in a small node.
_SHINGLES_PER_WEIGHT = 2048

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), members AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
), sets AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN members USING (doc_id) GROUP BY ALL
), shingles AS (
    FROM members JOIN sets USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, any_value(size) AS n_shingles, min(other) AS component_id,
       min(other) = doc_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""


@dataclass(frozen=True)
class ChosenPathJoin:
    """Settings for matching documents whose Jaccard similarity is at least `threshold`.

    Similarity is measured on shingles of `shingle_words` words. Enough trees are built to find a
    pair exactly at the threshold with probability `recall`, and more similar pairs with higher
    probability. Every match is verified against the 64-bit hashes of all shingles. A node is small
    if its total weight is at most `small_node`, where a typical document has weight 1.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    small_node: int = 1024

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold < 1 and 0 < self.recall < 1 and self.small_node >= 8
        ):
            raise ValueError(
                "needed: 0.5 <= threshold < 1, 0 < recall < 1 and small_node >= 8"
            )
        if self.trees > NUM_MINHASHES:
            raise ValueError(
                "this recall takes more trees than there are MinHash tokens"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def branching(self) -> float:
        """Average number of tokens used to split a large node."""
        return _BRANCHING_FACTOR / self.threshold

    @property
    def trees(self) -> int:
        extra_split_prob, base_splits = math.modf(self.branching)
        survival_prob = 1.0
        for _ in range(200):
            miss_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - miss_prob**base_splits * (
                1 - extra_split_prob + extra_split_prob * miss_prob
            )
        return math.ceil(
            math.log((1 - self.recall) / 2, 1 - self.threshold * survival_prob)
        )

    @property
    def min_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair, using half the false-negative budget."""
        p = self.threshold
        cdf = accumulate(
            math.comb(NUM_MINHASHES, k) * p**k * (1 - p) ** (NUM_MINHASHES - k)
            for k in range(NUM_MINHASHES + 1)
        )
        return sum(prob <= (1 - self.recall) / 2 for prob in cdf)


DEFAULT_JOIN = ChosenPathJoin()


def _compute_sketches(docs: DataFrame, join: ChosenPathJoin) -> DataFrame:
    """Compute each document's shingle count, weight, digest, root tokens and MinHash sketch.

    There is one root token per tree, and the sketch keeps two bytes of every token.
    """
    shingle_words = join.shingle_words
    n_trees = join.trees

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = list(compute_shingle_sets(batch["text"], shingle_words))
            tokens = np.array(
                [compute_minhash_tokens(shingles) for shingles in sets]
            ).view(np.int64)
            row_offsets = np.arange(len(sets) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "roots": to_list_array(
                        tokens[:, :n_trees].ravel(), row_offsets * n_trees
                    ),
                    "sketch": to_list_array(
                        (tokens >> 48).astype(np.int16).ravel(),
                        row_offsets * NUM_MINHASHES,
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, roots array<long>, sketch array<short>"
    max_weight = F.lit(join.small_node // 4)
    weight = F.least(F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT), max_weight)
    return docs.mapInArrow(sketch_batches, schema).withColumn("weight", weight)


def _estimate_mean_similarity() -> Column:
    """Estimate a node's mean similarity from the above-chance agreement of 1-bit MinHashes."""
    positions = range(NUM_MINHASHES - _SIMILARITY_BITS, NUM_MINHASHES)
    excess_agreement_sql = " + ".join(
        f"pow(2 * sum(sketch[{i}] & 1) / count(*) - 1, 2)" for i in positions
    )
    return F.expr(excess_agreement_sql) / _SIMILARITY_BITS


def _is_dense_node(join: ChosenPathJoin, depth: int) -> Column:
    """Aggregate predicate: whether treating a node as dense is cheaper than splitting per tree."""
    similarity = _estimate_mean_similarity()
    splitting_adds_work = similarity > 1 / join.branching**2
    is_medium_sized = F.sum("weight") <= join.trees * join.small_node
    is_unsplittable = similarity >= (
        _DENSE_NODE_RATIO * join.threshold if depth >= _DENSE_NODE_DEPTH else math.inf
    )
    return splitting_adds_work & is_medium_sized | is_unsplittable


def _materialize_nodes(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the nodes and return them with a join hint, along with their count."""
    nodes = materialize(nodes.select("node", "size"), "nodes")
    n_nodes = nodes.count()
    return with_join_hint(nodes, n_nodes), n_nodes


def _split_nodes(members: DataFrame, branching: float) -> DataFrame:
    """Split each node by tokens chosen by hashing its id, so task retries are deterministic."""
    uniform_sample = F.pmod(F.xxhash64("node"), F.lit(1 << 20)) / (1 << 20)
    splits = F.explode(F.sequence(F.lit(1), (uniform_sample + branching).cast("int")))
    token = F.get("sketch", F.pmod(F.hash("node", "split"), F.lit(NUM_MINHASHES)))
    child = F.xxhash64("node", "split", token).alias("node")
    return members.withColumn("split", splits).select(
        child, "doc_id", "weight", "sketch"
    )


def _build_trees(
    sets: DataFrame, join: ChosenPathJoin
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build the trees and return the members of their small and dense leaf nodes, level by level.

    Only per-node aggregates are shuffled; members are not, as long as there are few large nodes.
    """
    roots = sets.select("*", F.posexplode("roots").alias("tree", "token"))
    members = roots.select(
        F.xxhash64("tree", "token").alias("node"), "doc_id", "weight", "sketch"
    )
    small_levels = []
    dense_levels = []
    size = F.sum("weight").alias("size")
    for depth in count(1):
        sizes = members.groupBy("node").agg(size)
        large_nodes, n_large = _materialize_nodes(
            sizes.filter(F.col("size") > join.small_node)
        )
        small_levels.append(
            skew_join(members, large_nodes, ["node"], "left_anti").select(
                "node", "doc_id"
            )
        )
        if not n_large:
            return small_levels, dense_levels
        members = materialize(
            skew_join(members, large_nodes, ["node"], "left_semi"), "members"
        )
        node_stats = members.groupBy("node").agg(
            size, _is_dense_node(join, depth).alias("is_crowd")
        )
        dense_nodes, n_dense = _materialize_nodes(node_stats.filter("is_crowd"))
        if n_dense:
            dense_levels.append(
                skew_join(members, dense_nodes, ["node"]).drop("sketch")
            )
        members = _split_nodes(
            skew_join(members, dense_nodes, ["node"], "left_anti"), join.branching
        )


def _split_into_components(
    groups: DataFrame, values: DataFrame, match_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Compare each small group's `members` by `value` and return its connected components."""

    def split_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, member_values = batch["members"].flatten().flatten()
            doc_ids, offsets = doc_ids.to_numpy(), lengths_to_offsets(
                batch["members"].value_lengths()
            )
            components = [
                np.sort(doc_ids[start:end][mask])
                for start, end in pairwise(offsets.tolist())
                for mask in iter_component_masks(match_fn(member_values[start:end]))
            ]
            yield pa.record_batch(
                {"members": pa.array(components, pa.list_(pa.int64()))}
            )

    distinct_groups = groups.select(
        F.xxhash64("members").alias("group"), "members"
    ).distinct()
    members = distinct_groups.select("group", F.explode("members").alias("doc_id"))
    grouped = spread(
        members.join(force_shuffle_join(values), "doc_id"), "group"
    ).groupBy("group")
    groups_with_values = grouped.agg(
        F.collect_list(F.struct("doc_id", "value")).alias("members")
    )
    return groups_with_values.mapInArrow(split_groups, "members array<bigint>")


def _connections(
    nodes: DataFrame, sets: DataFrame, docs: DataFrame, join: ChosenPathJoin
) -> DataFrame:
    """Return spanning edges for the matches within each small node, fewer than it has members.

    Identical groups found by several trees are compared once, and only the texts of candidates
    are shuffled.
    """
    threshold = join.exact_threshold
    min_agreement = join.min_agreement
    shingle_words = join.shingle_words

    def match_candidates(sketches: pa.Array) -> np.ndarray:
        return match_sketches(
            sketches.flatten().to_numpy().reshape(-1, NUM_MINHASHES), min_agreement
        )

    def verify_matches(batch: pa.Array) -> np.ndarray:
        return match_by_jaccard(
            list(compute_shingle_sets(batch, shingle_words)), threshold
        )

    groups = nodes.groupBy("node").agg(
        F.sort_array(F.collect_set("doc_id")).alias("members")
    )
    sketches = sets.select("doc_id", F.col("sketch").alias("value"))
    candidates = _split_into_components(
        groups.filter(F.size("members") > 1), sketches, match_candidates
    )
    candidates = materialize(candidates, "candidates")
    candidate_ids = candidates.select(F.explode("members").alias("doc_id"))
    texts = docs.join(
        with_join_hint(candidate_ids, candidate_ids.count()), "doc_id", "left_semi"
    )
    verified = _split_into_components(
        candidates, texts.withColumnRenamed("text", "value"), verify_matches
    )
    edges = verified.select(
        F.col("members")[0].alias("a"), F.explode("members").alias("b")
    )
    return edges.filter("a != b")


def _assign_random_blocks(dense_members: DataFrame, small_node: int) -> DataFrame:
    """Assign each document to one small block in its first dense node and one in its last."""
    dense_node = F.struct("node", "size")
    first_and_last = dense_members.groupBy("doc_id").agg(
        F.array(F.min(dense_node), F.max(dense_node)).alias("ends")
    )
    exploded = first_and_last.select(
        "doc_id", F.posexplode("ends").alias("end", "crowd")
    )
    block = F.pmod(
        F.xxhash64("doc_id", "end"), F.ceil(F.col("crowd.size") * 4 / small_node)
    )
    return exploded.select(
        F.xxhash64("crowd.node", "end", block).alias("node"), "doc_id"
    )


def _flag_outliers(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's largest component as `main`, and flag members outside it as `is_stray`."""
    labels = broadcast_if_small(components.toDF("doc_id", "component"))
    labelled = members.join(labels, "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    component_sizes = labelled.groupBy("node", "component").count()
    largest = F.max_by("component", F.struct("count", "component")).alias("main")
    main_components = materialize(component_sizes.groupBy("node").agg(largest), "nodes")
    with_main = skew_join(labelled, broadcast_if_small(main_components), ["node"])
    return with_main.selectExpr(
        *members.columns, "main", "component != main AS is_stray"
    )


def _sum_outlier_weight() -> Column:
    return F.sum(F.when(F.col("is_stray"), F.col("weight")))


def _build_outlier_tiles(members: DataFrame, small_node: int) -> DataFrame:
    """Build small nodes that pair each outlier with every other member of its original node."""
    is_outlier = F.col("is_stray")
    n_outlier_blocks = F.col("n_stray")
    n_main_blocks = F.col("n_main")
    block_counts = members.groupBy("node").agg(
        F.ceil(_sum_outlier_weight() * 2 / small_node).alias("n_stray"),
        F.ceil((F.sum("weight") - _sum_outlier_weight()) * 2 / small_node).alias(
            "n_main"
        ),
    )
    block_counts = broadcast_if_small(materialize(block_counts.dropna(), "nodes"))
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_outlier, F.pmod(doc_hash, n_outlier_blocks)).otherwise(
        n_outlier_blocks + F.pmod(doc_hash, n_main_blocks)
    )
    n_partners = F.when(is_outlier, n_outlier_blocks + n_main_blocks).otherwise(
        n_outlier_blocks
    )
    paired = skew_join(members, block_counts, ["node"]).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile = F.xxhash64("node", F.least(block, "partner"), F.greatest(block, "partner"))
    return paired.select(tile.alias("node"), "doc_id")


def _choose_cheaper_grouping(
    dense_members: DataFrame, buckets: DataFrame, bucketed_nodes: DataFrame
) -> DataFrame:
    """Replace each dense node in `bucketed_nodes` with its buckets if they have fewer pairs."""

    def count_pairs(members: DataFrame, sign: int) -> DataFrame:
        n_pairs = _sum_outlier_weight().cast("double") * F.sum("weight") * sign
        return members.groupBy("crowd", "node").agg(n_pairs.alias("pairs"))

    signed_counts = (
        count_pairs(dense_members, 1)
        .union(count_pairs(buckets, -1))
        .join(bucketed_nodes, "crowd", "left_semi")
    )
    nodes_to_replace = (
        signed_counts.groupBy("crowd")
        .agg(F.sum("pairs").alias("pairs"))
        .filter("pairs > 0")
    )
    nodes_to_replace = materialize(nodes_to_replace.select("crowd"), "crowds")
    unchanged = skew_join(dense_members, nodes_to_replace, ["crowd"], "left_anti")
    return unchanged.unionByName(
        skew_join(buckets, nodes_to_replace, ["crowd"], "left_semi")
    )


def _resolve_dense_nodes(
    dense_members: DataFrame,
    components: DataFrame,
    docs: DataFrame,
    join: ChosenPathJoin,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the updated components and small nodes covering the dense nodes' remaining matches.

    The trees find the same dense node many times, so dense nodes with the same main component are
    merged. If there are no outliers, no matches are missing and the second value is None.
    """
    merged = (
        _flag_outliers(dense_members, components)
        .withColumn("node", F.col("main"))
        .drop("size")
    )
    if not merged.filter("is_stray").count():
        return components, None
    merged = materialize(merged.withColumn("crowd", F.col("node")).distinct(), "crowds")
    outlier_weights = merged.groupBy("crowd").agg(_sum_outlier_weight().alias("strays"))
    nodes_to_bucket = materialize(
        outlier_weights.filter(F.col("strays") > join.small_node), "crowds"
    )
    if not nodes_to_bucket.isEmpty():
        members = merged.select("crowd", "node", "doc_id", "weight")
        deviations = templates.compute_template_deviations(
            skew_join(members.drop("node"), nodes_to_bucket, ["crowd"], "left_semi"),
            docs,
            join.shingle_words,
            join.exact_threshold,
        )
        edges = templates.build_guaranteed_edges(deviations).union(components)
        components = materialize(connected_components(edges), "components")
        members, buckets = (
            materialize(_flag_outliers(nodes, components), "members")
            for nodes in (members, templates.buckets(deviations, join.exact_threshold))
        )
        merged = _choose_cheaper_grouping(members, buckets, nodes_to_bucket)
    return components, _build_outlier_tiles(merged, join.small_node)


def _find_components(
    sets: DataFrame, docs: DataFrame, join: ChosenPathJoin
) -> DataFrame:
    small_members, dense_members = _build_trees(sets, join)
    nodes = reduce(DataFrame.union, small_members)
    if not dense_members:
        return connected_components(_connections(nodes, sets, docs, join))
    dense_members = reduce(DataFrame.union, dense_members)
    nodes = nodes.union(_assign_random_blocks(dense_members, join.small_node))
    components = materialize(
        connected_components(_connections(nodes, sets, docs, join))
    )
    components, tiles = _resolve_dense_nodes(dense_members, components, docs, join)
    if tiles is None:
        return components
    return connected_components(_connections(tiles, sets, docs, join).union(components))


def find_near_duplicates(
    docs: DataFrame, join: ChosenPathJoin = DEFAULT_JOIN
) -> DataFrame:
    """Cluster documents that are near duplicates of each other, directly or transitively.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. Returns one row per document
    with `doc_id`, `n_shingles`, `component_id` (the cluster's smallest id) and `kept` (true for the
    document with that id). Null, empty and blank texts never match. A very long text needs about
    ten times its size in task memory, so it gets a higher weight and shares its node with fewer
    documents. Null and duplicate ids are handled by `deduplicate_by_id`, other columns are ignored,
    and empty input returns no rows.
    """
    docs = select_unique_texts(docs)
    sketches = materialize(_compute_sketches(docs, join), "sketches")
    non_empty = sketches.filter("n_shingles > 0")
    representatives = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n")
    )
    duplicates = skew_join(
        non_empty, representatives.filter("n > 1"), ["digest"]
    ).filter("doc_id != node")
    duplicates = materialize(duplicates.select("doc_id", "node"), "copies")
    duplicates = with_join_hint(duplicates, duplicates.count())
    sets = non_empty.join(duplicates, "doc_id", "left_anti")
    with_representative = sketches.join(duplicates, "doc_id", "left").withColumn(
        "node", F.nvl("node", "doc_id")
    )
    component = F.coalesce("component", "node")
    return skew_join(
        with_representative, _find_components(sets, docs, join), ["node"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, join: ChosenPathJoin = DEFAULT_JOIN
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all their columns."""
    docs = deduplicate_by_id(docs)
    return anti_join(docs, find_near_duplicates(docs, join).filter(~F.col("kept")))
