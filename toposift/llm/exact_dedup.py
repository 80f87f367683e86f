"""Exact deduplication by hierarchical block ids, using only built-in Spark functions.

Texts are split into fixed-size blocks. Sorting groups identical blocks, and each group is assigned
an integer id (the `name` column). Adjacent ids are then paired and each distinct pair is assigned
an id, until one id remains per document. Ids come from comparing values, so unlike hashes they
cannot collide, and no shuffled row is larger than a block regardless of text length.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toposift.llm.batches import WHITE_SPACE
from toposift.llm.documents import deduplicate_by_id, select_unique_texts, anti_join
from toposift.operators.joins import skew_join
from toposift.sources.scratch import materialize

BLOCK_BYTES = 1024

# To avoid skew, the most frequent blocks get ids without shuffling all copies to one partition. Any
# other block has at most HOT_BLOCK_COPIES copies or makes up at most 1 / MAX_HOT_BLOCKS of all
# blocks. Both paths assign the same ids.
HOT_BLOCK_COPIES = 256
MAX_HOT_BLOCKS = 100_000

_NO_ID = -1

EXACT_DUPLICATES_SQL = r"""
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(content) AS text_sha256
FROM squeezed
WINDOW preferred AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)
"""


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into blocks at positions 0 to `last`, each with a unique row id (`place`).

    The first block also carries the document-level `n_chars` and `text_sha256`.
    """
    stripped_text = reduce(
        lambda text, space: F.replace(text, F.lit(space)), WHITE_SPACE, F.col("text")
    )
    last_position = F.expr(f"int(greatest(length(content) - 1, 0) div {block_bytes})")
    block = F.substring("content", F.col("position") * block_bytes + 1, block_bytes)
    is_first = F.col("position") == 0
    return (
        docs.withColumn("content", stripped_text.cast("binary"))
        .withColumn("position", F.explode(F.sequence(F.lit(0), last_position)))
        .select(
            "doc_id",
            "position",
            last_position.alias("last"),
            F.monotonically_increasing_id().alias("place"),
            block.alias("block"),
            F.xxhash64(block).alias("route"),
            F.when(is_first, F.length("text")).alias("n_chars"),
            F.when(is_first, F.sha2("content", 256)).alias("text_sha256"),
        )
    )


def _assign_ids_by_join(df: DataFrame, value: Sequence[str]) -> DataFrame:
    """Assign each value its minimum `place` as its id. Map-side aggregation avoids skew."""
    ids = df.groupBy(*value).agg(F.min("place").alias("name"))
    return skew_join(df, ids, value)


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Sort the blocks and assign each group of identical blocks its minimum `place` as its id."""
    frequent_keys = (
        blocks.groupBy("route").count().filter(F.col("count") > HOT_BLOCK_COPIES)
    )
    hot_keys = (
        frequent_keys.orderBy(F.desc("count"), "route")
        .limit(MAX_HOT_BLOCKS)
        .select("route")
    )
    hot_keys = F.broadcast(materialize(hot_keys, "hot-blocks"))
    block_id = F.first("place").over(Window.partitionBy("block").orderBy("place"))
    regular_blocks = blocks.join(hot_keys, "route", "left_anti").withColumn(
        "name", block_id
    )
    hot_blocks = _assign_ids_by_join(
        blocks.join(hot_keys, "route", "left_semi"), ["block"]
    )
    return regular_blocks.unionByName(hot_blocks)


def _merge_id_pairs(level: DataFrame) -> DataFrame:
    """Merge adjacent id pairs into the next level, for documents that still have multiple ids."""
    is_left = F.col("position") % 2 == 0
    parent_positions = [
        F.shiftright(column, 1).alias(column) for column in ("position", "last")
    ]
    pairs = (
        level.filter("last > 0")
        .groupBy("doc_id", *parent_positions)
        .agg(
            F.min("place").alias("place"),
            F.max(F.when(is_left, F.col("name")).otherwise(_NO_ID)).alias("left_name"),
            F.max(F.when(is_left, _NO_ID).otherwise(F.col("name"))).alias("right_name"),
        )
    )
    return _assign_ids_by_join(pairs, ["left_name", "right_name"])


def _compute_text_identities(blocks: DataFrame) -> DataFrame:
    """Return each document's root id (`name`) and its `depth`. Only identical texts share both."""
    columns = ["doc_id", "position", "last", "place", "name"]
    levels = [materialize(_assign_block_ids(blocks).select(columns), "names")]
    max_position = blocks.agg(F.max("last")).first()[0] or 0
    for _ in range(max_position.bit_length()):
        levels.append(materialize(_merge_id_pairs(levels[-1]).select(columns), "names"))
    roots = [
        level.filter("last = 0").select("doc_id", F.lit(depth).alias("depth"), "name")
        for depth, level in enumerate(levels)
    ]
    return reduce(DataFrame.union, roots)


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per document with `doc_id`, `keep_id` (the group's longest original text, with
    ties broken by smallest id), `group_size`, `kept` and `text_sha256` (the hash of the text
    without whitespace). Null, empty and blank texts form one group. Null and duplicate ids are
    handled by `deduplicate_by_id`, other columns are ignored, and an empty table returns no rows.
    """
    # `place` depends on partitioning, so materialize the blocks before anything uses it.
    blocks = materialize(
        _split_into_blocks(select_unique_texts(docs), block_bytes), "blocks"
    )
    doc_metadata = blocks.filter("position = 0").select(
        "doc_id", "n_chars", "text_sha256"
    )
    identities = materialize(
        doc_metadata.join(_compute_text_identities(blocks), "doc_id"), "identities"
    )
    groups = identities.groupBy("depth", "name").agg(
        F.min_by("doc_id", F.struct(-F.col("n_chars"), "doc_id")).alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    docs_with_groups = skew_join(identities, groups, ["depth", "name"])
    return docs_with_groups.select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return anti_join(
        docs, find_exact_duplicates(docs, block_bytes).filter(~F.col("kept"))
    )
