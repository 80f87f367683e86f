"""Benchmark contamination detection with spaced seeds, using only built-in Spark functions.

A mask such as `1011111` hashes the words at its ones and ignores the rest. The masks are chosen so
that at least one matches for any placement of the allowed substitutions. Texts are joined to the
benchmark on these seeds, and the words around each hit are verified in the same pass over the
texts.

Common phrases never cause a cross product of documents and items. The benchmark is indexed by the
distinct *contexts* of its seeds, each mapped to the items that contain it. A seed with many
contexts is a hot key (*crowded*) and is joined on higher-weight (*heavy*) masks instead. These
ignore only the substituted positions, so every match is a true overlap.
"""

import json
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.llm.documents import (
    with_join_hint,
    is_broadcastable,
    deduplicate_by_id,
    select_texts,
    select_unique_texts,
    anti_join,
)
from toposift.operators.joins import skew_join, spread
from toposift.sources.scratch import materialize

# Thai, Lao, Burmese, Khmer, Chinese and Japanese are written without spaces.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}\x{F900}-\x{FAFF}"
    r"\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
_WORD_PATTERN = (
    r"[a-z[\p{L}\p{M}\p{N}&&[^" + _UNSPACED_SCRIPT_RANGES + r"]]]+|[\p{L}\p{N}]\p{M}*"
)

# Maximum number of 64-bit cells in the Bloom filter for a benchmark too large to broadcast.
BLOOM_FILTER_CELLS = 1 << 21

# A seed with more contexts than this is treated as a hot key. This does not affect the result.
CROWDED_CONTEXTS = 64


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` consecutive item words with at most `substitutions` changed.

    An item shorter than the window overlaps only where it matches exactly and in full. Such a match
    is always reported, but counts as contamination only if it has at least `min_words` words, since
    any text may contain a word or two by chance. Masks that could miss an overlap are rejected. The
    default masks hash six words, whereas a contiguous seed could hash only four.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 4
    masks: tuple[str, ...] = ("1011111", "1110001101")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss substitutions at the positions {substituted}"
                )

    @property
    def reach(self) -> int:
        """Maximum number of words by which a window can start before a seed it contains."""
        return self.window - min(map(len, self.masks))

    @property
    def context_words(self) -> int:
        return self.reach + self.window

    def opening_mask(self, n_words: int) -> str:
        """Return the single mask that matches an item shorter than the window at its first word."""
        return min(*self.masks, "1" * n_words, key=len)

    def heavy_masks(self, mask: str) -> list[list[bool]]:
        """Return a context mask for each minimal word set that covers the seed and overlaps."""
        seed_positions = {self.reach + offset for offset in _mask_offsets(mask)}
        starts = range(self.reach + len(mask) - self.window, self.reach + 1)
        windows = [frozenset(range(start, start + self.window)) for start in starts]
        position_sets = {
            window.difference(substituted)
            for window in windows
            for substituted in combinations(window - seed_positions, self.substitutions)
        }
        ends = range(self.reach + len(mask), self.context_words)
        position_sets.update(frozenset(range(self.reach, end)) for end in ends)
        return sorted(
            [pos in positions for pos in range(self.context_words)]
            for positions in position_sets
        )


DEFAULT_RULE = OverlapRule()


class _BenchmarkIndex(NamedTuple):
    """The masks in use, the hot seeds (if any), and every occurrence of a context in an item."""

    masks: list[str]
    crowded: DataFrame | None
    places: DataFrame


def _words(rule: OverlapRule) -> Column:
    """Split the text into words, padded with empty strings so every seed has a full context."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    left_pad, right_pad = (
        F.array_repeat(F.lit(""), count) for count in (rule.reach, rule.window)
    )
    return F.concat(left_pad, words, right_pad).alias("words")


def _generate_seeds(df: DataFrame, masks: list[str], rule: OverlapRule) -> DataFrame:
    """Explode `words` into one row per `position` and `mask` index, with the hash as `seed`."""
    seed_start = F.col("position") + rule.reach
    hashes = [
        F.xxhash64(
            F.lit(mask_index),
            *[F.get("words", seed_start + offset) for offset in _mask_offsets(mask)],
        )
        for mask_index, mask in enumerate(masks)
    ]
    last_position = F.size("words") - rule.context_words - min(map(len, masks))
    positions = F.explode(
        F.sequence(F.lit(0), F.greatest(last_position, F.lit(0)))
    ).alias("position")
    seeds = F.posexplode(F.array(*hashes)).alias("mask", "seed")
    return df.select("*", positions).select("*", seeds)


def _with_context(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    context = F.slice("words", F.col("position") + 1, rule.context_words)
    return seeds.withColumn("context", context).drop("words")


def _with_join_key(
    hits: DataFrame, hot_seeds: DataFrame | None, rule: OverlapRule
) -> DataFrame:
    """Add the join `key`. A hot seed gets one row per heavy mask, with its context masked."""
    if hot_seeds is None:
        return hits.withColumns({"key": F.col("seed"), "is_heavy": F.lit(False)})
    masks_json = json.dumps([rule.heavy_masks(mask) for mask in rule.masks])
    heavy_masks = F.from_json(F.lit(masks_json), "array<array<array<boolean>>>")[
        F.col("crowded_mask")
    ]
    masked = hits.join(hot_seeds, "seed", "left").withColumn(
        "heavy", F.explode_outer(heavy_masks)
    )
    is_heavy = F.isnotnull("heavy")
    masked_context = F.zip_with(
        "context", "heavy", lambda word, keep: F.when(keep, word).otherwise("")
    )
    masked = masked.withColumn("context", F.coalesce(masked_context, "context"))
    key = F.when(is_heavy, F.xxhash64("seed", "context")).otherwise(F.col("seed"))
    return masked.select(*hits.columns, key.alias("key"), is_heavy.alias("is_heavy"))


def _min_matching_words(rule: OverlapRule) -> Column:
    """Return the number of words in a window that must match, given the item's `n_words`."""
    n_words = F.col("n_words")
    return F.when(n_words < rule.window, n_words).otherwise(
        rule.window - rule.substitutions
    )


def _build_index(benchmark: DataFrame, rule: OverlapRule) -> _BenchmarkIndex:
    n_words = F.col("n_words")
    items = benchmark.groupBy(_words(rule)).agg(F.min("item_id").alias("item_id"))
    items = items.withColumn("n_words", F.size("words") - rule.context_words)
    items = materialize(items.filter(n_words > 0), "items")
    short_lengths = [
        n
        for (n,) in items.filter(n_words < rule.window)
        .select(n_words)
        .distinct()
        .collect()
    ]
    masks = list(
        dict.fromkeys([*rule.masks, *map(rule.opening_mask, sorted(short_lengths))])
    )

    is_indexed = (n_words >= rule.window) & (F.col("mask") < len(rule.masks))
    is_indexed &= (
        F.col("position") + F.lit([len(mask) for mask in masks])[F.col("mask")]
        <= n_words
    )
    for n in short_lengths:
        is_prefix_seed = (F.col("position") == 0) & (
            F.col("mask") == masks.index(rule.opening_mask(n))
        )
        is_indexed |= (n_words == n) & is_prefix_seed
    seeds = _with_context(
        _generate_seeds(spread(items, "item_id"), masks, rule).filter(is_indexed), rule
    )
    seeds = materialize(
        seeds.withColumn("n_words", F.least(n_words, F.lit(rule.window))), "seeds"
    )

    context_id = F.xxhash64("seed", "context", "n_words").alias("context_id")
    context_counts = (
        seeds.select("seed", "mask", context_id)
        .distinct()
        .groupBy("seed", "mask")
        .count()
    )
    hot_seeds = context_counts.filter(
        (F.col("count") > CROWDED_CONTEXTS) & (F.col("mask") < len(rule.masks))
    )
    n_hot_seeds = hot_seeds.count()
    hot_seeds = with_join_hint(
        hot_seeds.selectExpr("seed", "mask AS crowded_mask"), n_hot_seeds
    )
    hot_seeds = hot_seeds if n_hot_seeds else None
    is_valid = ~F.col("is_heavy") | (
        F.size(F.array_remove("context", "")) == _min_matching_words(rule)
    )
    occurrences = (
        _with_join_key(seeds, hot_seeds, rule).filter(is_valid).select("*", context_id)
    )
    return _BenchmarkIndex(
        masks,
        hot_seeds,
        materialize(occurrences, "places") if n_hot_seeds else occurrences,
    )


def _prefilter_by_hash(df: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose hash is in `lookup_df`, without shuffling `df`. May keep false positives.

    If there are too many hashes to broadcast, a Bloom filter of them is broadcast instead.
    """
    if is_broadcastable(lookup_df.count()):
        return df.join(
            F.broadcast(lookup_df.select(column).distinct()), column, "left_semi"
        )
    cell = F.pmod(column, F.lit(BLOOM_FILTER_CELLS))
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int({column} >>> {shift} & 63))" for shift in (40, 48, 56)
        )
    )
    bloom_filter = lookup_df.groupBy(cell.alias("cell")).agg(
        F.bit_or(bits).alias("bits")
    )
    might_contain = (cell == F.col("cell")) & (F.col("bits").bitwiseAND(bits) == bits)
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _find_overlapping_words(
    docs: DataFrame, index: _BenchmarkIndex, rule: OverlapRule
) -> DataFrame:
    """Return the index (`word`) of each document word in an overlap, once per context."""
    contexts = index.places.groupBy("key", "context_id", "n_words", "context").agg(
        F.min("item_id").alias("item_id")
    )
    contexts = materialize(contexts.withColumnRenamed("context", "wanted"), "contexts")
    seeds = _generate_seeds(docs.select("doc_id", _words(rule)), index.masks, rule)
    hits = _with_context(_prefilter_by_hash(seeds, index.places, "seed"), rule)
    hits = _with_join_key(hits, index.crowded, rule)
    if index.crowded is not None:
        hits = _prefilter_by_hash(hits, contexts, "key")
    candidates = hits.join(
        with_join_hint(contexts, contexts.count() * rule.context_words), "key"
    )

    def is_match(pos: Column) -> Column:
        return (F.get("wanted", pos) == F.get("context", pos)) & (
            F.get("wanted", pos) != ""
        )

    def starts_overlap(pos: Column, match_index: Column) -> Column:
        return (
            F.get("equal", match_index + _min_matching_words(rule) - 1)
            < pos + rule.window
        )

    def is_in_overlap(pos: Column) -> Column:
        return F.exists(
            "starts", lambda start: (pos - start).between(0, rule.window - 1)
        )

    context_positions = F.sequence(F.lit(0), F.lit(rule.context_words - 1))
    return (
        candidates.withColumn("equal", F.filter(context_positions, is_match))
        .withColumn("starts", F.filter("equal", starts_overlap))
        .withColumn("at", F.explode(F.filter("equal", is_in_overlap)))
        .withColumn("word", F.col("position") + F.col("at") - rule.reach)
        .select("doc_id", "position", "word", "context_id", "n_words", "item_id")
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Find every alignment in which a document overlaps a `benchmark` item (`item_id`, `text`).

    Words are lowercased runs of letters, marks and digits, or single letters in scripts without
    spaces. Returns `doc_id`, `item_id`, `start_word` (0-based position of the item's first word;
    negative if it falls before the text), `short_item` (the item is shorter than the window and
    matches in full) and `overlap_words` (the number of matching words within overlaps). Items with
    the same words are deduplicated, keeping the smallest id. Null texts, empty texts and empty
    tables produce no overlaps. Run time and single-task memory grow linearly with a text's length.
    Null and duplicate document ids are handled by `deduplicate_by_id`, and other columns are
    ignored.
    """
    index = _build_index(benchmark, rule)
    words = _find_overlapping_words(select_unique_texts(docs), index, rule).drop(
        "item_id"
    )
    context_items = index.places.selectExpr(
        "context_id", "item_id", "position AS offset"
    )
    start_word = (F.col("position") - F.col("offset")).alias("start_word")
    is_short = (F.col("n_words") < rule.window).alias("short_item")
    return (
        skew_join(words, context_items, ["context_id"])
        .groupBy("doc_id", "item_id", start_word, is_short)
        .agg(F.count_distinct("word").alias("overlap_words"))
    )


def _is_contaminating(rule: OverlapRule) -> Column:
    return F.col("n_words") >= min(rule.min_words, rule.window)


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Summarize `find_benchmark_overlaps` per document, without expanding to one row per item.

    Returns `doc_id`, `contaminated`, `first_item` (the smallest contaminating item id), the number
    of `overlap_words`, and `short_item` (it contains a short item, even one below `min_words`).
    """
    words = _find_overlapping_words(
        select_unique_texts(docs), _build_index(benchmark, rule), rule
    )
    word_stats = words.groupBy("doc_id", "word").agg(
        F.bool_or(_is_contaminating(rule)).alias("counts"),
        F.min(F.when(_is_contaminating(rule), F.col("item_id"))).alias("item_id"),
        F.min("n_words").alias("n_words"),
    )
    doc_stats = word_stats.groupBy("doc_id").agg(
        F.min("item_id").alias("first_item"),
        F.count_if("counts").alias("overlap_words"),
        (F.min("n_words") < rule.window).alias("short_item"),
    )
    marked = docs.select("doc_id").dropna().distinct().join(doc_stats, "doc_id", "left")
    marked = marked.fillna({"overlap_words": 0, "short_item": False})
    contaminated = (F.col("overlap_words") > 0).alias("contaminated")
    return marked.select("doc_id", contaminated, *doc_stats.columns[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the documents that `mark_contaminated` flags, preserving all columns."""
    docs = deduplicate_by_id(docs)
    words = _find_overlapping_words(
        select_texts(docs), _build_index(benchmark, rule), rule
    )
    return anti_join(
        docs, words.filter(_is_contaminating(rule)).select("doc_id").distinct()
    )
