"""Near-duplicate name detection by Jaccard similarity of character trigrams (grams).

Uses prefix filtering: with grams sorted by ascending frequency, similar names differ in few grams,
so their prefixes must overlap. A short name is shuffled once per prefix gram. Within each block,
grams are re-sorted by local frequency and names are matched on every pair of prefix grams. This
would replicate a long name too often, so its ID is instead equi-joined on every triple of prefix
grams. Names that only share a common word do not become candidates. There are no false negatives,
and every candidate pair is verified with the exact similarity.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.functions.text import grams
from toposift.operators.geocoding import get_distinct_name_keys
from toposift.operators.joins import (
    broadcast_if_small,
    broadcast_or_shuffle,
    force_shuffle_join,
    skew_join,
    spread,
)
from toposift.operators.names import coalesce_best_name
from toposift.operators.tiles import (
    to_code_points,
    iter_matching_indices,
    tiled_join,
    places,
)
from toposift.sources.scratch import materialize

MIN_SIMILARITY = 0.8

# Names with more grams than this are treated as long.
LONG_NAME_GRAM_THRESHOLD = 64

# A long name would produce too many gram triples, so its grams are hash-partitioned into classes
# of about this size and triples are formed only within a class. By the pigeonhole principle, any
# 2 * classes + 1 shared grams include three from the same class.
GRAMS_PER_CLASS = 40

# Floating-point tolerance, so a product such as 0.8 * 15 is not rounded up past its true value.
_EPSILON = 1e-9

# Grams are counted in 2 ** _HASH_BUCKET_BITS buckets. Collisions are harmless because any
# consistent gram order finds all pairs.
_HASH_BUCKET_BITS = 18
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _padded_trigrams(key: str) -> Column:
    return grams(F.concat(F.lit(" "), key, F.lit(" ")), 3)


def _encode_gram_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a matrix of their integer-encoded grams for each gram set size."""
    points, lengths = to_code_points(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    codes = points[:-2] << 42 | points[1:-1] << 21 | points[2:]
    offsets = lengths.cumsum() - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        sorted_codes = np.sort(codes[offsets[rows, None] + np.arange(length - 2)])
        is_first = np.column_stack(
            [np.ones(len(rows), bool), sorted_codes[:, 1:] != sorted_codes[:, :-1]]
        )
        sizes = is_first.sum(axis=1)
        for size in np.unique(sizes):
            size_mask = sizes == size
            yield rows[size_mask], sorted_codes[size_mask][is_first[size_mask]].reshape(
                -1, size
            )


def _hash_buckets(codes: np.ndarray) -> np.ndarray:
    return (codes * _HASH_MULTIPLIERS[0] >> 64 - _HASH_BUCKET_BITS).astype(np.int64)


def _count_gram_frequencies(gram_sets: list[np.ndarray]) -> np.ndarray:
    buckets = _hash_buckets(np.concatenate([codes.ravel() for codes in gram_sets]))
    return np.bincount(buckets, minlength=1 << _HASH_BUCKET_BITS)


def _select_prefix_grams(
    codes: np.ndarray, frequencies: np.ndarray, min_overlap: float, min_matches: int
) -> np.ndarray:
    """Return each sorted row's rarest grams, enough to share `min_matches` with a similar name."""
    size = codes.shape[1]
    prefix_length = size - int(np.ceil(size * min_overlap - _EPSILON)) + min_matches
    return np.take_along_axis(
        codes,
        np.argsort(frequencies[_hash_buckets(codes)], kind="stable")[:, :prefix_length],
        1,
    )


def _min_overlap_ratios(threshold: float) -> dict[str, float]:
    """Return the minimum gram overlap ratio for the larger and smaller name of a similar pair."""
    return {"as_larger": threshold, "as_smaller": 2 * threshold / (1 + threshold)}


def _with_prefix_grams(names: DataFrame, threshold: float) -> DataFrame:
    """Add the prefix grams of each `text` for both roles in a pair: `as_larger`, `as_smaller`."""

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _HASH_BUCKET_BITS, np.int64)
        for batch in filter(len, batches):
            total += _count_gram_frequencies(
                [codes for _, codes in _encode_gram_sets(batch["text"])]
            )
        yield pa.record_batch(
            {"slot": np.flatnonzero(total), "count": total[total > 0]}
        )

    bucket_counts = (
        names.mapInArrow(count_grams, "slot bigint, count bigint")
        .groupBy("slot")
        .sum("count")
    )
    buckets, counts = (column.to_numpy() for column in bucket_counts.toArrow().columns)
    frequencies = np.zeros(1 << _HASH_BUCKET_BITS, np.int64)
    frequencies[buckets] = counts

    def append_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunks = []
            for rows, codes in _encode_gram_sets(batch["text"]):
                chunk = batch.take(rows)
                for role, min_overlap in _min_overlap_ratios(threshold).items():
                    prefixes = _hash_buckets(
                        _select_prefix_grams(codes, frequencies, min_overlap, 1)
                    ).astype(np.int32)
                    offsets = np.arange(
                        0, prefixes.size + 1, prefixes.shape[1], np.int32
                    )
                    chunk = chunk.append_column(
                        role, pa.ListArray.from_arrays(offsets, prefixes.ravel())
                    )
                chunks.append(chunk)
            yield pa.concat_batches(chunks)

    schema = "country bigint, text string, as_larger array<int>, as_smaller array<int>"
    return materialize(names.mapInArrow(append_prefixes, schema), "grams")


def _generate_tile_pairs(
    tile: pa.RecordBatch, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs of a larger name from the left side and a smaller from the right."""
    country = tile["country"].to_numpy()
    is_larger = np.array(tile["is_left"])
    block_hash = (
        country.astype(np.uint64) * _HASH_MULTIPLIERS[1] + np.uint64(tile["gram"])
    ) * _HASH_MULTIPLIERS[2]
    gram_sets = list(_encode_gram_sets(tile["text"]))
    frequencies = _count_gram_frequencies(
        [codes + block_hash[rows, None] for rows, codes in gram_sets]
    )
    sizes = np.zeros(len(tile), np.int64)
    sketches = np.zeros((len(_HASH_MULTIPLIERS), len(tile)), np.uint64)
    signatures, signature_rows = ([], []), ([], [])
    for rows, codes in gram_sets:
        sizes[rows] = codes.shape[1]
        for sketch, multiplier in zip(sketches, _HASH_MULTIPLIERS):
            sketch[rows] = np.bitwise_or.reduce(
                np.uint64(1) << (codes * multiplier >> 58), axis=1
            )
        for side, min_overlap in enumerate(_min_overlap_ratios(threshold).values()):
            on_side = is_larger[rows] == (side == 0)
            prefixes = _select_prefix_grams(
                codes[on_side] + block_hash[rows[on_side], None],
                frequencies,
                min_overlap,
                2,
            )
            second, first = (
                places(np.arange(prefixes.shape[1]))
                if prefixes.shape[1] > 1
                else ([0], [0])
            )
            signatures[side].append(
                (
                    prefixes[:, first] * (_HASH_MULTIPLIERS[1] - 1)
                    + prefixes[:, second]
                ).ravel()
            )
            signature_rows[side].append(rows[on_side].repeat(len(first)))

    larger_rows, smaller_rows = map(np.concatenate, signature_rows)
    for small_idx, large_idx in iter_matching_indices(
        *map(np.concatenate, reversed(signatures))
    ):
        small_idx = smaller_rows[small_idx]
        large_idx = larger_rows[large_idx]
        # The Hamming distance between two sketches is a lower bound on the number of unshared grams.
        distance = np.bitwise_count(
            sketches[:, small_idx] ^ sketches[:, large_idx]
        ).max(axis=0)
        max_distance = (sizes[small_idx] + sizes[large_idx]) * (1 - threshold) / (
            1 + threshold
        ) + _EPSILON
        is_candidate = (distance <= max_distance) & (
            sizes[small_idx] <= sizes[large_idx]
        )
        is_candidate &= country[small_idx] == country[large_idx]
        small_idx, large_idx = np.divmod(
            np.unique((small_idx * len(tile) + large_idx)[is_candidate]), len(tile)
        )
        texts = {
            "one": tile["text"].take(small_idx),
            "other": tile["text"].take(large_idx),
        }
        pairs = pa.record_batch({"country": country[small_idx], **texts})
        yield pairs.filter(pc.not_equal(*texts.values()))


def _short_name_candidate_pairs(names: DataFrame, threshold: float) -> DataFrame:
    """Return candidate key pairs (`one`, `other`) per `cc_ft`, a superset of the similar pairs."""
    countries = names.select("cc_ft").distinct()
    countries = materialize(
        countries.withColumn("country", F.monotonically_increasing_id())
    )
    countries = broadcast_if_small(countries)
    texts = skew_join(names, countries, ["cc_ft"]).selectExpr("country", "key AS text")
    prefixes = _with_prefix_grams(texts, threshold)
    sides = [
        prefixes.select("country", "text", F.explode(role).alias("gram"))
        for role in _min_overlap_ratios(threshold)
    ]
    blocking_key = F.xxhash64("country", "gram")
    schema = "country bigint, one string, other string"
    matches = tiled_join(
        *sides, blocking_key, partial(_generate_tile_pairs, threshold=threshold), schema
    )
    return skew_join(matches, countries, ["country"]).select("cc_ft", "one", "other")


def _sort_grams_by_frequency(names: DataFrame) -> DataFrame:
    """Collect the grams of each name `id` into `line`, rarest first and hashed with its country."""
    occurrences = names.select(
        "id", "cc_ft", F.explode(_padded_trigrams("key")).alias("gram")
    )
    hashed = occurrences.select("id", F.xxhash64("cc_ft", "gram").alias("gram"))
    counts = broadcast_or_shuffle(materialize(hashed.groupBy("gram").count(), "grams"))
    sorted_grams = F.sort_array(F.collect_list(F.struct("count", "gram")))[
        "gram"
    ].alias("line")
    return skew_join(hashed, counts, ["gram"]).groupBy("id").agg(sorted_grams)


def _num_gram_classes(size: Column) -> Column:
    exponent = F.greatest(F.ceil(F.log2(size / GRAMS_PER_CLASS)), F.lit(0))
    return F.pow(F.lit(2), exponent).cast("int")


def _build_signatures(
    sorted_grams: DataFrame, min_overlap: float, least_partner: float
) -> DataFrame:
    """Build join keys for names that share at least the fraction `min_overlap` of their grams.

    The smaller name of a pair determines the number of classes. `least_partner` is its minimum
    gram count as a fraction of this name's.
    """
    size = F.col("size")
    class_counts = F.array(
        _num_gram_classes(size),
        _num_gram_classes(F.ceil(size * least_partner - _EPSILON)),
    )
    max_unshared = size - F.ceil(size * min_overlap - _EPSILON)
    prefixes = (
        sorted_grams.withColumn("size", F.size("line"))
        .withColumn("classes", F.explode(F.array_distinct(class_counts)))
        .withColumn(
            "front",
            F.slice("line", 1, (max_unshared + 2 * F.col("classes") + 1).cast("int")),
        )
        .selectExpr(
            "id",
            "size",
            "classes",
            "front",
            "explode(sequence(0, classes - 1)) AS class",
        )
    )
    # Pad names with only one or two grams by repetition so they still produce a triple.
    class_grams = prefixes.selectExpr(
        "id",
        "size",
        "IF(size < 3, concat(front, front, front), filter(front, g -> pmod(g, classes) = class))"
        " AS hand",
    )
    return (
        class_grams.selectExpr("*", "posexplode(hand) AS (i, first)")
        .selectExpr("*", "posexplode(slice(hand, i + 2, size(hand))) AS (j, second)")
        .selectExpr("*", "explode(slice(hand, i + j + 3, size(hand))) AS third")
        .selectExpr("id", "size", "xxhash64(first, second, third) AS signature")
    )


def _long_name_candidate_pairs(names: DataFrame, threshold: float) -> DataFrame:
    """Like `_short_name_candidate_pairs`, but pair up IDs first and join the names back after."""
    sorted_grams = materialize(_sort_grams_by_frequency(names), "grams")
    smaller = _build_signatures(
        sorted_grams, 2 * threshold / (1 + threshold), least_partner=1.0
    )
    larger = _build_signatures(sorted_grams, threshold, least_partner=threshold)
    matches = skew_join(
        larger.toDF("large", "large_size", "signature"),
        force_shuffle_join(smaller.toDF("small", "small_size", "signature")),
        ["signature"],
    )
    is_ordered = F.expr(
        "small_size < large_size OR small_size = large_size AND small < large"
    )
    passes_size_filter = (
        F.col("small_size") >= F.col("large_size") * threshold - _EPSILON
    )
    pairs = matches.filter(is_ordered & passes_size_filter).select("small", "large")
    pairs = spread(pairs, "small", "large").distinct()

    pairs = skew_join(
        pairs, names.selectExpr("id AS small", "cc_ft", "key AS one"), ["small"]
    )
    larger_names = names.selectExpr("id AS large", "cc_ft", "key AS other")
    return skew_join(pairs, larger_names, ["large", "cc_ft"]).select(
        "cc_ft", "one", "other"
    )


def _has_min_grams(min_grams: float) -> Column:
    is_long_enough = F.length("key") >= min_grams
    return F.when(
        is_long_enough, F.size(_padded_trigrams("key")) >= min_grams
    ).otherwise(False)


def find_similar_keys(keys: DataFrame, threshold: float = MIN_SIMILARITY) -> DataFrame:
    """Find pairs of distinct `key` values within a `cc_ft` at or above a Jaccard threshold."""
    if not 2 / 3 < threshold <= 1:
        raise ValueError("the threshold must be above 2/3 and at most 1")
    valid_keys = keys.select("cc_ft", "key").dropna().filter("key != ''")
    derived_cols = {
        "id": F.monotonically_increasing_id(),
        "is_long": _has_min_grams(LONG_NAME_GRAM_THRESHOLD + 1),
        "fits_long": _has_min_grams(LONG_NAME_GRAM_THRESHOLD * threshold),
    }
    names = materialize(
        spread(valid_keys, "cc_ft", "key").distinct().withColumns(derived_cols), "keys"
    )
    short_pairs = _short_name_candidate_pairs(names.filter("NOT is_long"), threshold)
    pairs = short_pairs.union(
        _long_name_candidate_pairs(names.filter("fits_long"), threshold)
    ).select(
        "cc_ft",
        F.least("one", "other").alias("key_a"),
        F.greatest("one", "other").alias("key_b"),
    )
    grams_a = _padded_trigrams("key_a")
    grams_b = _padded_trigrams("key_b")
    similarity = F.size(F.array_intersect(grams_a, grams_b)) / F.size(
        F.array_union(grams_a, grams_b)
    )
    # Materialize the deduplicated pairs so each is scored once rather than once per match.
    pairs = materialize(spread(pairs, *pairs.columns).distinct(), "pairs")
    return pairs.withColumn("similarity", similarity).filter(
        F.col("similarity") >= threshold
    )


def find_similar_names(
    candidates: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Find near-duplicate spellings among all names of each country's divisions."""
    countries = coalesce_best_name(candidates).select("ufi", "cc_ft").dropna()
    name_keys = skew_join(get_distinct_name_keys(candidates), countries, ["ufi"])
    return find_similar_keys(name_keys, threshold)
