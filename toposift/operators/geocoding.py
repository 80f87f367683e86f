"""Geocode user records to divisions by place name or coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.functions.text import name_key, trim_space
from toposift.functions.values import null_as_zero
from toposift.operators.edit_join import SCOPE_MASK_COLUMN, edit_distance_join
from toposift.operators.joins import skew_join
from toposift.operators.names import coalesce_best_name
from toposift.operators.nearest import find_k_nearest
from toposift.sources.scratch import materialize

MAX_EDITS = 2
NEARBY_DIVISIONS = 3
NEARBY_RADIUS_M = 50_000

# Wildcard scope for records with no country. Every division is in this scope and its country's.
ANY_COUNTRY = ""

_QUERY_KEYS = ["scope", "typed"]
_SCOPED_KEY_COLUMNS = ["scope", "key"]


def get_distinct_name_keys(candidates: DataFrame) -> DataFrame:
    """Return one row per feature and distinct name `key`."""
    # The explode stops Catalyst from evaluating each key a second time for the null filter.
    key = F.explode(F.array(name_key("full_name"))).alias("key")
    return candidates.select("ufi", key).dropna().distinct()


def normalize_place_queries(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate records and normalize their country code (`scope`) and place text (`typed`)."""
    scope = F.coalesce(F.upper(trim_space("country_code")), F.lit(ANY_COUNTRY))
    deduplicated = records.select(
        "record_id", "country_code", "place_text", *extra_cols
    ).distinct()
    return deduplicated.select(
        "record_id",
        scope.alias("scope"),
        name_key("place_text").alias("typed"),
        *extra_cols,
    )


def explode_country_scopes(country_col: str = "cc_ft") -> Column:
    """Explode each row into its own country scope and the `ANY_COUNTRY` scope."""
    return F.explode(F.array_distinct(F.array(country_col, F.lit(ANY_COUNTRY))))


def geocode(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match each record's place text to any division name, within its country if one is given.

    Multiple matches are ranked by primary name over variant, then highest level, then smallest
    id. The best match is chosen once per name, so common names cost no more than rare ones.
    """
    divisions = coalesce_best_name(candidates).withColumn(
        "own_key", name_key("full_name")
    )
    scoped_names = skew_join(
        get_distinct_name_keys(candidates), divisions, ["ufi"]
    ).withColumn("scope", explode_country_scopes())
    is_variant = ~F.col("key").eqNullSafe(F.col("own_key"))
    ranked_match = F.struct(
        is_variant, "desig_cd", "ufi", "full_name", "latitude", "longitude"
    )
    best_matches = scoped_names.groupBy("scope", F.col("key").alias("typed")).agg(
        F.count("*").alias("matches"), F.min(ranked_match).alias("choice")
    )
    return skew_join(
        normalize_place_queries(records), best_matches, _QUERY_KEYS, "left"
    ).select(
        "record_id",
        null_as_zero("matches").alias("matches"),
        *[f"choice.{name}" for name in ("ufi", "full_name", "latitude", "longitude")],
    )


def _with_scope_mask(df: DataFrame, text_col: str) -> DataFrame:
    """Return each distinct text with a bitmask of its scopes, to prune most cross-scope pairs."""
    scope_mask = F.expr("bit_or(shiftleft(1L, pmod(hash(scope), 64)))").alias(
        SCOPE_MASK_COLUMN
    )
    return materialize(df.groupBy(text_col).agg(scope_mask), "keys")


def find_closest_keys(
    queries: DataFrame, lookup: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Match each (`scope`, `typed`) to the `lookup` rows (`scope`, `key`) with the fewest `edits`.

    The edit distance increases by one per pass, and only unmatched queries go on to the next pass.
    If `lookup` has no other columns, its duplicate rows count once.
    """

    def filter_in_scope(pairs: DataFrame) -> DataFrame:
        return materialize(
            skew_join(pairs, lookup, _SCOPED_KEY_COLUMNS, "left_semi"), "spellings"
        )

    queries = materialize(queries, "questions")
    keys = _with_scope_mask(lookup, "key")
    matches = filter_in_scope(
        queries.withColumns({"key": F.col("typed"), "edits": F.lit(0)})
    )
    for edits in range(1, max_edits + 1):
        queries = materialize(
            queries.join(matches, _QUERY_KEYS, "left_anti"), "questions"
        )
        pairs = edit_distance_join(_with_scope_mask(queries, "typed"), keys, edits)
        matches = matches.unionByName(
            filter_in_scope(skew_join(pairs, queries, ["typed"]))
        )
    return (
        skew_join(matches, lookup, _SCOPED_KEY_COLUMNS)
        if lookup.drop(*_SCOPED_KEY_COLUMNS).columns
        else matches
    )


def _count_divisions(closest_keys: DataFrame, postings: DataFrame) -> DataFrame:
    """Count the distinct divisions under each query's closest keys and find their smallest id.

    The most common key uses its precomputed count. Only the other keys are expanded to postings,
    so typos of a very common name do not each fan out to all of its divisions.
    """
    top_keys = closest_keys.groupBy(*_QUERY_KEYS, "edits").agg(
        F.min("first_ufi").alias("ufi"),
        F.max(F.struct("divisions", "key")).alias("common"),
    )
    other_keys = closest_keys.join(
        top_keys.select(*_QUERY_KEYS, F.col("common.key").alias("common_key")),
        _QUERY_KEYS,
    ).filter("key != common_key")
    other_postings = skew_join(postings, other_keys, ["scope", "key"])
    common_postings = postings.withColumnRenamed("key", "common_key")
    extra_counts = (
        skew_join(
            other_postings, common_postings, ["scope", "common_key", "ufi"], "left_anti"
        )
        .groupBy(*_QUERY_KEYS)
        .agg(F.count_distinct("ufi").alias("further"))
    )
    match_count = F.col("common.divisions") + null_as_zero("further")
    return top_keys.join(extra_counts, _QUERY_KEYS, "left").withColumn(
        "matches", match_count
    )


def fuzzy_geocode(
    records: DataFrame, candidates: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Match each record's place text to the divisions with the closest name by edit distance."""
    countries = coalesce_best_name(candidates).select("ufi", "cc_ft")
    name_keys = materialize(
        skew_join(get_distinct_name_keys(candidates), countries, ["ufi"]), "spellings"
    )
    postings = name_keys.select(explode_country_scopes().alias("scope"), "key", "ufi")
    normalized = materialize(normalize_place_queries(records), "records")
    queries = normalized.select(*_QUERY_KEYS).dropna().distinct()
    closest_keys = find_closest_keys(
        queries, postings.select(*_SCOPED_KEY_COLUMNS), max_edits
    )
    postings = materialize(
        skew_join(postings, closest_keys, _SCOPED_KEY_COLUMNS, "left_semi"), "postings"
    )
    counts = postings.groupBy(*_SCOPED_KEY_COLUMNS).agg(
        F.count("*").alias("divisions"), F.min("ufi").alias("first_ufi")
    )
    closest_keys = materialize(
        skew_join(closest_keys, counts, _SCOPED_KEY_COLUMNS), "spellings"
    )
    return skew_join(
        normalized, _count_divisions(closest_keys, postings), _QUERY_KEYS, "left"
    ).select("record_id", "edits", null_as_zero("matches").alias("matches"), "ufi")


def reverse_geocode(
    records: DataFrame,
    divisions: DataFrame,
    k: int = NEARBY_DIVISIONS,
    within_m: int = NEARBY_RADIUS_M,
) -> DataFrame:
    """Return each record's `k` nearest divisions within `within_m`, of any level or country."""
    detail_cols = ["full_name", "desig_cd", "cc_ft"]
    targets = materialize(
        divisions.select(
            F.col("ufi").alias("id"), "latitude", "longitude", *detail_cols
        ),
        "divisions",
    )
    probes = records.select(
        F.col("record_id").alias("id"), "latitude", "longitude"
    ).distinct()
    nearest = find_k_nearest(probes, targets, k, within_m=within_m)
    return skew_join(
        nearest, targets.withColumnRenamed("id", "target"), ["target"]
    ).select(
        F.col("probe").alias("record_id"),
        "rank_no",
        F.col("target").alias("ufi"),
        *detail_cols,
        "distance_m",
    )
