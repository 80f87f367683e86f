"""Join many regular expressions to many texts without a cross join.

A pattern can only match a text that contains its literals, so each alternative of a pattern is
indexed by one n-gram from those literals, its *anchor*. An equi-join on n-grams produces candidate
pairs, which are then verified with the full regex. The result is the same as testing all pairs.
An alternative with little literal text can also be indexed by a trait, such as containing a digit.

Hazardous (potentially very slow) patterns are evaluated separately so they add no overhead to the
rest. One that times out is reported as undecided and returns no matches instead of partial results.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.concurrency import run_concurrently
from toposift.errors import UndecidedPatternError
from toposift.functions import postings
from toposift.functions.matching import judge
from toposift.functions.patterns import (
    fold_case,
    matches_pattern,
    is_valid_pattern,
    outlines_with_trait_flags,
    text_with_trait_flags,
    classify_pattern,
    quote_pattern,
    classify_pattern_string,
)
from toposift.functions.text import grams
from toposift.functions.traits import TRAIT_FLAGS
from toposift.functions.values import ColumnOrName, null_as_false, null_as_zero
from toposift.operators.joins import (
    broadcast_or_shuffle,
    is_broadcastable,
    force_shuffle_join,
    skew_join,
    spread,
)
from toposift.sources.scratch import materialize

# A literal is looked up using the largest of these n-gram sizes that fits in it.
GRAM_SIZES = (5, 3, 2, 1)

# Any n-gram of a literal finds all its matches, so only this many are compared by frequency.
MAX_CANDIDATE_GRAMS = 64

# A pattern with no literal or trait, such as `\w+`, needs a full scan. It is replicated to every
# bucket while each text hashes to one, so the scan is also distributed across tasks.
SCAN_BUCKETS = 256

# Seconds by which a search may exceed its time budget in a task before it is marked undecided.
PATTERN_TIMEOUT_SETTING = "spark.toposift.patternSeconds"
PATTERN_TIMEOUT_SECONDS = 1.0

# Even a safe regex can take quadratic time in Java, so all count as hazardous on longer texts.
LONG_TEXT_BYTES = 16_384

# Pickle the helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(postings)


class ParsedPatterns(NamedTuple):
    """A `table` of each valid `pattern` with its `shape` and `outlines`, plus summary flags."""

    table: DataFrame
    any_hazardous: bool
    all_anchored: bool


class PatternJoinResult(NamedTuple):
    """The matching row-pattern `pairs`, and the `undecided` searches that did not complete."""

    pairs: DataFrame
    undecided: DataFrame


class PatternScopes(NamedTuple):
    """An extra join key for patterns. A row is paired with a pattern once per scope they share.

    `asked` has one row per `pattern` and scope; `own` is the expression generating a row's scopes.
    """

    asked: DataFrame
    own: Column

    @property
    def column(self) -> str:
        return self.asked.drop("pattern").columns[0]


def _with_scopes(pattern_index: DataFrame, scopes: PatternScopes | None) -> DataFrame:
    scoped = (
        skew_join(scopes.asked, pattern_index, ["pattern"]) if scopes else pattern_index
    )
    return materialize(scoped, "anchors")


def _row_scope_columns(scopes: PatternScopes | None) -> dict[str, Column]:
    return {scopes.column: scopes.own} if scopes else {}


def is_anchored() -> Column:
    """Check whether all of a pattern's `outlines` contain a literal or a trait flag."""
    return F.forall("outlines", lambda outline: outline.rlike("[^.]"))


def parse_patterns(patterns: DataFrame) -> ParsedPatterns:
    """Parse each distinct `pattern` once, dropping invalid ones."""
    valid = patterns.select("pattern").distinct().filter(is_valid_pattern("pattern"))
    parsed_columns = {
        "shape": classify_pattern("pattern"),
        "outlines": outlines_with_trait_flags("pattern"),
    }
    table = materialize(valid.withColumns(parsed_columns), "patterns")
    counts = F.count_if("shape.hazardous"), F.count_if(~is_anchored())
    num_hazardous, num_unanchored = table.agg(*counts).first()
    return ParsedPatterns(table, num_hazardous > 0, num_unanchored == 0)


def _bucket_key(number: Column) -> Column:
    # The key is longer than any n-gram, so it cannot collide with one.
    return F.concat(F.lit("bucket "), number)


def _candidate_anchors(outline: Column) -> Column:
    """Return the longest n-grams an alternative requires, or null if it requires none."""
    return F.coalesce(
        *[
            F.when(outline.rlike(f"[^.]{{{n}}}"), grams(outline, n, "[^.]"))
            for n in GRAM_SIZES
        ]
    )


def _text_grams(sizes: Sequence[int]) -> list[Column]:
    """Return the n-grams of the flagged text `_folded`. Trait flags appear only as unigrams."""
    return [
        grams("_folded", n, f"[^{TRAIT_FLAGS}]") if n > 1 else grams("_folded", n)
        for n in sizes
    ]


def _text_anchors(sizes: Sequence[int]) -> Column:
    scan_bucket = _bucket_key(F.pmod(F.hash("_folded"), F.lit(SCAN_BUCKETS)))
    return F.concat(F.array(scan_bucket), *_text_grams(sizes))


def _explode_text_anchors(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode each text into one row for its scan bucket and one per n-gram."""
    return texts.withColumn("anchor", F.explode(_text_anchors(sizes)))


def _select_first_anchors(patterns: DataFrame) -> DataFrame:
    anchors = F.transform(
        "outlines", lambda outline: F.get(_candidate_anchors(outline), 0)
    )
    return patterns.select("pattern", anchors.alias("anchors"))


def explode_candidate_anchors(patterns: DataFrame) -> DataFrame:
    """Return one row per `pattern`, `outline` and candidate `anchor`."""
    alternatives = patterns.select("pattern", F.explode("outlines").alias("outline"))
    anchor = F.explode_outer(
        F.slice(_candidate_anchors(F.col("outline")), 1, MAX_CANDIDATE_GRAMS)
    )
    return materialize(alternatives.withColumn("anchor", anchor), "grams")


def select_rarest_anchors(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each pattern's `anchors`: the n-gram with the lowest text `count` per alternative."""
    return (
        skew_join(candidates, counts, ["anchor"], "left")
        .groupBy("pattern", "outline")
        .agg(F.min(F.struct(null_as_zero("count"), "anchor")).alias("rarest"))
        .groupBy("pattern")
        .agg(F.sort_array(F.collect_list("rarest"))["anchor"].alias("anchors"))
    )


def _select_anchors_by_frequency(
    patterns: DataFrame, texts: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Count only the candidate n-grams; return the rarest anchors and the candidates' sizes."""
    candidates = explode_candidate_anchors(patterns)
    sizes = sorted(
        n
        for (n,) in candidates.select(F.length("anchor")).dropna().distinct().collect()
    )
    text_anchors = _explode_text_anchors(texts, sizes).select("anchor")
    counts = (
        skew_join(text_anchors, candidates, ["anchor"], "left_semi")
        .groupBy("anchor")
        .count()
    )
    return select_rarest_anchors(candidates, counts), sizes


def text_id(text: str) -> Column:
    """Return the hash that identifies a text in `build_gram_postings`. Collisions are harmless."""
    return F.xxhash64(fold_case(text))


def distinct_texts(df: DataFrame, text: str) -> DataFrame:
    """Return deduplicated rows of `text_id` and the text with its trait flags."""
    flagged_text = F.make_valid_utf8(text_with_trait_flags(text)).alias("_folded")
    texts = df.dropna(subset=text).select(text_id(text).alias("text_id"), flagged_text)
    return spread(texts, "text_id").distinct()


def build_posting_lists(texts: DataFrame) -> DataFrame:
    """Build posting lists from the output of `distinct_texts`.

    Equivalent to `build_gram_postings`, but with far fewer rows because `text_id` is an array.
    """
    group_by_gram = partial(postings.list_by_gram, sizes=GRAM_SIZES, marks=TRAIT_FLAGS)
    return texts.mapInArrow(group_by_gram, "anchor string, text_id array<bigint>")


def build_gram_postings(df: DataFrame, text: str) -> DataFrame:
    """Build an inverted index from each possible `anchor` n-gram to distinct texts' `text_id`."""
    anchors = F.concat(*_text_grams(GRAM_SIZES))
    return distinct_texts(df, text).select(
        F.explode(anchors).alias("anchor"), "text_id"
    )


def _explode_pattern_anchors(anchored: DataFrame) -> DataFrame:
    """Return one row per pattern and anchor, with a regex `_earlier` for the preceding anchors."""
    buckets = F.transform(F.sequence(F.lit(0), F.lit(SCAN_BUCKETS - 1)), _bucket_key)
    anchors = F.when(F.col("scans"), buckets).otherwise(F.array_distinct("anchors"))
    earlier_regex = F.array_join(
        F.transform(F.slice("anchors", 1, "position"), quote_pattern), "|"
    )
    return (
        anchored.withColumn("scans", F.exists("anchors", F.isnull))
        .withColumn("anchors", anchors)
        .select("*", F.posexplode("anchors").alias("position", "anchor"))
        .withColumn(
            "_earlier", F.when(~F.col("scans") & (F.col("position") > 0), earlier_regex)
        )
        .select("pattern", "anchor", "_earlier")
    )


def _join_on_anchors(
    texts: DataFrame,
    pattern_index: DataFrame,
    sizes: Sequence[int],
    scope: dict[str, Column],
) -> DataFrame:
    """Join full rows to patterns, keeping only the first matching anchor to avoid duplicates."""
    is_first = F.isnull("_earlier") | ~F.regexp_like("_folded", "_earlier")
    scoped = texts.withColumn("anchor", _text_anchors(sizes)).withColumns(scope)
    # With a plain explode, Catalyst would recompute the n-grams for an inferred non-empty filter.
    text_anchors = scoped.withColumn("anchor", F.explode_outer("anchor"))
    return skew_join(text_anchors, pattern_index, ["anchor", *scope]).filter(is_first)


def _join_via_row_hash(
    texts: DataFrame,
    pattern_index: DataFrame,
    sizes: Sequence[int],
    scope: dict[str, Column],
) -> DataFrame:
    """Join rows to patterns, shuffling a text hash instead of the full row for each n-gram."""
    hashed = texts.withColumn("_text", F.xxhash64("_folded")).withColumns(scope)
    text_anchors = _explode_text_anchors(
        hashed.select("_text", "_folded", *scope).distinct(), sizes
    )
    candidates = skew_join(
        text_anchors, force_shuffle_join(pattern_index), ["anchor", *scope]
    )
    return skew_join(
        hashed,
        candidates.select("_text", "pattern", *scope).distinct(),
        ["_text", *scope],
    )


def find_candidate_pairs(
    df: DataFrame,
    text: str,
    patterns: DataFrame,
    few_rows: bool = False,
    scopes: PatternScopes | None = None,
) -> DataFrame:
    """Pair each row once with every parsed `pattern` that has an anchor in its `text` column.

    `few_rows` skips the pass that finds the rarest anchors, at the cost of more candidates.
    """
    texts = df.dropna(subset=text)
    scope = _row_scope_columns(scopes)
    if few_rows:
        texts = texts.withColumn("_folded", text_with_trait_flags(text))
        index = _select_first_anchors(patterns)
        index = (
            _with_scopes(_explode_pattern_anchors(index), scopes)
            if scopes
            else _explode_pattern_anchors(index)
        )
        pairs = _join_on_anchors(texts, force_shuffle_join(index), GRAM_SIZES, scope)
    else:
        texts = spread(texts, *texts.columns).withColumn(
            "_folded", text_with_trait_flags(text)
        )
        anchored, sizes = _select_anchors_by_frequency(patterns, texts)
        index = _with_scopes(_explode_pattern_anchors(anchored), scopes)
        if is_broadcastable(index):
            pairs = _join_on_anchors(texts, F.broadcast(index), sizes, scope)
        else:
            pairs = _join_via_row_hash(texts, index, sizes, scope)
    return pairs.select("pattern", *scope, *df.columns)


def find_indexed_candidate_pairs(
    df: DataFrame, anchored: DataFrame, scopes: PatternScopes | None = None
) -> DataFrame:
    """Like `find_candidate_pairs`, for rows whose `posted` column lists anchors from an index.

    Patterns must already have `anchors`. A row that matches several is joined only on the first.
    """
    exploded = anchored.withColumn("anchors", F.array_distinct("anchors")).select(
        "*", F.posexplode("anchors").alias("position", "anchor")
    )
    pattern_index = exploded.select(
        "pattern", "anchor", F.slice("anchors", 1, "position").alias("_earlier")
    )
    scope = _row_scope_columns(scopes)
    text_anchors = df.withColumn("anchor", F.explode("posted")).withColumns(scope)
    pairs = skew_join(
        text_anchors,
        broadcast_or_shuffle(_with_scopes(pattern_index, scopes)),
        ["anchor", *scope],
    )
    return pairs.filter(~F.arrays_overlap("posted", "_earlier")).drop(
        "anchor", "posted", "_earlier"
    )


def _is_long_text(text: ColumnOrName) -> Column:
    return null_as_false(F.octet_length(text) > LONG_TEXT_BYTES)


def has_long_texts(df: DataFrame, text: ColumnOrName) -> bool:
    return df.filter(_is_long_text(text)).count() > 0


def _match_with_timeout(
    df: DataFrame, text: Column, pattern: Column, search_id: Column
) -> DataFrame:
    """Return each `row` matching a hazardous pattern, plus some rows of each `undecided` search.

    The result is materialized because a recomputed task might time out at a different point.
    """
    timeout_seconds = float(
        df.sparkSession.conf.get(PATTERN_TIMEOUT_SETTING, str(PATTERN_TIMEOUT_SECONDS))
    )
    candidates = df.filter(text.isNotNull()).select(
        F.struct("*").alias("row"),
        search_id.alias("search"),
        F.make_valid_utf8(pattern).alias("pattern"),
        F.make_valid_utf8(text).alias("text"),
    )
    schema = candidates.select("row", F.lit(False).alias("undecided")).schema
    sorted_candidates = candidates.sortWithinPartitions("search")
    return materialize(
        sorted_candidates.mapInArrow(partial(judge, patience=timeout_seconds), schema),
        "matches",
    )


def decide(
    pairs: DataFrame,
    text: str,
    searches: Sequence[str],
    flags: str,
    any_hazardous: bool,
    any_long: bool,
) -> PatternJoinResult:
    """Evaluate each pair's `pattern` using its `shape`. An empty pattern matches every text.

    Pairs with the same values in the `searches` columns form one search, which either completes or
    is undecided as a whole. With no hazardous patterns or long texts, evaluation stays in the JVM.
    """
    is_hazardous = F.col("shape.hazardous")
    if any_long:
        is_hazardous |= ~F.col("shape.plain") & _is_long_text(text)
    is_match = (F.col("pattern") == "") | matches_pattern(
        text, "pattern", F.col("shape"), flags
    )
    safe_matches = pairs.filter(~is_hazardous & F.when(~is_hazardous, is_match)).drop(
        "shape"
    )
    if not (any_hazardous or any_long):
        return PatternJoinResult(safe_matches, pairs.select(*searches).limit(0))
    hazardous_pairs = pairs.filter(is_hazardous).drop("shape")
    pattern = F.concat(F.lit(flags), "pattern")
    results = _match_with_timeout(
        hazardous_pairs, F.col(text), pattern, F.xxhash64(*searches)
    )
    undecided = results.filter("undecided").select("row.*").select(*searches).distinct()
    hazardous_matches = skew_join(
        results.select("row.*"), undecided, searches, "left_anti"
    )
    return PatternJoinResult(safe_matches.unionByName(hazardous_matches), undecided)


def join_patterns(
    df: DataFrame,
    text: str,
    patterns: DataFrame,
    flags: str,
    few_rows: bool = False,
    apart_by: Sequence[str] = (),
) -> PatternJoinResult:
    """Pair each row once with every distinct `pattern` that matches its `text` column.

    Patterns run with the given inline flags; invalid ones match nothing. A pattern is evaluated as
    a separate search for each combination of values in the `apart_by` columns.
    """
    parsed, any_long = run_concurrently(
        df.sparkSession,
        lambda: parse_patterns(patterns),
        lambda: has_long_texts(df, text),
    )
    candidates = find_candidate_pairs(df, text, parsed.table, few_rows)
    pairs = skew_join(
        candidates, broadcast_or_shuffle(parsed.table.drop("outlines")), ["pattern"]
    )
    return decide(
        pairs, text, ["pattern", *apart_by], flags, parsed.any_hazardous, any_long
    )


def filter_by_pattern(
    df: DataFrame, text: Column, pattern: str, flags: str
) -> DataFrame:
    """Return all rows whose text matches a valid pattern, or raise `UndecidedPatternError`."""
    is_plain, is_hazardous = classify_pattern_string(pattern)
    if is_plain or not (is_hazardous or has_long_texts(df, text)):
        shape = F.struct(
            F.lit(is_plain).alias("plain"), F.lit(False).alias("hazardous")
        )
        return df.filter(matches_pattern(text, F.lit(pattern), shape, flags))
    results = _match_with_timeout(df, text, F.lit(flags + pattern), F.lit(0))
    if not results.filter("undecided").isEmpty():
        raise UndecidedPatternError(
            f"{pattern!r} cannot be decided on every name; simplify it or raise {PATTERN_TIMEOUT_SETTING}"
        )
    return results.select("row.*")
