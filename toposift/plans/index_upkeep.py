"""Incremental index maintenance for a stored master.

The master and its indexes are updated in the same release, so searches see a consistent snapshot
and the indexes always match a full rebuild. Cost scales with the changed divisions: n-grams are
computed only for names that a batch adds or removes, and a name's postings are retained as long
as any division uses it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toposift.concurrency import run_concurrently
from toposift.operators.joins import skew_join
from toposift.operators.pattern_join import build_gram_postings, text_id
from toposift.plans.division_report import (
    GRAM_COUNTS_TABLE,
    INDEX_TABLES,
    LOOKUP_TABLE,
    MASTER_TABLE,
    NAMED_TABLE,
    POSTINGS_TABLE,
    with_country_key,
)
from toposift.plans.lookups import with_text_id
from toposift.sources.scratch import materialize
from toposift.sources.store import Release

_FEATURE_KEYS = ["unique_feature_id"]
_POSTING_KEYS = ["anchor", "text_id"]
_NAME_COLUMN = "administrative_name"


def _find_changed_text_ids(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Return the distinct `text_id`s of names that appear in `removed` or `added`, but not both."""
    tagged = removed.selectExpr(_NAME_COLUMN, "0 AS side").union(
        added.selectExpr(_NAME_COLUMN, "1")
    )
    grouped = tagged.dropna().groupBy(_NAME_COLUMN)
    changed_names = grouped.agg(
        (F.min("side") == F.max("side")).alias("changed")
    ).filter("changed")
    return changed_names.select(text_id(_NAME_COLUMN).alias("text_id")).distinct()


def _diff_postings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changed postings with their count delta (`gain`) and new count (`copies`).

    Spellings with the same folded form but different traits, such as "Strasse" with and without
    the German sharp s, share postings.
    """
    old_postings = build_gram_postings(before, _NAME_COLUMN).withColumn(
        "gain", F.lit(-1)
    )
    new_postings = build_gram_postings(after, _NAME_COLUMN).withColumn("gain", F.lit(1))
    agg_exprs = F.sum("gain").alias("gain"), F.count_if(F.col("gain") > 0).alias(
        "copies"
    )
    return (
        old_postings.union(new_postings)
        .groupBy(*_POSTING_KEYS)
        .agg(*agg_exprs)
        .filter("gain != 0")
    )


def _update_gram_counts(release: Release, posting_deltas: DataFrame) -> None:
    deltas = (
        posting_deltas.groupBy("anchor")
        .agg(F.sum("gain").alias("count"))
        .filter("count != 0")
    )
    deltas = materialize(deltas, "gains")
    combined = release.lookup(GRAM_COUNTS_TABLE, deltas[["anchor"]]).unionByName(deltas)
    counts = combined.groupBy("anchor").agg(F.sum("count").alias("count"))
    release.upsert(
        GRAM_COUNTS_TABLE, counts.filter("count > 0"), ["anchor"], touched=deltas
    )


def _update_name_index(release: Release, removed: DataFrame, added: DataFrame) -> None:
    text_ids = materialize(_find_changed_text_ids(removed, added), "texts")
    named_rows = with_text_id(added)
    before = materialize(
        release.lookup(NAMED_TABLE, text_ids).select(*_FEATURE_KEYS, _NAME_COLUMN),
        "namesakes",
    )
    retained = skew_join(before, removed[_FEATURE_KEYS], _FEATURE_KEYS, "left_anti")
    inserted = skew_join(named_rows, text_ids, ["text_id"], "left_semi")
    after = retained.select(_NAME_COLUMN).union(inserted.select(_NAME_COLUMN))
    posting_deltas = materialize(_diff_postings(before, after), "postings")
    repeated_text_id = F.explode(F.array_repeat("text_id", F.col("copies").cast("int")))
    postings = posting_deltas.withColumn("text_id", repeated_text_id)
    run_concurrently(
        release.store.spark,
        lambda: release.upsert(NAMED_TABLE, named_rows, _FEATURE_KEYS, touched=removed),
        lambda: release.upsert(
            POSTINGS_TABLE, postings, _POSTING_KEYS, posting_deltas.filter("copies = 0")
        ),
        lambda: _update_gram_counts(release, posting_deltas),
    )


def _update_indexes(release: Release, removed: DataFrame, added: DataFrame) -> None:
    """Update any existing indexes. `removed` and `added` must hold all rows of their features."""
    if LOOKUP_TABLE in release.tables:
        release.upsert(
            LOOKUP_TABLE, with_country_key(added), _FEATURE_KEYS, touched=removed
        )
    if POSTINGS_TABLE in release.tables:
        _update_name_index(release, removed, added)


def _has_indexes(release: Release) -> bool:
    return not release.tables.keys().isdisjoint(INDEX_TABLES)


def replace_divisions(
    release: Release, feature_ids: DataFrame, new_rows: DataFrame
) -> None:
    """Replace all rows for `feature_ids` with `new_rows` in the master and its indexes."""
    if _has_indexes(release):
        removed, new_rows = run_concurrently(
            release.store.spark,
            lambda: materialize(release.lookup(MASTER_TABLE, feature_ids), "removed"),
            lambda: materialize(new_rows, "added"),
        )
        _update_indexes(release, removed, new_rows)
    release.upsert(MASTER_TABLE, new_rows, _FEATURE_KEYS, touched=feature_ids)


def add_divisions(release: Release, new_rows: DataFrame) -> None:
    """Append features to the master and its indexes. The features must not already exist."""
    if _has_indexes(release):
        new_rows = materialize(new_rows, "added")
        _update_indexes(release, new_rows.limit(0), new_rows)
    release.append(MASTER_TABLE, new_rows)
