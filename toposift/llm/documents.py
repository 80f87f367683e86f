"""Shared helpers for corpus operators on document tables (`doc_id`, `text` and any other columns).

Operators that process each text independently return one row per input row, regardless of its id.
Operators that compare documents identify them by id, so they apply `deduplicate_by_id` first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.sources.scratch import materialize

# Broadcast threshold: this many rows of a few numeric columns fit in driver and executor memory.
BROADCAST_ROWS = 500_000


def clean_text() -> Column:
    """Return `text` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and the cleaned `text`."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), clean_text().alias("text")
    )


def is_broadcastable(n_entries: int) -> bool:
    return n_entries <= BROADCAST_ROWS


def with_join_hint(build_df: DataFrame, n_entries: int) -> DataFrame:
    """Add a join strategy hint to the build side of a join, based on its entry count.

    A small table is broadcast. Otherwise a shuffle hash join is used, so the other side, which
    often holds the texts, is shuffled but never sorted.
    """
    return (
        F.broadcast(build_df)
        if is_broadcastable(n_entries)
        else build_df.hint("shuffle_hash")
    )


def _join_on_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    ids = materialize(ids.select(key), "ids")
    return df.join(with_join_hint(ids, ids.count()), df[key] == ids[key], how)


def semi_join(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose key is in `ids`, with their columns unchanged."""
    return _join_on_ids(df, ids, key, "left_semi")


def anti_join(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose key is not in `ids`, with their columns unchanged."""
    return _join_on_ids(df, ids, key, "left_anti")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `content_col` value per id.

    Only the id column is read to detect duplicates, and only duplicate rows are shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_ids = df.select(key).groupBy(key).count().filter(F.col("count") > 1)
    if duplicate_ids.isEmpty():
        return df
    duplicate_rows = semi_join(df, duplicate_ids, key).select(
        key, F.struct("*").alias("row")
    )
    sort_key = F.struct(F.col("row")[content_col], F.to_json("row"))
    deduplicated = duplicate_rows.groupBy(key).agg(
        F.max_by("row", sort_key).alias("row")
    )
    return anti_join(df, duplicate_ids, key).union(deduplicated.select("row.*"))


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and deduplicate by id."""
    return deduplicate_by_id(select_texts(docs))
