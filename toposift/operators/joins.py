"""Join and partitioning helpers for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024

_KEY_HASH = "_key_hash"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate for the DataFrame, derived from its source files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the limit; otherwise add no hint."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that both sides are shuffled.

    Catalyst assumes exploded rows are no larger than their input, so it might otherwise broadcast
    a side that is hundreds of times the limit.
    """
    return rows.hint("merge")


def broadcast_or_shuffle(rows: DataFrame) -> DataFrame:
    """Broadcast this side if small, else shuffle, so the exploded other side is never broadcast."""
    return F.broadcast(rows) if is_broadcastable(rows) else force_shuffle_join(rows)


def spread(rows: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition across all shuffle partitions before a step with a high per-row cost.

    Adaptive query execution (AQE) sizes tasks by input bytes and would give such a step too few.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(num_partitions, at_least), *keys)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that AQE can split hot keys. Pass the skewed side as `left`.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and
    nothing downstream relies on their partitioning. Grouping by the join key right before or
    after the join silently disables that. Adding a hash of the keys to the join condition gives
    the join its own partitioning. A side measured to be small is still broadcast.
    """
    dtypes = dict(left.dtypes)
    key_hash = F.expr(
        f"hash({', '.join(f'CAST(`{key}` AS {dtypes[key]})' for key in keys)})"
    )
    left = left.withColumn(_KEY_HASH, key_hash)
    right = right.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [*keys, _KEY_HASH], how).drop(_KEY_HASH)


def with_group_size(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add each row's group size without moving the whole group to one task, as a window would.

    Rows with a null key get a null size.
    """
    return skew_join(
        rows, rows.groupBy(*keys).agg(F.count("*").alias(name)), keys, "left"
    )
