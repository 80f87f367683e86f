"""Derive changes by diffing two full dumps, for a source that has no change feed.

Names are compared by id, as multisets of rows with their raw stored values. The comparison
shuffles only ids and SHA-256 digests, and both counts use partial aggregation, so an id may have
any number of rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.operators.joins import skew_join
from toposift.schemas import DUMP_COLUMNS


def diff_names(old_dump: DataFrame, new_dump: DataFrame) -> DataFrame:
    """Return each `uni` (including null) whose rows differ, with `old_rows` and `new_rows`."""
    digest = F.unhex(F.sha2(F.to_json(F.struct(*DUMP_COLUMNS)), 256)).alias("digest")

    def hash_rows(dump: DataFrame, is_new: bool) -> DataFrame:
        return dump.select("uni", digest, F.lit(is_new).alias("is_new"))

    return (
        hash_rows(old_dump, False)
        .union(hash_rows(new_dump, True))
        .groupBy("uni", "digest")
        .agg(
            F.count_if(~F.col("is_new")).alias("before"),
            F.count_if("is_new").alias("after"),
        )
        .groupBy("uni")
        .agg(
            F.sum("before").alias("old_rows"),
            F.sum("after").alias("new_rows"),
            F.bool_or(F.col("before") != F.col("after")).alias("differs"),
        )
        .filter("differs")
        .drop("differs")
    )


def _unsupported_reason() -> Column:
    """Return why a difference cannot be expressed as a single change, or null if it can."""
    return F.when(F.isnull("uni"), "no_name_id").when(
        F.col("new_rows") > 1, "several_new_rows"
    )


def find_unsupported_differences(diff: DataFrame) -> DataFrame:
    """Return the `diff_names` rows that cannot be expressed as a change, with the `reason`."""
    return diff.withColumn("reason", _unsupported_reason()).dropna(subset="reason")


def derive_changes(diff: DataFrame, new_dump: DataFrame) -> DataFrame:
    """Return one `op` per supported `diff_names` row, with its row from the new dump, if any."""
    supported = diff.filter(_unsupported_reason().isNull())
    op = F.when(F.col("old_rows") == 0, "insert").otherwise("update").alias("op")
    upserts = skew_join(new_dump, supported.select("uni", op), ["uni"]).select(
        "op", *DUMP_COLUMNS
    )
    deletes = supported.filter("new_rows = 0").select(
        F.lit("delete").alias("op"), "uni"
    )
    return upserts.unionByName(deletes, allowMissingColumns=True)
