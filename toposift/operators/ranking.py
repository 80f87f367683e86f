"""Row numbering and ranking that never sends a whole table or a skewed group to a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from toposift.functions.values import ColumnOrName, null_as_zero
from toposift.operators.joins import skew_join
from toposift.sources.scratch import materialize

# Groups whose row count exceeds this session setting are split into slices.
HOT_GROUP_SETTING = "spark.toposift.hotGroupRows"
HOT_GROUP_ROWS = 25_000

# Only the largest groups are split, which bounds the list of hot keys. Any other group then
# holds at most 1 / MAX_HOT_GROUPS of the rows, and gets the same result from a plain window.
MAX_HOT_GROUPS = 50_000

# `monotonically_increasing_id` stores the row index within a partition in its low bits.
_ROW_BITS = 33

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

SortOrder = Sequence[ColumnOrName]


def rank_small_table(
    df: DataFrame, order: SortOrder, name: str = "rank_no"
) -> DataFrame:
    """Add row numbers to a table known to be small, such as one row per listed country or level."""
    return df.select(F.row_number().over(Window.orderBy(*order)).alias(name), "*")


def top_n(df: DataFrame, order: SortOrder, n: int, name: str = "rank_no") -> DataFrame:
    """Return the top `n` rows, numbered from 1. Each task emits only its local top `n`."""
    return rank_small_table(df.orderBy(*order).limit(n), order, name)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, name: str = "rank_no"
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a hot group shuffles `n` rows per task.
    This optimization only applies to a small `n`; otherwise, hot groups are numbered in slices.
    """
    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        numbered = Groups.of(df, *keys).number(df, order, name).filter(F.col(name) <= n)
        return numbered.select(*df.columns, F.col(name).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(F.col(name) <= n)


def number_rows(df: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Number a table of any size from 1, using a range-partitioned sort and partition offsets."""
    return number_rows_unsorted(df.orderBy(*order), name)


def number_rows_unsorted(df: DataFrame, name: str) -> DataFrame:
    """Materialize rows and number them from 1 in their current order, without gaps or a shuffle."""
    with_ids = materialize(df.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return with_ids.withColumn(name, partition_offset + F.col(name) % (1 << _ROW_BITS))


def _earlier(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class Groups:
    """Skew-tolerant running aggregates over the groups of a table.

    Regular groups use a plain window. A hot group is range-partitioned into slices that are
    windowed separately, and each slice is combined with the aggregate of the preceding slices.
    The sort order must be unique within each group.
    """

    keys: tuple[str, ...]
    hot_keys: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "Groups":
        """Detect the hot groups of `df` with a single pre-aggregated count."""
        spark = df.sparkSession
        threshold = int(spark.conf.get(HOT_GROUP_SETTING, str(HOT_GROUP_ROWS)))
        oversized = df.groupBy(*keys).count().filter(F.col("count") > threshold)
        hot_keys = (
            oversized.orderBy(F.desc("count"))
            .limit(MAX_HOT_GROUPS)
            .select(*keys)
            .toArrow()
        )
        return cls(
            keys,
            F.broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None,
        )

    def number(
        self,
        df: DataFrame,
        order: SortOrder,
        name: str,
        condition: Column | None = None,
    ) -> DataFrame:
        """Number the rows matching `condition` from 1 within each group; other rows get null."""
        increment = F.lit(1) if condition is None else F.when(condition, 1)
        df = self._running(df, order, name, increment, F.sum, _null_safe_add)
        return df.withColumn(name, (null_as_zero(name) + increment).cast("bigint"))

    def least_so_far(
        self, df: DataFrame, order: SortOrder, name: str, value: Column
    ) -> DataFrame:
        """Add the running minimum over the preceding rows of each group; null on its first row."""
        return self._running(df, order, name, value, F.min, F.least)

    def _running(
        self,
        df: DataFrame,
        order: SortOrder,
        name: str,
        value: Column,
        aggregate: Callable[[ColumnOrName], Column],
        combine: Callable[[ColumnOrName, ColumnOrName], Column],
    ) -> DataFrame:
        keys = list(self.keys)
        group_agg = aggregate(value).over(_earlier(keys, order))
        if self.hot_keys is None:
            return df.withColumn(name, group_agg)
        regular_rows = df.join(self.hot_keys, keys, "left_anti").withColumn(
            name, group_agg
        )

        # Range boundaries are resampled on every evaluation, so materialize the slices once.
        hot_rows = df.join(self.hot_keys, keys, "left_semi").repartitionByRange(
            *keys, *order
        )
        sliced = materialize(
            hot_rows.withColumn("_slice", F.spark_partition_id()), "slices"
        )
        slice_keys = [*keys, "_slice"]
        slice_totals = sliced.groupBy(*slice_keys).agg(aggregate(value).alias("_total"))
        # Safe to broadcast: at most one row per hot group plus one per partition.
        preceding_totals = slice_totals.select(
            *slice_keys,
            aggregate("_total").over(_earlier(keys, ["_slice"])).alias("_carried"),
        )
        slice_agg = aggregate(value).over(_earlier(slice_keys, order))
        hot_rows = sliced.join(F.broadcast(preceding_totals), slice_keys).withColumn(
            name, combine(slice_agg, "_carried")
        )
        return regular_rows.unionByName(hot_rows.drop("_slice", "_carried"))


def _null_safe_add(one: ColumnOrName, other: ColumnOrName) -> Column:
    return null_as_zero(one) + null_as_zero(other)


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value: str, row_id: str
) -> DataFrame:
    """Return the exact `median` and the `size` of each group.

    Sorts the values, whereas Spark's built-in median holds a whole group in one task's memory.
    """
    sizes = df.groupBy(*keys).agg(F.count("*").alias("size"))
    values = df.select(*keys, value, row_id)
    numbered = Groups.of(values, *keys).number(values, [value, row_id], "position")
    is_middle_row = (F.col("position") * 2 - F.col("size")).between(0, 2)
    middle_rows = skew_join(numbered, sizes, keys).filter(is_middle_row)
    return middle_rows.groupBy(*keys, "size").agg(F.avg(value).alias("median"))
