"""Master table counts by country and administrative level.

Only countries in the lookup table have a name in the master, so the per-country tables are
bounded by the size of that lookup, regardless of the size of the master.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from toposift.operators.ranking import rank_small_table, top_n
from toposift.schemas import LEVELS

TOP_COUNTRIES = 30

_COUNTRY_COLUMNS = ("country_code", "country_name")
_LEVEL_COLUMN = "administrative_level"


def level_counts(master: DataFrame) -> DataFrame:
    """Count features and master rows per level, ranked both by feature count and by label."""
    counts = master.groupBy(_LEVEL_COLUMN).agg(
        F.count_distinct("unique_feature_id").alias("features"),
        F.count("*").alias("master_rows"),
    )
    ranked = rank_small_table(counts, [F.desc("features"), _LEVEL_COLUMN], "count_no")
    return rank_small_table(ranked, [_LEVEL_COLUMN], "label_no").select(
        *counts.columns, "count_no", "label_no"
    )


def division_stats(master: DataFrame) -> DataFrame:
    counts = master.groupBy("country_code", _LEVEL_COLUMN).count()
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("total_divisions"),
        F.count_distinct("country_code").alias("countries"),
        F.count_distinct(_LEVEL_COLUMN).alias("levels"),
    )


def country_level_counts(master: DataFrame) -> DataFrame:
    """Count master rows per country and level, excluding null country codes, names and levels."""
    complete_rows = master.dropna(subset=[*_COUNTRY_COLUMNS, _LEVEL_COLUMN])
    return complete_rows.groupBy(*_COUNTRY_COLUMNS, _LEVEL_COLUMN).agg(
        F.count("*").alias("divisions")
    )


def order_by_total_desc() -> list[Column]:
    return [F.desc("total"), *map(F.asc, _COUNTRY_COLUMNS)]


def _cross_tabulate(counts: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    sums = [
        F.sum(F.when(condition, F.col("divisions")).otherwise(0)).alias(label)
        for label, condition in conditions.items()
    ]
    return counts.groupBy(*_COUNTRY_COLUMNS).agg(
        *sums, F.sum("divisions").alias("total")
    )


def collect_levels(per_level: DataFrame) -> list[Row]:
    """Collect and sort a table with one row per level. Raise if it exceeds the pivot limit."""
    max_levels = int(per_level.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = per_level.take(max_levels + 1)
    if len(rows) > max_levels:
        raise ValueError(
            f"the master has over {max_levels} levels; raise spark.sql.pivotMaxValues"
        )
    return sorted(rows)


def _collect_distinct_levels(counts: DataFrame) -> list[str]:
    return [
        level for (level,) in collect_levels(counts.select(_LEVEL_COLUMN).distinct())
    ]


def pivot_country_levels(
    counts: DataFrame, levels: Sequence[str] | None = None
) -> DataFrame:
    """Pivot `country_level_counts` into one column per level plus a total, largest total first.

    Passing `levels` avoids the job that collects them. Spark column names are case-insensitive,
    so a level that differs from an earlier one only in case gets a numeric suffix.
    """
    conditions, seen = {}, Counter()
    for level in _collect_distinct_levels(counts) if levels is None else levels:
        seen[level.lower()] += 1
        occurrence = seen[level.lower()]
        conditions[level if occurrence == 1 else f"{level} #{occurrence}"] = (
            F.col(_LEVEL_COLUMN) == level
        )
    return _cross_tabulate(counts, conditions).orderBy(*order_by_total_desc())


def _pivot_standard_levels(counts: DataFrame) -> DataFrame:
    conditions = {level.lower(): F.col(_LEVEL_COLUMN) == level for level in LEVELS}
    conditions["other_levels"] = ~F.col(_LEVEL_COLUMN).isin(*LEVELS)
    return _cross_tabulate(counts, conditions)


def country_summary(counts: DataFrame) -> DataFrame:
    """Return a ranked pivot with a fixed schema: the five standard levels plus `other_levels`."""
    return rank_small_table(_pivot_standard_levels(counts), order_by_total_desc())


def top_countries(counts: DataFrame, n: int = TOP_COUNTRIES) -> DataFrame:
    return top_n(_pivot_standard_levels(counts), order_by_total_desc(), n)
