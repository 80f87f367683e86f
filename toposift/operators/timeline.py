"""Point-in-time views of the gazetteer, based on name effective and termination dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.functions.values import parse_date
from toposift.operators.joins import force_shuffle_join, skew_join
from toposift.operators.names import first_filled
from toposift.sources.scratch import materialize

# Number of bits needed to hold any day ordinal from year 1 through year 9999.
_DAY_BITS = 22


def _day_number(day: Column) -> Column:
    return F.unix_date(day) + date(1970, 1, 1).toordinal()


def _with_validity_period(candidates: DataFrame) -> DataFrame:
    """Add each name's validity period as day ordinals: `since` (inclusive), `until` (exclusive)."""
    since = _day_number(parse_date("efctv_dt"))
    until = _day_number(F.least(parse_date("term_dt_n"), parse_date("term_dt_f")))
    return candidates.withColumns(
        {
            "since": F.coalesce(since, F.lit(0)),
            "until": F.coalesce(until, F.lit(1 << _DAY_BITS)),
        }
    )


def divisions_as_of(candidates: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build a snapshot of the divisions for each date from the names valid on that date."""
    dated_names = _with_validity_period(candidates).withColumn(
        "as_of", F.explode(F.lit(sorted(set(dates))))
    )
    day = _day_number(F.col("as_of"))
    active_names = dated_names.filter((F.col("since") <= day) & (day < F.col("until")))
    columns = ("uni", "full_name", "desig_cd", "cc_ft")
    return active_names.groupBy("as_of", "ufi").agg(*map(first_filled, columns))


def _explode_scales(df: DataFrame) -> DataFrame:
    return df.withColumn("scale", F.explode(F.sequence(F.lit(0), F.lit(_DAY_BITS))))


def _split_into_dyadic_intervals(periods: DataFrame) -> DataFrame:
    """Split each period into aligned blocks of 2 ** `scale` days, at most two per scale."""
    block_ranges = _explode_scales(periods).withColumns(
        {
            "first": F.expr("shiftright(since + shiftleft(1, scale) - 1, scale)"),
            "end": F.expr("shiftright(until, scale)"),
        }
    )
    # Keep only unpaired boundary blocks; interior pairs are covered at a coarser scale.
    unpaired = F.expr(
        "array(IF(first % 2 = 1, first, NULL), IF(end % 2 = 1, end - 1, NULL))"
    )
    blocks = block_ranges.filter("first < end").withColumn("block", F.explode(unpaired))
    return blocks.dropna(subset="block")


def build_rename_timeline(candidates: DataFrame) -> DataFrame:
    """Match each terminated name to its feature's top-ranked name valid on the termination date.

    Joining every termination to every name of a feature would be quadratic. Instead, the best name
    is precomputed per dyadic interval, and each termination joins the few that contain its date.
    """
    names = candidates.dropna(subset="full_name")
    end_dates = names.select(
        "ufi",
        parse_date("term_dt_n").alias("ended_on"),
        F.col("full_name").alias("old_name"),
    )
    terminations = materialize(
        end_dates.dropna(subset="ended_on").distinct(), "endings"
    )

    block_keys = ["ufi", "scale", "block"]
    successor_candidates = skew_join(
        names, terminations.select("ufi").distinct(), ["ufi"], "left_semi"
    )
    best_per_block = (
        _split_into_dyadic_intervals(_with_validity_period(successor_candidates))
        .groupBy(*block_keys)
        .agg(F.min(F.struct("preference", "full_name")).alias("best"))
    )
    lookups = _explode_scales(
        terminations.withColumn("day", _day_number(F.col("ended_on")))
    ).withColumn("block", F.expr("shiftright(day, scale)"))
    return (
        skew_join(lookups, force_shuffle_join(best_per_block), block_keys, "left")
        .groupBy(*terminations.columns)
        .agg(F.min("best")["full_name"].alias("new_name"))
    )
