"""Build the version history (SCD Type 2) of every division from the dump and the full change feed.

Each name has a validity period, and a division can change only at a change point: the start or end
of one of those periods. For a feature with few names, every name is checked against every change
point within a single row. That would be quadratic for a skewed, heavily edited feature, so those
use a segment tree: change points are numbered, each period is split into aligned segments of
power-of-two length, and a change point reads only the best names of the few segments containing it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.functions.values import null_as_false
from toposift.operators.changes import (
    as_names,
    is_valid_change,
    rows_from_changes,
    rows_from_dump,
)
from toposift.operators.joins import broadcast_if_small, skew_join, spread
from toposift.operators.names import select_usable_names
from toposift.operators.ranking import Groups
from toposift.sources.scratch import materialize

TRACKED_COLUMNS = (
    "uni",
    "full_name",
    "desig_cd",
    "cc_ft",
    "adm1",
    "latitude",
    "longitude",
)

# A feature with more candidates than this across its whole history is treated as skewed.
ORDINARY_NAMES = 32

_PERIOD_COLUMNS = ("valid_from", "valid_to")


def _preferred_value_aggs() -> list[Column]:
    """Return aggregates that pick the best (preference, value) struct of each tracked column."""
    return [F.min(name).alias(name) for name in TRACKED_COLUMNS]


def _build_name_history(stored_names: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each name row with its validity period; null bounds are open."""
    latest_edit = F.max_by(F.struct(*changes.columns), "change_id").alias("edit")
    edits = (
        changes.filter(is_valid_change()).groupBy("uni", "changed_at").agg(latest_edit)
    )
    edits = materialize(
        edits.select("edit.*", F.col("changed_at").alias("valid_from")), "changes"
    )
    first_edits = edits.groupBy("uni").agg(F.min("valid_from").alias("valid_to"))
    initial_rows = skew_join(rows_from_dump(stored_names), first_edits, ["uni"], "left")
    edit_periods = Groups.of(edits, "uni").least_so_far(
        edits, [F.desc("valid_from")], "valid_to", F.col("valid_from")
    )
    return initial_rows.unionByName(
        rows_from_changes(edit_periods, *_PERIOD_COLUMNS), allowMissingColumns=True
    )


def _ranked_value(preference: Column, value: Column) -> Column:
    return F.when(
        value.isNotNull(),
        F.struct(preference.alias("preference"), value.alias("value")),
    )


def _build_unskewed_versions(candidates: DataFrame) -> DataFrame:
    """Build versions for features with few candidates, using a single shuffle."""

    def get_active_rows(instant: Column) -> Column:
        def is_active(row: Column) -> Column:
            has_started = row["valid_from"].isNull() | (row["valid_from"] <= instant)
            return has_started & ~null_as_false(row["valid_to"] <= instant)

        return F.filter("rows", is_active)

    def build_state(rows: Column) -> Column:
        def get_best_value(name: str) -> Column:
            ranked_values = F.transform(
                rows, lambda row: _ranked_value(row["preference"], row[name])
            )
            return F.array_min(ranked_values)["value"].alias(name)

        return F.when(F.size(rows) > 0, F.struct(*map(get_best_value, TRACKED_COLUMNS)))

    def is_transition(step: Column, index: Column) -> Column:
        return ~step["state"].eqNullSafe(F.get("state", index - 1))

    def build_version(transition: Column, index: Column) -> Column:
        period = transition["instant"], F.get("turns", index + 1)["instant"]
        bounds = [bound.alias(name) for bound, name in zip(period, _PERIOD_COLUMNS)]
        return F.when(
            transition["state"].isNotNull(),
            F.struct(*bounds, transition["state"].alias("state")),
        )

    row = F.struct("preference", *TRACKED_COLUMNS, *_PERIOD_COLUMNS)
    change_points = F.concat(F.array(F.lit(None)), "rows.valid_from", "rows.valid_to")
    return (
        spread(candidates, "ufi")
        .groupBy("ufi")
        .agg(F.collect_list(row).alias("rows"))
        .withColumn("instant", F.sort_array(F.array_distinct(change_points)))
        .withColumn(
            "state", F.transform(F.transform("instant", get_active_rows), build_state)
        )
        .withColumn("turns", F.filter(F.arrays_zip("instant", "state"), is_transition))
        .select(
            "ufi", F.posexplode(F.array_compact(F.transform("turns", build_version)))
        )
        .selectExpr(
            "ufi",
            "pos + 1 AS version_no",
            "col.valid_from",
            "col.valid_to",
            "col.state.*",
        )
    )


def _aggregate_periods(candidates: DataFrame) -> DataFrame:
    """Return the best-ranked value of each tracked column per feature and validity period."""
    ranked_values = {
        name: _ranked_value(F.col("preference"), F.col(name))
        for name in TRACKED_COLUMNS
    }
    return (
        candidates.withColumns(ranked_values)
        .groupBy("ufi", *_PERIOD_COLUMNS)
        .agg(*_preferred_value_aggs())
    )


def _number_change_points(periods: DataFrame) -> DataFrame:
    """Number each feature's change points as `step`; 1 is the initial state (null `instant`)."""
    bounds = F.explode(F.array(F.lit(None), *_PERIOD_COLUMNS)).alias("instant")
    change_points = materialize(periods.select("ufi", bounds).distinct(), "instants")
    return Groups.of(change_points, "ufi").number(change_points, ["instant"], "step")


def _aggregate_segments(periods: DataFrame, change_points: DataFrame) -> DataFrame:
    """Split periods into segments of 2 ** `level` steps and keep each segment's best values."""
    for bound, step in zip(_PERIOD_COLUMNS, ("first", "beyond")):
        numbered = change_points.select(
            "ufi", F.col("instant").alias(bound), F.col("step").alias(step)
        )
        periods = skew_join(periods, numbered, ["ufi", bound], "left")
    end_steps = change_points.groupBy("ufi").agg((F.max("step") + 1).alias("end"))
    step_ranges = skew_join(periods, end_steps, ["ufi"]).withColumns(
        {"first": F.coalesce("first", F.lit(1)), "beyond": F.coalesce("beyond", "end")}
    )
    low = F.expr("shiftright(first - 1, level) + 1")
    high = F.expr("shiftright(beyond, level) - 1")
    # Of the segments fully inside a period, only the first and last can lack a sibling.
    unpaired = F.array_compact(
        F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 0, high))
    )
    segments = step_ranges.withColumn("level", _explode_levels("beyond")).filter(
        low <= high
    )
    segments = segments.withColumn("stretch", F.explode(unpaired))
    return segments.groupBy("ufi", "level", "stretch").agg(*_preferred_value_aggs())


def _explode_levels(step_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(step_col)) - 1))


def _compute_states(periods: DataFrame, change_points: DataFrame) -> DataFrame:
    """Compute each feature's state at every change point; null if no candidate is active."""
    point_segments = change_points.withColumn("level", _explode_levels("step"))
    point_segments = point_segments.withColumn(
        "stretch", F.expr("shiftright(step, level)")
    )
    segment_values = _aggregate_segments(periods, change_points)
    joined = skew_join(
        point_segments, segment_values, ["ufi", "level", "stretch"], "left"
    )
    division = F.struct(*[F.col(name)["value"].alias(name) for name in TRACKED_COLUMNS])
    state = F.when(F.isnotnull("desig_cd"), division).alias("state")
    return (
        joined.groupBy(*change_points.columns)
        .agg(*_preferred_value_aggs())
        .select(*change_points.columns, state)
    )


def _build_skewed_versions(candidates: DataFrame) -> DataFrame:
    """Build versions for features with any number of candidates and change points."""
    periods = materialize(_aggregate_periods(candidates), "periods")
    states = materialize(
        _compute_states(periods, _number_change_points(periods)), "states"
    )
    prev_states = states.select(
        "ufi", (F.col("step") + 1).alias("step"), F.col("state").alias("before")
    )
    transitions = states.join(prev_states, ["ufi", "step"], "left").filter(
        "NOT state <=> before"
    )

    groups = Groups.of(states, "ufi")
    has_state = F.isnotnull("state")
    transitions = groups.number(transitions, ["step"], "version_no", has_state)
    transitions = groups.least_so_far(
        transitions, [F.desc("step")], "valid_to", F.col("instant")
    )
    period = F.col("instant").alias("valid_from"), "valid_to"
    return transitions.filter(has_state).select(
        "ufi", F.col("version_no").cast("int"), *period, "state.*"
    )


def build_division_history(stored_names: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per division and contiguous period with unchanged `TRACKED_COLUMNS`.

    Edits take effect at their event time, and those with the same timestamp apply together.
    `valid_from` is inclusive and null for the dump's initial state. `valid_to` is exclusive and
    null for the current version. `version_no` numbers each feature's versions from 1.
    """
    candidates = select_usable_names(
        as_names(_build_name_history(stored_names, changes), *_PERIOD_COLUMNS)
    )
    candidates = materialize(
        candidates[["ufi", "preference", *TRACKED_COLUMNS, *_PERIOD_COLUMNS]], "names"
    )
    hot_keys = candidates.groupBy("ufi").count().filter(F.col("count") > ORDINARY_NAMES)
    hot_keys = materialize(hot_keys.select("ufi"), "features")
    if hot_keys.isEmpty():
        return _build_unskewed_versions(candidates)
    unskewed, skewed = (
        skew_join(candidates, broadcast_if_small(hot_keys), ["ufi"], how)
        for how in ("left_anti", "left_semi")
    )
    return _build_unskewed_versions(unskewed).unionByName(
        _build_skewed_versions(skewed)
    )
