"""Predict values missing from a dump: languages, administrative levels and first-order codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.functions.geo import has_valid_position
from toposift.functions.rules import is_general_code
from toposift.functions.text import grams, tokenize_key, name_key
from toposift.learning.decision_list import (
    apply_rules,
    hash_feature,
    hash_array_features,
    learn_rules,
)
from toposift.learning.evaluation import row_use, training_rows
from toposift.operators.joins import broadcast_if_small, skew_join
from toposift.operators.names import coalesce_best_name
from toposift.operators.nearest import find_k_nearest
from toposift.schemas import LEVELS, ORDERED_LEVELS, SUBDIVISION_CODE
from toposift.sources.scratch import materialize

VOTING_NEIGHBOURS = 5

# Added to each distance so that a neighbour at zero distance does not dominate the vote.
VOTE_SMOOTHING_M = 1_000


def _name_features() -> Column:
    """Hash a name's country, tokens and generic term, also crossing the last two with country."""
    tokens = tokenize_key("key")
    return F.concat(
        F.array(
            hash_feature("country", "cc_ft"),
            hash_feature("local term", "generic", "cc_ft"),
        ),
        F.array(hash_feature("term", "generic")),
        hash_array_features("word", tokens),
        hash_array_features("local word", tokens, "cc_ft"),
    )


def predict_languages(names: DataFrame) -> DataFrame:
    """Predict the language of every name from its text, generic term, script and country."""
    non_ascii_chars = grams(F.lower("full_name"), 1, r"[^\x00-\x7f]")
    features = F.concat(
        _name_features(),
        F.array(
            hash_feature("script", "script_cd"),
            hash_feature("local script", "script_cd", "cc_ft"),
        ),
        hash_array_features("letter", non_ascii_chars),
        hash_array_features("local letter", non_ascii_chars, "cc_ft"),
    )
    keyed_names = names.dropna(subset=["ufi", "full_name"]).withColumn(
        "key", name_key("full_name")
    )
    features_df = materialize(
        keyed_names.select(
            "line_no",
            "ufi",
            row_use("lang_cd", "ufi"),
            "lang_cd",
            features.alias("clues"),
        ),
        "clues",
    )
    rules = learn_rules(training_rows(features_df), "ufi", "lang_cd")
    return apply_rules(
        rules, features_df, ["line_no", "row_use", "lang_cd"], "predicted_lang"
    )


def predict_levels(candidates: DataFrame) -> DataFrame:
    """Predict each division's administrative level from its country, names and generic terms."""
    level = F.when(F.col("desig_cd").isin(*ORDERED_LEVELS), F.col("desig_cd"))
    divisions = (
        coalesce_best_name(candidates)
        .filter(F.col("desig_cd").isin(*LEVELS))
        .withColumn("order", level)
        .select("ufi", row_use("order", "ufi"), "desig_cd", "cc_ft")
    )
    names = candidates.select("ufi", "generic", name_key("full_name").alias("key"))
    key_cols = ["ufi", "row_use", "desig_cd"]
    features_df = materialize(
        skew_join(names, divisions, ["ufi"]).select(
            *key_cols, _name_features().alias("clues")
        ),
        "clues",
    )
    rules = learn_rules(training_rows(features_df), "ufi", "desig_cd")
    return apply_rules(rules, features_df, key_cols, "predicted_level")


def predict_first_order_codes(
    divisions: DataFrame, codes: DataFrame, k: int = VOTING_NEIGHBOURS
) -> DataFrame:
    """Predict first-order codes for divisions with valid coordinates by k-nearest-neighbour vote.

    A division is labelled if it has a specific (non-general) code that `codes` lists for its
    country. Votes are weighted by inverse distance.
    """
    valid_codes = (
        codes.filter(~is_general_code(SUBDIVISION_CODE))
        .selectExpr("country_code AS cc_ft", f"{SUBDIVISION_CODE} AS adm1")
        .distinct()
        .withColumn("label", F.col("adm1"))
    )
    labelled = (
        divisions.dropna(subset="cc_ft")
        .filter(has_valid_position())
        .join(broadcast_if_small(valid_codes), ["cc_ft", "adm1"], "left")
        .select(
            "ufi", "cc_ft", row_use("label", "ufi"), "label", "latitude", "longitude"
        )
    )
    points = materialize(labelled.withColumnRenamed("ufi", "id"), "divisions")
    train_df = training_rows(points)
    neighbour_labels = train_df.selectExpr("id AS target", "label AS code")
    predictions = (
        skew_join(
            find_k_nearest(points, train_df, k, by=["cc_ft"]),
            neighbour_labels,
            ["target"],
        )
        .groupBy("probe", "code")
        .agg(
            F.sum(F.floor(1e12 / (F.col("distance_m") + VOTE_SMOOTHING_M))).alias(
                "votes"
            )
        )
        .groupBy(F.col("probe").alias("id"))
        .agg(F.max(F.struct("votes", "code"))["code"].alias("predicted_code"))
    )
    return points.join(predictions, "id", "left").select(
        F.col("id").alias("ufi"), "cc_ft", "row_use", "label", "predicted_code"
    )
