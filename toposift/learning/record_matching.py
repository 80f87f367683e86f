"""Link records to divisions by name, country and distance, with weights fit to verified matches.

A logistic regression scores record-division pairs. Divisions with the same spelling and country
features differ only in distance, so the nearest one represents its block. Each record therefore
has only a few candidate pairs, however common its name is.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toposift.functions import geo
from toposift.learning.evaluation import row_use, training_rows
from toposift.operators.geocoding import (
    ANY_COUNTRY,
    find_closest_keys,
    explode_country_scopes,
    get_distinct_name_keys,
    normalize_place_queries,
)
from toposift.operators.joins import broadcast_or_shuffle, skew_join
from toposift.operators.names import coalesce_best_name
from toposift.operators.nearest import find_k_nearest
from toposift.sources.scratch import materialize

# Default feature weights, used when there are no verified records to train on.
PRIOR_WEIGHTS = {
    "intercept": -5.0,
    "same_spelling": 5.0,
    "one_edit": 4.0,
    "more_edits": 3.0,
    "namesakes": -0.5,
    "same_country": 1.0,
    "other_country": -1.0,
    "both_placed": 4.0,
    "remoteness": -1.5,
}

# Distances are capped here: beyond this the position is wrong and extra distance adds no signal.
WRONG_POSITION_KM = 100

REGULARIZATION = 1e-4

# Wildcard name key that matches every division, used to find candidates by position alone.
_WILDCARD_NAME = ""
_BLOCKING_KEYS = ["scope", "key"]


def _record_blocks(records: DataFrame, names: DataFrame) -> DataFrame:
    """Assign records to closest-spelling and wildcard blocks, within their country and globally."""
    scoped = records.withColumn("scope", explode_country_scopes("scope"))
    queries = scoped.select("scope", "typed").dropna().distinct()
    name_index = names.select(explode_country_scopes().alias("scope"), "key")
    by_name = skew_join(
        scoped, find_closest_keys(queries, name_index), ["scope", "typed"]
    )
    by_position = scoped.filter(geo.has_valid_position()).withColumn(
        "key", F.lit(_WILDCARD_NAME)
    )
    return by_name.unionByName(by_position, allowMissingColumns=True).selectExpr(
        "record_id AS id", *_BLOCKING_KEYS, "edits", "latitude", "longitude"
    )


def _block_members(
    blocks: DataFrame, names: DataFrame, divisions: DataFrame
) -> DataFrame:
    """Return the divisions in blocks that contain a record, joining coordinates only for those."""
    name_index = names.select("ufi", explode_country_scopes().alias("scope"), "key")
    matched_names = skew_join(
        name_index,
        blocks.filter(F.col("key") != _WILDCARD_NAME),
        _BLOCKING_KEYS,
        "left_semi",
    )
    by_name = materialize(
        skew_join(matched_names, divisions.drop("cc_ft"), ["ufi"]), "members"
    )
    scopes = materialize(
        blocks.filter(F.col("key") == _WILDCARD_NAME)[_BLOCKING_KEYS].distinct(),
        "scopes",
    )
    scoped = divisions.withColumn("scope", explode_country_scopes()).drop("cc_ft")
    by_position = skew_join(scoped, broadcast_or_shuffle(scopes), ["scope"])
    return by_name.unionByName(by_position).withColumnRenamed("ufi", "id")


def _candidate_pairs(
    records: DataFrame, names: DataFrame, divisions: DataFrame
) -> DataFrame:
    """Return (`record_id`, `ufi`) pairs with edit distance `edits` and block size `namesakes`."""
    blocks = materialize(_record_blocks(records, names), "searches")
    members = _block_members(blocks, names, divisions)
    block_stats = members.groupBy(*_BLOCKING_KEYS).agg(
        F.count("*").alias("namesakes"),
        F.min("id").alias("first"),
        F.min(F.when(~geo.has_valid_position(), F.col("id"))).alias("first_unplaced"),
    )
    nearest = find_k_nearest(blocks, members, by=_BLOCKING_KEYS).withColumnRenamed(
        "probe", "id"
    )
    representatives = F.when(
        F.col("key") == _WILDCARD_NAME, F.array("target")
    ).otherwise(F.array(F.coalesce("target", "first"), "first_unplaced"))
    spelling_rank = F.when(F.col("edits").isNotNull(), F.struct("edits", "namesakes"))
    return (
        skew_join(blocks, block_stats, _BLOCKING_KEYS)
        .join(nearest, ["id", *_BLOCKING_KEYS], "left")
        .withColumn("ufi", F.explode(representatives))
        .groupBy(F.col("id").alias("record_id"), "ufi")
        .agg(F.min(spelling_rank).alias("spelling"))
        .select("record_id", "ufi", "spelling.*")
    )


def _add_match_features(
    candidate_pairs: DataFrame, records: DataFrame, divisions: DataFrame
) -> DataFrame:
    def with_position(df: DataFrame, prefix: str, *keep_cols: str) -> DataFrame:
        return df.select(
            *keep_cols,
            geo.has_valid_position().alias(f"{prefix}placed"),
            *geo.unit_vector(prefix),
        )

    pairs = skew_join(
        candidate_pairs, with_position(divisions, "division_", "ufi", "cc_ft"), ["ufi"]
    ).join(
        with_position(records, "record_", "record_id", "scope", "row_use", "label"),
        "record_id",
    )
    both_have_position = F.col("record_placed") & F.col("division_placed")
    distance_km = (
        geo.chord_to_metres(geo.chord_distance("record_", "division_")) / 1_000
    )
    features = {
        "intercept": F.lit(1),
        "same_spelling": F.col("edits") == 0,
        "one_edit": F.col("edits") == 1,
        "more_edits": F.col("edits") > 1,
        "namesakes": F.log("namesakes"),
        "same_country": F.col("scope") == F.col("cc_ft"),
        "other_country": (F.col("scope") != ANY_COUNTRY)
        & ~F.equal_null("scope", "cc_ft"),
        "both_placed": both_have_position,
        "remoteness": F.when(
            both_have_position, F.log1p(F.least(distance_km, F.lit(WRONG_POSITION_KM)))
        ),
    }
    feature_cols = [
        value.cast("double").alias(name) for name, value in features.items()
    ]
    features_df = pairs.select("record_id", "row_use", "label", "ufi", *feature_cols)
    return features_df.fillna(0.0, list(features))


def learn_weights(pairs: DataFrame) -> dict[str, float]:
    """Fit the feature weights on the candidate pairs of verified records."""
    feature_names = [name for name in PRIOR_WEIGHTS if name != "intercept"]
    examples = pairs.select(
        array_to_vector(F.array(*feature_names)).alias("features"),
        (F.col("ufi") == F.col("label")).cast("double").alias("is_match"),
    )
    if examples.select("is_match").distinct().count() < 2:
        return PRIOR_WEIGHTS
    model = LogisticRegression(
        labelCol="is_match", regParam=REGULARIZATION, tol=1e-4
    ).fit(examples)
    # Round for determinism: the last digits depend on task completion order and must not affect links.
    fitted = {
        "intercept": model.intercept,
        **dict(zip(feature_names, model.coefficients)),
    }
    return {name: round(float(weight), 3) for name, weight in fitted.items()}


def match_records(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each record's most likely division with a confidence `score` from 0 to 1.

    `label` is the record's `verified_ufi` if that refers to a division. Only labels in the
    training split are used to fit the model.
    """
    divisions = materialize(
        coalesce_best_name(candidates).select("ufi", "cc_ft", "latitude", "longitude"),
        "divisions",
    )
    labels = divisions.selectExpr("ufi AS verified_ufi", "ufi AS label")
    queries = normalize_place_queries(records, "latitude", "longitude", "verified_ufi")
    labelled = skew_join(queries, labels, ["verified_ufi"], "left")
    queries = materialize(
        labelled.select("*", row_use("label", "record_id")), "records"
    )

    countries = divisions.select("ufi", "cc_ft")
    names = materialize(
        skew_join(get_distinct_name_keys(candidates), countries, ["ufi"]), "spellings"
    )
    candidate_pairs = _candidate_pairs(queries, names, divisions)
    pairs = materialize(
        _add_match_features(candidate_pairs, queries, divisions), "pairs"
    )
    weights = learn_weights(training_rows(pairs))
    log_odds = sum(F.col(name) * weight for name, weight in weights.items())

    # Normalize the score so that a record with several likely candidates gets lower confidence.
    links = (
        pairs.withColumn("likelihood", 1 / (1 + F.exp(-log_odds)))
        .groupBy("record_id")
        .agg(
            F.min(F.struct(-F.col("likelihood"), "ufi"))["ufi"].alias("predicted_ufi"),
            (F.max("likelihood") / F.greatest(F.sum("likelihood"), F.lit(1.0))).alias(
                "score"
            ),
        )
    )
    return queries.join(links, "record_id", "left").select(
        "record_id", "row_use", "label", "predicted_ufi", "score"
    )
