"""Decision list classifier (Yarowsky, 1994): label each row by its single most reliable feature.

Unlike naive Bayes, it is robust to correlated features, such as a name's tokens and its generic
term. Training is one aggregation and prediction is one join. The model is a table, so neither the
vocabulary nor the label set has to fit in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.functions.values import ColumnOrName
from toposift.operators.joins import broadcast_or_shuffle, skew_join
from toposift.sources.scratch import materialize

# A rule's reliability is the Wilson lower bound of its precision at this z-score.
WILSON_Z_SCORE = 2.5

MIN_EXAMPLES = 3

_DEFAULT_FEATURE = "anything"


def hash_feature(namespace: str, *values: ColumnOrName) -> Column:
    """Hash values together with their namespace. Null values also produce a feature."""
    return F.xxhash64(F.lit(namespace), *values)


def hash_array_features(
    namespace: str, items: Column, *context: ColumnOrName
) -> Column:
    """Hash each array element into a feature, treating a null array as empty."""
    return F.transform(
        F.coalesce(items, F.array()),
        lambda item: hash_feature(namespace, item, *context),
    )


def _explode_features(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per feature, adding a default feature so every input matches a rule."""
    features = F.array_union("clues", F.array(hash_feature(_DEFAULT_FEATURE)))
    return df.select(*keep_cols, F.explode(features).alias("clue"))


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = WILSON_Z_SCORE * F.sqrt(
        successes / trials * (trials - successes) + WILSON_Z_SCORE**2 / 4
    )
    return (successes + WILSON_Z_SCORE**2 / 2 - margin) / (trials + WILSON_Z_SCORE**2)


def learn_rules(
    examples: DataFrame, id_col: str, label_col: str, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Learn the most frequent label and its reliability for each feature in the `clues` array.

    Rows with the same `id_col` and label count as one example. Features with fewer than
    `min_examples` examples are dropped: their rules would rank too low to matter much, and most
    tokens are that rare. Set it to 1 to keep a rule for every feature.
    """
    occurrences = _explode_features(examples, id_col, label_col).distinct()
    rules = (
        occurrences.groupBy("clue", label_col)
        .count()
        .groupBy("clue")
        .agg(
            F.max(F.struct("count", label_col)).alias("best"),
            F.sum("count").alias("trials"),
        )
        .filter(
            (F.col("trials") >= min_examples)
            | (F.col("clue") == hash_feature(_DEFAULT_FEATURE))
        )
    )
    reliability = _wilson_lower_bound(F.col("best.count"), F.col("trials")).alias(
        "reliability"
    )
    top_label = F.col("best")[label_col].alias("label")
    return materialize(rules.select("clue", top_label, reliability), "rules")


def apply_rules(
    rules: DataFrame, df: DataFrame, keys: list[str], prediction_col: str
) -> DataFrame:
    """Group rows by `keys` and predict the label of the most reliable rule matching `clues`."""
    matched = skew_join(
        _explode_features(df, *keys), broadcast_or_shuffle(rules), ["clue"], "left"
    )
    best_rule = F.max(F.struct("reliability", "label"))
    return matched.groupBy(*keys).agg(best_rule["label"].alias(prediction_col))
