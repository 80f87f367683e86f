"""Build search tables: an inverted word index, an autocomplete index and stop words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toposift.functions.text import tokenize_key, name_key
from toposift.operators.joins import skew_join, with_group_size
from toposift.operators.ranking import top_n_per_group
from toposift.sources.scratch import materialize

MAX_SUGGESTIONS = 5
MAX_PREFIX_LENGTH = 6
MIN_WORD_FREQUENCY = 0.01


def build_word_index(candidates: DataFrame) -> DataFrame:
    """Build an inverted index from name words to divisions, with each word's division count."""
    keys = candidates.select("ufi", name_key("full_name").alias("key"))
    words = keys.select(F.explode(tokenize_key("key")).alias("word"), "ufi")
    postings = words.groupBy("word", "ufi").agg(F.count("*").alias("name_rows"))
    return with_group_size(materialize(postings, "words"), ["word"], "word_divisions")


def build_autocomplete_index(
    divisions: DataFrame,
    n: int = MAX_SUGGESTIONS,
    max_prefix_length: int = MAX_PREFIX_LENGTH,
) -> DataFrame:
    """Return the top `n` suggestions and the match count for each country and name prefix."""
    keyed = divisions.dropna(subset="cc_ft").select(
        "cc_ft", "desig_cd", "ufi", "full_name", name_key("full_name").alias("key")
    )
    lengths = F.sequence(F.lit(1), F.least(F.length("key"), F.lit(max_prefix_length)))
    prefixes = (
        materialize(keyed.dropna(subset="key"), "divisions")
        .withColumn("typed_length", F.explode(lengths))
        .withColumn("typed_text", F.left("key", "typed_length"))
    )
    group_keys = ["cc_ft", "typed_text"]
    suggestions = top_n_per_group(prefixes, group_keys, ["desig_cd", "key", "ufi"], n)
    totals = prefixes.groupBy(*group_keys).agg(F.count("*").alias("matches"))
    return suggestions.join(totals, group_keys).select(
        *group_keys, "rank_no", "ufi", "full_name", "matches"
    )


def find_frequent_words(
    names: DataFrame, min_frequency: float = MIN_WORD_FREQUENCY
) -> DataFrame:
    """Return exact counts of words in at least a `min_frequency` fraction of a language's names."""
    keys = names.dropna(subset="lang_cd").select(
        "lang_cd", name_key("full_name").alias("key")
    )
    # Append a null sentinel word to every name to get per-language totals in the same pass.
    words = F.explode(F.array_append(tokenize_key("key"), F.lit(None).cast("string")))
    counts = (
        keys.dropna(subset="key")
        .select("lang_cd", words.alias("word"))
        .groupBy("lang_cd", "word")
        .agg(F.count("*").alias("name_rows"))
    )
    counts = materialize(counts, "words")
    totals = counts.filter(F.isnull("word")).select(
        "lang_cd", F.col("name_rows").alias("language_rows")
    )
    return (
        skew_join(counts.dropna(subset="word"), totals, ["lang_cd"])
        .filter(F.col("name_rows") / F.col("language_rows") >= min_frequency)
        .select("lang_cd", "word", "language_rows", "name_rows")
    )
