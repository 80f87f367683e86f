"""Romanize non-Latin names with a model trained on features that also have a Latin name.

Expectation maximization (EM) learns each symbol's reading, i.e. the Latin letters it maps to. Each
iteration aligns name pairs within their partitions, then aggregates the expected reading counts.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.functions.text import normalize_nfd, name_key
from toposift.learning import alignment
from toposift.learning.evaluation import row_use, training_rows
from toposift.operators.joins import skew_join, spread, with_group_size
from toposift.operators.ranking import top_n_per_group
from toposift.operators.variants import deduplicate_names
from toposift.sources.scratch import materialize

EM_ITERATIONS = 4
READINGS_PER_SYMBOL = 20

_READINGS_SCHEMA = pa.schema(
    {"symbol": pa.string(), "letters": pa.string(), "probability": pa.float64()}
)

_NON_LATIN_LETTER_PATTERN = r"[\p{L}&&[^\p{IsLatin}\p{IsCommon}]]"

# A symbol is a character plus an optional breve or kana voicing mark, which changes its sound.
_SYMBOL_PATTERN = r"(?s).[\u0306\u3099\u309a]?"
_OTHER_ACCENTS_PATTERN = r"[\u0300-\u036f&&[^\u0306]]"

# Pickle the alignment module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(alignment)


def _extract_symbols(name_col: str) -> Column:
    unaccented = F.regexp_replace(
        F.lower(normalize_nfd(name_col)), _OTHER_ACCENTS_PATTERN, ""
    )
    normalized = F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{M}\p{Nd}]+", " "))
    return F.regexp_extract_all(normalized, F.lit(_SYMBOL_PATTERN), 0)


def _run_em_step(
    pairs: DataFrame, model: pa.Table, readings_per_symbol: int, drift: int
) -> pa.Table:
    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from alignment.expected_reading_counts(batch, model, drift)

    expected_counts = (
        pairs.mapInArrow(
            align_partition, "symbol string, letters string, expected double"
        )
        .groupBy("symbol", "letters")
        .agg(F.sum("expected").cast("float").alias("expected"))
        .where(F.col("expected") > 0)
    )
    top_readings = top_n_per_group(
        expected_counts,
        ["symbol"],
        [F.desc("expected"), "letters"],
        readings_per_symbol,
    )
    readings = top_readings.toArrow().to_pandas()
    symbol_totals = readings.groupby("symbol")["expected"].transform("sum")
    readings["probability"] = readings["expected"].astype(float) / symbol_totals
    return pa.Table.from_pandas(readings, _READINGS_SCHEMA, preserve_index=False)


def learn_readings(
    pairs: DataFrame,
    iterations: int = EM_ITERATIONS,
    readings_per_symbol: int = READINGS_PER_SYMBOL,
    drift: int = alignment.DRIFT,
) -> DataFrame:
    """Learn the most likely `letters` for each `symbol` from `symbols`, `latin_key` and `weight`.

    Every iteration uses all pairs. Between iterations the model is pruned to the top
    `readings_per_symbol` readings per symbol, so the size sent to tasks is bounded by the number
    of distinct symbols, not the number of names. Pruned readings can be relearned later.
    """
    aggregated = pairs.groupBy("symbols", "latin_key").agg(
        F.sum("weight").alias("weight")
    )
    pairs = materialize(spread(aggregated, "symbols", "latin_key"), "pairs")
    model = _READINGS_SCHEMA.empty_table()
    for top_n in [readings_per_symbol] * (iterations - 1) + [1]:
        model = _run_em_step(pairs, model, top_n, drift)
    return pairs.sparkSession.createDataFrame(model.select(["symbol", "letters"]))


def romanize(candidates: DataFrame) -> DataFrame:
    """Return every non-Latin name with a `romanized` key that is searchable like any name key.

    `latin_key`, the key of the feature's preferred Latin name, is the training label. Symbols not
    seen in training are left unchanged and counted in `unknown_symbols`.
    """
    names = materialize(
        deduplicate_names(candidates).dropna(subset="full_name"), "names"
    )
    is_non_latin = F.col("full_name").rlike(_NON_LATIN_LETTER_PATTERN)
    latin_names = (
        names.where(~is_non_latin)
        .groupBy("ufi")
        .agg(F.min_by("full_name", "preference").alias("latin_name"))
    )
    non_latin_names = skew_join(
        names.where(is_non_latin), latin_names, ["ufi"], "left"
    ).select(
        "ufi",
        "full_name",
        "preference",
        _extract_symbols("full_name").alias("symbols"),
        name_key("latin_name").alias("latin_key"),
    )
    non_latin_names = materialize(
        non_latin_names.select("*", row_use("latin_key", "ufi")), "names"
    )
    # Weights sum to 1 per feature so that a feature with many names does not dominate training.
    pairs = with_group_size(training_rows(non_latin_names), ["ufi"], "names")
    readings = learn_readings(pairs.withColumn("weight", 1 / F.col("names")))

    # `preference` ends with the line number, so it uniquely identifies a name after the explode.
    join_keys = ["ufi", "preference"]
    exploded = non_latin_names.select(
        *join_keys, F.posexplode("symbols").alias("position", "symbol")
    )
    passthrough = F.when(
        F.col("symbol").rlike(r"\A[\p{IsLatin}0-9 ]\z"), F.col("symbol")
    )
    output_letters = F.coalesce("letters", "symbol").alias("letters")
    ordered_letters = F.sort_array(
        F.collect_list(F.struct("position", output_letters))
    )["letters"]
    romanized = (
        skew_join(exploded, readings, ["symbol"], "left")
        .withColumn("letters", F.coalesce(passthrough, "letters"))
        .groupBy(*join_keys)
        .agg(
            F.array_join(ordered_letters, "").alias("romanized"),
            F.count_if(F.isnull("letters")).alias("unknown_symbols"),
        )
    )
    return non_latin_names.join(romanized, join_keys).select(
        "ufi",
        "full_name",
        "row_use",
        "latin_key",
        name_key("romanized").alias("romanized"),
        "unknown_symbols",
    )
