"""Test model accuracy on holdout rows and check that holdout labels do not leak into training."""

import tracemalloc
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_dump,
    make_df,
    name,
    sample_data_dir,
    collect_tuples,
)
from toposift.learning import attributes
from toposift.learning.alignment import expected_reading_counts
from toposift.learning.evaluation import holdout_accuracy, training_rows
from toposift.learning.record_matching import match_records
from toposift.learning.romanization import romanize
from toposift.operators.geocoding import geocode
from toposift.operators.names import select_candidates
from toposift.queries.inputs import QueryInputs
from toposift.schemas import ORDERED_LEVELS
from toposift.sources.scratch import materialize


@pytest.fixture(scope="module")
def data(spark):
    return QueryInputs(spark, sample_data_dir("sf0.01"))


def majority_baseline_accuracy(df, label_col: str, group_col: str) -> float:
    majority_labels = (
        training_rows(df).groupBy(group_col).agg(F.mode(label_col).alias("guess"))
    )
    return holdout_accuracy(
        df.join(majority_labels, group_col, "left"), label_col, "guess"
    )[1]


def replace_hidden_labels(
    df, column: str, value, condition=None, split_id: str = "ufi"
):
    is_holdout = (F.col(split_id) % 5 == 0) & (
        F.lit(True) if condition is None else condition
    )
    return df.withColumn(column, F.when(is_holdout, value).otherwise(F.col(column)))


def test_language_model_beats_baseline_without_label_leakage(data):
    predictions = materialize(attributes.predict_languages(data.names))
    holdout_count, accuracy = holdout_accuracy(predictions, "lang_cd", "predicted_lang")
    with_country = predictions.join(data.names.select("line_no", "cc_ft"), "line_no")
    assert (
        holdout_count > 1_000
        and accuracy
        > majority_baseline_accuracy(with_country, "lang_cd", "cc_ft") + 0.1
    )
    assert predictions.where("predicted_lang IS NULL").isEmpty()

    masked_predictions = attributes.predict_languages(
        replace_hidden_labels(data.names, "lang_cd", "xxx")
    )
    assert_same_rows(
        *[
            p.select("line_no", "predicted_lang")
            for p in (masked_predictions, predictions)
        ]
    )


def test_level_model_beats_baseline_without_label_leakage(data):
    predictions = materialize(attributes.predict_levels(data.candidates))
    holdout_count, accuracy = holdout_accuracy(
        predictions, "desig_cd", "predicted_level"
    )
    baseline = majority_baseline_accuracy(
        predictions.withColumn("all", F.lit(0)), "desig_cd", "all"
    )
    assert holdout_count > 500 and accuracy > baseline + 0.2
    assert {
        level for (level,) in collect_tuples(predictions, "predicted_level")
    } == set(ORDERED_LEVELS)

    is_ordered_level = F.col("desig_cd").isin(*ORDERED_LEVELS)
    masked_predictions = attributes.predict_levels(
        replace_hidden_labels(data.candidates, "desig_cd", "ADM1", is_ordered_level)
    )
    assert_same_rows(
        *[p.select("ufi", "predicted_level") for p in (masked_predictions, predictions)]
    )


def test_first_order_code_model_beats_baseline_without_label_leakage(data):
    predictions = materialize(
        attributes.predict_first_order_codes(data.divisions, data.codes)
    )
    holdout_count, accuracy = holdout_accuracy(predictions, "label", "predicted_code")
    assert (
        holdout_count > 500
        and accuracy > majority_baseline_accuracy(predictions, "label", "cc_ft") + 0.4
    )
    train_labels = set(collect_tuples(training_rows(predictions), "cc_ft", "label"))
    train_countries = {country for country, _ in train_labels}
    for country, code in collect_tuples(predictions, "cc_ft", "predicted_code"):
        assert (
            (country, code) in train_labels
            if country in train_countries
            else code is None
        )

    masked_divisions = replace_hidden_labels(data.divisions, "adm1", "?")
    masked_predictions = attributes.predict_first_order_codes(
        masked_divisions, data.codes
    )
    assert_same_rows(
        *[p.select("ufi", "predicted_code") for p in (masked_predictions, predictions)]
    )


def test_empty_training_set_keeps_all_rows_with_null_predictions(spark):
    names = make_df(
        spark, "admin_names", make_dump(name(5, "A", lang_cd="eng"), name(10, "--"))
    )
    assert collect_tuples(
        attributes.predict_languages(names), "line_no", "predicted_lang"
    ) == [
        (1, None),
        (2, None),
    ]
    levels = attributes.predict_levels(select_candidates(names))
    assert collect_tuples(levels, "ufi", "predicted_level") == [(5, None), (10, None)]


def test_record_matching_beats_exact_geocoding_without_label_leakage(data):
    records = data.table("place_records")
    masked_records = replace_hidden_labels(
        records, "verified_ufi", data.divisions.first().ufi, split_id="record_id"
    )
    matches = materialize(match_records(masked_records, data.candidates))
    assert matches.count() == records.select("record_id").distinct().count()
    assert matches.where("isnull(score) != isnull(predicted_ufi)").isEmpty()
    assert matches.where("score NOT BETWEEN 0 AND 1").isEmpty()

    verified = records.join(
        data.divisions, F.col("verified_ufi") == F.col("ufi"), "left_semi"
    )
    joined = matches.join(verified.distinct(), "record_id")
    joined = joined.join(geocode(records, data.candidates), "record_id")
    _, model_accuracy = holdout_accuracy(joined, "verified_ufi", "predicted_ufi")
    _, exact_accuracy = holdout_accuracy(joined, "verified_ufi", "ufi")
    assert model_accuracy > exact_accuracy + 0.1


def test_romanization_learns_synthetic_transliteration(spark):
    rng = Random(8)
    char_map = {"а": "a", "б": "b", "ж": "zh", "к": "k", "о": "o", "щ": "shch", "ь": ""}
    char_map |= {"が": "ga", "か": "ka"}
    rows = [name(1000, "Жаб-12 x"), name(1001, "Ωаб")]
    rows += [name(1002, "ж" * 3000), name(1002, "zh" * 3000)]
    for ufi in range(300):
        native = "".join(rng.choices(list(char_map), k=rng.randint(3, 8)))
        latin = "Unrelated" if ufi % 10 == 1 else "".join(map(char_map.get, native))
        rows += [name(ufi, native.capitalize(), nt="NS"), name(ufi, latin.capitalize())]

    romanized = materialize(
        romanize(select_candidates(make_df(spark, "admin_names", make_dump(*rows))))
    )
    assert holdout_accuracy(romanized, "latin_key", "romanized") == (60, 1.0)
    assert collect_tuples(
        romanized.where("ufi >= 1000"), "ufi", "romanized", "unknown_symbols"
    ) == [
        (1000, "zhab 12 x", 0),
        (1001, "ωab", 1),
        (1002, "zh" * 3000, 0),
    ]


def test_romanization_learns_long_readings_from_any_name_variant(spark):
    rng = Random(9)
    base_map = {
        "山": "shan",
        "阿": "a",
        "河": "he",
        "张": "zhang",
        "庄": "zhuang",
        "林": "lin",
    }
    char_map, rows = base_map | {"莊": "zhuang"}, []
    for ufi in range(300):
        native = "".join(rng.choices(list(base_map), k=rng.randint(1, 4)))
        rows += [
            name(ufi, native, nt="D"),
            name(ufi, native.replace("庄", "莊"), nt="V"),
        ]
        rows.append(name(ufi, "".join(map(char_map.get, native))))
    romanized = romanize(
        select_candidates(make_df(spark, "admin_names", make_dump(*rows)))
    )
    assert holdout_accuracy(romanized, "latin_key", "romanized")[1] == 1.0


@pytest.mark.parametrize(
    "symbols, latin", [("xyz", "abcð"), ("x", "long" * 30), ("xyz", "a")]
)
def test_alignment_counts_each_symbol_and_letter_once(symbols, latin):
    pair = pa.record_batch(
        {"symbols": [list(symbols)], "latin_key": [latin], "weight": [1.0]}
    )
    empty_model = pa.table({"symbol": ["?"], "letters": ["?"], "probability": [1.0]})[
        :0
    ]
    readings = pa.Table.from_batches(
        expected_reading_counts(pair, empty_model)
    ).to_pandas()
    symbol_counts = readings.groupby("symbol")["expected"].sum()
    assert symbol_counts.tolist() == pytest.approx([1] * len(symbols))
    assert readings["letters"].str.len() @ readings["expected"] == pytest.approx(
        len(latin)
    )


def test_aligning_short_name_with_long_text_uses_bounded_memory():
    latin = "".join(Random(1).choices("abcdefgh ", k=700))
    pair = pa.record_batch(
        {"symbols": [list("абвгдежз")], "latin_key": [latin], "weight": [1.0]}
    )
    empty_model = pa.table({"symbol": ["?"], "letters": ["?"], "probability": [1.0]})[
        :0
    ]
    tracemalloc.start()
    readings = pa.Table.from_batches(expected_reading_counts(pair, empty_model))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 100e6
    readings = readings.to_pandas()
    assert readings.groupby("symbol")["expected"].sum().tolist() == pytest.approx(
        [1] * 8
    )
    assert readings["letters"].str.len() @ readings["expected"] == pytest.approx(
        len(latin)
    )
