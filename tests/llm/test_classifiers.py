import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    random_text,
    words,
)
from tests.support import make_df, sample_data_dir, collect_tuples
from toposift.llm import language_id, queries
from toposift.llm.language_id import (
    Landmarks,
    LanguageModel,
    fit_language_model,
    extract_ngram_sets,
    identify_languages,
)
from toposift.llm.toxicity import (
    CompressionDictionaries,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from toposift.llm.training import assign_fold, sample_training_data

# Synthetic languages and toxic words for testing.
LANGUAGE_SYLLABLES = {"aa": "ka lo mi tu", "bb": "sch ön ber ig", "cc": "да ни ко ры"}
TOXIC_WORDS = ["grumblewort", "snarf", "blörp"]


def table(spark, scale_factor, name):
    return spark.read.parquet(f"{sample_data_dir(scale_factor)}/{name}.parquet")


def text_in_language(language, seed, n_words=30):
    return " ".join(words(seed, n_words, LANGUAGE_SYLLABLES[language].split()))


def toxic_text(seed, n_words=60):
    tokens = words(seed, n_words) + random.Random(seed).sample(TOXIC_WORDS, 2)
    random.Random(seed).shuffle(tokens)
    return " ".join(tokens)


def codes(text):
    tokens = re.findall(r"\w+", text.lower())
    return [
        xxhash.xxh3_64_intdigest(word.encode()).to_bytes(8, "little") for word in tokens
    ]


def make_toxicity_labels(spark, n_rows):
    return spark.range(n_rows).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")


def test_sample_is_full_size_balanced_and_downweights_only_duplicates(spark):
    texts = [
        f"{random_text(n, 40) if n % 3 else random_text(0, 40)} {random_text(0, 30)} {n}"
        for n in range(3000)
    ]
    labels = spark.range(100_000).selectExpr("id AS doc_id", "id < 300 AS label")
    sample = sample_training_data(documents(spark, texts), labels, 200).collect()
    assert len(sample) == 200 and 0.35 < np.mean([row.label for row in sample]) < 0.65
    assert sum(row.doc_id % 3 == 0 and row.weight == 1 for row in sample) == 2
    for row in sample:
        is_duplicate = row.doc_id % 3 == 0 and row.weight < 1
        expected = (str(row.doc_id), 2 / 72) if is_duplicate else (row.text, 1)
        assert (row.own_text, row.weight) == expected


def test_sample_deduplicates_labels_and_drops_conflicts(spark):
    labels = make_df(
        spark, "doc_id long, label int", [(0, 1), (0, 1), (0, None), (1, 0), (1, 1)]
    )
    docs = documents(spark, ["kept", "disputed"])
    sample = sample_training_data(docs.union(docs), labels, 10)
    assert collect_tuples(sample, "text", "label", "population") == [("kept", 1, 1)]


def test_language_scores_match_reference_nystrom_ridge_regression(spark):
    def extract_ngrams(text):
        return {f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 2)}

    def kernel(left_texts, right_texts):
        ngram_sets = [
            [extract_ngrams(text) for text in side]
            for side in (left_texts, right_texts)
        ]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[1]]
                for a in ngram_sets[0]
            ]
        )

    rows = [
        (n, text_in_language(lang, n, 4), lang)
        for n, lang in enumerate([*LANGUAGE_SYLLABLES] * 15)
    ]
    docs = make_df(spark, "doc_id long, text string, lang string", rows)
    model = fit_language_model(docs, n_landmarks=9, ridge=0.3)
    train_texts = [text for _, text, _ in rows]
    landmarks = [
        train_texts[i]
        for i in model.landmarks.kernel(pa.array(train_texts)).argmax(axis=0)
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks, landmarks))
    features = kernel(train_texts, landmarks) @ eigenvectors / np.sqrt(eigenvalues)
    targets = np.array(
        [[lang == label for label in LANGUAGE_SYLLABLES] for *_, lang in rows]
    )
    weights = np.linalg.solve(
        features.T @ features + 0.3 * np.eye(9), features.T @ targets
    )

    mixed_texts = [
        f"{text_in_language(a, 90, 3)} {text_in_language(b, 91, 2)}"
        for a in LANGUAGE_SYLLABLES
        for b in LANGUAGE_SYLLABLES
    ]
    expected = (
        kernel(mixed_texts, landmarks) @ eigenvectors / np.sqrt(eigenvalues) @ weights
    )
    result = collect_sorted(identify_languages(documents(spark, mixed_texts), model))
    assert [row["lang_pred"] for row in result] == [
        [*LANGUAGE_SYLLABLES][i] for i in expected.argmax(1)
    ]
    assert [row["score"] for row in result] == pytest.approx(
        expected.max(1).clip(0, 1), abs=1e-5
    )


def test_tied_scores_resolve_to_first_language():
    texts = pa.array(["kalo"])
    landmarks = Landmarks([extract_ngram_sets(texts, 3)[1]], 3)
    language, score = LanguageModel(("aa", "bb"), landmarks, np.ones((1, 2))).predict(
        texts
    )
    assert language.to_pylist() == ["aa"] and score == [1]


def test_kernel_counts_shared_ngrams_of_every_length(monkeypatch):
    monkeypatch.setattr(language_id, "_TILE_CHARS", 7)
    monkeypatch.setattr(language_id, "_TILE_GRAMS", 5)
    texts = ["Banana", "ananas und Öl", "öl", "да", ""]
    padded = [f" {text.lower()} " for text in texts]
    ngram_sets = [
        {t[i : i + n] for n in (1, 2, 3) for i in range(len(t))} for t in padded
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[:3]]
        for a in ngram_sets
    ]
    landmarks = Landmarks(
        [extract_ngram_sets(pa.array([text]), 3)[1] for text in texts[:3]], 3
    )
    assert landmarks.kernel(pa.array(texts)) == pytest.approx(np.array(expected))
    assert landmarks.mutual_kernel() == pytest.approx(np.array(expected[:3]))


def test_language_id_on_unseen_edge_case_and_long_texts(spark):
    rows = [
        (n, text_in_language(lang, n), lang)
        for n, lang in enumerate([*LANGUAGE_SYLLABLES] * 20)
    ]
    rows += [
        (90, None, "xx"),
        (91, "123", "xx"),
        (92, "kalo", None),
        (None, "kalo", "xx"),
    ]
    model = fit_language_model(
        make_df(spark, "doc_id long, text string, lang string", rows)
    )
    long_text = "123 " * 700_000 + text_in_language("cc", 5, 200)
    texts = [
        *(text_in_language(lang, 99).upper() for lang in LANGUAGE_SYLLABLES),
        long_text,
        None,
        "",
        "12 ?",
        *EDGE_CASE_TEXTS,
    ]
    result = collect_sorted(identify_languages(documents(spark, texts), model))
    assert [row["lang_pred"] for row in result[:7]] == [
        *LANGUAGE_SYLLABLES,
        "cc",
        "und",
        "und",
        "und",
    ]
    assert all(row["score"] > 0.7 for row in result[:3]) and result[4]["score"] == 0
    assert all(0 <= row["score"] <= 1 for row in result)


def test_language_id_accuracy_on_held_out_documents(spark):
    predictions_df = queries.document_languages(spark, sample_data_dir("sf0.01"))
    rows = predictions_df.join(table(spark, "sf0.01", "documents"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.95


def test_toxicity_on_unseen_edge_case_and_long_texts(spark):
    train_docs = documents(
        spark, [toxic_text(n) if n % 4 == 0 else random_text(n, 60) for n in range(400)]
    )
    label_rows = [
        *((n, int(n % 4 == 0)) for n in range(399)),
        (399, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity_model(
        train_docs, make_df(spark, "doc_id long, toxic int", label_rows)
    )
    toxic_passage = " ".join(toxic_text(seed, 20) for seed in range(5))
    toxic_texts = [
        toxic_text(500),
        "You SNARF,“Blörp”!",
        f"{random_text(501, 400_000)} {toxic_passage}",
    ]
    clean_texts = [
        random_text(502, 60),
        random_text(501, 400_000),
        "snarfing grumble",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, toxic_texts + clean_texts)
    result = collect_sorted(score_toxicity(docs, model))
    assert [row["predicted"] for row in result] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert all(0 <= row["score"] <= 1 for row in result)
    assert [
        row["text"] for row in collect_sorted(drop_toxic(docs, model))
    ] == clean_texts


def test_dictionaries_and_scores_match_reference_implementation(spark):
    texts = [
        toxic_text(n, 30) if n % 4 == 0 else f"{random_text(n, 30)} kindly"
        for n in range(200)
    ]
    model = fit_toxicity_model(
        documents(spark, texts), make_toxicity_labels(spark, 200), common_words=0
    )

    doc_freqs = [Counter(), Counter()]
    for doc_id, text in enumerate(texts):
        doc_freqs[doc_id % 4 > 0].update(set(codes(text)))
    dictionaries = model.dictionaries.toxic, model.dictionaries.ordinary
    for dictionary, class_freqs, other_freqs in zip(
        dictionaries, doc_freqs, doc_freqs[::-1]
    ):
        prior = (class_freqs.total() + 1) / (
            class_freqs.total() + other_freqs.total() + 2
        )
        expected_hashes = set()
        for word_hash in class_freqs:
            counts_and_priors = (class_freqs[word_hash], prior), (
                other_freqs[word_hash],
                1 - prior,
            )
            log_likelihood_ratio = sum(
                n * math.log(n / (class_freqs[word_hash] + other_freqs[word_hash]) / p)
                for n, p in counts_and_priors
                if n
            )
            if log_likelihood_ratio >= 7 and class_freqs[
                word_hash
            ] / prior >= 20 * other_freqs[word_hash] / (1 - prior):
                expected_hashes.add(word_hash)
        assert (
            expected_hashes
            and set(re.findall(b"(?s).{8}", dictionary)) == expected_hashes
        )

    def compressed_size(window, dictionary):
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY, window_log=14, search_log=4, min_match=6
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            bytes(48) + dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )
        return len(compressor.compress(b"".join(window) + bytes(48)))

    def reference_score(text):
        word_hashes = codes(text)
        windows = [word_hashes[i : i + 32] for i in range(0, len(word_hashes) or 1, 32)]
        bytes_saved = [
            compressed_size(window, dictionaries[1])
            - compressed_size(window, dictionaries[0])
            for window in windows
        ]
        max_bytes_saved = max(
            sum(bytes_saved[i : i + 6]) for i in range(len(bytes_saved))
        )
        savings = max_bytes_saved / math.sqrt(min(len(word_hashes), 6 * 32) + 32)
        return 1 / (1 + math.exp(-model.intercept - model.slope * savings))

    unseen_texts = [
        "",
        "Snarf, kindly!",
        *(toxic_text(900 + n, 50 * n) for n in range(12)),
        random_text(999, 500),
    ]
    result = collect_sorted(score_toxicity(documents(spark, unseen_texts), model))
    assert [row["score"] for row in result] == pytest.approx(
        [reference_score(text) for text in unseen_texts]
    )


def test_compressor_matches_words_throughout_large_dictionary():
    toxic_words = [f"grumble{i}" for i in range(100_000)]
    dictionaries = CompressionDictionaries(b"".join(codes(" ".join(toxic_words))), b"")
    assert (
        dictionaries.savings(
            pa.array([f"you {word} you" for word in toxic_words[::97]])
        )
        > 0
    ).all()


@pytest.mark.parametrize(
    "hardship", ["footer", "short posts", "vocabulary", "label table"]
)
def test_learns_toxic_words_from_difficult_training_data(spark, hardship):
    def make_post(doc_id):
        if hardship == "vocabulary":
            filler = " ".join(f"w{(doc_id * 1301 + i) % 260_000}" for i in range(1300))
            return (
                f"snarf{doc_id // 4 % 70} {random_text(doc_id, 9)}"
                if doc_id % 4 == 0
                else filler
            )
        n_words = 15 if hardship == "short posts" else 60
        body = (
            toxic_text(doc_id, n_words)
            if doc_id % 4 == 0
            else random_text(doc_id, n_words)
        )
        return body if hardship == "label table" else f"{body} {random_text(9999, 200)}"

    n_posts = 2200 if hardship == "vocabulary" else 400
    labels = make_toxicity_labels(
        spark, 1_000_000 if hardship == "label table" else n_posts
    )
    model = fit_toxicity_model(documents(spark, map(make_post, range(n_posts))), labels)
    flagged = (
        model.scores(pa.array(map(make_post, range(4000, 4400)))).to_numpy() >= 0.7
    )
    assert flagged[::4].mean() >= 0.9 and flagged.sum() == flagged[::4].sum()


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    scores_df = queries.toxicity_scores(spark, sample_data_dir("sf0.1"))
    rows = scores_df.join(table(spark, "sf0.1", "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) > 0.85
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.005
    )


def test_models_without_labels_predict_non_toxic_and_undetermined_language(spark):
    docs = documents(spark, ["some text"]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    untrained_model = fit_toxicity_model(
        docs, make_df(spark, "doc_id long, toxic int", [])
    )
    assert collect_tuples(score_toxicity(docs, untrained_model)) == [(0, 0.5, 0)]
    assert collect_tuples(identify_languages(docs, fit_language_model(docs))) == [
        (0, "und", 0.0)
    ]


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    wrong_language = F.when(assign_fold(5) == 0, "xx").otherwise(F.col("lang"))
    wrong_label = F.when(assign_fold(3) == 1, 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    overrides = {
        "documents": {"lang": wrong_language},
        "labels": {"toxic": wrong_label},
    }
    for name, columns in overrides.items():
        mislabelled_df = table(spark, "sf0.001", name).withColumns(columns)
        mislabelled_df.write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (queries.document_languages, queries.toxicity_scores):
        assert collect_tuples(query(spark, str(tmp_path))) == collect_tuples(
            query(spark, sample_data_dir("sf0.001"))
        )
