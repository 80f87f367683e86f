"""Predefined queries that run the corpus operators on a folder of Parquet tables.

The folder contains `documents` (`doc_id`, `text`, `lang`), `labels` (`doc_id`, `toxic`), `benchmark`
(`item_id`, `text`), `pages` (`page_id`, `url`, `html`) and `embeddings` (`vec_id`, `embedding`,
`label`).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from toposift.llm import byte_bpe, token_store, warc
from toposift.llm.decontamination import mark_contaminated
from toposift.llm.encoders import WordEncoder
from toposift.llm.exact_dedup import find_exact_duplicates
from toposift.llm.hard_negatives import mine_hard_negatives
from toposift.llm.language_id import fit_language_model, identify_languages
from toposift.llm.near_dedup import ChosenPathJoin, find_near_duplicates
from toposift.llm.sentence_dedup import remove_repeated_sentences
from toposift.llm.suffix_dedup import remove_repeated_strings
from toposift.llm.token_counts import (
    UnigramModel,
    count_tokens,
    load_sentencepiece_scores,
)
from toposift.llm.toxicity import fit_toxicity_model, score_toxicity
from toposift.llm.training import assign_fold
from toposift.llm.vectors import quantise_embedding
from toposift.llm.vocabularies import resolve_vocabulary_path
from toposift.llm.whitening import fit_whitening, whiten
from toposift.queries.inputs import QueryInputs

BPE_RANKS = "byte_bpe_50k.tiktoken"
UNIGRAM_PIECES = "piece_bpe_32k.model"
WORD_BPE = "word_bpe_49k.json"

END_OF_DOCUMENT_ID = 2


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document using a unigram model."""
    model = UnigramModel(
        load_sentencepiece_scores(resolve_vocabulary_path(UNIGRAM_PIECES))
    )
    return count_tokens(QueryInputs(spark, folder).table("documents"), model)


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and summarise the result per document."""
    return remove_repeated_strings(
        QueryInputs(spark, folder).table("documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("remainder", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = QueryInputs(spark, folder).table("documents")
    is_held_out = assign_fold(5) == 0
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain an exact or near match of a benchmark passage."""
    inputs = QueryInputs(spark, folder)
    return mark_contaminated(inputs.table("documents"), inputs.table("benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the documents from training."""
    inputs = QueryInputs(spark, folder)
    is_held_out = assign_fold(3) == 1
    docs = inputs.table("documents")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, inputs.table("labels").filter(~is_held_out))
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 over five-word shingles."""
    return find_near_duplicates(
        QueryInputs(spark, folder).table("documents"), ChosenPathJoin(threshold=0.85)
    )


def repeated_sentence_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen spans of consecutive sentences from each document."""
    return remove_repeated_sentences(QueryInputs(spark, folder).table("documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy of its text, ignoring whitespace differences."""
    return find_exact_duplicates(QueryInputs(spark, folder).table("documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads, then list the archived pages."""
    inputs = QueryInputs(spark, folder)
    output_path = inputs.new_output()
    warc.write_warc(inputs.table("pages"), output_path)
    return warc.list_archived_pages(warc.read_warc(spark, output_path))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    tokenizer = byte_bpe.load_tiktoken_tokenizer(resolve_vocabulary_path(BPE_RANKS))
    encoded = byte_bpe.encode(
        QueryInputs(spark, folder).table("documents"), tokenizer, round_trip=True
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.zeroifnull(F.try_element_at("token_ends", F.lit(-1))).alias("chars_covered"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project each valid embedding onto all principal components, scaled to unit variance."""
    vectors = QueryInputs(spark, folder).table("embeddings")
    return whiten(vectors, fit_whitening(vectors)).select("vec_id", "whitened")


def hard_negative_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Mine ten hard negatives for each of five positives, using every hundredth embedding as an anchor."""
    vectors = (
        QueryInputs(spark, folder)
        .table("embeddings")
        .withColumn("embedding", quantise_embedding(256))
    )
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def token_store_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write each document's token ids to ORC, then read back its offset, token count and checksum."""
    inputs = QueryInputs(spark, folder)
    encoder = WordEncoder(Tokenizer.from_file(resolve_vocabulary_path(WORD_BPE)))
    output_path = inputs.new_output()
    token_store.write_tokens(
        inputs.table("documents"), output_path, encoder, END_OF_DOCUMENT_ID
    )
    checksum = token_store.ids_crc32("token_ids").alias("ids_crc32")
    return token_store.read_tokens(spark, output_path).select(
        "doc_id", "start", "n_tokens", checksum
    )
