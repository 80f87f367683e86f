"""From raw documents to token ids: drop toxic, repeated and contaminated texts, encode the rest.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages but the last are filters that leave every column unchanged. Null texts are treated as empty,
rows with a null id are dropped by the first deduplication stage, and only one row is kept per id.
Empty input produces empty output. Each stage processes a very long text in a single task, using
time and memory linear in its length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toposift.llm import byte_bpe
from toposift.llm.decontamination import drop_contaminated
from toposift.llm.exact_dedup import drop_exact_duplicates
from toposift.llm.near_dedup import drop_near_duplicates
from toposift.llm.queries import BPE_RANKS
from toposift.llm.toxicity import drop_toxic, fit_toxicity_model
from toposift.llm.vocabularies import resolve_vocabulary_path
from toposift.queries.inputs import QueryInputs
from toposift.session import build_session
from toposift.sources.files import HadoopFileSystem
from toposift.sources.scratch import scratch_path, short_lived_scratch

# With Spark's default limit, Arrow batches of text can use hundreds of megabytes off-heap.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

_SOURCE_MARKER_FILE = "_tables.txt"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if ARROW_BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents it flags."""
    _limit_arrow_batch_size(spark)
    return drop_toxic(
        docs, fit_toxicity_model(docs, QueryInputs(spark, sf_dir).table("labels"))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, QueryInputs(spark, sf_dir).table("benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and the decoded text's SHA-256 for each document."""
    _limit_arrow_batch_size(spark)
    tokenizer = byte_bpe.load_tiktoken_tokenizer(resolve_vocabulary_path(BPE_RANKS))
    encoded_df = byte_bpe.encode(docs, tokenizer, offsets=False, round_trip=True)
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def _bind_work_dir_to_source(fs: HadoopFileSystem, work: str, sf_dir: str) -> None:
    """Record the work directory's source path, or raise if it was created for another source."""
    marker_path = f"{work}/{_SOURCE_MARKER_FILE}"
    source_dir = sf_dir.rstrip("/")
    if not fs.exists(marker_path):
        fs.create_text(marker_path, source_dir)
    elif (recorded_dir := fs.read_text(marker_path)) != source_dir:
        raise ValueError(
            f"{work} holds the stages of {recorded_dir}; use another work folder"
        )


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output in the `work` directory.

    Output is written to a staging directory and renamed once complete, and stages whose output
    already exists are skipped. If `work` is omitted, checkpoints last for the lifetime of the
    application. A stage's intermediate tables can be as large as the corpus, so they are deleted
    as soon as its output is committed.
    """
    work = work or scratch_path(spark, "stages")
    fs = HadoopFileSystem(spark, work)
    docs = QueryInputs(spark, sf_dir).table("documents")
    _bind_work_dir_to_source(fs, work, sf_dir)
    for name, stage in STAGES:
        if not fs.exists(f"{work}/{name}"):
            with short_lived_scratch(spark), fs.own_folder(
                work, "_unfinished"
            ) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
                if not fs.rename(f"{staging_dir}/{name}", f"{work}/{name}"):
                    raise FileExistsError(f"another run has written {work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    parser.add_argument(
        "--work", help="a shared folder from which a stopped run can resume"
    )
    args = parser.parse_args()
    run(build_session(), args.tables, args.work).write.parquet(args.output)


if __name__ == "__main__":
    main()
