import pickle
import random
import struct
import subprocess
import sys
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, random_text
from tests.support import make_df, rows_scanned, sample_data_dir, collect_tuples
from toposift.errors import MissingInputError
from toposift.llm import encoders, queries, token_store
from toposift.llm.encoders import TextEncoder, WordEncoder
from toposift.llm.token_store import (
    StoreLayout,
    append_tokens,
    read_token_range,
    read_tokens,
    write_tokens,
)
from toposift.llm.vocabularies import resolve_vocabulary_path

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def load(name=queries.WORD_BPE):
    return Tokenizer.from_file(resolve_vocabulary_path(name))


def reference_token_ids(tokenizer, texts, eos_ids=(2,)):
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *eos_ids]
        for text in texts
    ]


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory):
    """Write 12,000 documents with even ids to one multi-stripe ORC file; return the store path."""
    store_dir = str(tmp_path_factory.mktemp("striped") / "store")
    rows = [(2 * i, random_text(i, 8)) for i in range(12_000)]
    docs = make_df(spark, "doc_id bigint, text string", rows)
    write_tokens(
        docs, store_dir, WordEncoder(load()), 2, StoreLayout(stripe_rows=3_000)
    )
    return store_dir


@pytest.mark.parametrize("known_bytes", [0, 1 << 20])
def test_word_encoder_matches_full_text_encoding(monkeypatch, known_bytes):
    monkeypatch.setattr(encoders, "KNOWN_BYTES", known_bytes)
    rng, tokenizer = random.Random(1), load()
    pieces = [
        *"aAb'sİΣ1.,<|>日😀 \t\n\v\x1c\x85\xa0\u2003\u0301",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(2000)]
    encoder = WordEncoder(tokenizer)
    for batch in (texts[:1200], [], texts[800:] + EDGE_CASE_TEXTS[1:]):
        assert encoder(pa.array(batch, pa.string())).to_pylist() == reference_token_ids(
            tokenizer, batch, ()
        )


def test_rejects_incompatible_tokenizers():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(load("byte_bpe_50k.json"))
    truncating_tokenizer = load()
    truncating_tokenizer.enable_truncation(8)
    with pytest.raises(ValueError, match="truncation"):
        TextEncoder(truncating_tokenizer)


def test_broadcast_encoder_runs_without_package_installed():
    payload = pickle.dumps(
        (token_store._PickleWithCode(WordEncoder(load())), pa.array(["Two words"]))
    )
    script = "import pickle, sys; f, x = pickle.load(sys.stdin.buffer); print(f(x).to_pylist())"
    stdout = subprocess.check_output(
        [sys.executable, "-I", "-c", script], input=payload
    )
    assert stdout.decode().strip() == str(
        reference_token_ids(load(), ["Two words"], ())
    )


def test_stores_edge_case_and_long_texts_in_id_order(spark, configure, output):
    configure(NO_COALESCE_CONF)
    texts = [*EDGE_CASE_TEXTS, random_text(1, 60_000), *EDGE_CASE_TEXTS]
    docs = (
        documents(spark, texts).withColumn("doc_id", F.col("doc_id") - 9).repartition(3)
    )
    write_tokens(docs, output, WordEncoder(load()), 2)

    expected = reference_token_ids(load(), texts)
    files = sorted(Path(output, "tokens").glob("*.orc"))
    stored = pa.concat_tables(map(orc.read_table, files))
    assert len(files) > 3 and stored["token_ids"].to_pylist() == expected
    offsets = list(accumulate(map(len, expected), initial=0))
    result = collect_sorted(read_tokens(spark, output))
    assert [(row["start"], row["token_ids"]) for row in result] == list(
        zip(offsets, expected)
    )

    all_tokens = [token for ids in expected for token in ids]
    for start, stop in [
        (-5, 4),
        (30, offsets[14] + 9),
        (offsets[20], offsets[-1] + 5),
        (7, 7),
    ]:
        range_rows = collect_sorted(read_token_range(spark, output, start, stop))
        assert (
            sum((row["token_ids"] for row in range_rows), [])
            == all_tokens[max(start, 0) : stop]
        )


def test_stores_tokens_from_any_tokenizer_without_eos_id(spark, output):
    tokenizer = load("byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    write_tokens(documents(spark, EDGE_CASE_TEXTS), output, TextEncoder(tokenizer))
    stored = [row["token_ids"] for row in collect_sorted(read_tokens(spark, output))]
    assert stored == reference_token_ids(tokenizer, EDGE_CASE_TEXTS, ())


def test_read_splits_file_into_one_partition_per_stripe(spark, configure, striped):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 40_000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    (path,) = Path(striped, "tokens").glob("*.orc")
    orc_file = orc.ORCFile(path)
    assert orc_file.nstripes >= 3 and orc_file.row_index_stride == 1000
    partition_counts = (
        read_tokens(spark, striped).groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        len(partition_counts) == orc_file.nstripes
        and sum(row["count"] for row in partition_counts) == 12_000
    )


def test_lookups_skip_row_groups_using_row_indexes_and_bloom_filters(spark, striped):
    present_df = read_tokens(spark, striped, [9000])
    assert [row.token_ids for row in present_df.collect()] == reference_token_ids(
        load(), [random_text(4500, 8)]
    )
    assert rows_scanned(present_df, "token_ids") == 1000

    # These ids fall within the row index min/max ranges, so only the Bloom filters can prune them.
    absent_df = read_tokens(spark, striped, [501, 9001, 20_001])
    assert absent_df.collect() == [] and rows_scanned(absent_df, "token_ids") == 0
    start = present_df.first().start
    range_df = read_token_range(spark, striped, start, start + 100)
    assert range_df.collect() and rows_scanned(range_df, "token_ids") == 1000


def test_rejects_overwrite_and_read_of_incomplete_store(spark, striped, tmp_path):
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, ["text"]), striped, TextEncoder(load()))
    (tmp_path / "tokens").mkdir()
    with pytest.raises(MissingInputError, match="no complete"):
        read_tokens(spark, str(tmp_path))


def test_query_matches_sequential_encoding(spark, configure):
    configure(NO_COALESCE_CONF)
    data_dir = sample_data_dir("sf0.01")
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    ids = reference_token_ids(load(), docs["text"].to_pylist())
    checksums = [zlib.crc32(struct.pack(f"<{len(tokens)}I", *tokens)) for tokens in ids]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(docs["doc_id"].to_pylist(), offsets, map(len, ids), checksums)
    assert collect_tuples(queries.token_store_round_trip(spark, data_dir)) == list(
        expected
    )


def test_appends_match_single_write_after_interrupted_append(
    spark, output, monkeypatch
):
    texts = [None, "", *(random_text(seed, 12) for seed in range(28))]
    encoder = WordEncoder(load())

    def make_batch(start, stop):
        return make_df(
            spark, "doc_id bigint, text string", list(enumerate(texts))[start:stop]
        )

    def raise_interrupted(*_):
        raise InterruptedError("stopped by the test")

    write_tokens(make_batch(0, 0), output, encoder, 2)
    append_tokens(make_batch(0, 10), output, encoder, 2)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(token_store, "_list_shards", raise_interrupted)
        append_tokens(make_batch(10, 20), output, encoder, 2)
    assert read_tokens(spark, output).count() == 10
    with pytest.raises(ValueError, match="9 cannot follow 9"):
        append_tokens(make_batch(9, 30), output, encoder, 2)
    append_tokens(make_batch(0, 0), output, encoder, 2)
    append_tokens(make_batch(10, 30), output, encoder, 2)

    ids = reference_token_ids(load(), texts)
    lengths = list(map(len, ids))
    offsets = list(accumulate(lengths, initial=0))
    assert collect_tuples(read_tokens(spark, output)) == list(
        zip(range(30), offsets, lengths, ids)
    )
    boundary_df = read_token_range(spark, output, offsets[10] - 3, offsets[10] + 3)
    assert collect_tuples(boundary_df, "doc_id", "token_ids") == [
        (9, ids[9][-3:]),
        (10, ids[10][:3]),
    ]
