"""Store a tokenized corpus as ORC files, with stripe-level reads and predicate pushdown.

    <folder>/tokens/*.orc   doc_id, shard, offset, n_tokens, token_ids; sorted by id across files
    <folder>/shards/*.orc   manifest; per file: shard, id range, sizes and global token offset

ORC run-length encodes all of these integers, so increasing ids and offsets take very little space.
Each stripe has a row index with min/max statistics and a Bloom filter on ids for every few hundred
rows, so a lookup decodes little more than the requested rows. The manifest is written last and only
the files it lists are visible, so an interrupted write or append has no effect on readers.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toposift.errors import MissingInputError
from toposift.llm.batches import lengths_to_offsets, to_list_array, slice_text_batches
from toposift.llm.documents import select_unique_texts
from toposift.operators.joins import broadcast_if_small
from toposift.sources.files import HadoopFileSystem

_TEXT_BYTES = 4 << 20
_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, token_ids array<int>"
)
_SHARDS_SCHEMA = (
    "shard int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, "
    "shard_tokens bigint, tokens_before bigint"
)

Encoder = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class StoreLayout:
    """ORC writer settings. A task reads at least one stripe, and a lookup at least `index_rows`."""

    stripe_bytes: int = 16 << 20
    stripe_rows: int = 20_000
    index_rows: int = 1_000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    @property
    def options(self) -> dict:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.stripe.row.count": self.stripe_rows,
            "orc.rows.between.memory.checks": min(self.index_rows, 1_000),
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


DEFAULT_LAYOUT = StoreLayout()


class _PickleWithCode:
    """Unpickles as the wrapped object, using cloudpickle to ship its code as for a task closure."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def _encode_documents(
    docs: DataFrame, encoder: Encoder, end_id: int | None, first_shard: int
) -> DataFrame:
    """Tokenize each partition in order, recording each document's token offset within it."""
    # Python workers reuse broadcast values across tasks, which preserves the encoder's cache.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        _PickleWithCode(encoder)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for chunk in slice_text_batches(batches, _TEXT_BYTES, max_rows=_TEXT_BYTES):
            encoded = broadcast_encoder.value(chunk["text"])
            ids = encoded.flatten().to_numpy().astype(np.int32, copy=False)
            offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": chunk["shard"],
                    "offset": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_list_array(ids, offsets),
                }
            )
            shard_offset += len(ids)

    sharded = docs.withColumn("shard", F.spark_partition_id() + first_shard)
    return sharded.mapInArrow(encode, _TOKENS_SCHEMA)


def _read_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")


def _write_shards(
    texts: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int | None,
    layout: StoreLayout,
    first: int,
) -> None:
    """Append one token file per id range, numbering the shards from `first`."""
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    writer = _encode_documents(sorted_texts, encoder, end_id, first).write.options(
        **layout.options
    )
    writer.orc(f"{folder}/tokens", mode="append")


def _list_shards(
    spark: SparkSession, folder: str, first: int, tokens_before: int
) -> None:
    """Commit the shards numbered `first` and above by writing a single manifest file."""
    new_rows = _read_token_rows(spark, folder).filter(F.col("shard") >= first)
    shards = new_rows.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("shard_tokens"),
    )
    # An unpartitioned window is safe here because there is only one row per file.
    shard_offset = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    manifest = shards.withColumn("tokens_before", shard_offset + tokens_before)
    manifest.write.orc(f"{folder}/shards", mode="append")


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int | None = None,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> None:
    """Tokenize each full text, append `end_id`, and write the token ids to a new folder.

    Texts are range-partitioned by id in a single shuffle, with one file per partition. Null and
    empty texts contain only the end id. Each document is one row regardless of length, and needs
    about twenty times its size in task memory. Null and duplicate ids are handled by
    `deduplicate_by_id`, other columns are ignored, and empty input produces an empty store. Raises
    an error if the folder already exists.
    """
    spark = docs.sparkSession
    HadoopFileSystem(spark, folder).create_folder(folder)
    _write_shards(select_unique_texts(docs), folder, encoder, end_id, layout, first=0)
    _list_shards(spark, folder, first=0, tokens_before=0)


def append_tokens(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int | None = None,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> None:
    """Append documents to a store, which then reads as if written by one `write_tokens` call.

    Use the same encoder and end id as the original write, and do not run appends concurrently.
    Existing files and token offsets never change, so new ids must exceed all stored ids or a
    `ValueError` is raised. An interrupted append is safe to retry. Null, empty and duplicate input
    is handled as in `write_tokens`.
    """
    spark = docs.sparkSession
    texts = select_unique_texts(docs)
    aggregates = F.max("last_doc_id"), F.sum("shard_tokens"), F.max("shard")
    last_id, n_tokens, last_committed_shard = (
        read_shards(spark, folder).agg(*aggregates).first()
    )
    if (
        out_of_order := texts.filter(F.col("doc_id") <= last_id)
        .select("doc_id")
        .first()
    ):
        raise ValueError(
            f"document {out_of_order.doc_id} cannot follow {last_id}, the last in {folder}"
        )

    # Skip the shard numbers of files orphaned by an interrupted append, so they stay uncommitted.
    recent_rows = _read_token_rows(spark, folder).filter(
        F.col("shard") >= (last_committed_shard or 0)
    )
    next_shard = recent_rows.agg(F.max("shard") + 1).first()[0] or 0
    _write_shards(texts, folder, encoder, end_id, layout, next_shard)
    _list_shards(spark, folder, next_shard, n_tokens or 0)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a complete store: one row per file, with its id range and sizes."""
    if not HadoopFileSystem(spark, folder).matches_any(f"{folder}/shards/*.orc"):
        raise MissingInputError(f"{folder} holds no complete token store")
    return spark.read.schema(_SHARDS_SCHEMA).orc(f"{folder}/shards")


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    start = (F.col("tokens_before") + F.col("offset")).alias("start")
    joined = tokens.join(
        broadcast_if_small(shards.select("shard", "tokens_before")), "shard"
    )
    return joined.select("doc_id", start, "n_tokens", "token_ids")


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start` (the token count of all smaller ids), `n_tokens` and `token_ids`.

    Large files are split across tasks by stripe. `doc_ids` and any later filter on `doc_id` are
    pushed down to the ORC statistics and Bloom filters. Ids missing from the store return no row.
    """
    tokens = _read_token_rows(spark, folder)
    if doc_ids is not None:
        tokens = tokens.filter(F.col("doc_id").isin(list(doc_ids)))
    return _with_global_offsets(tokens, read_shards(spark, folder))


def read_token_range(
    spark: SparkSession, folder: str, first: int, beyond: int
) -> DataFrame:
    """Like `read_tokens`, but for the half-open range [first, beyond) of global token offsets.

    Boundary documents are trimmed to the range. Other files and stripes are pruned by metadata.
    """
    shards = read_shards(spark, folder)
    tokens = _read_token_rows(spark, folder)

    def find_doc_id(position: int) -> int | None:
        candidate_shards = shards.filter(F.col("tokens_before") <= position)
        shard, shard_offset = candidate_shards.agg(
            F.max("shard"), F.max("tokens_before")
        ).first()
        starts_at_or_before = (F.col("shard") == shard) & (
            F.col("offset") <= position - (shard_offset or 0)
        )
        return tokens.filter(starts_at_or_before).agg(F.max("doc_id")).first()[0]

    doc_id_bounds = (find_doc_id(max(position, 0)) for position in (first, beyond))
    docs_in_range = _with_global_offsets(
        tokens.filter(F.col("doc_id").between(*doc_id_bounds)), shards
    )
    start = F.greatest("start", F.lit(first))
    n_tokens = F.least(F.col("start") + F.col("n_tokens"), F.lit(beyond)) - start
    trimmed_ids = F.slice(
        "token_ids", (start - F.col("start") + 1).cast("int"), n_tokens.cast("int")
    )
    trimmed_columns = {"start": start, "n_tokens": n_tokens, "token_ids": trimmed_ids}
    return docs_in_range.filter(n_tokens > 0).withColumns(trimmed_columns)


def ids_crc32(token_ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of an array of ids, encoded as little-endian 32-bit integers."""

    def checksums(rows: pa.Array) -> pa.Array:
        ids = rows.flatten().to_numpy().astype("<i4", copy=False)
        bounds = pairwise(
            lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy()).tolist()
        )
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64()
        )

    return F.arrow_udf(checksums, "bigint")(token_ids)
