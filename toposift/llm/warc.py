"""Write pages to compressed WARC archives and read archives in parallel by byte range.

Tasks open the files through Arrow, so the folder must be on a file system that Arrow also supports:
a mounted file system, HDFS, S3, Google Cloud Storage or Azure.
"""

import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from toposift.llm.batches import SLICE_BYTES, slice_text_batches
from toposift.llm.documents import with_join_hint, deduplicate_by_id
from toposift.llm.warc_format import (
    CorruptArchiveError,
    WarcRecord,
    digest,
    encode_gzip_member,
    read_records_in_range,
)
from toposift.operators.joins import skew_join, spread
from toposift.sources.files import HadoopFileSystem
from toposift.sources.scratch import materialize

SPLIT_BYTES = 8 << 20
COMPRESSION_LEVEL = 3
PAGE_ID_HEADER = "WARC-Page-ID"

_WARC_SUFFIX = ".warc.gz"
_BUFFER_BYTES = 1 << 20

# The WARC 1.1 profile for revisit records with an identical payload.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to its `original`, the smallest id with that payload."""
    payload_hash = F.when(
        F.octet_length("text") >= min_bytes, F.unhex(F.sha2("text", 256))
    )
    hashed = materialize(
        pages.select("page_id", payload_hash.alias("payload")), "payloads"
    ).dropna()
    originals = hashed.groupBy("payload").agg(F.min("page_id").alias("original"))
    duplicates = skew_join(hashed, originals, ["payload"]).where("page_id != original")
    return duplicates.select("page_id", "original")


def _encode_page(page: dict, crawl_id: UUID, date: str, level: int) -> bytes:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid5(crawl_id, str(page_id)).urn}>"

    payload = page["text"]
    uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": digest(payload),
        PAGE_ID_HEADER: str(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEADER_TEMPLATE % len(payload)
    if page["original"] is None:
        return encode_gzip_member(headers, http_head + payload, level)
    headers["WARC-Type"] = "revisit"
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE_URI,
        "WARC-Refers-To": make_record_id(page["original"]),
    }
    return encode_gzip_member(headers, http_head, level)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Archive pages (`page_id`, `url`, `html`) in a new folder; return `path` and `n_records` per file.

    Among pages with an identical payload of at least `min_revisit_bytes`, the smallest id is written
    as a response record and the rest as revisit records without a payload. Null html is treated as
    empty, a missing URL becomes `about:blank`, and spaces and control characters in URLs are escaped.
    Null and duplicate ids are handled by `deduplicate_by_id`, other columns are ignored, and empty
    input produces an empty folder. Even a very large page is a single record, and a task holds several
    copies of it in memory. Files are renamed into place only when complete, so task retries are safe.
    """
    folder = HadoopFileSystem(pages.sparkSession, folder).create_folder(folder)
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("text")
    pages = deduplicate_by_id(pages.select("page_id", "url", payload), "page_id")
    revisits = materialize(_find_revisits(pages, min_revisit_bytes), "revisits")
    crawl_id = uuid4()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_text_batches(batches)
        )
        if (first_row := next(rows, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():05d}{_WARC_SUFFIX}"
        fs, fs_path = _resolve_filesystem(folder)
        temp_path = f"{fs_path}/_{uuid4().hex}"
        n_records = 0
        with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as file:
            for page in chain([first_row], rows):
                file.write(_encode_page(page, crawl_id, date, level))
                n_records += 1
        fs.move(temp_path, f"{fs_path}/{file_name}")
        yield pa.record_batch(
            {"path": [f"{folder}/{file_name}"], "n_records": [n_records]}
        )

    joined = pages.join(with_join_hint(revisits, revisits.count()), "page_id", "left")
    return materialize(
        joined.mapInArrow(write_partition, "path string, n_records bigint"), "archives"
    )


def _record_to_row(path: str, record: WarcRecord) -> dict:
    http_head, payload = record.split_block()
    return {
        "path": path,
        "offset": record.start,
        "record_type": record.headers.get("warc-type"),
        "record_id": record.headers.get("warc-record-id"),
        "target_uri": record.headers.get("warc-target-uri"),
        "headers": list(record.headers.items()),
        "http_head": http_head,
        "payload": payload,
        "payload_digest": digest(payload),
    }


def _read_range(
    path: str, start: int, end: int, length: int
) -> Iterator[pa.RecordBatch]:
    fs, fs_path = _resolve_filesystem(path)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as file:
        try:
            for record in read_records_in_range(file, start, end, length):
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.block) + record.end - record.start
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from None
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for byte_range in batch.to_pylist():
            yield from _read_range(**byte_range)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all records from the `.warc.gz` files at `path`, at any file size and without an index.

    Files are split into ranges of `split_bytes`, and a record belongs to the range in which it
    starts. Returns `path`, `offset`, `record_type`, `record_id`, `target_uri`, all `headers` keyed by
    lower-case name, the `http_head` if present, and the raw `payload` with its `payload_digest`.
    Empty files and folders produce no rows; a corrupt record fails the job.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{_WARC_SUFFIX}"
    ).where("length > 0")
    start_offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes)
    )
    byte_ranges = files.select(
        "path", "length", F.explode(start_offsets).alias("start")
    ).withColumn("end", F.least(F.col("start") + split_bytes, "length"))
    return spread(byte_ranges).mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def list_archived_pages(records: DataFrame) -> DataFrame:
    """List the pages in the output of `read_warc`, resolving each revisit to its response record.

    Returns `page_id`, the `payload_bytes` and base32 `payload_digest` of the payload that was
    read, `record_type`, and for a revisit the page that it `refers_to`.
    """
    page_records = records.where(
        F.col("record_type").isin("response", "revisit")
    ).select(
        F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.coalesce(F.col("headers")["warc-refers-to"], "record_id").alias("response"),
    )
    page_records = materialize(page_records, "records")
    responses = page_records.where("record_type = 'response'").select(
        "response",
        F.col("page_id").alias("original"),
        "payload_bytes",
        "payload_digest",
    )
    pages = page_records.select("page_id", "record_type", "response")
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original")).alias(
        "refers_to"
    )
    return skew_join(pages, responses, ["response"], "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )
