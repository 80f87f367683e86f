import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tests.support import make_df, sample_data_dir, collect_tuples
from toposift.llm import queries
from toposift.llm.warc import list_archived_pages, read_warc, write_warc
from toposift.llm.warc_format import (
    CorruptArchiveError,
    encode_gzip_member,
    read_records_in_range,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def expected_listing(pages, min_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_ref


def build_archive(blocks, level=6):
    return b"".join(
        encode_gzip_member({"WARC-Type": "resource"}, block, level) for block in blocks
    )


def read_in_ranges(data, step):
    file, size = io.BytesIO(data), len(data)
    splits = (
        read_records_in_range(file, start, min(start + step, size), size)
        for start in range(0, size, step)
    )
    return [record.block for split in splits for record in split]


@pytest.mark.parametrize("step", [1, 2, 7, 100, 10**6])
def test_each_record_belongs_to_exactly_one_range(step):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 20,
        gzip.compress(b"no record"),
        random_text(1, 50).encode(),
    ]
    assert read_in_ranges(build_archive(blocks, level=0), step) == blocks


@pytest.mark.parametrize("inner_records", [1, 5, 300])
def test_archive_nested_in_payload_is_not_parsed_as_records(inner_records):
    rng = random.Random(2)
    blocks = [
        b"first",
        build_archive(rng.randbytes(500) for _ in range(inner_records)),
        b"last",
    ]
    data = build_archive(blocks, level=0)
    assert read_in_ranges(data, len(data) // 9) == blocks


@pytest.mark.parametrize("step", [50, 700, 10**6])
def test_corrupt_archive_raises_instead_of_skipping_records(step):
    data = build_archive(random_text(seed, 40).encode() for seed in range(12))
    # Deliberately corrupt the archive by truncating it or deleting a few bytes from the middle.
    for corrupted in [
        data[:-5],
        *(data[:i] + data[i + 9 :] for i in range(0, len(data), 211)),
    ]:
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(corrupted, step)


@pytest.mark.parametrize("min_bytes", [0, 20])
def test_edge_case_and_long_pages_round_trip(spark, tmp_path, min_bytes):
    # One page looks like a WARC record, and one URL attempts header injection.
    htmls = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(1, 200_000),
        "\r\n\r\nWARC/1.1\r\n\r\n",
    ]
    urls = [None, "", "https://example.org/ä b\r\nWARC-Type: revisit"]
    pages = [(40 - i, urls[i % 3], html) for i, html in enumerate(htmls)]
    archive_dir = str(tmp_path / "new archives")
    files = write_warc(make_df(spark, PAGES_SCHEMA, pages), archive_dir, min_bytes)
    assert sum(count for _, count in collect_tuples(files)) == len(pages)
    records = read_warc(spark, archive_dir, split_bytes=30_000)
    assert collect_tuples(list_archived_pages(records)) == list(
        expected_listing(pages, min_bytes)
    )
    assert {row.payload for row in records.collect()} == {
        (h or "").encode() for h in htmls
    }
    for file in Path(archive_dir).iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark, tmp_path):
    rows = [(1, "u", "a", 7, "t"), (1, "u", "a", 7, "t"), (None, "u", "b", 7, "t")]
    pages = make_df(spark, f"{PAGES_SCHEMA}, original bigint, text string", rows)
    for name, input_df, expected in [
        ("some", pages, [(1, "u", "a")]),
        ("none", pages.limit(0), []),
    ]:
        write_warc(input_df, str(tmp_path / name))
        assert collect_tuples(
            list_archived_pages(read_warc(spark, str(tmp_path / name)))
        ) == [*expected_listing(expected)]
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path / "some"))


def test_query_lists_every_page(spark):
    data_dir = sample_data_dir("sf0.01")
    pages = collect_tuples(spark.read.parquet(f"{data_dir}/pages.parquet"))
    assert collect_tuples(queries.warc_round_trip(spark, data_dir)) == list(
        expected_listing(pages)
    )
