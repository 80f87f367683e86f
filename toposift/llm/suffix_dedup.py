"""Exact substring deduplication across documents, using a distributed suffix sort.

1. Pack the texts into compressed blocks.
2. Shuffle short fingerprints of each block's seeds (see `suffix_runs`) to find seeds that occur in
   only one document. Their suffixes, the majority, cannot be duplicates and are not sorted.
3. Sort the remaining suffixes in each block and emit them as front-coded runs. Suffixes are
   bucketed by seed hash, so no splitters need to be sampled or broadcast. For a hot seed, each
   window becomes a separate suffix and is bucketed by the hash of all its bytes.
4. Merge each bucket's runs with loser trees and detect duplicates from the common prefix lengths.
5. Send the duplicate spans back to their blocks and remove them.

With many blocks, each shuffle takes several hops (see `relay`), and runs are merged and
deduplicated at every intermediate partition. Hashes are used only for routing and pruning; every
removal is verified by byte comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from toposift.llm import relay
from toposift.llm.batches import (
    lengths_to_offsets,
    interval_mask,
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    offsets_to_row_indices,
    split_by_size,
    row_sums,
    slice_text_batches,
)
from toposift.llm.documents import select_unique_texts
from toposift.llm.string_merge import FAN_IN
from toposift.llm.suffix_runs import (
    Anchors,
    MergedRuns,
    Suffixes,
    WindowLayout,
    partition_run,
    compute_fingerprints,
    sort_suffixes,
)
from toposift.operators.ranking import number_rows_unsorted
from toposift.sources.scratch import materialize

MIN_REPEAT_BYTES = 50

_UNIQUE, _SHARED, _HOT = range(3)

# Fields of the three shuffled record types. The first field is the target partition.
_SEED_COUNT_FIELDS = ("shard", "print", "block", "seed", "uses", "in_several_texts")
_SEED_KIND_FIELDS = ("block", "seed", "kind")
_SPAN_FIELDS = ("block", "start", "end")

# Each row holds either a run or a packet of duplicate spans found before the bucket merge.
_MESSAGE_SCHEMA = relay.PACKET_SCHEMA.append(pa.field("run", pa.binary()))
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, remainder binary"
)


@dataclass(frozen=True)
class TaskSizes:
    """Tuning parameters for per-task data size and shuffle fan-out. They do not affect the result."""

    block_bytes: int = 8 << 20
    run_suffixes: int = 250_000
    bucket_suffixes: int = 300_000
    hot_seed_uses: int = 20_000
    fan_out: int = FAN_IN


DEFAULT_SIZES = TaskSizes()


def _build_run_rows(suffixes: Suffixes, sender: int, width: int) -> list[dict]:
    runs = partition_run(
        suffixes, relay.compute_next_hops(suffixes.buckets, sender, width)
    )
    return [{"stop": next_hop, "run": run} for next_hop, run in runs]


def _build_span_row(spans: np.ndarray, sender: int) -> dict:
    return {"stop": sender, "parcel": relay.pack_records(spans)}


class _TextBlock:
    """The decompressed texts of one block."""

    def __init__(self, block_row: pa.Table | pa.RecordBatch, windows: WindowLayout):
        self.windows = windows
        self.number = block_row["stop"][0].as_py()
        self.doc_ids = block_row["doc_ids"][0].values.to_numpy()
        self.bounds = block_row["bounds"][0].values.to_numpy()
        self.data = np.frombuffer(
            zstandard.decompress(block_row["data"][0].as_buffer()), np.uint8
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    @cached_property
    def anchors(self) -> Anchors:
        return self.windows.anchors(self.data, self.bounds)

    @cached_property
    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted distinct seed fingerprints, and each anchor's index into them."""
        return np.unique(
            compute_fingerprints(self.data, self.anchors.position, self.windows.seed),
            return_inverse=True,
        )

    def census(self, n_shards: int) -> np.ndarray:
        """Return a count record per distinct seed, sharded by the high 32 bits of its fingerprint."""
        fingerprints, seed_idx = self.seeds
        doc_idx = self.text_at(self.anchors.position)
        sample_doc_idx = np.empty(len(fingerprints), np.int64)
        sample_doc_idx[seed_idx] = doc_idx
        is_multi_doc = (
            np.bincount(
                seed_idx[doc_idx != sample_doc_idx[seed_idx]],
                minlength=len(fingerprints),
            )
            > 0
        )
        shards = (fingerprints >> 32) * n_shards >> 32
        seed_ids = np.arange(len(fingerprints))
        return relay.to_record_matrix(
            shards,
            fingerprints,
            self.number,
            seed_ids,
            np.bincount(seed_idx),
            is_multi_doc,
        )

    def _sort(self, anchors: Anchors) -> tuple[Anchors, np.ndarray, np.ndarray, dict]:
        """Return the sorted anchors, their distinct keys, group offsets and a row of duplicate spans."""
        keys = self.windows.keys(self.data, anchors)
        order, group_starts, duplicates = sort_suffixes(
            keys, self.doc_ids[self.text_at(anchors.position)]
        )
        span_ranges = (
            anchors.first[duplicates],
            anchors.last[duplicates] + self.windows.length,
        )
        span_row = _build_span_row(
            relay.to_record_matrix(self.number, *span_ranges), self.number
        )
        return (
            anchors.take(order),
            keys[order[group_starts]],
            np.append(group_starts, len(order)),
            span_row,
        )

    def _send(
        self, anchors: Anchors, routing_bytes: int, route: relay.ShuffleRoute
    ) -> list[dict]:
        anchors, keys, offsets, span_row = self._sort(anchors)
        starts = anchors.position[offsets[:-1]]
        buckets = (
            compute_fingerprints(self.data, starts, routing_bytes) % route.targets
        ).astype(np.int32)
        source_ids = np.full(len(keys), self.number), self.doc_ids[self.text_at(starts)]
        suffixes = Suffixes(
            keys, buckets, *source_ids, np.diff(offsets), anchors.position
        )
        return [span_row, *_build_run_rows(suffixes, self.number, route.widths[0])]

    def runs(
        self, kind_records: np.ndarray, route: relay.ShuffleRoute, run_suffixes: int
    ) -> Iterator[dict]:
        """Yield the run and span rows to shuffle, given the classification of each non-unique seed."""
        seed_kinds = np.full(len(self.seeds[0]), _UNIQUE, np.uint8)
        seed_kinds[kind_records[1]] = kind_records[2]
        anchor_kinds = seed_kinds[self.seeds[1]]
        shared = self.anchors.take(anchor_kinds == _SHARED)
        hot = self.anchors.take(anchor_kinds == _HOT)
        for chunk in split_by_size(np.ones_like(shared.position), run_suffixes):
            yield from self._send(shared.take(chunk), self.windows.seed, route)
        for chunk in split_by_size(np.ones_like(hot.position), run_suffixes):
            deduplicated, _, _, span_row = self._sort(hot.take(chunk))
            yield span_row
            for subchunk in split_by_size(deduplicated.n_windows(), run_suffixes):
                window_anchors = deduplicated.take(subchunk).one_per_window()
                yield from self._send(window_anchors, self.windows.length, route)

    def cut_out(self, spans: np.ndarray) -> pa.Table:
        is_removed = interval_mask(spans[1], spans[2], len(self.data))
        inside_span = np.zeros(len(is_removed) + 1, bool)
        inside_span[1:-1] = is_removed[:-1] & is_removed[1:]
        inside_span[self.bounds] = False
        starts = np.flatnonzero(is_removed & ~inside_span[:-1])
        ends = np.flatnonzero(is_removed & ~inside_span[1:]) + 1
        span_offsets = np.searchsorted(starts, self.bounds)
        doc_starts = self.bounds[offsets_to_row_indices(span_offsets)]
        removed = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        n_bytes = np.diff(self.bounds)
        n_removed = row_sums(ends - starts, span_offsets)
        remainder = unflatten_bytes(
            self.data[~is_removed], lengths_to_offsets(n_bytes - n_removed)
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": n_bytes,
                "n_removed": n_removed,
                "removed": to_list_array(removed, span_offsets),
                "remainder": remainder.cast(pa.binary()),
            }
        )


def _pack_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Pack the texts into compressed blocks, with the zero-based block id in the `stop` column."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, block_bytes, max_rows=block_bytes):
            data, offsets = flatten_bytes(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            compressed = zstandard.compress(data)
            yield pa.record_batch(
                {"doc_ids": [doc_ids], "bounds": [offsets], "data": [compressed]}
            )

    blocks = docs.mapInArrow(
        pack, "doc_ids array<bigint>, bounds array<bigint>, data binary"
    )
    return number_rows_unsorted(blocks, "stop").withColumn(
        "stop", (F.col("stop") - 1).cast("int")
    )


def _classify_seeds(
    blocks: DataFrame,
    route: relay.ShuffleRoute,
    windows: WindowLayout,
    hot_threshold: int,
) -> DataFrame:
    """Return packets marking each block's shared and hot seeds, with suffix counts in `n_suffixes`."""

    def count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                block = _TextBlock(batch.slice(row_idx, 1), windows)
                yield from route.send(
                    block.census(route.targets), block.number
                ).to_batches()

    def classify_shard(shard: int, received: pa.Table) -> pa.Table:
        _, fingerprints, block_ids, seed_ids, counts, is_multi_doc = (
            relay.unpack_records(received, _SEED_COUNT_FIELDS)
        )
        group_idx = np.unique(fingerprints, return_inverse=True)[1]
        is_shared = (np.bincount(group_idx, is_multi_doc + 1) > 1)[group_idx]
        kinds = np.where(np.bincount(group_idx, counts) > hot_threshold, _HOT, _SHARED)[
            group_idx
        ]
        packets = route.send(
            relay.to_record_matrix(block_ids, seed_ids, kinds)[:, is_shared], shard
        )
        suffix_counts = np.where(
            np.arange(len(packets)) == 0, int(counts[is_shared].sum()), 0
        )
        return packets.append_column("n_suffixes", pa.array(suffix_counts))

    schema = from_arrow_schema(relay.PACKET_SCHEMA).toDDL()
    seed_counts = route.forward(
        blocks.mapInArrow(count_seeds, schema), _SEED_COUNT_FIELDS
    )
    return route.at_stops(seed_counts, classify_shard, f"{schema}, n_suffixes bigint")


def _merge_and_forward(
    windows: WindowLayout, width: int, stop: int, received: pa.Table
) -> pa.Table:
    rows = received.filter(received["run"].is_null()).to_pylist()
    if runs := received["run"].drop_null().to_pylist():
        merged, spans = MergedRuns(runs, windows).without_copies()
        rows += [
            _build_span_row(relay.to_record_matrix(*spans), stop),
            *_build_run_rows(merged, stop, width),
        ]
    return pa.Table.from_pylist(rows, _MESSAGE_SCHEMA)


def _merge_bucket(
    windows: WindowLayout, back: relay.ShuffleRoute, stop: int, received: pa.Table
) -> pa.Table:
    spans = [relay.unpack_records(received, _SPAN_FIELDS)]
    if runs := received["run"].drop_null().to_pylist():
        spans.append(
            relay.to_record_matrix(*MergedRuns(runs, windows).repeated_spans())
        )
    return back.send(np.hstack(spans), stop)


def remove_repeated_strings(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    sizes: TaskSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Remove every `min_length`-byte substring that also occurs in a document with a smaller id.

    Duplicates are detected on the original UTF-8 texts; repeats within a single document are kept.
    Returns one row per document with `doc_id`, `n_bytes`, `n_removed`, the maximal `removed` spans
    as half-open byte ranges, and the `remainder`, which is binary because a span may split a
    character. Null texts are treated as empty. A text larger than the block size gets its own
    block and needs about thirty times its size in task memory. Null and duplicate ids are handled
    by `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    windows = WindowLayout(min_length)
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    blocks = _pack_blocks(select_unique_texts(docs), sizes.block_bytes)
    block_route = relay.ShuffleRoute(max(blocks.count(), 1), sizes.fan_out)
    seed_kinds = materialize(
        _classify_seeds(blocks, block_route, windows, sizes.hot_seed_uses), "seeds"
    )
    n_suffixes = seed_kinds.agg(F.sum("n_suffixes")).first()[0] or 0
    bucket_route = relay.ShuffleRoute(
        n_suffixes // sizes.bucket_suffixes + 1, sizes.fan_out
    )

    def sort_block(block_row: pa.Table, kind_records: np.ndarray) -> pa.Table:
        rows = _TextBlock(block_row, windows).runs(
            kind_records, bucket_route, sizes.run_suffixes
        )
        return pa.Table.from_pylist(list(rows), _MESSAGE_SCHEMA)

    def remove_spans(block_row: pa.Table, spans: np.ndarray) -> pa.Table:
        return _TextBlock(block_row, windows).cut_out(spans)

    messages = block_route.deliver(
        seed_kinds.drop("n_suffixes"),
        _SEED_KIND_FIELDS,
        blocks,
        sort_block,
        message_schema,
    )
    # Spans found early stay in their block's partition, and there may be more blocks than buckets.
    merge_route = relay.ShuffleRoute(
        max(block_route.targets, bucket_route.targets), sizes.fan_out
    )
    for width in bucket_route.widths[1:]:
        messages = merge_route.at_stops(
            messages, partial(_merge_and_forward, windows, width), message_schema
        )
    duplicate_spans = merge_route.at_stops(
        messages, partial(_merge_bucket, windows, block_route)
    )
    return block_route.deliver(
        duplicate_spans, _SPAN_FIELDS, blocks, remove_spans, _RESULT_SCHEMA
    )
