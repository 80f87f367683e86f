"""Parse TSV files with multi-line quoted fields in parallel across input splits.

Spark's multi-line reader assigns each file to a single task, because a split cannot tell whether it
starts inside a quoted field. Here each scan task assembles records assuming it starts outside
quotes, and assigns record numbers to its lines for both start states. Chaining the end states of
the splits (one small row each) then resolves the actual start states. Only records that cross a
split boundary are shuffled, and the files are read once.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toposift.errors import MalformedDumpError
from toposift.functions.values import null_as_false, null_as_zero
from toposift.operators.joins import broadcast_if_small
from toposift.sources.scratch import materialize

# A task buffers an incomplete record up to this size, then emits it in fragments.
HELD_BYTES = 4 << 20

_SPLIT_KEY = ["file", "block"]

# A fragment has one parse result per start state: the split-relative record number of each line,
# whether the fragment is exactly one record, and whether it ends inside quotes.
_QUOTE_STATES = ("outside", "inside")
_PARSE_RESULT_TYPE = "struct<records: array<int>, whole: boolean, ends_quoted: boolean>"
_FRAGMENT_SCHEMA = (
    "file string, block long, line long, text string, ends_split boolean, "
    f"outside {_PARSE_RESULT_TYPE}, inside {_PARSE_RESULT_TYPE}"
)

# A field is quoted only if it starts with a quote. Inside it, a doubled quote is an escaped quote.
_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTED_FIELD_PATTERN = (
    rf'\A(?:(?:{_OPEN_FIELD_PATTERN}"|(?!"))[^\t]*+\t)*+{_OPEN_FIELD_PATTERN}\z'
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ends_in_quoted_field(line: Column) -> Column:
    """Check whether a line that starts a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTED_FIELD_PATTERN)


def _compute_quote_states(lines: pa.RecordBatch, initial_state: bool) -> np.ndarray:
    """Return the quote state before each line and after the last one.

    Each line preserves the state, toggles it, or resets it to a fixed value.
    """
    opens = np.array(lines["opens"])
    stays_open = np.array(lines["stays_open"])
    toggled = np.cumsum(np.append(False, opens & ~stays_open)) % 2 == 1
    last_reset = np.maximum.accumulate(
        np.arange(len(lines) + 1) * np.append(True, opens == stays_open)
    )
    return np.append(initial_state, opens)[last_reset] ^ toggled[last_reset] ^ toggled


def _build_split_fragments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered, start_states, record_offsets, line_no = (
        [],
        [False, True],
        np.zeros((2, 1), np.int32),
        1,
    )
    for batch, next_batch in pairwise(chain(batches, [None])):
        lines, is_last = pa.concat_batches([*buffered, batch]), next_batch is None
        states = np.stack(
            [_compute_quote_states(lines, start_state) for start_state in start_states]
        )
        record_nos = np.cumsum(
            np.hstack([record_offsets, ~states[:, :-1]]), axis=1, dtype=np.int32
        )
        is_boundary = ~states[0]
        is_boundary[0] = True
        is_boundary[-1] |= (
            is_last or lines[np.flatnonzero(is_boundary)[-1] :].nbytes > HELD_BYTES
        )
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        starts, ends, consumed = boundaries[:-1], boundaries[1:], int(boundaries[-1])

        columns = {name: lines[name].take(starts) for name in _SPLIT_KEY}
        columns["line"] = starts.astype(np.int64) + line_no
        columns["text"] = pc.binary_join(
            pa.ListArray.from_arrays(boundaries, lines["text"]), "\n"
        )
        columns["ends_split"] = (ends == consumed) & is_last
        for state_name, state, record_no in zip(_QUOTE_STATES, states, record_nos):
            is_complete = (
                ~state[starts]
                & ~state[ends]
                & (record_no[ends] - record_no[starts] == 1)
            )
            fields = [
                pa.ListArray.from_arrays(boundaries, record_no[1:]),
                is_complete,
                state[ends],
            ]
            columns[state_name] = pa.StructArray.from_arrays(
                fields, ["records", "whole", "ends_quoted"]
            )
        yield pa.record_batch(columns)
        buffered, start_states, record_offsets, line_no = (
            [lines[consumed:]],
            states[:, consumed],
            record_nos[:, [consumed]],
            line_no + consumed,
        )


def _slice_at_split_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        key_changed = [
            pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _SPLIT_KEY
        ]
        boundaries = np.flatnonzero(pc.or_(*key_changed)) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _assemble_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    splits = groupby(
        _slice_at_split_boundaries(batches),
        lambda batch: [batch[name][0] for name in _SPLIT_KEY],
    )
    return chain.from_iterable(
        _build_split_fragments(split_batches) for _, split_batches in splits
    )


def _select_parse_result() -> Column:
    return F.when(F.col("starts_quoted"), F.col("inside")).otherwise(F.col("outside"))


def _resolve_split_start_states(fragments: DataFrame) -> DataFrame:
    """Return each split's starting quote state and its line and record offsets.

    `unclosed` is set on the last split of a file if it ends inside a quoted field.
    """
    parse_summaries = [
        F.struct(
            F.array_max(f"{state}.records").alias("records"), f"{state}.ends_quoted"
        ).alias(state)
        for state in _QUOTE_STATES
    ]
    # Line and record numbers are cumulative within a split, so its last fragment has the totals.
    last_line = F.col("line") + F.size("outside.records") - 1
    splits = fragments.filter("ends_split").select(
        *_SPLIT_KEY, last_line.alias("lines"), *parse_summaries
    )

    # These windows process one row per split. Like a line, a split preserves, toggles or resets
    # the quote state.
    file_window = Window.partitionBy("file").orderBy("block")
    preceding_in_file = file_window.rowsBetween(Window.unboundedPreceding, -1)
    all_preceding = Window.orderBy(*_SPLIT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    opens, stays_open = (F.col(f"{state}.ends_quoted") for state in _QUOTE_STATES)
    reset_state = F.last(
        F.when(opens == stays_open, opens != F.col("flipped")), True
    ).over(preceding_in_file)
    splits = splits.withColumn(
        "flipped", F.count_if(opens & ~stays_open).over(preceding_in_file) % 2 == 1
    )
    return splits.withColumn(
        "starts_quoted", null_as_false(reset_state) != F.col("flipped")
    ).select(
        *_SPLIT_KEY,
        "starts_quoted",
        null_as_zero(F.sum("lines").over(preceding_in_file)).alias("lines_before"),
        null_as_zero(
            F.sum(_select_parse_result()["records"]).over(all_preceding)
        ).alias("records_before"),
        (
            _select_parse_result()["ends_quoted"]
            & F.lead("block").over(file_window).isNull()
        ).alias("unclosed"),
    )


def _record_position_columns(line_no: Column, record_no: Column) -> list[Column]:
    record_id = (F.col("records_before") + record_no - 1).alias("record_id")
    return [
        F.col("file"),
        record_id,
        (F.col("lines_before") + line_no).alias("first_line"),
    ]


def join_records(lines: DataFrame) -> DataFrame:
    """Assemble scanned lines (`file`, the split's `block`, and `text`) into records.

    Returns each record's `file`, `record_id` (0-based, across all files in order), `first_line`
    (1-based, within its file), `text`, and an `opens_file` flag that a scan can filter on without
    reading the other records. Raises `MalformedDumpError` if a quoted field is never closed.
    """
    text = F.col("text")
    line_no = F.col("line")
    record_nos = F.col("actual.records")
    stays_open = ~text.contains('"') | ends_in_quoted_field(F.concat(F.lit('"'), text))
    flagged_lines = lines.withColumns(
        {"opens": ends_in_quoted_field(text), "stays_open": stays_open}
    )
    fragments = materialize(
        flagged_lines.mapInArrow(_assemble_fragments, _FRAGMENT_SCHEMA), "pieces"
    )
    start_states = materialize(_resolve_split_start_states(fragments), "splits")
    if unclosed := start_states.filter("unclosed").first():
        raise MalformedDumpError(f"a quoted field in {unclosed.file} is never closed")

    resolved = fragments.join(broadcast_if_small(start_states), _SPLIT_KEY).withColumn(
        "actual", _select_parse_result()
    )
    opens_file = ((line_no == 1) & (F.col("lines_before") == 0)).alias("opens_file")
    complete_records = resolved.filter("actual.whole").select(
        *_record_position_columns(line_no, record_nos[0]), text, opens_file
    )
    # Filter on the stored columns first so the scan can skip fragments that are complete records
    # under both start states.
    to_reassemble = resolved.filter("NOT (outside.whole AND inside.whole)").filter(
        "NOT actual.whole"
    )
    fragment_lines = to_reassemble.select("*", F.posexplode(F.split(text, "\n")))
    sorted_lines = F.sort_array(F.collect_list(F.struct("first_line", "col")))["col"]
    reassembled = (
        fragment_lines.select(
            *_record_position_columns(line_no + F.col("pos"), record_nos[F.col("pos")]),
            "col",
        )
        .groupBy("file", "record_id")
        .agg(
            F.min("first_line"),
            F.array_join(sorted_lines, "\n"),
            F.min("first_line") == 1,
        )
    )
    return complete_records.union(reassembled).withColumn(
        "text", F.rtrim("text", F.lit("\r"))
    )
