"""Multi-hop shuffle of packed records between logical partitions, with bounded fan-out.

Records are batched into packets, one per Spark row: `stop` is the destination partition id and
`parcel` is the payload. With one packet per sender-target pair, the row count would grow
quadratically with the data and packets would shrink to single records. Instead, each sender emits
a bounded number of packets, each covering a range of targets. A packet goes to an intermediate
partition in its range, which repacks its input for narrower ranges. The rows shuffled per hop are
therefore linear in the number of partitions, and the number of hops is logarithmic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from toposift.llm.batches import run_start_mask

PACKET_SCHEMA = pa.schema({"stop": pa.int32(), "parcel": pa.binary()})

# Each logical partition takes seconds to process, which justifies several tasks per shuffle partition.
_TASKS_PER_PARTITION = 4


def to_record_matrix(*fields: np.ndarray | int) -> np.ndarray:
    """Stack the fields as matrix rows, truncating each value to its low 32 bits."""
    return np.stack(np.broadcast_arrays(*fields), dtype=np.uint32, casting="unsafe")


def pack_records(matrix: np.ndarray) -> bytes:
    """Delta-encode and compress records, so constant and increasing fields take very little space."""
    return zstandard.compress(np.diff(matrix, prepend=np.uint32(0)).tobytes(), 1)


def unpack_records(parcels: pa.Table, fields: Sequence[str]) -> np.ndarray:
    """Decode all packets in a table into a single record matrix."""
    parts = [np.empty((len(fields), 0), np.uint32)]
    for payload in parcels["parcel"].drop_null():
        deltas = np.frombuffer(zstandard.decompress(payload.as_buffer()), np.uint32)
        parts.append(deltas.reshape(len(fields), -1).cumsum(axis=1, dtype=np.uint32))
    return np.hstack(parts)


def compute_next_hops(targets: np.ndarray, sender: int, width: int) -> np.ndarray:
    """Return the sender's next-hop partition within each target's range of `width` partitions."""
    return targets - targets % width + sender % width


def _build_packets(matrix: np.ndarray, sender: int, width: int) -> pa.Table:
    next_hops = compute_next_hops(matrix[0], sender, width)
    order = np.argsort(next_hops, kind="stable")
    matrix, group_starts = matrix[:, order], np.flatnonzero(
        run_start_mask(next_hops[order])
    )
    payloads = [
        pack_records(matrix[:, start:end])
        for start, end in pairwise([*group_starts, len(order)])
    ]
    return pa.table(
        [next_hops[order[group_starts]].astype(np.int32), payloads],
        schema=PACKET_SCHEMA,
    )


def _forward_packets(
    fields: Sequence[str], width: int, stop: int, parcels: pa.Table
) -> pa.Table:
    return _build_packets(unpack_records(parcels, fields), stop, width)


@dataclass(frozen=True)
class ShuffleRoute:
    """Routing plan for `targets` partitions, in which each sends to at most `fan_out` others."""

    targets: int
    fan_out: int

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("a stop must be allowed to send to at least two others")

    @property
    def widths(self) -> list[int]:
        """The number of targets a packet covers at each hop. All hops use the same fan-out."""
        n_hops = next(
            n_hops for n_hops in count(1) if self.fan_out**n_hops >= self.targets
        )
        fan_out = next(
            fan_out for fan_out in count(1) if fan_out**n_hops >= self.targets
        )
        return [fan_out**remaining_hops for remaining_hops in reversed(range(n_hops))]

    def send(self, matrix: np.ndarray, sender: int) -> pa.Table:
        """Build the first-hop packets inside a task. Each record's first field is its target."""
        return _build_packets(matrix, sender, self.widths[0])

    def _by_stop(self, df: DataFrame) -> GroupedData:
        """Group by `stop`, assigning groups to tasks round-robin to avoid hash partitioning skew."""
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = min(self.targets, _TASKS_PER_PARTITION * n_partitions)
        return df.repartitionById(n_tasks, "stop").groupBy("stop")

    def at_stops(
        self,
        df: DataFrame,
        func: Callable[[int, pa.Table], pa.Table],
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Apply `func` to each logical partition's rows. The schema defaults to `PACKET_SCHEMA`."""

        def process_group(key: tuple[pa.Scalar], received: pa.Table) -> pa.Table:
            return func(key[0].as_py(), received)

        return self._by_stop(df).applyInArrow(
            process_group, schema or from_arrow_schema(PACKET_SCHEMA)
        )

    def forward(self, parcels: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Route packets through all but the last hop, so that each has a single target."""
        for width in self.widths[1:]:
            parcels = self.at_stops(parcels, partial(_forward_packets, fields, width))
        return parcels

    def deliver(
        self,
        parcels: DataFrame,
        fields: Sequence[str],
        target_df: DataFrame,
        func: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `func` to each target's row in `target_df` and the records routed to that target."""

        def process_cogroup(target_row: pa.Table, received: pa.Table) -> pa.Table:
            return func(target_row, unpack_records(received, fields))

        cogrouped = self._by_stop(target_df).cogroup(
            self._by_stop(self.forward(parcels, fields))
        )
        return cogrouped.applyInArrow(process_cogroup, schema)
