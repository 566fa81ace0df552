"""Shuffle large numbers of small records by key without the overhead of one Spark row each.

Shuffling a row costs tens of bytes and about a microsecond, which is too expensive at one record
per word of a corpus. Records with the same destination are instead packed into one compressed row.
Records are the columns of an int64 matrix whose first row holds the keys.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import run_offsets, splitmix64

PACKED_SCHEMA = "bucket long, n_records long, records binary"

RECORDS_PER_BUCKET = 500_000


def _compress_records(
    records: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """XOR-delta encode, byte-shuffle and compress the records.

    Adjacent records are similar, so most byte planes of the deltas are zero.
    """
    deltas = np.array(records, order="C")
    deltas[:, 1:] ^= records[:, :-1]
    return compressor.compress(deltas.view(np.uint8).reshape(-1, 8).T.copy())


def _unpack_records(rows: pa.Table) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    parts = []
    for n_records, packed in zip(
        rows["n_records"].to_pylist(), rows["records"], strict=True
    ):
        byte_planes = np.frombuffer(
            decompressor.decompress(packed.as_buffer()), np.uint8
        ).reshape(8, -1)
        deltas = np.stack(byte_planes, axis=1).view(np.int64).reshape(-1, n_records)
        parts.append(np.bitwise_xor.accumulate(deltas, axis=1))
    return np.hstack(parts)


@dataclass(frozen=True)
class Buckets:
    """Hash partitioner whose buckets are each small enough to fit in a task's memory.

    Each input batch produces at most `fan_out` rows, which keeps rows densely packed at any scale.
    With more than `fan_out` buckets, records are routed through multiple shuffle stages over
    progressively narrower bucket ranges.
    """

    count: int
    fan_out: int = 4096

    @classmethod
    def for_records(cls, n_records: float) -> "Buckets":
        return cls(max(1, math.ceil(n_records / RECORDS_PER_BUCKET)))

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into `PACKED_SCHEMA` rows for use with `apply`."""
        return self._route(records, self._range_widths()[0])

    def apply(
        self,
        packed: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each bucket's records and return the resulting rows."""

        def apply_per_bucket(
            rows: DataFrame, stage_func: Callable, output_schema: str, *args: int
        ) -> DataFrame:
            return rows.groupBy("bucket").applyInArrow(
                lambda group: pa.table(stage_func(_unpack_records(group), *args)),
                output_schema,
            )

        for width in self._range_widths()[1:]:
            packed = apply_per_bucket(packed, self._route, PACKED_SCHEMA, width)
        return apply_per_bucket(packed, func, schema)

    def _range_widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.count:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _route(self, records: np.ndarray, width: int) -> pa.RecordBatch:
        """Pack one row per range of `width` buckets, keyed by an arbitrary bucket in that range."""
        range_ids = splitmix64(records[0]) % self.count // width
        order = np.argsort(
            range_ids.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        range_ids, records = range_ids[order], records.take(order, axis=1)
        offsets = run_offsets(range_ids)
        range_starts = range_ids[offsets[:-1]] * width
        salt = splitmix64(range_starts + records.sum()) % np.minimum(
            width, self.count - range_starts
        )
        compressor = zstandard.ZstdCompressor(level=1)
        packed = [
            _compress_records(records[:, start:end], compressor)
            for start, end in pairwise(offsets)
        ]
        return pa.record_batch(
            {
                "bucket": range_starts + salt,
                "n_records": np.diff(offsets),
                "records": pa.array(packed, pa.binary()),
            }
        )
