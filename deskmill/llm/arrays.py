"""NumPy helpers for run boundaries, segment offsets and packing records for shuffles."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment lengths into each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of consecutive segments of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def packed_schema(dtypes: Mapping[str, type]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])


def pack(
    buckets: np.ndarray, dtypes: Mapping[str, type], **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one row per bucket, storing each column as raw bytes.

    There is a record for nearly every word in a corpus, so packing them avoids per-row overhead in the shuffle.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_starts = np.flatnonzero(run_starts(buckets[order]))
    packed = {"bucket": pa.array(buckets[order[bucket_starts]].astype(np.int32))}
    for name, dtype in dtypes.items():
        packed[name] = to_binary_array(
            columns[name].astype(dtype, copy=False)[order],
            np.append(bucket_starts, len(order)),
        )
    return pa.record_batch(packed)


def unpack(packed_table: pa.Table, dtypes: Mapping[str, type]) -> dict[str, np.ndarray]:
    """Unpack packed rows into one NumPy array per column."""
    return {
        name: np.frombuffer(b"".join(packed_table[name].to_pylist()), dtype)
        for name, dtype in dtypes.items()
    }
