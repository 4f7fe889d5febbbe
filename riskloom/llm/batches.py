"""Executor-side conversions between Arrow string or list columns and flat NumPy arrays with offsets."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep text batches small: the executor and its Python worker hold several off-heap copies of each.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "5m"}


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the offsets. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.string()
) -> pa.Array:
    """Split `data` at the offsets into an Arrow string or binary array that shares its memory."""
    byte_offsets = offsets.astype(np.int32) * data.itemsize
    return pa.Array.from_buffers(
        arrow_type,
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8).reshape(data.shape)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated list elements and the offsets. `lists` must not contain nulls."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets; the inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_by_bytes(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Return similarly sized slices of whole texts, up to roughly `max_bytes` each, to bound a task's memory use."""
    offsets = flatten_texts(texts)[1]
    target_offsets = np.linspace(0, offsets[-1], offsets[-1] // max_bytes + 2)[:-1]
    boundaries = np.unique(
        [*np.searchsorted(offsets, target_offsets), len(texts)]
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def release_memory() -> None:
    """Release unused Arrow memory to the OS; a reused worker would otherwise hold it through all later stages."""
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], num_key_columns: int
) -> Iterator[np.ndarray]:
    """Rebatch sorted integer batches so that no key spans two batches.

    The key is the first `num_key_columns` columns. Yields arrays of shape (columns, rows).
    """
    pending = None
    for batch in filter(len, batches):
        columns = np.stack([column.to_numpy() for column in batch.columns])
        if pending is not None:
            same_key_count = (
                (columns[:num_key_columns] == pending[:num_key_columns, -1:])
                .all(axis=0)
                .sum()
            )
            pending = np.hstack([pending, columns[:, :same_key_count]])
            columns = columns[:, same_key_count:]
            if not columns.size:
                continue
            yield pending
        pending = columns
    if pending is not None:
        yield pending
