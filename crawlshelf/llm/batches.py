"""Arrow and NumPy conversion helpers, with chunking to keep task memory independent of the batch size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them. Nulls are treated as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of `to_matrix`."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets. The last offset must equal `len(values)`."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def iter_chunks(values: pa.Array, max_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of strings or lists totaling at most `max_size` bytes or items. Oversized values get their own."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(pc.fill_null(length_fn(values), 0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def apply_in_chunks(
    function: Callable[[pa.Array], pa.Array],
    values: Column | str,
    result_type: str,
    max_size: int = CHUNK_BYTES,
) -> Column:
    """Apply `function` to a column in chunks as an Arrow UDF, producing one result per value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, max_size):
                yield function(batch[chunk])

    return F.arrow_udf(apply, result_type)(values)
