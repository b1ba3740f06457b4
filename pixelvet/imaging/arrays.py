"""Convert numeric arrays between Arrow columns and numpy without intermediate Python lists."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_MAX_BATCH_BYTES = 32 << 20


def to_column(values: Sequence, column_type: pa.DataType) -> pa.Array:
    """Build an Arrow column. For list types, each value is ``None`` or a numpy array, which is flattened."""
    if not pa.types.is_list(column_type):
        return pa.array(values, column_type)
    non_null_arrays = [np.ravel(value) for value in values if value is not None]
    offsets = np.cumsum([0, *(0 if value is None else value.size for value in values)])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.array(
            np.concatenate(non_null_arrays) if non_null_arrays else [],
            column_type.value_type,
        ),
        type=column_type,
        mask=pa.array([value is None for value in values], pa.bool_()),
    )


def to_batches(
    values: Iterable[np.ndarray | bytes | None], column_type: pa.DataType
) -> Iterator[pa.Array]:
    """Apply ``to_column`` in batches of bounded size, for outputs that are much larger than their input."""
    batch, batch_bytes = [], 0
    for value in values:
        batch.append(value)
        batch_bytes += 0 if value is None else memoryview(value).nbytes
        if batch_bytes >= _MAX_BATCH_BYTES:
            yield to_column(batch, column_type)
            batch, batch_bytes = [], 0
    if batch:
        yield to_column(batch, column_type)


def to_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Convert a numeric list column to float64 arrays, with ``None`` for null lists."""
    values = column.values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    offsets = column.offsets.to_pylist()
    validity_mask = column.is_valid().to_pylist()
    return [
        values[start:end] if valid else None
        for start, end, valid in zip(offsets, offsets[1:], validity_mask)
    ]


def unpack_matrix(column: pa.Array, dtype: type[np.number]) -> np.ndarray:
    """Return a read-only, zero-copy matrix view of a non-empty column of equal-length byte strings."""
    column = column.cast(pa.large_binary())
    _, offsets, values = column.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(memoryview(values).toreadonly()[start:end], dtype).reshape(
        len(column), -1
    )


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)
